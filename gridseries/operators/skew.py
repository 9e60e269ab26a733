"""Skew-aware joins and aggregations for data in which one key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.storage.workspace import materialize_measured, estimate_num_partitions

_MAX_HOT_KEYS = 1000
_MIN_HOT_ROWS = 10_000


def skew_join_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to its aggregates on ``keys``, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. In a plain join
    the aggregate would reuse its own partitioning, leaving the hot key in a single task, as a window does.
    Joining on a struct of the keys forces a separate shuffle of the aggregate side.
    """
    join_key = F.struct(*keys)
    keyed_agg_df = agg_df.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key)
        .join(keyed_agg_df, "_group", how)
        .drop("_group")
    )


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with a non-hot or null ``key``, the rows with a hot key, and a partition count for all of ``df``.

    A key is hot if it would fill more than half a partition and has more than ``_MIN_HOT_ROWS`` rows. Only the
    ``_MAX_HOT_KEYS`` most frequent such keys are treated as hot.
    """
    spark, key_col = df.sparkSession, F.col(key)
    key_counts, metrics = materialize_measured(
        df.groupBy(key).count(), rows=F.sum("count")
    )
    total_rows = metrics["rows"] or 0
    num_partitions = max(
        estimate_num_partitions(spark, total_rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_keys = key_counts.filter(
        key_col.isNotNull()
        & (F.col("count") > max(total_rows / num_partitions / 2, _MIN_HOT_ROWS))
    )
    is_hot = key_col.isin(
        [
            row[key]
            for row in hot_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
        ]
    )
    return df.filter(key_col.isNull() | ~is_hot), df.filter(is_hot), num_partitions


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row. ``df`` is scanned several times, so it should be materialized.

    Groups whose first key is not hot use one shuffle and a window that aggregates in ``order_by`` order. Groups with a
    hot first key use ``skew_join_aggregates``, which takes three shuffles but avoids holding a whole group in one task.
    """
    non_hot_df, hot_df, num_partitions = split_hot_keys(df, keys[0])
    ordered_window = Window.partitionBy(*keys).orderBy(order_by)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_aggs = {
        name: aggregate.over(group_window) for name, aggregate in aggregates.items()
    }
    hot_agg_df = hot_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return (
        non_hot_df.repartition(num_partitions, keys[0])
        .withColumns(window_aggs)
        .unionByName(skew_join_aggregates(hot_df, hot_agg_df, keys))
    )
