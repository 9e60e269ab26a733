"""Order-dependent operations that stay parallel on skewed groups and large tables.

A plain window sends each group to a single task. These operators split a group into consecutive chunks that run in
parallel, seeding each chunk with a one-row aggregate of the preceding chunks.
"""

import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.storage.workspace import materialize_measured


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
    *,
    latest: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running columns partitioned by ``keys`` and ordered by ``order_by``, which must be unique within a group.

    ``latest`` forward-fills the last non-null value, ``previous`` does the same excluding the current row, and
    ``counts`` gives the running count of rows matching a condition. ``chunk`` must be non-decreasing in sort order.
    """
    latest, previous, counts = latest or {}, previous or {}, counts or {}
    fill_cols = {**latest, **previous}
    flags = {
        name: F.when(condition, 1).otherwise(0) for name, condition in counts.items()
    }
    chunked_df = df.withColumns(
        {**fill_cols, **flags, "_chunk": chunk, "_seed": F.lit(False)}
    )

    summaries_df = chunked_df.groupBy(*keys, "_chunk").agg(
        *(
            F.expr(
                f"max_by({name}, {order_by}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in fill_cols
        ),
        *(F.sum(name).alias(name) for name in counts),
    )
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = summaries_df.withColumns(
        {
            **{
                name: F.last(name, ignorenulls=True).over(prior_chunks_window)
                for name in fill_cols
            },
            **{name: F.sum(name).over(prior_chunks_window) for name in counts},
            "_seed": F.lit(True),
        }
    ).filter(" OR ".join(f"{name} IS NOT NULL" for name in (*fill_cols, *counts)))

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(
        F.desc("_seed"), order_by
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_rows_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {
        **{
            name: F.last(name, ignorenulls=True).over(running_window) for name in latest
        },
        **{
            name: F.last(name, ignorenulls=True).over(prior_rows_window)
            for name in previous
        },
        **{name: F.sum(name).over(running_window) for name in counts},
    }
    seeded_df = chunked_df.unionByName(seeds_df, allowMissingColumns=True)
    return (
        seeded_df.withColumns(running_cols).filter("NOT _seed").drop("_chunk", "_seed")
    )


def _write_slices(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_ordinal": F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize the result once to give every consumer the same slices.
    sliced_df, metrics = materialize_measured(indexed_df, last_slice=F.max("_slice"))
    return sliced_df, metrics["last_slice"] or 0


def slice_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into sorted slices of similar size, for data with no natural chunk key.

    Adds ``_slice`` and a unique ``_ordinal``. Both follow the sort order, as ``with_running_columns`` requires.
    """
    return _write_slices(df, order_by)[0]


def _with_offsets(sliced_df: DataFrame, last_slice: int, weight: Column) -> DataFrame:
    """Add ``_offset``, the total weight of all earlier slices."""
    if last_slice == 0:
        return sliced_df.withColumn("_offset", F.lit(0))
    # Safe to collect and broadcast: there is one row per shuffle partition, regardless of table size.
    slice_ids, totals = zip(
        *sorted(sliced_df.groupBy("_slice").agg(F.sum(weight)).collect())
    )
    offsets = pa.table(
        {"_slice": slice_ids, "_offset": [0, *itertools.accumulate(totals[:-1])]}
    )
    return sliced_df.join(
        F.broadcast(sliced_df.sparkSession.createDataFrame(offsets)), "_slice"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition."""
    offset_df = _with_offsets(*_write_slices(df, order_by), weight=F.lit(1))
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    position = F.col("_offset") + F.col("_ordinal") % 2**33 + 1
    return offset_df.select(*df.columns, position.alias(output_col))


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], weight: str, output_col: str
) -> DataFrame:
    """Add a global cumulative sum of ``weight`` without moving all rows to a single partition."""
    offset_df = _with_offsets(*_write_slices(df, order_by), weight=F.col(weight))
    slice_window = Window.partitionBy("_slice").orderBy("_ordinal")
    return offset_df.select(
        *df.columns,
        (F.col("_offset") + F.sum(weight).over(slice_window)).alias(output_col),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``position``.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles only a few rows.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. ``dropDuplicates`` would keep an arbitrary row.

    ``within`` lists columns that are functionally dependent on the keys. Input already partitioned by any of them is
    not reshuffled, and each output partition is sorted by them.
    """
    # Put a hash before the keys so sorts compare one integer instead of long, similar strings.
    row_number = F.row_number().over(
        Window.partitionBy(*within, F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_rank", row_number).filter("_rank = 1").drop("_rank")
