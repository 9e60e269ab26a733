"""Duplicate detection and data quality metrics for a tidy table.

Counts are partially aggregated before the shuffle, so a key with billions of rows shuffles one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.periods import format_timestamp
from gridseries.operators.ordered import number_rows
from gridseries.operators.skew import skew_join_aggregates
from gridseries.operators.tidy.rows import replace_nan_with_null
from gridseries.schemas import FIGURE_KEY


def duplicate_rows(df: DataFrame, keys: Sequence[str] = FIGURE_KEY) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence. Key comparison is null-safe."""
    return skew_join_aggregates(
        df, df.groupBy(*keys).count().filter("count > 1"), keys, "left_semi"
    )


def duplicates_per_indicator(tidy: DataFrame) -> DataFrame:
    """Rank indicators by ``duplicate_rows``. A key with n > 1 rows adds n to that, and n - 1 to ``surplus_rows``."""
    duplicate_keys = (
        tidy.filter("indicator IS NOT NULL")
        .groupBy(*FIGURE_KEY)
        .count()
        .filter("count > 1")
    )
    counts = duplicate_keys.groupBy("indicator").agg(
        F.sum("count").alias("duplicate_rows"), F.expr("sum(count - 1) AS surplus_rows")
    )
    return number_rows(counts, [F.desc("duplicate_rows"), "indicator"])


def find_conflicting_duplicates(tidy: DataFrame) -> DataFrame:
    """Return the (date, indicator) keys with more than one distinct value. Missing values are not conflicts."""
    value_counts = (
        replace_nan_with_null(tidy)
        .dropna(subset=FIGURE_KEY)
        .groupBy(*FIGURE_KEY, "value")
        .count()
    )
    key_stats = value_counts.groupBy(*FIGURE_KEY).agg(
        F.count("value").alias("n_unique_values"),
        F.sum("count").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return key_stats.filter("n_unique_values > 1")


def quality_metrics(tidy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the seven quality metrics in one scan, for the whole table or per group.

    Despite their names, ``no_null_date`` and ``no_null_value`` are *counts* of missing dates and values.
    ``duplicate_date_indicator`` counts the rows after the first of each key, treating nulls as equal.
    """
    key_counts = tidy.groupBy(*by, *FIGURE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(value IS NULL OR isnan(value)) AS n_missing"),
    )
    metric_exprs = (
        "coalesce(sum(n_rows) FILTER (WHERE date IS NULL), 0) AS no_null_date",
        "coalesce(sum(n_missing), 0) AS no_null_value",
        "coalesce(sum(n_rows - 1), 0) AS duplicate_date_indicator",
        "count(DISTINCT indicator) AS n_indicators",
        "min(date) AS min_date",
        "max(date) AS max_date",
        "coalesce(sum(n_rows), 0) AS rows",
    )
    return key_counts.groupBy(*by).agg(*map(F.expr, metric_exprs))


def format_report_lines(metrics: DataFrame) -> DataFrame:
    """Format each column of a single-row DataFrame as a Markdown ``line``, with its ``position``."""
    lines = []
    for name, data_type in metrics.dtypes:
        text = (
            format_timestamp(F.col(name))
            if data_type == "date"
            else F.col(name).cast("string")
        )
        lines.append(F.format_string(f"- {name}: %s", text))
    return metrics.select(F.posexplode(F.array(*lines)).alias("position", "line"))
