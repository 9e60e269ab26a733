"""Reshape, clean and filter the rows of a tidy table."""

import functools
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import coerce_number, is_finite, nan_to_null
from gridseries.functions.periods import coerce_date
from gridseries.functions.text import strip_text
from gridseries.operators.ordered import (
    with_running_columns,
    keep_first,
    number_rows,
    slice_by_range,
)
from gridseries.schemas import FIGURE_KEY, TIDY_COLUMNS


def select_tidy_columns(
    df: DataFrame, keep: Sequence[str] = (), **constants: str
) -> DataFrame:
    """Select ``keep`` and the six tidy columns, dropping rows with a null date. Missing values are kept as nulls.

    String ``date`` and ``value`` columns are coerced. ``constants`` add literal columns such as ``unit="Índice"``.
    """
    dtypes = dict(df.dtypes)
    date_col = F.col("date")
    value_col = F.col("value")
    columns = {
        "date": (
            coerce_date(date_col)
            if dtypes["date"] == "string"
            else date_col.cast("date")
        ),
        "value": (
            coerce_number(value_col)
            if dtypes["value"] == "string"
            else nan_to_null(value_col.cast("double"))
        ),
        **{name: F.lit(text) for name, text in constants.items()},
    }
    return df.withColumns(columns).dropna(subset="date").select(*keep, *TIDY_COLUMNS)


def unpivot_measures(
    wide_df: DataFrame,
    id_columns: Sequence[str],
    column_to_indicator: Mapping[str, str],
) -> DataFrame:
    """Unpivot the mapped measure columns into ``indicator`` and ``value`` rows, keeping nulls."""
    measures = [
        F.col(column).alias(indicator)
        for column, indicator in column_to_indicator.items()
    ]
    return wide_df.unpivot([*id_columns], measures, "indicator", "value")


def union_series(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Rows are not deduplicated."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def clean_figures(figures: DataFrame) -> DataFrame:
    """Prepare extracted figures for publishing by stripping indicator names and dropping missing values."""
    return figures.withColumn("indicator", strip_text(F.col("indicator"))).dropna(
        subset="value"
    )


def add_row_ids(tidy: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Return the tidy columns with a ``row_id`` in the given order, used later as the deduplication tie-breaker."""
    return number_rows(tidy, order_by, "row_id").select("row_id", *TIDY_COLUMNS)


def replace_nan_with_null(tidy: DataFrame) -> DataFrame:
    """Replace NaN with null in the ``value`` column."""
    return tidy.withColumn("value", nan_to_null(F.col("value")))


def add_year(tidy: DataFrame) -> DataFrame:
    """Add ``year``, the calendar year of the date."""
    return tidy.withColumn("year", F.year("date"))


def repair_records(records: DataFrame) -> DataFrame:
    """Strip the indicator names of parsed CSV records and set a rejection ``reason`` on incomplete records."""
    reason = """coalesce(reason, CASE WHEN date IS NULL THEN 'missing_date'
                                      WHEN value IS NULL THEN 'missing_value'
                                      WHEN indicator IS NULL OR indicator = '' THEN 'missing_indicator' END)"""
    return records.withColumn("indicator", strip_text(F.col("indicator"))).withColumn(
        "reason", F.expr(reason)
    )


def filter_valid_rows(tidy: DataFrame) -> DataFrame:
    """Keep the rows that have a date, an indicator and a finite value."""
    return tidy.filter("date IS NOT NULL AND indicator IS NOT NULL").filter(
        is_finite(F.col("value"))
    )


def dedup_keep_first(tidy: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by date and indicator, keeping the valid row with the lowest ``row_id``. See ``keep_first``."""
    return keep_first(filter_valid_rows(tidy), FIGURE_KEY, ["row_id"], within)


def deduplicate_figures(tidy: DataFrame) -> DataFrame:
    """Return ``indicator``, ``date`` and ``value`` as in ``dedup_keep_first``, using a hash aggregate to avoid a sort."""
    return (
        filter_valid_rows(tidy)
        .groupBy("indicator", "date")
        .agg(F.min_by("value", "row_id").alias("value"))
    )


def sort_series(
    df: DataFrame, time_column: str = "date", tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by indicator in code point order, then by time, with nulls last."""
    return df.orderBy(
        F.asc_nulls_last("indicator"), F.asc_nulls_last(time_column), *tie_breakers
    )


def get_first_rows(
    df: DataFrame, order_by: Sequence[str | Column], n: int = 10
) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position``."""
    # Within a single partition the generated IDs are consecutive from 0.
    top_n = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_n.withColumn(
        "position", (F.monotonically_increasing_id() + 1).cast("int")
    )


def filter_series(
    tidy: DataFrame, indicators: str | Sequence[str] | DataFrame
) -> DataFrame:
    """Filter to ``indicators``: a name, a sequence of names, or a DataFrame with an ``indicator`` column."""
    if isinstance(indicators, DataFrame):
        return tidy.join(indicators, "indicator", "left_semi").select(tidy.columns)
    return tidy.filter(
        F.col("indicator").isin(
            [indicators] if isinstance(indicators, str) else [*indicators]
        )
    )


def select_series(
    tidy: DataFrame, indicators: str | Sequence[str] | DataFrame, start: date, end: date
) -> DataFrame:
    """Select ``indicators`` from ``start`` to ``end`` inclusive, numbering rows per indicator by date and ``row_id``."""
    filtered = filter_series(tidy.filter(F.col("date").between(start, end)), indicators)
    ordered = slice_by_range(
        replace_nan_with_null(filtered), ["indicator", "date", "row_id"]
    )
    numbered = with_running_columns(
        ordered,
        ["indicator"],
        "_ordinal",
        F.col("_slice"),
        counts={"position": F.lit(True)},
    )
    return numbered.select(*tidy.columns, "position")
