"""Regular time series: one value per month or quarter, on a shared month index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridseries.functions.periods import infer_frequency, month_index, months_per_period
from gridseries.operators.ordered import keep_first
from gridseries.operators.skew import split_hot_keys
from gridseries.operators.tidy.rows import filter_valid_rows
from gridseries.schemas import FIGURE_KEY
from gridseries.storage.workspace import estimate_num_partitions

SERIES_KEY = ("indicator", "frequency")


def filter_regular_rows(tidy: DataFrame) -> DataFrame:
    """Keep valid rows whose date is consistent with their frequency."""
    return filter_valid_rows(tidy).filter(
        F.col("frequency") == infer_frequency(F.col("date"))
    )


def _deduplicate_points(tidy: DataFrame, columns: Sequence[str]) -> DataFrame:
    first_values = (F.min_by(name, "row_id").alias(name) for name in columns)
    return filter_regular_rows(tidy).groupBy(*SERIES_KEY, "date").agg(*first_values)


def get_series_points(
    tidy: DataFrame, columns: Sequence[str] = ("value",), by_indicator: bool = False
) -> DataFrame:
    """Return the first regular row per indicator and date, with its ``month`` index and ``step`` (months per period).

    With ``by_indicator``, deduplication uses one shuffle and one sort that time-ordered windows and a join on the
    indicator can reuse. Hot keys are deduplicated beforehand, so their row count is bounded by the date range.
    """
    time_columns = {
        "month": month_index(F.col("date")),
        "step": months_per_period(F.col("frequency")),
    }
    if not by_indicator:
        return _deduplicate_points(tidy, columns).withColumns(time_columns)
    non_hot_rows, hot_rows, num_partitions = split_hot_keys(tidy, "indicator")
    # Match min_by semantics: a row with a null row_id contributes no value.
    values = (
        F.when(F.col("row_id").isNotNull(), F.col(name)).alias(name) for name in columns
    )
    rows = filter_regular_rows(non_hot_rows).select(
        "row_id", *SERIES_KEY, "date", *values
    )
    rows = rows.unionByName(
        _deduplicate_points(hot_rows, columns), allowMissingColumns=True
    )
    shuffled = rows.repartition(num_partitions, "indicator").withColumns(time_columns)
    return keep_first(
        shuffled,
        FIGURE_KEY,
        [F.asc_nulls_last("row_id")],
        within=[*SERIES_KEY, "month"],
    ).drop("row_id")


def repartition_by_series(points: DataFrame, max_rows: int) -> DataFrame:
    """Repartition by series key, sized for up to ``max_rows`` points in total, so later windows share one shuffle."""
    return points.repartition(
        estimate_num_partitions(points.sparkSession, max_rows), *SERIES_KEY
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series."""
    return Window.partitionBy(*SERIES_KEY)


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month index."""
    return series_window().orderBy("month")


def season_window() -> WindowSpec:
    """Return a window partitioned by series and month or quarter of the year."""
    return Window.partitionBy(*SERIES_KEY, F.month("date"))


def month_range_window(start: int, end: int) -> WindowSpec:
    """Return a window from ``start`` to ``end`` months after a row. It is range-based, so gaps never widen it."""
    return ordered_series_window().rangeBetween(start, end)


def has_previous_period() -> Column:
    """Check whether the series has a point in the immediately preceding period."""
    return F.lag("month").over(ordered_series_window()) == F.expr("month - step")


def lag_one_year(column: str) -> Column:
    """Return the column's value for the same period of the previous year, or null if missing."""
    return F.first(column).over(month_range_window(-12, -12))
