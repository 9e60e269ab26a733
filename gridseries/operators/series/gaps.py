"""Detect and interpolate missing periods within a series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.periods import period_date
from gridseries.operators.series.points import (
    SERIES_KEY,
    ordered_series_window,
    get_series_points,
)


def _with_next_point(tidy: DataFrame) -> DataFrame:
    """Add ``next_value`` and ``distance``, the number of periods to the next point (1 at the end of a series)."""
    lead_columns = {
        f"next_{name}": F.lead(name).over(ordered_series_window())
        for name in ("month", "value")
    }
    distance = F.expr("coalesce(CAST((next_month - month) DIV step AS int), 1)")
    return (
        get_series_points(tidy)
        .withColumns(lead_columns)
        .withColumn("distance", distance)
    )


def find_series_gaps(tidy: DataFrame) -> DataFrame:
    """Return one row per run of missing periods between two points of a series."""
    frequency = F.col("frequency")
    return (
        _with_next_point(tidy)
        .filter("distance > 1")
        .select(
            *SERIES_KEY,
            period_date(F.expr("month + step"), frequency).alias("gap_start"),
            period_date(F.expr("next_month - step"), frequency).alias("gap_end"),
            F.expr("distance - 1 AS n_missing"),
        )
    )


def interpolate_gaps(tidy: DataFrame) -> DataFrame:
    """Return every period in each series' date range, with gaps linearly interpolated and flagged as ``filled``."""
    periods = _with_next_point(tidy).withColumn(
        "offset", F.expr("explode(sequence(0, distance - 1))")
    )
    return periods.select(
        "indicator",
        period_date(F.expr("month + offset * step"), F.col("frequency")).alias("date"),
        "frequency",
        F.expr(
            "if(offset = 0, value, value + (next_value - value) * offset / distance) AS value"
        ),
        F.expr("offset > 0 AS filled"),
    )
