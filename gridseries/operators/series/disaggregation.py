"""Disaggregate quarterly values into monthly values using Denton's method without an indicator series."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.periods import QUARTERLY
from gridseries.operators.series.points import (
    SERIES_KEY,
    ordered_series_window,
    get_series_points,
)

# The difference between consecutive quarterly sums is the sum of five monthly differences, weighted 1, 2, 3, 2, 1.
# These tridiagonal matrix entries are the dot products of those weights with themselves and with the weights of the
# next quarterly difference.
_DIAGONAL, _NEIGHBOUR = 19, 4


def _solve_lagrange_multipliers(values: list[float]) -> list[float]:
    """Solve for the Lagrange multiplier at each quarter boundary with the Thomas algorithm. Both endpoints are 0."""
    upper_coeffs, multipliers = [0.0], [0.0]
    for previous, current in itertools.pairwise(values):
        pivot = _DIAGONAL - _NEIGHBOUR * upper_coeffs[-1]
        upper_coeffs.append(_NEIGHBOUR / pivot)
        multipliers.append(
            (3 * (current - previous) - _NEIGHBOUR * multipliers[-1]) / pivot
        )
    multipliers.append(0.0)
    for boundary in range(len(values) - 1, 0, -1):
        multipliers[boundary] -= upper_coeffs[boundary] * multipliers[boundary + 1]
    return multipliers


def disaggregate_quarters(tidy: DataFrame) -> DataFrame:
    """Split each quarterly point into three monthly values whose mean equals the quarterly value.

    Within a run of consecutive quarters, the values minimise the sum of squared month-over-month differences. Gaps
    split runs, so an isolated quarter repeats its value. Run length is bounded by the date range, and each run is
    solved in linear time.
    """

    @F.arrow_udf("array<double>")
    def solve_multipliers(runs: pa.Array) -> pa.Array:
        return pa.array(
            map(_solve_lagrange_multipliers, runs.to_pylist()), pa.list_(pa.float64())
        )

    points = get_series_points(tidy.filter(F.col("frequency") == QUARTERLY))
    with_run_id = points.withColumn(
        "run", F.col("month") - 3 * F.row_number().over(ordered_series_window())
    )
    runs = with_run_id.groupBy(*SERIES_KEY, "run").agg(
        F.expr("sort_array(collect_list((date, value))) AS points")
    )
    quarters = runs.withColumn("at", solve_multipliers("points.value")).selectExpr(
        "indicator",
        "inline(transform(points, (p, i) -> (p.date, p.value AS quarter_value, at[i] AS before, at[i + 1] AS after)))",
    )
    offsets = "array(-5 * before - 4 * after, before - after, 4 * before + 5 * after)"
    return quarters.selectExpr(
        "*", f"posexplode({offsets}) AS (month, offset)"
    ).selectExpr(
        "indicator",
        "add_months(trunc(date, 'quarter'), month) AS date",
        "quarter_value",
        "quarter_value + offset / 3 AS value",
    )
