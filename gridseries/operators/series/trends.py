"""Linear trends. Time is measured in years since January 2000, so a slope is the change per year."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.operators.series.points import (
    SERIES_KEY,
    get_series_points,
    series_window,
)

# A fit has converged when no fitted value changes by more than this fraction of the Huber threshold.
_SETTLED = 1e-9
_MAX_REWEIGHTINGS = 5000


def _get_points_with_time(tidy: DataFrame) -> DataFrame:
    return get_series_points(tidy).withColumn(
        "time", F.expr("(month - 2000 * 12) / 12")
    )


def fit_linear_trend(tidy: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line to each series and compute its ``r_squared``, which is null for a constant series."""
    varies = "min(value) < max(value)"
    fits = (
        _get_points_with_time(tidy)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.expr(f"if({varies}, regr_slope(value, time), 0) AS slope"),
            F.expr(
                f"if({varies}, regr_intercept(value, time), min(value)) AS intercept"
            ),
            F.expr(
                f"if({varies}, try_divide(pow(covar_pop(value, time), 2), var_pop(value) * var_pop(time)), NULL)"
            ).alias("r_squared"),
        )
    )
    return fits.filter(F.col("n_points") >= min_points)


def robust_trend(tidy: DataFrame, min_points: int = 8) -> DataFrame:
    """Fit a line to each series by minimising the Huber ``loss``, which is robust to outliers and data entry errors.

    The threshold is twice the median absolute residual of the least-squares fit. Series that are already linear have
    a near-zero threshold and are excluded. The fit starts from the least-squares line and adds a correction fitted to
    its residuals.
    """
    least_squares = {
        "slope": F.regr_slope("value", "time").over(series_window()),
        "intercept": F.regr_intercept("value", "time").over(series_window()),
    }
    fitted_points = _get_points_with_time(tidy).withColumns(least_squares)
    series = (
        fitted_points.withColumn("residual", F.expr("value - intercept - slope * time"))
        .groupBy(*SERIES_KEY, "slope", "intercept")
        .agg(
            F.count("*").alias("n_points"),
            F.expr("2 * median(abs(residual)) AS threshold"),
            F.expr("max(abs(value)) AS largest"),
            F.expr("sort_array(collect_list((time, residual))) AS points"),
        )
        .filter(f"n_points >= {min_points} AND threshold > 1e-9 * largest")
    )
    huber_udf = F.arrow_udf(
        _fit_huber_lines, "slope double, intercept double, loss double"
    )
    return series.withColumn(
        "correction", huber_udf("points.time", "points.residual", "threshold")
    ).selectExpr(
        *SERIES_KEY,
        "n_points",
        "slope + correction.slope AS slope",
        "intercept + correction.intercept AS intercept",
        "correction.loss AS loss",
    )


def _fit_huber_lines(
    times: pa.Array, values: pa.Array, thresholds: pa.Array
) -> pa.Array:
    """Fit a batch of series with vectorised iteratively reweighted least squares, skipping each once it converges."""
    n_series = len(thresholds)
    series_ids = np.repeat(np.arange(n_series), times.value_lengths().to_numpy())
    points = (
        series_ids,
        times.flatten().to_numpy(),
        values.flatten().to_numpy(),
        thresholds.to_numpy()[series_ids],
    )
    slope = np.zeros(n_series)
    intercept = np.zeros(n_series)

    ids, time, value, threshold = points
    for _ in range(_MAX_REWEIGHTINGS):
        if not len(ids):
            break
        residual = value - intercept[ids] - slope[ids] * time
        weight = threshold / np.maximum(np.abs(residual), threshold)
        weight /= np.bincount(ids, weight)[ids]
        mean_time, mean_residual = (
            np.bincount(ids, weight * column)[ids] for column in (time, residual)
        )
        centred = time - mean_time
        slope_delta = (
            np.bincount(ids, weight * centred * residual)[ids]
            / np.bincount(ids, weight * centred**2)[ids]
        )
        # All points of a series have the same update, and indexed assignment applies it only once.
        slope[ids] += slope_delta
        intercept[ids] += mean_residual - slope_delta * mean_time
        unconverged = (
            np.bincount(
                ids,
                np.abs(mean_residual + slope_delta * centred) > _SETTLED * threshold,
            )[ids]
            > 0
        )
        ids, time, value, threshold = (
            column[unconverged] for column in (ids, time, value, threshold)
        )
    if len(ids):
        raise ArithmeticError(
            f"A robust line has not settled after {_MAX_REWEIGHTINGS} reweightings"
        )

    ids, time, value, threshold = points
    abs_residual = np.abs(value - intercept[ids] - slope[ids] * time)
    clipped = np.minimum(abs_residual, threshold)
    loss = np.bincount(ids, clipped * (abs_residual - clipped / 2), n_series)
    return pa.StructArray.from_arrays(
        [slope, intercept, loss], ["slope", "intercept", "loss"]
    )
