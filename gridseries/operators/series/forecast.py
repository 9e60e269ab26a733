"""One-year forecasts from a robust trend, seasonal pattern and current level.

The model uses medians and window aggregates, so it needs no Python UDFs and is robust to outliers:

* growth is the median year-over-year change, damped when the history is short;
* each seasonal effect is the median deviation of that season's points from the centred one-year moving average;
* the level is an exponentially weighted mean of recent detrended, seasonally adjusted points, excluding outliers.

The model is fitted on a series' full history. Series that are almost always positive are modelled on a log scale, so
that growth and seasonality are multiplicative.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.functions.numbers import is_finite
from gridseries.functions.periods import period_date
from gridseries.operators.series.points import SERIES_KEY, get_series_points

_MIN_POINTS = 12
_MIN_POSITIVE_SHARE = 0.9
# A point counts towards the level if it is within this many median absolute changes of the last three points' median.
_OUTLIER_STEPS = 4

_MODEL_KEY = (*SERIES_KEY, "target_year")


def _build_training_points(tidy: DataFrame, target_years: Sequence[int]) -> DataFrame:
    """Replicate each eligible series per target year, with ``time`` in months from the start of that year.

    ``x`` is the value on the model's scale. It is null from the target year onwards to prevent data leakage.
    """
    model_window = Window.partitionBy(*_MODEL_KEY)
    replicated = get_series_points(tidy).withColumn(
        "target_year", F.explode(F.lit([*target_years]))
    )
    with_time = replicated.withColumn(
        "time", F.expr("month - 12 * target_year")
    ).filter("time < 12")
    with_stats = with_time.withColumns(
        {
            "n_earlier": F.expr("count_if(time < 0)").over(model_window),
            "n_last_year": F.expr("count_if(time BETWEEN -12 AND -1)").over(
                model_window
            ),
            "in_logs": F.expr("avg(if(time < 0, int(value > 0), NULL))").over(
                model_window
            )
            >= _MIN_POSITIVE_SHARE,
        }
    )
    eligible = with_stats.filter(f"n_earlier >= {_MIN_POINTS} AND n_last_year > 0")
    return eligible.withColumn(
        "x",
        F.expr(
            "CASE WHEN time >= 0 THEN NULL WHEN in_logs THEN ln(value) ELSE value END"
        ),
    )


def _decompose(points: DataFrame) -> DataFrame:
    """Add the monthly ``growth``, the seasonal ``effect``, the remaining ``level`` and each point's ``weight``."""
    window = Window.partitionBy(*_MODEL_KEY)
    by_time = window.orderBy("time")
    changes = points.withColumn(
        "annual_change", F.col("x") - F.first("x").over(by_time.rangeBetween(-12, -12))
    )
    with_growth = changes.withColumn(
        "growth", F.coalesce(F.median("annual_change").over(window) / 12, F.lit(0.0))
    )
    detrended = with_growth.withColumn("flat", F.expr("x - growth * time"))

    window_13m = by_time.rangeBetween(-6, 6)
    window_11m = by_time.rangeBetween(-5, 5)
    total, count = (
        agg("flat").over(window_13m) + agg("flat").over(window_11m)
        for agg in (F.sum, F.count)
    )
    deviations = detrended.withColumn(
        "swing", F.col("flat") - F.try_divide(total, count)
    )
    seasonal = deviations.withColumn(
        "effect",
        F.median("swing").over(Window.partitionBy(*_MODEL_KEY, F.month("date"))),
    )

    newest_first = window.orderBy(F.col("x").isNull(), F.desc("time"))
    levels = seasonal.withColumn("level", F.expr("flat - effect")).withColumns(
        {
            "age": F.row_number().over(newest_first),
            "move": F.abs(F.col("level") - F.lead("level").over(newest_first)),
        }
    )
    recent_level = F.median(F.expr("if(age <= 3, level, NULL)")).over(window)
    is_inlier = F.abs(F.col("level") - recent_level) <= _OUTLIER_STEPS * F.median(
        "move"
    ).over(window)
    return levels.withColumn("weight", F.when(is_inlier, F.pow(0.5, "age")))


def forecast_series(tidy: DataFrame, target_years: Sequence[int]) -> DataFrame:
    """Compute a ``forecast`` for every period of each target year, using only the points before that year.

    A series needs at least twelve earlier points, including one in the preceding year. ``actual`` is the period's
    observed value and ``year_before`` is the value one year earlier, where available.
    """
    models = (
        _decompose(_build_training_points(tidy, target_years))
        .groupBy(*_MODEL_KEY, "step", "in_logs", "growth")
        .agg(
            F.expr("try_divide(sum(weight * level), sum(weight)) AS level"),
            F.expr("count(annual_change) * step AS months_compared"),
            F.expr("max(time) FILTER (WHERE time < 0) AS last_time"),
            F.expr("collect_list((time, value)) FILTER (WHERE time >= -12) AS known"),
            F.expr(
                "collect_set((pmod(time, 12), effect)) FILTER (WHERE effect IS NOT NULL) AS effects"
            ),
        )
        .withColumns({name: F.map_from_entries(name) for name in ("known", "effects")})
    )
    damping = "months_compared / (months_compared + 12)"
    prediction_sql = f"level + growth * (last_time + {damping} * (time - last_time)) + coalesce(effects[time], 0)"
    forecast = F.expr(f"if(in_logs, exp({prediction_sql}), {prediction_sql})")
    return models.withColumn(
        "time", F.expr("explode(sequence(step - 1, 11, step))")
    ).select(
        "indicator",
        period_date(F.expr("12 * target_year + time"), F.col("frequency")).alias(
            "date"
        ),
        "frequency",
        F.when(is_finite(forecast), forecast)
        .otherwise(F.expr("known[last_time]"))
        .alias("forecast"),
        F.expr("known[time] AS actual"),
        F.expr("known[time - 12] AS year_before"),
    )


def backtest(forecasts: DataFrame) -> DataFrame:
    """Compare absolute forecast error with a seasonal naive baseline for each target year that has actuals."""
    errors = (
        forecasts.filter("actual IS NOT NULL AND year_before IS NOT NULL")
        .groupBy(*SERIES_KEY, F.year("date").alias("year"))
        .agg(
            F.expr("sum(abs(actual - forecast)) AS error"),
            F.expr("sum(abs(actual - year_before)) AS naive_error"),
        )
    )
    return (
        errors.filter("naive_error > 0")
        .groupBy("year")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("error").alias("forecast_error"),
            F.sum("naive_error").alias("repeat_last_year_error"),
            F.expr("percentile_approx(error / naive_error, 0.5) AS median_error_ratio"),
            F.expr("avg(int(error < naive_error)) AS share_better"),
        )
    )
