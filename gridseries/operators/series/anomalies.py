"""Time series anomaly detection: point outliers and persistent level shifts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators.series.points import (
    SERIES_KEY,
    repartition_by_series,
    has_previous_period,
    ordered_series_window,
    month_range_window,
    season_window,
    get_series_points,
    series_window,
    lag_one_year,
)
from gridseries.storage.workspace import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745

# A shift is persistent if at least this fraction of it remains when measured from a year before and to a year after.
_MIN_PERSISTENCE_RATIO = 0.75

# A shift is shared if the median shift across at least _MIN_PEERS series of the same frequency is in the same
# direction and at least _COMMON_SHIFT_FRACTION of its size.
_MIN_PEERS = 10
_COMMON_SHIFT_FRACTION = 0.15


def anomaly_report(
    tidy_df: DataFrame, min_score: float = 3.5, min_changes: int = 8
) -> DataFrame:
    """Return points whose year-over-year change is an outlier within their series, using the modified z-score."""
    window = series_window()
    yoy_df = (
        get_series_points(tidy_df)
        .withColumn("change", F.col("value") - lag_one_year("value"))
        .dropna(subset="change")
    )
    centred_df = yoy_df.withColumns(
        {
            "deviation": F.col("change") - F.median("change").over(window),
            "n_changes": F.count("*").over(window),
        }
    )
    score = F.try_divide(
        _NORMAL_MAD * F.col("deviation"), F.median(F.abs("deviation")).over(window)
    )
    scored_df = centred_df.filter(F.col("n_changes") >= min_changes).withColumn(
        "score", score
    )
    return scored_df.filter(F.abs("score") > min_score).select(
        "indicator", "date", "value", "change", "score"
    )


def _with_adjusted_levels(tidy_df: DataFrame) -> DataFrame:
    """Add ``level``, the detrended and seasonally adjusted log magnitude, and ``surprise``, its first difference.

    Zeros are dropped because they are scale-invariant and have no log level; the points on either side are compared.
    """
    ordered_window = ordered_series_window()
    by_series = series_window()
    by_season = season_window()
    log_magnitude = F.log(F.abs("value"))
    log_diff = F.when(
        has_previous_period(), log_magnitude - F.lag(log_magnitude).over(ordered_window)
    )
    points_df = repartition_by_series(
        get_series_points(tidy_df, ["value", "unit"]).filter("value != 0"),
        tidy_df.count(),
    )
    changes_df = points_df.withColumn("change", log_diff)
    # Store each season's median change only on its first row, so a sum over the series counts it once.
    seasonal_df = changes_df.withColumns(
        {
            "usual": F.when(
                F.col("month") == F.min("month").over(by_season),
                F.median("change").over(by_season),
            ),
            "n_changes": F.count("change").over(by_season),
        }
    )
    annual_trend = (F.year("date") - 2000) * F.sum("usual").over(by_series)
    ytd_change = F.sum("usual").over(by_series.orderBy(F.month("date")))
    # With fewer than three changes in a season, the median could absorb the shift being detected.
    baseline = F.when(
        F.min("n_changes").over(by_series) >= 3, annual_trend + ytd_change
    ).otherwise(0)
    levels_df = seasonal_df.withColumn("level", log_magnitude - baseline)
    return levels_df.withColumn(
        "surprise", F.col("level") - F.lag("level").over(ordered_window)
    )


def _with_surrounding_levels(levels_df: DataFrame) -> DataFrame:
    """Add the levels immediately ``before`` and ``after`` each point's step, and one year before and after it."""
    ordered_window = ordered_series_window()

    def get_median_level(offset: int) -> Column:
        """Return the median of three consecutive levels, which is robust to a single spike; null if any is missing."""
        sorted_levels = F.sort_array(F.slice("nearby", offset + 4, 3))
        return F.when(sorted_levels[0].isNotNull(), sorted_levels[1])

    nearby_levels = F.array(
        *(F.lead("level", offset).over(ordered_window) for offset in range(-3, 3))
    )
    short_term_cols = {
        "before": F.coalesce(get_median_level(-3), F.lag("level").over(ordered_window)),
        "around": get_median_level(-1),
        "after": F.coalesce(get_median_level(0), "level"),
        "near_an_end": F.exists("nearby", F.isnull),
        "month_before": F.lag("month").over(ordered_window),
        "value_before": F.lag("value").over(ordered_window),
        "unit_before": F.last("unit", ignorenulls=True).over(
            ordered_window.rowsBetween(-3, -1)
        ),
        "unit_after": F.first("unit", ignorenulls=True).over(
            ordered_window.rowsBetween(0, 2)
        ),
    }
    long_term_cols = {
        "year_before": F.coalesce(
            F.first("around", ignorenulls=True).over(month_range_window(-12, -1)),
            "before",
        ),
        "year_after": F.coalesce(
            F.last("around", ignorenulls=True).over(month_range_window(0, 12)), "after"
        ),
    }
    return (
        levels_df.withColumn("nearby", nearby_levels)
        .withColumns(short_term_cols)
        .withColumns(long_term_cols)
    )


def level_steps(tidy_df: DataFrame) -> DataFrame:
    """Return each point with the ``shift`` in log level across it, its surrounding levels and its series' ``noise``."""
    noise = F.median(F.abs("surprise")).over(series_window()) / _NORMAL_MAD
    return _with_surrounding_levels(_with_adjusted_levels(tidy_df)).withColumns(
        {"shift": F.expr("after - before"), "noise": noise}
    )


def detect_level_shifts(
    tidy_df: DataFrame, min_ratio: float = 1.2, min_score: float = 5.0
) -> DataFrame:
    """Detect structural breaks in each series' absolute values and compute factors to chain-link the segments.

    A break is a step between two periods that, after trend and seasonal adjustment, is at least a factor of
    ``min_ratio`` in either direction, is at least ``min_score`` times the series' noise, and persists a year later.
    Transient spikes and dips are excluded. Within three points of either end of a series, breaks are otherwise
    indistinguishable from spikes, so the unit must also change and the factor must be a power of ten.

    ``cause`` is ``unit`` if the unit changes or the factor is close to a power of ten, to which it is then rounded. It
    is ``shared`` if peer series move in the same direction at the same time, as in a recession, and ``base`` otherwise.
    Multiply values before ``break_date`` by ``link_factor`` to rescale them to the post-break level. Multiply the
    segment ending at the break by ``chain_factor`` to adjust for all unit or base changes from that break onwards.
    """
    exponent = "rint(shift / ln(10))"
    is_power_of_ten = f"{exponent} != 0 AND abs(shift - {exponent} * ln(10)) < least(greatest(0.3, 3 * noise), 0.7)"
    is_large = f"abs(shift) >= greatest({math.log(min_ratio)}, {min_score} * noise)"
    # Adjacent points show the same shift. The change point starts at the old level and accounts for most of the shift.
    is_change_point = "try_divide(surprise, shift) > 0.5 AND abs(level - surprise - before) <= abs(shift) / 2"
    is_persistent = f"""NOT near_an_end AND try_divide(year_after - before, shift) >= {_MIN_PERSISTENCE_RATIO}
                     AND try_divide(after - year_before, shift) >= {_MIN_PERSISTENCE_RATIO}"""
    is_break = f"{is_change_point} AND ({is_large} AND {is_persistent} OR unit_before != unit_after AND {is_power_of_ten})"
    break_struct = f"""(month_before, value_before, value AS value_after, unit_before, unit_after,
                 {is_power_of_ten} OR unit_before != unit_after AS new_unit,
                 if({is_power_of_ten}, pow(10, {exponent}), exp(shift)) AS link_factor)"""
    steps_df = level_steps(tidy_df).withColumn(
        "found", F.expr(f"if({is_break}, {break_struct}, NULL)")
    )
    steps_df = materialize(
        steps_df.select(*SERIES_KEY, "date", "month", "shift", "found")
    )

    period_key = ["frequency", "month"]
    peers_df = steps_df.groupBy(*period_key).agg(
        F.percentile_approx("shift", 0.5).alias("typical"), F.count("shift").alias("n")
    )
    # After a gap, the break may have happened in any of the missing periods.
    candidate_months = F.expr("explode(sequence(found.month_before + 1, month))")
    joined_df = (
        steps_df.filter("found IS NOT NULL")
        .withColumn("month", candidate_months)
        .join(peers_df, period_key)
    )
    cause = f"""CASE WHEN found.new_unit THEN 'unit'
                     WHEN bool_or(n >= {_MIN_PEERS} AND typical / shift >= {_COMMON_SHIFT_FRACTION}) THEN 'shared'
                     ELSE 'base' END AS cause"""
    breaks_df = joined_df.groupBy(*SERIES_KEY, "date", "found").agg(F.expr(cause))
    reverse_window = series_window().orderBy(F.desc("date"))
    return breaks_df.select(
        *SERIES_KEY,
        F.col("date").alias("break_date"),
        *(
            f"found.{name}"
            for name in ("value_before", "value_after", "unit_before", "unit_after")
        ),
        "cause",
        "found.link_factor",
        F.product(F.expr("if(cause = 'shared', 1, found.link_factor)"))
        .over(reverse_window)
        .alias("chain_factor"),
    )


def link_segments(tidy_df: DataFrame, shifts_df: DataFrame) -> DataFrame:
    """Return each point with a ``linked_value`` rescaled to its series' latest level using the accepted shifts."""
    factors_df = shifts_df.selectExpr(*SERIES_KEY, "break_date AS date", "link_factor")
    later_points_window = (
        series_window()
        .orderBy(F.desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.coalesce(F.product("link_factor").over(later_points_window), F.lit(1.0))
    joined_df = get_series_points(tidy_df).join(
        factors_df, [*SERIES_KEY, "date"], "left"
    )
    points_df = repartition_by_series(joined_df, tidy_df.count()).withColumn(
        "factor", factor
    )
    return points_df.selectExpr(
        "indicator",
        "date",
        "frequency",
        "value",
        "factor",
        "value * factor AS linked_value",
    )
