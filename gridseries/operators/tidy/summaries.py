"""Descriptive statistics of a tidy table, for use in dashboards. Null and NaN values are ignored."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import is_finite, round_half_even
from gridseries.operators.ordered import number_rows, with_running_total
from gridseries.operators.tidy.rows import add_year, replace_nan_with_null
from gridseries.schemas import FIGURE_KEY, TIDY_COLUMNS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Search for exact quantiles within this relative rank margin of their estimates: ten times the sketch's error bound.
_SKETCH_ACCURACY = 10_000
_BRACKET_RANK_MARGIN = 10 / _SKETCH_ACCURACY

# Distinct counts are exact up to 2**14 values and have a standard error of 0.8 percent above that.
_DISTINCT_SKETCH_BITS = 14


def annual_mean(tidy: DataFrame) -> DataFrame:
    """Compute the unweighted mean per calendar year and indicator, including duplicate rows and incomplete years."""
    with_year = add_year(
        replace_nan_with_null(tidy.filter("date IS NOT NULL AND indicator IS NOT NULL"))
    )
    return with_year.groupBy("year", "indicator").agg(F.avg("value").alias("value"))


def compute_indicator_stats(tidy: DataFrame) -> DataFrame:
    """Compute each indicator's mean, sample standard deviation, min and max (to two decimals) and value count."""
    agg_funcs = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    rounded_aggs = (
        round_half_even(agg_func("value")).alias(name)
        for name, agg_func in agg_funcs.items()
    )
    filtered = replace_nan_with_null(tidy).filter("indicator IS NOT NULL")
    return filtered.groupBy("indicator").agg(
        *rounded_aggs, F.count("value").alias("count")
    )


def compare_indicators(tidy: DataFrame) -> DataFrame:
    """Return ``compute_indicator_stats`` with each indicator's ``position`` by rounded mean, ascending."""
    return number_rows(
        compute_indicator_stats(tidy), [F.asc_nulls_last("mean"), "indicator"]
    )


def _coverage_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    ]


def overview(tidy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row, value and indicator counts and the date range, for the whole table or per group."""
    count_exprs = [
        F.count("value").alias("n_values"),
        F.count_distinct("indicator").alias("n_indicators"),
    ]
    summary = (
        replace_nan_with_null(tidy)
        .groupBy(*by)
        .agg(*_coverage_aggregates(), *count_exprs)
    )
    return summary.select(
        *by, "n_rows", "n_values", "n_indicators", "min_date", "max_date"
    )


def compute_indicator_coverage(tidy: DataFrame) -> DataFrame:
    """Compute the row count and date range of each indicator."""
    return (
        tidy.filter("indicator IS NOT NULL")
        .groupBy("indicator")
        .agg(*_coverage_aggregates())
    )


def build_indicator_catalog(tidy: DataFrame) -> DataFrame:
    """Return indicator coverage, numbered by first appearance in ``position`` and by name in ``name_position``."""
    filtered = tidy.filter("indicator IS NOT NULL")
    coverage = filtered.groupBy("indicator").agg(
        F.min("row_id").alias("first_row_id"), *_coverage_aggregates()
    )
    numbered = number_rows(
        number_rows(coverage, ["first_row_id"]), ["indicator"], "name_position"
    )
    return numbered.select(
        "indicator", "position", "name_position", "n_rows", "min_date", "max_date"
    )


def column_profile(tidy: DataFrame) -> DataFrame:
    """Return the name, data type and non-null count of each tidy column and the derived year."""
    df = add_year(replace_nan_with_null(tidy.select(*TIDY_COLUMNS)))
    structs_sql = ", ".join(
        f"({position} AS position, '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS non_null)"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    profile = df.selectExpr(f"array({structs_sql}) AS columns", "count(*) AS n_rows")
    return profile.selectExpr("inline(columns)", "n_rows")


def describe_values(tidy: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles across all values.

    Spark's exact ``percentile`` holds every distinct value in one task. To avoid that, a first scan brackets each
    quartile with a sketch, and a second ranks only the values within the brackets, in parallel.
    """
    values = replace_nan_with_null(tidy.select("value")).dropna()
    edge_quantiles = [
        quantile + sign * _BRACKET_RANK_MARGIN
        for quantile in QUARTILES.values()
        for sign in (-1, 1)
    ]
    summary = values.agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", edge_quantiles, _SKETCH_ACCURACY).alias("edges"),
    ).first()

    # On small inputs a bracket may not span both values needed to interpolate a quartile, so rank all values.
    value_to_rank = (
        _snap_to_brackets(summary.edges)
        if summary.n > _SKETCH_ACCURACY
        else F.col("value")
    )
    ranked = with_running_total(
        values.groupBy(value_to_rank.alias("value")).count(),
        ["value"],
        "count",
        "n_up_to",
    )
    stat_literals = {
        name: F.lit(summary[name]).cast("double").alias(name)
        for name in ("mean", "std", "min", "max")
    }
    return ranked.agg(
        F.lit(summary.n).cast("bigint").alias("count"),
        stat_literals["mean"],
        stat_literals["std"],
        stat_literals["min"],
        *(
            _interpolate_at_position(quantile * (summary.n - 1)).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        stat_literals["max"],
    )


def _snap_to_brackets(edges: Sequence[float]) -> Column:
    """Clamp each value outside the brackets to an adjacent edge, preserving the ranks within each bracket."""
    value = F.col("value")
    clamp_exprs = (
        F.when(value <= high, F.greatest(value, F.lit(low)))
        for low, high in zip(edges[::2], edges[1::2])
    )
    return F.coalesce(*clamp_exprs, F.lit(edges[-1]))


def _interpolate_at_position(position: float) -> Column:
    """Build an aggregate expression for the linearly interpolated value at a 0-based position in sorted order."""
    rank = math.floor(position)
    lower, upper = (
        F.expr(f"min(value) FILTER (WHERE n_up_to > {rank + offset})")
        for offset in (0, 1)
    )
    weight = position - rank
    return (
        F.when(lower != upper, (1 - weight) * lower + weight * upper).otherwise(lower)
        if weight
        else lower
    )


def approx_quartiles(
    tidy: DataFrame, by: Sequence[str] = ("unit",), rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles of the finite values per group, in one scan."""
    quartiles = F.percentile_approx(
        "value", [*QUARTILES.values()], math.ceil(2 / rank_error)
    )
    stats = (
        tidy.filter(is_finite(F.col("value")))
        .groupBy(*by)
        .agg(
            F.count("*").alias("count"),
            F.min("value").alias("min"),
            quartiles.alias("at"),
            F.max("value").alias("max"),
        )
    )
    return stats.selectExpr(
        *by,
        "count",
        "min",
        *(f"at[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        "max",
    )


def approx_distinct_keys(tidy: DataFrame) -> DataFrame:
    """Count rows and estimate distinct indicators and figure keys per year, plus a grand total with a null ``year``.

    The table is scanned once and only fixed-size sketches are shuffled. The grand total merges the yearly sketches.
    """
    metric_columns = {"n_indicators": ["indicator"], "n_keys": FIGURE_KEY}
    sketches = (
        F.theta_sketch_agg(F.xxhash64(*cols), _DISTINCT_SKETCH_BITS).alias(name)
        for name, cols in metric_columns.items()
    )
    yearly = (
        add_year(tidy.dropna(subset=FIGURE_KEY))
        .groupBy("year")
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    # A union trims a sketch to its nominal size, which makes the estimate independent of row order.
    total_exprs = [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(
            F.theta_sketch_estimate(
                F.theta_union_agg(name, _DISTINCT_SKETCH_BITS)
            ).alias(name)
            for name in metric_columns
        ),
    ]
    return (
        yearly.groupBy("year")
        .agg(*total_exprs)
        .unionByName(yearly.agg(*total_exprs), allowMissingColumns=True)
    )
