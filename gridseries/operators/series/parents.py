"""Compare each series with its parent total: correlation and contribution to growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators.series.points import get_series_points, lag_one_year
from gridseries.operators.skew import add_group_aggregates
from gridseries.storage.workspace import materialize


def _get_parent_links(dictionary: DataFrame) -> DataFrame:
    return dictionary.filter("parent_indicator IS NOT NULL").select(
        "indicator", "parent_indicator"
    )


def _compute_quarterly_yoy_changes(tidy: DataFrame) -> DataFrame:
    """Compute the year-over-year ``change`` in each indicator's mean value per calendar ``quarter``."""
    points = get_series_points(tidy).repartition("indicator")
    # The mean of equal values can be off by a rounding error, which would make a constant series seem to vary.
    level = F.expr("if(min(value) = max(value), min(value), avg(value)) AS level")
    levels = points.groupBy("indicator", F.expr("floor(month / 3) AS quarter")).agg(
        level
    )
    prior_year_window = (
        Window.partitionBy("indicator").orderBy("quarter").rangeBetween(-4, -4)
    )
    change = F.col("level") - F.first("level").over(prior_year_window)
    return levels.select("indicator", "quarter", change.alias("change")).dropna(
        subset="change"
    )


def compute_parent_correlations(
    tidy: DataFrame, dictionary: DataFrame, min_quarters: int = 8
) -> DataFrame:
    """Correlate each indicator's year-over-year changes with its parent's, over the quarters where both have one.

    Monthly series are averaged per quarter first. The correlation is null if either side is constant.
    """
    changes = materialize(_compute_quarterly_yoy_changes(tidy))
    parents = changes.toDF("parent_indicator", "quarter", "parent")
    joined = changes.join(_get_parent_links(dictionary), "indicator").join(
        parents, ["parent_indicator", "quarter"]
    )
    correlation = """CASE WHEN min(change) < max(change) AND min(parent) < max(parent)
        THEN try_divide(covar_pop(change, parent), stddev_pop(change) * stddev_pop(parent)) END AS correlation"""
    pairs = joined.groupBy("indicator", "parent_indicator").agg(
        F.count("*").alias("n_quarters"), F.expr(correlation)
    )
    return pairs.filter(F.col("n_quarters") >= min_quarters)


def compute_growth_contributions(tidy: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute each direct component's contribution to its parent's year-over-year growth, in percentage points.

    ``parent_pct`` is that growth, and ``unexplained`` is the residual after subtracting all components with data on
    that date. A parent whose prior-year value is 0 has no growth rate and produces no rows.
    """
    points = get_series_points(tidy, by_indicator=True)
    points = points.withColumn("earlier", lag_one_year("value")).filter(
        "earlier IS NOT NULL"
    )
    # An indicator can be both a component of its parent and the total of its own components.
    links = _get_parent_links(dictionary)
    totals = links.selectExpr(
        "parent_indicator AS indicator", "parent_indicator", "true AS is_total"
    ).distinct()
    roles = links.withColumn("is_total", F.lit(False)).union(totals)
    key = ["parent_indicator", "date"]
    changes = points.join(roles, "indicator").selectExpr(
        "indicator",
        "is_total",
        *key,
        "value - earlier AS change",
        "if(is_total, abs(earlier), NULL) AS own_base"
    )
    with_aggregates = add_group_aggregates(
        materialize(changes),
        key,
        order_by="indicator",
        explained=F.expr("sum(if(is_total, NULL, change))"),
        parent_change=F.expr("max(if(is_total, change, NULL))"),
        base=F.max("own_base"),
    )
    return with_aggregates.filter("NOT is_total AND base != 0").selectExpr(
        "indicator",
        "date",
        "parent_indicator",
        "100 * change / base AS contribution",
        "100 * parent_change / base AS parent_pct",
        "100 * (parent_change - explained) / base AS unexplained",
    )
