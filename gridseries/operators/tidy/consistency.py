"""Validate a tidy table against its data dictionary, and reconcile deliveries with the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import exceeds_tolerance, is_finite
from gridseries.functions.periods import (
    MONTHLY,
    QUARTERLY,
    infer_frequency,
    month_index,
)
from gridseries.operators.skew import skew_join_aggregates
from gridseries.operators.tidy.rows import deduplicate_figures, filter_valid_rows
from gridseries.schemas import FIGURE_KEY

_DICTIONARY_FIELDS = ("source", "unit", "frequency")


def add_rule_violations(tidy: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of the validation rules that each row fails. It is empty for valid rows."""
    entries = dictionary.select(
        "indicator", F.struct(*_DICTIONARY_FIELDS).alias("entry")
    )
    date = F.col("date")
    frequency = F.col("entry.frequency")
    rules = {
        "missing_date": date.isNull(),
        "missing_value": ~is_finite(F.col("value")),
        "unknown_indicator": F.col("entry").isNull(),
        **{
            f"wrong_{field}": F.expr(
                f"entry.{field} IS NOT NULL AND NOT {field} <=> entry.{field}"
            )
            for field in _DICTIONARY_FIELDS
        },
        "off_period": (
            date.isNotNull()
            & frequency.isin(MONTHLY, QUARTERLY)
            & ~infer_frequency(date).eqNullSafe(frequency)
        ),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return tidy.join(entries, "indicator", "left").select(
        *tidy.columns, violations.alias("broken_rules")
    )


def compute_series_freshness(tidy: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute how many months each active series lags behind the freshest series of the same frequency."""
    dates = filter_valid_rows(tidy).select("indicator", "date").distinct()
    coverage = dates.groupBy("indicator").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_dates"),
    )
    active_series = dictionary.filter("replaced_by IS NULL").select(
        "indicator", "frequency"
    )
    active_coverage = active_series.join(coverage, "indicator", "left").withColumn(
        "last_month", month_index(F.col("last_date"))
    )
    latest_by_frequency = active_coverage.groupBy("frequency").agg(
        F.max("last_month").alias("freshest_month")
    )
    return skew_join_aggregates(
        active_coverage, latest_by_frequency, ["frequency"]
    ).selectExpr(
        "indicator",
        "first_date",
        "last_date",
        "coalesce(n_dates, 0) AS n_dates",
        "freshest_month - last_month AS months_behind",
        """CASE WHEN last_month IS NULL THEN 'no_data'
                WHEN last_month = freshest_month THEN 'current'
                ELSE 'stale' END AS status""",
    )


def check_component_sums(
    tidy: DataFrame, dictionary: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare each reported total with the sum of its direct components on the same date."""
    figures = deduplicate_figures(tidy)
    parent_links = dictionary.filter("parent_indicator IS NOT NULL").select(
        "indicator", "parent_indicator"
    )
    parent_col = F.col("parent_indicator").alias("indicator")
    component_counts = parent_links.groupBy(parent_col).agg(
        F.count("*").alias("n_components")
    )
    component_sums = (
        figures.join(parent_links, "indicator")
        .groupBy(parent_col, "date")
        .agg(F.sum("value").alias("component_sum"), F.count("*").alias("n_reporting"))
    )
    totals = figures.withColumnRenamed("value", "total").join(
        component_sums, ["indicator", "date"], "left"
    )
    status = (
        F.when(F.expr("n_reporting < n_components"), "incomplete")
        .when(
            exceeds_tolerance(F.col("total"), F.col("component_sum"), tolerance),
            "mismatch",
        )
        .otherwise("ok")
    )
    return (
        totals.join(component_counts, "indicator")
        .fillna({"n_reporting": 0})
        .select(
            "indicator",
            "date",
            "total",
            "component_sum",
            "n_components",
            "n_reporting",
            status.alias("status"),
        )
    )


def reconcile_deliveries(
    files: DataFrame, delivered: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count each file's delivered rows that are invalid, new, unchanged or changed relative to ``stored``."""
    stored_figures = deduplicate_figures(stored).withColumnRenamed(
        "value", "stored_value"
    )
    classified = skew_join_aggregates(
        delivered, stored_figures, FIGURE_KEY, "left"
    ).selectExpr(
        "path",
        """CASE WHEN date IS NULL OR indicator IS NULL OR value IS NULL THEN 'unusable'
                WHEN stored_value IS NULL THEN 'new'
                WHEN value = stored_value THEN 'same'
                ELSE 'different' END AS class""",
    )
    count_exprs = (
        F.expr(f"count_if(class = '{name}') AS n_{name}")
        for name in ("unusable", "new", "same", "different")
    )
    return (
        classified.unionByName(files.select("path"), allowMissingColumns=True)
        .groupBy("path")
        .agg(*count_exprs)
    )
