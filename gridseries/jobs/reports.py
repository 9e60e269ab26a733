"""Reports on a tidy table: duplicates, quality metrics, validation and dashboard tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.operators.tidy import quality, summaries
from gridseries.operators.tidy.consistency import add_rule_violations
from gridseries.operators.tidy.rows import get_first_rows, sort_series, add_year
from gridseries.schemas import FIGURE_KEY, TIDY_COLUMNS
from gridseries.session import run_concurrently
from gridseries.storage.sinks import sink_csv, sink_parquet, sink_text
from gridseries.storage.workspace import materialize

DUPLICATES_CSV = "duplicates_csv"
DUPLICATE_TOTALS = "duplicate_totals"
DUPLICATES_PER_INDICATOR = "duplicates_per_indicator"
FIRST_CONFLICTS = "first_conflicts"
DUPLICATE_OUTPUTS = (
    DUPLICATES_CSV,
    DUPLICATE_TOTALS,
    DUPLICATES_PER_INDICATOR,
    FIRST_CONFLICTS,
)

QUALITY_METRICS = "quality_metrics"
QUALITY_MARKDOWN = "quality.md"
QUALITY_OUTPUTS = (QUALITY_METRICS, QUALITY_MARKDOWN)


def write_duplicate_audit(
    tidy: DataFrame, out_dir: str, max_conflicts: int = 20
) -> DataFrame:
    """Write the sorted rows with duplicate keys, their totals, their counts per indicator and the first conflicts."""
    duplicate_rows = quality.duplicate_rows(tidy.select(*TIDY_COLUMNS))
    # A sort sends equal keys to one partition. A unique tie-breaker spreads a skewed key across partitions.
    with_ids = materialize(
        duplicate_rows.withColumn("copy", F.monotonically_increasing_id())
    )
    sorted_duplicates = sort_series(with_ids, tie_breakers=["value", "copy"]).drop(
        "copy"
    )
    duplicates = with_ids.drop("copy")
    conflicts = quality.find_conflicting_duplicates(duplicates)
    totals = duplicates.agg(
        F.count("*").alias("duplicate_rows"),
        conflicts.agg(F.count("*")).scalar().alias("conflicting_keys"),
    )

    def write_ranking() -> None:
        ranking = quality.duplicates_per_indicator(duplicates)
        sink_parquet(
            ranking.orderBy("position"), f"{out_dir}/{DUPLICATES_PER_INDICATOR}"
        )

    run_concurrently(
        tidy.sparkSession,
        write_ranking,
        lambda: sink_csv(sorted_duplicates, f"{out_dir}/{DUPLICATES_CSV}"),
        lambda: sink_parquet(totals, f"{out_dir}/{DUPLICATE_TOTALS}"),
        lambda: sink_parquet(
            conflicts.orderBy(*FIGURE_KEY).limit(max_conflicts),
            f"{out_dir}/{FIRST_CONFLICTS}",
        ),
    )
    return duplicates


def write_quality_report(tidy: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven quality metrics as a table and as a Markdown list. A bad metric does not fail the job."""
    metrics = sink_parquet(
        quality.quality_metrics(tidy), f"{out_dir}/{QUALITY_METRICS}"
    )
    lines = [row.line for row in sorted(quality.format_report_lines(metrics).collect())]
    sink_text(
        tidy.sparkSession,
        "\n".join(["# Quality report", "", *lines, ""]),
        f"{out_dir}/{QUALITY_MARKDOWN}",
    )
    return metrics


def write_dashboard_tables(tidy: DataFrame, out_dir: str) -> DataFrame:
    """Write the overview tables and the data for both charts. Return annual means joined with indicator statistics."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return sink_parquet(df, f"{out_dir}/{name}")

    annual_means, comparison, *_ = run_concurrently(
        tidy.sparkSession,
        lambda: write_table(
            "annual_means", sort_series(summaries.annual_mean(tidy), "year")
        ),
        lambda: write_table(
            "indicator_comparison",
            summaries.compare_indicators(tidy).orderBy("position"),
        ),
        lambda: write_table("value_statistics", summaries.describe_values(tidy)),
        lambda: write_table("column_profile", summaries.column_profile(tidy)),
        lambda: write_table("overview", summaries.overview(tidy)),
        lambda: write_table(
            "rows_per_indicator",
            summaries.compute_indicator_coverage(tidy).orderBy("indicator"),
        ),
    )
    means = annual_means.selectExpr("indicator", "year", "value AS annual_mean")
    return means.join(comparison.drop("position"), "indicator")


def write_ordered_dashboard(observations: DataFrame, out_dir: str) -> DataFrame:
    """Write the dashboard tables, a ten-row preview and an indicator catalog ordered by first appearance.

    Return every row with its ``row_id`` as ``position``, its year, and its indicator's position and row count.
    """

    def write_catalog() -> DataFrame:
        return sink_parquet(
            summaries.build_indicator_catalog(observations).orderBy("position"),
            f"{out_dir}/indicators",
        )

    preview = get_first_rows(observations, ["row_id"]).select("position", *TIDY_COLUMNS)
    catalog, *_ = run_concurrently(
        observations.sparkSession,
        write_catalog,
        lambda: sink_parquet(add_year(preview), f"{out_dir}/preview"),
        lambda: write_dashboard_tables(observations, out_dir),
    )
    indicator_lookup = catalog.selectExpr(
        "indicator", "position AS indicator_position", "n_rows AS indicator_rows"
    )
    enriched = add_year(observations).join(indicator_lookup, "indicator", "left")
    return enriched.selectExpr(
        "row_id AS position",
        *TIDY_COLUMNS,
        "year",
        "indicator_position",
        "indicator_rows",
    )


def write_validation_results(
    tidy: DataFrame, dictionary: DataFrame, out_dir: str
) -> DataFrame:
    """Write rows partitioned by validation status in one pass. Return quarantined rows with their ``broken_rules``."""
    status = F.expr("if(size(broken_rules) = 0, 'valid', 'quarantined')")
    validated = add_rule_violations(tidy, dictionary).withColumn("status", status)
    stored = sink_parquet(validated, f"{out_dir}/validated", partition_by=["status"])
    return stored.filter("status = 'quarantined'").drop("status")
