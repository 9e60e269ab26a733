"""Queries that audit the stored observations."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.jobs.reports import write_validation_results
from gridseries.operators.series import anomalies, gaps
from gridseries.operators.tidy import consistency, quality, rows
from gridseries.sources.tables import read_table, read_tables
from gridseries.storage.sinks import sink_parquet
from gridseries.storage.workspace import resolve_output_folder


def duplicates_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indicators by the number of rows with a duplicate date."""
    return quality.duplicates_per_indicator(read_table(spark, data_dir, "observations"))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (date, indicator) keys with conflicting values."""
    return quality.find_conflicting_duplicates(
        read_table(spark, data_dir, "observations")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by date and indicator, keeping the first valid row."""
    return rows.dedup_keep_first(read_table(spark, data_dir, "observations"))


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven quality metrics for each source."""
    return quality.quality_metrics(
        read_table(spark, data_dir, "observations"), by=["source"]
    )


def validate_against_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined rows separately, and return one row per rule violation."""
    tables = read_tables(spark, data_dir, "observations", "indicator_dictionary")
    quarantined = write_validation_results(
        *tables, resolve_output_folder(spark, "validate_against_dictionary", out_dir)
    )
    return quarantined.selectExpr(
        "row_id", "explode(broken_rules) AS rule", "indicator"
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months or quarters within each series."""
    return gaps.find_series_gaps(read_table(spark, data_dir, "observations"))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each active series in the data dictionary is current, is stale or has no data."""
    return consistency.compute_series_freshness(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )


def component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published total against the sum of its direct components."""
    return consistency.check_component_sums(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )


def anomaly_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the figures whose year-over-year change is an outlier for their series."""
    report = anomalies.anomaly_report(read_table(spark, data_dir, "observations"))
    return sink_parquet(
        report, f"{resolve_output_folder(spark, 'anomaly_report', out_dir)}/anomalies"
    )


def detect_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts caused by rebasing or unit changes, with the linking factors between segments."""
    return anomalies.detect_level_shifts(read_table(spark, data_dir, "observations"))
