"""Streaming queries that process all available input, then stop. Rerun with the same ``out_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.sources.files import filter_files_in_folder
from gridseries.sources.tables import read_table, stream_table
from gridseries.storage.workspace import resolve_output_folder
from gridseries.streaming import revisions, workbooks


def stream_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain a manifest of distinct workbook versions."""
    file_drops = filter_files_in_folder(stream_table(spark, data_dir, "file_drops"))
    return workbooks.stream_manifest(
        file_drops, resolve_output_folder(spark, "stream_manifest", out_dir)
    )


def stream_workbooks_to_tidy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract tidy rows from each incoming workbook into a log of all versions."""
    file_drops = filter_files_in_folder(stream_table(spark, data_dir, "file_drops"))
    return workbooks.stream_workbooks_to_tidy(
        file_drops, resolve_output_folder(spark, "stream_workbooks_to_tidy", out_dir)
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute data quality metrics for incoming revisions by release day and source."""
    feed = stream_table(spark, data_dir, "revision_feed")
    return revisions.stream_daily_quality(
        feed, resolve_output_folder(spark, "stream_daily_quality", out_dir)
    )


def stream_duplicate_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag conflicting values released on the same day for the same (date, indicator) key."""
    feed = stream_table(spark, data_dir, "revision_feed")
    return revisions.stream_duplicate_conflicts(
        feed, resolve_output_folder(spark, "stream_duplicate_conflicts", out_dir)
    )


def stream_annual_mean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the annual means as corrections and withdrawals arrive."""
    observations = read_table(spark, data_dir, "observations")
    feed = stream_table(spark, data_dir, "revision_feed")
    return revisions.stream_annual_mean(
        observations, feed, resolve_output_folder(spark, "stream_annual_mean", out_dir)
    )
