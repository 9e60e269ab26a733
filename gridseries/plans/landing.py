"""Queries on the landing folder. ``data_dir`` contains either the ``raw_files`` table or the workbook files.

Queries on later file drops compare paths, so they require both ``raw_files`` and ``file_drops`` as tables.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries.jobs import refresh, reports, workbooks
from gridseries.jobs.deliveries import read_in_order
from gridseries.jobs.incremental import WorkbookStore
from gridseries.operators import manifest
from gridseries.operators.sheets import profiling
from gridseries.sources.csv_files import csv_pieces
from gridseries.sources.files import (
    filter_files_in_folder,
    read_landing_files,
    filter_workbooks,
)
from gridseries.sources.tables import read_table
from gridseries.sources.workbooks import decode_workbooks
from gridseries.storage import filesystem
from gridseries.storage.sinks import sink_parquet
from gridseries.storage.workspace import materialize, resolve_output_folder


def _read_workbook_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return filter_workbooks(filter_files_in_folder(read_table(spark, data_dir, table)))


def raw_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Write a manifest with each workbook's hash, size and ingestion timestamp."""
    manifest_df = workbooks.register_workbooks(
        read_landing_files(spark, data_dir), ingested_at
    )
    workbooks.write_manifest(
        manifest_df, resolve_output_folder(spark, "raw_manifest", out_dir)
    )
    return manifest_df


def scan_workbook_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: Collection[str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Decode the workbooks into one table of cells, and report unreadable files and sheets."""
    decoded = decode_workbooks(
        filter_workbooks(read_landing_files(spark, data_dir)), sheets, max_rows
    ).materialized()
    sink_parquet(
        decoded.problems,
        f"{resolve_output_folder(spark, 'scan_workbook_cells', out_dir)}/unreadable",
    )
    return decoded.cells


def inspect_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preview every expected sheet, and report missing or unreadable inputs without failing."""
    expected_sheets = read_table(spark, data_dir, "expected_sheets")
    report = materialize(
        profiling.inspect_workbooks(
            read_landing_files(spark, data_dir, expected_sheets), expected_sheets
        )
    )
    errors = report.filter("error IS NOT NULL").select(
        "file", "sheet", "status", "error"
    )
    sink_parquet(
        errors, f"{resolve_output_folder(spark, 'inspect_workbooks', out_dir)}/errors"
    )
    return report.drop("error")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the expected files and sheets against the contents of the landing folder."""
    expected_sheets = read_table(spark, data_dir, "expected_sheets")
    return profiling.audit_sources(
        read_landing_files(spark, data_dir, expected_sheets), expected_sheets
    )


def build_tidy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract the preset series from all workbooks into the tidy table, saved as CSV and Parquet."""
    out_dir = resolve_output_folder(spark, "build_tidy", out_dir)
    return workbooks.build_tidy(
        read_landing_files(spark, data_dir),
        out_dir,
        workbooks.BuildOptions(strict=strict),
    )


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the manifest, tidy table, duplicate audit and quality report, and return a one-row summary."""
    return refresh.full_refresh(
        spark, data_dir, resolve_output_folder(spark, "full_refresh", out_dir)
    )


def workbooks_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all dashboard tables from the ordered tidy CSV, building it first unless ``data_dir`` is a CSV file."""
    out_dir = resolve_output_folder(spark, "workbooks_to_dashboard", out_dir)
    tidy_csv = data_dir
    if not filesystem.is_file(spark, data_dir):
        workbooks.build_tidy(read_landing_files(spark, data_dir), out_dir)
        tidy_csv = f"{out_dir}/{workbooks.TIDY_CSV}"
    dashboard_dir = f"{out_dir}/dashboard"
    return reports.write_ordered_dashboard(
        read_in_order(csv_pieces(spark, tidy_csv), dashboard_dir), dashboard_dir
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with identical content under different names."""
    return manifest.find_duplicate_files(
        filter_workbooks(read_landing_files(spark, data_dir))
    )


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect workbooks added, changed or removed by later file drops."""
    files, drops = (
        _read_workbook_files(spark, data_dir, table)
        for table in ("raw_files", "file_drops")
    )
    return manifest.manifest_changes(files, drops)


def workbook_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that changed in each republished workbook."""
    files, drops = (
        _read_workbook_files(spark, data_dir, table)
        for table in ("raw_files", "file_drops")
    )
    return profiling.workbook_cell_diff(files, drops)


def incremental_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the initial tidy table, then apply file drops incrementally, re-reading only changed workbooks."""
    store = WorkbookStore(
        spark, resolve_output_folder(spark, "incremental_rebuild", out_dir)
    )
    store.start(_read_workbook_files(spark, data_dir, "raw_files"))
    store.apply_drops(_read_workbook_files(spark, data_dir, "file_drops"))
    return store.read("tidy")
