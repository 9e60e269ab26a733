"""Build the manifest and the tidy table from a landing directory of workbooks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.periods import format_timestamp
from gridseries.layouts import PRESETS, Layout, get_sheet_names
from gridseries.operators.manifest import build_file_manifest
from gridseries.operators.sheets.extract import extract, fail_on_rejects
from gridseries.operators.tidy.rows import clean_figures
from gridseries.operators.tidy.summaries import overview
from gridseries.schemas import TIDY_COLUMNS
from gridseries.session import run_concurrently
from gridseries.sources.files import filter_workbooks
from gridseries.sources.workbooks import decode_workbooks
from gridseries.storage.sinks import sink_csv, sink_parquet
from gridseries.storage.workspace import materialize, materialize_measured

MANIFEST_CSV = "manifest_csv"
TIDY_CSV = "tidy_csv"
TIDY_PARQUET = "tidy_parquet"
REJECTS = "rejects"
OVERVIEW = "overview"
BUILD_OUTPUTS = (TIDY_CSV, TIDY_PARQUET, REJECTS, OVERVIEW)

REJECT_SCHEMA = "sheet string, reason string, error string"


@dataclass(frozen=True)
class BuildOptions:
    """Extraction options. See ``extract`` for ``provisional_years``; ``strict`` fails on rejects before any write."""

    layouts: Sequence[Layout] = PRESETS
    provisional_years: bool = False
    strict: bool = False


def register_workbooks(
    files: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Build and materialize the workbook manifest (hash, size and timestamp). Raise if there are no workbooks."""
    manifest, counts = materialize_measured(
        build_file_manifest(filter_workbooks(files), ingested_at), files=F.count("*")
    )
    if not counts["files"]:
        raise FileNotFoundError(
            "The landing folder holds no file whose name contains '.xls'"
        )
    return manifest


def write_manifest(manifest: DataFrame, out_dir: str) -> None:
    """Write a manifest as CSV, ordered by path."""
    formatted = manifest.withColumn(
        "ingested_at", format_timestamp(F.col("ingested_at"), "T")
    )
    sink_csv(formatted.orderBy("path"), f"{out_dir}/{MANIFEST_CSV}")


def _extract_figures_and_rejects(
    files: DataFrame, options: BuildOptions, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    decoded = decode_workbooks(
        files, sheets=get_sheet_names(options.layouts), keys=keys
    ).materialized()
    extraction = extract(
        decoded.cells,
        options.layouts,
        provisional_years=options.provisional_years,
        keys=keys,
    )
    rejects = decoded.problems.unionByName(
        extraction.rejected_sheets, allowMissingColumns=True
    )
    if options.strict:
        fail_on_rejects(rejects)
    return clean_figures(extraction.figures), rejects


def tidy_from_workbooks(
    files: DataFrame,
    options: BuildOptions = BuildOptions(),
    keys: Sequence[str] = ("path",),
) -> tuple[DataFrame, DataFrame]:
    """Return the tidy rows and the rejects (unreadable files and rejected sheets), both with ``keys`` columns first.

    Each workbook is decoded once, reading only the sheets that a layout references.
    """
    figures, rejects = _extract_figures_and_rejects(files, options, keys)
    return figures.select(*keys, *TIDY_COLUMNS), rejects


def build_tidy(
    files: DataFrame, out_dir: str, options: BuildOptions = BuildOptions()
) -> DataFrame:
    """Write the tidy table as CSV and as Parquet (with each row's workbook path), plus the rejects and an overview.

    The CSV is sorted by layout, workbook path and cell position. The sort is range-partitioned, so reading the part
    files in name order yields the same row order regardless of the partition count.
    """
    figures, rejects = _extract_figures_and_rejects(
        filter_workbooks(files), options, ["path"]
    )
    figures = materialize(figures)
    csv_df = figures.orderBy("layout_id", "path", "row_idx", "col_idx")
    parquet_df = figures.sortWithinPartitions("path", "indicator", "date").select(
        "path", *TIDY_COLUMNS
    )
    stored, *_ = run_concurrently(
        files.sparkSession,
        lambda: sink_parquet(parquet_df, f"{out_dir}/{TIDY_PARQUET}"),
        lambda: sink_csv(csv_df.select(*TIDY_COLUMNS), f"{out_dir}/{TIDY_CSV}"),
        lambda: sink_parquet(rejects, f"{out_dir}/{REJECTS}"),
        lambda: sink_parquet(overview(figures), f"{out_dir}/{OVERVIEW}"),
    )
    return stored
