"""Queries that extract series from the archive of decoded workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.layouts import CIVIL_WORKS, EMPLOYMENT, INVESTMENT, PRESETS, Layout
from gridseries.operators.sheets import audits, vintages
from gridseries.operators.sheets.extract import extract
from gridseries.operators.sheets.placement import (
    filter_cells_by_layout_sheets,
    match_layouts_to_sheets,
)
from gridseries.operators.tidy.rows import clean_figures
from gridseries.schemas import CELL_KEY, TIDY_COLUMNS
from gridseries.session import run_concurrently
from gridseries.sources.tables import read_table, read_tables
from gridseries.storage.sinks import sink_parquet
from gridseries.storage.workspace import resolve_output_folder


def _extract_preset(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[Layout],
    out_dir: str,
    strict: bool,
) -> DataFrame:
    extraction = extract(
        read_table(spark, data_dir, "sheet_cells"), layouts, strict=strict
    )
    sink_parquet(extraction.rejected_sheets, f"{out_dir}/rejects")
    return extraction.figures


def extract_quarterly_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract the quarterly investment series from every workbook, and report the rejected sheets."""
    out_dir = resolve_output_folder(spark, "extract_quarterly_crosstab", out_dir)
    return _extract_preset(spark, data_dir, [INVESTMENT], out_dir, strict).select(
        "path", *TIDY_COLUMNS
    )


def extract_monthly_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract the monthly construction employment series from every workbook, and report the rejected sheets."""
    out_dir = resolve_output_folder(spark, "extract_monthly_crosstab", out_dir)
    return _extract_preset(spark, data_dir, [EMPLOYMENT], out_dir, strict).select(
        "path", "col_idx", *TIDY_COLUMNS
    )


def extract_quarterly_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract the six civil-works index series from every workbook, and report the rejected sheets."""
    out_dir = resolve_output_folder(spark, "extract_quarterly_panel", out_dir)
    return _extract_preset(spark, data_dir, CIVIL_WORKS, out_dir, strict).select(
        "path", "row_idx", *TIDY_COLUMNS
    )


def extract_by_layouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract every series defined in ``sheet_layouts``, and report layout mismatches."""
    extraction = extract(*read_tables(spark, data_dir, "sheet_cells", "sheet_layouts"))
    sink_parquet(
        extraction.rejects,
        f"{resolve_output_folder(spark, 'extract_by_layouts', out_dir)}/rejects",
    )
    return extraction.figures.dropna(subset="value").drop("sheet")


def layout_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header row and series row that each ``sheet_layouts`` entry matches in each workbook."""
    cells, layouts = read_tables(spark, data_dir, "sheet_cells", "sheet_layouts")
    matches = match_layouts_to_sheets(
        filter_cells_by_layout_sheets(cells, layouts), layouts
    )
    return matches.select(
        "layout_id", "path", "sheet", "header_row", "series_row", "reason"
    )


def extract_provisional_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all preset series with their source cell keys, parsing labels such as ``2024p`` as years."""
    extraction = extract(
        read_table(spark, data_dir, "sheet_cells"), PRESETS, provisional_years=True
    )
    return clean_figures(extraction.figures).select(*CELL_KEY, *TIDY_COLUMNS)


def layout_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets that are missing or do not match their preset layout, with the rejection reason."""
    return audits.find_layout_rejects(
        *read_tables(spark, data_dir, "sheet_cells", "workbook_releases")
    )


def latest_vintage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest release of each figure, and report the workbooks excluded for missing release metadata."""
    out_dir = resolve_output_folder(spark, "latest_vintage", out_dir)
    cells, releases = read_tables(spark, data_dir, "sheet_cells", "workbook_releases")
    figures = extract_provisional_years(spark, data_dir)
    latest_figures, _ = run_concurrently(
        spark,
        lambda: sink_parquet(
            vintages.latest_vintage(figures, releases), f"{out_dir}/current_figures"
        ),
        lambda: sink_parquet(
            vintages.find_unorderable_workbooks(cells, releases), f"{out_dir}/left_out"
        ),
    )
    return latest_figures


def vintage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how figures were revised between their first and latest releases."""
    releases = read_table(spark, data_dir, "workbook_releases")
    return vintages.summarize_vintage_revisions(
        extract_provisional_years(spark, data_dir), releases
    )
