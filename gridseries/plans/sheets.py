"""Queries that explore and audit the structure of the sheets in the archive."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.operators.sheets import audits, blocks, cells, panels, profiling
from gridseries.sources.tables import read_table


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def coerce_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every cell as a label, a number, a month and a quarter."""
    return cells.coerce_cells(_archive(spark, data_dir))


def profile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first non-empty rows of every sheet for manual layout inspection."""
    return profiling.profile_sheets(_archive(spark, data_dir))


def locate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sheet's table type from its content, and report its dimensions."""
    return blocks.locate_headers(_archive(spark, data_dir))


def split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vertically stacked tables in each sheet."""
    return blocks.split_blocks(blocks.find_blocks(_archive(spark, data_dir)))


def period_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the columns of every crosstab to their period dates."""
    return blocks.period_axis(
        blocks.find_blocks(_archive(spark, data_dir), with_bodies=False)
    )


def melt_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all crosstab rows into long format, with a date for each value."""
    return blocks.melt_crosstabs(blocks.find_blocks(_archive(spark, data_dir)))


def panel_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every panel as a wide table of year, quarter and six measures."""
    return panels.panel_wide_table(_archive(spark, data_dir))


def melt_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the six measures of all panels, not only the preset sheet, into long-format time series."""
    return panels.unpivot_panels(_archive(spark, data_dir))


def search_labels(
    spark: SparkSession, data_dir: str, pattern: str = "construcci[oó]n|estructuras"
) -> DataFrame:
    """Find labels that match the regex ``pattern`` across all workbooks."""
    return audits.search_labels(_archive(spark, data_dir), pattern)


def provisional_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provisional year labels that cause figures to be assigned to an earlier year."""
    return audits.audit_provisional_years(blocks.find_blocks(_archive(spark, data_dir)))


def unparsed_value_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crosstab tokens that fail numeric parsing, to distinguish placeholders from recoverable values."""
    return audits.count_unparsed_value_tokens(
        blocks.find_blocks(_archive(spark, data_dir))
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a label that exact matching treats as distinct."""
    return audits.find_label_variants(_archive(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added sheets, removed sheets and moved headers between consecutive releases."""
    return audits.detect_layout_drift(
        _archive(spark, data_dir), read_table(spark, data_dir, "workbook_releases")
    )


def annual_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published annual totals that do not reconcile with their four quarterly values."""
    return audits.check_annual_totals(blocks.find_blocks(_archive(spark, data_dir)))
