"""Previews and checks for inspecting workbook contents before extraction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators.manifest import (
    get_drop_contents,
    fingerprint_files,
    get_latest_drops,
)
from gridseries.operators.ordered import top_n_per_group
from gridseries.schemas import CELL_KEY, ROW_KEY, SHEET_KEY
from gridseries.sources.files import is_workbook, filter_workbooks
from gridseries.sources.workbooks import OK, decode_workbooks
from gridseries.storage.workspace import materialize

PREVIEW_ROWS = 120


def profile_sheets(
    cells: DataFrame,
    max_rows: int = PREVIEW_ROWS,
    top_n: int = 25,
    min_cells: int = 3,
    preview_width: int = 12,
) -> DataFrame:
    """Return the cell count and leading cell text for the first ``top_n`` populated rows of each sheet.

    Only the first ``max_rows`` rows are considered. A row is populated if it has at least ``min_cells`` non-blank
    cells. A sheet with no populated rows yields a single row of nulls.
    """
    preview_filter = f"text IS NOT NULL AND row_idx < {max_rows}"
    # Group each sheet's remaining cells under a null row index so that sparse sheets stay in the result.
    rows = (
        cells.withColumn("row_idx", F.expr(f"if({preview_filter}, row_idx, NULL)"))
        .groupBy(*ROW_KEY)
        .agg(
            F.count("row_idx").alias("nonnull"),
            F.expr("max(col_idx) FILTER (WHERE row_idx IS NOT NULL) AS last_col"),
        )
    )
    is_populated = F.col("nonnull") >= min_cells
    row_stats = rows.select(
        *SHEET_KEY,
        F.when(is_populated, F.col("row_idx")).alias("row_idx"),
        F.when(is_populated, F.col("nonnull")).alias("nonnull"),
        F.max("last_col").over(Window.partitionBy(*SHEET_KEY)).alias("last_col"),
    )
    preview_rows = top_n_per_group(
        row_stats, SHEET_KEY, [F.asc_nulls_last("row_idx")], top_n
    )

    leading_cells = cells.filter(f"{preview_filter} AND col_idx < {preview_width}")
    row_texts = leading_cells.groupBy(*ROW_KEY).agg(
        F.expr("map_from_entries(collect_list((col_idx, text))) AS texts")
    )
    preview_expr = f"transform(sequence(0, least(last_col, {preview_width - 1})), position -> texts[position])"
    return (
        preview_rows.filter("row_idx IS NOT NULL OR position = 1")
        .join(row_texts, [*ROW_KEY], "left")
        .selectExpr(
            *ROW_KEY, "nonnull", f"if(row_idx IS NULL, NULL, {preview_expr}) AS preview"
        )
    )


def inspect_workbooks(
    files: DataFrame, expected: DataFrame, max_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Run ``profile_sheets`` on every expected ``file`` and ``sheet``, adding a ``status`` and any ``error``."""
    expected_sheets = expected.select("file", "sheet").distinct()
    sheets_by_file = expected.groupBy("file").agg(F.collect_set("sheet").alias("tabs"))
    expected_files = files.join(sheets_by_file, "file").withColumn(
        "path", F.col("file")
    )
    decoded = decode_workbooks(expected_files, F.col("tabs"), max_rows).materialized()
    sheet_statuses = _add_status_columns(
        expected_sheets, decoded.statuses.withColumnRenamed("path", "file")
    )
    previews = profile_sheets(decoded.cells, max_rows).withColumnRenamed("path", "file")
    return sheet_statuses.join(previews, ["file", "sheet"], "left").selectExpr(
        "file",
        "sheet",
        f"""CASE WHEN status = 'missing_file' THEN status
                 WHEN status != '{OK}' THEN 'sheet_error'
                 WHEN row_idx IS NULL THEN 'no_rows'
                 ELSE status END AS status""",
        "row_idx",
        "nonnull",
        "preview",
        f"if(status = '{OK}', NULL, concat_ws(': ', status, error)) AS error",
    )


def audit_sources(files: DataFrame, expected: DataFrame) -> DataFrame:
    """List all expected and discovered sheets with an ``expected`` flag, status and cell count."""
    files_to_decode = filter_workbooks(files).unionByName(
        files.filter(~is_workbook()).join(expected, "file", "left_semi")
    )
    statuses = (
        decode_workbooks(files_to_decode, keys=["file"], with_cells=False)
        .materialized()
        .statuses
    )
    actual_sheets = statuses.filter(
        is_workbook() & F.col("sheet").isNotNull()
    ).selectExpr("file", "sheet", "false AS expected")
    expected_sheets = expected.selectExpr("file", "sheet", "true AS expected")
    all_sheets = (
        expected_sheets.unionByName(actual_sheets)
        .groupBy("file", "sheet")
        .agg(F.max("expected").alias("expected"))
    )
    return _add_status_columns(all_sheets, statuses).select(
        "file", "sheet", "expected", "status", "n_cells"
    )


def _add_status_columns(sheets: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``status``, ``error`` and ``n_cells`` to (``file``, ``sheet``) pairs. File-level errors take precedence."""
    file_statuses = statuses.filter("sheet IS NULL").selectExpr(
        "file", "status AS file_status", "error AS file_error"
    )
    joined = sheets.join(file_statuses, "file", "left").join(
        statuses, ["file", "sheet"], "left"
    )
    status_expr = f"""CASE WHEN file_status IS NULL THEN 'missing_file'
                      WHEN file_status != '{OK}' THEN file_status
                      ELSE coalesce(status, 'missing_sheet') END"""
    return joined.withColumns(
        {"status": F.expr(status_expr), "error": F.coalesce("file_error", "error")}
    )


def workbook_cell_diff(files: DataFrame, drops: DataFrame) -> DataFrame:
    """Return the cells that differ between each file and its latest drop. Only files whose hash changed are decoded."""
    old_hashes = fingerprint_files(files).selectExpr("path", "sha256 AS old_sha256")
    changed_drops = (
        get_latest_drops(drops).join(old_hashes, "path").filter("sha256 != old_sha256")
    )
    changed_keys = materialize(changed_drops.select("path", "drop_id"))
    old_files = files.join(changed_keys, "path", "left_semi").selectExpr(
        "path", "content", "false AS is_new"
    )
    new_files = get_drop_contents(drops, changed_keys).withColumn("is_new", F.lit(True))
    decoded = decode_workbooks(
        old_files.unionByName(new_files), keys=["path", "is_new"]
    ).materialized()

    cell_versions = decoded.cells.groupBy(*CELL_KEY).agg(
        F.expr("max(text) FILTER (WHERE NOT is_new) AS old_text"),
        F.expr("max(text) FILTER (WHERE is_new) AS new_text"),
    )
    change_expr = "CASE WHEN old_text IS NULL THEN 'added' WHEN new_text IS NULL THEN 'removed' ELSE 'changed' END"
    differences = cell_versions.filter("NOT old_text <=> new_text").withColumn(
        "change", F.expr(change_expr)
    )
    return differences.join(
        decoded.problems.filter("sheet IS NULL"), "path", "left_anti"
    )
