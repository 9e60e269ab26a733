"""Column lists and declared schemas shared across the library."""

TIDY_COLUMNS = ("date", "value", "indicator", "source", "unit", "frequency")
TIDY_SCHEMA = "date date, value double, indicator string, source string, unit string, frequency string"

# The intended grain of a tidy table. Uniqueness is audited, not enforced.
FIGURE_KEY = ("date", "indicator")

SHEET_KEY = ("path", "sheet")
ROW_KEY = (*SHEET_KEY, "row_idx")
CELL_KEY = (*ROW_KEY, "col_idx")

INPUT_TABLES = {
    # The landing folder, one row per file.
    "raw_files": "path string, modified_at timestamp_ntz, content binary",
    # Subsequent file drops to the landing folder, numbered in arrival order. Null content marks a deletion.
    "file_drops": "drop_id bigint, path string, modified_at timestamp_ntz, content binary",
    # Files and sheets expected in the landing folder.
    "expected_sheets": "file string, sheet string",
    # An archive of decoded workbooks. Indexes are zero-based; missing or null cells are blank.
    "sheet_cells": "path string, sheet string, row_idx int, col_idx int, text string",
    # Publisher and publication time of each archived workbook. Later releases extend and revise earlier ones.
    "workbook_releases": "path string, territory string, family string, published_at timestamp_ntz",
    # Extraction config for each series. Columns match the fields of Layout.
    "sheet_layouts": (
        "layout_id bigint, kind string, sheet string, header_labels array<string>, row_label string, "
        "description string, value_col int, indicator string, source string, unit string, frequency string"
    ),
    # Rows of archived sheets, manually labelled as title, header, subheader, data or note.
    "row_roles": "path string, sheet string, row_idx int, role string",
    # The persisted tidy table. row_id records insertion order.
    "observations": f"row_id bigint, {TIDY_SCHEMA}",
    # Tidy CSV files from other teams, one row per file.
    "tidy_csv_files": "path string, body string",
    # Each indicator's expected metadata, the parent it rolls up into, and its successor if renamed.
    "indicator_dictionary": (
        "indicator string, territory string, topic string, source string, unit string, frequency string, "
        "parent_indicator string, replaced_by string"
    ),
    # Change feed, numbered in arrival order. Each message adds, corrects or withdraws one observation.
    "revision_feed": (
        f"revision_id bigint, {TIDY_SCHEMA}, withdrawn boolean, released_at timestamp_ntz, received_at timestamp_ntz"
    ),
}

# Strings treated as null in workbook cells and CSV fields. Matches the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
