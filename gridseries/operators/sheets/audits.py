"""Data quality checks for content that extraction would silently skip or misread in an archive of sheets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import (
    coerce_number,
    exceeds_tolerance,
    is_finite,
    is_number,
)
from gridseries.functions.periods import QUARTER_LABELS, stated_year, valid_year
from gridseries.functions.text import (
    digit_shape,
    fold_label,
    matches_ignore_case,
    strip_text,
)
from gridseries.layouts import PANEL_YEAR_COL, PRESETS, REQUIRED_SHEETS, Layout
from gridseries.operators.ordered import with_running_columns, slice_by_range
from gridseries.operators.sheets.blocks import (
    BLOCK_KEY,
    Blocks,
    get_dated_cells,
    locate_headers,
)
from gridseries.operators.sheets.cells import fill_down, fill_right
from gridseries.operators.sheets.extract import extract
from gridseries.operators.skew import skew_join_aggregates
from gridseries.schemas import CELL_KEY, ROW_KEY, SHEET_KEY
from gridseries.storage.workspace import materialize

# Column labels, left to right, for a year that includes an annual total.
_YEAR_WITH_TOTAL = (*QUARTER_LABELS, "Total")


def find_layout_rejects(
    cells: DataFrame,
    releases: DataFrame,
    layouts: Sequence[Layout] = PRESETS,
    required_sheets: Mapping[str, str] = REQUIRED_SHEETS,
) -> DataFrame:
    """Find sheets that the layouts reject, and sheets that a workbook's family requires but are missing."""
    sheet_by_family = F.create_map(
        *(F.lit(text) for entry in required_sheets.items() for text in entry)
    )
    expected = releases.select(
        "path", F.try_element_at(sheet_by_family, "family").alias("sheet")
    ).dropna()
    present = (
        cells.filter(F.col("sheet").isin(*required_sheets.values()))
        .select(*SHEET_KEY)
        .distinct()
    )
    missing = expected.join(present, [*SHEET_KEY], "left_anti").withColumn(
        "reason", F.lit("missing_sheet")
    )
    return missing.unionByName(extract(cells, layouts).rejected_sheets)


def search_labels(cells: DataFrame, pattern: str) -> DataFrame:
    """Count the cells and workbooks matching a case-insensitive regex, per sheet name, column and label."""
    text = F.col("text")
    matches = cells.filter(matches_ignore_case(text, pattern))
    per_workbook = matches.groupBy(
        "sheet", "col_idx", strip_text(text).alias("label"), "path"
    ).count()
    return per_workbook.groupBy("sheet", "col_idx", "label").agg(
        F.sum("count").alias("n_cells"),
        F.count("*").alias("n_workbooks"),
        F.min("path").alias("first_path"),
    )


def audit_provisional_years(blocks: Blocks) -> DataFrame:
    """Report non-numeric year cells such as ``2024p``, with their stated year and the year forward-filled into them."""
    text = F.col("text")
    number = coerce_number(text)
    crosstab = (
        blocks.heading_cells()
        .filter("depth = 0")
        .withColumn("inherited", fill_right(number, BLOCK_KEY))
    )

    panel_rows = blocks.body_rows.filter("kind = 'panel'").select(*BLOCK_KEY, "row_idx")
    year_column = blocks.cells.filter(F.col("col_idx") == PANEL_YEAR_COL)
    panel = fill_down(
        year_column.join(panel_rows.hint(blocks.row_join), [*ROW_KEY]),
        {"inherited": number},
        BLOCK_KEY,
    )

    year_cells = (
        crosstab.select(panel.columns)
        .unionByName(panel)
        .withColumn("label", strip_text(text))
    )
    audited = year_cells.filter(~is_number(text)).select(
        *CELL_KEY,
        "label",
        stated_year(F.col("label")).alias("stated_year"),
        valid_year(F.col("inherited")).alias("inherited_year"),
    )
    return audited.filter("stated_year IS NOT NULL")


def count_unparsed_value_tokens(blocks: Blocks) -> DataFrame:
    """Count non-numeric tokens in crosstab value cells, grouped by digit pattern."""
    text = F.col("text")
    tokens = (
        get_dated_cells(blocks)
        .filter(~is_number(text))
        .select("path", strip_text(text).alias("label"))
    )
    per_workbook = tokens.groupBy(
        digit_shape(F.col("label")).alias("shape"), "path"
    ).agg(F.count("*").alias("n_cells"), F.min("label").alias("example"))
    return per_workbook.groupBy("shape").agg(
        F.sum("n_cells").alias("n_cells"),
        F.count("*").alias("n_workbooks"),
        F.min("example").alias("example"),
    )


def find_label_variants(cells: DataFrame) -> DataFrame:
    """Find labels in the first two columns that differ only in case, accents or spacing.

    Each variant is reported with the most frequent spelling as ``usual_label``.
    """
    text = F.col("text")
    text_cells = cells.filter("col_idx IN (0, 1)").filter(~is_number(text))
    labels = (
        text_cells.groupBy(strip_text(text).alias("label"))
        .agg(F.count("*").alias("n_cells"))
        .filter("label != ''")
    )
    normalized = materialize(labels.withColumn("folded", fold_label(F.col("label"))))
    spellings = normalized.groupBy("folded").agg(
        F.count("*").alias("n_spellings"),
        F.expr("min_by(label, (-n_cells, label)) AS usual_label"),
    )
    variants = skew_join_aggregates(
        normalized, spellings.filter("n_spellings > 1"), ["folded"]
    )
    return variants.select("label", "folded", "n_cells", "usual_label")


def detect_layout_drift(cells: DataFrame, releases: DataFrame) -> DataFrame:
    """Detect added or removed sheets and header changes between consecutive releases of a territory and family."""
    sheets = materialize(locate_headers(cells).select(*SHEET_KEY, "kind", "header_row"))
    keys = ["territory", "family"]
    comparable = releases.dropna(subset=[*keys, "published_at"]).join(
        sheets, "path", "left_semi"
    )
    ordered = slice_by_range(comparable, [*keys, "published_at", "path"])
    lagged = with_running_columns(
        ordered,
        keys,
        "_ordinal",
        F.col("_slice"),
        previous={"previous_path": F.col("path")},
    )

    pair_members = lagged.filter("previous_path IS NOT NULL").selectExpr(
        "path",
        "previous_path",
        "explode(map(false, previous_path, true, path)) AS (is_new, workbook)",
    )
    compared = (
        pair_members.join(sheets.withColumnRenamed("path", "workbook"), "workbook")
        .groupBy(*SHEET_KEY, "previous_path")
        .agg(
            F.expr("max((kind, header_row)) FILTER (WHERE NOT is_new) AS old"),
            F.expr("max((kind, header_row)) FILTER (WHERE is_new) AS new"),
        )
    )
    return compared.selectExpr(
        *SHEET_KEY,
        "previous_path",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN NOT old.kind <=> new.kind THEN 'kind_changed'
                WHEN old.header_row != new.header_row THEN 'header_moved' END AS change""",
        "old.header_row AS old_header_row",
        "new.header_row AS new_header_row",
    ).filter("change IS NOT NULL")


def check_annual_totals(blocks: Blocks, tolerance: float = 0.001) -> DataFrame:
    """Find annual totals that differ from the sum of the four quarters to their left by more than ``tolerance``."""
    text, col_idx = F.col("text"), F.col("col_idx")
    span = len(_YEAR_WITH_TOTAL)
    # Each label implies a position for its total column; accept the position only if all five labels agree.
    position = F.array_position(F.lit(list(_YEAR_WITH_TOTAL)), strip_text(text)).cast(
        "int"
    )
    labels = (
        blocks.heading_cells(with_labels=True)
        .filter("depth = 1")
        .withColumn("place", position)
        .filter("place > 0")
    )
    candidates = labels.groupBy(
        *BLOCK_KEY, F.expr(f"col_idx + {span} - place AS total_col")
    ).count()
    columns = candidates.filter(F.col("count") == span).withColumn(
        "col_idx", F.expr(f"explode(sequence(total_col - {span - 1}, total_col))")
    )

    rows = blocks.body_rows.select(*BLOCK_KEY, "row_idx")
    value_cells = blocks.cells_at(rows, columns, "total_col").withColumn(
        "number", coerce_number(text)
    )
    number = F.col("number")
    is_total = col_idx == F.col("total_col")
    sums = value_cells.groupBy(*ROW_KEY, "total_col").agg(
        F.max(F.when(is_total, number)).alias("total"),
        F.sum(F.when(~is_total, number)).alias("quarter_sum"),
        F.count_if(is_finite(number)).alias("n_numbers"),
    )
    mismatches = sums.filter(
        (F.col("n_numbers") == span)
        & exceeds_tolerance(F.col("total"), F.col("quarter_sum"), tolerance)
    )
    return mismatches.selectExpr(
        *ROW_KEY, "total_col AS col_idx", "total", "quarter_sum"
    )
