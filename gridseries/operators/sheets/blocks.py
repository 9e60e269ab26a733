"""Detect the tables in a sheet by their content, regardless of the sheet name.

A *header* row is ``coded``, ``labelled`` or ``panel``. It starts a *block*, whose *body* runs from two rows below it
to the next header. The first two kinds are crosstabs, with a row of years above a row of months or quarters.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions import periods
from gridseries.functions.numbers import coerce_number, is_number
from gridseries.functions.text import strip_text
from gridseries.layouts import (
    CODED_HEADER,
    LABELLED_HEADER,
    PANEL_HEADER,
    PANEL_QUARTER_COL,
    PANEL_YEAR_COL,
)
from gridseries.operators.sheets.cells import (
    extent,
    fill_down,
    fill_right,
    pivot_to_named_columns,
)
from gridseries.operators.skew import skew_join_aggregates
from gridseries.schemas import CELL_KEY, ROW_KEY, SHEET_KEY
from gridseries.storage.workspace import (
    choose_join_hint,
    materialize_measured,
    estimate_hash_table_bytes,
)

BLOCK_KEY = (*SHEET_KEY, "block_no")

_IN_BODY = "row_idx - header_row >= 2"
_COLUMNS_PER_LOOKUP = 64

# Cells that identify each kind of header: the expected label per column, or None to match any number.
_HEADER_CELLS = {
    "coded": {0: CODED_HEADER[0], 1: CODED_HEADER[1], 2: None},
    "labelled": {0: LABELLED_HEADER[0], 1: None},
    "panel": {PANEL_YEAR_COL: PANEL_HEADER[0], PANEL_QUARTER_COL: PANEL_HEADER[1]},
}


def _header_kind() -> Column:
    """Build an aggregate over a row's cells that returns the index of its header kind in ``_HEADER_CELLS``, or null.

    The kind stays numeric until the end, because a string would force sort aggregation instead of hash aggregation.
    """
    text, col_idx = F.col("text"), F.col("col_idx")
    label = strip_text(text)
    is_numeric = is_number(text)
    kind_exprs = []
    for kind_idx, expected_cells in enumerate(_HEADER_CELLS.values()):
        matches = [
            F.when(
                col_idx == position,
                is_numeric if expected is None else label == expected,
            )
            for position, expected in expected_cells.items()
        ]
        kind_exprs.append(
            F.when(F.count_if(F.coalesce(*matches)) == len(matches), kind_idx)
        )
    return F.coalesce(*kind_exprs).alias("kind")


def _with_kind_name(df: DataFrame) -> DataFrame:
    return df.withColumn("kind", F.get(F.lit([*_HEADER_CELLS]), "kind"))


def locate_headers(cells: DataFrame) -> DataFrame:
    """Return one row per sheet with its first header's kind and row index, and its header count, height and width."""
    rows = cells.groupBy(*ROW_KEY).agg(_header_kind(), extent("col_idx").alias("width"))
    sheets = rows.groupBy(*SHEET_KEY).agg(
        F.expr("min_by(kind, row_idx) FILTER (WHERE kind IS NOT NULL) AS kind"),
        F.expr("min(row_idx) FILTER (WHERE kind IS NOT NULL) AS header_row"),
        F.count("kind").alias("n_headers"),
        F.expr("coalesce(max(row_idx) FILTER (WHERE width > 0) + 1, 0) AS height"),
        F.max("width").alias("width"),
    )
    return _with_kind_name(sheets)


@dataclass(frozen=True)
class Blocks:
    """Non-blank cells and the blocks detected in them.

    ``rows`` holds the ``block_no``, ``kind`` and ``header_row`` of each row in a block. ``header_join`` and
    ``row_join`` are the join hints for the headers and for per-row data, chosen from their measured sizes.
    """

    cells: DataFrame
    rows: DataFrame
    header_join: str
    row_join: str

    @property
    def body_rows(self) -> DataFrame:
        """The non-blank body rows of all blocks."""
        return self.rows.filter(_IN_BODY)

    def heading_cells(self, with_labels: bool = False) -> DataFrame:
        """Return the cells in each crosstab's two heading rows, partitioned by block.

        ``depth`` is 0 for the year row and 1 for the period row. Set ``with_labels`` to include the label columns to
        the left of the periods.
        """
        headers = self.rows.filter("row_idx = header_row AND kind != 'panel'")
        both_rows = headers.selectExpr(
            *BLOCK_KEY,
            "kind",
            "stack(2, 0, row_idx, 1, row_idx + 1) AS (depth, row_idx)",
        )
        heading = self.cells.join(both_rows.hint(self.header_join), [*ROW_KEY])
        selected = (
            heading
            if with_labels
            else heading.filter("col_idx >= if(kind = 'coded', 2, 1)")
        )
        return selected.repartition(*BLOCK_KEY)

    def series_rows(self) -> DataFrame:
        """Return the crosstab body rows that have a label in column 0, with their ``code`` and ``concept``."""
        label = strip_text(F.col("text"))
        crosstab_cells = self.cells.join(
            self.body_rows.filter("kind != 'panel'").hint(self.row_join), [*ROW_KEY]
        )
        candidates = crosstab_cells.filter("col_idx = 0 OR kind = 'coded'")
        labels = pivot_to_named_columns(
            candidates,
            {"label0": (0, label), "label1": (1, label)},
            ["row_idx", *BLOCK_KEY, "kind"],
        )
        return labels.filter("label0 != ''").selectExpr(
            *BLOCK_KEY,
            "row_idx",
            "if(kind = 'coded', label0, NULL) AS code",
            "if(kind = 'coded', label1, label0) AS concept",
        )

    def cells_at(
        self, rows: DataFrame, columns: DataFrame, lookup_col: str
    ) -> DataFrame:
        """Return the cells where a block's ``rows`` and ``columns`` intersect, adding ``lookup_col`` from ``columns``.

        Joining cells to rows and then to columns would shuffle them twice. Instead, the block's columns are attached
        to each row as small lookup maps, so the cells are shuffled once, by row, regardless of block height.
        """
        column_bucket = F.expr(f"col_idx DIV {_COLUMNS_PER_LOOKUP} AS stretch")
        lookups = columns.groupBy(*BLOCK_KEY, column_bucket).agg(
            F.map_from_entries(F.collect_list(F.struct("col_idx", lookup_col))).alias(
                "lookup"
            )
        )
        rows_with_lookups = skew_join_aggregates(rows, lookups, BLOCK_KEY).hint(
            self.row_join
        )
        joined = self.cells.select("*", column_bucket).join(
            rows_with_lookups, [*ROW_KEY, "stretch"]
        )
        enriched = joined.withColumn(lookup_col, F.try_element_at("lookup", "col_idx"))
        return enriched.filter(F.col(lookup_col).isNotNull()).drop("stretch", "lookup")


def find_blocks(cells: DataFrame, with_bodies: bool = True) -> Blocks:
    """Assign the rows of every sheet to blocks and materialize the result for reuse by downstream operators.

    ``with_bodies=False`` keeps only the header rows, which requires scanning just the first three columns.
    """
    # Estimated payload per row in bytes: its two labels, plus a map entry per cell. Null for blank rows.
    row_bytes = F.expr(
        "sum(if(col_idx <= 1, octet_length(text), 8)) FILTER (WHERE text IS NOT NULL) AS load"
    )
    source, keep_if = (
        (cells, "load IS NOT NULL")
        if with_bodies
        else (cells.filter("col_idx <= 2"), "kind IS NOT NULL")
    )
    rows = source.groupBy(*ROW_KEY).agg(_header_kind(), row_bytes).filter(keep_if)
    kind = F.col("kind")
    header_columns = {
        "kind": kind,
        "header_row": F.when(kind.isNotNull(), F.col("row_idx")),
    }
    rows = fill_down(rows, header_columns, counts={"block_no": kind.isNotNull()})
    rows = _with_kind_name(rows.filter("block_no > 0")).withColumn(
        "block_no", F.col("block_no").cast("int")
    )
    rows, sizes = materialize_measured(
        rows,
        headers=2 * estimate_hash_table_bytes(rows, where="row_idx = header_row"),
        rows=estimate_hash_table_bytes(rows) + F.expr("coalesce(sum(load), 0)"),
    )
    header_join, row_join = (
        choose_join_hint(cells.sparkSession, sizes[name])
        for name in ("headers", "rows")
    )
    return Blocks(cells.filter("text IS NOT NULL"), rows, header_join, row_join)


def split_blocks(blocks: Blocks) -> DataFrame:
    """Return one row per block with its kind, header row, last body row, body row count and the title above it."""
    extents = blocks.rows.groupBy(*BLOCK_KEY, "kind", "header_row").agg(
        F.expr(f"max(row_idx) FILTER (WHERE {_IN_BODY}) AS last_row"),
        F.expr(f"count_if({_IN_BODY}) AS n_rows"),
    )
    titles = blocks.cells.filter("col_idx = 0").select(
        *SHEET_KEY,
        F.expr("try_add(row_idx, 1) AS header_row"),
        strip_text(F.col("text")).alias("title"),
    )
    with_titles = extents.join(titles, [*SHEET_KEY, "header_row"], "left")
    return with_titles.select(
        *BLOCK_KEY, "kind", "header_row", "last_row", "n_rows", "title"
    )


def _get_axis_cells(blocks: Blocks) -> DataFrame:
    """Return the cells that can determine a column's period: years, months, quarters and non-year numbers in headers.

    Non-year numbers, such as 20188, are replaced with 0. In a header they stop the forward fill of the preceding year.
    Nearly all body values are non-year numbers too, so only the first and last such column index of each row is joined
    to the headers. The rare header with more than two is read in full.
    """
    text, zero = F.col("text"), F.lit("0")
    is_year = periods.valid_year(text.try_cast("double")).isNotNull()
    is_period = strip_text(text).isin(*periods.MONTH_LABELS, *periods.QUARTER_LABELS)

    aggregates = F.expr("array(min(col_idx), max(col_idx)) AS ends"), F.expr(
        "count(*) > 2 AS has_more"
    )
    stats = (
        blocks.cells.filter(is_number(text) & ~is_year)
        .groupBy(*ROW_KEY)
        .agg(*aggregates)
    )
    non_years = stats.join(
        blocks.rows.filter("row_idx = header_row").hint(blocks.header_join),
        [*ROW_KEY],
        "left_semi",
    )
    non_years, sizes = materialize_measured(
        non_years, read_whole=estimate_hash_table_bytes(non_years, where="has_more")
    )
    full_scan_headers = non_years.filter("has_more").hint(
        choose_join_hint(non_years.sparkSession, sizes["read_whole"])
    )
    if not sizes["read_whole"]:
        # limit(0) tells the optimiser that this side is empty, so it can eliminate the join.
        full_scan_headers = full_scan_headers.limit(0)

    axis_text = F.when(is_period, text).when(
        is_number(text), F.when(is_year, text).otherwise(zero)
    )
    flagged = blocks.cells.withColumn("text", axis_text).join(
        full_scan_headers, [*ROW_KEY], "left"
    )
    selected = flagged.filter(F.col("has_more") | (text != zero))
    return selected.select(*CELL_KEY, text).union(
        non_years.select(*ROW_KEY, F.explode("ends"), zero)
    )


def period_axis(blocks: Blocks) -> DataFrame:
    """Return the period and date of each crosstab column. Years are forward-filled before any columns are dropped."""
    text, year, month, quarter = map(F.col, ("text", "year", "month", "quarter"))
    header_year = F.when(F.col("depth") == 0, coerce_number(text))
    if blocks.header_join != "broadcast":
        blocks = replace(blocks, cells=_get_axis_cells(blocks))
    columns = (
        blocks.heading_cells()
        .withColumn("year", fill_right(header_year, BLOCK_KEY))
        .filter("depth = 1")
    )
    label = strip_text(text)
    parsed = columns.withColumns(
        {
            "year": periods.valid_year(year),
            "month": periods.month_number(label),
            "quarter": periods.quarter_number(label),
        }
    )
    return parsed.filter(
        "year IS NOT NULL AND coalesce(month, quarter) IS NOT NULL"
    ).select(
        *BLOCK_KEY,
        "col_idx",
        "year",
        F.when(month.isNotNull(), periods.MONTHLY)
        .otherwise(periods.QUARTERLY)
        .alias("frequency"),
        F.coalesce(
            periods.month_label(year, month), periods.quarter_label(year, quarter)
        ).alias("period"),
        F.coalesce(
            periods.month_start(year, month), periods.quarter_end(year, quarter)
        ).alias("date"),
    )


def get_dated_cells(blocks: Blocks, cells: DataFrame | None = None) -> DataFrame:
    """Return the non-blank crosstab cells in labelled rows and dated columns, taken from ``cells`` if given."""
    source = blocks if cells is None else replace(blocks, cells=cells)
    return source.cells_at(blocks.series_rows(), period_axis(blocks), "date")


def melt_crosstabs(blocks: Blocks) -> DataFrame:
    """Unpivot all crosstabs into one row per numeric cell, with its date, code and concept."""
    text = F.col("text")
    # A double is cheaper to shuffle than the workbook's string representation of up to 17 digits.
    numeric_cells = blocks.cells.filter(is_number(text)).select(
        *CELL_KEY, text.try_cast("double").alias("value")
    )
    return get_dated_cells(blocks, numeric_cells).select(
        *BLOCK_KEY,
        "row_idx",
        "col_idx",
        "code",
        "concept",
        "date",
        periods.infer_frequency(F.col("date")).alias("frequency"),
        "value",
    )
