"""Locate each layout in the sheets with a matching name, or report why the match failed.

Only the first three columns are compared with the layouts, and only matching cells are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import is_number
from gridseries.functions.text import strip_text
from gridseries.layouts import (
    LABELLED_QUARTERLY_CROSSTAB,
    MONTHLY_CROSSTAB,
    QUARTERLY_CROSSTAB,
    QUARTERLY_PANEL,
)
from gridseries.operators.sheets.cells import extent
from gridseries.operators.skew import skew_join_aggregates
from gridseries.schemas import SHEET_KEY
from gridseries.storage.workspace import estimate_plan_bytes

# Number of leading rows to search for a quarterly crosstab header.
HEADER_SEARCH_ROWS = 80

_MAX_BROADCAST_LAYOUT_BYTES = 4 << 20

_RULE_COLUMNS = (
    "sheet",
    "shape",
    "first_label",
    "second_label",
    "row_label",
    "description",
)

_LAYOUT_SHAPE_EXPR = f"""CASE WHEN kind = '{QUARTERLY_CROSSTAB}' THEN 'coded'
                  WHEN kind IN ('{MONTHLY_CROSSTAB}', '{LABELLED_QUARTERLY_CROSSTAB}') THEN 'labelled'
                  WHEN kind = '{QUARTERLY_PANEL}' THEN 'panel' END"""

_IS_COMPLETE = """first_label IS NOT NULL AND CASE shape
    WHEN 'coded' THEN second_label IS NOT NULL AND row_label IS NOT NULL
    WHEN 'labelled' THEN row_label IS NOT NULL
    WHEN 'panel' THEN second_label IS NOT NULL AND value_col IS NOT NULL
    ELSE false END"""

# SQL predicate for each role a cell can have in a layout.
_CELL_ROLE_CONDITIONS = {
    "in_header": f"""CASE shape
        WHEN 'coded' THEN row_idx < {HEADER_SEARCH_ROWS}
            AND CASE col_idx WHEN 0 THEN label = first_label WHEN 1 THEN label = second_label ELSE numeric END
        WHEN 'labelled' THEN CASE col_idx WHEN 0 THEN label = first_label WHEN 1 THEN numeric END
        WHEN 'panel' THEN CASE col_idx WHEN 1 THEN label = first_label WHEN 2 THEN label = second_label END END""",
    "ends_block": "shape = 'coded' AND col_idx = 0 AND label = first_label",
    "is_series": "shape != 'panel' AND col_idx = 0 AND label = row_label",
    "is_preferred": "shape = 'coded' AND col_idx = 1 AND contains(lower(label), lower(description))",
}

_REJECT_REASON = f"""CASE WHEN NOT ({_IS_COMPLETE}) THEN 'incomplete_layout'
                          WHEN header_row IS NULL THEN 'no_header'
                          WHEN shape != 'panel' AND series_row IS NULL THEN 'no_row'
                          WHEN width < min_width THEN 'too_narrow' END"""


def broadcast_layouts_if_small(
    layouts: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the layout table is small. Its join key, the sheet name, is a poor shuffle key.

    For a table derived row by row from another, pass the source as ``like`` to use its size estimate instead.
    """
    return (
        F.broadcast(layouts)
        if estimate_plan_bytes(like or layouts) <= _MAX_BROADCAST_LAYOUT_BYTES
        else layouts
    )


def filter_cells_by_layout_sheets(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the cells of sheets referenced by at least one layout."""
    return cells.join(broadcast_layouts_if_small(layouts), "sheet", "left_semi")


def match_layouts_to_sheets(
    cells: DataFrame, layouts: DataFrame, sheet_key: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Return ``header_row``, ``series_row`` and any reject ``reason`` per layout and sheet with a matching name.

    The header is the first matching row. The series is the first row with the layout's row label at least two rows
    below the header; rows with the preferred description take priority. In a coded crosstab the search stops where
    the header's first label repeats, unless that is in the block's first row. ``row_cells`` is an upper bound on the
    number of cells in any row of the sheet.
    """
    layout_specs = layouts.selectExpr(
        "layout_id",
        "kind",
        "sheet",
        f"{_LAYOUT_SHAPE_EXPR} AS shape",
        "get(header_labels, 0) AS first_label",
        "get(header_labels, 1) AS second_label",
        "row_label",
        "description",
        "value_col",
        "min_width" if "min_width" in layouts.columns else "0 AS min_width",
    )
    # Layouts that differ only by value column, such as a panel's measures, share one rule and are matched once.
    layout_specs = layout_specs.withColumn(
        "rule", F.xxhash64(F.to_json(F.struct(*_RULE_COLUMNS)))
    )
    rules = broadcast_layouts_if_small(
        layout_specs.select("rule", *_RULE_COLUMNS).distinct(), like=layouts
    )
    match_key = [*sheet_key, "rule"]
    anchor_rows = _find_anchor_rows(cells, rules, match_key)
    headers = (
        anchor_rows.filter("is_header")
        .groupBy(*match_key)
        .agg(F.min("row_idx").alias("header_row"))
    )
    # Computing the width scans the text of every cell, so skip it unless a layout requires a minimum width.
    width = extent("col_idx") if "min_width" in layouts.columns else F.lit(0)
    row_cells = F.expr(
        "least(count(*), bigint(max(col_idx)) - min(col_idx) + 1) AS row_cells"
    )
    widths = cells.groupBy(*sheet_key).agg(width.alias("width"), row_cells)
    sheet_rule_pairs = widths.join(rules.select("sheet", "rule"), "sheet")

    candidates = skew_join_aggregates(anchor_rows, headers, match_key).unionByName(
        sheet_rule_pairs, allowMissingColumns=True
    )
    match_positions = candidates.groupBy(*match_key).agg(
        F.max("width").alias("width"),
        F.max("row_cells").alias("row_cells"),
        F.min("header_row").alias("header_row"),
        F.expr(
            "min(row_idx) FILTER (WHERE ends_block AND row_idx - header_row > 2) AS block_end"
        ),
        F.expr(
            "min(row_idx) FILTER (WHERE is_series AND row_idx - header_row >= 2) AS first_row"
        ),
        F.expr(
            "min(row_idx) FILTER (WHERE is_series AND is_preferred AND row_idx - header_row >= 2) AS best_row"
        ),
    )
    series_row_expr = "coalesce(if(best_row >= block_end, NULL, best_row), if(first_row >= block_end, NULL, first_row))"
    return (
        match_positions.withColumn("series_row", F.expr(series_row_expr))
        .join(broadcast_layouts_if_small(layout_specs, like=layouts), ["sheet", "rule"])
        .withColumn("reason", F.expr(_REJECT_REASON))
        .select(
            *sheet_key,
            "layout_id",
            "kind",
            "header_row",
            "series_row",
            "value_col",
            "row_cells",
            "reason",
        )
    )


def _find_anchor_rows(
    cells: DataFrame, rules: DataFrame, match_key: Sequence[str]
) -> DataFrame:
    """Find the header rows, block boundaries and candidate series rows for each sheet and rule."""
    text = F.col("text")
    leading_cells = cells.filter("col_idx IN (0, 1, 2)").withColumns(
        {"label": strip_text(text), "numeric": is_number(text)}
    )
    # Encode each row's roles as a bitmask: the lowest three bits for the header columns, then one per other role.
    # Both consumers of this DataFrame then need the same aggregate, so Spark computes it only once.
    role_bits = {
        "in_header": "shiftleft(1, col_idx)",
        "ends_block": 8,
        "is_series": 16,
        "is_preferred": 32,
    }
    bitmask_expr = " | ".join(
        f"if({_CELL_ROLE_CONDITIONS[role]}, {bit}, 0)"
        for role, bit in role_bits.items()
    )
    matched_cells = (
        leading_cells.join(rules, "sheet")
        .withColumn("roles", F.expr(bitmask_expr))
        .filter("roles != 0")
    )
    rows = matched_cells.groupBy(*match_key, "shape", "row_idx").agg(
        F.bit_or("roles").alias("roles")
    )
    return rows.selectExpr(
        *match_key,
        "row_idx",
        "bit_count(roles & 7) = if(shape = 'coded', 3, 2) AS is_header",
        *(
            f"roles & {bit} != 0 AS {role}"
            for role, bit in role_bits.items()
            if role != "in_header"
        ),
    ).filter("is_header OR ends_block OR is_series")
