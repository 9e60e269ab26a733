"""Infer layouts for sheets that match no known layout.

Headers are detected by an adjacent period axis rather than by their text, and each block ends at the next header.
Candidate layouts are validated with the real extractor and proposed only if every value comes from the matched
header's block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import coerce_number, is_number
from gridseries.functions.periods import (
    MONTH_LABELS,
    MONTHLY,
    QUARTER_LABELS,
    QUARTERLY,
    valid_year,
)
from gridseries.functions.text import strip_text
from gridseries.layouts import (
    LABELLED_QUARTERLY_CROSSTAB,
    MONTHLY_CROSSTAB,
    PANEL_QUARTER_COL,
    QUARTERLY_CROSSTAB,
    QUARTERLY_PANEL,
)
from gridseries.operators.ordered import keep_first
from gridseries.operators.sheets.cells import fill_down
from gridseries.operators.sheets.extract import Extraction, extract
from gridseries.operators.sheets.placement import (
    filter_cells_by_layout_sheets,
    match_layouts_to_sheets,
)
from gridseries.operators.skew import skew_join_aggregates
from gridseries.operators.tidy.rows import union_series
from gridseries.schemas import ROW_KEY, SHEET_KEY
from gridseries.storage.workspace import materialize, materialize_with_join_hint

_DEFINITION_COLUMNS = ("kind", "sheet", "header_labels", "row_label", "value_col")
_LAYOUT_ID_EXPR = f"shiftrightunsigned(xxhash64(struct({', '.join(_DEFINITION_COLUMNS)})), 1) AS layout_id"
_BLOCK_COLUMNS = (*SHEET_KEY, "header_row", "kind", "header_labels", "confirmed")

_HEADER_KIND_EXPR = f"""CASE
    WHEN word0 AND word1 AND year2 AND quarters_below THEN '{QUARTERLY_CROSSTAB}'
    WHEN word0 AND year1 AND months_below THEN '{MONTHLY_CROSSTAB}'
    WHEN word0 AND year1 AND quarters_below THEN '{LABELLED_QUARTERLY_CROSSTAB}'
    WHEN word1 AND word2 AND NOT has_figures AND periods_run_down THEN '{QUARTERLY_PANEL}' END"""

_HEADER_LABELS_EXPR = f"""CASE kind WHEN '{QUARTERLY_CROSSTAB}' THEN array(label0, label1)
                               WHEN '{QUARTERLY_PANEL}' THEN array(label1, label2)
                               ELSE array(label0) END"""


def infer_layouts(
    cells: DataFrame, known_layouts: Sequence[DataFrame], row_roles: DataFrame
) -> DataFrame:
    """Infer one layout per detected series, in the layout table schema plus ``status`` and validation metrics.

    Only ``proposed`` layouts have a ``layout_id`` and can be appended directly to the layout table. A status of
    ``crosses_blocks`` means the layout would wrongly extract ``n_strays`` values from later blocks, and
    ``not_addressable`` means it extracts no values. ``n_blocks_missed`` counts blocks that contain the series but that
    no layout can address, usually because an earlier block has the same header; ``first_missed`` is the path and
    header row of the first such block.

    ``period_axis`` indicates whether periods run along ``columns`` or ``rows``. ``first_date``, ``last_date``,
    ``n_figures`` and ``n_workbooks`` come from the trial extraction. ``n_confirmed`` counts sheets whose header row
    was manually labelled as a header, and ``n_contradicted`` counts those where it was only given other roles.
    """
    all_known_layouts = _union_layout_tables(known_layouts)
    unmatched_cells = materialize(_get_unmatched_sheet_cells(cells, all_known_layouts))
    rows = materialize(
        _assign_rows_to_blocks(
            materialize(_compute_row_features(unmatched_cells)), row_roles
        )
    )
    series = _select_series_rows(rows).unionByName(
        _extract_panel_columns(unmatched_cells, rows), allowMissingColumns=True
    )
    # Exclude known definitions: a sheet rejected only for being too narrow would propose the same layout again.
    candidates = materialize(
        skew_join_aggregates(
            series, all_known_layouts, _DEFINITION_COLUMNS, "left_anti"
        )
    )
    layouts = materialize(_merge_layout_proposals(candidates))

    extraction = extract(unmatched_cells, layouts)
    blocks = candidates.selectExpr(_LAYOUT_ID_EXPR, *SHEET_KEY, "header_row").distinct()
    missed_blocks = (
        blocks.join(extraction.headers, blocks.columns, "left_anti")
        .groupBy("layout_id")
        .agg(
            F.count("*").alias("n_blocks_missed"),
            F.min(F.struct("path", "header_row")).alias("first_missed"),
        )
    )
    status_expr = """CASE WHEN n_strays > 0 THEN 'crosses_blocks'
                     WHEN n_figures > 0 THEN 'proposed'
                     WHEN n_blocks_missed > 0 THEN 'not_addressable' END"""
    with_metrics = layouts.join(
        _evaluate_extraction(extraction, rows), "layout_id", "left"
    ).join(missed_blocks, "layout_id", "left")
    with_status = with_metrics.withColumn("status", F.expr(status_expr)).filter(
        "status IS NOT NULL"
    )
    return with_status.fillna(
        0, ["n_figures", "n_workbooks", "n_strays", "n_blocks_missed"]
    ).withColumns(
        {
            "layout_id": F.expr("if(status = 'proposed', layout_id, NULL)"),
            "first_missed": F.expr(
                "first_missed.path || ':' || first_missed.header_row"
            ),
        }
    )


def _evaluate_extraction(extraction: Extraction, rows: DataFrame) -> DataFrame:
    """Compute extraction metrics per layout, including the number of values read from blocks after the matched one."""
    row_blocks = rows.selectExpr(*ROW_KEY, "header_row AS own_header_row")
    figures = extraction.figures.filter("value IS NOT NULL").join(
        extraction.headers, ["layout_id", *SHEET_KEY]
    )
    return (
        figures.join(row_blocks, [*ROW_KEY], "left")
        .groupBy("layout_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_figures"),
            F.count_distinct("path").alias("n_workbooks"),
            F.expr("count_if(own_header_row > header_row) AS n_strays"),
        )
    )


def _union_layout_tables(layout_tables: Sequence[DataFrame]) -> DataFrame:
    """Union the layout tables. IDs are only unique within a table, so each is hashed with its table's index."""
    rekeyed_tables = (
        table.withColumn("layout_id", F.xxhash64(F.lit(table_idx), "layout_id"))
        for table_idx, table in enumerate(layout_tables)
    )
    return materialize(union_series(*rekeyed_tables))


def _get_unmatched_sheet_cells(cells: DataFrame, known_layouts: DataFrame) -> DataFrame:
    """Return the non-blank cells of sheets that match no known layout."""
    placements = match_layouts_to_sheets(
        filter_cells_by_layout_sheets(cells, known_layouts), known_layouts
    )
    matched_sheets = materialize_with_join_hint(
        placements.filter("reason IS NULL").select(*SHEET_KEY).distinct()
    )
    return cells.filter("text IS NOT NULL").join(
        matched_sheets, [*SHEET_KEY], "left_anti"
    )


def _compute_row_features(cells: DataFrame) -> DataFrame:
    """Classify the first three cells of each row and flag rows containing months, quarters or numeric values."""
    label = F.col("label")
    typed_cells = cells.withColumn("label", strip_text(F.col("text"))).withColumns(
        {
            "numeric": is_number(F.col("text")),
            "year": valid_year(coerce_number(F.col("text"))).isNotNull(),
            "month": label.isin(*MONTH_LABELS),
            "quarter": label.isin(*QUARTER_LABELS),
        }
    )
    feature_exprs = {
        "label": "label",
        "year": "year",
        "word": "label != '' AND NOT (numeric OR month OR quarter)",
    }
    return typed_cells.groupBy(*ROW_KEY).agg(
        *(
            F.expr(
                f"max({expr}) FILTER (WHERE col_idx = {position}) AS {name}{position}"
            )
            for name, expr in feature_exprs.items()
            for position in range(3)
        ),
        F.expr("count_if(month) >= 2 AS has_months"),
        F.expr("count_if(quarter) >= 2 AS has_quarters"),
        F.expr("bool_or(numeric AND col_idx > 0) AS has_figures"),
        F.expr(
            f"bool_or(quarter AND col_idx = {PANEL_QUARTER_COL}) AND count_if(quarter) = 1 AS is_panel_row"
        ),
    )


def _assign_rows_to_blocks(rows: DataFrame, row_roles: DataFrame) -> DataFrame:
    """Assign each row to the nearest header at or above it. A header has labels beside or above a period axis."""
    crosstab_flags = rows.filter("has_months OR has_quarters").selectExpr(
        *SHEET_KEY,
        "row_idx - 1 AS row_idx",
        "has_months AS months_below",
        "has_quarters AS quarters_below",
    )
    panel_flags = rows.filter("is_panel_row").selectExpr(
        *SHEET_KEY, "row_idx - 2 AS row_idx", "true AS periods_run_down"
    )
    manual_labels = row_roles.groupBy(*ROW_KEY).agg(
        F.expr("bool_or(role = 'header') AS confirmed")
    )
    for context_df in (crosstab_flags, panel_flags, manual_labels):
        rows = rows.join(context_df, [*ROW_KEY], "left")
    header_expr = f"if(kind IS NULL, NULL, (row_idx AS header_row, kind, {_HEADER_LABELS_EXPR} AS header_labels, confirmed))"
    classified_rows = rows.withColumn("kind", F.expr(_HEADER_KIND_EXPR))
    classified_rows = materialize(
        classified_rows.selectExpr(
            *ROW_KEY, "label0", "label1", "has_figures", f"{header_expr} AS header"
        )
    )
    filled_rows = fill_down(classified_rows, {"header": F.col("header")})
    return (
        filled_rows.filter("header IS NOT NULL").select("*", "header.*").drop("header")
    )


def _select_series_rows(rows: DataFrame) -> DataFrame:
    """Select the crosstab body rows that have a label and numeric values."""
    body_rows = rows.filter(
        f"kind != '{QUARTERLY_PANEL}' AND row_idx - header_row >= 2"
    )
    return body_rows.filter(
        "label0 != '' AND label0 != header_labels[0] AND has_figures"
    ).selectExpr(
        *_BLOCK_COLUMNS,
        "label0 AS row_label",
        f"if(kind = '{QUARTERLY_CROSSTAB}', label1, NULL) AS wording",
    )


def _extract_panel_columns(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the value columns named in each panel's two header rows, preferring the name in the lower row."""
    panels = rows.filter(f"kind = '{QUARTERLY_PANEL}' AND row_idx = header_row")
    header_rows = panels.selectExpr(
        *_BLOCK_COLUMNS, "explode(array(header_row, header_row + 1)) AS row_idx"
    )
    header_cells = cells.filter(F.col("col_idx") > PANEL_QUARTER_COL).join(
        header_rows, [*ROW_KEY]
    )
    return header_cells.groupBy(
        *_BLOCK_COLUMNS, F.col("col_idx").alias("value_col")
    ).agg(F.max_by(strip_text(F.col("text")), "row_idx").alias("wording"))


def _merge_layout_proposals(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by definition, naming each layout with the most common wording across workbooks."""
    occurrences = candidates.select(
        *_DEFINITION_COLUMNS, "path", "confirmed", "wording"
    ).distinct()
    definition = F.struct(*_DEFINITION_COLUMNS).alias("definition")
    wording_counts = occurrences.groupBy(definition, "wording").count()
    top_wordings = keep_first(
        wording_counts, ["definition"], [F.desc("count"), F.asc_nulls_last("wording")]
    )
    definition_stats = (
        occurrences.drop("wording")
        .distinct()
        .groupBy(definition)
        .agg(
            F.min("path").alias("example_path"),
            F.expr("count_if(confirmed) AS n_confirmed"),
            F.expr("count_if(NOT confirmed) AS n_contradicted"),
        )
    )
    merged = top_wordings.join(definition_stats, "definition").select(
        "definition.*", "*"
    )
    return merged.selectExpr(
        _LAYOUT_ID_EXPR,
        "kind",
        "sheet",
        "header_labels",
        "row_label",
        f"if(kind = '{QUARTERLY_CROSSTAB}', wording, NULL) AS description",
        "value_col",
        "concat_ws(' - ', trim(sheet), row_label, wording) AS indicator",
        "trim(sheet) AS source",
        "CAST(NULL AS string) AS unit",
        f"if(kind = '{MONTHLY_CROSSTAB}', '{MONTHLY}', '{QUARTERLY}') AS frequency",
        f"if(kind = '{QUARTERLY_PANEL}', 'rows', 'columns') AS period_axis",
        "example_path",
        "n_confirmed",
        "n_contradicted",
    )
