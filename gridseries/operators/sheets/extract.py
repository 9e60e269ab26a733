"""Layout-driven extraction of series from any number of workbooks.

Layouts are first matched to sheets, then only the matched rows are read. All work is keyed by sheet row or row band,
so even a sheet with a million rows is distributed across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import coerce_number
from gridseries.functions.periods import (
    month_number,
    month_start,
    quarter_end,
    quarter_number,
    valid_year,
    parse_year,
)
from gridseries.functions.text import strip_text
from gridseries.layouts import (
    MONTHLY_CROSSTAB,
    QUARTERLY_CROSSTAB,
    QUARTERLY_PANEL,
    Layout,
    build_layout_table,
    get_sheet_names,
)
from gridseries.operators.sheets.cells import fill_right
from gridseries.operators.sheets.panels import read_panels
from gridseries.operators.sheets.placement import (
    broadcast_layouts_if_small,
    filter_cells_by_layout_sheets,
    match_layouts_to_sheets,
)
from gridseries.operators.tidy.rows import select_tidy_columns, union_series
from gridseries.storage.workspace import (
    choose_join_hint,
    materialize_measured,
    estimate_num_partitions,
    estimate_hash_table_bytes,
)

_IS_PANEL = f"kind = '{QUARTERLY_PANEL}'"


class RejectedInputError(ValueError):
    """Raised in strict mode when a file or sheet cannot be used."""


@dataclass(frozen=True)
class Extraction:
    """The result of applying layouts to cells: extracted values, rejected sheets and matched headers.

    ``figures`` has ``layout_id``, the workbook keys, the ``sheet``, ``row_idx`` and ``col_idx`` of each source cell,
    and the tidy columns. ``rejects`` has ``layout_id``, the workbook keys, ``sheet`` and ``reason``. ``headers`` lists
    the matched sheets, with ``header_row`` instead of ``reason``.
    """

    figures: DataFrame
    rejects: DataFrame
    headers: DataFrame

    @property
    def rejected_sheets(self) -> DataFrame:
        """Rejects deduplicated across layouts, for presets that read several series from one sheet."""
        return self.rejects.drop("layout_id").distinct()


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise ``RejectedInputError`` with sample rows if ``rejects`` is not empty."""
    if examples := rejects.take(5):
        raise RejectedInputError(
            f"Unusable input, for example: {[row.asDict() for row in examples]}"
        )


def extract(
    cells: DataFrame,
    layouts: Sequence[Layout] | DataFrame,
    *,
    strict: bool = False,
    provisional_years: bool = False,
    keys: Sequence[str] = ("path",),
) -> Extraction:
    """Apply each layout to every sheet with a matching name. ``keys`` identify a workbook.

    Years are forward-filled until the next numeric cell. By default a label such as ``2024p`` is non-numeric, so its
    values are assigned to the preceding year; ``provisional_years`` parses it as 2024.

    Quarterly crosstabs keep the leftmost numeric value per quarter. Other layout kinds return every period, including
    duplicates, with a null value for non-numeric cells. ``strict`` fails fast if any sheet is rejected.
    """
    if isinstance(layouts, DataFrame):
        candidate_cells = filter_cells_by_layout_sheets(cells, layouts)
    else:
        candidate_cells = _filter_sheets(cells, get_sheet_names(layouts))
        unused_columns = (
            () if any(layout.min_width for layout in layouts) else ("min_width",)
        )
        layouts = build_layout_table(cells.sparkSession, layouts).drop(*unused_columns)

    sheet_key = [*keys, "sheet"]
    placements = match_layouts_to_sheets(candidate_cells, layouts, sheet_key)
    # Each set has at most one entry per layout. Used as literal filters, they are pushed down to the extraction scans.
    placements, stats = materialize_measured(
        placements,
        size=estimate_hash_table_bytes(placements),
        crosstab_sheets=F.expr(
            f"collect_set(if(reason IS NULL AND NOT {_IS_PANEL}, sheet, NULL))"
        ),
        crosstab_columns=F.expr(
            f"coalesce(sum(if(reason IS NULL AND NOT {_IS_PANEL}, row_cells, 0)), 0)"
        ),
        panel_sheets=F.expr(
            f"collect_set(if(reason IS NULL AND {_IS_PANEL}, sheet, NULL))"
        ),
        panel_columns=F.expr(
            f"collect_set(if(reason IS NULL AND {_IS_PANEL}, value_col, NULL))"
        ),
    )
    rejects = placements.filter("reason IS NOT NULL").select(
        "layout_id", *sheet_key, "reason"
    )
    if strict:
        fail_on_rejects(rejects)

    matches = placements.filter("reason IS NULL").hint(
        choose_join_hint(cells.sparkSession, stats["size"])
    )
    figure_dfs = []
    if stats["panel_sheets"]:
        panel_cells = _filter_sheets(cells, stats["panel_sheets"])
        figure_dfs.append(
            _extract_panel_figures(
                panel_cells,
                matches,
                stats["panel_columns"],
                sheet_key,
                provisional_years,
            )
        )
    if stats["crosstab_sheets"] or not figure_dfs:
        crosstab_cells = _filter_sheets(cells, stats["crosstab_sheets"])
        figure_dfs.append(
            _extract_crosstab_figures(
                crosstab_cells,
                matches,
                stats["crosstab_columns"],
                sheet_key,
                provisional_years,
            )
        )
    series_metadata = broadcast_layouts_if_small(layouts).select(
        "layout_id", "indicator", "source", "unit", "frequency"
    )
    match_key = ["layout_id", *sheet_key]
    figures = select_tidy_columns(
        union_series(*figure_dfs).join(series_metadata, "layout_id"),
        keep=[*match_key, "row_idx", "col_idx"],
    )
    return Extraction(figures, rejects, matches.select(*match_key, "header_row"))


def _filter_sheets(cells: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    return cells.filter(F.col("sheet").isin(sorted(sheet_names)))


def _extract_crosstab_figures(
    cells: DataFrame,
    matches: DataFrame,
    n_columns: int,
    sheet_key: Sequence[str],
    provisional_years: bool,
) -> DataFrame:
    """Extract the values in each series row, dated by the year and month or quarter headers above them.

    ``n_columns`` is an upper bound on the total number of series cells, used to choose the partition count.
    """
    match_key = [*sheet_key, "layout_id"]
    target_rows = matches.filter(f"NOT {_IS_PANEL}").selectExpr(
        *match_key,
        f"kind = '{QUARTERLY_CROSSTAB}' AS coded",
        f"kind = '{MONTHLY_CROSSTAB}' AS monthly",
        "series_row",
        "stack(3, 'year', header_row, 'period', header_row + 1, 'value', series_row) AS (part, row_idx)",
    )
    target_cells = cells.join(target_rows, [*sheet_key, "row_idx"]).filter(
        "col_idx >= if(coded, 2, 1)"
    )

    text = F.col("text")
    part = F.col("part")
    is_monthly = F.col("monthly")
    period_number = F.when(is_monthly, month_number(strip_text(text))).otherwise(
        quarter_number(strip_text(text))
    )
    # Each match has only three sheet rows, so one shuffle into small partitions covers both groupBys and the window.
    parsed_columns = (
        target_cells.repartition(
            estimate_num_partitions(cells.sparkSession, 3 * n_columns), *match_key
        )
        .groupBy(*match_key, "coded", "monthly", "series_row", "col_idx")
        .agg(
            F.max(F.when(part == "year", parse_year(text, provisional_years))).alias(
                "year"
            ),
            F.max(F.when(part == "period", period_number)).alias("period"),
            F.max(F.when(part == "value", coerce_number(text))).alias("value"),
        )
        .withColumn("year", fill_right("year", match_key))
    )
    year = valid_year(F.col("year"))
    period = F.col("period")
    date = F.when(is_monthly, month_start(year, period)).otherwise(
        quarter_end(year, period)
    )
    # Only coded crosstabs deduplicate repeated periods, keeping the leftmost numeric value.
    return (
        parsed_columns.filter("NOT coded OR value IS NOT NULL")
        .groupBy(
            *match_key,
            F.expr("series_row AS row_idx"),
            date.alias("date"),
            F.expr("if(coded, -1, col_idx) AS at"),
        )
        .agg(
            F.min("col_idx").alias("col_idx"),
            F.min_by("value", "col_idx").alias("value"),
        )
        .drop("at")
    )


def _extract_panel_figures(
    cells: DataFrame,
    matches: DataFrame,
    value_columns: Sequence[int],
    sheet_key: Sequence[str],
    provisional_years: bool,
) -> DataFrame:
    """Read each panel once, then select the value column for each layout matched to that sheet."""
    measures = {
        f"measure{i}": position for i, position in enumerate(sorted(value_columns))
    }
    rows = read_panels(
        cells, matches.filter(_IS_PANEL), measures, sheet_key, provisional_years
    )
    when_clauses = " ".join(
        f"WHEN {position} THEN {name}" for name, position in measures.items()
    )
    return rows.select(
        *sheet_key,
        "layout_id",
        "row_idx",
        F.expr("value_col AS col_idx"),
        quarter_end(F.col("year"), F.col("quarter")).alias("date"),
        F.expr(f"CASE value_col {when_clauses} END AS value"),
    )
