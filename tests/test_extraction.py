from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridseries.layouts import (
    CIVIL_WORKS,
    EMPLOYMENT,
    INVESTMENT,
    LABELLED_QUARTERLY_CROSSTAB,
    PRESETS,
)
from gridseries.operators.sheets.cells import BAND_ROWS
from gridseries.operators.sheets.extract import RejectedInputError, extract
from tests.support import create_df, grid_to_cells, collect_sorted_rows
from tests.workbooks import EMPLOYMENT_GRID, INVESTMENT_GRID, PANEL_GRID

PANEL_SHEET = CIVIL_WORKS[0].sheet


def blank_out_rows(grid, *row_indices):
    return [[] if row_idx in row_indices else row for row_idx, row in enumerate(grid)]


@pytest.fixture(scope="module")
def cells(spark):
    marker_first_grid = [
        *INVESTMENT_GRID[3:5],
        INVESTMENT_GRID[7][:1],
        INVESTMENT_GRID[5],
    ]
    sheets = [
        ("investment", INVESTMENT.sheet, INVESTMENT_GRID),
        ("fallback", INVESTMENT.sheet, blank_out_rows(INVESTMENT_GRID, 6)),
        ("marker first", INVESTMENT.sheet, marker_first_grid),
        ("lowest header", INVESTMENT.sheet, INVESTMENT_GRID, 76),
        ("header too low", INVESTMENT.sheet, INVESTMENT_GRID, 77),
        (
            "row in second block",
            INVESTMENT.sheet,
            blank_out_rows(INVESTMENT_GRID, 5, 6),
        ),
        ("renamed", INVESTMENT.sheet.upper(), INVESTMENT_GRID),
        ("employment", EMPLOYMENT.sheet, EMPLOYMENT_GRID, 500),
        ("unaccented", EMPLOYMENT.sheet, EMPLOYMENT_GRID[:5]),
        ("panel", PANEL_SHEET, PANEL_GRID),
        ("narrow", PANEL_SHEET, [row[:8] for row in PANEL_GRID]),
        ("only far right", PANEL_SHEET, [[None] * 9 + ["note"]]),
    ]
    return create_df(
        spark,
        "sheet_cells",
        [cell for sheet in sheets for cell in grid_to_cells(*sheet)],
    )


@pytest.fixture(scope="module")
def extraction(cells):
    return extract(cells, PRESETS)


@pytest.fixture(scope="module")
def figures(extraction):
    figures_by_workbook = {}
    for path, *figure in collect_sorted_rows(
        extraction.figures, "path", "date", "value"
    ):
        figures_by_workbook.setdefault(path, []).append(tuple(figure))
    return figures_by_workbook


def test_uses_leftmost_number_per_quarter_and_forward_fills_over_provisional_year(
    figures,
):
    assert figures["investment"] == [
        (date(2022, 3, 31), 10),
        (date(2022, 6, 30), 11.5),
        (date(2022, 12, 31), 13),
        (date(2023, 3, 31), 20),
        (date(2023, 6, 30), 31),
    ]
    assert figures["lowest header"] == figures["investment"]


def test_falls_back_to_first_code_match_when_description_is_missing(figures):
    assert [value for _, value in figures["fallback"]] == [1] * 6


def test_ignores_end_marker_in_first_row_of_block(figures):
    assert figures["marker first"] == figures["fallback"]


def test_monthly_crosstab_keeps_duplicate_periods_and_null_values(figures):
    assert figures["employment"] == [
        (date(2015, 1, 1), 100),
        (date(2015, 2, 1), None),
        (date(2015, 12, 1), 103),
        (date(2016, 1, 1), 104),
        (date(2016, 1, 1), 105),
    ]


def test_panel_yields_six_series_and_forward_fills_year_from_annual_row(figures):
    assert sorted({period_date for period_date, _ in figures["panel"]}) == [
        date(1999, 3, 31),
        date(1999, 6, 30),
        date(2000, 3, 31),
    ]
    assert len(figures["panel"]) == 18
    assert sum(value or 0 for _, value in figures["panel"]) == 163


def test_every_sheet_is_either_extracted_or_rejected(extraction, figures):
    rejection_reasons = dict(
        collect_sorted_rows(extraction.rejected_sheets, "path", "reason")
    )
    assert rejection_reasons == {
        "header too low": "no_header",
        "only far right": "no_header",
        "row in second block": "no_row",
        "unaccented": "no_row",
        "narrow": "too_narrow",
    }
    assert figures.keys() == {
        "investment",
        "fallback",
        "marker first",
        "lowest header",
        "employment",
        "panel",
    }


def test_strict_mode(cells):
    with pytest.raises(RejectedInputError, match="too_narrow"):
        extract(cells.filter("path = 'narrow'"), PRESETS, strict=True)
    assert (
        extract(
            cells.filter("path = 'investment'"), PRESETS, strict=True
        ).figures.count()
        == 5
    )


def test_rejects_unknown_layout_kind():
    with pytest.raises(ValueError, match="monthly_crosstab"):
        replace(EMPLOYMENT, kind="monthly")


def test_parses_provisional_years_when_enabled(cells):
    figures_df = extract(
        cells.filter("path = 'investment'"), [INVESTMENT], provisional_years=True
    ).figures
    assert collect_sorted_rows(
        figures_df.filter("year(date) > 2022"), "date", "value", "row_idx", "col_idx"
    ) == [
        (date(2023, 3, 31), 20, 6, 7),
        (date(2024, 3, 31), 30, 6, 9),
        (date(2024, 6, 30), 31, 6, 10),
    ]


def test_extracts_labelled_quarterly_crosstab(spark):
    layout = replace(EMPLOYMENT, kind=LABELLED_QUARTERLY_CROSSTAB, sheet="S")
    grid = [["Concepto", 2020], [None, "I", "Ene", "I"], ["Construcción", 1, 2, 3]]
    figures_df = extract(
        create_df(spark, "sheet_cells", grid_to_cells("book", "S", grid)), [layout]
    ).figures
    assert collect_sorted_rows(figures_df, "date", "value") == [
        (date(2020, 3, 31), 1),
        (date(2020, 3, 31), 3),
    ]


def test_forward_fills_year_across_row_bands_in_large_panel(spark, as_on_a_cluster):
    num_rows = 10 * BAND_ROWS
    rows_per_year = 3 * BAND_ROWS + 5
    year_expr = f"2000 + id DIV {rows_per_year}"
    texts_expr = f"array(NULL, if(id % {rows_per_year} = 0, string({year_expr}), NULL), 'II', string({year_expr}))"
    body_df = spark.range(num_rows).selectExpr(
        "'tall' AS path",
        "'S' AS sheet",
        "int(id + 2) AS row_idx",
        f"posexplode({texts_expr}) AS (col_idx, text)",
    )
    cells_df = body_df.unionByName(
        create_df(spark, "sheet_cells", grid_to_cells("tall", "S", PANEL_GRID[:1]))
    )
    figures_df = extract(
        cells_df, [replace(CIVIL_WORKS[0], sheet="S", min_width=0)]
    ).figures
    assert collect_sorted_rows(
        figures_df.agg(F.count_if(F.year("date") == F.col("value")))
    ) == [(num_rows,)]
