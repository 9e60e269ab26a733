"""Read panels: tables with year and quarter columns followed by one column per measure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import coerce_number
from gridseries.functions.periods import (
    quarter_end,
    quarter_number,
    valid_year,
    parse_year,
)
from gridseries.functions.text import strip_text
from gridseries.layouts import (
    PANEL_HEADER,
    PANEL_MEASURES,
    PANEL_QUARTER_COL,
    PANEL_YEAR_COL,
)
from gridseries.operators.sheets.cells import fill_down, pivot_to_named_columns
from gridseries.operators.tidy.rows import unpivot_measures
from gridseries.schemas import ROW_KEY, SHEET_KEY
from gridseries.storage.workspace import materialize, materialize_with_join_hint


def read_panels(
    cells: DataFrame,
    headers: DataFrame,
    measures: Mapping[str, int],
    sheet_key: Sequence[str] = SHEET_KEY,
    provisional_years: bool = False,
) -> DataFrame:
    """Parse rows with a valid period below each ``header_row`` into ``year``, ``quarter`` and numeric measures.

    The year is forward-filled before filtering, so it still propagates from rows that have no quarter.
    """
    text, year = F.col("text"), F.col("year")
    column_specs = {
        "year": (PANEL_YEAR_COL, parse_year(text, provisional_years)),
        "quarter": (PANEL_QUARTER_COL, quarter_number(strip_text(text))),
        **{
            name: (position, coerce_number(text)) for name, position in measures.items()
        },
    }
    panel_cells = cells.join(headers, [*sheet_key], "left_semi")
    rows = materialize(
        pivot_to_named_columns(panel_cells, column_specs, [*sheet_key, "row_idx"])
    )
    filled_rows = fill_down(
        rows,
        {"year": year, "year_row": F.when(year.isNotNull(), F.col("row_idx"))},
        sheet_key,
    )
    # Only accept years that come from the data rows, which start two rows below the header.
    data_rows = filled_rows.join(headers, [*sheet_key]).filter(
        "year_row - header_row >= 2"
    )
    return data_rows.withColumn("year", valid_year(year)).filter(
        "year IS NOT NULL AND quarter IS NOT NULL"
    )


def panel_wide_table(cells: DataFrame) -> DataFrame:
    """Read ``year``, ``quarter`` and the six measures from every sheet with a panel header, regardless of its name."""
    col_idx = F.col("col_idx")
    label = strip_text(F.col("text"))
    expected_label = F.when(col_idx == PANEL_YEAR_COL, PANEL_HEADER[0]).otherwise(
        PANEL_HEADER[1]
    )
    header_cells = cells.filter(
        col_idx.isin(PANEL_YEAR_COL, PANEL_QUARTER_COL) & (label == expected_label)
    )
    header_rows = (
        header_cells.groupBy(*ROW_KEY)
        .count()
        .filter(F.col("count") == len(PANEL_HEADER))
    )
    headers = header_rows.groupBy(*SHEET_KEY).agg(F.min("row_idx").alias("header_row"))
    measures = {name: position for position, name, _ in PANEL_MEASURES}
    rows = read_panels(cells, materialize_with_join_hint(headers), measures)
    return rows.select(*ROW_KEY, "year", "quarter", *measures)


def unpivot_panels(cells: DataFrame) -> DataFrame:
    """Unpivot ``panel_wide_table`` to one dated ``value`` per row and ``measure``, null for non-numeric cells."""
    wide_df = panel_wide_table(cells).withColumn(
        "date", quarter_end(F.col("year"), F.col("quarter"))
    )
    measures = {name: name for _, name, _ in PANEL_MEASURES}
    return unpivot_measures(wide_df, [*ROW_KEY, "date"], measures).withColumnRenamed(
        "indicator", "measure"
    )
