"""Helpers for reading spreadsheet data stored as one row per cell."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.functions.numbers import coerce_number
from gridseries.functions.periods import month_number, quarter_number
from gridseries.functions.text import strip_text
from gridseries.operators.ordered import with_running_columns
from gridseries.schemas import CELL_KEY, ROW_KEY, SHEET_KEY

# Large sheets are partitioned into bands of this many rows so they can be processed in parallel.
BAND_ROWS = 4096


def coerce_cells(cells: DataFrame) -> DataFrame:
    """Parse each non-blank cell into ``label`` (stripped text), ``number``, ``month`` and ``quarter`` columns."""
    text, label = F.col("text"), F.col("label")
    labelled_cells = cells.filter(text.isNotNull()).withColumn(
        "label", strip_text(text)
    )
    return labelled_cells.select(
        *CELL_KEY,
        label,
        coerce_number(text).alias("number"),
        month_number(label).alias("month"),
        quarter_number(label).alias("quarter"),
    )


def extent(index_col: str) -> Column:
    """Return an aggregate for the maximum ``row_idx`` or ``col_idx`` of non-blank cells plus one, or 0 if none."""
    return F.expr(f"coalesce(max({index_col}) FILTER (WHERE text IS NOT NULL) + 1, 0)")


def pivot_to_named_columns(
    cells: DataFrame,
    columns: Mapping[str, tuple[int, Column]],
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Pivot cells to one row per sheet row.

    ``columns`` maps each output name to a column index and an expression that parses that cell's ``text``.
    """
    col_idx = F.col("col_idx")
    selected_cells = cells.filter(
        col_idx.isin(sorted({position for position, _ in columns.values()}))
    )
    return selected_cells.groupBy(*row_key).agg(
        *(
            F.max(F.when(col_idx == position, expr)).alias(name)
            for name, (position, expr) in columns.items()
        )
    )


def fill_right(value: str | Column, keys: Sequence[str]) -> Column:
    """Forward-fill ``value`` in ``col_idx`` order, partitioned by ``keys``. Partitions are assumed to be small."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("col_idx")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.last(value, ignorenulls=True).over(window)


def fill_down(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str] = SHEET_KEY,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Forward-fill ``values`` and add running ``counts`` in ``row_idx`` order, partitioning the work by row band."""
    return with_running_columns(
        rows,
        keys,
        "row_idx",
        F.expr(f"row_idx DIV {BAND_ROWS}"),
        latest=values,
        counts=counts,
    )
