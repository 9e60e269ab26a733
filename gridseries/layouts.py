"""Layouts define where a series is located in a sheet. Adding a series requires a new layout, not new code."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.periods import MONTHLY, QUARTERLY
from gridseries.schemas import INPUT_TABLES

QUARTERLY_CROSSTAB = "quarterly_crosstab"
MONTHLY_CROSSTAB = "monthly_crosstab"
LABELLED_QUARTERLY_CROSSTAB = "labelled_quarterly_crosstab"
QUARTERLY_PANEL = "quarterly_panel"
KINDS = (
    QUARTERLY_CROSSTAB,
    MONTHLY_CROSSTAB,
    LABELLED_QUARTERLY_CROSSTAB,
    QUARTERLY_PANEL,
)

PANEL_YEAR_COL = 1
PANEL_QUARTER_COL = 2


@dataclass(frozen=True, kw_only=True)
class Layout:
    """Specification of one series to extract from every sheet named ``sheet``. Column indices are zero-based.

    ``quarterly_crosstab``
        Two header labels in columns 0 and 1, then years above a row of quarters. The series is the row of the
        first block with code ``row_label``, preferring one whose column 1 contains ``description``.
    ``monthly_crosstab``
        One header label in column 0, then years above a row of months. The series is the row ``row_label``.
    ``labelled_quarterly_crosstab``
        Same as ``monthly_crosstab``, with quarters instead of months.
    ``quarterly_panel``
        Two header labels in columns 1 and 2, with years and quarters in the rows below them. The series is
        column ``value_col``. A sheet with fewer than ``min_width`` columns is rejected.
    """

    kind: str
    sheet: str
    header_labels: tuple[str, ...]
    row_label: str | None = None
    description: str | None = None
    value_col: int | None = None
    indicator: str
    source: str | None = None
    unit: str | None = None
    frequency: str | None = None
    min_width: int = 0

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown kind of layout {self.kind!r}; choose one of {', '.join(KINDS)}"
            )


# The publisher's own header labels, sheet names, codes and series names for the eight preset series.
CODED_HEADER = ("Clasificación Cuentas Nacionales", "Concepto")
LABELLED_HEADER = ("Concepto",)
PANEL_HEADER = ("Año", "Trimestre")

INVESTMENT = Layout(
    kind=QUARTERLY_CROSSTAB,
    sheet="Cuadro 5",
    header_labels=CODED_HEADER,
    row_label="AN112",
    description="Otros edificios y estructuras",
    indicator="FBCF - Otros edificios y estructuras (AN112)",
    source="DANE - Cuentas Nacionales (Cuadro 5)",
    unit="(según anexo, valores en constantes)",
    frequency=QUARTERLY,
)

EMPLOYMENT = Layout(
    kind=MONTHLY_CROSSTAB,
    sheet="ocup ramas mes tnal CIIU 4",
    header_labels=LABELLED_HEADER,
    row_label="Construcción",
    indicator="GEIH - Ocupados (Construcción)",
    source="DANE - GEIH (ramas CIIU4, mensual)",
    unit="Miles de personas (ver anexo)",
    frequency=MONTHLY,
)

# Civil-works panel measures as (sheet column index, wide-table column name, indicator).
PANEL_MEASURES = (
    (3, "iioc_total", "IIOC - Total"),
    (4, "c4001", "IIOC - 4001 (vías/carreteras/puentes)"),
    (5, "c4002", "IIOC - 4002 (férreas/aeropuertos/transporte masivo)"),
    (6, "c4003", "IIOC - 4003 (puertos/represas/acueductos/alcantarillado)"),
    (7, "c4004", "IIOC - 4004 (minería/tuberías)"),
    (8, "c4008", "IIOC - 4008 (otras obras de ingeniería)"),
)

CIVIL_WORKS = tuple(
    Layout(
        kind=QUARTERLY_PANEL,
        sheet="Anexo A3",
        header_labels=PANEL_HEADER,
        value_col=column,
        indicator=indicator,
        source="DANE - IIOC (Anexo A3)",
        unit="Índice",
        frequency=QUARTERLY,
        min_width=9,
    )
    for column, _, indicator in PANEL_MEASURES
)

PRESETS = (INVESTMENT, EMPLOYMENT, *CIVIL_WORKS)

# The sheet a registered workbook must contain, keyed by workbook family.
REQUIRED_SHEETS = {
    "cuentas": INVESTMENT.sheet,
    "empleo": EMPLOYMENT.sheet,
    "obras": CIVIL_WORKS[0].sheet,
}


def load_layouts(path: str) -> list[Layout]:
    """Load layouts from a JSON file containing a list of objects with the fields of ``Layout``."""
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    return [
        Layout(**{**entry, "header_labels": tuple(entry["header_labels"])})
        for entry in entries
    ]


def get_sheet_names(layouts: Sequence[Layout]) -> list[str]:
    """Return the sorted, distinct sheet names referenced by the layouts."""
    return sorted({layout.sheet for layout in layouts})


def build_layout_table(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build a DataFrame of the layouts with a one-based ``layout_id``."""
    if not layouts:
        raise ValueError("At least one layout is needed")
    rows = [
        {"layout_id": layout_id, **asdict(layout)}
        for layout_id, layout in enumerate(layouts, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), f"{INPUT_TABLES['sheet_layouts']}, min_width int"
    )
