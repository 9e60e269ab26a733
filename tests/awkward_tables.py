"""Small random input tables with frequent edge cases: ties, duplicates, nulls, cycles and malformed layouts.

All data is synthetic, including the corrupted text.
"""

import csv
import io
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from gridseries.layouts import CODED_HEADER
from gridseries.operators.sheets.cells import BAND_ROWS
from gridseries.schemas import TIDY_COLUMNS
from tests.support import append_to_table, series_rows

CODED = "Cuadro 5"
MONTHLY = "ocup ramas mes tnal CIIU 4"
PANEL = "Anexo A3"
OTHER = "Otra"
YEARS = [
    2020,
    2021,
    2021,
    2022,
    "2022.9",
    " 2023 ",
    "2024p",
    "2025 (p)",
    "20188",
    "1677",
    "2261",
    "inf",
    "nota",
]
QUARTERS = ["I", "II", "III", "IV"]
VALUES = [
    1,
    2,
    2,
    3,
    8,
    "1e1",
    " 4 ",
    "12.",
    "-0",
    "-",
    "n.d.",
    "1,5",
    "35f",
    " ",
    "-inf",
    "NaN",
    None,
]
CODES = ["AN112", " AN112\t", "AN112", "AX1", "", None, CODED_HEADER[0]]
CONCEPTS = [
    "Otros edificios y estructuras",
    "OTROS EDIFICIOS Y ESTRUCTURAS 1/",
    "Grúas (a+b)",
    "GRÚAS  (A+B)",
    None,
]
DECOMPOSED_LABEL = "Construccio\N{COMBINING ACUTE ACCENT}n"
BRANCHES = [
    "Construcción",
    "\xa0Construcción\n",
    DECOMPOSED_LABEL,
    "CONSTRUCCIÓN",
    "Pesca",
    " ",
]
# The last two sort differently by code point than by UTF-16 code unit.
NAME_STEMS = [
    "Álamo",
    "álamo",
    'Z,"x"\n',
    "\N{MATHEMATICAL BOLD CAPITAL A}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
]
FILE_NAMES = [
    "a.xlsx",
    "b.xls",
    ".c.xlsx.bak",
    "D.XLSX",
    "e=1/f.xlsx",
    "g.xls/h",
    "é.xlsx",
]
TERRITORIES = ["north", "north", "south", None]
TIMESTAMPS = [datetime(2025, month, 1) for month in (1, 6, 7, 9)]

LAYOUTS = [
    (
        1,
        "quarterly_crosstab",
        CODED,
        CODED_HEADER,
        "AN112",
        "GRÚAS (a+",
        None,
        "cranes",
        "s",
        None,
        "Trimestral",
    ),
    (2, "quarterly_crosstab", OTHER, CODED_HEADER, "AX1", None, None, " other "),
    (
        3,
        "quarterly_crosstab",
        CODED,
        CODED_HEADER[:1],
        "AN112",
        None,
        None,
        "one label short",
    ),
    (4, "monthly_crosstab", MONTHLY, ["Concepto"], "Pesca", "2", None, "fishing"),
    (5, "monthly_crosstab", MONTHLY, ["Concepto"], None, None, None, "no row label"),
    (
        6,
        "quarterly_panel",
        PANEL,
        ["Año", "Trimestre"],
        None,
        None,
        4,
        "second measure",
    ),
    (
        7,
        "quarterly_panel",
        OTHER,
        ["Año", "Trimestre"],
        None,
        None,
        1,
        "the year column",
    ),
    (8, "quarterly_panel", PANEL, ["Año", "Trimestre"], None, None, None, "no column"),
    (9, "unknown kind", MONTHLY, ["Concepto"], "Pesca", None, 3, "unknown"),
]


class RandomGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def some(self, options, count=1, blank=0.0):
        return [
            None if self.random() < blank else self.choice(options)
            for _ in range(count)
        ]

    def mostly(self, default, *alternatives, share=0.9):
        return default if self.random() < share else self.choice(alternatives)

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)


def _generate_block(rng: RandomGenerator, sheet: str) -> list[list]:
    sample, height = rng.some, rng.randrange(6)
    if sheet == PANEL:
        width = rng.one(3, 6, 6, 7)
        header = [
            [None, "Año", " Trimestre", "Total"],
            [None, *sample(YEARS, blank=0.5), None, None, 4001],
        ]
        periods = [
            [None, *sample(YEARS, blank=0.6), *sample([*QUARTERS, "Anual"])]
            for _ in range(2 * height)
        ]
        return header + [period + sample(VALUES, width) for period in periods]

    years = sample(YEARS, blank=0.05) + sample(YEARS, 10, blank=0.75)
    first_year_labels = (
        [*QUARTERS, "Total"] if sheet == CODED else ["Ene", "Feb", "Dic", "Ene", "Feb"]
    )
    periods = [
        rng.mostly(label, None, "i", " II ", "Dic")
        for label in [*first_year_labels, *QUARTERS, "Total"]
    ]
    if sheet == CODED:
        header = [[*CODED_HEADER, *years], [None, *sample(["I"], blank=0.8), *periods]]
        return header + [
            sample(CODES) + sample(CONCEPTS) + sample(VALUES, 11) for _ in range(height)
        ]
    return [["Concepto", *years], [None, *periods]] + [
        sample(BRANCHES) + sample(VALUES, 11) for _ in range(height)
    ]


def _generate_sheet_cells(rng: RandomGenerator, path: str, sheet: str) -> list[tuple]:
    row_idx = rng.one(0, 0, 0, 3, 78, 79, 117, BAND_ROWS - 4)
    col_offset = rng.one(0, 0, 0, 58)
    cells = [(path, sheet, 500 * BAND_ROWS, 9, None)]
    for _ in range(rng.randrange(5)):
        kind = rng.mostly(
            sheet, CODED, MONTHLY, PANEL, share=0 if sheet == OTHER else 0.8
        )
        for row in [[rng.one("Título ", None, " ")], *_generate_block(rng, kind)]:
            for col_idx, value in enumerate(rng.mostly(row, [], share=0.95)):
                if value is not None or rng.random() < 0.2:
                    position = col_idx + (
                        col_offset if col_idx > 3 and kind != PANEL else 0
                    )
                    cells.append(
                        (
                            path,
                            sheet,
                            row_idx,
                            position,
                            None if value is None else str(value),
                        )
                    )
            row_idx += rng.mostly(1, 2, 2 * BAND_ROWS, share=0.96)
    return cells


def _archive(rng: RandomGenerator) -> dict[str, list]:
    workbooks = [f"archive/{i}.xlsx" for i in range(90)]
    sheets = [
        (path, sheet)
        for path in workbooks
        for sheet in (CODED, MONTHLY, PANEL, OTHER)
        if rng.random() < 0.7
    ]
    cells = [
        cell
        for path, sheet in sheets
        for cell in _generate_sheet_cells(rng, path, sheet)
    ]
    releases = [
        (
            path,
            rng.choice(TERRITORIES),
            rng.one("cuentas", "empleo", "obras", None),
            rng.one(*TIMESTAMPS, None),
        )
        for path in [*workbooks[5:], "archive/without cells.xlsx"]
    ]
    roles = [
        (*cell[:3], rng.one("title", "header", "data", None))
        for cell in rng.choices(cells, k=300)
    ]
    return {
        "sheet_cells": cells,
        "sheet_layouts": LAYOUTS,
        "workbook_releases": releases,
        "row_roles": roles,
    }


def _generate_series(rng: RandomGenerator, name: str | None) -> list[tuple]:
    is_monthly = rng.random() < 0.3
    is_constant = rng.random() < 0.15
    null_rate = rng.one(0, 0.05, 0.3)
    length = rng.one(1, 2, 9, 30, 30) * (3 if is_monthly else 1)
    values = [
        0.1 if is_constant else rng.mostly(rng.gauss(9, 9), 0, 900, share=0.94)
        for _ in range(length)
    ]
    values_with_nulls = [
        None if rng.random() < null_rate else value for value in values
    ]
    return series_rows(name, values_with_nulls, rng.one(2017, 2019), is_monthly)


def _generate_observations(rng: RandomGenerator, names: list[str]) -> list[tuple]:
    rows = [
        row
        for name in [*names, *names[:3], "", " unlisted", None]
        for row in _generate_series(rng, name)
    ]
    edge_values_by_column = [
        (None, date(2021, 2, 3), date(2020, 1, 31)),
        (None, math.nan, 0.0, -0.0, 7.0),
        (None, names[0], names[0]),
        (None, "other", 'a "b", c\r\nd\\'),
        (None, "", " unit "),
        (None, "mensual", "Mensual"),
    ]
    for row in rng.choices(rows, k=len(rows) // 3):
        col_idx = rng.randrange(len(edge_values_by_column))
        rows.append(
            (
                *row[:col_idx],
                rng.choice(edge_values_by_column[col_idx]),
                *row[col_idx + 1 :],
            )
        )
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-10, 10**6), len(rows)), rows)
    ]


def _generate_dictionary(rng: RandomGenerator, names: list[str]) -> list[tuple]:
    def choose_reference(i: int) -> str | None:
        # The first four names form a two-node cycle, an edge into that cycle, and a self-reference.
        if i < 4:
            return names[(1, 0, 0, 3)[i]]
        next_name = names[(i + 1) % len(names)]
        return rng.one(None, None, next_name, next_name, rng.choice(names), "unlisted")

    fields = (
        TERRITORIES,
        ["empleo", "obras_total", "other", None],
        ["source", None],
        ["unit", "other"],
        ["Mensual", "Trimestral", None],
    )
    return [
        (name, *map(rng.choice, fields), choose_reference(i), choose_reference(i))
        for i, name in enumerate(names)
    ]


def _generate_csv_body(rng: RandomGenerator, observations: list[tuple]) -> str:
    buffer = io.StringIO()
    buffer.write(
        rng.one("", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n")
        + ",".join(TIDY_COLUMNS)
        + "\n"
    )
    for _, day, value, indicator, *rest in rng.choices(
        observations, k=rng.one(0, 40, 40)
    ):
        fields = [
            rng.mostly(
                day,
                "2021-02-30",
                "03/02/2021",
                "31/04/2021",
                "2021-02-03 10:00:00",
                "2021-2-3",
                share=0.7,
            ),
            rng.mostly(value, "1,5", " 2.125 ", "12d", "N/A", share=0.6),
            rng.mostly(indicator, "\t", "NA", " padded\xa0", '"quoted"', share=0.7),
            *rest,
        ]
        quoting = rng.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL, share=0.7)
        writer = csv.writer(
            buffer, lineterminator=rng.one("\n", "\r\n"), quoting=quoting
        )
        writer.writerow(rng.mostly(fields, fields[:4], [*fields, ""], [], share=0.8))
    return rng.one(buffer.getvalue(), buffer.getvalue().rstrip("\r\n"))


def _generate_message(
    rng: RandomGenerator, revision_id: int, observations: list[tuple]
) -> tuple:
    _, day, _, *attributes = rng.mostly(observations[0], *observations, share=0.33)
    value = rng.one(1.0, 1.0, 2.0, 0.0, -0.0, None, math.nan, math.inf)
    released_at = datetime(2026, 3, 30) + timedelta(minutes=30 * rng.randrange(150))
    received_at = released_at + timedelta(
        hours=rng.one(0, 24, 500), microseconds=rng.randrange(2)
    )
    return (
        revision_id,
        day,
        value,
        *attributes,
        rng.random() < 0.2,
        released_at,
        received_at,
    )


def _generate_tidy_tables(rng: RandomGenerator) -> dict[str, list]:
    names = [f"{stem} {i}" for stem in NAME_STEMS for i in range(8)]
    observations = _generate_observations(rng, names[:-2])
    revised_rows = [observations[0], *rng.sample(observations, 70)]
    bodies = [_generate_csv_body(rng, revised_rows) for _ in range(8)]
    return {
        "observations": observations,
        "indicator_dictionary": _generate_dictionary(rng, names),
        "tidy_csv_files": [
            (f"in/{i}.csv", body) for i, body in enumerate([*bodies, *bodies[:2], ""])
        ],
        "revision_feed": rng.with_repeats(
            [_generate_message(rng, i, revised_rows) for i in range(600)]
        ),
    }


def _generate_landing_tables(rng: RandomGenerator) -> dict[str, list]:
    paths = [
        f"data/raw/{name}" for name in [*FILE_NAMES, *(f"{i}.xlsx" for i in range(20))]
    ]
    files = [
        (path, rng.choice(TIMESTAMPS), rng.one(b"", b"x", b"y", path.encode()))
        for path in paths[:20]
    ]
    drops = [
        (n, rng.choice(paths), rng.choice(TIMESTAMPS), rng.one(None, b"", b"x", b"y"))
        for n in range(50)
    ]
    expected_sheets = [("a.xlsx", CODED), ("a.xlsx", CODED), ("absent.xlsx", PANEL)]
    return {
        "raw_files": files,
        "file_drops": rng.with_repeats(drops),
        "expected_sheets": expected_sheets,
    }


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write every input table as three files, with its rows in random order."""
    rng = RandomGenerator(seed)
    for name, rows in {
        **_archive(rng),
        **_generate_tidy_tables(rng),
        **_generate_landing_tables(rng),
    }.items():
        shuffled = rng.sample(rows, len(rows))
        for part in range(3):
            append_to_table(data_dir, name, shuffled[part::3])
