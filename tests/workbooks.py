"""A builder for small test workbooks, an independent reference reader, and three sample sheets. All data is synthetic."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

from gridseries.schemas import NULL_TOKENS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

INVESTMENT_GRID = [
    ["Title"],
    [],
    ["Clasificación Cuentas Nacionales", "Concepto", "n.d."],
    [
        " Clasificación Cuentas Nacionales ",
        "Concepto",
        2022,
        None,
        None,
        None,
        None,
        2023,
        None,
        "2024p",
        None,
    ],
    [None, None, "I", "II", " III ", "IV", "Total", "I", "II", "I", "II"],
    ["AN112", "Subtotal", 1, 1, 1, 1, 1, 1, 1, 1, 1],
    [
        "AN112",
        "OTROS EDIFICIOS Y ESTRUCTURAS 1/",
        10,
        "11.5",
        "-",
        13,
        34.5,
        20,
        None,
        30,
        31,
    ],
    ["Clasificación Cuentas Nacionales", "Concepto", 2022],
    [None, None, "I"],
    ["AN112", "Otros edificios y estructuras", 0.5],
]

EMPLOYMENT_GRID = [
    ["Concepto", "nota"],
    ["Concepto", 2015, None, None, None, 2016, "2017p"],
    [None, "Ene", "Feb ", "mar", "Dic", "Ene", "Ene"],
    [None, 9, 9, 9, 9, 9, 9],
    ["Construccion", 8, 8, 8, 8, 8, 8],
    ["\tConstrucción ", 100, "n.d.", 102, 103, 104, 105],
    ["Construcción", 7, 7, 7, 7, 7, 7],
]

PANEL_GRID = [
    [None, "Año", "Trimestre", "Total"],
    [None, None, None, None, 4001, 4002, 4003, 4004, 4008],
    [None, None, "IV", 9, 9, 9, 9, 9, 9],
    [None, 1999, "I", 1, 2, 3, 4, 5, 6, 99],
    [None, None, "II", 7, "-", 9, 10, 11, 12],
    [None, 2000, "Anual", 0, 0, 0, 0, 0, 0],
    [None, None, "I", 13, 14, 15, 16, 17, 18],
    [None, "Fuente: nota"],
]

SAMPLE_SHEETS = {
    "Cuadro 5": INVESTMENT_GRID,
    "ocup ramas mes tnal CIIU 4": EMPLOYMENT_GRID,
    "Anexo A3": PANEL_GRID,
}


def _relationships_xml(targets: Mapping[str, tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )


def _grid_xml(grid: Sequence[Sequence]) -> str:
    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">{"".join(render_cell(f"{chr(65 + col)}{row_number}", value) for col, value in enumerate(row))}</row>'
        for row_number, row in enumerate(grid, start=1)
    )


def workbook(
    sheets: Mapping[str, Sequence | str],
    strings: str = "",
    styles: str = "",
    properties: str = "",
) -> bytes:
    """Build an XLSX workbook from sheets given as grids or raw row XML. Sheet parts are numbered in reverse tab order."""
    parts = {
        name: f"sheet{len(sheets) - position}" for position, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part}"/>' for name, part in parts.items()
    )
    targets = {part: ("worksheet", f"worksheets/{part}.xml") for part in parts.values()}
    targets |= {
        "strings": ("sharedStrings", "/xl/sharedStrings.xml"),
        "styles": ("styles", "styles.xml"),
    }
    files = {
        "_rels/.rels": _relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(targets),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for name, sheet in sheets.items():
        rows_xml = sheet if isinstance(sheet, str) else _grid_xml(sheet)
        worksheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        files[f"xl/worksheets/{parts[name]}.xml"] = worksheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def read_with_dom_parser(
    content: bytes,
) -> dict[str, dict[tuple[int, int], str] | None] | None:
    """Read a sample workbook with a DOM parser and return its cells by sheet. None indicates an unreadable file or sheet."""

    def read_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheet_elements = read_elements("xl/workbook.xml", "sheet")
    except (zipfile.BadZipFile, KeyError):
        return None
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    date_format_ids = {"14"} | {
        item.getAttribute("numFmtId")
        for item in read_elements("xl/styles.xml", "numFmt")
        if "yy" in item.toxml()
    }
    format_ids = [
        xf.getAttribute("numFmtId")
        for group in read_elements("xl/styles.xml", "cellXfs")
        for xf in group.childNodes
    ]

    def get_cell_text(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            return strings[int(raw_value)]
        if cell_type in ("b", "e", "inlineStr"):
            return {
                "b": str(raw_value == "1"),
                "e": "",
                "inlineStr": get_text(cell, "t"),
            }[cell_type]
        if (
            raw_value
            and not cell_type
            and cell.hasAttribute("s")
            and format_ids[int(cell.getAttribute("s"))] in date_format_ids
        ):
            return (
                (datetime(1899, 12, 30) + timedelta(float(raw_value)))
                .isoformat()
                .removesuffix("T00:00:00")
            )
        return raw_value

    def get_cell_position(cell):
        col_letters, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        return (
            int(row_number) - 1,
            sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(col_letters[::-1])
            )
            - 1,
        )

    sheets = {}
    for sheet in sheet_elements:
        try:
            cells = {
                get_cell_position(cell): get_cell_text(cell)
                for cell in read_elements(targets[sheet.getAttribute("r:id")], "c")
            }
            sheets[sheet.getAttribute("name")] = {
                position: text
                for position, text in cells.items()
                if text not in NULL_TOKENS
            }
        except ExpatError:
            sheets[sheet.getAttribute("name")] = None
    return sheets
