"""Read cell text from a single ``.xlsx`` file. Runs on executors; cells are interpreted downstream in Spark."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.parsers import expat

from gridseries.schemas import NULL_TOKENS

# Parsed XML takes about 20x its size in memory, so parts above this size are parsed incrementally.
STREAM_FROM_BYTES = 4 << 20

_BLANK_TEXTS = frozenset((None, *NULL_TOKENS))
_ROW_NUMBER = re.compile(r"[1-9][0-9]{0,8}")
_ADDRESS = re.compile(rf"([A-Za-z]{{1,3}})({_ROW_NUMBER.pattern})")

# Built-in number format IDs for dates and times (ECMA-376, part 1, section 18.8.30).
_DATE_FORMAT_IDS = frozenset(
    str(format_id) for format_id in (*range(14, 23), 45, 46, 47)
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _join_text_runs(element: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string element, excluding phonetic runs."""
    if len(element) == 1 and element[0].tag.endswith("}t"):
        return element[0].text or ""
    return "".join(
        run.text or ""
        for run in (*element.findall("{*}t"), *element.findall("{*}r/{*}t"))
    )


def _format_datetime(timestamp: datetime) -> str:
    return (
        timestamp.replace(tzinfo=None)
        .isoformat(timespec="seconds")
        .removesuffix("T00:00:00")
    )


class Workbook:
    """Reader for an ``.xlsx`` workbook. The constructor raises if the content is invalid or incomplete."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._relationships("").values())["officeDocument"]
        root = self._parse(workbook_part)
        if root.find("{*}sheets") is None:
            raise ValueError("The document is not a workbook")
        relationships = self._relationships(workbook_part)
        parts = dict(relationships.values())

        self.sheets = {}
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            rel_id = next(
                (value for name, value in sheet.items() if name.endswith("}id")), None
            )
            self.sheets[sheet.attrib["name"]] = relationships.get(rel_id, ("", ""))[1]

        has_strings = "sharedStrings" in parts
        self._strings = (
            [_join_text_runs(s) for s in self._elements(parts["sharedStrings"], "si")]
            if has_strings
            else []
        )
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )

    def cells(
        self, sheet: str, max_rows: float = math.inf
    ) -> Iterator[tuple[int, int, str]]:
        """Iterate over non-blank cells as (row, column, text), up to ``max_rows``. Malformed XML raises eagerly."""
        return self._read_rows(self._elements(self.sheets[sheet], "row"), max_rows)

    def _read_rows(
        self, rows: Iterator[ElementTree.Element], max_rows: float
    ) -> Iterator[tuple[int, int, str]]:
        """Yield non-blank cells. A row or cell without an address gets the previous index plus one."""
        row_idx, col_idx_cache = -1, {}
        for row in rows:
            namespace = row.tag.removesuffix("row")
            row_number = row.get("r", "")
            row_idx = (
                int(row_number) - 1
                if _ROW_NUMBER.fullmatch(row_number)
                else row_idx + 1
            )
            if row_number and row_idx >= max_rows:
                continue
            col_idx = -1
            for cell in row.findall(f"{namespace}c"):
                address = cell.get("r", "")
                # Fast path: nearly every address is a cached column followed by the current row number.
                if (
                    cached_idx := col_idx_cache.get(address.removesuffix(row_number))
                ) is not None:
                    col_idx = cached_idx
                elif address_match := _ADDRESS.fullmatch(address):
                    letters, row_number = address_match.groups()
                    row_idx = int(row_number) - 1
                    col_idx = col_idx_cache[letters] = _column_index(letters)
                else:
                    col_idx += 1
                if (
                    row_idx < max_rows
                    and (text := self._text(cell, namespace)) not in _BLANK_TEXTS
                ):
                    yield row_idx, col_idx, text

    def _text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            return "".join(
                _join_text_runs(element) for element in cell.findall(f"{namespace}is")
            )
        if cell_type == "e" or not raw_value:
            return None
        try:
            if cell_type == "n":
                return (
                    self._date_text(float(raw_value))
                    if cell.get("s", "0") in self._date_styles
                    else raw_value
                )
            if cell_type == "s":
                return self._strings[int(raw_value)]
            if cell_type == "d":
                return _format_datetime(datetime.fromisoformat(raw_value))
        except (ValueError, IndexError, OverflowError):
            # Spreadsheets show an invalid date or shared string index as an error, and error cells are read as blank.
            return None
        return str(raw_value in ("1", "true")) if cell_type == "b" else raw_value

    def _date_text(self, days: float) -> str:
        # Excel's 1900 date system includes a nonexistent 29 February 1900, so earlier serial dates are off by one.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        return _format_datetime(epoch + timedelta(seconds=round(days * 86400)))

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).partition(";")[0]
            is_date_format[custom_format.get("numFmtId")] = bool(
                re.search("[ymdhs]", format_code, re.IGNORECASE)
            )
        cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
        return {
            str(index)
            for index, style in enumerate(cell_formats)
            if is_date_format.get(style.get("numFmtId"))
        }

    def _relationships(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to its type and target path in the archive."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        """Check that a part is well-formed XML, then iterate over its ``name`` elements. Large parts are streamed."""
        if self._archive.getinfo(part).file_size <= STREAM_FROM_BYTES:
            root = self._parse(part)
            return root.iter(root.tag[: root.tag.find("}") + 1] + name)
        with self._archive.open(part) as stream:
            expat.ParserCreate(namespace_separator="}").ParseFile(stream)
        return self._stream(part, name)

    def _stream(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == name:
                    yield element
                    element.clear()
