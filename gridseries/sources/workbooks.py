"""Decode workbooks into a single DataFrame of cells.

Workbooks are decoded in parallel and emitted in bounded Arrow batches. An unreadable file or sheet produces
a ``status`` row instead of raising, so the failure does not affect other files or sheets.
"""

import itertools
import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gridseries.sources.tables import spread
from gridseries.sources.xlsx import Workbook
from gridseries.storage.workspace import materialize

OK = "ok"
UNREADABLE_FILE = "unreadable_file"
UNREADABLE_SHEET = "unreadable_sheet"

_RECORD_SCHEMA = (
    "sheet string, row_idx int, col_idx int, text string, status string, n_cells bigint"
)
_RECORD_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.int64(),
)
# A cell holds at most 32,767 characters, so a batch's string data stays below Arrow's 2 GiB limit.
_RECORDS_PER_BATCH = 16_000


@dataclass(frozen=True)
class DecodedWorkbooks:
    """The output of one decoding pass. Call ``materialized`` before reading it more than once."""

    records: DataFrame
    keys: Sequence[str]

    @property
    def cells(self) -> DataFrame:
        """One row per non-blank cell: the key columns, ``sheet``, ``row_idx``, ``col_idx`` and ``text``."""
        return self.records.filter("status IS NULL").drop("status", "n_cells")

    @property
    def statuses(self) -> DataFrame:
        """The ``status``, ``n_cells`` and ``error`` of each sheet and file. File-level rows have a null ``sheet``."""
        status_rows = self.records.filter("status IS NOT NULL")
        return status_rows.selectExpr(
            *self.keys, "sheet", "status", "n_cells", "text AS error"
        )

    @property
    def problems(self) -> DataFrame:
        """The unreadable files and sheets, with ``reason`` and ``error``."""
        return self.statuses.filter(f"status != '{OK}'").selectExpr(
            *self.keys, "sheet", "status AS reason", "error"
        )

    def materialized(self) -> "DecodedWorkbooks":
        """Decode eagerly and return a copy whose records are materialized in the scratch folder."""
        return DecodedWorkbooks(materialize(self.records), self.keys)


def _decode_records(
    content: bytes, sheets: Collection[str] | None, max_rows: float, with_cells: bool
) -> Iterator[tuple]:
    # Corrupt archives and XML raise many unrelated exception types, so catch broadly and report them as unreadable.
    try:
        workbook = Workbook(content)
    except MemoryError:
        raise
    except Exception as error:
        yield None, None, None, repr(error), UNREADABLE_FILE, None
        return
    yield None, None, None, None, OK, None

    for sheet in workbook.sheets:
        if sheets is not None and sheet not in sheets:
            continue
        try:
            cells = workbook.cells(sheet, max_rows)
        except MemoryError:
            raise
        except Exception as error:
            yield sheet, None, None, repr(error), UNREADABLE_SHEET, None
            continue
        n_cells = 0
        for row_idx, col_idx, text in cells:
            n_cells += 1
            if with_cells:
                yield sheet, row_idx, col_idx, text, None, None
        yield sheet, None, None, None, OK, n_cells


def decode_workbooks(
    files: DataFrame,
    sheets: Collection[str] | Column | None = None,
    max_rows: int | None = None,
    keys: Sequence[str] = ("path",),
    with_cells: bool = True,
) -> DecodedWorkbooks:
    """Decode the ``content`` of every row as an ``.xlsx`` workbook, regardless of filename.

    ``keys`` identify a file and are copied to its records. Spark cannot push filters down into the decoder, so use
    ``sheets`` and ``max_rows`` to limit decoding, or ``with_cells=False`` to return only statuses.
    Pass ``sheets`` as an array column to select sheets per file.
    """
    row_limit = math.inf if max_rows is None else max_rows
    has_sheets_column = isinstance(sheets, Column)
    static_sheets = None if has_sheets_column else sheets
    column_names = [*keys, *(field.split()[0] for field in _RECORD_SCHEMA.split(","))]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheets_per_file = (
                batch["sheets"].to_pylist()
                if has_sheets_column
                else itertools.repeat(static_sheets)
            )
            records = (
                (file_idx, *record)
                for file_idx, (content, sheet_names) in enumerate(
                    zip(batch["content"], sheets_per_file)
                )
                for record in _decode_records(
                    content.as_py(), sheet_names, row_limit, with_cells
                )
            )
            while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
                file_indices, *columns = zip(*chunk)
                key_columns = batch.select(keys).take(pa.array(file_indices)).columns
                yield pa.record_batch(
                    [*key_columns, *map(pa.array, columns, _RECORD_TYPES)],
                    names=column_names,
                )

    key_types = dict(files.dtypes)
    schema = ", ".join([*(f"{key} {key_types[key]}" for key in keys), _RECORD_SCHEMA])
    inputs = files.select(
        *keys, "content", *([sheets.alias("sheets")] if has_sheets_column else [])
    )
    return DecodedWorkbooks(
        spread(inputs, *keys).mapInArrow(decode_batches, schema), keys
    )
