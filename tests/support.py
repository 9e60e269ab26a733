"""Helpers that build small inputs and compare results."""

import contextlib
import csv
import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridseries.schemas import INPUT_TABLES

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_for_selected_tests(
    request: pytest.FixtureRequest, action: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``action`` on the ``name`` parameter of each selected test that uses the requesting fixture.

    Actions run concurrently because single-threaded planning dominates the runtime of small queries.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(action, name) for name in names}


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def count_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the number of shuffle records written by each stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_to_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def grid_to_cells(
    path: str, sheet: str, grid: Sequence[Sequence], first_row: int = 0
) -> list[tuple]:
    """Flatten a grid to one row per cell, skipping blank (None) cells."""
    return [
        (path, sheet, row_idx, col_idx, str(value))
        for row_idx, row in enumerate(grid, first_row)
        for col_idx, value in enumerate(row)
        if value is not None
    ]


def quarter_date(year: int, quarter: int) -> date:
    return date(year, quarter * 3, 31 if quarter in (1, 4) else 30)


def series_rows(
    indicator: str, values: Iterable, first_year: int = 2015, monthly: bool = False
) -> list[tuple]:
    """Build tidy rows for consecutive periods, skipping periods whose value is None."""
    rows = []
    for index, value in enumerate(values):
        year_offset, period = divmod(index, 12 if monthly else 4)
        period_date = (
            date(first_year + year_offset, period + 1, 1)
            if monthly
            else quarter_date(first_year + year_offset, period + 1)
        )
        if value is not None:
            rows.append(
                (
                    period_date,
                    float(value),
                    indicator,
                    "source",
                    "unit",
                    "Mensual" if monthly else "Trimestral",
                )
            )
    return rows


def observations(spark: SparkSession, tidy_rows: Iterable[Sequence]) -> DataFrame:
    """Create an observations DataFrame from tidy rows, assigning ``row_id`` in input order."""
    return create_df(
        spark, "observations", [(row_id, *row) for row_id, row in enumerate(tidy_rows)]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: Sequence) -> list:
    return [
        (
            (0,)
            if v is None
            else (2,) if v != v else (1, repr(v) if isinstance(v, list) else v)
        )
        for v in row
    ]


def _float_last_sort_key(row: Sequence) -> tuple:
    return _sort_key([None if isinstance(v, float) else v for v in row]), _sort_key(row)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_float_last_sort_key)
    expected = sorted(expected, key=_float_last_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run SQL in DuckDB, registering the Parquet tables in ``data_dir`` that it references."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", sql):
                connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> int:
    """Assert that column names and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_sorted_rows(df),
        zip(*(column.to_pylist() for column in expected.columns)),
    )
    return expected.num_rows


def read_csv_output(output_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files with ``csv.reader`` and return their shared header and records in part order."""
    headers, records = set(), []
    for part_path in sorted(output_dir.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as stream:
            header, *part_records = csv.reader(stream)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records
