"""Tests for reports on delivered CSV data and for exports. The invalid records are synthetic test data."""

import csv
import io
import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from gridseries.jobs import reports
from gridseries.jobs.exports import export_csv, export_parquet
from gridseries.schemas import TIDY_COLUMNS
from tests.support import read_csv_output, create_df, observations, collect_sorted_rows

HEADER = ",".join(TIDY_COLUMNS)
DAY = date(2020, 3, 31)

edge_case_text = st.text('a ,"\\\r\n#ñ', max_size=5)
edge_case_records = st.lists(st.tuples(*[edge_case_text] * 4), min_size=40, max_size=60)


@pytest.fixture(scope="module")
def dirty(spark):
    q1_end = date(2020, 3, 31)
    q2_end = date(2020, 6, 30)
    year_start = date(2020, 1, 1)
    rows = [
        (q1_end, 1, "B"),
        (q1_end, 1, "B"),
        (q2_end, 2, "B"),
        (q2_end, 3, "B"),
        (q2_end, 3, "B"),
    ]
    rows += [
        (year_start, 5, "A"),
        (year_start, None, "A"),
        (None, 7, "A"),
        (None, 8, "A"),
        (date(2021, 1, 1), 10, "C"),
    ]
    return observations(spark, rows)


def test_duplicate_audit_outputs(spark, dirty, tmp_path, as_on_a_cluster):
    assert reports.write_duplicate_audit(dirty, str(tmp_path)).count() == 9
    _, records = read_csv_output(tmp_path / reports.DUPLICATES_CSV)
    assert [(record[2], record[0][5:]) for record in records] == [
        *[("A", "01-01")] * 2,
        *[("A", "")] * 2,
        *[("B", "03-31")] * 2,
        *[("B", "06-30")] * 3,
    ]

    def read_output(name, *columns):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert read_output(reports.DUPLICATE_TOTALS) == [(9, 1)]
    ranking = read_output(
        reports.DUPLICATES_PER_INDICATOR, "position", "indicator", "duplicate_rows"
    )
    assert ranking == [(1, "B", 5), (2, "A", 4)]
    assert read_output(
        reports.FIRST_CONFLICTS, "date", "indicator", "n_unique_values"
    ) == [(date(2020, 6, 30), "B", 2)]


def test_quality_report_text(dirty, tmp_path):
    reports.write_quality_report(dirty, str(tmp_path))
    assert (tmp_path / reports.QUALITY_MARKDOWN).read_text().splitlines() == [
        "# Quality report",
        "",
        "- no_null_date: 2",
        "- no_null_value: 1",
        "- duplicate_date_indicator: 5",
        "- n_indicators: 3",
        "- min_date: 2020-01-01 00:00:00",
        "- max_date: 2021-01-01 00:00:00",
        "- rows: 10",
    ]


def test_dashboard_outputs(spark, dirty, tmp_path):
    assert collect_sorted_rows(
        reports.write_dashboard_tables(dirty, str(tmp_path))
    ) == [
        ("A", 2020, 5, 6.67, 1.53, 5, 8, 3),
        ("B", 2020, 2, 2, 1, 1, 3, 5),
        ("C", 2021, 10, 10, None, 10, 10, 1),
    ]
    assert pq.read_table(tmp_path / "indicator_comparison")[
        "indicator"
    ].to_pylist() == ["B", "A", "C"]
    assert pq.read_table(tmp_path / "rows_per_indicator")["n_rows"].to_pylist() == [
        4,
        5,
        1,
    ]
    assert pq.read_table(tmp_path / "column_profile")["non_null"].to_pylist() == [
        8,
        9,
        10,
        0,
        0,
        0,
        8,
    ]
    (statistics,) = pq.read_table(tmp_path / "value_statistics").to_pylist()
    assert [statistics[name] for name in ("count", "p25", "p50", "p75")] == [9, 2, 3, 7]


def test_reports_handle_empty_input(spark, tmp_path):
    empty_df = observations(spark, [])
    reports.write_duplicate_audit(empty_df, str(tmp_path))
    assert read_csv_output(tmp_path / reports.DUPLICATES_CSV) == (
        list(TIDY_COLUMNS),
        [],
    )
    assert collect_sorted_rows(
        reports.write_quality_report(empty_df, str(tmp_path))
    ) == [(0, 0, 0, 0, None, None, 0)]


def test_csv_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    texts = [
        " padded\t",
        'a "b", c',
        "a\r\nb",
        "a\rb",
        "\n",
        "back\\",
        '\\"',
        '"',
        "#1",
        "NaN",
        "año",
        "date",
    ]
    values = [0.1 + 0.2, 1e-300, 123456789.123456789, -math.inf, math.inf, 5e-324] * 2
    rows = [
        (date(1500, 1, 1), value, text, text, text, text)
        for value, text in zip(values, texts)
    ]
    null_row = (None,) * 6
    export_csv(
        observations(spark, [(DAY, 1.0, "earlier export")]), str(tmp_path / "csv")
    )
    exported_df = export_csv(
        observations(spark, [*rows, null_row, (None, math.nan, "")]),
        str(tmp_path / "csv"),
    )

    assert sorted(collect_sorted_rows(exported_df), key=repr) == sorted(
        [*rows, null_row, null_row], key=repr
    )
    header, records = read_csv_output(tmp_path / "csv")
    assert header == list(TIDY_COLUMNS)
    assert sorted(record[5] for record in records) == sorted([*texts, "", ""])


def test_parquet_export_partitions_by_year(spark, tmp_path):
    export_parquet(
        observations(spark, [(date(1999, 1, 1), 1.0)]), str(tmp_path / "table")
    )
    exported_df = export_parquet(
        observations(spark, [(DAY, math.nan), (None, 2.0)]), str(tmp_path / "table")
    )
    assert collect_sorted_rows(exported_df, "year", "value") == [
        (None, 2),
        (2020, None),
    ]
    assert len(list((tmp_path / "table").glob("year=*"))) == 2
