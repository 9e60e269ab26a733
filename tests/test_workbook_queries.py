"""Compare the workbook-decoding queries against a simple reference decoder followed by the cell-level SQL queries."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from gridseries.jobs import incremental
from gridseries.plans import extraction_sql, landing, sheets_sql, streams
from gridseries.schemas import TIDY_COLUMNS
from gridseries.sources.files import filter_files_in_folder
from tests.support import (
    append_to_table,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from tests.workbooks import read_with_dom_parser, workbook


def is_landing_workbook(path):
    return re.fullmatch(r"data/raw/[^/]*\.xls[^/]*", path)


def read_expected_cells(files):
    return [
        (path, sheet, *position, text)
        for path, content in files.items()
        for sheet, cells in (read_with_dom_parser(content) or {}).items()
        for position, text in (cells or {}).items()
    ]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def all_files(data_dir):
    return {
        row["path"]: row["content"]
        for row in pq.read_table(data_dir / "raw_files.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def old_folder(all_files):
    return {
        path: content
        for path, content in all_files.items()
        if is_landing_workbook(path)
    }


@pytest.fixture(scope="module")
def drops(data_dir):
    rows = [
        row
        for row in pq.read_table(data_dir / "file_drops.parquet").to_pylist()
        if is_landing_workbook(row["path"])
    ]
    return sorted(rows, key=lambda row: (row["modified_at"], row["drop_id"]))


@pytest.fixture(scope="module")
def new_folder(old_folder, drops):
    merged_files = old_folder | {drop["path"]: drop["content"] for drop in drops}
    return {
        path: content for path, content in merged_files.items() if content is not None
    }


@pytest.fixture(scope="module")
def expected_pairs(data_dir):
    return {
        (row["file"], row["sheet"])
        for row in pq.read_table(data_dir / "expected_sheets.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def outcome_of(all_files):
    workbooks = {
        path.removeprefix("data/raw/"): read_with_dom_parser(content)
        for path, content in all_files.items()
    }

    def get_status_and_cell_count(file, sheet):
        if workbooks.get(file) is None:
            return "unreadable_file" if file in workbooks else "missing_file", None
        if workbooks[file].get(sheet) is None:
            return (
                "unreadable_sheet" if sheet in workbooks[file] else "missing_sheet"
            ), None
        return "ok", len(workbooks[file][sheet])

    return get_status_and_cell_count


@pytest.fixture
def tidy_rows_of(spark, tmp_path):
    def extract_tidy_rows(files):
        append_to_table(tmp_path, "sheet_cells", read_expected_cells(files))
        query_names = (
            "EXTRACT_QUARTERLY_CROSSTAB",
            "EXTRACT_MONTHLY_CROSSTAB",
            "EXTRACT_QUARTERLY_PANEL",
        )
        rows = [
            row
            for query_name in query_names
            for row in run_sql(
                getattr(extraction_sql, query_name), tmp_path
            ).to_pylist()
        ]
        return [
            tuple(row[name] for name in ("path", *TIDY_COLUMNS))
            for row in rows
            if row["value"] is not None
        ]

    return extract_tidy_rows


def test_scan_workbook_cells(spark, data_dir, old_folder, tmp_path):
    assert collect_sorted_rows(
        landing.scan_workbook_cells(spark, str(data_dir), str(tmp_path))
    ) == sorted(read_expected_cells(old_folder))
    unreadable_paths = {
        row["path"]
        for row in pq.read_table(tmp_path / "unreadable").to_pylist()
        if row["sheet"] is None
    }
    assert unreadable_paths == {
        path
        for path, content in old_folder.items()
        if read_with_dom_parser(content) is None
    }


def test_audit_sources(spark, data_dir, old_folder, expected_pairs, outcome_of):
    sheets_by_file = {
        path.split("/")[-1]: read_with_dom_parser(content) or ()
        for path, content in old_folder.items()
    }
    found_pairs = {
        (file, sheet) for file, sheets in sheets_by_file.items() for sheet in sheets
    }
    expected = [
        (*pair, pair in expected_pairs, *outcome_of(*pair))
        for pair in found_pairs | expected_pairs
    ]
    assert_same_rows(
        collect_sorted_rows(landing.audit_sources(spark, str(data_dir))), expected
    )


def test_inspect_workbooks(
    spark, data_dir, all_files, expected_pairs, outcome_of, tmp_path
):
    append_to_table(tmp_path, "sheet_cells", read_expected_cells(all_files))
    previews = [
        tuple(row.values())
        for row in run_sql(sheets_sql.PROFILE_SHEETS, tmp_path).drop_null().to_pylist()
    ]
    expected = []
    for file, sheet in expected_pairs:
        status = {"ok": "no_rows", "missing_file": "missing_file"}.get(
            outcome_of(file, sheet)[0], "sheet_error"
        )
        preview_rows = [
            (file, sheet, "ok", *row[2:])
            for row in previews
            if row[:2] == (f"data/raw/{file}", sheet)
        ]
        expected += preview_rows or [(file, sheet, status, None, None, None)]
    assert_same_rows(
        collect_sorted_rows(
            landing.inspect_workbooks(spark, str(data_dir), str(tmp_path))
        ),
        expected,
    )
    assert pq.read_table(tmp_path / "errors").num_rows == sum(
        row[2] not in ("ok", "no_rows") for row in expected
    )


def test_build_tidy(spark, data_dir, old_folder, tidy_rows_of):
    assert_same_rows(
        collect_sorted_rows(landing.build_tidy(spark, str(data_dir))),
        tidy_rows_of(old_folder),
    )


def test_workbook_cell_diff(spark, data_dir, old_folder, new_folder):
    def read_comparable_cells(files, other_files):
        comparable_files = {
            path: content
            for path, content in files.items()
            if read_with_dom_parser(other_files.get(path, b""))
        }
        return {cell[:4]: cell[4] for cell in read_expected_cells(comparable_files)}

    old_cells = read_comparable_cells(old_folder, new_folder)
    new_cells = read_comparable_cells(new_folder, old_folder)
    expected = [
        (
            *key,
            old_cells.get(key),
            new_cells.get(key),
            (
                "added"
                if key not in old_cells
                else "removed" if key not in new_cells else "changed"
            ),
        )
        for key in old_cells.keys() | new_cells
        if old_cells.get(key) != new_cells.get(key)
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(landing.workbook_cell_diff(spark, str(data_dir))), expected
    )


def test_incremental_rebuild_matches_full_rebuild(
    spark, data_dir, new_folder, tidy_rows_of
):
    assert_same_rows(
        collect_sorted_rows(landing.incremental_rebuild(spark, str(data_dir))),
        tidy_rows_of(new_folder),
    )


def test_stream_workbooks_to_tidy(spark, data_dir, drops, tidy_rows_of):
    versions = {
        f"{drop['drop_id']}|{drop['path']}": drop["content"]
        for drop in drops
        if drop["content"] is not None
    }
    expected = [
        (int(key.split("|")[0]), key.split("|")[1], *row)
        for key, *row in tidy_rows_of(versions)
    ]
    assert_same_rows(
        collect_sorted_rows(streams.stream_workbooks_to_tidy(spark, str(data_dir))),
        expected,
    )


def test_decodes_only_changed_workbooks_and_ignores_stale_drops(
    spark, tmp_path, monkeypatch
):
    def make_workbook(value):
        return workbook(
            {
                "ocup ramas mes tnal CIIU 4": [
                    ["Concepto", 2020],
                    [None, "Ene"],
                    ["Construcción", value],
                ]
            }
        )

    def apply_drops(*rows):
        drop_rows = [
            (drop_id, f"data/raw/{name}.xlsx", datetime(2026, 3, day), content)
            for drop_id, name, day, content in rows
        ]
        store = incremental.WorkbookStore(spark, str(tmp_path))
        store.apply_drops(
            filter_files_in_folder(create_df(spark, "file_drops", drop_rows))
        )
        return {
            path[9:-5]: value
            for path, value in collect_sorted_rows(store.read("tidy"), "path", "value")
        }

    initial_files = [
        (f"data/raw/{name}.xlsx", datetime(2026, 6, 1), make_workbook(1))
        for name in ("same", "changed", "gone", "spoilt")
    ]
    incremental.WorkbookStore(spark, str(tmp_path)).start(
        filter_files_in_folder(create_df(spark, "raw_files", initial_files))
    )

    decoded_names = []
    original_decode = incremental.tidy_from_workbooks

    def decode_spy(files, options):
        decoded_names.extend(
            path[9:-5] for (path,) in collect_sorted_rows(files, "path")
        )
        return original_decode(files, options)

    monkeypatch.setattr(incremental, "tidy_from_workbooks", decode_spy)
    changes = [
        (1, "same", 5, make_workbook(1)),
        (2, "changed", 5, make_workbook(2)),
        (3, "gone", 5, None),
        (4, "spoilt", 5, b""),
    ]
    assert apply_drops(*changes, changes[1], (5, "new", 5, make_workbook(3))) == {
        "same": 1,
        "changed": 2,
        "new": 3,
    }
    assert apply_drops(
        *changes, (6, "gone", 4, make_workbook(9)), (7, "same", 4, make_workbook(9))
    ) == {"same": 1, "changed": 2, "new": 3}
    assert decoded_names == ["changed", "new", "spoilt"]
