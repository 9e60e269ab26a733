"""Integration tests for jobs that read workbooks from a landing folder on disk."""

import hashlib
import json
import os
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from gridseries import cli
from gridseries.jobs import reports, workbooks
from gridseries.jobs.refresh import full_refresh
from gridseries.operators.sheets.extract import RejectedInputError
from gridseries.plans import landing
from gridseries.sources.files import scan_files
from gridseries.storage import filesystem
from tests.support import (
    append_to_table,
    read_csv_output,
    collect_sorted_rows,
    settings,
)
from tests.workbooks import PANEL_GRID, SAMPLE_SHEETS, workbook

SAMPLE_SUMMARY = (3, 0, 0, 1, 8, date(1999, 3, 31), date(2023, 6, 30), 26, 2, 1)


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture
def raw_dir(tmp_path):
    # The corrupt file is synthetic test data.
    files = {
        "all.xlsx": workbook(SAMPLE_SHEETS),
        "bare.xlsx": workbook({"Anexo A3": [["x"]]}),
        "broken.xls": b"?",
    }
    return write_files(tmp_path / "raw", files)


def test_manifest_includes_hidden_empty_and_special_character_files(spark, tmp_path):
    file_names = [
        "a.xlsx",
        ".b.xlsx",
        "_c 100%.xls",
        "_d=1.xlsm",
        "~$e.xlsx",
        "é [1%20+] #2, a=b.xlsx.bak",
        "_f.xls.gz",
    ]
    files = {name: name.encode() for name in file_names} | {
        "empty.xlsx": b"",
        ".empty.xlsx": b"",
    }
    excluded_files = dict.fromkeys(
        [
            "G.XLSX",
            "notes.txt",
            "batch=2/h.xlsx",
            "folder.xls/i.xlsx",
            "_old.xls/j.xlsx",
        ],
        b"x",
    )
    folder = write_files(tmp_path / "raw [1] {a,b} 5%", files | excluded_files)

    timestamp = datetime(2026, 7, 1, 8, 30)
    manifest_df = landing.raw_manifest(
        spark, folder, str(tmp_path / "out"), timestamp.replace(microsecond=9)
    )
    expected = [
        (name, f"{folder}/{name}", hashlib.sha256(content).hexdigest(), len(content))
        for name, content in sorted(files.items())
    ]
    assert collect_sorted_rows(manifest_df) == [(*row, timestamp) for row in expected]
    assert read_csv_output(tmp_path / "out" / workbooks.MANIFEST_CSV) == (
        manifest_df.columns,
        [[*map(str, row), "2026-07-01T08:30:00"] for row in expected],
    )


def test_files_with_other_extensions_are_read_only_when_expected(
    spark, raw_dir, tmp_path
):
    write_files(
        tmp_path / "raw",
        {"backup.zip": bytes(50_000), "renamed.bin": workbook({"S": [[1, 2, 3]]})},
    )
    append_to_table(tmp_path / "raw", "expected_sheets", [("renamed.bin", "S")])
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "20000"}):
        assert landing.raw_manifest(spark, raw_dir).count() == 3
        assert landing.build_tidy(spark, raw_dir).count() == 26
        assert collect_sorted_rows(
            landing.inspect_workbooks(spark, raw_dir), "status", "nonnull"
        ) == [("ok", 3)]
        assert collect_sorted_rows(
            landing.audit_sources(spark, raw_dir).filter("expected"),
            "status",
            "n_cells",
        ) == [("ok", 3)]


def test_scan_files_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path, {f"{'_' * (n % 2)}{n}.xlsx": b"x" * (n % 3) for n in range(3000)}
    )
    gateway = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = gateway.send_command
    with monkeypatch.context() as patch:
        patch.setattr(
            gateway,
            "send_command",
            lambda *args, **kwargs: calls.append(args[0])
            or original_send(*args, **kwargs),
        )
        files_df = scan_files(spark, folder)
    assert sum(command.startswith("c") for command in calls) < 1000
    assert files_df.count() == 3000


def test_duplicate_files_reference_oldest_file_as_original(spark, tmp_path):
    files = {
        "b.xlsx": b"x",
        "_c.xlsx": b"x",
        "a.xlsx": b"x",
        "z.xls": b"",
        "y.xls": b"",
        "other.xlsx": b"y",
    }
    folder = write_files(tmp_path, files)
    for mtime, name in enumerate(files):
        os.utime(tmp_path / name, (mtime, mtime))
    originals = {
        "_c.xlsx": "b.xlsx",
        "a.xlsx": "b.xlsx",
        "b.xlsx": "b.xlsx",
        "y.xls": "z.xls",
        "z.xls": "z.xls",
    }
    expected = [
        (f"{folder}/{name}", f"{folder}/{original}")
        for name, original in originals.items()
    ]
    assert (
        collect_sorted_rows(
            landing.duplicate_files(spark, folder), "path", "original_path"
        )
        == expected
    )


def test_scan_files_raises_on_non_ascii_names_in_ascii_locale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        filesystem, "file_name_encoding", lambda spark: "ANSI_X3.4-1968"
    )
    assert scan_files(spark, write_files(tmp_path, {"plain.xlsx": b"x"})).count() == 1
    with pytest.raises(OSError, match="revisión"):
        scan_files(spark, write_files(tmp_path, {"revisión.xlsx": b"x"}))


@pytest.mark.parametrize("job", [landing.raw_manifest, landing.full_refresh])
def test_job_fails_without_output_when_no_workbooks_are_found(spark, tmp_path, job):
    folder = write_files(tmp_path / "raw", {"notes.txt": b"x", "old/a.xlsx": b"x"})
    for input_dir in (folder, str(tmp_path / "absent")):
        with pytest.raises(FileNotFoundError):
            job(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_build_fails_before_any_write(spark, raw_dir, tmp_path):
    with pytest.raises(RejectedInputError, match="broken.xls"):
        landing.build_tidy(spark, raw_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_refresh_fails_before_writing_manifest(spark, raw_dir, tmp_path):
    with pytest.raises(RejectedInputError):
        full_refresh(
            spark, raw_dir, str(tmp_path / "out"), workbooks.BuildOptions(strict=True)
        )
    assert not (tmp_path / "out").exists()


def test_dashboard_preserves_deterministic_csv_row_order(
    spark, tmp_path, as_on_a_cluster
):
    employment_grid = [
        ["Concepto", 2030],
        [None, "Feb", "Ene"],
        ["Construcción", -1, -2],
    ]
    files = {
        "a.xlsx": workbook(SAMPLE_SHEETS),
        "B.xlsx": workbook({"ocup ramas mes tnal CIIU 4": employment_grid}),
    }
    folder = write_files(tmp_path / "raw", files)
    out_dir = tmp_path / "out"
    panel = [[1, 7, 13], [2, 14], [3, 9, 15], [4, 10, 16], [5, 11, 17], [6, 12, 18]]
    series = [[10, 11.5, 13, 20, 31], [-1, -2, 100, 103, 104, 105], *panel]
    expected = [
        (value, indicator_pos, len(values))
        for indicator_pos, values in enumerate(series, 1)
        for value in values
    ]

    result_df = landing.workbooks_to_dashboard(spark, folder, str(out_dir))
    actual = collect_sorted_rows(
        result_df, "position", "value", "indicator_position", "indicator_rows"
    )
    assert actual == [(position, *row) for position, row in enumerate(expected, 1)]
    assert pq.read_table(out_dir / "dashboard/preview")["value"].to_pylist() == [
        row[0] for row in expected[:10]
    ]
    assert pq.read_table(out_dir / "dashboard/indicators")[
        "n_rows"
    ].to_pylist() == list(map(len, series))
    original_csv = read_csv_output(out_dir / workbooks.TIDY_CSV)
    assert len(list((out_dir / workbooks.TIDY_CSV).glob("part-*"))) > 3
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        landing.build_tidy(spark, folder, str(out_dir))
    assert read_csv_output(out_dir / workbooks.TIDY_CSV) == original_csv


def test_dashboard_accepts_single_csv_file(spark, tmp_path):
    (tmp_path / "tidy.csv").write_text(
        "indicator,date,value,source,unit,frequency\nz,2020-01-01,1,,,\n,,2,,,\na,,3,,,"
    )
    result_df = landing.workbooks_to_dashboard(
        spark, str(tmp_path / "tidy.csv"), str(tmp_path / "out")
    )
    actual = collect_sorted_rows(
        result_df, "position", "indicator", "year", "indicator_position"
    )
    assert actual == [(1, "z", 2020, 1), (2, None, None, None), (3, "a", None, 2)]


def test_refresh_writes_all_outputs(spark, raw_dir, tmp_path):
    out_dir = tmp_path / "out [1]"
    assert collect_sorted_rows(full_refresh(spark, raw_dir, str(out_dir))) == [
        SAMPLE_SUMMARY
    ]

    header, records = read_csv_output(out_dir / workbooks.TIDY_CSV)
    parquet_table = pq.read_table(out_dir / workbooks.TIDY_PARQUET)
    assert parquet_table.column_names == ["path", *header]
    assert sorted(records) == sorted(
        [str(row[name]) for name in header] for row in parquet_table.to_pylist()
    )
    assert sorted(pq.read_table(out_dir / workbooks.REJECTS)["reason"].to_pylist()) == [
        "no_header",
        "unreadable_file",
    ]
    assert pq.read_table(out_dir / workbooks.OVERVIEW)["n_indicators"].to_pylist() == [
        8
    ]
    assert sorted(
        record[1] for record in read_csv_output(out_dir / reports.DUPLICATES_CSV)[1]
    ) == ["104.0", "105.0"]
    assert (
        "- max_date: 2023-06-30 00:00:00\n- rows: 26\n"
        in (out_dir / reports.QUALITY_MARKDOWN).read_text()
    )


def test_refresh_skips_completed_stages_and_reruns_interrupted_stages(
    spark, raw_dir, tmp_path, monkeypatch
):
    out_dir = tmp_path / "out"
    full_refresh(spark, raw_dir, str(out_dir))

    def fail_after_partial_write(files, out_dir, options):
        workbooks.sink_csv(spark.range(1), f"{out_dir}/{workbooks.TIDY_CSV}")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(workbooks, "build_tidy", fail_after_partial_write)
        assert collect_sorted_rows(full_refresh(spark, raw_dir, str(out_dir))) == [
            SAMPLE_SUMMARY
        ]
        with pytest.raises(InterruptedError):
            full_refresh(
                spark,
                write_files(tmp_path / "other", {"new.xlsx": workbook({})}),
                str(out_dir),
            )
    assert collect_sorted_rows(full_refresh(spark, raw_dir, str(out_dir))) == [
        SAMPLE_SUMMARY
    ]


def test_cli_runs_end_to_end_with_custom_layouts(spark, tmp_path, capsys):
    folder = write_files(tmp_path / "raw", {"a.xlsx": workbook({"Works": PANEL_GRID})})
    layout = {
        "kind": "quarterly_panel",
        "sheet": "Works",
        "header_labels": ["Año", "Trimestre"],
        "value_col": 3,
    }
    (tmp_path / "layouts.json").write_text(
        json.dumps([{**layout, "indicator": "All works"}])
    )

    cli.main(["inspect", folder, "--sheet", "Works"])
    assert "[NULL, 1999, I, 1, 2, 3, 4, 5, 6, 99]" in capsys.readouterr().out
    cli.main(
        [
            "inspect",
            folder,
            "--expect",
            "a.xlsx",
            "Other",
            "--expect",
            "b.xlsx",
            "Works",
        ]
    )
    assert re.search(
        "sheet_error.*missing_sheet.*missing_file", capsys.readouterr().out, re.DOTALL
    )
    cli.main(
        [
            "refresh",
            folder,
            str(tmp_path / "out"),
            "--layouts",
            str(tmp_path / "layouts.json"),
            "--strict",
        ]
    )
    cli.main(
        [
            "dashboard",
            str(tmp_path / "out" / workbooks.TIDY_PARQUET),
            str(tmp_path / "dashboard"),
        ]
    )
    assert pq.read_table(tmp_path / "dashboard" / "annual_means").to_pydict() == {
        "year": [1999, 2000],
        "indicator": ["All works", "All works"],
        "value": [4, 13],
    }


def test_cli_lists_and_runs_queries(spark, raw_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "annual_mean" in capsys.readouterr().out
    cli.main(["query", "raw_manifest", raw_dir, "--out-dir", str(tmp_path / "out")])
    assert pq.read_table(tmp_path / "out" / "result").num_rows == 3
    with pytest.raises(SystemExit, match="--out-dir"):
        cli.main(["query", "raw_manifest", raw_dir])
    with pytest.raises(SystemExit, match="No such folder"):
        cli.main(["refresh", str(tmp_path / "absent"), str(tmp_path / "out")])
