import subprocess
import sys

import pytest
from pyspark import cloudpickle

from gridseries.operators.sheets import profiling
from gridseries.sources import xlsx
from gridseries.sources.workbooks import decode_workbooks
from tests.support import create_df, collect_sorted_rows
from tests.workbooks import workbook

STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
                     <numFmt numFmtId="165" formatCode="[Red]#,##0.0&quot; days&quot;\\m"/></numFmts>
            <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
SHARED_STRINGS_XML = "<si><t> a &amp; b </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"


def decode_cells(row_xml, **options):
    content = workbook(
        {"S": row_xml}, strings=SHARED_STRINGS_XML, styles=STYLES_XML, **options
    )
    return list(xlsx.Workbook(content).cells("S"))


@pytest.fixture(params=["in one piece", "streamed"])
def either_parser(request, monkeypatch):
    if request.param == "streamed":
        monkeypatch.setattr(xlsx, "STREAM_FROM_BYTES", 0)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("><v>1.10E+2</v>", "1.10E+2"),
        ('t="s"><v>0</v>', " a & b "),
        ('t="s"><v>1</v>', "rich"),
        ('t="s"><v>2</v>', None),
        ('t="s"><v>99</v>', None),
        ('t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is>', "inline"),
        ('t="inlineStr"><is><t>N/A</t></is>', None),
        ('t="inlineStr"><is><t>N/A </t></is>', "N/A "),
        ("><f>1+1</f><v>2</v>", "2"),
        ("><f>1+1</f>", None),
        ('t="str" s="1"><f>A2</f><v>45000</v>', "45000"),
        ('t="b"><v>1</v>', "True"),
        ('t="b"><v>0</v>', "False"),
        ('t="e"><v>#DIV/0!</v>', None),
        ('s="1"><v>45838</v>', "2025-06-30"),
        ('s="2"><v>45838.354166666664</v>', "2025-06-30T08:30:00"),
        ('s="1"><v>1</v>', "1900-01-01"),
        ('s="1"><v>1e300</v>', None),
        ('s="3"><v>45838</v>', "45838"),
        ('t="d"><v>2025-06-30T00:00:00</v>', "2025-06-30"),
    ],
)
def test_decodes_cell_text(either_parser, cell, text):
    assert decode_cells(f'<row r="12"><c r="AB12" {cell}</c></row>') == (
        [] if text is None else [(11, 27, text)]
    )


def test_supports_1904_date_system():
    cells = decode_cells(
        '<row><c s="1"><v>1</v></c></row>', properties='<workbookPr date1904="1"/>'
    )
    assert cells == [(0, 0, "1904-01-02")]


def test_infers_missing_cell_references(either_parser):
    rows_xml = '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>3</v></c></row>'
    assert decode_cells(f'{rows_xml}<row><c r="B9"><v>4</v></c></row>') == [
        (2, 1, "1"),
        (2, 2, "2"),
        (3, 1, "3"),
        (8, 1, "4"),
    ]


def test_malformed_sheet_raises_before_yielding_cells(either_parser):
    # The unclosed element is synthetic test data.
    book = xlsx.Workbook(workbook({"S": "<row><c><v>1</v></c></row><row>"}))
    with pytest.raises(Exception, match="mismatched tag"):
        book.cells("S")


def test_decoder_runs_on_worker_without_package_installed():
    pickled_task = cloudpickle.dumps((xlsx.Workbook, workbook({"S": [["a"]]})))
    worker_script = """
import pickle, sys
sys.modules["gridseries"] = None
Workbook, content = pickle.load(sys.stdin.buffer)
print(list(Workbook(content).cells("S")))
"""
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task
        ).strip()
        == b"[(0, 0, 'a')]"
    )


@pytest.fixture
def mixed_files(spark):
    content = workbook(
        {
            "First ": [["a"], [], [None, 2]],
            "Broken": "<row><c><v>1</v></c></row><row>",
            "Empty": [],
        }
    )
    # The corrupt files are synthetic test data.
    files = {
        "good": content,
        "cut off": content[:-30],
        "empty": b"",
        "text": b"not a workbook",
    }
    return create_df(spark, "path string, content binary", files.items())


def test_corrupt_files_and_sheets_are_reported_as_statuses(mixed_files):
    result = decode_workbooks(mixed_files).materialized()
    assert collect_sorted_rows(result.cells) == [
        ("good", "First ", 0, 0, "a"),
        ("good", "First ", 2, 1, "2"),
    ]
    assert collect_sorted_rows(
        result.problems.filter("error != ''"), "path", "sheet", "reason"
    ) == [
        ("cut off", None, "unreadable_file"),
        ("empty", None, "unreadable_file"),
        ("good", "Broken", "unreadable_sheet"),
        ("text", None, "unreadable_file"),
    ]
    assert collect_sorted_rows(
        result.statuses.filter("n_cells IS NOT NULL"), "sheet", "n_cells"
    ) == [("Empty", 0), ("First ", 2)]


def test_applies_sheet_filter_and_row_limit(mixed_files):
    result = decode_workbooks(
        mixed_files, sheets=["First ", "Absent"], max_rows=2
    ).materialized()
    assert collect_sorted_rows(result.cells, "text") == [("a",)]
    assert collect_sorted_rows(
        result.statuses.filter("sheet IS NOT NULL"), "sheet"
    ) == [("First ",)]


def test_cells_beyond_row_limit_are_not_decoded(either_parser, monkeypatch):
    decoded_cells = []
    monkeypatch.setattr(
        xlsx.Workbook,
        "_text",
        lambda self, cell, namespace: decoded_cells.append(cell.get("r")),
    )
    list(xlsx.Workbook(workbook({"S": [[n] for n in range(9)]})).cells("S", max_rows=2))
    assert decoded_cells == ["A1", "A2"]


def test_inspection_decodes_only_expected_sheets_and_detects_errors_beyond_preview(
    spark, monkeypatch
):
    # The unclosed element, placed well past the preview rows, is synthetic test data.
    content = workbook(
        {
            "One": [[1, 2, 3]],
            "Late": "<row><c><v>1</v></c></row>" * 200 + "<row>",
            "Other": [[1]],
        }
    )
    files_df = create_df(
        spark, "file string, content binary", [("a", content), ("b", content)]
    )
    decode_results = []

    def decode_spy(*args):
        decode_results.append(decode_workbooks(*args))
        return decode_results[-1]

    monkeypatch.setattr(profiling, "decode_workbooks", decode_spy)
    inspection_df = profiling.inspect_workbooks(
        files_df, create_df(spark, "expected_sheets", [("a", "One"), ("b", "Late")])
    )
    assert collect_sorted_rows(inspection_df, "file", "sheet", "status") == [
        ("a", "One", "ok"),
        ("b", "Late", "sheet_error"),
    ]
    assert collect_sorted_rows(
        decode_results[0].statuses.dropna(subset="sheet"), "path", "sheet"
    ) == [("a", "One"), ("b", "Late")]


def test_decodes_sheet_larger_than_one_batch(spark):
    files_df = create_df(
        spark,
        "path string, content binary",
        [("tall", workbook({"S": [[n, n] for n in range(20_000)]}))],
    )
    assert collect_sorted_rows(
        decode_workbooks(files_df).cells.selectExpr(
            "count(*)", "bool_and(text = row_idx)"
        )
    ) == [(40_000, True)]
