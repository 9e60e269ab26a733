"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic test data."""

import gzip
import hashlib
import io
import random

import pytest

from gridseries.llm import warc
from gridseries.llm.warc_format import gzip_record, compute_warc_digest, read_records
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, original string"
)


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, as_on_a_cluster
):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    large_payload = random.Random(0).randbytes(3 << 20).hex()
    rows = [
        (9, "http://a/", nested_warc),
        (2, "http://b/é x\r\nPage-ID: 7", nested_warc),
        (None, None, nested_warc),
        (3, "u", large_payload),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (5, "u", ""),
        *((page_id, "u", "hot") for page_id in range(100, 400)),
    ]
    archive_dir = tmp_path / "archives [1] 5%"
    files_df = warc.write_archives(
        create_df(spark, PAGES_SCHEMA, rows), str(archive_dir)
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(warc.list_archives(spark, str(archive_dir))),
        "page_id",
        "payload",
    )

    html_expr = "string(nvl(original.payload, payload))"
    restored_df = records_df.selectExpr(
        "page_id", "original.page_id AS first", html_expr, "error"
    )
    original_page_ids = {9: 2, None: 2, 5: 4, **dict.fromkeys(range(101, 400), 100)}
    expected = [
        (page_id, original_page_ids.get(page_id), html or "", None)
        for page_id, _, html in rows
    ]
    assert collect_sorted_rows(restored_df) == sorted(
        expected, key=lambda row: row[0] or 0
    )
    assert collect_sorted_rows(records_df.filter("page_id = 2"), "url") == [
        ("http://b/%C3%A9%20x%0D%0APage-ID:%207",)
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert (
        decompressed.count(b"\r\n\r\nhot") == 1
        and files_df.count() == len(list(archive_dir.iterdir())) > 1
    )


def test_min_revisit_bytes_binary_file_input_and_overwrite_protection(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")],
    )
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    records_df = warc.read_archives(spark.read.format("binaryFile").load(str(tmp_path)))
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(2,)]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        warc.read_archives(
            warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
        ).collect()
        == []
    )
    assert list(read_records(io.BytesIO())) == []


VALID_RECORD = gzip_record({"WARC-Type": "resource"}, b"content")


def corrupt_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


CORRUPT_RECORDS = {
    "block digest": corrupt_record(b"\ncontent", b"\ncontend"),
    "payload digest": gzip_record(
        {"WARC-Payload-Digest": compute_warc_digest(b"other")}, b"content"
    ),
    "does not match Content-Length": corrupt_record(b"Length: 7", b"Length: 6"),
    "block does not match": corrupt_record(b"Length: 7", b"Length: 99999999999"),
    "not a WARC record": corrupt_record(b"WARC/1.1", b"HTTP/1.1"),
    "headers do not end": gzip.compress(b"WARC/1.1"),
    "incorrect data check": VALID_RECORD[:-8] + bytes(8),
    "incorrect header check": b"junk" * 9000,
}


@pytest.mark.parametrize("error", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_continues_reading(error):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[error] + VALID_RECORD)
    )
    assert error in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(VALID_RECORD),
        len(CORRUPT_RECORDS[error]),
    )
    assert first[1:] == last[1:] and (last.payload, last.error) == (b"content", None)


def test_reports_truncated_file():
    errors = [
        record.error
        for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-5]))
    ]
    assert errors == [None, "the file ends within a gzip member"]


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"ab").hexdigest()
    headers = f"WARC/1.0\r\nwarc-block-digest: SHA-256:{digest}\r\nNote: one\r\n\ttwo\r\ncontent-length:2"
    text = f"{headers}\r\n\r\nab\r\n\r\n"
    (record,) = read_records(io.BytesIO(gzip.compress(text.encode())))
    assert (record.headers["note"], record.payload, record.error) == (
        "one two",
        b"ab",
        None,
    )
