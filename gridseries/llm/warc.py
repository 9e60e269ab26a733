"""Write web pages to WARC archives with payload deduplication, and read the archives back.

Executors stream the files through PyArrow, so archives can be stored on a shared disk, HDFS, S3, GCS or Azure.
"""

import io
import itertools
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridseries.llm.batches import SLICE_BYTES, configure_arrow_batch_size, slice_texts
from gridseries.llm.scratch import store_for_join, store_with_metrics
from gridseries.llm.tables import join_results
from gridseries.llm.warc_format import gzip_record, compute_warc_digest, read_records
from gridseries.storage import filesystem
from gridseries.storage.filesystem import arrow_location

RECORD_SCHEMA = "path string, offset bigint, length bigint, headers map<string, string>, payload binary, error string"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_BYTES_PER_TASK = 256 << 20


def _make_record_id(page_id: int | None, uri: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {digest}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _build_page_record(page: Mapping, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = compute_warc_digest(payload)
    uri = _encode_uri(page["url"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], uri, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(
            original["page_id"], _encode_uri(original["url"]), digest
        )
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    return gzip_record(
        headers, _HTTP_HEADERS % len(payload) + (b"" if original else payload)
    )


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each duplicate page's ``original``. Groups by digest rather than payload, then joins on a per-page key."""
    page_key = F.struct(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    keys_df = pages_df.where(F.length("payload") >= min_revisit_bytes).select(
        page_key.alias("key")
    )
    keys_df, _ = store_with_metrics(keys_df)
    sort_key = F.struct(
        F.isnull("key.page_id").alias("unnamed"), "key.page_id", "key.url"
    )
    originals_df = keys_df.groupBy("key.digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("pages")
    )
    duplicated_df = originals_df.where("pages > 1").select(
        F.struct("digest").alias("content"), "original"
    )
    revisits_df = keys_df.join(
        duplicated_df, F.struct("key.digest") == F.col("content")
    ).where(sort_key != F.col("original"))
    url_bytes = F.octet_length(F.concat_ws("", "key.url", "original.url"))
    return join_results(
        pages_df,
        page_key,
        store_for_join(
            revisits_df.select("key", "original").distinct(), url_bytes + 160
        ),
    )


def _repartition_files(files_df: DataFrame) -> DataFrame:
    files_df, metrics = store_with_metrics(files_df, size=F.sum("length"))
    n_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        (metrics["size"] or 0) // _ARCHIVE_BYTES_PER_TASK,
    )
    return files_df.repartition(max(1, min(metrics["rows"], n_partitions)))


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return each file's ``path`` and ``length``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last,
    ties broken by smallest URL) becomes the response record and the others become revisit records. Rows that match on
    all three columns produce identical records. A null ``html`` is written as an empty payload and a null ``url`` as
    ``about:blank``. Other columns are ignored, and empty input produces no files. ``output_dir`` must be empty.

    Each task writes one temporary file and renames it on completion, so task retries leave no partial archives.
    """
    spark = pages_df.sparkSession
    if filesystem.glob(spark, output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty; choose another folder")
    configure_arrow_batch_size(spark)
    output_dir = filesystem.qualify_path(spark, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        fs, dir_path = arrow_location(output_dir)
        fs.create_dir(dir_path)
        tmp_path = f"{dir_path}/.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(tmp_path, compression=None) as stream:
            for chunk in itertools.chain([first_chunk], chunks):
                stream.write(
                    b"".join(
                        _build_page_record(page, warc_date)
                        for page in chunk.to_pylist()
                    )
                )
            length = stream.tell()
        fs.move(tmp_path, f"{dir_path}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{file_name}"], "length": [length]}
        )

    payloads_df = pages_df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    files_df = _with_originals(payloads_df, min_revisit_bytes).mapInArrow(
        write_partition, "path string, length bigint"
    )
    return _repartition_files(files_df)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the ``.warc.gz`` files in a directory without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return _repartition_files(
        reader.load(filesystem.escape_glob(archive_dir)).select("path", "length")
    )


def read_archives(files_df: DataFrame) -> DataFrame:
    """Read the files returned by ``write_archives`` or ``list_archives`` into one row per record, verifying digests.

    Each file is streamed by a single task regardless of size, unless its bytes are supplied in a ``content`` column.
    The output has the ``RECORD_SCHEMA`` columns plus columns for common headers. A corrupt record has ``error`` set,
    and reading resumes at the next record. An empty file yields no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def open_archive(file: Mapping):
        if "content" in file:
            return io.BytesIO(file["content"] or b"")
        fs, file_path = arrow_location(file["path"])
        return io.BufferedReader(fs.open_input_file(file_path), SLICE_BYTES)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            with open_archive(file) as stream:
                for record in read_records(stream):
                    rows.append({"path": file["path"], **record._asdict()})
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    valid_df = files_df.where("path IS NOT NULL").select(
        *(c for c in ("path", "content") if c in files_df.columns)
    )
    headers = F.col("headers")
    return valid_df.mapInArrow(read_partition, RECORD_SCHEMA).withColumns(
        {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
            "payload_digest": F.substring_index(
                headers["warc-payload-digest"], ":", -1
            ),
            "payload_bytes": F.length("payload").cast("long"),
            "refers_to_record": headers["warc-refers-to"],
        }
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to; null for other records."""
    responses_df = records_df.where(
        "record_type = 'response' AND record_id IS NOT NULL"
    )
    originals_df = responses_df.groupBy("record_id").agg(
        F.first(F.struct(*columns)).alias("original")
    )
    lookup_df = originals_df.select(F.struct("record_id").alias("key"), "original")
    ref_id = F.col("refers_to_record")
    revisits_df = join_results(
        records_df.where(ref_id.isNotNull()),
        F.struct(ref_id.alias("record_id")),
        lookup_df,
    )
    return (
        records_df.where(ref_id.isNull())
        .drop("original")
        .unionByName(revisits_df, allowMissingColumns=True)
    )
