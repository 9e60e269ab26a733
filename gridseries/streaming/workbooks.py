"""Streaming jobs for file drops.

A drop can be redelivered at any time, so no watermark expires the seen IDs. Duplicates are detected by ID alone, and
file content is hashed or decoded in the task that reads it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.jobs.workbooks import REJECT_SCHEMA, BuildOptions, tidy_from_workbooks
from gridseries.operators.manifest import fingerprint_files
from gridseries.schemas import TIDY_SCHEMA
from gridseries.sources.files import filter_workbooks
from gridseries.storage.store import Store, Table
from gridseries.storage.workspace import (
    choose_join_hint,
    materialize_measured,
    estimate_hash_table_bytes,
)
from gridseries.streaming.repeats import deduplicate_stream
from gridseries.streaming.sink import upsert_streaming_aggregate, write_stream_to_store


def _filter_delivered_workbooks(drops: DataFrame) -> DataFrame:
    return filter_workbooks(drops).filter("content IS NOT NULL")


def stream_manifest(
    drops: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain one row per path and content hash, with its delivery count and first and last modification times."""
    fingerprints = deduplicate_stream(
        fingerprint_files(_filter_delivered_workbooks(drops)), ["drop_id"]
    )
    versions = fingerprints.groupBy("path", "sha256", "size_bytes").agg(
        F.count("*").alias("n_drops"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )
    return upsert_streaming_aggregate(versions, ["path", "sha256"], folder, interval)


def stream_workbooks_to_tidy(
    drops: DataFrame,
    folder: str,
    options: BuildOptions = BuildOptions(),
    interval: str | None = None,
) -> DataFrame:
    """Append the tidy rows and rejects of each delivered workbook version exactly once."""
    key_schema = "drop_id bigint, path string"
    tables = {
        "seen": Table("drop_id bigint"),
        "tidy": Table(f"{key_schema}, {TIDY_SCHEMA}"),
        "rejects": Table(f"{key_schema}, {REJECT_SCHEMA}"),
    }
    store = Store(drops.sparkSession, folder, tables)

    def extract_batch(batch: DataFrame) -> dict[str, DataFrame]:
        new_drops, new_ids = get_unseen_drops(batch, store.read("seen"))
        tidy, rejects = tidy_from_workbooks(
            new_drops, options, keys=["drop_id", "path"]
        )
        return {"seen": new_ids, "tidy": tidy, "rejects": rejects}

    write_stream_to_store(
        _filter_delivered_workbooks(drops), store, extract_batch, interval
    )
    return store.read("tidy")


def get_unseen_drops(
    batch: DataFrame, seen_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a micro-batch by drop ID, exclude ``seen_ids``, and return the remaining drops and their IDs."""
    # Streaming sources replay a batch deterministically, so this ID can locate a row without shuffling its content.
    indexed = batch.withColumn("arrival", F.monotonically_increasing_id())
    first_rows = indexed.groupBy("drop_id").agg(F.min("arrival").alias("arrival"))
    first_rows, metrics = materialize_measured(
        first_rows, size=estimate_hash_table_bytes(first_rows), oldest=F.min("drop_id")
    )
    # IDs increase over time, so Parquet min/max statistics let the scan skip most of the seen IDs.
    unseen = first_rows.join(
        seen_ids.filter(F.col("drop_id") >= metrics["oldest"]), "drop_id", "left_anti"
    )
    unseen_row_ids = unseen.select("arrival").hint(
        choose_join_hint(batch.sparkSession, metrics["size"])
    )
    return indexed.join(unseen_row_ids, "arrival", "left_semi").drop(
        "arrival"
    ), unseen.select("drop_id")
