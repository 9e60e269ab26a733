"""File fingerprinting for ingestion manifests, duplicate detection and change detection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.periods import timestamp_ntz_literal
from gridseries.functions.text import content_hash
from gridseries.operators.ordered import keep_first
from gridseries.operators.skew import skew_join_aggregates
from gridseries.storage.workspace import materialize


def fingerprint_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``sha256`` and ``size_bytes`` to avoid shuffling file contents."""
    content = F.col("content")
    fingerprint_cols = {
        "sha256": content_hash(content),
        "size_bytes": F.octet_length(content).cast("bigint"),
    }
    return files_df.withColumns(fingerprint_cols).drop("content")


def build_file_manifest(
    files_df: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Build one audit row per file. All rows share a local ``ingested_at`` (default: now), truncated to seconds."""
    audit_df = files_df.withColumn(
        "ingested_at",
        timestamp_ntz_literal((ingested_at or datetime.now()).replace(microsecond=0)),
    )
    return fingerprint_files(audit_df).select(
        "file", "path", "sha256", "size_bytes", "ingested_at"
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return byte-identical files, each with its duplicate group's size and the path of the group's earliest file."""
    hashed_df = materialize(
        fingerprint_files(files_df).select(
            "path", "modified_at", "sha256", "size_bytes"
        )
    )
    groups_df = hashed_df.groupBy("sha256").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct("modified_at", "path"))["path"].alias("original_path"),
    )
    duplicates_df = skew_join_aggregates(
        hashed_df, groups_df.filter("n_copies > 1"), ["sha256"]
    )
    return duplicates_df.select(
        "path", "sha256", "size_bytes", "n_copies", "original_path"
    )


def get_latest_drops(drops_df: DataFrame) -> DataFrame:
    """Return the fingerprint of the latest file drop per path, by modification time and then arrival order.

    A deletion has a null ``sha256``.
    """
    return keep_first(
        fingerprint_files(drops_df),
        ["path"],
        [F.desc("modified_at"), F.desc("drop_id")],
    )


def get_drop_contents(drops_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return ``path`` and non-null ``content`` for the drops in ``selected_df``, deduplicated by ``drop_id``."""
    matched_df = drops_df.filter("content IS NOT NULL").join(
        selected_df, "drop_id", "left_semi"
    )
    return matched_df.dropDuplicates(["drop_id"]).select("path", "content")


def manifest_changes(files_df: DataFrame, drops_df: DataFrame) -> DataFrame:
    """Classify each path as added, removed, changed or unchanged after applying the latest drops to the files."""
    old_df = fingerprint_files(files_df).selectExpr("path", "sha256 AS old_sha256")
    new_df = get_latest_drops(drops_df).select("path", "drop_id", "sha256")
    joined_df = old_df.join(new_df, "path", "full").withColumn(
        "new_sha256", F.expr("if(drop_id IS NULL, old_sha256, sha256)")
    )
    return joined_df.filter(
        "old_sha256 IS NOT NULL OR new_sha256 IS NOT NULL"
    ).selectExpr(
        "path",
        """CASE WHEN old_sha256 IS NULL THEN 'added'
                WHEN new_sha256 IS NULL THEN 'removed'
                WHEN old_sha256 = new_sha256 THEN 'unchanged'
                ELSE 'changed' END AS status""",
        "old_sha256",
        "new_sha256",
    )
