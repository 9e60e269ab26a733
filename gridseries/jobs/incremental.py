"""Incrementally update the tidy table as workbooks are added, updated or deleted, decoding only changed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.jobs.workbooks import REJECT_SCHEMA, BuildOptions, tidy_from_workbooks
from gridseries.operators.manifest import (
    get_drop_contents,
    fingerprint_files,
    get_latest_drops,
)
from gridseries.schemas import TIDY_SCHEMA
from gridseries.sources.files import filter_workbooks
from gridseries.storage.store import Store, Table
from gridseries.storage.workspace import materialize_measured


class WorkbookStore(Store):
    """Store for a landing directory's ``tidy``, ``rejects`` and ``manifest`` tables, overwritten per workbook.

    The manifest tracks the latest file drop for each path. A deleted file leaves a tombstone row with a null
    ``sha256``, so that a late-arriving older drop cannot restore it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: BuildOptions = BuildOptions()
    ):
        path_key = ("path",)
        tables = {
            "manifest": Table(
                "path string, sha256 string, size_bytes bigint, modified_at timestamp_ntz, drop_id bigint",
                path_key,
            ),
            "replaced": Table("path string"),
            "tidy": Table(
                f"path string, {TIDY_SCHEMA}", path_key, keys_from="replaced"
            ),
            "rejects": Table(
                f"path string, {REJECT_SCHEMA}", path_key, keys_from="replaced"
            ),
        }
        super().__init__(spark, folder, tables)
        self._options = options

    def start(self, files: DataFrame) -> None:
        """Run the initial full load of a landing directory. No-op if the store is already initialized."""
        if self.has("start"):
            return
        workbooks = filter_workbooks(files)
        tidy, rejects = tidy_from_workbooks(workbooks, self._options)
        manifest = fingerprint_files(workbooks).select("path", "sha256", "size_bytes")
        self.commit("start", manifest=manifest, tidy=tidy, rejects=rejects)

    def apply_drops(self, drops: DataFrame) -> None:
        """Apply the latest file drop for each path, unless the same or a newer drop was already applied."""
        drops = filter_workbooks(drops)
        stored = self.read("manifest").select(
            "path", F.struct("sha256", "modified_at", "drop_id").alias("stored")
        )
        is_newer = "stored.drop_id IS NULL OR (modified_at, drop_id) > (stored.modified_at, stored.drop_id)"
        newer_drops = (
            get_latest_drops(drops).join(stored, "path", "left").filter(is_newer)
        )
        updates = newer_drops.selectExpr(
            "path",
            "sha256",
            "size_bytes",
            "modified_at",
            "drop_id",
            "sha256 <=> stored.sha256 AS same",
        )
        updates, counts = materialize_measured(updates, paths=F.count("*"))
        if counts["paths"]:
            changed = updates.filter("NOT same")
            tidy, rejects = tidy_from_workbooks(
                get_drop_contents(drops, changed), self._options
            )
            self.commit(
                "drops",
                manifest=updates.drop("same"),
                replaced=changed.select("path"),
                tidy=tidy,
                rejects=rejects,
            )
