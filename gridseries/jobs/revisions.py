"""Upsert revisions into a tidy table keyed by date and indicator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators.skew import split_hot_keys
from gridseries.operators.tidy import revisions
from gridseries.operators.tidy.rows import dedup_keep_first, add_year
from gridseries.schemas import FIGURE_KEY, INPUT_TABLES
from gridseries.storage import filesystem
from gridseries.storage.store import DEALT_BY, Store, Table
from gridseries.storage.workspace import estimate_plan_bytes, materialize

_YEAR_KEY = ("year", "indicator")
_BUCKET_BYTES = 256 << 20
_MAX_BUCKETS = 4096


def _tables(buckets: int) -> dict[str, Table]:
    shard_expr = f"year(date) * {buckets}L + pmod(xxhash64(indicator), {buckets})"
    return {
        "figures": Table(revisions.REVISED_SCHEMA, FIGURE_KEY, shard=shard_expr),
        "quarantine": Table(
            f"{INPUT_TABLES['revision_feed']}, reason string", ("revision_id",)
        ),
        "annual_means": Table(
            "year int, indicator string, value double, n_figures bigint", _YEAR_KEY
        ),
    }


def _compute_annual_means(figures: DataFrame) -> DataFrame:
    """Compute annual means. A fully withdrawn year gets a row with ``n_figures`` 0 that overwrites its stored mean."""
    value = F.expr("if(withdrawn, NULL, value)")
    return (
        add_year(figures)
        .groupBy(*_YEAR_KEY)
        .agg(F.avg(value).alias("value"), F.count(value).alias("n_figures"))
    )


class FigureStore(Store):
    """Store for the current figures and, optionally, their annual means.

    Figures are sharded by year and indicator hash bucket. A merge reads only the shards that the feed references and
    writes only the figures and means that change. Merges are idempotent and order-independent, so a feed can be
    split into arbitrary batches and replayed after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._buckets_file = f"{folder}/buckets"
        super().__init__(spark, folder, _tables(buckets=1))
        if self.has("start"):
            self._tables = _tables(int(filesystem.read_text(spark, self._buckets_file)))

    def start(self, tidy: DataFrame, buckets: int | None = None) -> None:
        """Initialize the store with the first valid row per date and indicator. No-op if already initialized.

        The number of ``buckets`` is persisted with the store and by default is derived from the size of ``tidy``.
        """
        if not self.has("start"):
            buckets = buckets or min(
                estimate_plan_bytes(tidy) // _BUCKET_BYTES + 1, _MAX_BUCKETS
            )
            filesystem.write_text(self.spark, self._buckets_file, str(buckets))
            self._tables = _tables(buckets)
            # One shuffle both co-locates duplicates and shards the rows. Deduplicate hot keys first to avoid skew.
            non_hot_rows, hot_rows, num_partitions = split_hot_keys(tidy, "indicator")
            repartitioned = self.deal(
                "figures",
                non_hot_rows.union(dedup_keep_first(hot_rows)),
                num_partitions,
            )
            self.commit(
                "start",
                figures=revisions.get_baseline_figures(
                    repartitioned, within=[*DEALT_BY, "indicator"]
                ),
            )

    def keep_annual_means(self) -> None:
        """Backfill the annual means once. Subsequent merges update them incrementally."""
        if not self.has("means"):
            self.commit(
                "means", annual_means=_compute_annual_means(self.read("figures"))
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert messages that are newer than the stored rows, and quarantine invalid messages."""
        self.commit("merge", **self.changes(feed))

    def changes(self, feed: DataFrame) -> dict[str, DataFrame]:
        """Return the rows that merging the feed would write, keyed by table name."""
        # Safe to collect: the shard count is bounded by years times buckets, regardless of feed size.
        affected_shards = (
            feed.filter("date IS NOT NULL")
            .selectExpr(self._tables["figures"].shard)
            .distinct()
        )
        stored = self.read(
            "figures", shards=[shard for (shard,) in affected_shards.collect()]
        )
        updates = {
            "figures": revisions.get_effective_revisions(stored, feed),
            "quarantine": revisions.find_invalid_messages(feed),
        }
        if self.has("means"):
            changed = materialize(updates["figures"])
            affected_year_rows = add_year(stored).join(
                add_year(changed), [*_YEAR_KEY], "left_semi"
            )
            unchanged = affected_year_rows.join(
                changed, [*FIGURE_KEY], "left_anti"
            ).drop("year")
            updates.update(
                figures=changed,
                annual_means=_compute_annual_means(unchanged.unionByName(changed)),
            )
        return updates

    def current_figures(self) -> DataFrame:
        """Return the active figures, one per date and indicator."""
        return revisions.get_active_figures(self.read("figures"))

    def annual_means(self) -> DataFrame:
        """Return the mean and count of active figures per year and indicator."""
        return self.read("annual_means").filter("n_figures > 0")
