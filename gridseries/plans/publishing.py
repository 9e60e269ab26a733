"""Queries that export the stored observations and apply the revision feed to them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries.jobs.exports import export_csv, export_parquet
from gridseries.jobs.revisions import FigureStore
from gridseries.operators.tidy import revisions
from gridseries.operators.tidy.summaries import overview
from gridseries.sources.tables import read_table, read_tables
from gridseries.storage.sinks import sink_parquet
from gridseries.storage.workspace import resolve_output_folder


def sink_tidy_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the observations as standard CSV, and read the export back."""
    out_dir = resolve_output_folder(spark, "sink_tidy_csv", out_dir)
    return export_csv(
        read_table(spark, data_dir, "observations"), f"{out_dir}/tidy_csv"
    )


def sink_tidy_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the observations as Parquet partitioned by year, and summarize the output."""
    out_dir = resolve_output_folder(spark, "sink_tidy_parquet", out_dir)
    return overview(
        export_parquet(
            read_table(spark, data_dir, "observations"), f"{out_dir}/tidy_by_year"
        ),
        ["year"],
    )


def upsert_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes from the revision feed into a table keyed by date and indicator."""
    store = FigureStore(
        spark, resolve_output_folder(spark, "upsert_revisions", out_dir)
    )
    store.start(read_table(spark, data_dir, "observations"))
    store.merge(read_table(spark, data_dir, "revision_feed"))
    return store.current_figures()


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each figure's SCD Type 2 history: one row per version, with its validity interval."""
    history = revisions.revision_history(read_table(spark, data_dir, "revision_feed"))
    return sink_parquet(
        history, f"{resolve_output_folder(spark, 'revision_history', out_dir)}/history"
    )


def figures_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 4, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the tidy table, applying the revisions released up to ``as_of``."""
    return revisions.get_figures_as_of(
        *read_tables(spark, data_dir, "observations", "revision_feed"), as_of
    )
