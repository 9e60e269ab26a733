"""Streaming jobs for revision messages.

Messages can arrive weeks late and must still be processed, so no watermark is set. Every state entry has a fixed size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.jobs.revisions import FigureStore
from gridseries.operators.tidy.rows import filter_valid_rows
from gridseries.streaming.repeats import deduplicate_stream
from gridseries.streaming.sink import upsert_streaming_aggregate, write_stream_to_store

_RELEASE_DAY = "CAST(released_at AS date) AS release_day"

_MESSAGE_COUNTS = {
    "n_withdrawn": "withdrawn",
    "n_missing_key": "date IS NULL OR indicator IS NULL",
    "n_missing_value": "NOT withdrawn AND (value IS NULL OR isnan(value))",
    "n_late": "received_at - released_at > INTERVAL 24 HOURS",
}


def stream_daily_quality(
    feed: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain total, withdrawn, incomplete and late message counts per release day and source."""
    flags = (f"{condition} AS {name}" for name, condition in _MESSAGE_COUNTS.items())
    messages = deduplicate_stream(
        feed.selectExpr("revision_id", _RELEASE_DAY, "source", *flags), ["revision_id"]
    )
    group_keys = ["release_day", "source"]
    counts = messages.groupBy(*group_keys).agg(
        F.count("*").alias("n_messages"),
        *(F.count_if(name).alias(name) for name in _MESSAGE_COUNTS),
    )
    return upsert_streaming_aggregate(counts, group_keys, folder, interval)


def stream_duplicate_conflicts(
    feed: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert one alert for each indicator, date and release day that has conflicting values."""
    group_keys = ["indicator", "date", "release_day"]
    # Unpivot each message into an ID row and a value row. Deduplicating these gives both distinct counts in one
    # pass, without storing a set of values per group. Adding 0 normalizes -0.0 to 0.0.
    unpivoted = filter_valid_rows(feed.filter("NOT withdrawn")).selectExpr(
        "indicator",
        "date",
        _RELEASE_DAY,
        "stack(2, revision_id, NULL, NULL, value + 0D) AS (message, number)",
    )
    value_stats = (
        deduplicate_stream(unpivoted)
        .groupBy(*group_keys)
        .agg(
            F.count("message").alias("n_messages"),
            F.count("number").alias("n_unique_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    return upsert_streaming_aggregate(
        value_stats.filter("n_unique_values > 1"), group_keys, folder, interval
    )


def stream_annual_mean(
    tidy: DataFrame, feed: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update the annual means of ``tidy``. Each batch recomputes only affected years and indicators."""
    store = FigureStore(tidy.sparkSession, folder)
    store.start(tidy)
    store.keep_annual_means()
    write_stream_to_store(feed, store, store.changes, interval)
    return store.annual_means()
