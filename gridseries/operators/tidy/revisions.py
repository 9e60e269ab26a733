"""Apply a change feed that inserts, updates or withdraws figures, ordered by release time rather than arrival time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import is_finite
from gridseries.functions.periods import timestamp_ntz_literal
from gridseries.operators.ordered import (
    with_running_columns,
    keep_first,
    slice_by_range,
)
from gridseries.operators.tidy.rows import dedup_keep_first
from gridseries.schemas import FIGURE_KEY, TIDY_COLUMNS, TIDY_SCHEMA
from gridseries.storage.workspace import materialize

# A figure with its last applied revision. Withdrawn figures stay as tombstones so late older messages cannot restore them.
REVISED_SCHEMA = (
    f"{TIDY_SCHEMA}, revision_id bigint, released_at timestamp_ntz, withdrawn boolean"
)
_REVISED_COLUMNS = (*TIDY_COLUMNS, "revision_id", "released_at", "withdrawn")


def _is_valid_message() -> Column:
    has_key = F.expr("date IS NOT NULL AND indicator IS NOT NULL")
    return has_key & (F.col("withdrawn") | is_finite(F.col("value")))


def find_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return messages with an incomplete key, and non-withdrawals without a finite value, with the ``reason``."""
    reason = F.expr(
        "if(date IS NULL OR indicator IS NULL, 'missing_key', 'missing_value')"
    )
    return feed.filter(~_is_valid_message()).distinct().withColumn("reason", reason)


def get_baseline_figures(tidy: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the figures before any revision: the first valid row for each date and indicator.

    The ``within`` columns are passed to ``keep_first`` and retained in the result.
    """
    return dedup_keep_first(tidy, within).selectExpr(
        *dict.fromkeys([*TIDY_COLUMNS, *within]),
        "CAST(NULL AS bigint) AS revision_id",
        "CAST(NULL AS timestamp_ntz) AS released_at",
        "false AS withdrawn",
    )


def _get_latest_messages(feed: DataFrame) -> DataFrame:
    valid_messages = feed.filter(_is_valid_message()).select(*_REVISED_COLUMNS)
    return keep_first(
        valid_messages, FIGURE_KEY, [F.desc("released_at"), F.desc("revision_id")]
    )


def get_effective_revisions(figures: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each figure, unless it or a newer one has already been applied."""
    applied = figures.filter("revision_id IS NOT NULL")
    is_superseded = """new.date = old.date AND new.indicator = old.indicator
                    AND (new.released_at, new.revision_id) <= (old.released_at, old.revision_id)"""
    return (
        _get_latest_messages(feed)
        .alias("new")
        .join(applied.alias("old"), F.expr(is_superseded), "left_anti")
    )


def get_active_figures(figures: DataFrame) -> DataFrame:
    """Return the tidy columns and ``revision_id`` (null if never revised) of the figures that are not withdrawn."""
    return figures.filter("NOT withdrawn").select(*TIDY_COLUMNS, "revision_id")


def get_figures_as_of(tidy: DataFrame, feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the active figures after applying all messages released at or before ``as_of``."""
    latest = _get_latest_messages(
        feed.filter(F.col("released_at") <= timestamp_ntz_literal(as_of))
    )
    return get_active_figures(
        get_baseline_figures(tidy)
        .join(latest, [*FIGURE_KEY], "left_anti")
        .unionByName(latest)
    )


def revision_history(feed: DataFrame) -> DataFrame:
    """Build each figure's SCD Type 2 history. A version is valid from release until the next change or withdrawal."""
    keys = ["indicator", "date"]
    # From here on a null value means "withdrawn", which is also a figure's state before its first message.
    states = (
        feed.filter(_is_valid_message())
        .groupBy(*keys, "released_at")
        .agg(F.expr("max_by(if(withdrawn, NULL, value), revision_id) AS value"))
    )
    ordered = slice_by_range(states, [*keys, "released_at"])
    with_previous = with_running_columns(
        ordered,
        keys,
        "_ordinal",
        F.col("_slice"),
        previous={"before": F.struct("value")},
    )
    changes = materialize(with_previous.filter("NOT value <=> before.value"))
    versioned = with_running_columns(
        changes,
        keys,
        "_ordinal",
        F.col("_slice"),
        counts={"started": F.col("value").isNotNull()},
    )

    # Each change starts a new version unless it is a withdrawal, and ends the active version if there is one.
    version_starts = versioned.filter("value IS NOT NULL").selectExpr(
        *keys, "started AS version", "value", "released_at AS valid_from"
    )
    version_ends = versioned.filter("before.value IS NOT NULL").selectExpr(
        *keys, "started - if(value IS NULL, 0, 1) AS version", "released_at AS valid_to"
    )
    return version_starts.join(version_ends, [*keys, "version"], "left").withColumn(
        "version", F.col("version").cast("int")
    )
