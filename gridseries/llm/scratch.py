"""Intermediate tables for jobs whose working data is about as large as the corpus itself.

The tables are written to the shared folder, so they survive executor loss. Each step frees its disk space for the next.
"""

import contextlib
import contextvars
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridseries.storage.workspace import choose_join_hint, materialize, scratch_scope

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value for the jobs that run within this block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df``, let Spark clean up its upstream shuffle files, and return the stored DataFrame."""
    with session_setting(df.sparkSession, _RELEASE_SHUFFLES, "true"):
        return materialize(df, compression="zstd")


def store_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, but also return the row count (``rows``) and the given metrics, observed during the write."""
    observation = Observation()
    metrics = {"rows": F.count("*"), **metrics}
    stored_df = store(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored_df, observation.get


def store_for_join(df: DataFrame, row_bytes: Column | int = 96) -> DataFrame:
    """Store the smaller side of a join, adding a broadcast hint only if its measured size is within the threshold."""
    stored_df, metrics = store_with_metrics(df, size=F.sum(F.lit(row_bytes)))
    return stored_df.hint(choose_join_hint(df.sparkSession, metrics["size"] or 0))


def store_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of ``compute`` and delete the intermediate tables it created."""
    caller_context = contextvars.copy_context()
    with scratch_scope(spark):
        return caller_context.run(store, compute())
