"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several steps read is written there once. Unlike cached blocks it outlives a lost executor, and the
write measures it, so that a later step can choose a join by real size instead of an estimate.
"""

import contextlib
import contextvars
import logging
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridseries.storage import filesystem

_FIELD_BYTES = 8
_HASH_ENTRY_BYTES = 32
_HASH_TABLE_BYTES_PER_TASK = 32 << 20
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 250_000

_application_scratch: dict[tuple[str, str], str] = {}
_scoped_scratch: contextvars.ContextVar[str] = contextvars.ContextVar("scratch")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridseries-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job: str, chosen: str | None = None
) -> str:
    """Return ``chosen`` if set; otherwise log and return a unique path under the shared directory."""
    if chosen:
        return chosen
    folder = f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    logging.getLogger(__name__).warning(
        "No output folder was given, so %s writes to %s", job, folder
    )
    return folder


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit. Other tables last until the application ends."""
    folder = filesystem.TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_scratch.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def _get_scratch_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_folder
    if key not in _application_scratch:
        _application_scratch[key] = filesystem.TemporaryFolder(
            spark, shared_folder
        ).path
    return _scoped_scratch.get(_application_scratch[key])


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back with ``spark``, which defaults to its own session."""
    spark = spark or df.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job: file size for a scan, very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_hash_table_bytes(df: DataFrame, where: str = "true") -> Column:
    """Build an aggregate that estimates the size of a join hash table, assuming numeric and string columns."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = _HASH_ENTRY_BYTES + _FIELD_BYTES * len(df.columns)
    return F.coalesce(
        F.sum(
            F.when(
                F.expr(where),
                F.octet_length(F.concat_ws("", *string_cols)) + fixed_bytes,
            )
        ),
        F.lit(0),
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count for ``rows`` rows ahead of a chain of sorts and aggregations.

    Each of those operators holds all of its task's rows uncompressed. Spark sizes tasks by compressed bytes and caps
    their number at the session's shuffle partitions, which can give a task millions of rows. Smaller inputs are still
    spread across the available cores.
    """
    # With a single partition, Spark would ignore the partitioning keys and move all rows to one task.
    return max(
        2,
        rows // _MAX_TASK_ROWS + 1,
        min(rows // _MIN_TASK_ROWS, spark.sparkContext.defaultParallelism),
    )


def choose_join_hint(spark: SparkSession, measured_bytes: int) -> str:
    """Choose the strategy for joining a table of known size to a much larger one.

    Within the session's broadcast threshold, a broadcast join avoids shuffling the large table. Above it, a shuffled
    hash join still avoids sorting that table, provided each build-side partition fits in memory. Otherwise, fall back
    to a sort-merge join, which can spill to disk.
    """
    get_conf = spark.conf.get
    limit = get_conf("spark.sql.adaptive.autoBroadcastJoinThreshold") or get_conf(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if not limit.startswith("-") and measured_bytes <= to_bytes(limit):
        return "broadcast"
    fits_per_partition = (
        measured_bytes
        <= int(get_conf("spark.sql.shuffle.partitions")) * _HASH_TABLE_BYTES_PER_TASK
    )
    return "shuffle_hash" if fits_per_partition else "merge"


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and apply the hint from ``choose_join_hint`` for its measured size."""
    materialized_df, metrics = materialize_measured(
        df, size=estimate_hash_table_bytes(df)
    )
    return materialized_df.hint(choose_join_hint(df.sparkSession, metrics["size"]))
