"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.schemas import INPUT_TABLES
from gridseries.storage import filesystem
from gridseries.storage.sinks import read_parquet
from gridseries.storage.workspace import estimate_plan_bytes

_TASK_BYTES = 128 << 20


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return filesystem.exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The streaming file source rejects a plain path to a single file, but a glob works for both files and folders.
    pattern = f"{filesystem.escape_glob(data_dir)}/{{{name}.parquet}}"
    # Raise maxFileAge: by default, files more than a week older than the newest file are ignored.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(INPUT_TABLES[name]).parquet(pattern)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but expensive-to-process input across all cores.

    Spark sizes partitions by bytes, so a few megabytes of workbooks would run on a single core for minutes. Inputs
    already large enough to use all cores are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if estimate_plan_bytes(df) < parallelism * _TASK_BYTES
        else df
    )
