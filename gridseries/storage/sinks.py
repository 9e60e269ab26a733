"""CSV, Parquet and text sinks.

A sink only overwrites its own previous output. Each output is recorded with a marker file in a hidden sibling
directory, and writing to a non-empty path that has no marker fails.
"""

from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridseries.storage import filesystem

# Standard CSV. By default, Spark escapes quotes with a backslash and trims whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the size of each part file.
_RECORDS_PER_CSV_PART = 1_000_000


def _claim_output_path(spark: SparkSession, path: str) -> None:
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    marker = f"{parent}/.outputs/{name}"
    if filesystem.exists(spark, marker):
        return
    if filesystem.is_file(spark, path) or filesystem.glob(spark, path, "*"):
        raise FileExistsError(
            f"{path} holds something that is not an earlier output; choose another path"
        )
    filesystem.write_text(spark, marker, "")


def sink_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV part files, each with a header. Reading them in name order gives the row order of ``df``."""
    _claim_output_path(df.sparkSession, path)
    writer = df.write.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=_RECORDS_PER_CSV_PART
    )
    writer.mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``sink_csv``, failing on any record that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(filesystem.escape_glob(path))


def sink_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame backed by the written files."""
    _claim_output_path(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").partitionBy(*partition_by).mode(
        "overwrite"
    ).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(filesystem.escape_glob(path))


def sink_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a short report as a single UTF-8 file."""
    _claim_output_path(spark, path)
    filesystem.write_text(spark, path, text)


def sink_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a fitted model."""
    _claim_output_path(spark, path)
    model.write().session(spark).overwrite().save(path)
