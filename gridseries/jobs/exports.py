"""Export a tidy table for downstream tools."""

from pyspark.sql import DataFrame

from gridseries.operators.tidy.rows import add_year, replace_nan_with_null
from gridseries.schemas import TIDY_COLUMNS, TIDY_SCHEMA
from gridseries.storage.sinks import read_csv, sink_csv, sink_parquet


def export_csv(tidy: DataFrame, path: str) -> DataFrame:
    """Write standard CSV and read it back. All values round-trip except NaN and empty strings, which become null."""
    sink_csv(replace_nan_with_null(tidy).select(*TIDY_COLUMNS), path)
    return read_csv(tidy.sparkSession, path, TIDY_SCHEMA)


def export_parquet(tidy: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``year`` and read it back."""
    # Rebalancing keeps the file count per year low while still splitting skewed years across tasks.
    rebalanced = add_year(replace_nan_with_null(tidy).select(*TIDY_COLUMNS)).hint(
        "rebalance", "year"
    )
    return sink_parquet(rebalanced, path, partition_by=["year"])
