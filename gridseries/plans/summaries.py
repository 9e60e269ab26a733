"""Summary and profiling queries over the observations table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators.tidy import rows, summaries
from gridseries.schemas import TIDY_COLUMNS
from gridseries.sources.tables import read_table, read_tables


def annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's mean per calendar year."""
    return summaries.annual_mean(read_table(spark, data_dir, "observations"))


def compare_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per indicator across all dates and rank the indicators by mean."""
    return summaries.compare_indicators(read_table(spark, data_dir, "observations"))


def describe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over all values, including exact quartiles."""
    return summaries.describe_values(read_table(spark, data_dir, "observations"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column."""
    return summaries.column_profile(read_table(spark, data_dir, "observations"))


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List indicators with their row counts and date ranges, ranked by first appearance and by name."""
    return summaries.build_indicator_catalog(
        read_table(spark, data_dir, "observations")
    )


def head_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows by ``row_id``."""
    first_rows = rows.get_first_rows(
        read_table(spark, data_dir, "observations"), ["row_id"], n
    )
    return rows.add_year(
        rows.replace_nan_with_null(first_rows).select("position", *TIDY_COLUMNS)
    )


def select_series(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = ("empleo", "obras_total"),
    start: date = date(2020, 1, 1),
    end: date = date(2023, 12, 31),
) -> DataFrame:
    """Filter observations by topic and date range for a dashboard, numbering each indicator's rows by date."""
    observations, dictionary = read_tables(
        spark, data_dir, "observations", "indicator_dictionary"
    )
    selected_indicators = dictionary.filter(F.col("topic").isin(*topics))
    series = rows.select_series(
        observations.drop("source", "frequency"), selected_indicators, start, end
    )
    return series.select("indicator", "position", "date", "value", "unit")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per unit, with a rank error of at most 0.1 percent."""
    return summaries.approx_quartiles(read_table(spark, data_dir, "observations"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of indicators and (date, indicator) keys, per year and overall."""
    return summaries.approx_distinct_keys(read_table(spark, data_dir, "observations"))
