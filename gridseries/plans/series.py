"""Queries that derive new series and trends from the stored observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators.series import (
    anomalies,
    disaggregation,
    gaps,
    parents,
    territories,
    transforms,
    trends,
)
from gridseries.operators.tidy import lineage
from gridseries.sources.tables import read_table, read_tables


def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize indicators with different units to z-scores, min-max scaled values and a base-100 index."""
    return transforms.normalize_series(read_table(spark, data_dir, "observations"))


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period and year-over-year growth rates."""
    return transforms.growth_rates(read_table(spark, data_dir, "observations"))


def trailing_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month mean and year-to-date mean of each series."""
    return transforms.trailing_year_mean(read_table(spark, data_dir, "observations"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend and seasonally adjusted values of each series."""
    return transforms.seasonal_adjustment(read_table(spark, data_dir, "observations"))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing periods in each series by linear interpolation, and flag the filled rows."""
    return gaps.interpolate_gaps(read_table(spark, data_dir, "observations"))


def link_series_segments(
    spark: SparkSession, data_dir: str, causes: Sequence[str] = ("unit", "base")
) -> DataFrame:
    """Rescale each series to its latest level across detected unit or base changes."""
    observations = read_table(spark, data_dir, "observations")
    shifts = anomalies.detect_level_shifts(observations).filter(
        F.col("cause").isin(*causes)
    )
    return anomalies.link_segments(observations, shifts)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to every series."""
    return trends.fit_linear_trend(read_table(spark, data_dir, "observations"))


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust trend line to every series."""
    return trends.robust_trend(read_table(spark, data_dir, "observations"))


def quarterly_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each territory's indicators by quarter, and pivot to one column per topic."""
    return territories.build_quarterly_wide_table(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )


def disaggregate_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate quarterly series into smooth monthly series that preserve the published quarterly values."""
    return disaggregation.disaggregate_quarters(
        read_table(spark, data_dir, "observations")
    )


def parent_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator's year-over-year changes with those of its parent indicator."""
    return parents.compute_parent_correlations(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each parent indicator's year-over-year growth into contributions from its direct children."""
    return parents.compute_growth_contributions(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing indicators per topic and year."""
    return transforms.top_movers(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf series into a total for each ancestor in the indicator hierarchy."""
    return lineage.roll_up_hierarchy(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )


def splice_renamed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the history of each renamed indicator under its current name."""
    return lineage.splice_renamed_series(
        *read_tables(spark, data_dir, "observations", "indicator_dictionary")
    )
