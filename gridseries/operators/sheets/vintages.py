"""Select the latest values and summarise revisions across overlapping releases (vintages)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators.ordered import keep_first, slice_by_range

_VINTAGE_KEY = ("territory", "indicator", "date")
_HAS_RELEASE_METADATA = "territory IS NOT NULL AND published_at IS NOT NULL"


def latest_vintage(figures: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the latest published value per territory, indicator and date, taking the first cell within a release."""
    released_figures = figures.join(releases.filter(_HAS_RELEASE_METADATA), "path")
    latest_first = [F.desc("published_at"), F.desc("path"), "row_idx", "col_idx"]
    return keep_first(released_figures, _VINTAGE_KEY, latest_first).select(
        *_VINTAGE_KEY, "value", "path", "published_at"
    )


def find_unorderable_workbooks(cells: DataFrame, releases: DataFrame) -> DataFrame:
    """Return workbooks missing the metadata needed to order them among a territory's releases, with the ``reason``."""
    workbooks = (
        cells.select("path")
        .distinct()
        .join(releases.withColumn("registered", F.lit(True)), "path", "left")
    )
    return workbooks.filter(f"NOT ({_HAS_RELEASE_METADATA})").selectExpr(
        "path",
        """CASE WHEN registered IS NULL THEN 'not_registered'
                WHEN territory IS NULL THEN 'no_territory'
                ELSE 'no_release_time' END AS reason""",
    )


def summarize_vintage_revisions(figures: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the first value, last value and number of changes for each figure published more than once."""
    sliced_releases = slice_by_range(
        releases.filter(_HAS_RELEASE_METADATA), ["territory", "published_at", "path"]
    )
    # A territory with many releases can span several slices. Each slice is aggregated separately before merging.
    slice_key = [*_VINTAGE_KEY, "_slice"]
    released_figures = figures.join(sliced_releases, "path").repartition(*slice_key)
    vintages = released_figures.groupBy(*slice_key, "_ordinal").agg(
        F.expr("min_by(value, (row_idx, col_idx)) AS value")
    )
    run_summaries = vintages.selectExpr(
        *slice_key,
        "_ordinal",
        "1L AS n_releases",
        "value AS first_value",
        "value AS last_value",
        "0L AS n_changes",
    )
    revision_summaries = _merge_run_summaries(
        _merge_run_summaries(run_summaries, slice_key, "_ordinal"),
        _VINTAGE_KEY,
        "_slice",
    )
    return revision_summaries.filter("n_releases > 1").selectExpr(
        *_VINTAGE_KEY,
        "n_releases",
        "first_value",
        "last_value",
        "last_value - first_value AS revision",
        "n_changes",
    )


def _merge_run_summaries(
    run_summaries: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge summaries of consecutive runs of releases, adding one change where the value differs at a run boundary."""
    previous_value = F.lag("last_value").over(
        Window.partitionBy(*keys).orderBy(order_by)
    )
    return (
        run_summaries.withColumn("steps", F.col("first_value") != previous_value)
        .groupBy(*keys)
        .agg(
            F.sum("n_releases").alias("n_releases"),
            F.min_by("first_value", order_by).alias("first_value"),
            F.max_by("last_value", order_by).alias("last_value"),
            F.expr("sum(n_changes) + count_if(steps) AS n_changes"),
        )
    )
