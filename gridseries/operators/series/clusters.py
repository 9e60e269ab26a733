"""Cluster indicators by the shape of their annual trajectory, so that a few charts can summarise all of them."""

import functools
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.numbers import is_finite
from gridseries.operators.tidy.summaries import annual_mean
from gridseries.session import run_concurrently
from gridseries.storage.workspace import materialize, materialize_measured

_KMEANS_RUNS = 4


def compute_annual_paths(tidy: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each indicator's standardised annual means as ``path``, excluding incomplete or constant paths."""
    means = annual_mean(tidy.filter(F.year("date").isin(*years))).filter(
        is_finite(F.col("value"))
    )
    stats = means.groupBy("indicator").agg(
        F.array(
            *(F.expr(f"max(value) FILTER (WHERE year = {year})") for year in years)
        ).alias("means"),
        F.avg("value").alias("centre"),
        F.stddev_samp("value").alias("scale"),
        F.expr(
            f"count(*) = {len(years)} AND max(value) - min(value) > 1e-9 * max(abs(value)) AS usable"
        ),
    )
    return stats.filter("usable").selectExpr(
        "indicator", "transform(means, mean -> (mean - centre) / scale) AS path"
    )


def _fit_best_kmeans(vectors: DataFrame, n_clusters: int) -> KMeansModel:
    """Return the best of several k-means runs, as one run can hit a poor local optimum or leave a cluster empty."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            predictionCol="cluster",
            seed=seed,
            initSteps=3,
            maxIter=50,
            tol=0.01,
        ).fit(vectors)

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        return (
            n_clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    runs = (functools.partial(fit, seed) for seed in range(_KMEANS_RUNS))
    return min(run_concurrently(vectors.sparkSession, *runs), key=ranking_key)


def cluster_paths(paths: DataFrame, n_clusters: int = 8) -> tuple[DataFrame, DataFrame]:
    """Cluster the paths with k-means.

    Returns two DataFrames: ``cluster`` and ``distance`` per indicator, and ``mean_path`` and ``size`` per cluster.
    """
    paths, metrics = materialize_measured(paths, length=F.max(F.size("path")))
    if metrics["length"] is None:
        members = paths.withColumn("cluster", F.lit(0))
    else:
        vectors = paths.withColumn("features", array_to_vector(F.col("path")))
        members = _fit_best_kmeans(vectors, n_clusters).transform(vectors)

    mean_path = F.array(
        *(F.avg(F.col("path")[i]) for i in range(metrics["length"] or 1))
    )
    clusters = materialize(
        members.groupBy("cluster").agg(
            mean_path.alias("mean_path"), F.count("*").alias("size")
        )
    )
    distance = "sqrt(aggregate(zip_with(path, mean_path, (a, b) -> pow(a - b, 2)), 0D, (sum, term) -> sum + term))"
    # At most n_clusters rows are broadcast.
    with_centroids = members.join(F.broadcast(clusters), "cluster")
    return (
        with_centroids.selectExpr("indicator", "cluster", f"{distance} AS distance"),
        clusters,
    )
