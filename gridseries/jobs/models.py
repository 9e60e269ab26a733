"""Jobs that train, apply and evaluate models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.periods import timestamp_ntz_literal
from gridseries.operators.series.clusters import compute_annual_paths, cluster_paths
from gridseries.operators.series.forecast import backtest, forecast_series
from gridseries.operators.sheets.row_roles import (
    evaluate_roles,
    predict_roles,
    build_row_features,
    train_role_model,
)
from gridseries.schemas import ROW_KEY
from gridseries.session import run_concurrently
from gridseries.storage.sinks import sink_model, sink_parquet
from gridseries.storage.workspace import materialize


def write_forecasts(
    tidy: DataFrame, target_years: Sequence[int], out_dir: str
) -> DataFrame:
    """Write the forecasts and a ``backtest`` comparing their error with a seasonal naive (prior-year) baseline."""
    forecasts = sink_parquet(
        forecast_series(tidy, target_years), f"{out_dir}/forecasts"
    )
    sink_parquet(backtest(forecasts), f"{out_dir}/backtest")
    return forecasts


def write_clusters(
    tidy: DataFrame, years: Sequence[int], out_dir: str, n_clusters: int = 8
) -> DataFrame:
    """Write the centroid and size of each cluster, and return the cluster assignments."""
    assignments, clusters = cluster_paths(compute_annual_paths(tidy, years), n_clusters)
    sink_parquet(clusters, f"{out_dir}/clusters")
    return assignments


def write_role_model(
    cells: DataFrame,
    row_roles: DataFrame,
    releases: DataFrame,
    train_before: datetime,
    out_dir: str,
) -> DataFrame:
    """Train on labels from workbooks published before ``train_before`` and predict a ``role`` for each non-blank row.

    All other labels are ``held_out`` and used only for the ``evaluation``, which is written alongside the ``model``.
    """
    train_releases = releases.filter(
        F.col("published_at") < timestamp_ntz_literal(train_before)
    )
    labels = row_roles.filter("role IS NOT NULL")
    holdout_labels = labels.join(train_releases, "path", "left_anti")
    features = materialize(build_row_features(cells))
    model = train_role_model(features, labels.join(train_releases, "path", "left_semi"))

    def predict_and_evaluate() -> DataFrame:
        holdout_flags = holdout_labels.select(
            *ROW_KEY, F.lit(True).alias("held_out")
        ).distinct()
        flagged = (
            predict_roles(features, model)
            .join(holdout_flags, [*ROW_KEY], "left")
            .fillna({"held_out": False})
        )
        predictions = sink_parquet(flagged, f"{out_dir}/roles")
        sink_parquet(
            evaluate_roles(predictions.filter("held_out"), holdout_labels),
            f"{out_dir}/evaluation",
        )
        return predictions

    if model is None:
        return predict_and_evaluate()
    spark = cells.sparkSession
    return run_concurrently(
        spark,
        predict_and_evaluate,
        lambda: sink_model(spark, model, f"{out_dir}/model"),
    )[0]
