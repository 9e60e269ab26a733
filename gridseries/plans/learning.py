"""Machine learning queries: forecasting, series clustering, row classification and layout inference."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries.jobs import models
from gridseries.layouts import PRESETS, build_layout_table
from gridseries.operators.sheets import layout_inference
from gridseries.sources.tables import read_table, read_tables
from gridseries.storage.workspace import resolve_output_folder


def forecast_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_years: Sequence[int] = (2025, 2026),
) -> DataFrame:
    """Forecast every series for the target years, and report the forecast error where actuals are available."""
    out_dir = resolve_output_folder(spark, "forecast_series", out_dir)
    forecasts = models.write_forecasts(
        read_table(spark, data_dir, "observations"), target_years, out_dir
    )
    return forecasts.drop("year_before")


def cluster_annual_paths(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = range(2020, 2026),
) -> DataFrame:
    """Group the indicators into eight clusters by annual trajectory, and write each cluster's mean trajectory."""
    out_dir = resolve_output_folder(spark, "cluster_annual_paths", out_dir)
    return models.write_clusters(
        read_table(spark, data_dir, "observations"), years, out_dir
    )


def classify_sheet_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Classify sheet rows by role, save the model and report its accuracy on workbooks past the training cutoff."""
    tables = read_tables(
        spark, data_dir, "sheet_cells", "row_roles", "workbook_releases"
    )
    return models.write_role_model(
        *tables,
        train_before,
        resolve_output_folder(spark, "classify_sheet_rows", out_dir)
    )


def infer_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer layouts for the sheets that match neither a preset nor a ``sheet_layouts`` entry."""
    cells, layouts, row_roles = read_tables(
        spark, data_dir, "sheet_cells", "sheet_layouts", "row_roles"
    )
    return layout_inference.infer_layouts(
        cells, [build_layout_table(spark, PRESETS), layouts], row_roles
    )
