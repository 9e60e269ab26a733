"""Operators that buffer a whole partition must scale task count with row count, regardless of spark.sql.shuffle.partitions."""

import pytest
from pyspark.sql import functions as F

from gridseries.layouts import EMPLOYMENT
from gridseries.operators.series import anomalies
from gridseries.operators.sheets.extract import extract
from gridseries.storage import workspace
from tests.support import create_df, grid_to_cells, observations, series_rows, settings

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks_in_a_session_with_one_partition(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_MAX_TASK_ROWS", TASK_ROWS)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


@pytest.fixture
def tidy(spark):
    return observations(
        spark,
        [row for n in range(150) for row in series_rows(f"series {n}", range(1, 13))],
    )


def count_rows_per_task(df) -> list[int]:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


def test_level_steps_limits_partition_size(tidy):
    partition_sizes = count_rows_per_task(anomalies.level_steps(tidy))
    assert sum(partition_sizes) == 1800 and max(partition_sizes) <= 2 * TASK_ROWS


def test_link_segments_limits_partition_size(spark, tidy):
    shifts_df = create_df(
        spark,
        "indicator string, frequency string, break_date date, link_factor double",
        [],
    )
    partition_sizes = count_rows_per_task(anomalies.link_segments(tidy, shifts_df))
    assert sum(partition_sizes) == 1800 and max(partition_sizes) <= 2 * TASK_ROWS


def test_crosstab_extraction_limits_partition_size(spark):
    grid = [
        ["Concepto", *range(2010, 2020)],
        [None, *["Ene"] * 10],
        ["Construcción", *range(10)],
    ]
    cells = [
        cell
        for n in range(100)
        for cell in grid_to_cells(f"book {n}", EMPLOYMENT.sheet, grid)
    ]
    partition_sizes = count_rows_per_task(
        extract(create_df(spark, "sheet_cells", cells), [EMPLOYMENT]).figures
    )
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= TASK_ROWS
