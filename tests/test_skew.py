"""Check that AQE can split skewed join partitions across tasks when one hot key holds a third of all rows."""

import pytest
from pyspark.sql import functions as F

from gridseries.operators.manifest import find_duplicate_files
from gridseries.operators.series.parents import compute_growth_contributions
from gridseries.operators.sheets.blocks import find_blocks, melt_crosstabs
from gridseries.operators.tidy.consistency import (
    reconcile_deliveries,
    add_rule_violations,
)
from gridseries.operators.tidy.quality import duplicate_rows
from tests.support import create_df, grid_to_cells, settings

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def small_partitions_count_as_skewed(spark, as_on_a_cluster):
    skew_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        yield


@pytest.fixture
def tidy(spark):
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "DATE '2020-01-01' AS date",
        "double(xxhash64(id)) AS value",
        "if(id % 3 = 0, 'hot', string(id)) AS indicator",
        *(
            f"md5(string(id)) AS {name}"
            for name in ("source", "unit", "frequency", "path")
        ),
    )


def count_rows_after_skew_join(df) -> int:
    n_rows = df.toArrow().num_rows
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    return n_rows


def test_duplicate_rows_uses_skew_join(tidy):
    assert count_rows_after_skew_join(duplicate_rows(tidy)) == N_ROWS / 3


def test_find_duplicate_files_uses_skew_join(tidy):
    files_df = tidy.selectExpr(
        "path", "date AS modified_at", "binary(indicator) AS content"
    )
    assert count_rows_after_skew_join(find_duplicate_files(files_df)) == N_ROWS / 3


def test_reconciliation_uses_skew_join(tidy):
    stored_df = tidy.withColumn("row_id", F.xxhash64("path"))
    assert (
        count_rows_after_skew_join(reconcile_deliveries(tidy, tidy, stored_df))
        == N_ROWS
    )


def test_validation_uses_skew_join(spark, tidy):
    assert (
        count_rows_after_skew_join(
            add_rule_violations(
                tidy, create_df(spark, "indicator_dictionary", [("hot",)])
            )
        )
        == N_ROWS
    )


def test_melt_crosstabs_uses_skew_join_for_single_large_crosstab(spark):
    header_df = create_df(
        spark,
        "sheet_cells",
        grid_to_cells("book", "S", [["Concepto", 2020], [None, "Ene"]]),
    )
    body_df = spark.range(N_ROWS).selectExpr(
        "'book' AS path",
        "'S' AS sheet",
        "int(id + 2) AS row_idx",
        "posexplode(array(md5(string(id)), '1')) AS (col_idx, text)",
    )
    assert (
        count_rows_after_skew_join(
            melt_crosstabs(find_blocks(header_df.union(body_df)))
        )
        == N_ROWS
    )


def test_growth_contributions_use_skew_join_for_parent_with_many_children(spark):
    indicators_df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "md5(string(id)) AS indicator"
    )
    dictionary_df = indicators_df.withColumn(
        "parent_indicator", F.expr("md5(string(if(id % 3 = 0, 0, id)))")
    )
    points_df = indicators_df.selectExpr("*", "explode(array(1, 2)) AS n").selectExpr(
        "2 * id + n AS row_id",
        "make_date(2020 + n, 1, 1) AS date",
        "double(n) AS value",
        "indicator",
    )
    monthly_df = points_df.withColumn("frequency", F.lit("Mensual"))
    assert (
        count_rows_after_skew_join(
            compute_growth_contributions(monthly_df, dictionary_df)
        )
        == N_ROWS
    )
