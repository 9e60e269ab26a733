"""Tests for empty-input handling and physical plans of the built-in queries."""

import re

import pytest

from gridseries.cli import get_builtin_queries
from gridseries.operators.series.anomalies import level_steps
from gridseries.schemas import INPUT_TABLES
from gridseries.sources.tables import read_table
from tests.support import append_to_table, run_for_selected_tests

QUERIES = get_builtin_queries()

QUERIES_REQUIRING_WORKBOOK = {"raw_manifest", "full_refresh"}
EMPTY_INPUT_ROW_COUNTS = {
    "describe_values": 1,
    "approx_distinct_keys": 1,
    "column_profile": 7,
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, request):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_TABLES:
        append_to_table(data_dir, table_name, [])
    return run_for_selected_tests(
        request, lambda name: QUERIES[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REQUIRING_WORKBOOK))
def test_query_handles_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def steps_of_observations(spark, data_dir):
    """Return the windowed result that ``detect_level_shifts`` materializes before comparing series."""
    return level_steps(read_table(spark, data_dir, "observations"))


@pytest.fixture
def plan_of(spark, data_root, as_on_a_cluster):
    def get_executed_plan(name):
        result_df = {**QUERIES, "level_steps": steps_of_observations}[name](
            spark, str(data_root / "sf0.001")
        )
        result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return re.sub(r"#\d+L?", "", plan.partition("== Initial Plan ==")[0])

    return get_executed_plan


def test_annual_mean_prunes_columns_pushes_down_filters_and_shuffles_once(plan_of):
    plan = plan_of("annual_mean")
    assert "ReadSchema: struct<date:date,value:double,indicator:string>" in plan
    assert "PushedFilters: [IsNotNull(date), IsNotNull(indicator)]" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["dedup_keep_first", "top_movers", "splice_renamed_series", "manifest_changes"],
)
def test_applies_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["seasonal_adjustment", "robust_trend", "level_steps"])
def test_series_windows_share_one_shuffle(plan_of, name):
    assert re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_of(name)) == [
        "indicator, frequency",
        "indicator, frequency, date",
    ]


@pytest.mark.parametrize("name", ["layout_placements", "approx_distinct_keys"])
def test_shared_aggregate_reuses_exchange(plan_of, name):
    assert "ReusedExchange" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["extract_provisional_years", "melt_crosstabs", "select_series"]
)
def test_large_tables_avoid_python_udfs_single_partitions_and_unscalable_joins(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert set(re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)) <= {"layout_id"}
