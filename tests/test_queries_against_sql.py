"""Check that each query with reference SQL returns a non-empty result matching that SQL."""

import importlib.util

import pytest

from gridseries.cli import get_builtin_queries
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    run_for_selected_tests,
    settings,
)

QUERIES = get_builtin_queries()


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query_name.upper(), None
    )


def make_sql_comparator(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), get_reference_sql(name), data_dir
    )


pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(name)]
)


@pytest.fixture(scope="module")
def compared_on_awkward_data(spark, tmp_path_factory, request):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    with settings(spark, LARGE_SCALE_SETTINGS):
        return run_for_selected_tests(request, make_sql_comparator(spark, data_dir))


@pytest.fixture(scope="module")
def compared_on_sample_data(spark, data_root, request):
    return run_for_selected_tests(
        request, make_sql_comparator(spark, data_root / "sf0.01")
    )


def test_matches_sql_on_edge_case_data(compared_on_awkward_data, name):
    assert compared_on_awkward_data[name].result() > 0


def test_matches_sql_on_sample_data(compared_on_sample_data, name):
    assert compared_on_sample_data[name].result() > 0
