import math
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridseries.jobs.reports import write_validation_results
from gridseries.operators.tidy import lineage, rows, summaries
from gridseries.schemas import TIDY_SCHEMA
from gridseries.storage.workspace import materialize_measured
from tests.support import assert_same_rows, create_df, observations, collect_sorted_rows

DAY = date(2020, 3, 31)
QUARTILES = list(summaries.QUARTILES)


def test_unpivots_wide_table_to_tidy_format(spark):
    wide_df = create_df(
        spark,
        "date string, total string, roads string",
        [("2020-03-31", "1.5", "-"), ("s.f.", "2", "3")],
    )
    long_df = rows.unpivot_measures(
        wide_df, ["date"], {"total": "Total", "roads": "Roads (a.b/c)"}
    )
    assert collect_sorted_rows(
        rows.select_tidy_columns(long_df, source="s", unit="u", frequency="f")
    ) == [
        (DAY, None, "Roads (a.b/c)", "s", "u", "f"),
        (DAY, 1.5, "Total", "s", "u", "f"),
    ]


def test_dedup_keeps_first_row_by_row_id_order(spark):
    extracted_df = create_df(
        spark,
        f"path string, {TIDY_SCHEMA}",
        [("2025", DAY, 1.0, "a"), ("2026", DAY, 2.0, "a")],
    )
    newest_first_df = rows.add_row_ids(extracted_df, [F.desc("path")])
    assert collect_sorted_rows(
        rows.dedup_keep_first(newest_first_df), "row_id", "value"
    ) == [(1, 2)]


@pytest.mark.parametrize("n_rows", [5, 500])
def test_first_rows_are_numbered_in_sort_order(spark, as_on_a_cluster, n_rows):
    head_df = rows.get_first_rows(spark.range(n_rows, numPartitions=4), [F.desc("id")])
    assert collect_sorted_rows(head_df, "position", "id") == [
        (n, n_rows - n) for n in range(1, min(n_rows, 10) + 1)
    ]


def test_filter_series_matches_indicator_exactly(spark):
    df = observations(spark, [(DAY, 1.0, name) for name in ("a", "A", "a ", "b", None)])
    assert collect_sorted_rows(rows.filter_series(df, "a"), "indicator") == [("a",)]
    assert collect_sorted_rows(rows.filter_series(df, ["A", "b"]), "indicator") == [
        ("A",),
        ("b",),
    ]


def test_means_and_statistics_include_infinite_values(spark):
    values = {
        "both": [math.inf, -math.inf],
        "up": [1, math.inf],
        "none": [math.nan, None],
        "plain": [0.125],
    }
    df = observations(
        spark,
        [(DAY, value, name) for name, series in values.items() for value in series],
    )
    expected_means = [
        ("both", math.nan),
        ("up", math.inf),
        ("none", None),
        ("plain", 0.125),
    ]
    assert_same_rows(
        collect_sorted_rows(summaries.annual_mean(df), "indicator", "value"),
        expected_means,
    )
    ranking = collect_sorted_rows(
        summaries.compare_indicators(df), "position", "indicator", "max", "count"
    )
    assert ranking == [
        (1, "plain", 0.12, 1),
        (2, "up", math.inf, 2),
        (3, "both", math.inf, 2),
        (4, "none", None, 0),
    ]


@pytest.mark.parametrize(
    ("values", "quartiles"),
    [
        ([1, 2, 3, 4, None, math.nan], (1.75, 2.5, 3.25)),
        ([7], (7, 7, 7)),
        ([-math.inf, 1, 3, math.inf], (-math.inf, 2, math.inf)),
        ([None], (None, None, None)),
    ],
)
def test_exact_quartiles_on_small_input(spark, values, quartiles):
    stats_df = summaries.describe_values(
        observations(spark, [(None, value) for value in values])
    )
    assert collect_sorted_rows(stats_df, *QUARTILES) == [quartiles]


@pytest.mark.parametrize("share_of_zeros", [0, 0.4])
def test_exact_quartiles_on_large_input(spark, as_on_a_cluster, share_of_zeros):
    rng = np.random.default_rng(3)
    values = rng.standard_cauchy(200_002) * (rng.random(200_002) >= share_of_zeros)
    stats_df = summaries.describe_values(
        spark.createDataFrame(pa.table({"value": values}))
    )
    assert_same_rows(
        collect_sorted_rows(stats_df, *QUARTILES),
        [np.quantile(values, [0.25, 0.5, 0.75]).tolist()],
    )


def test_approx_quartiles_are_within_rank_error_bound(spark):
    skewed_values = np.random.default_rng(4).lognormal(0, 5, 100_000)
    groups = {
        "wide": skewed_values,
        "tied": np.arange(999.0) % 2,
        None: np.array([3.0]),
    }
    tables = [
        pa.table({"unit": pa.array([unit] * len(v), pa.string()), "value": v})
        for unit, v in groups.items()
    ]
    tables.append(
        pa.table({"unit": ["wide", "no finite value"], "value": [math.inf, math.nan]})
    )
    result = collect_sorted_rows(
        summaries.approx_quartiles(spark.createDataFrame(pa.concat_tables(tables)))
    )
    assert len(result) == len(groups)
    for unit, count, min_value, *quartiles, max_value in result:
        values = groups[unit]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    regular_df = spark.range(300_000).selectExpr(
        "make_date(2020 + int(id % 3), 1, 1)", "string(id DIV 3)"
    )
    edge_cases_df = create_df(
        spark,
        "date date, indicator string",
        [(None, "x"), (DAY, None), (date(1999, 1, 1), "0")],
    )
    df = edge_cases_df.union(regular_df)
    estimates = collect_sorted_rows(summaries.approx_distinct_keys(df))
    exact = [(None, 300_001, 100_000, 300_001), (1999, 1, 1, 1)]
    exact += [(year, 100_000, 100_000, 100_000) for year in (2020, 2021, 2022)]
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert np.array([row[2:] for row in estimates]) == pytest.approx(
        np.array([row[2:] for row in exact]), rel=0.05
    )
    estimates_with_duplicates = collect_sorted_rows(
        summaries.approx_distinct_keys(df.union(df).repartition(3))
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_validation_splits_rows_into_valid_and_invalid(spark, tmp_path):
    valid_row = (DAY, 1.0, "a", "s", "u", "Trimestral")
    invalid_row = (date(2020, 1, 1), math.inf, "a")
    unknown_row = (DAY, 1.0, "b")
    df = observations(spark, [valid_row, invalid_row, unknown_row])
    dictionary_df = create_df(
        spark, "indicator_dictionary", [("a", None, None, "s", None, "Trimestral")]
    )
    assert collect_sorted_rows(
        write_validation_results(df, dictionary_df, str(tmp_path)),
        "row_id",
        "broken_rules",
    ) == [
        (1, ["missing_value", "wrong_source", "wrong_frequency", "off_period"]),
        (2, ["unknown_indicator"]),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "validated/status=valid")), "row_id"
    ) == [(0,)]


@pytest.fixture(scope="module")
def links(spark):
    """Return edges for a chain from 0 to 1000, a cycle over 2000 to 2036, and a link from 3000 into that cycle."""
    edges = [
        *((n, n + 1) for n in range(1000)),
        *((2000 + n, 2000 + (n + 1) % 37) for n in range(37)),
        (3000, 2005),
    ]
    return create_df(spark, "name int, target int", edges)


def test_resolves_long_chains_and_excludes_cycles(links):
    assert collect_sorted_rows(lineage.resolve_link_chains(links)) == [
        (n, 1000, 1000 - n) for n in range(1000)
    ]


def test_find_cycle_members_returns_only_nodes_in_cycle(links):
    assert collect_sorted_rows(lineage.find_cycle_members(links)) == [
        (n, 2000) for n in range(2000, 2037)
    ]


def test_rolls_up_deep_hierarchy_without_materializing_transitive_closure(
    spark, monkeypatch
):
    depth = 2000
    parent_by_node = {
        f"total {n}": f"total {n + 1 if n + 1 < depth else depth - 5}"
        for n in range(depth)
    }
    parent_by_leaf = {f"leaf {n}": f"total {n}" for n in range(depth)}
    expected = defaultdict(lambda: [0, 0, 0])
    for n, name in enumerate(parent_by_leaf.values()):
        seen = set()
        while name not in seen:
            seen.add(name)
            expected[name] = [
                a + b for a, b in zip(expected[name], (n * (n % 2), n % 2, 1))
            ]
            name = parent_by_node[name]

    row_counts = []

    def materialize_spy(df, **metric_exprs):
        materialized_df, metrics = materialize_measured(
            df, all_rows=F.count("*"), **metric_exprs
        )
        row_counts.append(metrics["all_rows"])
        return materialized_df, metrics

    monkeypatch.setattr(lineage, "materialize_measured", materialize_spy)
    monkeypatch.setattr(lineage, "materialize", lambda df: materialize_spy(df)[0])
    entries = [
        (name, *[None] * 5, parent)
        for name, parent in (parent_by_node | parent_by_leaf).items()
    ]
    figures_df = observations(
        spark, [(DAY, float(n), f"leaf {n}") for n in range(1, depth, 2)]
    )
    totals_df = lineage.roll_up_hierarchy(
        figures_df, create_df(spark, "indicator_dictionary", entries)
    )
    assert collect_sorted_rows(totals_df) == sorted(
        (name, DAY, *sums) for name, sums in expected.items() if sums[1]
    )
    assert max(row_counts) <= 2 * depth
