import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridseries.llm import curve_search, exact_search, queries, scratch
from gridseries.llm.curve_search import CurveSearch, approximate_neighbours
from gridseries.llm.exact_search import exact_top_k, to_fixed_point
from gridseries.llm.hilbert import Curve, hilbert_index
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings

INVALID_VECTORS = [None, [], [1.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def create_vectors_df(spark, rows, element_type="double"):
    return create_df(
        spark,
        f"vec_id bigint, embedding array<{element_type}>, score string, query_id string, rank string",
        rows,
    )


def brute_force_search(matrix, query_stride, k, cost_fn):
    """Yield the ``k`` lowest-cost neighbours of each query, using zero-based row indices as vector IDs."""
    for query_id in range(0, len(matrix), query_stride):
        costs = cost_fn(matrix[query_id])
        neighbour_ids = (
            int(vec_id)
            for vec_id in np.argsort(costs, kind="stable")
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, costs[vec_id].item())
            for rank, vec_id in zip(range(1, k + 1), neighbour_ids)
        )


def recall(results, matrix, query_stride):
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_search(
            matrix, query_stride, 10, lambda q: np.linalg.norm(matrix - q, axis=1)
        )
    }
    distances = [
        math.dist(matrix[query_id], matrix[vec_id])
        for query_id, _, vec_id, _ in results
    ]
    assert [row[3] for row in results] == pytest.approx(distances, rel=1e-12)
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2])) and len(
        results
    ) == len(ground_truth)
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_fitted_curve_captures_principal_directions_despite_outliers():
    rng = np.random.default_rng(0)
    signal = rng.normal(size=(2000, 8)) @ rng.normal(size=(8, 128))
    sample = signal + 1.5 * rng.normal(size=signal.shape)
    sample[:20] = 1e30 * rng.normal(size=(20, 128))
    axes = Curve.fitted(sample, rng).axes
    assert axes.T @ axes == pytest.approx(np.eye(14), abs=1e-9)
    # A random projection would retain only about 14/128 of the signal variance.
    assert np.square(signal @ axes).sum() > 0.8 * np.square(signal).sum()


def test_recall_on_sample_vectors(spark, data_root):
    matrix = np.array(
        pq.read_table(data_root / "sf0.1/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            collect_sorted_rows(
                queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
            ),
            matrix,
            100,
        )
        >= 0.9
    )


def test_low_rank_vectors_reach_high_recall_with_small_window(spark, monkeypatch):
    monkeypatch.setattr(curve_search, "_STRETCH_ROWS", 300)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(5000, 4)) @ rng.normal(size=(4, 40))
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    search = CurveSearch(vectors_df, vectors_df.filter("vec_id % 10 = 0"), curves=16)
    window_size = search.window_for(0.95, k=10, sample_queries=50)
    assert (
        window_size < 40
        and recall(collect_sorted_rows(search.nearest(10, window_size)), matrix, 10)
        >= 0.9
    )


def test_approximate_neighbours_handles_edge_case_rows(spark):
    rows = [
        (0, [3.0, 4.0]),
        (2, [3.0, 0.0]),
        (1, [3.0, 8.0]),
        *[(3, [3.0, 4.0])] * 2,
        (4, [0.0, -0.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [*rows, (None, [3.0, 4.0]), (5, [-1.0, 1.0]), *enumerate(INVALID_VECTORS, 10)],
        "float",
    )
    result_df = approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 4) OR vec_id >= 10")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 0),
        (0, 2, 1, 4),
        (0, 3, 2, 4),
        (0, 4, 5, 5),
    ]


@pytest.mark.parametrize("number", ["bigint", "double"])
def test_exact_top_k_matches_brute_force_with_duplicates_and_near_duplicates(
    spark, monkeypatch, number
):
    monkeypatch.setattr(exact_search, "_PAGE_ROWS", 1000)
    monkeypatch.setattr(exact_search, "_BLOCK_QUERIES", 40)
    monkeypatch.setattr(exact_search, "_READS_PER_RESULT", (2, 4))
    rng = np.random.default_rng(1)
    matrix = rng.integers(-900, 900, (2500, 12))
    matrix[::3] = matrix[0]
    matrix[1::9] = matrix[0] + rng.integers(-1, 2, matrix[1::9].shape)
    matrix[50] = 0
    matrix = matrix if number == "bigint" else matrix / 64
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()), number)
    expected = [
        (*row[:3], -row[3])
        for row in brute_force_search(matrix, 25, 5, lambda query: -(matrix @ query))
    ]
    assert_same_rows(
        collect_sorted_rows(
            exact_top_k(vectors_df, vectors_df.filter("vec_id % 25 = 0"))
        ),
        expected,
    )


def test_exact_top_k_does_not_broadcast_large_compressible_vectors(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df, **options: materialized_dfs.append(df)
        or original_materialize(df, **options),
    )
    vectors_df = create_vectors_df(
        spark, [(n, [n % 17, n % 13, *[0] * 510]) for n in range(200)], "bigint"
    )
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "64k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64k",
    }
    with settings(spark, broadcast_conf):
        result_df = exact_top_k(vectors_df, vectors_df.filter("vec_id % 10 = 0"))
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in materialized_dfs
            if "score" in df.columns
        ]
    assert "Join" in plans[0] and "Broadcast" not in plans[0]
    assert result_df.count() == 20 * 5


@pytest.mark.parametrize(
    ("rows", "page_rows", "tile_queries"), [(900, 100, 20), (12, 1, 1)]
)
def test_exact_top_k_matches_brute_force_across_tiles_including_empty_ones(
    spark, monkeypatch, rows, page_rows, tile_queries
):
    sizes = {
        "_PAGE_ROWS": page_rows,
        "_BLOCK_QUERIES": 7,
        "_TILE_PAGES": 3,
        "_TILE_QUERIES": tile_queries,
    }
    for name, value in {**sizes, "_FILE_COPIES": 4, "_READS_PER_RESULT": (2,)}.items():
        monkeypatch.setattr(exact_search, name, value)
    matrix = np.random.default_rng(3).integers(-2, 3, (rows, 6))
    matrix[10] = 0
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()), "bigint")
    expected = [
        (*row[:3], -row[3])
        for row in brute_force_search(matrix, 10, 5, lambda query: -(matrix @ query))
    ]
    assert_same_rows(
        collect_sorted_rows(
            exact_top_k(vectors_df, vectors_df.filter("vec_id % 10 = 0"))
        ),
        expected,
    )


def test_exact_top_k_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.001]),
        *[(2, [0.5, 0.0])] * 2,
        (1, [0.5, 0.0]),
        (3, [0.0, 0.0]),
        (4, [-1.0, 1.0]),
    ]
    rows += [(None, [9.0, 9.0]), (5, [1e30, 1.0]), (6, [1e12, 1.0])]
    vectors_df = create_vectors_df(
        spark, [*rows, *enumerate(INVALID_VECTORS, 10)], "float"
    )
    vectors_df = vectors_df.withColumn("embedding", to_fixed_point("embedding", 256))
    result_df = exact_top_k(vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 5"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 32768),
        (0, 2, 2, 32768),
        (0, 3, 3, 0),
        (0, 4, 4, -65536 - 256),
    ]


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_empty_corpus_returns_no_rows(spark, search):
    assert (
        search(
            create_vectors_df(spark, []), create_vectors_df(spark, [(0, [1.0])])
        ).collect()
        == []
    )
