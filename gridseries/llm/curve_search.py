"""Approximate nearest neighbour search using shifted space-filling curves (Liao, Lopez and Leutenegger, ICDE 2001).

Vectors and queries are range-sorted along several Hilbert curves. A query's candidates are the vectors within a window
around it on any curve, and these are reranked by exact distance. The required window size depends on the data, so it
is calibrated against brute-force results for a sample of the queries.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.llm.hilbert import KEY_BITS, Curve
from gridseries.llm.scratch import store, store_with_metrics, store_and_clean_up
from gridseries.llm.vectors import (
    as_matrix,
    rank_top_k,
    select_valid_vectors,
    infer_dimension,
)
from gridseries.operators.ordered import number_rows

MAX_CURVES = 1 << 63 - KEY_BITS

_FOUND = "query_id bigint, vec_id bigint, score double"
# A task holds one curve segment in memory at a time, regardless of the window size.
_STRETCH_ROWS = 4096


def _find_top_k(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ``_FOUND`` columns for the query's ``k`` nearest vectors, excluding its own id."""
    diffs = vectors - query
    distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    max_distance = np.partition(distances, k)[k] if len(ids) > k else math.inf
    candidates = np.flatnonzero((distances <= max_distance) & (ids != query_id))
    top_k = candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]
    return [np.full(len(top_k), query_id), ids[top_k], distances[top_k]]


def _to_result_batch(results: list[list[np.ndarray]]) -> pa.RecordBatch:
    empty_result = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.record_batch(
        list(map(np.concatenate, zip(empty_result, *results))),
        names=["query_id", "vec_id", "score"],
    )


def _sample_vectors(rows: DataFrame, size: int) -> pa.Table:
    return rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toArrow()


class CurveSearch:
    """A search index of ``vectors`` and ``queries`` sorted along several Hilbert ``curves``.

    The curves are fitted to at most ``sample_rows`` vectors. Rows are skipped if ``vec_id`` is null, or if
    ``embedding`` is null, all zeros, non-finite or of the wrong dimension. Duplicate ids keep the smallest vector.
    Other columns are ignored. Results are empty if there are no vectors or no queries.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        curves: int = 32,
        sample_rows: int = 4096,
        seed: int = 0,
    ):
        if not 0 < curves <= MAX_CURVES:
            raise ValueError(f"There must be 1 to {MAX_CURVES} curves")
        is_nonzero = F.exists("embedding", lambda x: x != 0)
        self._dimension = dimension = infer_dimension(vectors.filter(is_nonzero))
        indexed_points, query_points = (
            select_valid_vectors(df.filter(is_nonzero), dimension).withColumn(
                "indexed", F.lit(is_indexed)
            )
            for df, is_indexed in ((vectors, True), (queries, False))
        )
        points, metrics = store_with_metrics(indexed_points.unionByName(query_points))
        self._curves = curves
        self._length = max(metrics["rows"], 1)

        sample = as_matrix(
            _sample_vectors(points.filter("indexed"), sample_rows)["embedding"],
            dimension,
        )
        rng = np.random.default_rng(seed)
        fitted_curves = [
            Curve.fitted(sample if len(sample) else np.zeros((1, dimension)), rng)
            for _ in range(curves)
        ]

        def compute_curve_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = as_matrix(batch["embedding"], dimension)
                for curve_id, curve in enumerate(fitted_curves):
                    keys = pa.array(curve_id << KEY_BITS | curve.keys(matrix))
                    yield batch.select(["vec_id", "indexed"]).append_column("key", keys)

        def with_curve_positions() -> DataFrame:
            keys = store(
                points.mapInArrow(
                    compute_curve_keys, "vec_id bigint, indexed boolean, key bigint"
                )
            )
            # Sort queries before vectors with the same key, so the window covers the duplicates with the smallest ids.
            numbered = number_rows(keys, ["key", "indexed", "vec_id"])
            positions = F.transform(
                F.sort_array(F.collect_list("position")),
                lambda row_number: (row_number - 1) % self._length,
            )
            return points.join(
                numbered.groupBy("vec_id", "indexed").agg(positions.alias("places")),
                ["vec_id", "indexed"],
            )

        self._points = store_and_clean_up(points.sparkSession, with_curve_positions)

    def window_for(self, recall: float, k: int, sample_queries: int = 200) -> int:
        """Return the smallest window that achieves the target ``recall`` at ``k`` on a sample of the queries."""
        dimension = self._dimension
        sample = _sample_vectors(self._points.filter("NOT indexed"), sample_queries)
        calibration_queries = list(
            zip(sample["vec_id"].to_pylist(), as_matrix(sample["embedding"], dimension))
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, matrix = batch["vec_id"].to_numpy(), as_matrix(
                    batch["embedding"], dimension
                )
                yield _to_result_batch(
                    [
                        _find_top_k(*query, ids, matrix, k)
                        for query in calibration_queries
                    ]
                )

        indexed_points = self._points.filter("indexed")
        ground_truth = rank_top_k(
            indexed_points.drop("places").mapInArrow(brute_force_search, _FOUND),
            ["score", "vec_id"],
            k,
        )
        query_points = self._points.filter("NOT indexed").selectExpr(
            "vec_id AS query_id", "places AS query_places"
        )
        pairs = ground_truth.join(indexed_points, "vec_id").join(
            query_points, "query_id"
        )
        min_gaps = pairs.selectExpr(
            "array_min(zip_with(places, query_places, (a, b) -> abs(a - b)))"
        ).toArrow()[0]
        # The window must contain k other vectors, even at the end of a curve with a query next to every vector.
        return max(
            2 * (k + 1),
            int(np.quantile(min_gaps, recall, method="higher")) if len(min_gaps) else 0,
        )

    def nearest(self, k: int, window: int, curves_per_pass: int = 4) -> DataFrame:
        """Return each query's ``k`` nearest vectors within ``window`` positions on any curve, excluding its own id.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double
        precision. Ties are broken by smaller id. Each curve requires a shuffled copy of the vectors, so
        ``curves_per_pass`` limits peak disk usage and recomputation after executor loss. It does not affect the result.
        """
        dimension = self._dimension

        def search_segment(segment: pa.Table) -> pa.Table:
            segment = segment.sort_by("place")
            ids, positions, is_indexed = (
                segment[name].to_numpy() for name in ("vec_id", "place", "indexed")
            )
            matrix = as_matrix(segment["embedding"], dimension)
            queries = zip(ids[~is_indexed], matrix[~is_indexed], positions[~is_indexed])
            ids = ids[is_indexed]
            positions = positions[is_indexed]
            matrix = matrix[is_indexed]
            results = []
            for query_id, query, position in queries:
                window_slice = slice(
                    *np.searchsorted(
                        positions, [position - window, position + window + 1]
                    )
                )
                results.append(
                    _find_top_k(
                        query_id, query, ids[window_slice], matrix[window_slice], k
                    )
                )
            return pa.table(_to_result_batch(results))

        radius = f"if(indexed, 0, {window})"
        window_start = f"greatest(place - {radius}, 0)"
        window_end = f"least(place + {radius}, {self._length})"
        segment_ids = F.expr(
            f"sequence({window_start} DIV {_STRETCH_ROWS}, {window_end} DIV {_STRETCH_ROWS})"
        )
        curve_points = self._points.select(
            "vec_id",
            "indexed",
            "embedding",
            F.posexplode("places").alias("curve", "place"),
        )

        def run_search_pass(first_curve: int) -> DataFrame:
            pass_points = curve_points.filter(
                F.col("curve").between(first_curve, first_curve + curves_per_pass - 1)
            )
            segments = pass_points.withColumn(
                "stretch", F.explode(segment_ids)
            ).groupBy("curve", "stretch")
            return store(segments.applyInArrow(search_segment, _FOUND))

        candidates = functools.reduce(
            DataFrame.union,
            map(run_search_pass, range(0, self._curves, curves_per_pass)),
        )
        return rank_top_k(
            candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")),
            ["score", "vec_id"],
            k,
        )


def approximate_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Run ``CurveSearch.nearest`` with a window calibrated to the target ``recall``."""
    index = CurveSearch(vectors, queries)
    return index.nearest(k, index.window_for(recall, k))
