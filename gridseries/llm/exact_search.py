"""Exact top-k inner product search using a vector-approximation file (Weber, Schek and Blott, VLDB 1998).

The VA-file quantizes each component to a 6-bit cell index. Scanning the cells gives an upper bound on every score,
equivalent to a lower bound on the distance. Exact vectors are then read in descending bound order, in growing batches,
until the k-th score beats the bound of every unread vector.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridseries.llm.scratch import store, store_with_metrics
from gridseries.llm.vectors import (
    as_matrix,
    rank_top_k,
    select_valid_vectors,
    infer_dimension,
)
from gridseries.operators.ordered import top_n_per_group
from gridseries.storage.workspace import choose_join_hint

_CELL_BITS = 6
_PAGE_ROWS = 8192
_BLOCK_QUERIES = 256
# Approximate number of pages and queries a task holds in memory, regardless of input size.
_TILE_PAGES = 16
_TILE_QUERIES = 4096
# Each query group requires a shuffled copy of the VA-file. This limits how many copies are on disk at once.
_FILE_COPIES = 8
# Exact vectors read per query by each pass, as a multiple of k. A final pass reads all remaining candidates.
_READS_PER_RESULT = (8, 128)
# The inner product of two vectors cannot overflow if their squared norms are below this limit.
_MAX_SQUARED_LENGTH = {"bigint": 2.0**63 * (1 - 1e-9), "double": 1e300}


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each component in double precision, or null if it does not fit in a bigint."""

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize)


def _build_approximation_file(
    vectors: DataFrame, dimension: int, pages: int
) -> DataFrame:
    """Build VA-file pages with ``ids``, per-axis quantile boundaries (``marks``) and bit-packed ``cells``."""

    def encode_page(key: tuple, rows: pa.Table) -> pa.Table:
        matrix = as_matrix(rows["embedding"], dimension)
        marks = np.quantile(
            matrix, np.linspace(0, 1, 2**_CELL_BITS + 1), axis=0, method="nearest"
        )
        cells = np.column_stack(
            [
                splits.searchsorted(values, "right")
                for splits, values in zip(marks[1:-1].T, matrix.T)
            ]
        )
        bits = np.unpackbits(
            cells.astype(np.uint8)[..., None],
            axis=-1,
            count=_CELL_BITS,
            bitorder="little",
        )
        page = {
            "ids": rows["vec_id"].to_numpy(),
            "marks": marks.tobytes(),
            "cells": np.packbits(bits).tobytes(),
        }
        return pa.Table.from_pylist([{"page": key[0].as_py(), **page}])

    page_groups = vectors.withColumn(
        "page", F.pmod(F.xxhash64("vec_id"), F.lit(pages))
    ).groupBy("page")
    return page_groups.applyInArrow(
        encode_page, "page bigint, ids array<bigint>, marks binary, cells binary"
    )


def _compute_cell_bounds(
    rows: int, marks: bytes, cells: bytes, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a page into each vector's cell edges (upper, then lower) and a per-axis rounding error margin."""
    edges = np.frombuffer(marks).reshape(-1, dimension)
    axes = np.arange(dimension)
    bits = np.unpackbits(
        np.frombuffer(cells, np.uint8), count=rows * dimension * _CELL_BITS
    )
    cell_indices = np.packbits(
        bits.reshape(rows, dimension, _CELL_BITS), axis=-1, bitorder="little"
    )[..., 0]
    margins = np.abs(edges).max(axis=0) * (4 * dimension * np.finfo(float).eps)
    return (
        np.hstack([edges[cell_indices + 1, axes], edges[cell_indices, axes]]),
        margins,
    )


class _TopCandidates:
    """Track, for each query in a block, the top ``limit`` vectors by bound and id that could beat its k-th result."""

    _EMPTY = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def __init__(self, queries: pa.Table, dimension: int, limit: int | None):
        self._query_ids = queries["query_id"].to_numpy()
        self._queries = as_matrix(queries["embedding"], dimension)
        self._kth_scores = queries["kth_score"].fill_null(-math.inf).to_numpy()
        self._kth_ids = queries["kth_id"].fill_null(0).to_numpy()
        self._least_bounds, self._limit, self._entries = (
            self._kth_scores.copy(),
            limit,
            self._EMPTY,
        )

    def add_page(self, ids: np.ndarray, edges: np.ndarray, margins: np.ndarray) -> None:
        """Merge a page's vectors into each query's candidates, using the upper bounds on their scores."""
        queries = self._queries
        thresholds = self._least_bounds
        limit = self._limit
        bounds = np.hstack([queries.clip(min=0), queries.clip(max=0)]) @ edges.T
        bounds += (np.abs(queries) @ margins)[:, None]
        if limit and limit < len(ids):
            is_unset = np.isneginf(thresholds)
            thresholds[is_unset] = np.partition(bounds[is_unset], -limit)[:, -limit]
        rows, columns = np.divmod(
            np.flatnonzero(bounds >= thresholds[:, None]), len(ids)
        )
        ids, bounds = ids[columns], bounds[rows, columns]
        is_candidate = (bounds > self._kth_scores[rows]) | (ids <= self._kth_ids[rows])
        rows, ids, bounds = map(
            np.concatenate,
            zip(
                self._entries,
                (rows[is_candidate], ids[is_candidate], bounds[is_candidate]),
            ),
        )
        if limit:
            order = np.lexsort((ids, -bounds, rows))
            ranks = np.arange(1, len(order) + 1) - np.searchsorted(
                rows[order], rows[order]
            )
            top_indices = order[ranks <= limit]
            cutoff_indices = order[ranks == limit]
            thresholds[rows[cutoff_indices]] = bounds[cutoff_indices]
            rows = rows[top_indices]
            ids = ids[top_indices]
            bounds = bounds[top_indices]
        self._entries = rows, ids, bounds

    def take(self) -> pa.RecordBatch:
        """Return the buffered candidates and clear the buffer."""
        (rows, ids, bounds), self._entries = self._entries, self._EMPTY
        return pa.record_batch(
            {"query_id": self._query_ids[rows], "vec_id": ids, "bound": bounds}
        )


def _scan_candidates(
    va_file: DataFrame,
    pages: int,
    queries: DataFrame,
    count: int,
    dimension: int,
    limit: int | None,
) -> DataFrame:
    """Return each query's top ``limit`` vectors by ``bound`` and id that could beat its current k-th result.

    Pages are partitioned into shards and the ``count`` queries into groups. One task scans each (shard, group) pair.
    """

    def scan_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        tile_queries = tile.filter(tile["query_id"].is_valid())
        block_starts = range(0, len(tile_queries), _BLOCK_QUERIES)
        blocks = [
            _TopCandidates(tile_queries.slice(start, _BLOCK_QUERIES), dimension, limit)
            for start in block_starts
        ]
        tile_pages = tile.filter(tile["query_id"].is_null())
        for ids, marks, cells in zip(
            tile_pages["ids"], tile_pages["marks"], tile_pages["cells"]
        ):
            page = ids.values.to_numpy(), *_compute_cell_bounds(
                len(ids), marks.as_py(), cells.as_py(), dimension
            )
            for block in blocks:
                block.add_page(*page)
                if not limit:
                    yield block.take()
        yield from (block.take() for block in blocks)

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    num_groups = count // _TILE_QUERIES + 1
    parallelism = va_file.sparkSession.sparkContext.defaultParallelism
    kth_exprs = "double(kth.score) AS kth_score", "kth.vec_id AS kth_id"
    grouped_queries = queries.selectExpr(
        "query_id",
        "embedding",
        *kth_exprs,
        f"pmod(xxhash64(query_id), {num_groups}) AS group",
    )

    def scan_query_groups(first_group: int) -> DataFrame:
        num_copies = min(_FILE_COPIES, num_groups - first_group)
        num_shards = min(
            pages, max(math.ceil(pages / _TILE_PAGES), parallelism // num_copies)
        )
        sharded_pages = va_file.select(
            "ids", "marks", "cells", (F.col("page") % num_shards).alias("shelf")
        )
        active_queries = grouped_queries.withColumn(
            "group", F.col("group") - first_group
        ).filter(F.col("group").between(0, num_copies - 1))
        replicated = sharded_pages.withColumn(
            "group", explode_range(num_copies)
        ).unionByName(
            active_queries.withColumn("shelf", explode_range(num_shards)),
            allowMissingColumns=True,
        )
        tiles = replicated.withColumn(
            "tile", F.expr(f"int(group * {num_shards} + shelf)")
        )
        tiles = tiles.repartitionById(num_copies * num_shards, "tile").groupBy("tile")
        candidates = tiles.applyInArrow(
            scan_tile, "query_id bigint, vec_id bigint, bound double"
        )
        return (
            top_n_per_group(
                candidates, ["query_id"], [F.desc("bound"), "vec_id"], limit
            )
            if limit
            else candidates
        )

    *earlier_scans, last_scan = map(
        scan_query_groups, range(0, num_groups, _FILE_COPIES)
    )
    return functools.reduce(DataFrame.union, map(store, earlier_scans), last_scan)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query, excluding its own id.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, which is an exact integer for integer
    vectors. Ties are broken by smaller id. Rows are skipped if ``vec_id`` is null, or if ``embedding`` is null,
    non-finite, of the wrong dimension or has a norm large enough to overflow a score. Duplicate ids keep the smallest
    vector. Other columns are ignored. The result is empty if there are no vectors or no queries.
    """
    is_integer = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    element_type = "bigint" if is_integer else "double"
    dimension = infer_dimension(vectors)

    def prepare_vectors(rows: DataFrame) -> DataFrame:
        squared_norm = F.expr("aggregate(embedding, 0D, (sum, x) -> sum + pow(x, 2))")
        valid_vectors = select_valid_vectors(
            rows.filter(squared_norm < _MAX_SQUARED_LENGTH[element_type]), dimension
        )
        return valid_vectors.withColumn(
            "embedding", F.col("embedding").cast(f"array<{element_type}>")
        )

    def with_join_hint(rows: DataFrame, count: int) -> DataFrame:
        """Add a join hint by in-memory size. Spark broadcasts by file size, but decoded vectors are much larger."""
        return rows.hint(
            choose_join_hint(rows.sparkSession, count * (8 * dimension + 96))
        )

    # Duplicate vectors tie for every query, so keep only their k smallest ids, plus one in case the query is among them.
    exact_vectors, metrics = store_with_metrics(
        top_n_per_group(
            prepare_vectors(vectors), ["embedding"], ["vec_id"], k + 1
        ).drop("position")
    )
    num_pages = metrics["rows"] // _PAGE_ROWS + 1
    va_file = store(_build_approximation_file(exact_vectors, dimension, num_pages))
    vector_lookup = with_join_hint(exact_vectors, metrics["rows"])
    null_kth = (
        F.lit(None).cast(f"struct<score {element_type}, vec_id bigint>").alias("kth")
    )
    pending, metrics = store_with_metrics(
        prepare_vectors(queries).select(
            F.col("vec_id").alias("query_id"), "embedding", null_kth
        )
    )

    score = F.expr(
        f"aggregate(zip_with(query, embedding, (a, b) -> a * b), {element_type}(0), (sum, x) -> sum + x)"
    )
    results = []
    for limit in (*(k * reads for reads in _READS_PER_RESULT), None):
        query_lookup = with_join_hint(
            pending.select("query_id", F.col("embedding").alias("query")),
            metrics["rows"],
        )
        candidates = _scan_candidates(
            va_file, num_pages, pending, metrics["rows"], dimension, limit
        )
        scored = (
            candidates.join(vector_lookup, "vec_id")
            .join(query_lookup, "query_id")
            .withColumn("score", score)
        )
        scored = store(scored.drop("query", "embedding"))
        top_k = rank_top_k(
            scored.filter("vec_id != query_id"), [F.desc("score"), "vec_id"], k
        )
        if not limit:
            results.append(top_k)
            break
        kth_results = top_k.filter(F.col("rank") == k).select(
            "query_id", F.struct("score", "vec_id").alias("kth")
        )
        last_candidates = scored.filter(F.col("position") == limit).join(
            kth_results.hint("merge"), "query_id"
        )
        unresolved = last_candidates.filter(
            "bound > kth.score OR bound = kth.score AND vec_id < kth.vec_id"
        )
        next_queries = (
            unresolved.select("query_id", "kth")
            .join(query_lookup, "query_id")
            .withColumnRenamed("query", "embedding")
        )
        pending, metrics = store_with_metrics(next_queries)
        results.append(
            top_k.join(
                with_join_hint(pending, metrics["rows"]), "query_id", "left_anti"
            )
        )
        if not metrics["rows"]:
            break
    return functools.reduce(DataFrame.unionByName, results)
