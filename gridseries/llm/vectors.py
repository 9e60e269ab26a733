"""Shared vector search helpers for input validation and result ranking."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.operators.ordered import top_n_per_group


def is_finite_vector(vector: Column | str = "embedding") -> Column:
    """Check that a vector is non-empty and all its components are finite."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    )


def select_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for finite vectors with the given dimension and a non-null id.

    Rows are deduplicated by id, keeping the lexicographically smallest embedding.
    """
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & (F.size("embedding") == dimension)
        & is_finite_vector()
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def infer_dimension(df: DataFrame) -> int:
    """Return the most common dimension among finite vectors (the smallest on ties), or 1 if there are none."""
    return (
        df.filter(is_finite_vector())
        .agg(F.mode(F.size("embedding"), deterministic=True))
        .first()[0]
        or 1
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimension)


def rank_top_k(
    candidates_df: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` candidates for each query, with a 1-based ``rank``."""
    top_k_df = top_n_per_group(candidates_df, ["query_id"], order_by, k)
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
