"""Helpers for splitting Arrow text batches into size-bounded slices and converting them to flat NumPy buffers."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches this session sends to Python workers to ``SLICE_BYTES``.

    Batches are held off-heap, once in the JVM and once in Python, and can reach 64 MB by default. Spark reads the
    setting at execution time, so it is not restored.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is at most ``limit``."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(weights)]
    return itertools.starmap(slice, itertools.pairwise(bounds))


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), SLICE_BYTES
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets plus a final end offset. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
