"""Word shingle sets as sorted arrays of 64-bit tokens, with prefix filtering under multiple global orderings."""

import functools
import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SKETCH_SLOTS = 1 << 22

_LENGTH_BITS = 6
_TOKENS_PER_PRODUCT = 4096


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _unique_tokens(tokens: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(tokens)
    return np.concatenate(
        [sorted_tokens[:1], sorted_tokens[1:][sorted_tokens[1:] != sorted_tokens[:-1]]]
    )


def build_shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as a sorted token array.

    A text shorter than ``words_per_shingle`` yields a single shingle, and a text with no words yields an empty set.
    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. Each token is a hash whose high bits
    encode the shingle length, so the longest shingles, which tend to be the rarest, sort first.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )[encoded.indices.to_numpy()]
    lengths = pc.binary_length(vocabulary).to_numpy()[encoded.indices.to_numpy()]
    is_word = lengths > 0
    counts = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[is_word], minlength=len(texts)
    )

    padding = np.where(counts > 0, np.maximum(words_per_shingle - counts, 0), 0)
    pad_idx = np.repeat(np.cumsum(counts), padding)
    hashes, lengths, counts = (
        np.insert(hashes[is_word], pad_idx, 0),
        np.insert(lengths[is_word], pad_idx, 0),
        counts + padding,
    )
    n_windows = max(len(hashes) - words_per_shingle + 1, 0)
    word_slices = [
        slice(offset, offset + n_windows) for offset in range(words_per_shingle)
    ]
    shingle_hashes = functools.reduce(
        lambda acc, s: _splitmix64(acc + hashes[s]), word_slices, np.uint64(0)
    )
    length_keys = np.maximum(
        (1 << _LENGTH_BITS) - 1 - sum(lengths[s] for s in word_slices), 0
    ).astype(np.uint64)
    tokens = length_keys << np.uint64(64 - _LENGTH_BITS) | shingle_hashes >> np.uint64(
        _LENGTH_BITS
    )

    starts = np.cumsum(counts) - counts
    sizes = np.maximum(counts - words_per_shingle + 1, 0)
    return [
        _unique_tokens(tokens[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def sketch_slots(tokens: np.ndarray) -> np.ndarray:
    """Return each token's slot index in the frequency sketch."""
    return (tokens & np.uint64(SKETCH_SLOTS - 1)).astype(np.int32)


class TokenOrderings(NamedTuple):
    """Global token orderings for prefix filtering, each sorted by ascending frequency level."""

    levels: np.ndarray
    count: int
    threshold: Fraction

    def prefixes(self, tokens: np.ndarray) -> list[np.ndarray]:
        """Return the set's prefix under each ordering, long enough to overlap any set meeting the similarity threshold.

        Within a frequency level, the first ordering sorts by token value and each other ordering by a different hash.
        """
        prefix_length = len(tokens) - math.ceil(self.threshold * len(tokens)) + 1
        permutations = (
            tokens[np.argsort(_splitmix64(tokens + np.uint64(seed)))]
            for seed in range(1, self.count)
        )
        return [
            ordered[
                np.argsort(self.levels[sketch_slots(ordered)], kind="stable")[
                    :prefix_length
                ]
            ]
            for ordered in (tokens, *permutations)
        ]


def compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying incidence matrices."""
    flat_tokens = [np.concatenate(sets) for sets in (left, right)]
    shared = np.intersect1d(*map(_unique_tokens, flat_tokens), assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.int64)
    if not len(shared):
        return counts

    def iter_incidence_blocks(sets: Sequence[np.ndarray], tokens: np.ndarray):
        columns = np.searchsorted(shared, tokens).clip(max=len(shared) - 1)
        is_shared = shared[columns] == tokens
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared]
        columns = columns[is_shared]
        for start in range(0, len(shared), _TOKENS_PER_PRODUCT):
            matrix = np.zeros(
                (len(sets), min(_TOKENS_PER_PRODUCT, len(shared) - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + _TOKENS_PER_PRODUCT)
            matrix[rows[in_block], columns[in_block] - start] = 1
            yield matrix

    for lhs, rhs in zip(
        iter_incidence_blocks(left, flat_tokens[0]),
        iter_incidence_blocks(right, flat_tokens[1]),
    ):
        counts += (lhs @ rhs.T).astype(np.int64)
    return counts
