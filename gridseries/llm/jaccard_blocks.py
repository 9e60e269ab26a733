"""Filtering and verification for the Jaccard join, processed in bounded blocks of documents.

A group of near-duplicates has quadratically many candidate pairs, so these are never materialized as rows. Instead,
each document is a resident of one block and a visitor of the blocks that may contain a match. Each task compares
residents and visitors with matrix operations.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridseries.llm.batches import slice_texts
from gridseries.llm.shingles import (
    TokenOrderings,
    compute_intersection_sizes,
    build_shingle_sets,
)
from gridseries.operators.skew import skew_join_aggregates

# A document's weight is its shingle count, with a lower bound that limits a block to about 512 documents.
BLOCK_WEIGHT = 1 << 18
MIN_WEIGHT = 1 << 9
# A block whose visitors weigh more than this many blocks is salted into lanes, with the visitors split among them.
_LANE_BLOCKS = 4

_SEATS = pa.schema(
    {
        "block": pa.int64(),
        "lane": pa.int64(),
        "visits": pa.bool_(),
        "doc_id": pa.int64(),
    }
)
_LINKS = pa.schema(
    {"doc_a": pa.int64(), "doc_b": pa.int64(), "similarity": pa.float64()}
)


class _BlockMember(NamedTuple):
    """A document in a block: its shingle set size, its prefix per ordering and, for verification, the set itself."""

    doc_id: int
    size: int
    prefixes: Sequence[np.ndarray]
    tokens: np.ndarray | None = None


def _candidates(
    probes: list[_BlockMember], residents: list[_BlockMember], threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs that pass the size filter and share a prefix token under every ordering.

    When residents are compared with each other, each unordered pair is included only once.
    """
    probe_sizes, resident_sizes = np.ix_(
        [probe.size for probe in probes], [resident.size for resident in residents]
    )
    candidates = threshold.denominator * np.minimum(
        probe_sizes, resident_sizes
    ) >= threshold.numerator * np.maximum(probe_sizes, resident_sizes)
    if probes is residents:
        candidates = np.tril(candidates, -1)
    for ordering in range(len(residents[0].prefixes)):
        if candidates.any():
            candidates &= (
                compute_intersection_sizes(
                    *(
                        [member.prefixes[ordering] for member in side]
                        for side in (probes, residents)
                    )
                )
                > 0
            )
    return candidates


def _compute_similarities(
    probes: list[_BlockMember], residents: list[_BlockMember], threshold: Fraction
) -> np.ndarray:
    """Return the Jaccard similarity of the candidate pairs that meet the threshold, and 0 for all other pairs."""
    candidates = _candidates(probes, residents, threshold)
    intersection = np.zeros(candidates.shape, np.int64)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    if len(rows):
        token_sets = [probes[row].tokens for row in rows], [
            residents[column].tokens for column in columns
        ]
        intersection[np.ix_(rows, columns)] = compute_intersection_sizes(*token_sets)
    union = (
        np.add.outer(
            [probe.size for probe in probes], [resident.size for resident in residents]
        )
        - intersection
    )
    return np.where(
        candidates
        & (threshold.denominator * intersection >= threshold.numerator * union),
        intersection / union,
        0.0,
    )


def _get_doc_ids(members: list[_BlockMember]) -> np.ndarray:
    return np.array([member.doc_id for member in members])


def _iter_all_links(
    residents: list[_BlockMember],
    parties: Iterable[list[_BlockMember]],
    threshold: Fraction,
) -> Iterator[list]:
    for probes in parties:
        similarities = _compute_similarities(probes, residents, threshold)
        rows, columns = np.nonzero(similarities)
        yield [
            _get_doc_ids(probes)[rows],
            _get_doc_ids(residents)[columns],
            similarities[rows, columns],
        ]


def _iter_spanning_links(
    residents: list[_BlockMember],
    parties: Iterable[list[_BlockMember]],
    threshold: Fraction,
) -> Iterator[list]:
    """Yield edges from each linked document to the first resident of its connected component."""
    resident_ids = _get_doc_ids(residents)
    roots = np.arange(len(residents))
    doc_to_resident = dict(zip(resident_ids.tolist(), roots.tolist()))
    for probes in parties:
        is_linked = _compute_similarities(probes, residents, threshold) > 0
        for row in np.flatnonzero(is_linked.any(axis=1)):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[is_linked[row]]] = True
            merge_mask[
                roots[
                    doc_to_resident.setdefault(probes[row].doc_id, merge_mask.argmax())
                ]
            ] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    root_ids = resident_ids[
        np.concatenate([roots, roots[list(doc_to_resident.values())]])
    ]
    pairs = np.unique(
        [np.concatenate([resident_ids, list(doc_to_resident)]), root_ids], axis=1
    )
    pairs = pairs[:, pairs[0] != pairs[1]]
    yield [*pairs, pa.nulls(pairs.shape[1], pa.float64())]


def _batch_members(members: Iterable[_BlockMember]) -> Iterator[list[_BlockMember]]:
    batch, weight = [], 0
    for member in members:
        batch.append(member)
        if (weight := weight + max(member.size, MIN_WEIGHT)) >= BLOCK_WEIGHT:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _partition_by_lane(assignments: DataFrame, payloads: DataFrame) -> DataFrame:
    return (
        assignments.join(payloads, "doc_id")
        .repartition("block", "lane")
        .sortWithinPartitions(*_SEATS.names)
    )


def _iter_lanes(
    batches: Iterator[pa.RecordBatch],
    parse_members: Callable[[pa.RecordBatch], Iterable[_BlockMember]],
) -> Iterator:
    """Group the output of ``_partition_by_lane`` into (block, lane, residents, block-sized visitor batches)."""

    def to_keyed_members(batch: pa.RecordBatch) -> Iterator[tuple]:
        block, lane, visits = (
            batch[name].to_pylist() for name in ("block", "lane", "visits")
        )
        return zip(zip(block, lane), visits, parse_members(batch))

    for (block, lane), lane_rows in itertools.groupby(
        itertools.chain.from_iterable(map(to_keyed_members, batches)), itemgetter(0)
    ):
        role_groups = (
            map(itemgetter(2), rows)
            for _, rows in itertools.groupby(lane_rows, itemgetter(1))
        )
        yield block, lane, list(next(role_groups)), _batch_members(
            next(role_groups, ())
        )


def assign_lanes(memberships: DataFrame) -> DataFrame:
    """Assign a ``lane`` (salt) to each ``doc_id`` that resides in or ``visits`` a ``block``.

    The number of lanes depends on the total visitor ``weight``. Residents are replicated to every lane of their block.
    Blocks with nothing to compare are dropped.
    """
    visitor_weight = F.sum(F.when(F.col("visits"), F.col("weight")).otherwise(0))
    block_stats = memberships.groupBy("block").agg(
        F.count("*").alias("present"),
        F.ceil(visitor_weight / (_LANE_BLOCKS * BLOCK_WEIGHT)).alias("lanes"),
    )
    lanes = F.when(
        F.col("visits"), F.array(F.pmod(F.xxhash64("doc_id", "block"), "lanes"))
    )
    lanes = lanes.otherwise(
        F.sequence(F.lit(0), F.greatest(F.col("lanes") - 1, F.lit(0)))
    )
    active_memberships = skew_join_aggregates(
        memberships, block_stats.where("present > 1"), ["block"]
    )
    return active_memberships.select(
        "block", F.explode(lanes).alias("lane"), "visits", "doc_id"
    )


def filter_candidates(
    assignments: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the assignments of documents that have a candidate in their lane under all ``further`` orderings.

    Only these documents need their text loaded for verification.
    """

    def parse_members(batch: pa.RecordBatch) -> Iterator[_BlockMember]:
        for doc_id, size, extra_prefixes in zip(
            *(batch[name].to_pylist() for name in ("doc_id", "size", "further"))
        ):
            yield _BlockMember(
                doc_id,
                size,
                [np.frombuffer(prefix, np.uint32) for prefix in extra_prefixes],
            )

    def keep_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lane, residents, visitor_batches in _iter_lanes(
            batches, parse_members
        ):
            candidate_rows = set()
            for probes in itertools.chain(
                [residents] if lane == 0 else [], visitor_batches
            ):
                candidates = _candidates(probes, residents, threshold)
                for side, has_candidate in (
                    (probes, candidates.any(axis=1)),
                    (residents, candidates.any(axis=0)),
                ):
                    candidate_rows.update(
                        (block, lane, side is not residents, doc_id)
                        for doc_id in _get_doc_ids(side)[has_candidate].tolist()
                    )
            if candidate_rows:
                yield pa.record_batch(list(zip(*candidate_rows)), schema=_SEATS)

    return _partition_by_lane(assignments, signatures).mapInArrow(
        keep_candidates, from_arrow_schema(_SEATS)
    )


def verify_candidates(
    assignments: DataFrame,
    texts: DataFrame,
    words: int,
    broadcast_orderings: Broadcast,
    every_link: bool,
) -> DataFrame:
    """Return links (``doc_a``, ``doc_b``, ``similarity``) among a block's residents and between them and its visitors.

    ``broadcast_orderings`` holds the fields of ``TokenOrderings``. If ``every_link`` is false, the returned edges only
    preserve connectivity and have a null similarity.
    """

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orderings = TokenOrderings(*broadcast_orderings.value)

        def parse_members(batch: pa.RecordBatch) -> Iterator[_BlockMember]:
            for chunk in (batch[row_slice] for row_slice in slice_texts(batch["text"])):
                for doc_id, tokens in zip(
                    chunk["doc_id"].to_pylist(),
                    build_shingle_sets(chunk["text"], words),
                ):
                    yield _BlockMember(
                        doc_id, len(tokens), orderings.prefixes(tokens), tokens
                    )

        for _, lane, residents, visitor_batches in _iter_lanes(batches, parse_members):
            probe_batches = itertools.chain(
                [residents] if lane == 0 or not every_link else [], visitor_batches
            )
            for columns in (_iter_all_links if every_link else _iter_spanning_links)(
                residents, probe_batches, orderings.threshold
            ):
                if len(columns[0]):
                    yield pa.record_batch(columns, schema=_LINKS)

    return _partition_by_lane(assignments, texts).mapInArrow(
        find_links, from_arrow_schema(_LINKS)
    )
