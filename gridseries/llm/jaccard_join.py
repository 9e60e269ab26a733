"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Two sufficiently similar sets share a prefix token under any global token ordering. As in Rong et al. (TKDE 2013), the
prefixes of the first ordering are indexed, and a candidate must also pass the prefix filters of the remaining
orderings before it is verified. Only prefixes are shuffled for the whole corpus; full sets are rebuilt from the texts
of the candidates. Shingles are compared by their 64-bit tokens.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.llm.batches import configure_arrow_batch_size, slice_texts
from gridseries.llm.components import connected_components
from gridseries.llm.jaccard_blocks import (
    BLOCK_WEIGHT,
    MIN_WEIGHT,
    assign_lanes,
    filter_candidates,
    verify_candidates,
)
from gridseries.llm.scratch import (
    store,
    store_for_join,
    store_with_metrics,
    store_and_clean_up,
)
from gridseries.llm.shingles import (
    SKETCH_SLOTS,
    TokenOrderings,
    build_shingle_sets,
    sketch_slots,
)
from gridseries.operators.ordered import keep_first
from gridseries.operators.skew import skew_join_aggregates

_SIGNATURE = "doc_id bigint, size bigint, digest binary, prefix array<bigint>, further array<binary>"
_MASK_BITS = 64


def _build_frequency_sketch(docs: DataFrame, words_per_shingle: int) -> np.ndarray:
    """Build a fixed-size, log-scale sketch of how often shingles repeat within batches, over all documents.

    The sketch keeps boilerplate out of the prefixes. Estimation errors only affect run time, as any ordering is valid.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        ):
            tokens = np.sort(
                np.concatenate(build_shingle_sets(texts, words_per_shingle))
            )
            slots, repeats = np.unique(
                sketch_slots(tokens[1:][tokens[1:] == tokens[:-1]]), return_counts=True
            )
            yield pa.record_batch({"slot": slots, "repeats": repeats})

    partial_counts = docs.select("text").mapInArrow(
        count_repeats, "slot int, repeats bigint"
    )
    slot_levels = (
        partial_counts.groupBy("slot")
        .agg((F.log2(F.sum("repeats")) + 1).cast("tinyint").alias("level"))
        .toArrow()
    )
    levels = np.zeros(SKETCH_SLOTS, np.int8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _split_into_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group (``crowd``) of documents with equal ``anchor`` and ``clan`` into block-sized slices."""
    group_weights = members.groupBy("anchor", "clan").agg(
        F.sum("weight").alias("total")
    )
    num_slices = F.ceil(F.col("total") / BLOCK_WEIGHT)
    return skew_join_aggregates(members, group_weights, ["anchor", "clan"]).select(
        "doc_id",
        "weight",
        F.struct((-F.col("total")).alias("lightness"), "anchor", "clan").alias("crowd"),
        num_slices.alias("slices"),
        F.pmod(F.xxhash64("doc_id"), num_slices).alias("slice"),
    )


def _to_block_memberships(
    rows: DataFrame,
    group_key: Column | str,
    slice_: Column | str,
    visits: Column | bool,
) -> DataFrame:
    # Hash collisions are harmless: the colliding blocks are just compared together.
    block = F.xxhash64(group_key, slice_).alias("block")
    return rows.select(block, "doc_id", "weight", F.lit(visits).alias("visits"))


class JaccardJoin:
    """A self-join that links the documents of a corpus whose similarity is at least ``threshold``.

    Documents with equal shingle sets form an equivalence class, identified by its smallest id, and only that document
    is compared further. A text that is null or has no words forms its own class and has no links. Duplicate rows share
    a class, different texts with the same id are not distinguished, and a row with a null id has no links. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        words_per_shingle: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
    ):
        if not 0 < threshold <= 1 or min(words_per_shingle, orders) < 1:
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and the other parameters must be positive"
            )
        self._words = words_per_shingle
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._docs = docs = docs.select(F.col("doc_id").cast("long"), "text")
        configure_arrow_batch_size(docs.sparkSession)
        levels = _build_frequency_sketch(docs, words_per_shingle)
        self._orders = docs.sparkSession.sparkContext.broadcast(
            (levels, orders, self._threshold)
        )

        self._signatures = store(self._sign(docs))
        by_set = self._signatures.filter("digest IS NOT NULL").groupBy("digest", "size")
        self._classes = store(
            by_set.agg(
                F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix")
            )
        )
        self._postings = store(self._shared_postings())
        # Near-duplicates share their most frequent prefix token, so its smallest doc_id is their grouping key (anchor).
        self._candidates = store(
            self._postings.groupBy("doc_id").agg(
                F.max(F.struct("holders", "first_holder"))["first_holder"].alias(
                    "anchor"
                ),
                F.lit(None).cast("long").alias("clan"),
                F.greatest(F.max("size"), F.lit(MIN_WEIGHT)).alias("weight"),
            )
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for every input row."""
        class_ids = self._classes.select("digest", F.col("doc_id").alias("class_id"))
        with_class_ids = skew_join_aggregates(
            self._signatures, class_ids, ["digest"], "left"
        )
        return with_class_ids.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.nvl("class_id", "doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return each link between two classes once, as ``class_a`` < ``class_b`` with their ``similarity``."""
        verified_links = self._verify(
            self._screened(store(_split_into_blocks(self._candidates))), every_link=True
        )
        endpoints = F.least("doc_a", "doc_b").alias("class_a"), F.greatest(
            "doc_a", "doc_b"
        ).alias("class_b")
        return (
            verified_links.filter("doc_a != doc_b")
            .groupBy(*endpoints)
            .agg(F.max("similarity").alias("similarity"))
        )

    def components(self) -> DataFrame:
        """Return ``members`` with a ``component_id``, the smallest id in each connected component.

        A large group is first compared with just one of its blocks. The documents connected by that pass form a cluster
        (``clan``), within which further links are redundant. This keeps the work on a group of near-duplicates linear
        rather than quadratic in its size.
        """
        home_blocks, metrics = store_with_metrics(
            _split_into_blocks(self._candidates), slices=F.max("slices")
        )
        edges = []
        if (metrics["slices"] or 0) > 2:
            large_group_memberships = _to_block_memberships(
                home_blocks.filter("slices > 2"),
                "crowd",
                F.lit(0),
                visits=F.col("slice") > 0,
            )
            edges.append(
                store(self._verify(store(assign_lanes(large_group_memberships))))
            )
            home_blocks = store(_split_into_blocks(self._with_clans(edges[0])))
        edges.append(store(self._verify(self._screened(home_blocks))))
        all_edges = edges[0].union(edges[1]) if edges[1:] else edges[0]
        roots = connected_components(all_edges.select("doc_a", "doc_b")).toDF(
            "class_id", "root"
        )
        with_roots = self.members().join(roots, "class_id", "left")
        return with_roots.select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "class_id").alias("component_id"),
            "class_id",
        )

    def _sign(self, docs: DataFrame) -> DataFrame:
        """Compute the size, digest and prefixes of each row's shingle set. Unlinkable rows get a null digest.

        The ``further`` prefixes truncate each token to 32 bits, which can only add false-positive candidates.
        """
        words_per_shingle = self._words
        broadcast_orderings = self._orders

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            orderings = TokenOrderings(*broadcast_orderings.value)
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_texts(batch["text"])
            ):
                shingle_sets = build_shingle_sets(chunk["text"], words_per_shingle)
                prefixes = list(map(orderings.prefixes, shingle_sets))
                extra_prefixes = [
                    [prefix.astype(np.uint32).tobytes() for prefix in rest]
                    for _, *rest in prefixes
                ]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "size": list(map(len, shingle_sets)),
                        "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                        "prefix": pa.array(
                            [first.view(np.int64) for first, *_ in prefixes],
                            pa.list_(pa.int64()),
                        ),
                        "further": pa.array(extra_prefixes, pa.list_(pa.binary())),
                    }
                )

        signatures = docs.mapInArrow(compute_signatures, _SIGNATURE)
        return signatures.withColumn(
            "digest", F.expr("if(size > 0 AND doc_id IS NOT NULL, digest, NULL)")
        )

    def _shared_postings(self) -> DataFrame:
        """Return postings for the prefix tokens that a class may share with a matching class.

        The overlap of two sets is limited to their first common token and the tokens after it. This positional filter
        gives an upper bound on the size of a match, stored as the posting's ``reach``.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        postings = self._classes.select(
            "doc_id", "size", F.posexplode("prefix").alias("place", "token")
        )
        postings = postings.withColumn(
            "reach",
            F.expr(
                f"(size - place) * {numerator + denominator} DIV {numerator} - size"
            ),
        )
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("first_holder"),
            F.min("size").alias("smallest"),
        )
        shared_postings = postings.join(
            store_for_join(token_stats.filter("holders > 1")), "token"
        )
        return shared_postings.filter("reach >= smallest").drop("place", "smallest")

    def _attendance(self, home_blocks: DataFrame) -> DataFrame:
        """Assign each candidate to its home block and, as a visitor, to earlier blocks that share a prefix token."""
        postings = self._postings.join(home_blocks, "doc_id")
        target_group = F.col("crowd").alias("host")
        group_bounds = postings.groupBy("token", target_group).agg(
            F.min("size").alias("smallest"), F.max("reach").alias("farthest")
        )
        candidate_groups = skew_join_aggregates(
            postings, group_bounds, ["token"]
        ).filter(
            "reach >= smallest AND size <= farthest"
            " AND (host < crowd OR host = crowd AND slice > 0 AND crowd.clan IS NULL)"
        )
        # Store the slices that contain a token as a bitmask, since near-duplicates would repeat them for every token.
        slice_masks = postings.groupBy(
            "token", target_group, F.expr(f"slice - slice % {_MASK_BITS} AS base")
        ).agg(F.expr(f"bit_or(shiftleft(1L, int(slice % {_MASK_BITS}))) AS mask"))
        grouped_masks = skew_join_aggregates(
            candidate_groups, slice_masks, ["token", "host"]
        ).groupBy(*home_blocks.columns, "host", "base")
        target_slices = grouped_masks.agg(F.bit_or("mask").alias("mask")).selectExpr(
            "*",
            f"explode(filter(sequence(base, base + {_MASK_BITS - 1}), s -> getbit(mask, int(s - base)) = 1)) AS at",
        )
        visitor_memberships = _to_block_memberships(
            target_slices.filter("host != crowd OR at < slice"),
            "host",
            "at",
            visits=True,
        )
        return store(
            visitor_memberships.union(
                _to_block_memberships(home_blocks, "crowd", "slice", visits=False)
            )
        )

    def _with_clans(self, star_edges: DataFrame) -> DataFrame:
        """Set each candidate's ``clan`` to the root of its star graph, if that graph exceeds ``BLOCK_WEIGHT``."""
        roots = star_edges.groupBy(F.col("doc_a").alias("doc_id")).agg(
            F.min("doc_b").alias("centre")
        )
        members = self._candidates.drop("clan").join(roots, "doc_id", "left")
        cluster_weights = (
            members.filter("centre IS NOT NULL")
            .groupBy("centre")
            .agg(F.sum("weight").alias("total"))
        )
        large_clusters = cluster_weights.filter(F.col("total") > BLOCK_WEIGHT).select(
            "centre", F.col("centre").alias("clan")
        )
        return skew_join_aggregates(members, large_clusters, ["centre"], "left")

    def _screened(self, home_blocks: DataFrame) -> DataFrame:
        signatures = self._signatures.select("doc_id", "size", "further").join(
            home_blocks, "doc_id", "left_semi"
        )
        return store(
            filter_candidates(
                assign_lanes(self._attendance(home_blocks)),
                signatures.distinct(),
                self._threshold,
            )
        )

    def _verify(self, assignments: DataFrame, every_link: bool = False) -> DataFrame:
        texts = self._docs.join(
            store_for_join(assignments.select("doc_id").distinct(), 40),
            "doc_id",
            "left_semi",
        )
        return verify_candidates(
            assignments, texts.distinct(), self._words, self._orders, every_link
        )


def with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` to a join's members or components: the number of other linked documents, including duplicates."""
    class_sizes = (
        members.filter("class_id IS NOT NULL")
        .groupBy("class_id")
        .agg(F.count("*").alias("documents"))
    )
    directed_links = links.selectExpr(
        "stack(2, class_a, class_b, class_b, class_a) AS (own, class_id)"
    )
    linked_class_sizes = skew_join_aggregates(
        directed_links, class_sizes, ["class_id"]
    ).selectExpr("own AS class_id", "documents")
    partial_counts = linked_class_sizes.union(
        class_sizes.withColumn("documents", F.col("documents") - 1)
    )
    link_counts = partial_counts.groupBy("class_id").agg(
        F.sum("documents").alias("n_links")
    )
    return skew_join_aggregates(members, link_counts, ["class_id"], "left").fillna(
        {"n_links": 0}
    )


def find_near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Materialize ``JaccardJoin.components`` and remove the join's intermediate tables."""
    return store_and_clean_up(
        docs.sparkSession,
        lambda: JaccardJoin(docs, words_per_shingle, threshold).components(),
    )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with all its columns. Rows with a null id are kept."""
    groups = find_near_duplicate_groups(docs, words_per_shingle, threshold).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.expr("bool_or(doc_id = component_id) AS stays")
    )
    retained_docs = docs.join(
        store_for_join(id_stats.filter("rows > 1 OR NOT stays").select("doc_id"), 40),
        "doc_id",
        "left_anti",
    )
    duplicate_ids, metrics = store_with_metrics(
        id_stats.filter("rows > 1 AND stays").select("doc_id")
    )
    if not metrics["rows"]:
        return retained_docs.to(docs.schema)
    duplicate_rows = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row"), "doc_id", "text"
    )
    return retained_docs.union(
        keep_first(duplicate_rows, ["doc_id"], ["text"]).select("row.*")
    ).to(docs.schema)
