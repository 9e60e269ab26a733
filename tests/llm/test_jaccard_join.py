import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from gridseries.llm import jaccard_blocks, jaccard_join
from gridseries.llm.components import connected_components
from gridseries.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    with_link_counts,
)
from gridseries.llm.scratch import store
from gridseries.llm.shingles import (
    SKETCH_SLOTS,
    TokenOrderings,
    compute_intersection_sizes,
    build_shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + rng.randint(0, 1)] = [f"w{rng.randrange(30)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def build_edge_case_corpus():
    """Build a corpus of edge cases for near-duplicate detection.

    It contains one large cluster, several small clusters, a chain of overlapping texts, shared boilerplate, a pair
    with a Jaccard similarity of exactly 0.8, and unusual texts.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(0, 90), rng.choice([1, 1, 2, 5]), rng)
        for _ in range(260)
    ]
    texts += [
        apply_random_edits(generate_text(seed, 10 * seed), rng.randint(0, 6), rng)
        for seed in range(1, 25)
        for _ in range(4)
    ]
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [f"{generate_text(60, 60)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [
        "a b c d e f",
        "A\tb C d e f g",
        "Two words",
        "two  WORDS",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(70, 60_000),
        apply_random_edits(generate_text(70, 60_000), 100, rng),
    ]
    rng.shuffle(texts)
    return texts


def test_links_and_components_match_brute_force(spark, monkeypatch):
    # Shrink blocks to about twenty documents so that this corpus fills them as a large one would.
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 10_000)
    monkeypatch.setattr(jaccard_blocks, "BLOCK_WEIGHT", 10_000)
    monkeypatch.setattr(jaccard_join, "_MASK_BITS", 4)
    texts = build_edge_case_corpus()
    sets = [shingles(text, 3) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    pairs = itertools.combinations([n for n in sorted(set(class_ids)) if sets[n]], 2)
    scored = (
        (
            a,
            b,
            (overlap := len(sets[a] & sets[b]))
            / (len(sets[a]) + len(sets[b]) - overlap),
        )
        for a, b in pairs
    )
    expected_links = [link for link in scored if link[2] >= 0.8]
    components = np.array(class_ids)
    for a, b, _ in expected_links:
        components[components == max(components[[a, b]])] = min(components[[a, b]])

    join = JaccardJoin(
        documents_from_texts(spark, texts), words_per_shingle=3, threshold=0.8
    )
    assert collect_sorted_rows(join.components()) == list(
        zip(itertools.count(), map(len, sets), components, class_ids)
    )
    actual_links = store(join.links())
    assert_same_rows(collect_sorted_rows(actual_links), expected_links)
    n_links = Counter(class_ids)
    for a, b, _ in expected_links:
        n_links.update({a: class_ids.count(b), b: class_ids.count(a)})
    actual_counts = collect_sorted_rows(
        with_link_counts(join.members(), actual_links), "doc_id", "n_links"
    )
    assert actual_counts == [
        (n, n_links[class_id] - 1) for n, class_id in enumerate(class_ids)
    ]
    assert len(expected_links) > 10_000 and 0.8 in {link[2] for link in expected_links}


def test_additional_token_orderings_prune_more_candidates():
    sets = build_shingle_sets(
        pa.array(
            [
                f"{generate_text(0, 20)} {generate_text(seed, 30)}"
                for seed in range(1, 60)
            ]
        ),
        3,
    )
    orderings = TokenOrderings(np.zeros(SKETCH_SLOTS, np.int8), 3, Fraction(9, 10))
    candidate_masks = [
        compute_intersection_sizes(prefixes, prefixes) > 0
        for prefixes in zip(*map(orderings.prefixes, sets))
    ]
    assert np.all(candidate_masks, axis=0).sum() < candidate_masks[0].sum()


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 300)
    other = generate_text(1, 300)
    rows = [
        (7, text),
        (3, f"{text} more", "kept"),
        (9, text),
        (4, other),
        (4, other),
        (5, ""),
        (6, None),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "lang") == [
        (None, None),
        (3, "kept"),
        (4, None),
        (5, None),
        (6, None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(spark, []), threshold=0)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in (*range(1001, 1100), 2000)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )
