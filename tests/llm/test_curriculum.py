from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridseries.llm import curriculum
from tests.llm.support import documents
from tests.support import create_df, collect_sorted_rows

SCHEDULES_SCHEMA = "source string, weights array<double>"


def build_mix_plan(docs, schedules, **options):
    schedules_df = create_df(docs.sparkSession, SCHEDULES_SCHEMA, schedules.items())
    return curriculum.plan_mix(
        curriculum.compute_document_sizes(docs), schedules_df, **options
    )


def test_written_mix_follows_weight_schedules(spark, tmp_path, as_on_a_cluster):
    schedules = {"rising": [0, 2], "falling": [2, 0], None: [1, 3, 0, 0]}
    sizes = {"rising": 3000, "falling": 700, None: 900}
    docs = documents(
        spark,
        [
            (n, "w " * (1 + n % 9), None, name)
            for name in sizes
            for n in range(sizes[name])
        ],
    )
    curriculum.mix_documents(docs, build_mix_plan(docs, schedules)).write.parquet(
        str(tmp_path / "mix")
    )
    mix = pq.read_table(tmp_path / "mix").to_pylist()

    positions, word_counts = np.array(
        [(row["position"], len(row["text"].split())) for row in mix]
    ).T
    assert (np.diff(positions) >= 0).all() and {row["key"] for row in mix} == {"extra"}
    times = (np.arange(3000) + 0.5) / 3000
    weights = {
        name: np.interp(times, np.linspace(0, 1, len(knots)), knots)
        for name, knots in schedules.items()
    }
    for name, cutoff in (
        (name, cutoff) for name in schedules for cutoff in (0.1, 0.35, 0.5, 0.8, 1)
    ):
        actual = word_counts[
            (positions <= cutoff) & [row["source"] == name for row in mix]
        ].sum()
        expected = (
            word_counts.sum()
            * weights[name][times <= cutoff].sum()
            / sum(weights.values()).sum()
        )
        assert actual == pytest.approx(expected, abs=12)
    stored_mix = curriculum.with_stored_order(spark.read.parquet(str(tmp_path / "mix")))
    assert [
        row[2] for row in collect_sorted_rows(stored_mix, "shard", "row", "position")
    ] == list(positions)


def test_redistributes_budget_above_three_epoch_cap(spark):
    # Of 1,000 words, a's share of 625 is capped at 30. Then b's share of 647 is capped at 300, leaving 670 for c.
    counts = {"a": 10, "b": 100, "c": 890}
    docs = documents(
        spark,
        [
            (n, "word", None, name)
            for name, count in counts.items()
            for n in range(count)
        ],
    )
    plan = collect_sorted_rows(build_mix_plan(docs, {"a": [5], "b": [2], "c": [1]}))
    sampled_counts = Counter(row[1] for row in plan for _ in row[5])
    assert (
        sampled_counts == {"a": 30, "b": 300, "c": 670}
        and max(len(row[5]) for row in plan) == 3
    )
    assert {row[1]: row[4] for row in plan} == pytest.approx(sampled_counts)
    assert (
        collect_sorted_rows(
            build_mix_plan(docs.repartition(3), {"a": [5], "b": [2], "c": [1]})
        )
        == plan
    )


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (1, None, None, "a"),
        (2, " ", None, "empty"),
        (3, "x", None, "unplanned"),
        (4, "x", None, "weightless"),
    ]
    rows += [(None, "w " * 300_000, None, "a"), *[(5, "x y", None, "a")] * 2]
    plan = build_mix_plan(
        documents(spark, rows),
        {"a": [1], "empty": [1], "weightless": [None, -1], "absent": [1]},
        budget=9,
    )
    assert collect_sorted_rows(
        plan.selectExpr("doc_id", "size", "size(positions)")
    ) == [
        (None, 300_000, 3),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 0),
        (4, 1, 0),
        (5, 2, 3),
        (5, 2, 3),
    ]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        curriculum.mix_documents(docs, build_mix_plan(docs, {"a": [1]})).collect() == []
    )
