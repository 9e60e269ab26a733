from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridseries.operators.ordered import (
    with_running_columns,
    top_n_per_group,
    keep_first,
    number_rows,
    with_running_total,
    slice_by_range,
)
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "step int, key string, value int"


@pytest.fixture(scope="module")
def skewed_rows():
    rng = Random(5)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (step, rng.choice(keys), rng.choice([None] * 12 + [step]))
        for step in range(900)
    ]


def accumulate_reference(rows):
    latest, counts, expected = {}, {}, []
    for step, key, value in rows:
        previous = latest.get(key)
        latest[key] = previous if value is None else value
        counts[key] = counts.get(key, 0) + (value is not None)
        expected.append((step, latest[key], previous, counts[key]))
    return expected


def run_accumulate(df, order_by, chunk_id):
    value = F.col("value")
    columns = {
        "latest": {"latest": value},
        "previous": {"previous": value},
        "counts": {"seen": value.isNotNull()},
    }
    return collect_sorted_rows(
        with_running_columns(df, ["key"], order_by, chunk_id, **columns),
        "step",
        "latest",
        "previous",
        "seen",
    )


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_running_columns_are_independent_of_chunk_size(spark, skewed_rows, chunk_size):
    df = create_df(spark, SCHEMA, skewed_rows)
    assert run_accumulate(
        df, "step", F.expr(f"step DIV {chunk_size}")
    ) == accumulate_reference(skewed_rows)


def test_slice_by_range_splits_hot_key_and_preserves_results(spark, skewed_rows):
    sliced_df = slice_by_range(create_df(spark, SCHEMA, skewed_rows), ["key", "step"])
    assert (
        max(
            size for _, size in collect_sorted_rows(sliced_df.groupBy("_slice").count())
        )
        < len(skewed_rows) / 4
    )
    assert run_accumulate(
        sliced_df, "_ordinal", F.col("_slice")
    ) == accumulate_reference(skewed_rows)


def test_rows_are_numbered_across_partitions(spark, skewed_rows):
    numbered_df = number_rows(
        create_df(spark, SCHEMA, skewed_rows), [F.asc_nulls_last("key"), F.desc("step")]
    )
    pdf = pd.DataFrame(skewed_rows, columns=["step", "key", "value"])
    sorted_pdf = pdf.sort_values(["key", "step"], ascending=[True, False])
    assert collect_sorted_rows(numbered_df, "position", "step") == list(
        enumerate(sorted_pdf["step"], start=1)
    )


def test_running_total_accumulates_across_partitions(spark):
    totals_df = with_running_total(spark.range(500), ["id"], "id", "total")
    assert collect_sorted_rows(totals_df) == [(n, n * (n + 1) // 2) for n in range(500)]


def test_number_rows_handles_empty_input(spark):
    assert (
        collect_sorted_rows(number_rows(create_df(spark, SCHEMA, []), ["step"])) == []
    )


def test_keep_first_and_top_n_per_group(spark):
    df = create_df(spark, SCHEMA, [(3, "a"), (1, "a"), (2, "a"), (9, None), (8, None)])
    assert collect_sorted_rows(keep_first(df, ["key"], ["step"]), "key", "step") == [
        (None, 8),
        ("a", 1),
    ]
    assert collect_sorted_rows(
        top_n_per_group(df, ["key"], ["step"], 2), "step", "position"
    ) == [(1, 1), (2, 2), (8, 1), (9, 2)]
