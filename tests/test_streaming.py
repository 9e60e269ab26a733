"""Streams that are fed incrementally and restarted between increments must match a batch run over the full input."""

import os
import shutil
from datetime import date, datetime

import pytest

from gridseries.jobs.revisions import FigureStore
from gridseries.streaming.workbooks import get_unseen_drops
from tests.awkward_tables import write_edge_case_tables
from tests.support import append_to_table, create_df, observations, collect_sorted_rows


@pytest.fixture(scope="module")
def complete_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("complete")
    write_edge_case_tables(data_dir, seed=2)
    return data_dir


def test_late_arriving_revision_does_not_restore_withdrawn_figure(spark, tmp_path):
    day = date(2020, 3, 31)

    def make_revision(revision_id, indicator, value, released_day, withdrawn=False):
        timestamp = datetime(2026, 1, released_day)
        return (
            revision_id,
            day,
            value,
            indicator,
            None,
            None,
            None,
            withdrawn,
            timestamp,
            timestamp,
        )

    store = FigureStore(spark, str(tmp_path))
    store.start(
        observations(
            spark, [(day, 1.0, name) for name in ("kept", "corrected", "withdrawn")]
        )
    )
    first_batch = [
        make_revision(1, "withdrawn", None, 9, True),
        make_revision(2, "corrected", 2.0, 9),
        make_revision(3, "kept", None, 9),
    ]
    late_batch = [
        make_revision(4, "withdrawn", 5.0, 8),
        make_revision(5, "corrected", 5.0, 8),
    ]
    store.keep_annual_means()
    store = FigureStore(spark, str(tmp_path))
    store.merge(create_df(spark, "revision_feed", first_batch))
    store.merge(create_df(spark, "revision_feed", first_batch + late_batch))

    figures = collect_sorted_rows(
        store.current_figures(), "indicator", "value", "revision_id"
    )
    assert figures == [("corrected", 2, 2), ("kept", 1, None)]
    assert collect_sorted_rows(store.annual_means()) == [
        (2020, "corrected", 2, 1),
        (2020, "kept", 1, 1),
    ]
    assert collect_sorted_rows(store.read("quarantine"), "revision_id", "reason") == [
        (3, "missing_value")
    ]


def test_merge_reads_only_affected_year_and_bucket(spark, tmp_path):
    figures = [
        (date(year, month, 1), 1.0, f"s{n}")
        for year in (2019, 2020)
        for month in (1, 2)
        for n in range(40)
    ]
    store = FigureStore(spark, str(tmp_path))
    store.start(observations(spark, figures), buckets=4)
    store.keep_annual_means()
    target_df = store.read("figures").filter("indicator = 's7' AND date = '2019-01-01'")
    (target_file,) = target_df.selectExpr("input_file_name()").first()
    other_files = [
        file
        for file in tmp_path.glob("commits/*/figures/*/*.parquet")
        if not target_file.endswith(str(file))
    ]
    # Corrupt all other files so that reading any of them fails.
    assert [file.write_bytes(b"?") for file in other_files] == [1] * 7

    timestamp = datetime(2026, 1, 1)
    store = FigureStore(spark, str(tmp_path))
    store.merge(
        create_df(
            spark,
            "revision_feed",
            [
                (
                    1,
                    date(2019, 1, 1),
                    5.0,
                    "s7",
                    *[None] * 3,
                    False,
                    timestamp,
                    timestamp,
                )
            ],
        )
    )
    assert collect_sorted_rows(store.annual_means().filter("value != 1")) == [
        (2019, "s7", 3, 2)
    ]


def test_deduplicates_file_drops_without_shuffling_content(spark, tmp_path):
    append_to_table(
        tmp_path,
        "file_drops",
        [(drop_id, "a.xlsx", None, b"x") for drop_id in (1, 2, 2, 3, 2)],
    )
    batch_df = spark.read.parquet(str(tmp_path / "file_drops.parquet"))
    files_df, ids_df = get_unseen_drops(
        batch_df, create_df(spark, "drop_id bigint", [(0,), (1,)])
    )
    assert sorted(row.drop_id for row in files_df.collect()) == [
        2,
        3,
    ] and collect_sorted_rows(ids_df) == [(2,), (3,)]
    assert (
        "hashpartitioning"
        not in files_df._jdf.queryExecution().executedPlan().toString()
    )
