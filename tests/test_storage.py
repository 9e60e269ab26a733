from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gridseries.storage import workspace
from gridseries.storage.sinks import sink_csv, sink_parquet, sink_text
from tests.support import create_df, collect_sorted_rows, settings

SCHEMA = "key string, value int"


def test_default_output_folder_is_logged(spark, caplog):
    assert workspace.resolve_output_folder(spark, "job") in caplog.text


def test_sinks_do_not_overwrite_unmanaged_files(spark, tmp_path):
    existing_file = tmp_path / "folder" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    for sink in (sink_csv, sink_parquet):
        with pytest.raises(FileExistsError):
            sink(spark.range(1), str(existing_file.parent))
    with pytest.raises(FileExistsError):
        sink_text(spark, "other", str(existing_file))
    assert existing_file.read_text() == "keep"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_and_get_path(df):
        return Path(urlparse(workspace.materialize(df).inputFiles()[0]).path)

    with workspace.scratch_scope(spark):
        scoped_path = materialize_and_get_path(spark.range(1))
    unscoped_path = materialize_and_get_path(spark.range(1))
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_join_hint_respects_broadcast_threshold(spark):
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1k"}):
        hints = [
            workspace.choose_join_hint(spark, size) for size in (1024, 1025, 2**40)
        ]
        assert hints == ["broadcast", "shuffle_hash", "merge"]
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        assert workspace.choose_join_hint(spark, 0) == "shuffle_hash"
