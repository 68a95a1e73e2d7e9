"""Where jobs keep durable state."""

from __future__ import annotations

import pytest

from threadmood import workspace


def test_checkpoint_dir_is_used(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert workspace.work_root(spark) == configured.rstrip("/") + "/threadmood"
    a, b = workspace.new_run_dir(spark, "job"), workspace.new_run_dir(spark, "job")
    assert a != b and a.startswith(workspace.work_root(spark))


def test_local_session_without_setting_gets_a_temp_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_configured_checkpoint_dir", lambda s: None)
    root = workspace.work_root(spark)
    assert "threadmood-" in root and workspace.work_root(spark) == root


def test_cluster_session_without_setting_refuses(spark, monkeypatch):
    class FakeContext:
        master = "spark://cluster:7077"

    class FakeSession:
        sparkContext = FakeContext()

    monkeypatch.setattr(workspace, "_configured_checkpoint_dir", lambda s: None)
    with pytest.raises(ValueError):
        workspace.work_root(FakeSession())


def test_completion_markers(spark, scratch_dir):
    folder = f"{scratch_dir}/unit"
    assert not workspace.is_complete(spark, folder)
    workspace.mark_complete(spark, folder, "note")
    assert workspace.is_complete(spark, folder)
    assert workspace.read_text(spark, f"{folder}/{workspace.DONE_MARKER}") == "note"
    assert workspace.list_children(spark, scratch_dir) == ["unit"]
