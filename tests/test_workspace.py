"""Where jobs write: the session's shared checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from tablesync.workspace import new_run_dir, shared_root


def test_runs_get_fresh_folders_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second
