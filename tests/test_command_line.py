"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import tempfile

import pytest

from tablesync.__main__ import find_job, main


def test_runs_a_job_to_parquet(spark, sf_small):
    out = f"{tempfile.mkdtemp(prefix='tablesync-cli-')}/count_rows"
    main(["count_rows", sf_small, out])
    assert {r.store for r in spark.read.parquet(out).collect()} == {"sql_users", "doc_users"}


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
