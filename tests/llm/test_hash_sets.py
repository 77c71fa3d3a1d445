"""Membership in sets of hashes that lie in the shared folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesync.llm import hash_sets


@pytest.mark.parametrize("listed", [[], [5], [-(2**63), -7, -7, -1, 0, 3, 2**63 - 1, *range(100, 160, 3)]])
def test_exactly_the_written_hashes_are_listed(spark, tmp_path, monkeypatch, listed):
    monkeypatch.setattr(hash_sets, "HASHES_AT_ONCE", 4)
    parts = hash_sets.write_hashes(spark.createDataFrame([(h,) for h in listed], "hash long"), f"{tmp_path}/set")
    asked = [-(2**63), 1 - 2**63, -8, -7, -1, 0, 1, 3, 5, 2**63 - 1, *range(98, 165)]
    rows = spark.createDataFrame([(h,) for h in asked], "hash long")
    found = rows.where(hash_sets.is_listed(F.col("hash"), f"{tmp_path}/set", parts))
    assert sorted(r.hash for r in found.collect()) == sorted(set(asked) & set(listed))
