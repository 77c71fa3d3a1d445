"""Versioned file tables: committed segments, bases, seeds and idempotent numbered writes."""

from __future__ import annotations

import os
import tempfile

from tablesync.sources.stores import VersionedTable, read_if_exists, read_small_text, write_small_text

SCHEMA = "k long, v string"


def _table(spark, seed=None):
    root = tempfile.mkdtemp(prefix="tablesync-store-")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    return VersionedTable(spark, f"{root}/t", schema, seed=seed), root


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_empty_then_appends_then_base(spark):
    table, _ = _table(spark)
    assert _rows(table) == [] and not table.exists()
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    table.append(spark.createDataFrame([(2, "b")], SCHEMA))
    assert _rows(table) == [(1, "a"), (2, "b")]
    table.replace(spark.createDataFrame([(3, "c")], SCHEMA))
    table.append(spark.createDataFrame([(4, "d")], SCHEMA))
    assert _rows(table) == [(3, "c"), (4, "d")]


def test_uncommitted_segment_is_invisible(spark):
    table, _ = _table(spark)
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    path = table.append(spark.createDataFrame([(2, "b")], SCHEMA))
    os.remove(os.path.join(path, "_SUCCESS"))  # as if the writing job had not finished
    assert _rows(table) == [(1, "a")]


def test_seed_is_the_first_version(spark):
    seed_dir = tempfile.mkdtemp(prefix="tablesync-seed-")
    spark.createDataFrame([(0, "s")], SCHEMA).write.parquet(f"{seed_dir}/seed")
    table, _ = _table(spark, seed=f"{seed_dir}/seed")
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    assert _rows(table) == [(0, "s"), (1, "a")]
    table.drop_column("v")
    assert _rows(table) == [(0, None), (1, None)]


def test_numbered_append_is_idempotent(spark):
    table, _ = _table(spark)
    for _ in range(3):
        table.append(spark.createDataFrame([(1, "a")], SCHEMA), number=7)
    assert _rows(table) == [(1, "a")]


def test_small_text_and_missing_reads(spark):
    root = tempfile.mkdtemp(prefix="tablesync-text-")
    assert read_small_text(spark, f"{root}/cursor.json") is None
    write_small_text(spark, f"{root}/cursor.json", '{"round": 1}')
    write_small_text(spark, f"{root}/cursor.json", '{"round": 2}')
    assert read_small_text(spark, f"{root}/cursor.json") == '{"round": 2}'
    from pyspark.sql import types as T

    empty = read_if_exists(spark, f"{root}/nothing", T.StructType([T.StructField("k", T.LongType())]))
    assert empty.count() == 0 and empty.columns == ["k"]
