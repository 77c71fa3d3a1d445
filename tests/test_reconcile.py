"""Reconciliation: multiset difference, document and relational repair, idempotence."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tablesync.operators.setops import difference_counts, expand_counts, multiset_difference
from tablesync.plans.loads import repair_documents, repair_relational
from tablesync.schemas import DOC_USERS, SQL_USERS, USER_FIELDS
from tablesync.sources.stores import VersionedTable
from tests.conftest import bag

ROW_SCHEMA = "user_id string, login string, gravatar_id string, avatar_url string, url string"
A = ("1", "a", "", "img/1", "u/1")
A2 = ("1", "a-renamed", "", "img/1", "u/1")
B = ("2", "b", None, "img/2", "u/2")
C = ("3", "c", "", "img/3", "u/3")


def _rows(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_multiset_difference_cases(spark):
    cases = [
        ([A, A, A, B], [A, C], [A, A, B]),
        ([B], [B], []),
        ([A], [A, A], []),
        ([A], [A2], [A]),
        ([A, B], [], [A, B]),
    ]
    for source, target, expected in cases:
        got = multiset_difference(_rows(spark, source), _rows(spark, target), USER_FIELDS).collect()
        assert bag(got) == bag(expected), (source, target)


def test_expansion_spreads_hot_rows(spark):
    counts = spark.createDataFrame([("x", 250_001)], "k string, n bigint")
    out = expand_counts(counts, ["k"], chunk=100_000)
    per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in per_task) == 250_001
    assert max(r["count"] for r in per_task) <= 100_000


def test_null_and_empty_differ(spark):
    got = difference_counts(_rows(spark, [("1", "a", "", None, None)]), _rows(spark, [("1", "a", None, None, None)]),
                            USER_FIELDS).collect()
    assert [r.n for r in got if r.n > 0] == [1]


def _batch(spark, rows):
    """A batch with order columns; rows are made up for the test."""
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "event_id long, " + ROW_SCHEMA,
    ).withColumn("created_at", F.col("event_id").cast("timestamp"))


def test_document_repair_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="tablesync-doc-")
    target = VersionedTable(spark, f"{root}/doc", DOC_USERS)
    batch = _batch(spark, [A, A2, A, B, (None, "x", "", "", ""), ("4", None, "", "", "")])
    out, report = repair_documents(batch, ["created_at", "event_id"], target, f"{root}/run1")
    assert report.n_missing == 6
    assert bag(out.where("appended").select(*USER_FIELDS).collect()) == bag([A, B])
    rejected = spark.read.parquet(report.rejected_path)
    assert rejected.agg(F.sum("copies")).first()[0] == 4
    out2, report2 = repair_documents(batch, ["created_at", "event_id"], target, f"{root}/run2")
    assert report2.n_appended == 0
    assert out2.where("appended").count() == 0
    assert target.read().where(F.col("spark_temp").isNotNull()).count() == 0


def test_missing_target_reads_as_empty(spark):
    root = tempfile.mkdtemp(prefix="tablesync-empty-")
    target = VersionedTable(spark, f"{root}/never", DOC_USERS)
    assert target.read().count() == 0
    assert target.read().columns == DOC_USERS.fieldNames()


def test_relational_repair_ignores_untagged_rows(spark):
    root = tempfile.mkdtemp(prefix="tablesync-sql-")
    seed = f"{root}/seed"
    spark.createDataFrame([(1, "a", "", "img/1", "u/1", None)], SQL_USERS).write.parquet(seed)
    target = VersionedTable(spark, f"{root}/sql", SQL_USERS, seed=seed)
    out, report = repair_relational(_batch(spark, [A, ("5", "y" * 256, "", "", "")]), target, f"{root}/run")
    assert (report.n_missing, report.n_appended) == (2, 1)
    assert out.where("appended").count() == 1
    assert "spark_temp" not in target.read().columns or target.read().where("spark_temp IS NOT NULL").count() == 0


def test_scan_of_missing_collection_is_empty(spark):
    from tablesync.plans import users

    root = tempfile.mkdtemp(prefix="tablesync-nodocs-")
    got = users.scan_documents(spark, root)
    assert got.count() == 0 and got.columns == DOC_USERS.fieldNames()


def test_unkeyed_comparison_both_ways(spark):
    from tablesync.operators.setops import compare_unkeyed

    got = compare_unkeyed(_rows(spark, [A, A, B]), _rows(spark, [A, C, C]), USER_FIELDS).collect()
    assert bag(got) == bag([(*A, "left", 1), (*B, "left", 1), (*C, "right", 2)])


def test_after_repair_only_rejected_rows_are_missing(spark):
    root = tempfile.mkdtemp(prefix="tablesync-complete-")
    target = VersionedTable(spark, f"{root}/doc", DOC_USERS)
    batch = _batch(spark, [A, A2, A, B, C, (None, "x", "", "", ""), ("4", None, "", "", ""), C])
    _, report = repair_documents(batch, ["created_at", "event_id"], target, f"{root}/run")
    still_missing = difference_counts(batch.select(*USER_FIELDS), target.read().select(*USER_FIELDS), USER_FIELDS)
    left = still_missing.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    assert left == report.n_rejected == spark.read.parquet(report.rejected_path).agg(F.sum("copies")).first()[0]


def test_relational_repair_in_a_case_sensitive_session(spark, sf_small):
    from tablesync.plans import users

    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = users.reconcile_batch(spark, sf_small).count()
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    assert rows == users.reconcile_batch(spark, sf_small).count()


def test_relational_repair_of_a_table_without_the_tag_column(spark):
    root = tempfile.mkdtemp(prefix="tablesync-notag-")
    seed = f"{root}/seed"
    spark.createDataFrame([(1, "a", "", "img/1", "u/1")],
                          "user_id long, login string, gravatar_ID string, avatar_url string, url string").write.parquet(seed)
    target = VersionedTable(spark, f"{root}/sql", None, seed=seed)
    out, report = repair_relational(_batch(spark, [A, B]), target, f"{root}/run")
    assert (report.n_missing, report.n_appended) == (2, 2)
    assert out.count() == 3 and "spark_temp" not in target.read().columns
