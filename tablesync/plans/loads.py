"""Loading a user batch into the two targets, and repairing them by reconciliation.

A load tags its rows with a batch id, compares the batch with the target as multisets, stages the
difference once (so the repair and the report read the same files rather than recomputing a
difference that changes as soon as the target does), appends the accepted missing rows as a new
segment of the target, and finally drops the tag.

Document target: user_id is unique. A missing row is appended only for a user_id the target does
not hold, and only the user's earliest row; other missing rows are rejected as duplicate keys or
for a missing required field. The tag marks the staged rows of the load; documents are appended
without it, so dropping the tag only rewrites stored documents that still carry one. Relational target: no key, so every missing row that meets the
column rules (login present, text at most 255 characters) is appended, repeats included; the
comparison only looks at the target's rows tagged with this batch id.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.contracts import (
    DOCUMENT_USERS,
    RELATIONAL_USERS,
    enforce_unique,
    failed_rules,
)
from tablesync.operators.setops import count_rows, difference_counts, expand_counts
from tablesync.operators.shape import filter_by_tag, tag_batch, to_relational
from tablesync.schemas import DEFAULT_BATCH_ID, TAG_COLUMN, USER_FIELDS
from tablesync.sources.jdbc import JdbcTable
from tablesync.staging import both, stage, stage_counted
from tablesync.sources.stores import VersionedTable, write_small_text

SQL_FIELDS = ["user_id", "login", "gravatar_ID", "avatar_url", "url"]


@dataclass
class LoadReport:
    target: str
    n_missing: int
    n_appended: int
    rejected_path: str
    n_batch: int | None = None

    @property
    def n_rejected(self) -> int:
        return self.n_missing - self.n_appended

    def as_row(self) -> tuple[str, int, int, int]:
        return (self.target, self.n_missing, self.n_appended, self.n_rejected)


REPORT_SCHEMA = "target string, n_missing bigint, n_appended bigint, n_rejected bigint"


def report_frame(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in reports], REPORT_SCHEMA)


def _write_report(spark: SparkSession, path: str, report: LoadReport) -> None:
    write_small_text(spark, f"{path}.json", json.dumps(report.__dict__))


def document_id(batch_id: str) -> F.Column:
    """A 24-hex document id for a new document, derived from its key and the batch."""
    return F.substring(F.sha2(F.concat_ws("\u0001", F.col("user_id"), F.lit(batch_id)), 256), 1, 24)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def repair_documents(batch: DataFrame, order: Sequence[str], target: VersionedTable, run_dir: str,
                     batch_id: str = DEFAULT_BATCH_ID, drop_tag: bool = True) -> tuple[DataFrame, LoadReport]:
    """Reconcile ``batch`` (the five user fields plus ``order`` columns) with the whole document
    target and repair it. Returns the collection after repair with ``deleted`` and ``appended``."""
    spark = batch.sparkSession
    stored = target.read()
    # The batch is read once: its distinct rows, counted, serve the comparison and the choice of rows.
    counted, n_batch = stage_counted(count_rows(batch, USER_FIELDS, order), f"{run_dir}/stage/doc_batch", F.sum("n"))
    candidates = counted.where(F.col("user_id").isNotNull() & F.col("login").isNotNull()).select(*USER_FIELDS, "first.*")
    chosen = enforce_unique(candidates, stored, "user_id", order, USER_FIELDS[1:]).select(*USER_FIELDS)
    (missing, n_missing), (appended, n_appended) = both(
        lambda: stage_counted(difference_counts(counted, stored, USER_FIELDS),
                              f"{run_dir}/stage/doc_missing", F.sum("n")),
        lambda: stage_counted(tag_batch(chosen, batch_id), f"{run_dir}/stage/doc_append", F.count(F.lit(1))),
    )

    m, a = missing.alias("m"), appended.alias("a")
    rule = failed_rules(DOCUMENT_USERS)
    rejected = (
        m.join(a, _null_safe_on(m, a, USER_FIELDS), "left")
        .select("m.*", (F.col("m.n") - F.when(F.col("a.user_id").isNotNull(), 1).otherwise(0)).alias("copies"))
        .where(F.col("copies") > 0)
        .select(*USER_FIELDS, "copies")
        .withColumn("reasons", F.when(F.size(rule) > 0, rule).otherwise(F.array(F.lit("duplicate_key"))))
    )
    rejected_path = f"{run_dir}/rejects/doc_users"
    rejected.write.mode("overwrite").parquet(rejected_path)

    report = LoadReport("doc_users", n_missing, n_appended, rejected_path, n_batch)
    _write_report(spark, f"{run_dir}/reports/doc_users", report)

    # The tag marks this load's rows while they are compared; the collection keeps no tag. New
    # documents go in untagged, and stored documents are rewritten only when some still carry a
    # tag from an earlier load (a pushed-down null test, so untagged files are skipped cheaply).
    new_docs = appended.select(document_id(batch_id).alias("_id"), *USER_FIELDS,
                               F.lit(None).cast("boolean").alias("deleted"))
    if not drop_tag:
        new_docs = new_docs.withColumn(TAG_COLUMN, F.lit(batch_id))
    target.append(new_docs)
    if drop_tag and stored.where(F.col(TAG_COLUMN).isNotNull()).limit(1).count() > 0:
        target.drop_column(TAG_COLUMN)

    out = stored.select(*USER_FIELDS, "deleted", F.lit(False).alias("appended")).unionByName(
        appended.select(*USER_FIELDS, F.lit(None).cast("boolean").alias("deleted"), F.lit(True).alias("appended"))
    )
    return out, report


def repair_relational(batch: DataFrame, target: VersionedTable | JdbcTable, run_dir: str,
                      batch_id: str = DEFAULT_BATCH_ID, drop_tag: bool = True) -> tuple[DataFrame, LoadReport]:
    """Reconcile ``batch`` with the relational target's rows of this batch and repair it.
    Returns the table after repair (tag column dropped) with ``appended``. The target is a
    versioned file table or a JDBC table; on JDBC the tag filter runs in the database."""
    spark = batch.sparkSession
    # Only this load's rows are compared; the tag filter runs in the source (file scan or SQL).
    # A table without the tag column holds no rows of this load.
    current = target.read()
    if TAG_COLUMN in current.columns:
        tagged = filter_by_tag(current, batch_id).select(*SQL_FIELDS)
    else:
        tagged = current.select(*SQL_FIELDS).limit(0)
    stored = target.read()
    if not isinstance(target, VersionedTable):
        # A database read runs again whenever it is used; pin the rows as they were before the
        # repair for the result (a file table's read is already pinned to the files it listed).
        stored = stage(stored, f"{run_dir}/stage/sql_before")
    source = to_relational(batch)
    missing, n_missing = stage_counted(difference_counts(source, tagged, SQL_FIELDS),
                                       f"{run_dir}/stage/sql_missing", F.sum("n"))
    rule = failed_rules(RELATIONAL_USERS, {"gravatar_id": "gravatar_ID"})
    with_rules = missing.withColumn("reasons", rule)
    appended, n_appended = stage_counted(
        tag_batch(expand_counts(with_rules.where(F.size("reasons") == 0), SQL_FIELDS), batch_id),
        f"{run_dir}/stage/sql_append", F.count(F.lit(1)),
    )
    rejected_path = f"{run_dir}/rejects/sql_users"
    with_rules.where(F.size("reasons") > 0).withColumnRenamed("n", "copies").write.mode("overwrite").parquet(rejected_path)

    report = LoadReport("sql_users", n_missing, n_appended, rejected_path)
    _write_report(spark, f"{run_dir}/reports/sql_users", report)

    if isinstance(target, JdbcTable) and TAG_COLUMN not in stored.columns:
        target.add_column(TAG_COLUMN, "VARCHAR(100)")
    target.append(appended)
    if drop_tag:
        target.drop_column(TAG_COLUMN)

    out = stored.select(*SQL_FIELDS, F.lit(False).alias("appended")).unionByName(
        appended.select(*SQL_FIELDS, F.lit(True).alias("appended"))
    )
    return out, report


def accepted_relational(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch rows the relational table accepts, in its shape, and the rejected rows with reasons."""
    checked = batch.withColumn("reasons", failed_rules(RELATIONAL_USERS))
    return (
        to_relational(checked.where(F.size("reasons") == 0)),
        checked.where(F.size("reasons") > 0),
    )


def new_documents(batch: DataFrame, stored: DataFrame, order: Sequence[str]) -> DataFrame:
    """Documents a batch may add: per user_id with both required fields its earliest row, when
    the user_id is not stored yet."""
    candidates = batch.where(F.col("user_id").isNotNull() & F.col("login").isNotNull())
    return enforce_unique(candidates, stored, "user_id", order, USER_FIELDS[1:]).select(*USER_FIELDS)
