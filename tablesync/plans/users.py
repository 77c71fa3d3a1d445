"""Batch jobs of the user load: scans, the flattened batch, reconciliation, sinks and contracts.

Each job takes ``(spark, data_dir)``: it reads the landed tables of ``data_dir`` (activity_events,
activity_lines, sql_users, doc_users) and returns its result as a DataFrame. Jobs that write keep
their targets in a fresh run folder under the session's shared checkpoint folder; the landed
tables serve as the targets' first version and are never modified.

Constants ending in ``_SQL`` state, in plain SQL over the same tables, what a job returns; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.files import LANDING_DATE, landing_time
from tablesync.operators import contracts as C
from tablesync.operators.setops import difference_counts, expand_counts
from tablesync.operators.setops import missing_summary as summarize
from tablesync.operators.shape import (
    align_columns as align,
    cast_key as add_numeric_key,
    filter_by_tag as keep_tagged,
    filter_equals as keep_equal,
    flatten_actor,
    flatten_scanned,
    preview,
    tag_batch as add_tag,
    to_relational,
)
from tablesync.plans.loads import (
    SQL_FIELDS,
    accepted_relational,
    document_id,
    new_documents,
    repair_documents,
    repair_relational,
    report_frame,
)
from tablesync.schemas import (
    DEFAULT_BATCH_ID,
    DOC_USERS,
    SQL_USERS,
    TAG_COLUMN,
    USER_FIELDS,
    USER_TEXT_FIELDS,
)
from tablesync.sources import json_lines
from tablesync.staging import both, stage, stage_counted
from tablesync.sources.ranges import read_in_ranges
from tablesync.sources.stores import VersionedTable, read_if_exists
from tablesync.tables import read_table, table_path
from tablesync.workspace import new_run_dir

BATCH_ORDER = ["created_at", "event_id"]

# The flattened batch as SQL, shared by the statements below.
FLAT_BATCH_SQL = """
SELECT event_id, created_at, CAST(actor.id AS VARCHAR) AS user_id, actor.login AS login,
       actor.gravatar_id AS gravatar_id, actor.avatar_url AS avatar_url, actor.url AS url
FROM activity_events
"""


# Rows the relational table accepts: login present, text columns at most 255 characters.
_RELATIONAL_OK = """login IS NOT NULL AND length(login) <= 255 AND coalesce(length(gravatar_id), 0) <= 255
  AND coalesce(length(avatar_url), 0) <= 255 AND coalesce(length(url), 0) <= 255"""


def _with_flat(body: str) -> str:
    return f"WITH flat AS ({FLAT_BATCH_SQL})\n{body}"


# ---------------------------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------------------------


def activity_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened batch with its order columns (event_id, created_at, five user fields)."""
    events = read_table(spark, data_dir, "activity_events")
    return flatten_actor(events, keep=("event_id", "created_at"))


def doc_target(spark: SparkSession, data_dir: str, run_dir: str) -> VersionedTable:
    """The document collection kept in ``run_dir``: the landed doc_users is its first version."""
    return VersionedTable(spark, f"{run_dir}/doc_users", DOC_USERS, seed=table_path(data_dir, "doc_users"))


def sql_target(spark: SparkSession, data_dir: str, run_dir: str) -> VersionedTable:
    """The relational users table: the landed sql_users is its first version."""
    return VersionedTable(spark, f"{run_dir}/sql_users", SQL_USERS, seed=table_path(data_dir, "sql_users"))


def user_rows(lines: DataFrame) -> DataFrame:
    """User rows of activity JSON lines, with the order of landing: file time, line, element."""
    scanned = json_lines.scan_declared(lines)
    return flatten_scanned(scanned, keep=("source_file", "line_no", "elem")).withColumn(
        "file_time", landing_time("source_file")
    )


def lines_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows of the landed activity lines."""
    return user_rows(read_table(spark, data_dir, "activity_lines"))


LINES_ORDER = ["file_time", "line_no", "elem", "source_file"]

# ---------------------------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------------------------


def scan_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity JSON lines read with the declared actor and repo schema, one row per event."""
    return json_lines.scan_declared(read_table(spark, data_dir, "activity_lines"))


def scan_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not a JSON object or array of objects, written to a quarantine folder."""
    bad = json_lines.quarantine(read_table(spark, data_dir, "activity_lines")).select(
        "source_file", "line_no", "line"
    )
    return stage(bad, f"{new_run_dir(spark, 'quarantine')}/activity_lines")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole document collection with the contract schema; empty when it does not exist."""
    return read_if_exists(spark, table_path(data_dir, "doc_users"), DOC_USERS)


SCAN_DOCUMENTS_SQL = "SELECT _id, user_id, login, gravatar_id, avatar_url, url, spark_temp, deleted FROM doc_users"


def scan_jdbc_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the relational table carrying this load's tag, read in parallel ranges of user_id; the
    tag filter is run by the source in each of them."""
    tagged = keep_tagged(sql_target(spark, data_dir, new_run_dir(spark, "scan_tagged")).read(), keep_tag=True)
    return read_in_ranges(tagged, "user_id")


SCAN_JDBC_SUBQUERY_SQL = "SELECT * FROM sql_users WHERE spark_temp = 'spark_write'"


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened batch: one user row per activity event, repeats kept."""
    return flatten_actor(read_table(spark, data_dir, "activity_events"))


FLATTEN_STRUCT_SQL = _with_flat("SELECT event_id, user_id, login, gravatar_id, avatar_url, url FROM flat")


def cast_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document user ids with their numeric form, null where the text is not a 64-bit integer."""
    return add_numeric_key(read_table(spark, data_dir, "doc_users").select("_id", "user_id"))


CAST_KEY_SQL = r"""
SELECT _id, user_id,
       CASE WHEN regexp_full_match(trim(user_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(user_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) END AS user_id_num
FROM doc_users
"""


def tag_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened batch with the batch id in the tag column."""
    return add_tag(flatten_struct(spark, data_dir), DEFAULT_BATCH_ID)


TAG_BATCH_SQL = _with_flat(
    "SELECT event_id, user_id, login, gravatar_id, avatar_url, url, 'spark_write' AS spark_temp FROM flat"
)


def filter_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the relational table that belong to this load, without the tag column."""
    return keep_tagged(read_table(spark, data_dir, "sql_users"), DEFAULT_BATCH_ID)


FILTER_BY_TAG_SQL = (
    "SELECT user_id, login, gravatar_ID, avatar_url, url FROM sql_users WHERE spark_temp = 'spark_write'"
)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents projected to the batch's five columns, in the batch's order."""
    return align(read_table(spark, data_dir, "doc_users"), USER_FIELDS)


ALIGN_COLUMNS_SQL = "SELECT user_id, login, gravatar_id, avatar_url, url FROM doc_users"


def filter_equals(spark: SparkSession, data_dir: str, value: str = "Quenta") -> DataFrame:
    """Documents whose login equals ``value`` exactly."""
    return keep_equal(scan_documents(spark, data_dir), "login", value)


FILTER_EQUALS_SQL = f"{SCAN_DOCUMENTS_SQL} WHERE login = 'Quenta'"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each store."""
    sql = read_table(spark, data_dir, "sql_users").agg(F.count(F.lit(1)).alias("n_rows"))
    doc = read_table(spark, data_dir, "doc_users").agg(F.count(F.lit(1)).alias("n_rows"))
    return sql.select(F.lit("sql_users").alias("store"), "n_rows").unionByName(
        doc.select(F.lit("doc_users").alias("store"), "n_rows")
    )


COUNT_ROWS_SQL = """
SELECT 'sql_users' AS store, count(*) AS n_rows FROM sql_users
UNION ALL SELECT 'doc_users', count(*) FROM doc_users
"""


def preview_limit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` documents with the smallest _id."""
    return preview(scan_documents(spark, data_dir), n, ["_id"])


PREVIEW_LIMIT_SQL = f"{SCAN_DOCUMENTS_SQL} ORDER BY _id LIMIT 5"

# ---------------------------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------------------------


def _doc_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return align(read_table(spark, data_dir, "doc_users"), USER_FIELDS)


def except_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows the document target lacks, repeats counted."""
    batch = activity_batch(spark, data_dir)
    return expand_counts(difference_counts(batch, _doc_fields(spark, data_dir), USER_FIELDS), USER_FIELDS)


EXCEPT_ALL_SQL = _with_flat("""
SELECT user_id, login, gravatar_id, avatar_url, url FROM flat
EXCEPT ALL
SELECT user_id, login, gravatar_id, avatar_url, url FROM doc_users
""")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the load is complete in the document target, and how many rows are missing."""
    batch = activity_batch(spark, data_dir)
    return summarize(difference_counts(batch, _doc_fields(spark, data_dir), USER_FIELDS))


MISSING_SUMMARY_SQL = f"SELECT count(*) AS n_missing, count(*) = 0 AS is_complete FROM ({EXCEPT_ALL_SQL}) d"


def target_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document rows the batch does not account for: orphans, stale values, surplus copies."""
    counts = difference_counts(_doc_fields(spark, data_dir), activity_batch(spark, data_dir), USER_FIELDS)
    return expand_counts(counts, USER_FIELDS)


TARGET_EXTRAS_SQL = _with_flat("""
SELECT user_id, login, gravatar_id, avatar_url, url FROM doc_users
EXCEPT ALL
SELECT user_id, login, gravatar_id, avatar_url, url FROM flat
""")


def reconcile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the document target from the batch; the collection after repair."""
    run = new_run_dir(spark, "reconcile_target")
    out, _ = repair_documents(activity_batch(spark, data_dir), BATCH_ORDER, doc_target(spark, data_dir, run), run)
    return out


# The collection after repair: stored documents, plus per absent user_id its earliest batch row.
RECONCILE_TARGET_SQL = _with_flat("""
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS rn
  FROM flat WHERE user_id IS NOT NULL AND login IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM doc_users)
)
SELECT user_id, login, gravatar_id, avatar_url, url, deleted, false AS appended FROM doc_users
UNION ALL
SELECT user_id, login, gravatar_id, avatar_url, url, CAST(NULL AS BOOLEAN), true FROM firsts WHERE rn = 1
""")


def reconcile_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the relational target against its rows tagged with this load; the table after repair."""
    run = new_run_dir(spark, "reconcile_batch")
    out, _ = repair_relational(activity_batch(spark, data_dir), sql_target(spark, data_dir, run), run)
    return out


RECONCILE_BATCH_SQL = _with_flat("""
, missing AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, login, gravatar_id AS gravatar_ID, avatar_url, url FROM flat
  EXCEPT ALL
  SELECT user_id, login, gravatar_ID, avatar_url, url FROM sql_users WHERE spark_temp = 'spark_write'
)
SELECT user_id, login, gravatar_ID, avatar_url, url, false AS appended FROM sql_users
UNION ALL
SELECT user_id, login, gravatar_ID, avatar_url, url, true FROM missing
WHERE login IS NOT NULL AND length(login) <= 255 AND coalesce(length(gravatar_ID), 0) <= 255
  AND coalesce(length(avatar_url), 0) <= 255 AND coalesce(length(url), 0) <= 255
""")


def reconcile_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile one batch against both targets; one report row per target."""
    run = new_run_dir(spark, "reconcile_all")
    batch = stage(activity_batch(spark, data_dir), f"{run}/stage/batch")
    (_, sql_report), (_, doc_report) = both(
        lambda: repair_relational(batch, sql_target(spark, data_dir, run), run),
        lambda: repair_documents(batch, BATCH_ORDER, doc_target(spark, data_dir, run), run),
    )
    return report_frame(spark, [sql_report, doc_report])


RECONCILE_ALL_SQL = _with_flat(f"""
, sql_missing AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, login, gravatar_id, avatar_url, url FROM flat
  EXCEPT ALL
  SELECT user_id, login, gravatar_ID, avatar_url, url FROM sql_users WHERE spark_temp = 'spark_write'
), doc_missing AS (
  SELECT user_id, login, gravatar_id, avatar_url, url FROM flat
  EXCEPT ALL
  SELECT user_id, login, gravatar_id, avatar_url, url FROM doc_users
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS rn
  FROM flat WHERE user_id IS NOT NULL AND login IS NOT NULL AND user_id NOT IN (SELECT user_id FROM doc_users)
), counts AS (
  SELECT 'sql_users' AS target, (SELECT count(*) FROM sql_missing) AS n_missing,
         (SELECT count(*) FROM sql_missing WHERE {_RELATIONAL_OK}) AS n_appended
  UNION ALL
  SELECT 'doc_users', (SELECT count(*) FROM doc_missing), (SELECT count(*) FROM firsts WHERE rn = 1)
)
SELECT target, n_missing, n_appended, n_missing - n_appended AS n_rejected FROM counts
""")


def etl_users(spark: SparkSession, data_dir: str, lines_dir: str | None = None,
              target_dir: str | None = None) -> DataFrame:
    """The flagship load: JSON lines read with the declared schema, tagged, flattened, reconciled
    against the document collection and repaired. Returns the collection after repair.

    ``lines_dir`` names a folder of JSON-lines files to load instead of the landed lines. A
    ``target_dir`` keeps the collection between loads, so that each load builds on the last.
    """
    run = new_run_dir(spark, "etl_users")
    lines = json_lines.read_line_files(spark, lines_dir) if lines_dir else read_table(spark, data_dir, "activity_lines")
    batch = stage(user_rows(lines), f"{run}/stage/batch")
    out, _ = repair_documents(batch, LINES_ORDER, doc_target(spark, data_dir, target_dir or run), run)
    return out


def etl_users_nightly(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """One load per landing date, in date order, into one lasting collection; a report row per load.

    Lines of files without a date in their path belong to no night and aren't loaded.
    """
    run = new_run_dir(spark, "etl_users_nightly")
    target = doc_target(spark, data_dir, target_dir or run)
    lines = read_table(spark, data_dir, "activity_lines")
    # The date as the path writes it, whatever the session's time zone.
    night = F.regexp_extract("source_file", LANDING_DATE, 1)
    user_rows(lines).withColumn("night", night).write.partitionBy("night").parquet(f"{run}/batches")
    batches = spark.read.option("basePath", f"{run}/batches").schema(
        f"user_id string, login string, gravatar_id string, avatar_url string, url string, source_file string, "
        f"line_no bigint, elem int, file_time timestamp, night string").parquet(f"{run}/batches")
    nights = [r.night for r in lines.select(night.alias("night")).distinct().orderBy("night").collect() if r.night]
    report = []
    for name in nights:
        _, load = repair_documents(batches.where(F.col("night") == name), LINES_ORDER, target, f"{run}/{name}",
                                   batch_id=f"{DEFAULT_BATCH_ID}-{name}")
        report.append((name, load.n_batch, load.n_missing, load.n_appended, load.n_rejected, target.read().count()))
    return spark.createDataFrame(
        report, "load_date string, n_batch bigint, n_missing bigint, n_appended bigint, n_rejected bigint, "
                "n_documents bigint").withColumn("load_date", F.col("load_date").cast("date"))


def etl_users_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON batch reconciled with both targets; one report row per target."""
    run = new_run_dir(spark, "etl_users_all_targets")
    batch = stage(lines_batch(spark, data_dir), f"{run}/stage/batch")
    (_, sql_report), (_, doc_report) = both(
        lambda: repair_relational(batch, sql_target(spark, data_dir, run), run),
        lambda: repair_documents(batch, LINES_ORDER, doc_target(spark, data_dir, run), run),
    )
    return report_frame(spark, [sql_report, doc_report])


def compare_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id across the relational table and the document replica: missing, extra,
    changed or same, with the relational row count.

    Both stores are stacked and counted per (key, field values), which compares field values
    null-safely by grouping them; a second grouping per key labels it. Two shuffles, each after
    map-side aggregation, and no join.
    """
    fields = ["login", "gravatar_id", "avatar_url", "url"]
    sql = (
        read_table(spark, data_dir, "sql_users")
        .where(F.col("user_id").isNotNull())
        .select(F.col("user_id").cast("string").alias("user_id"), "login",
                F.col("gravatar_ID").alias("gravatar_id"), "avatar_url", "url",
                F.lit(1).alias("_sql"), F.lit(0).alias("_doc"))
    )
    doc = read_table(spark, data_dir, "doc_users").select(
        "user_id", *fields, F.lit(0).alias("_sql"), F.lit(1).alias("_doc"))
    per_values = sql.unionByName(doc).groupBy("user_id", *fields).agg(
        F.sum("_sql").alias("n_sql"), F.sum("_doc").alias("n_doc"))
    per_key = per_values.groupBy("user_id").agg(
        F.sum("n_sql").cast("bigint").alias("n_source"),
        F.max("n_doc").alias("n_doc"),
        F.bool_or((F.col("n_sql") > 0) & (F.col("n_doc") > 0)).alias("is_same"),
    )
    status = (
        F.when(F.col("n_doc") == 0, "missing")
        .when(F.col("n_source") == 0, "extra")
        .when(F.col("is_same"), "same")
        .otherwise("changed")
    )
    return per_key.select("user_id", status.alias("status"), "n_source")


COMPARE_REPLICAS_SQL = """
WITH s AS (SELECT CAST(user_id AS VARCHAR) AS user_id, login, gravatar_ID AS gravatar_id, avatar_url, url
           FROM sql_users WHERE user_id IS NOT NULL),
keys AS (SELECT user_id FROM s UNION SELECT user_id FROM doc_users)
SELECT k.user_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM doc_users d WHERE d.user_id = k.user_id) THEN 'missing'
            WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = k.user_id) THEN 'extra'
            WHEN EXISTS (SELECT 1 FROM s JOIN doc_users d ON s.user_id = d.user_id
                         WHERE s.user_id = k.user_id AND s.login IS NOT DISTINCT FROM d.login
                           AND s.gravatar_id IS NOT DISTINCT FROM d.gravatar_id
                           AND s.avatar_url IS NOT DISTINCT FROM d.avatar_url
                           AND s.url IS NOT DISTINCT FROM d.url) THEN 'same'
            ELSE 'changed' END AS status,
       (SELECT count(*) FROM s WHERE s.user_id = k.user_id) AS n_source
FROM keys k
"""

# ---------------------------------------------------------------------------------------------
# Sinks and table changes
# ---------------------------------------------------------------------------------------------


def _write_relational(batch: DataFrame, target: VersionedTable, run: str) -> int:
    """Append the batch rows that the relational table accepts, keep the others with their reasons."""
    accepted, rejected = accepted_relational(batch)
    rejected.write.mode("overwrite").parquet(f"{run}/rejects/sql_users")
    staged, n = stage_counted(add_tag(accepted, DEFAULT_BATCH_ID), f"{run}/stage/sql_accepted", F.count(F.lit(1)))
    target.append(staged)
    return n


def _write_documents(batch: DataFrame, target: VersionedTable, run: str) -> int:
    """Append the batch's new users as documents, keep all other rows with their reasons."""
    stored = target.read()
    validated = C.validate_rows(batch, stored, [C.DOCUMENT_USERS], "user_id", BATCH_ORDER)
    (new, n), _ = both(
        lambda: stage_counted(new_documents(batch, stored, BATCH_ORDER), f"{run}/stage/new_documents", F.count(F.lit(1))),
        lambda: validated.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{run}/rejects/doc_users"),
    )
    target.append(
        add_tag(new, DEFAULT_BATCH_ID).select(
            document_id(DEFAULT_BATCH_ID).alias("_id"), *USER_FIELDS, TAG_COLUMN,
            F.lit(None).cast("boolean").alias("deleted"),
        )
    )
    return n


def sink_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted batch rows, tagged, to the relational table; the table after."""
    run = new_run_dir(spark, "sink_jdbc")
    target = sql_target(spark, data_dir, run)
    _write_relational(flatten_struct(spark, data_dir), target, run)
    return target.read()


SINK_JDBC_SQL = _with_flat("""
SELECT * FROM sql_users
UNION ALL
SELECT CAST(user_id AS BIGINT), login, gravatar_id, avatar_url, url, 'spark_write' FROM flat
WHERE login IS NOT NULL AND length(login) <= 255 AND coalesce(length(gravatar_id), 0) <= 255
  AND coalesce(length(avatar_url), 0) <= 255 AND coalesce(length(url), 0) <= 255
""")


def sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users as documents, honouring required fields and the unique user_id."""
    run = new_run_dir(spark, "sink_documents")
    target = doc_target(spark, data_dir, run)
    _write_documents(activity_batch(spark, data_dir), target, run)
    return target.read().drop("_id")


SINK_DOCUMENTS_SQL = _with_flat("""
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS rn
  FROM flat WHERE user_id IS NOT NULL AND login IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM doc_users)
)
SELECT user_id, login, gravatar_id, avatar_url, url, spark_temp, deleted FROM doc_users
UNION ALL
SELECT user_id, login, gravatar_id, avatar_url, url, 'spark_write', CAST(NULL AS BOOLEAN) FROM firsts WHERE rn = 1
""")


def sink_fanout(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write one batch, computed once, to both targets; rows written and refused per target. The
    refused rows stay in ``rejects`` of ``run_dir`` with their reasons."""
    run = run_dir or new_run_dir(spark, "sink_fanout")
    batch, n_batch = stage_counted(activity_batch(spark, data_dir), f"{run}/stage/batch", F.count(F.lit(1)))
    n_sql, n_doc = both(
        lambda: _write_relational(batch, sql_target(spark, data_dir, run), run),
        lambda: _write_documents(batch, doc_target(spark, data_dir, run), run),
    )
    return spark.createDataFrame(
        [("sql_users", n_sql, n_batch - n_sql), ("doc_users", n_doc, n_batch - n_doc)],
        "target string, n_written bigint, n_rejected bigint",
    )


SINK_FANOUT_SQL = _with_flat(f"""
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS rn
  FROM flat WHERE user_id IS NOT NULL AND login IS NOT NULL AND user_id NOT IN (SELECT user_id FROM doc_users)
)
SELECT 'sql_users' AS target, count(*) FILTER (WHERE {_RELATIONAL_OK}) AS n_written,
       count(*) FILTER (WHERE NOT ({_RELATIONAL_OK})) AS n_rejected FROM flat
UNION ALL
SELECT 'doc_users', (SELECT count(*) FROM firsts WHERE rn = 1), count(*) - (SELECT count(*) FROM firsts WHERE rn = 1)
FROM flat
""")


def refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the relational table from its declared schema, loaded with the current batch."""
    run = new_run_dir(spark, "refresh_table")
    target = sql_target(spark, data_dir, run)
    accepted, _ = accepted_relational(flatten_struct(spark, data_dir))
    target.replace(accepted.select(*SQL_FIELDS))
    return target.read().select(*SQL_FIELDS)


REFRESH_TABLE_SQL = _with_flat("""
SELECT CAST(user_id AS BIGINT) AS user_id, login, gravatar_id AS gravatar_ID, avatar_url, url FROM flat
WHERE login IS NOT NULL AND length(login) <= 255 AND coalesce(length(gravatar_id), 0) <= 255
  AND coalesce(length(avatar_url), 0) <= 255 AND coalesce(length(url), 0) <= 255
""")


def widen_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch that brings a new column (event_id); stored rows read it as null."""
    run = new_run_dir(spark, "widen_target")
    target = VersionedTable(spark, f"{run}/sql_users", None, seed=table_path(data_dir, "sql_users"))
    batch = add_tag(to_relational(flatten_struct(spark, data_dir), extra=["event_id"]), DEFAULT_BATCH_ID)
    target.append(batch.select(*SQL_FIELDS, TAG_COLUMN, "event_id"))
    return target.read(merge_schema=True).select(*SQL_FIELDS, TAG_COLUMN, "event_id")


WIDEN_TARGET_SQL = _with_flat("""
SELECT *, CAST(NULL AS BIGINT) AS event_id FROM sql_users
UNION ALL
SELECT CAST(user_id AS BIGINT), login, gravatar_id, avatar_url, url, 'spark_write', event_id FROM flat
""")


def drop_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the load tag from every stored document, writing the collection as a new version."""
    run = new_run_dir(spark, "drop_tag")
    target = doc_target(spark, data_dir, run)
    target.drop_column(TAG_COLUMN)
    return target.read().drop(TAG_COLUMN)


DROP_TAG_SQL = "SELECT _id, user_id, login, gravatar_id, avatar_url, url, deleted FROM doc_users"

# ---------------------------------------------------------------------------------------------
# Contracts and quality
# ---------------------------------------------------------------------------------------------


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows missing a field the document or relational target requires."""
    return C.check_required(flatten_struct(spark, data_dir), [C.DOCUMENT_USERS, C.RELATIONAL_USERS])


CHECK_REQUIRED_SQL = _with_flat("""
SELECT event_id, 'document' AS contract, 'user_id' AS field FROM flat WHERE user_id IS NULL
UNION ALL SELECT event_id, 'document', 'login' FROM flat WHERE login IS NULL
UNION ALL SELECT event_id, 'relational', 'login' FROM flat WHERE login IS NULL
""")


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch text values longer than the relational table's 255 characters."""
    return C.check_length(flatten_struct(spark, data_dir), USER_TEXT_FIELDS)


CHECK_LENGTH_SQL = _with_flat("""
SELECT event_id, 'login' AS field, CAST(length(login) AS INTEGER) AS n_chars FROM flat WHERE length(login) > 255
UNION ALL SELECT event_id, 'gravatar_id', length(gravatar_id) FROM flat WHERE length(gravatar_id) > 255
UNION ALL SELECT event_id, 'avatar_url', length(avatar_url) FROM flat WHERE length(avatar_url) > 255
UNION ALL SELECT event_id, 'url', length(url) FROM flat WHERE length(url) > 255
""")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor fields of the raw JSON events whose JSON type differs from the document contract."""
    events = json_lines.split_events(read_table(spark, data_dir, "activity_lines"))
    return C.check_json_types(events)


def enforce_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch row per user_id, earliest first, minus users the document target holds."""
    batch = activity_batch(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("login").isNotNull())
    kept = C.enforce_unique(batch, read_table(spark, data_dir, "doc_users"), "user_id", BATCH_ORDER, USER_FIELDS[1:])
    return kept.select("user_id", "event_id", *USER_FIELDS[1:])


ENFORCE_UNIQUE_SQL = _with_flat("""
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, event_id) AS rn
  FROM flat WHERE user_id IS NOT NULL AND login IS NOT NULL
)
SELECT user_id, event_id, login, gravatar_id, avatar_url, url FROM firsts
WHERE rn = 1 AND user_id NOT IN (SELECT user_id FROM doc_users)
""")


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row accepted or rejected with reasons under the users contract. Accepted rows
    are appended to the document collection and rejected rows, with their reasons, to a
    quarantine table; returns the split."""
    run = new_run_dir(spark, "validate_users")
    target = doc_target(spark, data_dir, run)
    checked = C.validate_rows(activity_batch(spark, data_dir), target.read(), [C.DOCUMENT_USERS, C.RELATIONAL_USERS],
                              "user_id", BATCH_ORDER)
    staged = stage(checked, f"{run}/validated")
    both(
        lambda: target.append(staged.where("accepted").select(
            document_id(DEFAULT_BATCH_ID).alias("_id"), *USER_FIELDS, F.lit(None).cast("boolean").alias("deleted"))),
        lambda: staged.where("NOT accepted").select("event_id", *USER_FIELDS, "reasons").write.mode(
            "overwrite").parquet(f"{run}/quarantine"),
    )
    return staged.select("event_id", "user_id", "login", "accepted", "reasons")


VALIDATE_USERS_SQL = _with_flat("""
, ruled AS (
  SELECT *, list_filter([CASE WHEN user_id IS NULL THEN 'required:user_id' END,
                         CASE WHEN login IS NULL THEN 'required:login' END,
                         CASE WHEN length(login) > 255 THEN 'length:login' END,
                         CASE WHEN length(gravatar_id) > 255 THEN 'length:gravatar_id' END,
                         CASE WHEN length(avatar_url) > 255 THEN 'length:avatar_url' END,
                         CASE WHEN length(url) > 255 THEN 'length:url' END], lambda x: x IS NOT NULL) AS rules
  FROM flat
), ranked AS (
  SELECT *, CASE WHEN len(rules) = 0 THEN row_number() OVER (
              PARTITION BY user_id, len(rules) = 0 ORDER BY created_at, event_id) END AS rn
  FROM ruled
)
SELECT event_id, user_id, login,
       len(rules) = 0 AND rn = 1 AND user_id NOT IN (SELECT user_id FROM doc_users) AS accepted,
       CASE WHEN len(rules) > 0 THEN list_sort(rules)
            WHEN rn = 1 AND user_id NOT IN (SELECT user_id FROM doc_users) THEN []
            ELSE ['duplicate_key'] END AS reasons
FROM ranked
""")


def dedupe_activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event with its number of landed copies and the earliest landing file."""
    events = read_table(spark, data_dir, "activity_events")
    return events.groupBy("event_id").agg(
        F.min("event_type").alias("event_type"),
        F.min("created_at").alias("created_at"),
        F.min("actor.id").alias("actor_id"),
        F.min("repo.id").alias("repo_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct(landing_time("source_file").alias("t"), F.col("source_file").alias("f")))["f"].alias("first_file"),
    )


DEDUPE_ACTIVITY_EVENTS_SQL = r"""
WITH landed AS (
  SELECT *, strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2}-\d{1,2})', 1), '%Y-%m-%d-%-H') AS t
  FROM activity_events
)
SELECT event_id, min(event_type) AS event_type, min(created_at) AS created_at, min(actor.id) AS actor_id,
       min(repo.id) AS repo_id, count(*) AS n_copies, arg_min(source_file, (t, source_file)) AS first_file
FROM landed GROUP BY event_id
"""


def data_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the flattened batch: rows, nulls, empty strings and values over 255 characters."""
    batch = flatten_struct(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in USER_FIELDS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c) == "").alias(f"{c}__empty"),
            F.count_if(F.char_length(c) > 255).alias(f"{c}__over"),
        ]
    totals = batch.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__empty").alias("n_empty"),
                F.col(f"{c}__over").alias("n_over_255"),
            )
            for c in USER_FIELDS
        ]
    )
    return totals.select(F.inline(rows))


DATA_QUALITY_METRICS_SQL = _with_flat(
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {c} = '') AS n_empty, count(*) FILTER (WHERE length({c}) > 255) AS n_over_255 FROM flat"
        for c in USER_FIELDS
    )
)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly archive file: events landed, how many landed after their creation hour, and the
    longest delay in hours, so late or replayed archive hours can be spotted."""
    events = read_table(spark, data_dir, "activity_events")
    landed = landing_time("source_file")
    delay = (F.unix_seconds(landed) - F.unix_seconds(F.date_trunc("hour", "created_at"))) / 3600
    return (
        events.select("source_file", landed.alias("landed_at"), delay.alias("delay"))
        .groupBy("source_file", "landed_at")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("delay") > 0).alias("n_late"),
            F.max("delay").cast("bigint").alias("max_delay_hours"),
        )
    )


LATE_LANDINGS_SQL = r"""
WITH e AS (
  SELECT source_file,
         strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2}-\d{1,2})', 1), '%Y-%m-%d-%-H') AS landed_at,
         date_trunc('hour', created_at) AS created_hour
  FROM activity_events
)
SELECT source_file, landed_at, count(*) AS n_events,
       count(*) FILTER (WHERE landed_at > created_hour) AS n_late,
       CAST(max(epoch(landed_at) - epoch(created_hour)) / 3600 AS BIGINT) AS max_delay_hours
FROM e GROUP BY source_file, landed_at
"""
