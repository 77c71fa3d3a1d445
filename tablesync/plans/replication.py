"""Jobs that check and repair the replication of users: lost changes, versions of a user, the switch
from trigger-based to log-based capture, the exact relay of trigger logs and the resync of a replica."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import cdc
from tablesync.operators.ordered import cut_in_ranges, with_neighbour, with_number
from tablesync.plans.cdc import FEED_SQL, HARD_OPS, users_feed
from tablesync.plans.loads import document_id
from tablesync.schemas import DOC_USERS, USER_FIELDS
from tablesync.sources.messages import MessageSource, write_messages
from tablesync.sources.stores import VersionedTable, read_small_text, write_small_text
from tablesync.staging import stage
from tablesync.tables import read_table, table_path
from tablesync.workspace import new_run_dir

TEXTS = USER_FIELDS[1:]


def _differs(left: Column, right: Column) -> Column:
    """Whether two row images differ in any user field; null equals null."""
    differs = F.lit(False)
    for f in USER_FIELDS:
        differs = differs | ~left[f].eqNullSafe(right[f])
    return differs


def _keyed_changes(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The users feed's changes that have a key, once each, in ranges of key and commit order."""
    feed = cdc.distinct_changes(users_feed(spark, data_dir))
    keyed = feed.select(
        cdc.change_key(HARD_OPS).alias("user_id"), "change_seq", "op", "before", "after",
        F.col("source.ts_ms").alias("ts_ms"),
    ).where(F.col("user_id").isNotNull())
    return cut_in_ranges(keyed, ["user_id", "change_seq"], f"{run}/changes")


_KEYED_SQL = f"""
WITH keyed AS (
  SELECT CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END AS key, *
  FROM ({FEED_SQL}) WHERE op IN ('c', 'u', 'r', 'd')
), ordered AS (
  SELECT *, lag(change_seq) OVER w AS previous_seq,
         CASE WHEN lag(op) OVER w <> 'd' THEN lag(after) OVER w END AS known
  FROM keyed WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY change_seq)
)
"""


def find_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that don't fit what came before them for the user, and which kind of change must be missing."""
    changes = _keyed_changes(spark, data_dir, new_run_dir(spark, "find_lost_changes"))
    changes = with_neighbour(changes, "user_id", "change_seq", ["change_seq", "op", "after"], "previous")
    op, known = F.col("op"), F.col("previous.after")
    is_known = F.coalesce(F.col("previous.op") != "d", F.lit(False))
    lost = (
        F.when(op.isin("u", "d") & ~is_known, "create")
        .when((op == "c") & is_known, "delete")
        .when(op.isin("u", "d") & F.col("before").isNotNull() & _differs(F.col("before"), known), "update")
    )
    return changes.select(
        "change_seq", "user_id", F.col("previous.change_seq").alias("previous_seq"), lost.alias("lost")
    ).where(F.col("lost").isNotNull())


FIND_LOST_CHANGES_SQL = _KEYED_SQL + """
SELECT * FROM (
  SELECT change_seq, key AS user_id, previous_seq,
         CASE WHEN op IN ('u', 'd') AND known IS NULL THEN 'create'
              WHEN op = 'c' AND known IS NOT NULL THEN 'delete'
              WHEN op IN ('u', 'd') AND before IS NOT NULL AND before IS DISTINCT FROM known THEN 'update' END AS lost
  FROM ordered
) WHERE lost IS NOT NULL
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user with the changes that began and ended it."""
    run = new_run_dir(spark, "user_history")
    changes = with_neighbour(_keyed_changes(spark, data_dir, run), "user_id", "change_seq", ["op", "after"], "previous")
    was = F.coalesce(F.col("previous.op") != "d", F.lit(False))
    alive = F.col("op") != "d"
    alters = (was != alive) | (was & alive & _differs(F.col("previous.after"), F.col("after")))
    altering = stage(changes.where(alters).select("_range", "user_id", "change_seq", "ts_ms", "op", "after"), f"{run}/altering")
    versions = with_neighbour(altering, "user_id", "change_seq", ["change_seq", "ts_ms"], "next", following=True)
    return versions.where(alive).select(
        "user_id", *[F.col(f"after.{f}").alias(f) for f in TEXTS],
        F.col("change_seq").alias("from_seq"), F.col("next.change_seq").alias("to_seq"),
        F.col("ts_ms").alias("from_ms"), F.col("next.ts_ms").alias("to_ms"),
    )


USER_HISTORY_SQL = _KEYED_SQL + """
, altering AS (
  SELECT *, CASE WHEN op <> 'd' THEN after END AS image FROM ordered
  WHERE known IS DISTINCT FROM CASE WHEN op <> 'd' THEN after END
), spans AS (
  SELECT *, lead(change_seq) OVER w AS to_seq, lead(source.ts_ms) OVER w AS to_ms
  FROM altering WINDOW w AS (PARTITION BY key ORDER BY change_seq)
)
SELECT key AS user_id, after.login, after.gravatar_id, after.avatar_url, after.url,
       change_seq AS from_seq, to_seq, source.ts_ms AS from_ms, to_ms
FROM spans WHERE image IS NOT NULL
"""


def cutover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and action, how many changes the trigger logs and the change feed recorded, and how
    many of them match. Equal changes are counted before they are compared, so no join is needed."""
    before, after = (read_table(spark, data_dir, f"user_log_{side}") for side in ("before", "after"))
    triggers = after.where(F.col("action").isin("INSERT", "UPDATE")).select("action", *USER_FIELDS).unionByName(
        before.where(F.col("action") == "DELETE").select("action", *USER_FIELDS))
    image = cdc.change_image()
    action = F.when(F.col("op") == "c", "INSERT").when(F.col("op") == "u", "UPDATE").otherwise("DELETE")
    feed = cdc.distinct_changes(users_feed(spark, data_dir)).where(F.col("op").isin("c", "u", "d")).select(
        action.alias("action"), *[image[f].alias(f) for f in USER_FIELDS])
    both = triggers.withColumn("triggered", F.lit(1)).unionByName(feed.withColumn("triggered", F.lit(0)))
    equal = both.groupBy("action", *USER_FIELDS).agg(
        F.sum("triggered").alias("n_trigger"), F.sum(1 - F.col("triggered")).alias("n_feed"))
    return (
        equal.groupBy("user_id", "action")
        .agg(F.sum("n_trigger").alias("n_trigger"), F.sum("n_feed").alias("n_feed"),
             F.sum(F.least("n_trigger", "n_feed")).alias("n_matched"))
        .withColumn("n_lost", F.col("n_trigger") - F.col("n_matched"))
    )


CUTOVER_CHECK_SQL = f"""
WITH t AS (
  SELECT action, user_id, login, gravatar_id, avatar_url, url FROM user_log_after WHERE action IN ('INSERT', 'UPDATE')
  UNION ALL
  SELECT action, user_id, login, gravatar_id, avatar_url, url FROM user_log_before WHERE action = 'DELETE'
), images AS (
  SELECT op, CASE WHEN op = 'd' THEN before ELSE after END AS i FROM ({FEED_SQL}) WHERE op IN ('c', 'u', 'd')
), f AS (
  SELECT CASE op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' ELSE 'DELETE' END AS action,
         i.user_id, i.login, i.gravatar_id, i.avatar_url, i.url FROM images
), matched AS (SELECT * FROM t INTERSECT ALL SELECT * FROM f
), counted AS (
  SELECT user_id, action, 1 AS t, 0 AS f, 0 AS m FROM t UNION ALL
  SELECT user_id, action, 0, 1, 0 FROM f UNION ALL SELECT user_id, action, 0, 0, 1 FROM matched
)
SELECT user_id, action, sum(t), sum(f), sum(m), sum(t) - sum(m) FROM counted GROUP BY user_id, action
"""


def resync_documents(source: DataFrame, target: VersionedTable, run_dir: str) -> DataFrame:
    """Bring the document collection in line with the relational users and write its new version.

    A user with several different source rows is left as stored; these rows go to ``conflicts`` in
    ``run_dir``, and source rows without a user_id to ``without_key``. Returns each user's document
    afterwards and what was done to it.
    """
    spark = source.sparkSession
    source.where(F.col("user_id").isNull()).write.parquet(f"{run_dir}/without_key")
    images = source.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"),
        F.struct("login", F.col("gravatar_ID").alias("gravatar_id"), "avatar_url", "url").alias("image"),
    ).distinct()
    documents = target.read()
    stored = documents.select("user_id", F.struct("_id", *TEXTS, "deleted").alias("stored"))
    users = (
        images.withColumn("stored", F.lit(None).cast(stored.schema["stored"].dataType))
        .unionByName(stored.withColumn("image", F.lit(None).cast(images.schema["image"].dataType)))
        .groupBy("user_id")
        .agg(F.count("image").alias("n"), F.max("image").alias("image"), F.max("stored").alias("stored"))
    )
    n, known = F.col("n"), F.col("stored").isNotNull()
    was_deleted = F.coalesce(F.col("stored.deleted"), F.lit(False))
    deleted = F.when(n == 0, True).when(n == 1, False).when(known, was_deleted)
    changed = F.lit(False)
    for f in TEXTS:
        changed = changed | ~F.col(f"image.{f}").eqNullSafe(F.col(f"stored.{f}"))
    action = (
        F.when(n > 1, "conflict").when(~known, "insert").when((n == 0) & ~was_deleted, "delete")
        .when((n == 1) & (changed | was_deleted), "update").otherwise("keep")
    )
    result = stage(users.select(
        F.coalesce("stored._id", document_id("resync")).alias("_id"), "user_id",
        *[F.when(n == 1, F.col(f"image.{f}")).otherwise(F.col(f"stored.{f}")).alias(f) for f in TEXTS],
        deleted.alias("deleted"), action.alias("action"),
    ), f"{run_dir}/result")
    conflicts = result.where(F.col("action") == "conflict").select("user_id")
    images.join(conflicts, "user_id").write.parquet(f"{run_dir}/conflicts")
    target.replace(result.where(F.col("deleted").isNotNull()).drop("action"))
    return result.select("user_id", *TEXTS, "deleted", "action")


def resync_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document replica corrected from the relational users table, with the action per user."""
    run = new_run_dir(spark, "resync_replica")
    target = VersionedTable(spark, f"{run}/doc_users", DOC_USERS, seed=table_path(data_dir, "doc_users"))
    return resync_documents(read_table(spark, data_dir, "sql_users"), target, run)


RESYNC_REPLICA_SQL = """
WITH s AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, login, gravatar_ID AS gravatar_id, avatar_url, url
  FROM sql_users WHERE user_id IS NOT NULL
), n AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id
), one AS (SELECT s.* FROM s JOIN n USING (user_id) WHERE n = 1
), d AS (SELECT user_id, login, gravatar_id, avatar_url, url, coalesce(deleted, false) AS deleted FROM doc_users)
SELECT user_id, login, gravatar_id, avatar_url, url, true, CASE WHEN deleted THEN 'keep' ELSE 'delete' END
FROM d WHERE user_id NOT IN (SELECT user_id FROM n)
UNION ALL
SELECT o.user_id, o.login, o.gravatar_id, o.avatar_url, o.url, false,
       CASE WHEN d.user_id IS NULL THEN 'insert'
            WHEN (o.login, o.gravatar_id, o.avatar_url, o.url, false)
                 IS NOT DISTINCT FROM (d.login, d.gravatar_id, d.avatar_url, d.url, d.deleted) THEN 'keep'
            ELSE 'update' END
FROM one o LEFT JOIN d ON o.user_id = d.user_id
UNION ALL
SELECT n.user_id, d.login, d.gravatar_id, d.avatar_url, d.url, d.deleted, 'conflict'
FROM n LEFT JOIN d ON n.user_id = d.user_id WHERE n.n > 1
"""


def relay_polled(spark: SparkSession, before_log: DataFrame, after_log: DataFrame, folder: str,
                 closing: bool = False) -> DataFrame:
    """Poll both trigger logs past the cursor kept in ``folder``, and publish the new change events.

    The cursor is the last ``log_id`` read of each log, with the gaps before it, so neither a row with an
    early ``changed_at`` nor one that is committed late under a lower id is missed. The halves of an
    update can come in different polls: a half without its partner waits, and only a ``closing`` poll
    publishes it by itself. A poll that failed before its cursor was stored is run again and rewrites its
    own events and messages, so each is in the topic once. Returns all events so far.
    """
    saved = read_small_text(spark, f"{folder}/cursor.json")
    cursor = json.loads(saved) if saved else {"poll": 0, "before": [None, []], "after": [None, []]}
    poll = cursor["poll"] + 1
    halves = []
    for side, log, single in (("before", before_log, "DELETE"), ("after", after_log, "INSERT")):
        halves.append(cdc.after_cursor(log, *cursor[side]).where(F.col("action").isin("UPDATE", single)).select(
            F.lit(side).alias("side"), "log_id", "action", *USER_FIELDS, "changed_at"))
    rows = halves[0].unionByName(halves[1])
    if cursor["poll"]:
        rows = rows.unionByName(spark.read.parquet(f"{folder}/waiting/{cursor['poll']}"))
    group = ["side", "action", "user_id", "changed_at"]
    ranges = cut_in_ranges(rows, [*group, "log_id"], f"{folder}/polled/{poll}")

    half = F.struct("log_id", *TEXTS)
    updates = with_number(ranges.where(F.col("action") == "UPDATE"), group, ["log_id"], "k").select(
        "action", "user_id", "changed_at", "k", "side", half.alias("half"))
    singles = ranges.where(F.col("action") != "UPDATE").select(
        "action", "user_id", "changed_at", F.col("log_id").alias("k"), "side", half.alias("half"))
    paired = stage(
        updates.unionByName(singles).groupBy("action", "user_id", "changed_at", "k").agg(
            *[F.max(F.when(F.col("side") == side, F.col("half"))).alias(side) for side in ("before", "after")]),
        f"{folder}/paired/{poll}",
    )
    waits = (F.col("action") == "UPDATE") & (F.col("before").isNull() | F.col("after").isNull()) & F.lit(not closing)
    waiting = [
        paired.where(waits & F.col(side).isNotNull()).select(
            F.lit(side).alias("side"), f"{side}.log_id", "action", "user_id", *[f"{side}.{f}" for f in TEXTS], "changed_at")
        for side in ("before", "after")
    ]
    waiting[0].unionByName(waiting[1]).write.mode("overwrite").parquet(f"{folder}/waiting/{poll}")

    op = F.when(F.col("action") == "INSERT", "c").when(F.col("action") == "DELETE", "d").otherwise("u")
    events = VersionedTable(spark, f"{folder}/events")
    written = events.append(paired.where(~waits).select(
        op.alias("op"), "user_id", "changed_at",
        *[F.col(f"{side}.log_id").alias(f"{side}_log_id") for side in ("before", "after")],
        *[F.col(f"{side}.{f}").alias(f"{side}_{f}") for side in ("before", "after") for f in TEXTS],
    ), number=poll)
    options = {"ignoreNullFields": "false"}
    write_messages(
        spark.read.parquet(written).select(F.to_json(F.struct("user_id"), options).alias("key"),
                                           F.to_json(F.struct("*"), options).alias("value")),
        MessageSource(path=f"{folder}/topic"), number=poll)
    newest = {side: cdc.open_gaps(ranges.where(F.col("side") == side), *cursor[side]) for side in ("before", "after")}
    write_small_text(spark, f"{folder}/cursor.json", json.dumps({"poll": poll, **newest}))
    return events.read()


def trigger_log_relay_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trigger logs relayed as change events, each logged row in exactly one of them."""
    before, after = (read_table(spark, data_dir, f"user_log_{side}") for side in ("before", "after"))
    return relay_polled(spark, before, after, new_run_dir(spark, "trigger_log_relay_exact"), closing=True)


TRIGGER_LOG_RELAY_EXACT_SQL = """
WITH b AS (
  SELECT *, CASE action WHEN 'UPDATE' THEN row_number() OVER (PARTITION BY action, user_id, changed_at ORDER BY log_id) END AS k
  FROM user_log_before WHERE action IN ('UPDATE', 'DELETE')
), a AS (
  SELECT *, CASE action WHEN 'UPDATE' THEN row_number() OVER (PARTITION BY action, user_id, changed_at ORDER BY log_id) END AS k
  FROM user_log_after WHERE action IN ('UPDATE', 'INSERT')
)
SELECT CASE coalesce(b.action, a.action) WHEN 'UPDATE' THEN 'u' WHEN 'INSERT' THEN 'c' ELSE 'd' END,
       coalesce(b.user_id, a.user_id), coalesce(b.changed_at, a.changed_at), b.log_id, a.log_id,
       b.login, b.gravatar_id, b.avatar_url, b.url, a.login, a.gravatar_id, a.avatar_url, a.url
FROM b FULL JOIN a ON coalesce(b.user_id, -1) = coalesce(a.user_id, -1) AND b.changed_at = a.changed_at AND b.k = a.k
"""
