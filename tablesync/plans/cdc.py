"""Batch jobs over the captured changes of the relational users table and its trigger logs.

Each job takes ``(spark, data_dir)`` and reads user_changes, sql_users, doc_users and the two
trigger logs (user_log_before, user_log_after) from ``data_dir``. The users feed is the changes of
``appdb.users``; redelivered copies of a change are identical and share its ``change_seq``.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import cdc
from tablesync.operators.ordered import cut_in_ranges, with_number
from tablesync.staging import stage
from tablesync.schemas import DOC_USERS, USER_FIELDS
from tablesync.sources.messages import MessageSource, write_messages
from tablesync.sources.stores import VersionedTable, read_small_text, write_small_text
from tablesync.tables import read_table, table_path
from tablesync.workspace import new_run_dir

SOFT_OPS = ("c", "u")
HARD_OPS = ("c", "u", "r")

# The users feed as SQL, one row per change, shared by the statements below.
FEED_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY change_seq) AS copy FROM user_changes
  WHERE source.db = 'appdb' AND source."table" = 'users'
) WHERE copy = 1
"""


def _with_feed(body: str) -> str:
    return f"WITH feed AS ({FEED_SQL})\n{body}"


def users_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.users_feed(read_table(spark, data_dir, "user_changes"))


def _state_sql(image_ops: tuple[str, ...], where: str = "TRUE") -> str:
    ops = ", ".join(f"'{o}'" for o in image_ops)
    return f"""
, keyed AS (
  SELECT CASE WHEN op IN ({ops}) THEN after.user_id WHEN op = 'd' THEN before.user_id END AS user_id, *
  FROM feed WHERE {where}
), state AS (
  SELECT user_id,
         arg_max(after, change_seq) FILTER (WHERE op IN ({ops}) AND after IS NOT NULL) AS image,
         max(change_seq) FILTER (WHERE op IN ({ops}) AND after IS NOT NULL) AS image_seq,
         max(change_seq) FILTER (WHERE op = 'd') AS delete_seq
  FROM keyed WHERE user_id IS NOT NULL AND (op IN ({ops}) OR op = 'd') GROUP BY user_id
)
"""


def cdc_apply_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica with sticky soft deletes: latest create/update image, deleted once ever deleted."""
    return cdc.soft_view(cdc.apply_changes(users_feed(spark, data_dir), SOFT_OPS))


CDC_APPLY_SOFT_SQL = _with_feed(_state_sql(SOFT_OPS) + """
SELECT user_id, image.login, image.gravatar_id, image.avatar_url, image.url, delete_seq IS NOT NULL AS deleted
FROM state
""")


def cdc_apply_soft_revive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica with soft deletes that a later re-creation clears."""
    return cdc.soft_view(cdc.apply_changes(users_feed(spark, data_dir), SOFT_OPS), revive=True)


CDC_APPLY_SOFT_REVIVE_SQL = _with_feed(_state_sql(SOFT_OPS) + """
SELECT user_id, image.login, image.gravatar_id, image.avatar_url, image.url,
       delete_seq IS NOT NULL AND (image_seq IS NULL OR delete_seq > image_seq) AS deleted
FROM state
""")


def cdc_apply_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica where deletes remove rows; snapshot reads count as creates."""
    return cdc.hard_view(cdc.apply_changes(users_feed(spark, data_dir), HARD_OPS))


_HARD_SELECT = """
SELECT user_id, image.login, image.gravatar_id, image.avatar_url, image.url FROM state
WHERE image_seq IS NOT NULL AND (delete_seq IS NULL OR image_seq > delete_seq)
"""
CDC_APPLY_HARD_SQL = _with_feed(_state_sql(HARD_OPS) + _HARD_SELECT)


def point_in_time_replay(spark: SparkSession, data_dir: str, cutoff_ms: int = 1773619200000) -> DataFrame:
    """The hard-delete replica as it stood at ``cutoff_ms``: only changes committed by then."""
    feed = users_feed(spark, data_dir).where(F.col("source.ts_ms") <= F.lit(cutoff_ms))
    return cdc.hard_view(cdc.apply_changes(feed, HARD_OPS))


POINT_IN_TIME_REPLAY_SQL = _with_feed(_state_sql(HARD_OPS, "source.ts_ms <= 1773619200000") + _HARD_SELECT)


def cdc_compact_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key the last change of the feed and the number of distinct changes."""
    return cdc.compact(users_feed(spark, data_dir), HARD_OPS)


CDC_COMPACT_BATCH_SQL = _with_feed("""
, keyed AS (
  SELECT CASE WHEN op IN ('c', 'u', 'r') THEN after.user_id WHEN op = 'd' THEN before.user_id END AS user_id, *
  FROM feed
)
SELECT user_id, max(change_seq) AS change_seq, arg_max(op, change_seq) AS op, count(*) AS n_changes
FROM keyed WHERE user_id IS NOT NULL GROUP BY user_id
""")


def cdc_incremental_fold(spark: SparkSession, data_dir: str, n_batches: int = 10, compact_every: int = 5) -> DataFrame:
    """Fold the changes batch by batch (ten equal ranges of capture time) into a stored state. A
    batch writes only the keys it changed; every few batches the state is read back and compacted."""
    changes = read_table(spark, data_dir, "user_changes")
    lo, hi = changes.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    span = max((hi or 0) - (lo or 0), 1)
    batch_no = F.least(F.floor((F.col("ts_ms") - F.lit(lo)) * n_batches / F.lit(span)), F.lit(n_batches - 1))
    run = new_run_dir(spark, "cdc_incremental_fold")
    # Land the feed once, partitioned by batch number, so each batch reads only its partition
    # instead of scanning the whole change table again.
    cdc.users_feed(changes).withColumn("batch", batch_no.cast("int")).write.partitionBy("batch").parquet(
        f"{run}/batches")
    batches = spark.read.parquet(f"{run}/batches")
    state_table = VersionedTable(spark, f"{run}/state", cdc.STATE_SCHEMA)
    write_batch = cdc.append_changed_keys(state_table, compact_every)
    for i in range(n_batches):
        write_batch(cdc.apply_changes(batches.where(F.col("batch") == i), HARD_OPS), i)
    return cdc.fold_view(cdc.fold(state_table.read()))


CDC_INCREMENTAL_FOLD_SQL = _with_feed(_state_sql(HARD_OPS) + """
SELECT user_id, image.login, image.gravatar_id, image.avatar_url, image.url, image_seq, delete_seq FROM state
""")


def sync_documents(docs: DataFrame, state: DataFrame) -> DataFrame:
    """Documents after applying a soft-delete fold ``state``: keys with changes take the latest
    image (or keep their fields when only deleted), deletes set the flag, other documents keep
    every value, and keys without a document become new documents.
    """
    changed = state.select(
        F.col("user_id").cast("string").alias("c_key"),
        F.col("image").alias("c_image"),
        F.col("image_seq").isNotNull().alias("c_has_image"),
        F.col("delete_seq").isNotNull().alias("c_has_delete"),
    )

    def merged_columns(has_change, take_image):
        return [
            F.col("_id"),
            F.coalesce(F.col("user_id"), F.col("c_key")).alias("user_id"),
            *[F.when(take_image, F.col(f"c_image.{f}")).otherwise(F.col(f)).alias(f) for f in USER_FIELDS[1:]],
            F.col("spark_temp"),
            F.when(has_change & F.col("c_has_delete"), F.lit(True))
            .when(has_change, F.coalesce(F.col("deleted"), F.lit(False)))
            .otherwise(F.col("deleted"))
            .alias("deleted"),
        ]

    has_change = F.col("c_key").isNotNull()
    take_image = has_change & F.col("c_has_image")
    joined = docs.join(changed, docs["user_id"] == changed["c_key"], "full")
    return joined.select(*merged_columns(has_change, take_image))


def cdc_batch_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed changes to the existing document replica in one batch and write the
    replica as a new version: changed users upserted, deleted users flagged, the rest untouched."""
    run = new_run_dir(spark, "cdc_batch_sync")
    replica = VersionedTable(spark, f"{run}/doc_users", DOC_USERS, seed=table_path(data_dir, "doc_users"))
    state = stage(cdc.apply_changes(users_feed(spark, data_dir), SOFT_OPS), f"{run}/changes_state")
    replica.replace(sync_documents(replica.read(), state))
    return replica.read().select(*USER_FIELDS, "deleted")


CDC_BATCH_SYNC_SQL = _with_feed(_state_sql(SOFT_OPS) + """
, changed AS (SELECT CAST(user_id AS VARCHAR) AS key, image, image_seq IS NOT NULL AS has_image,
                     delete_seq IS NOT NULL AS has_delete FROM state)
SELECT coalesce(d.user_id, c.key) AS user_id,
       CASE WHEN c.has_image THEN c.image.login ELSE d.login END AS login,
       CASE WHEN c.has_image THEN c.image.gravatar_id ELSE d.gravatar_id END AS gravatar_id,
       CASE WHEN c.has_image THEN c.image.avatar_url ELSE d.avatar_url END AS avatar_url,
       CASE WHEN c.has_image THEN c.image.url ELSE d.url END AS url,
       CASE WHEN c.key IS NULL THEN d.deleted WHEN c.has_delete THEN true ELSE coalesce(d.deleted, false) END AS deleted
FROM doc_users d FULL OUTER JOIN changed c ON d.user_id = c.key
""")


def cdc_op_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change row with the name of its operation."""
    return read_table(spark, data_dir, "user_changes").select("change_seq", "op", cdc.op_label().alias("operation"))


CDC_OP_LABEL_SQL = """
SELECT change_seq, op, CASE op WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                               WHEN 'r' THEN 'READ' ELSE 'UNKNOWN' END AS operation
FROM user_changes
"""


def cdc_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image each change is about, with operation, table and key; empty images skipped."""
    return cdc.row_images(read_table(spark, data_dir, "user_changes"))


CDC_ROW_IMAGE_SQL = """
WITH imgs AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM user_changes)
SELECT change_seq,
       CASE op WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'READ'
               ELSE 'UNKNOWN' END AS operation,
       coalesce(source."table", '') AS table_name,
       coalesce(CAST(image.user_id AS VARCHAR), 'N/A') AS user_id, image.login AS login
FROM imgs
WHERE image IS NOT NULL AND NOT (image.user_id IS NULL AND image.login IS NULL AND image.gravatar_id IS NULL
                                 AND image.avatar_url IS NULL AND image.url IS NULL)
"""


def cdc_to_mutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica mutations: new rows for creates and updates, flagged keys for deletes."""
    return cdc.to_mutations(read_table(spark, data_dir, "user_changes"))


CDC_TO_MUTATION_SQL = """
SELECT change_seq, op, after.user_id, after.login, after.gravatar_id, after.avatar_url, after.url,
       CAST(NULL AS BOOLEAN) AS deleted
FROM user_changes WHERE op IN ('c', 'u') AND after IS NOT NULL
UNION ALL
SELECT change_seq, op, before.user_id, NULL, NULL, NULL, NULL, true
FROM user_changes WHERE op = 'd' AND before IS NOT NULL
"""


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes flattened to their row plus operation, source time and a deleted marker."""
    return cdc.unwrap(read_table(spark, data_dir, "user_changes"))


CDC_UNWRAP_SQL = """
WITH imgs AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM user_changes)
SELECT change_seq, image.user_id, image.login, image.gravatar_id, image.avatar_url, image.url,
       op AS __op, source.ts_ms AS __source_ts_ms, CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted
FROM imgs
"""


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the included database and table, with their topic names."""
    return cdc.route(read_table(spark, data_dir, "user_changes"), ["appdb"], ["appdb.users"])


CDC_ROUTE_SQL = """
SELECT change_seq, source.name || '.' || source.db || '.' || source."table" AS topic
FROM user_changes WHERE source.db = 'appdb' AND source.db || '.' || source."table" = 'appdb.users'
"""


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table's rows as snapshot reads, followed by the captured changes."""
    snap = cdc.snapshot_events(
        read_table(spark, data_dir, "sql_users"),
        {"user_id": "user_id", "login": "login", "gravatar_id": "gravatar_ID", "avatar_url": "avatar_url", "url": "url"},
    )
    changes = cdc.change_rows(cdc.distinct_changes(users_feed(spark, data_dir)))
    return snap.unionByName(changes)


CDC_SNAPSHOT_SQL = _with_feed("""
SELECT CAST(0 AS BIGINT) AS change_seq, 'r' AS op, user_id, login, gravatar_ID AS gravatar_id, avatar_url, url
FROM sql_users
UNION ALL
SELECT change_seq, op,
       CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END,
       CASE WHEN op = 'd' THEN before.login ELSE after.login END,
       CASE WHEN op = 'd' THEN before.gravatar_id ELSE after.gravatar_id END,
       CASE WHEN op = 'd' THEN before.avatar_url ELSE after.avatar_url END,
       CASE WHEN op = 'd' THEN before.url ELSE after.url END
FROM feed
""")


def cdc_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users feed as keyed JSON messages, written to a message folder and read back."""
    messages = cdc.publish_messages(cdc.distinct_changes(users_feed(spark, data_dir)))
    topic = f"{new_run_dir(spark, 'cdc_publish')}/topic/corehub.appdb.users"
    write_messages(messages, MessageSource(path=topic, fmt="json"))
    return spark.read.schema("change_seq bigint, key string, value string").json(topic)


def cdc_split_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed recorded as a before-image log and an after-image log, each its own table."""
    before, after = cdc.split_logs(cdc.distinct_changes(users_feed(spark, data_dir)))
    run = new_run_dir(spark, "cdc_split_logs")
    before_t = VersionedTable(spark, f"{run}/user_log_before")
    after_t = VersionedTable(spark, f"{run}/user_log_after")
    before_t.append(before)
    after_t.append(after)
    return before_t.read().unionByName(after_t.read())


CDC_SPLIT_LOGS_SQL = _with_feed("""
SELECT 'after' AS log, change_seq, CASE WHEN op = 'u' THEN 'UPDATE' ELSE 'INSERT' END AS action,
       after.user_id, after.login, after.gravatar_id, after.avatar_url, after.url
FROM feed WHERE op IN ('c', 'r', 'u') AND after IS NOT NULL
UNION ALL
SELECT 'before', change_seq, CASE WHEN op = 'u' THEN 'UPDATE' ELSE 'DELETE' END,
       before.user_id, before.login, before.gravatar_id, before.avatar_url, before.url
FROM feed WHERE op IN ('u', 'd') AND before IS NOT NULL
""")


def cdc_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered more than once, with their number of copies."""
    return cdc.redelivered(read_table(spark, data_dir, "user_changes"))


CDC_REDELIVERED_SQL = """
SELECT change_seq, count(*) AS n_copies FROM user_changes GROUP BY change_seq HAVING count(*) > 1
"""


def cdc_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of capture latency over the users feed."""
    return cdc.latency_percentiles(users_feed(spark, data_dir))


POLL_CURSOR = (dt.datetime(2026, 3, 15, 12, tzinfo=dt.timezone.utc), 0)


def cdc_poll_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-image log rows past the cursor (2026-03-15 12:00:00 UTC, log_id 0)."""
    ts, log_id = POLL_CURSOR
    return cdc.poll_since(read_table(spark, data_dir, "user_log_after"), "changed_at", "log_id", ts, log_id)


CDC_POLL_SINCE_SQL = """
SELECT * FROM user_log_after
WHERE changed_at > TIMESTAMPTZ '2026-03-15 12:00:00+00'
   OR (changed_at = TIMESTAMPTZ '2026-03-15 12:00:00+00' AND log_id > 0)
"""


def _cursor_store_write(spark: SparkSession, path: str, cursor: dict) -> None:
    write_small_text(spark, f"{path}.json", json.dumps(cursor))


#: Rounds of a drained log that are written at the same time.
ROUNDS_AT_ONCE = 16


def drain_log(spark: SparkSession, log: DataFrame, run_dir: str, batch_size: int = 1000,
              ts_col: str = "changed_at", id_col: str = "log_id") -> DataFrame:
    """Poll ``log`` in rounds of at most ``batch_size`` rows in ``(ts, id)`` order until nothing is
    left. The rows after the stored cursor are ordered and cut into rounds once, so a round reads only
    its own rows. They are written with their round number, then the cursor moves to the last row read
    and is stored; a restarted drain resumes from it. Some rounds are written at the same time, as each
    is a job of one small task, but the cursor passes them one by one, in order. Returns every row up to
    the cursor with its round."""
    out = VersionedTable(spark, f"{run_dir}/rounds", T.StructType([*log.schema.fields, T.StructField("round", T.IntegerType())]))
    cursor_path = f"{run_dir}/cursor"
    stored = read_small_text(spark, f"{cursor_path}.json")
    if stored:
        saved = json.loads(stored)
        round_no, cursor_ts, cursor_id = saved["round"], dt.datetime.fromisoformat(saved[ts_col]), saved[id_col]
    else:
        round_no, cursor_ts, cursor_id = 0, dt.datetime(1, 1, 1), -(2**63)
    left = f"{run_dir}/left-{round_no}"
    after_cursor = cdc.poll_since(log, ts_col, id_col, cursor_ts, cursor_id)
    numbered = with_number(cut_in_ranges(after_cursor, [ts_col, id_col], f"{left}/ordered"), [], [ts_col, id_col], "n")
    rounds = numbered.withColumn("round", (F.lit(round_no) + F.floor((F.col("n") - 1) / batch_size) + 1).cast("int"))
    seen = Observation(f"rounds_{uuid.uuid4().hex}")
    rounds.observe(seen, F.max("round").alias("last")).drop("n", "_range").write.mode("overwrite").partitionBy(
        "round").parquet(f"{left}/rounds")

    def write_round(number: int) -> tuple[int, Row]:
        rows = spark.read.schema(log.schema).parquet(f"{left}/rounds/round={number}").withColumn("round", F.lit(number))
        # The last row read is observed while the round is written: no second pass over it.
        seen = Observation(f"round_{uuid.uuid4().hex}")
        out.append(rows.observe(seen, F.max(F.struct(ts_col, id_col)).alias("last")), number=number)
        return number, seen.get["last"]

    with ThreadPoolExecutor(ROUNDS_AT_ONCE) as pool:
        for round_no, last in pool.map(write_round, range(round_no + 1, (seen.get["last"] or round_no) + 1)):
            _cursor_store_write(spark, cursor_path, {"round": round_no, ts_col: last[0].isoformat(), id_col: last[1]})
    # A drain that failed can have left rounds that the cursor never passed; their rows are polled again.
    return out.read().where(F.col("round") <= round_no)


def cdc_poll_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the after-image log by bounded cursor polls, recording the round that read each row."""
    rows = drain_log(spark, read_table(spark, data_dir, "user_log_after"), new_run_dir(spark, "cdc_poll_rounds"))
    return rows.select("log_id", F.col("round").cast("int").alias("round"), "changed_at")


CDC_POLL_ROUNDS_SQL = """
SELECT log_id, CAST((row_number() OVER (ORDER BY changed_at, log_id) - 1) // 1000 + 1 AS INTEGER) AS round, changed_at
FROM user_log_after
"""


def pair_trigger_logs(before: DataFrame, after: DataFrame, db: str = "appdb", table: str = "users",
                      server: str = "corehub") -> DataFrame:
    """Change envelopes from the trigger logs: INSERT rows become creates, DELETE rows deletes,
    and the k-th UPDATE of a user at one instant in each log pair into one update."""
    fields = USER_FIELDS

    def side(log: DataFrame, name: str) -> DataFrame:
        k = F.row_number().over(Window.partitionBy("user_id", "action", "changed_at").orderBy("log_id"))
        return log.select(
            "user_id", "action", "changed_at", k.alias("k"),
            F.col("log_id").alias(f"{name}_log_id"),
            F.struct(*[F.col(f) for f in fields]).alias(name),
        )

    b, a = side(before, "before").alias("b"), side(after, "after").alias("a")
    on = [F.col("b.user_id").eqNullSafe(F.col("a.user_id")), F.col("b.action") == F.col("a.action"),
          F.col("b.changed_at") == F.col("a.changed_at"), F.col("b.k") == F.col("a.k"),
          F.col("b.action") == "UPDATE"]
    paired = b.join(a, on, "full")
    action = F.coalesce(F.col("b.action"), F.col("a.action"))
    op = F.when(action == "INSERT", "c").when(action == "DELETE", "d").otherwise("u")
    changed_at = F.coalesce(F.col("a.changed_at"), F.col("b.changed_at"))
    source = F.struct(
        F.lit(server).alias("name"), F.lit(db).alias("db"), F.lit(table).alias("table"),
        F.unix_millis(changed_at).alias("ts_ms"),
    )
    return paired.select(
        op.alias("op"),
        F.coalesce(F.col("a.user_id"), F.col("b.user_id")).alias("user_id"),
        changed_at.alias("changed_at"),
        F.col("b.before_log_id").alias("before_log_id"),
        F.col("a.after_log_id").alias("after_log_id"),
        F.col("b.before").alias("before"),
        F.col("a.after").alias("after"),
        source.alias("source"),
    )


def relay_trigger_logs(spark: SparkSession, before_log: DataFrame, after_log: DataFrame, run_dir: str) -> DataFrame:
    """Poll both trigger logs past their stored cursors, pair the rows into change envelopes,
    publish them as keyed JSON messages to the topic folder, then store the new cursors. A second
    run on the same folder publishes only what was logged since. Returns this run's messages."""
    cursors = {}
    for name in ("before", "after"):
        saved = read_small_text(spark, f"{run_dir}/cursor/{name}.json")
        if saved:
            c = json.loads(saved)
            cursors[name] = (dt.datetime.fromisoformat(c["changed_at"]), c["log_id"])
        else:
            cursors[name] = (dt.datetime(1, 1, 1), -(2**63))
    before = stage(cdc.poll_since(before_log, "changed_at", "log_id", *cursors["before"]),
                   f"{run_dir}/polled/before")
    after = stage(cdc.poll_since(after_log, "changed_at", "log_id", *cursors["after"]),
                  f"{run_dir}/polled/after")
    events = pair_trigger_logs(before, after)
    opts = {"ignoreNullFields": "false"}
    messages = events.select(
        "op", "user_id", "changed_at", "before_log_id", "after_log_id",
        F.to_json(F.struct("user_id"), opts).alias("key"),
        F.to_json(F.struct("before", "after", "source", "op",
                           F.col("source.ts_ms").alias("ts_ms")), opts).alias("value"),
    )
    published = stage(messages, f"{run_dir}/published")
    write_messages(published, MessageSource(path=f"{run_dir}/topic/corehub.appdb.users"))
    for name, log in (("before", before), ("after", after)):
        last = log.agg(F.max(F.struct("changed_at", "log_id")).alias("m")).first()["m"]
        if last is not None:
            _cursor_store_write(spark, f"{run_dir}/cursor/{name}", {"changed_at": last[0].isoformat(), "log_id": last[1]})
    return published


def trigger_log_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trigger-based capture: poll the before and after logs since the last cursor, pair them
    into change envelopes and publish them to a topic; returns the published messages."""
    return relay_trigger_logs(
        spark,
        read_table(spark, data_dir, "user_log_before"),
        read_table(spark, data_dir, "user_log_after"),
        new_run_dir(spark, "trigger_log_relay"),
    )


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document replica checked against the state the change feed implies (soft deletes,
    snapshot reads counted as creates), per user id: missing from the replica, extra in it,
    deleted flag differing, fields differing, or the same."""
    state = cdc.soft_view(cdc.apply_changes(users_feed(spark, data_dir), HARD_OPS))
    feed = state.select(F.col("user_id").cast("string").alias("user_id"), *USER_FIELDS[1:], "deleted")
    docs = read_table(spark, data_dir, "doc_users").select(
        "user_id", *USER_FIELDS[1:], F.coalesce("deleted", F.lit(False)).alias("deleted"))
    f, d = feed.alias("f"), docs.alias("d")
    same_fields = F.lit(True)
    for c in USER_FIELDS[1:]:
        same_fields = same_fields & F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}"))
    status = (
        F.when(F.col("d.user_id").isNull(), "missing")
        .when(F.col("f.user_id").isNull(), "extra")
        .when(F.col("f.deleted") != F.col("d.deleted"), "deleted_differs")
        .when(~same_fields, "changed")
        .otherwise("same")
    )
    return f.join(d, F.col("f.user_id") == F.col("d.user_id"), "full").select(
        F.coalesce(F.col("f.user_id"), F.col("d.user_id")).alias("user_id"), status.alias("status")
    )


REPLICA_DRIFT_SQL = _with_feed(_state_sql(HARD_OPS) + """
, f AS (SELECT CAST(user_id AS VARCHAR) AS user_id, image.login AS login, image.gravatar_id AS gravatar_id,
               image.avatar_url AS avatar_url, image.url AS url, delete_seq IS NOT NULL AS deleted FROM state)
SELECT coalesce(f.user_id, d.user_id) AS user_id,
       CASE WHEN d.user_id IS NULL THEN 'missing'
            WHEN f.user_id IS NULL THEN 'extra'
            WHEN f.deleted <> coalesce(d.deleted, false) THEN 'deleted_differs'
            WHEN f.login IS DISTINCT FROM d.login OR f.gravatar_id IS DISTINCT FROM d.gravatar_id
              OR f.avatar_url IS DISTINCT FROM d.avatar_url OR f.url IS DISTINCT FROM d.url THEN 'changed'
            ELSE 'same' END AS status
FROM f FULL OUTER JOIN doc_users d ON f.user_id = d.user_id
""")
