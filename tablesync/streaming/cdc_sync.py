"""Continuous replication: the change feed applied to the document replica as it arrives.

The per-key fold (see ``tablesync.operators.cdc``) runs as a Structured Streaming aggregation:
Spark's state store keeps one fold row per key, so a micro-batch touches only the keys it
changes, and in update mode it emits just those keys' new rows. Each batch appends them to the
replica table as a segment named by its batch id (a replayed batch rewrites its own segment), and
every ``compact_every`` batches the segments are folded into one new base version. Reading the
replica folds the live segments, so a key's newest row wins. The fold is idempotent and
order-free, so redelivered, late or replayed changes leave the replica as it would have been, and
deleted keys stay in the state so a late update cannot revive them. For very many keys, run the
query with Spark's RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import cdc
from tablesync.operators import messages as M
from tablesync.schemas import CHANGE_ENVELOPE, DEAD_LETTER, USER_IMAGE
from tablesync.sources.messages import MessageSource, stream_table
from tablesync.sources.stores import VersionedTable
from tablesync.staging import both
from tablesync.streaming.consumer import topic_stream
from tablesync.streaming.runner import each_batch, run_available
from tablesync.tables import table_path
from tablesync.workspace import new_run_dir

STREAM_OPS = ("c", "u", "r")

_LOG_POSITION = T.StructType([T.StructField("file", T.StringType()), T.StructField("pos", T.LongType())])
TOPIC_STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("image", USER_IMAGE),
        T.StructField("image_seq", _LOG_POSITION),
        T.StructField("delete_seq", _LOG_POSITION),
    ]
)


def run_replica_sync(spark: SparkSession, changes: DataFrame, replica: VersionedTable, checkpoint: str,
                     image_ops=STREAM_OPS, db: str = "appdb", table: str = "users",
                     compact_every: int = 50) -> None:
    """Fold every available change of ``changes`` (a stream) into ``replica``."""

    write_batch = cdc.append_changed_keys(replica, compact_every)

    state = cdc.fold(cdc.to_state(cdc.users_feed(changes, db, table), image_ops))
    run_available(each_batch(state, write_batch, checkpoint, output_mode="update"))


def replica_state(replica: VersionedTable) -> DataFrame:
    """The replica's fold state: the newest row per key across its live segments."""
    return cdc.fold(replica.read())


def topic_sync_state(decoded: DataFrame, image_ops=STREAM_OPS, db: str = "appdb", table: str = "users") -> DataFrame:
    """The fold state of a change topic: envelopes of ``db.table`` ordered by their position in
    the source's log (binlog file, then position), which is commit order and is the same on a
    redelivered copy, so replays and redeliveries fold to the same state."""
    envelopes = M.change_envelopes(decoded, CHANGE_ENVELOPE).withColumn(
        "log_position", F.struct(F.col("source.file"), F.col("source.pos")))
    return cdc.fold(cdc.to_state(cdc.users_feed(envelopes, db, table), image_ops, seq="log_position"))


def run_topic_sync(spark: SparkSession, source: MessageSource, replica: VersionedTable, checkpoint: str,
                   topic: str = "corehub.appdb.users", compact_every: int = 50,
                   dead_letters: VersionedTable | None = None) -> None:
    """Apply a change topic to ``replica`` continuously: decode, parse envelopes, fold in Spark's
    state store, and append each micro-batch's changed keys as a segment. With ``dead_letters``,
    a second query over the same topic (its own checkpoint) sets undecodable records aside; the
    fold is a stateful aggregation, so the raw records need a query of their own."""

    write_batch = cdc.append_changed_keys(replica, compact_every)

    def write_dead(batch: DataFrame, batch_id: int) -> None:
        dead_letters.append(M.dead_letters(batch), number=batch_id + 1)

    def sync() -> None:
        decoded = M.decode(topic_stream(spark, source, topic))
        run_available(each_batch(topic_sync_state(decoded), write_batch, checkpoint, output_mode="update"))

    def set_aside() -> None:
        decoded = M.decode(topic_stream(spark, source, topic)).where(F.col("bad"))
        run_available(each_batch(decoded, write_dead, f"{checkpoint}-dead-letters"))

    if dead_letters is None:
        sync()
    else:
        both(sync, set_aside)


def cdc_topic_sync(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The document replica kept from the change topic of appdb.users read as a stream: soft,
    sticky deletes, snapshot reads counted as creates, changes ordered by log position."""
    run = run_dir or new_run_dir(spark, "cdc_topic_sync")
    replica = VersionedTable(spark, f"{run}/replica_state", TOPIC_STATE_SCHEMA)
    dead = VersionedTable(spark, f"{run}/dead_letters", DEAD_LETTER)
    run_topic_sync(spark, MessageSource(path=table_path(data_dir, "broker_messages")), replica,
                   f"{run}/checkpoint", dead_letters=dead)
    return cdc.soft_view(replica_state(replica))


def change_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(data_dir, "user_changes")
    schema = spark.read.parquet(path).schema
    return stream_table(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def cdc_stream_sync(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The replica after streaming the whole feed: soft, sticky deletes, snapshot reads counted as
    creates. Started again on the same ``run_dir`` it resumes from its recorded progress."""
    run = run_dir or new_run_dir(spark, "cdc_stream_sync")
    state = VersionedTable(spark, f"{run}/replica_state", cdc.STATE_SCHEMA)
    run_replica_sync(spark, change_stream(spark, data_dir), state, f"{run}/checkpoint")
    return cdc.soft_view(replica_state(state))


# The final replica: per key the latest create, update or snapshot image, deleted once ever deleted.
CDC_STREAM_SYNC_SQL = """
WITH feed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_seq) AS copy FROM user_changes
                 WHERE source.db = 'appdb' AND source."table" = 'users') WHERE copy = 1
), keyed AS (
  SELECT CASE WHEN op IN ('c', 'u', 'r') THEN after.user_id WHEN op = 'd' THEN before.user_id END AS user_id, *
  FROM feed
)
SELECT user_id,
       arg_max(after, change_seq) FILTER (WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL).login AS login,
       arg_max(after, change_seq) FILTER (WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL).gravatar_id AS gravatar_id,
       arg_max(after, change_seq) FILTER (WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL).avatar_url AS avatar_url,
       arg_max(after, change_seq) FILTER (WHERE op IN ('c', 'u', 'r') AND after IS NOT NULL).url AS url,
       bool_or(op = 'd') AS deleted
FROM keyed WHERE user_id IS NOT NULL AND op IN ('c', 'u', 'r', 'd') GROUP BY user_id
"""
