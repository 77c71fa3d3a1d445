"""The message consumer as Structured Streaming jobs.

The consumer subscribes to the log from the earliest record, decodes each record, prints its
header and value lines to a log sink, sets undecodable records aside as dead letters and carries
on. Progress lives in the query's checkpoint, so a restart resumes after the last committed batch:
every record is processed exactly once across stops. Outputs that a batch writes to more than one
table go through ``foreachBatch`` and are written as segments named by batch id, so a replayed
batch overwrites its own earlier attempt instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.json import as_string, read_fields
from tablesync.operators import messages as M
from tablesync.staging import both
from tablesync.schemas import ACTIVITY_EVENT, DEAD_LETTER, LANDED_USER, LOG_LINE, NEWEST_USER, USER_FIELDS, WINDOW_COUNTS
from tablesync.sources.json_lines import text_field
from tablesync.sources.messages import MessageSource, stream_messages
from tablesync.sources.stores import VersionedTable
from tablesync.streaming.runner import each_batch, run_available, stage_decoded, to_files
from tablesync.tables import read_table, table_path
from tablesync.workspace import new_run_dir


def _log(data_dir: str) -> MessageSource:
    return MessageSource(path=table_path(data_dir, "broker_messages"))


def topic_stream(spark: SparkSession, source: MessageSource, topic: str | None = None) -> DataFrame:
    """The log as a stream from the earliest record, optionally one topic only (exact name)."""
    stream = stream_messages(spark, source)
    return stream.where(F.col("topic") == F.lit(topic)) if topic is not None else stream


# ---------------------------------------------------------------------------------------------
# Reusable consumers
# ---------------------------------------------------------------------------------------------


def run_decoder(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str) -> None:
    """Decode every available record of ``source`` into ``out_dir`` (key and value text, type,
    bad flag), resuming from ``checkpoint``."""
    decoded = M.decoded_columns(M.decode(topic_stream(spark, source)))
    run_available(to_files(decoded, out_dir, checkpoint))


def run_console_consumer(spark: SparkSession, source: MessageSource, topic: str | None, run_dir: str) -> None:
    """The consumer job: log lines of good records to ``run_dir/log``, dead letters to
    ``run_dir/dead_letters``, progress in ``run_dir/checkpoint``."""
    lines_t = VersionedTable(spark, f"{run_dir}/log", LOG_LINE)
    dead_t = VersionedTable(spark, f"{run_dir}/dead_letters", DEAD_LETTER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage_decoded(batch, run_dir)
        both(lambda: lines_t.append(M.log_lines(batch), number=batch_id + 1),
             lambda: dead_t.append(M.dead_letters(batch), number=batch_id + 1))

    decoded = M.decode(topic_stream(spark, source, topic))
    run_available(each_batch(decoded, write_batch, f"{run_dir}/checkpoint"))


def activity_users(decoded: DataFrame) -> DataFrame:
    """User rows of decoded activity events: one per record that holds an object, with its text."""
    event, text = read_fields("value_text", ACTIVITY_EVENT.simpleString()), F.col("value_text")
    return decoded.where(F.col("value_type") == "object").select(
        "partition",
        "offset",
        event["actor"]["id"].cast("string").alias("user_id"),
        *[text_field(event, text, "actor", f).alias(f) for f in USER_FIELDS[1:]],
        "value_text",
    )


def run_activity_ingest(spark: SparkSession, source: MessageSource, run_dir: str,
                        topic: str = "codehub.activity") -> None:
    """Flat user rows of the activity topic into ``run_dir/landing``; dead letters apart."""
    landing_t = VersionedTable(spark, f"{run_dir}/landing", LANDED_USER)
    dead_t = VersionedTable(spark, f"{run_dir}/dead_letters", DEAD_LETTER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage_decoded(batch, run_dir)
        both(lambda: landing_t.append(activity_users(batch).drop("value_text"), number=batch_id + 1),
             lambda: dead_t.append(M.dead_letters(batch), number=batch_id + 1))

    decoded = M.decode(topic_stream(spark, source, topic))
    run_available(each_batch(decoded, write_batch, f"{run_dir}/checkpoint"))


def newest_users(rows: DataFrame) -> DataFrame:
    """Per user the row of the newest event; ``event`` orders events the same in every batch."""
    return rows.groupBy("user_id").agg(F.max(F.struct("event", *USER_FIELDS[1:])).alias("newest")).select("user_id", "newest.*")


def run_live_users(spark: SparkSession, source: MessageSource, run_dir: str, topic: str = "codehub.activity",
                   available_now: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Keep each user's newest details from the activity topic in ``run_dir/users``.

    Records that can't be decoded go to ``dead_letters``, rows without a user_id or login to
    ``rejects``. A micro-batch writes only its own users. With ``available_now`` off the query runs
    until it is stopped; started again on the same folder it resumes.
    """
    users = VersionedTable(spark, f"{run_dir}/users", NEWEST_USER)
    rejects = VersionedTable(spark, f"{run_dir}/rejects")
    dead = VersionedTable(spark, f"{run_dir}/dead_letters", DEAD_LETTER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage_decoded(batch, run_dir)
        event = read_fields("value_text", "struct<created_at: variant, id: variant>")
        rows = activity_users(batch).withColumn("event", F.struct(
            as_string(event["created_at"]).alias("created_at"), as_string(event["id"]).alias("id"), "partition", "offset"))
        reasons = F.array_compact(F.array(
            *[F.when(F.col(f).isNull(), F.lit(f"required:{f}")) for f in ("user_id", "login")]))
        rows = rows.drop("value_text").withColumn("reasons", reasons)
        both(lambda: users.append(newest_users(rows.where(F.size("reasons") == 0)), number=2 * batch_id + 1),
             lambda: rejects.append(rows.where(F.size("reasons") > 0), number=batch_id + 1))
        dead.append(M.dead_letters(batch), number=batch_id + 1)
        # A replayed batch must not rewrite a base that it would read at the same time.
        base = 2 * batch_id + 2
        if (batch_id + 1) % compact_every == 0 and not users.has_base(base):
            users.replace(newest_users(users.read()), number=base)

    decoded = M.decode(topic_stream(spark, source, topic))
    query = each_batch(decoded, write_batch, f"{run_dir}/checkpoint", available_now=available_now)
    if available_now:
        run_available(query)
    return query


def update_documents(documents: DataFrame, users: DataFrame) -> DataFrame:
    """The documents with the users' newest details, and new documents for users without one."""
    d, u = documents.alias("d"), newest_users(users).alias("u")
    found = F.col("u.user_id").isNotNull()
    return d.join(u, F.col("d.user_id") == F.col("u.user_id"), "full").select(
        F.coalesce("u.user_id", "d.user_id").alias("user_id"),
        *[F.when(found, F.col(f"u.{f}")).otherwise(F.col(f"d.{f}")).alias(f) for f in USER_FIELDS[1:]],
        "d.deleted",
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------------


def stream_source(spark: SparkSession, data_dir: str, topic: str = "codehub.activity") -> DataFrame:
    """Every record of one topic, read as a stream from the earliest offset, as stored."""
    run = new_run_dir(spark, "stream_source")
    stream = topic_stream(spark, _log(data_dir), topic).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )
    run_available(to_files(stream, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and value lines of every good record, written by a stream to a log sink."""
    run = new_run_dir(spark, "stream_log_sink")
    lines = M.log_lines(M.decode(topic_stream(spark, _log(data_dir))))
    run_available(to_files(lines, f"{run}/log", f"{run}/checkpoint", fmt="json"))
    return spark.read.schema("topic string, partition int, offset bigint, line_no int, text string").json(f"{run}/log")


def consume_topic(spark: SparkSession, data_dir: str, topic: str = "corehub.appdb.users",
                  run_dir: str | None = None) -> DataFrame:
    """The consumer job over one topic; returns the log lines written. Started again on the same
    ``run_dir`` it resumes from its recorded progress and adds only new records' lines."""
    run = run_dir or new_run_dir(spark, "consume_topic")
    run_console_consumer(spark, _log(data_dir), topic, run)
    return VersionedTable(spark, f"{run}/log", LOG_LINE).read().select("partition", "offset", "line_no", "text")


def ingest_activity_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Flat user rows landed from the activity topic; started again on the same ``run_dir`` it
    resumes from its recorded progress."""
    run = run_dir or new_run_dir(spark, "ingest_activity_stream")
    run_activity_ingest(spark, _log(data_dir), run)
    return VersionedTable(spark, f"{run}/landing", LANDED_USER).read()


def run_window_counts(spark: SparkSession, source: MessageSource, table: VersionedTable, checkpoint: str,
                      duration: str = "1 minute", compact_every: int = 50) -> None:
    """Streaming counts per topic and window. In update mode a micro-batch emits only the windows
    it changed; they are appended with their batch id, and reading keeps each window's newest row."""

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        table.append(updated.withColumn("_batch", F.lit(batch_id).cast("long")), number=2 * (batch_id + 1))
        base = 2 * (batch_id + 1) + 1
        # A replayed batch must not rewrite a base that it would read at the same time.
        if compact_every and (batch_id + 1) % compact_every == 0 and not table.has_base(base):
            table.replace(latest_windows(table.read()).withColumn("_batch", F.lit(batch_id).cast("long")), number=base)

    counts = M.counts_per_window(M.decode(topic_stream(spark, source)), duration)
    run_available(each_batch(counts, write_batch, checkpoint, output_mode="update"))


def latest_windows(rows: DataFrame) -> DataFrame:
    """Each (topic, window) once, with the counts of the newest batch that reported it."""
    cols = [c for c in WINDOW_COUNTS.fieldNames() if c not in ("topic", "window_start")]
    newest = F.max_by(F.struct(*cols), "_batch").alias("_row")
    return rows.groupBy("topic", "window_start").agg(newest).select("topic", "window_start", "_row.*")


def message_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and dead letters per topic and minute, as a streaming aggregation over event-time
    windows. No watermark: a late record still counts in its window."""
    run = new_run_dir(spark, "message_counts_per_minute")
    schema = T.StructType(WINDOW_COUNTS.fields + [T.StructField("_batch", T.LongType())])
    table = VersionedTable(spark, f"{run}/counts", schema)
    run_window_counts(spark, _log(data_dir), table, f"{run}/checkpoint")
    return latest_windows(table.read())


STREAM_SOURCE_SQL = """
SELECT topic, partition, "offset", key, value, timestamp FROM broker_messages WHERE topic = 'codehub.activity'
"""


def live_user_sync(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The document collection with the newest user details from the activity topic."""
    run = run_dir or new_run_dir(spark, "live_user_sync")
    run_live_users(spark, _log(data_dir), run)
    users = VersionedTable(spark, f"{run}/users", NEWEST_USER).read()
    return update_documents(read_table(spark, data_dir, "doc_users"), users)
