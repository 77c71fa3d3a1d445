"""Batch jobs over the landed message log (broker_messages): decoding, envelopes, dead letters,
consumer lag and change-envelope parsing. The same operators run on the live stream in
``tablesync.streaming``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import messages as M
from tablesync.staging import stage
from tablesync.sources.json_lines import spread
from tablesync.sources.messages import MessageSource, read_messages
from tablesync.tables import read_table, table_path
from tablesync.workspace import new_run_dir


def message_log(spark: SparkSession, data_dir: str) -> MessageSource:
    """The landed message log of a data folder as a message source."""
    return MessageSource(path=table_path(data_dir, "broker_messages"))


def decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode(spread(read_messages(spark, message_log(spark, data_dir))))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its key as UTF-8 text, its value as JSON text and type, and a bad flag."""
    return M.decoded_columns(decoded_log(spark, data_dir))


def message_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record projected to topic, partition, offset, key, value and epoch milliseconds."""
    return M.envelope(decoded_log(spark, data_dir))


def isolate_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters with their reason, written to their own table; good records flow on."""
    run = new_run_dir(spark, "isolate_bad_messages")
    decoded = decoded_log(spark, data_dir)
    good = M.decoded_columns(decoded.where(~F.col("bad")))
    good.write.mode("overwrite").parquet(f"{run}/decoded")
    return stage(M.dead_letters(decoded), f"{run}/dead_letters")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier dead letters decoded afresh, once each: recovered ones go on to their own table as
    decoded messages, the others stay dead letters with the reason found now."""
    run = new_run_dir(spark, "dead_letter_replay")
    letters = read_table(spark, data_dir, "dead_letters").drop("reason").dropDuplicates(M.KEY)
    decoded = stage(M.decode(spread(letters)), f"{run}/decoded")
    M.decoded_columns(decoded.where(~F.col("bad"))).write.parquet(f"{run}/recovered")
    M.dead_letters(decoded).write.parquet(f"{run}/dead_letters")
    return decoded.select(*M.KEY, (~F.col("bad")).alias("recovered"), "value_type", F.col("_reason").alias("reason"))


LAG_CUTOFF = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: end offset, committed offset at the cut-off, and records behind."""
    return M.consumer_lag(read_messages(spark, message_log(spark, data_dir)), LAG_CUTOFF)


CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT topic, partition, max("offset") AS end_offset,
         max("offset") FILTER (WHERE timestamp < TIMESTAMPTZ '2026-03-20 00:00:00+00') AS committed_offset
  FROM broker_messages GROUP BY topic, partition
)
SELECT c.topic, c.partition, c.end_offset, c.committed_offset,
       (SELECT count(*) FROM broker_messages m WHERE m.topic = c.topic AND m.partition = c.partition
          AND (c.committed_offset IS NULL OR m."offset" > c.committed_offset)) AS lag
FROM c
"""


def cdc_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change envelopes (bare or payload-wrapped) from the change topics."""
    decoded = decoded_log(spark, data_dir).where(F.col("topic").startswith("corehub."))
    return M.envelope_fields(decoded)
