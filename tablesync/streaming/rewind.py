"""Processing a topic again from a moment in time, after a faulty run."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import messages as M
from tablesync.schemas import DEAD_LETTER
from tablesync.sources.messages import MessageSource, read_messages
from tablesync.sources.stores import VersionedTable, path_exists
from tablesync.staging import both
from tablesync.streaming.consumer import topic_stream
from tablesync.streaming.runner import each_batch, run_available, stage_decoded
from tablesync.tables import table_path
from tablesync.workspace import new_run_dir

REPROCESSED = "partition int, offset long, timestamp timestamp, key_text string, value_text string"
#: When the faulty run began.
SINCE = dt.datetime(2026, 3, 11, 10, tzinfo=dt.timezone.utc)


def first_offsets(messages: DataFrame, since: dt.datetime) -> DataFrame:
    """Where each partition is read from: its lowest offset with a timestamp of ``since`` or later, or
    behind its end where there is none. Records after that count whatever their timestamps."""
    late = F.min(F.when(F.col("timestamp") >= F.lit(since), F.col("offset")))
    return messages.groupBy("partition").agg(F.coalesce(late, F.max("offset") + 1).alias("first"))


def rewound_stream(spark: SparkSession, source: MessageSource, topic: str, since: dt.datetime, run_dir: str) -> DataFrame:
    """The topic as a stream from ``since`` on. Kafka finds the offsets itself. For landed messages they
    are written to ``run_dir`` once, so that a restart doesn't rewind again; partitions that appear
    later are read from their beginning."""
    if source.fmt == "kafka":
        options = {k: v for k, v in source.options.items() if k != "startingOffsets"}
        start = {"startingTimestamp": str(int(since.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
        return topic_stream(spark, replace(source, options=options | start), topic)
    path = f"{run_dir}/first_offsets"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        first_offsets(read_messages(spark, source).where(F.col("topic") == topic), since).write.mode("overwrite").parquet(path)
    first = F.broadcast(spark.read.schema("partition int, first long").parquet(path))  # one row for each partition of the topic
    stream = topic_stream(spark, source, topic).join(first, "partition", "left")
    return stream.where(F.col("first").isNull() | (F.col("offset") >= F.col("first"))).drop("first")


def run_reprocessing(spark: SparkSession, source: MessageSource, topic: str, since: dt.datetime, run_dir: str) -> DataFrame:
    """Decode every record of the topic since a moment, each once: good ones to ``run_dir/messages``, which
    is returned, others to ``run_dir/dead_letters``. Started again, it goes on from its progress."""
    good = VersionedTable(spark, f"{run_dir}/messages", REPROCESSED)
    dead = VersionedTable(spark, f"{run_dir}/dead_letters", DEAD_LETTER)

    def write_batch(batch: DataFrame, number: int) -> None:
        batch = stage_decoded(batch, run_dir)
        both(lambda: good.append(batch.where("not bad").select("partition", "offset", "timestamp", "key_text", "value_text"), number=number + 1),
             lambda: dead.append(M.dead_letters(batch), number=number + 1))

    decoded = M.decode(rewound_stream(spark, source, topic, since, run_dir))
    run_available(each_batch(decoded, write_batch, f"{run_dir}/checkpoint"))
    return good.read()


def reprocess_since(spark: SparkSession, data_dir: str, topic: str = "corehub.appdb.users", since: dt.datetime = SINCE,
                    run_dir: str | None = None) -> DataFrame:
    """The decoded records of a topic since a moment, processed again as a stream."""
    source = MessageSource(path=table_path(data_dir, "broker_messages"))
    return run_reprocessing(spark, source, topic, since, run_dir or new_run_dir(spark, "reprocess_since"))
