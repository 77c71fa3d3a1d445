"""The message log, read in batch or as a stream.

In production the log is a Kafka topic and the source is Spark's ``kafka`` format; landed message
tables with the same columns (topic, partition, offset, key, value, timestamp, timestampType) are
read with a file source. Both give the same DataFrame, so every message operator runs on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.schemas import MESSAGE
from tablesync.sources.stores import is_file


@dataclass
class MessageSource:
    """Where messages come from: ``fmt`` is ``kafka`` or a file format such as ``parquet``."""

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
              max_offsets_per_trigger: int | None = None) -> "MessageSource":
        """A Kafka topic from its earliest offset; ``max_offsets_per_trigger`` bounds the size of
        a micro-batch so a backlog is worked off in steady batches."""
        options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": starting_offsets,
        }
        if max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return MessageSource(fmt="kafka", options=options)


def _file_stream_path(spark: SparkSession, path: str) -> str:
    # A file stream source wants a folder or a glob; a single landed file becomes a glob
    # that matches exactly that file.
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """All messages currently in the log, as a batch DataFrame."""
    if source.fmt == "kafka":
        return spark.read.format("kafka").options(**source.options).load()
    return spark.read.format(source.fmt).options(**source.options).load(source.path)


def stream_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """The log as a streaming DataFrame, from the earliest record on."""
    if source.fmt == "kafka":
        return spark.readStream.format("kafka").options(**source.options).load()
    reader = spark.readStream.format(source.fmt).schema(MESSAGE).options(**source.options)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.load(_file_stream_path(spark, source.path))


def stream_table(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Any landed table folder (or single file) as a file stream with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_file_stream_path(spark, path))


def write_messages(messages: DataFrame, target: MessageSource, topic: str | None = None, number: int | None = None) -> None:
    """Publish ``key`` / ``value`` messages: to a Kafka topic, or as files of a message folder.

    In a folder, messages with a ``number`` are one publication: publishing it again, after a failure,
    replaces what was there, so its messages are in the topic once. Kafka has no such thing: there a
    repeated publication is in the topic twice."""
    if target.fmt == "kafka":
        out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        writer = out.write.format("kafka").options(**{k: v for k, v in target.options.items()
                                                     if k.startswith("kafka.")})
        writer.option("topic", topic or target.options.get("subscribe")).save()
    elif number is None:
        messages.write.mode("append").format(target.fmt).save(target.path)
    else:
        messages.write.mode("overwrite").format(target.fmt).save(f"{target.path}/publication={number}")
