"""Message decoding and the consumer's outputs: envelopes, log lines, dead letters, metrics.

Keys decode as UTF-8 text and values as UTF-8 JSON. Null or zero-length bytes are simply absent
(a tombstone is a valid message, not an error); bytes that are present but cannot be decoded mark
the record ``bad``, and bad records go to a dead-letter output instead of stopping the consumer.
All of it is column expressions, so the same code runs in batch and in Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.json import as_integer, as_string, is_strict_json, is_truthy, json_type, read_fields

KEY = ["topic", "partition", "offset"]


def _text(raw: Column) -> tuple[Column, Column, Column]:
    """(present, valid UTF-8, decoded text) for a binary column."""
    present = raw.isNotNull() & (F.length(raw) > 0)
    as_text = raw.cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(as_text), F.lit(False))
    return present, utf8, F.when(present & utf8, as_text)


def decode(messages: DataFrame) -> DataFrame:
    """Add key_text, value_text, value_type and bad."""
    key_present, key_utf8, key_text = _text(F.col("key"))
    val_present, val_utf8, val_text = _text(F.col("value"))
    val_json = F.coalesce(is_strict_json(val_text), F.lit(False))
    value_text = F.when(val_json, val_text)
    bad = (key_present & ~key_utf8) | (val_present & ~(val_utf8 & val_json))
    reason = (
        F.when(key_present & ~key_utf8, "key_not_utf8")
        .when(val_present & ~val_utf8, "value_not_utf8")
        .when(val_present & ~val_json, "value_not_json")
    )
    out = messages.select(
        "*",
        key_text.alias("key_text"),
        value_text.alias("value_text"),
        bad.alias("bad"),
        reason.alias("_reason"),
    )
    return out.withColumn("value_type", json_type("value_text"))


def decoded_columns(decoded: DataFrame) -> DataFrame:
    return decoded.select(*KEY, "key_text", "value_text", "value_type", "bad")


def envelope(decoded: DataFrame) -> DataFrame:
    """Topic, partition, offset, decoded key and value, and the timestamp in epoch milliseconds."""
    return decoded.select(
        *KEY,
        F.col("key_text").alias("key"),
        F.col("value_text").alias("value"),
        F.unix_millis(F.col("timestamp")).alias("timestamp_ms"),
    )


def log_lines(decoded: DataFrame, with_topic: bool = True) -> DataFrame:
    """Console lines: a header per good record, and a value line when the value is truthy."""
    header = F.format_string(
        "Message received - Topic: %s, Partition: %d, Offset: %d, Key: %s",
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.coalesce(F.col("key_text"), F.lit("None")),
    )
    value_line = F.when(is_truthy("value_text"), F.concat(F.lit("Message value: "), F.col("value_text")))
    lines = F.array_compact(
        F.array(
            F.struct(F.lit(1).alias("line_no"), header.alias("text")),
            F.when(value_line.isNotNull(), F.struct(F.lit(2).alias("line_no"), value_line.alias("text"))),
        )
    )
    keys = KEY if with_topic else KEY[1:]
    return (
        decoded.where(~F.col("bad"))
        .select(*keys, F.explode(lines).alias("_l"))
        .select(*keys, "_l.line_no", "_l.text")
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Records whose bytes could not be decoded, raw bytes unchanged, with the reason."""
    return decoded.where(F.col("bad")).select(*KEY, "key", "value", F.col("_reason").alias("reason"))


def counts_per_window(decoded: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Records and dead letters per topic and tumbling event-time window."""
    return (
        decoded.groupBy("topic", F.window("timestamp", duration).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.col("bad")).alias("n_bad"),
        )
        .select(
            "topic",
            F.col("w.start").alias("window_start"),
            "n_messages",
            "n_bad",
            (F.col("n_bad") / F.col("n_messages")).cast("double").alias("error_rate"),
        )
    )


def consumer_lag(messages: DataFrame, cutoff) -> DataFrame:
    """Per topic partition: end offset, the offset a consumer that applied everything before
    ``cutoff`` has committed, and how many records lie beyond it.

    Two grouped passes; the second joins a table with one row per topic partition. Only that one is
    broadcast: a broker holds some thousand partitions, however long the log is.
    """
    parts = ["topic", "partition"]
    ends = messages.groupBy(*parts).agg(
        F.max("offset").alias("end_offset"),
        F.max(F.when(F.col("timestamp") < F.lit(cutoff), F.col("offset"))).alias("committed_offset"),
    )
    behind = (
        messages.join(F.broadcast(ends.select(*parts, "committed_offset")), parts)
        .where(F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset")))
        .groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return ends.join(behind, parts, "left").select(
        *parts, "end_offset", "committed_offset", F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag")
    )


def envelope_fields(decoded: DataFrame) -> DataFrame:
    """Change envelopes from change-topic records, bare or wrapped in ``{"payload": ...}``.

    Only objects with an ``op`` member are envelopes; tombstones and other values give nothing.
    """
    image = "struct<user_id: variant>"
    members = (f"op: variant, before: {image}, after: {image}, "
               "source: struct<db: variant, table: variant, ts_ms: variant>, ts_ms: variant")
    env = F.col("_env")
    return (
        _envelopes(decoded, members)
        .where(env["op"].isNotNull())
        .select(
            *KEY,
            as_string(env["op"]).alias("op"),
            as_integer(env["before"]["user_id"]).alias("before_user_id"),
            as_integer(env["after"]["user_id"]).alias("after_user_id"),
            F.try_variant_get(env["source"]["db"], "$", "string").alias("db"),
            F.coalesce(F.try_variant_get(env["source"]["table"], "$", "string"), F.lit("")).alias("table_name"),
            F.try_variant_get(env["source"]["ts_ms"], "$", "bigint").alias("source_ts_ms"),
            F.try_variant_get(env["ts_ms"], "$", "bigint").alias("ts_ms"),
        )
    )


def _envelopes(decoded: DataFrame, members: str) -> DataFrame:
    """The given members of each JSON object, or of its ``payload`` where that is an object, as ``_env``."""
    bare = read_fields("value_text", f"struct<{members}>")
    wrapped = read_fields("value_text", f"struct<payload: struct<{members}>>")["payload"]
    return decoded.where(F.col("value_type") == "object").select(*KEY, F.coalesce(wrapped, bare).alias("_env"))


def change_envelopes(decoded: DataFrame, envelope_schema) -> DataFrame:
    """Full change envelopes (before, after, source, op, ts_ms) parsed with a declared schema from
    decoded change-topic records, bare or wrapped in ``{"payload": ...}``; records that are not
    JSON objects with an ``op`` member give nothing."""
    members = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in envelope_schema if f.name != "op")
    env = F.col("_env")
    return _envelopes(decoded, f"{members}, op: variant").where(env["op"].isNotNull()).select(
        *KEY,
        *[(F.try_variant_get(env["op"], "$", "string") if f.name == "op" else env[f.name]).alias(f.name)
          for f in envelope_schema],
    )
