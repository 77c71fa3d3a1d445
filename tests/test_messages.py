"""Message decoding, console lines, dead letters and metrics."""

from __future__ import annotations

import collections
import datetime
import json

import pytest

from tablesync.operators import messages as M
from tablesync.plans import messages as PM
from tablesync.streaming import consumer
from tests.conftest import bag

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"


def _log(spark, values):
    """Made-up records: one per value, offsets 0.., key 'k' except for the last record."""
    ts = datetime.datetime(2026, 3, 2, 0, 0, 0)
    rows = [("t", 0, i, (b"k" if i < len(values) - 1 else None), v, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_decoding_cases(spark):
    values = [b'{"k":1}', None, b"", b"null", b"{}", b"[]", b'""', b"0", b"false", b"{broken", b"\xff", b' {"a": 2} ']
    got = M.decode(_log(spark, values)).select("offset", "value_text", "value_type", "bad").collect()
    assert [tuple(r) for r in sorted(got)] == [
        (0, '{"k":1}', "object", False), (1, None, None, False), (2, None, None, False),
        (3, "null", "null", False), (4, "{}", "object", False), (5, "[]", "array", False),
        (6, '""', "string", False), (7, "0", "number", False), (8, "false", "boolean", False),
        (9, None, None, True), (10, None, None, True), (11, ' {"a": 2} ', "object", False),
    ]


def test_log_lines_follow_truthiness(spark):
    values = [b'{"k":1}', b"null", b"{}", b"[]", b'""', b"0", b"0.0", b"false", b"[0]", b'"x"', b"{bad", b"7"]
    lines = M.log_lines(M.decode(_log(spark, values))).collect()
    by_offset = collections.defaultdict(list)
    for r in lines:
        by_offset[r.offset].append((r.line_no, r.text))
    assert 10 not in by_offset
    with_value = {o for o, ls in by_offset.items() if any(n == 2 for n, _ in ls)}
    assert with_value == {0, 8, 9, 11}
    assert by_offset[0][0] == (1, "Message received - Topic: t, Partition: 0, Offset: 0, Key: k")
    assert (1, "Message received - Topic: t, Partition: 0, Offset: 11, Key: None") in by_offset[11]
    assert (2, 'Message value: {"k":1}') in by_offset[0]


def test_dead_letter_reasons(spark):
    rows = [
        ("t", 0, 0, b"\xfe", b"{}", None, 0),
        ("t", 0, 1, b"k", b"\xff\xfe", None, 0),
        ("t", 0, 2, b"k", b"{nope", None, 0),
        ("t", 0, 3, None, None, None, 0),
    ]
    got = M.dead_letters(M.decode(spark.createDataFrame(rows, SCHEMA))).select("offset", "reason").collect()
    assert bag(got) == bag([(0, "key_not_utf8"), (1, "value_not_utf8"), (2, "value_not_json")])


def test_envelope_parsing(spark):
    values = [
        b'{"before":null,"after":{"user_id":5},"source":{"db":"appdb","table":"users","ts_ms":10},"op":"c","ts_ms":12}',
        b'{"schema":{},"payload":{"before":{"user_id":5},"after":null,"source":{"db":"appdb"},"op":"d","ts_ms":13}}',
        b'{"op":null}',
        b'{"after":{"user_id":"5"}}',
        None,
        b"[1]",
    ]
    got = M.envelope_fields(M.decode(_log(spark, values))).select(
        "offset", "op", "before_user_id", "after_user_id", "db", "table_name", "source_ts_ms", "ts_ms").collect()
    assert bag(got) == bag([
        (0, "c", None, 5, "appdb", "users", 10, 12),
        (1, "d", 5, None, "appdb", "", None, 13),
        (2, None, None, None, None, "", None, None),
    ])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_log_sink_matches_python(spark, data_root, folder):
    """Brute force: the console lines computed record by record with Python's json module."""
    raw = spark.read.parquet(f"{data_root}/{folder}/broker_messages.parquet").collect()
    decoded = {(r.topic, r.partition, r.offset): r for r in PM.decode_messages(spark, f"{data_root}/{folder}").collect()}
    expected = []
    for r in raw:
        d = decoded[(r.topic, r.partition, r.offset)]
        if d.bad:
            continue
        key = d.key_text if d.key_text is not None else "None"
        expected.append((r.topic, r.partition, r.offset, 1,
                         f"Message received - Topic: {r.topic}, Partition: {r.partition}, Offset: {r.offset}, Key: {key}"))
        if d.value_text is not None and json.loads(d.value_text):
            expected.append((r.topic, r.partition, r.offset, 2, f"Message value: {d.value_text}"))
    got = consumer.stream_log_sink(spark, f"{data_root}/{folder}").collect()
    assert bag(got) == bag(expected)


def test_counts_per_minute_match_batch(spark, data_root):
    folder = f"{data_root}/odd"
    streamed = consumer.message_counts_per_minute(spark, folder).collect()
    batch = M.counts_per_window(PM.decoded_log(spark, folder)).collect()
    assert bag(streamed) == bag(batch)
    assert sum(r.n_messages for r in streamed) == spark.read.parquet(f"{folder}/broker_messages.parquet").count()


def _python_decode(r):
    """Brute-force decoding of one record with Python's strict json module."""

    def strict(t):
        def pairs(p):
            if len({k for k, _ in p}) != len(p):
                raise ValueError("repeated name")
            return dict(p)

        def no_constants(x):
            raise ValueError(x)

        return json.loads(t, object_pairs_hook=pairs, parse_constant=no_constants)

    key, value = r.key, r.value
    key_text = reason = None
    if key:
        try:
            key_text = bytes(key).decode("utf-8")
        except UnicodeDecodeError:
            reason = "key_not_utf8"
    decoded = None
    if value:
        try:
            text = bytes(value).decode("utf-8")
            try:
                if text.strip(" \t\n\r") != text.strip():
                    raise ValueError("space")
                decoded = (text, strict(text))
            except ValueError:
                reason = reason or "value_not_json"
        except UnicodeDecodeError:
            reason = reason or "value_not_utf8"
    return key_text, decoded, reason


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_envelopes_and_dead_letters_match_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{path}/broker_messages.parquet").collect()
    envelopes, dead, parsed = [], [], []
    for r in raw:
        key_text, decoded, reason = _python_decode(r)
        millis = int(r.timestamp.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000 // 1) if r.timestamp else None
        envelopes.append((r.topic, r.partition, r.offset, key_text, decoded[0] if decoded else None, millis))
        if reason:
            dead.append((r.topic, r.partition, r.offset, reason))
        if r.topic.startswith("corehub.") and decoded and isinstance(decoded[1], dict):
            env = decoded[1].get("payload") if isinstance(decoded[1].get("payload"), dict) else decoded[1]
            if "op" in env:
                def as_int(v):
                    return v if isinstance(v, int) and not isinstance(v, bool) else None

                def sub(o, k):
                    return o.get(k) if isinstance(o, dict) else None

                source = sub(env, "source")
                table = sub(source, "table")
                parsed.append((r.topic, r.partition, r.offset, env["op"] if isinstance(env["op"], str) else None,
                               as_int(sub(sub(env, "before"), "user_id")), as_int(sub(sub(env, "after"), "user_id")),
                               sub(source, "db"), table if isinstance(table, str) else "",
                               as_int(sub(source, "ts_ms")), as_int(env.get("ts_ms"))))
    assert bag(PM.message_envelope(spark, path).collect()) == bag(envelopes)
    assert bag(PM.isolate_bad_messages(spark, path).select("topic", "partition", "offset", "reason").collect()) == bag(dead)
    assert bag(PM.cdc_parse(spark, path).collect()) == bag(parsed)


def test_write_messages_to_a_folder(spark):
    import tempfile

    from tablesync.sources.messages import MessageSource, write_messages

    folder = tempfile.mkdtemp(prefix="tablesync-publish-")
    msgs = spark.createDataFrame([('{"user_id": 1}', '{"op": "c"}')], "key string, value string")
    write_messages(msgs, MessageSource(path=f"{folder}/topic", fmt="json"))
    write_messages(msgs, MessageSource(path=f"{folder}/topic", fmt="json"))
    assert spark.read.json(f"{folder}/topic").count() == 2


def test_kafka_source_options():
    from tablesync.sources.messages import MessageSource

    src = MessageSource.kafka("broker:9092", "corehub.appdb.users", max_offsets_per_trigger=10_000)
    assert src.fmt == "kafka"
    assert src.options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "corehub.appdb.users",
                           "startingOffsets": "earliest", "maxOffsetsPerTrigger": "10000"}


def test_replayed_dead_letters_match_python(spark, sf_odd):
    def expected(r):
        def text(raw):
            return raw.decode("utf-8") if raw else None

        kind = reason = None
        try:
            value = text(r.value)
            if value is not None:
                found = json.loads(value, parse_constant=lambda x: int(x), parse_int=lambda x: 0)
                kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(found), "number")
        except UnicodeDecodeError:
            reason = "value_not_utf8"
        except ValueError:
            reason = "value_not_json"
        try:
            text(r.key)
        except UnicodeDecodeError:
            reason = "key_not_utf8"
        return r.topic, r.partition, r.offset, reason is None, kind, reason

    letters = spark.read.parquet(f"{sf_odd}/dead_letters.parquet").collect()
    got = PM.dead_letter_replay(spark, sf_odd).collect()
    assert bag(got) == bag({expected(r) for r in letters})
    assert {r.recovered for r in got} == {True, False}
