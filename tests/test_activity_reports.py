"""Events with their user's details, daily totals, the fields of raw events, and reading a topic again."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tablesync.functions.json_paths import event_fields
from tablesync.plans import activity, messages
from tablesync.sources.messages import MessageSource
from tablesync.streaming import daily_totals, rewind
from tablesync.tables import read_table
from tests.conftest import bag, duck_over


def walk(value, path=""):
    """(path, type) of the values inside one; objects are lists of pairs wrapped in a tuple."""
    inner = [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    if isinstance(value, tuple):
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value]
    for at, v in inner:
        kind = {tuple: "object", list: "array", str: "string", bool: "boolean", type(None): "null", float: "number", int: "integer"}[type(v)]
        yield at, "number" if kind == "integer" and not -(2**63) <= v < 2**63 else kind
        yield from walk(v, at)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_report_counts_like_a_json_parser(spark, data_root, folder):
    def refuse(word):
        raise ValueError(word)

    expected = collections.Counter()
    for (line,) in duck_over(f"{data_root}/{folder}").sql("SELECT line FROM activity_lines").fetchall():
        try:
            value = json.loads(line, object_pairs_hook=tuple, parse_constant=refuse)
        except ValueError:
            continue
        for event in value if isinstance(value, list) else [value]:
            if isinstance(event, tuple):
                expected.update(set(walk(event)))
    report = activity.event_shape_report(spark, f"{data_root}/{folder}").collect()
    assert {(r.path, r.json_type): r.n_events for r in report} == dict(expected)
    declared = {r.path: r.declared_type for r in report}
    assert (declared["actor"], declared["actor.id"], declared["repo.name"], declared["type"]) == ("object", "integer", "string", None)
    assert all(r.first_seen <= r.last_seen for r in report)


def test_fields_of_unusual_events():
    # Made-up lines: repeated names, escapes, an event among other elements, and deep nesting.
    assert list(event_fields('{"a": 1, "a": "x", "\\u0062": [{"c": 1.0}, []], "": {"": null}}')) == [
        {("a", "integer"), ("a", "string"), ("b", "array"), ("b[]", "object"), ("b[].c", "number"), ("b[]", "array"), ("", "object"), (".", "null")}
    ]
    assert list(event_fields('[{"a": true}, 5, [{"b": 1}], {}, "{", {"n": 9223372036854775808}]')) == [{("a", "boolean")}, set(), {("n", "number")}]
    assert list(event_fields("7")) == list(event_fields("[]")) == []
    assert len(next(event_fields('{"a":' * 3000 + "1" + "}" * 3000))) == 3000


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_details_follow_the_sequence_and_not_the_commit_time(spark, tmp_path, partitions):
    """All users here are made up. The change with sequence 3 was committed before that with 2."""
    image = "struct<user_id:long,login:string,gravatar_id:string,avatar_url:string,url:string>"
    changes = [(1, "c", None, (1, "a", "", "", None), (10,)), (2, "u", None, (1, "b", "", "", None), (40,)), (3, "u", None, (1, "c", "", "", None), (30,)),
               (4, "d", (1, "c", "", "", None), None, (50,)), (5, "c", None, (1, "e", "", "", None), (60,)), (6, "u", None, (1, "f", "", "", None), (None,))]
    feed = spark.createDataFrame(changes, f"change_seq long, op string, before {image}, after {image}, source struct<ts_ms: long>")
    events = spark.createDataFrame([(ms, 1) for ms in range(5, 75, 10)] + [(10, 1), (10, 2), (10, None)], "event_id long, user_id long")
    events = events.withColumn("created_at", F.timestamp_millis("event_id"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = activity.with_user_details(events, feed.union(feed), str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r.event_id, r.status, r.login or "") for r in found if r.user_id == 1) == [
        (5, "unknown", ""), (10, "known", "a"), (15, "known", "a"), (25, "known", "a"), (35, "known", "c"), (45, "known", "c"), (55, "deleted", ""), (65, "known", "e")]
    assert [r.status for r in found if r.user_id != 1] == ["unknown"] * 2


def test_totals_don_t_depend_on_how_files_land(spark, sf_odd, tmp_path):
    events = read_table(spark, sf_odd, "activity_events")
    expected = bag(duck_over(sf_odd).sql(daily_totals.DAILY_REPO_ACTIVITY_SQL).fetchall())
    landed, totals = f"{tmp_path}/landed", f"{tmp_path}/totals"
    part = F.crc32(F.col("source_file").cast("binary")) % 3
    for number in (2, 0, 0, 1):  # one part lands twice
        events.where(part == number).coalesce(1).write.mode("append").parquet(landed)
        daily_totals.add_landed_files(spark, landed, totals, max_files_per_trigger=1)
    assert bag(daily_totals.daily_totals(spark, totals).collect()) == expected
    batches = len(os.listdir(f"{totals}/added"))
    daily_totals.add_landed_files(spark, landed, totals)
    assert len(os.listdir(f"{totals}/added")) == batches  # nothing is read again


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_topic_is_read_again_from_the_first_late_record(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    log = duck_over(data).sql("""SELECT partition, "offset", timestamp FROM broker_messages WHERE topic = 'corehub.appdb.users'""").fetchall()
    first = {}
    for partition, offset, at in log:
        if at >= rewind.SINCE:
            first[partition] = min(offset, first.get(partition, offset))
    texts = {(r.partition, r.offset): r for r in messages.decode_messages(spark, data).where("topic = 'corehub.appdb.users' and not bad").collect()}
    expected = [(p, o, at, texts[p, o].key_text, texts[p, o].value_text) for p, o, at in log if o >= first.get(p, o + 1) and (p, o) in texts]
    assert bag(rewind.reprocess_since(spark, data).collect()) == bag(expected) and expected


def test_a_restart_does_not_rewind_again(spark, tmp_path):
    """Made-up messages; partition 1 has none since the moment, and gets one after the stop."""
    def land(rows):
        columns = "partition int, offset long, timestamp timestamp"
        frame = spark.createDataFrame([(p, o, rewind.SINCE + dt.timedelta(hours=h)) for p, o, h in rows], columns)
        frame.selectExpr("'t' topic", "partition", "offset", "cast('k' as binary) key", "cast('1' as binary) value", "timestamp", "0 timestampType").coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")

    source = MessageSource(path=f"{tmp_path}/log")
    land([(0, 1, -2), (0, 2, 0), (0, 3, -1), (1, 1, -1)])
    first = rewind.run_reprocessing(spark, source, "t", rewind.SINCE, f"{tmp_path}/run")
    assert sorted((r.partition, r.offset) for r in first.collect()) == [(0, 2), (0, 3)]
    land([(0, 4, -5), (1, 2, -1), (2, 1, -9)])
    again = rewind.run_reprocessing(spark, source, "t", rewind.SINCE, f"{tmp_path}/run")
    assert sorted((r.partition, r.offset) for r in again.collect()) == [(0, 2), (0, 3), (0, 4), (1, 2), (2, 1)]
