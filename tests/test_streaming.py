"""Streaming jobs: exactly-once across a restart, and the same results as the batch jobs."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesync.operators import cdc
from tablesync.operators import messages as M
from tablesync.plans import messages as PM
from tablesync.sources.messages import MessageSource
from tablesync.sources.stores import VersionedTable
from tablesync.streaming import cdc_sync, consumer, rewind
from tablesync.tables import read_table
from tests.conftest import bag

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"


def test_decoder_resumes_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="tablesync-resume-")
    ts = datetime.datetime(2026, 3, 2)
    # Made-up records, landed in two parts as a broker would deliver them.
    first = [("t", 0, i, None, f'{{"n":{i}}}'.encode(), ts, 0) for i in range(5)]
    rest = [("t", 0, i, None, b"{bad" if i == 7 else f'{{"n":{i}}}'.encode(), ts, 0) for i in range(5, 9)]
    source = MessageSource(path=f"{root}/topic", options={"recursiveFileLookup": "true"})
    spark.createDataFrame(first, SCHEMA).write.parquet(f"{root}/topic/part=1")
    consumer.run_decoder(spark, source, f"{root}/out", f"{root}/checkpoint")
    assert spark.read.parquet(f"{root}/out").count() == 5
    spark.createDataFrame(rest, SCHEMA).write.parquet(f"{root}/topic/part=2")
    consumer.run_decoder(spark, source, f"{root}/out", f"{root}/checkpoint")
    consumer.run_decoder(spark, source, f"{root}/out", f"{root}/checkpoint")
    out = spark.read.parquet(f"{root}/out")
    assert sorted(r.offset for r in out.collect()) == list(range(9))
    assert out.where("bad").count() == 1


def test_replica_sync_across_restart_equals_batch(spark, sf_small):
    root = tempfile.mkdtemp(prefix="tablesync-sync-")
    changes = read_table(spark, sf_small, "user_changes")
    cut = changes.agg(F.percentile_approx("ts_ms", 0.5)).first()[0]
    changes.where(F.col("ts_ms") <= cut).write.parquet(f"{root}/changes/part=1")
    state = VersionedTable(spark, f"{root}/state", cdc.STATE_SCHEMA)
    schema = changes.schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/changes")
        cdc_sync.run_replica_sync(spark, stream, state, f"{root}/checkpoint", compact_every=2)

    run()
    changes.where(F.col("ts_ms") > cut).write.parquet(f"{root}/changes/part=2")
    run()
    run()
    batch = cdc.soft_view(cdc.apply_changes(cdc.users_feed(changes), cdc_sync.STREAM_OPS))
    assert bag(cdc.soft_view(cdc_sync.replica_state(state)).collect()) == bag(batch.collect())


def test_ingest_matches_batch_decoding(spark, data_root):
    folder = f"{data_root}/odd"
    run = tempfile.mkdtemp(prefix="tablesync-ingest-")
    consumer.ingest_activity_stream(spark, folder, run)
    streamed = consumer.ingest_activity_stream(spark, folder, run)  # a restart adds nothing
    decoded = PM.decoded_log(spark, folder).where(
        (F.col("topic") == "codehub.activity") & (F.col("value_type") == "object"))
    assert streamed.count() == decoded.count()
    assert bag(streamed.select("partition", "offset").collect()) == bag(decoded.select("partition", "offset").collect())


def test_consume_topic_lines_once(spark, data_root):
    folder = f"{data_root}/odd"
    run = tempfile.mkdtemp(prefix="tablesync-consume-")
    consumer.consume_topic(spark, folder, "corehub.appdb.users", run)
    got = consumer.consume_topic(spark, folder, "corehub.appdb.users", run).collect()  # restarted
    expected = M.log_lines(PM.decoded_log(spark, folder).where(F.col("topic") == "corehub.appdb.users"),
                           with_topic=False).collect()
    assert bag(got) == bag(expected)


def test_window_counts_across_batches_keep_latest(spark):
    root = tempfile.mkdtemp(prefix="tablesync-windows-")
    t0 = datetime.datetime(2026, 3, 2, 0, 0, 10)
    # Made-up records; the second part revisits the first part's minute (a late record).
    first = [("a", 0, i, None, b"{}", t0, 0) for i in range(3)]
    rest = [("a", 0, 3, None, b"{bad", t0, 0), ("a", 0, 4, None, b"1", t0 + datetime.timedelta(minutes=1), 0)]
    source = MessageSource(path=f"{root}/topic", options={"recursiveFileLookup": "true"})
    table = VersionedTable(spark, f"{root}/counts")
    spark.createDataFrame(first, SCHEMA).write.parquet(f"{root}/topic/part=1")
    consumer.run_window_counts(spark, source, table, f"{root}/checkpoint")
    spark.createDataFrame(rest, SCHEMA).write.parquet(f"{root}/topic/part=2")
    consumer.run_window_counts(spark, source, table, f"{root}/checkpoint")
    got = consumer.latest_windows(table.read()).select("window_start", "n_messages", "n_bad").collect()
    assert bag(got) == bag([(datetime.datetime(2026, 3, 2, 0, 0), 4, 1), (datetime.datetime(2026, 3, 2, 0, 1), 1, 0)])


def test_stream_sync_restart_adds_nothing(spark, sf_small):
    run = tempfile.mkdtemp(prefix="tablesync-stream-sync-")
    first = cdc_sync.cdc_stream_sync(spark, sf_small, run).collect()
    again = cdc_sync.cdc_stream_sync(spark, sf_small, run).collect()
    assert bag(first) == bag(again)


def test_topic_sync_equals_batch_fold(spark, data_root):
    folder = f"{data_root}/odd"
    streamed = cdc_sync.cdc_topic_sync(spark, folder).collect()
    decoded = PM.decoded_log(spark, folder).where(F.col("topic") == "corehub.appdb.users")
    batch = cdc.soft_view(cdc_sync.topic_sync_state(decoded)).collect()
    assert bag(streamed) == bag(batch) and len(streamed) > 0


def test_topic_sync_orders_by_log_position(spark):
    root = tempfile.mkdtemp(prefix="tablesync-topic-")
    ts = datetime.datetime(2026, 3, 2)

    def env(op, login, pos, wrapped=False):
        after = None if op == "d" else {"user_id": 1, "login": login, "gravatar_id": "", "avatar_url": "a", "url": "u"}
        before = {"user_id": 1, "login": login, "gravatar_id": "", "avatar_url": "a", "url": "u"} if op == "d" else None
        body = {"before": before, "after": after, "op": op, "ts_ms": pos,
                "source": {"db": "appdb", "table": "users", "file": "binlog.000001", "pos": pos}}
        import json

        return json.dumps({"schema": {}, "payload": body} if wrapped else body).encode()

    # Made-up topic: an update redelivered at a later offset after a newer update, a delete, and
    # a corrupted message.
    values = [env("c", "a", 10), env("u", "b", 20), env("u", "c", 30), env("u", "b", 20), env("d", "c", 40, True),
              b'{"op": "u", "after": ']
    rows = [("corehub.appdb.users", 0, i, b'{"user_id": 1}', v, ts, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/broker_messages.parquet")
    run = f"{root}/run"
    got = cdc_sync.cdc_topic_sync(spark, root, run).collect()
    assert [(r.user_id, r.login, r.deleted) for r in got] == [(1, "c", True)]
    from tablesync.schemas import DEAD_LETTER

    dead = VersionedTable(spark, f"{run}/dead_letters", DEAD_LETTER).read()
    assert [(r.offset, r.reason) for r in dead.collect()] == [(5, "value_not_json")]


@pytest.mark.parametrize("job", [consumer.consume_topic, consumer.ingest_activity_stream, consumer.live_user_sync, rewind.reprocess_since])
def test_a_micro_batch_is_not_held_in_memory(spark, sf_small, monkeypatch, job):
    append, cached = VersionedTable.append, []

    def append_and_look(table, rows, number=None):
        path = append(table, rows, number)
        cached.append(len(spark.sparkContext._jsc.getPersistentRDDs()))
        return path

    monkeypatch.setattr(VersionedTable, "append", append_and_look)
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    assert job(spark, sf_small).count() and set(cached) == {before}
