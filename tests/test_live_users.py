"""The live user sync: the newest event counts, whatever the batches, and the query runs until stopped."""

from __future__ import annotations

import datetime
import json
import time

import pytest

from tablesync.schemas import NEWEST_USER
from tablesync.sources.messages import MessageSource
from tablesync.sources.stores import VersionedTable
from tablesync.streaming import consumer
from tests.conftest import bag

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"
FIELDS = ["login", "gravatar_id", "avatar_url", "url"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_python(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    newest = {}
    for r in spark.read.parquet(f"{folder}/broker_messages.parquet").where("topic = 'codehub.activity'").collect():
        try:
            (r.key or b"").decode("utf-8")
            event = json.loads((r.value or b"").decode("utf-8"), parse_constant=int)
        except ValueError:
            event = None
        actor = event.get("actor") if isinstance(event, dict) else None
        if not isinstance(actor, dict) or type(actor.get("id")) is not int:
            continue
        texts = [v if isinstance(v, str) or v is None else None if isinstance(v, (dict, list)) else json.dumps(v)
                 for v in map(actor.get, FIELDS)]
        order = [(isinstance(v, str), v.encode() if isinstance(v, str) else b"") for v in map(event.get, ("created_at", "id"))]
        if texts[0] is not None:
            user = str(actor["id"])
            newest[user] = max(newest.get(user, ([],)), ([*order, r.partition, r.offset], texts), key=lambda x: x[0])
    expected = {d.user_id: (*[d[f] for f in FIELDS], d.deleted)
                for d in spark.read.parquet(f"{folder}/doc_users.parquet").collect()}
    for user, (_, texts) in newest.items():
        expected[user] = (*texts, expected.get(user, (None,))[-1])
    got = consumer.live_user_sync(spark, folder).collect()
    assert bag(got) == bag((user, *row) for user, row in expected.items())


def test_runs_until_stopped_and_resumes(spark, tmp_path):
    def land(part, offset, created_at, login):
        """A made-up event of one user."""
        value = json.dumps({"created_at": created_at, "id": "1", "actor": {"id": 7, "login": login}}).encode()
        row = ("codehub.activity", 0, offset, None, value, datetime.datetime(2026, 3, 2), 0)
        spark.createDataFrame([row], SCHEMA).write.parquet(f"{tmp_path}/topic/part={part}")

    def login():
        users = VersionedTable(spark, f"{tmp_path}/run/users", NEWEST_USER).read()
        return [r.login for r in consumer.newest_users(users).collect()]

    source = MessageSource(path=f"{tmp_path}/topic", options={"recursiveFileLookup": "true"})
    land(1, 0, "2026-03-02", "first")
    query = consumer.run_live_users(spark, source, f"{tmp_path}/run", available_now=False, compact_every=2)
    try:
        land(2, 1, "2026-03-03", "renamed")
        waited = time.time() + 60
        while login() != ["renamed"] and time.time() < waited:
            time.sleep(1)
        assert query.isActive and login() == ["renamed"]
    finally:
        query.stop()
    land(3, 2, "2026-03-01", "late")
    land(4, 3, "2026-03-04", "newest")
    consumer.run_live_users(spark, source, f"{tmp_path}/run", compact_every=2)
    assert login() == ["newest"]
