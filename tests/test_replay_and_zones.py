"""Results that must not depend on the time zone, on replayed batches, or on unusual JSON text."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tablesync.functions.json import is_strict_json
from tablesync.operators import cdc
from tablesync.plans import cdc as cdc_jobs
from tablesync.plans import messages, users
from tablesync.sources.json_lines import split_events
from tablesync.sources.stores import VersionedTable
from tablesync.streaming import cdc_sync
from tablesync.tables import read_table
from tests.conftest import bag


@pytest.mark.parametrize("job", [cdc_jobs.cdc_poll_since, messages.consumer_lag, users.late_landings])
def test_same_rows_in_another_time_zone(spark, sf_small, monkeypatch, job):
    utc = job(spark, sf_small).count(), bag(job(spark, sf_small).select(F.sum(F.xxhash64(F.struct("*")) % 1000)).collect())
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        there = job(spark, sf_small)
        assert (there.count(), bag(there.select(F.sum(F.xxhash64(F.struct("*")) % 1000)).collect())) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        monkeypatch.undo()
        time.tzset()


def test_replayed_compaction_keeps_the_replica(spark, sf_small):
    state = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="tablesync-replay-"), "state"), cdc.STATE_SCHEMA)
    changed = cdc.apply_changes(cdc.users_feed(read_table(spark, sf_small, "user_changes")), cdc_sync.STREAM_OPS)
    write = cdc.append_changed_keys(state, compact_every=1)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write(changed, 0)
        before = bag(state.read().collect())
        write(changed, 0)
        assert bag(state.read().collect()) == before and before
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_text_after_a_json_value_is_never_valid(spark):
    # Made-up values, each followed by a character that Java counts as a line end and JSON doesn't.
    texts = [v + end for v in ('{"a":1}', "[1]", "1", '"x"') for end in ("\u2028", "\u2029", "\u0085", "")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_strict_json("t").alias("ok")).collect()
    assert [r.ok for r in rows] == [r.t[-1] not in "\u2028\u2029\u0085" for r in rows]


def test_text_within_an_array_is_no_event(spark):
    line = '["{\\"actor\\":{\\"id\\":9}}", {"actor":{"id":8}}, 5]'  # made up for the test
    events = split_events(spark.createDataFrame([(line,)], "line string"))
    found = events.select("elem", F.get_json_object("event_text", "$.actor.id").alias("id")).collect()
    assert sorted((r.elem, r.id) for r in found) == [(0, None), (1, "8"), (2, None)]
