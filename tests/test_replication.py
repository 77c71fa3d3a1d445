"""Replication checks: keys that span many ranges, polls that cut updates in half, repeated resyncs."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from tablesync.operators import cdc
from tablesync.operators.ordered import cut_in_ranges, with_neighbour, with_number
from tablesync.plans import replication
from tablesync.schemas import DOC_USERS
from tablesync.sources.stores import VersionedTable, read_small_text, write_small_text
from tablesync.tables import read_table, table_path
from tests.conftest import bag, duck_over


def test_neighbours_and_numbers_of_a_key_over_many_ranges(spark, tmp_path):
    keys = [None] * 300 + ["a"] * 5 + ["hot"] * 3000 + ["z"] * 5
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    ranges = cut_in_ranges(rows, ["k", "i"], f"{tmp_path}/ranges")
    assert ranges.where("k = 'hot'").select("_range").distinct().count() > 3
    numbered = with_number(ranges, ["k"], ["i"], "n").collect()
    starts = {k: keys.index(k) for k in set(keys)}
    assert all(r.n == r.i - starts[r.k] + 1 for r in numbered) and len(numbered) == len(keys)
    keyed = ranges.where("k is not null")
    before = with_neighbour(keyed, "k", "i", ["i"], "near").collect()
    after = with_neighbour(keyed, "k", "i", ["i"], "near", following=True).collect()
    assert len(before) == len(after) == 3010
    assert all((r.near.i if r.near else None) == (r.i - 1 if r.i > starts[r.k] else None) for r in before)
    last = {k: starts[k] + keys.count(k) - 1 for k in starts}
    assert all((r.near.i if r.near else None) == (r.i + 1 if r.i < last[r.k] else None) for r in after)


def test_polls_may_cut_the_trigger_logs_anywhere(spark, sf_odd, tmp_path):
    before, after = (read_table(spark, sf_odd, f"user_log_{side}") for side in ("before", "after"))
    middle = before.agg(F.expr("percentile_approx(log_id, 0.5)")).first()[0]
    folder = f"{tmp_path}/relay"
    replication.relay_polled(spark, before.where(F.col("log_id") <= middle), after.limit(0), folder)
    replication.relay_polled(spark, before, after.where(F.col("log_id") <= middle), folder)
    events = replication.relay_polled(spark, before, after, folder, closing=True)
    expected = bag(duck_over(sf_odd).sql(replication.TRIGGER_LOG_RELAY_EXACT_SQL).fetchall())
    assert bag(events.collect()) == expected
    assert spark.read.parquet(f"{folder}/topic").count() == sum(expected.values())


def test_late_commits_are_read_and_published_once(spark, tmp_path):
    """Log rows are made up: ids 3, 4 and 8 are committed after higher ones, 6 is rolled back."""
    start = datetime.datetime(2026, 3, 2, 12)
    folder = f"{tmp_path}/relay"

    def log(*ids):
        rows = [(i, "INSERT", i, "x", "", "", "", start + datetime.timedelta(seconds=i)) for i in ids]
        return spark.createDataFrame(rows, "log_id long, action string, user_id long, login string, gravatar_id string, avatar_url string, url string, changed_at timestamp")

    committed = []
    for late in ([1, 2, 5, 7], [4, 9], [], [3, 8, 10]):
        committed += late
        events = replication.relay_polled(spark, log(), log(*committed), folder)
        assert sorted(r.user_id for r in events.collect()) == sorted(committed)
    cursor = json.loads(read_small_text(spark, f"{folder}/cursor.json"))
    assert cursor["after"][0] == 10 and [gap[:2] for gap in cursor["after"][1]] == [[6, 6]]
    # The last poll is repeated, as after a failure between publishing and storing the cursor.
    before_last = {"poll": 3, "before": [None, []], "after": [9, [[3, 3, 0], [6, 6, 0], [8, 8, 0]]]}
    write_small_text(spark, f"{folder}/cursor.json", json.dumps(before_last))
    replication.relay_polled(spark, log(), log(*committed), folder)
    messages = spark.read.parquet(f"{folder}/topic").select("key").collect()
    assert sorted(json.loads(m.key)["user_id"] for m in messages) == sorted(committed)


def test_old_gaps_are_given_up(spark):
    start = datetime.datetime(2026, 3, 2)
    rows = spark.createDataFrame([(i, start + datetime.timedelta(minutes=i)) for i in (10, 20, 100, 103, 150)], "log_id long, changed_at timestamp")
    last, gaps = cdc.open_gaps(rows, None, [])
    assert last == 150 and [g[:2] for g in gaps] == [[101, 102], [104, 149]]
    later = spark.createDataFrame([(120, start), (151, start + datetime.timedelta(minutes=200))], "log_id long, changed_at timestamp")
    assert [g[:2] for g in cdc.open_gaps(later.where("log_id = 120"), last, gaps)[1]] == [[101, 102], [104, 119], [121, 149]]
    assert [g[:2] for g in cdc.open_gaps(later, last, gaps, patience=60)[1]] == []


def test_a_second_resync_changes_nothing(spark, sf_odd, tmp_path):
    source = read_table(spark, sf_odd, "sql_users")
    target = VersionedTable(spark, f"{tmp_path}/doc_users", DOC_USERS, seed=table_path(sf_odd, "doc_users"))
    first = {r.action for r in replication.resync_documents(source, target, f"{tmp_path}/1").collect()}
    assert {"insert", "update", "delete"} <= first
    documents = bag(target.read().collect())
    second = {r.action for r in replication.resync_documents(source, target, f"{tmp_path}/2").collect()}
    assert second <= {"keep", "conflict"}
    assert bag(target.read().collect()) == documents
