"""Change data capture: the fold and its delete modes, invariance, percentiles and publishing."""

from __future__ import annotations

import json
import threading

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.operators import cdc
from tablesync.plans import cdc as PC
from tablesync.sources.stores import VersionedTable
from tests.conftest import bag, duck_over

CHANGE_SCHEMA = (
    "change_seq long, op string, "
    "before struct<user_id: long, login: string, gravatar_id: string, avatar_url: string, url: string>, "
    "after struct<user_id: long, login: string, gravatar_id: string, avatar_url: string, url: string>"
)

# Histories per key, written as (op, login); made up to cover each delete rule.
HISTORIES = {
    1: [("c", "a"), ("u", "b"), ("d", None)],
    2: [("c", "a"), ("d", None), ("c", "b")],
    3: [("r", "a")],
    4: [("d", None)],
    5: [("u", "a")],
    6: [("c", "a"), ("u", None)],
    7: [("c", "a"), ("x", "b")],
}


def _changes():
    rows, seq = [], 0
    for key, history in HISTORIES.items():
        last = None
        for op, login in history:
            seq += 1
            image = (key, login, "", "", "")
            before = last if op in ("u", "d") else None
            if op == "d":
                before = (key, last[1] if last else None, "", "", "")
            after = None if op == "d" else image
            rows.append((seq, op, before, after))
            if after:
                last = after
    return rows


def _views(spark, rows):
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    soft = cdc.soft_view(cdc.apply_changes(df, ("c", "u")))
    revive = cdc.soft_view(cdc.apply_changes(df, ("c", "u")), revive=True)
    hard = cdc.hard_view(cdc.apply_changes(df, ("c", "u", "r")))
    return _pick(soft, ["login", "deleted"]), _pick(revive, ["login", "deleted"]), _pick(hard, ["login"])


def _pick(view, cols):
    return {r.user_id: tuple(r[c] for c in cols) for r in view.collect()}


def test_histories(spark):
    soft, revive, hard = _views(spark, _changes())
    assert soft == {1: ("b", True), 2: ("b", True), 4: (None, True), 5: ("a", False), 6: (None, False),
                    7: ("a", False)}
    assert revive == {1: ("b", True), 2: ("b", False), 4: (None, True), 5: ("a", False), 6: (None, False),
                      7: ("a", False)}
    assert hard == {2: ("b",), 3: ("a",), 5: ("a",), 6: (None,), 7: ("a",)}


@settings(max_examples=15, deadline=None)
@given(st.data())
def test_fold_ignores_order_copies_and_batches(spark, data):
    rows = _changes()
    shuffled = data.draw(st.permutations(rows))
    copies = data.draw(st.lists(st.sampled_from(rows), max_size=6))
    cut = data.draw(st.integers(min_value=0, max_value=len(rows)))
    stream = list(shuffled) + copies
    first, second = stream[:cut], stream[cut:]
    ops = ("c", "u", "r")
    state = cdc.apply_changes(spark.createDataFrame(first, CHANGE_SCHEMA), ops)
    state = cdc.apply_changes(spark.createDataFrame(second, CHANGE_SCHEMA), ops, state)
    whole = cdc.apply_changes(spark.createDataFrame(rows, CHANGE_SCHEMA), ops)
    assert bag(cdc.fold_view(state).collect()) == bag(cdc.fold_view(whole).collect())


def test_latency_percentiles_within_rank_tolerance(spark, sf_small):
    got = PC.cdc_latency_percentiles(spark, sf_small).first()
    values = sorted(v for (v,) in duck_over(sf_small).sql(
        f"WITH feed AS ({PC.FEED_SQL}) SELECT ts_ms - source.ts_ms FROM feed").fetchall())
    n = len(values)
    for q, v in ((0.5, got.p50_ms), (0.95, got.p95_ms), (0.99, got.p99_ms)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_publish_round_trips(spark, sf_small):
    published = {r.change_seq: r for r in PC.cdc_publish(spark, sf_small).collect()}
    feed = {r.change_seq: r for r in PC.users_feed(spark, sf_small).collect()}
    assert set(published) == set(feed)
    for seq, msg in published.items():
        change = feed[seq]
        key = json.loads(msg.key)
        image = change.before if change.op == "d" else change.after
        assert key == {"user_id": image.user_id if image else None}
        value = json.loads(msg.value)
        assert value["op"] == change.op and value["ts_ms"] == change.ts_ms
        assert value["after"] == (change.after.asDict() if change.after else None)
        assert value["source"]["table"] == "users"


def test_relay_pairs_updates(spark, sf_small):
    relayed = PC.trigger_log_relay(spark, sf_small).collect()
    con = duck_over(sf_small)
    n_insert = con.sql("SELECT count(*) FROM user_log_after WHERE action = 'INSERT'").fetchall()[0][0]
    n_delete = con.sql("SELECT count(*) FROM user_log_before WHERE action = 'DELETE'").fetchall()[0][0]
    assert sum(r.op == "c" for r in relayed) == n_insert
    assert sum(r.op == "d" for r in relayed) == n_delete
    for r in relayed:
        value = json.loads(r.value)
        assert json.loads(r.key) == {"user_id": r.user_id}
        assert value["op"] == r.op
        if r.op == "u" and r.before_log_id is not None and r.after_log_id is not None:
            assert value["before"]["user_id"] == value["after"]["user_id"]


def test_drain_resumes_from_stored_cursor(spark, sf_small):
    import tempfile

    from pyspark.sql import functions as F

    log = PC.read_table(spark, sf_small, "user_log_after")
    run = tempfile.mkdtemp(prefix="tablesync-drain-")
    cut = log.agg(F.percentile_approx(F.unix_micros("changed_at"), 0.5)).first()[0]
    early = log.where(F.unix_micros("changed_at") <= cut)
    first = PC.drain_log(spark, early, run, batch_size=10)
    assert first.count() == early.count()
    resumed = PC.drain_log(spark, log, run, batch_size=10)
    assert bag(resumed.select("log_id").collect()) == bag(log.select("log_id").collect())


def test_a_batch_writes_only_the_keys_it_changed(spark, tmp_path):
    rows, ops = _changes(), ("c", "u", "r")
    state = VersionedTable(spark, f"{tmp_path}/state", cdc.STATE_SCHEMA)
    write_batch = cdc.append_changed_keys(state, compact_every=3)
    batches = [rows[1:], rows[:1], rows[:3]]
    for i, batch in enumerate(batches[:2]):
        write_batch(cdc.apply_changes(spark.createDataFrame(batch, CHANGE_SCHEMA), ops), i)
    assert spark.read.parquet(state.live_paths()[-1]).count() == 1
    write_batch(cdc.apply_changes(spark.createDataFrame(batches[2], CHANGE_SCHEMA), ops), 2)
    assert len(state.live_paths()) == 1
    whole = cdc.apply_changes(spark.createDataFrame(rows, CHANGE_SCHEMA), ops)
    assert bag(cdc.fold_view(state.read()).collect()) == bag(cdc.fold_view(whole).collect())


def test_drain_of_an_empty_log(spark, sf_small, tmp_path):
    log = PC.read_table(spark, sf_small, "user_log_after").limit(0)
    assert PC.drain_log(spark, log, f"{tmp_path}/drain").count() == 0


def _made_up_log(spark, n):
    return spark.range(n).selectExpr("id AS log_id", "timestamp_seconds(id div 2) AS changed_at")


def test_rounds_of_a_drain_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    append, together = VersionedTable.append, threading.Barrier(2, timeout=30)

    def wait_and_append(table, rows, number=None):
        together.wait()  # broken if no other round comes
        return append(table, rows, number)

    monkeypatch.setattr(VersionedTable, "append", wait_and_append)
    read = PC.drain_log(spark, _made_up_log(spark, 40), f"{tmp_path}/drain", batch_size=10)
    assert sorted((r.log_id, r.round) for r in read.collect()) == [(i, i // 10 + 1) for i in range(40)]


def test_the_cursor_never_passes_a_round_that_failed(spark, tmp_path, monkeypatch):
    append = VersionedTable.append

    def fail_in_round_3(table, rows, number=None):
        if number == 3:
            raise OSError("made up for the test")
        return append(table, rows, number)

    log, run = _made_up_log(spark, 60), f"{tmp_path}/drain"
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(VersionedTable, "append", fail_in_round_3)
        PC.drain_log(spark, log, run, batch_size=10)
    with open(f"{run}/cursor.json") as f:
        assert json.load(f)["round"] == 2
    # Larger rounds now: those left from before, with numbers that aren't reached again, don't count.
    read = PC.drain_log(spark, log, run, batch_size=40)
    assert sorted((r.log_id, r.round) for r in read.collect()) == [(i, i // 10 + 1 if i < 20 else 3) for i in range(60)]


def test_relay_publishes_only_new_rows_on_rerun(spark, sf_small):
    import tempfile

    from pyspark.sql import functions as F

    before = PC.read_table(spark, sf_small, "user_log_before")
    after = PC.read_table(spark, sf_small, "user_log_after")
    run = tempfile.mkdtemp(prefix="tablesync-relay-")
    whole = PC.relay_trigger_logs(spark, before, after, f"{run}/whole").count()
    cut = after.agg(F.max("changed_at")).first()[0]
    first = PC.relay_trigger_logs(spark, before.where(F.col("changed_at") < cut),
                                  after.where(F.col("changed_at") < cut), f"{run}/split").count()
    second = PC.relay_trigger_logs(spark, before, after, f"{run}/split").count()
    assert first + second == whole
    third = PC.relay_trigger_logs(spark, before, after, f"{run}/split").count()
    assert third == 0


def test_route_names_and_patterns(spark):
    rows = [(1, "n", "appdb", "users"), (2, "n", "appdb", "users_backup"), (3, "n", "appdbX", "users"),
            (4, "n", None, "users"), (5, "n", "appdb", "Users")]
    df = spark.createDataFrame(rows, "change_seq long, name string, db string, tbl string").selectExpr(
        "change_seq", "named_struct('name', name, 'db', db, 'table', tbl) AS source")
    exact = cdc.route(df, ["appdb"], ["appdb.users"]).collect()
    assert bag(exact) == bag([(1, "n.appdb.users")])
    pattern = cdc.route(df, ["appdb.*"], [r"appdb\w*\.users.*"], patterns=True).collect()
    assert {r.change_seq for r in pattern} == {1, 2, 3}


def test_purge_forgets_only_old_deletes(spark):
    state = cdc.apply_changes(spark.createDataFrame(_changes(), CHANGE_SCHEMA), ("c", "u", "r"))
    seqs = {r.user_id: (r.image_seq, r.delete_seq) for r in state.collect()}
    horizon = seqs[1][1] + 1  # after key 1's delete, before key 4's
    kept = {r.user_id for r in cdc.purge_deleted(state, horizon).collect()}
    assert 1 not in kept and 4 in kept and 2 in kept and kept >= {3, 5, 6, 7}


def _sequential(events, mode):
    """Made-up histories applied one event at a time in sequence order, as a replica applying
    each change in turn would: the model the fold must agree with."""
    rows = {}
    for seq, op, key, login in sorted(events):
        if mode == "hard":
            if op in ("c", "u", "r"):
                rows[key] = (login,)
            elif op == "d":
                rows.pop(key, None)
        else:
            if op in ("c", "u") or (mode == "stream" and op == "r"):
                fields, deleted = rows.get(key, (None, False))
                rows[key] = ((login,), deleted)
            elif op == "d":
                fields, _ = rows.get(key, (None, False))
                rows[key] = (fields, True)
    if mode == "hard":
        return rows
    return {k: ((f[0] if f else None), d) for k, (f, d) in rows.items()}


event = st.tuples(st.sampled_from(["c", "u", "d", "r", "x"]), st.integers(1, 4), st.sampled_from(["a", "b", None]))


@settings(max_examples=25, deadline=None)
@given(st.lists(event, min_size=1, max_size=14), st.data())
def test_fold_equals_sequential_apply(spark, history, data):
    events = [(seq, op, key, login) for seq, (op, key, login) in enumerate(history, start=1)]
    copies = data.draw(st.lists(st.sampled_from(events), max_size=4))
    rows = [(seq, op, (key, login, "", "", "") if op == "d" else None,
             None if op == "d" else (key, login, "", "", "")) for seq, op, key, login in events + copies]
    df = spark.createDataFrame(data.draw(st.permutations(rows)), CHANGE_SCHEMA)
    hard = _pick(cdc.hard_view(cdc.apply_changes(df, ("c", "u", "r"))), ["login"])
    soft = _pick(cdc.soft_view(cdc.apply_changes(df, ("c", "u", "r"))), ["login", "deleted"])
    assert hard == _sequential(events, "hard")
    assert soft == _sequential(events, "stream")
