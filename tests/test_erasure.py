"""Erasing deleted users: what is found, what remains, and what must not change."""

from __future__ import annotations

import collections
import json

import pytest

from tablesync.functions.json_paths import erase_users, user_objects
from tablesync.plans import cdc, erasure
from tests.conftest import bag, duck_over

KEYS = {"actor": "id", "before": "user_id", "after": "user_id"}


def described(value):
    """(id, other members) of the objects that describe users; objects are tuples of pairs."""
    for name, inner in value if isinstance(value, tuple) else []:
        if name in KEYS and isinstance(inner, tuple):
            for k, v in inner:
                if k == KEYS[name] and not isinstance(v, bool) and isinstance(v, (int, str)) and str(v).lstrip("-").isdecimal() and str(int(v)) == str(v):
                    yield int(v), [x for x in inner if x[0] != k]
        yield from described(inner)
    for inner in value if isinstance(value, list) else []:
        yield from described(inner)


def parsed(text):
    def refuse(word):
        raise ValueError(word)

    try:
        return json.loads(text.decode() if isinstance(text, (bytes, bytearray)) else text or "", object_pairs_hook=tuple, parse_constant=refuse)
    except ValueError:
        return None


COLUMNS = {
    "activity_events": "[actor.id]", "user_log_before": "[user_id]", "user_log_after": "[user_id]",
    "user_changes": "[before.user_id, after.user_id]", "doc_users": "[TRY_CAST(trim(user_id, ' ') AS BIGINT)]",
}
TEXTS = {"activity_lines": "line", "broker_messages": "value", "dead_letters": "value"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_ids_of_deleted_users_remain(spark, data_root, folder, tmp_path):
    duck = duck_over(f"{data_root}/{folder}")
    gone = {r[0] for r in duck.sql(cdc.CDC_COMPACT_BATCH_SQL).fetchall() if r[2] == "d"}
    expected = collections.Counter()
    for store, ids in COLUMNS.items():
        expected.update((store, u) for (users,) in duck.sql(f"SELECT {ids} FROM {store}").fetchall() for u in set(users) & gone)
    for store, column in TEXTS.items():
        expected.update((store, u) for (text,) in duck.sql(f"SELECT {column} FROM {store}").fetchall() for u in {u for u, _ in described(parsed(text))} & gone)
    out = f"{tmp_path}/out"
    found = erasure.erase_deleted_users(spark, f"{data_root}/{folder}", out).collect()
    assert {(r.store, r.user_id): r.n_rows for r in found} == dict(expected) and len({r.store for r in found}) > 5

    for store, column in TEXTS.items():
        old, new = duck.sql(f"SELECT * FROM {store}"), spark.read.parquet(f"{out}/{store}")
        assert new.columns == old.columns
        rows = new.collect()
        assert not [rest for r in rows for u, rest in described(parsed(r[column])) if u in gone and rest]
        at = old.columns.index(column)
        unchanged = bag(r for r in old.fetchall() if not {u for u, _ in described(parsed(r[at]))} & gone)
        assert unchanged == bag(r for r in rows if not {u for u, _ in described(parsed(r[column]))} & gone)
    for store in COLUMNS:
        assert spark.read.parquet(f"{out}/{store}").count() == len(duck.sql(f"SELECT * FROM {store}").fetchall())
    changes = spark.read.parquet(f"{out}/user_changes")
    assert {r[0] for r in changes.where("before.login is not null").select("before.user_id").collect()}.isdisjoint(gone)
    assert spark.read.parquet(f"{out}/doc_users").where("login is null").count() == len([1 for s, _ in expected if s == "doc_users"])


def test_other_text_stays_as_it_is_written():
    # All users here are made up.
    line = '[{"actor": {"login":"a", "id" : "7"}, "n": 1.50}, {"actor":{"id":8,"login":"b"}},{"x":{"\\u0061fter":{"user_id":7,"url":null,"user_id":9}}}]'
    assert erase_users(line, {7}) == '[{"actor": {"id" : "7"}, "n": 1.50}, {"actor":{"id":8,"login":"b"}},{"x":{"\\u0061fter":{"user_id":7,"user_id":9}}}]'
    assert erase_users(line, {5}) == line
    for other in ('{"actor":{"id":7.0}}', '{"actor":{"id":"07"}}', '{"Actor":{"id":7}}', '{"actor":[{"id":7}]}', '{"id":7}', '{"actor":{"x":{"id":7}}}', '"actor"'):
        assert user_objects(other) == []


def test_replayed_changes_bring_nobody_back(spark):
    image = "struct<user_id: long>"
    rows = [(1, "c", None, (1,)), (2, "d", (1,), None), (3, "c", None, (1,)), (1, "c", None, (2,)), (9, "x", None, None)]
    changes = spark.createDataFrame(rows, f"change_seq long, op string, before {image}, after {image}")
    erased = spark.createDataFrame([(1, 2)], "user_id long, change_seq long")
    assert sorted(r.change_seq for r in erasure.without_erased(changes, erased).collect()) == [1, 3, 9]
