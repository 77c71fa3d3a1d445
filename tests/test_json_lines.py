"""JSON-lines scanning: strict validity, the declared-schema scan, quarantine and type checks."""

from __future__ import annotations

import json
import time

import pytest

from tablesync.functions.json import is_strict_json
from tablesync.plans import users
from tablesync.sources.json_lines import quarantine, scan_declared, split_events
from tests.conftest import bag

VALID = ['{"a":1}', ' [1,2] ', "null", "0", '"x"', "false", "{}", "[]", '{"a":"}{"}', '{"a":[1,{"b":2}]} ',
         "-0.5e+3", '"a\\"b"', '{"a":"' + "y" * 50000 + '"}', "[[[[[[[[[[[[1]]]]]]]]]]]]",
         '{"a":1,"a":{"b":1,"b":2}}', "9" * 5000, '["\\u0000"]', "[" * 1500 + "]" * 1500, "[ 1 , true,null ]\r\n",
         '{"a":"' + "\\n" * 20000 + '"}', "[" + "1," * 20000 + "1]"]
INVALID = ['{"a":1} x', '{"a":1}{', '{"a":1}}', '{"a":1} {"b":[]}', "0 1", '"a" "b"', '{"a":1,}',
           '{"a":"b\u0001"}', "abc", "", "  ", "NaN", "{'a':1}", '{"a":01}', "[1]]", "[[[[[[[[[[[[1]]]]]]]]]]]]]",
           "[1 2]", "[1,]", "[,1]", '{"a"}', '{1:2}', '{"a":1]', '["\n"]', '"\n"', "-", "--1", "1.", ".5", "+1", "1[2]",
           "truefalse", "tru", "[1]2", '["a" 1]', "-[1]", "{,}", "[:]", '{"a":1 "b":2}', "\u00a0{}", "[1]\u2028"]


def test_strict_json(spark):
    rows = [(t, True) for t in VALID] + [(t, False) for t in INVALID]
    df = spark.createDataFrame(rows, "text string, expected boolean")
    got = df.select("text", "expected", is_strict_json("text").alias("got")).collect()
    assert [r.text for r in got if r.got != r.expected] == []


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f.json", i + 1, t) for i, t in enumerate(texts)], "source_file string, line_no bigint, line string"
    )


def test_declared_scan_cases(spark):
    texts = [
        '{"actor":{"id":1,"login":"ada"},"other":0}',
        '{"actor":{"login":"noid"}}',
        '{"repo":{"id":3}}',
        "{broken",
        '{"actor":{"id":"7","login":"quoted"}}',
        '{"actor":{"id":10,"login":55}}',
        "   ",
        '[{"actor":{"id":1,"login":"a"}},{"actor":{"id":2,"login":"b"}}]',
        '{"actor":{"id":1,"login":"x","gravatar_ID":"caps"}}',
        '{"actor":{"id":1,"login":"ada"}} trailing',
        '{"actor":{"id":4,"login":{"a":1},"gravatar_id":"{not json"}}',
        '{"actor":{"id":5,"login":[1],"gravatar_id":true}}',
    ]
    got = scan_declared(_lines(spark, texts)).select("line_no", "elem", "actor_id", "actor_login",
                                                    "actor_gravatar_id").collect()
    assert bag(got) == bag([
        (1, 0, 1, "ada", None), (2, 0, None, "noid", None), (3, 0, None, None, None), (4, 0, None, None, None),
        (5, 0, None, "quoted", None), (6, 0, 10, "55", None), (8, 0, 1, "a", None), (8, 1, 2, "b", None),
        (9, 0, 1, "x", None), (10, 0, None, None, None), (11, 0, 4, None, "{not json"), (12, 0, 5, None, "true"),
    ])


def test_quarantine_cases(spark):
    texts = ['{"actor":{"id":"7"}}', "[]", '[{"a":1}]', "[1,2]", '{"a":1,}', "plain words", "", "\t",
             '{"a":1} x', "42", '{"a":"\u0002"}']
    got = {r.line_no for r in quarantine(_lines(spark, texts)).collect()}
    assert got == {4, 5, 6, 9, 10, 11}


def _python_scan(rows):
    """Brute-force reading of the lines with Python's strict JSON parser."""

    def text(v):
        if v is None or isinstance(v, (dict, list)):
            return None
        return v if isinstance(v, str) else json.dumps(v)

    def as_long(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

    def strict(t):
        def no_constants(x):
            raise ValueError(x)

        return json.loads(t, parse_constant=no_constants)

    out = []
    for r in rows:
        if r.line.strip() == "":
            continue
        try:
            value = strict(r.line)
            events = value if isinstance(value, list) else [value]
        except ValueError:
            events = [None]
        if r.line.strip(" \t\n\r") != r.line.strip():
            events = [None]
        for i, e in enumerate(events):
            actor = e.get("actor") if isinstance(e, dict) else None
            actor = actor if isinstance(actor, dict) else {}
            out.append((r.source_file, r.line_no, i, as_long(actor.get("id")), text(actor.get("login")),
                        text(actor.get("url"))))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_declared_scan_matches_python(spark, data_root, folder):
    lines = spark.read.parquet(f"{data_root}/{folder}/activity_lines.parquet")
    got = users.scan_json_schema(spark, f"{data_root}/{folder}").select(
        "source_file", "line_no", "elem", "actor_id", "actor_login", "actor_url")
    assert bag(got.collect()) == bag(_python_scan(lines.collect()))


def test_quarantine_matches_python(spark, data_root):
    folder = f"{data_root}/odd"
    lines = spark.read.parquet(f"{folder}/activity_lines.parquet").collect()

    def good(t):
        try:
            v = json.loads(t, parse_constant=lambda x: (_ for _ in ()).throw(ValueError(x)))
        except ValueError:
            return False
        if t.strip(" \t\n\r") != t.strip():
            return False
        return isinstance(v, dict) or (isinstance(v, list) and all(isinstance(e, dict) for e in v))

    expected = {(r.source_file, r.line_no) for r in lines if r.line.strip() and not good(r.line)}
    got = {(r.source_file, r.line_no) for r in users.scan_json_quarantine(spark, folder).collect()}
    assert got == expected


def test_lines_batch_orders_by_landing_hour(spark):
    df = spark.createDataFrame([("activity/2026-03-02-10/w.json",), ("activity/2026-03-02-9/w.json",)], "p string")
    from tablesync.functions.files import landing_time

    got = df.select("p", landing_time("p").alias("t")).orderBy("t").collect()
    assert [r.p for r in got] == ["activity/2026-03-02-9/w.json", "activity/2026-03-02-10/w.json"]


def _python_events(rows):
    """(source_file, line_no, elem, actor dict or None) per event, read with Python's strict json."""

    def strict(t):
        def no_constants(x):
            raise ValueError(x)

        return json.loads(t, parse_constant=no_constants)

    for r in rows:
        if r.line.strip() == "":
            continue
        try:
            if r.line.strip(" \t\n\r") != r.line.strip():
                raise ValueError("space")
            value = strict(r.line)
        except ValueError:
            yield r.source_file, r.line_no, 0, None, False
            continue
        for i, e in enumerate(value if isinstance(value, list) else [value]):
            yield r.source_file, r.line_no, i, e, True


def test_etl_users_matches_python(spark, data_root):
    import re

    folder = f"{data_root}/odd"
    lines = spark.read.parquet(f"{folder}/activity_lines.parquet").collect()
    docs = spark.read.parquet(f"{folder}/doc_users.parquet").collect()

    def text(v):
        if v is None or isinstance(v, (dict, list)):
            return None
        return v if isinstance(v, str) else json.dumps(v)

    batch = []
    for source_file, line_no, elem, event, _ in _python_events(lines):
        actor = event.get("actor") if isinstance(event, dict) else None
        actor = actor if isinstance(actor, dict) else {}
        aid = actor.get("id")
        uid = str(aid) if isinstance(aid, int) and not isinstance(aid, bool) and -(2**63) <= aid < 2**63 else None
        m = re.search(r"(\d{4}-\d{2}-\d{2})-(\d{1,2})(?:/|\.|$)", source_file)
        order = (m.group(1), int(m.group(2)), line_no, elem, source_file)
        batch.append((order, (uid, text(actor.get("login")), text(actor.get("gravatar_id")),
                              text(actor.get("avatar_url")), text(actor.get("url")))))
    stored_ids = {d.user_id for d in docs}
    firsts = {}
    for order, row in sorted(batch, key=lambda x: (x[0], tuple("" if v is None else v for v in x[1]))):
        if row[0] is not None and row[1] is not None and row[0] not in stored_ids and row[0] not in firsts:
            firsts[row[0]] = row
    expected = [(d.user_id, d.login, d.gravatar_id, d.avatar_url, d.url, d.deleted, False) for d in docs]
    expected += [(*row, None, True) for row in firsts.values()]
    assert bag(users.etl_users(spark, folder).collect()) == bag(expected)


def test_check_types_matches_python(spark, data_root):
    folder = f"{data_root}/odd"
    lines = spark.read.parquet(f"{folder}/activity_lines.parquet").collect()

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", list: "array", dict: "object"}[type(v)]

    expected = []
    for source_file, line_no, elem, event, valid in _python_events(lines):
        if not valid or not isinstance(event, dict) or not isinstance(event.get("actor"), dict):
            continue
        actor = event["actor"]
        for field in ("id", "login", "gravatar_id", "url", "avatar_url"):
            if field not in actor:
                continue
            v = actor[field]
            if field == "id":
                ok = isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
            else:
                ok = isinstance(v, str)
            if not ok:
                expected.append((source_file, line_no, elem, field, kind(v)))
    assert bag(users.check_types(spark, folder).collect()) == bag(expected)


def test_numbers_in_text_fields_keep_their_text(spark):
    numbers = ["1.50", "1e5", "12345678901234567890.10", "12345678901234567890", "55", "-7", "0", "0.0", "1E-2"]
    event = '{{"actor": {{"id": 5, "login": {0}, "url": "a 1.50 \\" 2.0"}}, "repo": {{"id": {0}}}, "n": [1.0, {0}]}}'
    lines = [event.format(n) for n in numbers] + ["[" + ",".join(event.format(n) for n in numbers) + "]"]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")
    found = scan_declared(rows).orderBy("line_no", "elem").collect()
    assert [r.actor_login for r in found] == numbers * 2
    assert {(r.actor_id, r.actor_url) for r in found} == {(5, 'a 1.50 " 2.0')}
    assert [r.repo_id for r in found] == [None, None, None, None, 55, -7, 0, None, None] * 2


def test_a_truncated_line_is_judged_in_one_pass(spark):
    whole = "[" + ",".join('{"a": [1, {"b": "x"}]}' for _ in range(200_000)) + "]"
    rows = spark.createDataFrame([(whole,), (whole[:-1],), (whole[1:],), (whole[:-3],)], "line string")
    started = time.monotonic()
    assert [r[0] for r in rows.select(is_strict_json("line")).collect()] == [True, False, False, False]
    assert time.monotonic() - started < 30
