"""Personal data against plain regular expressions. All addresses and numbers here are made up."""

from __future__ import annotations

import os
import re

import pytest

from tablesync.llm import personal_data
from tablesync.llm.personal_data import KINDS, LIKELY

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


CARD = "4111 1111 1111 1111"
TEXTS = [
    None,
    "",
    "no data here",
    f"é𝄞 mail a.b@c-d.example.com, or x@y. Card {CARD}, then 4111 1111 1111 1112",
    "a@b.c_d@e.f g@h.i.@j.k @l.m n@o..p",
    "1.2.3.4.5.6.7.8 256.1.1.1 000.0.0255.10 1.2.3 10.0.0.1",
    "+1 (555) 010-9999 +49 30 1234567 - ) +1 2 +12345678901234567 ++1 555 010 9999.",
    "+" + "1 " * 3000,
    "9" * 100_000 + "@",
    "w" * 100_000 + "@x.y" + ".z" * 20_000,
    "1.2" * 5_000,
    "5500-0000-0000-0004" + " 5500000000000004" * 200,
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "7") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    return personal_data.personal_data(docs).collect()


def test_confirmed_spans_equal_plain_patterns(found):
    assert sorted(r.doc_id for r in found) == sorted([*range(len(TEXTS)), 3])
    for row in found:
        got = [tuple(s) for s in row.spans if s.kind in KINDS]
        assert got == confirmed(TEXTS[row.doc_id] or ""), row.doc_id


def test_confirmed_spans_of_the_landed_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for row in personal_data.personal_data(docs).collect():
        assert [tuple(s) for s in row.spans if s.kind in KINDS] == confirmed(texts[row.doc_id])


def test_likely_spans_are_learnt_from_format_and_context(spark):
    """Numbers after "card" are mostly cards, and those after "order" never are."""
    def card(i: int) -> str:
        digits = f"4{i * 7919:014d}"
        return next(digits + str(c) for c in range(10) if luhn(digits + str(c)))

    def wrong(number: str) -> str:
        return number[:-1] + str((int(number[-1]) + 1) % 10)

    rows = [(i, f"please charge my card {card(i)} today") for i in range(600)]
    rows += [(i, f"the order {wrong(card(i))} has been sent") for i in range(600, 1200)]
    mistyped, order = f"please charge my card {wrong(card(5000))} today", f"the order {wrong(card(5001))} has been sent"
    rows += [(5000, mistyped), (5001, order)]
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in spans[5000]] == [LIKELY + "card"] and not spans[5001]
    assert personal_data.redacted(mistyped, spans[5000]) == "please charge my card [card] today"
    ends = [s.end for s in spans[5000]]
    assert all(a <= b.start for a, b in zip(ends, spans[5000][1:]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_data(docs).collect() == []
