"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablesync.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while forms[root] is not None:
            root = forms[root]
        rows.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return rows


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    """Few letters, so that many words are near each other, are anagrams or repeat letters."""
    draw = random.Random(8)
    made = {"".join(draw.choice("aabeéÿ÷") for _ in range(draw.randint(5, 8))) for _ in range(700)}
    return {w: draw.choice([3, 4, 6, 8, 12, 16, 24, 50]) for w in sorted(made)} | {"x" * 3000: 3, "x" * 3001: 6, "x" * 3002: 12}


def test_variants_equal_brute_force(spark, words):
    table = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(table).collect()} == variants(words)


def test_words_are_counted_whole(spark):
    texts = [None, "", "Größe größe GRößE l'Été-été", "ÉTÉ1été éternel Éternel éternel", "Word" * 50_000, "größe " * 2000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {tuple(r) for r in spelling.count_words(docs, 5, 1).collect()} == {(w, n) for w, n in counts.items() if len(w) >= 5}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(none).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        spelling.spelling_variants(none, 1.0)
