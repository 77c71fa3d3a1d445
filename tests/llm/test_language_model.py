"""The language model's scores, computed again from counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pytest

from tablesync.llm import ngram_model, queries

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]  # None is the end


def discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    if 0 in n:
        return [0, 0.6, 1.1, 1.4]
    share = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))]


class PlainModel:
    """Modified Kneser-Ney smoothing of pairs of words, written out for one pair at a time."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            self.words.update(tokens(text))
            self.pairs.update(self.neighbours(text))
        self.before = Counter(word for _, word in self.pairs)
        self.taken, self.word_taken = discounts(self.pairs.values()), discounts(self.before.values())

    @staticmethod
    def neighbours(text):
        found = tokens(text)
        return list(zip([("start",), *found], found))

    def alone(self, word):
        mass = sum(self.word_taken[min(n, 3)] for n in self.before.values()) / len(self.pairs)
        n = self.before[word]
        return (n - self.word_taken[min(n, 3)]) / len(self.pairs) + mass / (len(self.words) + 1)

    def after(self, first, word):
        following = [n for (a, _), n in self.pairs.items() if a == first]
        if not following:
            return self.alone(word)
        n = self.pairs[first, word]
        rest = sum(self.taken[min(c, 3)] for c in following)
        return (n - self.taken[min(n, 3)] + rest * self.alone(word)) / sum(following)

    def row(self, text):
        found = tokens(text)
        base = sum(log10((self.words[t] + 1) / (self.words.total() + len(self.words) + 1)) for t in found)
        return len(found), sum(t in self.words for t in found), base, sum(log10(self.after(*pair)) for pair in self.neighbours(text))


def made_up_texts(words, texts):
    """Random words, frequent and rare ones; also empty, null, repeated and unusual texts."""
    chance = random.Random(7)
    vocabulary = [f"w{k}" for k in range(words)]
    found = [" ".join(chance.choices(vocabulary, [1 / (k + 1) for k in range(words)], k=chance.randrange(1, 30))) for _ in range(texts)]
    return [*found, found[0], found[0].upper(), None, "", " \t\n", "é É x start", "None"]


@pytest.mark.parametrize("words,texts,shards", [(60, 80, 5), (3, 2, 1)])
def test_scores_equal_those_of_plain_counts(spark, words, texts, shards):
    rows = list(enumerate(made_up_texts(words, texts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learnt = [text for n, text in rows if n % 3]
    plain = PlainModel(learnt)
    model = ngram_model.train(docs.where("doc_id % 3 != 0"), shards=shards)
    found = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    assert model.tokens == plain.words.total() and len(found) == len(rows)
    for n, text in rows:
        assert (found[n].n_tokens, found[n].n_known, found[n].base_score, found[n].score) == pytest.approx(plain.row(text), rel=1e-9)


def test_probabilities_of_all_words_add_up_to_one():
    plain = PlainModel(made_up_texts(20, 30))
    for first in (("start",), "w0", "w19", "never seen"):
        assert sum(plain.after(first, word) for word in [*plain.words, "unknown"]) == pytest.approx(1)


def test_the_model_learns_from_six_of_seven_documents(spark, tmp_path):
    rows = list(enumerate(made_up_texts(30, 40)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    held_out = {n for n, _ in rows if crc32(str(n).encode()) % 7 == 2}
    plain = PlainModel([text for n, text in rows if n not in held_out])
    found = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found if r.held_out} == held_out and held_out
    assert {r.train_tokens for r in found} == {plain.words.total()}
    assert {r.doc_id: r.score for r in found} == pytest.approx({n: plain.row(text)[3] for n, text in rows})
