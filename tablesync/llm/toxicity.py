"""Toxicity by a factorization machine over hashed terms.

Every term of a text has a weight and a short vector. The score adds the weights of the terms that
occur and the products of the vectors of all pairs, so a pair such as an insult and the mention of a
group can count for more, or less, than both alone. Terms are words and beginnings of words; the
latter carry over to forms of a word that the labelled texts don't have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import Texts, mix, runs, text_blocks, words_of
from tablesync.llm.labelled import labelled_sample

#: Labelled documents that the model learns from at most; they are held on the driver.
TRAINING_DOCUMENTS = 16_000
#: Hashed terms.
TERMS = 1 << 21
#: Bytes of the beginnings of words that are terms.
BEGINNINGS = (4, 5, 7)
#: Labelled documents that a term must occur in.
LEAST_DOCUMENTS = 4
FACTORS = 4


@dataclass(frozen=True)
class FactorizationMachine:
    """``slots`` has the place of each hashed term in ``weights`` and ``vectors``; place 0 holds the
    terms that don't count."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """The probability that each text is toxic."""
        doc, slot = _distinct_terms(texts, self.slots)
        weights = np.bincount(doc, self.weights[slot], len(texts))
        return _probability(self.bias + weights + _pairs(doc, self.vectors[slot], len(texts))[0])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Learn from the ``text`` of labelled documents (label 0 or 1), ``most`` of them at most.

    Labels of one kind only, or none, give a model whose score is the share of label 1, or 0."""
    sample = labelled_sample(docs, labels, label, most)

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch, "text"):
                doc, term = _distinct_terms(texts)
                packed = [t.astype("<u4").tobytes() for t in np.split(term, np.searchsorted(doc, np.arange(1, len(texts))))]
                rest = [batch.column(c).slice(texts.first, len(texts)) for c in ("label", "weight")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(packed, pa.binary())], ["label", "weight", "terms"])

    rows = sample.withColumn("label", F.col("label").cast("int")).mapInArrow(terms, "label int, weight double, terms binary")
    # Sorted, so that the model doesn't depend on the order in which tasks end.
    found = sorted(rows.collect(), key=lambda r: (r.terms, r.label))
    labels, weights = np.array([r.label for r in found]), np.array([r.weight for r in found])
    terms_of = [np.frombuffer(r.terms, "<u4") for r in found]
    del found
    return _fit(terms_of, labels, weights)


def score(docs: DataFrame, model: FactorizationMachine, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The identifier and toxicity ``score`` (0 to 1) of every document, from its whole text. Null
    and empty texts have the score of a text without any term the model knows."""
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(texts.first, len(texts)), pa.array(model.scores(texts))], [id_column, "score"])

    return rows.mapInArrow(scored, f"`{id_column}` {dict(rows.dtypes)['id']}, score double")


def _distinct_terms(texts: Texts, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each term of each text once, as the number of the text and the hashed term; given ``slots``,
    as the term's slot, and only if it has one."""
    words = words_of(texts, letters=True)
    owner = words.text_of()
    docs, terms = [], []
    for most in (None, *BEGINNINGS):
        hashes = words.hashes(most) if most is None else mix(words.hashes(most) + np.uint64(most))
        term = (hashes % np.uint64(TERMS)).astype(np.int64)
        if slots is not None:
            term = slots[term]
            some = term > 0
            docs.append(owner[some])
            terms.append(term[some])
        else:
            docs.append(owner)
            terms.append(term)
    keys = np.sort(np.concatenate(docs) * TERMS + np.concatenate(terms))
    keys = keys[runs(keys)]
    return keys // TERMS, keys % TERMS


def _pairs(doc: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the products of the vectors of all pairs of terms, and the sum of the vectors."""
    sums = np.stack([np.bincount(doc, v, n) for v in vectors.T], 1)
    return (sums**2).sum(1) / 2 - np.bincount(doc, (vectors**2).sum(1), n) / 2, sums


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(terms: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, steps: int = 1_200, rate: float = 0.2, sparsity: float = 3e-3) -> FactorizationMachine:
    """``terms`` is emptied, as it may take much of the driver's memory.

    Adaptive gradient steps on batches of texts. Each step also draws weights towards zero; terms
    that have arrived there after a pass over the texts leave the model, so later passes are short."""
    share = float(np.average(labels, weights=weights)) if len(labels) else 0.0
    bias = float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    slots = np.zeros(TERMS, np.int32)
    if 0 < share < 1:
        documents = np.zeros(TERMS, np.int32)
        for some in terms:
            documents[some] += 1
        frequent = documents >= LEAST_DOCUMENTS
        slots[frequent] = np.arange(1, frequent.sum() + 1)
    size = int(slots.max()) + 1
    random = np.random.default_rng(5)
    linear, linear_seen = np.zeros(size), np.full(size, 1e-6)
    vectors, vectors_seen = random.normal(0, 0.01, (size, FACTORS)), np.full((size, FACTORS), 1e-2)
    vectors[0] = 0
    if size > 1:
        known = []
        while terms:
            slot = slots[terms.pop()]
            known.append(slot[slot > 0])
        known.reverse()
        scale = weights / weights.mean()
        bias_seen = 1e-6
        batches = max(1, len(known) // 256)
        for _ in range(-(-steps // batches)):
            for batch in np.array_split(random.permutation(len(known)), batches):
                slot = np.concatenate([known[i] for i in batch])
                doc = np.repeat(np.arange(len(batch)), [len(known[i]) for i in batch])
                products, sums = _pairs(doc, vectors[slot], len(batch))
                error = (_probability(bias + np.bincount(doc, linear[slot], len(batch)) + products) - labels[batch]) * scale[batch] / len(batch)
                bias_seen += error.sum() ** 2
                bias -= rate * error.sum() / np.sqrt(bias_seen)
                touched, at = np.unique(slot, return_inverse=True)
                _step(linear, linear_seen, touched, np.bincount(at, error[doc]), rate, sparsity)
                slopes = error[doc, None] * (sums[doc] - vectors[slot])
                slopes = np.stack([np.bincount(at, s) for s in slopes.T], 1)
                _step(vectors, vectors_seen, touched, slopes, rate / 4, sparsity / 20)
            alive = (linear != 0) | (np.abs(vectors) > 0.05).any(1)
            known = [k[alive[k]] for k in known]
            linear[~alive], vectors[~alive] = 0, 0
    kept = (linear != 0) | vectors.any(1)
    kept[0] = True
    places = np.where(kept, np.cumsum(kept) - 1, 0)
    return FactorizationMachine(bias, places[slots].astype(np.int32), linear[kept], vectors[kept])


def _step(values: np.ndarray, seen: np.ndarray, touched: np.ndarray, slopes: np.ndarray, rate: float, sparsity: float) -> None:
    seen[touched] += slopes**2
    pace = rate / np.sqrt(seen[touched])
    moved = values[touched] - pace * slopes
    values[touched] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
