"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, but it is passages that are good or bad. Every passage is encoded
from its characters, words and repetitions; gated attention learns from the documents' labels which
passages matter; the score comes from the attention-weighted mean of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import Texts, runs, text_blocks, words_of
from tablesync.llm.labelled import labelled_sample

#: Labelled documents that the model learns from at most; their passages are held on the driver.
TRAINING_DOCUMENTS = 8_000
PASSAGE_WORDS = 64
#: Hashed words.
WORD_BUCKETS = 64
CODE_SIZE = 16

# Each printable ASCII sign is a class of its own; letters, digits, white space and the rest share some.
_CLASSES = np.zeros(256, np.int64)
_SIGNS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_CLASSES[_SIGNS] = np.arange(len(_SIGNS)) + 5
for _class, _bytes in enumerate((range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), range(0x80, 0x100)), 1):
    _CLASSES[list(_bytes)] = _class
CHARACTER_CLASSES = len(_SIGNS) + 5
FEATURES = CHARACTER_CLASSES + WORD_BUCKETS + 4


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, one row each, and the bounds of each text's passages. A text has a
    passage for every ``PASSAGE_WORDS`` words and at least one, however short."""
    words = words_of(texts)
    counts = np.diff(words.bounds)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    owner = words.text_of()
    within = np.arange(len(owner)) - words.bounds[owner]
    passage = bounds[owner] + within // PASSAGE_WORDS
    n = int(bounds[-1])

    starts = np.full(n, -1)
    first = within % PASSAGE_WORDS == 0
    starts[passage[first]] = words.starts[first]
    starts[bounds[:-1]] = texts.offsets[:-1]
    of_byte = np.repeat(np.arange(n), np.diff(np.append(starts, len(texts.data))))
    characters = np.bincount(of_byte * CHARACTER_CLASSES + _CLASSES[texts.data], minlength=n * CHARACTER_CLASSES).reshape(n, -1)

    hashes = words.hashes()
    bags = np.bincount(passage * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=n * WORD_BUCKETS).reshape(n, -1)
    size = np.maximum(np.bincount(passage, minlength=n), 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((hashes, passage))
    distinct = np.ones(len(hashes), bool)
    distinct[1:] = (np.diff(passage[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    extra = np.stack(
        [
            np.bincount(passage, again, n) / size,
            np.bincount(passage[order], distinct, n) / size,
            np.log1p(np.bincount(passage, words.ends - words.starts, n) / size) / 3,
            np.log1p(np.bincount(passage, minlength=n)) / 5,
        ],
        1,
    )
    shares = [np.sqrt(characters / np.maximum(characters.sum(1, keepdims=True), 1)), np.sqrt(bags / size[:, None])]
    return np.hstack([*shares, extra]).astype(np.float32), bounds


@dataclass(frozen=True)
class AttentionModel:
    """Weights of the passage encoder (``encode``), the two gates of the attention (``signal``,
    ``gate``, ``attend``) and the document's score (``judge``); biases are the last rows."""

    encode: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    judge: np.ndarray

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """All intermediate values for some texts; ``logit`` has the score of each."""
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        code = np.tanh(features @ self.encode[:-1] + self.encode[-1])
        signal = np.tanh(code @ self.signal)
        gate = _sigmoid(code @ self.gate)
        worth = (signal * gate) @ self.attend
        share = np.exp(worth - np.maximum.reduceat(worth, bounds[:-1])[owner])
        share /= np.add.reduceat(share, bounds[:-1])[owner]
        mean = np.add.reduceat(share[:, None] * code, bounds[:-1])
        return {"owner": owner, "code": code, "signal": signal, "gate": gate, "share": share, "mean": mean, "logit": mean @ self.judge[:-1] + self.judge[-1]}

    def slopes(self, features: np.ndarray, bounds: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
        """How each weight changes the loss, given the ``error`` of each text's logit as a function
        of the predicted probabilities."""
        now = self.forward(features, bounds)
        owner, code, share = now["owner"], now["code"], now["share"]
        error = error(now["logit"])
        mean = error[:, None] * self.judge[:-1]
        worth = share * ((code - now["mean"][owner]) * mean[owner]).sum(1)
        signal = worth[:, None] * self.attend * now["gate"] * (1 - now["signal"] ** 2)
        gate = worth[:, None] * self.attend * now["signal"] * now["gate"] * (1 - now["gate"])
        inner = (share[:, None] * mean[owner] + signal @ self.signal.T + gate @ self.gate.T) * (1 - code**2)
        return [
            np.vstack([features.T @ inner, inner.sum(0)]),
            code.T @ signal,
            code.T @ gate,
            (now["signal"] * now["gate"]).T @ worth,
            np.append(now["mean"].T @ error, error.sum()),
        ]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learn from the ``text`` of labelled documents (label 0 or 1), ``most`` of them at most.
    Without labels every score is one half."""
    sample = labelled_sample(docs, labels, label, most)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch, "text"):
                features, bounds = passages(texts)
                packed = [features[a:b].astype("<f2").tobytes() for a, b in zip(bounds, bounds[1:])]
                rest = [batch.column(c).slice(texts.first, len(texts)) for c in ("label", "weight")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(packed, pa.binary())], ["label", "weight", "features"])

    rows = sample.withColumn("label", F.col("label").cast("int")).mapInArrow(encoded, "label int, weight double, features binary").collect()
    rows.sort(key=lambda r: (r.features, r.label))  # the order in which tasks end doesn't matter then
    features = [np.frombuffer(r.features, "<f2").reshape(-1, FEATURES) for r in rows]
    return fit(features, np.array([r.label for r in rows]), np.array([r.weight for r in rows]))


def fit(features: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, steps: int = 1_500, rate: float = 5e-3) -> AttentionModel:
    """Adam steps on small batches of documents, given as the features of their passages."""
    random = np.random.default_rng(11)
    shapes = [(FEATURES + 1, CODE_SIZE), (CODE_SIZE, CODE_SIZE), (CODE_SIZE, CODE_SIZE), (CODE_SIZE,), (CODE_SIZE + 1,)]
    values = [random.normal(0, 1 / np.sqrt(s[0]), s) for s in shapes]
    if not len(labels):
        return AttentionModel(*values[:4], np.zeros(CODE_SIZE + 1))
    weights = weights / weights.mean()
    means, squares = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, steps + 1):
        batch = random.integers(0, len(labels), 64)
        rows = np.concatenate([features[i] for i in batch]).astype(np.float64)
        bounds = np.concatenate(([0], np.cumsum([len(features[i]) for i in batch])))
        error = lambda logit: (_sigmoid(logit) - labels[batch]) * weights[batch] / len(batch)
        for value, mean, square, slope in zip(values, means, squares, AttentionModel(*values).slopes(rows, bounds, error)):
            slope = slope + 1e-5 * value
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(*values)


def score(docs: DataFrame, model: AttentionModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The identifier and quality ``score`` (0 to 1) of every document, from all passages of its
    whole text. Null and empty texts are scored as one passage without words."""
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch, "text", 1 << 21):
                scores = _sigmoid(model.forward(*passages(texts))["logit"])
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(texts.first, len(texts)), pa.array(scores, pa.float64())], [id_column, "score"])

    return rows.mapInArrow(scored, f"`{id_column}` {dict(rows.dtypes)['id']}, score double")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
