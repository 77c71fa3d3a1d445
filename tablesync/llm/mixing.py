"""Mixing a corpus to target weights of domains, with soft membership.

A classifier learns the domains from a labelled table and gives every document a probability for
each. The rates at which documents enter the mix are then fitted by projected gradient steps, so
that the expected tokens of each domain meet their targets. A step takes one pass over a small table
of token counts and probabilities, of which only one total per domain reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import Texts, text_blocks, words_of
from tablesync.llm.labelled import labelled_sample
from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: Labelled documents that the classifier learns from at most; they are held on the driver.
TRAINING_DOCUMENTS = 6_000
#: Hashed words.
BUCKETS = 1024
#: Steps at most, and the error at which they end: the largest difference from a target, as a share
#: of all tokens.
STEPS, CLOSE_ENOUGH = 60, 1e-4


def _bags(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Number of words, and hashed words as a vector of length one, of each text."""
    words = words_of(texts, letters=True)
    at = words.text_of() * BUCKETS + (words.hashes() % np.uint64(BUCKETS)).astype(np.int64)
    bags = np.sqrt(np.bincount(at, minlength=len(texts) * BUCKETS).reshape(len(texts), -1).astype(np.float32))
    return np.diff(words.bounds), bags / np.maximum(np.linalg.norm(bags, axis=1, keepdims=True), 1)


def _shares(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(1, keepdims=True))
    return values / values.sum(1, keepdims=True)


def train_domains(docs: DataFrame, labelled: DataFrame, domain: str, domains: list[str], most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of a softmax classifier of the ``domains``, from ``labelled`` (``doc_id`` and the
    ``domain`` of documents); the last row has the biases. Other domains are left out."""
    sample = labelled_sample(docs, labelled.where(F.col(domain).isin(domains)), domain, most)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch, "text", 1 << 21):
                rest = [batch.column(c).slice(texts.first, len(texts)) for c in ("label", "weight")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array([b.astype("<f2").tobytes() for b in _bags(texts)[1]], pa.binary())], ["label", "weight", "bag"])

    rows = sorted(sample.mapInArrow(encoded, "label string, weight double, bag binary").collect())
    weights = np.zeros((BUCKETS + 1, len(domains)))
    if not rows:
        return weights
    bags = np.array([np.frombuffer(r.bag, "<f2") for r in rows], np.float32)
    bags = np.hstack([bags, np.ones((len(bags), 1), np.float32)])
    truth = np.array([[r.label == d for d in domains] for r in rows], np.float32)
    importance = np.array([r.weight for r in rows], np.float32)
    weights, seen = weights.astype(np.float32), np.full(weights.shape, 1e-8, np.float32)
    for _ in range(200):
        slope = bags.T @ ((_shares(bags @ weights) - truth) * (importance / importance.sum())[:, None]) + 1e-6 * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    domain: str,
    targets: dict[str, float],
    keep_all: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The identifier, ``n_tokens`` (words), ``domains`` (the probability of each) and ``rate`` of
    every document: how often it is expected in the mix.

    ``targets`` has the share of tokens that each domain should have. The mix has as many tokens as
    the corpus; with ``keep_all`` every rate is at least one, and the mix grows as much as that
    takes. Rates meet the targets in weighted least squares, exactly wherever some rates can. Null
    and empty texts have no tokens and get the rate that their few probabilities give. Repeated
    identifiers are separate documents; an empty table gives an empty result.
    """
    names = sorted(targets)
    wanted = np.array([targets[d] for d in names], float)
    if (wanted < 0).any() or not wanted.sum():
        raise ValueError("target shares must not be negative, nor all zero")
    weights = train_domains(docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), labelled, domain, names)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch, "text", 1 << 21):
                tokens, bags = _bags(texts)
                shares = _shares(bags @ weights[:-1] + weights[-1])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(names), pa.int32()), pa.array(shares.ravel(), pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(texts.first, len(texts)), pa.array(tokens), lists], ["id", "n_tokens", "shares"])

    members = stage(rows.mapInArrow(judged, f"id {kind}, n_tokens long, shares array<double>"), new_run_dir(docs.sparkSession, "domains"))
    least = 1.0 if keep_all else 0.0
    steps = _fitted(members, wanted / wanted.sum(), least)

    def rated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = _rates(_matrix(batch, len(names)), steps, least)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    result = members.mapInArrow(rated, f"id {kind}, n_tokens long, shares array<double>, rate double")
    labels = F.array(*map(F.lit, names))
    return result.select(F.col("id").alias(id_column), "n_tokens", F.map_from_arrays(labels, "shares").alias("domains"), "rate")


def _matrix(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch.column("shares").flatten().to_numpy().reshape(-1, domains)


def _rates(shares: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """The rates after some gradient steps: each is the same for all documents but for their shares,
    so no rate has to be kept between the steps."""
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.maximum(rates - shares @ step, least)
    return rates


def _fitted(members: DataFrame, wanted: np.ndarray, least: float) -> list[np.ndarray]:
    """The steps that take all rates from one to their fitted values.

    The squared error of a domain counts in proportion to one over its tokens, and a document's rate
    moves in proportion to one over its own. Both only scale the problem: domains and documents of
    very different sizes then converge alike."""
    k = len(wanted)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        """Expected tokens of each domain, and how those of every two domains overlap."""

        def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((k + 1, k))
            for batch in batches:
                shares, tokens = _matrix(batch, k), batch.column("n_tokens").to_numpy()
                sums[0] += (tokens * _rates(shares, steps, least)) @ shares
                sums[1:] += (shares * tokens[:, None]).T @ shares
            yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], ["at", "value"])

        found = members.mapInArrow(summed, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        out = np.zeros((k + 1) * k)
        for r in found:
            out[r.at] = r.value
        return out.reshape(k + 1, k)

    start = totals([])
    available, overlap = start[0], start[1:]
    if not available.sum():
        return []
    scale = 1 / np.maximum(available, 1e-6 * available.sum())
    size = (available[wanted > 0] / wanted[wanted > 0]).max() if least else available.sum()
    pace = 1 / np.linalg.eigvalsh(np.sqrt(scale)[:, None] * overlap * np.sqrt(scale)).max()
    steps, now = [], available
    while len(steps) < STEPS and np.abs(now - wanted * size).max() > CLOSE_ENOUGH * size:
        steps.append(pace * scale * (now - wanted * size))
        now = totals(steps)[0]
    return steps


def mix(docs: DataFrame, rates: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` as often as their ``rate`` says, all columns unchanged: a rate of 1.3 gives every
    such document once and three of ten, chosen by a hash of the identifier, twice. Documents
    without a rate, and those without an identifier, stay as they are."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), id_column), F.lit(1_000_000)) / 1_000_000
    copies = rates.select(id_column, (F.floor("rate") + (chance < F.col("rate") % 1).cast("int")).cast("int").alias("_copies")).dropDuplicates([id_column])
    # Only what doesn't occur exactly once has to meet the documents.
    changed = stage(copies.where("_copies != 1"), new_run_dir(docs.sparkSession, "copies"))
    repeated = docs.join(changed, id_column, "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    return repeated.where("_copies > 0").withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
