"""An interpolated bigram model with modified Kneser-Ney smoothing.

Spark counts words, then pairs of neighbouring words, in two passes. Tasks exchange packed arrays
of distinct keys with their counts, so a frequent word costs one entry per task. The model is a set
of sorted hash arrays in the shared folder, each for a range of hashes, which workers map into
memory; only the pages they touch are read, and nothing of the model passes through the driver but
a few totals per array.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import mapped, save, smallest
from tablesync.llm.batches import mix, pack, runs, text_blocks, unpack, words_of
from tablesync.workspace import new_run_dir

#: Stands for the end of a text among the word hashes.
END = np.uint64(0x1F83D9ABFB41BD6B)
#: Keys that a task counts at once before it hands them on.
KEYS_AT_ONCE = 8_000_000
#: Words whose statistics are held in one array.
WORDS_AT_ONCE = 1 << 18
WORD_TOTALS = pa.schema([("shard", pa.int32()), ("size", pa.int64()), ("total", pa.int64())])
STATISTICS = pa.schema([("kind", pa.string()), ("part", pa.int32()), ("ids", pa.binary()), ("values", pa.binary())])
TOTALS = pa.schema([("kind", pa.string()), ("part", pa.int32()), ("totals", pa.list_(pa.int64()))])
_WORD = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


@dataclass(frozen=True)
class BigramModel:
    """Where a trained model lies, and its totals. ``discounts`` and ``word_discounts`` are what
    smoothing takes from pairs, and from words by their distinct predecessors, seen once, twice and
    more often; ``word_rest`` is the probability mass that goes to all words alike. ``parts`` names the
    arrays of word statistics that were written; there is none for words without any."""

    folder: str
    word_shards: tuple[int, ...]
    pair_shards: tuple[int, ...]
    tokens: int
    distinct_pairs: int
    discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float
    parts: frozenset[str]

    @property
    def distinct_words(self) -> int:
        return sum(self.word_shards)


def train(docs: DataFrame, text: str = "text", shards: int | None = None) -> BigramModel:
    """Learn a model from all texts (null counts as empty; an end follows each text).

    ``shards`` is the number of hash ranges, by default the session's number of shuffle partitions.
    Without any row every token has probability one.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "bigrams")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    packed = "shard int, keys binary, counts binary"

    def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted((hashes for _, _, hashes, _ in _streams(batches)), shards, lambda keys: keys)

    def write_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        save(folder, f"words-{shard}", keys)
        save(folder, f"word-counts-{shard}", smallest(counts))
        return pa.table([[shard], [len(keys)], [int(counts.sum())]], WORD_TOTALS)

    written = texts.mapInArrow(word_counts, packed).groupBy("shard").applyInArrow(write_words, "shard int, size long, total long")
    found = {r.shard: r for r in written.collect()}
    word_shards = tuple(found[s].size if s in found else 0 for s in range(shards))
    start = np.uint64(sum(word_shards))
    if start >= _WORD:
        raise ValueError("more distinct words than 32 bits can number")

    def pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashTable(folder, "words", "word-counts", word_shards)
        pairs = (_pairs(vocabulary.find(hashes)[0], bounds, start) for _, _, hashes, bounds in _streams(batches))
        yield from _counted(pairs, shards, mix)

    def write_pairs(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        hashes = mix(keys)
        order = np.argsort(hashes)
        save(folder, f"pairs-{shard}", hashes[order])
        save(folder, f"pair-counts-{shard}", smallest(counts[order]))
        kinds = [counts == 1, counts == 2, counts >= 3]
        at = runs(keys >> _HALF)
        followers = np.stack([np.add.reduceat(c.astype(np.uint64), at) for c in (counts, *kinds)])
        words = np.sort(keys & _WORD)
        first = runs(words)
        preceding = np.diff(np.append(first, len(words))).astype(np.uint64)[None]
        rows = [*_by_part("followers", (keys >> _HALF)[at], followers), *_by_part("preceding", words[first], preceding)]
        rows.append(("pairs", shard, b"", _count_of_counts(counts).tobytes()))
        return pa.table([list(c) for c in zip(*rows)], STATISTICS)

    def write_statistics(table: pa.Table) -> pa.Table:
        kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
        if kind == "pairs":
            return pa.table([[kind], [part], [np.frombuffer(table["values"][0].as_py(), np.int64)]], TOTALS)
        sums = np.zeros((4 if kind == "followers" else 1, WORDS_AT_ONCE), np.uint64)
        for ids, values in zip(table["ids"].to_pylist(), table["values"].to_pylist()):
            at = unpack(ids, np.uint32)
            sums[:, at] += unpack(values).reshape(len(sums), -1)
        save(folder, f"{kind}-{part}", smallest(sums))
        return pa.table([[kind], [part], [_count_of_counts(sums[0])]], TOTALS)

    merged = texts.mapInArrow(pair_counts, packed).groupBy("shard").applyInArrow(write_pairs, "kind string, part int, ids binary, values binary")
    statistics = merged.groupBy("kind", "part").applyInArrow(write_statistics, "kind string, part int, totals array<long>").collect()
    totals = {k: np.sum([r.totals for r in statistics if r.kind == k] or [[0] * 5], 0) for k in ("pairs", "preceding")}
    pair_sizes = {r.part: int(r.totals[4]) for r in statistics if r.kind == "pairs"}
    word_discounts = _discounts(totals["preceding"])
    seen = [totals["preceding"][0], totals["preceding"][1], totals["preceding"][4] - totals["preceding"][:2].sum()]
    distinct_pairs = int(totals["pairs"][4])
    return BigramModel(
        folder,
        word_shards,
        tuple(pair_sizes.get(s, 0) for s in range(shards)),
        sum(r.total for r in found.values()),
        distinct_pairs,
        _discounts(totals["pairs"]),
        word_discounts,
        float(np.dot(seen, word_discounts)) / distinct_pairs if distinct_pairs else 1.0,
        frozenset(f"{r.kind}-{r.part}" for r in statistics if r.kind != "pairs"),
    )


def score(docs: DataFrame, model: BigramModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of each whole text, its end included.

    Returns the identifier, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``base_score`` (single words with one added to each count) and ``score`` (the model). A null
    text counts as empty and has one token, its end. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch, texts, hashes, bounds in _streams(batches):
            known, base, scores = scorer.scores(hashes, bounds)
            columns = [np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in (known, base, scores))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(texts.first, len(texts)), *map(pa.array, columns)],
                [id_column, "n_tokens", "n_known", "base_score", "score"],
            )

    return rows.mapInArrow(scored, f"`{id_column}` {kind}, n_tokens long, n_known long, base_score double, score double")


class HashTable:
    """Sorted arrays of hashes, one for each range of hashes, and an array of counts beside each."""

    def __init__(self, folder: str, keys: str, counts: str, sizes: tuple[int, ...]):
        self.keys = [mapped(folder, f"{keys}-{s}") if n else None for s, n in enumerate(sizes)]
        self.counts = [mapped(folder, f"{counts}-{s}") if n else None for s, n in enumerate(sizes)]
        self.offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash among all hashes in order (-1 if it isn't there) and its count."""
        order = np.argsort(hashes)
        ordered = hashes[order]
        first = runs(ordered)
        distinct = ordered[first]
        places, counts = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct), np.int64)
        edges = np.searchsorted(shard_of(distinct, len(self.keys)), np.arange(len(self.keys) + 1))
        for s in np.flatnonzero(np.diff(edges)):
            if (keys := self.keys[s]) is None:
                continue
            part = slice(edges[s], edges[s + 1])
            at = np.minimum(np.searchsorted(keys, distinct[part]), len(keys) - 1)
            there = keys[at] == distinct[part]
            places[part] = np.where(there, at + self.offsets[s], -1)
            counts[part] = np.where(there, self.counts[s][at], 0)
        out = np.empty((2, len(hashes)), np.int64)
        lengths = np.diff(np.append(first, len(hashes)))
        out[0, order], out[1, order] = np.repeat(places, lengths), np.repeat(counts, lengths)
        return out[0], out[1]


class Scorer:
    """The arrays of a model, mapped into the memory of a worker."""

    def __init__(self, model: BigramModel):
        self.model = model
        self.words = HashTable(model.folder, "words", "word-counts", model.word_shards)
        self.pairs = HashTable(model.folder, "pairs", "pair-counts", model.pair_shards)
        parts = range(-(-(model.distinct_words + 1) // WORDS_AT_ONCE)) if model.distinct_pairs else []
        self.statistics = {
            k: [mapped(model.folder, name) if (name := f"{k}-{p}") in model.parts else None for p in parts] for k in ("followers", "preceding")
        }

    def _of_words(self, kind: str, ids: np.ndarray) -> np.ndarray:
        """Statistics of words by their number; zero for words that aren't known (-1)."""
        rows = 4 if kind == "followers" else 1
        out = np.zeros((rows, len(ids)))
        part = ids // WORDS_AT_ONCE
        for p, values in enumerate(self.statistics[kind]):
            if values is not None and len(at := np.flatnonzero(part == p)):
                out[:, at] = values[:, ids[at] % WORDS_AT_ONCE]
        return out

    def scores(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether it is known, its log10 probability alone and after the one before."""
        model = self.model
        ids, counts = self.words.find(hashes)
        base = np.log10((counts + 1) / (model.tokens + model.distinct_words + 1))
        distinct, back = np.unique(np.append(ids, model.distinct_words), return_inverse=True)
        preceding = self._of_words("preceding", distinct)[0]
        alone = np.maximum(preceding - _taken(preceding, model.word_discounts), 0) / max(model.distinct_pairs, 1)
        alone = (alone + model.word_rest / (model.distinct_words + 1))[back[:-1]]
        total, once, twice, more = self._of_words("followers", distinct)
        rest = (once * model.discounts[0] + twice * model.discounts[1] + more * model.discounts[2]) / np.maximum(total, 1)
        before = np.empty(len(ids), np.int64)
        before[1:] = back[:-2]
        before[bounds[:-1]] = back[-1]
        keys = _pairs(ids, bounds, np.uint64(model.distinct_words))
        seen = self.pairs.find(mix(keys))[1]
        seen[(ids < 0) | (distinct[before] < 0)] = 0
        after = np.maximum(seen - _taken(seen, model.discounts), 0) / np.maximum(total, 1)[before]
        return (counts > 0).astype(np.int64), base, np.log10(after + np.where(total > 0, rest, 1.0)[before] * alone)


@functools.lru_cache(maxsize=1)
def _scorer(model: BigramModel) -> Scorer:
    return Scorer(model)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The hash range, of equally wide ones, that each hash is in."""
    return ((hashes >> _HALF) * np.uint64(shards)) >> _HALF


def _streams(batches: Iterable[pa.RecordBatch]):
    """Blocks of texts as word hashes with an end after each text, and their bounds by text."""
    for batch in batches:
        for texts in text_blocks(batch, "text"):
            words = words_of(texts)
            bounds = words.bounds + np.arange(len(texts) + 1)
            hashes = np.full(bounds[-1], END)
            inside = np.ones(len(hashes), bool)
            inside[bounds[1:] - 1] = False
            hashes[inside] = words.hashes()
            yield batch, texts, hashes, bounds


def _pairs(ids: np.ndarray, bounds: np.ndarray, start: np.uint64) -> np.ndarray:
    """Each word's number below that of the word before it, which is ``start`` at a text's start."""
    words = ids.astype(np.uint64) & _WORD
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[bounds[:-1]] = start
    return before << _HALF | words


def _counted(streams: Iterable[np.ndarray], shards: int, hashed) -> Iterator[pa.RecordBatch]:
    """Distinct keys with their counts, in a row for each range of their hashes."""
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        first = runs(keys)
        counts, keys = np.diff(np.append(first, len(keys))).astype(np.uint64), keys[first]
        shard = shard_of(hashed(keys), shards).astype(np.uint16 if shards < 1 << 16 else np.uint32)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        some = np.flatnonzero(np.diff(edges))
        parts = [order[edges[s] : edges[s + 1]] for s in some]
        columns = [pa.array(some, pa.int32()), *(pa.array([pack(x[p]) for p in parts], pa.binary()) for x in (keys, counts))]
        return pa.RecordBatch.from_arrays(columns, ["shard", "keys", "counts"])

    for keys in streams:
        held.append(keys)
        size += len(keys)
        if size >= KEYS_AT_ONCE:
            yield rows()
            held, size = [], 0
    if size:
        yield rows()


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """The distinct keys of all rows of one hash range in order, and their summed counts."""
    keys, counts = (np.concatenate([unpack(x) for x in table[c].to_pylist()]) for c in ("keys", "counts"))
    order = np.argsort(keys)
    first = runs(keys[order])
    return table["shard"][0].as_py(), keys[order][first], np.add.reduceat(counts[order], first)


def _by_part(kind: str, ids: np.ndarray, values: np.ndarray) -> Iterator[tuple[str, int, bytes, bytes]]:
    """Statistics of words in the order of their numbers, in a row for each array they go to."""
    part = (ids // np.uint64(WORDS_AT_ONCE)).astype(np.int64)
    first = runs(part)
    for a, b in zip(first, np.append(first[1:], len(part))):
        at = (ids[a:b] % np.uint64(WORDS_AT_ONCE)).astype(np.uint32)
        yield kind, int(part[a]), pack(at), pack(np.ascontiguousarray(values[:, a:b]).ravel())


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4, and how many there are above zero."""
    return np.array([*(np.count_nonzero(counts == k) for k in (1, 2, 3, 4)), np.count_nonzero(counts)], np.int64)


def _discounts(n: np.ndarray) -> tuple[float, float, float]:
    """What is taken from counts of one, two, and three or more, by the counts of counts. Where a
    small corpus lacks one of these, the usual values for large ones stand in."""
    n1, n2, n3, n4 = (float(x) for x in n[:4])
    if min(n1, n2, n3, n4) == 0:
        return 0.6, 1.1, 1.4
    share = n1 / (n1 + 2 * n2)
    found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return tuple(float(np.clip(d, 0.05, k)) for k, d in enumerate(found, 1))


def _taken(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]
