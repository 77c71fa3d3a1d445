"""URL rules applied through a cascade of Bloom filters.

The first filter holds the listed keys, the second those other keys of the corpus that the first
lets through, the third the listed keys that the second lets through, and so on until none is left.
For every key of the corpus the cascade then answers exactly, without a join. The first filter is
made so selective for the corpus that the later ones are no larger than the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: False-positive rate of the filters after the first.
LATER_RATE = 0.5


@dataclass(frozen=True)
class BloomFilter:
    """``size`` bits in 64-bit words. ``depth`` is the place in the cascade: it changes the bits of
    a key from filter to filter, so that keys that share them in one don't in the next."""

    bits: np.ndarray
    size: int
    hashes: int
    depth: int

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys with these two hashes may have been added."""
        there = np.ones(len(first), bool)
        for k in range(self.depth, self.depth + self.hashes):
            at = (first + np.uint64(k) * second) % np.uint64(self.size)
            there &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return there


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomFilter, ...]

    def lists(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys of the corpus are listed, exactly."""
        listed = np.zeros(len(first), bool)
        left = np.arange(len(first))
        for level in self.levels:
            left = left[level.has(first[left], second[left])]
            listed[left] = ~listed[left]  # each level that lets a key through reverses the answer
        return listed


def bloom_filter(keys: DataFrame, count: int, rate: float, depth: int = 0) -> BloomFilter:
    """A filter of the key hashes ``first`` and ``second``, built by Spark: what reaches the driver
    is the finished filter, whose size follows ``count``."""
    hashes = max(1, round(-math.log2(rate)))
    size = max(64, math.ceil(count * hashes / math.log(2))) + depth
    bits = np.zeros(-(-size // 64), np.uint64)
    each = keys.select("first", "second", F.explode(F.sequence(F.lit(depth), F.lit(depth + hashes - 1))).alias("k"))
    at = each.select(((F.col("first") + F.col("k") * F.col("second")) % size).alias("at"))
    filled = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits"))
    for word, value in filled.collect():
        bits[word] = np.uint64(value & 0xFFFFFFFFFFFFFFFF)
    return BloomFilter(bits, size, hashes, depth)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade that tells the keys of ``listed`` from all others in ``universe``; both hold the
    two hashes of keys, ``first`` and ``second``, in any number of rows."""
    folder = new_run_dir(listed.sparkSession, "cascade")
    inside = stage(listed.distinct(), f"{folder}/listed")
    count, all_keys = inside.count(), universe.agg(F.approx_count_distinct("first")).first()[0]
    outside, levels = universe, []
    rate = min(LATER_RATE, math.sqrt(0.5) * count / max(all_keys, 1))
    while count:
        levels.append(bloom_filter(inside, count, max(rate, 1e-12), len(levels)))
        passed = outside.mapInArrow(_passing(levels[-1]), "first long, second long").distinct()
        if len(levels) == 1:
            passed = passed.join(F.broadcast(inside) if count < 1_000_000 else inside, ["first", "second"], "left_anti")
        inside, outside = stage(passed, f"{folder}/{len(levels)}"), inside
        count, rate = inside.count(), LATER_RATE
    return Cascade(tuple(levels))


def _passing(level: BloomFilter):
    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.has(*_hashes(batch.column("first"), batch.column("second")))))

    return passing


def _hashes(*columns: pa.Array) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False).astype(np.uint64) for c in columns]


def _first(key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 2)


def _second(key: Column | str) -> Column:
    """A second hash, so short that up to 64 of it can be added to the first."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("second")), 8)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: the host follows the first ``://`` and ends before ``/``, ``?`` or
    ``#``, with A-Z in lower case; the path goes on to ``?`` or ``#``. Both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that decides on it and its ``verdict``.

    ``rules`` has a ``rule`` (a host, then a path from its first slash on) and its ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains where the path starts with
    the rule's. The longest rule decides, of equally long ones that with the longer host, and of the
    same rule with both verdicts ``block``. Pages that no rule fits are allowed, with a null
    ``rule``; so are null URLs and those without ``://``. Empty tables of pages or rules are fine.
    """
    lengths = [r[0] for r in rules.select(F.length("rule") - F.length(F.substring_index("rule", "/", 1))).distinct().collect() if r[0] is not None]
    host, path = url_parts(F.col(f"`{url}`").cast("string"))
    parts = pages.select(F.col(f"`{id_column}`").alias("id"), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths, reverse=True)))
    fitting = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(h, p))))
    keyed = parts.withColumn("keys", fitting if lengths else F.array().cast("array<string>"))
    universe = keyed.select(F.explode("keys").alias("key")).select(_first("key").alias("first"), _second("key").alias("second"))
    cascades = {
        verdict: build_cascade(rules.where(F.col("verdict") == verdict).select(_first("rule").alias("first"), _second("rule").alias("second")), universe)
        for verdict in ("block", "allow")
    }

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten()
            hashes = _hashes(batch.column("first").flatten(), batch.column("second").flatten())
            blocked, allowed = (cascades[v].lists(*hashes) for v in ("block", "allow"))
            counts = batch.column("keys").value_lengths().to_numpy()
            listed = np.flatnonzero(blocked | allowed)
            page = np.repeat(np.arange(len(batch)), counts)[listed]
            texts = keys.take(pa.array(listed)).to_pylist()
            best: dict[int, tuple[str, str]] = {}
            for i, at, key in zip(page.tolist(), listed.tolist(), texts):
                if i not in best or len(key) > len(best[i][0]):
                    best[i] = (key, "block" if blocked[at] else "allow")
            found = [best.get(i, (None, "allow")) for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "host", "path")), *(pa.array([f[k] for f in found], pa.string()) for k in (0, 1))],
                [id_column, "host", "path", "rule", "verdict"],
            )

    hashed = keyed.withColumns({"first": F.transform("keys", _first), "second": F.transform("keys", _second)})
    kind = dict(parts.dtypes)["id"]
    return hashed.mapInArrow(judged, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
