"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors get one more component that makes them equally long, so that the largest inner product is
the smallest distance and the triangle inequality holds. Shards are built, and searched for blocks
of queries, in separate tasks. A subtree is skipped if nothing in it can be nearer than ``factor``
times the distance of the farthest neighbour found so far. Factor one makes the search exact. What
a smaller one misses depends on the data: where lengths differ much, it misses most neighbours.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: Vectors of a shard, and queries that search it together.
SHARD_VECTORS, BLOCK_QUERIES = 8192, 4096
LEAF_VECTORS = 256
#: How far rounding may move a squared distance, as a share of the squared lengths.
ROUNDING = 1e-12


class VantagePointTree:
    """A binary tree over the rows of ``points``, which are equally long. Each node splits its rows in halves by their
    distance from one of them, and keeps the range of distances in each half."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.points = points
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, list[tuple[int, int, float, float]]]] = {}
        waiting = [(0, len(points))]
        while waiting:
            start, end = waiting.pop()
            if end - start <= LEAF_VECTORS:
                continue
            vantage = points[self.order[start]]
            far = np.linalg.norm(points[self.order[start:end]] - vantage, axis=1)
            by_distance = np.argsort(far, kind="stable")
            self.order[start:end] = self.order[start:end][by_distance]
            far, middle = far[by_distance], (end - start) // 2
            halves = [(start, start + middle, far[0], far[middle - 1]), (start + middle, end, far[middle], far[-1])]
            self.nodes[start, end] = (vantage, halves)
            waiting += [half[:2] for half in halves]
        self.points = points[self.order]

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query the rows of its ``k`` nearest points found, and their negated inner products;
        missing ones are -1 at infinity.

        Points are compared by inner product, as the differences between distances are lost in
        rounding when one vector is far longer than the others."""
        found = np.full((len(queries), k), -1)
        worth = np.full((len(queries), k), np.inf)
        lengths = (queries**2).sum(1) + (self.points[:1] ** 2).sum()
        waiting = [(0, len(self.order), np.arange(len(queries)), np.zeros(len(queries)))]
        while waiting:
            start, end, some, bound = waiting.pop()
            farthest = np.maximum(lengths[some] + 2 * worth[some, -1], 0)
            some = some[bound**2 <= factor**2 * farthest + ROUNDING * lengths[some]]
            if not len(some):
                continue
            if (node := self.nodes.get((start, end))) is None:
                here = -(queries[some] @ self.points[start:end].T)
                both = np.hstack([worth[some], here])
                rows = np.hstack([found[some], np.broadcast_to(self.order[start:end], here.shape)])
                best = np.argpartition(both, k - 1, axis=1)[:, :k]
                best = np.take_along_axis(best, np.argsort(np.take_along_axis(both, best, 1), axis=1), 1)
                worth[some], found[some] = np.take_along_axis(both, best, 1), np.take_along_axis(rows, best, 1)
                continue
            vantage, (inner, outer) = node
            far = np.linalg.norm(queries[some] - vantage, axis=1)
            inside = far < (inner[3] + outer[2]) / 2
            # The last to be added is searched first: each query starts in the half that it lies in.
            for half, first in ((outer, inside), (inner, ~inside), (outer, ~inside), (inner, inside)):
                least = np.maximum(np.maximum(half[2] - far, far - half[3]), 0)
                waiting.append((*half[:2], some[first], least[first]))
        return found, worth


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: it has components, all finite, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.coalesce(F.isnan(x), F.lit(True)))
    return F.coalesce(finite & F.exists(vector, lambda x: F.coalesce(x != 0, F.lit(False))), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, factor: float, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, which is a part of them.

    Returns ``query_id``, ``rank`` (from 1), the identifier and ``score``, the inner product in
    double precision; ties go to the smaller identifier. A vector is never its own neighbour, but
    copies of it are. Vectors that are null, empty or zero, or hold null or non-finite components,
    and those of another length than most, take no part. With fewer vectors than ``k`` all are
    returned; without any, or without queries, the result is empty.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vectors")

    def cleaned(rows: DataFrame) -> DataFrame:
        value = F.col(f"`{vector}`").cast("array<double>")
        return rows.select(F.col(f"`{id_column}`").cast("long").alias("id"), value.alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))

    sizes = cleaned(vectors).groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")
    )
    most = max(sizes.collect(), key=lambda r: (r.n, r.size), default=None)
    result = "query_id long, neighbours array<struct<below:double,id:long>>"
    if most is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score double")
    width, longest = most.size, most.longest

    def packed(rows: DataFrame, parts: int, name: str) -> DataFrame:
        """Each part in one row: its identifiers and its vectors."""

        def pack(table: pa.Table) -> pa.Table:
            values = table["vector"].combine_chunks().flatten().to_numpy().astype("<f8").tobytes()
            return pa.table([[table["id"].to_numpy().astype("<i8").tobytes()], [values]], pa.schema([(f"{name}_ids", pa.binary()), (name, pa.binary())]))

        rows = rows.where(F.size("vector") == width).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
        return stage(rows.groupBy("part").applyInArrow(pack, f"{name}_ids binary, {name} binary"), f"{folder}/{name}")

    shards = packed(cleaned(vectors), math.ceil(most.n / SHARD_VECTORS), "points")
    asked = cleaned(queries)
    blocks = packed(asked, math.ceil(max(1, asked.count()) / BLOCK_QUERIES), "asked")

    def unpack(ids: pa.Scalar, values: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids.as_py(), "<i8"), np.frombuffer(values.as_py(), "<f8").reshape(-1, width)

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = _shard(batch["points_ids"][row].as_py(), batch["points"][row].as_py(), width, longest)
                query_ids, wanted = unpack(batch["asked_ids"][row], batch["asked"][row])
                yield from _search_shard(shard, query_ids, wanted, k, factor)

    # Every block of queries has to search every shard; both sides hold few, large rows.
    found = shards.crossJoin(blocks).mapInArrow(searched, result)
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("neighbours"))), 1, k).alias("neighbours"))
    ranked = merged.select("query_id", F.posexplode("neighbours").alias("place", "neighbour"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("neighbour.id").alias(id_column), (-F.col("neighbour.below")).alias("score"))


@dataclass(frozen=True)
class Shard:
    """The distinct vectors of a shard and their tree. Equal vectors are one point; the identifiers of
    point ``p`` are ``members[starts[p]:starts[p + 1]]``, in order."""

    distinct: np.ndarray
    members: np.ndarray
    starts: np.ndarray
    tree: VantagePointTree


@functools.lru_cache(maxsize=1)  # blocks of queries follow each other for one shard
def _shard(ids: bytes, vectors: bytes, width: int, longest: float) -> Shard:
    ids, points = np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<f8").reshape(-1, width)
    order = np.argsort(ids, kind="stable")
    distinct, copies = np.unique(points[order], axis=0, return_inverse=True)
    by_point = np.argsort(copies, kind="stable")
    starts = np.searchsorted(copies[by_point], np.arange(len(distinct) + 1))
    lift = np.sqrt(np.maximum(longest - (distinct**2).sum(1), 0))
    return Shard(distinct, ids[order][by_point], starts, VantagePointTree(np.column_stack([distinct, lift])))


def _search_shard(shard: Shard, query_ids: np.ndarray, wanted: np.ndarray, k: int, factor: float) -> Iterator[pa.RecordBatch]:
    """The nearest neighbours in one shard, as pairs of negated score and identifier in order.

    One point more than needed is searched, as a query finds itself, and another to see whether the
    last place is tied. Then the tied points are compared by their exact scores and identifiers."""
    members, starts = shard.members, shard.starts
    rows, found = shard.tree.search(np.column_stack([wanted, np.zeros(len(wanted))]), k + 2, factor)
    rounding = 1e-12 * np.sqrt((wanted**2).sum(1) * (shard.tree.points[:1] ** 2).sum())
    with np.errstate(invalid="ignore"):  # missing points are infinitely far
        tied = found[:, k + 1] - found[:, k] <= rounding
    counts, below, neighbours = [], [], []
    for query, query_id, some, tie in zip(wanted, query_ids, rows, tied):
        some = some[some >= 0]
        if tie:
            exact = (shard.distinct * query).sum(1)
            some = np.flatnonzero(exact >= np.partition(exact, -k - 1)[-k - 1])
        scores = -(shard.distinct[some] * query).sum(1)
        each = [members[starts[p] : starts[p] + min(starts[p + 1] - starts[p], k + 1)] for p in some]
        own = np.concatenate(each) if each else np.empty(0, np.int64)
        worth = np.repeat(scores, [len(e) for e in each])
        kept = own != query_id
        own, worth = own[kept], worth[kept]
        best = np.lexsort((own, worth))[:k]
        counts.append(len(best))
        below.append(worth[best])
        neighbours.append(own[best])
    if counts:
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(below)), pa.array(np.concatenate(neighbours))], ["below", "id"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pairs)
        yield pa.RecordBatch.from_arrays([pa.array(query_ids), lists], ["query_id", "neighbours"])
