"""Texts that share most of their word n-grams: a Jaccard join by MinHash banding.

Every text gets a MinHash signature in bands. Texts that agree in a whole band are candidates; the
shuffle on band hashes carries identifiers only. Candidates that hang together are then brought
together once with their texts, in blocks of bounded size, and every pair is verified on its full
n-gram sets. Copies with the same words count as one text with a multiplicity throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.batches import mix, ngrams, runs, text_blocks, words_of
from tablesync.llm.components import connected_components
from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: Texts, and characters, of candidates that are compared at once. Larger sets of candidates are
#: cut into blocks, and every pair of blocks is compared.
BLOCK_TEXTS = 2048
BLOCK_CHARACTERS = 32 << 20
#: N-grams whose MinHash values are held at once.
GRAMS_AT_ONCE = 1 << 15
#: Fixes the hash functions, so that signatures of different runs can be compared.
SEED = 7_402_113


def banding(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band, so that a pair of texts just at ``threshold`` becomes a candidate
    with probability ``recall``: the most rows, and so the fewest false candidates, for which the
    bands needed stay within ``most_hashes`` MinHash values."""
    for rows in range(most_hashes, 0, -1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-min(threshold**rows, 1 - 1e-12))))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"{most_hashes} hashes are too few for a recall of {recall} at {threshold}")


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its identifier, ``class_id``, ``n_links`` and ``copies`` (long).

    Two documents are linked if the sets of their ``words``-grams (A-Z in lower case, words split at
    ASCII white space) have a Jaccard similarity of at least ``threshold``; a shorter text is one
    n-gram. ``n_links`` counts the other documents that a document is linked to, ``copies`` those
    rows with the same words, itself included. A class holds what is linked directly or through
    others, and is named after its smallest identifier. Null, empty and blank texts have no n-gram
    and no links. Identifiers must be whole numbers; an empty table gives an empty result.
    """
    bands, rows = banding(threshold, recall)
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    signatures = texts.mapInArrow(_signer(words, bands, rows), "id long, wording string, bands array<long>")
    signatures = stage(signatures, f"{folder}/signatures")
    # A few rows per wording and task reach the shuffle, however many copies there are.
    wordings = signatures.where(F.size("bands") > 0).groupBy("wording").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    wordings = stage(wordings, f"{folder}/wordings")

    banded = wordings.select("first_id", F.posexplode("bands").alias("band", "value"))
    leaders = banded.groupBy("band", "value").agg(F.min("first_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(banded.join(leaders, ["band", "value"]).select(F.col("first_id").alias("a"), F.col("leader").alias("b")))
    links = stage(_verified(texts, wordings, candidates, threshold, words), f"{folder}/links")

    classes = connected_components(links.select(F.col("id").alias("a"), F.col("label").alias("b")))
    counted = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    of_wording = (
        wordings.select("wording", "copies", F.col("first_id").alias("id"))
        .join(counted, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("wording", "copies", F.coalesce("component", "id").alias("class_id"), F.coalesce("linked", F.lit(0)).alias("linked"))
    )
    return signatures.select("id", "wording").join(of_wording, "wording", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("linked") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _signer(words: int, bands: int, rows: int):
    """Signatures of whole texts: a hash of all their words in order, and a value for each band."""
    salts, factors = np.random.default_rng(SEED).integers(0, 2**64, (2, bands * rows), dtype=np.uint64)
    factors |= np.uint64(1)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch, "text"):
                found = words_of(texts)
                grams, bounds = ngrams(found.hashes(), found.bounds, words)
                some = np.flatnonzero(np.diff(bounds))
                lowest = _lowest(grams, bounds[:-1][some], salts, factors)
                values = np.zeros((len(some), bands), np.uint64)
                for row in range(rows):
                    values = mix(values + lowest[:, row::rows])
                wording = _wordings(grams, bounds)
                sizes = np.zeros(len(texts) + 1, np.int32)
                sizes[some + 1] = bands
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(texts.first, len(texts)),
                        pa.array(wording, pa.string()),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(values.view(np.int64).ravel())),
                    ],
                    ["id", "wording", "bands"],
                )

    return signed


def _lowest(grams: np.ndarray, starts: np.ndarray, salts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash values: for each text and hash function, the lowest value of its n-grams. Long
    stretches of n-grams are taken in pieces that stay in the processor's cache."""
    out = np.full((len(starts), len(salts)), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(grams), GRAMS_AT_ONCE):
        piece = grams[a : a + GRAMS_AT_ONCE]
        first, last = np.searchsorted(starts, [a, a + len(piece)])
        inside = starts[first:last] - a
        if not len(inside) or inside[0] > 0:  # the piece begins within a text
            inside, first = np.concatenate(([0], inside)), first - 1
        for k, (salt, factor) in enumerate(zip(salts, factors)):
            values = np.minimum.reduceat((piece ^ salt) * factor, inside)
            out[first:last, k] = np.minimum(out[first:last, k], values)
    return out


def _wordings(grams: np.ndarray, bounds: np.ndarray) -> list[str]:
    """A 128-bit hash of each text's n-grams in order, as text."""
    place = np.arange(len(grams)) - np.repeat(bounds[:-1], np.diff(bounds))
    halves = []
    for salt in (np.uint64(0x51), np.uint64(0xA7)):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams + mix(place.astype(np.uint64) * np.uint64(2) ^ salt)), dtype=np.uint64)))
        halves.append(sums[bounds[1:]] - sums[bounds[:-1]])
    return [f"{a:016x}{b:016x}" for a, b in zip(*(h.tolist() for h in halves))]


def _verified(texts: DataFrame, wordings: DataFrame, candidates: DataFrame, threshold: float, words: int) -> DataFrame:
    """Links between wordings: ``id``, the number of documents ``linked`` to it in a block, and a
    ``label`` that the linked texts of a block share."""
    members = candidates.withColumnRenamed("node", "id").join(wordings.select(F.col("first_id").alias("id"), "copies"), "id")
    members = members.join(texts.where("id is not null"), "id").dropDuplicates(["id"])
    members = stage(members, new_run_dir(texts.sparkSession, "candidates"))
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.length("text")) / BLOCK_CHARACTERS)).cast("int").alias("blocks")
    )
    blocked = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "text"
    )
    # As many partitions as the session wants: comparing takes long for its bytes, so Spark shouldn't join them.
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = paired.repartition(partitions, "component", "i", "j").sortWithinPartitions("component", "i", "j")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["component", "i", "j"]):
            ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
            linked = similar(_gram_sets(group, words), threshold)
            if group["i"][0].as_py() != group["j"][0].as_py():
                linked &= block[:, None] != block[None, :]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, linked @ copies, _labels(linked, ids))], ["id", "linked", "label"])

    return together.mapInArrow(compared, "id long, linked long, label long")


def _groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key together, from batches that are sorted by the keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1), len(batch)]
        if held and [held[-1].column(k)[-1].as_py() for k in keys] != values[:, 0].tolist():
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(edges, edges[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _gram_sets(group: pa.Table, words: int) -> list[np.ndarray]:
    """The distinct n-grams of each text."""
    sets = []
    for batch in group.to_batches():
        for texts in text_blocks(batch, "text"):
            found = words_of(texts)
            grams, bounds = ngrams(found.hashes(), found.bounds, words)
            sets += [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
    return sets


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of n-gram sets have a Jaccard similarity of at least ``threshold``. The sizes of
    all intersections come from products of slices of the matrix of texts and shared n-grams."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    first = runs(grams[order])
    counts = np.diff(np.append(first, len(grams)))
    shared = np.repeat(counts > 1, counts)
    column = np.repeat(np.cumsum(counts > 1) - 1, counts)[shared]
    owner = owner[order][shared]
    both = np.zeros((n, n), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, (1 << 22) // n))
    for a in range(0, columns, width):
        part = slice(*np.searchsorted(column, [a, a + width]))
        matrix = np.zeros((n, width), np.float32)
        matrix[owner[part], column[part] - a] = 1
        both += matrix @ matrix.T
    linked = both / (sizes[:, None] + sizes[None, :] - both).astype(np.float64) >= threshold
    np.fill_diagonal(linked, False)
    return linked


def _labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest identifier that each text is connected to."""
    labels = ids.copy()
    a, b = np.nonzero(linked)
    while True:
        lower = labels.copy()
        np.minimum.at(lower, a, labels[b])
        if (lower == labels).all():
            return labels
        labels = lower


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = 5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates, that with the smallest
    identifier, all columns unchanged.

    Rows are judged one by one: if several share an identifier, or have none, each stays or goes by
    its own text, and yields to documents with an identifier of their own."""
    folder = new_run_dir(docs.sparkSession, "distinct")
    key = next(name for name in ("_row", *(f"_row_{k}" for k in range(len(docs.columns)))) if name not in docs.columns)
    rows = _numbered(docs, id_column, key, folder)
    classes = near_duplicates(rows, threshold, words, id_column=key, text=text)
    dropped = stage(classes.where(F.col(key) != F.col("class_id")).select(key), f"{folder}/dropped")
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def _numbered(docs: DataFrame, id_column: str, key: str, folder: str) -> DataFrame:
    """``docs`` with a number of its own for each row in ``key``: the identifier, or a hash above all
    usual identifiers for rows that don't have one to themselves."""
    identifier = F.col(f"`{id_column}`").cast("long")
    rows = docs.withColumn(key, identifier)
    shared = rows.groupBy(F.col(key).alias("_shared")).agg(F.count("*").alias("_rows")).where("_rows > 1 or _shared is null").select("_shared")
    shared = stage(shared, f"{folder}/shared")
    if shared.isEmpty():
        return rows
    same = F.col(key).eqNullSafe(F.col("_shared"))
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 2).bitwiseOR(F.lit(1 << 62))
    # Written once, as the places of rows may differ when they are read again.
    others = stage(rows.join(shared, same, "left_semi").withColumn(key, place), f"{folder}/numbered")
    return rows.join(shared, same, "left_anti").unionByName(others)
