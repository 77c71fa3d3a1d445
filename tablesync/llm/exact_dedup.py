"""Exact duplicates of whole texts, found by owners that keep the texts in Patricia tries.

Every distinct text has one owner, chosen by its length and content hash. Each task first collapses
its own copies, so an owner gets a text once per task and not once per copy. The owner inserts the
full byte strings into a compressed radix trie; texts are equal if they end at the same node, which
holds the identifier that stays and the number of rows.
"""

from __future__ import annotations

import contextlib
import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.hash_sets import is_listed, write_hashes
from tablesync.staging import stage
from tablesync.workspace import new_run_dir

#: Bytes of text that a trie holds before it moves subtrees to disk.
TRIE_BYTES = 128 << 20


class Node:
    """``label`` is the run of bytes on the edge to this node. Where a text ends, ``best`` is the
    identifier that stands for it and ``count`` the number of its rows."""

    __slots__ = ("label", "children", "best", "count")

    def __init__(self, label: bytes):
        self.label, self.children, self.best, self.count = label, {}, None, 0


class PatriciaTrie:
    """A compressed radix trie from byte strings to one identifier and a number of rows each.

    ``best`` picks one of two identifiers (``min`` or ``max``). When the labels exceed
    ``most_bytes``, the largest subtree below the topmost fork moves to a file, and later strings
    of that subtree are appended there. ``items`` then builds one such subtree after the other.
    """

    def __init__(self, best: Callable[[int, int], int] = min, most_bytes: int = TRIE_BYTES):
        self.root, self.best, self.most_bytes, self.held = Node(b""), best, most_bytes, 0
        self.on_disk: dict[bytes, BinaryIO] = {}

    def insert(self, text: bytes, identifier: int | None, count: int = 1) -> None:
        for prefix, file in self.on_disk.items():
            if text.startswith(prefix):
                pickle.dump((text, identifier, count), file)
                return
        node = self._node_for(text)
        if identifier is not None:
            node.best = identifier if node.best is None else self.best(node.best, identifier)
        node.count += count
        if self.held > self.most_bytes:
            self._spill()

    def _node_for(self, text: bytes) -> Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.held += len(child.label)
                return child
            if not text.startswith(child.label, at):
                shared = shared_length(child.label, text[at : at + len(child.label)])
                fork = node.children[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        return node

    def _spill(self) -> None:
        fork, path = self.root, b""
        while len(fork.children) == 1 and not fork.count:
            fork = next(iter(fork.children.values()))
            path += fork.label
        if not fork.children:
            return  # one text alone
        sizes = {byte: sum(len(n.label) for _, n in walk(child, b"")) for byte, child in fork.children.items()}
        largest = max(sizes, key=sizes.__getitem__)
        file = self.on_disk[path + bytes([largest])] = tempfile.TemporaryFile()
        for text, node in walk(fork.children.pop(largest), path):
            if node.count:
                pickle.dump((text, node.best, node.count), file)
        self.held -= sizes[largest]

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Each distinct string once, with its identifier and its number of rows."""
        yield from ((text, node.best, node.count) for text, node in walk(self.root, b"") if node.count)
        self.root, self.held = Node(b""), 0
        for file in self.on_disk.values():
            subtree = PatriciaTrie(self.best, self.most_bytes)
            file.seek(0)
            with file, contextlib.suppress(EOFError):
                while True:
                    subtree.insert(*pickle.load(file))
            yield from subtree.items()
        self.on_disk = {}


def walk(node: Node, path: bytes) -> Iterator[tuple[bytes, Node]]:
    """A node and all below it, each with the bytes that lead to it; ``path`` leads to the first."""
    stack = [(path, node)]
    while stack:
        above, node = stack.pop()
        text = above + node.label
        yield text, node
        stack.extend((text, child) for child in node.children.values())


def shared_length(a: bytes, b: bytes) -> int:
    """The number of leading bytes that two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def duplicate_groups(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document, saying which document stays for its text.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. Of equal
    texts the ``smallest`` or ``largest`` identifier stays. Returns the identifier, ``keep_id``,
    ``group_size`` (long), ``kept`` and ``text_sha256`` (lowercase hex of the normalised text).
    Rows that repeat an identifier stay or go together. A null identifier never stands for others;
    texts that have no other keep all their rows. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = min if keep == "smallest" else max
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(best)
        for batch in batches:
            for identifier, data in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                trie.insert((data or b"").lower(), identifier)
            if trie.held > TRIE_BYTES // 4:
                yield from _owner_rows(trie)
        yield from _owner_rows(trie)

    def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(best)
        for batch in batches:
            for data, identifier, count in zip(*(batch[c].to_pylist() for c in ("bytes", "keep_id", "group_size"))):
                trie.insert(data, identifier, count)
        repeated = [(hashlib.sha256(t).hexdigest(), i, n) for t, i, n in trie.items() if n > 1]
        if repeated:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*repeated)], ["text_sha256", "keep_id", "group_size"])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256((t or b"").lower()).hexdigest() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.string())], ["id", "text_sha256"])

    owners = rows.mapInArrow(collapsed, "length long, hash long, bytes binary, keep_id long, group_size long")
    groups = owners.repartition("length", "hash").mapInArrow(grouped, "text_sha256 string, keep_id long, group_size long")
    groups = stage(groups, new_run_dir(docs.sparkSession, "text-groups"))
    return (
        rows.mapInArrow(hashed, "id long, text_sha256 string")
        .join(groups, "text_sha256", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("keep_id", F.when(F.col("group_size").isNull(), F.col("id"))).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
            "text_sha256",
        )
    )


def _owner_rows(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
    """Empty a trie into rows for the owners of its texts, a few megabytes at a time."""
    names = ["length", "hash", "bytes", "keep_id", "group_size"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    rows, size = [], 0
    for text, identifier, count in trie.items():
        digest = hashlib.sha256(text).digest()
        rows.append((len(text), int.from_bytes(digest[:8], "little", signed=True), text, identifier, count))
        size += len(text)
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def text_digest(text: Column) -> Column:
    """The ``text_sha256`` of ``duplicate_groups``. Read as Latin-1 every byte is a character, so that
    only A-Z change."""
    characters = F.decode(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), "ISO-8859-1")
    return F.sha2(F.encode(F.translate(characters, ascii_uppercase, ascii_lowercase), "ISO-8859-1"), 256)


def drop_duplicates(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged (see ``duplicate_groups``
    for what counts as equal and which document stays).

    Rows go by identifier and text, so an identifier used for two texts loses neither. Of rows that
    repeat both, or have no identifier, one stays."""
    folder = new_run_dir(docs.sparkSession, "duplicates")
    groups = duplicate_groups(docs, keep, id_column, text).where("group_size > 1")
    # Dealt by identifier too, so that a text with very many copies doesn't end up in one task.
    keys = groups.select(F.col(f"`{id_column}`").alias("_id"), F.col("text_sha256").alias("_text"), F.col("kept").alias("_kept")).repartition("_id", "_text")
    keys = stage(keys.groupBy("_id", "_text").agg(F.first("_kept").alias("_kept"), F.count("*").alias("_rows")).where("not _kept or _rows > 1"), f"{folder}/keys")
    if keys.isEmpty():
        return docs
    # Most documents have no copy. Their identifiers show it, so only the others' texts are hashed and joined.
    identifier = F.col(f"`{id_column}`").cast("long")
    parts = write_hashes(keys.select(F.xxhash64("_id").alias("hash")), f"{folder}/identifiers")
    concerned = is_listed(F.xxhash64(identifier), f"{folder}/identifiers", parts)
    digest = next(name for name in ("_digest", *(f"_digest_{k}" for k in range(len(docs.columns)))) if name not in docs.columns)
    rows = docs.where(concerned).withColumn(digest, text_digest(F.col(f"`{text}`")))
    same = (F.col(digest) == F.col("_text")) & identifier.eqNullSafe(F.col("_id"))
    left = docs.where(~concerned).unionByName(rows.join(keys, same, "left_anti").select(docs.columns))
    # Rows that are there twice are few or none; a table of their own lets Spark see that.
    repeated = stage(keys.where("_kept"), f"{folder}/repeated")
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates([digest]).select(docs.columns))
    return left
