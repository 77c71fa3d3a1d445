"""Texts of Arrow batches as NumPy arrays: bytes, words, word hashes and word n-grams.

Tokenising a corpus word by word in Python costs more than everything that follows it. Here the
bytes of many texts are handled at once: a word is a run of bytes that are not ASCII white space,
and its hash is a polynomial over its bytes, taken from running sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one text is never cut.
BLOCK_BYTES = 1 << 23
#: Bytes whose running sum is held at once; longer words are hashed on their own.
SPAN_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(SPAN_BYTES, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWERS = _powers(_BASE)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that every bit depends on every other."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@dataclass
class Texts:
    """Consecutive rows of a batch: ``data`` holds their bytes, ``offsets`` where each text starts
    and the last one ends; ``first`` is the row number of the first text in the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts in order. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``;
    word ``j`` has the bytes ``starts[j]`` to ``ends[j]`` of ``data``, with A-Z in lower case."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        return hash_spans(self.data, self.starts, ends)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of a batch (null counts as empty) in blocks of about ``most`` bytes."""
    column_values = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    n = len(column_values)
    if not n:
        return
    _, offset_buffer, data_buffer = column_values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, n + 1, column_values.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        stop = min(stop, n)
        yield Texts(at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


def words_of(texts: Texts, letters: bool = False) -> Words:
    """Split texts into words: runs of bytes other than space, tab, line and page breaks, or with
    ``letters`` runs of ASCII letters, digits and whatever is beyond ASCII."""
    data = _LOWER[texts.data]
    inside = (_LETTERS if letters else _IN_WORD)[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges in ascending order; equal bytes have equal hashes anywhere."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(ends, base + SPAN_BYTES, "right"))
        if stop <= at:
            digest = hashlib.blake2b(data[base : ends[at]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        size = int(ends[stop - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base : base + size]] * _POWERS[:size], out=sums[1:])
        left, right = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = (sums[right] - sums[left]) * _INVERSE_POWERS[left]
        at = stop
    return mix(out)


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and their bounds by text.

    A text of one to ``n - 1`` words has one n-gram, all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    sums = hashes.copy()
    for k in range(1, min(n, len(hashes))):
        factor = np.uint64(pow(_BASE, k, 2**64))
        following = np.zeros_like(hashes)
        following[: len(hashes) - k] = hashes[k:] * factor
        following[at + k >= last] = 0
        sums += following
    whole = (at + n <= last) | (at == np.repeat(bounds[:-1], counts))
    kept = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(sums[whole]), np.concatenate(([0], np.cumsum(kept)))


def pack(values: np.ndarray) -> bytes:
    """Integers with their bytes of equal rank side by side, which Spark compresses well when the
    values are sorted or small."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    """The integers that ``pack`` packed."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in an ordered array."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.empty(0, np.int64)
