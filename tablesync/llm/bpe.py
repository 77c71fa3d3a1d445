"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

Each word is merged in a contiguous array of its parts and the ranks of adjacent pairs: find the
smallest rank, delete the boundary there, refresh the two neighbouring ranks. NumPy does this for
all new words of one length together. It is quadratic in the length of a word, so words beyond
``SHORT`` bytes keep their pairs in a heap instead.
Tokens are held as packed little-endian unsigned 32-bit ids, the layout that training loaders map
into memory.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes up to which a word is merged by scanning its ranks.
SHORT = 64
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: Encoded words that a worker remembers; it starts afresh beyond.
KNOWN_WORDS = 250_000
#: Texts that are cut into words at once.
TEXTS_AT_ONCE = 512
NO_RANK = 1 << 62


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: the printable
    Latin-1 bytes stand for themselves, the others take the code points from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe:
    """A vocabulary whose words end in a suffix; texts are put in NFC and lower case, and white
    space between words is dropped. ``specification`` is the JSON text of the tokenizer's file."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocabulary: dict[str, int] = model["vocab"]
        self.size = 1 + max(*vocabulary.values(), *(t["id"] for t in spec["added_tokens"]))
        self.tokens = np.full(self.size, "", dtype=object)
        for token, i in vocabulary.items():
            self.tokens[i] = token
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in specials.items():
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)])
        self.final = np.array([vocabulary[letters[b] + suffix] for b in range(256)])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.rank_of = {vocabulary[a] * self.size + vocabulary[b]: r for r, (a, b) in enumerate(merges)}
        self.pairs = np.array(sorted(self.rank_of))
        self.pair_ranks = np.array([self.rank_of[p] for p in self.pairs.tolist()])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        #: Splits a text so that every second part is a special token; never matches without any.
        self.find_specials = regex.compile("(" + ("|".join(map(regex.escape, specials)) or r"(?!)") + ")")
        self.special_ids = {text: np.uint32(i).tobytes() for text, i in specials.items()}
        self.known = dict(self.special_ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each whole text; names of special tokens become these tokens."""
        pieces = [self._pieces(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(self.special_ids)
        self._learn(set().union(*pieces).difference(self.known))
        ids_of = self.known.__getitem__
        return [b"".join(map(ids_of, text)) for text in pieces]

    def _pieces(self, text: str) -> list[str]:
        """A text cut at white space, and before and after special tokens."""
        if self.find_specials.search(text):
            return [p for i, part in enumerate(self.find_specials.split(text)) for p in ([part] if i % 2 else self._pieces(part))]
        # str.split() also cuts at the ASCII separators, which are no white space here.
        return text.split() if not SEPARATORS.search(text) else [p for p in WHITE_SPACE.split(text) if p]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that aren't known yet, and the words in them, those of one length together."""
        words_of: dict[str, list[str]] = {}
        for piece in pieces:
            text = piece
            if not text.isascii():
                # Python lower-cases a capital sigma by its place in the word; the vocabulary doesn't.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            words_of[piece] = self.find_words(text.lower())
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in set().union(*words_of.values()).difference(self.known):
            data = word.encode()
            if len(data) <= SHORT:
                by_length.setdefault(len(data), []).append((word, data))
            else:
                self.known[word] = self._merge_long(data)
        for length, same in by_length.items():
            data = np.frombuffer(b"".join([d for _, d in same]), np.uint8).reshape(-1, length)
            self._merge_short([w for w, _ in same], data)
        for piece, words in words_of.items():
            if piece not in self.known:
                self.known[piece] = b"".join([self.known[w] for w in words])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_RANK)

    def _merge_short(self, words: list[str], data: np.ndarray) -> None:
        """Words of equal length, a row each. Every round deletes one boundary in every row, so the
        rows stay equally long; those without a mergeable pair are done and leave."""
        parts = self.inner[data]
        parts[:, -1] = self.final[data[:, -1]]
        ranks = self._ranks_of(parts[:, :-1], parts[:, 1:])
        names = np.array(words, dtype=object)
        while len(names):
            width = parts.shape[1]
            lowest = ranks.argmin(1) if width > 1 else np.zeros(len(names), np.int64)
            best = ranks[np.arange(len(names)), lowest] if width > 1 else np.full(len(names), NO_RANK)
            done = best == NO_RANK
            if done.any():
                packed = parts[done].astype("<u4").tobytes()
                size = 4 * width
                self.known.update((w, packed[i * size : (i + 1) * size]) for i, w in enumerate(names[done]))
                names, parts, ranks, lowest, best = names[~done], parts[~done], ranks[~done], lowest[~done], best[~done]
                if not len(names):
                    break
            row = np.arange(len(names))
            parts[row, lowest] = self.merged[best]
            keep = np.ones(parts.shape, dtype=bool)
            keep[row, lowest + 1] = False
            parts = parts[keep].reshape(len(names), width - 1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[row, lowest] = False
            ranks = ranks[keep].reshape(len(names), width - 2)
            for beside in (lowest - 1, lowest):
                some = np.flatnonzero((beside >= 0) & (beside < width - 2))
                at = beside[some]
                ranks[some, at] = self._ranks_of(parts[some, at], parts[some, at + 1])

    def _merge_long(self, data: bytes) -> bytes:
        """One word of any length: a linked list of parts and a heap of the pairs that can merge."""
        parts = [int(self.inner[b]) for b in data[:-1]] + [int(self.final[data[-1]])]
        n, size = len(parts), self.size
        rank_of = self.rank_of.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n:
                pair = parts[left] * size + parts[right]
                if (rank := rank_of(pair)) is not None:
                    heapq.heappush(heap, (rank, left, pair))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = after[left]
            if parts[left] < 0 or right >= n or parts[left] * size + parts[right] != pair:
                continue  # one of the two has been merged since
            parts[left], parts[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, special ones included, joined by spaces."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")])


@functools.lru_cache(maxsize=2)
def _tokenizer(specification: str) -> WordBpe:
    """One tokenizer per worker process, so that its words stay known between tasks."""
    return WordBpe(specification)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with its whole ``text`` replaced by ``n_tokens`` (long) and ``token_ids`` (binary,
    four little-endian bytes per id).

    The vocabulary file is read where this is called and travels with the tasks. A null or empty
    text has no tokens. Other columns pass through, but for two of the names above, which are
    replaced; an empty table gives an empty table.
    """
    specification = _read(tokenizer_path)
    docs = docs.withColumn(text, F.col(f"`{text}`").cast("string"))
    kept = docs.drop("n_tokens", "token_ids") if text not in ("n_tokens", "token_ids") else docs
    others = [c for c in kept.columns if c != text]
    schema = ", ".join([*(f"`{c}` {t}" for c, t in kept.select(*map(_quoted, others)).dtypes), "n_tokens long", "token_ids binary"])

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(specification)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            ids = tokenizer.encode([t or "" for t in batch.column(text).to_pylist()])
            columns = {c: batch.column(c) for c in others}
            columns["n_tokens"] = pa.array([len(i) // 4 for i in ids], pa.int64())
            columns["token_ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return kept.select(*map(_quoted, others), _quoted(text)).mapInArrow(encoded, schema)


def decode(encoded: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``encoded`` with a column ``text``: the tokens of ``token_ids``, special ones included,
    joined by spaces. Null ids give an empty text; a column already named ``text`` is replaced."""
    specification = _read(tokenizer_path)
    kept = encoded.drop(text)
    schema = ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes), f"`{text}` string"])

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(specification)
        for batch in batches:
            texts = [tokenizer.decode(i.as_py() or b"") for i in batch.column("token_ids")]
            yield batch.append_column(text, pa.array(texts, pa.string()))

    return kept.mapInArrow(decoded, schema)


def _quoted(name: str):
    return F.col(f"`{name}`")
