"""Byte-level BPE encoding and decoding of whole texts.

A text is cut at single spaces, where the split pattern always cuts too, and
each distinct word of a block of texts is split and encoded once.  Pieces of similar length stand in one padded matrix of
tokens; every round merges, in each row, the leftmost pair of lowest rank,
closes the gap, and lets finished rows go.  Pairs are looked up in a hash table
held in arrays.  Very long pieces, for which rounds over whole rows would take
time by the square of the length, are merged with a priority queue instead.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from digisales.llm import text_arrays as ta

# How the rank files' tokenizers cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
LONGEST_ROW = 512
BLOCK_BYTES = 4 << 20
# Encoded words are kept between blocks up to this number.
KEPT_WORDS = 800_000
EMPTY = np.uint64(2**64 - 1)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Tokens of a rank file, and the pairs of tokens that merge into another."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(self.ids.values()) + 1
        lengths = np.zeros(self.size, np.int64)
        tokens = [b""] * self.size
        for token, i in self.ids.items():
            tokens[i], lengths[i] = token, len(token)
        self.bytes, self.lengths = np.frombuffer(b"".join(tokens), np.uint8), lengths
        self.starts = np.cumsum(lengths) - lengths
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                a, b = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
        self.pairs = pairs
        self.bits = max(8, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, EMPTY)
        self.values = np.full(1 << self.bits, NO_PAIR)
        keys, values = np.array([*pairs], np.uint64), np.array([*pairs.values()], np.int32)
        at = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[at] == EMPTY)
            free = free[np.unique(at[free], return_index=True)[1]]
            self.keys[at[free]], self.values[at[free]] = keys[free], values[free]
            left = np.ones(len(keys), bool)
            left[free] = False
            keys, values, at = keys[left], values[left], (at[left] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair merges into, which is its rank too, or ``NO_PAIR``; a negative token is padding."""
        keys = (left.astype(np.int64) << 32 | right).astype(np.uint64)
        keys[(left < 0) | (right < 0)] = EMPTY - np.uint64(1)
        at = self._slot(keys)
        out = np.full(len(keys), NO_PAIR)
        open_ = np.arange(len(keys))
        while len(open_):
            there = self.keys[at]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[at[hit]]
            on = ~hit & (there != EMPTY)
            open_, at = open_[on], (at[on] + 1) & (len(self.keys) - 1)
        return out


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def merge_long(piece: bytes, vocab: Vocabulary) -> list[int]:
    """The same merges for one piece, by a queue of its pairs."""
    token = [int(vocab.of_byte[b]) for b in piece]
    n = len(token)
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]
    get = vocab.pairs.get
    queue = [(m, i, i + 1) for i in range(n - 1) if (m := get(token[i] << 32 | token[i + 1])) is not None]
    heapq.heapify(queue)
    while queue:
        into, i, j = heapq.heappop(queue)
        if token[i] < 0 or after[i] != j or get(token[i] << 32 | token[j]) != into:
            continue
        token[i], token[j], after[i] = into, -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
            if (m := get(into << 32 | token[after[i]])) is not None:
                heapq.heappush(queue, (m, i, after[i]))
        if before[i] >= 0 and (m := get(token[before[i]] << 32 | into)) is not None:
            heapq.heappush(queue, (m, before[i], i))
    return [t for t in token if t >= 0]


def merge_rows(rows: np.ndarray, lengths: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row of a padded token matrix until no pair is left; the rows and their new lengths."""
    done, done_lengths = rows.copy(), lengths.copy()
    at = np.arange(len(rows))
    ranks = vocab.merged(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
    while len(rows):
        best = ranks.argmin(axis=1)
        row = np.arange(len(rows))
        into = ranks[row, best]
        live = into != NO_PAIR
        if not live.all():
            done[at[~live], : rows.shape[1]], done_lengths[at[~live]] = rows[~live], lengths[~live]
            rows, ranks, lengths, at, best, into = (x[live] for x in (rows, ranks, lengths, at, best, into))
            row = row[: len(rows)]
            if not len(rows):
                break
        rows[row, best] = into
        width = int(lengths.max())
        place = np.arange(width - 1)
        source = place + (place > best[:, None])
        lengths = lengths - 1
        rows = np.take_along_axis(rows, source, 1)
        rows[place >= lengths[:, None]] = -1
        ranks = np.concatenate([ranks[:, : width - 1], np.full((len(rows), 1), NO_PAIR)], 1)
        ranks = np.take_along_axis(ranks, source, 1)[:, : max(width - 2, 1)]
        if rows.shape[1] == 1:
            ranks[:] = NO_PAIR
            continue
        for left in (best - 1, best):
            inside = np.flatnonzero((left >= 0) & (left < rows.shape[1] - 1))
            ranks[inside, left[inside]] = vocab.merged(rows[inside, left[inside]], rows[inside, left[inside] + 1])
    return done, done_lengths


def encode_pieces(pieces: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces end to end, and the number for each."""
    whole = np.array([vocab.ids.get(p, -1) for p in pieces], np.int32)
    size = np.array([len(p) for p in pieces], np.int64)
    counts = np.ones(len(pieces), np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    low = 2
    while low <= LONGEST_ROW:
        group = np.flatnonzero((whole < 0) & (size >= low) & (size < 2 * low))
        high, low = 2 * low - 1, 2 * low
        for i in range(0, len(group), max(1, (1 << 20) // high)):
            some = group[i : i + max(1, (1 << 20) // high)]
            data = np.frombuffer(b"".join(pieces[k].ljust(high, b"\0") for k in some), np.uint8).reshape(len(some), high)
            rows = vocab.of_byte[data]
            rows[np.arange(high) >= size[some][:, None]] = -1
            rows, counts[some] = merge_rows(rows, size[some], vocab)
            parts.append((some, rows))
    long = {int(i): merge_long(pieces[i], vocab) for i in np.flatnonzero((whole < 0) & (size >= low))}
    for i, tokens in long.items():
        counts[i] = len(tokens)
    starts = np.cumsum(counts) - counts
    flat = np.zeros(int(counts.sum()), np.int32)
    single = whole >= 0
    flat[starts[single]] = whole[single]
    for some, rows in parts:
        used = np.arange(rows.shape[1]) < counts[some][:, None]
        flat[(starts[some][:, None] + np.arange(rows.shape[1]))[used]] = rows[used]
    for i, tokens in long.items():
        flat[starts[i] : starts[i] + counts[i]] = tokens
    return flat, counts


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted runs of ``values`` end to end, and where each ends."""
    size = lengths[wanted]
    ends = np.cumsum(size)
    at = np.repeat(starts[wanted] - (ends - size), size)
    at += np.arange(len(at))
    return values[at], ends


class Encoder:
    """Encodes texts, remembering the words it has seen.

    A word's key is the word itself where a space goes before it, and else a
    tuple that holds it.
    """

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.split = vocab, regex.compile(SPLIT_PATTERN).findall
        # Only a space before other white space, or at the end, can belong to what is before it.
        self.joined = regex.compile(r" (?:\s|\Z)").search
        self.forget()

    def forget(self) -> None:
        self.codes: defaultdict[str | tuple[str], int] = defaultdict(count().__next__)
        self.flat, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def words(self, text: str | None) -> list[str | tuple[str]]:
        if not text:
            return []
        if self.joined(text):
            return [(piece,) for piece in self.split(text)]
        parts = text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The tokens of each text."""
        if len(self.codes) > KEPT_WORDS:
            self.forget()
        code, known = self.codes.__getitem__, len(self.codes)
        words = [np.fromiter(map(code, self.words(t)), np.int64) for t in texts]
        new = (w[0] if type(w) is tuple else " " + w for w in islice(self.codes, known, None))
        pieces = [[w] if w[1:].isalpha() and (w[0] == " " or w[0].isalpha()) else self.split(w) for w in new]
        flat, counts = encode_pieces([p.encode() for word in pieces for p in word], self.vocab)
        ends = np.cumsum([0, *map(len, pieces)])
        sums = np.r_[0, np.cumsum(counts)]
        self.flat = np.concatenate([self.flat, flat])
        self.counts = np.concatenate([self.counts, np.diff(sums[ends])])
        starts = np.cumsum(self.counts) - self.counts
        return [gathered(self.flat, starts, self.counts, w)[0] for w in words]


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([x.nbytes for x in arrays], out=offsets[1:])
    data = np.concatenate(arrays) if arrays else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _encoded(batches: Iterator[pa.RecordBatch], path: str, at: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary(path))
    for part in ta.portions(batches, at, BLOCK_BYTES):
        tokens = _packed(encoder.encode(part.column(at).to_pylist()))
        yield pa.RecordBatch.from_arrays([*part.columns, tokens], [*part.schema.names, "tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str, at: int) -> Iterator[pa.RecordBatch]:
    vocab = vocabulary(path)
    for batch in ta.portions(batches, at):
        texts = []
        for tokens in batch.column(at):
            ids = np.frombuffer(tokens.as_py() or b"", np.uint32)
            texts.append(gathered(vocab.bytes, vocab.starts, vocab.lengths, ids)[0])
        yield pa.RecordBatch.from_arrays([*batch.columns, _packed(texts)], [*batch.schema.names, "decoded"])


def _with(df: DataFrame, name: str) -> str:
    return ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema], f"{name} binary"])


def encoded(documents: DataFrame, ranks_path: str, column: str = "text") -> DataFrame:
    """The rows with ``tokens``: the ids of the text as little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file that every executor can read.  A null or
    empty text has no tokens.  An existing ``tokens`` column is replaced.
    """
    documents = documents.drop("tokens")
    at = documents.columns.index(column)
    return documents.mapInArrow(partial(_encoded, path=ranks_path, at=at), _with(documents, "tokens"))


def decoded(documents: DataFrame, ranks_path: str, column: str = "tokens") -> DataFrame:
    """The rows with ``decoded``: the UTF-8 bytes that the ids in ``column`` stand for."""
    documents = documents.drop("decoded")
    at = documents.columns.index(column)
    return documents.mapInArrow(partial(_decoded, path=ranks_path, at=at), _with(documents, "decoded"))
