"""Whole batches of texts as numpy arrays: words, hashes and windows.

Spark hands a task its rows as Arrow batches.  The functions here read the
text column's buffer in place and work on all of its words at once, so that
the operators need no loop over words or characters.  Every hash depends only
on the text, never on the process, so results of different tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, to bound memory.
BLOCK_BYTES = 2 << 20
# Tasks gather results for about this many bytes of text before they send them on.
PORTION_BYTES = 8 << 20

# The characters that separate words: space, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20_240_601)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
BYTE_STEP, WORD_STEP = (int(x) | 1 for x in _random.integers(2**62, 2**63, 2))


@dataclass
class Texts:
    """Some texts end to end: text i is ``data[offsets[i]:offsets[i + 1]]`` of row ``first + i``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def column_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string or binary column; a null is an empty text."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column's whole texts in blocks; a text longer than a block has one of its own."""
    data, offsets = column_texts(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        j = min(j, n)
        yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in parts of about ``size`` bytes of text."""
    for batch in batches:
        _, offsets = column_texts(batch.column(column))
        i = 0
        while i < len(batch):
            j = min(len(batch), max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1))
            yield batch.slice(i, j - i)
            i = j


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def powers(step: int, n: int) -> np.ndarray:
    """``step ** i`` modulo 2^64 for i below n."""
    have = _powers.get(step)
    if have is None or len(have) < n:
        have = np.full(max(n, 1024), step, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= BLOCK_BYTES + 1024:
            _powers[step] = have
    return have[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for ascending spans, equal for equal content.

    Spans are taken in groups that cover about one block, so the running sums
    stay small whatever the length of the text.
    """
    out = np.empty(len(starts), np.uint64)
    inverse = pow(step, -1, 1 << 64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, base + BLOCK_BYTES // 4)))
        stop = int(ends[i:j].max())
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(values[base:stop] * powers(step, stop - base), out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * powers(inverse, stop - base + 1)[at]
        i = j
    return mixed(out ^ (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts: word w is ``data[starts[w]:ends[w]]``; text i has words ``of[i]`` to ``of[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.of)


def spans(texts: Texts, inside: np.ndarray) -> Words:
    """Maximal runs of bytes marked ``inside`` that do not cross from one text to the next."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def words(texts: Texts) -> Words:
    return spans(texts, ~IS_SPACE[texts.data])


def word_hashes(texts: Texts, found: Words, fold_case: bool = False) -> np.ndarray:
    """One hash for each word; ``fold_case`` takes A to Z as a to z."""
    codes = FOLDED_CODES if fold_case else BYTE_CODES
    values = codes[texts.data]
    return span_hashes(values, found.starts, found.ends, BYTE_STEP)


def windows(of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of ``width`` words inside one text, and the text of each."""
    counts = np.maximum(np.diff(of) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(counts.sum()) + np.repeat(of[:-1] - (np.cumsum(counts) - counts), counts)
    return starts, text


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each start."""
    return span_hashes(hashes, starts, starts + width, WORD_STEP)


def within(texts: Texts, marked: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]
