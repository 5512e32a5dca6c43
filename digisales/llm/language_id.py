"""Language identification by Bloom filters that share their bits.

Each language has a Bloom filter of the byte n-grams typical of it.  The
filters lie across each other: slot s of the table holds bit s of every
language's filter, 64 languages to a number, so two look-ups tell all languages that an
n-gram belongs to.  The language with the most n-grams of a text wins, after
taking off the hits that its filter's fill would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digisales.llm import text_arrays as ta

SLOT_BITS = 20
# About so many labelled documents of each language are learnt from.
TRAINING_DOCUMENTS = 1_000
# An n-gram belongs to a language that uses it at least so often, relative to the one that uses it most.
TYPICAL_SHARE = 0.25
SPREADS = (np.uint32(2654435769), np.uint32(2246822507))
UNKNOWN = "und"

FOLD = np.full(256, 32, np.uint8)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
FOLD[128:] = np.arange(128, 256)


def grams(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte sequences around letters, each as one number, and where each starts."""
    data = FOLD[texts.data]
    # Accented Latin capitals differ from small letters in one bit of their second byte.
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[accented] += 32
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    whole = wide[:-3] << np.uint32(24) | wide[1:-2] << np.uint32(16) | wide[2:-1] << np.uint32(8) | wide[3:]
    used = (data[1:-2] != 32) & (data[2:-1] != 32)
    for k in (1, 2, 3):
        inner = texts.offsets[1:-1] - k
        used[inner[(inner >= 0) & (inner < len(used))]] = False
    at = np.flatnonzero(used)
    return whole[at], at


def slots(values: np.ndarray) -> list[np.ndarray]:
    return [(values * s) >> np.uint32(32 - SLOT_BITS) for s in SPREADS]


@dataclass
class LanguageFilters:
    languages: list[str]
    table: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def learned(cls, languages: list[str], counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageFilters:
        """Filters from the n-grams of each language's example texts, ascending, and how often each comes."""
        none = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        seen = []
        for name in languages:
            values, counts = counted.get(name, none)
            seen.append((values, np.where(counts > 1, counts, 0) / max(counts.sum(), 1)))
        every = np.unique(np.concatenate([v for v, _ in seen])) if seen else np.zeros(0, np.uint32)
        most = np.zeros(len(every))
        for values, part in seen:
            at = np.searchsorted(every, values)
            most[at] = np.maximum(most[at], part)
        table = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
        for i, (values, part) in enumerate(seen):
            typical = (part > 0) & (part >= TYPICAL_SHARE * most[np.searchsorted(every, values)])
            for at in slots(values[typical]):
                table[i // 64, at] |= np.uint64(1 << i % 64)
        fill = np.array([((table[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, table, fill ** len(SPREADS))

    def predict(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Best language's number and its share of the text's n-grams, for each text."""
        values, at = grams(texts)
        first, second = slots(values)
        hits = [numbers[first] & numbers[second] for numbers in self.table]
        edges = np.searchsorted(at, texts.offsets)
        total = np.maximum(np.diff(edges), 1)
        found = np.zeros((len(self.languages), len(texts)))
        for i, chance in enumerate(self.by_chance):
            sums = np.r_[0, np.cumsum((hits[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int64)]
            found[i] = np.maximum((np.diff(sums[edges]) / total - chance) / (1 - chance), 0)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        return found.argmax(0), found.max(0)


def _predicted(batches: Iterator[pa.RecordBatch], filters: LanguageFilters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.blocks(batch.column(1)):
            best, score = filters.predict(texts)
            names = [filters.languages[i] if i >= 0 else UNKNOWN for i in best]
            column = batch.column(1)
            plain = ta.within(texts, (FOLD[texts.data] != 32) & (texts.data < 128))
            for i in np.flatnonzero(plain == 0):
                if not any(c.isalpha() for c in column[texts.first + int(i)].as_py() or ""):
                    names[i], score[i] = UNKNOWN, 0.0
            ids = batch.column(0).slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)``: how often each n-gram comes in a language's texts of a batch."""
    for batch in batches:
        names, which = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
        for texts in ta.blocks(batch.column(1)):
            values, at = grams(texts)
            text = np.searchsorted(texts.offsets, at, "right") - 1
            keyed = (which[texts.first + text].astype(np.uint64) << np.uint64(32)) | values
            keyed, n = np.unique(keyed, return_counts=True)
            langs = pa.array(names, pa.string()).take(pa.array((keyed >> np.uint64(32)).astype(np.int64)))
            gram = pa.array((keyed & np.uint64(0xFFFFFFFF)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([langs, gram, pa.array(n, pa.int64())], ["lang", "gram", "n"])


def learn_filters(documents: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Filters from about ``per_language`` rows of each ``lang``, chosen by their id's hash.

    Texts are counted where they lie; the driver gets each language's n-grams that come more than
    once.  Without any labelled text there is no language, and every prediction is ``und``.
    """
    labelled = documents.filter("lang is not null and text is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    limit: Column = F.lit(0)
    for name, n in sizes.items():
        limit = F.when(F.col("lang") == name, int(1_000_000 * min(1.0, per_language / n))).otherwise(limit)
    some = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit).select("lang", "text")
    counts = some.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counts.filter("n > 1").orderBy("lang", "gram").toPandas()
    counted = {name: (r["gram"].to_numpy(np.uint32), r["n"].to_numpy()) for name, r in rows.groupby("lang")}
    return LanguageFilters.learned(sorted(sizes, key=lambda name: (-sizes[name], name)), counted)


def with_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row; ``und`` where the text is null or has no letter."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_predicted, filters=filters), f"doc_id {kind}, lang_pred string, score double")
