"""Text quality by attention over passages.

A label says whether a document is good, not which part of it made it so.  Each
passage of a text is encoded on its own; a gated attention, learned from the
documents' labels, weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.llm import quality_rules as rules
from digisales.llm import text_arrays as ta

PASSAGE_WORDS = 64
# So many labelled documents are learnt from, at most.
TRAINING_DOCUMENTS = 4_000
ENCODED, GATES, ROUNDS, STEP = 16, 8, 400, 0.02
FEATURES = 12


def passages(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the number of passages of each text; a text without words has one."""
    found = ta.words(texts)
    hashes = ta.word_hashes(texts, found)
    counts = np.maximum(-(-found.counts // PASSAGE_WORDS), 1)
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = found.of[text] + number * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, found.of[text + 1])
    n = np.maximum(last - first, 1)
    starts, ends = np.r_[found.starts, 0], np.r_[0, found.ends]
    begin, end = starts[np.minimum(first, len(found.starts))], ends[last]
    end = np.where(last > first, end, begin)
    data = texts.data

    def inside(marked: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(marked)]
        return sums[end] - sums[begin]

    chars = np.maximum(inside(~(ta.IS_SPACE[data] | rules.IS_FURTHER[data])), 1)
    again = np.r_[0, np.cumsum(rules.repeated_words(hashes, found.of))]
    of = np.repeat(np.arange(len(text)), last - first).astype(np.uint64)
    distinct = np.unique((of << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)
    columns = [
        chars / n / 10, inside(rules.IS_SYMBOL[data]) / n, inside(rules.IS_CAPITAL[data]) / chars * 4,
        inside(rules.IS_CALL[data]) / n, inside(rules.IS_DIGIT[data]) / chars * 4, inside(data > 127) / chars,
        inside((data == 44) | (data == 46)) / n, inside(data == 10) / n * 4, (again[last] - again[first]) / n,
        np.bincount(distinct.astype(np.int64), minlength=len(text)) / n, (last - first) / PASSAGE_WORDS,
        np.log1p(found.counts[text]) / 8,
    ]
    return np.minimum(np.stack(columns, 1), 4.0), counts


# Encoder, value and gate, attention, score.
SHAPES = [(FEATURES + 1, ENCODED), (ENCODED, GATES), (ENCODED, GATES), (GATES,), (ENCODED + 1,)]


@dataclass
class AttentionModel:
    """Weights of the encoder, the two sides of the gate, the attention and the score."""

    weights: list[np.ndarray]

    @staticmethod
    def _forward(w: list[np.ndarray], x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        encoder, value, gate, attend, score = w
        first = np.cumsum(counts) - counts
        x1 = np.c_[x, np.ones(len(x))]
        h = np.tanh(x1 @ encoder)
        v, g = np.tanh(h @ value), 1 / (1 + np.exp(-(h @ gate)))
        s = (v * g) @ attend
        a = np.exp(s - np.repeat(np.maximum.reduceat(s, first), counts))
        a /= np.repeat(np.add.reduceat(a, first), counts)
        z = np.add.reduceat(a[:, None] * h, first)
        p = 1 / (1 + np.exp(-(np.c_[z, np.ones(len(z))] @ score)))
        return x1, h, v, g, a, z, p

    @classmethod
    def learned(cls, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> AttentionModel:
        random = np.random.default_rng(7)
        w = [random.normal(0, s[0] ** -0.5, s) for s in SHAPES]
        mean, square = [np.zeros(s) for s in SHAPES], [np.zeros(s) for s in SHAPES]
        first = np.cumsum(counts) - counts
        for t in range(1, ROUNDS + 1):
            x1, h, v, g, a, z, p = cls._forward(w, x, counts)
            d = (p - labels) / len(labels)
            dz = np.repeat(np.outer(d, w[4][:-1]), counts, 0)
            da = (dz * h).sum(1)
            ds = a * (da - np.repeat(np.add.reduceat(a * da, first), counts))
            dv, dg = ds[:, None] * w[3] * g * (1 - v**2), ds[:, None] * w[3] * v * g * (1 - g)
            dh = (a[:, None] * dz + dv @ w[1].T + dg @ w[2].T) * (1 - h**2)
            slopes = [x1.T @ dh, h.T @ dv, h.T @ dg, (v * g).T @ ds, np.c_[z, np.ones(len(z))].T @ d]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                w[k] = w[k] - STEP * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
        return cls(w)

    def scores(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(self.weights, x, counts)[-1]


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.blocks(batch.column(1)):
            x, counts = passages(texts)
            ends = np.cumsum(counts)
            rows = [x[e - n : e].tobytes() for e, n in zip(ends, counts, strict=True)]
            labels = batch.column(0).slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([labels, pa.array(rows, pa.binary())], ["label", "features"])


def learn_classifier(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """A model from up to ``most`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), chosen by their id's hash.

    Without any labelled document, the model gives every text a score of 0.5.
    """
    some = labels.filter("label is not null").select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label"))
    some = some.orderBy(F.xxhash64("_id"), "_id").limit(most)
    rows = documents.join(F.broadcast(some), F.col("doc_id") == F.col("_id")).select("label", F.col("text").cast("string").alias("text"), "_id")
    rows = rows.select("label", "text").mapInArrow(_featured, "label int, features binary").collect()
    if not rows:
        return AttentionModel([np.zeros(s) for s in SHAPES])
    parts = [np.frombuffer(r.features).reshape(-1, FEATURES) for r in sorted(rows)]
    return AttentionModel.learned(np.concatenate(parts), np.array([len(p) for p in parts]), np.array([r.label for r in sorted(rows)], float))


def _scored(batches: Iterator[pa.RecordBatch], model: AttentionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.blocks(batch.column(1)):
            ids = batch.column(0).slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(model.scores(*passages(texts)))], ["doc_id", "score"])


def with_score(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """``(doc_id, score)`` for each row: how likely label 1 is; a null text counts as empty."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_scored, model=model), f"doc_id {kind}, score double")
