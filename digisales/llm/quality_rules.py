"""Quality rules that vote, weighed by how reliable each proves to be.

Each rule looks at one property of a text and votes that it is good, that it is
bad, or abstains.  Nobody says which rules are right: expectation-maximisation
finds, from how the votes of all documents agree, each rule's chance to vote
"bad" for a bad and for a good document.  A document's votes then give the
probability that it is good, in place of a demand that it pass every rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from digisales.llm import text_arrays as ta
from digisales.session import discard, written

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
SYMBOLS = b"#*$%&|<>"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_calls", "n_digits", "n_marks",
)

# Each rule: a share, from which value it votes "bad", and up to which "good"; it abstains between.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.10, 0.02),
    "odd marks": ("n_marks", "word_chars", 0.10, 0.06),
    "repeated words": ("n_repeat_words", "n_words", 0.30, 0.10),
    "repeated lines": ("n_dup_lines", "n_lines", 0.30, 0.05),
    "long words": ("word_chars", "n_words", 12.0, 8.0),
    "capitals": ("n_capitals", "n_letters", 0.30, 0.12),
    "exclamations": ("n_calls", "n_words", 0.30, 0.05),
    "digits": ("n_digits", "word_chars", 0.25, 0.10),
}
# Expected before any vote is seen: share of bad documents, and chances of a "bad" vote for bad and for good ones.
PRIOR_BAD, PRIOR_CAUGHT, PRIOR_WRONGED = 0.1, 0.3, 0.01
ROUNDS = 50


def _bytes(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, np.uint8))


IS_SYMBOL, IS_CALL, IS_DIGIT = _bytes(SYMBOLS), _bytes(b"!?"), _bytes(b"0123456789")
IS_CAPITAL = _bytes(bytes(range(65, 91)))
IS_LETTER = IS_CAPITAL | _bytes(bytes(range(97, 123)))
# ASCII other than letters, digits, white space, and the marks that every sentence has.
IS_MARK = (np.arange(256) < 128) & ~(IS_LETTER | IS_DIGIT | ta.IS_SPACE | _bytes(b".,'-"))
# In UTF-8, a byte that does not begin a character.
IS_FURTHER = (np.arange(256) & 0xC0) == 0x80


def repeated_words(hashes: np.ndarray, of: np.ndarray, width: int = REPEAT_WORDS) -> np.ndarray:
    """Which words lie in a window of ``width`` words that their text has twice or more."""
    starts, text = ta.windows(of, width)
    keyed = (text.astype(np.uint64) << np.uint64(44)) | (ta.window_hashes(hashes, starts, width) >> np.uint64(20))
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    again = np.zeros(len(keyed), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    marks = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(marks, starts[again], 1)
    np.add.at(marks, starts[again] + width, -1)
    return np.cumsum(marks[:-1]) > 0


def text_counts(texts: ta.Texts) -> dict[str, np.ndarray]:
    """The properties ``COUNTS`` of each text."""
    data, found = texts.data, ta.words(texts)
    spaces = ta.IS_SPACE[data]
    again = np.r_[0, np.cumsum(repeated_words(ta.word_hashes(texts, found), found.of))]
    lines = ta.spans(texts, data != 10)
    filled = np.r_[0, np.cumsum(~spaces)]
    live = filled[lines.ends] > filled[lines.starts]
    line = ta.span_hashes(ta.BYTE_CODES[data], lines.starts[live], lines.ends[live], ta.BYTE_STEP)
    text = np.repeat(np.arange(len(texts)), lines.counts)[live]
    n_lines = np.bincount(text, minlength=len(texts))
    distinct = np.unique((text.astype(np.uint64) << np.uint64(44)) | (line >> np.uint64(20))) >> np.uint64(44)
    count = lambda table: ta.within(texts, table[data])
    return {
        "n_words": found.counts,
        "word_chars": ta.within(texts, ~(spaces | IS_FURTHER[data])),
        "n_symbols": count(IS_SYMBOL),
        "n_dup_lines": n_lines - np.bincount(distinct.astype(np.int64), minlength=len(texts)),
        "n_repeat_words": again[found.of[1:]] - again[found.of[:-1]],
        "n_lines": n_lines,
        "n_letters": count(IS_LETTER), "n_capitals": count(IS_CAPITAL), "n_calls": count(IS_CALL), "n_digits": count(IS_DIGIT),
        "n_marks": count(IS_MARK),
    }


def _counted(batches: Iterator[pa.RecordBatch], at: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows with the properties of the text in column ``at``, under ``names``."""
    for batch in batches:
        for texts in ta.blocks(batch.column(at).cast(pa.string())):
            counts = text_counts(texts)
            rows = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *[pa.array(counts[c], pa.int64()) for c in COUNTS]], [*batch.schema.names, *names]
            )


def with_counts(documents: DataFrame, prefix: str = "") -> DataFrame:
    """The rows with a column for each of ``COUNTS``."""
    names = [f"{prefix}{c}" for c in COUNTS]
    schema = StructType([*documents.schema, *[StructField(n, LongType()) for n in names]])
    return documents.mapInArrow(partial(_counted, at=documents.columns.index("text"), names=names), schema)


def vote(rule: str, count: Callable[[str], Column] = F.col) -> Column:
    """1 for bad, 0 for good, null to abstain; ``count`` gives the column of a property."""
    part, whole, bad, good = RULES[rule]
    share = count(part) / F.greatest(count(whole), F.lit(1))
    return F.when(share >= bad, 1).when(share <= good, 0)


def failed(count: Callable[[str], Column] = F.col) -> Column:
    """Whether a text has too few words, or mostly repeated ones."""
    return (count("n_words") < MIN_WORDS) | (count("n_repeat_words") * 100 > count("n_words") * MOST_REPEATED_PERCENT)


def learned_weights(patterns: list[tuple[list[int | None], int]]) -> tuple[float, list[tuple[float, float]]]:
    """Share of bad documents, and each rule's chances of a "bad" vote for bad and for good ones.

    ``patterns`` holds each combination of votes with its number of documents.
    The expected values above count as one document, so rules that never vote
    keep them.
    """
    votes = np.array([[-1 if v is None else v for v in p] for p, _ in patterns], float).reshape(len(patterns), len(RULES))
    n = np.array([k for _, k in patterns], float)
    bad, chances = PRIOR_BAD, np.tile([PRIOR_CAUGHT, PRIOR_WRONGED], (len(RULES), 1))
    for _ in range(ROUNDS):
        sure = _log_odds(votes, bad, chances)
        is_bad = n / (1 + np.exp(-sure))
        bad = (is_bad.sum() + PRIOR_BAD) / (n.sum() + 1)
        for i in range(len(RULES)):
            for k, weight, prior in ((0, is_bad, PRIOR_CAUGHT), (1, n - is_bad, PRIOR_WRONGED)):
                cast = weight[votes[:, i] >= 0].sum()
                chances[i, k] = (weight[votes[:, i] == 1].sum() + prior) / (cast + 1)
        # A "bad" vote never speaks for a document.
        chances[:, 0] = np.maximum(chances[:, 0], chances[:, 1])
    return float(bad), [(float(a), float(b)) for a, b in chances]


def _log_odds(votes: np.ndarray, bad: float, chances: np.ndarray) -> np.ndarray:
    caught, wronged = chances.T
    said = np.where(votes == 1, np.log(caught / wronged), np.where(votes == 0, np.log((1 - caught) / (1 - wronged)), 0.0))
    return math.log(bad / (1 - bad)) + said.sum(1)


def learned_probability(counts: DataFrame) -> Callable[[Callable[[str], Column]], Column]:
    """How likely a text is good, as a function of its properties, learnt from all rows of ``counts``.

    The votes of rows that do not fail outright are counted by combination, of which there
    are at most three to the power of the number of rules.
    """
    names = [f"vote_{i}" for i in range(len(RULES))]
    voted = counts.filter(~failed()).select(*[vote(rule).alias(n) for n, rule in zip(names, RULES, strict=True)])
    patterns = [([r[n] for n in names], r["count"]) for r in voted.groupBy(*names).count().collect()]
    bad, chances = learned_weights(patterns)

    def probability(count: Callable[[str], Column] = F.col) -> Column:
        odds = F.lit(math.log(bad / (1 - bad)))
        for rule, (caught, wronged) in zip(RULES, chances, strict=True):
            said = vote(rule, count)
            odds = odds + F.when(said == 1, math.log(caught / wronged)).when(said == 0, math.log((1 - caught) / (1 - wronged))).otherwise(0.0)
        return 1 / (1 + F.exp(odds))

    return probability


def judged(documents: DataFrame) -> DataFrame:
    """``(doc_id, counts..., good_probability, base_failed, kept)`` for each row.

    A text with too few words, or mostly repeated ones, fails outright.  The
    others are kept where they are more likely good than bad.  A null text has
    no words.
    """
    counts = written(with_counts(documents.select("doc_id", "text")).drop("text"), "text-counts")
    good = learned_probability(counts)
    return counts.withColumn("good_probability", good()).withColumn("base_failed", failed()).withColumn(
        "kept", ~failed() & (F.col("good_probability") >= 0.5)
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows that the rules keep (see ``judged``), with all their columns.

    Texts are counted a second time where they lie, so no row is shuffled and none needs an id.
    """
    counts = written(with_counts(documents.select("text")).drop("text"), "text-counts")
    good = learned_probability(counts)
    discard(counts)
    prefix = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in documents.columns))
    count = lambda name: F.col(prefix + name)
    return with_counts(documents, prefix).filter(~failed(count) & (good(count) >= 0.5)).select(*documents.columns)
