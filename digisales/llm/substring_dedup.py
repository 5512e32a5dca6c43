"""Removing passages that an earlier document already has.

A passage is a window of 50 consecutive words.  Hashing every window of the
corpus and sending it round would move more data than the texts themselves, so
the windows to look at are found by anchors first.  An anchor is a shorter run
of words that starts at a position whose remainder by a fixed period is in a
difference cover.  Such a cover holds two remainders for every distance, so two
equal windows always share an anchor at the same place inside them, wherever in
their documents they start.

1. Anchors that occur in more than one document are found.
2. Documents with such anchors hash the windows around them.  A window that
   starts in a document with a smaller id marks its words for removal.
3. The documents drop the marked words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.llm import exchange
from digisales.llm import text_arrays as ta
from digisales.session import written

WINDOW_WORDS = 50
# Perfect difference covers by period: every distance is the difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
# Windows go to the bucket of the smallest hash among their runs of so many words,
# so neighbouring windows mostly travel and come back together.
ROUTE_WORDS = 8

ANCHORS = "keys docs places known_docs known_places"
WINDOWS = "keys docs places known_docs known_places"


def period_for(window: int) -> int:
    """The longest period that leaves anchors at least a third as long as the window."""
    return max(p for p in COVERS if p == 1 or window - p + 1 >= max(2, window / 3))


def _batch_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ta.Words, np.ndarray]]:
    """Ids, words and word hashes of the batch's texts, block by block."""
    for texts in ta.blocks(batch.column(1)):
        found = ta.words(texts)
        ids = batch.column(0).slice(texts.first, len(texts)).to_numpy(zero_copy_only=False)
        yield ids.astype(np.int64), found, ta.word_hashes(texts, found)


def _anchors(batches: Iterator[pa.RecordBatch], buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    """Anchors of every document; of those that meet in this batch, one goes on and all are known to be shared."""
    period = period_for(window)
    cover = np.zeros(period, bool)
    cover[list(COVERS[period])] = True
    width = window - period + 1
    for batch in ta.portions(batches, 1):
        parts = []
        for ids, found, hashes in _batch_words(batch):
            starts, text = ta.windows(found.of, width)
            place = starts - found.of[text]
            used = cover[place % period] & (found.counts[text] >= window)
            starts, text, place = starts[used], text[used], place[used]
            parts.append((ta.window_hashes(hashes, starts, width), ids[text], place))
        if not parts:
            continue
        key, doc, place = (np.concatenate(x) for x in zip(*parts, strict=True))
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        order, first, last, _ = exchange.grouped(key, doc)
        known = np.sort(order[doc[first] != doc[last]])
        on = np.sort(order[(order == first) | (doc[first] == doc[last])])
        key = (key >> np.uint64(32)).astype(np.uint32)
        yield from exchange.rows(
            ANCHORS,
            exchange.dealt(bucket[on], buckets, key[on], doc[on], place[on])
            + exchange.dealt(exchange.anywhere(doc[known], buckets), buckets, doc[known], place[known]),
        )


def _shared_anchors(table: pa.Table) -> pa.Table:
    """``(doc_id, place)`` of anchors that several documents have."""
    got = partial(exchange.received, table)
    doc, place = got("docs"), got("places")
    order, first, last, _ = exchange.grouped(got("keys", np.uint32), doc)
    shared = order[doc[first] != doc[last]]
    return pa.table(
        {
            "doc_id": np.concatenate([doc[shared], got("known_docs")]),
            "place": np.concatenate([place[shared], got("known_places")]),
        }
    )


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _windows(batches: Iterator[pa.RecordBatch], buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    """Windows around shared anchors; of equal ones in this batch only those of the smallest document go on."""
    period = period_for(window)
    for batch in ta.portions(batches, 1):
        parts = []
        row = 0
        marks = batch.column(2)
        for ids, found, hashes in _batch_words(batch):
            near = np.zeros(len(hashes) + 1, np.int64)
            here = marks.slice(row, len(ids))
            row += len(ids)
            anchors = here.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(ids)), here.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at = found.of[text] + anchors
            np.add.at(near, np.maximum(at - period + 1, found.of[text]), 1)
            np.add.at(near, at + 1, -1)
            starts, text = ta.windows(found.of, window)
            used = np.cumsum(near)[starts] > 0
            starts, text = starts[used], text[used]
            if not len(starts):
                continue
            route = ta.window_hashes(hashes, np.arange(len(hashes) - ROUTE_WORDS + 1), ROUTE_WORDS) if window >= ROUTE_WORDS else hashes
            span = window - ROUTE_WORDS + 1 if window >= ROUTE_WORDS else window
            bucket = (_smallest(route, span)[starts] % np.uint64(buckets)).astype(np.int64)
            parts.append((ta.window_hashes(hashes, starts, window), ids[text], starts - found.of[text], bucket))
        if not parts:
            continue
        key, doc, place, bucket = (np.concatenate(x) for x in zip(*parts, strict=True))
        order, first, _, _ = exchange.grouped(key, doc)
        known = np.sort(order[doc[order] != doc[first]])
        on = np.sort(order[doc[order] == doc[first]])
        key = (key >> np.uint64(16)).astype(np.uint64)
        yield from exchange.rows(
            WINDOWS,
            exchange.dealt(bucket[on], buckets, key[on], doc[on], place[on])
            + exchange.dealt(exchange.anywhere(doc[known], buckets), buckets, doc[known], place[known]),
        )


def _repeated(table: pa.Table) -> pa.Table:
    """Runs ``(doc_id, first, last)`` of windows that start in a document with a smaller id."""
    got = partial(exchange.received, table)
    doc, place = got("docs"), got("places")
    order, first, _, _ = exchange.grouped(got("keys", np.uint64), doc)
    late = order[doc[order] != doc[first]]
    doc, place = np.concatenate([doc[late], got("known_docs")]), np.concatenate([place[late], got("known_places")])
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)
    at = np.flatnonzero(new)
    end = np.r_[at[1:], len(doc)][: len(at)] - 1
    return pa.table({"doc_id": doc[at], "first": place[at], "last": place[end]})


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, runs)``: runs of starts of windows that an earlier document has too.

    ``runs`` is an array of ``(first, last)``; documents without any are absent.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("doc_id is not null")
    buckets = exchange.bucket_count(texts)
    anchors = texts.mapInArrow(partial(_anchors, buckets=buckets, window=window), exchange.schema(ANCHORS))
    anchors = anchors.groupBy("bucket").applyInArrow(_shared_anchors, "doc_id long, place long")
    marks = written(anchors.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "shared-anchors")
    texts, _ = exchange.split_by_ids(texts, marks)
    marked = texts.join(marks, "doc_id")
    found = marked.mapInArrow(partial(_windows, buckets=buckets, window=window), exchange.schema(WINDOWS))
    runs = found.groupBy("bucket").applyInArrow(_repeated, "doc_id long, first long, last long")
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.names.index("text")
        kept, counts, removed = [], [], []
        for text, runs in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
            parts = (text.as_py() or "").encode().split()
            drop = np.zeros(len(parts) + 1, np.int64)
            for run in runs.as_py() or ():
                drop[run["first"]] += 1
                drop[min(run["last"] + window, len(parts))] -= 1
            keep = np.cumsum(drop[:-1]) == 0
            counts.append(len(parts))
            removed.append(len(parts) - int(keep.sum()))
            kept.append(text.as_py() if runs.as_py() is None else b" ".join(x for x, k in zip(parts, keep, strict=True) if k).decode())
        columns = batch.columns[:-1]
        columns[at] = pa.array(kept, pa.string())
        names = [*batch.schema.names[:-1], "n_words", "n_removed"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names)


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without words of passages that a document with a smaller id has too.

    All columns stay, and ``n_words`` (before) and ``n_removed`` follow; columns of
    those names are replaced.  Where words go, the rest are joined by one space;
    a text that loses nothing, or is null, stays as it is.  Windows are judged on
    the texts as given, so a passage stays in its first document alone.  Repeats
    inside one document, and rows that repeat an id, count as one document.
    Rows without an id keep their text.
    """
    documents = documents.drop("n_words", "n_removed")
    runs = written(repeated_windows(documents, window), "repeated-windows")
    some, others = exchange.split_by_ids(documents, runs)
    none = F.lit(None).cast(runs.schema["runs"].dataType).alias("runs")
    runs = runs.select(F.col("doc_id").alias("_doc"), "runs")
    joined = some.join(runs, F.col("doc_id") == F.col("_doc"), "left").drop("_doc").union(others.select("*", none))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema] + ["n_words long", "n_removed long"])
    return joined.mapInArrow(partial(_kept, window=window), schema)
