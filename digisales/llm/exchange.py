"""Sending many small entries to the tasks that compare them, packed by bucket.

An entry is a few numbers.  As rows of their own, billions of them would cost
Spark more than the comparison does, so a task packs the entries of one batch
and one bucket into one row of binary columns.  Spark shuffles and groups the
rows by bucket.  64-bit columns are sent as differences, which compress well
where documents come in order; matrices are sent as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.llm import text_arrays as ta

# Bytes of text whose entries meet in one bucket, which one task holds in memory.
BUCKET_TEXT_BYTES = 4 << 20
# Neighbouring entries that go to one bucket where any bucket will do.
SPREAD_TOGETHER = 256
# Ids are told apart by so many slots where every task gets to know them.
SLOTS = 1 << 22


def bucket_count(texts: DataFrame, column: str = "text") -> int:
    """Enough buckets that each is small, and several for each shuffle partition."""
    volume = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * partitions, volume // BUCKET_TEXT_BYTES)


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may have a ``doc_id`` of ``ids``, and those that have none.

    Every task gets the slots of the ids, a bounded number, so that a join with few documents
    need not shuffle the texts of all.  ``ids`` should be stored, as it is read for each part.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS)).cast("int")
    slots = F.broadcast(ids.select(slot.alias("_slot")).distinct())
    return rows.join(slots, slot == F.col("_slot"), "left_semi"), rows.join(slots, slot == F.col("_slot"), "left_anti")


def schema(names: str) -> str:
    return ", ".join(["bucket int", *[f"{name} binary" for name in names.split()]])


def _packed(values: np.ndarray) -> bytes:
    return (np.diff(values, prepend=np.int64(0)) if values.dtype == np.int64 and values.ndim == 1 else values).tobytes()


def dealt(where: np.ndarray, buckets: int, *columns: np.ndarray) -> list[list[bytes]]:
    """Each column's values packed by bucket, in their order."""
    order = np.argsort(where, kind="stable")
    at = np.searchsorted(where[order], np.arange(buckets + 1))
    return [[_packed(x[at[b] : at[b + 1]]) for b in range(buckets)] for x in (c[order] for c in columns)]


def anywhere(docs: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets for entries that need no comparison: evenly over all, so that what many documents share floods none.

    Each batch starts at a bucket that depends on its first document.
    """
    start = int(ta.mixed(docs[:1].astype(np.uint64))[0] % np.uint64(buckets)) if len(docs) else 0
    return (start + np.arange(len(docs)) // SPREAD_TOGETHER) % buckets


def rows(names: str, columns: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that has entries."""
    filled = [(b, *row) for b, row in enumerate(zip(*columns, strict=True)) if any(row)]
    fields = pa.schema([("bucket", pa.int32()), *[(name, pa.binary()) for name in names.split()]])
    for i in range(0, len(filled), 1000):
        part = zip(*filled[i : i + 1000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(part, fields, strict=True)], schema=fields)


def received(table: pa.Table, name: str, kind: type = np.int64, plain: bool = False) -> np.ndarray:
    """A column's values from all rows of a bucket; ``plain`` for those of a matrix, one row after the other."""
    parts = [np.frombuffer(x, kind) for x in table.column(name).to_pylist() if x]
    if kind is np.int64 and not plain:
        parts = [np.cumsum(x) for x in parts]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def grouped(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries by key and document: their order, each one's group's first and last entry, and the group's size."""
    order = np.lexsort((docs, keys))
    keys = keys[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    size = np.diff(np.r_[new, len(keys)])
    return order, np.repeat(order[new], size), np.repeat(order[new + size - 1], size), np.repeat(size, size)
