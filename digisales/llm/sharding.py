"""Dealing documents to shards of near-equal bytes through fixed virtual slots.

A document's hash decides its virtual slot, once and for all.  The bytes of
each slot are summed, and a small map says which shard holds which slot.  Maps
are kept as versions: after the corpus has grown, or with another number of
shards, ``rebalanced`` edits the last version and moves as few slots as it can.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digisales.session import written

VIRTUAL_SLOTS = 8192
# Bytes counted for a row besides its text.
ROW_BYTES = 8


def with_virtual_slot(documents: DataFrame) -> DataFrame:
    return documents.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id"), F.lit(VIRTUAL_SLOTS)).cast("int"))


def slot_bytes(sized: DataFrame) -> dict[int, int]:
    """Bytes of each virtual slot that has rows; there are ``VIRTUAL_SLOTS`` at most."""
    return {r[0]: r[1] for r in sized.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def balanced(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slots first, each to the shard with the fewest bytes."""
    return rebalanced({}, sizes, shards)


def rebalanced(slots: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map edited for new sizes or another number of shards.

    A shard gives slots away only while it holds more than an equal share, or
    if it is no longer there.  A slot larger than that has a shard to itself
    and doesn't count for the others' share.  Ties go to the lower shard and slot number.
    """
    rest, among = sum(sizes.values()), shards
    for size in sorted(sizes.values(), reverse=True):
        if among == 1 or size <= rest / among:
            break
        rest, among = rest - size, among - 1
    share = rest / among
    load, new, free = [0] * shards, {}, []
    for slot in sorted(range(VIRTUAL_SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        shard = slots.get(slot, shards)
        if shard < shards and load[shard] + sizes.get(slot, 0) <= share:
            new[slot] = shard
            load[shard] += sizes.get(slot, 0)
        else:
            free.append(slot)
    queue = [(load[i], i) for i in range(shards)]
    heapq.heapify(queue)
    for slot in free:
        held, shard = heapq.heappop(queue)
        new[slot] = shard
        heapq.heappush(queue, (held + sizes.get(slot, 0), shard))
    return new


def save_map(spark: SparkSession, path: str, slots: dict[int, int], version: int) -> None:
    """Add a version of the slot map to those stored under ``path``."""
    rows = [(version, slot, shard) for slot, shard in sorted(slots.items())]
    spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """One version of the slot map, the newest unless named."""
    stored = spark.read.schema("version int, virtual_slot int, shard int").parquet(path)
    version = version if version is not None else stored.agg(F.max("version")).first()[0]
    return {r.virtual_slot: r.shard for r in stored.filter(F.col("version") == version).collect()}


def sharded(documents: DataFrame, shards: int, map_path: str) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, slot)`` for each row.

    ``slot`` numbers a shard's rows from 0 without gaps.  The first slot map is
    stored under ``map_path``; where that holds one already, its newest version
    is edited and the result added.  A null text has no bytes and the checksum of
    an empty one.  Rows that repeat an id, or have none, share a virtual slot.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    sized = written(with_virtual_slot(sized), "sized-documents")
    sizes = slot_bytes(sized)
    try:
        version = spark.read.parquet(map_path).agg(F.max("version")).first()[0]
        slots = rebalanced(load_map(spark, map_path), sizes, shards)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        version, slots = 0, balanced(sizes, shards)
    save_map(spark, map_path, slots, version + 1)
    counts = {r[0]: r[1] for r in sized.groupBy("virtual_slot").count().collect()}
    before, rows = [0] * shards, []
    for slot in sorted(slots):
        rows.append((slot, slots[slot], before[slots[slot]]))
        before[slots[slot]] += counts.get(slot, 0)
    # One row for each virtual slot, a fixed number.
    placed = F.broadcast(spark.createDataFrame(rows, "virtual_slot int, shard int, before long"))
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        sized.withColumn("place", F.row_number().over(order) - 1)
        .join(placed, "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
