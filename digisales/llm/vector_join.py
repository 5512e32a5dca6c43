"""Near-duplicate embeddings: which vectors with the same label point almost the same way.

Unit vectors with a high cosine lie close together, so random projections, cut into
steps of ``WIDTH``, often agree on all of one table's steps for them (p-stable hashing).
Several tables with projections of their own make it likely that a pair meets in one.

Steps:

1. Copies of a vector are counted and go on as one.  Each distinct vector gets a bucket
   key for each table, and a sketch of 64 signs.
2. Within a bucket, each vector is paired with the earlier one whose sketch is nearest
   and with the first one that is near.  These pairs are few whatever the bucket's size.
3. Pairs are checked by their exact cosine; links give groups.
4. Hashing can miss a link.  So the vectors of a label are all held against each other, in
   blocks, and links between different groups join these to components.
5. All members of a component are compared with each other, in blocks, which counts each
   vector's links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.llm import text_arrays as ta
from digisales.llm.vector_arrays import matrices
from digisales.operators.components import connected_components
from digisales.session import discard, written

LEAST_COSINE = 0.93
TABLES = 16
WIDTH = 2.0
# Chance that two unrelated (orthogonal) unit vectors agree in one projection's step.
UNRELATED_AGREE = 0.486
# Unrelated vectors that may share a bucket; larger tables use more projections.
CROWD = 1_000
LEAST_PROJECTIONS = 8
# Signs of 64 in which two vectors may differ to be compared; at the least cosine 7.7 do, and 18 in 1 of 5,000 pairs.
SIGNS_APART = 17
SKETCHES_AT_ONCE = 512
# Members of a component that one task compares with as many others.
BLOCK = 1_000
# Numbers in one part of a label's vectors; a task holds two parts, and the cosines of some rows with one part.
PART_NUMBERS = 4_000_000
ROWS_AT_ONCE = 128

HASHED = "vec_id long, label string, h1 long, h2 long, embedding {}, keys array<long>, signs long"
VECTOR = ["h1", "h2"]


def projections_for(largest: int) -> int:
    """Projections for each table, so that no bucket is crowded by unrelated vectors."""
    return max(LEAST_PROJECTIONS, int(np.ceil(np.log(max(largest, 1) / CROWD) / -np.log(UNRELATED_AGREE))))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length 1, safe for very large and very small entries."""
    x = x / np.abs(x).max(1, keepdims=True, initial=np.finfo(float).tiny)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_keys(x: np.ndarray, projections: int) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's key in every table, and its 64 signs as one number."""
    r = np.random.default_rng([x.shape[1], projections])
    lines = r.standard_normal((x.shape[1], TABLES * projections))
    shifts = r.random(TABLES * projections)
    codes = r.integers(1, 2**63, (TABLES, projections), dtype=np.uint64) | np.uint64(1)
    steps = np.floor(x @ lines / WIDTH + shifts).astype(np.int64).astype(np.uint64)
    keys = (steps.reshape(len(x), TABLES, projections) * codes).sum(2, dtype=np.uint64)
    keys = ta.mixed(keys + np.arange(1, TABLES + 1, dtype=np.uint64))
    signs = np.packbits(x @ r.standard_normal((x.shape[1], 64)) > 0, axis=1).view(np.uint64)[:, 0]
    return keys, signs


def _hashed(batches: Iterator[pa.RecordBatch], projections: int) -> Iterator[pa.RecordBatch]:
    names = [name.split()[0] for name in HASHED.split(",")]
    for batch in batches:
        for rows, x in matrices(iter([batch]), "embedding"):
            some = x.any(1)
            rows, x = rows[some], unit(x[some].astype(float))
            own = batch.select(["vec_id", "label", *VECTOR, "embedding"]).take(pa.array(rows))
            keys, signs = bucket_keys(x, projections)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * TABLES, keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([*own.columns, lists, pa.array(signs.view(np.int64))], names)


def _bucket_pairs(ids: np.ndarray, signs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one bucket's vectors: each with the nearest earlier one and the first near one, by sketches.

    Large buckets go in parts.  Later parts are held against those that had nobody near
    before them, who stand for the rest.
    """
    firsts, first_signs = ids[:0], signs[:0]
    for i in range(0, len(ids), SKETCHES_AT_ONCE):
        own, own_signs = ids[i : i + SKETCHES_AT_ONCE], signs[i : i + SKETCHES_AT_ONCE]
        others, known = np.r_[firsts, own], len(firsts)
        apart = np.bitwise_count(own_signs[:, None] ^ np.r_[first_signs, own_signs][None, :])
        apart[np.arange(len(others))[None, :] >= known + np.arange(len(own))[:, None]] = 255
        near = apart <= SIGNS_APART
        met = near.any(1)
        for at in (apart.argmin(1)[met], near.argmax(1)[met]):
            yield others[at], own[met]
        firsts, first_signs = np.r_[firsts, own[~met]], np.r_[first_signs, own_signs[~met]]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs ``(a, b)`` to check, from rows (key, node, signs) in order of keys."""
    left = [np.zeros(0, np.int64)] * 3

    def pairs(keys: np.ndarray, ids: np.ndarray, signs: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)
        several, signs = np.flatnonzero(np.diff(edges) > 1), signs.view(np.uint64)
        found = [p for k in several for p in _bucket_pairs(ids[edges[k] : edges[k + 1]], signs[edges[k] : edges[k + 1]])]
        a, b = (np.concatenate([p[i] for p in found] or [ids[:0]]) for i in (0, 1))
        ends = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    for batch in batches:
        rows = [np.r_[old, new.to_numpy()] for old, new in zip(left, batch.columns, strict=True)]
        # The last bucket may go on in the next batch.
        done = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        left = [x[done:] for x in rows]
        yield pairs(*[x[:done] for x in rows])
    yield pairs(*left)


def _cosines(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose vectors reach the cosine."""
    for batch in batches:
        left, right = (dict(_units(batch, c)) for c in ("x", "y"))
        both = [i for i in left if i in right and len(left[i]) == len(right[i]) and left[i] @ right[i] >= least]
        yield batch.select(["a", "b"]).take(pa.array(both, pa.int64()))


def _units(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray]]:
    for rows, x in matrices(iter([batch]), column):
        yield from zip(rows.tolist(), unit(x.astype(float)), strict=True)


def _links_between_groups(block: pa.Table, least: float) -> pa.Table:
    """Pairs of different groups with a link between the two parts of a block, or within its only one."""
    block = block.combine_chunks()
    group, part = (block.column(c).to_numpy() for c in ("group", "part"))
    x = np.concatenate([unit(x.astype(float)) for _, x in matrices(iter(block.to_batches()), "embedding")])
    first = part == part[0]
    sides = (first, first) if first.all() else (first, ~first)
    (x, y), (a, b) = ([values[side] for side in sides] for values in (x, group))
    found = [np.zeros((0, 2), np.int64)]
    for i in range(0, len(x), ROWS_AT_ONCE):
        rows, others = np.nonzero(x[i : i + ROWS_AT_ONCE] @ y.T >= least)
        ends = np.stack([a[i + rows], b[others]], 1)
        found.append(np.unique(ends[ends[:, 0] != ends[:, 1]], axis=0))
    ends = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def links_between_groups(vectors: DataFrame, least: float) -> DataFrame:
    """``(a, b)``: groups with a link between them, from all pairs of vectors with the same label and length.

    ``vectors`` needs ``label``, ``h1``, ``embedding`` and its ``group``.  The work grows with the square
    of a label's distinct vectors; a task's memory does not grow.
    """
    rows = vectors.select("label", F.size("embedding").alias("length"), "h1", "group", "embedding")
    parts = F.ceil(F.count("*") * F.col("length") / PART_NUMBERS).cast("int")
    sizes = rows.groupBy("label", "length").agg(parts.alias("parts"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(sizes, ["label", "length"]).withColumn("part", F.pmod("h1", "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))

    def linked(block: pa.Table) -> pa.Table:
        return _links_between_groups(block, least)

    return rows.groupBy("label", "length", "low", "high").applyInArrow(linked, "a long, b long").distinct()


def _counted(block: pa.Table, least: float) -> pa.Table:
    """How many linked vectors each one has in the other part of its block, or in its own part where there is one."""
    units = dict(_units(block.combine_chunks().to_batches()[0], "embedding"))
    x = np.stack([units[i] for i in range(len(block))])
    copies, part = (block.column(c).to_numpy() for c in ("copies", "part"))
    linked = x @ x.T >= least
    if (part != part[0]).any():
        linked &= part[:, None] != part[None, :]
    else:
        np.fill_diagonal(linked, False)
    return pa.table({"h1": block.column("h1"), "h2": block.column("h2"), "linked": linked @ copies})


def linked_counts(members: DataFrame, least: float) -> DataFrame:
    """``(h1, h2, linked)``: how many vectors of its component each distinct one links with, copies counted."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    rows = members.join(sizes, "component").withColumn("part", F.pmod("h1", "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))

    def counted(block: pa.Table) -> pa.Table:
        return _counted(block, least)

    counts = rows.groupBy("component", "low", "high").applyInArrow(counted, "h1 long, h2 long, linked long")
    return counts.groupBy(*VECTOR).agg(F.sum("linked").alias("linked"))


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each vector.

    ``vectors`` needs ``vec_id`` (a whole number), ``label`` and ``embedding`` (an array of
    numbers); other columns are ignored.  Vectors link when their labels are equal and not
    null, their lengths are equal, and their cosine in double precision is at least
    ``least``.  Null, empty and zero vectors, and those that hold a null or a number that is
    not finite, link with nothing.  ``component_id`` is the smallest ``vec_id`` reachable by
    links; ``kept`` marks the vector of that id.  Rows that repeat a ``vec_id`` give a row each,
    count as links of each other where they are alike, and share a component.  Rows without a
    ``vec_id`` are left out.

    No link is left out.  The final comparison of a label's vectors takes time that grows with
    the square of their number, spread over tasks of bounded memory.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").filter("vec_id is not null")
    rows = rows.withColumn("h1", F.xxhash64("label", "embedding")).withColumn("h2", F.xxhash64(F.lit(1), "embedding", "label"))
    labelled = rows.filter("label is not null")
    largest = labelled.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    schema = HASHED.format(vectors.schema["embedding"].dataType.simpleString())
    hashed = labelled.mapInArrow(partial(_hashed, projections=projections_for(largest)), schema)
    distinct = written(
        hashed.groupBy(*VECTOR).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("label", "embedding", "keys", "signs")]
        ),
        "distinct-vectors",
    )
    entries = distinct.select(F.explode("keys").alias("key"), "label", "node", "signs").select(F.xxhash64("key", "label").alias("key"), "node", "signs")
    entries = entries.repartition("key").sortWithinPartitions("key", "node")
    pairs = written(entries.mapInArrow(_candidates, "a long, b long").filter("a != b").distinct(), "vector-pairs")
    sides = [distinct.select(F.col("node").alias(n), F.col("label").alias(f"label_{n}"), F.col("embedding").alias(x)) for n, x in (("a", "x"), ("b", "y"))]
    checked = pairs.join(sides[0], "a").join(sides[1], "b").filter("label_a = label_b").select("a", "b", "x", "y")
    groups = written(connected_components(checked.mapInArrow(partial(_cosines, least=least), "a long, b long")), "vector-groups")
    discard(pairs)
    grouped = distinct.join(groups, "node", "left").select(distinct["*"], F.coalesce("component", "node").alias("group"), F.col("component").alias("met"))
    joined = connected_components(written(links_between_groups(grouped, least), "group-links")).withColumnRenamed("node", "group")
    components = grouped.select("node", "group", "met").join(joined, "group", "left").select("node", F.coalesce("component", "met").alias("component"))
    components = written(components.filter("component is not null").distinct(), "vector-components")
    near = distinct.select("node", "copies", *VECTOR, "embedding")
    counts = linked_counts(near.join(components, "node"), least)
    found = distinct.join(components, "node", "left").filter("copies > 1 or component is not null").join(counts, VECTOR, "left")
    found = found.select(
        *VECTOR, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("linked"), F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", *VECTOR).join(found, VECTOR, "left").select(
        "vec_id", F.coalesce("linked", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
