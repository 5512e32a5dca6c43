"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots.  Slot t belongs to the source in whose share of the
weights the t-th golden-ratio point falls, so at any length the sources appear
in close to their target proportions.  Each source's documents are shuffled and
cut into equal blocks; its r-th slot takes its r-th block, starting again when
the blocks run out.  Every source has blocks of its own size, so that its target
spans many slots however small its share of the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from digisales.session import written

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
# Slots that each source's target spans at least, and less than twice as many.
SOURCE_SLOTS = 1 << 16
SLOTS_COUNTED_AT_ONCE = 4096
# Parts in which a source's shuffled documents are numbered.
CELLS = 4096
GOLDEN = (5**0.5 - 1) / 2


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, most: int = MOST_PASSES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources by code point, null last, have the weights in turn and share the
    words of all.  None gives more than ``most`` times its size; what it
    can't give is shared by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        found = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and found[s] > most * sizes[s]}
        if not above:
            return {s: float(x) for s, x in found.items()}
        full |= above


def block_units(target: float) -> tuple[int, int]:
    """Units that a word of a source is cut into, and units in each of its blocks.

    A large source has blocks of whole words; in a small one a word spans several blocks.
    """
    if target >= SOURCE_SLOTS:
        return 1, int(target // SOURCE_SLOTS)
    return (math.ceil(SOURCE_SLOTS / target) if target else 1), 1


def _sources_of(batches: Iterator[pd.DataFrame], shares: list[float]) -> Iterator[pd.DataFrame]:
    edges = np.cumsum(shares)
    for batch in batches:
        point = (batch["id"].to_numpy() + 0.5) * GOLDEN % 1
        source = np.minimum(np.searchsorted(edges, point * edges[-1], "right"), len(edges) - 1)
        yield pd.DataFrame({"at": batch["id"], "source_no": source})


def schedule(spark, shares: list[float], blocks: list[int], slots: int, most: int = MOST_PASSES) -> DataFrame:
    """``(at, source_no, block)``: the block that each slot of the mix takes.

    A slot beyond ``most`` passes over its source's blocks stays empty.
    """
    dealt = spark.range(slots).mapInPandas(partial(_sources_of, shares=shares), "at long, source_no int")
    dealt = dealt.withColumn("part", F.floor(F.col("at") / SLOTS_COUNTED_AT_ONCE))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("source_no", "part").count().select(
        "source_no", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    inside = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("at")) - 1
    count = F.element_at(F.array(*[F.lit(b) for b in blocks]), F.col("source_no") + 1)
    return (
        dealt.withColumn("inside", inside).join(before, ["source_no", "part"])
        .withColumn("turn", F.col("before") + F.col("inside"))
        .filter(F.col("turn") < most * count)
        .select("at", "source_no", (F.col("turn") % count).alias("block"))
    )


def mixed_words(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words the mix takes of each row, repeats counted.

    ``size`` counts words; a null or empty text has none and gives none.  A
    null source is a source of its own.  The order in which documents are
    shuffled depends on their ids alone, so the same rows give the same mix.
    The list of sources is held by the driver.
    """
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(documents.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size")), "sized-documents")
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    total = sum(sizes.values())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets(sizes, weights, most)
    units = [block_units(wanted[s]) for s in names]
    rows = [(i, s, sizes[s], wanted[s], *units[i]) for i, s in enumerate(names)]
    sources = spark.createDataFrame(
        rows, "source_no int, source string, source_size long, target double, word_units long, block_units long"
    )
    sized = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source")
    if not total:
        return sized.select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    blocks = [max(1, -(-sizes[s] * word // block)) for s, (word, block) in zip(names, units, strict=True)]
    shares = [wanted[s] * word / block for s, (word, block) in zip(names, units, strict=True)]
    times = schedule(spark, shares, blocks, math.ceil(sum(shares)), most)
    times = times.groupBy("source_no", "block").agg(F.count("*").alias("times"))

    order = F.xxhash64("doc_id", F.lit("mix"))
    sized = sized.withColumn("order", order).withColumn("cell", F.pmod(F.shiftrightunsigned(order, 20), F.lit(CELLS)))
    earlier = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = sized.groupBy("source_no", "cell").agg(F.sum("size").alias("n")).select(
        "source_no", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source_no", "cell").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.filter("size > 0").withColumn("end", F.sum("size").over(inside)).join(cells, ["source_no", "cell"])
        .withColumn("end", F.col("before") + F.col("end")).withColumn("start", F.col("end") - F.col("size"))
    )
    word, block = F.col("word_units"), F.col("block_units")
    placed = placed.withColumn("from", F.col("start") * word).withColumn("to", F.col("end") * word)
    spread = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
    part = F.least(F.col("to"), (F.col("block") + 1) * block) - F.greatest(F.col("from"), F.col("block") * block)
    row = ["doc_id", "size", "source_size", "target"]
    taken = (
        spread.withColumn("part", part).join(times, ["source_no", "block"], "left")
        .groupBy(*row, "source_no", "start", "word_units").agg(F.sum(F.col("part") * F.coalesce("times", F.lit(0))).alias("taken"))
        .withColumn("taken", F.round(F.col("taken") / word).cast("long"))
    )
    return taken.select(*row, "taken").unionByName(sized.filter("size = 0").select(*row, F.lit(0).cast("long").alias("taken")))


def mixed(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """The documents as the mix has them: left out, kept or repeated whole, with their columns.

    A document comes as many times as its words do, rounded.  One without words stays once.
    """
    taken = mixed_words(documents, weights, most).groupBy("doc_id").agg(
        F.max(F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1)).cast("int").alias("_times")
    )
    taken = written(taken.filter("_times > 0"), "mix").withColumnRenamed("doc_id", "_doc")
    joined = documents.join(taken, documents["doc_id"].eqNullSafe(taken["_doc"]))
    return joined.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*[documents[c] for c in documents.columns])
