"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``FINGERPRINT_SIZE`` smallest distinct hashes of a set are a uniform sample
of it, and those of a union follow from those of its parts.  So fingerprints of
parts can be merged, and they estimate how alike two texts are, how much of one
is in the other, and how many distinct shingles a text has.  All functions take
and return Spark columns; a fingerprint is an ascending array of numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digisales.session import written

SHINGLE_WORDS = 5
FINGERPRINT_SIZE = 128
HASH_RANGE = 2.0**63
# Documents whose ids differ by less than this are paired in one window.
NEIGHBOURS = 1024


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, size: int = FINGERPRINT_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text's lower-cased words; a text of fewer words than a shingle is one, no words give none."""
    hashed = lambda *words: F.shiftrightunsigned(F.xxhash64(*words), 1)
    from_word = lambda words: lambda word, i: hashed(word, *[F.get(words, i + k) for k in range(1, width)])
    shingles = lambda words: (
        F.when(F.size(words) >= width, F.slice(F.transform(words, from_word(words)), F.lit(1), F.size(words) - (width - 1)))
        .when(F.size(words) > 0, F.array(hashed(words)))
        .otherwise(F.array().cast("array<long>"))
    )
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    return smallest(once(words, shingles), size)


def smallest(hashes: Column, size: int = FINGERPRINT_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Fingerprint of both texts' shingles together."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated share of shingles that the texts have in common; 1 for two texts without any."""
    common = lambda union: F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)
    return once(merged(a, b, size), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(common(union)))


def distinct_shingles(a: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the fingerprint's size."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * HASH_RANGE / F.element_at(a, -1))


def containment(a: Column, b: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def following(ids: DataFrame, column: str, width: int = NEIGHBOURS) -> DataFrame:
    """``(column, next)`` for each distinct whole number: the next larger one, after the largest the smallest.

    Numbers are paired in groups of neighbours; only the first of each group
    goes on to the next round, with wider groups, so no task sorts them all.
    """
    own = Window.partitionBy("_group").orderBy(column)
    grouped = ids.select(column).distinct().withColumn("_group", F.floor(F.col(column) / width))
    firsts = written(grouped.groupBy("_group").agg(F.min(column).alias(column)), "group-firsts")
    if firsts.count() <= NEIGHBOURS:
        all_ = Window.partitionBy(F.lit(0))
        groups = firsts.withColumn(
            "_next", F.coalesce(F.lead(column).over(all_.orderBy(column)), F.min(column).over(all_))
        )
    else:
        groups = firsts.join(following(firsts, column, width * NEIGHBOURS).withColumnRenamed("next", "_next"), column)
    return grouped.join(groups.select("_group", "_next"), "_group").select(
        column, F.coalesce(F.lead(column).over(own), "_next").alias("next")
    )


def with_next_text(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, next_text, part)``: each document beside the next by id; after the last comes the first.

    Texts move once: neighbours meet in a group of ids, and the first document
    of each group also goes to the group before.
    """
    group = F.floor(F.col("doc_id") / NEIGHBOURS)
    documents = documents.withColumn("part", group)
    firsts = written(documents.groupBy("part").agg(F.min("doc_id").alias("first")), "part-firsts")
    ring = following(firsts, "first").select(F.col("next").alias("_first"), F.floor(F.col("first") / NEIGHBOURS).alias("_before"))
    ring = written(ring, "guests")
    guests = documents.join(ring, documents["doc_id"] == ring["_first"], "left")
    places = F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("_before").alias("part"), F.lit(True).alias("guest")))
    rows = guests.withColumn("place", F.explode(F.filter(places, lambda p: p["part"].isNotNull())))
    rows = rows.select("place.part", "place.guest", "doc_id", "text")
    order = Window.partitionBy("part").orderBy("guest", "doc_id")
    return rows.withColumn("next_text", F.lead("text").over(order)).withColumn("next_id", F.lead("doc_id").over(order))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of the next document.

    The copy has the second half of its characters replaced by the start of the
    next document.  A null text is an empty one.  Rows without an id have no
    place in the order and are left out.
    """
    documents = documents.filter("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    rows = with_next_text(documents)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).select(
        "part", "guest", "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"),
    )
    order = Window.partitionBy("part").orderBy("guest", "doc_id")
    rows = rows.withColumn("next", F.lead("own").over(order)).filter("not guest")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"), resemblance(F.col("own"), F.col("next")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("distinct_shingles"),
    )
