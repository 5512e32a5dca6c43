"""Near-duplicate documents: a similarity join on sets of word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold.  The join works on parity sketches: the shingles of a set are
dealt by their hash into segments, and a segment's value is the XOR of its
shingles' hashes, so a shingle that only one of two sets has changes the value
of one segment.  The number of differing segments is therefore at most the size
of the symmetric difference, which the threshold bounds for sets of a given
size.  With more segments than that bound, two linked sets agree in at least
one segment, and an ordinary equality join on segment values finds every link.

Steps:

1. Each task turns its documents into shingle sets and sends one small entry for each
   segment, packed by bucket.  Entries of one task that share a segment value
   are first reduced to one, so a group of copies cannot flood a bucket.
2. Documents that share a segment with few others are compared with each of them, and
   the rest with the first document of their group: by size and by the Hamming distance of
   short parity sketches, and where these allow a link exactly, on their texts.  Links give
   components.  A segment of few documents is settled by this and goes no further.
3. In segments whose documents are in several components after that, each
   document is compared with a random neighbour of another component.  A group
   of near copies that are not all close to its first document grows together
   here, with work that is linear in its size.
4. What is still apart is searched for pairs across components, in the same way.  Of
   segments with the same documents, one is enough here.

Linked sets agree in several segments, so each document can do without its most
common ones in steps 3 and 4: a passage that many documents share does not make
them meet.  Short documents have few segments to spare.  Where many of them still meet
in one in step 4, they are entered again with a segment for each shingle, and keep
only their rarest ones, of which linked sets share at least one.  No pair within a
component needs a comparison, so the work grows with the documents and not with the
square of a group of copies or of the documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from digisales.llm import exchange
from digisales.llm import text_arrays as ta
from digisales.operators.components import connected_components
from digisales.session import discard, written

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# Documents compared with one copy of a group's first document in one task.
COMPARED_AT_ONCE = 2_000
# Documents of a segment that are all compared with each other at once.
FEW = 4
SKETCH_WORDS = 16
# The words of a sketch that travel with each segment of a document.
FIRST_WORDS = 4
# Documents that may meet in a segment before they are entered by single shingles.
CROWD = 200
LOW_BITS = np.uint64(48)

PACKED = "keys docs joint m_keys m_firsts m_docs ids sizes spares sketches copy_of copies"
FOUND = "kind int, key long, a long, b long, sketch array<long>"
SIZE, COPY, MEMBER, PAIR = 0, 1, 2, 3


def shingle_sets(texts: ta.Texts, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as ascending 48-bit hashes, end to end, and their number per text."""
    found = ta.words(texts)
    hashes = ta.word_hashes(texts, found, fold_case=True)
    starts, text = ta.windows(found.of, width)
    values = ta.window_hashes(hashes, starts, width)
    short = np.flatnonzero((found.counts > 0) & (found.counts < width))
    if len(short):
        whole = ta.span_hashes(hashes, found.of[short], found.of[short + 1], ta.WORD_STEP)
        values, text = np.concatenate([values, whole]), np.concatenate([text, short])
    keyed = (text.astype(np.uint64) << LOW_BITS) | (values >> np.uint64(16))
    keyed.sort()
    if len(keyed):
        keyed = keyed[np.r_[True, keyed[1:] != keyed[:-1]]]
    sizes = np.bincount((keyed >> LOW_BITS).astype(np.int64), minlength=len(texts))
    return keyed & ((np.uint64(1) << LOW_BITS) - np.uint64(1)), sizes


def size_bands(largest: int, percent: int) -> np.ndarray:
    """First size of each band: linked sets are in the same band or in neighbouring ones.

    A band has the same edges whatever the largest size is, as linked sets may be entered by different tasks.
    """
    following = lambda first: max(first + 1, first * 100 // percent)
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(following(firsts[-1]))
    return np.array([*firsts, following(firsts[-1])])


def most_different(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Largest symmetric difference of linked sets of sizes a and b."""
    return (a + b) * (100 - percent) // (100 + percent)


def segment_keys(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, set)`` for the segments by which each set can be found, and each set's spare ones.

    A set is entered in its own size band and in the next one, where it can be
    the smaller partner.  Segments with fewer than two shingles are common
    among unrelated sets.  They are left out where the others suffice: linked
    sets agree in at least ``segments - difference`` segments, so a set with
    fewer such light segments than that always agrees in another one too.

    The spare number says how many more of its segments a set can do without.
    When every set leaves out its most common ones, by one order for all, the
    rarest segment in which two linked sets agree is still there for both.
    """
    bands = size_bands(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(bands, sizes, "right") - 1
    spread = ta.mixed(tokens + np.uint64(1))
    keys, sets = [], []
    spare = np.full(len(sizes), np.iinfo(np.int64).max)
    for ahead in (0, 1):
        band = own + ahead
        top = bands[np.minimum(band + 1, len(bands) - 1)] - 1
        used = (sizes > 0) & ((ahead == 0) | (sizes * 100 >= bands[np.minimum(band, len(bands) - 1)] * percent))
        segments = np.where(used, most_different(top, top, percent) + 1 + top // 17, 0)
        first = np.cumsum(segments) - segments
        total = int(segments.sum())
        count = np.repeat(segments, sizes)
        place = ((spread >> np.uint64(32)) * count.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        place += np.repeat(first, sizes)
        live = count > 0
        place, value = place[live], spread[live]
        parity = np.zeros(total, np.uint64)
        np.bitwise_xor.at(parity, place, value)
        held = np.bincount(place, minlength=total)
        of = np.repeat(np.arange(len(sizes)), segments)
        light = held < 2
        lights = np.bincount(of[light], minlength=len(sizes))
        partner = np.minimum(top, sizes * 100 // percent)
        over = segments - most_different(sizes, partner, percent) - lights - 1
        spare = np.where(used, np.minimum(spare, np.maximum(over, 0)), spare)
        kept = ~light | (over < 0)[of]
        number = np.arange(total) - np.repeat(first, segments)
        name = (band[of].astype(np.uint64) << np.uint64(40)) | number.astype(np.uint64)
        keys.append(ta.mixed(parity ^ ta.mixed(name + np.uint64(1)))[kept])
        sets.append(of[kept])
    return np.concatenate(keys), np.concatenate(sets), np.where(sizes > 0, spare, 0)


def sketches_of(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A parity sketch for each set, as a row of 64-bit words: each shingle flips one bit."""
    bits = SKETCH_WORDS * 64
    place = np.repeat(np.arange(len(sizes)), sizes) * bits + (ta.mixed(tokens) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=len(sizes) * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(len(sizes), SKETCH_WORDS)


def _entries(batches: Iterator[pa.RecordBatch], buckets: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in ta.portions(batches, 1):
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        keys, docs, copies = [], [], []
        sizes, spares = np.zeros((2, len(ids)), np.int64)
        sketches = np.zeros((len(ids), SKETCH_WORDS), np.int64)
        seen: dict[tuple[int, int], int] = {}
        for texts in ta.blocks(batch.column(1)):
            tokens, n = shingle_sets(texts)
            sizes[texts.first : texts.first + len(texts)] = n
            sketches[texts.first : texts.first + len(texts)] = sketches_of(tokens, n)
            ends = np.cumsum(n)
            sums = np.zeros(len(tokens) + 1, np.uint64)
            np.cumsum(ta.mixed(tokens), out=sums[1:])
            whole = sums[ends] - sums[ends - n]
            fresh = np.zeros(len(n), bool)
            for i in np.flatnonzero(n):
                at = texts.first + int(i)
                known = seen.setdefault((int(n[i]), int(whole[i])), at)
                if known == at:
                    fresh[i] = True
                else:
                    copies.append((ids[known], ids[at]))
            k, of, spare = segment_keys(tokens[np.repeat(fresh, n)], np.where(fresh, n, 0), percent)
            spares[texts.first : texts.first + len(texts)] = spare
            keys.append(k)
            docs.append(ids[texts.first + of])
        key, doc = np.concatenate(keys), np.concatenate(docs)
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        key = (key >> np.uint64(32)).astype(np.uint32)
        order, first, _, size = exchange.grouped(key | (bucket.astype(np.uint64) << np.uint64(32)), doc)
        alone = np.sort(order[order == first])
        joint = np.zeros(len(key), np.uint8)
        joint[first[size > 1]] = 1
        members, firsts = order[size > 1], first[size > 1]
        full = key[members].astype(np.int64) | (bucket[members] << np.int64(32))
        pairs = np.array(copies, np.int64).reshape(-1, 2)
        evenly = lambda n: np.arange(n) * buckets // max(n, 1)
        yield from exchange.rows(
            PACKED,
            exchange.dealt(bucket[alone], buckets, key[alone], doc[alone], joint[alone])
            + exchange.dealt(exchange.anywhere(doc[members], buckets), buckets, full, doc[firsts], doc[members])
            + exchange.dealt(evenly(len(ids)), buckets, ids, sizes, spares, sketches)
            + exchange.dealt(evenly(len(pairs)), buckets, pairs[:, 0], pairs[:, 1]),
        )


def _pairs_of_few(doc: np.ndarray, first: np.ndarray, few: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of documents in the same group, for the groups marked as ``few``."""
    ends = []
    for step in range(1, FEW):
        at = np.flatnonzero(few[step:] & (first[step:] == first[:-step]) & (doc[step:] != doc[:-step]))
        ends.append((doc[at], doc[at + step]))
    a, b = (np.concatenate(x) for x in zip(*ends, strict=True))
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _shared(table: pa.Table) -> pa.Table:
    """Everything that the entries of one bucket say, as rows of ``FOUND``."""
    got = partial(exchange.received, table)
    key, doc = got("keys", np.uint32), got("docs")
    order, first, _, size = exchange.grouped(key, doc)
    new = np.flatnonzero(order == first)
    # Entries that stand for several documents of one task have more partners than are seen here.
    joint = np.repeat(np.maximum.reduceat(got("joint", np.uint8)[order], new), size[new]) > 0
    few = (size > 1) & (size <= FEW) & ~joint
    one, other = _pairs_of_few(doc[order], first, few)
    shared = (size > 1) & ~few
    members = key[order[shared]].astype(np.int64) | (np.int64(table.column("bucket")[0].as_py()) << np.int64(32))
    members = np.concatenate([members, got("m_keys")])
    a = np.concatenate([doc[first[shared]], got("m_firsts")])
    b = np.concatenate([doc[order[shared]], got("m_docs")])
    ids, sizes, spares, copies, of = got("ids"), got("sizes"), got("spares"), got("copies"), got("copy_of")
    sketches = got("sketches", np.int64, plain=True)
    # Only the rows of sizes, which come first, have a sketch.
    starts = np.minimum(np.arange(len(ids) + len(of) + len(members) + len(one) + 1), len(ids)).astype(np.int32) * SKETCH_WORDS
    parts = [(SIZE, spares, ids, sizes), (COPY, 0 * of, of, copies), (MEMBER, members, a, b), (PAIR, 0 * one, one, other)]
    return pa.table(
        {
            "kind": np.concatenate([np.full(len(x), kind, np.int32) for kind, x, _, _ in parts]),
            "key": np.concatenate([x for _, x, _, _ in parts]),
            "a": np.concatenate([x for _, _, x, _ in parts]),
            "b": np.concatenate([x for _, _, _, x in parts]),
            "sketch": pa.ListArray.from_arrays(starts, sketches),
        }
    )


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that link, from rows (first, part, doc_id, text) in which a group's first document leads."""
    group, against = None, np.zeros(0, np.uint64)
    for batch in batches:
        firsts, parts, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        a, b = [], []
        for texts in ta.blocks(batch.column(3)):
            tokens, sizes = shingle_sets(texts)
            ends = np.cumsum(sizes)
            for i in range(len(texts)):
                row = texts.first + i
                own = tokens[ends[i] - sizes[i] : ends[i]]
                if (firsts[row], parts[row]) != group:
                    group, against = (firsts[row], parts[row]), own
                    continue
                if min(len(own), len(against)) * 100 < max(len(own), len(against)) * percent:
                    continue
                at = np.minimum(np.searchsorted(against, own), len(against) - 1)
                both = int((against[at] == own).sum()) if len(against) else 0
                if both and both * 100 >= percent * (len(own) + len(against) - both):
                    a.append(firsts[row])
                    b.append(ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def linked_pairs(texts: DataFrame, pairs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The pairs ``(a, b)`` whose texts' shingle sets reach the threshold, compared exactly.

    ``a``'s text travels once for each ``COMPARED_AT_ONCE`` partners.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).cast("int").alias("parts"))
    leads = many.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("doc_id"))
    rest = pairs.join(many, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.col("b").alias("doc_id"))
    rows = texts.join(leads.unionByName(rest), "doc_id").select("a", "part", "doc_id", "text")
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("doc_id") != F.col("a"))
    return rows.mapInArrow(partial(_compared, percent=percent), "a long, b long")


def _rare_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, key, n)`` for each of a document's n shingles."""
    for batch in batches:
        for texts in ta.blocks(batch.column(1)):
            tokens, sizes = shingle_sets(texts)
            ids = batch.column(0).slice(texts.first, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), sizes)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(tokens.view(np.int64)), pa.array(np.repeat(sizes, sizes))], ["doc_id", "key", "n"])


def with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def open_segments(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` of segments with several components, with ``component`` and the ``parts`` to split a segment in."""
    labelled = with_component(members, labels)
    keys = labelled.groupBy("key").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("held")
    )
    keys = keys.filter("x != y").select("key", "held", F.ceil(F.col("held") / COMPARED_AT_ONCE).cast("int").alias("parts"))
    return labelled.join(keys, "key")


def rarest_segments(members: DataFrame, labels: DataFrame, spares: DataFrame) -> DataFrame:
    """``(key, doc_id)`` of open segments without each document's most common ones, as many as it can spare."""
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("held"), "key")
    ranked = open_segments(members, labels).join(spares, "doc_id").withColumn("place", F.row_number().over(common_first))
    return ranked.filter("place > spare").select("key", "doc_id").distinct()


def one_of_each(rows: DataFrame) -> DataFrame:
    """``(key, doc_id)`` of one key for each set of two or more documents."""
    number = F.xxhash64("doc_id")
    low, high = number.bitwiseAND(F.lit(2**32 - 1)), F.shiftrightunsigned(number, 32)
    groups = rows.groupBy("key").agg(F.count("*").alias("held"), F.sum(low).alias("low"), F.sum(high).alias("high"))
    keys = groups.filter("held > 1").groupBy("held", "low", "high").agg(F.min("key").alias("key")).select("key")
    return rows.join(keys, "key", "left_semi")


def by_rarest_shingles(rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``(key, doc_id)`` of open segments, with single shingles in place of the crowded ones.

    Documents in a crowded segment keep their rarest shingles, one more than a linked set may lack.
    """
    crowded = rows.filter(F.col("held") > CROWD).select("doc_id").distinct()
    shingles = texts.join(crowded, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_rare_shingles, "doc_id long, key long, n long")
    shingles = written(shingles, "crowded-shingles")
    common = shingles.groupBy("key").agg(F.count("*").alias("held")).filter("held > 1")
    rarest_first = Window.partitionBy("doc_id").orderBy(F.coalesce("held", F.lit(1)), "key")
    ranked = shingles.join(common, "key", "left").withColumn("place", F.row_number().over(rarest_first))
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = ranked.filter((F.col("place") <= needed) & F.col("held").isNotNull()).select("key", "doc_id")
    kept = written(one_of_each(rows.filter(F.col("held") <= CROWD).select("key", "doc_id").unionByName(rare)), "rare-segments")
    discard(shingles)
    return kept


def may_link(percent: int, words: int = SKETCH_WORDS) -> Column:
    """Whether sizes and the first words of the sketches of a row's two documents allow a link."""
    words = (F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i]) for i in range(words))
    apart = sum(map(F.bit_count, words), F.lit(0))
    alike = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent
    close = apart * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent)
    return alike & close


def distinct_pairs(rows: DataFrame) -> DataFrame:
    a, b = F.least("doc_id", "other_doc_id"), F.greatest("doc_id", "other_doc_id")
    return rows.select(a.alias("a"), b.alias("b")).distinct()


def neighbours(rows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that may link, of documents next to each other in a random order of each segment."""
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    shuffled = Window.partitionBy("key", part).orderBy(F.xxhash64("key", "doc_id"), "doc_id")
    names = ["doc_id", "component"]
    pairs = rows.select(*names, *[F.lag(c).over(shuffled).alias(f"other_{c}") for c in names])
    pairs = pairs.filter("component != other_component").select("doc_id", "other_doc_id").distinct()
    return distinct_pairs(possible(pairs, sketches, percent))


def possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(doc_id, other_doc_id)`` that may link."""
    others = sketches.select(*[F.col(c).alias(f"other_{c}") for c in sketches.columns])
    return pairs.join(sketches, "doc_id").join(others, "other_doc_id").filter(may_link(percent)).select("doc_id", "other_doc_id")


def across_components(rows: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` that share a segment, lie in different components and may link.

    In each segment the documents outside its largest component are held
    against all, in parts where they are many.
    """
    largest = (
        rows.groupBy("key", "component").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    )
    short = sketches.withColumn("sketch", F.slice("sketch", 1, FIRST_WORDS))
    rows = rows.join(short, "doc_id").drop("held")
    few = rows.join(largest, "key").filter("component != largest")
    few = few.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    few = few.select("key", "part", *[F.col(c).alias(f"other_{c}") for c in ["doc_id", "component", "n", "sketch"]])
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    apart = few.join(rows, ["key", "part"]).filter("component != other_component")
    pairs = apart.filter(may_link(percent, FIRST_WORDS)).select("doc_id", "other_doc_id").distinct()
    return distinct_pairs(possible(pairs, sketches, percent))


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after more links between documents; only components that a link touches are worked on."""
    if links.isEmpty():
        return labels
    ends = links
    for end in ("a", "b"):
        ends = ends.join(labels.select(F.col("doc_id").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    ends = ends.select(*[F.coalesce(f"of_{end}", end).alias(end) for end in ("a", "b")]).distinct()
    merged = written(connected_components(ends), "merged-components")
    kept = labels.join(merged.select(F.col("node").alias("component"), F.col("component").alias("merged")), "component", "left")
    kept = kept.select("doc_id", F.coalesce("merged", "component").alias("component"))
    new = merged.withColumnRenamed("node", "doc_id").join(labels, "doc_id", "left_anti")
    relabelled = written(kept.unionByName(new), "components")
    discard(labels, merged)
    return relabelled


def near_duplicates(documents: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each document.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``; other columns
    are ignored.  A text with fewer than five words is one shingle; a null or
    empty text has none and links with nothing.  Ties don't arise: a component
    is named by its smallest id.  A repeated id gives a row each time.  Rows
    without an id cannot be linked and are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("doc_id is not null")
    buckets = exchange.bucket_count(texts)
    packed = texts.mapInArrow(partial(_entries, buckets=buckets, percent=percent), exchange.schema(PACKED))
    found = written(packed.groupBy("bucket").applyInArrow(_shared, FOUND), "segments")
    copies = found.filter(F.col("kind") == COPY).select("a", "b")
    members = found.filter((F.col("kind") == MEMBER)).select("key", "a", "b")
    known = found.filter(F.col("kind") == SIZE)
    sketches = known.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("n"), F.min("sketch").alias("sketch"))
    # Each document meets those of small groups, and the larger group's first document with which it shares most.
    first = (
        members.filter("a != b").groupBy("a", "b").agg(F.count("*").alias("n"))
        .groupBy(F.col("b").alias("doc_id")).agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("other_doc_id"))
    )
    few = found.filter(F.col("kind") == PAIR).select(F.col("b").alias("doc_id"), F.col("a").alias("other_doc_id"))
    first = possible(first.unionByName(few).distinct(), sketches, percent).select(F.col("other_doc_id").alias("a"), F.col("doc_id").alias("b"))
    first = written(first, "first-pairs")
    involved = members.select("b").unionByName(first.select("b")).union(first.select("a"))
    involved = written(involved.select(F.col("b").alias("doc_id")).distinct(), "involved")
    texts, _ = exchange.split_by_ids(texts, involved)
    texts = written(texts.join(involved, "doc_id", "left_semi"), "shared-texts", bucket_by="doc_id")
    discard(involved)
    links = written(linked_pairs(texts, first, percent).unionByName(copies), "links")
    labels = written(connected_components(links).withColumnRenamed("node", "doc_id"), "components")
    discard(first, links)
    spares = known.groupBy(F.col("a").alias("doc_id")).agg(F.min("key").alias("spare"))
    # A group's first document can be in a segment twice, which makes no pair and spares it less.
    members = members.select("key", F.col("b").alias("doc_id"))
    members = written(rarest_segments(members, labels, spares), "open-segments")
    sketches = written(sketches.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "sketches")

    def with_links(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "pairs")
        links = written(linked_pairs(texts, pairs, percent), "links")
        merged = joined(labels, links)
        discard(pairs, links)
        return merged

    labels = with_links(neighbours(open_segments(members, labels), sketches, percent))
    rare = by_rarest_shingles(open_segments(members, labels), texts, percent)
    discard(members)
    labels = with_links(across_components(open_segments(rare, labels), sketches, percent))
    discard(rare, texts, sketches)
    sizes = known.select(F.col("a").alias("doc_id"), F.col("b").alias("n_shingles"))
    return sizes.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
