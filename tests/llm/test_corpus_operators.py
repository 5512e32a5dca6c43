"""Corpus operators against plain restatements of what they promise, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from corpus_rows import documents, no_documents, words
from pyspark.sql import functions as F

from digisales.llm import byte_bpe, exchange, fingerprints, html_extraction, language_id, mixing, ngram_join, quality_classifier
from digisales.llm import quality_rules, sharding, substring_dedup
from digisales.llm.page_layouts import labelled_page
from digisales.session import fresh_location

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def shingles(text):
    own = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {d: (len(s), group[d]) for d, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20
    assert ngram_join.near_duplicates(no_documents(spark)).count() == 0


def test_documents_that_share_a_passage_meet_few_others(spark, monkeypatch):
    """Four times the short texts around one passage: about four times the meetings, and every link found."""
    monkeypatch.setattr(ngram_join, "CROWD", 20)
    r = random.Random(8)
    word = lambda: "".join(r.choices("abcdefghijklmnop", k=6))
    passage = [word() for _ in range(14)]
    meetings, find = [], ngram_join.across_components

    def counted(rows, sketches, percent):
        met = rows.groupBy("key").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
        meetings.append(met or 0)
        return find(rows, sketches, percent)

    monkeypatch.setattr(ngram_join, "across_components", counted)
    for n in (400, 1600):
        own = [[*passage, *[word() for _ in range(6)]] for _ in range(n)]
        pairs = [[*t[:-1], word()] for t in own[:100]]
        rows = [(i, " ".join(t)) for i, t in enumerate([*own, *pairs])]
        found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
        assert {r.doc_id: r.component_id for r in found} == {i: i - n if i >= n else i for i in range(n + 100)}
    assert meetings[1] <= 5 * max(meetings[0], 400)


def test_linked_sets_meet_without_their_most_common_segments():
    """Pairs right at the threshold, in a crowd of sets that share half of their shingles."""
    r = np.random.default_rng(3)
    common = r.integers(1, 2**48, 60, dtype=np.uint64)
    sets = []
    for i in range(600):
        own = r.integers(1, 2**48, 3 * int(r.integers(9, 60)), dtype=np.uint64)
        base = np.concatenate([common[: len(own)], own])
        apart = len(base) // 9
        sets += [np.r_[base[apart:], r.integers(1, 2**48, apart, dtype=np.uint64)], base]
    sizes = np.array([len(s) for s in sets])
    keys, of, spare = ngram_join.segment_keys(np.concatenate([np.sort(s) for s in sets]), sizes, 80)
    held = Counter(keys.tolist())
    left = defaultdict(list)
    for key, i in zip(keys.tolist(), of.tolist(), strict=True):
        left[i].append(key)
    left = {i: set(sorted(k, key=lambda x: (-held[x], x))[spare[i] :]) for i, k in left.items()}
    linked = [i for i in range(0, len(sets), 2) if len(np.intersect1d(sets[i], sets[i + 1])) * 180 >= 80 * 2 * sizes[i]]
    assert len(linked) > 500 and spare.max() > 1
    assert all(left[i] & left[i + 1] for i in linked)


@pytest.mark.parametrize(("small", "large"), [(14, 16), (20, 24), (30, 36), (38, 44), (46, 52), (60, 70)])
def test_linked_sets_meet_when_entered_apart(small, large):
    """Pairs at the threshold on either side of a band's edge, each set in a block of its own."""
    r = np.random.default_rng(small)
    both = -(-80 * (small + large) // 180)
    for _ in range(300):
        tokens = r.integers(1, 2**48, small + large - both, dtype=np.uint64)
        sets = np.sort(tokens[:small]), np.sort(tokens[small - both :])
        a, b = (set(ngram_join.segment_keys(s, np.array([len(s)]), 80)[0].tolist()) for s in sets)
        assert a & b


def test_segments_of_two_documents_go_no_further():
    """Two copies of a made-up text from different tasks meet as one pair, not once for each segment."""
    words = [f"w{i}" for i in range(400)]
    batches = [pa.RecordBatch.from_arrays([pa.array([i]), pa.array([" ".join([*words, f"own{i}"])])], ["doc_id", "text"]) for i in (7, 3)]
    packed = pa.Table.from_batches([part for batch in batches for part in ngram_join._entries(iter([batch]), 1, 80)])
    found = ngram_join._shared(packed).to_pylist()
    assert [(r["a"], r["b"]) for r in found if r["kind"] != ngram_join.SIZE] == [(3, 7)]


def test_one_segment_for_each_set_of_documents(spark):
    sets = {1: [1, 2], 2: [1, 2], 3: [1, 2, 3], 4: [4], 5: [1, 1, 2], 6: [3, 3, 2], 7: [3, 2, 1]}
    rows = spark.createDataFrame([(k, d) for k, docs in sets.items() for d in docs], "key long, doc_id long")
    assert {r.key for r in ngram_join.one_of_each(rows).collect()} == {1, 3, 5, 6}


def test_only_texts_that_may_join_are_shuffled(spark):
    rows = spark.range(20_000).selectExpr("if(id = 5, null, id) as doc_id", "'x' as text")
    ids = spark.createDataFrame([(i,) for i in range(0, 20_000, 1000)], "doc_id long")
    some, others = ([r.doc_id for r in part.collect()] for part in exchange.split_by_ids(rows, ids))
    assert set(range(0, 20_000, 1000)) <= set(some) and len(some) < 100
    assert len(some) + len(others) == 20_000


def test_repeated_passages_match_every_window(spark, docs, texts):
    first = {}
    for d in sorted(texts):
        own = words(texts[d])
        for i in range(len(own) - 49):
            first.setdefault(tuple(own[i : i + 50]), d)
    left = {r.doc_id: r for r in substring_dedup.without_repeats(docs).collect()}
    assert left.keys() == texts.keys()
    for d, text in texts.items():
        own = words(text)
        keep = [True] * len(own)
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < d:
                keep[i : i + 50] = [False] * 50
        assert words(left[d].text) == [w for w, k in zip(own, keep, strict=True) if k]
        assert (left[d].n_words, left[d].n_removed, left[d].tokens) == (len(own), keep.count(False), "own")
    assert substring_dedup.without_repeats(no_documents(spark)).count() == 0


@pytest.mark.parametrize("entries", ["anchors", "windows", "segments"])
def test_a_passage_of_many_documents_floods_no_bucket(entries):
    """Entries of a made-up passage that 3,000 documents hold are spread over the buckets."""
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [f"{passage} own{i}" for i in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(texts), pa.array([[0, 1, 2, 20, 21, 30]] * 3000)], ["doc_id", "text", "places"])
    if entries == "segments":
        found = ngram_join._entries(iter([batch]), 64, 80)
    else:
        found = getattr(substring_dedup, f"_{entries}")(iter([batch]), 64, 50)
    held = Counter()
    for row in (r for part in found for r in part.to_pylist()):
        held[row["bucket"]] += len(row["m_docs" if entries == "segments" else "known_docs"]) // 8
    assert sum(held.values()) > 3000 * 5
    assert max(held.values()) <= 2 * sum(held.values()) / 64 + 256


@pytest.mark.parametrize("period", [p for p in substring_dedup.COVERS if p > 1])
def test_cover_holds_every_distance(period):
    cover = substring_dedup.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_shards_are_even_and_numbered(spark, docs, texts):
    path = fresh_location(spark, "map")
    rows = sharding.sharded(docs, 5, path).collect()
    assert len(rows) == len(texts)
    held, places = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        held[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(held.values()) <= max(max(r.size for r in rows), sum(held.values()) / 5) * 1.1
    old = sharding.load_map(spark, path)
    sharding.sharded(docs, 6, path).count()
    new = sharding.load_map(spark, path)
    assert sharding.load_map(spark, path, 1) == old != new
    assert sharding.sharded(no_documents(spark), 5, fresh_location(spark, "map")).count() == 0


def test_rebalancing_moves_little():
    sizes = {s: 100 + s % 7 for s in range(sharding.VIRTUAL_SLOTS)}
    before = sharding.balanced(sizes, 10)
    after = sharding.rebalanced(before, sizes, 11)
    assert sum(before[s] != after[s] for s in sizes) < len(sizes) / 9
    load = Counter()
    for s, shard in after.items():
        load[shard] += sizes[s]
    assert max(load.values()) - min(load.values()) <= 2 * max(sizes.values())


def test_tokens_equal_the_reference_encoder(spark, docs, texts):
    vocab = byte_bpe.vocabulary(RANKS)
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocab.ids, special_tokens={})
    odd = ["a  ", "a \n b", "a\n  \nb", " a", "a   b", "a\n ", "x  y  z", "I'll don't 'S", "a" * 5000, "ab" * 900 + " " * 900, "<|endoftext|>"]
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    for r in byte_bpe.decoded(byte_bpe.encoded(both, RANKS), RANKS).collect():
        ids = encoder.encode_ordinary(r.text or "")
        assert bytes(r.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encoded(no_documents(spark), RANKS).count() == 0


def test_quality_counts_and_verdicts(spark, docs, texts):
    # Made-up junk: a mark after every word.
    junk = [(5000 + i, " ".join(f"{w}***" for w in words(texts[0])[i:])) for i in range(9)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(junk, "doc_id long, text string"))
    texts = texts | dict(junk)
    rows = quality_rules.judged(both).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, own = texts[r.doc_id] or "", words(texts[r.doc_id])
        seen = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
        again = {i + k for i in range(len(own) - 2) if seen[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        counts = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(own) < 50 or 100 * len(again) > 50 * len(own))
        assert r.kept == (not r.base_failed and r.doc_id < 5000)
    assert quality_rules.judged(no_documents(spark)).count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each has its own syllables.
    r = random.Random(3)
    syllables = {"aa": ["the", "ing", "er", "on"], "bb": ["sch", "ung", "ich", "er"], "cc": ["él", "eau", "que", "on"]}
    text = lambda lang: " ".join("".join(r.choices(syllables[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*syllables] * 40)]
    rows += [(900, None, "aa"), (901, "", None), (902, "12 !? \U0001f600", "bb"), (903, "x", None), (904, rows[2][1].upper(), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn_filters(table.filter("doc_id < 60"))
    found = {x.doc_id: x for x in language_id.with_language(table, filters).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[60:120])
    assert [found[i].lang_pred for i in (900, 901, 902, 904)] == ["und", "und", "und", "cc"]
    assert found[903].lang_pred in syllables and all(0 <= x.score <= 1 for x in found.values())
    assert language_id.with_language(no_documents(spark), filters).count() == 0


def test_more_languages_than_bits_of_a_number(spark):
    # Made-up languages: each has its own syllables.
    r = random.Random(6)
    syllables = {f"l{i}": ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(3)] for i in range(130)}
    text = lambda lang: " ".join("".join(r.choices(syllables[lang], k=3)) for _ in range(60))
    table = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate([*syllables] * 4)], "doc_id long, text string, lang string")
    filters = language_id.learn_filters(table.filter("doc_id < 390"))
    found = language_id.with_language(table, filters).filter("doc_id >= 390").collect()
    assert {x.doc_id: x.lang_pred for x in found} == {390 + i: lang for i, lang in enumerate(syllables)}


def test_quality_scores_of_held_out_texts(spark, docs):
    # Made-up labels: shouting is poor.
    r = random.Random(4)
    text = lambda: " ".join("".join(r.choices("aeilnrst", k=5)) for _ in range(r.randint(60, 400)))
    rows = [(i, text() if i % 2 else text().upper() + "!!", i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.learn_classifier(table.drop("label"), table.filter("doc_id < 120"))
    found = quality_classifier.with_score(table, model).collect()
    assert sum((x.score >= 0.5) == x.doc_id % 2 for x in found if x.doc_id >= 120) >= 76
    assert all(0 <= x.score <= 1 for x in quality_classifier.with_score(docs, model).collect())
    assert quality_classifier.with_score(no_documents(spark), model).count() == 0


def test_main_text_of_held_out_layouts(spark):
    r = random.Random(8)
    model = html_extraction.example_model()
    right = total = 0
    for _ in range(200):
        found = html_extraction.blocks(labelled_page(r))
        wanted = [int(b.text.startswith("MAIN")) for b in found]
        right += sum(a == b for a, b in zip(model.labels(found), wanted, strict=True))
        total += len(found)
    assert right >= 0.99 * total
    # A made-up page with unclosed tags, references and a tag inside a script.
    page = (
        "<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>First  part\n of it<br>here &lt;b&gt;.<p><b>Second one, a longer sentence.</article><footer>&copy; Us</footer>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "<p")], "page_id long, html string")
    found = {x.page_id: x.text for x in html_extraction.with_main_text(rows, model).collect()}
    assert found[1] == "A & B\nFirst part of it here <b>.\nSecond one, a longer sentence."
    assert found[2] == found[3] == ""


@pytest.mark.parametrize(
    "tag", ["<svg/>", '<svg class="a > b" />', "<svg-icon name=x></svg-icon>", "<button-group>", "<title-bar></title-bar>", "<svg><path/></svg>", "<svg a='/'>gone</svg>"]
)
def test_text_after_icons_and_custom_elements_stays(tag):
    found = html_extraction.blocks(f"<p>Before.</p>{tag}<p>After.</p><svg>hidden</svg><p>Last.</p>")
    assert [b.text for b in found] == ["Before.", "After.", "Last."]


def test_fingerprints_estimate_likeness(spark, docs, texts):
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert found.keys() == texts.keys()
    order = sorted(texts)
    same = defaultdict(set)
    for d, after in zip(order, [*order[1:], order[0]], strict=True):
        text, other = texts[d] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        r = found[d]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for near, x in ((r.near_edited, edited), (r.near_next, other)):
            union = shingles(text) | shingles(x)
            assert abs(near - (len(shingles(text) & shingles(x)) / len(union) if union else 1)) < 0.2
        assert abs(r.distinct_shingles - len(shingles(text))) <= 0.35 * len(shingles(text))
        same[text].add(r.fingerprint)
    assert all(len(x) == 1 for x in same.values())
    assert fingerprints.edited_fingerprints(no_documents(spark)).count() == 0


def test_fingerprints_of_parts_merge(spark):
    whole, part = " ".join(map(str, range(900))), " ".join(map(str, range(300)))
    a, b = (fingerprints.fingerprint(F.lit(t)) for t in (whole, part))
    row = spark.range(1).select(
        (fingerprints.merged(a, b) == a).alias("merged"), fingerprints.containment(b, a).alias("inside"), fingerprints.containment(a, b).alias("part")
    ).first()
    assert row.merged and row.inside > 0.8 and abs(row.part - 1 / 3) < 0.12


def test_next_ids_across_wide_gaps(spark):
    ids = [*range(0, 40), 5_000_000, 5_000_001, -7, 2**40, *range(10**7, 10**7 + 3000 * 2000, 2000)]
    rows = fingerprints.following(spark.createDataFrame([(i,) for i in ids], "n long"), "n").collect()
    ordered = sorted(ids)
    assert {r.n: r.next for r in rows} == dict(zip(ordered, [*ordered[1:], ordered[0]], strict=True))


def test_mix_comes_near_its_targets(spark, docs, texts):
    rows = mixing.mixed_words(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert target == mixing.targets(dict(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 3 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_words(docs.repartition(5)).collect()))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed_words(no_documents(spark)).count() == 0


def test_small_sources_reach_their_targets_in_a_large_corpus(spark):
    # Made-up corpus: 40 million words in one source beside sources of a few words.
    sizes = {"b": 1, "c": 7, "d": 60, "e": 300}
    large = spark.range(40).selectExpr("id doc_id", "'a' source", "repeat('x ', 1000000) text")
    small = spark.createDataFrame([(100 + i, s, "x " * n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, text string")
    rows = mixing.mixed_words(large.union(small)).filter("doc_id >= 100").collect()
    assert {r.size: r.taken for r in rows} == {n: 3 * n for n in sizes.values()}


def test_targets_share_what_small_sources_cannot_give():
    # "a" can give 30 at most; then "b" and the null source share 970 by 2 to 1, of which the latter can give 300.
    assert mixing.targets({"a": 10, "b": 890, None: 100}) == {"a": 30.0, "b": 670.0, None: 300.0}
