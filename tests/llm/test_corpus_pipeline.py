"""The stages of the corpus pipeline on odd rows, and the corpus jobs on empty tables."""

from __future__ import annotations

import random
import time
import zlib

import corpus_pipeline
import pytest

from digisales.llm import html_extraction, jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words int, n_removed int, kept string"


def made_up_documents() -> dict[int, str]:
    """Prose in invented words: a near copy of the first text, and a passage that the third has from the second."""
    r = random.Random(3)
    words = ["".join(r.choices("aeioulmnrstdpg", k=r.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: [w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(r.choices(words, k=n))]
    texts = {i: prose(160) for i in range(1, 40)}
    texts[3][20:90] = texts[2][50:120]
    texts[50] = [*texts[1][:-1], "changed"]
    return {i: " ".join(t) for i, t in texts.items()}


def test_stages_keep_odd_rows_and_columns(spark, tmp_path):
    texts = made_up_documents()
    lone = " ".join(reversed(texts[7].split()))
    rows = [(i, t, None, f"s{i % 2}" if i % 5 else None, len(t), i, 77, "own") for i, t in texts.items()]
    rows += [rows[4], (None, lone, None, "s1", 1, 5, 77, "own"), (60, None, None, "s1", 0, 6, 77, "own"), (61, "", None, None, None, 7, 77, "own")]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = docs.collect()
        assert name == "token ids" or docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert {r.n_removed for r in left[name]} == {77} and {r.kept for r in left[name]} == {"own"}
    ids = {name: sorted((r.doc_id is None, r.doc_id or 0) for r in found) for name, found in left.items()}
    named = lambda numbers: [(False, i) for i in numbers]
    assert ids["quality rules"] == [*named(sorted([*texts, 5])), (True, 0)]
    assert ids["near copies"] == [*named(i for i in texts if i != 50), (True, 0)]
    assert ids["repeated passages"] == ids["near copies"]
    cut = {r.doc_id: r for r in left["repeated passages"]}
    assert len(cut[3].text.split()) == 90 and cut[3].n_words == 3
    assert cut[None].text == lone and cut[2].text == texts[2]
    assert {r.source for r in left["source mix"]} == {"s0", "s1", None}
    assert all(r.tokens for r in left["token ids"])


def test_pipeline_and_jobs_on_empty_tables(spark, tmp_path):
    tables = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        corpus_pipeline.run, jobs.near_duplicate_groups, jobs.training_shards, jobs.token_digests, jobs.rule_verdicts,
        jobs.document_languages, jobs.page_texts, jobs.edited_copy_fingerprints, jobs.repeated_passage_removal,
        jobs.source_mix, jobs.document_quality_scores, jobs.near_duplicate_vectors,
    ):
        assert job(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "markup",
    ["<a ", "<svg a ", "<div>", "<div><b>", "<i><div>" + "<b></i>" * 9, "<! ", "<b><p>", "<a href='", '<a b="<c" ', "</i ", "<!-", "<div class=c{}>x", "<p>x</div>"],
)
def test_long_broken_pages_take_time_in_proportion(markup):
    """A megabyte of repeated pieces of deliberately broken markup."""
    model = html_extraction.example_model()
    page = "".join(markup.replace("{}", str(i)) for i in range(1_000_000 // len(markup)))
    start = time.perf_counter()
    model.main_text(page)
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("labelled", [False, True])
def test_hold_out_flags_and_texts_without_labels(spark, tmp_path, labelled):
    texts = made_up_documents()
    rows = [(i, t, "aa" if labelled else None, "s", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2, 0) for i in texts] if labelled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    languages = jobs.document_languages(spark, str(tmp_path)).collect()
    scores = jobs.document_quality_scores(spark, str(tmp_path)).collect()
    assert {r.lang_pred for r in languages} == {"aa" if labelled else "und"}
    assert labelled or {(r.score, r.predicted) for r in scores} == {(0.5, 0)}
    held_out = {r.doc_id for r in languages if r.held_out}
    assert held_out == {r.doc_id for r in scores if r.held_out} == {i for i in texts if zlib.crc32(str(i).encode()) % 4 == 2}
