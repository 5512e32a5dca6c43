"""The corpus jobs: each reads tables under a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from digisales.llm import byte_bpe, fingerprints, html_extraction, language_id, mixing, ngram_join, quality_classifier
from digisales.llm import quality_rules, sharding, substring_dedup, vector_join
from digisales.session import fresh_location

SHARDS = 24
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
GOOD_SCORE = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_path() -> str:
    """The rank file in the folder that the environment names for tokenizer files."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other: one row per document with its group."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes among 24 shards of near-equal bytes."""
    placed = sharding.sharded(table(spark, data_dir, "documents"), SHARDS, fresh_location(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with checksums of its token ids and of the text they decode to."""
    tokens = byte_bpe.encoded(table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path()).drop("text")
    back = byte_bpe.decoded(tokens, ranks_path())
    return back.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document, and whether the rules together keep it."""
    judged = quality_rules.judged(table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "good_probability")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    filters = language_id.learn_filters(documents.filter(~is_held_out(F.col("doc_id"))))
    found = language_id.with_language(documents, filters)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_extraction.with_main_text(table(spark, data_dir, "pages"), html_extraction.example_model())
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def edited_copy_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint held against an edited copy's and the next document's."""
    return fingerprints.edited_fingerprints(table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of an earlier one."""
    left = substring_dedup.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.array_join(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    return mixing.mixed_words(table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learnt from three quarters of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.learn_classifier(documents, labels.filter(~is_held_out(F.col("doc_id"))))
    scored = quality_classifier.with_score(documents, model)
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each embedding has among those of its label, and the group that they form."""
    return vector_join.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
