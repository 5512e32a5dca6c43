"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the one before
kept.  All but the last return the columns of ``docs``, whatever their names, and
an empty table gives an empty one.  ``run`` writes each
stage's result under the checkpoint folder, so a lost executor repeats one
stage's reading at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digisales.llm import byte_bpe, jobs, mixing, ngram_join, quality_rules, substring_dedup
from digisales.session import written


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; a null or empty text goes, a row without an id is judged like others."""
    return quality_rules.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat an id, the one with the smallest text stays.  Rows without an id
    cannot be linked and stay.
    """
    ids = ngram_join.near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    ids = written(ids.filter("doc_id != first or n > 1"), "copies")
    rest = docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(ids.filter("doc_id = first"), "doc_id", "left_semi").select(*docs.columns)
    smallest = Window.partitionBy("doc_id").orderBy("text", F.xxhash64(*[c for c in docs.columns if c != "text"]))
    place = "_" * 9 + "place"
    return rest.unionByName(repeated.withColumn(place, F.row_number().over(smallest)).filter(F.col(place) == 1).drop(place))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has; one that loses all its words goes.

    Null texts and rows without an id stay as they are.
    """
    own = {name: f"_own_{name}" for name in ("n_words", "n_removed") if name in docs.columns}
    left = substring_dedup.without_repeats(docs.withColumnsRenamed(own)).filter("n_words = 0 or n_removed < n_words")
    return left.drop("n_words", "n_removed").withColumnsRenamed({new: name for name, new in own.items()}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out, kept or repeated so that each source has its share; a null source is one of its own."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document in place of its text; a null text has none."""
    return byte_bpe.encoded(docs, jobs.ranks_path()).drop("text")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
