"""Small made-up texts for the corpus tests, and word helpers that use no library code."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, bucket int, tokens string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts() -> list[str | None]:
    """Copies, near copies, a shared passage, a repeated line, short, empty, null and very long texts."""
    r = random.Random(5)
    vocabulary = ["".join(r.choices("aeioulmnrst", k=r.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(r.choices(vocabulary, k=n))
    passage = prose(70)
    base = prose(300).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(5, 290, 12)]
    far = [" ".join([*base[:k], *prose(300 - k).split()]) for k in (150, 260, 272, 280)]
    shared = [f"{prose(40)} {passage} {prose(30)}" for _ in range(12)]
    odd = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "a b c d e", "été \U0001f600 naïve", "12 34", passage, "x " * 400]
    return [prose(120), prose(120), *near, *far, *shared, *odd, " ".join(base), " ".join(base).upper(), prose(30_000), "say it again\n" * 40]


def documents(spark: SparkSession) -> DataFrame:
    """The texts with ids that have gaps, and with columns whose names operators use inside."""
    rows = [(i * 37 % 4001, t, None, f"s{i % 4}" if i % 5 else None, i, "own") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
