"""Near-duplicate vectors against all pairs of small made-up sets."""

from __future__ import annotations

import numpy as np
import pytest

from digisales.llm import vector_join

SCHEMA = "vec_id long, embedding array<double>, label int, component string, copies int"


def all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int, bool]]:
    usable = [(i, np.array(v, float), k) for i, v, k in rows if k is not None and v and None not in v]
    usable = [(i, v / np.linalg.norm(v), k) for i, v, k in usable if np.isfinite(v).all() and v.any()]
    group, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}
    for n, (a, x, k) in enumerate(usable):
        for b, y, other in usable[n + 1 :]:
            if k == other and len(x) == len(y) and x @ y >= 0.93:
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in group}


def made_up_vectors() -> list[tuple]:
    """Pairs near the threshold, a large group, a chain, copies, and vectors that cannot link."""
    r = np.random.default_rng(7)
    line = lambda: r.standard_normal(64)

    def turned(v: np.ndarray, cosine: float) -> np.ndarray:
        v = v / np.linalg.norm(v)
        aside = line()
        aside -= (aside @ v) * v
        return cosine * v + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)

    vectors = [(line(), int(r.integers(3))) for _ in range(150)]
    for cosine in (0.9, 0.95, 0.97, 0.99):
        vectors += [(turned(v, cosine) * 3, k) for v, k in vectors[:25]]
    base, step = line(), line() * 0.12
    vectors += [(base + 0.12 * line(), 1) for _ in range(60)]
    vectors += [(base * 0.3 + step * i, 2) for i in range(12)]
    vectors += [(base, 0)] * 30
    rows = [(i * 7 % 5003, v.tolist(), k) for i, (v, k) in enumerate(vectors)]
    v = rows[0][1]
    odd = [(None, 0), (v, None), ([0.0] * 64, 0), ([float("nan")] * 64, 0), ([None] * 64, 0), (v[:63], rows[0][2]), ([], 0), ([1e100 * x for x in v], rows[0][2])]
    return rows + [(6000 + i, x, k) for i, (x, k) in enumerate(odd)]


@pytest.mark.parametrize("block", [1_000, 20])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    monkeypatch.setattr(vector_join, "SKETCHES_AT_ONCE", block)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, "own", -1) for r in rows], SCHEMA).repartition(4)
    found = {r.vec_id: tuple(r)[1:] for r in vector_join.near_duplicate_vectors(vectors).collect()}
    assert found == all_pairs(rows)


@pytest.mark.parametrize("numbers", [4_000_000, 3_000])
def test_links_that_no_table_shows_are_found(spark, monkeypatch, numbers):
    monkeypatch.setattr(vector_join, "projections_for", lambda largest: 40)
    monkeypatch.setattr(vector_join, "PART_NUMBERS", numbers)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, "own", -1) for r in rows], SCHEMA).repartition(4)
    found = {r.vec_id: tuple(r)[1:] for r in vector_join.near_duplicate_vectors(vectors).collect()}
    assert found == all_pairs(rows)


def test_repeated_ids_and_empty_tables(spark):
    assert vector_join.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [0.0, 2.0], 1), (None, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame([(*r, "own", -1) for r in rows], SCHEMA)
    found = sorted(tuple(r) for r in vector_join.near_duplicate_vectors(vectors).collect())
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


@pytest.mark.parametrize(("cosine", "least"), [(0.93, 0.95), (0.97, 0.999)])
def test_lone_pairs_meet_in_some_table(cosine, least):
    r = np.random.default_rng(1)
    x, w = (vector_join.unit(r.standard_normal((20_000, 64))) for _ in range(2))
    w = vector_join.unit(w - (w * x).sum(1, keepdims=True) * x)
    y = cosine * x + np.sqrt(1 - cosine**2) * w
    (a, s), (b, t) = (vector_join.bucket_keys(v, vector_join.LEAST_PROJECTIONS) for v in (x, y))
    met = (a == b).any(1) & (np.bitwise_count(s ^ t) <= vector_join.SIGNS_APART)
    assert met.mean() >= least
