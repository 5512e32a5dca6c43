"""Approximate answers against exact ones, and learned scores on held-out sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from digisales import jobs
from digisales.functions.premium import annual_premium_exact
from digisales.plans import dashboard
from digisales.sources.tables import Inputs


def test_distinct_buyers_estimate_within_two_percent(spark, sf001):
    t = Inputs(spark, sf001)
    est = {r["month"]: r["buyers_estimate"] for r in jobs.approx_distinct_buyers_by_month(spark, sf001).collect()}
    pairs = dashboard.sale_owner_pairs(t, "2026-06-30")
    exact = {
        r["month"]: r["n"]
        for r in pairs.groupBy(F.trunc("issue_date", "month").alias("month"))
        .agg(F.countDistinct("cli_num").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.02 * n


def test_premium_quantiles_within_rank_tolerance(spark, sf001):
    t = Inputs(spark, sf001)
    values = t.policies.select(
        "plan_code_base", annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode")).cast("double").alias("ap")
    ).where(F.col("plan_code_base").isNotNull() & F.col("ap").isNotNull())
    by_plan: dict[str, list[float]] = {}
    for r in values.collect():
        by_plan.setdefault(r["plan_code_base"], []).append(r["ap"])
    rows = jobs.approx_premium_quantiles(spark, sf001).collect()
    assert {r["plan_code"] for r in rows} == set(by_plan)
    for r in rows:
        vals = sorted(by_plan[r["plan_code"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, -(-int(q * n * 1_000_000) // 1_000_000))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, f"{col} of {r['plan_code']} is not one of its values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_agents_bounds(spark, sf001):
    pol = Inputs(spark, sf001).policies
    n = pol.count()
    exact = {r["agt_code"]: r["c"] for r in pol.where(F.col("agt_code").isNotNull()).groupBy("agt_code").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["agt_code"]: r["est_policies"] for r in jobs.approx_top_agents(spark, sf001).collect()}
    for agent, c in exact.items():
        if c >= 0.01 * n:
            assert agent in got
        if c < 0.005 * n:
            assert agent not in got
    for agent, est in got.items():
        assert abs(est - exact[agent]) <= 0.001 * n


def test_sampled_total_within_one_percent(spark, sf001):
    pol = Inputs(spark, sf001).policies
    total = pol.select(annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode")).cast("double").alias("a")).agg(F.sum("a")).first()[0]
    row = jobs.sampled_premium_total(spark, sf001).first()
    assert row["sampled"] > 0
    assert abs(row["estimate"] - total) <= 0.01 * abs(total)


def _auc(rows) -> float:
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_upsell_propensity_scores_rank_held_out_sales(spark, sf001):
    from digisales.plans.models import upsell_labels

    t = Inputs(spark, sf001)
    scores = jobs.upsell_propensity_scores(spark, sf001)
    rows = scores.join(upsell_labels(t).select("pol_num", "label"), "pol_num").collect()
    assert len({r["pol_num"] for r in rows}) == len(rows) == scores.count()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    pairs = [(r["score"], int(r["label"])) for r in rows]
    if min(sum(y for _, y in pairs), sum(1 - y for _, y in pairs)) >= 100:
        assert _auc(pairs) >= 0.60


def test_cancellation_scores_rank_held_out_sales(spark, sf001):
    pol = Inputs(spark, sf001).policies
    labels = pol.select("pol_num", F.col("pol_stat_cd").isin("8", "A", "N", "R", "X").cast("int").alias("y"))
    scores = jobs.cancellation_risk_scores(spark, sf001)
    rows = scores.join(labels, "pol_num").collect()
    assert len(rows) == scores.count()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    pairs = [(r["score"], r["y"]) for r in rows]
    if min(sum(y for _, y in pairs), sum(1 - y for _, y in pairs)) >= 100:
        assert _auc(pairs) >= 0.60


def test_buyer_segments_cover_each_buyer_once(spark, sf001):
    seg = jobs.buyer_segments(spark, sf001)
    assert seg.count() == seg.select("cli_num").distinct().count() > 0
    assert seg.where(F.col("segment").isNull()).count() == 0
