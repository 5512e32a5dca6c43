"""Approximate answers for quick checks: sketches and samples instead of exact scans.

Each estimate names its error bound; the bounds come from Spark's sketches
(HyperLogLog++ for distinct counts, the Greenwald-Khanna summary behind
``percentile_approx``) or from the sample size chosen for a target error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.functions.calendar import month_start
from digisales.functions.premium import annual_premium_exact
from digisales.plans.dashboard import digital_sales
from digisales.operators.policies import owner_links
from digisales.session import checkpoint_root
from digisales.sources.tables import Inputs

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.005


def approx_distinct_buyers_by_month(t: Inputs, as_of, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per issue month (HyperLogLog++; no exact distinct shuffle).

    A month whose sales have no active owner has 0 buyers.
    """
    sales = digital_sales(t, as_of).select("pol_num", month_start(F.col("pol_iss_dt")).alias("month"))
    pairs = sales.join(owner_links(t.policy_links, active_only=True), "pol_num", "left")
    return pairs.groupBy("month").agg(
        F.approx_count_distinct("cli_num", rsd).cast("double").alias("buyers_estimate")
    )


def approx_premium_quantiles(
    t: Inputs, probs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of annual premium per plan.

    ``percentile_approx`` returns stored values whose rank is within n/accuracy
    of the target, aggregating partial summaries map-side.
    """
    values = t.policies.select(
        "plan_code_base",
        annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode")).cast("double").alias("ap"),
    ).where(F.col("plan_code_base").isNotNull() & F.col("ap").isNotNull())
    agg = values.groupBy(F.col("plan_code_base").alias("plan_code")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ap", list(probs), accuracy).alias("_q"),
    )
    return agg.select(
        "plan_code",
        "n",
        *[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probs)],
    )


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row by a broadcast on a constant key."""
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(
        F.broadcast(total.withColumn(key, F.lit(1))), key
    ).drop(key)


def approx_top_agents(t: Inputs, share: float = 0.01) -> DataFrame:
    """Servicing agents writing at least ``share`` of all policies, with their counts.

    One pass over the book: a rollup gives the per-agent counts and the
    book's total from the same aggregation (combined map-side).  Its result,
    one row per agent, is written to the checkpoint folder once and both
    parts are read from there.  The counts are exact, which meets any
    tolerance on them.
    """
    checkpoint_root(t.spark)
    agg = t.policies.rollup("agt_code").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("agt_code").alias("_all")
    ).checkpoint()
    total = agg.where(F.col("_all") == 1).select(F.col("n").alias("_total"))
    counts = agg.where((F.col("_all") == 0) & F.col("agt_code").isNotNull())
    df = with_total(counts, total)
    return df.where(F.col("n") >= F.lit(share) * F.col("_total")).select(
        "agt_code", F.col("n").cast("double").alias("est_policies")
    )


def sampled_premium_total(
    t: Inputs,
    rel_error: float = 0.01,
    z: float = 4.0,
    pilot_fraction: float = 0.02,
    seed: int = 20240630,
) -> DataFrame:
    """Estimate total annual premium from a Bernoulli sample sized for the target error.

    A small pilot sample measures the coefficient of variation of the premium;
    the main sample fraction then gives a standard error of ``rel_error / z`` of
    the total.  The estimate is the Horvitz-Thompson total (sample sum divided
    by the fraction).  Small books end up fully sampled.
    """
    values = t.policies.select(
        annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode")).cast("double").alias("ap")
    ).where(F.col("ap").isNotNull())
    n_total = t.policies.count()
    pilot = values.sample(fraction=pilot_fraction, seed=seed).agg(
        F.count(F.lit(1)).alias("n"), F.avg("ap").alias("m"), F.stddev_samp("ap").alias("s")
    ).first()
    if pilot is None or not pilot["n"] or pilot["n"] < 30 or not pilot["m"]:
        cv = 3.0
    else:
        cv = max(float(pilot["s"] or 0.0) / abs(float(pilot["m"])), 0.5)
    fraction = sample_fraction_for(n_total, cv, rel_error, z)
    sample = values if fraction >= 1.0 else values.sample(fraction=fraction, seed=seed + 1)
    return sample.agg(
        (F.sum("ap") / F.lit(fraction)).alias("estimate"),
        F.count(F.lit(1)).alias("sampled"),
    )


def sample_fraction_for(n_total: int, cv: float, rel_error: float = 0.01, z: float = 4.0) -> float:
    """The Bernoulli fraction that gives a total within ``rel_error`` at ``z`` standard errors.

    The relative standard error of a Bernoulli-sample total is about
    ``sqrt((1 - f) / (f N) * (1 + cv^2))``; solved for ``f``.
    """
    target = (rel_error / z) ** 2
    need = (1.0 + cv * cv) / (target * max(n_total, 1))
    return min(1.0, need / (1.0 + need)) if math.isfinite(need) else 1.0
