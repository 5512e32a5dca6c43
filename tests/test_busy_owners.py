"""One owner holding half of the policies: the same rows, without one task that holds that half."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from digisales.operators import busy
from digisales.operators.upsell import forward_window_matches
from digisales.plans import dashboard, report
from digisales.sources.tables import Inputs

AS_OF = _dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def half_owned(spark, sf0001) -> Inputs:
    """The tables, with every second policy passed to one customer."""
    t = Inputs(spark, sf0001)
    corporate = t.customers.agg(F.min("cli_num")).first()[0]
    passed = F.when(F.crc32(F.col("pol_num").cast("binary")) % 2 == 0, F.lit(corporate)).otherwise(F.col("cli_num"))
    return t.replace(policy_links=t.policy_links.withColumn("cli_num", passed))


@pytest.mark.parametrize("plan", [report.submission_upsell_report, dashboard.follow_on_pairs])
def test_same_rows_with_the_busy_owner_apart(half_owned, monkeypatch, plan):
    whole = sorted(plan(half_owned, AS_OF).collect(), key=str)
    monkeypatch.setattr(busy, "BUSY_OWNER_POLICIES", 300)
    assert len(busy.busy_owners(half_owned.policy_links)) == 1
    assert sorted(plan(half_owned, AS_OF).collect(), key=str) == whole
    assert len(whole) > 100


def test_no_task_holds_all_candidates_of_a_busy_owner(spark):
    owner, day = F.when(F.col("id") >= 0, "C1"), F.when(F.col("id") >= 0, F.lit(_dt.date(2026, 3, 3)))
    days = spark.range(3000).select(owner.alias("owner"), day.alias("day"), F.col("id").alias("pol"))
    sale = spark.createDataFrame([("C1", _dt.date(2026, 3, 1))], "owner string, sold date")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        largest = {}
        for busy_keys in (None, ["C1"]):
            found = forward_window_matches(sale, days, key="owner", anchor_date="sold", candidate_date="day", busy=busy_keys)
            tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(tasks) == 3000
            largest[bool(busy_keys)] = max(tasks)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert largest[False] == 3000 and largest[True] < 1500


@pytest.mark.parametrize(
    "plan", [dashboard.upsell_conversion_by_month, dashboard.upsell_ape_by_product_group, dashboard.agent_follow_on_rate]
)
def test_counts_of_follow_ons_join_no_pairs(half_owned, plan):
    assert "_w_bucket" not in plan(half_owned, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
