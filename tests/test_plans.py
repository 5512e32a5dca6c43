"""Physical plans of the main jobs: no nested-loop or Cartesian joins, no
Python evaluation, and the run-date window and plan prefixes pushed to the scan."""

from __future__ import annotations

import pytest

from digisales import jobs

PIPELINES = [
    "digital_sales_mart",
    "submission_upsell_report",
    "mart_sales",
    "report_sales",
    "upsell_pairs",
    "upsell_chains",
    "effective_margins",
    "owner_policy_timeline",
]


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PIPELINES)
def test_no_nested_loops_or_python(spark, sf0001, name):
    plan = _executed_plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_mart_window_and_prefixes_reach_the_scan(spark, sf0001):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        plan = jobs.mart_sales(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "pol_iss_dt" in line]
    assert scans
    pushed = " ".join(scans)
    assert "GreaterThanOrEqual(pol_iss_dt,2025-01-01T00:00)" in pushed
    assert "StringStartsWith(plan_code_base,FDB)" in pushed


def test_report_scan_reads_only_used_columns(spark, sf0001):
    plan = jobs.monthly_digital_sales(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("wa_cd_1", "vers_num_base", "pol_eff_dt"):
        assert unused not in scan.split("ReadSchema")[-1]


def test_follow_on_join_is_keyed_on_owner_and_day_bucket(spark, sf0001):
    import re

    for name in ("digital_sales_mart", "submission_upsell_report", "upsell_pairs"):
        plan = _executed_plan(getattr(jobs, name)(spark, sf0001))
        keyed = re.findall(r"Join \[cc_cli_num#\d+, _w_bucket#\d+L?\]", plan)
        assert keyed, f"{name}: follow-on join not keyed on (owner, bucket)"
