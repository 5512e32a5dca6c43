"""Invariants of queries whose output is not fixed row by row."""

from __future__ import annotations

from pyspark.sql import functions as F

from digisales import jobs
from digisales.plans import report as report_plans
from digisales.sources.tables import Inputs


def test_channel_month_value_adds_up_to_report_sales(spark, sf001):
    t = Inputs(spark, sf001)
    series = jobs.nbv_by_channel_month(spark, sf001)
    sales = report_plans.report_sales(t, "2026-06-30")
    assert series.agg(F.sum("sale_rows")).first()[0] == sales.count()
    assert series.agg(F.sum("nbv")).first()[0] == sales.agg(F.sum("nbv")).first()[0]
    classes = {r[0] for r in series.select("channel_class").distinct().collect()}
    assert classes <= {"banca", "affinity", "agency", "dmtm", "mi", "tcb", "scb", "other"}


def test_reconciliation_lists_only_differences(spark, sf001):
    rows = jobs.mart_report_reconciliation(spark, sf001).collect()
    assert rows
    for r in rows:
        same_value = r["mart_nbv"] == r["report_nbv"]
        same_premium = r["mart_premium"] == r["report_premium"]
        assert not (same_value and same_premium)
        assert r["cause"]


def test_input_schema_check_flags_a_wrong_type(spark, sf0001, tmp_path):
    data = tmp_path / "inputs"
    t = Inputs(spark, sf0001)
    for name in ("policies", "agents"):
        df = t.table(name)
        if name == "agents":
            df = df.withColumn("loc_code", F.length("loc_code"))
        df.write.parquet(str(data / f"{name}.parquet"))
    rows = {r["table_name"]: r for r in jobs.input_schema_check(spark, str(data)).collect()}
    assert rows["policies"]["conforms"] is True
    assert rows["agents"]["conforms"] is False and rows["agents"]["missing"] == ["loc_code"]
    assert rows["customers"]["conforms"] is False and rows["customers"]["row_count"] == 0
