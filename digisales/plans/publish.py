"""The dashboard's scheduled run: the mart and the submission report under fixed names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.functions.calendar import as_date
from digisales.plans.refresh import MART_TABLE, staged_mart
from digisales.plans.report import submission_upsell_report
from digisales.sources.store import TableStore
from digisales.sources.tables import Inputs

REPORT_TABLE = "submission_upsell_report"


def published_summary(store: TableStore) -> DataFrame:
    """Per dashboard table, read by its catalog name: run date, policies, first and last issue date."""

    def summary(name: str) -> DataFrame:
        return store.spark.table(store.qualified(name)).agg(
            F.lit(name).alias("table_name"),
            F.lit(store.facts(name)["as_of"]).cast("date").alias("run_date"),
            F.count_distinct("pol_num").alias("policies"),
            F.min("pol_iss_dt").alias("first_issue"),
            F.max("pol_iss_dt").alias("last_issue"),
        )

    return reduce(DataFrame.unionByName, [summary(MART_TABLE), summary(REPORT_TABLE)])


def publish_dashboard_tables(t: Inputs, store: TableStore, as_of=None) -> DataFrame:
    """Replace the five staging tables, the mart and the report, all at once, and summarise the two products.

    A run that stops before the end leaves the tables of the run before it, so the
    dashboard never shows a mart and a report of two different runs.
    """
    as_of = as_date(as_of)
    versions, facts = staged_mart(t, store, as_of, create=True)
    versions[REPORT_TABLE] = store.stage(submission_upsell_report(t, as_of), REPORT_TABLE)
    store.commit(versions, **facts)
    return published_summary(store)
