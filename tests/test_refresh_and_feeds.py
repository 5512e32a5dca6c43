"""Writing jobs: full refresh, first-run creation, incremental merge, curated
submissions and restartable streams."""

from __future__ import annotations

import datetime as _dt
import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from digisales import jobs
from digisales.plans import publish, refresh
from digisales.sources.store import TableStore
from digisales.sources.tables import Inputs, InputSchemaError
from digisales.streaming import feeds
from fixtures import frame, ts

AS_OF = _dt.date(2026, 6, 30)


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


class Stopped(Exception):
    pass


def stop_before(monkeypatch, writes: int | None) -> list[str]:
    """Make refreshes fail before their n-th further write; returns the names written."""
    stage, names = TableStore.stage, []

    def counted(store, df, name, bucket_by=None):
        if len(names) == writes:
            raise Stopped
        names.append(name)
        return stage(store, df, name, bucket_by)

    monkeypatch.setattr(TableStore, "stage", counted)
    return names


def test_only_touched_owners_are_recomputed(spark, sf0001):
    """One policy gets another premium; the datamart comes with its columns in another order."""
    new = Inputs(spark, sf0001)
    owner_links = new.policy_links.where("link_typ = 'O'")
    pol = new.policies.join(owner_links, "pol_num", "left_semi").agg(F.min("pol_num")).first()[0]
    changed = new.policies.withColumn("mode_prem", F.when(F.col("pol_num") == pol, F.lit(7)).otherwise(F.col("mode_prem")).cast("decimal(18,2)"))
    old = new.replace(policies=changed, policy_mart=new.policy_mart.select(*reversed(new.policy_mart.columns)))
    owners = {r.cli_num for r in refresh.affected_owners(old, new).collect()}
    assert owners == {r.cli_num for r in new.policy_links.where(F.col("pol_num") == pol).collect()}


def test_owners_of_links_and_customers_that_are_gone_are_recomputed(spark, sf0001):
    new = Inputs(spark, sf0001)
    link = new.policy_links.where("link_typ = 'O'").orderBy("pol_num", "cli_num").limit(1)
    gone = link.withColumn("cli_num", F.lit("moved away"))
    customer = new.customers.orderBy("cli_num").limit(1).withColumn("cli_num", F.lit("forgotten"))
    old = new.replace(policy_links=new.policy_links.unionByName(gone), customers=new.customers.unionByName(customer))
    owners = {r.cli_num for r in refresh.affected_owners(old, new).collect()}
    others = new.policy_links.join(link.select("pol_num"), "pol_num", "left_semi")
    assert owners == {"moved away", "forgotten", *[r.cli_num for r in others.collect()]}


def test_merge_reads_the_rows_of_touched_owners_from_small_tables(spark, sf0001):
    t = Inputs(spark, sf0001)
    owners = t.policy_links.where("link_typ = 'O'").select("cli_num").distinct().orderBy("cli_num").limit(5)
    cut = refresh.restrict_to_owners(t, owners)
    for name in ("policies", "policy_links", "submissions", "customers", "policy_mart"):
        assert not set(cut.table(name).inputFiles()) & set(t.table(name).inputFiles())
    assert _same(cut.policy_links, t.policy_links.join(owners, "cli_num", "left_semi").select(cut.policy_links.columns))


def test_fingerprint_sees_an_input_overwritten_in_place(spark, sf0001, tmp_path):
    t = Inputs(spark, sf0001)
    file = tmp_path / "plan_map.parquet"
    pq.write_table(t.plan_map.toArrow(), file)
    first = refresh.input_fingerprint(t.replace(plan_map=spark.read.parquet(str(file))))
    assert first == refresh.input_fingerprint(t.replace(plan_map=spark.read.parquet(str(file))))
    pq.write_table(t.plan_map.limit(3).toArrow(), file)
    assert first != refresh.input_fingerprint(t.replace(plan_map=spark.read.parquet(str(file))))


def test_submission_upsert_is_order_free_and_idempotent(spark, sf0001):
    subs = Inputs(spark, sf0001).submissions
    whole = jobs.new_store(spark, "test_upsert_whole")
    expected = refresh.submission_upsert(subs, whole)
    batched = jobs.new_store(spark, "test_upsert_batches")
    late = F.col("api_import_time") >= F.lit(_dt.datetime(2025, 6, 1))
    refresh.submission_upsert(subs.where(late), batched)
    refresh.submission_upsert(subs.where(~late), batched)
    again = refresh.submission_upsert(subs.where(late), batched)
    assert _same(again, expected)
    assert expected.count() == subs.where(F.col("shopee_order_id").isNotNull()).select("shopee_order_id").distinct().count()
    latest = subs.groupBy("shopee_order_id").agg(F.max("api_import_time").alias("m"))
    joined = expected.join(latest, "shopee_order_id")
    assert joined.where(F.col("api_import_time") != F.col("m")).isEmpty()


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001):
    store = jobs.new_store(spark, "test_stream")
    first = feeds.stream_import_counts(Inputs(spark, sf0001), store).collect()
    again = feeds.stream_import_counts(Inputs(spark, sf0001), store).collect()
    assert sorted(first) == sorted(again)
    out = feeds.stream_upsell_pairs(Inputs(spark, sf0001), store, AS_OF)
    n = out.count()
    assert feeds.stream_upsell_pairs(Inputs(spark, sf0001), store, AS_OF).count() == n
    assert out.select("cli_num", "pol_num", "cc_upsell").distinct().count() == n


def test_upsell_pairs_over_several_arrivals(spark, tmp_path, monkeypatch):
    """A follow-on before its sale, a late link, a repeated one, and a run that stops before its pairs are stored."""
    sale = {"pol_num": "s", "plan_code_base": "FDB01", "pol_stat_cd": "1", "pol_iss_dt": ts(2025, 1, 10)}
    others = [{"pol_num": n, "plan_code_base": "TRAD1", "pol_stat_cd": "1", "pol_iss_dt": ts(2025, m, 10)} for n, m in (("a", 2), ("b", 3), ("c", 12))]
    link = lambda n: {"pol_num": n, "cli_num": "x", "link_typ": "O", "rec_status": "A"}
    arrivals = [(others[:1], [link("a"), link("s")]), ([sale], []), (others[1:], [link("a"), link("c")]), ([], [link("b")])]
    store = jobs.new_store(spark, "test_pair_arrivals")
    t = Inputs(spark, str(tmp_path))
    found = []

    def stopped(*_):
        raise Stopped("stopped")

    for policies, links in arrivals:
        frame(spark, "policies", policies).coalesce(1).write.mode("append").parquet(f"{tmp_path}/policies.parquet")
        frame(spark, "policy_links", links).coalesce(1).write.mode("append").parquet(f"{tmp_path}/policy_links.parquet")
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(feeds, "new_upsell_pairs", stopped)
            feeds.stream_upsell_pairs(t, store, AS_OF)
        found.append(sorted(tuple(r) for r in feeds.stream_upsell_pairs(t, store, AS_OF).collect()))
    a, b = ("x", "s", "a", 31), ("x", "s", "b", 59)
    assert found == [[], [a], [a], [a, b]]
    # Arrivals are joined as a whole, without a state entry for each row.
    progress = pathlib.Path(store.location.removeprefix("file:"), "_ck")
    assert list(progress.glob("*/commits/*")) and not list(progress.glob("*/state/*"))


def test_nonconforming_table_stops_the_jobs_that_read_it(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS test_bad_inputs")
    spark.sql("DROP TABLE IF EXISTS test_bad_inputs.policies")
    spark.sql("CREATE TABLE test_bad_inputs.policies (pol_num string, mode_prem double) USING parquet")
    t = Inputs(spark, sf0001, catalog={"policies": "test_bad_inputs.policies"})
    for job in (jobs.monthly_digital_sales, jobs.refresh_mart, jobs.submission_upsell_report):
        with pytest.raises(InputSchemaError, match="mode_prem"):
            job(spark, t)
    assert jobs.customer_profile(spark, t).count() > 0


def test_last_mart_joins_read_the_staging_tables_without_a_shuffle(spark, sf0001):
    store = jobs.new_store(spark, "test_buckets")
    t = Inputs(spark, sf0001)
    refresh.create_mart_tables(t, store, AS_OF)
    # Keep Spark from broadcasting these small tables, as it would not broadcast large ones.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales, held = (store.read(n) for n in ("mart_sales", "owner_holdings"))
        plan = sales.join(held, sales["cli_num"] == held["po_num"], "left")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
