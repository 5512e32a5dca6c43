"""Feeds read as streams: import counts, late imports, daily orders, follow-on
pairs and sale valuation as submissions and policies arrive.

Every query keeps its progress in a checkpoint folder, so a restart after a
stop resumes from the last committed batch: the file sources remember which
files they have read, and aggregates and de-duplication keep their state there.
Aggregates are emitted in complete mode (their results are small: a row per source
and day or per month); row outputs are appended.  ``run_available`` processes whatever has
arrived and stops, which is how a scheduled job or a test drives a stream.

Nothing here uses a watermark: the feed is allowed to deliver rows of any age,
and no row may be dropped for arriving late, so state keeps every key seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from digisales.functions.calendar import issue_date, month_start, year_start
from digisales.functions.premium import annual_premium
from digisales.functions.valuation import channel_class, class_margin, new_business_value
from digisales.operators.agents import agent_hierarchy, agent_tier_at_issue
from digisales.operators.busy import busy_owners
from digisales.operators.margins import margin_by_quarter
from digisales.operators.policies import (
    digital_plans,
    digital_prefix_plans,
    issued_since,
    not_cancelled,
    other_plans,
    owner_links,
    policy_owners,
)
from digisales.operators.upsell import upsell_pairs
from digisales.rules import MART_SALE, MART_YEARS_BACK, REPORT_YEARS_BACK
from digisales.schemas import INPUT_SCHEMAS, MART_SALES_COLUMNS
from digisales.sources.store import TableStore
from digisales.sources.tables import Inputs, table_path

LATE_AFTER_DAYS = 7


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(t: Inputs, name: str, max_files: int | None = None) -> DataFrame:
    """An input table read as a stream of the files that land in it.

    A table stored as a folder is watched as that folder; a table stored as a
    single file is watched through its parent folder, filtered to that name.
    """
    reader = t.spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if name in t.catalog:
        return reader.table(t.catalog[name]).select(*INPUT_SCHEMAS[name].fieldNames())
    path = table_path(t.data_dir, name)
    reader = reader.schema(INPUT_SCHEMAS[name])
    if _is_dir(t.spark, path):
        return reader.parquet(path)
    parent, base = os.path.split(path)
    return reader.option("pathGlobFilter", base).parquet(parent)


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def _complete_to_table(df: DataFrame, store: TableStore, name: str, checkpoint: str) -> StreamingQuery:
    """Run an aggregate in complete mode, replacing the result table each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, name)

    return (
        df.writeStream.outputMode("complete")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def import_counts(submissions: DataFrame) -> DataFrame:
    """Rows per source and import date, repeats included."""
    return submissions.groupBy(
        "source", F.to_date("api_import_time").alias("import_date")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def late_imports(submissions: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows imported more than ``late_after_days`` after their transaction date, per month."""
    delay = F.datediff(F.to_date("api_import_time"), F.col("batch_trxn_dt"))
    late = submissions.select(F.col("batch_trxn_dt"), delay.alias("delay")).where(
        F.col("delay") > late_after_days
    )
    return late.groupBy(month_start(F.col("batch_trxn_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def daily_orders(submissions: DataFrame) -> DataFrame:
    """Distinct order ids per transaction date and source.

    Streams cannot count distinct values directly, so each (date, source, order)
    is kept once by de-duplication state, then counted.
    """
    keys = submissions.where(F.col("shopee_order_id").isNotNull()).select(
        "batch_trxn_dt", "source", "shopee_order_id"
    )
    return (
        keys.dropDuplicates(["batch_trxn_dt", "source", "shopee_order_id"])
        .groupBy("batch_trxn_dt", "source")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def stream_import_counts(t: Inputs, store: TableStore) -> DataFrame:
    subs = read_stream(t, "submissions")
    run_available(
        _complete_to_table(import_counts(subs), store, "import_counts", f"{store.location}/_ck/import_counts")
    )
    return store.read("import_counts")


def stream_late_imports(t: Inputs, store: TableStore) -> DataFrame:
    subs = read_stream(t, "submissions")
    run_available(
        _complete_to_table(late_imports(subs), store, "late_imports", f"{store.location}/_ck/late_imports")
    )
    return store.read("late_imports")


def stream_daily_orders(t: Inputs, store: TableStore) -> DataFrame:
    subs = read_stream(t, "submissions")
    run_available(
        _complete_to_table(daily_orders(subs), store, "daily_orders", f"{store.location}/_ck/daily_orders")
    )
    return store.read("daily_orders")


def policy_and_link_feed(t: Inputs) -> DataFrame:
    """Policies that count and active owner links as one feed; only links have a ``cli_num``."""
    policies = not_cancelled(read_stream(t, "policies")).where("plan_code_base is not null")
    links = owner_links(read_stream(t, "policy_links"), active_only=True).where("cli_num is not null")
    facts = policies.select("pol_num", "plan_code_base", issue_date(F.col("pol_iss_dt")).alias("issue_date"))
    return facts.unionByName(links, allowMissingColumns=True).where("pol_num is not null")


def newly_owned(arrived: DataFrame, batch_id: int) -> DataFrame:
    """Policies with their owner that a batch completes, be it with the policy or with the link."""
    links = arrived.where("cli_num is not null").select("pol_num", "cli_num", "batch")
    policies = arrived.where("cli_num is null").select("pol_num", "plan_code_base", "issue_date", "batch")
    new, earlier = F.col("batch") == batch_id, F.col("batch") < batch_id
    by_policy = policies.where(new).drop("batch").join(links.where(new | earlier).drop("batch"), "pol_num")
    by_link = policies.where(earlier).drop("batch").join(links.where(new).drop("batch"), "pol_num")
    return by_policy.unionByName(by_link)


def new_upsell_pairs(owned: DataFrame, batch_id: int, as_of, busy: list[str] | None = None) -> DataFrame:
    """Sale and follow-on pairs of which a batch brought the sale, the follow-on or both."""
    sales = digital_plans(owned).where(F.col("issue_date") >= F.lit(year_start(as_of, REPORT_YEARS_BACK)))
    follow_ons = other_plans(owned)
    new, earlier = F.col("batch") == batch_id, F.col("batch") < batch_id
    of_new_sales = upsell_pairs(sales.where(new), follow_ons.where(new | earlier), busy=busy)
    return of_new_sales.unionByName(upsell_pairs(sales.where(earlier), follow_ons.where(new), busy=busy))


def stream_upsell_pairs(t: Inputs, store: TableStore, as_of) -> DataFrame:
    """Sale and follow-on pairs from streams of policies and links, each pair once.

    What arrived is kept in tables with a partition for each batch, so a follow-on that comes
    before or long after its sale still meets it.  A batch is joined as a whole with
    what earlier ones left.  One that is repeated after a stop keeps the partitions that it had
    finished, and makes the others from the same rows.
    """

    def add(rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        if not store.exists(name) or store.read(name).where(F.col("batch") == batch_id).isEmpty():
            store.overwrite_partitions(rows.withColumn("batch", F.lit(batch_id).cast("long")), name, "batch")
        return store.read(name)

    def pair_arrivals(batch: DataFrame, batch_id: int) -> None:
        arrived = add(batch, "upsell_arrivals", batch_id)
        owned = add(newly_owned(arrived, batch_id), "upsell_owned", batch_id)
        pairs = new_upsell_pairs(owned, batch_id, as_of, busy).distinct()
        if store.exists("upsell_pairs"):
            # A link that comes again makes its pairs again.
            pairs = pairs.join(store.read("upsell_pairs"), ["cli_num", "pol_num", "cc_upsell"], "left_anti")
        add(pairs, "upsell_pairs", batch_id)

    busy = busy_owners(t.policy_links)
    feed = policy_and_link_feed(t).writeStream.queryName("upsell_pairs")
    feed = feed.option("checkpointLocation", f"{store.location}/_ck/upsell_arrivals")
    run_available(feed.foreachBatch(pair_arrivals).trigger(availableNow=True).start())
    return store.read("upsell_pairs").drop("batch")


def valued_sale_basis(t: Inputs, as_of) -> DataFrame:
    """The policy side of a mart sale, everything but the submission.

    Digital-prefix policies of the mart's year window with every owner link,
    the lagged-quarter margins, the servicing agent's tier and the writing
    agent's hierarchy.
    """
    pol = digital_prefix_plans(issued_since(t.policies, as_of, MART_YEARS_BACK))
    df = policy_owners(pol, t.policy_links, active_only=False)
    df = margin_by_quarter(df, t.margin_history)
    df = agent_tier_at_issue(df, t.agent_scorecard)
    return agent_hierarchy(df, t.agents, t.location_map)


def value_submissions(submissions: DataFrame, basis: DataFrame) -> DataFrame:
    """Mart sale rows for arriving submissions, valued on the submitted amount."""
    subs = submissions.where(F.col("pol_num").isNotNull()).select(
        F.col("pol_num").alias("_s_pol"),
        "source",
        F.to_date("api_import_time").alias("api_import_time"),
        "batch_trxn_dt",
        F.col("batch_trxn_amt").alias("_s_amount"),
        "shopee_order_id",
        "case_status",
        F.coalesce(F.col("case_count"), F.lit(1)).alias("case_count"),
        F.col("agent_location_code").alias("_s_location"),
    )
    df = subs.join(basis, subs["_s_pol"] == basis["pol_num"], "inner")
    cls = channel_class(F.col("dist_chnl_cd"), F.col("agent_loc_code"), F.col("_s_location"), MART_SALE)
    iss = issue_date(F.col("pol_iss_dt"))
    return df.select(
        "source",
        "api_import_time",
        "cli_num",
        "pol_num",
        "agt_code",
        "agent_tier",
        F.col("agent_loc_code").alias("agent_location_code"),
        "batch_trxn_dt",
        annual_premium(F.col("mode_prem"), F.col("pmt_mode"), 2).alias("batch_trxn_amt"),
        "shopee_order_id",
        "plan_code_base",
        "vers_num_base",
        "dist_chnl_cd",
        iss.alias("pol_iss_dt"),
        "pol_eff_dt",
        "pol_stat_cd",
        "case_status",
        F.col("rh_code").alias("agent_code_level_6"),
        F.col("rh_name").alias("agent_name_level_6"),
        "case_count",
        F.last_day(iss).alias("reporting_date"),
        new_business_value(F.col("_s_amount"), class_margin(cls, MART_SALE)).alias("nbv"),
    ).select(*MART_SALES_COLUMNS)


def still_waiting(submissions: DataFrame, basis: DataFrame, t: Inputs, as_of) -> DataFrame:
    """Submissions whose policy or owner is not known yet, so that they cannot be valued.

    A known policy that is no sale of the mart (another plan, or issued too early) never will be one.
    """
    sales = digital_prefix_plans(issued_since(t.policies, as_of, MART_YEARS_BACK)).select("pol_num")
    others = t.policies.select("pol_num").join(sales, "pol_num", "left_anti")
    unmatched = submissions.where("pol_num is not null").join(basis.select("pol_num"), "pol_num", "left_anti")
    return unmatched.join(others, "pol_num", "left_anti").select(*submissions.columns)


def stream_sale_valuation(t: Inputs, store: TableStore, as_of) -> DataFrame:
    """Value submissions as they arrive; returns the distinct valued sale rows.

    The policy side is written once as a table before the stream starts, so
    each micro-batch joins against stored rows instead of recomputing it.  A submission
    that comes before its policy waits in a table and is tried again with each later
    batch and at the end of each run.  A batch that is repeated after a stop adds rows
    that are already there, which the result shows once.
    """
    store.replace(valued_sale_basis(t, as_of), "sale_basis")
    basis = store.read("sale_basis")
    out = f"{store.location}/valued_sales"

    def value_arrivals(batch: DataFrame, batch_id: int) -> None:
        arrived = batch
        if store.exists("waiting_submissions"):
            arrived = batch.unionByName(store.read("waiting_submissions"))
        value_submissions(arrived, basis).write.mode("append").parquet(out)
        store.publish(still_waiting(arrived, basis, t, as_of), "waiting_submissions")

    feed = read_stream(t, "submissions")
    query = feed.writeStream.queryName("valued_sales").option("checkpointLocation", f"{store.location}/_ck/valued_sales")
    run_available(query.foreachBatch(value_arrivals).trigger(availableNow=True).start())
    value_arrivals(t.spark.createDataFrame([], feed.schema), -1)
    return t.spark.read.parquet(out).distinct()


# The same results stated as SQL (DuckDB) of what each stream holds once the whole table has arrived.
STREAMING_IMPORT_COUNTS_SQL = """
SELECT source, CAST(api_import_time AS DATE) AS import_date, COUNT(*) AS row_count
FROM submissions GROUP BY 1, 2
"""

STREAMING_LATE_IMPORTS_SQL = """
WITH l AS (
  SELECT batch_trxn_dt, CAST(api_import_time AS DATE) - batch_trxn_dt AS delay FROM submissions
)
SELECT CAST(date_trunc('month', batch_trxn_dt) AS DATE) AS month, COUNT(*) AS late_rows,
       CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM l WHERE delay > 7 GROUP BY 1
"""

STREAMING_DAILY_ORDERS_SQL = """
SELECT batch_trxn_dt, source, COUNT(DISTINCT shopee_order_id) AS orders
FROM submissions WHERE shopee_order_id IS NOT NULL GROUP BY 1, 2
"""
