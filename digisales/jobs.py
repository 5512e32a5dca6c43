"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet
(``<data_dir>/<table>.parquet``), or an ``Inputs`` object, for example one that
names catalog tables.  A table that does not conform to its declared schema stops
every job that reads it.  Every job returns a DataFrame.

Jobs that write tables (refreshes, staging tables, curated feeds, streams) take a
``store``, the database that they write to and that later runs go on with.  Without
one they write to a new database in the session's checkpoint directory.  They
return what they wrote, read back.  The run date defaults to ``rules.DEFAULT_AS_OF``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digisales.functions.calendar import issue_date
from digisales.functions.premium import annual_premium, annual_premium_exact
from digisales.functions.premium import upsell_ape as upsell_ape_expr
from digisales.functions.valuation import channel_class, class_margin, new_business_value
from digisales.operators import agents as agent_ops
from digisales.operators import customers as customer_ops
from digisales.operators import margins as margin_ops
from digisales.operators import policies as policy_ops
from digisales.operators import submissions as submission_ops
from digisales.plans import audits, campaigns, dashboard, estimates, filters, forecast, history, households, models, partners
from digisales.plans import mart as mart_plans
from digisales.plans import publish, refresh
from digisales.plans import report as report_plans
from digisales.plans.backfill import mart_history_with_past_buyers
from digisales.rules import DEFAULT_AS_OF, MART_UPSELL, REPORT_UPSELL
from digisales.session import checkpoint_root, fresh_location
from digisales.sources.store import TableStore
from digisales.sources.tables import Inputs, register_inputs
from digisales.streaming import feeds

# Catalog databases of the scheduled dashboard run, where no others are given.
INPUT_DATABASE = "sales_inputs"
DASHBOARD_DATABASE = "digital_dashboard"


def inputs(spark: SparkSession, data_dir: str | Inputs) -> Inputs:
    """The input tables of ``data_dir``, read lazily."""
    return data_dir if isinstance(data_dir, Inputs) else Inputs(spark, data_dir)


def new_store(spark: SparkSession, name: str) -> TableStore:
    """A table store in a new folder under the checkpoint directory."""
    location = fresh_location(spark, name)
    database = f"{name}_{location.rsplit('-', 1)[-1]}"
    return TableStore(spark, database, location)


# Policies, owners and cohorts


def policy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy with the client on each of its owner links, any record status."""
    t = inputs(spark, data_dir)
    return policy_ops.policy_owners(t.policies.select("pol_num"), t.policy_links, active_only=False)


def active_policy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy with the client on each of its active owner links."""
    t = inputs(spark, data_dir)
    return policy_ops.policy_owners(t.policies.select("pol_num"), t.policy_links, active_only=True)


def digital_sales_window(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The digital sales the submission report covers."""
    t = inputs(spark, data_dir)
    sales = policy_ops.report_digital_sales(t.policies, as_of, 2)
    return sales.select(
        "pol_num", "plan_code_base", issue_date(F.col("pol_iss_dt")).alias("pol_iss_dt"), "pol_stat_cd"
    )


def annual_premium_of_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual premium of every policy, to 2 places."""
    pol = inputs(spark, data_dir).policies
    return pol.select("pol_num", annual_premium(F.col("mode_prem"), F.col("pmt_mode"), 2).alias("annual_premium"))


def upsell_ape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled annual premium equivalent credited to each policy as a follow-on."""
    pol = inputs(spark, data_dir).policies
    return pol.select("pol_num", upsell_ape_expr(F.col("mode_prem"), F.col("pmt_mode")).alias("ape_upsell"))


# Lookups: margins, agents, channels


def lagged_quarter_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins of the quarter two before each policy's issue quarter."""
    t = inputs(spark, data_dir)
    pol = t.policies.select("pol_num", "plan_code_base", "pol_iss_dt")
    df = margin_ops.margin_by_quarter(pol, t.margin_history, how="inner")
    return df.select("pol_num", "effective_qtr", *margin_ops.MARGIN_COLUMNS)


def effective_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins in effect at issue, each missing one filled from the plan default."""
    t = inputs(spark, data_dir)
    pol = t.policies.select("pol_num", "plan_code_base", "pol_iss_dt")
    df = margin_ops.margin_by_effective_date(pol, t.margin_history, t.plan_map)
    return df.select("pol_num", "effective_date", *margin_ops.MARGIN_COLUMNS)


def agent_tier_at_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servicing agent's tier at the end of each policy's issue month."""
    t = inputs(spark, data_dir)
    pol = t.policies.select("pol_num", "agt_code", "pol_iss_dt")
    return agent_ops.agent_tier_at_issue(pol, t.agent_scorecard).select("pol_num", "agent_tier")


def agent_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writing agent's location and regional head of each policy."""
    t = inputs(spark, data_dir)
    pol = t.policies.select("pol_num", "wa_cd_1")
    df = agent_ops.agent_hierarchy(pol, t.agents, t.location_map)
    return df.select(
        "pol_num",
        F.col("agent_loc_code").alias("agent_location_code"),
        F.col("rh_code").alias("agent_code_level_6"),
        F.col("rh_name").alias("agent_name_level_6"),
    )


def _classed(t: Inputs, profile) -> DataFrame:
    pol = agent_ops.agent_location(t.policies, t.agents)
    loc = F.col("agent_loc_code")
    return pol.withColumn("channel_class", channel_class(F.col("dist_chnl_cd"), loc, loc, profile))


def channel_class_mart_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel class of each policy under the mart's follow-on rule."""
    return _classed(inputs(spark, data_dir), MART_UPSELL).select("pol_num", "channel_class")


def channel_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel class of each policy under the report's follow-on rule."""
    return _classed(inputs(spark, data_dir), REPORT_UPSELL).select("pol_num", "channel_class")


def report_candidate_nbv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each policy per rate row in effect, under the report's follow-on rule."""
    t = inputs(spark, data_dir)
    pol = t.policies.select("pol_num", "plan_code_base", "pol_iss_dt", "dist_chnl_cd", "wa_cd_1", "mode_prem", "pmt_mode")
    df = margin_ops.margin_by_effective_date(agent_ops.agent_location(pol, t.agents), t.margin_history, t.plan_map)
    loc = F.col("agent_loc_code")
    cls = channel_class(F.col("dist_chnl_cd"), loc, loc, REPORT_UPSELL)
    amount = annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode"))
    return df.select(
        "pol_num",
        "effective_date",
        cls.alias("channel_class"),
        new_business_value(amount, class_margin(cls, REPORT_UPSELL)).alias("nbv"),
    )


def policy_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct submission details of issued policies."""
    t = inputs(spark, data_dir)
    return submission_ops.policy_submissions(t.policies, t.submissions)


# Customers


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, age, city and tenure of each customer."""
    return customer_ops.customer_profile(inputs(spark, data_dir).customers)


def customer_agent_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Y/N agent flag per customer."""
    t = inputs(spark, data_dir)
    return customer_ops.customer_agent_indicator(t.customers, t.agent_master)


def vip_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held premium, tenure and VIP category of each customer."""
    t = inputs(spark, data_dir)
    return customer_ops.customer_vip(t.customers, customer_ops.owner_holdings(t.policy_mart))


def new_customer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time buyer flag of each policy and active owner."""
    t = inputs(spark, data_dir)
    owned = policy_ops.policy_owners(t.policies.select("pol_num", "pol_iss_dt"), t.policy_links, active_only=True)
    flagged = customer_ops.new_customer_flag(owned, customer_ops.owner_first_issue(t.policy_mart))
    return flagged.select("pol_num", "cli_num", "new_ind")


def _staged(t: Inputs, store: TableStore | None, name: str) -> DataFrame:
    store = store or new_store(t.spark, "staging")
    store.replace(mart_plans.STAGE_PLANS[name](t).select(*mart_plans.MART_STAGES[name]), name)
    return store.read(name)


def customer_agent_flag(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The mart's agent-flag staging table, replaced and read back."""
    return _staged(inputs(spark, data_dir), store, "customer_agent_flag")


def owner_first_issue(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The first-issue staging table, replaced and read back."""
    return _staged(inputs(spark, data_dir), store, "owner_first_issue")


def owner_holdings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The holdings staging table, replaced and read back."""
    return _staged(inputs(spark, data_dir), store, "owner_holdings")


# The two pipelines and their staging tables


def mart_sales(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valued digital sales of the mart (staging rows, repeats removed)."""
    return mart_plans.mart_sales(inputs(spark, data_dir), as_of)


def mart_upsell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued follow-on candidates of the mart: non-digital, non-cancelled owned policies."""
    return mart_plans.mart_upsell_candidates(inputs(spark, data_dir))


def digital_sales_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 36-column dashboard mart as one plan, without staging writes."""
    return mart_plans.digital_sales_mart(inputs(spark, data_dir), as_of)


def report_sales(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valued digital sales of the report: active owners, margins in effect with plan defaults."""
    return report_plans.report_sales(inputs(spark, data_dir), as_of)


def report_upsell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued follow-on candidates of the report, one row per rate row in effect."""
    return report_plans.report_upsell_candidates(inputs(spark, data_dir))


def submission_upsell_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 25-column submission report of the last three calendar years."""
    return report_plans.submission_upsell_report(inputs(spark, data_dir), as_of)


# Writing the mart


def refresh_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Full refresh (tables missing in the store are created on their first write)."""
    return refresh.refresh_mart(inputs(spark, data_dir), store or new_store(spark, "mart"), as_of)


def create_mart_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """First run or schema change: recreate the staging tables and the mart."""
    return refresh.create_mart_tables(inputs(spark, data_dir), store or new_store(spark, "mart"), as_of)


def resume_mart_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Go on with the store's interrupted refresh, or run a full one."""
    return refresh.resume_mart_refresh(inputs(spark, data_dir), store or new_store(spark, "mart"), as_of)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, earlier: str | Inputs, store: TableStore, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Merge what changed since the ``earlier`` inputs into the store's mart."""
    return refresh.incremental_mart_refresh(inputs(spark, earlier), inputs(spark, data_dir), store, as_of)


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Replace the mart and the submission report under fixed names; one summary row for each.

    A folder of inputs is first named in the catalog and then read by those names.
    """
    t = data_dir if isinstance(data_dir, Inputs) else Inputs(spark, catalog=register_inputs(spark, data_dir, INPUT_DATABASE))
    store = store or TableStore(spark, DASHBOARD_DATABASE, f"{checkpoint_root(spark)}/{DASHBOARD_DATABASE}")
    return publish.publish_dashboard_tables(t, store, as_of)


def mart_history_backfill(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """The mart as of every month end of the years before the run year, with the buyers as they were then."""
    t, store = inputs(spark, data_dir), store or new_store(spark, "history")
    store.replace(mart_history_with_past_buyers(t, as_of), "mart_history")
    return store.read("mart_history")


def submission_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The curated table of latest imports per order, after merging the feed."""
    return refresh.submission_upsert(inputs(spark, data_dir).submissions, store or new_store(spark, "curated"))


# Audits


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: row count and whether every declared column has its declared type."""
    return audits.input_schema_check(inputs(spark, data_dir))


def policy_validation_quarantine(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Writes clean and quarantined policies apart; returns the quarantined ones."""
    store = store or new_store(spark, "validated")
    clean, quarantine = f"{store.location}/policies_clean", f"{store.location}/policies_quarantine"
    audits.write_validated_policies(inputs(spark, data_dir), as_of, clean, quarantine)
    return spark.read.parquet(quarantine).select("pol_num", "reasons")


def submission_reimport_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace orders imported more than once, with counts and first/last import."""
    return audits.submission_reimport_audit(inputs(spark, data_dir))


def owner_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies without exactly one active owner link."""
    return audits.owner_link_audit(inputs(spark, data_dir))


def margin_coverage_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mart sales per plan and lagged quarter that have no rate row."""
    return audits.margin_coverage_audit(inputs(spark, data_dir), as_of)


def scorecard_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-months with policies but no scorecard row at that month end."""
    return audits.scorecard_gap_audit(inputs(spark, data_dir))


def missing_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy owners absent from the customer master."""
    return audits.missing_customer_audit(inputs(spark, data_dir))


def location_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent locations mapped to no regional head or to several."""
    return audits.location_mapping_audit(inputs(spark, data_dir))


def order_policy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: distinct orders, and how many reached an issued policy."""
    return audits.order_policy_reconciliation(inputs(spark, data_dir))


def order_import_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per source by days from transaction to first import."""
    return audits.order_import_latency(inputs(spark, data_dir))


def mart_report_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales valued by both jobs whose value or premium differ, with the cause."""
    t = inputs(spark, data_dir)
    return audits.mart_report_reconciliation(
        mart_plans.mart_sales(t, as_of, explained=True), report_plans.report_sales(t, as_of, explained=True)
    )


# Dashboard series and follow-on analytics


def monthly_digital_sales(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Digital sales and annual premium per issue month and plan."""
    return dashboard.monthly_digital_sales(inputs(spark, data_dir), as_of)


def nbv_by_channel_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report value of digital sales per channel class and reporting month."""
    return dashboard.nbv_by_channel_month(inputs(spark, data_dir), as_of)


def agent_tier_sales_mix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Digital sales per issue month and the servicing agent's tier that month."""
    return dashboard.agent_tier_sales_mix(inputs(spark, data_dir), as_of)


def top_regions_by_sales(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ten regional heads with the most annual premium from digital sales."""
    return dashboard.top_regions_by_sales(inputs(spark, data_dir), as_of)


def top_agents_by_digital_sales(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The twenty servicing agents with the most digital sales."""
    return dashboard.top_agents_by_digital_sales(inputs(spark, data_dir), as_of)


def city_buyer_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct digital buyers per customer city value."""
    return dashboard.city_buyer_counts(inputs(spark, data_dir), as_of)


def age_band_gender_mix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct digital buyers per ten-year age band and gender."""
    return dashboard.age_band_gender_mix(inputs(spark, data_dir), as_of)


def plan_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and annual premium per issue year and plan, whole book."""
    return dashboard.plan_sales_by_year(inputs(spark, data_dir))


def vip_mix_of_buyers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct digital buyers per VIP category."""
    return dashboard.vip_mix_of_buyers(inputs(spark, data_dir), as_of)


def new_buyer_share_by_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of digital sale-owner pairs per month made to first-time buyers."""
    return dashboard.new_buyer_share_by_month(inputs(spark, data_dir), as_of)


def upsell_pairs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each digital sale with every other-plan policy its owner bought 1-180 days later."""
    return dashboard.follow_on_pairs(inputs(spark, data_dir), as_of)


def upsell_conversion_by_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of digital sales per month followed by another-plan purchase."""
    return dashboard.upsell_conversion_by_month(inputs(spark, data_dir), as_of)


def upsell_ape_by_product_group(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Follow-on policies and their scaled premium per product group, each counted once."""
    return dashboard.upsell_ape_by_product_group(inputs(spark, data_dir), as_of)


def days_to_upsell_histogram(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sale-to-follow-on gaps in six 30-day buckets."""
    return dashboard.days_to_upsell_histogram(inputs(spark, data_dir), as_of)


def buyer_cohort_retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per first-sale month: share of buyers buying again within 30 to 180 days."""
    return dashboard.buyer_cohort_retention(inputs(spark, data_dir), as_of)


def owner_policy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's policies in issue order with the previous one and the gap."""
    return dashboard.owner_policy_timeline(inputs(spark, data_dir))


def upsell_chains(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Longest chain of follow-on purchases (each within 180 days) from each sale."""
    return dashboard.upsell_chains(inputs(spark, data_dir), as_of)


def agent_follow_on_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per servicing agent: digital sales followed by another plan within 180 days."""
    return dashboard.agent_follow_on_rate(inputs(spark, data_dir), as_of)


def mart_value_by_vip_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mart sales, value and follow-on premium per VIP category and month, without double counting."""
    return dashboard.mart_value_by_vip_month(mart_plans.digital_sales_mart(inputs(spark, data_dir), as_of))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client numbers grouped through shared personal ids and owner-insured links."""
    return households.linked_client_groups(inputs(spark, data_dir))


# Estimates


def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct digital buyers per issue month (HyperLogLog++)."""
    return estimates.approx_distinct_buyers_by_month(inputs(spark, data_dir), as_of)


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of annual premium per plan."""
    return estimates.approx_premium_quantiles(inputs(spark, data_dir))


def approx_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servicing agents writing at least 1% of all policies, in one pass."""
    return estimates.approx_top_agents(inputs(spark, data_dir))


def sampled_premium_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total annual premium estimated from a sample sized for 1% error."""
    return estimates.sampled_premium_total(inputs(spark, data_dir))


# Past states


def buyer_profile_at_sale(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each digital sale's buyer as known at the month end before the sale."""
    return history.buyer_profile_at_sale(inputs(spark, data_dir), as_of)


def persistency_by_issue_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Of each month's digital sales, how many were in force after every further month."""
    return history.persistency_by_issue_month(inputs(spark, data_dir), as_of)


def vip_tier_movement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per month end by VIP category then and a month before."""
    return history.vip_tier_movement(inputs(spark, data_dir), as_of)


# Campaigns


def open_upsell_leads(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Digital buyers without a follow-on so far whose 180 days are still open."""
    return campaigns.open_upsell_leads(inputs(spark, data_dir), as_of)


def upsell_conversion_projection(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 180-day follow-on rate to expect of each sale month."""
    return campaigns.upsell_conversion_projection(inputs(spark, data_dir), as_of)


def digital_buyer_uplift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Follow-on rate of digital starters beside that of comparable traditional ones."""
    return campaigns.digital_buyer_uplift(inputs(spark, data_dir), as_of)


def product_affinity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product groups that owners of other groups also hold."""
    return campaigns.product_affinity_rules(inputs(spark, data_dir))


def upsell_credit_by_source(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Follow-on business per marketplace source, each follow-on shared among the sales before it."""
    return campaigns.upsell_credit_by_source(inputs(spark, data_dir), as_of)


def digital_sales_forecast(spark: SparkSession, data_dir: str, cutoff="2025-12-31") -> DataFrame:
    """Expected digital sales per source, plan and month of the half year after the cutoff."""
    return forecast.digital_sales_forecast(inputs(spark, data_dir), cutoff)


# Dashboard filters


def city_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored city value with the most used spelling of that city."""
    return filters.city_standardisation(inputs(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales, buyers and premium for every combination of the dashboard's filters."""
    return filters.dashboard_filter_totals(inputs(spark, data_dir), as_of)


# Partners


def partner_sales_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Digital sales for marketplace partners, a folder for each, without buyers who stand out."""
    return partners.partner_sales_extract(inputs(spark, data_dir), path)


# Learned scores


def upsell_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of recent digital sales by their chance of a follow-on within 180 days."""
    return models.upsell_propensity_scores(inputs(spark, data_dir))


def cancellation_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of later digital sales by their chance of ending cancelled."""
    return models.cancellation_risk_scores(inputs(spark, data_dir))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of digital buyers for campaign targeting."""
    return models.buyer_segments(inputs(spark, data_dir))


# Streams: a store keeps their progress, so another run goes on where the last one stopped


def streaming_import_counts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Imported rows per source and import date, from the feed read as a stream."""
    return feeds.stream_import_counts(inputs(spark, data_dir), store or new_store(spark, "stream"))


def streaming_late_imports(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rows imported over seven days after their transaction, per month, streamed."""
    return feeds.stream_late_imports(inputs(spark, data_dir), store or new_store(spark, "stream"))


def streaming_daily_orders(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct orders per transaction date and source, streamed."""
    return feeds.stream_daily_orders(inputs(spark, data_dir), store or new_store(spark, "stream"))


def streaming_upsell_pairs(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Sale and follow-on pairs from policies and links read as streams."""
    return feeds.stream_upsell_pairs(inputs(spark, data_dir), store or new_store(spark, "stream"), as_of)


def streaming_sale_valuation(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None
) -> DataFrame:
    """Mart sale rows valued as their submissions arrive on the feed."""
    return feeds.stream_sale_valuation(inputs(spark, data_dir), store or new_store(spark, "stream"), as_of)
