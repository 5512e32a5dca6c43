"""The submission report: digital sales of the last three calendar years with
value, agent tier, first-buyer flag and follow-on policies within 180 days.

Valuation rules of the report (see ``rules.REPORT_SALE`` and
``rules.REPORT_UPSELL``):

* sales are the listed digital plans, not cancelled, with an active owner link,
  issued since 1 January two years before the run year;
* every value uses the unrounded annual premium and the margins in effect 0-2
  whole months before issue, each missing margin falling back to the plan
  default; the sale class tests the submission's location, the follow-on class
  the writing agent's location;
* ``batch_trxn_amt`` shows the annual premium rounded to whole units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.functions.calendar import issue_date
from digisales.functions.premium import annual_premium, annual_premium_exact, upsell_ape
from digisales.functions.valuation import channel_class, class_margin, new_business_value
from digisales.operators.agents import agent_location, agent_tier_at_issue
from digisales.operators.busy import busy_owners
from digisales.operators.customers import new_customer_flag, owner_first_issue
from digisales.operators.margins import margin_by_effective_date
from digisales.operators.policies import (
    follow_on_candidates,
    policy_owners,
    report_digital_sales,
)
from digisales.operators.submissions import attach_submissions
from digisales.operators.upsell import attach_follow_ons
from digisales.rules import REPORT_SALE, REPORT_UPSELL, REPORT_YEARS_BACK
from digisales.schemas import REPORT_COLUMNS, REPORT_SALES_COLUMNS, REPORT_UPSELL_COLUMNS
from digisales.sources.tables import Inputs

_POLICY_COLUMNS = (
    "pol_num", "plan_code_base", "vers_num_base", "dist_chnl_cd", "pmt_mode",
    "pol_stat_cd", "mode_prem", "pol_iss_dt", "pol_eff_dt", "agt_code", "wa_cd_1",
)


def report_sales(t: Inputs, as_of=None, explained: bool = False) -> DataFrame:
    """Valued digital sales with active owners, repeated rows removed.

    ``explained`` adds the ``channel_class``, ``margin`` and ``amount`` that the value was taken with.
    """
    pol = report_digital_sales(t.policies, as_of, REPORT_YEARS_BACK).select(*_POLICY_COLUMNS)
    owned = policy_owners(pol, t.policy_links, active_only=True)
    df = attach_submissions(owned, t.submissions, prefix="mkt_")
    df = margin_by_effective_date(df, t.margin_history, t.plan_map)
    df = agent_tier_at_issue(df, t.agent_scorecard)
    loc = F.col("mkt_agent_location_code")
    cls = channel_class(F.col("dist_chnl_cd"), loc, loc, REPORT_SALE)
    amount = annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode"))
    return df.select(
        F.col("mkt_source").alias("source"),
        F.col("mkt_api_import_date").alias("api_import_time"),
        "cli_num",
        "pol_num",
        "agt_code",
        "agent_tier",
        F.col("mkt_agent_location_code").alias("agent_location_code"),
        F.col("mkt_batch_trxn_dt").alias("batch_trxn_dt"),
        annual_premium(F.col("mode_prem"), F.col("pmt_mode"), 0).alias("batch_trxn_amt"),
        F.col("mkt_shopee_order_id").alias("shopee_order_id"),
        "plan_code_base",
        "vers_num_base",
        "dist_chnl_cd",
        issue_date(F.col("pol_iss_dt")).alias("pol_iss_dt"),
        "pol_eff_dt",
        "pol_stat_cd",
        F.col("mkt_case_status").alias("case_status"),
        F.col("mkt_agent_code_level_6").alias("agent_code_level_6"),
        F.coalesce(F.col("mkt_case_count"), F.lit(1)).alias("case_count"),
        new_business_value(amount, class_margin(cls, REPORT_SALE)).alias("nbv"),
        F.col("mkt_reporting_date").alias("reporting_date"),
        *([cls.alias("channel_class"), class_margin(cls, REPORT_SALE).alias("margin"), amount.alias("amount")] if explained else []),
    ).distinct()


def report_upsell_candidates(t: Inputs) -> DataFrame:
    """Valued follow-on candidates with an active owner; one row per rate row in effect."""
    pol = follow_on_candidates(t.policies).select(*_POLICY_COLUMNS)
    owned = policy_owners(pol, t.policy_links, active_only=True)
    df = agent_location(owned, t.agents)
    df = margin_by_effective_date(df, t.margin_history, t.plan_map)
    loc = F.col("agent_loc_code")
    cls = channel_class(F.col("dist_chnl_cd"), loc, loc, REPORT_UPSELL)
    amount = annual_premium_exact(F.col("mode_prem"), F.col("pmt_mode"))
    return df.select(
        "cli_num",
        "pol_num",
        issue_date(F.col("pol_iss_dt")).alias("pol_iss_dt"),
        "agt_code",
        upsell_ape(F.col("mode_prem"), F.col("pmt_mode")).alias("ape_upsell"),
        new_business_value(amount, class_margin(cls, REPORT_UPSELL)).alias("nbv_upsell"),
    ).select(*REPORT_UPSELL_COLUMNS)


def report_sale_anchors(t: Inputs, as_of=None) -> DataFrame:
    """(cli_num, pol_iss_dt) of every report sale and active owner, without valuing them."""
    pol = report_digital_sales(t.policies, as_of, REPORT_YEARS_BACK).select("pol_num", "pol_iss_dt")
    owned = policy_owners(pol, t.policy_links, active_only=True)
    return owned.select("cli_num", issue_date(F.col("pol_iss_dt")).alias("pol_iss_dt"))


def assemble_report(
    sales: DataFrame,
    first_issue: DataFrame,
    candidates: DataFrame,
    anchors: DataFrame | None = None,
    busy: list[str] | None = None,
) -> DataFrame:
    """Join sales to the first-buyer flag and their follow-ons; 25 columns.

    ``anchors`` may name the (cli_num, pol_iss_dt) pairs of the sales from a
    cheaper plan and ``busy`` the busy owners (see ``attach_follow_ons``).
    """
    s = new_customer_flag(sales.select(*REPORT_SALES_COLUMNS), first_issue)
    cands = candidates.select(
        F.col("cli_num").alias("cc_cli_num"),
        F.col("pol_num").alias("cc_pol_num"),
        F.col("pol_iss_dt").alias("cc_pol_iss_dt"),
        F.col("ape_upsell").alias("cc_ape_upsell"),
        F.col("nbv_upsell").alias("cc_nbv_upsell"),
    )
    df = attach_follow_ons(s, cands, anchors=anchors, busy=busy)
    out = df.select(
        "source",
        "api_import_time",
        "cli_num",
        "pol_num",
        F.col("agt_code").alias("agent_code"),
        "agent_tier",
        "agent_location_code",
        "batch_trxn_dt",
        "batch_trxn_amt",
        "shopee_order_id",
        F.col("plan_code_base").alias("plan_code"),
        F.col("vers_num_base").alias("vers_num"),
        "pol_iss_dt",
        F.col("pol_eff_dt").alias("policy_effective_date"),
        F.col("pol_stat_cd").alias("policy_status_code"),
        "case_status",
        "agent_code_level_6",
        "case_count",
        "reporting_date",
        F.col("cc_pol_num").alias("CC_Upsell"),
        F.col("cc_pol_iss_dt").alias("iss_dt_Upsell"),
        F.coalesce(F.col("cc_ape_upsell"), F.lit(0)).cast("decimal(24,2)").alias("APE_Upsell"),
        "new_ind",
        F.col("nbv").alias("NBV"),
        F.coalesce(F.col("cc_nbv_upsell"), F.lit(0)).cast("decimal(18,2)").alias("NBV_Upsell"),
    )
    return out.select(*REPORT_COLUMNS)


def submission_upsell_report(t: Inputs, as_of=None) -> DataFrame:
    """The 25-column submission report as one lazy plan."""
    return assemble_report(
        report_sales(t, as_of),
        owner_first_issue(t.policy_mart),
        report_upsell_candidates(t),
        anchors=report_sale_anchors(t, as_of),
        busy=busy_owners(t.policy_links),
    )
