"""Policy selection: owners, plan and status cohorts, the run-date window."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.functions.calendar import year_start_timestamp
from digisales.rules import DIGITAL_PLANS, DIGITAL_PREFIXES, EXCLUDED_STATUSES


def owner_links(links: DataFrame, active_only: bool) -> DataFrame:
    """Owner rows of the link table: type exactly 'O', and status 'A' if required."""
    cond = F.col("link_typ") == "O"
    if active_only:
        cond = cond & (F.col("rec_status") == "A")
    return links.where(cond).select("pol_num", "cli_num")


def policy_owners(policies: DataFrame, links: DataFrame, active_only: bool) -> DataFrame:
    """Policies with the owner's ``cli_num``, one row per policy and owner link.

    The mart takes owner links of any record status, the report only active
    ones.  Repeated link rows repeat the policy, and a policy with no qualifying
    link drops out (an inner join on ``pol_num``).
    """
    return policies.join(owner_links(links, active_only), "pol_num", "inner")


def digital_plans(df: DataFrame, plan_col: str = "plan_code_base") -> DataFrame:
    """Policies on one of the listed digital plans, exact text."""
    return df.where(F.col(plan_col).isin(*DIGITAL_PLANS))


def digital_prefix_plans(df: DataFrame, plan_col: str = "plan_code_base") -> DataFrame:
    """Policies whose plan starts with a digital prefix (the mart's sale rule)."""
    col = F.col(plan_col)
    cond = None
    for p in DIGITAL_PREFIXES:
        c = col.startswith(p)
        cond = c if cond is None else cond | c
    return df.where(cond)


def other_plans(df: DataFrame, plan_col: str = "plan_code_base") -> DataFrame:
    """Policies on any non-NULL plan outside the digital list (follow-on candidates)."""
    return df.where(~F.col(plan_col).isin(*DIGITAL_PLANS))


def not_cancelled(df: DataFrame, status_col: str = "pol_stat_cd") -> DataFrame:
    """Drop cancelled statuses; a NULL status is dropped too, as with SQL NOT IN."""
    return df.where(~F.col(status_col).isin(*EXCLUDED_STATUSES))


def issued_since(
    df: DataFrame, as_of: str | _dt.date | None, years_back: int, ts_col: str = "pol_iss_dt"
) -> DataFrame:
    """Policies issued on or after 1 January of ``year(as_of) - years_back``.

    No upper bound: future-dated policies stay.  Written as a timestamp bound so
    the filter reaches the Parquet scan.
    """
    return df.where(F.col(ts_col) >= year_start_timestamp(as_of, years_back))


def report_digital_sales(policies: DataFrame, as_of, years_back: int) -> DataFrame:
    """Listed digital plans, not cancelled, issued within the year window."""
    return issued_since(not_cancelled(digital_plans(policies)), as_of, years_back)


def follow_on_candidates(policies: DataFrame) -> DataFrame:
    """Non-digital, non-cancelled policies of any date."""
    return not_cancelled(other_plans(policies))


# The same results stated as SQL (DuckDB, over the input tables) for the owner and window queries.
POLICY_OWNERS_SQL = """
SELECT p.pol_num, l.cli_num
FROM policies p JOIN policy_links l ON p.pol_num = l.pol_num
WHERE l.link_typ = 'O'
"""

ACTIVE_POLICY_OWNERS_SQL = """
SELECT p.pol_num, l.cli_num
FROM policies p JOIN policy_links l ON p.pol_num = l.pol_num
WHERE l.link_typ = 'O' AND l.rec_status = 'A'
"""

DIGITAL_SALES_WINDOW_SQL = """
SELECT pol_num, plan_code_base, CAST(pol_iss_dt AS DATE) AS pol_iss_dt, pol_stat_cd
FROM policies
WHERE plan_code_base IN ('FDB01', 'BIC01', 'BIC02', 'BIC03', 'BIC04', 'PN001')
  AND pol_stat_cd IS NOT NULL AND pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X')
  AND CAST(pol_iss_dt AS DATE) >= DATE '2024-01-01'
"""
