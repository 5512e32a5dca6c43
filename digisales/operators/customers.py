"""Customer-side operators: profile, agent flag, first issue, holdings, new buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.functions.segments import vip_tier
from digisales.rules import HELD_STATUSES


def customer_profile(customers: DataFrame) -> DataFrame:
    """Gender, current age, city and tenure (current age minus first-issue age)."""
    return customers.select(
        "cli_num",
        F.col("sex_code").alias("gender"),
        F.col("cur_age").alias("age_curr"),
        "city",
        (F.col("cur_age") - F.col("frst_iss_age")).alias("tenure"),
    )


def customer_agent_flag(customers: DataFrame, agent_master: DataFrame) -> DataFrame:
    """One ('Y') row per customer and agent record sharing a personal id.

    Not deduplicated: a person with two agent records gets two rows, which the
    mart's later left join turns into two rows per sale.
    """
    am = agent_master.select(F.col("id_num").alias("_am_id"))
    return customers.join(am, customers["id_num"] == am["_am_id"], "inner").select(
        "cli_num", F.lit("Y").alias("agt_ind")
    )


def customer_agent_indicator(customers: DataFrame, agent_master: DataFrame) -> DataFrame:
    """One Y/N flag per customer: is the personal id on any agent record."""
    ids = agent_master.select(F.col("id_num").alias("_am_id")).where(
        F.col("_am_id").isNotNull()
    ).distinct()
    flagged = customers.join(ids, customers["id_num"] == ids["_am_id"], "left")
    return flagged.select(
        "cli_num", F.when(F.col("_am_id").isNotNull(), "Y").otherwise("N").alias("agent_ind")
    )


def owner_first_issue(policy_mart: DataFrame) -> DataFrame:
    """Earliest non-NULL first-issue date per owner, over every status."""
    return policy_mart.groupBy("po_num").agg(F.min("frst_iss_dt").alias("frst_iss_dt"))


def owner_holdings(policy_mart: DataFrame) -> DataFrame:
    """Held policies and their total annual premium per owner.

    Only statuses 1, 2, 3 and 5.  A repeated row counts once in ``no_pols`` but
    twice in ``tot_ape``.  The distinct count forces a second aggregation
    shuffle; it stays exact.
    """
    held = policy_mart.where(F.col("pol_stat_cd").isin(*HELD_STATUSES))
    return held.groupBy("po_num").agg(
        F.count_distinct("pol_num").alias("no_pols"),
        F.sum("tot_ape").cast("decimal(28,2)").alias("tot_ape"),
    )


def new_customer_flag(
    df: DataFrame,
    first_issue: DataFrame,
    owner_col: str = "cli_num",
    date_col: str = "pol_iss_dt",
) -> DataFrame:
    """Add ``new_ind``: 'N' when the owner's first issue is strictly earlier, else 'Y'.

    ``first_issue`` has one row per owner, so the left join never multiplies.
    """
    fi = first_issue.select(F.col("po_num").alias("_f_owner"), F.col("frst_iss_dt").alias("_f_first"))
    cond = (df[owner_col] == fi["_f_owner"]) & (F.to_date(df[date_col]) > fi["_f_first"])
    return (
        df.join(fi, cond, "left")
        .withColumn("new_ind", F.when(F.col("_f_owner").isNull(), "Y").otherwise("N"))
        .drop("_f_owner", "_f_first")
    )


def customer_vip(customers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Held premium, tenure and VIP category per customer."""
    h = holdings.select(F.col("po_num").alias("_h_owner"), "tot_ape")
    prof = customers.select("cli_num", (F.col("cur_age") - F.col("frst_iss_age")).alias("tenure"))
    joined = prof.join(h, prof["cli_num"] == h["_h_owner"], "left")
    return joined.select(
        "cli_num",
        F.col("tot_ape").cast("decimal(28,2)").alias("tot_ape"),
        "tenure",
        vip_tier(F.col("tot_ape"), F.col("tenure")).alias("vip_cat"),
    )


# The same results stated as SQL (DuckDB) for the customer-side queries and staging tables.
CUSTOMER_PROFILE_SQL = """
SELECT cli_num, sex_code AS gender, cur_age AS age_curr, city, cur_age - frst_iss_age AS tenure
FROM customers
"""

CUSTOMER_AGENT_INDICATOR_SQL = """
SELECT c.cli_num,
       CASE WHEN EXISTS (SELECT 1 FROM agent_master a WHERE a.id_num = c.id_num) THEN 'Y' ELSE 'N' END
           AS agent_ind
FROM customers c
"""

CUSTOMER_AGENT_FLAG_SQL = """
SELECT c.cli_num, 'Y' AS agt_ind
FROM customers c JOIN agent_master a ON c.id_num = a.id_num
"""

OWNER_FIRST_ISSUE_SQL = """
SELECT po_num, MIN(frst_iss_dt) AS frst_iss_dt FROM policy_mart GROUP BY po_num
"""

OWNER_HOLDINGS_SQL = """
SELECT po_num, COUNT(DISTINCT pol_num) AS no_pols, CAST(SUM(tot_ape) AS DECIMAL(28, 2)) AS tot_ape
FROM policy_mart
WHERE pol_stat_cd IN ('1', '2', '3', '5')
GROUP BY po_num
"""

VIP_TIER_SQL = """
WITH h AS (
  SELECT po_num, SUM(tot_ape) AS tot_ape FROM policy_mart
  WHERE pol_stat_cd IN ('1', '2', '3', '5') GROUP BY po_num
)
SELECT c.cli_num, CAST(h.tot_ape AS DECIMAL(28, 2)) AS tot_ape,
       c.cur_age - c.frst_iss_age AS tenure,
       CASE WHEN h.tot_ape >= 300000 THEN '1.Platinum Elite'
            WHEN h.tot_ape >= 150000 THEN '2.Platinum'
            WHEN h.tot_ape >= 65000 THEN '3.Gold'
            WHEN h.tot_ape >= 20000 AND c.cur_age - c.frst_iss_age >= 10 THEN '4.Silver'
            ELSE '5.Not VIP' END AS vip_cat
FROM customers c LEFT JOIN h ON h.po_num = c.cli_num
"""

NEW_CUSTOMER_FLAG_SQL = """
WITH f AS (SELECT po_num, MIN(frst_iss_dt) AS first FROM policy_mart GROUP BY po_num)
SELECT p.pol_num, l.cli_num,
       CASE WHEN f.first IS NOT NULL AND f.first < CAST(p.pol_iss_dt AS DATE) THEN 'N' ELSE 'Y' END
           AS new_ind
FROM policies p
JOIN policy_links l ON p.pol_num = l.pol_num AND l.link_typ = 'O' AND l.rec_status = 'A'
LEFT JOIN f ON f.po_num = l.cli_num
"""
