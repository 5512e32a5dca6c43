"""Dashboard series and follow-on analytics over the report's digital sales.

A *sale* here is a policy on a listed digital plan, not cancelled, issued since
1 January two years before the run year; its *buyers* are the clients on its
active owner links.  A *follow-on* is a non-digital, non-cancelled policy of the
same owner issued 1-180 days after the sale, by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from digisales.functions.calendar import issue_date, month_start
from digisales.functions.premium import annual_premium, upsell_ape
from digisales.functions.segments import vip_tier
from digisales.operators.agents import agent_hierarchy, agent_tier_at_issue
from digisales.operators.busy import busy_owners
from digisales.operators.customers import owner_first_issue
from digisales.operators.margins import product_group
from digisales.operators.policies import (
    follow_on_candidates,
    not_cancelled,
    owner_links,
    report_digital_sales,
)
from digisales.operators.upsell import forward_window_matches, owner_days, upsell_pairs
from digisales.plans.report import report_sales
from digisales.rules import HELD_STATUSES, REPORT_YEARS_BACK, UPSELL_MAX_DAYS
from digisales.sources.tables import Inputs

SUM_MONEY = "decimal(28,2)"

# Columns of the mart that describe the sale itself (not the buyer or a follow-on).
MART_SALE_COLUMNS = (
    "source", "api_import_time", "cli_num", "pol_num", "agent_code", "agent_tier",
    "agent_location_code", "batch_trxn_dt", "batch_trxn_amt", "NBV", "shopee_order_id",
    "plan_code", "vers_num", "pol_iss_dt", "policy_effective_date", "policy_status_code",
    "case_status", "agent_code_level_6", "agent_name_level_6", "case_count", "reporting_date",
)


def digital_sales(t: Inputs, as_of) -> DataFrame:
    return report_digital_sales(t.policies, as_of, REPORT_YEARS_BACK)


def owned(policies: DataFrame, t: Inputs) -> DataFrame:
    """Policies paired with their active owners: pol_num, cli_num, issue_date."""
    return policies.select("pol_num", issue_date(F.col("pol_iss_dt")).alias("issue_date")).join(
        owner_links(t.policy_links, active_only=True), "pol_num", "inner"
    )


def sale_owner_pairs(t: Inputs, as_of) -> DataFrame:
    """Distinct (pol_num, cli_num, issue_date) of digital sales and active owners."""
    return owned(digital_sales(t, as_of), t).distinct()


def candidate_owner_pairs(t: Inputs) -> DataFrame:
    """Distinct (pol_num, cli_num, issue_date) of follow-on candidates and active owners."""
    return owned(follow_on_candidates(t.policies), t).distinct()


def buyers(t: Inputs, as_of) -> DataFrame:
    """Distinct buyers of digital sales that are in the customer master."""
    b = sale_owner_pairs(t, as_of).select("cli_num").distinct()
    return b.join(t.customers.select("cli_num"), "cli_num", "left_semi")


def top_rows(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``limit`` after ``orderBy`` plans a per-partition top-n and a merge of at
    most n rows per partition, so nothing but the top rows meets in one task.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def monthly_digital_sales(t: Inputs, as_of) -> DataFrame:
    sales = digital_sales(t, as_of)
    return sales.groupBy(
        month_start(F.col("pol_iss_dt")).alias("month"), F.col("plan_code_base").alias("plan_code")
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(annual_premium(F.col("mode_prem"), F.col("pmt_mode"), 2))
        .cast(SUM_MONEY)
        .alias("annual_premium"),
    )


def plan_sales_by_year(t: Inputs) -> DataFrame:
    pol = not_cancelled(t.policies)
    return pol.groupBy(
        F.year("pol_iss_dt").cast("int").alias("issue_year"),
        F.col("plan_code_base").alias("plan_code"),
    ).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum(annual_premium(F.col("mode_prem"), F.col("pmt_mode"), 2))
        .cast(SUM_MONEY)
        .alias("annual_premium"),
    )


def agent_tier_sales_mix(t: Inputs, as_of) -> DataFrame:
    sales = digital_sales(t, as_of).select("pol_num", "agt_code", "pol_iss_dt")
    tiered = agent_tier_at_issue(sales, t.agent_scorecard)
    return tiered.groupBy(month_start(F.col("pol_iss_dt")).alias("month"), "agent_tier").agg(
        F.count(F.lit(1)).alias("sales")
    )


def top_agents_by_digital_sales(t: Inputs, as_of, n: int = 20) -> DataFrame:
    counts = digital_sales(t, as_of).groupBy("agt_code").agg(F.count(F.lit(1)).alias("sales"))
    top = top_rows(counts, n, [F.col("sales").desc(), F.col("agt_code").asc()])
    return top.select("rank", "agt_code", "sales")


def top_regions_by_sales(t: Inputs, as_of, n: int = 10) -> DataFrame:
    sales = digital_sales(t, as_of).select("pol_num", "wa_cd_1", "mode_prem", "pmt_mode")
    regions = agent_hierarchy(sales, t.agents, t.location_map).where(F.col("rh_code").isNotNull())
    sums = regions.groupBy("rh_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(annual_premium(F.col("mode_prem"), F.col("pmt_mode"), 2))
        .cast(SUM_MONEY)
        .alias("annual_premium"),
    )
    top = top_rows(sums, n, [F.col("annual_premium").desc_nulls_last(), F.col("rh_code").asc()])
    return top.select("rank", "rh_code", "sales", "annual_premium")


def city_buyer_counts(t: Inputs, as_of) -> DataFrame:
    b = buyers(t, as_of).join(t.customers.select("cli_num", "city"), "cli_num")
    return b.groupBy("city").agg(F.count_distinct("cli_num").alias("buyers"))


def age_band_gender_mix(t: Inputs, as_of) -> DataFrame:
    cus = t.customers.select(
        "cli_num",
        (F.floor(F.col("cur_age") / 10) * 10).cast("int").alias("age_band"),
        F.col("sex_code").alias("gender"),
    )
    b = buyers(t, as_of).join(cus, "cli_num")
    return b.groupBy("age_band", "gender").agg(F.count_distinct("cli_num").alias("buyers"))


def vip_mix_of_buyers(t: Inputs, as_of) -> DataFrame:
    held = t.policy_mart.where(F.col("pol_stat_cd").isin(*HELD_STATUSES))
    tot = held.groupBy(F.col("po_num").alias("cli_num")).agg(F.sum("tot_ape").alias("tot_ape"))
    cus = t.customers.select(
        "cli_num", (F.col("cur_age") - F.col("frst_iss_age")).alias("tenure")
    )
    b = buyers(t, as_of).join(cus, "cli_num").join(tot, "cli_num", "left")
    return b.groupBy(vip_tier(F.col("tot_ape"), F.col("tenure")).alias("vip_cat")).agg(
        F.count_distinct("cli_num").alias("buyers")
    )


def new_buyer_share_by_month(t: Inputs, as_of) -> DataFrame:
    pairs = sale_owner_pairs(t, as_of)
    first = owner_first_issue(t.policy_mart).select(
        F.col("po_num").alias("_f_owner"), F.col("frst_iss_dt").alias("_f_first")
    )
    cond = (pairs["cli_num"] == first["_f_owner"]) & (pairs["issue_date"] > first["_f_first"])
    flagged = pairs.join(first, cond, "left")
    is_new = F.col("_f_owner").isNull()
    agg = flagged.groupBy(month_start(F.col("issue_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("sale_pairs"),
        F.count(F.when(is_new, F.lit(1))).alias("new_pairs"),
    )
    return agg.withColumn("new_share", F.col("new_pairs") / F.col("sale_pairs"))


def follow_on_pairs(t: Inputs, as_of) -> DataFrame:
    """Distinct (cli_num, pol_num, cc_upsell, gap_days) of sales and follow-ons."""
    return upsell_pairs(sale_owner_pairs(t, as_of), candidate_owner_pairs(t), busy=busy_owners(t.policy_links))


def followed_sales(t: Inputs, as_of) -> DataFrame:
    """Distinct ``pol_num`` of digital sales followed by a candidate of the same owner within the window."""
    sales = sale_owner_pairs(t, as_of)
    days = owner_days(sales, candidate_owner_pairs(t)).where("sales > 0")
    followed = days.where(F.datediff("next_follow_on", "issue_date") <= UPSELL_MAX_DAYS)
    return sales.join(followed, ["cli_num", "issue_date"], "left_semi").select("pol_num").distinct()


def upsell_conversion_by_month(t: Inputs, as_of) -> DataFrame:
    sales = sale_owner_pairs(t, as_of)
    converted = followed_sales(t, as_of).withColumnRenamed("pol_num", "_c_pol")
    per_sale = sales.select("pol_num", month_start(F.col("issue_date")).alias("month")).distinct()
    flagged = per_sale.join(converted, per_sale["pol_num"] == converted["_c_pol"], "left")
    agg = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("_c_pol").alias("converted"),
    )
    return agg.withColumn("conversion_rate", F.col("converted") / F.col("sales"))


def days_to_upsell_histogram(t: Inputs, as_of, width: int = 30, buckets: int = 6) -> DataFrame:
    """Sale and follow-on pairs by days between them, counted from each owner's sales and follow-ons a day."""
    days = owner_days(sale_owner_pairs(t, as_of), candidate_owner_pairs(t))
    later = days.where("follow_ons > 0").select(F.col("cli_num").alias("l_cli"), F.col("issue_date").alias("l_date"), "follow_ons")
    pairs = forward_window_matches(
        days.where("sales > 0").withColumnRenamed("cli_num", "l_cli"),
        later, key="l_cli", anchor_date="issue_date", candidate_date="l_date", carry=("sales",),
    )
    gap = F.datediff("l_date", "_w_anchor")
    start = ((F.ceil(gap / width) - 1) * width + 1).cast("int")
    counts = pairs.groupBy(start.alias("bucket_start")).agg(F.sum(F.col("sales") * F.col("follow_ons")).alias("pairs"))
    frame = t.spark.range(buckets).select(
        (F.col("id") * width + 1).cast("int").alias("bucket_start"),
        ((F.col("id") + 1) * width).cast("int").alias("bucket_end"),
    )
    out = frame.join(F.broadcast(counts), "bucket_start", "left")
    return out.select(
        "bucket_start", "bucket_end", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs")
    )


def upsell_ape_by_product_group(t: Inputs, as_of) -> DataFrame:
    candidates = candidate_owner_pairs(t)
    days = owner_days(sale_owner_pairs(t, as_of), candidates).where("follow_ons > 0")
    after_sale = days.where(F.datediff("issue_date", "last_sale") <= UPSELL_MAX_DAYS)
    follow = candidates.join(after_sale, ["cli_num", "issue_date"], "left_semi").select("pol_num").distinct()
    pol = t.policies.select("pol_num", "plan_code_base", "mode_prem", "pmt_mode")
    df = product_group(pol.join(follow, "pol_num", "left_semi"), t.plan_map)
    return df.groupBy(F.col("nbv_factor_group").alias("product_group")).agg(
        F.count(F.lit(1)).alias("follow_ons"),
        F.sum(upsell_ape(F.col("mode_prem"), F.col("pmt_mode")))
        .cast("decimal(34,2)")
        .alias("ape_upsell"),
    )


def buyer_cohort_retention(
    t: Inputs, as_of, horizons: tuple[int, ...] = (30, 60, 90, 120, 150, 180)
) -> DataFrame:
    """Share of buyers, by month of first digital sale, buying again within h days."""
    first = sale_owner_pairs(t, as_of).groupBy("cli_num").agg(
        F.min("issue_date").alias("first_sale")
    )
    later = owned(not_cancelled(t.policies), t).select(
        F.col("cli_num").alias("l_cli"), F.col("issue_date").alias("l_date")
    )
    hits = forward_window_matches(
        first.withColumnRenamed("cli_num", "l_cli"),
        later,
        key="l_cli",
        anchor_date="first_sale",
        candidate_date="l_date",
        max_days=max(horizons),
    )
    gaps = hits.groupBy(F.col("l_cli").alias("cli_num")).agg(
        F.min(F.datediff("l_date", "_w_anchor")).alias("min_gap")
    )
    owners = first.join(gaps, "cli_num", "left")
    h = F.explode(F.array(*[F.lit(x) for x in horizons])).alias("horizon_days")
    expanded = owners.select(
        month_start(F.col("first_sale")).alias("cohort_month"), "min_gap", h
    )
    agg = expanded.groupBy("cohort_month", "horizon_days").agg(
        F.count(F.lit(1)).alias("owners"),
        F.count(F.when(F.col("min_gap") <= F.col("horizon_days"), F.lit(1))).alias("retained"),
    )
    return agg.select(
        "cohort_month",
        F.col("horizon_days").cast("int").alias("horizon_days"),
        "owners",
        "retained",
        (F.col("retained") / F.col("owners")).alias("share"),
    )


def owner_policy_timeline(t: Inputs) -> DataFrame:
    """Each owner's policies in issue order with the previous one and the gap in days.

    An owner's policies are ordered within each issue day first, so no single
    window holds more than one owner-day; the last policy of the previous day
    comes from a window over (owner, day) summaries, which are bounded by the
    number of calendar days per owner.
    """
    links = owner_links(t.policy_links, active_only=True).distinct()
    pol = t.policies.select("pol_num", "pol_iss_dt")
    pairs = links.join(pol, "pol_num", "inner").withColumn(
        "issue_date", issue_date(F.col("pol_iss_dt"))
    )
    in_day = Window.partitionBy("cli_num", "issue_date").orderBy("pol_iss_dt", "pol_num")
    pairs = pairs.withColumn("_prev_in_day", F.lag("pol_num").over(in_day))
    days = pairs.groupBy("cli_num", "issue_date").agg(
        F.max_by("pol_num", F.struct("pol_iss_dt", "pol_num")).alias("_last_of_day")
    )
    by_day = Window.partitionBy("cli_num").orderBy("issue_date")
    days = days.select(
        "cli_num",
        "issue_date",
        F.lag("_last_of_day").over(by_day).alias("_prev_day_last"),
        F.lag("issue_date").over(by_day).alias("_prev_day"),
    )
    days = days.withColumnRenamed("cli_num", "_d_cli").withColumnRenamed("issue_date", "_d_date")
    joined = pairs.join(
        days,
        (pairs["cli_num"] == days["_d_cli"]) & pairs["issue_date"].eqNullSafe(days["_d_date"]),
    )
    first_of_day = F.col("_prev_in_day").isNull()
    return joined.select(
        "cli_num",
        "pol_num",
        "issue_date",
        F.when(first_of_day, F.col("_prev_day_last")).otherwise(F.col("_prev_in_day")).alias(
            "prev_pol_num"
        ),
        F.when(first_of_day, F.datediff("issue_date", "_prev_day"))
        .when(F.col("issue_date").isNotNull(), F.lit(0))
        .cast("int")
        .alias("days_since_prev"),
    )


def upsell_chains(t: Inputs, as_of, max_gap: int = 180) -> DataFrame:
    """Longest chain of purchases, each 1-180 days after the previous, from each sale.

    Stepping always to the owner's next purchase date is optimal: any longer
    jump can be split at an intermediate date.  So a chain from a sale runs
    through every later purchase date of the owner until the first gap of more
    than ``max_gap`` days; its length is the number of distinct later dates in
    that run and its reach is the run's last date.  The run is a gap-based
    session over the owner's distinct purchase dates, at most one row per owner
    and calendar day.
    """
    sales = sale_owner_pairs(t, as_of)
    dates = owned(not_cancelled(t.policies), t).select("cli_num", "issue_date").distinct()
    w = Window.partitionBy("cli_num").orderBy("issue_date")
    dates = dates.withColumn(
        "_new_run",
        F.when(
            F.datediff("issue_date", F.lag("issue_date").over(w)) <= max_gap, F.lit(0)
        ).otherwise(F.lit(1)),
    )
    dates = dates.withColumn("_run", F.sum("_new_run").over(w))
    runs = Window.partitionBy("cli_num", "_run")
    dates = dates.withColumn("_reach", F.max("issue_date").over(runs)).withColumn(
        "_rank", F.row_number().over(w)
    ).withColumn("_run_last_rank", F.max("_rank").over(runs))
    node = dates.select(
        "cli_num",
        "issue_date",
        F.col("_reach").alias("reach_date"),
        (F.col("_run_last_rank") - F.col("_rank")).cast("int").alias("chain_length"),
    )
    return sales.join(node, ["cli_num", "issue_date"], "left").select(
        "cli_num",
        "pol_num",
        F.coalesce(F.col("chain_length"), F.lit(0)).cast("int").alias("chain_length"),
        F.coalesce(F.col("reach_date"), F.col("issue_date")).alias("reach_date"),
    ).distinct()


def nbv_by_channel_month(t: Inputs, as_of) -> DataFrame:
    """Report value of digital sales per channel class and reporting month.

    Sales are the report's valued sale rows, so the series adds up to the report: a
    submission imported again on another day is a row of its own there.  The month is the
    first day of the submission's reporting date, NULL for a sale without submission.
    """
    sales = report_sales(t, as_of, explained=True)
    return sales.groupBy(
        month_start(F.col("reporting_date")).alias("reporting_month"), "channel_class"
    ).agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.countDistinct("pol_num").alias("policies"),
        F.sum("nbv").cast(SUM_MONEY).alias("nbv"),
    )


# The same results stated as SQL (DuckDB, run date 2026-06-30).  The shared pieces: the report's
# digital sales, active owner links, follow-on candidates and the annual premium.
_SALES = """
sales AS (
  SELECT *, CAST(pol_iss_dt AS DATE) AS d FROM policies
  WHERE plan_code_base IN ('FDB01', 'BIC01', 'BIC02', 'BIC03', 'BIC04', 'PN001')
    AND pol_stat_cd IS NOT NULL AND pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X')
    AND CAST(pol_iss_dt AS DATE) >= DATE '2024-01-01'
),
owners AS (SELECT pol_num, cli_num FROM policy_links WHERE link_typ = 'O' AND rec_status = 'A'),
cands AS (
  SELECT *, CAST(pol_iss_dt AS DATE) AS d FROM policies
  WHERE plan_code_base IS NOT NULL
    AND plan_code_base NOT IN ('FDB01', 'BIC01', 'BIC02', 'BIC03', 'BIC04', 'PN001')
    AND pol_stat_cd IS NOT NULL AND pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X')
),
pairs AS (
  SELECT DISTINCT so.cli_num, s.pol_num, c.pol_num AS cc_upsell,
         CAST(c.d - s.d AS INTEGER) AS gap_days
  FROM sales s
  JOIN owners so ON so.pol_num = s.pol_num
  JOIN owners co ON co.cli_num = so.cli_num
  JOIN cands c ON c.pol_num = co.pol_num
  WHERE c.d - s.d BETWEEN 1 AND 180
)"""
_AP = "CAST(ROUND(mode_prem * 12 / NULLIF(TRY_CAST(pmt_mode AS INTEGER), 0), 2) AS DECIMAL(18, 2))"
_BUYERS = """
buyers AS (
  SELECT DISTINCT o.cli_num FROM sales s JOIN owners o ON o.pol_num = s.pol_num
  WHERE o.cli_num IN (SELECT cli_num FROM customers)
)"""

MONTHLY_DIGITAL_SALES_SQL = f"""
WITH {_SALES}
SELECT CAST(date_trunc('month', d) AS DATE) AS month, plan_code_base AS plan_code,
       COUNT(*) AS sales, CAST(SUM({_AP}) AS DECIMAL(28, 2)) AS annual_premium
FROM sales GROUP BY 1, 2
"""

PLAN_SALES_BY_YEAR_SQL = f"""
SELECT CAST(year(pol_iss_dt) AS INTEGER) AS issue_year, plan_code_base AS plan_code,
       COUNT(*) AS policies, CAST(SUM({_AP}) AS DECIMAL(28, 2)) AS annual_premium
FROM policies
WHERE pol_stat_cd IS NOT NULL AND pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X')
GROUP BY 1, 2
"""

AGENT_TIER_SALES_MIX_SQL = f"""
WITH {_SALES}
SELECT CAST(date_trunc('month', s.d) AS DATE) AS month,
       COALESCE(sc.agent_tier, 'Unknown') AS agent_tier, COUNT(*) AS sales
FROM sales s
LEFT JOIN agent_scorecard sc ON sc.agt_code = s.agt_code AND sc.monthend_dt = last_day(s.d)
GROUP BY 1, 2
"""

TOP_AGENTS_BY_DIGITAL_SALES_SQL = f"""
WITH {_SALES}, c AS (SELECT agt_code, COUNT(*) AS sales FROM sales GROUP BY agt_code)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, agt_code ASC NULLS FIRST) AS INTEGER) AS rank,
         agt_code, sales
  FROM c
) WHERE rank <= 20
"""

TOP_REGIONS_BY_SALES_SQL = f"""
WITH {_SALES}, r AS (
  SELECT m.rh_code, COUNT(*) AS sales, CAST(SUM({_AP}) AS DECIMAL(28, 2)) AS annual_premium
  FROM sales s JOIN agents a ON a.agt_code = s.wa_cd_1 JOIN location_map m ON m.loc_cd = a.loc_code
  GROUP BY m.rh_code
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY annual_premium DESC NULLS LAST, rh_code ASC) AS INTEGER)
             AS rank, rh_code, sales, annual_premium
  FROM r
) WHERE rank <= 10
"""

CITY_BUYER_COUNTS_SQL = f"""
WITH {_SALES}, {_BUYERS}
SELECT c.city, COUNT(DISTINCT b.cli_num) AS buyers
FROM buyers b JOIN customers c ON c.cli_num = b.cli_num GROUP BY c.city
"""

AGE_BAND_GENDER_MIX_SQL = f"""
WITH {_SALES}, {_BUYERS}
SELECT CAST(floor(c.cur_age / 10) * 10 AS INTEGER) AS age_band, c.sex_code AS gender,
       COUNT(DISTINCT b.cli_num) AS buyers
FROM buyers b JOIN customers c ON c.cli_num = b.cli_num GROUP BY 1, 2
"""

VIP_MIX_OF_BUYERS_SQL = f"""
WITH {_SALES}, {_BUYERS},
h AS (SELECT po_num, SUM(tot_ape) AS tot_ape FROM policy_mart
      WHERE pol_stat_cd IN ('1', '2', '3', '5') GROUP BY po_num)
SELECT CASE WHEN h.tot_ape >= 300000 THEN '1.Platinum Elite'
            WHEN h.tot_ape >= 150000 THEN '2.Platinum'
            WHEN h.tot_ape >= 65000 THEN '3.Gold'
            WHEN h.tot_ape >= 20000 AND c.cur_age - c.frst_iss_age >= 10 THEN '4.Silver'
            ELSE '5.Not VIP' END AS vip_cat,
       COUNT(DISTINCT b.cli_num) AS buyers
FROM buyers b JOIN customers c ON c.cli_num = b.cli_num LEFT JOIN h ON h.po_num = b.cli_num
GROUP BY 1
"""

NEW_BUYER_SHARE_BY_MONTH_SQL = f"""
WITH {_SALES},
sp AS (SELECT DISTINCT s.pol_num, o.cli_num, s.d FROM sales s JOIN owners o ON o.pol_num = s.pol_num),
f AS (
  SELECT sp.*, NOT EXISTS (
    SELECT 1 FROM policy_mart m WHERE m.po_num = sp.cli_num AND m.frst_iss_dt < sp.d
  ) AS is_new
  FROM sp
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS sale_pairs,
       COUNT(*) FILTER (WHERE is_new) AS new_pairs,
       COUNT(*) FILTER (WHERE is_new) / COUNT(*) AS new_share
FROM f GROUP BY 1
"""

UPSELL_PAIRS_SQL = f"""
WITH {_SALES}
SELECT cli_num, pol_num, cc_upsell, gap_days FROM pairs
"""

UPSELL_CONVERSION_BY_MONTH_SQL = f"""
WITH {_SALES},
s AS (SELECT DISTINCT s.pol_num, s.d FROM sales s JOIN owners o ON o.pol_num = s.pol_num)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE pol_num IN (SELECT pol_num FROM pairs)) AS converted,
       COUNT(*) FILTER (WHERE pol_num IN (SELECT pol_num FROM pairs)) / COUNT(*) AS conversion_rate
FROM s GROUP BY 1
"""

DAYS_TO_UPSELL_HISTOGRAM_SQL = f"""
WITH {_SALES},
b AS (SELECT CAST(i * 30 + 1 AS INTEGER) AS bucket_start, CAST(i * 30 + 30 AS INTEGER) AS bucket_end
      FROM range(6) t(i))
SELECT b.bucket_start, b.bucket_end, COUNT(p.gap_days) AS pairs
FROM b LEFT JOIN pairs p ON p.gap_days BETWEEN b.bucket_start AND b.bucket_end
GROUP BY b.bucket_start, b.bucket_end
"""

UPSELL_APE_BY_PRODUCT_GROUP_SQL = f"""
WITH {_SALES},
f AS (SELECT DISTINCT cc_upsell AS pol_num FROM pairs)
SELECT pm.nbv_factor_group AS product_group, COUNT(*) AS follow_ons,
       CAST(SUM(p.mode_prem * 1000 * CASE p.pmt_mode WHEN '12' THEN 1 WHEN '06' THEN 2
                                                     WHEN '03' THEN 4 ELSE 12 END)
            AS DECIMAL(34, 2)) AS ape_upsell
FROM f JOIN policies p ON p.pol_num = f.pol_num
LEFT JOIN plan_map pm ON pm.plan_code = p.plan_code_base
GROUP BY 1
"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH {_SALES},
first AS (SELECT o.cli_num, MIN(s.d) AS first_sale FROM sales s JOIN owners o ON o.pol_num = s.pol_num
          GROUP BY o.cli_num),
held AS (
  SELECT o.cli_num, CAST(p.pol_iss_dt AS DATE) AS d FROM policies p JOIN owners o ON o.pol_num = p.pol_num
  WHERE p.pol_stat_cd IS NOT NULL AND p.pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X')
),
gap AS (
  SELECT f.cli_num, f.first_sale,
         (SELECT MIN(h.d - f.first_sale) FROM held h
          WHERE h.cli_num = f.cli_num AND h.d - f.first_sale BETWEEN 1 AND 180) AS min_gap
  FROM first f
),
hz AS (SELECT CAST(h AS INTEGER) AS horizon_days FROM (VALUES (30), (60), (90), (120), (150), (180)) t(h))
SELECT CAST(date_trunc('month', g.first_sale) AS DATE) AS cohort_month, hz.horizon_days,
       COUNT(*) AS owners, COUNT(*) FILTER (WHERE g.min_gap <= hz.horizon_days) AS retained,
       COUNT(*) FILTER (WHERE g.min_gap <= hz.horizon_days) / COUNT(*) AS share
FROM gap g, hz
GROUP BY 1, 2
"""

OWNER_POLICY_TIMELINE_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.cli_num, l.pol_num, p.pol_iss_dt
  FROM policy_links l JOIN policies p ON p.pol_num = l.pol_num
  WHERE l.link_typ = 'O' AND l.rec_status = 'A'
),
o AS (
  SELECT cli_num, pol_num, CAST(pol_iss_dt AS DATE) AS issue_date,
         lag(pol_num) OVER w AS prev_pol_num,
         lag(CAST(pol_iss_dt AS DATE)) OVER w AS prev_date
  FROM pairs
  WINDOW w AS (PARTITION BY cli_num ORDER BY pol_iss_dt ASC NULLS FIRST, pol_num ASC)
)
SELECT cli_num, pol_num, issue_date, prev_pol_num,
       CAST(issue_date - prev_date AS INTEGER) AS days_since_prev
FROM o
"""


def agent_follow_on_rate(t: Inputs, as_of) -> DataFrame:
    """Per servicing agent: digital sales, those followed by another plan of the
    same owner within 180 days, and the share.

    Sales are counted once per policy however many owners or follow-ons they
    have; an agent NULL on the policy is its own row.  Sales without an active owner
    cannot be followed and are left out.
    """
    sales = digital_sales(t, as_of).select("pol_num", "agt_code")
    owned = sale_owner_pairs(t, as_of).select("pol_num").distinct()
    converted = followed_sales(t, as_of).withColumnRenamed("pol_num", "_c_pol")
    per_sale = sales.join(owned, "pol_num", "left_semi")
    flagged = per_sale.join(converted, per_sale["pol_num"] == converted["_c_pol"], "left")
    agg = flagged.groupBy("agt_code").agg(
        F.count(F.lit(1)).alias("sales"), F.count("_c_pol").alias("converted")
    )
    return agg.withColumn("follow_on_rate", F.col("converted") / F.col("sales"))


def mart_value_by_vip_month(mart: DataFrame) -> DataFrame:
    """Sales, value and follow-on premium per VIP category and issue month of the mart.

    The mart repeats a sale once per follow-on (and once per agent record of
    the buyer), so sums over its rows double count: value is summed once per
    distinct sale row (all of its sale columns, as in the staged sales),
    follow-on premium once per distinct (owner, follow-on policy), and
    follow-on value once per distinct valuation of it (a follow-on valued with
    two rate rows of its quarter counts both, as the candidate table lists
    both).
    """
    month = month_start(F.col("pol_iss_dt")).alias("issue_month")
    sales = mart.select("VIP_cat", *MART_SALE_COLUMNS, month).distinct()
    per_sales = sales.groupBy("VIP_cat", "issue_month").agg(
        F.countDistinct("pol_num").alias("sales"),
        F.sum("NBV").cast(SUM_MONEY).alias("nbv"),
    )
    valued = (
        mart.where(F.col("CC_Upsell").isNotNull())
        .select("VIP_cat", month, "cli_num", "CC_Upsell", "APE_Upsell", "NBV_Upsell")
        .distinct()
    )
    follow = valued.groupBy("VIP_cat", "issue_month", "cli_num", "CC_Upsell").agg(
        F.max("APE_Upsell").alias("ape"), F.sum("NBV_Upsell").alias("nbv")
    )
    per_follow = follow.groupBy("VIP_cat", "issue_month").agg(
        F.count(F.lit(1)).alias("follow_ons"),
        F.sum("ape").cast("decimal(34,2)").alias("ape_upsell"),
        F.sum("nbv").cast(SUM_MONEY).alias("nbv_upsell"),
    )
    out = per_sales.join(per_follow, ["VIP_cat", "issue_month"], "left")
    return out.select(
        F.col("VIP_cat").alias("vip_cat"),
        "issue_month",
        "sales",
        "nbv",
        F.coalesce(F.col("follow_ons"), F.lit(0)).cast("long").alias("follow_ons"),
        F.coalesce(F.col("ape_upsell"), F.lit(0)).cast("decimal(34,2)").alias("ape_upsell"),
        F.coalesce(F.col("nbv_upsell"), F.lit(0)).cast(SUM_MONEY).alias("nbv_upsell"),
    )


AGENT_FOLLOW_ON_RATE_SQL = f"""
WITH {_SALES},
s AS (SELECT DISTINCT s.pol_num, s.agt_code FROM sales s JOIN owners o ON o.pol_num = s.pol_num)
SELECT agt_code, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE pol_num IN (SELECT pol_num FROM pairs)) AS converted,
       COUNT(*) FILTER (WHERE pol_num IN (SELECT pol_num FROM pairs)) / COUNT(*) AS follow_on_rate
FROM s GROUP BY agt_code
"""


# Chains stated as SQL (DuckDB): a recursive walk from each sale over the
# owner's later purchase dates, keeping the most steps and the latest date.
UPSELL_CHAINS_SQL = """
WITH RECURSIVE
owned AS (
  SELECT DISTINCT l.cli_num, CAST(p.pol_iss_dt AS DATE) AS d
  FROM policies p JOIN policy_links l ON l.pol_num = p.pol_num AND l.link_typ = 'O' AND l.rec_status = 'A'
  WHERE p.pol_stat_cd IS NOT NULL AND p.pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X') AND p.pol_iss_dt IS NOT NULL
),
sales AS (
  SELECT DISTINCT l.cli_num, p.pol_num, CAST(p.pol_iss_dt AS DATE) AS d
  FROM policies p JOIN policy_links l ON l.pol_num = p.pol_num AND l.link_typ = 'O' AND l.rec_status = 'A'
  WHERE p.plan_code_base IN ('FDB01', 'BIC01', 'BIC02', 'BIC03', 'BIC04', 'PN001')
    AND p.pol_stat_cd IS NOT NULL AND p.pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X')
    AND CAST(p.pol_iss_dt AS DATE) >= DATE '2024-01-01'
),
walk(cli_num, pol_num, d, steps) AS (
  SELECT cli_num, pol_num, d, 0 FROM sales
  UNION
  SELECT w.cli_num, w.pol_num, o.d, w.steps + 1
  FROM walk w JOIN owned o ON o.cli_num = w.cli_num AND o.d - w.d BETWEEN 1 AND 180
)
SELECT cli_num, pol_num, CAST(MAX(steps) AS INTEGER) AS chain_length, MAX(d) AS reach_date
FROM walk GROUP BY cli_num, pol_num
"""
