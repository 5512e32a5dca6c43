"""Whom to call, what to offer and what came of it: follow-on business for campaigns.

Sales, follow-ons and buyers are those of ``plans.dashboard``.  Nothing here joins every sale
of an owner with each of their follow-ons: rows are first reduced to one for each owner, or
for each owner and issue day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from digisales.functions.calendar import as_date, issue_date, month_start, year_start
from digisales.functions.premium import UPSELL_APE_EXPR_SQL, upsell_ape
from digisales.operators.busy import beside_owner, busy_owners
from digisales.operators.joins import lookup
from digisales.operators.policies import digital_plans, follow_on_candidates, not_cancelled, owner_links
from digisales.operators.upsell import forward_window_matches, owner_days
from digisales.plans.dashboard import candidate_owner_pairs, owned, sale_owner_pairs
from digisales.plans.partners import partner_name
from digisales.rules import DIGITAL_PLANS, REPORT_YEARS_BACK, UPSELL_MAX_DAYS
from digisales.session import written
from digisales.sources.tables import Inputs

SUM_MONEY = "decimal(28,2)"
STEP_DAYS = 30
STEPS = UPSELL_MAX_DAYS // STEP_DAYS


def issued_between(t: Inputs, first: _dt.date | None, last: _dt.date) -> Inputs:
    """The same inputs with only the policies issued from ``first`` to ``last``."""
    midnight = lambda day: F.lit(_dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")
    policies = t.policies.where(F.col("pol_iss_dt") < midnight(last + _dt.timedelta(days=1)))
    return t.replace(policies=policies if first is None else policies.where(F.col("pol_iss_dt") >= midnight(first)))


def open_upsell_leads(t: Inputs, as_of) -> DataFrame:
    """Buyers without a follow-on since their digital sale, while its window is open.

    A follow-on on the day of the sale leaves the lead open; a later one closes every
    earlier sale of its owner.  Only policies of the last 180 days are read.
    """
    today = as_date(as_of)
    recent = issued_between(t, today - _dt.timedelta(days=UPSELL_MAX_DAYS), today)
    agents = not_cancelled(digital_plans(recent.policies)).select(
        "pol_num", "agt_code", issue_date(F.col("pol_iss_dt")).alias("issue_date")
    )
    leads = agents.join(owner_links(t.policy_links, active_only=True), "pol_num").distinct()
    last = owned(follow_on_candidates(recent.policies), t).groupBy("cli_num").agg(F.max("issue_date").alias("last_follow_on"))
    joined = beside_owner(leads, last, lambda rows, about: rows.join(about, "cli_num", "left"), busy_owners(t.policy_links))
    still_open = joined.where("last_follow_on IS NULL OR last_follow_on <= issue_date")
    return still_open.select("cli_num", "pol_num", "agt_code", "issue_date", F.date_add("issue_date", UPSELL_MAX_DAYS).alias("last_day"))


def upsell_conversion_projection(t: Inputs, as_of) -> DataFrame:
    """Sales per month, how many were followed so far, and the 180-day rate to expect.

    Follow-ons are counted by steps of 30 days after the sale.  A month counts up to the last
    step that all its sales have completed; from there it is taken to grow as the months did
    that completed the next steps.  The growth is added up over at most 36 monthly rows.
    """
    today = as_date(as_of)
    known = issued_between(t, None, today)
    sales = sale_owner_pairs(known, as_of)
    days = owner_days(sales, candidate_owner_pairs(known)).where("sales > 0")
    gaps = days.select("cli_num", "issue_date", F.datediff("next_follow_on", "issue_date").alias("gap"))
    per_sale = (
        beside_owner(
            sales, gaps, lambda rows, about: rows.join(about, ["cli_num", "issue_date"], "left"), busy_owners(t.policy_links)
        )
        .groupBy("pol_num", month_start(F.col("issue_date")).alias("month"))
        .agg(F.min("gap").alias("gap"))
    )
    steps = range(1, STEPS + 1)
    reached = F.floor(F.datediff(F.lit(today), F.last_day("month")) / STEP_DAYS)
    months = per_sale.groupBy("month").agg(
        F.count(F.lit(1)).alias("sales"), *[F.count(F.when(F.col("gap") <= k * STEP_DAYS, 1)).alias(f"by_{k}") for k in steps]
    ).withColumn("reached", F.greatest(F.lit(0), F.least(F.lit(STEPS), reached)).cast("int"))
    all_months = Window.partitionBy(F.lit(1))
    complete = lambda k, upto: F.sum(F.when(F.col("reached") >= upto, F.col(f"by_{k}"))).over(all_months)
    months = months.withColumns({f"growth_{k}": F.try_divide(complete(k + 1, k + 1), complete(k, k + 1)) for k in steps[:-1]})
    converted, projected = F.lit(0).cast("long"), F.lit(None).cast("double")
    for k in steps:
        final = F.col(f"by_{k}").cast("double")
        for later in range(k, STEPS):
            final = final * F.col(f"growth_{later}")
        converted = F.when(F.col("reached") == k, F.col(f"by_{k}")).otherwise(converted)
        projected = F.when(F.col("reached") == k, final / F.col("sales")).otherwise(projected)
    return months.select("month", "sales", "reached", converted.alias("converted"), projected.alias("projected_rate"))


def digital_buyer_uplift(t: Inputs, as_of) -> DataFrame:
    """Follow-on rate of owners who start with a digital plan, beside that of comparable others.

    The expected rate is what the digital starters of a quarter would show if each bought again
    as often as the traditional starters of their quarter, gender and ten-year age band did.
    """
    today = as_date(as_of)
    known = not_cancelled(t.policies).where("plan_code_base IS NOT NULL")
    digital = F.col("plan_code_base").isin(*DIGITAL_PLANS)
    policies = known.select("pol_num", issue_date(F.col("pol_iss_dt")).alias("day"), digital.alias("digital"))
    days = (
        policies.where("day IS NOT NULL")
        .join(owner_links(t.policy_links, active_only=True), "pol_num")
        .groupBy("cli_num", "day")
        .agg(F.max("digital").alias("any_digital"), F.min("digital").alias("all_digital"))
    )
    # At most one row for each owner and calendar day from here on.
    in_order = Window.partitionBy("cli_num").orderBy("day")
    later = Window.partitionBy("cli_num").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select(
        "cli_num", "day", "any_digital", "all_digital",
        F.lag("day").over(in_order).isNull().alias("first"),
        F.min(F.when(~F.col("all_digital"), F.col("day"))).over(later).alias("next_other"),
    ).where("first AND any_digital = all_digital")
    quarter = F.trunc("day", "quarter")
    closed = F.date_add(F.add_months(quarter, 3), UPSELL_MAX_DAYS - 1) <= F.lit(today)
    starts = starts.where((F.col("day") >= F.lit(year_start(as_of, REPORT_YEARS_BACK))) & closed)
    people = t.customers.where("sex_code IS NOT NULL AND cur_age IS NOT NULL").select(
        "cli_num", "sex_code", F.floor(F.col("cur_age") / 10).alias("age_band")
    )
    followed = F.coalesce(F.datediff("next_other", "day") <= UPSELL_MAX_DAYS, F.lit(False))
    groups = starts.join(people, "cli_num").groupBy(quarter.alias("quarter"), "sex_code", "age_band").agg(
        F.count_if("any_digital").alias("digital"),
        F.count_if(~F.col("any_digital")).alias("traditional"),
        F.count_if(F.col("any_digital") & followed).alias("digital_followed"),
        F.count_if(~F.col("any_digital") & followed).alias("traditional_followed"),
    ).where("digital > 0 AND traditional > 0")
    expected = F.col("digital") * F.col("traditional_followed") / F.col("traditional")
    return groups.groupBy("quarter").agg(
        F.sum("digital").alias("digital_starters"),
        F.sum("traditional").alias("traditional_starters"),
        (F.sum("digital_followed") / F.sum("digital")).alias("follow_on_rate"),
        (F.sum(expected) / F.sum("digital")).alias("expected_rate"),
    )


def product_affinity_rules(t: Inputs, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules "owners of these product groups also hold that one", from each owner's held groups."""
    groups = t.plan_map.where("nbv_factor_group IS NOT NULL").select(F.col("plan_code").alias("plan_code_base"), "nbv_factor_group")
    held = not_cancelled(t.policies).select("pol_num", "plan_code_base").join(lookup(groups), "plan_code_base")
    pairs = held.join(owner_links(t.policy_links, active_only=True), "pol_num").select("cli_num", "nbv_factor_group").distinct()
    baskets = written(pairs.groupBy("cli_num").agg(F.collect_list("nbv_factor_group").alias("items")), "baskets")
    total = baskets.count()
    # Thresholds are tested on counts below; the search is a little wider, against rounding.
    found = FPGrowth(minSupport=min_support * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("groups"), "freq")
    rules = sets.where("size(groups) > 1").select("groups", F.col("freq").alias("baskets"), F.explode("groups").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("groups", F.col("consequent")))
    # Every part of a frequent set is frequent too, so both joins find their row.
    rules = rules.join(sets.select(F.col("groups").alias("antecedent"), F.col("freq").alias("with_antecedent")), "antecedent")
    rules = rules.join(
        sets.where("size(groups) = 1").select(F.col("groups")[0].alias("consequent"), F.col("freq").alias("with_consequent")),
        "consequent",
    )
    support, confidence = F.col("baskets") / F.lit(total), F.col("baskets") / F.col("with_antecedent")
    return rules.where((support >= min_support) & (confidence >= min_confidence)).select(
        "antecedent", "consequent", "baskets",
        support.alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift"),
    )


def upsell_credit_by_source(t: Inputs, as_of) -> DataFrame:
    """Follow-ons and their premium per marketplace source, each shared among the sales before it.

    A follow-on is worth the same to every pair of an earlier sale and its source.  Follow-ons of
    one owner on one day have the same earlier sales, so these are counted for the day.  Only
    a follow-on with several owners needs its own pairs, as a sale may be reached through each.
    """
    partners = t.submissions.select("pol_num", partner_name(F.col("source")).alias("source")).distinct()
    sales = sale_owner_pairs(t, as_of).join(partners, "pol_num", "left").withColumnRenamed("cli_num", "owner")
    sold = sales.groupBy("owner", "issue_date", "source").agg(F.count(F.lit(1)).alias("sales"))

    ape = F.coalesce(upsell_ape(F.col("mode_prem"), F.col("pmt_mode")), F.lit(0)).cast(SUM_MONEY)
    amounts = follow_on_candidates(t.policies).select("pol_num", issue_date(F.col("pol_iss_dt")).alias("day"), ape.alias("ape"))
    owners = owner_links(t.policy_links, active_only=True).groupBy("pol_num").agg(F.collect_set("cli_num").alias("owners"))
    later = amounts.where(F.col("day") > F.lit(year_start(as_of, REPORT_YEARS_BACK))).join(owners, "pol_num")
    days = later.where("size(owners) = 1").groupBy(F.col("owners")[0].alias("owner"), "day").agg(
        F.count(F.lit(1)).alias("follow_ons"), F.sum("ape").alias("ape")
    )
    shared = later.where("size(owners) > 1").select(
        F.explode("owners").alias("owner"), "day", F.lit(1).cast("long").alias("follow_ons"), "ape", F.col("pol_num").alias("follow_on")
    )
    window = {"key": "owner", "anchor_date": "issue_date", "candidate_date": "day"}
    by_day = forward_window_matches(sold, days, **window, carry=("source", "sales"))
    by_pair = forward_window_matches(sales, shared, **window, carry=("source", "pol_num"), busy=busy_owners(t.policy_links))
    by_pair = by_pair.drop("owner", "_w_anchor").distinct().withColumn("sales", F.lit(1).cast("long"))
    what = ["owner", "follow_on", "day", "follow_ons", "ape"]
    credit = by_day.unionByName(by_pair, allowMissingColumns=True).groupBy(*what, "source").agg(F.sum("sales").alias("sales"))
    # One row for each source beside the total of all sources.
    share = F.col("sales") / F.sum("sales").over(Window.partitionBy(*what))
    return credit.withColumn("share", share).groupBy("source", month_start(F.col("day")).alias("month")).agg(
        F.sum(F.col("share") * F.col("follow_ons")).alias("follow_ons"),
        F.sum(F.col("share") * F.col("ape").cast("double")).alias("ape_upsell"),
    )


# The same results stated as SQL (DuckDB, run date 2026-06-30).
_SALES_AND_FOLLOW_ONS = """
live AS (
  SELECT p.pol_num, p.agt_code, p.plan_code_base, CAST(p.pol_iss_dt AS DATE) AS d, l.cli_num,
         p.plan_code_base IN ('FDB01', 'BIC01', 'BIC02', 'BIC03', 'BIC04', 'PN001') AS digital
  FROM policies p JOIN policy_links l ON l.pol_num = p.pol_num AND l.link_typ = 'O' AND l.rec_status = 'A'
  WHERE p.plan_code_base IS NOT NULL AND p.pol_stat_cd NOT IN ('8', 'A', 'N', 'R', 'X')
)"""

OPEN_UPSELL_LEADS_SQL = f"""
WITH {_SALES_AND_FOLLOW_ONS}
SELECT DISTINCT cli_num, pol_num, agt_code, d AS issue_date, d + 180 AS last_day
FROM live s
WHERE digital AND d BETWEEN DATE '2026-06-30' - 180 AND DATE '2026-06-30' AND NOT EXISTS (
  FROM live f WHERE NOT f.digital AND f.cli_num = s.cli_num AND f.d > s.d AND f.d <= DATE '2026-06-30')
"""

UPSELL_CONVERSION_PROJECTION_SQL = f"""
WITH {_SALES_AND_FOLLOW_ONS},
gaps AS (
  SELECT s.pol_num, CAST(date_trunc('month', s.d) AS DATE) AS month, MIN(f.d - s.d) AS gap
  FROM live s LEFT JOIN live f ON NOT f.digital AND f.cli_num = s.cli_num AND f.d > s.d AND f.d <= DATE '2026-06-30'
  WHERE s.digital AND s.d BETWEEN DATE '2024-01-01' AND DATE '2026-06-30' GROUP BY 1, 2
),
c AS (
  SELECT month, k, COUNT(*) AS sales, COUNT(CASE WHEN gap <= 30 * k THEN 1 END) AS n,
         last_day(month) + CAST(30 * k AS INTEGER) <= DATE '2026-06-30' AS done
  FROM gaps, range(1, 7) r(k) GROUP BY 1, 2
),
g AS (
  SELECT a.k, SUM(b.n) / NULLIF(SUM(a.n), 0) AS growth
  FROM c a JOIN c b ON b.month = a.month AND b.k = a.k + 1 AND b.done GROUP BY 1
),
m AS (
  SELECT month, ANY_VALUE(sales) AS sales, COALESCE(MAX(CASE WHEN done THEN k END), 0) AS reached FROM c GROUP BY 1
)
SELECT m.month, m.sales, m.reached, COALESCE(c.n, 0) AS converted,
       CASE WHEN m.reached = 6 THEN c.n / m.sales
            WHEN m.reached > 0 AND (SELECT COUNT(growth) FROM g WHERE g.k >= m.reached) = 6 - m.reached
            THEN c.n * (SELECT PRODUCT(growth) FROM g WHERE g.k >= m.reached) / m.sales END AS projected_rate
FROM m LEFT JOIN c ON c.month = m.month AND c.k = m.reached
"""

DIGITAL_BUYER_UPLIFT_SQL = f"""
WITH {_SALES_AND_FOLLOW_ONS},
firsts AS (SELECT cli_num, MIN(d) AS d FROM live GROUP BY 1),
starts AS (
  SELECT f.cli_num, f.d, BOOL_AND(l.digital) AS digital,
         EXISTS (FROM live o WHERE o.cli_num = f.cli_num AND NOT o.digital AND o.d - f.d BETWEEN 1 AND 180) AS followed
  FROM firsts f JOIN live l ON l.cli_num = f.cli_num AND l.d = f.d
  GROUP BY f.cli_num, f.d HAVING BOOL_AND(l.digital) = BOOL_OR(l.digital)
),
grouped AS (
  SELECT CAST(date_trunc('quarter', d) AS DATE) AS quarter, sex_code, cur_age // 10 AS band,
         COUNT(*) FILTER (digital) AS dig, COUNT(*) FILTER (NOT digital) AS trad,
         COUNT(*) FILTER (digital AND followed) AS dig_f, COUNT(*) FILTER (NOT digital AND followed) AS trad_f
  FROM starts JOIN customers c USING (cli_num)
  WHERE sex_code IS NOT NULL AND cur_age IS NOT NULL AND d >= DATE '2024-01-01'
    AND date_trunc('quarter', d) + INTERVAL 3 MONTH + INTERVAL 179 DAY <= DATE '2026-06-30'
  GROUP BY 1, 2, 3
)
SELECT quarter, SUM(dig) AS digital_starters, SUM(trad) AS traditional_starters,
       SUM(dig_f) / SUM(dig) AS follow_on_rate, SUM(dig * trad_f / trad) / SUM(dig) AS expected_rate
FROM grouped WHERE dig > 0 AND trad > 0 GROUP BY 1
"""

PRODUCT_AFFINITY_RULES_SQL = f"""
WITH {_SALES_AND_FOLLOW_ONS},
held AS (SELECT DISTINCT cli_num, nbv_factor_group AS g FROM live JOIN plan_map ON plan_code = plan_code_base WHERE g IS NOT NULL),
bits AS (SELECT g, CAST(1 << (row_number() OVER (ORDER BY g) - 1) AS BIGINT) AS bit FROM (SELECT DISTINCT g FROM held)),
baskets AS (SELECT cli_num, CAST(SUM(bit) AS BIGINT) AS b FROM held JOIN bits USING (g) GROUP BY 1),
alike AS (SELECT b, COUNT(*) AS n FROM baskets GROUP BY 1),
counts AS (
  SELECT s, SUM(n) AS n FROM alike, range(1, (SELECT CAST(SUM(bit) AS BIGINT) + 1 FROM bits)) r(s) WHERE b & s = s GROUP BY 1
),
t AS (SELECT COUNT(*) AS n FROM baskets)
SELECT (SELECT LIST(g ORDER BY g) FROM bits x WHERE x.bit & a.s > 0) AS antecedent, c.g AS consequent, w.n AS baskets,
       w.n / t.n AS support, w.n / a.n AS confidence, (w.n / a.n) / (one.n / t.n) AS lift
FROM counts a JOIN bits c ON a.s & c.bit = 0 JOIN counts w ON w.s = a.s + c.bit JOIN counts one ON one.s = c.bit, t
WHERE w.n / t.n >= 0.01 AND w.n / a.n >= 0.2
"""

UPSELL_CREDIT_BY_SOURCE_SQL = f"""
WITH {_SALES_AND_FOLLOW_ONS},
pairs AS (
  SELECT DISTINCT f.pol_num AS follow_on, f.d, s.pol_num, upper(trim(b.source)) AS source
  FROM live s JOIN live f ON f.cli_num = s.cli_num AND NOT f.digital AND f.d - s.d BETWEEN 1 AND 180
  LEFT JOIN submissions b ON b.pol_num = s.pol_num
  WHERE s.digital AND s.d >= DATE '2024-01-01'
),
shares AS (SELECT *, 1 / COUNT(*) OVER (PARTITION BY follow_on) AS share FROM pairs)
SELECT source, CAST(date_trunc('month', d) AS DATE) AS month, SUM(share) AS follow_ons,
       SUM(share * COALESCE({UPSELL_APE_EXPR_SQL}, 0)) AS ape_upsell
FROM shares JOIN policies p ON p.pol_num = follow_on GROUP BY 1, 2
"""
