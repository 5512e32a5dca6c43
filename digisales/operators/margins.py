"""New-business margin lookups.

The mart values a policy with the rates of the quarter two before its issue
quarter (an exact label match, no fallback).  The report takes every rate row
that took effect zero to two whole months before issue, and fills each missing
margin from the plan's default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.functions.calendar import lagged_quarter_label
from digisales.operators.joins import lookup
from digisales.rules import MARGIN_COLUMNS


def margin_by_quarter(
    df: DataFrame,
    history: DataFrame,
    plan_col: str = "plan_code_base",
    ts_col: str = "pol_iss_dt",
    how: str = "left",
    prefix: str = "",
) -> DataFrame:
    """Join the rate rows of the lagged quarter: plan and label must match exactly.

    Every matching row is kept (revisions and repeats multiply rows).  Adds
    ``effective_qtr`` and the seven margins, named with ``prefix``.
    """
    rates = lookup(history).select(
        F.col("plan_code").alias("_m_plan"),
        F.col("effective_qtr").alias(f"{prefix}effective_qtr"),
        *[F.col(m).alias(f"{prefix}{m}") for m in MARGIN_COLUMNS],
    )
    keyed = df.withColumn("_m_label", lagged_quarter_label(F.col(ts_col)))
    cond = (keyed[plan_col] == rates["_m_plan"]) & (
        keyed["_m_label"] == rates[f"{prefix}effective_qtr"]
    )
    return keyed.join(rates, cond, how).drop("_m_plan", "_m_label")


def whole_months_between(later: F.Column, earlier: F.Column) -> F.Column:
    """Whole months from ``earlier`` to ``later`` on dates.

    A month counts once its day of month is reached; two month ends count as a
    whole month.  Negative when ``later`` is before ``earlier``.
    """
    return F.floor(F.months_between(F.to_date(later), earlier))


# A rate row is in effect for policies issued up to this many whole months later.
EFFECTIVE_MONTHS = 2


def margin_by_effective_date(
    df: DataFrame,
    history: DataFrame,
    plan_map: DataFrame,
    plan_col: str = "plan_code_base",
    ts_col: str = "pol_iss_dt",
) -> DataFrame:
    """Add ``effective_date`` and the seven margins in effect at issue.

    One row per input row and rate row that took effect zero to two whole months
    before; every match counts, none wins.  A row with no match keeps one row with
    ``effective_date`` NULL.  Each margin falls back on its own to the plan default.

    Each rate row is entered for the few calendar months in which it can be in effect.
    So the range test is left to rows that agree in plan and month, and the rate table,
    once checked to be small, is broadcast: the policies are not shuffled.
    """
    issued = F.trunc("effective_date", "month")
    months = F.sequence(issued, F.add_months(issued, EFFECTIVE_MONTHS + 1), F.expr("INTERVAL 1 MONTH"))
    rates = lookup(history).select(
        F.col("plan_code").alias("_r_plan"),
        F.explode(months).alias("_r_month"),
        "effective_date",
        *[F.col(m).alias(f"_h_{m}") for m in MARGIN_COLUMNS],
    )
    defaults = lookup(plan_map).select(
        F.col("plan_code").alias("_d_plan"), *[F.col(m).alias(f"_d_{m}") for m in MARGIN_COLUMNS]
    )
    since = whole_months_between(df[ts_col], rates["effective_date"])
    in_effect = (
        (df[plan_col] == rates["_r_plan"])
        & (F.trunc(F.to_date(df[ts_col]), "month") == rates["_r_month"])
        & since.between(0, EFFECTIVE_MONTHS)
    )
    joined = df.join(rates, in_effect, "left").join(defaults, df[plan_col] == defaults["_d_plan"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        "effective_date",
        *[F.coalesce(F.col(f"_h_{m}"), F.col(f"_d_{m}")).alias(m) for m in MARGIN_COLUMNS],
    )


def product_group(df: DataFrame, plan_map: DataFrame, plan_col: str = "plan_code_base") -> DataFrame:
    """Add the plan's ``nbv_factor_group``; NULL for an unmapped plan."""
    groups = lookup(plan_map).select(
        F.col("plan_code").alias("_g_plan"), "nbv_factor_group"
    )
    return df.join(groups, df[plan_col] == groups["_g_plan"], "left").drop("_g_plan")


_MARGIN_LIST = ", ".join(MARGIN_COLUMNS)

# The same results stated as SQL (DuckDB) for the two margin lookups.
LAGGED_QUARTER_MARGINS_SQL = f"""
WITH p AS (
  SELECT pol_num, plan_code_base, CAST(pol_iss_dt AS DATE) AS d FROM policies
)
SELECT p.pol_num, h.effective_qtr, {", ".join("h." + m for m in MARGIN_COLUMNS)}
FROM p JOIN margin_history h
  ON h.plan_code = p.plan_code_base
 AND h.effective_qtr = CASE WHEN month(p.d) <= 3 THEN CAST(year(p.d) - 1 AS VARCHAR) || ' Q3'
                            WHEN month(p.d) <= 6 THEN CAST(year(p.d) - 1 AS VARCHAR) || ' Q4'
                            WHEN month(p.d) <= 9 THEN CAST(year(p.d) AS VARCHAR) || ' Q1'
                            ELSE CAST(year(p.d) AS VARCHAR) || ' Q2' END
"""

EFFECTIVE_MARGINS_SQL = f"""
WITH p AS (
  SELECT pol_num, plan_code_base, CAST(pol_iss_dt AS DATE) AS d FROM policies
), m AS (
  SELECT p.pol_num, h.effective_date, {", ".join("h." + m for m in MARGIN_COLUMNS)}
  FROM p JOIN margin_history h ON h.plan_code = p.plan_code_base
  WHERE (year(p.d) - year(h.effective_date)) * 12 + month(p.d) - month(h.effective_date)
        - CASE WHEN day(p.d) < day(h.effective_date)
                    AND NOT (p.d = last_day(p.d) AND h.effective_date = last_day(h.effective_date))
               THEN 1 ELSE 0 END BETWEEN 0 AND 2
)
SELECT p.pol_num, m.effective_date,
       {", ".join(f"COALESCE(m.{m}, d.{m}) AS {m}" for m in MARGIN_COLUMNS)}
FROM p LEFT JOIN m ON p.pol_num = m.pol_num
LEFT JOIN plan_map d ON d.plan_code = p.plan_code_base
"""
