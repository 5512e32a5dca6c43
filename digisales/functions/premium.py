"""Premium arithmetic, exact in decimal.

A policy's modal premium is paid every ``pmt_mode`` months.  Annualising it
multiplies first and divides second so the result stays an exact decimal; a
payment mode that is not a whole number, or is zero, gives NULL instead of an
error (``try_cast`` and ``try_divide``), because the feed carries such codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from digisales.rules import UPSELL_APE_SCALE

# Unrounded annual premium: 20 integer digits and 10 decimals hold any
# decimal(18,2) premium times 12 divided by a whole number of months.
EXACT_AMOUNT = "decimal(30,10)"
MONEY = "decimal(18,2)"
SCALED_MONEY = "decimal(24,2)"


def payment_months(pmt_mode: Column) -> Column:
    """Months between payments read as a whole number ('06' -> 6); NULL when not one."""
    return pmt_mode.try_cast("int")


def annual_premium_exact(mode_prem: Column, pmt_mode: Column) -> Column:
    """``mode_prem * 12 / months`` without rounding; NULL for a bad or zero mode."""
    months = payment_months(pmt_mode)
    return F.try_divide(mode_prem * F.lit(12), months).cast(EXACT_AMOUNT)


def annual_premium(mode_prem: Column, pmt_mode: Column, scale: int = 2) -> Column:
    """Annual premium rounded half away from zero to ``scale`` places."""
    rounded = F.round(annual_premium_exact(mode_prem, pmt_mode), scale)
    return rounded.cast(f"decimal(18,{scale})") if scale > 0 else rounded.cast("decimal(18,0)")


def upsell_ape(mode_prem: Column, pmt_mode: Column) -> Column:
    """Scaled annual premium equivalent credited to a follow-on purchase.

    Yearly, half-yearly and quarterly modes ('12', '06', '03', exact text) are
    multiplied by 1, 2 and 4; every other code, NULL included, counts as
    monthly (x 12).  The whole amount is scaled by 1000.
    """
    factor = (
        F.when(pmt_mode == "12", F.lit(1))
        .when(pmt_mode == "06", F.lit(2))
        .when(pmt_mode == "03", F.lit(4))
        .otherwise(F.lit(12))
    )
    return (mode_prem * factor * F.lit(UPSELL_APE_SCALE)).cast(SCALED_MONEY)


# The same results stated as SQL (DuckDB) for the per-policy premium queries.
ANNUAL_PREMIUM_SQL = """
SELECT pol_num,
       CAST(ROUND(mode_prem * 12 / NULLIF(TRY_CAST(pmt_mode AS INTEGER), 0), 2) AS DECIMAL(18, 2))
           AS annual_premium
FROM policies
"""

UPSELL_APE_SQL = """
SELECT pol_num,
       CAST(mode_prem * 1000 * CASE pmt_mode WHEN '12' THEN 1 WHEN '06' THEN 2 WHEN '03' THEN 4
                                             ELSE 12 END AS DECIMAL(24, 2)) AS ape_upsell
FROM policies
"""


# Policies with the payment months ``m``, the issue date ``d`` and the unrounded
# annual premium ``a`` as an exact decimal when the months divide a year (SQL).
POLICY_AMOUNTS_SQL = """
policy_amounts AS (
  SELECT *, CAST(pol_iss_dt AS DATE) AS d,
         CASE WHEN m IS NULL OR m = 0 THEN NULL
              WHEN 12 % m = 0 THEN CAST(mode_prem AS DECIMAL(20, 2)) * (12 // m)
              ELSE CAST(mode_prem * 12 / m AS DECIMAL(20, 2)) END AS a
  FROM (SELECT *, TRY_CAST(pmt_mode AS INTEGER) AS m FROM policies)
)"""

UPSELL_APE_EXPR_SQL = (
    "CAST(p.mode_prem * 1000 * CASE p.pmt_mode WHEN '12' THEN 1 WHEN '06' THEN 2 "
    "WHEN '03' THEN 4 ELSE 12 END AS DECIMAL(24, 2))"
)
