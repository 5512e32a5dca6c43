"""Column expressions: premiums, calendar labels, channel classes and values.

Every function maps Columns to a Column built from Spark's own expressions, so
it runs inside whole-stage code generation and folds into any plan.
"""

from digisales.functions.calendar import (
    as_date,
    issue_date,
    lagged_quarter_label,
    month_start,
    year_start,
    year_start_timestamp,
)
from digisales.functions.premium import (
    annual_premium,
    annual_premium_exact,
    payment_months,
    upsell_ape,
)

__all__ = [
    "annual_premium",
    "annual_premium_exact",
    "as_date",
    "issue_date",
    "lagged_quarter_label",
    "month_start",
    "payment_months",
    "upsell_ape",
    "year_start",
    "year_start_timestamp",
]
