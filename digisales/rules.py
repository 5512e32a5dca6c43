"""Business rules of the digital sales mart and the submission report.

The two jobs share one shape (pick a channel class, take that class's margin,
multiply) but differ in a handful of settings.  Each setting lives in a frozen
``ValuationProfile`` so the four valuations (mart sale, mart follow-on, report
sale, report follow-on) can be composed from the same operators without their
rules leaking into one another.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

# Run date used by the packaged queries when none is given.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)

# Digital plans, exact codes (report sales; the follow-on side excludes them).
DIGITAL_PLANS = ("FDB01", "BIC01", "BIC02", "BIC03", "BIC04", "PN001")

# Digital plan prefixes (mart sales match the first three characters).
DIGITAL_PREFIXES = ("FDB", "BIC", "PN0")

# Cancelled or not-taken-up status codes.
EXCLUDED_STATUSES = ("8", "A", "N", "R", "X")

# Status codes of policies still held (customer holdings).
HELD_STATUSES = ("1", "2", "3", "5")

# Bank channel codes: 21 codes used by the mart's follow-on valuation ...
BANCA_21 = (
    "03", "10", "14", "16", "17", "18", "19", "22", "23", "24", "25",
    "29", "30", "31", "32", "33", "39", "41", "44", "47", "49",
)
# ... and the same list extended by 51, 52 and 53 everywhere else.
BANCA_24 = BANCA_21 + ("51", "52", "53")

# Agency channel codes ('*' is the wildcard agency code).
AGENCY_CODES = ("01", "02", "08", "50", "*")

# Direct-marketing / telemarketing channel codes.
DMTM_CODES = ("05", "06", "07", "34", "36")

# Affinity and MI channel codes.
AFFINITY_CODE = "48"
MI_CODE = "09"

# Location prefixes of partner banks.
TCB_PREFIX = "TCB"
SCB_PREFIX = "SAG"

# The seven new-business margins, in table order.
MARGIN_COLUMNS = (
    "nbv_margin_banca_other_banks",
    "nbv_margin_other_channel_affinity",
    "nbv_margin_agency",
    "nbv_margin_dmtm",
    "nbv_margin_other_channel",
    "nbv_margin_banca_tcb",
    "nbv_margin_banca_scb",
)

# Channel class -> margin column it is valued with ('mi' uses a constant).
CLASS_MARGIN = {
    "banca": "nbv_margin_banca_other_banks",
    "affinity": "nbv_margin_other_channel_affinity",
    "agency": "nbv_margin_agency",
    "dmtm": "nbv_margin_dmtm",
    "other": "nbv_margin_other_channel",
    "tcb": "nbv_margin_banca_tcb",
    "scb": "nbv_margin_banca_scb",
}

# VIP bands on held annual premium: (lower bound, label); Silver also needs tenure.
VIP_PLATINUM_ELITE = (Decimal(300000), "1.Platinum Elite")
VIP_PLATINUM = (Decimal(150000), "2.Platinum")
VIP_GOLD = (Decimal(65000), "3.Gold")
VIP_SILVER = (Decimal(20000), "4.Silver")
VIP_SILVER_MIN_TENURE = 10
VIP_NONE = "5.Not VIP"

# Follow-on window in days after the sale (inclusive), compared on dates.
UPSELL_MIN_DAYS = 1
UPSELL_MAX_DAYS = 180

# Scale applied to a follow-on's annual premium equivalent.
UPSELL_APE_SCALE = 1000


@dataclass(frozen=True)
class ValuationProfile:
    """Settings that pick a channel class and its margin for one valuation.

    banca_codes            channel codes valued as bank sales when no location is known
    located_agency_codes   channel codes valued as agency when a location is known
    mi_margin              constant margin of MI sales
    """

    name: str
    banca_codes: tuple[str, ...]
    located_agency_codes: tuple[str, ...]
    mi_margin: Decimal


MART_SALE = ValuationProfile("mart_sale", BANCA_24, ("*",), Decimal("-1.34"))
MART_UPSELL = ValuationProfile(
    "mart_upsell", BANCA_21, ("*",), Decimal("-1.34041044648343")
)
REPORT_SALE = ValuationProfile("report_sale", BANCA_24, AGENCY_CODES, Decimal("-1.34"))
REPORT_UPSELL = ValuationProfile(
    "report_upsell", BANCA_24, AGENCY_CODES, Decimal("-1.34")
)

# Years of sales before the run year kept by each job (mart: this year and last).
MART_YEARS_BACK = 1
REPORT_YEARS_BACK = 2
