"""Follow-on credit and leads on hand-worked rows, made up for the tests."""

from __future__ import annotations

import datetime as _dt

from digisales.plans.campaigns import open_upsell_leads, upsell_credit_by_source
from fixtures import inputs, money, ts

AS_OF = _dt.date(2026, 6, 30)


def policy(number: str, plan: str, issued, premium: str | None = "2") -> dict:
    return {
        "pol_num": number, "plan_code_base": plan, "pol_stat_cd": "1", "pol_iss_dt": issued, "pmt_mode": "12",
        "mode_prem": premium and money(premium),
    }


def owner(number: str, client: str) -> dict:
    return {"pol_num": number, "cli_num": client, "link_typ": "O", "rec_status": "A"}


def test_a_follow_on_is_shared_once_by_each_sale_and_source(spark):
    t = inputs(
        spark,
        policies=[
            policy("S1", "FDB01", ts(2026, 1, 5)), policy("S2", "BIC01", ts(2026, 1, 5)), policy("S3", "PN001", ts(2026, 2, 1)),
            policy("F1", "UL001", ts(2026, 3, 1)), policy("F2", "UL001", ts(2026, 3, 1), None), policy("F3", "UL001", ts(2026, 4, 1)),
        ],
        policy_links=[
            *[owner(p, "A") for p in ("S1", "S2", "S3", "F1", "F1", "F2", "F3")],
            # F3 and S1 have both owners in common: still one sale.
            owner("S1", "B"), owner("F3", "B"),
        ],
        submissions=[
            {"pol_num": "S1", "source": " shop_a"}, {"pol_num": "S1", "source": "SHOP_A"}, {"pol_num": "S2", "source": "SHOP_B"},
        ],
    )
    got = {(r.source, r.month.month): (round(r.follow_ons, 9), round(r.ape_upsell, 6)) for r in upsell_credit_by_source(t, AS_OF).collect()}
    third, amount = round(1 / 3, 9), round(2000 / 3, 6)
    assert got == {
        **{(s, 3): (round(2 / 3, 9), amount) for s in ("SHOP_A", "SHOP_B", None)},
        **{(s, 4): (third, amount) for s in ("SHOP_A", "SHOP_B", None)},
    }


def test_a_later_follow_on_closes_all_earlier_sales(spark):
    t = inputs(
        spark,
        policies=[
            policy("S1", "FDB01", ts(2026, 3, 1)), policy("S2", "FDB01", ts(2026, 5, 1)), policy("F1", "UL001", ts(2026, 5, 1, 23)),
            policy("S3", "FDB01", ts(2026, 1, 1)), policy("S4", "FDB01", ts(2025, 12, 31)), policy("F2", "UL001", ts(2026, 7, 1)),
        ],
        policy_links=[owner(p, "A") for p in ("S1", "S2", "F1")] + [owner(p, "B") for p in ("S3", "S4", "F2")],
    )
    assert {(r.pol_num, str(r.last_day)) for r in open_upsell_leads(t, AS_OF).collect()} == {("S2", "2026-10-28"), ("S3", "2026-06-30")}
