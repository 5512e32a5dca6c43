"""Valuation, window and attribution rules of the mart and the report, on
small tables built here (all rows made up for the tests)."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from fixtures import inputs, margins, money, ts
from digisales.operators.margins import margin_by_effective_date
from digisales.plans import report as report_plans

AS_OF = _dt.date(2026, 6, 30)


def _policy(pol, plan="FDB01", chnl="01", mode="01", prem="100.00", stat="1", iss=ts(2026, 2, 10), agt="AG000001", wa="AG000001"):
    return dict(
        pol_num=pol, plan_code_base=plan, vers_num_base="01", dist_chnl_cd=chnl, pmt_mode=mode,
        pol_stat_cd=stat, mode_prem=money(prem) if prem is not None else None, pol_iss_dt=iss,
        pol_eff_dt=iss.date() if iss else None, agt_code=agt, wa_cd_1=wa,
    )


def _owner(pol, cli, status="A", typ="O"):
    return dict(pol_num=pol, cli_num=cli, link_typ=typ, rec_status=status)


def _sub(pol, amount="1000.00", loc=None, order="S1", when=ts(2026, 2, 11)):
    return dict(
        pol_num=pol, source="MKTPLACE_A", api_import_time=when, batch_trxn_dt=when.date(),
        batch_trxn_amt=money(amount), shopee_order_id=order, case_status="Issued", case_count=None,
        agent_location_code=loc, agent_code_level_6=None, reporting_date=None,
    )


def _customer(cli, id_num=None, age=40, first_age=25):
    return dict(cli_num=cli, id_num=id_num, sex_code="F", cur_age=age, frst_iss_age=first_age, city="X")


def _history(plan, qtr, eff, **m):
    return dict(plan_code=plan, effective_qtr=qtr, effective_date=eff, **margins(**m))


def _by_pol(rows):
    out = {}
    for r in rows:
        out.setdefault(r["pol_num"], []).append(r)
    return out


def test_report_margins_fall_back_to_plan_defaults(spark):
    t = inputs(
        spark,
        policies=[_policy("R1", chnl="01", mode="12", prem="1000.50", iss=ts(2026, 2, 15))],
        policy_links=[_owner("R1", "C1")],
        margin_history=[
            _history("FDB01", "2025 Q4", _dt.date(2025, 12, 15), nbv_margin_agency=None),
            _history("FDB01", "2026 Q1", _dt.date(2026, 1, 1), nbv_margin_agency="0.5"),
        ],
        plan_map=[dict(plan_code="FDB01", nbv_factor_group="FDB", **margins(nbv_margin_agency="0.2"))],
    )
    rows = report_plans.report_sales(t, AS_OF).collect()
    # Two rate rows in effect, both kept; the NULL margin falls back to the plan default.
    assert sorted(r["nbv"] for r in rows) == [Decimal("200.10"), Decimal("500.25")]
    assert {r["batch_trxn_amt"] for r in rows} == {Decimal("1001")}
    assert {r["agent_tier"] for r in rows} == {"Unknown"}


def test_margins_in_effect_at_month_ends_and_within_a_quarter(spark):
    """A rate counts from its date until the day before it is three whole months old."""
    t = inputs(
        spark,
        margin_history=[_history("FDB01", "a", day) for day in (_dt.date(2025, 11, 30), _dt.date(2026, 1, 1), _dt.date(2026, 2, 15))],
        policies=[_policy(str(d), iss=ts(d.year, d.month, d.day)) for d in (
            _dt.date(2025, 12, 31), _dt.date(2026, 2, 14), _dt.date(2026, 2, 15), _dt.date(2026, 2, 28), _dt.date(2026, 3, 31),
            _dt.date(2026, 4, 1), _dt.date(2026, 5, 14), _dt.date(2026, 5, 15),
        )],
    )
    df = margin_by_effective_date(t.policies, t.margin_history, t.plan_map)
    found = {}
    for r in df.collect():
        found.setdefault(r.pol_num, set()).add(str(r.effective_date))
    old, new, mid = "2025-11-30", "2026-01-01", "2026-02-15"
    assert found == {
        "2025-12-31": {old}, "2026-02-14": {old, new}, "2026-02-15": {old, new, mid}, "2026-02-28": {new, mid},
        "2026-03-31": {new, mid}, "2026-04-01": {mid}, "2026-05-14": {mid}, "2026-05-15": {"None"},
    }
    assert "Exchange hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
