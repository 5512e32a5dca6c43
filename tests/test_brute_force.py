"""Queries with no SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict

from pyspark.sql import functions as F

from digisales import jobs
from digisales.rules import DIGITAL_PLANS, EXCLUDED_STATUSES
from digisales.sources.tables import Inputs


def _owned_policies(t: Inputs):
    links = t.policy_links.where((F.col("link_typ") == "O") & (F.col("rec_status") == "A"))
    rows = links.join(t.policies, "pol_num").select(
        "cli_num", "pol_num", "plan_code_base", "pol_stat_cd", F.to_date("pol_iss_dt").alias("d")
    ).distinct().collect()
    return rows


def test_upsell_chains_match_longest_path_search(spark, sf001):
    t = Inputs(spark, sf001)
    rows = _owned_policies(t)
    ok = [r for r in rows if r["pol_stat_cd"] is not None and r["pol_stat_cd"] not in EXCLUDED_STATUSES]
    dates = defaultdict(set)
    for r in ok:
        if r["d"] is not None:
            dates[r["cli_num"]].add(r["d"])
    start = _dt.date(2024, 1, 1)
    sales = {
        (r["cli_num"], r["pol_num"], r["d"])
        for r in ok
        if r["plan_code_base"] in DIGITAL_PLANS and r["d"] is not None and r["d"] >= start
    }

    def longest(cli, d, memo):
        key = (cli, d)
        if key not in memo:
            nxt = [x for x in dates[cli] if 1 <= (x - d).days <= 180]
            best = (0, d)
            for x in nxt:
                n, reach = longest(cli, x, memo)
                best = max(best, (n + 1, max(reach, x)), key=lambda v: (v[0], v[1]))
            memo[key] = best
        return memo[key]

    memo: dict = {}
    reach_memo: dict = {}

    def reach(cli, d):
        key = (cli, d)
        if key not in reach_memo:
            r = d
            for x in dates[cli]:
                if 1 <= (x - d).days <= 180:
                    r = max(r, reach(cli, x))
            reach_memo[key] = r
        return reach_memo[key]

    expected = {(c, p): (longest(c, d, memo)[0], reach(c, d)) for c, p, d in sales}
    got = {(r["cli_num"], r["pol_num"]): (r["chain_length"], r["reach_date"]) for r in jobs.upsell_chains(spark, sf001).collect()}
    assert got == expected


def test_linked_client_groups_match_union_find(spark, sf0001):
    t = Inputs(spark, sf0001)
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_id = defaultdict(list)
    for r in t.customers.select("cli_num", "id_num").collect():
        find(r["cli_num"])
        if r["id_num"] is not None:
            by_id[r["id_num"]].append(r["cli_num"])
    for members in by_id.values():
        for m in members[1:]:
            union(members[0], m)
    per_policy = defaultdict(lambda: {"O": set(), "I": set()})
    for r in t.policy_links.select("pol_num", "cli_num", "link_typ", "rec_status").collect():
        find(r["cli_num"])
        if r["rec_status"] == "A" and r["link_typ"] in ("O", "I"):
            per_policy[r["pol_num"]][r["link_typ"]].add(r["cli_num"])
    for roles in per_policy.values():
        if roles["O"] and roles["I"]:
            members = sorted(roles["O"] | roles["I"])
            for m in members[1:]:
                union(members[0], m)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    expected = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    got = {r["cli_num"]: (r["group_id"], r["group_size"]) for r in jobs.linked_client_groups(spark, sf0001).collect()}
    assert got == expected
