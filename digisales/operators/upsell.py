"""Follow-on purchases: pair sales with an owner's policies issued 1-180 days later.

The pairing is a range join on the owner key.  Done naively, a single owner with
a large share of the book (a corporate owner) lands in one join task and is
compared against every one of its own policies.  Here it is split three ways:

* The sale side is reduced to distinct (owner, sale date) anchors before any
  shuffle: per owner there are at most as many anchors as calendar days, so
  repeated or same-day sales cost nothing extra.
* Candidates are keyed by (owner, day bucket) and each anchor is copied only to
  the few buckets its window can reach, so an owner's candidates spread over
  many join keys and only buckets within the window meet.
* The candidates of an owner known to be busy (see ``operators.busy``) are further dealt
  to several parts of each bucket, and that owner's anchors are copied to all of them.

The matched (owner, sale date, candidate) rows then join back to the sales on an
exact equality key, which keeps left-join semantics (one NULL row for a sale
with no follow-on) without row identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from digisales.operators.busy import all_parts, own_part
from digisales.rules import UPSELL_MAX_DAYS, UPSELL_MIN_DAYS

# Width of the day buckets that split an owner's candidates.
DEFAULT_BUCKET_DAYS = 90


def _day_number(d) -> F.Column:
    """Days since 1970-01-01."""
    return F.unix_date(d)


def forward_window_matches(
    anchors: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    anchor_date: str,
    candidate_date: str,
    min_days: int = UPSELL_MIN_DAYS,
    max_days: int = UPSELL_MAX_DAYS,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    until: str | None = None,
    carry: tuple[str, ...] = (),
    busy: list[str] | None = None,
) -> DataFrame:
    """Inner range join: candidates dated ``min_days``-``max_days`` after an anchor.

    ``anchors`` holds (``key``, ``anchor_date``) and should be distinct;
    ``candidates`` holds ``key``, ``candidate_date`` (both dates) and any
    payload columns, whose names must not clash with the anchor's.  With
    ``until``, an anchor date column bounding the candidates from above, it
    is carried through as ``_w_until``; ``carry`` names further anchor columns
    to keep.  ``busy`` lists keys whose candidates are too many for one task.
    """
    a = anchors.select(
        F.col(key).alias("_w_key"),
        F.col(anchor_date).alias("_w_anchor"),
        *([F.col(until).alias("_w_until")] if until else []),
        *carry,
    ).where(F.col("_w_key").isNotNull() & F.col("_w_anchor").isNotNull())
    day = _day_number(F.col("_w_anchor"))
    first_bucket = F.floor((day + min_days) / bucket_days)
    last_bucket = F.floor((day + max_days) / bucket_days)
    a = a.withColumn("_w_bucket", F.explode(F.sequence(first_bucket, last_bucket)))

    c = candidates.where(F.col(key).isNotNull() & F.col(candidate_date).isNotNull())
    c = c.withColumn("_w_bucket", F.floor(_day_number(F.col(candidate_date)) / bucket_days))

    if busy:
        c = c.withColumn("_w_part", own_part(F.col(key), busy, c))
        a = a.withColumn("_w_part", all_parts(F.col("_w_key"), busy))

    gap = F.datediff(c[candidate_date], a["_w_anchor"])
    cond = (
        (c[key] == a["_w_key"])
        & (c["_w_bucket"] == a["_w_bucket"])
        & gap.between(min_days, max_days)
    )
    if until:
        cond = cond & (c[candidate_date] <= a["_w_until"])
    if busy:
        cond = cond & (c["_w_part"] == a["_w_part"])
    return c.join(a, cond, "inner").drop("_w_bucket", "_w_key", "_w_part")


def attach_follow_ons(
    sales: DataFrame,
    candidates: DataFrame,
    *,
    owner_col: str = "cli_num",
    sale_date: str = "pol_iss_dt",
    candidate_owner: str = "cc_cli_num",
    candidate_date: str = "cc_pol_iss_dt",
    how: str = "left",
    min_days: int = UPSELL_MIN_DAYS,
    max_days: int = UPSELL_MAX_DAYS,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    until: str | None = None,
    anchors: DataFrame | None = None,
    busy: list[str] | None = None,
    waiting: str | None = None,
) -> DataFrame:
    """Pair each sale with every candidate of its owner issued 1-180 days later.

    Many-to-many: a sale repeats once per follow-on and a follow-on is credited
    to every qualifying sale.  With ``how='left'`` a sale without follow-on keeps
    one row with NULL candidate columns.  Dates, not times, are compared.
    ``sale_date`` and ``candidate_date`` must be date columns.  ``until`` names
    a date column of ``sales``: only candidates issued on or before it count.

    ``anchors`` may give the (owner, sale date) pairs, under the same column
    names as ``sales``, from a cheaper source than ``sales`` itself; any
    superset of the sales' pairs gives the same result, because the matches
    join back to the sales on both columns.  Without it they are taken from
    ``sales``, which then runs twice unless it is a stored table.

    With ``waiting``, a sale that has follow-ons gets one more row with NULL candidate columns,
    for the time before them; the column of that name then holds the date of the first one.
    """
    source = sales if anchors is None else anchors
    anchors = source.select(
        F.col(owner_col).alias("_s_owner"),
        F.col(sale_date).alias("_s_date"),
        *([F.col(until).alias("_s_until")] if until else []),
    ).distinct()
    matches = forward_window_matches(
        anchors.withColumnRenamed("_s_owner", candidate_owner),
        candidates,
        key=candidate_owner,
        anchor_date="_s_date",
        candidate_date=candidate_date,
        min_days=min_days,
        max_days=max_days,
        bucket_days=bucket_days,
        until="_s_until" if until else None,
        busy=busy,
    ).withColumnRenamed("_w_anchor", "_s_date")
    if waiting:
        first = matches.groupBy(candidate_owner, "_s_date", *(["_w_until"] if until else [])).agg(F.min(candidate_date).alias(waiting))
        matches = matches.unionByName(first, allowMissingColumns=True)
    cond = (sales[owner_col] == matches[candidate_owner]) & (
        sales[sale_date] == matches["_s_date"]
    )
    if until:
        cond = cond & (sales[until] == matches["_w_until"])
    return sales.join(matches, cond, how).drop("_s_date", "_w_until")


def upsell_pairs(
    sales: DataFrame,
    candidates: DataFrame,
    *,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    busy: list[str] | None = None,
) -> DataFrame:
    """Distinct (owner, sale, follow-on) with the gap in days.

    ``sales`` and ``candidates`` carry ``cli_num``, ``pol_num`` and a date column
    ``issue_date``.  Each sale is its own anchor, carrying its policy number,
    so no join back to the sales is needed.
    """
    cands = candidates.select(
        F.col("cli_num").alias("cc_cli_num"),
        F.col("pol_num").alias("cc_upsell"),
        F.col("issue_date").alias("cc_issue_date"),
    )
    anchors = sales.select(F.col("cli_num").alias("cc_cli_num"), "pol_num", "issue_date").distinct()
    paired = forward_window_matches(
        anchors,
        cands,
        key="cc_cli_num",
        anchor_date="issue_date",
        candidate_date="cc_issue_date",
        bucket_days=bucket_days,
        carry=("pol_num",),
        busy=busy,
    )
    return paired.select(
        F.col("cc_cli_num").alias("cli_num"),
        "pol_num",
        "cc_upsell",
        F.datediff("cc_issue_date", "_w_anchor").cast("int").alias("gap_days"),
    ).distinct()


def owner_days(sales: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per owner and issue date: ``sales`` and ``follow_ons`` (distinct policies), and the days between.

    ``next_follow_on`` is the owner's first date after this one with a candidate, and
    ``last_sale`` the last one before it with a sale.  There is at most one row per owner
    and calendar day, so counts over follow-ons need no row for each pair of policies.
    """
    pairs = [df.select("cli_num", "issue_date", F.lit(i).alias("_side"), "pol_num") for i, df in enumerate((sales, candidates))]
    of = lambda i: F.count_distinct(F.when(F.col("_side") == i, F.col("pol_num")))
    days = pairs[0].unionByName(pairs[1]).where("issue_date is not null").groupBy("cli_num", "issue_date")
    days = days.agg(of(0).alias("sales"), of(1).alias("follow_ons"))
    before = Window.partitionBy("cli_num").orderBy("issue_date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("cli_num").orderBy(F.desc("issue_date")).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("last_sale", F.max(F.when(F.col("sales") > 0, F.col("issue_date"))).over(before)).withColumn(
        "next_follow_on", F.min(F.when(F.col("follow_ons") > 0, F.col("issue_date"))).over(after)
    )
