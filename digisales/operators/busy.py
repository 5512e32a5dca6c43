"""Owners with so many policies that one task could not hold them.

A corporate owner can hold a large part of the book.  In a join on the owner, all of
its rows would meet in one task.  Jobs look for such owners first: there are few, as each
has at least ``BUSY_OWNER_POLICIES`` policies.  Their rows then stay where they are and
meet a broadcast copy of the owner's attributes, or are dealt to several tasks by policy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digisales.operators.joins import lookup, remembered

BUSY_OWNER_POLICIES = 1_000_000
# Tasks that share one busy owner's candidates in each bucket of issue dates.
BUSY_PARTS = 32


def busy_owners(links: DataFrame) -> list[str]:
    """Clients with at least ``BUSY_OWNER_POLICIES`` owner links, sorted."""

    def counted(owners: DataFrame) -> list[str]:
        many = owners.groupBy("cli_num").count().where(F.col("count") >= BUSY_OWNER_POLICIES)
        return sorted(r.cli_num for r in many.collect())

    owners = links.where("link_typ = 'O' AND cli_num IS NOT NULL").select("cli_num")
    return remembered(owners, f"busy owners from {BUSY_OWNER_POLICIES}", counted)


def own_part(owner: Column, busy: list[str], rows: DataFrame) -> Column:
    """The part that a row belongs to: by its contents where the owner is busy, else 0."""
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(BUSY_PARTS)).cast("int")
    return F.when(owner.isin(busy), spread).otherwise(0)


def all_parts(owner: Column, busy: list[str]) -> Column:
    """One row for each part that the owner's rows may be in."""
    parts = F.sequence(F.lit(0), F.lit(BUSY_PARTS - 1))
    return F.explode(F.when(owner.isin(busy), parts).otherwise(F.array(F.lit(0))))


def beside_owner(
    rows: DataFrame, about: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame], busy: list[str]
) -> DataFrame:
    """``join(rows, about)``, both by ``cli_num``, where ``about`` has few rows for each owner.

    The rows of busy owners meet a broadcast copy of what is known about these owners, so
    they are not shuffled by owner.
    """
    if not busy:
        return join(rows, about)
    is_busy = F.coalesce(F.col("cli_num").isin(busy), F.lit(False))
    return join(rows.where(~is_busy), about.where(~is_busy)).unionByName(
        join(rows.where(is_busy), lookup(about.where(is_busy)))
    )
