"""Join helpers shared by the domain operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.sources.store import file_version

# Lookup tables at or under this many rows are broadcast; above it the join is
# left to Spark's size estimate, adaptive execution and a shuffle.
LOOKUP_BROADCAST_ROWS = 1_000_000


# What was already counted in this process, by purpose, the plan's semantic hash and the
# files it reads with their lengths and times of change, so each stored table is
# counted once until it is overwritten.
_counted: dict[tuple, object] = {}


def remembered(df: DataFrame, purpose: str, count: Callable[[DataFrame], object]) -> object:
    """``count(df)``, run once for the same plan over the same files."""
    files = tuple(f"{f} {file_version(df.sparkSession, f)}" for f in sorted(df.inputFiles()))
    if not files:
        return count(df)
    key = (purpose, df.semanticHash(), files)
    if key not in _counted:
        _counted[key] = count(df)
    return _counted[key]


def lookup(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a lookup table whose row count is checked to be small.

    The count reads only Parquet footers for a stored table, and is remembered
    for the same plan over the same files.  When the table is larger than
    ``max_rows`` no hint is given, so Spark falls back to its own estimate and,
    beyond the broadcast threshold, to a shuffled join.
    """
    return F.broadcast(df) if remembered(df, "rows", DataFrame.count) <= max_rows else df


def prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column but ``keep`` with a prefix, for self-joins."""
    return df.select(*[F.col(c).alias(c if c in keep else f"{prefix}{c}") for c in df.columns])
