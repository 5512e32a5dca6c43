"""Agent lookups: tier at issue and location hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.operators.joins import lookup

UNKNOWN_TIER = "Unknown"


def agent_tier_at_issue(
    df: DataFrame,
    scorecard: DataFrame,
    agent_col: str = "agt_code",
    ts_col: str = "pol_iss_dt",
) -> DataFrame:
    """Add ``agent_tier``: the scorecard tier at the end of the issue month.

    Only the row dated exactly on that month end matches; no earlier month is
    used.  Two rows for one agent-month give two rows.  No match or a NULL tier
    gives 'Unknown'.
    """
    sc = scorecard.select(
        F.col("agt_code").alias("_t_agent"),
        F.col("monthend_dt").alias("_t_month_end"),
        F.col("agent_tier").alias("_t_tier"),
    )
    keyed = df.withColumn("_t_issue_month_end", F.last_day(F.to_date(ts_col)))
    cond = (keyed[agent_col] == sc["_t_agent"]) & (
        keyed["_t_issue_month_end"] == sc["_t_month_end"]
    )
    return (
        keyed.join(sc, cond, "left")
        .withColumn("agent_tier", F.coalesce(F.col("_t_tier"), F.lit(UNKNOWN_TIER)))
        .drop("_t_agent", "_t_month_end", "_t_tier", "_t_issue_month_end")
    )


def agent_location(
    df: DataFrame, agents: DataFrame, agent_col: str = "wa_cd_1", out_col: str = "agent_loc_code"
) -> DataFrame:
    """Add the location code of the agent named in ``agent_col`` (NULL if unknown)."""
    ag = lookup(agents).select(F.col("agt_code").alias("_a_agent"), F.col("loc_code").alias(out_col))
    return df.join(ag, df[agent_col] == ag["_a_agent"], "left").drop("_a_agent")


def regional_head(
    df: DataFrame, location_map: DataFrame, loc_col: str = "agent_loc_code"
) -> DataFrame:
    """Add ``rh_code`` and ``rh_name`` of a location; a location mapped twice gives two rows."""
    lm = lookup(location_map).select(F.col("loc_cd").alias("_l_loc"), "rh_code", "rh_name")
    return df.join(lm, df[loc_col] == lm["_l_loc"], "left").drop("_l_loc")


def agent_hierarchy(
    df: DataFrame,
    agents: DataFrame,
    location_map: DataFrame,
    agent_col: str = "wa_cd_1",
) -> DataFrame:
    """Writing agent -> location -> regional head, keeping rows that match nothing."""
    return regional_head(agent_location(df, agents, agent_col), location_map)


# The same results stated as SQL (DuckDB) for the agent lookups of each policy.
AGENT_TIER_AT_ISSUE_SQL = """
SELECT p.pol_num, COALESCE(s.agent_tier, 'Unknown') AS agent_tier
FROM policies p
LEFT JOIN agent_scorecard s
  ON p.agt_code = s.agt_code AND last_day(CAST(p.pol_iss_dt AS DATE)) = s.monthend_dt
"""

AGENT_HIERARCHY_SQL = """
SELECT p.pol_num, a.loc_code AS agent_location_code, m.rh_code AS agent_code_level_6,
       m.rh_name AS agent_name_level_6
FROM policies p
LEFT JOIN agents a ON p.wa_cd_1 = a.agt_code
LEFT JOIN location_map m ON a.loc_code = m.loc_cd
"""
