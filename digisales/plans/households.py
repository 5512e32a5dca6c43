"""Household groups: client numbers connected through a shared personal id or as
owner and insured of one policy.

Edges are built without pairing the members of a group: each member of an id
group, and each participant of a policy that has both an active owner and an
active insured, is linked to the smallest client number of that group or
policy (a star).  Groups are the connected components of these edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.operators.components import connected_components
from digisales.session import written
from digisales.sources.tables import Inputs

def client_edges(t: Inputs) -> DataFrame:
    """Star edges (src, dst) between client numbers, deduplicated."""
    cus = t.customers.where(F.col("id_num").isNotNull()).select("id_num", "cli_num")
    id_hub = cus.groupBy("id_num").agg(F.min("cli_num").alias("hub"))
    id_edges = cus.join(id_hub, "id_num").select(F.col("cli_num").alias("src"), F.col("hub").alias("dst"))

    links = t.policy_links.where(
        (F.col("rec_status") == "A") & F.col("link_typ").isin("O", "I")
    ).select("pol_num", "cli_num", "link_typ")
    per_policy = links.groupBy("pol_num").agg(
        F.min("cli_num").alias("hub"),
        F.max(F.when(F.col("link_typ") == "O", 1)).alias("has_owner"),
        F.max(F.when(F.col("link_typ") == "I", 1)).alias("has_insured"),
    ).where((F.col("has_owner") == 1) & (F.col("has_insured") == 1))
    pol_edges = links.join(per_policy.select("pol_num", "hub"), "pol_num").select(
        F.col("cli_num").alias("src"), F.col("hub").alias("dst")
    )
    return id_edges.unionByName(pol_edges).where(F.col("src") != F.col("dst")).distinct()


def linked_client_groups(t: Inputs) -> DataFrame:
    """cli_num, group_id (smallest cli_num of the group), group_size; groups of two or more."""
    groups = written(connected_components(client_edges(t), "src", "dst"), "client-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("cli_num"),
        F.col("component").alias("group_id"),
        F.col("group_size").cast("long"),
    )


# The same groups stated as SQL (DuckDB): every node's reachable set by a
# recursive walk over the links, its smallest member as the group.
LINKED_CLIENT_GROUPS_SQL = """
WITH RECURSIVE
pairs AS (
  SELECT a.cli_num AS src, b.cli_num AS dst FROM customers a JOIN customers b
    ON a.id_num = b.id_num AND a.cli_num <> b.cli_num
  UNION
  SELECT o.cli_num, i.cli_num FROM policy_links o JOIN policy_links i
    ON o.pol_num = i.pol_num AND o.link_typ = 'O' AND o.rec_status = 'A'
   AND i.link_typ = 'I' AND i.rec_status = 'A'
  WHERE o.cli_num <> i.cli_num
),
edges AS (SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs),
reach(node, other) AS (
  SELECT DISTINCT src, src FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
groups AS (SELECT node, MIN(other) AS group_id FROM reach GROUP BY node)
SELECT node AS cli_num, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
