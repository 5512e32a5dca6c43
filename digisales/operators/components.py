"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.session import discard, written


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node with an edge.

    Each round turns every node's neighbours towards its smallest neighbour,
    first the larger ones and then the smaller ones, which keeps components
    connected and leaves a star around the smallest node of each after a
    number of rounds that grows with the logarithm of the component's size.
    Edges may repeat, run in either direction or join a node to itself; rows
    with a null end are ignored.  Rounds are written to the checkpoint folder, each in place of the last.
    """
    spark = edges.sparkSession
    own = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).na.drop()
    nodes = own.filter("u = v").select(F.col("u").alias("node")).distinct()
    nodes = written(nodes, "single-nodes")
    pairs = written(own.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        turned = written(smaller.select("e.*").filter("u != v").distinct(), "edges")
        discard(pairs)
        pairs = turned
        now = tuple(
            pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        )
        if now == before:
            break
        before = now
    linked = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = linked.select(F.col("component").alias("node")).distinct().withColumn("component", F.col("node"))
    linked = linked.unionByName(roots)
    alone = nodes.join(linked, "node", "left_anti").withColumn("component", F.col("node"))
    return linked.unionByName(alone)
