"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Join every neighbour of a node to the node's smallest neighbour (or the node itself)."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return pairs.join(least, "a").select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")).select("e.*").filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (smallest node reachable) for each node of an edge.

    ``edges`` has two integer columns, the nodes; direction, repeats and loops
    don't matter, and edges with a null are ignored.  Rounds alternate between
    hanging larger neighbours and all smaller neighbours on the smallest one,
    until every tree is a star.  No adjacency list is ever collected, and each
    round is cut from its lineage by a checkpoint on shared storage.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        now = _to_smallest(larger).checkpoint()
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
