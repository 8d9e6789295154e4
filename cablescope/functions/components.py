"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.session import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, component)`` per node of ``edges``; component = its smallest node.

    Each round points every larger neighbour of a node at the node's smallest
    neighbour, then does the same among smaller neighbours. The number of
    rounds grows with the logarithm of the longest chain. Both steps are a
    grouped minimum and a join with one row per node. The join shares its stage
    with the grouping, so Spark does not split it: the task of a node with a
    large share of the edges reads them all. Rounds
    are cut by tables in the shared work folder. Edges with a NULL end are
    ignored; a node linked only to itself is its own component.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    start = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    start = stored(start, "components")
    links, before = start.where("u <> v"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
        large = (links.join(least, F.col("v") == F.col("k"))
                 .select("u", F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        links = stored(small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = start.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (roots.join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
