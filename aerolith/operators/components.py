"""Connected components of links between rows, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.sources.layers import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each end of
    the links in ``a`` and ``b``, which are both long or both text.

    In each round every node moves to the neighbour that comes first in a
    random order, and links between the new places go on. Their number falls
    by a constant factor each time, whatever the graph's shape. A hub's links
    are combined before they are shuffled. Each round is written to the
    shared folder. Links of a node to itself only name the node.
    """
    job = "components"
    links = stored(links.select("a", "b").distinct(), job)
    places = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    links, step = links.filter("a != b"), 0
    while not links.isEmpty():
        first = F.min(F.struct(F.xxhash64("b", F.lit(step)).alias("h"), "b"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = both.unionByName(both.select("a", F.col("a").alias("b")))
        moves = stored(own.groupBy("a").agg(first.alias("to")).select("a", "to.b"), job)
        to_a, to_b = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        links = stored(links.join(to_a, "a").join(to_b, "b").filter("new_a != new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), job)
        places = stored(places.join(moves.toDF("at", "to"), "at", "left")
                        .select("node", F.coalesce("to", "at").alias("at")), job)
        step += 1
    least = stored(places.groupBy("at").agg(F.min("node").alias("component")), job)
    return places.join(least, "at").select("node", "component")
