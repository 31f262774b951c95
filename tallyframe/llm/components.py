"""Connected components of a large graph, by turning neighbourhoods into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge (a, b); the component is its smallest node.

    Each round links all neighbours of a node to the smallest of them. Minima are aggregated before the
    shuffle and stored before they are joined, so Spark can split the edges of a node that has very many.
    """
    last = None
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        edges = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct(), "edges")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        edges = stored(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(least).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
