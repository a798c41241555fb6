"""Connected components of a graph given as a table of edges, without collecting it anywhere.

Alternates the "large star" and "small star" steps: each links the neighbours of a
node to the smallest node among them. The number of rounds grows with the logarithm
of the graph's longest path, and each round is two aggregations and two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edirecon.llm.tables import keep


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to its smallest neighbour."""
    if large:
        edges = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    # the renamed key gives this side a shuffle of its own, so that a node with very many edges can be split
    least = least.select((F.col("node") + 0).alias("centre"), "least")
    linked = edges.join(least, edges["node"] == least["centre"])
    if large:
        return linked.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
    rest = linked.where("other != least").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return rest.union(least.where("centre != least").select("centre", "least")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Node and smallest node of its component, for all nodes that have an edge.

    ``edges`` has two long columns. The smallest nodes themselves are not listed.
    """
    edges = keep(edges.toDF("a", "b").where("a != b").distinct(), "edges")
    state = None
    while True:
        edges = keep(_star(_star(edges, True), False), "edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.toDF("node", "component")
        state = seen
