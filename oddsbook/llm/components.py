"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest reachable node.

    Each round joins a node's larger neighbours to its smallest neighbour, then
    its smaller neighbours to the smallest of them, until every node hangs on
    its component's smallest. Links stay distributed: rounds grow with the
    logarithm of the longest chain, not with the number of rows. Repeated,
    reversed and self links change nothing; rows with a null end are ignored.
    """
    spark = links.sparkSession
    a, b = F.col(links.columns[0]), F.col(links.columns[1])
    edges = stage(spark, links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
                  .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("parent").alias("component")).union(
                edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
        before = state
        both = edges.union(edges.select("parent", "node"))
        least = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("parent > node").select(F.col("parent").alias("node"), "least").distinct()
        smallest = larger.groupBy("node").agg(F.min("least").alias("parent"))
        moved = (larger.join(smallest, "node").where("least > parent")
                 .select(F.col("least").alias("node"), "parent"))
        edges = stage(spark, smallest.union(moved).distinct(), "links")
