"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The component of each node, as rows (node, component); ``links`` has the columns a and b.

    A component is named by its smallest node, which itself has no row.  Links are turned towards
    smaller neighbours, first at their larger and then at their smaller end, until only
    stars around the smallest nodes are left (large-star and small-star steps).  The number of
    rows never grows, and a node with very many links is only ever a key of partial minima and joins.
    """
    ends = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    before = None
    while True:
        state = ends.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first()
        if state == before or not state[0]:
            return ends.select("node", F.col("to").alias("component"))
        before = state
        both = ends.union(ends.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("m").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("m"))
        small = large.join(least, "node").where("to != m").select(F.col("to").alias("node"), F.col("m").alias("to"))
        ends = stored(small.union(least).distinct(), "links")
