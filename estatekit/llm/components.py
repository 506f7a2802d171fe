"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatekit.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node with an edge; the component is its smallest node.

    ``edges`` has two long columns. Each step hangs a node's neighbours under the
    smallest of them, first the larger ones and then the smaller ones, until
    every component is a star. A node with very many neighbours costs no more
    than its edges: minima are combined before the shuffle.
    """
    a, b = edges.columns
    edges = stored(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
        if state == seen or not state.n:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.unionAll(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.unionAll(least.select("u", "m")).distinct(), "edges")
