"""Connected components of an edge table, with alternating star contractions on Spark.

Each pass links every node's neighbours to the smallest one of them. Minima are grouped with partial
aggregation and joined back, so a node with very many edges is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """(u, v, low): each edge with the smallest of u and its neighbours."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return edges.join(low, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node of its component, as (node, root).

    ``edges`` has columns u and v in any order. Nodes without an edge to another node do not appear.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u != v").distinct()
        small = _smallest(large)
        joined = small.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            small.select("u", F.col("low").alias("v"))
        )
        edges = stored(joined.where("u != v").distinct(), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
