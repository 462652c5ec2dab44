"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.stage import stage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with m, the smallest of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (u, v) with the smallest node they reach.

    Returns (node, component) for every node that has an edge to another node.
    Each pass attaches larger neighbours to the smallest one (large star) and then
    smaller ones to their minimum (small star), until nothing changes. A node of
    high degree is aggregated map-side and its join is split by AQE, and every pass is
    written to the checkpoint folder, so lineage stays short.
    """
    edges = stage(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                  "component-edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        edges = stage(small.select("u", "m").union(small.where("v <> m").select("v", "m")).distinct()
                      .toDF("u", "v"), "component-edges")
