"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of the edges ``(a, b)``.

    Each round merges every node into the neighbour (or itself) that a hash
    puts first and keeps the edges between merged nodes, so that the graph
    shrinks by a steady factor whatever its shape. Returns node, component_id.
    """
    labels: DataFrame | None = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id"))).alias("n")
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id"))
        into = both.groupBy("a").agg(first).select(F.col("a").alias("node"), F.least(F.col("n"), own)["id"].alias("into")).checkpoint()
        if labels is None:
            labels = into.withColumnRenamed("into", "label")
        else:
            labels = labels.join(into.withColumnRenamed("node", "label"), "label", "left").select("node", F.coalesce("into", "label").alias("label")).checkpoint()
        ends = edges.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a").join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
        edges = ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
        if edges.isEmpty():
            smallest = labels.groupBy("label").agg(F.min("node").alias("component_id"))
            return labels.join(smallest, "label").select("node", "component_id")
