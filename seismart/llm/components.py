"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """Link every neighbour listed under ``a`` to the smallest node around ``a``.

    The minimum is an aggregate joined back, so a node with very many links is
    combined before the shuffle and its join partition can be split.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node of ``links``; root is the smallest node reachable.

    ``links`` has two columns of one type; direction, repeats and self-links do
    not matter. Rows with a null are ignored. Alternates two rewrites until
    nothing changes: first every larger neighbour of a node is linked to the
    node's smallest neighbour, then every smaller one. Each round is stored in
    the shared folder, so a lost executor does not restart the whole chain.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = materialize(edges)
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        around = _star(large)
        small = around.select(F.col("b").alias("a"), F.col("m").alias("b")).union(around.select("a", F.col("m").alias("b")))
        edges = materialize(small.where("a > b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
