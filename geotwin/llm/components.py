"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotwin.llm.storage import WorkTables


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """Columns ``node`` and ``label``, the smallest node reachable, for every node of ``links`` (columns ``a``, ``b``).

    Links move to the smallest neighbour of their ends (alternating large and
    small stars) until each node is tied to its label alone.  The number of
    rounds grows with the logarithm of the longest path, each round keeps at
    most as many links as before.  All links of one node meet in one join task,
    streamed and not gathered.  An empty table gives an empty result; links of a node with itself are ignored.
    """

    def stars(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both if large else both.filter("b < a")
        centre = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        if large:
            moved = both.filter("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = around.join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(centre.select("a", F.col("m").alias("b")))
        return moved.filter("a != b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = tables.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = tables.store(stars(stars(edges, large=True), large=False))
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return tables.store(labels.unionByName(labels.select(F.col("label").alias("node"), "label").distinct()))
