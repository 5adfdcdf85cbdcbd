"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    ``edges`` has integer columns ``a`` and ``b``; direction, repeats and loops don't matter. Each
    round joins every node to the smallest node around it, which keeps components whole and ends
    with one star per component after about log2(longest path) rounds. Rounds are stored in the
    checkpoint folder, so a lost executor costs one round at most. Minima are combined before they
    are shuffled and joined back on the node, so that Spark can split a node with very many edges.
    """
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = materialize(edges, "edges")
    while not _is_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = materialize(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .where("a <> b").distinct(), "large-stars")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "small-stars")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(roots.select("node", F.col("node").alias("component"))))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every larger end occurs once and never as a smaller end."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("as_a")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("as_a")))).alias("e"))
    broken = (ends.groupBy("e.node").agg(F.sum("e.as_a").alias("n"), F.min("e.as_a").alias("low"))
              .where("n > 1 OR (n = 1 AND low = 0)"))
    return broken.isEmpty()
