"""Connected components of large edge lists by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.session import Scratch


def connected(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """`node` and `root` for every node of the undirected edges (a, b); nodes are connected if their roots are equal.

    In each round every node moves to its neighbour of the smallest rank, or
    stays if it has none smaller. Ranks are hashes, so the edges left shrink
    by a fixed share per round on paths and stars alike. Each round is written
    and read back, which keeps plans short and lets lost tasks run again.
    """
    rank = lambda c, n: F.struct(F.xxhash64(F.lit(n), c).alias("rank"), F.col(c).alias("to"))
    moves, n = [], 0
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b", n)).alias("next"))
        least = least.select("node", F.least("next", rank("node", n))["to"].alias("to"))
        moves.append(scratch.materialize(least))
        moved = edges.join(moves[-1].toDF("a", "x"), "a").join(moves[-1].toDF("b", "y"), "b")
        edges = scratch.materialize(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        n += 1
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    roots = roots.select("node", F.col("to").alias("root"))
    while moves:
        step = moves.pop()
        roots = scratch.materialize(step.join(roots.toDF("to", "root"), "to", "left").select("node", F.coalesce("root", "to").alias("root")))
    return roots
