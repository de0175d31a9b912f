"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.storage import saved


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them and the node itself."""
    if larger_only:
        towards = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        towards = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select("b", "a"))
    least = towards.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    linked = towards.join(least, "node")
    if larger_only:
        moved = linked.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select("node", "least"))
    else:
        moved = linked.where("other > node").select("other", "least").toDF("a", "b")
    return moved.where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it is connected with.

    Returns (node, root) with a row for each node that is not its own root.  Each
    pass writes the contracted edges to the shared folder; the number of passes
    grows with the logarithm of the number of nodes.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        edges = saved(_stars(_stars(edges, larger_only=False), larger_only=True), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
