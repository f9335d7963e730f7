"""Connected components of a large undirected graph.

A graph of few edges is contracted: every node follows its neighbours downhill, in an order
that looks random, and the nodes that meet become one.  A round shuffles the edges once.

In a larger one, each round links every node to its smallest neighbour, first over all
neighbours, then over the smaller ones.  Edges turn into stars around the smallest node of each
component, in a number of rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import session

# A node may have very many neighbours; its smallest one is repeated and joined in parts.
SPREAD = 16
MOST_SENT = 250_000  # edges up to which the graph is contracted, with each node's next one broadcast
STEPS = 4  # so far a node goes downhill in a round; few ways are longer


def _nearest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """``edges`` with ``least``, the smallest ``other`` of the same ``node``."""
    least = edges.groupBy(node).agg(F.min(other).alias("least"))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    salt = F.pmod(F.xxhash64(other), F.lit(SPREAD)).cast("int")
    return edges.withColumn("salt", salt).join(least, [node, "salt"]).drop("salt")


def _contracted(edges: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes`` with ``component``, for few ``edges``."""
    # One table has the edges and, with equal ends, where each node has got to.
    rows = edges.select(F.lit(False).alias("named"), F.col("a").alias("node"), "a", "b").union(
        nodes.select(F.lit(True), "node", "node", "node"))
    left, turn = edges, 0
    while not left.isEmpty():
        turn += 1
        height = lambda c: F.struct(F.xxhash64(c), F.col(c))
        below = (left.union(left.select("b", "a")).where(height("b") < height("a"))
                     .groupBy(F.col("a").alias("at")).agg(F.min(height("b"))["b"].alias("next")))
        for end in ("a", "b"):
            for _ in range(STEPS):
                rows = rows.join(F.broadcast(below), F.col(end) == F.col("at"), "left").withColumn(end, F.coalesce("next", end)).drop("at", "next")
        rows = session.write_table(rows.where("named or a <> b"), f"{folder}/contracted-{turn}")
        left = rows.where("not named").select("a", "b")
    ends = rows.where("named").select("node", "a")
    least = ends.groupBy("a").agg(F.min("node").alias("component"))
    return ends.join(F.broadcast(least), "a", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node it reaches.

    Returns ``node`` and ``component``.  Loops and repeated edges do no harm.  Runs until
    nothing changes.  Each round's edges are written to the shared folder and read back:
    a checkpoint would keep the estimated sizes of all rounds' joins, multiplied.
    """
    folder = session.new_work_dir(edges.sparkSession, "components")

    def settled(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        kept = session.write_table(pairs.where("a < b"), f"{folder}/{name}")
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars, before = settled(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "round-0")
    if before[0] <= MOST_SENT:
        return _contracted(stars, nodes, folder)
    turn = 0
    while True:
        turn += 1
        both = stars.union(stars.select("b", "a"))
        wide = (_nearest(both, "a", "b").where("b > a")
                .select(F.least("a", "least").alias("a"), "b").distinct())
        near = _nearest(wide, "b", "a")
        stars, after = settled(near.select("least", "a").union(near.select("least", "b")).toDF("a", "b").distinct(), f"round-{turn}")
        if after == before:
            break
        before = after
    found = stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
