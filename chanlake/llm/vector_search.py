"""Nearest neighbours by inner product, with one vantage-point tree per shard of vectors.

Vectors get one more coordinate that gives all the same length.  Then the largest inner
product with a query is the smallest distance to it, and distances obey the triangle
inequality.  A tree node splits its vectors by their distance to one of them.  The far side
is skipped if nothing there can be nearer than what is already found.  A factor over 1
skips sooner, and may miss neighbours; factor 1 is exact.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm import common

NEIGHBOURS = 20
FACTOR = 1.0
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
QUERIES_AT_ONCE = 512
LEAF_ROWS = 256
LANES = 4  # tasks that share the queries to a shard


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null or zero, all components finite."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good) & F.exists(vector, lambda x: x != 0), F.lit(False))


class VantageTree:
    """A vantage-point tree over the distinct vectors of one shard.

    Equal vectors are one point with its smallest ids: one more than are asked for, since a
    query may be among them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int = 0) -> None:
        order = np.argsort(ids, kind="stable")
        points, of = np.unique(vectors[order] + 0.0, axis=0, return_inverse=True)
        of = of.ravel()
        by_point = np.argsort(of, kind="stable")  # ids stay in order within a point
        starts = np.searchsorted(of[by_point], np.arange(len(points)))
        rank = np.arange(len(of)) - starts[of[by_point]]
        keep = rank <= k
        self.owner, self.ids = of[by_point][keep], ids[order][by_point][keep]
        self.first = np.searchsorted(self.owner, np.arange(len(points) + 1))
        square = np.einsum("ij,ij->i", points, points)
        self.top = float(square.max())
        self.points = points
        self.raised = np.concatenate([points, np.sqrt(np.maximum(self.top - square, 0))[:, None]], axis=1)
        self.nodes: list[tuple] = []  # (vantage vector, radius, inner, outer) or (points,)
        self._build(np.arange(len(points)), np.random.default_rng(seed))

    def _build(self, members: np.ndarray, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        if len(members) > LEAF_ROWS:
            vantage = self.raised[rng.choice(members)]
            distance = np.linalg.norm(self.raised[members] - vantage, axis=1)
            radius = float(np.median(distance))
            inner = distance < radius
            if inner.any():
                self.nodes[at] = (vantage, radius, self._build(members[inner], rng), self._build(members[~inner], rng))
                return at
        self.nodes[at] = (members,)
        return at

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, ...]:
        """Columns (query position, id, inner product) with each query's ``k`` nearest.

        All queries walk the tree together; each visits the side first on which it lies.
        """
        n = len(queries)
        best = np.full((n, k + 1), -np.inf)  # one more than asked for: a query may find itself
        square = np.einsum("ij,ij->i", queries, queries)
        slack = 1e-9 * (1 + np.sqrt(square * self.top))  # rounding of the blocked products
        found_q, found_p = [], []

        def reach(rows: np.ndarray) -> np.ndarray:
            """The distance within which a nearer point would have to lie."""
            worst = best[rows].min(axis=1) - slack[rows]
            return np.sqrt(np.maximum(square[rows] + self.top - 2 * worst, 0))

        def visit(node: int, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if len(self.nodes[node]) == 1:
                members = self.nodes[node][0]
                score = queries[rows] @ self.points[members].T
                q, p = np.nonzero(score >= (best[rows].min(axis=1) - slack[rows])[:, None])
                found_q.append(rows[q])
                found_p.append(members[p])
                both = np.concatenate([best[rows], score], axis=1)
                best[rows] = np.partition(both, both.shape[1] - (k + 1), axis=1)[:, -(k + 1):]
                return
            vantage, radius, inner, outer = self.nodes[node]
            flat = square[rows] + vantage @ vantage - 2 * (queries[rows] @ vantage[:-1])
            distance = np.sqrt(np.maximum(flat, 0))
            inside = distance < radius
            visit(inner, rows[inside])
            visit(outer, rows[~inside])
            gap = np.abs(distance - radius) * factor
            near = gap <= reach(rows)
            visit(outer, rows[inside & near])
            visit(inner, rows[~inside & near])

        visit(0, np.arange(n))
        q, p = np.concatenate(found_q), np.concatenate(found_p)
        score = np.einsum("ij,ij->i", queries[q], self.points[p])  # the same for equal vectors
        keep = score >= (best.min(axis=1) - slack)[q]
        q, p, score = q[keep], p[keep], score[keep]
        sizes = self.first[p + 1] - self.first[p]
        at = np.repeat(self.first[p] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        q, score, ids = np.repeat(q, sizes), np.repeat(score, sizes), self.ids[at]
        other = ids != query_ids[q]
        q, score, ids = q[other], score[other], ids[other]
        order = np.lexsort((ids, -score, q))
        q, score, ids = q[order], score[order], ids[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        return q[keep], ids[keep], score[keep]


def _packed(rows: DataFrame, group: list[str]) -> DataFrame:
    """One row per group of bounded size: its ids and vectors as one binary value.

    Of the rows with one id, that with the smallest vector stays, compared component by component.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], ids))
            order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
            ids, vectors = ids[order], vectors[order]
        out = io.BytesIO()
        np.savez(out, ids=ids, vectors=vectors)
        yield pa.RecordBatch.from_arrays([*[table[g].combine_chunks()[:1] for g in group], pa.array([out.getvalue()], pa.binary())], [*group, "packed"])

    return rows.groupBy(*group).applyInArrow(pack, ", ".join(f"{g} int" for g in group) + ", packed binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = FACTOR,
            shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (array of numbers).  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller id.  A query never finds rows
    with its own id, nor vectors of another length.  Unusable vectors and rows with a null
    id take no part.  Repeated rows count once; if an id has several vectors of one length,
    only the smallest counts.

    Vectors are dealt over shards of about ``shard_rows``, queries over blocks.  A task builds
    the tree of a shard and lets blocks of queries pass by it, so memory is bounded.
    """
    def dealt(df: DataFrame, rows: int, name: str) -> DataFrame:
        good = common.settle(df.where(usable(F.col("vector")) & F.col("id").isNotNull()).select("id", F.col("vector").cast("array<double>").alias("vector")), name)
        parts = -(-good.count() // rows) or 1
        return good.select("id", "vector", F.size("vector").alias("dim"),
                           F.pmod(F.xxhash64("id", F.lit(name)), F.lit(parts)).cast("int").alias("part"))

    shards = common.settle(_packed(dealt(vectors, shard_rows, "search-vectors"), ["dim", "part"]), "search-shards")
    blocks = common.settle(_packed(dealt(queries, BLOCK_QUERIES, "search-queries"), ["dim", "part"]), "search-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for block, packed in zip(batch["block"], batch["packed"]):
                data = np.load(io.BytesIO(packed.as_py()))
                ids, rows = data["ids"], data["vectors"]
                if block.as_py() < 0:
                    tree = VantageTree(ids, rows, k)
                    continue
                for at in range(0, len(ids), QUERIES_AT_ONCE):
                    some = ids[at : at + QUERIES_AT_ONCE]
                    q, found, score = tree.search(some, rows[at : at + QUERIES_AT_ONCE], k, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(some[q]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    # A shard goes to LANES tasks, each with a part of the blocks: first the shard, then its
    # blocks.  Only queries are repeated, once per shard.
    asked = (blocks.select("dim", F.col("part").alias("block"), "packed").join(shards.select("dim", "part"), "dim")
                   .select("dim", "part", (F.col("block") % LANES).alias("lane"), "block", "packed"))
    trees = shards.select("dim", "part", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"), F.lit(-1).alias("block"), "packed")
    dealt_out = trees.union(asked).repartition("dim", "part", "lane").sortWithinPartitions("dim", "part", "lane", "block")
    found = dealt_out.select("block", "packed").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all others."""
    rows = common.read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("id % 20 = 0"))
