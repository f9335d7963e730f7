"""Merkle manifest of a dataset: one root hash for all records, and a short proof for each.

The records of a group are the leaves of a tree in which every eight nodes have one parent;
the group roots, in order, form a last tree.  Builders each take an aligned segment of leaves
and append every node to the segment's log when it is complete, so children come before
parents.  A node's place in such a log follows from the sizes of the subtrees before it.
Proofs find siblings at these places, without any index.  Segment roots are the leaves of
the next tier, so a tree of any size takes few tiers and no task more than one segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm import common

FAN, HEIGHT = 8, 4
SEGMENT = FAN**HEIGHT
TAMPERED = 3  # every third document stands for one that was altered after the manifest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PATH = "array<struct<before:string,after:string>>"


def record_hash(values: Sequence[Column]) -> Column:
    """The SHA-256 of a record in hex.  Each value goes in with its length; nulls differ from empty texts."""
    sized = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(v, F.lit("-")) for v in sized]), 256)


def tree_height(leaves: int) -> int:
    """Levels above the leaves, at most those of a segment; a lone leaf is its own root."""
    return next(h for h in range(HEIGHT + 1) if FAN**h >= leaves or h == HEIGHT)


def append_log(leaves: Sequence[bytes], height: int) -> list[bytes]:
    """All nodes over the leaves in the order in which they are complete, as hex digests."""
    log: list[bytes] = []
    open_runs: list[list[bytes]] = [[] for _ in range(height)]

    def append(level: int, node: bytes) -> None:
        log.append(node)
        if level < height:
            open_runs[level].append(node)
            if len(open_runs[level]) == FAN:
                close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        append(level + 1, sha256(b"".join(run)).hexdigest().encode())

    for leaf in leaves:
        append(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def log_place(level: int, at: int, leaves: int, height: int) -> int:
    """Where the log holds node ``at`` (from 0) of a level: behind all nodes complete before it."""
    start, end = at * FAN**level, min((at + 1) * FAN**level, leaves)
    below = sum(-(-end // FAN**h) for h in range(level + 1))
    return below + sum(start // FAN**h for h in range(level + 1, height + 1)) - 1


def siblings(log: Sequence[str], leaf: int, leaves: int, height: int) -> list[tuple[str, str]]:
    """Per level from the leaf upward: the hashes before and after the path's node in its run."""
    path = []
    for level in range(height):
        at, width = leaf // FAN**level, -(-leaves // FAN**level)
        first = at - at % FAN
        run = [log[log_place(level, i, leaves, height)] for i in range(first, min(first + FAN, width))]
        path.append(("".join(run[: at - first]), "".join(run[at - first + 1 :])))
    return path


def _logs(items: DataFrame) -> DataFrame:
    """Build the segments of a tier: tree, segment, total (items of the tree) and its log."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for (tree, segment, total), some in groupby(rows, lambda r: r[:3]):
            height = HEIGHT if total > SEGMENT else tree_height(total)
            log = append_log([digest.encode() for *_, digest in some], height)
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (tree, segment, total, b"".join(log).decode())],
                                             ["tree", "segment", "total", "log"])

    segment = F.floor(F.col("i") / SEGMENT).alias("segment")
    rows = items.select("tree", segment, "total", "i", "digest").repartition("tree", "segment")
    return common.settle(rows.sortWithinPartitions("tree", "segment", "i").drop("i")
                             .mapInArrow(build, "tree string, segment long, total long, log string"), "manifest-log")


def _tiers(items: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The logs of all tiers from the leaves upward, and one (tree, digest) row per tree."""
    most = items.agg(F.max("total")).first()[0] or 0
    tiers = []
    while True:
        tiers.append(_logs(items))
        items = tiers[-1].select("tree", F.col("segment").alias("i"), F.ceil(F.col("total") / SEGMENT).alias("total"),
                                 F.substring("log", -64, 64).alias("digest"))
        most = -(-most // SEGMENT)
        if most <= 1:
            return tiers, items.select("tree", "digest")


def _with_paths(items: DataFrame, logs: DataFrame, above: DataFrame) -> DataFrame:
    """``items`` with ``path``, their siblings up to the root, and ``subroot``.

    ``above`` has tree, i, path and subroot of each segment's root.
    """
    def extract(rows: pa.Table, log: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({}, schema=pa.schema([]))
        nodes, total, upper, subroot = (log[c][0].as_py() for c in ("log", "total", "path", "subroot"))
        segment = rows["segment"][0].as_py()
        leaves = min(SEGMENT, total - segment * SEGMENT)
        height = HEIGHT if total > SEGMENT else tree_height(total)
        nodes = [nodes[i : i + 64] for i in range(0, len(nodes), 64)]
        upper = [(step["before"], step["after"]) for step in upper]
        paths = [siblings(nodes, i % SEGMENT, leaves, height) + upper for i in rows["i"].to_pylist()]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return rows.drop_columns("segment").append_column("path", pa.array(paths, kind)).append_column("subroot", pa.array([subroot] * len(rows)))

    placed = items.withColumn("segment", F.floor(F.col("i") / SEGMENT))
    logs = logs.join(above.withColumnRenamed("i", "segment"), ["tree", "segment"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema) + f", path {_PATH}, subroot string"
    return (placed.groupBy("tree", "segment").cogroup(logs.groupBy("tree", "segment")).applyInArrow(extract, schema))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 by key, digest and seq, in ranges of bounded size."""
    ranged = common.settle(leaves.repartitionByRange("tree", "key", "digest", "seq").withColumn("part", F.spark_partition_id()), "manifest-order")
    of_tree = Window.partitionBy("tree")  # one row per range
    sizes = (ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
                   .select("tree", "part", (F.sum("n").over(of_tree.orderBy("part")) - F.col("n")).alias("before"),
                           F.sum("n").over(of_tree).alias("total")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "digest", "seq"))
    return ranged.withColumn("place", place).join(sizes, ["tree", "part"]).select(
        "tree", (F.col("before") + F.col("place") - 1).alias("i"), "total", "digest", "row")


def prove_records(rows: DataFrame, digest: str, key: str, group: str) -> DataFrame:
    """Build the manifest over hex digests and prove every record.

    Returns ``row`` (all columns of ``rows``), subroot (of its group), root and path: per level
    the hashes ``before`` and ``after`` the record's branch, from its leaf to the root.
    Groups go by value, null first; records in a group by key, null first.  Records with the
    same key go by digest, and equal ones are leaves of their own.  An empty table gives no row.
    """
    tree = F.coalesce(F.concat(F.lit("g"), rows[group].cast("string")), F.lit(""))  # keeps the order of groups
    leaves = common.settle(rows.select(tree.alias("tree"), rows[key].alias("key"), rows[digest].alias("digest"),
                                       F.monotonically_increasing_id().alias("seq"),
                                       F.struct(*[rows[c] for c in rows.columns]).alias("row")), "manifest-leaves")
    items = common.settle(_numbered(leaves), "manifest-items")
    tiers, subroots = _tiers(items)
    everything = Window.partitionBy(F.lit(0))  # one row per group
    groups = common.settle(subroots.select(F.lit("").alias("tree"), (F.row_number().over(everything.orderBy("tree")) - 1).cast("long").alias("i"),
                                           F.count("*").over(everything).alias("total"), "digest", F.col("tree").alias("group")), "manifest-groups")
    top_tiers, roots = _tiers(groups)
    root = (roots.first() or (None, None))[1]

    def descend(items: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
        for level in range(len(tiers) - 1, 0, -1):
            inner = tiers[level - 1].select("tree", F.col("segment").alias("i"))
            above = _with_paths(inner, tiers[level], above)
        return _with_paths(items, tiers[0], above)

    start = roots.select("tree", F.lit(0).cast("long").alias("i"), F.array().cast(_PATH).alias("path"), F.lit("").alias("subroot"))
    proved_groups = descend(groups.select("tree", "i", "digest", "group"), top_tiers, start)
    start = common.settle(proved_groups.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("i"), "path",
                                               F.col("digest").alias("subroot")), "manifest-paths")
    return descend(items.select("tree", "i", "row"), tiers, start).select("row", "subroot", F.lit(root).alias("root"), "path")


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a record's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_hash(path: Column) -> Column:
    """The SHA-256 of all siblings of a path, from the leaf upward."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove all documents, of which every third (by a hash of its id) has lost its capitals since.

    The altered text's own leaf and the original siblings give ``folded_root``; it equals the
    root only if the record is what the manifest was built from.
    """
    docs = common.read(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    lower = F.translate("text", _UPPER, _LOWER)
    fields = lambda text: [text if f == "text" else F.col(f) for f in FIELDS]
    found = F.when(altered & (F.col("text") != lower), record_hash(fields(lower)))
    rows = docs.select("doc_id", "lang", record_hash(fields(F.col("text"))).alias("leaf"), found.alias("altered"))
    proved = prove_records(rows, "leaf", "doc_id", "lang")
    folded = fold_path(F.coalesce("row.altered", "row.leaf"), F.col("path"))
    return (proved.select("row.doc_id", "row.leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
                  .withColumn("verified", F.col("folded_root") == F.col("root")))
