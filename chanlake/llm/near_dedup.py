"""Find near copies of documents with circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct word shingles.  One permutation scatters shingles
over a circle of positions.  A second one, turned by one place for each coordinate, gives
all coordinates of the signature.  Documents that agree in a band of coordinates become
candidates, and a link counts only if the full shingle sets overlap enough.

Copies with equal sets are represented by one of them.  Candidates of a band are not paired
with each other.  Each document is compared with one pivot, which links most of a group.
Only where a band still holds several groups, documents of different groups are compared if
they have one of their rarest shingles in common, as any linked pair must.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm import common
from chanlake.operators.components import connected_components
from chanlake.operators.joins import broadcast_if_small

WORDS = 5
PERCENT = 80
# 40 bands of 6 coordinates miss a pair at similarity 0.8 five times in a million.
BANDS, ROWS = 40, 6
CIRCLE_BITS = 20
MOST_PAIRS_SENT = 500_000  # up to so many pairs of ids are broadcast
_SEED = 7
_ODD = np.random.default_rng(_SEED).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; distinct numbers stay distinct."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of ``words`` words.

    ASCII letters count as lower case.  A shorter text is one run; a text without words
    has none.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    runs = np.full(len(parts) - size + 1, size, np.uint64)
    for i in range(size):
        runs += hashes[i : len(parts) - size + 1 + i] * _ODD[i]
    return np.unique(_mixed(runs))


@cache
def _circle() -> np.ndarray:
    """Row p holds the second permutation at p, p + 1, ... around the circle."""
    order = np.random.default_rng(_SEED).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: BANDS * ROWS - 1]]), BANDS * ROWS)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature of a non-empty set."""
    places = (shingles >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    signature = np.min([_circle()[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)], axis=0)
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    return _mixed((rows * _ODD[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _ODD[ROWS])


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: key, size of its set, a 128-bit print of the set and its band keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bands = [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_keys(found).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["key", "n", "print", "bands"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"key {kind}, n long, print binary, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: key and its whole shingle set."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found, pa.binary())], ["key", "found"])

    return docs.mapInArrow(sets, f"key {docs.schema['key'].dataType.simpleString()}, found binary")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Per document the shingles of which it must share one with any other one it is linked to.

    ``sets`` has key and found.  Returns key, n, shingle and place, the shingle's place in the
    set, counted from 1, when those that the fewest sets have come first.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, found in zip(batch["key"], batch["found"]):
                values = np.frombuffer(found.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(key, len(values)), pa.array(values)], ["key", "shingle"])

    rows = sets.mapInArrow(shingles, f"key {sets.schema['key'].dataType.simpleString()}, shingle long")
    counts = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    # Shingles of one set only come before all others; they are counted and need no row.
    each = Window.partitionBy("key")
    place = F.col("n") - F.count("*").over(each) + F.row_number().over(each.orderBy("sets", "shingle"))
    sizes = sets.select("key", (F.octet_length("found") / 8).cast("long").alias("n"))
    return (rows.join(counts, "shingle").join(sizes, "key").select("key", "n", "shingle", place.alias("place"))
                .where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")))


def _across_groups(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``rare`` whose shingle several groups have, with ``group`` and ``top``, the largest of these."""
    rows = _with_group(rare, groups, "key")
    by_group = rows.groupBy("shingle", "group").agg(F.count("*").alias("rows"))
    largest = (by_group.groupBy("shingle").agg(F.max_by("group", F.struct("rows", "group")).alias("top"), F.count("*").alias("groups"))
                       .where("groups > 1").select("shingle", "top"))
    return common.settle(common.join_hot(rows, largest, ["shingle"], "key", "inner"), "near-rare")


def _leading_pairs(rows: DataFrame) -> DataFrame:
    """Pair each document outside the largest groups with the first one that shares most rare shingles."""
    others = rows.where("group <> top").select("shingle", "key")
    leaders = others.groupBy("shingle").agg(F.min("key").alias("leader"))
    met = common.join_hot(others, leaders, ["shingle"], "key", "inner").where("key <> leader")
    return (met.groupBy("key", "leader").agg(F.count("*").alias("shared"))
               .groupBy("key").agg(F.max_by("leader", F.struct("shared", "leader")).alias("a")).select("a", F.col("key").alias("b")))


def _remaining_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different groups with a rare shingle in common.

    A shingle's largest group is never paired with itself, only the documents of other groups
    with all.
    """
    others = rows.where("group <> top").select("shingle", *[F.col(c).alias(f"o_{c}") for c in ("key", "n", "group", "place")])
    # The overlap is at most what follows the shared shingle in either set.
    most = F.least(F.col("n") - F.col("place"), F.col("o_n") - F.col("o_place")) + 1
    enough = (100 + percent) * most >= percent * (F.col("n") + F.col("o_n"))
    once = (F.col("group") == F.col("top")) | (F.col("key") < F.col("o_key"))
    return (common.join_hot(rows, others, ["shingle"], "key", "inner").where((F.col("group") != F.col("o_group")) & once & enough)
                  .select(F.col("o_key").alias("a"), F.col("key").alias("b")).distinct())


def _with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the group of the document in column ``key``, which may be alone in it."""
    named = groups.select(F.col("node").alias(key), F.col("component").alias("group"))
    return rows.join(named, key, "left").withColumn("group", F.coalesce("group", key))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap by at least ``percent`` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common_n = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common_n >= percent * (len(both) - common_n))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = broadcast_if_small(common.settle(pairs, "near-pairs"), MOST_PAIRS_SENT)
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("key"))
    # Only sets of a pair are shuffled, however many others there are.
    of = lambda end: F.max(F.when(F.col("key") == F.col(end), F.col("found")))
    both = sets.join(ends, "key").groupBy("a", "b").agg(of("a").alias("x"), of("b").alias("y"))
    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(compare, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """Per document: key, n_shingles, component (smallest key reachable over links) and kept.

    Documents are linked if their sets of ``words``-word shingles have ``percent`` of
    their union in common.  Null and blank texts have empty sets and no links.  Rows with
    the same key count as one document; rows with a null key have no links and are kept.
    """
    return common.settle_result(docs.sparkSession, "near-result", lambda: _near_copies(docs, key, text, words, percent))


def _near_copies(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    common.small_batches(docs.sparkSession)
    texts = docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text"))
    sketches = common.settle(_sketches(texts, words), "near-sketches")
    filled = sketches.where("key is not null and print is not null")

    # Documents with equal sets form a class, named by its smallest key.
    copies = common.settle(filled.groupBy("print").agg(F.min("key").alias("class"), F.count("*").alias("c"))
                                 .where("c > 1").drop("c"), "near-copies")
    member = common.join_hot(sketches.select("key", "n", "print"), copies, ["print"], "key").select(
        "key", "n", F.coalesce("class", "key").alias("class"))
    member = common.settle(member, "near-members")
    later = member.where("key <> class").select("key")
    banded = (filled.join(later, "key", "left_anti")
                    .select(F.col("key").alias("node"), F.explode("bands").alias("band")))

    crowded = common.settle(
        banded.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("size")).where("size > 1").drop("size"),
        "near-bands")
    found = common.settle(common.join_hot(banded, crowded, ["band"], "node", "inner"), "near-candidates")
    nodes = common.settle(found.select("node").distinct(), "near-nodes")
    # Sets of a few other documents may be there too; no pair asks for them.
    sets = common.settle(_sets(common.likely_keys(texts, "key", nodes), words), "near-sets")

    pairs = (found.where("node <> pivot").groupBy(F.col("node").alias("b")).agg(F.min("pivot").alias("a")).select("a", "b"))
    links = common.settle(_linked(pairs, sets, percent), "near-links")
    groups = common.settle(connected_components(links), "near-groups")

    placed = _with_group(found, groups, "node")
    apart = placed.groupBy("band").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").select("band")
    still = common.join_hot(placed, apart, ["band"], "node", "inner").select(F.col("node").alias("key")).distinct()
    apart_sets = sets.join(still, "key", "left_semi").groupBy("key").agg(F.max("found").alias("found"))
    rare = common.settle(rarest_shingles(apart_sets, percent), "near-rarest")
    for find_pairs in (_leading_pairs, partial(_remaining_pairs, percent=percent)):
        more = _linked(find_pairs(_across_groups(rare, groups)), sets, percent)
        links = links.union(common.settle(more, "near-links"))
        groups = common.settle(connected_components(links), "near-groups")

    named = groups.select(F.col("node").alias("class"), "component")
    return (common.join_hot(member, named, ["class"], "key")
                  .select("key", F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("component"))
                  .withColumn("kept", F.coalesce(F.col("key") == F.col("component"), F.lit(True))))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents without near copies of a kept one, columns unchanged.

    ``options`` are those of :func:`near_copies`.
    """
    dropped = near_copies(docs, key, **options).where("not kept").select("key").distinct()
    return common.without_keys(docs, key, dropped)


def drop_repeated_rows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of those with equal key and equal text, columns unchanged.

    Rows with a null key all stay.
    """
    named = docs.where(docs[key].isNotNull())
    if named.groupBy(key).count().where(F.col("count") > 1).isEmpty():
        return docs
    return common.settle(named.dropDuplicates([key, text]).union(docs.where(docs[key].isNull())), "near-rows")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies over all documents, by shingles of four words."""
    docs = common.read(spark, tables_dir, "documents").select("doc_id", "text")
    return near_copies(docs, words=4).select(
        F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
