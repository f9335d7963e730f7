"""Join texts whose sets of word n-grams overlap, with exact set relations instead of all pairs.

The n-grams of a set are ordered from rare to common.  Two sets can only be similar if they
share one of their first few, so only these are indexed.  A list of the index holds the sets
with one n-gram, with its position in each.  What stands before the first shared n-gram is
missing from the other set, so if it comes late in both, they can't be similar: the late
blocks of a list are never compared with each other.

The first order uses counts of fixed size, which tell little about many texts.  The few sets that
it leaves in lists with other groups get a second index by exact counts.  There each is first
compared with the set that leads its lists, which joins most edited copies of a text.

A set with a highly similar one, its model, is not compared anew.  The two differ in few
n-grams, and the overlap of the set with any other follows from its model's overlap and
these differences.  Sets that are already connected aren't compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm import common
from chanlake.llm.near_dedup import rarest_shingles, shingle_set
from chanlake.operators.components import connected_components
from chanlake.operators.joins import broadcast_if_small

WORDS = 5
PERCENT = 80
COUNTER_BITS, SLICE_BITS = 24, 18  # n-grams are counted by hash, in tables of fixed size
_SLICE = 1 << SLICE_BITS
SHARED = 4  # percent of a set by which its indexed part is longer, so that similar sets share as much of it
MOST_MET = 1000  # sets that one task compares with the same model
MOST_SENT = 500_000  # names of sets, or pairs of them, that are broadcast


def _print(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """Per document: key, n and print of its set.  Rows with a ``slice`` hold n-gram counts of a task."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind = np.zeros(1 << COUNTER_BITS, np.uint32), pa.null()
        names = ["key", "n", "print", "slice", "counts"]
        for batch in batches:
            sizes, prints, kind = [], [], batch["key"].type
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                places, times = np.unique(found >> np.uint64(64 - COUNTER_BITS), return_counts=True)
                counts[places] += times.astype(np.uint32)
                sizes.append(len(found))
                prints.append(_print(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                                              pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names)
        if kind != pa.null():
            parts = counts.reshape(-1, _SLICE)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(parts), kind), pa.nulls(len(parts), pa.int64()), pa.nulls(len(parts), pa.binary()),
                                              pa.array(range(len(parts)), pa.int32()), pa.array([zstandard.compress(p.tobytes(), 1) for p in parts])], names)

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(sketch, f"key {kind}, n long, print binary, slice int, counts binary")


def _levels(sketches: DataFrame) -> np.ndarray:
    """How common the n-grams with each hash are, on a logarithmic scale from 0 to 255."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums.setdefault(part, np.zeros(_SLICE, np.int64))
                sums[part] += np.frombuffer(zstandard.decompress(counts.as_py()), np.uint32)
        for part, counts in sums.items():
            level = np.minimum(6 * np.log2(counts + 1), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()])], ["slice", "level"])

    counted = sketches.where("slice is not null").select("slice", "counts").repartition("slice").mapInArrow(total, "slice int, level binary")
    levels = np.zeros((1 << COUNTER_BITS) // _SLICE * _SLICE, np.uint8).reshape(-1, _SLICE)
    for part, level in counted.collect():  # one row per slice, of fixed size
        levels[part] = np.frombuffer(level, np.uint8)
    return levels.ravel()


def prefix_size(n: int, percent: int) -> int:
    """So many of the first n-grams of a set must hold one of any similar set."""
    return n + (-percent * n // 100) + 1


def _index(texts: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """Index rows: shingle, set (its print), n and place, from 1, of the shingle in the set's order."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of equal sets in a task, one is indexed
        for batch in batches:
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                name = _print(found)
                if not len(found) or name in seen:
                    continue
                seen.add(name)
                first = found[np.argsort(levels[found >> np.uint64(64 - COUNTER_BITS)], kind="stable")[: prefix_size(len(found), percent) + SHARED * len(found) // 100]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.view(np.int64)), pa.repeat(pa.scalar(name, pa.binary()), len(first)), pa.array(np.full(len(first), len(found))),
                     pa.array(np.arange(1, len(first) + 1))], ["shingle", "set", "n", "place"])

    return texts.select("text").mapInArrow(index, "shingle long, set binary, n long, place long")


def _lists(index: DataFrame) -> DataFrame:
    """The index without sets that are alone in a list, with the set before in its list as model.

    Lists go by size, so a model is never larger.
    """
    order = Window.partitionBy("shingle").orderBy("n", "place", "set")
    before = {f"model_{c}": F.lag(c).over(order) for c in ("set", "n", "place")}
    # Equal sets of several tasks follow each other.
    return (index.withColumns(before | {"next": F.lead("set").over(order)}).where("model_set is not null or next is not null").drop("next")
                 .where("model_set is null or model_set <> set"))


def _often_listed(lists: DataFrame, percent: int) -> DataFrame:
    """The rows of sets that are in as many lists as any set with a similar one.

    Two similar sets share at least one indexed shingle, and ``SHARED`` percent of the smaller set more.
    """
    least = 1 + F.floor(SHARED * percent * F.col("n") / 10000)
    often = lists.groupBy("set", "n").agg(F.count("*").alias("lists")).where(F.col("lists") >= least).select("set")
    return lists.join(broadcast_if_small(common.settle(often, "join-often-sets"), MOST_SENT), "set", "left_semi")


def _may_fit(n: Column, other_n: Column, place: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets can be similar if these are the places of their first common shingle."""
    most = F.least(n - place, other_n - other_place) + 1  # what stands before is in one of them only
    return (100 + percent) * most >= percent * (n + other_n)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("base", "b")).alias("set"))


def _sets(texts: DataFrame, copies: DataFrame, asked: DataFrame, words: int) -> DataFrame:
    """The sets (set, found) named in ``asked``, with all shingles, from one text each; some others may be there.

    ``copies`` has print and least, the smallest key, of each set.  Names may be asked several times.
    """
    asked = common.settle(asked, "join-listed")
    keys = common.likely_keys(copies, "print", asked).join(broadcast_if_small(asked, MOST_SENT), F.col("print") == F.col("set"), "left_semi").select("least")
    texts = common.likely_keys(texts, "key", common.settle(keys, "join-needed"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(map(_print, found), pa.binary()), pa.array([f.tobytes() for f in found], pa.binary())], ["set", "found"])

    return common.settle(texts.select("text").mapInArrow(sets, "set binary, found binary"), "join-sets")


def _similar(common_n: int, a: int, b: int, percent: int) -> bool:
    return 100 * common_n >= percent * (a + b - common_n)


def _salted(pairs: DataFrame) -> DataFrame:
    """``pairs`` (base, b, ...) with a ``salt`` that splits the sets of a base that has very many."""
    pairs = common.settle(pairs, "join-pairs")
    hot = pairs.groupBy("base").agg(F.ceil(F.count("*") / MOST_MET).alias("salts")).where("salts > 1")
    return pairs.join(F.broadcast(hot), "base", "left").withColumn("salt", F.pmod(F.xxhash64("b"), F.coalesce("salts", F.lit(1)))).drop("salts")


def _meetings(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of salted pairs (base, salt, b): the base's own with a null ``b``, then that of each b."""
    # Sets are much larger than pairs, so these go to the sets.
    met = common.settle(pairs.select("base", "salt", F.explode(F.array("b", F.lit(None).cast("binary"))).alias("b")).distinct(), "join-met")
    return broadcast_if_small(met, MOST_SENT).join(sets, F.coalesce("b", "base") == F.col("set")).select("base", "salt", "b", "found")


def _models(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar ones of the salted pairs (base: model, b), with what b has ``more`` and ``less``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for base, b, found in zip(batch["base"].to_pylist(), batch["b"].to_pylist(), batch["found"]):
                found = np.frombuffer(found.as_py(), np.uint64)
                if b is None:
                    own = found
                    continue
                more = np.setdiff1d(found, own, assume_unique=True)
                if _similar(len(found) - len(more), len(own), len(found), percent):
                    rows.append((base, b, more.tobytes(), np.setdiff1d(own, found, assume_unique=True).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in range(4)], ["base", "b", "more", "less"])

    rows = _meetings(pairs, sets).repartition("base", "salt").sortWithinPartitions("base", "salt", "b")
    return rows.select("base", "b", "found").mapInArrow(compare, "base binary, b binary, more binary, less binary").dropDuplicates(["b"])


def _derived_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar ones of the pairs (a, b).

    The salted ``pairs`` have a's model as ``base``, and what a has ``more`` and ``less``.  Each base
    meets b once.  For all a with that model, the overlap with b follows.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for b, a, more, less, found in zip(*[batch[c] for c in ("b", "a", "more", "less", "found")]):
                if found.is_valid:
                    found = np.frombuffer(found.as_py(), np.uint64)
                    if b.is_valid:
                        other, overlap = found, len(np.intersect1d(own, found, assume_unique=True))
                    else:
                        own = found
                    continue
                more, less = (np.frombuffer(v.as_py(), np.uint64) for v in (more, less))
                common_n = overlap + len(np.intersect1d(more, other, assume_unique=True)) - len(np.intersect1d(less, other, assume_unique=True))
                if _similar(common_n, len(own) + len(more) - len(less), len(other), percent):
                    links.append((a.as_py(), b.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([v[i] for v in links], pa.binary()) for i in (0, 1)], ["a", "b"])

    rows = _meetings(pairs, sets).unionByName(pairs, allowMissingColumns=True)
    return (rows.repartition("base", "salt").sortWithinPartitions("base", "salt", "b", "a")
                .select("b", "a", "more", "less", "found").mapInArrow(derive, "a binary, b binary"))


def _across_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of lists with several groups, with ``group`` and ``top``, the largest group of the list."""
    named = groups.select(F.col("node").alias("set"), F.col("component").alias("group"))
    rows = lists.select("shingle", "set", "n", "place").join(broadcast_if_small(named, MOST_SENT), "set", "left").withColumn("group", F.coalesce("group", "set"))
    tops = (rows.groupBy("shingle", "group").agg(F.count("*").alias("rows"))
                .groupBy("shingle").agg(F.max_by("group", F.struct("rows", "group")).alias("top"), F.count("*").alias("groups"))
                .where("groups > 1").select("shingle", "top"))
    return common.join_hot(rows, tops, ["shingle"], "set", "inner")


def _counted_lists(sets: DataFrame, asked: DataFrame, percent: int) -> DataFrame:
    """New lists of the sets named in ``asked``, ordered by how many of these have each shingle.

    The counts by hash of all texts mix rare shingles with common ones, the more texts there are.
    With exact counts, what only one set has comes first, and parts sets that differ too much.
    """
    # Most rows are those of all shingles; a number takes less of them than the name of the set.
    names = broadcast_if_small(common.settle(asked.withColumn("key", F.monotonically_increasing_id()), "join-numbers"), MOST_SENT)
    sets = common.settle(sets.join(names, "set").select("key", "found").dropDuplicates(["key"]), "join-asked")
    return rarest_shingles(sets, percent).join(names, "key").drop("key")


def _leading_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pair each set (b) with the one (base) that leads most of its lists, if that is in another group.

    The set that has a list's shingle first has the least of its own, so it is the most like
    all others.  It joins most sets that edits have parted from each other.
    """
    leaders = rows.groupBy("shingle").agg(F.min(F.struct("place", "n", "set", "group")).alias("lead"))
    fits = _may_fit(*[F.col(c) for c in ("n", "lead.n", "place", "lead.place")], percent)
    met = common.join_hot(rows, leaders, ["shingle"], "set", "inner").where((F.col("group") != F.col("lead.group")) & fits)
    return (met.groupBy("set", F.col("lead.set").alias("base")).agg(F.count("*").alias("shared"))
               .groupBy("set").agg(F.max_by("base", F.struct("shared", "base")).alias("base")).select("base", F.col("set").alias("b")))


def _pairs_across(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar.

    Of each list, the block of sets that have the shingle early is joined with the others.
    The list's largest group is not joined with itself.
    """
    early = (100 + percent) * (F.col("place") - 1) <= (100 - percent) * F.col("n")
    rows = common.settle(_across_groups(lists, groups)
                         .withColumns({"early": early, "other": F.col("group") != F.col("top")}).drop("top"), "join-apart")

    def meet(left: Column, right: Column, left_early: Column) -> DataFrame:
        a = rows.where(left).select("shingle", *[F.col(c).alias(f"a_{c}") for c in ("set", "n", "place", "group")])
        b = rows.where(right)
        fits = _may_fit(F.col("n"), F.col("a_n"), F.col("place"), F.col("a_place"), percent)
        once = ~(F.col("other") & F.col("early") & left_early) | (F.col("a_set") < F.col("set"))
        least = F.col("a_set") < F.col("set")
        ends = [F.when(least, F.col(f"a_{c}")).otherwise(F.col(c)) for c in ("set", "n", "place")]
        ends += [F.when(least, F.col(c)).otherwise(F.col(f"a_{c}")) for c in ("set", "n", "place")]
        return (common.join_hot(b, a, ["shingle"], "set", "inner").where((F.col("a_group") != F.col("group")) & fits & once)
                      .select(*[e.alias(c) for e, c in zip(ends, ("a", "a_n", "a_place", "b", "b_n", "b_place"))]))

    early, other = F.col("early"), F.col("other")
    met = meet(other & early, F.lit(True), F.lit(True)).union(meet(other & ~early, ~other & early, F.lit(False)))
    # Up to their last common place the shingles in common are counted; behind it all may be.
    pairs = met.groupBy("a", "b", "a_n", "b_n").agg(F.count("*").alias("shared"), F.max("a_place").alias("i"), F.max("b_place").alias("j"))
    most = F.col("shared") + F.least(F.col("a_n") - F.col("i"), F.col("b_n") - F.col("j"))
    return pairs.where((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n"))).select("a", "b")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, component) after ``links`` between their sets, or new ones, have been added."""
    links = common.settle(links.toDF("a", "b"), "join-links")
    return common.settle(connected_components(groups.select("component", "node").union(links).toDF("a", "b")), "join-groups")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: key, n (size of its set) and component, the smallest key reachable by links.

    Two documents are linked if ``percent`` of the union of their sets is in both.  ASCII
    letters count as lower case.  A text of fewer words than ``words`` is one n-gram; null and
    blank texts have none, and no links.  Rows with a null key are left alone; rows that share a
    key keep the sets of each, and the component of each.
    """
    common.small_batches(docs.sparkSession)
    return common.settle_result(docs.sparkSession, "join-result", lambda: _similar_texts(docs, key, text, words, percent))


def _similar_texts(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    texts = docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text"))
    sketches = common.settle(_sketches(texts, words), "join-sketches")
    rows = sketches.where("slice is null").select("key", "n", "print")
    named = texts.where("key is not null")
    lists = common.settle(_lists(_index(named, _levels(sketches), words, percent)), "join-lists")
    lists = common.settle(_often_listed(lists, percent), "join-often")

    # A set's model is the one that comes before it in most lists.
    places = F.min(F.struct((F.col("place") + F.col("model_place")).alias("both"), "n", "model_n", "place", "model_place"))
    fits = _may_fit(*[F.col(f"at.{c}") for c in ("n", "model_n", "place", "model_place")], percent)
    chosen = (lists.where("model_set is not null").groupBy("set", "model_set").agg(F.count("*").alias("lists"), places.alias("at")).where(fits)
                   .groupBy("set").agg(F.max_by("model_set", F.struct("lists", "model_set")).alias("base")))
    chosen = _salted(chosen.select("base", F.col("set").alias("b")))
    copies = rows.where("key is not null and print is not null").groupBy("print").agg(F.min("key").alias("least"), F.count("*").alias("copies"))
    copies = common.settle(copies, "join-copies")
    models = common.settle(_models(chosen, _sets(named, copies, _ends(chosen), words), percent), "join-models")
    groups = common.settle(connected_components(models.select(F.col("base").alias("a"), "b")), "join-groups")

    apart = common.settle(_across_groups(lists, groups).select("set").distinct(), "join-still")
    bases = models.join(apart, F.col("b") == F.col("set"), "left_semi").select(F.col("base").alias("set"))
    sets = _sets(named, copies, apart.union(bases), words)
    lists = common.settle(_counted_lists(sets, apart, percent), "join-counted")
    led = _salted(_leading_pairs(_across_groups(lists, groups), percent))
    groups = _joined(groups, _models(led, sets, percent).select("base", "b"))

    pairs = _pairs_across(lists, groups, percent).join(models.withColumnRenamed("b", "a"), "a", "left")
    pairs = _salted(pairs.select(F.coalesce("base", "a").alias("base"), "b", "a", *[F.coalesce(c, F.lit(b"")).alias(c) for c in ("more", "less")]))
    groups = _joined(groups, _derived_links(pairs, sets, percent))

    # Name each group of sets by the smallest key of its documents.
    sets_of = copies.join(groups.withColumnRenamed("node", "print"), "print", "left").where("component is not null or copies > 1")
    sets_of = common.settle(sets_of.withColumn("component", F.coalesce("component", "print")), "join-named")
    names = sets_of.groupBy("component").agg(F.min("least").alias("name"))
    by_print = sets_of.join(names, "component").select("print", "name")
    return common.join_hot(rows, by_print, ["print"], "key").select(
        "key", "n", F.when(F.col("key").isNotNull(), F.coalesce("name", "key")).alias("component"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85% common four-word shingles."""
    docs = common.read(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_texts(docs, words=4, percent=85).select(
        F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
