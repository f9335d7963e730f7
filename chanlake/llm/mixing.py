"""Mix sources to target weights by thresholds on a hash, without sorting documents.

Each document has a fixed hash.  A source's share is met by taking the documents whose
hash lies below the source's threshold.  Thresholds come from histograms of words by
source and hash bucket; only the bucket in which a budget ends is split further.  Since a
larger budget only raises the threshold, the documents of a smaller mix are always part
of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm import common

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Each level of histograms resolves so many more bits of the hash, from the top.
LEVEL_BITS, LEVELS, HASH_BITS = 11, 4, 44


def source_key(source: Column) -> Column:
    """A non-null key in code point order of the source, with the null source last."""
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("t"))


def hash_place(key: Column) -> Column:
    """A document's fixed place from 0 to 2**44 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mix")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Share the sum of all sizes among sources by weight.

    ``sizes`` has one row (``source``, ``source_size``) per source.  Weights are dealt to
    the sources in key order, repeating.  No target exceeds ``most`` times its source's
    size; what is above is shared by weight among the others, until none is above.
    The windows run over one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy("source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limits in the order of limit / weight.  The level is where the
    # sources before it, at their limits, and the others, by weight, make up the total.
    order = everything.orderBy("reach", "source")
    rows = (sizes.withColumn("weight", weight).withColumn("limit", limit)
                 .withColumn("reach", F.col("limit") / F.col("weight"))
                 .withColumn("full", F.sum("limit").over(order) - F.col("limit"))
                 .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
                 .withColumn("total", F.sum("source_size").over(everything))
                 .withColumn("level", (F.col("total") - F.col("full")) / F.col("open")))
    level = F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything)
    return rows.select("source", "source_size",
                       F.least("limit", F.col("weight") * level).alias("target"))


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how many whole copies to take, and the hash below which one more is taken.

    ``sized`` has ``source``, ``place`` and ``size`` per document.  Each level sums sizes
    by hash bucket and moves the threshold to the last bucket edge within the budget; the
    next level looks only into the bucket that follows.  The last bucket is taken whole
    if that comes closer to the budget.
    """
    size = F.greatest("source_size", F.lit(1))
    whole = F.floor(F.col("target") / size)
    state = targets.select("source", "source_size", "target", whole.alias("whole"), F.lit(0).cast("long").alias("cut"),
                           (F.col("target") - whole * F.col("source_size")).alias("left"))
    for level in range(1, LEVELS + 1):
        width = 1 << (HASH_BITS - LEVEL_BITS * level)
        parent = width << LEVEL_BITS
        inside = (sized.join(state, "source")
                       .where((F.col("place") >= F.col("cut")) & (F.col("place") < F.col("cut") + parent)
                              & (F.col("left") > 0)))
        buckets = (inside.groupBy("source", F.floor(F.col("place") / width).alias("bucket"))
                         .agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edges = buckets.withColumn("upto", upto).join(state.select("source", "left"), "source")
        fits = F.col("upto") <= F.col("left")
        if level == LEVELS:
            fits = F.col("upto") - F.col("words") / 2 <= F.col("left")
        taken = (edges.groupBy("source")
                      .agg(F.max(F.when(fits, F.col("upto"))).alias("taken"),
                           F.min(F.when(~fits, F.col("bucket"))).alias("next")))
        # Without a bucket beyond the budget, everything inside is taken.
        moved = F.coalesce(F.col("next") * width, F.when(F.col("taken").isNotNull(), F.col("cut") + parent), "cut")
        state = common.settle(
            state.join(taken, "source", "left")
                 .select("source", "source_size", "target", "whole", moved.cast("long").alias("cut"),
                         (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left")), "mix-level")
    return state.select("source", "source_size", "target", "whole", "cut")


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per document: ``row`` (all its columns), size, source_size, target and copies.

    ``size`` counts words; a null text has none.  ``copies`` is how often the mix takes
    the document, from 0 to ``most``.  Documents with the same key share one fate.  An
    empty table gives an empty plan.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       source_key(docs[source]).alias("source"), hash_place(docs[key]).alias("place"),
                       F.size(common.words(docs[text])).cast("long").alias("size"))
    sized = common.settle(rows.select("source", "place", "size"), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = common.settle(source_targets(sizes, weights, most), "mix-targets")
    cuts = source_thresholds(sized, targets)
    copies = F.col("whole") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)
    return (common.join_hot(rows, cuts, ["source"], "place", "inner")
                  .select("row", "size", "source_size", "target",
                          F.least(copies, F.lit(most)).cast("int").alias("copies")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed table: each document as often as the mix takes it, columns unchanged.

    ``options`` are those of :func:`plan_mix`.
    """
    taken = plan_mix(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1 to the size of the whole table.

    Returns doc_id, size, source_size, target and taken: words the mix takes of the
    document, repeats counted.
    """
    docs = common.read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))
