"""Deal records over weighted shards by rendezvous hashing.

Every shard draws a pseudo-random score for a record's key, and the record goes to the
highest score.  A new shard only takes the records whose score it beats, about
``1 / (n + 1)`` of them; no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import session
from chanlake.llm import common

SHARDS = 40
RECORD_OVERHEAD = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key.  Shard ``i`` receives ``weights[i] / sum(weights)`` of all keys.

    A shard of weight 0 receives none.  A null key is a key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative and not all zero")
    name = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("-"))
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 hash bits as a number strictly between 0 and 1.
            draw = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0**52)
            scores.append(F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"),
                                   F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_records(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS,
                  rows_per_part: int = 50_000) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0.

    Slots are numbered in parts: a shard's records are dealt over parts by a hash of
    the key, each part is numbered by itself and starts where the previous one ends.
    So no task sorts a whole shard.  Records with the same key
    share a shard and stand together, in any order.  Columns of ``docs`` named shard or slot are replaced.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs[key].alias("key"), shard_of(docs[key], weights).alias("shard"))
    parts = max(4, -(-docs.count() // (len(weights) * rows_per_part)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").count()
                  .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    numbered = rows.withColumn("place", place).join(starts, ["shard", "part"])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return numbered.select(*kept, "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` as Parquet with one folder ``shard=<n>`` per shard.

    ``options`` are those of :func:`shard_records`.
    """
    shard_records(docs, **options).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into 40 equal shards and report where each one lies.

    Returns doc_id, size (UTF-8 bytes of the text and 16 more), text_crc32 (0 for a
    null text), law (``key``), shard, slot and grown_shard, the shard with 41 of them.
    """
    path = session.new_work_dir(spark, "shards")
    docs = common.read(spark, tables_dir, "documents").select("doc_id", "text")
    write_shards(docs, path)
    stored = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), (1.0,) * (SHARDS + 1)).alias("grown_shard"))
