"""Shared pieces: word splitting, hash folds, settled tables and joins on hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.session import settle, settle_result, small_batches

# A word is a run of characters other than space, tab, line feeds and returns.
WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]+"
# Bits of one of Spark's bitmaps, and the least and most of them that make a filter of keys.
_BITMAP, _FEWEST, _MOST = 32768, 128, 4096


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for a key; null keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def join_hot(rows: DataFrame, facts: DataFrame, keys: list[str], by: str, how: str = "left",
             spread: int = 16) -> DataFrame:
    """Join rows with one fact row per key, although one key may hold a third of them.

    Each fact is repeated ``spread`` times, and the rows of a key are dealt over the
    repeats by a hash of column ``by``, so that no task receives a whole hot key.
    """
    salt = F.pmod(F.xxhash64(by), F.lit(spread)).cast("int")
    salted = facts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return rows.withColumn("_salt", salt).join(salted, [*keys, "_salt"], how).drop("_salt")


def likely_keys(rows: DataFrame, key: str, keys: DataFrame, hit: bool = True) -> DataFrame:
    """The rows whose ``key`` may be in the only column of ``keys``, found without a shuffle of rows.

    A bitmap of hashed keys goes to every task, with 16 bits for each key but 16 MB at most.  No row with
    one of the keys is missed, but a few others pass.  With ``hit`` false, all the other rows.
    ``keys`` is counted first, so it should be a written table.
    """
    bitmaps = min(max(16 * keys.count() // _BITMAP, _FEWEST), _MOST)
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(_BITMAP * bitmaps))
    bits = (keys.select(place(keys[keys.columns[0]]).alias("at"))
                .groupBy(F.floor(F.col("at") / _BITMAP).alias("_map")).agg(F.bitmap_construct_agg(F.col("at") % _BITMAP).alias("_bits")))
    placed = rows.withColumn("_at", place(rows[key])).withColumn("_map", F.floor(F.col("_at") / _BITMAP))
    at = F.col("_at") % _BITMAP
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (at % 8 + 1).cast("int"))) != 0, F.lit(False))
    return placed.join(F.broadcast(bits), "_map", "left").where(found if hit else ~found).select(*[F.col(f"`{c}`") for c in rows.columns])


def without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in the only column of ``keys``; only likely ones are shuffled."""
    keys = keys.toDF("_gone")
    likely = likely_keys(rows, key, keys)
    return likely_keys(rows, key, keys, hit=False).union(likely.join(keys, likely[key] == keys["_gone"], "left_anti"))
