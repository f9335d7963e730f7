"""Approximate aggregates with stated error bounds, and review sampling.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, well inside a 5% bound.
* Length quantiles use Spark's Greenwald-Khanna ``percentile_approx`` with
  accuracy 10,000, a rank error of at most n / 10,000.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), whose
  memory is bounded by the number of tracked items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_channel(stg: DataFrame) -> DataFrame:
    return stg.groupBy("channel_id").agg(
        F.approx_count_distinct("message_id", DISTINCT_RSD).cast("bigint")
        .alias("approx_messages"))


def approx_distinct_messages_by_day(stg: DataFrame) -> DataFrame:
    key = F.struct("channel_id", "message_id")
    return (stg.where(F.col("message_timestamp").isNotNull())
            .groupBy(F.to_date("message_timestamp").alias("day"))
            .agg(F.approx_count_distinct(key, DISTINCT_RSD).cast("bigint")
                 .alias("approx_messages")))


def approx_length_quantiles(fct: DataFrame) -> DataFrame:
    n = F.char_length("message_text")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (fct.where(F.col("channel_id").isNotNull() & F.col("message_text").isNotNull())
            .groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("texts"), q.alias("q"))
            .select("channel_id", "texts", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.05,
                  error: float = 0.0025) -> DataFrame:
    """Keys holding at least ``support`` of the rows, with estimated counts.

    Every key at or above the support is returned; keys below
    ``support - 2 * error`` are not; estimates are off by at most ``error * n``.
    """
    most_keys = int(1 / (support - 2 * error)) + 1
    tracked = max(1024, 2 ** int(8 / error).bit_length())
    top = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{key}`, {most_keys}, {tracked})").alias("top"))
    return (top.select("n", F.inline("top"))
            .where(F.col("count") >= (support - error) * F.col("n"))
            .select(F.col("item").alias(key), F.col("count").alias("est_rows")))


def review_sample(fct: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row with probability ``fraction``, by a hash of its key, so that
    repeated tasks choose the same rows."""
    draw = F.pmod(F.xxhash64("channel_id", "message_id", F.lit(seed)), F.lit(1_000_000))
    return fct.where(draw < round(fraction * 1_000_000))
