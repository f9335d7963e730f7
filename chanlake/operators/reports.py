"""Channel activity reports over the staging rows and the message fact.

All are single-pass aggregations with map-side partial aggregation; shares are
computed over already aggregated rows (a few per channel), so no step gathers
a channel's raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.media import ATTEMPTED_LABELS, FAILED_LABELS

WEEK_SECONDS = 604_800


def _lag_micros() -> F.Column:
    return F.unix_micros("loaded_at") - F.unix_micros("message_timestamp")


def daily_channel_activity(fct: DataFrame) -> DataFrame:
    return (fct.where(F.col("message_timestamp").isNotNull())
            .groupBy("channel_id", F.to_date("message_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("media_type").alias("media_messages"),
                 F.count_if(F.coalesce(F.col("is_post"), F.lit(False))).alias("posts")))


def _with_share(counts: DataFrame, group: str) -> DataFrame:
    total = F.sum("messages").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("messages") / total)


def hourly_posting_profile(fct: DataFrame) -> DataFrame:
    counts = (fct.where(F.col("channel_id").isNotNull() & F.col("message_timestamp").isNotNull())
              .groupBy("channel_id", F.hour("message_timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages")))
    return _with_share(counts, "channel_id")


def media_mix_by_channel(fct: DataFrame) -> DataFrame:
    counts = fct.groupBy("channel_id", "media_type").agg(F.count(F.lit(1)).alias("messages"))
    return _with_share(counts, "channel_id")


def download_failure_rates(fct: DataFrame) -> DataFrame:
    m = F.col("media_type")
    agg = (fct.where(F.col("channel_id").isNotNull())
           .groupBy("channel_id")
           .agg(F.count_if(m.isin(ATTEMPTED_LABELS)).alias("attempted"),
                F.count_if(m.isin(FAILED_LABELS)).alias("failed")))
    return (agg.where(F.col("attempted") > 0)
            .withColumn("failure_rate", F.col("failed") / F.col("attempted")))


def late_arrivals(stg: DataFrame) -> DataFrame:
    lag = _lag_micros()
    return (stg.where(F.col("message_timestamp").isNotNull())
            .groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag > WEEK_SECONDS * 1_000_000).alias("late_rows"),
                 F.max(F.floor(lag / F.lit(1_000_000.0))).cast("bigint")
                 .alias("max_lag_seconds")))


def channel_weekly_growth(fct: DataFrame) -> DataFrame:
    """Messages and media per channel and UTC week, their growth, and the channel's rank.

    A channel has a row for every week from its first one to the latest of all,
    with 0 for weeks without messages.  Growth is relative to the week before
    and NULL where that had none.  Ranks go by messages, then by channel id.
    """
    week = F.date_trunc("week", "message_timestamp").cast("date")
    counts = (fct.where(F.col("channel_id").isNotNull() & F.col("message_timestamp").isNotNull())
              .groupBy("channel_id", week.alias("week"))
              .agg(F.count(F.lit(1)).alias("messages"), F.count("media_type").alias("media_messages")))
    last = counts.agg(F.max("week").alias("last"))
    weeks = F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week")
    every = (counts.groupBy("channel_id").agg(F.min("week").alias("first"))
             .join(F.broadcast(last)).select("channel_id", weeks))  # one row is broadcast
    filled = every.join(counts, ["channel_id", "week"], "left").fillna(0, ["messages", "media_messages"])
    by_channel = Window.partitionBy("channel_id").orderBy("week")

    def growth(c: str) -> F.Column:
        before = F.lag(c).over(by_channel)
        return F.when(before > 0, (F.col(c) - before) / before)

    by_week = Window.partitionBy("week").orderBy(F.desc("messages"), "channel_id")
    return filled.select("channel_id", "week", "messages", "media_messages",
                         growth("messages").alias("message_growth"),
                         growth("media_messages").alias("media_growth"),
                         F.row_number().over(by_week).alias("rank"))


def top_channels_by_volume(dim: DataFrame, k: int = 10) -> DataFrame:
    """The k channels with most distinct messages (ties by channel id)."""
    order = [F.col("total_messages").desc(), F.col("channel_id").asc()]
    top = dim.where(F.col("channel_id").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "channel_id", "channel_name", "total_messages")


def message_length_stats(fct: DataFrame) -> DataFrame:
    n = F.char_length("message_text")
    return (fct.where(F.col("channel_id").isNotNull() & F.col("message_text").isNotNull())
            .groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("texts"), F.avg(n).alias("avg_chars"),
                 F.max(n).cast("int").alias("max_chars"),
                 F.count_if(F.col("message_text") == "").alias("empty_texts")))


def channel_posting_gaps(fct: DataFrame) -> DataFrame:
    """Longest silence between consecutive distinct timestamps per channel.

    Two levels keep a busy channel from landing in one task: gaps inside each
    (channel, hour) bucket come from a window over that bucket, and gaps
    across buckets from a window over per-bucket first/last timestamps.
    """
    ts = (fct.where(F.col("channel_id").isNotNull() & F.col("message_timestamp").isNotNull())
          .select("channel_id", F.unix_micros("message_timestamp").alias("t"))
          .withColumn("bucket", F.floor(F.col("t") / F.lit(3_600_000_000)))
          .repartition("channel_id", "bucket")
          .dropDuplicates(["channel_id", "bucket", "t"]))
    inner = Window.partitionBy("channel_id", "bucket").orderBy("t")
    within = (ts.withColumn("prev", F.lag("t").over(inner))
              .where(F.col("prev").isNotNull())
              .select("channel_id", (F.col("t") - F.col("prev")).alias("gap"),
                      F.col("prev").alias("start")))
    buckets = ts.groupBy("channel_id", "bucket").agg(F.min("t").alias("lo"),
                                                    F.max("t").alias("hi"))
    across_w = Window.partitionBy("channel_id").orderBy("bucket")
    across = (buckets.withColumn("prev_hi", F.lag("hi").over(across_w))
              .where(F.col("prev_hi").isNotNull())
              .select("channel_id", (F.col("lo") - F.col("prev_hi")).alias("gap"),
                      F.col("prev_hi").alias("start")))
    gaps = within.unionByName(across)
    # Largest gap, earliest start on ties: maximize (gap, -start).
    best = gaps.groupBy("channel_id").agg(F.max(F.struct(F.col("gap"), (-F.col("start"))
                                                         .alias("neg_start"))).alias("b"))
    return best.select("channel_id",
                       F.floor(F.col("b.gap") / F.lit(1_000_000.0)).cast("bigint")
                       .alias("max_gap_seconds"),
                       F.timestamp_micros(-F.col("b.neg_start")).alias("gap_start"))


def message_edit_history(stg: DataFrame) -> DataFrame:
    """Messages delivered more than once: versions, text changes, load span."""
    text = F.col("message_text")
    return (stg.groupBy("channel_id", "message_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 (F.count_distinct(text) + F.max(text.isNull()).cast("bigint"))
                 .alias("distinct_texts"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.max_by(text, F.struct("loaded_at", "file_path")).alias("latest_text"))
            .where(F.col("versions") >= 2)
            .withColumn("text_changed", F.col("distinct_texts") > 1)
            .select("channel_id", "message_id", "versions", "distinct_texts", "text_changed",
                    "first_loaded_at", "last_loaded_at", "latest_text"))
