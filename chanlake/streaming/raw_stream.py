"""Streams over the raw table: fact upserts, daily counts and de-duplication.

The raw table is a folder of load partitions; the file stream source sees
each load as it is published.  No watermark is used: rows for any old day
are accepted, as the warehouse accepts late loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import session
from chanlake.functions.channels import name_from_path
from chanlake.operators import fact as fact_ops
from chanlake.operators import staging, text
from chanlake.schemas import FACT_KEY
from chanlake.sources import fs
from chanlake.sources.warehouse import RAW_WITH_LOAD, Warehouse


def raw_stream(spark: SparkSession, raw_dir: str, files_per_batch: int = 32) -> DataFrame:
    return (spark.readStream.schema(RAW_WITH_LOAD)
            .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
            .parquet(raw_dir))


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "append"):
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def fact_upsert_stream(stream: DataFrame, wh: Warehouse, checkpoint: str):
    """Keep the fact current: each batch's latest row per key replaces the
    stored row with that key (NULL channel ids equal); names come from the
    lake paths seen so far.  Each batch rewrites the buckets with its keys and
    publishes a new fact version."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stg = staging.stage_messages(batch)
        seen = (stg.groupBy("channel_id")
                .agg(F.min(name_from_path(F.col("file_path"))).alias("channel_name")))
        old_names = wh.read("stream_channel_names")
        if old_names is not None:
            seen = seen.unionByName(old_names).groupBy("channel_id").agg(
                F.min("channel_name").alias("channel_name"))
        names = wh.write("stream_channel_names", seen)
        delta = session.settle(fact_ops.join_dim(fact_ops.latest_per_key(stg), names), "fact-delta")

        def merge(old: DataFrame) -> DataFrame:
            # Loads written at the same time may arrive in any order: the newest one stays.
            newer = old.select(*[F.col(k).alias(f"_{k}") for k in (*FACT_KEY, "loaded_at")])
            same = (F.col("channel_id").eqNullSafe(F.col("_channel_id"))
                    & (F.col("message_id") == F.col("_message_id")))
            return fact_ops.upsert(old, delta.join(newer, same & (F.col("_loaded_at") > F.col("loaded_at")), "left_anti"))

        if wh.exists("fct_messages"):
            staged = wh.stage_changes("fct_messages", delta, merge, FACT_KEY)
        else:
            staged = wh.stage_keyed("fct_messages", delta, FACT_KEY, delta.count())
        wh.publish("fct_messages", staged)
    return _run(stream, checkpoint, handle)


def daily_activity_stream(stream: DataFrame, wh: Warehouse, checkpoint: str):
    """Staging rows per (channel_id, UTC day), kept in streaming state."""
    counts = (staging.stage_messages(stream).where(F.col("message_timestamp").isNotNull())
              .groupBy("channel_id", F.to_date("message_timestamp").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.write("daily_activity", batch)
    return _run(counts, checkpoint, handle, mode="complete")


def dedupe_stream(stream: DataFrame, wh: Warehouse, checkpoint: str):
    """First delivery of each (channel_id, message_id): the smallest raw id.

    A streaming aggregation keeps, per key, the row with the smallest raw id
    seen so far (its state is one small row per key); in update mode only keys
    whose first row is new or earlier are emitted and upserted.
    """
    firsts = (staging.stage_messages(stream, keep_raw_id=True)
              .groupBy("channel_id", "message_id")
              .agg(F.min(F.struct("raw_id", "loaded_at", "message_text")).alias("f")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("channel_id", "message_id", "f.raw_id", "f.loaded_at",
                            "f.message_text")
        target = wh.read("first_deliveries")
        if target is not None:
            cond = (target["channel_id"].eqNullSafe(rows["channel_id"])
                    & (target["message_id"] == rows["message_id"]))
            rows = target.join(rows, cond, "left_anti").unionByName(rows)
        wh.write("first_deliveries", rows)
    return _run(firsts, checkpoint, handle, mode="update")


PRICE_CHANGES = ("channel_id long, product string, raw_id long, message_timestamp timestamp, "
                 "old_price double, new_price double")


def _advertised(stg: DataFrame) -> DataFrame:
    """One row per price of each message that names exactly one product."""
    message = F.col("message_text")
    known = F.col("channel_id").isNotNull() & F.col("message_timestamp").isNotNull() & message.isNotNull()
    products = text.product_names(message)
    return (stg.where(known & (F.size(products) == 1))
            .select("channel_id", products[0].alias("product"), "raw_id", "message_timestamp",
                    F.posexplode(text.prices(message)).alias("pos", "price")))


def price_change_stream(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Report each time a channel advertises a product at another price than before.

    Batches must arrive in order of raw ids.  Prices from messages older than the last
    one count for nothing.  The last price of each product is written per batch, and a
    repeated batch starts from the prices of the batch before it and replaces its own
    files, so a restart neither repeats nor loses a change.
    """
    spark = stream.sparkSession
    latest, changes = f"{folder}/latest", f"{folder}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _advertised(staging.stage_messages(batch, keep_raw_id=True))
        done = [int(n[6:]) for n in fs.list_names(spark, latest) if n.startswith("batch=")]
        before = max((n for n in done if n < batch_id), default=None)
        if before is not None:
            # The remembered price comes first: its raw id is the smallest.
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{latest}/batch={before}"))
        in_order = Window.partitionBy("channel_id", "product").orderBy("raw_id", "pos")
        newest = F.max("message_timestamp").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        counted = (rows.withColumn("newest", newest).where("message_timestamp = newest")
                   .withColumn("old_price", F.lag("price").over(in_order)).drop("newest").persist())
        (counted.where("old_price <> price")
         .select("channel_id", "product", "raw_id", "message_timestamp", "old_price", F.col("price").alias("new_price"))
         .write.mode("overwrite").parquet(f"{changes}/batch={batch_id}"))
        last = F.max_by(F.struct("raw_id", "message_timestamp", "pos", "price"), F.struct("raw_id", "pos"))
        (counted.groupBy("channel_id", "product").agg(last.alias("last")).select("channel_id", "product", "last.*")
         .write.mode("overwrite").parquet(f"{latest}/batch={batch_id}"))
        counted.unpersist()
    _run(stream, checkpoint, handle)
    return spark.read.schema(PRICE_CHANGES).parquet(f"{changes}/batch=*")
