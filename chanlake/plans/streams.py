"""Streaming jobs over the given tables.

Lake files are published to a landing folder in ``modified_at`` order and
streamed from there; the raw table is adopted into warehouse layout (one
partition per load, written in load order) and streamed from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from chanlake import session
from chanlake.schemas import RAW_MESSAGES
from chanlake.sources import landing
from chanlake.sources.tables import read_table
from chanlake.sources.warehouse import Warehouse
from chanlake.streaming import lake_stream, raw_stream

# Sequential landing writes, so the stream sees several batches in order.
LANDING_CHUNKS = 6
PRICE_RUNS = 3


def lake_landing(spark: SparkSession, tables_dir: str, base: str,
                 chunks: int = LANDING_CHUNKS) -> str:
    files = read_table(spark, tables_dir, "lake_files")
    landing_dir = f"{base}/landing"
    landing.publish_in_order(files, "modified_at", landing_dir, chunks)
    return landing_dir


def stream_lake_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the lake into raw; returns every row the stream appended."""
    session.prepare(spark)
    base = session.new_work_dir(spark, "lake-stream")
    land = lake_landing(spark, tables_dir, base)
    wh = Warehouse(spark, f"{base}/warehouse", base_raw=read_table(spark, tables_dir,
                                                                   "raw_messages"))
    lake_stream.load_stream(wh, landing.lake_file_stream(spark, land), f"{base}/checkpoint")
    return wh.own_raw().select("id", "message_data", "loaded_at", "file_path")


def stream_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    base = session.new_work_dir(spark, "status-stream")
    land = lake_landing(spark, tables_dir, base)
    lake_stream.status_stream(landing.lake_file_stream(spark, land), f"{base}/checkpoint",
                              f"{base}/status", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/status").select("file_path", "status", "n_elements",
                                                       "modified_at")


def stream_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    base = session.new_work_dir(spark, "count-stream")
    land = lake_landing(spark, tables_dir, base)
    lake_stream.channel_count_stream(landing.lake_file_stream(spark, land),
                                     f"{base}/checkpoint", f"{base}/tables")
    return Warehouse(spark, f"{base}/tables").read("channel_counts")


def _raw_table(spark, tables_dir, base):
    wh = Warehouse(spark, f"{base}/warehouse")
    wh.import_raw(read_table(spark, tables_dir, "raw_messages"), chunks=LANDING_CHUNKS)
    return wh


def stream_fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    base = session.new_work_dir(spark, "fact-stream")
    wh = _raw_table(spark, tables_dir, base)
    raw_stream.fact_upsert_stream(raw_stream.raw_stream(spark, wh.raw_dir), wh,
                                  f"{base}/checkpoint")
    return wh.read("fct_messages")


def stream_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    base = session.new_work_dir(spark, "daily-stream")
    wh = _raw_table(spark, tables_dir, base)
    raw_stream.daily_activity_stream(raw_stream.raw_stream(spark, wh.raw_dir), wh,
                                     f"{base}/checkpoint")
    return wh.read("daily_activity")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    base = session.new_work_dir(spark, "dedupe-stream")
    wh = _raw_table(spark, tables_dir, base)
    raw_stream.dedupe_stream(raw_stream.raw_stream(spark, wh.raw_dir), wh, f"{base}/checkpoint")
    return wh.read("first_deliveries").select("channel_id", "message_id", "raw_id", "loaded_at",
                                              "message_text")


def stream_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes over the raw table, streamed in id order.

    Each part of the table is published and then read in a run of its own, which goes on
    from the checkpoint of the run before.
    """
    session.prepare(spark)
    base = session.new_work_dir(spark, "price-stream")
    raw = read_table(spark, tables_dir, "raw_messages")
    for part in landing.parts_in_order(raw, "id", PRICE_RUNS):
        part.write.mode("append").parquet(f"{base}/raw")
        arriving = spark.readStream.schema(RAW_MESSAGES).parquet(f"{base}/raw")
        changes = raw_stream.price_change_stream(arriving, base, f"{base}/checkpoint")
    return changes
