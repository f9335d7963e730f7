"""Streams over arriving lake files: loading into raw, status and counts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.channels import name_from_path
from chanlake.plans.load import prepare_load, publish_load
from chanlake.sources import lake
from chanlake.sources.warehouse import Warehouse


def _run(stream: DataFrame, checkpoint: str, handler):
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def load_stream(wh: Warehouse, stream: DataFrame, checkpoint: str):
    """Load each micro-batch of arriving lake files into raw.

    Each batch runs the batch loader against raw as it then stands: the
    anti-join on loaded paths makes a replayed batch append nothing.  Its rows and
    the statuses of all its files, rejected ones included, are published with one
    rename, under the name of the batch, so a replay repeats neither.
    """
    spark = wh.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint has a new id, and counts its batches from 0 again.
        stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        run = f"{stream_id}-{batch_id}"
        if not wh.run_is_published(run):
            publish_load(wh, prepare_load(wh, batch, run=run))

    return _run(stream, checkpoint, handle)


def status_stream(stream: DataFrame, checkpoint: str, status_dir: str, quarantine_dir: str):
    """Classify every arriving '.json' file once; rejected files also go to
    the quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Writing per batch id with overwrite makes a replayed batch idempotent.
        st = (lake.classify(lake.list_files(batch))
              .select("file_path", "status", "n_elements", "modified_at"))
        st.write.mode("overwrite").parquet(f"{status_dir}/batch_id={batch_id}")
        written = batch.sparkSession.read.parquet(f"{status_dir}/batch_id={batch_id}")
        (written.where(F.col("status") != lake.LOADED)
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
    return _run(stream, checkpoint, handle)


def channel_count_stream(stream: DataFrame, checkpoint: str, out_dir: str):
    """Running files and elements per channel name for loadable files.

    A streaming aggregation keeps the counts in the state store; each batch
    writes the complete current counts as a new table version.
    """
    from chanlake.sources.warehouse import Warehouse as _W

    counted = (lake.classify(lake.list_files(stream)).where(F.col("status") == lake.LOADED)
               .groupBy(name_from_path(F.col("file_path")).alias("channel_name"))
               .agg(F.count(F.lit(1)).alias("files"), F.sum("n_elements").alias("elements")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _W(batch.sparkSession, out_dir).write("channel_counts", batch)

    q = (counted.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
