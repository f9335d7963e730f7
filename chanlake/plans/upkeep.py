"""Jobs that keep the lake and the warehouse in shape: corrections from a fresh full read,
a compact lake, and tables under their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import session
from chanlake.functions import casts
from chanlake.functions.json_fields import payload_text, peer_text
from chanlake.operators import snapshot, staging
from chanlake.plans.transform import DIM_TABLE, FACT_TABLE, new_warehouse, refresh_dim, update_fact, write_fact
from chanlake.schemas import FACT_KEY
from chanlake.sources import lake
from chanlake.sources.tables import read_table
from chanlake.sources.warehouse import RAW_TABLE, Warehouse

COMPACT_LAKE = "message_lake"
UNREADABLE_FILES = "unreadable_lake_files"
KINDS = {RAW_TABLE: "source", "stg_messages": "view", DIM_TABLE: "table", FACT_TABLE: "incremental"}


def apply_snapshot(wh: Warehouse, export: DataFrame) -> DataFrame:
    """Bring the fact in line with ``export``; returns what changed (see ``snapshot.changes``)."""
    fct = wh.read(FACT_TABLE)
    changed = wh.write("export_changes", snapshot.changes(fct, export))
    newest = wh.newest(FACT_TABLE)
    if not changed.isEmpty():
        wh.publish(FACT_TABLE, wh.stage_changes(FACT_TABLE, changed, lambda old: snapshot.apply_changes(old, changed, newest), FACT_KEY))
    return changed


def apply_export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that a full read of the channels adds to, edits in or removes from the fact."""
    session.prepare(spark)
    wh = new_warehouse(spark)
    stg = staging.stage_messages(read_table(spark, tables_dir, "raw_messages"))
    write_fact(wh, stg, refresh_dim(wh, stg))
    return apply_snapshot(wh, read_table(spark, tables_dir, "message_export")).select(
        "channel_id", "message_id", "change", F.col("old.message_text").alias("old_text"),
        F.col("now.message_text").alias("new_text"))


def compact_lake(wh: Warehouse, lake_files: DataFrame) -> DataFrame:
    """Write the lake anew with one record per message, filed under the day of the message.

    The newest file's record counts, then that of the greatest path, then the first in the
    file.  Files that can't be loaded are listed in a table of their own.  The lake itself
    is only read.
    """
    parsed = session.settle(lake.classify(lake.list_files(lake_files)).select(
        "file_path", "modified_at", "status", "n_elements", "elements"), "lake-elements")
    wh.write(UNREADABLE_FILES, parsed.where(F.col("status") != lake.LOADED).select("file_path", "status", "n_elements"))

    rows = (parsed.where(F.col("status") == lake.LOADED)
            .select("file_path", "modified_at", F.posexplode("elements").alias("pos", "record"))
            .withColumn("p", payload_text(F.col("record"))).where(F.col("p.id").isNotNull())
            .select(casts.to_bigint(staging.channel_text(peer_text(F.col("p.peer_id"))), "peer_id").alias("channel_id"),
                    casts.to_bigint(F.col("p.id"), "id").alias("message_id"),
                    F.to_date(casts.to_timestamp(F.col("p.date"), "date")).alias("msg_date"),
                    "record", F.col("file_path").alias("source_path"), "modified_at", "pos"))
    newest = Window.partitionBy("channel_id", "message_id").orderBy(F.desc("modified_at"), F.desc("source_path"), "pos")
    kept = rows.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n", "modified_at", "pos")
    # Ranges keep a day in few files, and a busy day is still written by several tasks.
    wh.write(COMPACT_LAKE, kept.repartitionByRange("msg_date", "channel_id", "message_id"), by=("msg_date",))
    return wh.read(COMPACT_LAKE).select("channel_id", "message_id", F.col("msg_date").cast("date").alias("msg_date"),
                                        "record", "source_path")


def compact_message_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake as one record per message."""
    session.prepare(spark)
    return compact_lake(new_warehouse(spark), read_table(spark, tables_dir, "lake_files"))


def publish_names(wh: Warehouse) -> DataFrame:
    """Let any query of the session address the current raw table, staging, dimension and fact by name.

    Returns each relation with its kind, columns and rows.  Call it again after a load.
    """
    relations = {RAW_TABLE: wh.raw(), "stg_messages": staging.stage_messages(wh.raw()),
                 DIM_TABLE: wh.read(DIM_TABLE), FACT_TABLE: wh.read(FACT_TABLE)}
    report = None
    for name, rows in relations.items():
        rows.createOrReplaceTempView(name)
        line = wh.spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("relation"), F.lit(KINDS[name]).alias("kind"),
            F.array(*map(F.lit, rows.columns)).alias("columns"), "rows")
        report = line if report is None else report.union(line)
    return report


def publish_named_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dimension and the fact over the raw table and publish all under their names."""
    session.prepare(spark)
    wh = Warehouse(spark, session.new_work_dir(spark, "warehouse"), base_raw=read_table(spark, tables_dir, "raw_messages"))
    update_fact(wh, staging.stage_messages(wh.raw()))
    return publish_names(wh)
