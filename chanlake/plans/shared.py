"""Publish the warehouse's models as catalog tables that every session can read by name.

Each name is a view over the table of one version.  A new version gets tables of its own,
and then the view is replaced in one step, so readers see a whole old or a whole new
version, and no session keeps files of an older one in its cache.  Tables only point at the
warehouse's folders: nothing is copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake import session
from chanlake.operators import staging
from chanlake.plans.transform import DIM_TABLE, FACT_TABLE, STAND_IN_CUTOFF, update_fact
from chanlake.schemas import FACT_KEY, RAW_MESSAGES, STAGING_COLUMNS
from chanlake.sources import fs
from chanlake.sources.tables import read_table
from chanlake.sources.warehouse import RAW_TABLE, Warehouse

STAGING_TABLE = "stg_messages"
PARTITIONS_AT_ONCE = 500


def stage_new_loads(wh: Warehouse) -> DataFrame:
    """Type the messages of loads that the stored staging table lacks; returns the whole table."""
    folder = f"{wh.root}/{STAGING_TABLE}"
    stored = set(fs.list_names(wh.spark, folder))
    new = [i for i in wh.load_ids() if f"load_id={i}" not in stored]
    if new:
        rows = wh.own_raw().where(F.col("load_id").isin(new))
        staged = f"{folder}/_staging-{uuid.uuid4().hex}"
        typed = staging.stage_messages(rows).withColumn("load_id", F.unix_micros("loaded_at"))
        typed.hint("rebalance", "load_id").write.partitionBy("load_id").parquet(staged)
        for name in fs.list_names(wh.spark, staged):
            if name.startswith("load_id="):
                fs.rename(wh.spark, f"{staged}/{name}", f"{folder}/{name}")
    return wh.spark.read.parquet(folder).select(*STAGING_COLUMNS)


def _publish(spark: SparkSession, database: str, name: str, schema: T.StructType, part: str | None, folders: dict | str) -> None:
    """Point ``name`` at a folder, or at one folder per value of the number column ``part``."""
    version = f"{database}.{name}_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    if part is None:
        spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet LOCATION '{folders}'")
    else:
        # The table's own folder stays empty; every partition names where it lies.
        home = f"{session.new_work_dir(spark, 'shared')}/{name}"
        fs.mkdirs(spark, home)
        spark.sql(f"CREATE TABLE {version} ({columns}, `{part}` BIGINT) USING parquet PARTITIONED BY (`{part}`) LOCATION '{home}'")
        places = [f"PARTITION (`{part}`={value}) LOCATION '{folder}'" for value, folder in sorted(folders.items())]
        for at in range(0, len(places), PARTITIONS_AT_ONCE):
            spark.sql(f"ALTER TABLE {version} ADD {' '.join(places[at : at + PARTITIONS_AT_ONCE])}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {', '.join(f'`{c}`' for c in schema.fieldNames())} FROM {version}")


def publish_models(wh: Warehouse, database: str) -> None:
    """Publish the current raw table, staging, dimension and fact in a database of the catalog."""
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    stg = stage_new_loads(wh)
    loads = lambda folder: {int(n[8:]): f"{folder}/{n}" for n in fs.list_names(spark, folder) if n.startswith("load_id=")}
    _publish(spark, database, RAW_TABLE, RAW_MESSAGES, "load_id", loads(wh.raw_dir))
    _publish(spark, database, STAGING_TABLE, stg.schema, "load_id", loads(f"{wh.root}/{STAGING_TABLE}"))
    _publish(spark, database, DIM_TABLE, wh.read(DIM_TABLE).schema, None, wh.current_path(DIM_TABLE))
    buckets = {b: folder for b, (folder, *_) in wh.manifest(FACT_TABLE)[1].items()}
    _publish(spark, database, FACT_TABLE, wh.read(FACT_TABLE).schema, "bucket", buckets)


def refresh_models(wh: Warehouse, database: str) -> None:
    """Bring all models up to date with the stored loads and publish them."""
    update_fact(wh, stage_new_loads(wh))
    publish_models(wh, database)


def changed_channels(before: DataFrame, after: DataFrame, dim: DataFrame) -> DataFrame:
    """Per channel of the fact ``after``: its messages in both versions, and those replaced in between."""
    old = before.select(*[F.col(k).alias(f"_{k}") for k in (*FACT_KEY, "loaded_at")])
    same = F.col("channel_id").eqNullSafe(F.col("_channel_id")) & (F.col("message_id") == F.col("_message_id"))
    replaced = F.count_if(F.col("_loaded_at") != F.col("loaded_at")).alias("replaced")
    now = after.join(old, same, "left").groupBy("channel_id").agg(F.count("*").alias("messages_after"), replaced)
    was = before.groupBy(F.col("channel_id").alias("_id")).agg(F.count("*").alias("messages_before"))
    names = dim.select(F.col("channel_id").alias("_named"), "channel_name")
    return (now.join(was, F.col("channel_id").eqNullSafe(F.col("_id")), "left").join(names, F.col("channel_id") == F.col("_named"), "left")
               .select("channel_id", "channel_name", F.coalesce("messages_before", F.lit(0)).alias("messages_before"), "messages_after", "replaced"))


def refresh_shared_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the models over the older loads, then over all, and report what readers saw change.

    Both times another session reads the models by their names.
    """
    session.prepare(spark)
    raw = read_table(spark, tables_dir, RAW_TABLE)
    wh = Warehouse(spark, session.new_work_dir(spark, "warehouse"))
    database = f"models_{uuid.uuid4().hex[:12]}"
    old = F.col("loaded_at") <= F.lit(STAND_IN_CUTOFF)
    reader = session.prepare(spark.newSession())
    facts = []
    for part in (raw.where(old), raw.where(~old)):
        wh.import_raw(part)
        refresh_models(wh, database)
        facts.append(reader.table(f"{database}.{FACT_TABLE}"))
    return changed_channels(*facts, reader.table(f"{database}.{DIM_TABLE}"))
