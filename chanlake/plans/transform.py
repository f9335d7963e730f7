"""Transform jobs: staging view, channel dimension, message fact, and the
incremental fact update with its high-water mark and keyed upsert."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import options as opts_mod
from chanlake import session
from chanlake.operators import dimension, fact, staging
from chanlake.operators.joins import broadcast_if_small
from chanlake.schemas import DIM_COLUMNS
from chanlake.sources.tables import read_table
from chanlake.sources.warehouse import Warehouse

DIM_TABLE = "dim_channels"
FACT_TABLE = "fct_messages"
# The stand-in fact of the incremental reports holds rows loaded up to here.
STAND_IN_CUTOFF = _dt.datetime(2024, 2, 15, tzinfo=_dt.timezone.utc)


def _raw(spark, tables_dir):
    session.prepare(spark)
    return read_table(spark, tables_dir, "raw_messages")


def _stg(spark, tables_dir, keep_raw_id=False):
    return staging.stage_messages(_raw(spark, tables_dir), keep_raw_id=keep_raw_id)


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, session.new_work_dir(spark, name))


# ------------------------------------------------------------------ building
def refresh_dim(wh: Warehouse, stg: DataFrame, options=opts_mod.DEFAULT) -> DataFrame:
    """Rebuild the dimension over all staging rows and overwrite its table."""
    dim = dimension.build_dim(stg, options.name_patterns).select(*DIM_COLUMNS)
    return wh.write(DIM_TABLE, dim)


def full_fact(stg: DataFrame, dim: DataFrame, options=opts_mod.DEFAULT) -> DataFrame:
    return fact.build_fact(stg, broadcast_if_small(dim), dedupe=options.dedupe,
                           key=options.fact_key)


def stage_fact_update(wh: Warehouse, stg: DataFrame, dim: DataFrame,
                      options=opts_mod.DEFAULT):
    """Compute the next fact version and write it to a hidden folder.

    Returns the staged path, or None when the delta is empty (nothing to
    write).  Builds the fact in full when the table does not exist yet; otherwise
    only the buckets with keys of the delta are read and written.
    """
    if not wh.exists(FACT_TABLE):
        return stage_full_fact(wh, stg, dim, options)
    delta_rows = fact.rows_after_mark(stg, wh.newest(FACT_TABLE), options.null_mark_selects)
    delta = session.settle(full_fact(delta_rows, dim, options), "fact-delta")
    if delta.isEmpty():
        return None
    key = options.fact_key
    return wh.stage_changes(FACT_TABLE, delta, lambda old: fact.upsert(old, delta, key), key)


def stage_full_fact(wh: Warehouse, stg: DataFrame, dim: DataFrame, options=opts_mod.DEFAULT) -> str:
    """Write the fact in full; the dimension tells how many messages there are."""
    size = dim.agg(F.sum("total_messages")).first()[0] or 0
    return wh.stage_keyed(FACT_TABLE, full_fact(stg, dim, options), options.fact_key, size)


def write_fact(wh: Warehouse, stg: DataFrame, dim: DataFrame, options=opts_mod.DEFAULT) -> DataFrame:
    """Write the fact in full and publish it."""
    wh.publish(FACT_TABLE, stage_full_fact(wh, stg, dim, options))
    return wh.read(FACT_TABLE)


def update_fact(wh: Warehouse, stg: DataFrame, options=opts_mod.DEFAULT) -> DataFrame:
    """One incremental run: refresh the dimension, then upsert the delta and
    publish the new fact version in one step."""
    dim = refresh_dim(wh, stg, options)
    staged = stage_fact_update(wh, stg, dim, options)
    if staged is not None:
        wh.publish(FACT_TABLE, staged)
    return wh.read(FACT_TABLE)


def seed_fact(wh: Warehouse, stg: DataFrame, options=opts_mod.DEFAULT) -> DataFrame:
    """Write a fact built in full from ``stg`` (the state before a run)."""
    dim = wh.read(DIM_TABLE)
    if dim is None:
        dim = refresh_dim(wh, stg, options)
    return write_fact(wh, stg, dim, options)


# ------------------------------------------------------- (spark, dir) jobs
def build_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging view ``stg_messages`` over the raw table."""
    return staging.publish_view(_stg(spark, tables_dir))


def valid_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a payload and a message id, repeats kept."""
    return staging.valid_rows(staging.parsed_raw(_raw(spark, tables_dir))).select(
        "id", "loaded_at", "file_path")


def extract_message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main payload fields as text, before any cast."""
    parsed = staging.parsed_raw(_raw(spark, tables_dir)).where(
        F.col("message_data").isNotNull())
    return parsed.select(
        "id", F.col("p.id").alias("id_text"), F.col("p.date").alias("date_text"),
        F.col("p.message").alias("message_text"), F.col("p.media").alias("media_text"),
        F.col("peer.channel_id").alias("peer_channel_text"),
        F.col("peer.chat_id").alias("peer_chat_text"))


def resolve_channel_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged raw row's channel: channel id, else chat id, else none."""
    from chanlake.functions import casts

    v = staging.valid_rows(staging.parsed_raw(_raw(spark, tables_dir)))
    return v.select("id",
                    casts.to_bigint(staging.channel_text(F.col("peer")), "peer_id")
                    .alias("channel_id"),
                    staging.peer_kind(F.col("peer")).alias("peer_kind"))


def channel_names_from_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel name encoded in each distinct raw file path."""
    from chanlake.functions.channels import name_from_path

    paths = _raw(spark, tables_dir).select("file_path").distinct()
    return paths.select("file_path", name_from_path(F.col("file_path")).alias("channel_name"))


def channel_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.channel_message_count(_stg(spark, tables_dir))


def channel_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.channel_activity_span(_stg(spark, tables_dir))


def build_channel_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel dimension, names from lake paths; overwrites ``dim_channels``."""
    return refresh_dim(new_warehouse(spark), _stg(spark, tables_dir))


def build_channel_dim_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel dimension in compatibility mode: its name pattern expects image-store
    paths, so message lake paths yield no name."""
    return refresh_dim(new_warehouse(spark), _stg(spark, tables_dir), opts_mod.AS_WRITTEN)


def build_message_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full fact build: latest version per (channel_id, message_id) with its name."""
    wh = new_warehouse(spark)
    stg = _stg(spark, tables_dir)
    dim = refresh_dim(wh, stg)
    return write_fact(wh, stg, dim)


def _seeded(spark, tables_dir, options):
    wh = new_warehouse(spark)
    stg = _stg(spark, tables_dir)
    before = stg.where(F.col("loaded_at") <= F.lit(STAND_IN_CUTOFF))
    refresh_dim(wh, before, options)
    seed_fact(wh, before, options)
    return wh, stg


def update_message_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental update of a fact holding the rows loaded up to the cutoff."""
    wh, stg = _seeded(spark, tables_dir, opts_mod.DEFAULT)
    return update_fact(wh, stg)


def update_message_fact_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental update keyed on message id alone, without de-duplication."""
    wh, stg = _seeded(spark, tables_dir, opts_mod.AS_WRITTEN)
    return update_fact(wh, stg, opts_mod.AS_WRITTEN)


def fact_delta_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows an incremental run would process, given the stand-in fact.

    Of every message the fact holds the latest delivery, so its latest load is that of its rows.
    """
    stg = _stg(spark, tables_dir)
    mark = fact.high_water_mark(stg.where(F.col("loaded_at") <= F.lit(STAND_IN_CUTOFF)))
    return fact.rows_after_mark(stg, mark).select(
        "message_id", "channel_id", "message_timestamp", "message_text", "loaded_at",
        "file_path")


def raw_cast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of staged raw rows that cannot take their staging types.

    No row means the staging build will succeed.  ``value_text`` is the
    offending value as JSON text.
    """
    from chanlake.functions import casts
    from chanlake.schemas import FLAG_KEYS

    parsed = staging.valid_rows(staging.parsed_raw(_raw(spark, tables_dir)))
    checks = ([("id", F.col("p.id"), casts.valid_bigint),
               ("date", F.col("p.date"), casts.valid_timestamp)]
              + [(k, F.col(f"p.{k}"), casts.valid_boolean) for k in FLAG_KEYS]
              + [("photo_id", F.col("p.photo_id"), casts.valid_bigint),
                 ("document_id", F.col("p.document_id"), casts.valid_bigint),
                 ("peer_id.channel_id", F.col("peer.channel_id"), casts.valid_bigint),
                 ("peer_id.chat_id", F.col("peer.chat_id"), casts.valid_bigint)])
    fields = F.array(*[F.struct(F.lit(name).alias("field"), text.alias("text"),
                                (text.isNotNull() & ~valid(text)).alias("bad"))
                       for name, text, valid in checks])
    bad = (parsed.select("id", "message_data", F.explode(fields).alias("c"))
           .where(F.col("c.bad")))
    variant = F.try_parse_json(F.col("message_data"))
    as_json = F.to_json(F.try_variant_get(variant, F.concat(F.lit("$."), F.col("c.field")),
                                          "variant"))
    return bad.select("id", F.col("c.field").alias("field"),
                      F.coalesce(as_json, F.col("c.text")).alias("value_text"))
