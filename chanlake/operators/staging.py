"""Typed staging view over the raw table.

One row per raw row whose payload is a JSON object with a non-null ``id``;
repeats stay.  The payload is parsed once into text fields, which are then
cast strictly (see :mod:`chanlake.functions.casts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions import casts
from chanlake.functions.json_fields import payload_text, peer_text
from chanlake.schemas import FLAG_COLUMNS, FLAG_KEYS, STAGING_COLUMNS


def parsed_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with the payload parsed into text fields ``p`` and peer ``peer``."""
    return (raw.withColumn("p", payload_text(F.col("message_data")))
               .withColumn("peer", peer_text(F.col("p.peer_id"))))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows with a payload and a present, non-null top-level id (no de-duplication)."""
    return parsed.where(F.col("message_data").isNotNull() & F.col("p.id").isNotNull())


def channel_text(peer) -> F.Column:
    """peer_id.channel_id when present and not null, else peer_id.chat_id."""
    return F.coalesce(peer["channel_id"], peer["chat_id"])


def peer_kind(peer) -> F.Column:
    return (F.when(peer["channel_id"].isNotNull(), F.lit("channel"))
            .when(peer["chat_id"].isNotNull(), F.lit("chat"))
            .otherwise(F.lit("none")))


def typed_columns(p="p", peer="peer") -> list:
    """The 17 typed payload columns of staging, in order."""
    def pc(k):
        return F.col(f"{p}.{k}")

    cols = [
        casts.to_bigint(pc("id"), "id").alias("message_id"),
        casts.to_timestamp(pc("date"), "date").alias("message_timestamp"),
        pc("message").alias("message_text"),
    ]
    cols += [casts.to_boolean(pc(k), k).alias(FLAG_COLUMNS[k]) for k in FLAG_KEYS]
    cols += [
        pc("media").alias("media_type"),
        casts.to_bigint(pc("photo_id"), "photo_id").alias("photo_id"),
        casts.to_bigint(pc("document_id"), "document_id").alias("document_id"),
        casts.to_bigint(channel_text(F.col(peer)), "peer_id").alias("channel_id"),
    ]
    return cols


def stage_messages(raw: DataFrame, keep_raw_id: bool = False) -> DataFrame:
    """Build the 19-column staging rows (plus ``raw_id`` when asked)."""
    extra = [F.col("id").alias("raw_id")] if keep_raw_id else []
    return valid_rows(parsed_raw(raw)).select(
        *typed_columns(), F.col("loaded_at"), F.col("file_path"), *extra)


def publish_view(stg: DataFrame, name: str = "stg_messages") -> DataFrame:
    """Publish staging as a temporary view, the project's default materialization."""
    stg.createOrReplaceTempView(name)
    return stg

