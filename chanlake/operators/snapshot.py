"""Compare the message fact with a fresh full read of the channels, and apply the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.export import with_media
from chanlake.schemas import FACT_COLUMNS


def _exported(export: DataFrame) -> DataFrame:
    """One fact-like row ``now`` per message of the export, the greatest text first."""
    rows = with_media(export.where(F.col("peer_id.user_id").isNull()))
    now = F.struct(F.col("message").alias("message_text"), F.col("date").alias("message_timestamp"),
                   F.col("out").alias("is_outgoing"), F.col("post").alias("is_post"), F.col("media").alias("media_type"),
                   "photo_id", "document_id", "channel_name")
    return rows.groupBy(F.col("entity_id").alias("channel_id"), F.col("id").alias("message_id")).agg(F.max(now).alias("now"))


def changes(fct: DataFrame, export: DataFrame) -> DataFrame:
    """(channel_id, message_id, change, old, now) for each message that differs.

    ``change`` is 'new', 'edited' or 'deleted'; ``old`` and ``now`` are the rows before and
    after.  Channels that the export lacks and chats with users don't change.
    """
    exported = _exported(export)
    old = fct.select("channel_id", "message_id", F.struct(*FACT_COLUMNS).alias("old"))
    old = old.join(exported.select("channel_id").distinct(), "channel_id", "left_semi")
    change = (F.when(F.col("old").isNull(), "new").when(F.col("now").isNull(), "deleted")
              .when(~F.col("old.message_text").eqNullSafe(F.col("now.message_text")), "edited"))
    return (old.join(exported, ["channel_id", "message_id"], "full").withColumn("change", change)
            .where("change is not null").select("channel_id", "message_id", "change", "old", "now"))


def apply_changes(fct: DataFrame, changed: DataFrame, newest: int | None) -> DataFrame:
    """The fact with new and edited messages in and deleted ones out.

    An edited row keeps its load time and channel name.  New rows take ``newest``, the fact's latest
    load time: a later one would make the next incremental update skip waiting loads.
    """
    mark = F.timestamp_micros(F.lit(newest).cast("long"))
    kept = fct.join(changed.select("channel_id", "message_id"), ["channel_id", "message_id"], "left_anti")
    values = {"channel_id": F.col("channel_id"), "message_id": F.col("message_id"),
              "channel_name": F.when(F.col("change") == "new", F.col("now.channel_name")).otherwise(F.col("old.channel_name")),
              "loaded_at": F.coalesce("old.loaded_at", mark)}
    rows = changed.where("change <> 'deleted'").select(
        *[values.get(c, F.col(f"now.{c}")).alias(c) for c in FACT_COLUMNS])
    return kept.select(*FACT_COLUMNS).unionByName(rows)
