"""Extract jobs: from the channel export (and the watch list) to the JSON
message lake and the image store, plus export-side audits and graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import session
from chanlake.operators import export as X
from chanlake.operators import graph
from chanlake.sources import images, lake_writer
from chanlake.sources.tables import read_table

EXPORT_COLUMNS_NO_CONTENT = [
    "entity_id", "username", "id", "peer_id", "date", "message", "out", "mentioned",
    "media_unread", "silent", "post", "from_scheduled", "legacy", "edit_hide", "pinned",
    "noforwards", "replies", "fwd_from", "via_bot_id", "reply_to", "media_kind", "mime_type",
    "media_id", "download_ok",
]


def _export(spark, tables_dir, with_content=False):
    session.prepare(spark)
    df = read_table(spark, tables_dir, "message_export")
    return df if with_content else df.select(*EXPORT_COLUMNS_NO_CONTENT)


def _urls(spark, tables_dir):
    return read_table(spark, tables_dir, "watch_urls")


# ------------------------------------------------------------ pure reports
def select_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.select_channels(_export(spark, tables_dir), _urls(spark, tables_dir))


def unresolved_channel_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.unresolved_urls(_export(spark, tables_dir), _urls(spark, tables_dir))


def channel_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.channel_labels(_export(spark, tables_dir))


def normalize_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.normalize(_export(spark, tables_dir))


def classify_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.media_audit(_export(spark, tables_dir))


def channel_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.ingest_counts(_export(spark, tables_dir), _urls(spark, tables_dir))


def ingest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.ingest_totals(X.ingest_counts(_export(spark, tables_dir), _urls(spark, tables_dir)))


def media_file_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.media_file_paths(_export(spark, tables_dir))


def media_download_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.media_download_status(_export(spark, tables_dir),
                                   read_table(spark, tables_dir, "image_lake"))


def orphan_media_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.orphan_media_files(_export(spark, tables_dir),
                                read_table(spark, tables_dir, "image_lake"))


def forwarded_message_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.forwarded_sources(_export(spark, tables_dir))


def dangling_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.dangling_replies(_export(spark, tables_dir))


def channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.channel_engagement(_export(spark, tables_dir))


def reply_thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.shared_dir(spark)
    return graph.thread_roots(_export(spark, tables_dir))


def reply_thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.shared_dir(spark)
    return graph.thread_sizes(graph.thread_roots(_export(spark, tables_dir)))


def forward_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.shared_dir(spark)
    return graph.forward_components(_export(spark, tables_dir))


def channel_forward_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.shared_dir(spark)
    return graph.forward_pagerank(_export(spark, tables_dir))


# ------------------------------------------------------------------ writers
def write_media_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.new_work_dir(spark, "image-store")
    files = X.image_rows(_export(spark, tables_dir, with_content=True))
    return images.write_files(files.select("path", "content"), root)


def lake_rows(export: DataFrame, urls: DataFrame) -> DataFrame:
    """Watched export rows with media labels and per-row channel labels."""
    return X.with_media(X.watched_rows(export, urls))


def extract(spark: SparkSession, export: DataFrame, urls: DataFrame, lake_root: str,
            image_root: str) -> dict:
    """Write the partitioned lake and the image files for the watched channels.

    Returns the reports of the run: unresolved URLs, per-channel counts and
    run totals.
    """
    rows = lake_rows(export, urls)
    records = rows.select(X.record_struct(True).alias("r"), "msg_date", "channel_name",
                          "entity_id").select("r.*", "msg_date", "channel_name", "entity_id")
    lake_writer.write_partitioned(records, lake_root)
    images.write_files(rows.where(F.col("media_local_path").isNotNull())
                       .select(F.col("media_local_path").alias("path"), "content"), image_root)
    counts = X.ingest_counts(export.drop("content"), urls)
    return {"unresolved": X.unresolved_urls(export, urls), "counts": counts,
            "totals": X.ingest_totals(counts)}


def extract_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract run: writes the lake and images; returns the lake rows as flat columns."""
    base = session.new_work_dir(spark, "extract")
    export = _export(spark, tables_dir, with_content=True)
    extract(spark, export, _urls(spark, tables_dir), f"{base}/lake", base)
    return read_lake_records(spark, f"{base}/lake")


def read_lake_records(spark: SparkSession, lake_root: str) -> DataFrame:
    from chanlake.functions.json_fields import payload_text, peer_text
    from chanlake.sources.lake import explode_elements, classify
    from chanlake.functions.channels import name_from_path

    el = explode_elements(classify(lake_writer.read_lake_dir(spark, lake_root)))
    p = el.withColumn("p", payload_text(F.col("message_data"))).withColumn(
        "peer", peer_text(F.col("p.peer_id")))
    return p.select(
        name_from_path(F.col("file_path")).alias("channel_name"),
        F.to_date(F.regexp_extract("file_path", r"/msg_date=([^/]+)/", 1)).alias("msg_date"),
        F.col("p.id").cast("bigint").alias("id"), F.col("p.date").alias("date"),
        F.col("p.message").alias("message"), F.col("p.post").cast("boolean").alias("post"),
        F.col("peer.channel_id").cast("bigint").alias("peer_channel_id"),
        F.col("peer.chat_id").cast("bigint").alias("peer_chat_id"),
        F.col("peer.user_id").cast("bigint").alias("peer_user_id"),
        F.col("p.media").alias("media"), F.col("p.photo_id").cast("bigint").alias("photo_id"),
        F.col("p.document_id").cast("bigint").alias("document_id"),
        F.col("p.media_local_path").alias("media_local_path"))


def extract_to_lake_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON array file per watched channel, named by its oldest day."""
    root = session.new_work_dir(spark, "lake-arrays")
    export = _export(spark, tables_dir)
    watched = X.watched_rows(export, _urls(spark, tables_dir))
    labels = X.channel_labels(export)
    rows = X.with_media(watched.join(labels, "entity_id"), F.col("channel_name"))
    records = rows.select("entity_id", "channel_name", "date", "id",
                          X.record_json().alias("record"))
    return lake_writer.write_arrays(spark, records, root)
