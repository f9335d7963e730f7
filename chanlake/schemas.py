"""Declared schemas: inputs are always read with these, never inferred."""

from pyspark.sql import types as T

_L, _S, _B, _TS = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType()

FLAG_KEYS = [
    "out", "mentioned", "media_unread", "silent", "post",
    "from_scheduled", "legacy", "edit_hide", "pinned", "noforwards",
]

PEER = T.StructType([T.StructField("channel_id", _L), T.StructField("chat_id", _L),
                     T.StructField("user_id", _L)])
REPLIES = T.StructType([T.StructField("replies", _L), T.StructField("replies_pts", _L),
                        T.StructField("comments", _B), T.StructField("channel_id", _L),
                        T.StructField("max_id", _L)])
FWD_FROM = T.StructType([
    T.StructField("date", _TS),
    T.StructField("from_id", T.StructType([T.StructField("channel_id", _L),
                                           T.StructField("user_id", _L),
                                           T.StructField("chat_id", _L)])),
    T.StructField("from_name", _S),
    T.StructField("channel_post", _L),
])
REPLY_TO = T.StructType([T.StructField("reply_to_msg_id", _L),
                         T.StructField("reply_to_top_id", _L),
                         T.StructField("forum_topic", _B), T.StructField("quote", _B)])

MESSAGE_EXPORT = T.StructType(
    [T.StructField("entity_id", _L), T.StructField("username", _S), T.StructField("id", _L),
     T.StructField("peer_id", PEER), T.StructField("date", _TS), T.StructField("message", _S)]
    + [T.StructField(k, _B) for k in FLAG_KEYS]
    + [T.StructField("replies", REPLIES), T.StructField("fwd_from", FWD_FROM),
       T.StructField("via_bot_id", _L), T.StructField("reply_to", REPLY_TO),
       T.StructField("media_kind", _S), T.StructField("mime_type", _S),
       T.StructField("media_id", _L), T.StructField("download_ok", _B),
       T.StructField("content", T.BinaryType())]
)

IMAGE_LAKE = T.StructType([T.StructField("path", _S), T.StructField("modification_time", _TS),
                           T.StructField("length", _L)])

LAKE_FILES = T.StructType([T.StructField("file_path", _S), T.StructField("body", _S),
                           T.StructField("size", _L), T.StructField("modified_at", _TS)])

RAW_MESSAGES = T.StructType([T.StructField("id", _L), T.StructField("message_data", _S),
                             T.StructField("loaded_at", _TS), T.StructField("file_path", _S)])

WATCH_URLS = T.StructType([T.StructField("url_id", _L), T.StructField("url", _S),
                           T.StructField("category", _S), T.StructField("added_at", _TS)])

QUALITY_RULES = T.StructType([T.StructField("rule_id", _L), T.StructField("relation", _S),
                              T.StructField("column_name", _S), T.StructField("test", _S),
                              T.StructField("severity", _S), T.StructField("enabled", _B)])

IMAGE_PREVIEWS = T.StructType([T.StructField("path", _S), T.StructField("content", T.BinaryType())])

OBJECT_DETECTOR = T.StructType([T.StructField("label_id", _L), T.StructField("label", _S),
                                T.StructField("size", _L), T.StructField("weights", T.ArrayType(_L)),
                                T.StructField("bias", _L)])

TABLES = {
    "message_export": MESSAGE_EXPORT,
    "image_lake": IMAGE_LAKE,
    "lake_files": LAKE_FILES,
    "raw_messages": RAW_MESSAGES,
    "watch_urls": WATCH_URLS,
    "quality_rules": QUALITY_RULES,
    "image_previews": IMAGE_PREVIEWS,
    "object_detector": OBJECT_DETECTOR,
}

# Staging view: 19 typed columns.
STAGING_COLUMNS = [
    "message_id", "message_timestamp", "message_text", "is_outgoing", "is_mentioned",
    "is_media_unread", "is_silent", "is_post", "is_from_scheduled", "is_legacy",
    "is_edit_hide", "is_pinned", "no_forwards", "media_type", "photo_id", "document_id",
    "channel_id", "loaded_at", "file_path",
]

# Staging column for each payload flag key.
FLAG_COLUMNS = {
    "out": "is_outgoing", "mentioned": "is_mentioned", "media_unread": "is_media_unread",
    "silent": "is_silent", "post": "is_post", "from_scheduled": "is_from_scheduled",
    "legacy": "is_legacy", "edit_hide": "is_edit_hide", "pinned": "is_pinned",
    "noforwards": "no_forwards",
}

DIM_COLUMNS = ["channel_id", "channel_name", "total_messages", "first_message_at",
               "last_message_at"]

FACT_COLUMNS = ["message_id", "message_timestamp", "message_text", "is_outgoing", "is_post",
                "media_type", "photo_id", "document_id", "channel_id", "channel_name",
                "loaded_at"]

FACT_KEY = ["channel_id", "message_id"]
