"""Extract payload fields as text before any cast.

A payload is parsed once with every field typed as string.  Spark then yields
a JSON string's decoded content, a number's JSON spelling, ``true``/``false``
for booleans and the JSON text of nested objects; a missing key or JSON null
gives NULL, and of a repeated key the last value wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.schemas import FLAG_KEYS

PAYLOAD_KEYS = (["id", "peer_id", "date", "message"] + FLAG_KEYS
                + ["replies", "fwd_from", "via_bot_id", "reply_to", "media", "photo_id",
                   "document_id", "media_local_path"])

PAYLOAD_TEXT = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS])
PEER_TEXT = T.StructType([T.StructField("channel_id", T.StringType()),
                          T.StructField("chat_id", T.StringType()),
                          T.StructField("user_id", T.StringType())])

# Strict JSON: no single quotes, no NaN/Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(json_col: Column) -> Column:
    """Parse a JSON object into a struct of text fields (NULL for non-objects)."""
    return F.from_json(json_col, PAYLOAD_TEXT, STRICT_JSON)


def object_text(json_text: Column, schema: T.StructType) -> Column:
    """Parse JSON text that must be an object; any other JSON value gives NULL."""
    is_object = F.ltrim(json_text).startswith("{")
    return F.when(is_object, F.from_json(json_text, schema, STRICT_JSON))


def peer_text(peer_json: Column) -> Column:
    """The peer object's id fields as text; NULL when peer_id is not an object."""
    return object_text(peer_json, PEER_TEXT)
