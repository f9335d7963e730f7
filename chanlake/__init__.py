"""chanlake: a Spark-native ELT and analytics library for messaging-channel data.

Messages exported from public channels are normalized into a JSON message lake
with an image store beside it, loaded into an append-only raw table, and
modelled into a typed staging view, a channel dimension and an incrementally
updated message fact, with declared data-quality checks.  Every step is a
Spark DataFrame job; message rows never pass through the Spark driver.
"""

__all__ = ["session", "schemas", "options"]
