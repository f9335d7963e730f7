"""Channel dimension: one row per channel id (all NULL ids form one row).

Name: the smallest non-NULL name found in the rows' lake file paths.
Counts: distinct message ids.  Span: first and last event time.

The single distinct aggregate is planned as two hash aggregations (by
channel and message id, then by channel), each with a map-side partial
step, so a channel holding a large share of all rows is never gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.channels import LAKE_NAME_PATTERNS, name_from_path


def channel_message_count(stg: DataFrame) -> DataFrame:
    return stg.groupBy("channel_id").agg(
        F.count_distinct("message_id").alias("total_messages"))


def channel_activity_span(stg: DataFrame) -> DataFrame:
    return stg.groupBy("channel_id").agg(
        F.min("message_timestamp").alias("first_message_at"),
        F.max("message_timestamp").alias("last_message_at"))


def build_dim(stg: DataFrame, name_patterns=LAKE_NAME_PATTERNS) -> DataFrame:
    return stg.groupBy("channel_id").agg(
        F.min(name_from_path(F.col("file_path"), name_patterns)).alias("channel_name"),
        F.count_distinct("message_id").alias("total_messages"),
        F.min("message_timestamp").alias("first_message_at"),
        F.max("message_timestamp").alias("last_message_at"),
    )
