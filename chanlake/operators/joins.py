"""Join helpers: size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``limit`` rows.

    The count is an action; call this on materialized tables (a Parquet count
    reads footers only).  Beyond the limit the planner's shuffle join is used.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
