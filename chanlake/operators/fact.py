"""Message fact: latest version per key, joined to the dimension for its name;
high-water-mark deltas and keyed upserts for incremental runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.schemas import FACT_COLUMNS, FACT_KEY


def latest_per_key(stg: DataFrame, key=tuple(FACT_KEY)) -> DataFrame:
    """One row per key (NULLs equal): latest ``loaded_at``, then greatest ``file_path``.

    The window is partitioned by the full message key, so even a channel
    holding a large share of rows spreads over all tasks.
    """
    w = Window.partitionBy(*key).orderBy(F.col("loaded_at").desc_nulls_last(),
                                         F.col("file_path").desc_nulls_last())
    return (stg.withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") == 1).drop("_rn"))


def join_dim(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join on channel_id by plain equality: NULL ids get a NULL name."""
    names = dim.select(F.col("channel_id").alias("_dim_channel_id"), "channel_name")
    joined = stg.join(names, stg["channel_id"] == names["_dim_channel_id"], "left")
    return joined.select(*FACT_COLUMNS)


def build_fact(stg: DataFrame, dim: DataFrame, dedupe: bool = True,
               key=tuple(FACT_KEY)) -> DataFrame:
    rows = latest_per_key(stg, key) if dedupe else stg
    return join_dim(rows, dim)


def high_water_mark(target: DataFrame):
    """The target's largest ``loaded_at`` in microseconds since 1970 UTC (None when empty)."""
    return target.agg(F.max(F.unix_micros("loaded_at"))).first()[0]


def rows_after_mark(stg: DataFrame, mark, null_mark_selects: str = "all") -> DataFrame:
    """Staging rows loaded strictly after ``mark``.

    A NULL mark (empty target) selects every row, or none under the literal
    behaviour of a NULL comparison.  The mark is passed as a literal, so the
    predicate reaches the scan.
    """
    if mark is None:
        return stg if null_mark_selects == "all" else stg.where(F.lit(False))
    return stg.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))


def _key_match(left: DataFrame, right: DataFrame, key) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def upsert(target: DataFrame, delta: DataFrame, key=tuple(FACT_KEY)) -> DataFrame:
    """Target rows whose key (NULLs equal) is not in the delta, plus the whole delta."""
    keys = delta.select(*key).distinct()
    kept = target.join(keys, _key_match(target, keys, key), "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(delta.select(*FACT_COLUMNS))
