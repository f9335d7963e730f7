"""Landing folders that Structured Streaming reads as arriving files.

An upstream lister publishes lake file rows (path, body, size, modification
time) into a landing folder in arrival order; the stream file source then
hands them to the loader in micro-batches.  Each chunk is a separate write,
so file modification times follow arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.schemas import LAKE_FILES
from chanlake.sources import fs


def parts_in_order(rows: DataFrame, order_col: str, chunks: int) -> list[DataFrame]:
    """``rows`` in up to ``chunks`` parts, split at approximate quantiles of ``order_col``
    (a timestamp or number)."""
    key = F.col(order_col)
    if dict(rows.dtypes)[order_col] == "timestamp":
        key = key.cast("double")
    cuts = rows.select(key.cast("double").alias("k")).approxQuantile(
        "k", [i / chunks for i in range(1, chunks)], 0.001) if chunks > 1 else []
    bounds = [None, *sorted(set(cuts)), None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        after = F.lit(True) if lo is None else key > F.lit(lo)
        parts.append(rows.where(after if hi is None else after & (key <= F.lit(hi))))
    return parts


def publish_in_order(rows: DataFrame, order_col: str, landing_dir: str, chunks: int) -> None:
    """Append ``rows`` to ``landing_dir`` in up to ``chunks`` sequential writes."""
    for part in parts_in_order(rows, order_col, chunks):
        part.write.mode("append").parquet(landing_dir)


def lake_file_stream(spark: SparkSession, landing_dir: str, batches: int = 6) -> DataFrame:
    """Stream of lake file rows from a landing folder, oldest files first.

    The files that lie there now arrive in about ``batches`` micro-batches.  Each batch costs a
    look at the whole raw table or state, so their number must not grow with the lake.
    """
    files = sum(not path.rsplit("/", 1)[-1].startswith(("_", ".")) for path in fs.list_files(spark, landing_dir))
    return (spark.readStream.schema(LAKE_FILES)
            .option("maxFilesPerTrigger", max(1, -(-files // batches)))
            .option("latestFirst", "false")
            .parquet(landing_dir))
