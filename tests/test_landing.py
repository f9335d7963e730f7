"""Streams of arriving lake files."""

from datetime import datetime

from chanlake.schemas import LAKE_FILES
from chanlake.sources import landing


def test_number_of_batches_does_not_grow_with_the_files(spark, scratch):
    rows = [(f"/lake/{i}.json", "[]", 2, datetime(2024, 1, 1, 0, i)) for i in range(24)]
    spark.createDataFrame(rows, LAKE_FILES).repartition(12).write.parquet(f"{scratch}/landing")
    sizes = []
    stream = landing.lake_file_stream(spark, f"{scratch}/landing", 3)
    (stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
     .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert sum(sizes) == 24 and len(sizes) <= 3
