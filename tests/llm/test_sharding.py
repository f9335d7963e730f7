import pytest
from pyspark.sql import functions as F

from chanlake.llm import sharding


def test_new_shard_only_takes(spark):
    keys = spark.range(40_000)
    placed = keys.select(sharding.shard_of(F.col("id"), [1.0] * 40).alias("old"), sharding.shard_of(F.col("id"), [1.0] * 41).alias("new"))
    moved = placed.where("old <> new")
    assert moved.where("new <> 40").count() == 0
    assert moved.count() == pytest.approx(40_000 / 41, rel=0.15)


def test_shares_follow_weights(spark):
    found = dict(spark.range(40_000).groupBy(sharding.shard_of(F.col("id"), [1.0, 0.0, 3.0])).count().collect())
    assert set(found) == {0, 2}
    assert found[2] == pytest.approx(30_000, rel=0.03)
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), [0.0])


def test_slots_are_gapless(documents, odd_rows):
    docs = documents(odd_rows + [(100 + i, "t") for i in range(500)])
    placed = sharding.shard_records(docs, weights=(1.0,) * 5, rows_per_part=20)
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    slots = {}
    for r in placed.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, slots.values())) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_records(docs.limit(0)).count() == 0


def test_written_shards_hold_all_rows(spark, documents, odd_rows, scratch):
    docs = documents(odd_rows)
    sharding.write_shards(docs, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    ids = lambda df: sorted(str(r[0]) for r in df.select("doc_id").collect())
    assert ids(back) == ids(docs)
