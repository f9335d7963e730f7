"""Loads that write once, keyed tables that rewrite only what changed, and repeated stream batches."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from chanlake.operators import quality
from chanlake.operators.staging import stage_messages
from chanlake.plans import transform
from chanlake.schemas import LAKE_FILES
from chanlake.sources.warehouse import Warehouse
from chanlake.streaming import lake_stream

DAY = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def lake(spark, files, at=DAY):
    return spark.createDataFrame([(path, body, len(body), at) for path, body in files.items()], LAKE_FILES)


def message(i, channel=1, text="text"):
    return json.dumps({"id": i, "peer_id": {"channel_id": channel}, "date": "2025-07-01T00:00:00+00:00", "message": text})


def test_a_table_without_buckets_is_adopted(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    wh.write("t", rows)
    keys = rows.where("k = 3")
    wh.publish("t", wh.stage_changes("t", keys, lambda old: old.withColumn("v", F.when(F.col("k") == 3, "new").otherwise(F.col("v"))), ["k"]))
    assert wh.read("t").where("v = 'new'").count() == 1 and wh.read("t").count() == 100
    wh.publish("t", wh.stage_changes("t", rows, lambda old: old.limit(0), ["k"]))
    assert wh.read("t").count() == 0 and wh.read("t").columns == ["k", "v"]


def test_a_repeated_batch_leaves_one_status_per_file(spark, scratch, monkeypatch):
    """The first try of the batch ends right after publishing, before the stream notes it as done."""
    wh = Warehouse(spark, f"{scratch}/wh")
    lake(spark, {"l/2025-07-01/a_2025-07-01.json": message(1), "l/2025-07-01/bad_2025-07-01.json": "[{"}).write.parquet(f"{scratch}/landing")
    stream = lambda: spark.readStream.schema(LAKE_FILES).parquet(f"{scratch}/landing")
    publish = lake_stream.publish_load

    def stop_after(*args):
        publish(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(lake_stream, "publish_load", stop_after)
    with pytest.raises(Exception, match="stopped for the test"):
        lake_stream.load_stream(wh, stream(), f"{scratch}/checkpoint")
    monkeypatch.setattr(lake_stream, "publish_load", publish)
    lake_stream.load_stream(wh, stream(), f"{scratch}/checkpoint")
    assert wh.own_raw().count() == 1
    assert sorted(r["status"] for r in wh.file_statuses().collect()) == ["invalid_json", "loaded"]


def test_quality_report_reads_each_relation_once(spark):
    raw = spark.createDataFrame([(1, "a", DAY, None), (1, "a", DAY, "x"), (None, "b", DAY, None), (2, "b", DAY + dt.timedelta(1), "x")],
                                "id long, file_path string, loaded_at timestamp, other string")
    raw = raw.repartition(2)
    tests = [("id", "unique"), ("id", "not_null"), ("file_path", "unique"), ("other", "not_null"), ("loaded_at", "unique"), ("file_path", "not_null")]
    rules = spark.createDataFrame([(i, "raw_messages", c, t, "warn", True) for i, (c, t) in enumerate(tests)],
                                  "rule_id long, relation string, column_name string, test string, severity string, enabled boolean")
    report = quality.quality_report({"raw_messages": raw}, rules)
    assert [r["failures"] for r in report.orderBy("rule_id").collect()] == [1, 1, 1, 2, 1, 0]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("file_path#") and plan.count("Repartition") == 1
    assert quality.quality_report({}, rules.limit(0)).count() == 0
