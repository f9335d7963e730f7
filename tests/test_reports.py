"""Reports and jobs on small tables made up here, with results worked out by hand."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from chanlake.functions import casts
from chanlake.operators import fact, graph, quality, reports
from chanlake.operators.components import connected_components
from chanlake.plans import export, transform
from chanlake.schemas import LAKE_FILES, MESSAGE_EXPORT
from chanlake.sources import lake
from chanlake.sources.warehouse import Warehouse
from chanlake.streaming import raw_stream

DAY = dt.datetime(2024, 1, 1)  # a Monday


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def messages(spark, rows):
    """(channel_id, message_id, days after DAY, text, media_type, is_post)"""
    full = [(c, m, None if d is None else DAY + dt.timedelta(days=d), t, k, p) for c, m, d, t, k, p in rows]
    return spark.createDataFrame(full, "channel_id long, message_id long, message_timestamp timestamp, message_text string, media_type string, is_post boolean")


def test_components_of_a_long_chain(spark):
    found = connected_components(spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")))
    assert found.count() == 1001 and found.where("component <> 0").count() == 0


def test_rank_that_does_not_settle_is_an_error(spark):
    rows = [(1, "a", 1, None, DAY, "m", *[None] * 10, None, (DAY, (2, None, None), None, None), None, None, *[None] * 5),
            (2, "b", 1, None, DAY, "m", *[None] * 10, None, (DAY, (3, None, None), None, None), None, None, *[None] * 5)]
    with pytest.raises(RuntimeError):
        graph.forward_pagerank(spark.createDataFrame(rows, MESSAGE_EXPORT), max_rounds=1)


def test_daily_hourly_and_media_reports(spark):
    fct = messages(spark, [(1, 1, 0, "ab", "photo", True), (1, 2, 0.5, None, None, None), (1, 3, 1, "", "photo_download_failed", False),
                           (2, 1, None, "x", "other", True)])
    assert rows_of(reports.daily_channel_activity(fct)) == [(1, DAY.date(), 2, 1, 1), (1, dt.date(2024, 1, 2), 1, 1, 0)]
    assert rows_of(reports.hourly_posting_profile(fct)) == [(1, 0, 2, 2 / 3), (1, 12, 1, 1 / 3)]
    assert rows_of(reports.media_mix_by_channel(fct)) == [
        (1, "photo", 1, 1 / 3), (1, "photo_download_failed", 1, 1 / 3), (1, None, 1, 1 / 3), (2, "other", 1, 1.0)]
    assert rows_of(reports.download_failure_rates(fct)) == [(1, 2, 1, 0.5)]
    assert rows_of(reports.message_length_stats(fct)) == [(1, 2, 1.0, 2, 1), (2, 1, 1.0, 1, 0)]


def test_weekly_growth_fills_empty_weeks(spark):
    fct = messages(spark, [(1, 1, 0, "", "photo", True), (1, 2, 6.9, "", None, True), (1, 3, 14, "", None, True), (2, 1, 7, "", None, True),
                           (2, 2, 14, "", None, True), (2, 3, 15, "", "photo", True), (None, 1, 50, "", None, True), (3, 1, None, "", None, True)])
    week = lambda n: (DAY + dt.timedelta(weeks=n)).date()
    assert [tuple(r) for r in reports.channel_weekly_growth(fct).orderBy("channel_id", "week").collect()] == [
        (1, week(0), 2, 1, None, None, 1), (1, week(1), 0, 0, -1.0, -1.0, 2), (1, week(2), 1, 0, None, None, 2),
        (2, week(1), 1, 0, None, None, 1), (2, week(2), 2, 1, 1.0, None, 1)]


def test_edits_and_late_rows(spark):
    at = lambda d: DAY + dt.timedelta(days=d)
    stg = spark.createDataFrame([(1, 1, at(0), "old", at(1), "a"), (1, 1, at(0), "new", at(9), "b"), (1, 2, at(0), "x", at(1), "a"),
                                 (None, 3, at(0), None, at(1), "a"), (None, 3, at(0), None, at(1), "a")],
                                "channel_id long, message_id long, message_timestamp timestamp, message_text string, loaded_at timestamp, file_path string")
    assert rows_of(reports.message_edit_history(stg)) == [
        (1, 1, 2, 2, True, at(1), at(9), "new"), (None, 3, 2, 1, False, at(1), at(1), None)]
    assert rows_of(reports.late_arrivals(stg)) == [(1, 3, 1, 9 * 86400), (None, 2, 0, 86400)]


def test_quality_report_and_failures(spark):
    raw = spark.createDataFrame([(1, "a", DAY), (1, "a", DAY), (None, "b", DAY), (2, "b", DAY + dt.timedelta(1))], "id long, file_path string, loaded_at timestamp")
    rules = spark.createDataFrame([(1, "raw_messages", "id", "unique", "error", True), (2, "raw_messages", "id", "not_null", "warn", True),
                                   (3, "raw_messages", "file_path", "unique", "warn", True), (4, "raw_messages", "id", "unique", "error", False)],
                                  "rule_id long, relation string, column_name string, test string, severity string, enabled boolean")
    report = quality.quality_report({"raw_messages": raw}, rules)
    assert [(r["rule_id"], r["failures"], r["passed"]) for r in report.orderBy("rule_id").collect()] == [(1, 1, False), (2, 1, False), (3, 1, False)]
    assert rows_of(quality.unique_failures({"raw_messages": raw}, rules)) == [(1, "1", 2), (3, "b", 2)]
    with pytest.raises(quality.QualityError):
        quality.raise_on_errors(report)


@pytest.mark.parametrize("value, good", [("2024-02-15T10:00:00+00:00", True), (" 2024-02-15 10:00 ", True), ("12:30", False), ("2024", False), ("2024-02-15", False)])
def test_timestamps_need_a_day_and_a_time(spark, value, good):
    assert spark.range(1).select(casts.valid_timestamp(F.lit(value))).first()[0] is good


def test_text_that_looks_like_an_object_is_none(spark):
    bodies = {"text": '[{"id":1},"{not an object"]', "fine": '[{"id":1,"id":2,"message":"{ braces"}]', "bare": '"{x"', "escaped": '[" \\u007b\\"id\\":1}"]'}
    files = spark.createDataFrame([(f"l/2025-07-02/{n}.json", b, len(b), DAY) for n, b in bodies.items()], LAKE_FILES)
    status = {r["file_path"][13:-5]: r["status"] for r in lake.file_status(files).collect()}
    assert status == {"text": "non_object", "fine": "loaded", "bare": "non_object", "escaped": "non_object"}


def test_files_go_where_their_records_say(spark, scratch):
    """Two watched usernames of one entity, and a folder given as a URI."""
    media = lambda name, i: (7, name, i, None, DAY, "m", *[None] * 10, None, None, None, None, "photo", None, 5, True, bytearray(b"image"))
    rows = spark.createDataFrame([media("aaa", 1), media("bbb", 2)], MESSAGE_EXPORT)
    urls = spark.createDataFrame([(1, "https://x.example/aaa", None, DAY), (2, "@bbb", None, DAY)], "url_id long, url string, category string, added_at timestamp")
    export.extract(spark, rows, urls, f"{scratch}/lake", f"file:{scratch}")
    stated = {r["media_local_path"] for r in export.read_lake_records(spark, f"{scratch}/lake").collect()}
    assert stated == {"images/2024-01-01/aaa/1.jpg", "images/2024-01-01/bbb/2.jpg"}
    assert all(os.path.getsize(f"{scratch}/{path}") == 5 for path in stated)


def test_mark_selects_later_rows_in_any_time_zone():
    """A new process, since the zone is fixed when Python and the JVM start."""
    code = """
from pyspark.sql import SparkSession
from chanlake.operators import fact
from chanlake.plans.load import next_load_instant
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
df = spark.sql("select timestamp'2100-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) as loaded_at from range(8)")
mark = fact.high_water_mark(df.limit(4))
assert fact.rows_after_mark(df, mark).count() == 4
assert next_load_instant(mark).isoformat() == "2100-01-01T03:00:00.000001+00:00"
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, env=os.environ | {"TZ": "Africa/Addis_Ababa", "PYTHONPATH": root}, timeout=120)


def test_older_load_does_not_replace_a_newer_one(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    for n, (days, words) in enumerate([(5, "newer"), (1, "older")]):  # the older load arrives last
        load = DAY + dt.timedelta(days=days)
        rows = spark.createDataFrame([(n, '{"id":1,"peer_id":{"channel_id":9},"message":"%s"}' % words, load, "f")], "id long, message_data string, loaded_at timestamp, file_path string")
        wh.publish_raw(wh.stage_raw(rows), n)
        raw_stream.fact_upsert_stream(raw_stream.raw_stream(spark, wh.raw_dir), wh, f"{scratch}/checkpoint")
    assert [r["message_text"] for r in wh.read("fct_messages").collect()] == ["newer"]


def test_bad_values_are_reported_as_json(spark, scratch):
    """The first made-up payload repeats a key; its last value counts."""
    rows = [(1, '{"id":1,"out":true,"out":"o"}', DAY, "f"), (2, '{"id":"x1"}', DAY, "f"), (3, '{"id":3,"date":"12:30"}', DAY, "f")]
    spark.createDataFrame(rows, "id long, message_data string, loaded_at timestamp, file_path string").write.parquet(f"{scratch}/raw_messages.parquet")
    assert rows_of(transform.raw_cast_errors(spark, scratch)) == [(1, "out", '"o"'), (2, "id", '"x1"'), (3, "date", '"12:30"')]
