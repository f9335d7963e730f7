"""Search index, reposts, pictures, price changes and corrections, on small rows made up here."""

import datetime as dt
import json
import math
import struct
import unicodedata
import zlib

import numpy as np
from pyspark.sql import functions as F

from chanlake.operators import search, snapshot, vision
from chanlake.plans import upkeep
from chanlake.schemas import FACT_COLUMNS, LAKE_FILES, MESSAGE_EXPORT, OBJECT_DETECTOR, RAW_MESSAGES
from chanlake.sources.warehouse import Warehouse
from chanlake.streaming import raw_stream

DAY = dt.datetime(2024, 1, 1)
FACT = ("message_id long, message_timestamp timestamp, message_text string, is_outgoing boolean, is_post boolean, "
        "media_type string, photo_id long, document_id long, channel_id long, channel_name string, loaded_at timestamp")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def messages(spark, rows):
    """(channel_id, message_id, day after DAY, text)"""
    return spark.createDataFrame([(m, DAY + dt.timedelta(days=d), t, None, None, None, None, None, c, f"c{c}", DAY)
                                  for c, m, d, t in rows], FACT)


def test_index_counts_words_of_any_script(spark, scratch, capsys):
    accent = unicodedata.normalize("NFD", "Café")
    fct = messages(spark, [(1, 1, 0, "Café, cafe​ 50mg"), (1, 2, 0, f"{accent} CAFÉ!"), (None, 2, 0, "ሰላም"),
                           (2, 1, 0, None), (2, 2, 0, "?! 🔥"), (2, 3, 0, "")])
    wh = Warehouse(spark, scratch)
    index = search.write_index(wh, search.index_terms(fct))
    rare, shared = math.log(3), math.log(3 / 2)
    expected = {("café", 1, 1): (1, 2, shared), ("café", 1, 2): (2, 2, 2 * shared), ("cafe", 1, 1): (1, 1, rare),
                ("50mg", 1, 1): (1, 1, rare), ("ሰላም", None, 2): (1, 1, rare)}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in index.collect()}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[k], expected[k]) for k in expected)
    hits = search.find_term(wh, "café")
    assert [r.message_id for r in hits.collect()] == [2, 1]
    capsys.readouterr()
    hits.explain()
    assert "PartitionFilters: [isnotnull(bucket" in capsys.readouterr().out


def png(pixels):
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    height, width = pixels.shape
    lines = np.hstack([np.zeros((height, 1), np.uint8), pixels.astype(np.uint8)]).tobytes()
    return (vision.PNG_START + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b""))


def test_objects_in_pictures(spark):
    picture = np.zeros((6, 9))
    picture[1:3, 1:3] = picture[3:5, 6:8] = 200
    small, whole = png(np.full((1, 1), 255)), png(picture)
    previews = spark.createDataFrame(
        [("images/d/a/7.jpg", whole), ("images/d/a/8.png", whole[:-30]), ("images/d/a/9.jpg", None), ("images/d/a/07.jpg", whole),
         ("images/d/b/7.jpg", b""), ("images/d/A/7.jpg", whole), ("images/d/b/8.jpg", small)], "path string, content binary")
    detector = spark.createDataFrame([(1, "square", 2, [1, 1, 1, 1], -500), (2, "never", 2, [0, 0, 0, 0], 0)], OBJECT_DETECTOR)
    found = vision.detect_objects(previews, detector)
    assert rows_of(found.where("path = 'images/d/a/7.jpg'").select("label", "left", "top", "score")) == [
        ("square", 1, 1, 300), ("square", 6, 3, 300)]
    assert found.select("path").distinct().count() == 3
    names = [(7, 1, "a"), (8, 1, "a"), (9, 1, "a"), (7, 3, "a"), (7, 2, "b"), (5, 2, "b")]
    fct = spark.createDataFrame(names, "message_id long, channel_id long, channel_name string")
    images = vision.message_images(previews, fct)
    objects = found.groupBy("path", "label_id", "label").agg(F.count("*").alias("objects"))
    assert rows_of(vision.content_report(images, images.join(objects, "path"))) == [
        (1, 1, "square", 1, 2, 1 / 3), (3, 1, "square", 1, 2, 1.0)]


def test_snapshot_changes_are_applied_once(spark, scratch):
    def exported(entity, number, text, user=None):
        row = dict.fromkeys(MESSAGE_EXPORT.fieldNames())
        return tuple((row | {"entity_id": entity, "username": f"c{entity}", "id": number, "date": DAY, "message": text,
                             "peer_id": (entity, None, user)}).values())

    wh = Warehouse(spark, scratch)
    wh.write("fct_messages", messages(spark, [(1, 1, 0, "same"), (1, 2, 0, "old"), (1, 3, 0, "gone"), (1, 4, 0, None),
                                              (2, 1, 0, "other channel"), (None, 1, 0, "no channel")]))
    export = spark.createDataFrame([exported(1, 1, "same"), exported(1, 2, "a"), exported(1, 2, "b"), exported(1, 2, None),
                                    exported(1, 4, ""), exported(1, 5, None), exported(2, 9, "chat", user=5)], MESSAGE_EXPORT)
    changed = upkeep.apply_snapshot(wh, export)
    assert rows_of(changed.select("message_id", "change", "old.message_text", "now.message_text")) == [
        (2, "edited", "old", "b"), (3, "deleted", "gone", None), (4, "edited", None, ""), (5, "new", None, None)]
    fct = wh.read("fct_messages")
    assert fct.columns == FACT_COLUMNS
    assert rows_of(fct.select("channel_id", "message_id", "message_text", "channel_name", "loaded_at")) == sorted([
        (1, 1, "same", "c1", DAY), (1, 2, "b", "c1", DAY), (1, 4, "", "c1", DAY), (1, 5, None, "c1", DAY),
        (2, 1, "other channel", "c2", DAY), (None, 1, "no channel", "cNone", DAY)], key=str)
    assert snapshot.changes(fct, export).isEmpty()


def test_compact_lake_keeps_the_newest_record(spark, scratch):
    def record(number, text, channel=1):
        return {"id": number, "peer_id": {"_": "PeerChannel", "channel_id": channel}, "date": "2024-01-02T23:30:00+00:00", "message": text}

    files = [("l/a_1.json", [record(1, "old"), record(2, "first"), record(2, "second")], 0), ("l/b_1.json", [record(1, "new")], 1),
             ("l/c_1.json", [record(1, "older path"), record(None, "no id"), {"id": 2**62, "peer_id": None}], 0)]
    rows = [(p, json.dumps(b), 1, DAY + dt.timedelta(days=d)) for p, b, d in files] + [("l/bad.json", "[{", 2, DAY)]
    wh = Warehouse(spark, scratch)
    found = upkeep.compact_lake(wh, spark.createDataFrame(rows, LAKE_FILES)).collect()
    day = dt.date(2024, 1, 2)
    assert sorted(((r.channel_id, r.message_id, r.msg_date, json.loads(r.record).get("message"), r.source_path) for r in found), key=str) == [
        (1, 1, day, "new", "l/b_1.json"), (1, 2, day, "first", "l/a_1.json"), (None, 2**62, None, None, "l/c_1.json")]
    assert rows_of(wh.read(upkeep.UNREADABLE_FILES).select("file_path", "status")) == [("l/bad.json", "invalid_json")]


def test_price_changes_do_not_depend_on_batches(spark, scratch):
    told = [(1, 0, "Zemiol 50mg 80 birr"), (1, 1, "Zemiol 50mg 80 birr"), (1, 2, "Zemiol 50mg 90 birr, was 95 birr"),
            (1, 1, "Zemiol 50mg 10 birr"), (2, 3, "Zemiol 50mg 70 birr"), (1, 2, "Zemiol 50mg 60 birr"), (1, 5, "no price")]
    raw = [(i, json.dumps({"id": i, "peer_id": {"channel_id": c}, "date": (DAY + dt.timedelta(days=d)).isoformat() + "+00:00", "message": t}),
            DAY, "f") for i, (c, d, t) in enumerate(told)]
    expected = [(2, 80.0, 90.0), (2, 90.0, 95.0), (5, 95.0, 60.0)]
    for name, parts in (("one", [raw]), ("many", [raw[:2], raw[2:3], raw[3:5], raw[5:]])):
        base = f"{scratch}/{name}"
        for part in parts:
            spark.createDataFrame(part, RAW_MESSAGES).write.mode("append").parquet(f"{base}/raw")
            stream = spark.readStream.schema(RAW_MESSAGES).parquet(f"{base}/raw")
            changes = raw_stream.price_change_stream(stream, base, f"{base}/checkpoint")
        assert rows_of(changes.select("raw_id", "old_price", "new_price")) == expected


def test_names_show_the_latest_version(spark, scratch):
    raw = lambda n: spark.createDataFrame([(i, json.dumps({"id": i, "peer_id": {"channel_id": 1}, "date": "2024-01-01T00:00:00Z"}),
                                            DAY + dt.timedelta(days=i), "f") for i in range(n)], RAW_MESSAGES)
    for n in (1, 3):
        wh = Warehouse(spark, scratch, base_raw=raw(n))
        upkeep.update_fact(wh, upkeep.staging.stage_messages(wh.raw()))
        assert rows_of(upkeep.publish_names(wh).select("relation", "rows")) == [
            ("dim_channels", 1), ("fct_messages", n), ("raw_messages", n), ("stg_messages", n)]
        assert spark.sql("select count(*) from fct_messages").first()[0] == n
