import pytest
from pyspark.sql import functions as F

from chanlake.functions import casts
from chanlake.functions.json_fields import payload_text, peer_text
from chanlake.operators.staging import stage_messages


def _one(spark, text, fn):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(fn(F.col("t"), "f").alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", [
    ("7", 7), (" 7 ", 7), ("-3", -3), ("9007199254740993", 9007199254740993), (None, None),
])
def test_bigint_accepts_integer_text(spark, text, expected):
    assert _one(spark, text, casts.to_bigint) == expected


@pytest.mark.parametrize("text", ["1.5", "x", "", "99999999999999999999", "1e3"])
def test_bigint_rejects_other_text(spark, text):
    with pytest.raises(Exception, match="invalid input for bigint"):
        _one(spark, text, casts.to_bigint)


@pytest.mark.parametrize("text,expected", [
    ("true", True), ("t", True), ("TR", True), (" yes ", True), ("on", True), ("1", True),
    ("false", False), ("fa", False), ("no", False), ("OFF", False), ("of", False), ("0", False),
    (None, None),
])
def test_boolean_spellings(spark, text, expected):
    assert _one(spark, text, casts.to_boolean) is expected


@pytest.mark.parametrize("text", ["o", "2", "maybe", ""])
def test_boolean_rejects_ambiguous_or_unknown(spark, text):
    with pytest.raises(Exception, match="invalid input for boolean"):
        _one(spark, text, casts.to_boolean)


def test_timestamp_offsets_and_missing_zone(spark):
    import datetime as dt
    got = _one(spark, "2025-07-01T09:00:00+03:00", casts.to_timestamp)
    assert got == dt.datetime(2025, 7, 1, 6, 0)
    assert _one(spark, "2025-07-01T09:00:00", casts.to_timestamp) == dt.datetime(2025, 7, 1, 9)


def test_payload_text_last_duplicate_wins_and_nested_text(spark):
    df = spark.createDataFrame([('{"id":1,"id":2,"peer_id":{"chat_id":5},"out":true}',)], "j string")
    r = df.select(payload_text(F.col("j")).alias("p")).first()["p"]
    assert r["id"] == "2" and r["out"] == "true"
    assert '"chat_id":5' in r["peer_id"]


def test_peer_not_an_object_gives_null(spark):
    df = spark.createDataFrame([("5",), ("[1]",), ('{"channel_id":1,"chat_id":2}',)], "j string")
    rows = [r["p"] for r in df.select(peer_text(F.col("j")).alias("p")).collect()]
    assert rows[0] is None and rows[1] is None and rows[2]["channel_id"] == "1"


def _raw(spark, payloads):
    import datetime as dt
    at = dt.datetime(2025, 7, 3)
    return spark.createDataFrame([(i, p, at, "lake/f.json") for i, p in enumerate(payloads)],
                                 "id long, message_data string, loaded_at timestamp, "
                                 "file_path string")


def test_staging_keeps_only_rows_with_an_id(spark):
    raw = _raw(spark, [None, "{}", '{"id":null}', '{"id":" 7 ","out":"on"}',
                       '{"id":8,"peer_id":{"channel_id":1,"chat_id":2}}',
                       '{"id":9,"peer_id":{"user_id":3}}', '{"id":10,"peer_id":4}'])
    rows = {r["message_id"]: r for r in stage_messages(raw).collect()}
    assert sorted(rows) == [7, 8, 9, 10]
    assert rows[7]["is_outgoing"] is True
    assert rows[8]["channel_id"] == 1
    assert rows[9]["channel_id"] is None and rows[10]["channel_id"] is None


def test_staging_fails_on_uncastable_field(spark):
    raw = _raw(spark, ['{"id":1,"out":2}'])
    with pytest.raises(Exception, match="invalid input for boolean"):
        stage_messages(raw).collect()


def test_raw_cast_errors_lists_bad_fields(spark, scratch):
    import datetime as dt
    import os

    from chanlake.plans.transform import raw_cast_errors
    at = dt.datetime(2025, 7, 3)
    rows = [(1, '{"id":1.5}', at, "f"), (2, '{"id":2,"out":"o","peer_id":{"chat_id":"x"}}', at, "f"),
            (3, '{"id":"3","out":"on","date":"2025-07-01T00:00:00Z"}', at, "f"), (4, None, at, "f")]
    os.makedirs(scratch, exist_ok=True)
    spark.createDataFrame(rows, "id long, message_data string, loaded_at timestamp, "
                                "file_path string").write.parquet(f"{scratch}/raw_messages.parquet")
    got = sorted(tuple(r) for r in raw_cast_errors(spark, scratch).collect())
    assert got == [(1, "id", "1.5"), (2, "out", '"o"'), (2, "peer_id.chat_id", '"x"')]
