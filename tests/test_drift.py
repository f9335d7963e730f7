import datetime as dt

from chanlake.operators import drift

DAY = [dt.datetime(2024, 1, day) for day in range(1, 4)]


def test_fields_of_one_payload():
    assert drift.payload_fields('{"a": {"b.c": [1, "x", [null]]}, "é": true, "a2": 1.5e3}') == {
        ("", "object"), (".a", "object"), (".a.b.c", "array"), (".a.b.c[]", "number"), (".a.b.c[]", "string"),
        (".a.b.c[]", "array"), (".a.b.c[][]", "null"), (".é", "boolean"), (".a2", "number")}
    assert drift.payload_fields('{"a": {"gone": 1}, "a": "last"}') == {("", "object"), (".a", "string")}
    assert drift.payload_fields("1" * 10_000) == {("", "number")}
    assert drift.payload_fields('{"\\ud800": 1}') == {("", "object"), (".?", "number")}
    for broken in ("", " ", "{", "{} {}", "{'a': 1}", "NaN", '{"a": -Infinity}', "[" * 200_000):
        assert drift.payload_fields(broken) == {("", "invalid")}


def test_changes_from_load_to_load(spark):
    rows = [('{"id": 1}', DAY[0]), ('{"id": 2}', DAY[0]), ('{"id": "3", "new": []}', DAY[1]), ('{"Id": null}', DAY[2]),
            ("cut {", DAY[2]), (None, DAY[2]), ('{"id": 1}', DAY[2])]
    raw = spark.createDataFrame(rows, "message_data string, loaded_at timestamp")
    assert {tuple(r) for r in drift.schema_drift(raw).collect()} == {
        ("", "object", 5, 3, DAY[0], DAY[2]), (".id", "number", 3, 2, DAY[0], DAY[2]), (".id", "string", 1, 1, DAY[1], DAY[1]),
        (".new", "array", 1, 1, DAY[1], DAY[1]), (".Id", "null", 1, 1, DAY[2], DAY[2]), ("", "invalid", 1, 1, DAY[2], DAY[2])}
    assert drift.schema_drift(raw.limit(0)).count() == 0
