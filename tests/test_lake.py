import datetime as dt
import json

from chanlake.sources import lake
from chanlake.schemas import LAKE_FILES

AT = dt.datetime(2025, 7, 3)


def _files(spark, items):
    rows = [(p, b, len(b.encode()), AT) for p, b in items]
    return spark.createDataFrame(rows, LAKE_FILES)


def test_statuses_of_dirty_files(spark):
    files = _files(spark, [
        ("a/2025-07-02/cut_2025-07-02.json", '[{"id":5},{"id"'),
        ("a/2025-07-02/extra_2025-07-02.json", '{"id":5} {"id":6}'),
        ("a/2025-07-02/mixed_2025-07-02.json", '[{"id":5},3]'),
        ("a/2025-07-02/none_2025-07-02.json", "[]"),
        ("a/2025-07-02/zero_2025-07-02.json", ""),
        ("a/2025-07-02/single_2025-07-02.json", "{'id':1}"),
        ("a/2025-07-02/nan_2025-07-02.json", '[{"id":NaN}]'),
        ("a/2025-07-02/scalar_2025-07-02.json", "5"),
        ("a/2025-07-02/bare_2025-07-02.json", ' {"id":1}\n'),
        ("a/2025-07-02/ok_2025-07-02.json", '[{"id":1},{"id":2,"id":3}]'),
        ("a/msg_date=2025-07-02/channel_name=x/part-0.json", '{"id":1}\n\n{"id":2}\n'),
        ("a/msg_date=2025-07-02/channel_name=y/part-0.json", '{"id":1}\n{"id"\n'),
        ("a/msg_date=2025-07-02/channel_name=z/part-0.json", "\n \n"),
        ("a/notes.txt", '{"id":99}'),
        ("a/2025-07-02/upper.JSON", '{"id":99}'),
    ])
    got = {r["file_path"].split("/", 1)[1]: (r["status"], r["n_elements"])
           for r in lake.file_status(files).collect()}
    assert got == {
        "2025-07-02/cut_2025-07-02.json": ("invalid_json", None),
        "2025-07-02/extra_2025-07-02.json": ("invalid_json", None),
        "2025-07-02/mixed_2025-07-02.json": ("non_object", 2),
        "2025-07-02/none_2025-07-02.json": ("empty", 0),
        "2025-07-02/zero_2025-07-02.json": ("invalid_json", None),
        "2025-07-02/single_2025-07-02.json": ("invalid_json", None),
        "2025-07-02/nan_2025-07-02.json": ("invalid_json", None),
        "2025-07-02/scalar_2025-07-02.json": ("non_object", 1),
        "2025-07-02/bare_2025-07-02.json": ("loaded", 1),
        "2025-07-02/ok_2025-07-02.json": ("loaded", 2),
        "msg_date=2025-07-02/channel_name=x/part-0.json": ("loaded", 2),
        "msg_date=2025-07-02/channel_name=y/part-0.json": ("invalid_json", None),
        "msg_date=2025-07-02/channel_name=z/part-0.json": ("empty", 0),
    }


def test_explode_positions_and_values(spark):
    files = _files(spark, [
        ("l/2025-07-01/a_2025-07-01.json", '[{"id":2,"n":9007199254740993},{"id":1,"id":4}]'),
        ("l/msg_date=2025-07-01/channel_name=b/p.json", '{"id":1}\r\n\n{"id":2}'),
    ])
    el = lake.explode_elements(lake.classify(files)).collect()
    got = {(r["file_path"][2:3], r["pos"]): json.loads(r["message_data"]) for r in el}
    assert got[("2", 0)] == {"id": 2, "n": 9007199254740993}
    assert got[("2", 1)] == {"id": 4}
    assert got[("m", 0)] == {"id": 1} and got[("m", 1)] == {"id": 2}
