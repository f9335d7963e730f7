import pytest
from pyspark.sql import functions as F

CASES = [
    (None, "image/png", True, None, None),
    ("photo", None, True, "photo", "jpg"),
    ("photo", "image/jpeg", False, "photo_download_failed", "jpg"),
    ("photo", None, None, "photo_download_failed", "jpg"),
    ("document", "image/png", True, "document_image", "png"),
    ("document", "image/svg+xml", True, "document_image", "svg+xml"),
    ("document", "x-image/foo", True, "document_image", "foo"),
    ("document", "image/png", False, "document_image_download_failed", "png"),
    ("document", "video/mp4", True, "document_other", "mp4"),
    ("document", "IMAGE/PNG", True, "document_other", "PNG"),
    ("document", "", True, "document_other", ""),
    ("document", None, True, "document_other", None),
    ("poll", "image/png", True, "other", "png"),
]


def test_paths_and_labels(spark):
    from chanlake.functions.channels import channel_label, name_from_path, url_channel_name
    df = spark.createDataFrame([(None, 7, " https://t.me/@Shop_A/ "), ("", 8, "@shop_b"),
                                ("x", 9, "http://t.me/shop_c")],
                               "u string, e long, url string")
    rows = df.select(channel_label(F.col("u"), F.col("e")).alias("l"),
                     url_channel_name(F.col("url")).alias("n")).collect()
    assert [r["l"] for r in rows] == ["7", "8", "x"]
    assert [r["n"] for r in rows] == ["", "shop_b", "shop_c"]
    paths = spark.createDataFrame(
        [("C:\\d\\2025-07-01\\a_b_2025-07-01.json",),
         ("/l/msg_date=2025-07-01/channel_name=Zed/part-0.json",), ("/l/x.json",)], "p string")
    names = [r["n"] for r in paths.select(name_from_path(F.col("p")).alias("n")).collect()]
    assert names == ["a_b", "Zed", None]
    from chanlake.functions.channels import AS_WRITTEN_NAME_PATTERN
    lit = spark.createDataFrame([("C:\\d\\images\\2025-07-01\\a_b_2025-07-01.json",)], "p string")
    assert lit.select(name_from_path(F.col("p"), (AS_WRITTEN_NAME_PATTERN,))).first()[0] == \
        "2025-07-01"
