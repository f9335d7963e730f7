import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from chanlake.llm import warc

LARGE = "<p>large page</p>" * 20
PAGES = [(1, "https://a.example/1", LARGE), (2, "https://a.example/ä b", LARGE), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
         (7, "u", "ሠላም\r\n\r\nWARC/1.1\r\n" * 30), (8, "x\r\ny: z", "".join(random.Random(1).choices("abc\r\n", k=50_000))), (None, "u", LARGE), (10, "u", "end" * 40), (10, "u", "end" * 40)]


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "extra", 1) for p in PAGES], "page_id long, url string, html string, record string, payload int")
    archives = warc.write_archives(pages, f"{scratch}/warc", chunk_bytes=1000)
    rows = warc.read_archives(archives, chunk_bytes=700).collect()
    assert max(len(r["data"]) for r in rows) <= 700
    records = {}
    for r in sorted(rows, key=lambda r: r["chunk"]):
        records.setdefault((r["archive"], r["offset"]), []).append(r)
    found = {}
    for chunks in records.values():
        last = chunks[-1]
        assert [r["chunk"] for r in chunks] == list(range(len(chunks))) and [r["last"] for r in chunks] == [False] * (len(chunks) - 1) + [True]
        payload, digest = b"", hashlib.sha256()
        for r in chunks if last["record_type"] == "response" else ():
            payload += r["data"]
            digest.update(r["data"])
            assert r["digest"] == digest.hexdigest()
        found.setdefault(last["record"], []).append((last["record_type"], last["refers_to"], last["payload_bytes"], last["digest"], payload))
    texts = {i: (html or "").encode() for i, _, html in PAGES}
    assert {i: len(r) for i, r in found.items()} == {i: 1 + (i == 10) for i in texts}
    for i, parts in found.items():
        refers = 1 if i == 2 else None
        text = texts[i]
        assert set(parts) == {("revisit" if refers else "response", refers, len(text), hashlib.sha256(text).hexdigest(), b"" if refers else text)}


def write(out, record, payload, size=3):
    """Append a record whose payload comes in small pieces."""
    chunks = [payload[i : i + size] for i in range(0, len(payload), size)]
    warc.write_record(out, record, "u", len(payload), hashlib.sha256(payload).hexdigest(), chunks)


def test_payloads_pass_in_chunks(spark):
    """No row holds more than a chunk, also of a payload with many bytes a letter."""
    html = F.col("html").cast("binary")
    pages = spark.createDataFrame([(1, "ሠ" * 5000), (2, "ሠ" * 5000), (3, ""), (3, "x" * 2000), (3, "x" * 2000)], "id long, html string")
    rows = warc.payload_chunks(pages, "id", html, F.lit("u"), chunk_bytes=1000).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["row"], r["chunk"])):
        assert len(r["data"]) <= 1000
        found.setdefault((r["record"], r["row"], r["refers_to"]), []).append(bytes(r["data"]))
    assert sorted((i, to, b"".join(c).decode()) for (i, _, to), c in found.items() if i != 2) == [
        (1, None, "ሠ" * 5000)] + sorted([(3, None, ""), (3, None, "x" * 2000), (3, None, "x" * 2000)])
    assert [(to, b"".join(c).decode()) for (i, _, to), c in found.items() if i == 2] == [(1, "ሠ" * 5000)]


def test_missing_chunk_stops_the_writer():
    with pytest.raises(ValueError):
        warc.write_record(io.BytesIO(), 1, "u", 6, hashlib.sha256(b"onetwo").hexdigest(), [b"one"])


def test_members_are_plain_gzip():
    out = io.BytesIO()
    write(out, 1, b"one")
    start = out.tell()
    write(out, 2, b"two")
    second = gzip.decompress(out.getvalue()[start:])
    assert second.startswith(b"WARC/1.1\r\n") and second.endswith(b"two\r\n\r\n")


def test_damage_is_noticed():
    out = io.BytesIO()
    write(out, 1, b"payload" * 50)
    text = gzip.decompress(out.getvalue())
    for damaged in (text.replace(b"payload", b"damaged", 1), text[:-100]):
        with pytest.raises(ValueError):
            list(warc.read_chunks(io.BytesIO(gzip.compress(damaged)), "made up"))


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"{scratch}/warc")).count() == 0
