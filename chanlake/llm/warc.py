"""Write records to WARC archives and read them back, in chunks of bounded size.

A record passes as rows of (record, chunk number, bytes).  Each chunk that is read carries the
digest of the payload up to its end, so the last one has the digest of the whole payload.  Only
the scan of the input table holds a payload whole; shuffles, writers and readers hold chunks.  Records that repeat an
earlier payload are written as revisits, without it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import session
from chanlake.llm import common
from chanlake.sources import fs

CHUNK_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 100
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = ("archive string, offset long, record_type string, record long, refers_to long, uri string, "
                "payload_bytes long, chunk int, last boolean, data binary, digest string")
_ARROW_CHUNK = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record", pa.int64()),
    ("refers_to", pa.int64()), ("uri", pa.string()), ("payload_bytes", pa.int64()), ("chunk", pa.int32()),
    ("last", pa.bool_()), ("data", pa.binary()), ("digest", pa.string())])
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


# ------------------------------------------------------------------- writing
def payload_chunks(pages: DataFrame, key: str, payload: Column, uri: Column, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut each payload into rows of ``chunk`` and ``data``, with what is known of its record.

    row names the input row, size and print are the payload's length and SHA-256 digest.
    An empty payload has one empty chunk.  refers_to is the smallest key with the same
    payload.  It is null for that record itself, for unique payloads and for those under
    100 bytes.  Rows with a null key are never revisits or referred to.
    """
    rows = pages.select(F.col(key).cast("long").alias("record"), uri.alias("uri"), payload.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("print"))
    large = rows.where((F.col("size") >= LEAST_REVISIT_BYTES) & F.col("record").isNotNull())
    first = common.settle(large.groupBy("print").agg(F.min("record").alias("first"), F.count("*").alias("n"))
                               .where("n > 1").drop("n"), "warc-repeats")
    last = F.greatest(F.ceil(F.col("size") / chunk_bytes) - 1, F.lit(0)).cast("int")
    cut = (rows.withColumn("row", F.monotonically_increasing_id()).withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
               .withColumn("data", F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))).drop("payload"))
    # All chunks of a row have the same print and salt, so they stay in one partition.
    refers = F.when(F.col("record") > F.col("first"), F.col("first"))
    return common.join_hot(cut, first, ["print"], "row").withColumn("refers_to", refers).drop("first")


def _head(kind: str, record: int | None, uri: str | None, refers_to: int | None, digest: str, length: int) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:record:{'' if record is None else record}>",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}"]
    if uri:
        # Only what may not stand in a header is escaped.
        lines.append("WARC-Target-URI: " + quote(uri, safe="".join(map(chr, range(33, 127)))))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {length}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_record(out: BinaryIO, record: int | None, uri: str | None, size: int, digest: str, chunks: Iterable[bytes],
                 refers_to: int | None = None) -> None:
    """Append one gzip member with one record, whose payload comes in ``chunks``.

    Fails if the chunks don't have the stated digest.  A revisit is written without them.
    """
    http = _HTTP_HEAD % size
    revisit = refers_to is not None
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    length = len(http) + (0 if revisit else size)
    out.write(pack.compress(_head("revisit" if revisit else "response", record, uri, refers_to, digest, length) + http))
    if not revisit:
        found = hashlib.sha256()
        for chunk in chunks:
            found.update(chunk)
            out.write(pack.compress(chunk))
        if found.hexdigest() != digest:
            raise ValueError(f"the chunks of record {record} don't match its digest")
    out.write(pack.compress(b"\r\n\r\n") + pack.flush())


def write_archives(pages: DataFrame, path: str, key: str = "page_id", html: str = "html", url: str = "url",
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one archive per partition into the folder ``path``; returns their paths.

    A null text is an empty payload.  Each attempt of a task writes a file of its own, and
    only the files of successful attempts are returned, so a repeated task does no harm.
    """
    spark = pages.sparkSession
    fs.mkdirs(spark, path)
    folder = fs.qualify(spark, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        name, out, records = f"part-{uuid.uuid4().hex}.warc.gz", None, 0
        rows = (row for batch in batches for row in zip(*(batch[c] for c in columns)))
        for _, chunks in groupby(rows, key=lambda row: row[0].as_py()):
            start = next(chunks)
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            record, uri, size, digest, refers_to = (v.as_py() for v in start[1:-1])
            write_record(out, record, uri, size, digest, (row[-1].as_py() for row in chain([start], chunks)), refers_to)
            records += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records], pa.int64())], ["archive", "records"])

    columns = ["row", "record", "uri", "size", "print", "refers_to", "data"]
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = payload_chunks(pages, key, payload, F.col(url).cast("string"), chunk_bytes)
    # A revisit needs one row only, and no payload.
    rows = (rows.where("refers_to is null or chunk = 0").withColumn("data", F.when(F.col("refers_to").isNull(), F.col("data")))
                .sortWithinPartitions("row", "chunk").select(*columns))
    return common.settle(rows.mapInArrow(write, "archive string, records long"), "warc-archives")


# ------------------------------------------------------------------- reading
class _Members:
    """Reads the text of consecutive gzip members piece by piece."""

    def __init__(self, raw: BinaryIO, chunk_bytes: int) -> None:
        self.raw, self.chunk_bytes = raw, chunk_bytes
        self.unpack, self.packed, self.text, self.at = zlib.decompressobj(31), b"", b"", 0

    def fill(self) -> bool:
        """Get more text; false at the end of the file."""
        while True:
            if self.unpack.eof:
                self.packed, self.unpack = self.unpack.unused_data, zlib.decompressobj(31)
            if not self.packed:
                self.packed = self.raw.read(self.chunk_bytes)
                if not self.packed:
                    return False
            more = self.unpack.decompress(self.packed, self.chunk_bytes)
            self.packed = self.unpack.unconsumed_tail
            if more:
                self.text += more
                return True

    def take(self, size: int) -> bytes:
        """Up to ``size`` bytes, at least one unless the file ends."""
        if not self.text and not self.fill():
            return b""
        found, self.text = self.text[:size], self.text[size:]
        self.at += len(found)
        return found

    def head(self) -> bytes:
        """The bytes up to an empty line, without it; empty at the end of the file."""
        while (end := self.text.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                if self.text.strip():
                    raise ValueError("the archive ends within a header")
                return b""
        return self.take(end + 4)[:-4]


def _number(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:record:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def read_chunks(raw: BinaryIO, archive: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The payload chunks of an archive's records, as rows of ``CHUNK_SCHEMA``.

    An empty payload and a revisit have one empty chunk.  A revisit's digest and size are
    those of the payload it refers to.
    """
    text = _Members(raw, chunk_bytes)
    while True:
        start = text.at
        head = text.head()
        if not head:
            return
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        left = int(fields["Content-Length"])
        http = text.head()
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        left -= len(http) + 4
        kind = fields["WARC-Type"]
        about = (archive, start, kind, _number(fields["WARC-Record-ID"]), _number(fields.get("WARC-Refers-To")),
                 fields.get("WARC-Target-URI"), size)
        stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        digest, chunk = hashlib.sha256(), 0
        while left:
            data = text.take(min(left, chunk_bytes))
            if not data:
                raise ValueError(f"{archive} ends within a record")
            left -= len(data)
            digest.update(data)
            if not left and digest.hexdigest() != stated:
                raise ValueError(f"{archive}: the record at {start} doesn't match its digest")
            yield *about, chunk, not left, data, digest.hexdigest()
            chunk += 1
        if not chunk:
            yield *about, 0, True, b"", stated
        end = b""
        while len(end) < 4:
            end += text.take(4 - len(end)) or b"?"
        if end != b"\r\n\r\n":
            raise ValueError(f"{archive}: the record at {start} has no end")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives in column ``archive``; an archive is read by one task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                store, path = pafs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None) as raw:
                    held, size = [], 0
                    for row in read_chunks(raw, archive, chunk_bytes):
                        held.append(row)
                        size += len(row[-2])
                        if size >= chunk_bytes or len(held) >= 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ARROW_CHUNK)], schema=_ARROW_CHUNK)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ARROW_CHUNK)], schema=_ARROW_CHUNK)

    # One archive per task: without this, small manifests would be read by a single task.
    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(read, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and report each record."""
    archives = write_archives(common.read(spark, tables_dir, "pages"), session.new_work_dir(spark, "warc"))
    return read_archives(archives).where("last").select(
        F.col("record").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", "refers_to", "archive", "offset")
