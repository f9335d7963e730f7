"""Find objects in small greyscale pictures with a linear window detector."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DETECTIONS = "path string, label_id long, label string, left int, top int, score long"
PNG_START = b"\x89PNG\r\n\x1a\n"


def grey_pixels(content: bytes | None) -> np.ndarray | None:
    """The pixels of a PNG file with 8-bit grey values and unfiltered rows; None if unreadable."""
    if not content or not content.startswith(PNG_START):
        return None
    at, packed, shape = len(PNG_START), [], None
    while at + 8 <= len(content):
        size, kind = struct.unpack_from(">I4s", content, at)
        body = content[at + 8 : at + 8 + size]
        if kind == b"IHDR" and len(body) == 13 and body[8:] == b"\x08\0\0\0\0":
            shape = struct.unpack_from(">II", body)
        elif kind == b"IDAT":
            packed.append(body)
        at += size + 12
    if shape is None or 0 in shape:
        return None
    width, height = shape
    reader = zlib.decompressobj()
    try:
        rows = reader.decompress(b"".join(packed), height * (width + 1) + 1)
    except zlib.error:
        return None
    if not reader.eof or len(rows) != height * (width + 1):
        return None
    lines = np.frombuffer(rows, np.uint8).reshape(height, width + 1)
    return None if lines[:, 0].any() else lines[:, 1:].astype(np.int64)


def find_objects(pixels: np.ndarray, weights: np.ndarray, bias: int) -> list[tuple[int, int, int]]:
    """(left, top, score) of the windows that score above 0, best first.

    Windows around one object all score; of those that overlap only the best stays, on ties
    the upper left one.
    """
    size = len(weights)
    if min(pixels.shape) < size:
        return []
    windows = np.lib.stride_tricks.sliding_window_view(pixels, (size, size))
    scores = np.einsum("ijkl,kl->ij", windows, weights) + bias
    found = []
    for top, left in sorted(np.argwhere(scores > 0).tolist(), key=lambda at: (-scores[at[0], at[1]], at)):
        if all(abs(top - y) >= size or abs(left - x) >= size for x, y, _ in found):
            found.append((left, top, int(scores[top, left])))
    return found


def detect_objects(previews: DataFrame, detector: DataFrame) -> DataFrame:
    """One row per object found in ``previews`` (path, content).

    ``detector`` is the model, one row per label; it is sent to every task whole.
    """
    model = [(r.label_id, r.label, np.array(r.weights, np.int64).reshape(r.size, r.size), r.bias)
             for r in detector.select("label_id", "label", "size", "weights", "bias").toLocalIterator()]

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                pixels = grey_pixels(content.as_py())
                if pixels is not None:
                    rows += [(path, label_id, label, *at) for label_id, label, weights, bias in model
                             for at in find_objects(pixels, weights, bias)]
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["path", "label_id", "label", "left", "top", "score"])

    return previews.select("path", "content").mapInArrow(detect, DETECTIONS)


def message_images(previews: DataFrame, fct: DataFrame) -> DataFrame:
    """(path, channel_id, message_id) for each preview named after a message of the fact."""
    name = r"^images/[^/]+/([^/]+)/(0|[1-9][0-9]*)\.[^/.]+\z"
    named = previews.select("path", F.regexp_extract("path", name, 1).alias("channel_name"),
                            F.regexp_extract("path", name, 2).try_cast("long").alias("message_id"))
    messages = fct.where(F.col("channel_name").isNotNull()).select("channel_name", "message_id", "channel_id").distinct()
    return named.where("channel_name <> ''").join(messages, ["channel_name", "message_id"]).select("path", "channel_id", "message_id")


def content_report(images: DataFrame, detections: DataFrame) -> DataFrame:
    """Per channel and label: pictures showing it, objects found and the share of all pictures.

    ``images`` has all pictures of messages, ``detections`` (channel_id, message_id, path,
    label_id, label, objects) what was found in them.
    """
    pictures = images.groupBy("channel_id").agg(F.count(F.lit(1)).alias("pictures"))
    found = detections.groupBy("channel_id", "label_id").agg(
        F.min("label").alias("label"), F.count(F.lit(1)).alias("images"), F.sum("objects").alias("objects"))
    return found.join(pictures, "channel_id").select(
        "channel_id", "label_id", "label", "images", "objects", (F.col("images") / F.col("pictures")).alias("image_share"))
