"""Fields of raw payloads and their types, so that a changed source is noticed before models break."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers need no value here, so their length doesn't matter.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_no_constant)


def payload_fields(payload: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON text; ``("", "invalid")`` if it isn't one JSON value.

    A member adds ``.`` and its key to the path, an array's element ``[]``.  Of a repeated
    key the last value counts.  Texts nested too deeply for the parser are invalid as well.
    """
    try:
        open_values = [("", _DECODER.decode(payload))]
    except (ValueError, RecursionError):
        return {("", "invalid")}
    found = set()
    while open_values:
        path, value = open_values.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    # Half of a surrogate pair can't be stored as text.
    return {(path.encode("utf-8", "replace").decode(), kind) for path, kind in found}


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())])))
def _fields(payloads: pa.Array) -> pa.Array:
    rows = [None if p is None else [{"path": path, "type": kind} for path, kind in payload_fields(p)] for p in payloads.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())])))


def schema_drift(raw: DataFrame) -> DataFrame:
    """One row per path and type in the payloads: how many have it, in how many load runs, and since and until when.

    Rows without a payload don't count.  Counts are taken per run first, so that a field of
    every payload is no hot group.
    """
    fields = raw.where("message_data is not null").select("loaded_at", F.explode(_fields("message_data")).alias("field"))
    by_run = fields.groupBy("field.path", "field.type", "loaded_at").agg(F.count("*").alias("payloads"))
    return by_run.groupBy("path", "type").agg(
        F.sum("payloads").alias("payloads"), F.count("loaded_at").alias("runs"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
