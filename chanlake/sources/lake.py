"""The JSON message lake: listing, strict file classification and splitting.

A lake file is one row ``(file_path, body, size, modified_at)``.  Two layouts
exist.  In the array layout a file is exactly one JSON value: an array of
messages or one bare message object.  In the partitioned layout
(``.../msg_date=<day>/channel_name=<label>/part-*.json``) every non-blank line
is one JSON value.

Validation is strict, like a standard JSON parser: double quotes only, no
NaN, nothing but white space after the value.  Spark's JSON reader stops after
the first value, so the text is wrapped as ``[<text>, "<sentinel>"]`` and
parsed as an array of strings: the text is one valid value exactly when the
result holds two elements and the second is the sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.json_fields import STRICT_JSON

SENTINEL = "~chanlake-end-of-lake-file~"
LOADED, EMPTY, INVALID, NON_OBJECT = "loaded", "empty", "invalid_json", "non_object"


def is_json_name(path: Column) -> Column:
    """The loader only lists names ending in '.json' (case-sensitive)."""
    return path.endswith(".json")


def is_json_lines(path: Column) -> Column:
    return path.contains("/msg_date=") & path.contains("/channel_name=")


def _wrap(text: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]')),
                       "array<string>", STRICT_JSON)


def _is_one_value(wrapped: Column) -> Column:
    return (wrapped.isNotNull() & (F.size(wrapped) == 2)
            & F.coalesce(wrapped[1] == F.lit(SENTINEL), F.lit(False)))


def _document(body: Column):
    """(valid, elements) for a file that must be one JSON value."""
    wrapped = _wrap(body)
    value = wrapped[0]
    is_array = body.rlike(r"^\s*\[")
    elements = F.when(is_array, F.from_json(value, "array<string>", STRICT_JSON)).otherwise(
        F.array(value))
    return _is_one_value(wrapped), elements


def _lines(body: Column):
    """(valid, elements) for a JSON Lines file: one value per non-blank line."""
    lines = F.filter(F.split(body, "\n"), lambda l: ~l.rlike(r"^\s*$"))
    parsed = F.transform(lines, _wrap)
    valid = F.forall(parsed, _is_one_value)
    return valid, F.transform(parsed, lambda p: p[0])


def _is_object(e: Column) -> Column:
    return F.coalesce(F.ltrim(e).startswith("{"), F.lit(False))


def _no_disguised_text(text: Column, is_array: Column) -> Column:
    """False if an element is a JSON string, though its content starts like an object.

    Only texts that have such a string anywhere are parsed a second time.
    """
    suspect = text.rlike(r'"( |\\u0020)*(\{|\\u007[bB])')
    typed = F.from_json(F.when(is_array, text).otherwise(F.concat(F.lit("["), text, F.lit("]"))),
                        "array<struct<id:string>>", STRICT_JSON)
    objects = F.coalesce(F.forall(typed, lambda e: e.isNotNull()), F.lit(False))
    return F.when(suspect, objects).otherwise(F.lit(True))


def classify(files: DataFrame) -> DataFrame:
    """Add ``status``, ``n_elements`` and ``elements`` to lake file rows.

    status: 'invalid_json' if parsing fails; else 'empty' with no element;
    else 'non_object' if some element is not a JSON object; else 'loaded'.
    """
    path, body = F.col("file_path"), F.col("body")
    doc_valid, doc_elements = _document(body)
    lines_valid, lines_elements = _lines(body)
    jl = is_json_lines(path)
    with_parse = files.withColumn(
        "_valid", F.when(jl, lines_valid).otherwise(doc_valid)).withColumn(
        "elements", F.when(jl, lines_elements).otherwise(doc_elements))
    lines = F.filter(F.split(body, "\n"), lambda l: ~l.rlike(r"^\s*$"))
    undisguised = F.when(jl, F.forall(lines, lambda l: _no_disguised_text(l, F.lit(False)))
                         ).otherwise(_no_disguised_text(body, body.rlike(r"^\s*\[")))
    valid, elements = F.coalesce(F.col("_valid"), F.lit(False)), F.col("elements")
    status = (F.when(~valid, F.lit(INVALID))
              .when(F.size(elements) == 0, F.lit(EMPTY))
              .when(~(F.forall(elements, _is_object) & undisguised), F.lit(NON_OBJECT))
              .otherwise(F.lit(LOADED)))
    return (with_parse.withColumn("status", status)
            .withColumn("n_elements", F.when(valid, F.size(elements).cast("bigint")))
            .withColumn("elements", F.when(valid, elements))
            .drop("_valid"))


def list_files(lake_files: DataFrame) -> DataFrame:
    """The loader's directory walk: '.json' names only, zero-byte files included."""
    return lake_files.where(is_json_name(F.col("file_path")))


def new_files(lake_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Listed files whose exact path the raw table does not hold yet."""
    loaded = raw.select("file_path").distinct()
    return list_files(lake_files).join(loaded, "file_path", "left_anti")


def file_status(lake_files: DataFrame) -> DataFrame:
    return classify(list_files(lake_files)).select("file_path", "status", "n_elements")


def split_elements(files: DataFrame) -> DataFrame:
    """One row per element of files known to be loadable: their columns but the body, pos and message_data."""
    elements = F.when(is_json_lines(F.col("file_path")), _lines(F.col("body"))[1]).otherwise(_document(F.col("body"))[1])
    others = [c for c in files.columns if c not in ("body", "size", "modified_at")]
    return files.select(*others, F.posexplode(elements).alias("pos", "message_data"))


def explode_elements(classified: DataFrame) -> DataFrame:
    """One row per element of each loadable file: (file_path, pos, message_data)."""
    return (classified.where(F.col("status") == LOADED)
            .select("file_path", F.posexplode("elements").alias("pos", "message_data")))
