"""Strict casts from extracted text to typed columns.

A present value that cannot take its type fails the query, like the
warehouse's own casts.  Integers accept JSON integers or integer text with
surrounding white space; timestamps accept ISO-8601 date-times (UTC when no
offset is given); booleans accept JSON booleans and PostgreSQL's spellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean spellings (PostgreSQL boolean input: the words true/false,
# yes/no, on/off, 1/0 and their unambiguous prefixes, case-insensitive).
TRUE_WORDS = ["t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"]
FALSE_WORDS = ["f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"]

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_BLANKS = " \t\n\r\f"
# A day and a time; the cast alone would also take '2024' or '12:30'.
_DATE_TIME = r"^[+-]?\d{4,6}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"


def strip(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(text, F.lit(_BLANKS))


def valid_bigint(text: Column) -> Column:
    # Spark's string-to-integer cast ignores surrounding white space itself.
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def valid_timestamp(text: Column) -> Column:
    return strip(text).rlike(_DATE_TIME) & strip(text).try_cast("timestamp").isNotNull()


def valid_boolean(text: Column) -> Column:
    return F.lower(strip(text)).isin(TRUE_WORDS + FALSE_WORDS)


def _fail(field: str, type_name: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"invalid input for {type_name} field '{field}': "),
                                  text))


def to_bigint(text: Column, field: str) -> Column:
    return (F.when(text.isNull(), F.lit(None).cast("bigint"))
            .when(valid_bigint(text), text.try_cast("bigint"))
            .otherwise(_fail(field, "bigint", text)))


def to_timestamp(text: Column, field: str) -> Column:
    parsed = F.when(strip(text).rlike(_DATE_TIME), strip(text).try_cast("timestamp"))
    return (F.when(text.isNull(), F.lit(None).cast("timestamp"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(_fail(field, "timestamp", text)))


def to_boolean(text: Column, field: str) -> Column:
    word = F.lower(strip(text))
    value = F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(
        _fail(field, "boolean", text))
