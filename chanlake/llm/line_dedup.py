"""Remove passages that repeat anywhere in a collection, by windows of three lines.

Every run of three consecutive lines is hashed, and so are one or two lines that are long
enough to be a passage by themselves.  A window found more than once stays where
it comes first, by document id and position; each later occurrence marks its lines, and
the marked spans are merged and cut.  Every line removed still stands somewhere earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import common

WINDOW_LINES = 3
PARAGRAPH_WORDS = 50


def line_windows(text: Column) -> Column:
    """The windows of a text: an array of (a, b, start, end).

    ``a`` and ``b`` are two hashes of the lines, ``start`` and ``end`` line numbers from 0.
    Lines without a word don't count.  A text with fewer than three lines is one window.
    A line of at least 50 words is also a window by itself, and so are two consecutive
    lines that have 50 words together.
    """
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                        lambda line, i: F.struct(F.rtrim(line).alias("text"), i.alias("i"),
                                                 F.regexp_count(line, F.lit(common.WORD)).alias("words")))
    filled = F.filter(lines, lambda x: x["words"] > 0)

    def windows(rows: Column) -> Column:
        hashes = F.struct(F.transform(rows, lambda x: F.xxhash64(F.lit(1), x["text"])).alias("a"),
                          F.transform(rows, lambda x: F.xxhash64(F.lit(2), x["text"])).alias("b"))

        def runs(h: Column) -> Column:
            last = F.greatest(F.size(rows) - (WINDOW_LINES - 1), F.lit(1))
            run = F.transform(F.sequence(F.lit(1), last), lambda j: F.struct(
                F.xxhash64(F.slice(h["a"], j, WINDOW_LINES)).alias("a"),
                F.xxhash64(F.slice(h["b"], j, WINDOW_LINES)).alias("b"),
                F.get(rows, j - 1)["i"].alias("start"),
                F.get(rows, F.least(j + (WINDOW_LINES - 2), F.size(rows) - 1))["i"].alias("end")))
            # A text of two lines is a run already, with the hashes that a pair has.
            long_pairs = F.filter(F.sequence(F.lit(1), last + 1), lambda j: (F.size(rows) >= WINDOW_LINES) & (
                F.get(rows, j - 1)["words"] + F.get(rows, j)["words"] >= PARAGRAPH_WORDS))
            pairs = F.transform(long_pairs, lambda j: F.struct(
                F.xxhash64(F.slice(h["a"], j, 2)).alias("a"), F.xxhash64(F.slice(h["b"], j, 2)).alias("b"),
                F.get(rows, j - 1)["i"].alias("start"), F.get(rows, j)["i"].alias("end")))
            long = F.filter(rows, lambda x: x["words"] >= PARAGRAPH_WORDS)
            alone = F.transform(long, lambda x: F.struct(
                F.xxhash64(F.lit(3), x["text"]).alias("a"), F.xxhash64(F.lit(4), x["text"]).alias("b"),
                x["i"].alias("start"), x["i"].alias("end")))
            return F.concat(run, pairs, alone)

        return F.when(F.size(rows) > 0, F.transform(F.array(hashes), runs)[0])

    return F.transform(F.array(filled), windows)[0]


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with later occurrences: ``key`` and ``spans``, an ordered array of
    (start, end) line numbers that do not overlap.

    Rows with a null key take no part.  Rows that share a key count as one document.
    """
    return common.settle_result(docs.sparkSession, "line-spans", lambda: _repeated_spans(docs, key, text))


def _repeated_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    found = (docs.where(docs[key].isNotNull())
                 .select(docs[key].alias("key"), F.explode(line_windows(docs[text])).alias("w"))
                 .select("key", "w.*"))
    found = common.settle(found, "line-windows")
    first = (found.groupBy("a", "b").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    first = common.settle(first, "line-first")
    repeated = common.likely_keys(found, "a", first.select("a"))
    later = (common.join_hot(repeated, first, ["a", "b"], "key", "inner")
                   .where(F.struct("key", "start") != F.col("first")))
    ordered = F.array_sort(F.collect_set(F.struct("start", "end")))

    def merge(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        touches = (F.size(done) > 0) & (x["start"] <= F.try_element_at(done, F.lit(-1))["end"] + 1)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))
                      ).otherwise(F.concat(done, F.array(x)))

    nothing = F.array().cast("array<struct<start:int,end:int>>")
    # A document's windows are at most three times as many as its lines, so the set is bounded by a text.
    return later.groupBy("key").agg(ordered.alias("spans")).select(
        F.col("key").alias(key), F.aggregate("spans", nothing, merge).alias("spans"))


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the lines of ``spans``; unchanged if ``spans`` is null or empty."""
    def cut(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), F.transform(spans, lambda s: s["end"]))
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(lines)))
        kept = F.zip_with(ends, starts, lambda e, s: F.slice(lines, e + 2, F.greatest(s - e - 1, F.lit(0))))
        return F.array_join(F.flatten(kept), "\n")

    return F.when(F.size(spans) > 0, F.transform(F.array(F.split(text, "\n")), cut)[0]).otherwise(text)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (all columns as they were), ``text`` without repeated passages and ``spans``."""
    spans = repeated_spans(docs, key, text)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[key].alias("_key"))
    spans = spans.select(F.col(key).alias("_key"), "spans")
    # Only texts that may have spans are shuffled.
    touched = common.likely_keys(rows, "_key", spans.select("_key")).join(spans, "_key", "left")
    others = common.likely_keys(rows, "_key", spans.select("_key"), hit=False).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return touched.unionByName(others).select("row", cut_spans(F.col("row")[text], F.col("spans")).alias("text"), "spans")


def keep_first_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages removed, columns unchanged otherwise.

    Documents of which nothing is left are dropped.  Texts without repeats stay as they
    are, blank and null ones included.  A column ``n_chars`` follows the new text.
    """
    cleaned = remove_repeated_lines(docs, key, text)
    cleaned = cleaned.where(F.col("spans").isNull() | F.col("text").rlike(common.WORD))
    changed = {text: F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after line deduplication.

    Returns doc_id, text, n_removed (lines cut) and spans, the line numbers cut.
    """
    docs = common.read(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"] + 1)
    return remove_repeated_lines(docs).select(
        F.col("row.doc_id").alias("doc_id"), "text", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"), "spans")
