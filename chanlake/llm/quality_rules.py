"""Filter documents by quality rules whose thresholds adapt to each language and source.

For every rule a quantile sketch per language and source describes what is usual there.
Sketches merge, so a small group borrows the sketch of its language, and a small language
that of the whole table.  A document fails a rule if its measure lies far above the usual
spread.  A group without outliers loses nothing, whatever its level is.  What is usual is
taken from the better half of a group and from the other sources, so that a source doesn't
accept its junk for having much of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import common

SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Rule name: the least spread it assumes, so that groups without variation get room.
RULES = {"symbol_share": 0.02, "dup_line_share": 0.15, "repeat_share": 0.1, "stutter_share": 0.02,
         "long_words": 0.2, "short_words": 0.2}
# How long words are depends on the language, so these rules never borrow from other languages.
LANGUAGE_RULES = ("long_words", "short_words")
# The mean length of n words is trusted to this many letters divided by the root of n.
LENGTH_ERROR = 6.0
SPREADS = 3.0
SKETCH_K = 1024
LEAST_GROUP = 200


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice in a document."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            twin = lambda x, i: (F.coalesce(F.get(rows, i + 1)["h"] == x["h"], F.lit(False))
                                 | F.coalesce(F.get(rows, i - 1)["h"] == x["h"], F.lit(False)))
            return F.array_sort(F.transform(F.filter(rows, twin), lambda x: x["i"]))

        return F.aggregate(
            _bind(ordered, positions), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"])

    def paired(runs: Column, step: int) -> Column:
        """Hashes of runs twice as long, from each run and the one ``step`` places on."""
        return _bind(runs, lambda h: F.transform(F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))),
                                                 lambda x, i: F.xxhash64(F.get(h, i), x)))

    windows = paired(paired(paired(hashes, 1), 2), 4)
    return _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; all are 0 for a null or blank text.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier line), n_repeat_words (words in eight-word
    windows found twice or more) and n_stutters (words equal to the one before).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(common.WORD))

    def of_words(w: Column) -> Column:
        return _bind(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(h).cast("long").alias("n_repeat_words"),
            F.size(F.filter(h, lambda x, i: F.coalesce(F.get(h, i - 1) == x, F.lit(False))))
             .cast("long").alias("n_stutters")))

    of_lines = _bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")
    return F.struct(_bind(common.words(text), of_words).alias("words"), of_lines.alias("lines"),
                    symbols.alias("n_symbols"))


def _rule_values() -> dict[str, Column]:
    """Each rule's measure; the higher, the worse.

    long_words is the least mean word length that a text of its size surely has, and
    short_words the greatest one, negated.  So a few odd words don't reject a short text.
    """
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    length, error = share("word_chars", "n_words"), LENGTH_ERROR / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    return {"long_words": length - error, "short_words": -(length + error),
            "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"), "stutter_share": share("n_stutters", "n_words")}


def fences(measured: DataFrame) -> DataFrame:
    """The highest accepted value of each rule per ``lang_key`` and ``source_key``.

    A fence lies ``SPREADS`` interquartile ranges above the upper quartile.  Junk may reach
    down to that quartile, so the range counts only as far as it is usual: twice the lower
    half's, or the median range of the language's sources, of which one can't raise it.
    A small group takes the sketch of its language.  A small language takes that of the whole
    table, or has no fence for a rule in ``LANGUAGE_RULES``.
    A fence is rounded, so that the sketches' small random error doesn't decide about documents.
    """
    quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
    sketches = (measured.where("n_words > 0").groupBy("lang_key", "source_key")
                        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r, F.lit(SKETCH_K)).alias(r) for r in RULES]))
    sketches = common.settle(sketches, "quality-sketches")
    large = F.col("n") >= LEAST_GROUP
    # Of an even number of ranges, the lower one in the middle counts.
    ranges = [F.percentile_approx(F.when(large, quantile(F.col(r), 0.75) - quantile(F.col(r), 0.25)), 0.5).alias(f"range_{r}")
              for r in RULES]
    merged = [F.sum("n").alias("n"), F.count_if(large).alias("groups"), *ranges,
              *[F.kll_merge_agg_double(r, F.lit(SKETCH_K)).alias(r) for r in RULES]]
    by_lang = sketches.groupBy("lang_key").agg(*merged)
    overall = sketches.agg(*merged)
    rename = lambda df, prefix: df.select(*[F.col(c).alias(c if c == "lang_key" else prefix + c) for c in df.columns])
    every = (sketches.join(rename(by_lang, "lang_"), "lang_key")
                     .join(F.broadcast(rename(overall, "all_"))))  # one row

    def fence(rule: str, spread: float) -> Column:
        sketch = F.when(F.col("n") >= LEAST_GROUP, F.col(rule)).when(F.col("lang_n") >= LEAST_GROUP, F.col(f"lang_{rule}"))
        if rule not in LANGUAGE_RULES:
            sketch = sketch.otherwise(F.col(f"all_{rule}"))
        low, middle, high = (quantile(sketch, q) for q in (0.25, 0.5, 0.75))
        usual = (F.when(F.col("lang_groups") > 1, F.col(f"lang_range_{rule}"))
                  .when(F.col("all_groups") > 1, F.col(f"all_range_{rule}")))
        widest = F.greatest(2 * (middle - low), usual, F.lit(spread))  # skips a null
        upper = F.least(high, middle + widest)
        return F.round(upper + SPREADS * F.greatest(F.least(high - low, widest), F.lit(spread)), 2).alias(f"most_{rule}")

    return every.select("lang_key", "source_key", *[fence(r, s) for r, s in RULES.items()])


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    carry: Sequence[str] | None = None) -> DataFrame:
    """Per document: ``row`` (its columns, or those in ``carry``), the measures, base_failed and kept.

    base_failed marks documents under 20 words or with over 30% repeated words.  kept
    is false for these and for documents beyond a fence of their language and source.
    Null languages and sources form groups of their own.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("k"), docs[c].cast("string")), F.lit("-"))
    rows = docs.select(F.struct(*[docs[c] for c in carry or docs.columns]).alias("row"), name(lang).alias("lang_key"),
                       name(source).alias("source_key"), text_measures(docs[text]).alias("m"))
    measured = rows.select("row", "lang_key", "source_key", "m.words.*", "m.lines.*", "m.n_symbols").withColumns(_rule_values())
    measured = common.settle(measured, "quality-measures")  # measured once, read twice
    limits = common.settle(fences(measured), "quality-fences")
    base_failed = ((F.col("n_words") < LEAST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    usual = F.lit(True)
    for rule in RULES:
        usual = usual & F.coalesce(F.col(rule) <= F.col(f"most_{rule}"), F.lit(True))
    return (common.join_hot(measured, limits, ["lang_key", "source_key"], "word_chars")
                  .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & usual))


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass all rules, columns unchanged.

    Text, language and source decide alone.  So only a digest of them is stored with the
    measures, and only documents that may have a rejected digest are shuffled.
    """
    parts = [F.coalesce(F.concat(F.lit("k"), docs[c].cast("string")), F.lit("-")) for c in (lang, source, text)]
    rows = docs.withColumn("_digest", F.md5(F.concat_ws("\0", *parts)))
    rejected = common.settle_result(docs.sparkSession, "quality-rejected", lambda: (
        judge_documents(rows, text, lang, source, carry=["_digest"]).where("not kept").select("row._digest").distinct()))
    return common.without_keys(rows, "_digest", rejected).drop("_digest")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document of the table."""
    docs = common.read(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_documents(docs, carry=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "n_stutters")
