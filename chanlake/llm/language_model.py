"""Score texts with a log-bilinear neural language model.

The model predicts a token's class from the token before it.  Frequent words are classes of
their own; the other words share classes by their ending, and within a class a word is
as likely as its count says.  A class's score is the product of two learned vectors plus a
bias.  They are trained by noise-contrastive estimation on how often classes follow each
other in all training texts.  Blocked matrix products over all classes then normalise the
scores, so the probabilities of all continuations add up to one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import common

FOLDS, TEST_FOLD = 7, 2
END = b""  # the token after a text's last word, and the context of its first
TABLE_WORDS = 131_072  # counts of so many words are broadcast; those of others are joined
OWN_CLASSES, ENDING_CLASSES = 1536, 512
CLASSES = OWN_CLASSES + ENDING_CLASSES
WIDTH = 48
NOISE = 10
EPOCHS = 12
_FLUSH_WORDS = 200_000
_ROWS_AT_ONCE = 500


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and the end token."""
    found = (text or b"").lower().split()
    found.append(END)
    return found


class Classes(dict):
    """Word to class: own classes are stored, those by ending are computed."""

    def __missing__(self, word: bytes) -> int:
        return OWN_CLASSES + zlib.crc32(word[-3:]) % ENDING_CLASSES


# ------------------------------------------------------------- corpus statistics
def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all rows of ``texts`` (column ``text``, binary)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text.as_py()))
                if len(seen) > _FLUSH_WORDS:
                    yield out()
                    seen.clear()
        yield out()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_totals(counts: DataFrame, classes: Classes) -> np.ndarray:
    """Per class the sum of its words' counts plus one each, and one for unseen words."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES, np.int64)
        for batch in batches:
            of = np.fromiter(map(classes.__getitem__, batch["word"].to_pylist()), np.int64, batch.num_rows)
            np.add.at(sums, of, batch["n"].to_numpy() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(sums)], ["class", "n"])

    found = counts.mapInArrow(total, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    totals = np.ones(CLASSES)
    for row in found:
        totals[row["class"]] += row["n"]
    return totals


def class_pairs(texts: DataFrame, classes: Classes) -> np.ndarray:
    """How often each class follows each other one: a matrix of contexts by classes.

    Its size is fixed, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                flat = [END]  # each text begins after the end of another
                for text in batch["text"][at : at + _ROWS_AT_ONCE]:
                    flat += tokens(text.as_py())
                of = np.fromiter(map(classes.__getitem__, flat), np.int64, len(flat))
                sums += np.bincount(of[:-1] * CLASSES + of[1:], minlength=len(sums))
        pairs = np.flatnonzero(sums)
        for at in range(0, len(pairs), 100_000):
            some = pairs[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(sums[some])], ["pair", "n"])

    found = texts.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(CLASSES * CLASSES, np.float32)
    matrix[found["pair"].to_numpy()] = found["n"].to_numpy()
    return matrix.reshape(CLASSES, CLASSES)


# ---------------------------------------------------------------------- training
def train(pairs: np.ndarray, width: int = WIDTH, epochs: int = EPOCHS, seed: int = 0) -> np.ndarray:
    """Log10 probabilities of each class after each other one, from their pair counts.

    Noise-contrastive estimation tells pairs of the corpus from pairs whose second part
    is drawn from the overall class frequencies, ``NOISE`` for each real one.  All classes
    serve as noise with their expected number, instead of a random draw.
    """
    rng = np.random.default_rng(seed)
    size = len(pairs)
    overall = (pairs.sum(axis=0) + 0.5).astype(np.float32)
    noise = overall / overall.sum()
    after = pairs.sum(axis=1, keepdims=True)
    log_noise = np.log(NOISE * noise)
    context = rng.normal(0, 0.1, (size, width)).astype(np.float32)
    target = rng.normal(0, 0.1, (size, width)).astype(np.float32)
    bias = np.log(noise)
    params = [context, target, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(epochs):
        rate = 0.03 * (1 - epoch / epochs) + 0.002
        for rows in np.array_split(rng.permutation(size), max(1, size // 128)):
            real = pairs[rows]
            # Contexts weigh by the root of their count, so that rare ones learn as well.
            weight = 1 / np.sqrt(np.maximum(after[rows], 1))
            scores = context[rows] @ target.T + bias
            is_real = 1 / (1 + np.exp(log_noise - scores))
            error = (real * (1 - is_real) - after[rows] * (NOISE * noise) * is_real) * weight
            slopes = [np.zeros_like(context), error.T @ context[rows], error.sum(axis=0)]
            slopes[0][rows] = error @ target
            step += 1
            for p, g, (m, v) in zip(params, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    out = np.empty((size, size), np.float32)
    for at in range(0, size, 256):
        scores = context[at : at + 256] @ target.T + bias
        top = scores.max(axis=1, keepdims=True)
        out[at : at + 256] = scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))
    return out / np.float32(np.log(10))


@dataclass
class Model:
    """All that scoring needs; its size does not grow with the corpus."""

    classes: Classes
    table: dict[bytes, int]  # counts of the most frequent words
    log_after: np.ndarray
    log_totals: np.ndarray  # log10 of the class totals; 0 for classes of one word
    train_tokens: int
    train_words: int


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Train on all rows of ``texts``; also returns the counts of all words."""
    counts = common.settle(word_counts(texts), "word-counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).collect()
    table = {bytes(r["word"]): r["n"] for r in top}
    own = [END, *[w for w in table if w != END][: OWN_CLASSES - 1]]
    classes = Classes({w: i for i, w in enumerate(own)})
    totals = class_totals(counts, classes)
    totals[:OWN_CLASSES] = 1
    return Model(classes, table, train(class_pairs(texts, classes)), np.log10(totals), n_tokens, n_words), counts


# ----------------------------------------------------------------------- scoring
def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score for each row (``doc_id``, ``text``).

    Null and blank texts have one token, the end.  base_score adds log10 of
    (count + 1) / (tokens + words + 1) over all tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        smooth = np.log10(m.train_tokens + m.train_words + 1)
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for text in batch["text"]:
                found = tokens(text.as_py())
                of = np.fromiter(map(m.classes.__getitem__, found), np.int64, len(found))
                n = np.fromiter((m.table.get(w, 0) for w in found), np.int64, len(found))
                log_n = np.log10(n + 1)
                # Words outside the table add their own log10(count + 1) later.
                own = of < OWN_CLASSES
                value = m.log_after[np.r_[m.classes[END], of[:-1]], of] + np.where(own, 0, log_n - m.log_totals[of])
                columns[0].append(len(found))
                columns[1].append(int((n > 0).sum()))
                columns[2].append(float(log_n.sum() - len(found) * smooth))
                columns[3].append(float(value.sum(dtype=np.float64)))
                columns[4].append([found[i] for i in np.flatnonzero(n == 0)])
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "others"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = common.settle(rows.mapInArrow(
        score, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, others array<binary>"), "lm-scores")
    rest = (scored.select("row", F.explode("others").alias("word")).join(counts, "word")
                  .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; fold 2 of 7 by document id is never learned from."""
    docs = common.read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = common.fold(F.col("doc_id"), FOLDS) == TEST_FOLD
    model, counts = fit(docs.where(~held_out).select(F.col("text").cast("binary").alias("text")))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
