"""Score documents for quality by a vote of their nearest labelled neighbours.

Documents become vectors of terms: words, word shapes and levels of repetition.  A
truncated singular value decomposition of labelled documents gives a latent space.  The
labelled vectors are broadcast; each document is compared with all of them by blocked
cosine products, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import common

# The model is fitted on at most so many labelled documents, the same ones in every run.
MOST_LABELLED = 4096
MOST_TERMS = 20_000
RANK = 48
NEIGHBOURS = 25
SHARPNESS = 8  # weights are cosines to this power
FOLDS, TEST_FOLD = 3, 1
_ROWS_AT_ONCE = 256

# Every byte's class: a letter (non-ASCII ones too), a capital, a digit, space or itself.
_CLASSES = bytes(
    32 if b in b" \t\n\v\f\r" else 97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
    for b in range(256))
_RUNS = re.compile(rb"([aA0])\1+")


def terms(text: bytes | None) -> tuple[dict[bytes, int], ...]:
    """Counts of a text's words, word shapes and repetition levels, in this order."""
    text = text or b""
    words = text.lower().split()
    shapes = Counter(_RUNS.sub(rb"\1", text.translate(_CLASSES)).split())
    levels = {}
    if words:
        runs = max(1, len(words) - 3)
        repeats = {
            b"run": 1 - len(set(zip(words, words[1:], words[2:], words[3:]))) / runs if len(words) > 3 else 0,
            b"next": sum(map(bytes.__eq__, words, words[1:])) / len(words)}
        lines = [line for line in text.split(b"\n") if line]
        repeats[b"line"] = 1 - len(set(lines)) / len(lines)
        # Levels are on a root scale, so that small shares are told apart.
        levels = {b"%s %d" % (name, round(8 * share**0.5)): 1 for name, share in repeats.items()}
    return Counter(words), shapes, levels


@dataclass
class VoteModel:
    """Term indexes and weights, the latent space, and the labelled vectors in it."""

    index: tuple[dict[bytes, int], ...]
    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def known_terms(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and weights of a text's known terms; each kind of term has length one."""
        cols, values = [np.empty(0, np.int64)], [np.empty(0)]
        for index, counts in zip(self.index, terms(text)):
            known = [(index[t], n) for t, n in counts.items() if t in index]
            if known:
                found, n = np.array(known, np.int64).T
                value = (1 + np.log(n)) * self.weight[found]
                cols.append(found)
                values.append(value / np.linalg.norm(value))
        return np.concatenate(cols), np.concatenate(values)

    def project(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Unit vectors of texts in the latent space; zero if no term is known."""
        out = np.empty((len(texts), self.axes.shape[1]))
        for row, text in enumerate(texts):  # one by one, since a text may have very many terms
            cols, values = self.known_terms(text)
            out[row] = values @ self.axes[cols]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def score(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """The weighted share of label 1 among each text's neighbours.

        A text without known terms, such as an empty one, has no neighbours and gets the
        share of label 1 among all labelled documents.
        """
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        near = self.project(texts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 0) ** SHARPNESS
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[at]).sum(axis=1) / np.maximum(total, 1e-300), self.prior)


def fit(texts: Sequence[bytes | None], labels: Sequence[int], seed: int = 0) -> VoteModel:
    """Fit term weights and the latent space on labelled texts.

    Without any labelled text, every score is 0.5.
    """
    labels = np.asarray(labels, float)
    having: tuple[Counter, ...] = (Counter(), Counter(), Counter())  # texts by term
    for text in texts:
        for seen, counts in zip(having, terms(text)):
            seen.update(counts.keys())
    index, weight, size = [], [], 0
    for seen in having:
        kept = sorted((t for t, n in seen.items() if n > 1), key=lambda t: (-seen[t], t))[:MOST_TERMS]
        index.append({t: size + i for i, t in enumerate(kept)})
        weight += [np.log((1 + len(texts)) / seen[t]) + 0.1 for t in kept]
        size += len(kept)
    model = VoteModel(tuple(index), np.array(weight), np.zeros((size, 1)), np.zeros((0, 1)), labels, labels.mean() if len(labels) else 0.5)
    found = [model.known_terms(text) for text in texts]
    rows = np.repeat(np.arange(len(texts)), [len(cols) for cols, _ in found])
    if not len(rows):
        model.labels = labels[:0]
        return model
    cols, values = map(np.concatenate, zip(*found))

    # Randomized subspace iteration; the sparse products go term by term through blocks.
    def times(x: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), x.shape[1]))
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        for j in range(x.shape[1]):
            out[rows[starts], j] = np.add.reduceat(x[cols, j] * values, starts)
        return out

    def back(y: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(cols, y[rows, j] * values, size) for j in range(y.shape[1])], axis=1)

    rank = min(RANK, size, len(texts))
    basis = np.random.default_rng(seed).standard_normal((size, rank))
    for _ in range(4):
        basis = np.linalg.qr(back(times(basis)))[0]
    model.axes = basis
    model.vectors = model.project(texts)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> list:
    """Up to ``most`` (text, quality) rows outside the test fold, chosen by a hash of the id."""
    usable = labels.where("quality in (0, 1)").where(common.fold(F.col("doc_id"), FOLDS) != TEST_FOLD)
    chosen = (usable.groupBy("doc_id").agg(F.max("quality").alias("quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` rows
    return rows.select("doc_id", F.col("text").cast("binary").alias("text"), "quality").collect()


def score_documents(docs: DataFrame, model: VoteModel) -> DataFrame:
    """doc_id and score for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                scores = shared.value.score(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; fold 1 of 3 by document id is never learned from."""
    docs = common.read(spark, tables_dir, "documents")
    sample = sorted(labelled_sample(docs, common.read(spark, tables_dir, "labels")), key=lambda r: r["doc_id"])
    model = fit([r["text"] for r in sample], [r["quality"] for r in sample])
    return score_documents(docs, model).select(
        "doc_id", (common.fold(F.col("doc_id"), FOLDS) == TEST_FOLD).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
