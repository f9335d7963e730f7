"""Prepare the documents of a table folder for training, stage by stage.

Each stage reads what the one before it wrote, so a run that loses executors repeats only
the stage at hand.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chanlake.llm import bpe, common, line_dedup, mixing, near_dedup, quality_rules

VOCABULARY = "word_bpe_49k.json"


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document, and documents left empty by it."""
    return line_dedup.keep_first_passages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of a document loaded repeatedly."""
    return near_dedup.keep_one_of_each_group(near_dedup.drop_repeated_rows(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source by its weight; some of them repeatedly."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the vocabulary in ``$TOKENIZER_DIR``: doc_id, ids, decoded."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.tokenize(docs, vocabulary).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded texts."""
    docs = common.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.settle(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
