import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_clean_texts(spark, data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns, name
        assert name == "mixing" or docs.count() <= before
        before = docs.count()
    assert before > 0


def test_table_loaded_twice_counts_once(spark, documents):
    rows = [(i, " ".join(f"word{i}x{j}" for j in range(40))) for i in range(20)]
    other = [(3, "another text with the id of document three"), (None, "a text without an id"), (None, "a text without an id")]
    found = corpus_pipeline.drop_near_copies(spark, documents(rows + rows + other), "")
    assert sorted(map(str, found.select("doc_id", "text").collect())) == sorted(map(str, documents(rows + other).select("doc_id", "text").collect()))


def test_empty_table_passes(spark, documents):
    docs = documents([])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.count() == 0, name
