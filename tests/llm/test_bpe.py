import os
import random
import struct

import pyarrow as pa
import pytest

from chanlake.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def check(found, texts, library):
    for r in found:
        ids = library.encode(texts[r["key"]] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}I", r["ids"])) == ids, texts[r["key"]]
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_any_text_equals_the_library(documents, odd_rows, vocabulary, library):
    rng = random.Random(4)
    texts = [text for _, text, *_ in odd_rows]
    pools = ["abcdeXYZ 'strellvmd0123456789._-", "äößİǅΣςσ é̈", "ሠላም፡ 中文。", " \t\n\x0b\x0c\r\x1c\x85  ​﻿ab'",
             "\U0001f600\U0001f468‍\U0001f469️ ①½٥१", "".join(map(chr, range(32, 0x600)))]
    for _ in range(1500):
        texts.append("".join(rng.choices(rng.choice(pools), k=rng.randrange(1, 80))))
    for _ in range(500):  # any code point but surrogates
        texts.append("".join(chr(c) for c in (rng.randrange(1, 0x30000) for _ in range(20)) if not 0xD800 <= c < 0xE000))
    texts += ["<|endoftext|>", "a<|startoftext|>b <|endoftext|>", "<|ENDOFTEXT|>", "a" * 5000, "ab" * 3000]
    check(bpe.tokenize(documents(list(enumerate(texts))), vocabulary).collect(), texts, library)


def test_documents_equal_the_library(spark, data_dir, vocabulary, library):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    found = bpe.tokenize(docs, vocabulary).collect()
    assert len(found) == docs.count()
    check([r for r in found if r["key"] is not None], texts, library)


def test_empty_table(documents, vocabulary):
    assert bpe.tokenize(documents([]), vocabulary).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, documents, vocabulary):
    """All texts in one batch would be held several times over by each worker."""
    docs = documents([(i, "many long words " * 1000) for i in range(1500)]).coalesce(1)
    bpe.tokenize(docs, vocabulary)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    assert max(r["size"] for r in docs.select("text").mapInArrow(sizes, "size long").collect()) < 8 << 20


def test_plain_texts_need_no_second_tokenizer(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        codec = bpe.TextCodec(f.read())
    assert len(list(codec.encode_batch(["Plain words.", "中文 and é"]))) == 2
    assert "library" not in vars(codec)
