import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chanlake.llm import language_model


def sentences(rng, n):
    """Made-up texts in which each word allows few next ones."""
    out = []
    for _ in range(n):
        word, text = rng.randrange(50), []
        for _ in range(rng.randrange(1, 30)):
            text.append(f"Word{word}")
            word = (3 * word + rng.randrange(2)) % 50
        out.append(" ".join(text))
    return out


@pytest.fixture(scope="module")
def trained(documents):
    texts = sentences(random.Random(1), 2000) + [None, "", "rare1 rare2"]
    docs = documents(list(enumerate(texts)))
    return texts, language_model.fit(docs.select(F.col("text").cast("binary").alias("text")))


def test_scores(documents, odd_rows, trained):
    texts, (model, counts) = trained
    seen = Counter(t for text in texts for t in language_model.tokens((text or "").encode()))
    total = sum(seen.values())
    assert (model.train_tokens, model.train_words) == (total, len(seen))
    new = [t for _, t, *_ in odd_rows] + sentences(random.Random(2), 200) + ["rare2 never rare1"]
    found = language_model.score_texts(documents(list(enumerate(new))), model, counts).collect()
    assert len(found) == len(new)
    for r in found:
        tokens = language_model.tokens((new[r["doc_id"]] or "").encode())
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(t in seen for t in tokens))
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens))
        assert r["score"] < 0
    usual = [r for r in found if r["doc_id"] >= len(odd_rows)]
    assert sum(r["score"] for r in usual) > 0.75 * sum(r["base_score"] for r in usual)  # nearer to 0


def test_continuations_add_up_to_one(trained):
    texts, (model, _) = trained
    np.testing.assert_allclose((10.0**model.log_after).sum(axis=1), 1, atol=1e-4)
    # Within each class, the words seen in training and one place for unseen words share everything.
    shares = np.zeros(language_model.CLASSES)
    for word, n in model.table.items():
        of = model.classes[word]
        if of >= language_model.OWN_CLASSES:
            shares[of] += (n + 1) / 10 ** model.log_totals[of]
    assert (shares <= 1 + 1e-9).all()


def test_words_outside_the_table_count_in_full(documents, trained, monkeypatch):
    texts, (model, counts) = trained
    docs = documents(list(enumerate(texts[:100])))
    score = lambda: {r["doc_id"]: (r["n_known"], round(r["base_score"], 6)) for r in language_model.score_texts(docs, model, counts).collect()}
    whole = score()
    monkeypatch.setattr(model, "table", {w: model.table[w] for w in list(model.table)[:10]})
    assert score() == whole


def test_empty_table(documents):
    docs = documents([])
    model, counts = language_model.fit(docs.select(F.col("text").cast("binary").alias("text")))
    assert language_model.score_texts(docs, model, counts).count() == 0
    assert language_model.score_texts(documents([(1, "a b")]), model, counts).first()["n_known"] == 0
