import random

import numpy as np
import pytest

from chanlake.llm import quality_vote


def made_up(rng, good):
    """A made-up text: sentences, or repeated shouting."""
    if good:
        return ". ".join(" ".join(rng.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)], k=9)) for _ in range(rng.randrange(2, 12)))
    return " ".join(rng.choices(["BUY", "NOW!!!", "$$$", "CLICK", "http://x.example/1", "FREE"], k=rng.randrange(10, 90)))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    labels = [i % 2 for i in range(200)]
    return quality_vote.fit([made_up(rng, y).encode() for y in labels], labels)


def test_vote_equals_a_plain_search(model):
    rng = random.Random(1)
    texts = [made_up(rng, i % 2).encode() for i in range(40)]
    for vector, score in zip(model.project(texts), model.score(texts)):
        near = sorted(((float(np.dot(vector, v)), y) for v, y in zip(model.vectors, model.labels)), reverse=True)[: quality_vote.NEIGHBOURS]
        weights = [max(c, 0) ** quality_vote.SHARPNESS for c, _ in near]
        assert score == pytest.approx(sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights), abs=1e-6)


def test_tells_unseen_texts_apart(model):
    rng = random.Random(2)
    scores = model.score([made_up(rng, i % 2).encode() for i in range(100)])
    assert np.mean((scores >= 0.5) == (np.arange(100) % 2 == 1)) >= 0.95


def test_held_out_labels_are_predicted(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    scored = quality_vote.quality_scores(spark, tables).where("held_out")
    judged = scored.join(spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null"), "doc_id").select("predicted", "quality").collect()
    assert len(judged) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in judged]) >= 0.85


def test_odd_rows_and_no_labels(documents, odd_rows, model):
    docs = documents(odd_rows)
    scores = [r["score"] for r in quality_vote.score_documents(docs, model).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    untrained = quality_vote.fit([], [])
    assert {r["score"] for r in quality_vote.score_documents(docs, untrained).collect()} == {0.5}
    assert quality_vote.score_documents(docs.limit(0), model).count() == 0
