import random
import re
from collections import Counter

import pytest

from chanlake.llm import phrases


def plain_phrases(docs, most):
    """Collocations counted and scored one by one; ``docs`` has (text, lang) rows."""
    counts = {}
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter()) if lang != "" else counts.setdefault("", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        covered = {p[i : i + 2] for p, a in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i : i + 2]]}
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:most], 1):
            found[lang, rank] = (text.decode(), -a, left, right, n, -score)
    return found


@pytest.mark.parametrize("ranges, at_once", [(1, 10**6), (7, 500)])
def test_phrases_equal_plain_counts(documents, monkeypatch, ranges, at_once):
    rng = random.Random(ranges)
    words = ["New", "york", "the", "of", "Ärzte", "a\x01b", "\x00", "ሠላም", "one,two", "end.", "x", "y", "z:", "w\n", "q\tr"]
    texts = [" ".join(rng.choices(words, weights=range(1, 16), k=rng.randrange(60))) for _ in range(400)]
    docs = [(t, rng.choice(["en", "de", None, ""])) for t in texts] + [(None, "en"), ("", None), (" \n. ", "fr"), ("new york city. " * 500, "en")]
    size = sum(len((t or "").encode()) for t, _ in docs)
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 300)
    table = documents([(i, t, lang, "web") for i, (t, lang) in enumerate(docs)])
    for most in (2000, 5):
        found = {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in 
                 phrases.collocations(table, most=most, range_bytes=size // ranges, together=3).collect()}
        assert found == plain_phrases(docs, most) and found


def test_scores_are_exact_for_large_counts(spark):
    a, left, right = 987_654_321_012_345, 987_654_321_012_346, 999_999_999_999_999_999
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.cut_score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_odd_rows_and_empty_tables(documents, odd_rows):
    docs = documents(odd_rows)
    assert phrases.collocations(docs).count() == 0
    assert {r["phrase"] for r in phrases.collocations(docs, least=2).where("lang = 'en'").collect()} == {"a short text"}
    assert phrases.collocations(docs.limit(0)).count() == 0
