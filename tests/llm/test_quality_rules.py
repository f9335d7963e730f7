import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chanlake.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    """The measures of one text, counted plainly."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
            "n_stutters": sum(a == b for a, b in zip(words, words[1:]))}


def test_measures_equal_a_plain_count(documents, odd_rows):
    rng = random.Random(3)
    texts = [text for _, text, *_ in odd_rows]
    for _ in range(150):  # few distinct words, so that windows and lines repeat
        parts = rng.choices(["a", "b", "#c", "ä\U0001f600", " ", "\n", "\n\n", "\x0b", "a b a b a b a b a b\n", " "], k=rng.randrange(1, 60))
        texts.append(rng.choice(["", " "]).join(parts))
    docs = documents(list(enumerate(texts)))
    found = docs.select("doc_id", quality_rules.text_measures(F.col("text")).alias("m")).select("doc_id", "m.words.*", "m.lines.*", "m.n_symbols")
    for row in found.collect():
        row = row.asDict()
        assert row == {"doc_id": row["doc_id"]} | measured(texts[row["doc_id"]])


def text_of(rng, words=60):
    return " ".join(rng.choices([f"word{i}" for i in range(3000)], k=words))


def test_thresholds_follow_language_and_source(documents):
    """Many symbols are usual in one source and stand out in the other."""
    rng = random.Random(5)
    marked = lambda text, n: text + " " + "#" * n
    rows = [(i, marked(text_of(rng), rng.randrange(3)), "en", "news") for i in range(300)]
    rows += [(1000 + i, marked(text_of(rng), 60 + rng.randrange(40)), "en", "code") for i in range(300)]
    rows += [(5000, marked(text_of(rng), 80), "en", "news"), (5001, marked(text_of(rng), 80), "en", "code")]
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(documents(rows)).collect()}
    assert 5000 not in kept and 5001 in kept
    assert len(kept) >= 599


def test_source_with_much_junk_keeps_its_rule(documents):
    """A third of one source is made-up junk; it stands alone, or beside other sources."""
    rng = random.Random(6)
    junk = [(i, text_of(rng) + " " + "#" * (150 if i % 3 == 0 else 0), "en", "junk") for i in range(600)]
    others = [(1000 * k + i, text_of(rng), lang, source) for k, (lang, source) in enumerate([("en", "news"), ("de", "web")], 1)
              for i in range(300)]
    for rows in (junk, junk + others[:300], junk + others[300:]):
        kept = {r["doc_id"] for r in quality_rules.keep_good_documents(documents(rows)).collect()}
        assert kept == {i for i, *_ in rows if i >= 1000 or i % 3}


def test_range_that_all_sources_share_is_usual(documents):
    """A third of the documents has some symbols, in each source."""
    rng = random.Random(7)
    rows = [(i, text_of(rng) + " " + "#" * (50 if i % 3 == 0 else 0), "en", f"source {i % 2}") for i in range(600)]
    assert quality_rules.keep_good_documents(documents(rows)).count() == 600


def test_word_length_follows_the_language(documents):
    """Long words are usual in one language only; a small language without spaces isn't judged by the others."""
    rng = random.Random(8)
    letters = lambda low, high, words=80: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(low, high))) for _ in range(words))
    rows = [(i, letters(2, 8), "en", f"source {i % 2}") for i in range(500)]
    rows += [(1000 + i, letters(6, 12), "fi", "web") for i in range(300)]
    rows += [(2000 + i, letters(30, 50, 25), "th", "web") for i in range(20)]
    odd = [(5000, letters(7, 12), "en", "source 0"), (5001, letters(7, 12), "fi", "web"),
           (5002, letters(1, 2), "en", "source 1"), (5003, letters(2, 8, 20) + " " + "x" * 25, "en", "source 0")]
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(documents(rows + odd)).collect()}
    assert kept == {i for i, *_ in rows} | {5001, 5003}


def test_odd_rows_and_empty_tables(documents, odd_rows):
    docs = documents(odd_rows)
    judged = quality_rules.judge_documents(docs)
    assert judged.count() == len(odd_rows)
    assert judged.where("n_words < 20 and kept").count() == 0
    kept = quality_rules.keep_good_documents(docs)
    assert kept.schema == docs.schema
    assert [r["doc_id"] for r in kept.collect()] == [4]
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0
