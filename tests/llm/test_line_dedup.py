import random
import re

from chanlake.llm import line_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cleaned(docs):
    """Texts without windows that stand earlier, found plainly. ``docs``: id to text."""
    first, found = {}, []
    for doc_id, text in docs.items():
        lines = [(i, line.rstrip(" ")) for i, line in enumerate((text or "").split("\n")) if WORD.search(line)]
        runs = [lines[i : i + 3] for i in range(max(1, len(lines) - 2))] if lines else []
        runs += [lines[i : i + n] for n in (1, 2) for i in range(len(lines) - n + 1)
                 if sum(len(WORD.findall(line)) for _, line in lines[i : i + n]) >= 50]
        for at, run in enumerate(runs):
            kind = "alone" if len(run) == 1 and at >= max(1, len(lines) - 2) else "run"
            window, start = (kind, *(line for _, line in run)), run[0][0]
            found.append((window, doc_id, start, run[-1][0]))
            first[window] = min(first.get(window, (doc_id, start)), (doc_id, start))
    cut = {}
    for window, doc_id, start, end in found:
        if first[window] != (doc_id, start):
            cut.setdefault(doc_id, set()).update(range(start, end + 1))
    return {d: t if d not in cut else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in cut[d]) for d, t in docs.items()}


def test_equals_a_plain_search(documents):
    rng = random.Random(2)
    passage = "p " * 55
    lines = [f"line {i}" for i in range(12)] + ["", " ", passage, "line 1  ", "q " * 30, "r " * 20, "s " * 29]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(0, 14))) for i in range(200)}
    found = line_dedup.remove_repeated_lines(documents(list(texts.items()))).select("row.doc_id", "text").collect()
    assert dict(map(tuple, found)) == cleaned(texts)


def test_passage_shared_by_many_documents_stays_once(documents):
    """The documents are made up; 2,000 of them share three lines."""
    rows = [(i, f"start {i}\nfirst shared\nsecond shared\nthird shared\nend {i}") for i in range(2000)]
    found = line_dedup.keep_first_passages(documents(rows))
    texts = dict(found.select("doc_id", "text").collect())
    assert texts[0] == rows[0][1]
    assert all(texts[i] == f"start {i}\nend {i}" for i in range(1, 2000))
    assert found.where("n_chars <> length(text)").count() == 0


def test_two_lines_of_fifty_words_stay_once(documents):
    """The lines around the passage differ, or there are none."""
    passage = "a " * 24 + "a\n" + "b " * 25 + "b"  # 25 and 26 words
    short = "c " * 24 + "c\n" + "d " * 23 + "d"  # 25 and 24 words
    rows = [(1, f"one\n{passage}\ntwo\n{short}\nthree"), (2, f"four\n{passage}\nfive\n{short}\nsix"), (3, passage),
            (4, f"{passage}\nseven")]
    texts = dict(line_dedup.keep_first_passages(documents(rows)).select("doc_id", "text").collect())
    assert texts == {1: rows[0][1], 2: f"four\nfive\n{short}\nsix", 4: "seven"}


def test_odd_rows_and_empty_tables(documents, odd_rows):
    docs = documents(odd_rows)
    kept = line_dedup.keep_first_passages(docs)
    assert kept.schema == docs.schema
    assert kept.count() == len(odd_rows)  # rows that share an id are one document
    assert line_dedup.keep_first_passages(docs.limit(0)).count() == 0
    copies = documents([(1, "one\ntwo\nthree"), (2, "one\ntwo\nthree"), (3, None)])
    assert sorted(r["doc_id"] for r in line_dedup.keep_first_passages(copies).collect()) == [1, 3]
