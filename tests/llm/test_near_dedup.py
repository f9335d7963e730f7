import random
from itertools import combinations

import pytest

from chanlake.llm import near_dedup


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(docs, size, percent):
    """Smallest id each document reaches, from all pairs."""
    sets = {d: shingles(t, size) for d, t in docs.items()}
    group = {d: d for d in docs}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in combinations(docs, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {d: (len(sets[d]), top(d)) for d in docs}


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_those_of_all_pairs(documents, size):
    rng = random.Random(size)
    texts = []
    for _ in range(12):  # chains of edits: the ends of a group need not be alike
        words = [f"w{rng.randrange(2000)}" for _ in range(rng.choice([3, 6, 80, 300]))]
        for _ in range(rng.randrange(1, 25)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(2000)}"
    rng.shuffle(texts)
    docs = dict(enumerate(texts))
    found = near_dedup.near_copies(documents(list(docs.items())), words=size).collect()
    assert {r["key"]: (r["n_shingles"], r["component"]) for r in found} == components(docs, size, 80)
    assert all(r["kept"] == (r["key"] == r["component"]) for r in found)


def test_large_group_of_different_copies(documents):
    """1,500 made-up copies, each with a word of its own, form one group."""
    body = " ".join(f"b{i}" for i in range(60))
    docs = documents([(i, f"{body} own{i}") for i in range(1500)] + [(5000, "Something else entirely, with more words")])
    assert sorted(r["doc_id"] for r in near_dedup.keep_one_of_each_group(docs).collect()) == [0, 5000]


def test_odd_rows_and_empty_tables(documents, odd_rows):
    docs = documents(odd_rows)
    found = near_dedup.near_copies(docs).collect()
    assert len(found) == len(odd_rows)
    assert {r["key"]: r["n_shingles"] for r in found if r["key"] in (1, 2, 3)} == {1: 0, 2: 0, 3: 0}
    assert all(r["kept"] for r in found)
    kept = near_dedup.keep_one_of_each_group(docs)
    assert kept.schema == docs.schema and kept.count() == len(odd_rows)
    assert near_dedup.near_copies(docs.limit(0)).count() == 0
