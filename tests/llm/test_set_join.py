import random
import time
from itertools import combinations

import numpy as np
import pytest

from chanlake.llm import common, set_join


def plain_groups(docs, size, percent):
    """Per document the size of its set and the smallest id it reaches, from all pairs."""
    sets, group = {}, {d: d for d in docs}
    for d, text in docs.items():
        words = (text or "").encode().lower().split()
        sets[d] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    for a, b in combinations(docs, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in docs}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 60)])
def test_groups_equal_those_of_all_pairs(documents, size, percent):
    rng = random.Random(percent)
    passage = [f"common{i}" for i in range(30)]
    texts = []
    for _ in range(14):  # chains of edits around a passage that all share
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([2, 5, 12, 60, 200]))]
        words[len(words) // 2 : len(words) // 2] = passage if rng.random() < 0.5 else []
        for _ in range(rng.randrange(1, 25)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"W{rng.randrange(900)}"
    rng.shuffle(texts)
    docs = dict(enumerate(texts))
    found = set_join.similar_texts(documents(list(docs.items())), words=size, percent=percent).collect()
    assert {r["key"]: (r["n"], r["component"]) for r in found} == plain_groups(docs, size, percent)


def test_large_groups(documents):
    """Made-up copies: 1,500 with a word of their own each, and 1,500 that differ too much to be linked."""
    body = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(i, f"{body('near')} own{i}") for i in range(1500)]
    rows += [(2000 + i, f"{body('far')} " + " ".join(f"own{i}x{j}" for j in range(12))) for i in range(1500)]
    found = {r["key"]: r["component"] for r in set_join.similar_texts(documents(rows)).collect()}
    assert found == {i: 0 if i < 1500 else i for i, _ in rows}


def test_few_pairs_of_edited_copies_are_compared(documents, monkeypatch):
    """Made-up copies with up to three words changed: one with few changes links most others."""
    rng = random.Random(3)
    docs = {}
    for i in range(400):
        words = [f"w{j}" for j in range(150)]
        for at in rng.sample(range(150), rng.choice([0, 1, 2, 3, 3])):
            words[at] = f"own{i}x{at}"
        docs[i] = " ".join(words)
    compared, derive = [], set_join._derived_links
    monkeypatch.setattr(set_join, "_derived_links", lambda pairs, *rest: compared.append(pairs.count()) or derive(pairs, *rest))
    found = set_join.similar_texts(documents(list(docs.items())), words=4, percent=85).collect()
    assert {r["key"]: (r["n"], r["component"]) for r in found} == plain_groups(docs, 4, 85)
    assert sum(compared) < 2 * len(docs)


def test_shuffle_files_go_with_each_step(spark, documents):
    """Left to the driver's garbage collection, those of all steps may fill the disks."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for f in files.getAllFiles().mkString("\n").split("\n") if (name := f.rpartition("/")[2]).startswith("shuffle_")}
    before, until = shuffled(), time.monotonic() + 20
    rows = common.settle(spark.range(10_000).repartition(8, "id"), "rows")
    while (left := shuffled() - before) and time.monotonic() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not left
    assert rows.count() == 10_000


def test_odd_rows_and_empty_tables(documents, odd_rows):
    docs = documents(odd_rows)
    found = set_join.similar_texts(docs).collect()
    assert len(found) == len(odd_rows)
    assert all(r["component"] == r["key"] for r in found)
    assert {r["key"]: r["n"] for r in found if r["key"] in (1, 2, 3, 5)} == {1: 0, 2: 0, 3: 0, 5: 1}
    assert set_join.similar_texts(docs.limit(0)).count() == 0


def test_likely_keys_miss_none(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "key")
    wanted = rows.where("key % 50 = 0")
    some, others = (common.likely_keys(rows, "key", wanted, hit) for hit in (True, False))
    assert some.join(wanted, "key", "left_anti").count() == 98_000 - others.count()
    assert some.count() < 2100 and some.join(wanted, "key").count() == 2000
    assert common.likely_keys(rows, "key", wanted.limit(0)).count() == 0
