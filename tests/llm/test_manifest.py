import random
from hashlib import sha256
from zlib import crc32

import pytest

from chanlake.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes`` and each one's siblings, run by run."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for j, own in enumerate(owners[at : at + 8]):
                for i in own:
                    paths[i].append((run[:j], run[j + 1 :]))
            above.append(digest(*run))
            above_owners.append(sum(owners[at : at + 8], []))
        nodes, owners = above, above_owners
    return nodes[0], paths


def plain_manifest(rows):
    """What the job returns for (doc_id, source, lang, n_chars, text) rows with distinct ids."""
    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: digest(*map(sized, row))
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(r for r in rows if r[2] == lang)
        trees[lang] = (own, *plain_tree([leaf(r) for r in own]))
    root, upper = plain_tree([trees[x][1] for x in langs])
    found = {}
    for lang, above in zip(langs, upper):
        own, subroot, paths = trees[lang]
        for row, path in zip(own, paths):
            text = row[4]
            if text is not None and crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf((*row[:4], text))
            for before, after in path + above:
                node = digest(*before, node, *after)
            proof = digest(*[s for before, after in path + above for s in before + after])
            found[row[0]] = (leaf(row), subroot, root, proof, node, node == root)
    return found


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 500, 4095, 4096])
def test_places_in_the_log(leaves):
    height = manifest.tree_height(leaves)
    digests = [digest(str(i)) for i in range(leaves)]
    log = [x.decode() for x in manifest.append_log([d.encode() for d in digests], height)]
    root, paths = plain_tree(digests)
    assert log[-1] == root
    for i in {0, leaves // 2, leaves - 1}:
        assert manifest.siblings(log, i, leaves, height) == [("".join(a), "".join(b)) for a, b in paths[i]]


@pytest.mark.parametrize("rows", [1, 40, 5000])  # 5,000 take two tiers
def test_documents_equal_a_plain_manifest(spark, tmp_path, rows):
    rng = random.Random(rows)
    langs = [None, "", "de", "en"] if rows < 5000 else ["en"] * 99 + ["ሀ"]
    docs = [(i * 3 - 50, rng.choice([None, "web", "books"]), rng.choice(langs), rng.choice([None, i]),
             rng.choice([None, "", f"Text ÄB {i}", f"lower {i}"])) for i in range(rows)]
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in manifest.verified_documents(spark, str(tmp_path)).collect()}
    assert found == plain_manifest(docs)


def test_odd_rows_and_empty_tables(documents, odd_rows):
    docs = documents(odd_rows)
    rows = docs.withColumn("digest", manifest.record_hash([docs[c] for c in docs.columns]))
    proved = manifest.prove_records(rows, "digest", "doc_id", "lang")
    folded = proved.select("root", manifest.fold_path(proved["row.digest"], proved["path"]).alias("folded"), "row.*").collect()
    assert len(folded) == len(odd_rows) and all(r["root"] == r["folded"] for r in folded)
    assert manifest.prove_records(rows.limit(0), "digest", "doc_id", "lang").count() == 0
