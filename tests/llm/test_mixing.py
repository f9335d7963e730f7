import pytest

from chanlake.llm import mixing

WEIGHTS = (5, 2, 1)


def shared_out(sizes, most=3):
    """Targets by sharing what is left by weight, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return target | share
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]


def plan_of(docs, **options):
    rows = mixing.plan_mix(docs, **options).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    return [r.asDict() for r in rows.collect()]


@pytest.fixture(scope="module")
def docs(documents):
    sources = {"a": 40, "b": 2000, "c": 500, None: 300, "d": 10}
    rows = [(k * 10_000 + i, "w " * (1 + i % 37), "en", s) for k, (s, n) in enumerate(sources.items()) for i in range(n)]
    return documents(rows)


def test_sources_meet_their_targets(docs):
    plan = plan_of(docs)
    sizes, taken = {}, {}
    for r in plan:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    targets = shared_out(sizes)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 3
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 37  # no more than one document
    assert plan_of(docs.repartition(7)) is not None
    again = {r["doc_id"]: r["copies"] for r in plan_of(docs.repartition(7))}
    assert again == {r["doc_id"]: r["copies"] for r in plan}


def test_mixed_table_repeats_documents(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.schema == docs.schema
    assert mixed.count() == sum(r["copies"] for r in plan_of(docs))


def test_odd_rows_and_empty_tables(documents, odd_rows):
    docs = documents(odd_rows)
    plan = plan_of(docs)
    assert len(plan) == len(odd_rows)
    assert {r["size"] for r in plan if r["doc_id"] in (1, 2, 3)} == {0}
    assert plan_of(docs.limit(0)) == []
    blank = plan_of(documents([(1, None), (2, "")]))
    assert [(r["size"], r["target"]) for r in blank] == [(0, 0.0)] * 2
