import numpy as np
import pytest

from chanlake.llm import vector_search


def nearest(vectors, queries, k):
    """Plain search: (query, rank) to (id, score)."""
    found = {}
    for q, x in queries.items():
        near = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q and len(y) == len(x))
        found |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(near[:k], 1)}
    return found


@pytest.mark.parametrize("k", [1, 20])
def test_exact_search_equals_plain_search(spark, k):
    rng = np.random.default_rng(k)
    points = np.round(rng.normal(size=(1500, 6)) * rng.uniform(0.1, 3, (1500, 1)), 1)  # rounded: ties occur
    points[300:420] = points[300]
    good = {i: p.tolist() for i, p in enumerate(points) if p.any()} | {9000 + i: [1.0, float(i)] for i in range(5)}
    bad = {10_000: None, 10_001: [0.0] * 6, 10_002: [1.0, None, 1.0, 1.0, 1.0, 1.0], 10_003: [float("nan")] * 6, 10_004: [float("inf")] * 6, 10_005: []}
    rows = spark.createDataFrame([(i, v) for i, v in {**good, **bad}.items()] + [(None, [1.0] * 6)], "id long, vector array<double>")
    found = vector_search.nearest(rows, rows.where("id % 15 = 0 or id >= 9000"), k=k, shard_rows=400).collect()
    expected = nearest(good, {i: v for i, v in good.items() if i % 15 == 0 or i >= 9000}, k)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    assert got.keys() == expected.keys() and len(found) == len(got)
    for at, (i, score) in expected.items():
        assert got[at][1] == pytest.approx(score, abs=1e-9)
        if got[at][0] != i:  # sums in another order may part or join ties in the last digit
            assert abs(np.dot(good[at[0]], good[got[at][0]]) - score) < 1e-9


def test_a_larger_factor_trades_recall(spark):
    rng = np.random.default_rng(0)
    points = {i: p.tolist() for i, p in enumerate(rng.normal(size=(3000, 4)))}
    rows = spark.createDataFrame(list(points.items()), "id long, vector array<double>")
    expected = {(q, i) for (q, _), (i, _) in nearest(points, {i: points[i] for i in range(0, 3000, 50)}, 10).items()}
    found = lambda factor: {(r["query_id"], r["vec_id"]) for r in vector_search.nearest(rows, rows.where("id % 50 = 0"), 10, factor).collect()}
    assert found(1.0) == expected
    assert len(found(2.0) & expected) >= 0.9 * len(expected)


def test_repeated_ids_count_once(spark):
    rng = np.random.default_rng(2)
    points = {i: p.tolist() for i, p in enumerate(rng.normal(size=(300, 4)))}
    repeats = [*points.items(), *points.items(), (7, [99.0] * 4), (20, [99.0] * 4)]  # larger vectors than those before
    rows = spark.createDataFrame(repeats, "id long, vector array<double>").repartition(5)
    found = vector_search.nearest(rows, rows.where("id % 20 = 0"), 10, shard_rows=100).collect()
    expected = nearest(points, {i: points[i] for i in range(0, 300, 20)}, 10)
    assert len(found) == len(expected)
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {at: i for at, (i, _) in expected.items()}


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1.0])], "id long, vector array<double>")
    assert vector_search.nearest(rows.limit(0), rows).count() == 0
    assert vector_search.nearest(rows, rows.limit(0)).count() == 0
    assert vector_search.nearest(rows, rows).count() == 0  # nothing but the query itself
