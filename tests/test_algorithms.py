"""Iterative and approximate operators against brute-force versions on small
inputs built here, including odd rows (cycles, self-links, NULLs, ties)."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from chanlake.operators import graph, reports, sketches
from chanlake.schemas import MESSAGE_EXPORT


def _export(spark, rows):
    """rows: (entity_id, id, reply_to_msg_id, fwd_channel_id, username)"""
    base = dt.datetime(2024, 1, 1)
    full = []
    for e, i, r, f, u in rows:
        full.append((e, u, i, None, base, "m", *([None] * 10), None,
                     (base, (f, None, None), None, None) if f is not None else None,
                     None, (r, None, None, None) if r is not None else None,
                     None, None, None, None, None))
    return spark.createDataFrame(full, MESSAGE_EXPORT)


def _brute_roots(rows):
    exists = {(e, i) for e, i, *_ in rows}
    parent = {}
    for e, i, r, *_ in rows:
        if r is not None and (e, r) in exists:
            parent[(e, i)] = min(parent.get((e, i), r), r)
    out = {}
    for node in exists:
        seen, cur, depth = set(), node, 0
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur = (cur[0], parent[cur])
            depth += 1
        out[node] = (None, None) if cur in parent else (cur[1], depth)
    return out


def test_thread_roots_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for e in (1, 2):
        for i in range(1, 80):
            r = rng.choice([None, None, rng.randint(1, 90), i - 1 if i > 1 else None])
            rows.append((e, i, r, None, "c"))
    rows += [(3, 1, 2, None, "c"), (3, 2, 1, None, "c"), (3, 3, 2, None, "c"),
             (3, 4, 4, None, "c"), (3, 5, 5000, None, "c"), (3, 5, 5000, None, "c")]
    got = {(r["entity_id"], r["id"]): (r["root_id"], r["depth"])
           for r in graph.thread_roots(_export(spark, rows)).collect()}
    assert got == _brute_roots(rows)


def test_components_match_brute_force(spark):
    rows = [(1, 1, None, 2, "a"), (2, 1, None, 3, "b"), (4, 1, None, 4, "d"),
            (5, 1, None, 6, "e"), (7, 1, None, None, "g"), (8, 1, None, 5, "h")]
    got = {r["channel_id"]: (r["component_id"], r["component_size"])
           for r in graph.forward_components(_export(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 3), 6: (5, 3),
                   7: (7, 1), 8: (5, 3)}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    rows = []
    for n in range(60):
        e = rng.randint(1, 8)
        f = rng.choice([None, rng.randint(1, 10)])
        rows.append((e, n, None, f, "x"))
    got = {r["channel_id"]: r["rank"] for r in graph.forward_pagerank(_export(spark, rows)).collect()}
    nodes = sorted({e for e, *_ in rows} | {f for *_, f, _ in rows if f is not None})
    idx = {v: k for k, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    pairs = {(e, f, i) for e, i, _, f, _ in rows if f is not None and f != e}
    for e, f, _ in pairs:
        w[idx[e], idx[f]] += 1
    n = len(nodes)
    rank = np.full(n, 1 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        dangling = rank[out == 0].sum()
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        rank = 0.15 / n + 0.85 * (share @ w + dangling / n)
    for v in nodes:
        assert abs(got[v] - rank[idx[v]]) <= 1e-6 * rank[idx[v]]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    keys = [1] * 3000 + [2] * 700 + [3] * 520 + [4] * 380
    keys += [rng.randint(100, 5000) for _ in range(5400)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "entity_id long").repartition(4)
    got = {r["entity_id"]: r["est_rows"] for r in sketches.heavy_hitters(df, "entity_id").collect()}
    n = len(keys)
    exact = {k: keys.count(k) for k in (1, 2, 3, 4)}
    for k, c in exact.items():
        if c >= 0.05 * n:
            assert k in got
    for k, est in got.items():
        true = keys.count(k)
        assert true >= 0.04 * n and abs(est - true) <= 0.005 * n


def test_posting_gaps_match_brute_force(spark):
    rng = random.Random(2)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for ch in (1, 2, None):
        for _ in range(200):
            rows.append((ch, base + dt.timedelta(seconds=rng.randint(0, 20 * 86400))))
    rows += [(3, base), (3, base), (4, base), (4, base + dt.timedelta(hours=5)),
             (4, base + dt.timedelta(hours=10))]
    df = spark.createDataFrame(rows, "channel_id long, message_timestamp timestamp")
    got = {r["channel_id"]: (r["max_gap_seconds"], r["gap_start"])
           for r in reports.channel_posting_gaps(df).collect()}
    expected = {}
    for ch in {c for c, _ in rows if c is not None}:
        ts = sorted({t for c, t in rows if c == ch})
        if len(ts) < 2:
            continue
        best = max(((b - a).total_seconds(), -i) for i, (a, b) in enumerate(zip(ts, ts[1:])))
        expected[ch] = (int(best[0]), ts[-best[1]])
    assert got == expected


def test_approx_counts_within_bounds(spark):
    rows = [(c, m) for c in range(3) for m in range(c * 3000 + 5)] + [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "channel_id long, message_id long")
    got = {r["channel_id"]: r["approx_messages"]
           for r in sketches.approx_distinct_per_channel(df).collect()}
    for c, exact in {0: 5, 1: 3005, 2: 6005, None: 1}.items():
        assert abs(got[c] - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_length_quantiles_rank_bound(spark):
    rng = random.Random(4)
    lens = [rng.randint(0, 400) for _ in range(3000)]
    df = spark.createDataFrame([(1, "x" * n) for n in lens], "channel_id long, message_text string")
    r = sketches.approx_length_quantiles(df).first()
    s = sorted(lens)
    n = len(s)
    for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        ranks = [i + 1 for i, x in enumerate(s) if x == v]
        assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_sample_fraction_and_rows(spark):
    df = spark.range(200_000).select(F.col("id").alias("message_id"),
                                     F.lit(1).alias("channel_id"))
    got = sketches.review_sample(df).count()
    assert abs(got - 2000) <= 4 * (0.0099 * 200_000) ** 0.5 + 1


def test_components_of_many_edges(spark, monkeypatch):
    """Beyond a number of edges the smallest neighbours are joined in parts, with the same result."""
    from chanlake.operators import components

    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)], "a long, b long")
    few = sorted(map(tuple, components.connected_components(edges).collect()))
    monkeypatch.setattr(components, "MOST_SENT", 0)
    assert sorted(map(tuple, components.connected_components(edges).collect())) == few
    assert few == [(i, 0) for i in range(31)] + [(i, 100) for i in range(100, 140)]


def test_components_of_a_long_chain_take_few_stages(spark):
    """Each round costs a task per shuffle partition, however few edges there are."""
    from chanlake.operators import components

    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext

    def next_stage():
        context.setJobGroup("count-stages", "")
        try:
            context.parallelize([1], 1).count()
            return max(stage for job in tracker.getJobIdsForGroup("count-stages") for stage in tracker.getJobInfo(job).stageIds)
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)

    nodes = random.Random(5).sample(range(10_000), 400)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(20_000, 20_000), (None, 20_001)], "a long, b long")
    before = next_stage()
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert next_stage() - before < 100
    assert found == dict.fromkeys(nodes, min(nodes)) | {20_000: 20_000, 20_001: 20_001, None: None}
