"""Cosine pairs, search and DBSCAN against brute force."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from faultline.operators import vectors as vec
from faultline.plans import vectors as plan
from faultline.sources.tables import read_table


def _cos(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    return float(a @ b / (max(np.linalg.norm(a), 1e-10) * max(np.linalg.norm(b), 1e-10)))


def _points(spark, rows):
    return spark.createDataFrame(rows, "stream_id STRING, pattern_id STRING, embedding ARRAY<FLOAT>")


def brute_dbscan(ids, vecs, eps, min_samples):
    n = len(ids)
    nb = [[j for j in range(n) if min(max(1 - _cos(vecs[i], vecs[j]), 0), 2) <= eps]
          for i in range(n)]
    core = [len(nb[i]) >= min_samples for i in range(n)]
    comp = {}
    for i in sorted(range(n), key=lambda k: ids[k]):
        if not core[i] or i in comp:
            continue
        stack, members = [i], []
        comp[i] = i
        while stack:
            x = stack.pop()
            members.append(x)
            for y in nb[x]:
                if core[y] and y not in comp:
                    comp[y] = i
                    stack.append(y)
    roots = sorted({comp[i] for i in comp}, key=lambda r: min(ids[k] for k in comp if comp[k] == r))
    number = {r: k for k, r in enumerate(roots)}
    labels = {}
    for i in range(n):
        if core[i]:
            labels[ids[i]] = number[comp[i]]
        else:
            adj = [number[comp[j]] for j in nb[i] if core[j]]
            labels[ids[i]] = min(adj) if adj else -1
    return labels


def test_cosine_fixtures(spark):
    pts = _points(spark, [("s", "a", [1.0, 0.0]), ("s", "b", [1.0, 0.0]), ("s", "c", [0.0, 1.0]),
                          ("s", "d", [-1.0, 0.0]), ("s", "z", [0.0, 0.0])])
    got = {(r.pattern_id_a, r.pattern_id_b): r.similarity for r in vec.cosine_pairs(pts, 2.0).collect()}
    assert math.isclose(got[("a", "b")], 1.0)
    assert math.isclose(got[("a", "c")], 0.0, abs_tol=1e-12)
    assert math.isclose(got[("a", "d")], -1.0)
    assert got[("a", "z")] == 0.0


def test_dbscan_edge_cases(spark):
    empty = _points(spark, [])
    assert vec.dbscan(empty, 0.15, 2).count() == 0
    one = vec.dbscan(_points(spark, [("s", "a", [1.0, 0.0])]), 0.15, 2).collect()
    assert [r.label for r in one] == [-1]
    two = vec.dbscan(_points(spark, [("s", "a", [1.0, 0.0]), ("s", "b", [0.0, 1.0])]), 0.15, 2)
    assert sorted(r.label for r in two.collect()) == [-1, -1]


def test_dbscan_matches_brute_force_with_borders(spark):
    rng = np.random.default_rng(3)
    rows = []
    for s in ("s1", "s2"):
        centers = rng.standard_normal((4, 6))
        for k in range(40):
            c = centers[k % 4] + 0.35 * rng.standard_normal(6)
            rows.append((s, f"p{k:03d}", [float(x) for x in c]))
    pts = _points(spark, rows)
    for eps, ms in ((0.1, 2), (0.15, 3), (0.25, 4)):
        got = {(r.stream_id, r.pattern_id): r.label for r in vec.dbscan(pts, eps, ms, block_rows=7).collect()}
        for s in ("s1", "s2"):
            sub = [r for r in rows if r[0] == s]
            exp = brute_dbscan([r[1] for r in sub], [r[2] for r in sub], eps, ms)
            assert {p: got[(s, p)] for p in exp} == exp


def test_links_of_a_dense_cluster_grow_with_its_points(spark):
    rng = np.random.default_rng(5)
    rows = [("s", f"p{k:04d}", [float(x) for x in [k % 2, 1 - k % 2, 0] + 0.01 * rng.standard_normal(3)]) for k in range(1200)]
    points = _points(spark, rows).withColumn("core", F.lit(True))
    assert vec.cosine_pairs(points.drop("core"), 0.1).count() == 600 * 599
    assert vec.cluster_links(points, 0.1).count() < 2 * 1200
    labels = {(int(r.pattern_id[1:]) % 2, r.label) for r in vec.dbscan(points, 0.1, 2, block_rows=500).collect()}
    assert labels == {(0, 0), (1, 1)}


def test_blocked_pairs_equal_unblocked(spark, sf001):
    q = read_table(spark, sf001, "pattern_queue").filter(F.size("embedding") == 64)
    pts = q.select("stream_id", "pattern_id", "embedding").dropDuplicates(["stream_id", "pattern_id"])
    a = sorted((r.pattern_id_a, r.pattern_id_b) for r in vec.cosine_pairs(pts, 0.6).collect())
    b = sorted((r.pattern_id_a, r.pattern_id_b) for r in vec.cosine_pairs(pts, 0.6, block_rows=5).collect())
    assert a == b and len(a) > 0


def test_search_exact_and_approx_recall(spark, sf001):
    q = read_table(spark, sf001, "pattern_queue")
    qs = [r for r in q.collect() if r.status == "EMBEDDED" and r.embedding and len(r.embedding) == 64]
    st = [r for r in q.collect() if r.status == "PROCESSED" and r.embedding and len(r.embedding) == 64]
    exp = {}
    for a in qs:
        hits = sorted(((-_cos(a.embedding, b.embedding), b.pattern_id) for b in st
                       if _cos(a.embedding, b.embedding) >= 0.5))[:10]
        for rank, (_, pid) in enumerate(hits, 1):
            exp[(a.stream_id, a.pattern_id, rank)] = pid
    got = {(r.query_stream_id, r.query_id, r.rank): r.pattern_id
           for r in plan.search_similar(spark, sf001, min_score=0.5).collect()}
    assert got == exp
    approx = plan.approx_similar_patterns(spark, sf001, min_score=0.5).collect()
    assert all(r.score >= 0.5 for r in approx)
    found = {(r.query_stream_id, r.query_id, r.pattern_id) for r in approx}
    want = {(k[0], k[1], v) for k, v in exp.items()}
    assert len(found & want) >= 0.9 * len(want)


def test_lsh_pairs_are_true_pairs_with_high_recall(spark):
    rng = np.random.default_rng(11)
    rows = []
    centers = rng.standard_normal((5, 64))
    for k in range(120):
        c = centers[k % 5] + 0.08 * rng.standard_normal(64)
        rows.append(("s", f"p{k:03d}", [float(x) for x in c]))
    pts = _points(spark, rows)
    exact = {(r.pattern_id_a, r.pattern_id_b) for r in vec.cosine_pairs(pts, 0.15).collect()}
    approx = vec.lsh_cosine_pairs(pts, 0.15).collect()
    got = {(r.pattern_id_a, r.pattern_id_b) for r in approx}
    assert got <= exact
    assert len(got) >= 0.9 * len(exact)
    labels = {r.pattern_id: r.label for r in vec.dbscan(pts, 0.15, 2, method="lsh").collect()}
    assert len(labels) == 120


def test_hashed_search_keeps_recall_and_candidates_as_the_store_grows(spark):
    def vectors(n, seed):
        """Made-up unit vectors around one centre for every 20 of them."""
        rng = np.random.default_rng(seed)
        centres = np.random.default_rng(1).standard_normal((10_000, 64)).astype(np.float32)
        points = centres[np.arange(n) % (n // 20)] + 0.3 * rng.standard_normal((n, 64)).astype(np.float32)
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    def table(points, kind):
        return spark.createDataFrame(pa.table({
            "stream_id": ["s"] * len(points), "pattern_id": [f"{kind}{i}" for i in range(len(points))],
            "embedding": pa.array(list(points.astype(np.float32)), pa.list_(pa.float32())),
            "cluster_id": pa.nulls(len(points), pa.string())})).repartition(8)

    per_query = []
    for n in (2_000, 100_000):
        held = vectors(n, 2)
        asked = held[:40] + 0.02 * np.random.default_rng(3).standard_normal((40, 64)).astype(np.float32)
        stored, queries = table(held, "s").cache(), table(asked, "q").cache()
        exact = {(r.query_id, r.pattern_id) for r in vec.search_similar(queries, stored).collect()}
        cosine = asked @ held.T / np.linalg.norm(asked, axis=1, keepdims=True)
        assert exact == {(f"q{i}", f"s{j}") for i, row in enumerate(cosine) for j in np.argsort(-row)[:10] if row[j] >= 0.85}
        found = {(r.query_id, r.pattern_id) for r in vec.approx_similar(queries, stored).collect()}
        assert len(exact & found) >= 0.9 * len(exact) > 300
        per_query.append(vec.search_candidates(queries, stored).count() / 40)
    assert per_query[1] < 3 * per_query[0]


def test_hashed_search_passes_on_few_rows_of_a_dense_family(spark):
    # Made-up vectors that are all near each other, in buckets cut into several blocks.
    points = np.random.default_rng(5).standard_normal(64) + 0.1 * np.random.default_rng(6).standard_normal((900, 64))
    rows = [("s", f"p{i:03}", [float(x) for x in p], None) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "stream_id string, pattern_id string, embedding array<float>, cluster_id string")
    queries, stored = table.filter("pattern_id < 'p300'"), table.filter("pattern_id >= 'p300'")
    exact = vec.search_similar(queries, stored, k=3).drop("cluster_id").collect()
    found = vec.approx_similar(queries, stored, k=3, block_rows=100)
    got = {(r.query_id, r.pattern_id, r["rank"]) for r in found.collect()}
    assert len(got & {(r.query_id, r.pattern_id, r["rank"]) for r in exact}) >= 0.9 * len(exact) == 810
    # No join lists the pairs of near vectors, of which there are 180,000.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString().replace("Join LeftOuter", "")
