"""Distributed ranking equals a sort, including a key spread over many partitions."""

import random

from faultline.operators.partitioning import rank_within


def test_rank_within_matches_sorting(spark):
    rng = random.Random(9)
    pairs = {("hot", f"id{rng.randrange(10**6):07d}") for _ in range(5000)}
    pairs |= {(f"k{i}", f"id{j:03d}") for i in range(30) for j in range(rng.randint(1, 6))}
    df = spark.createDataFrame(sorted(pairs), "key STRING, v STRING")
    got = {(r.key, r.v): r.rank for r in rank_within(df, "key", "v", "rank").collect()}
    expected = {}
    by_key = {}
    for k, v in pairs:
        by_key.setdefault(k, []).append(v)
    for k, vs in by_key.items():
        for i, v in enumerate(sorted(vs)):
            expected[(k, v)] = i
    assert got == expected
