"""Windowed alarms and approximate percentiles against brute force."""

import datetime as dt
import math
from collections import defaultdict

from faultline.plans import alarms
from faultline.sources.tables import read_table

UTC = dt.timezone.utc


def _start(ts, size):
    s = int(ts.replace(tzinfo=UTC).timestamp()) // size * size
    return dt.datetime.fromtimestamp(s, UTC).replace(tzinfo=None)


def _p(values, q):
    v = sorted(values)
    return v[max(0, math.ceil(q * len(v)) - 1)]


def brute_alarms(rows):
    out = set()
    errs = defaultdict(float)
    durs = defaultdict(list)
    dlq = defaultdict(int)
    for r in rows:
        if r.component in ("ingestor", "fingerprinter"):
            errs[(r.component, _start(r.ts, 300))] += r.failed
        if r.component == "fingerprinter" and r.duration_ms is not None:
            durs[_start(r.ts, 300)].append(r.duration_ms)
        if r.component == "fingerprinter_dlq":
            dlq[_start(r.ts, 60)] += 1
    for (c, s), v in errs.items():
        if v >= 5:
            out.add((f"{c}_errors", s, v))
    p = {s: _p(v, 0.99) for s, v in durs.items()}
    for s, v in p.items():
        prev = p.get(s - dt.timedelta(minutes=5))
        if v >= 10000 and prev is not None and prev >= 10000:
            out.add(("fingerprinter_duration", s, v))
    for s, n in dlq.items():
        out.add(("dlq_depth", s, float(n)))
    return out


def test_windowed_alarms_match_brute_force(spark, odd):
    rows = read_table(spark, odd, "handler_metrics").collect()
    got = {(r.alarm, r.window_start, r.value) for r in alarms.windowed_alarms(spark, odd).collect()}
    assert got == brute_alarms(rows)


def test_approx_percentiles_within_rank_error(spark, sf001):
    rows = read_table(spark, sf001, "handler_metrics").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.duration_ms is not None:
            groups[(r.component, r.ts.replace(minute=0, second=0, microsecond=0))].append(r.duration_ms)
    got = alarms.approx_duration_percentiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        v = sorted(groups[(r.component, r.hour)])
        n = len(v)
        for q, val in ((0.5, r.p50), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_exact_percentile_matches_sorting_with_hot_keys_and_ties(spark):
    import random

    from faultline.operators.alarms import exact_percentile
    rng = random.Random(5)
    rows = [("hot", float(rng.choice(range(300)))) for _ in range(60000)]
    rows += [("hot", rng.random() * 1000) for _ in range(20000)]
    rows += [(f"k{i}", float(rng.randint(0, 5))) for i in range(50) for _ in range(rng.randint(1, 40))]
    rows += [("one", 7.0)]
    df = spark.createDataFrame(rows, "k STRING, v DOUBLE")
    for q in (0.5, 0.99, 1.0):
        got = {r.k: r.p for r in exact_percentile(df, ["k"], "v", q, accuracy=500).collect()}
        groups = defaultdict(list)
        for k, v in rows:
            groups[k].append(v)
        assert got == {k: _p(v, q) for k, v in groups.items()}
