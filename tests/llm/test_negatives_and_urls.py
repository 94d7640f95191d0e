"""Hard negatives and URL verdicts against brute force, on small made-up rows."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from faultline.llm import hard_negatives, url_filter
from faultline.llm.url_filter import Rule


def made_up_vectors(n=400, seed=2):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(19)] for _ in range(3)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, rows[3][1], i % 3) for i in range(30)]  # Ties.
    odd = [None, [], [1.0, None] * 9 + [1.0], [math.nan] * 19, [math.inf] * 19]
    return [*rows, *((1000 + 20 * i, vector, 1) for i, vector in enumerate(odd)), (2000, rows[0][1], None), (None, rows[0][1], 1), rows[5]]


def plain_negatives(rows):
    points = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None and label is not None
              and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (vector, label) in points.items():
        if a % 20:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, other)), i, kind) for i, (other, kind) in points.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(n, i) for n, i, kind in scored if kind != label and 30 * -score <= 100 * -n <= 90 * -score][:10]
            out |= {(a, positive, rank, i, -score, -n) for rank, (n, i) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("block_rows, anchors", [(8192, 8192), (50, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_rows, anchors):
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", anchors)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], "vec_id long, embedding array<double>, label int, id string, vector string")
    got = hard_negatives.hard_negatives(table, "vec_id % 20 = 0", block_rows=block_rows).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows) and len(got) > 500
    assert hard_negatives.hard_negatives(table.limit(0), "vec_id % 20 = 0").count() == 0


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def plain_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = [None, "", "no scheme/en/", "http://", "HTTP://A.Example.NET/en/1?x", "https://example.net/EN/", "http://example.net", "http://net/x",
            "http://x.internet/", "ftp://a.example.com/de/x#y", "http://example.com?/de/", "http://b.org/fr/?a://b.net/", "http://É.org/fr/",
            "x\n://example.com/de/", "http://b.org/fr/", "http://b.org/fr/"]
    pages = spark.createDataFrame([(i if i != 4 else None, url, None, "x") for i, url in enumerate(urls)],
                                  "page_id long, url string, html string, host string")
    got = url_filter.judge_urls(pages, RULES).collect()
    want = [(i if i != 4 else None, *plain_rule(url)) for i, url in enumerate(urls)]
    assert sorted(map(repr, ((r.page_id, r.host, r.path, r.rule) for r in got))) == sorted(repr(w[:4]) for w in want)
    verdicts = {w[0]: w[4] for w in want if w[4]}
    assert all(r.verdict == verdicts[r.page_id] for r in got if r.rule)
    assert all(r.verdict in ("allow", "block") for r in got)
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_reputation_equals_ranking_by_hand(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "d")]
    seeds = {"trust": {"a": 0.75, "b": 0.25}, "distrust": {"c": 1.0}}
    links = spark.createDataFrame(edges, "src string, dst string")
    table = spark.createDataFrame([(kind, h, w) for kind, own in seeds.items() for h, w in own.items()], "kind string, host string, weight double")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.reputation(links, table, rounds=9).collect()}
    for at, (kind, ways) in enumerate([("trust", edges), ("distrust", [(b, a) for a, b in edges])]):
        rank = {h: 0.15 * w for h, w in seeds[kind].items()}
        for _ in range(9):
            new = {h: 0.15 * seeds[kind].get(h, 0) for h in "abcde"}
            for a, b in ways:
                new[b] += 0.85 * rank.get(a, 0) / sum(x == a for x, _ in ways)
            rank = new
        assert all(abs(got.get(h, (0, 0))[at] - value) < 1e-12 for h, value in rank.items())


def test_hosts_are_blocked_by_whom_they_link_to(spark):
    pages = spark.createDataFrame([
        # Made-up sites: one links to a blocked one, one is linked from a trusted one, and one has no ties.
        (1, "http://bad.net/", ""), (2, "http://friend.com/", '<a HREF="//Bad.net/x">'), (3, "http://good.org/fr/", "<a href=https://shop.com/>"),
        (4, "http://shop.com/", None), (5, "http://alone.com/", '<a href="/local">'), (6, "http://www.friend.com/x", "")],
        "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
