"""Triage reports against plain row-by-row versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from brute import accepted, registry, release
from faultline.operators import lookalikes
from faultline.plans import triage
from faultline.sources.tables import read_table
from masked import masked

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


def lines(spark, d):
    return [r.asDict() for r in read_table(spark, d, "log_lines").collect()]


def known(spark, d):
    return {r.fingerprint: r.sanitized_message for r in read_table(spark, d, "fingerprint_registry").collect()}


@FOLDERS
def test_surges_equal_counting_day_by_day(spark, folder, request):
    d = request.getfixturevalue(folder)
    rows, prior = lines(spark, d), known(spark, d)
    forms = masked(spark, [r["message"] for r in accepted(rows)])
    per = defaultdict(Counter)
    for r in accepted(rows):
        per[forms[r["message"]][:2]][r["ingested_at"].date()] += 1
    start = min(r["ingested_at"] for r in rows).date() + dt.timedelta(days=7)
    expected = set()
    for (text, fp), days in per.items():
        for day, n in days.items():
            if day >= start and n >= 5 and (fp in prior or min(days) < day):
                high = max(days.get(day - dt.timedelta(days=k), 0) for k in range(1, 8))
                expected.add((fp, day, n, high, n >= 2 * high, text))
    got = triage.known_error_surges(spark, d).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert expected or folder == "odd"


@FOLDERS
def test_release_changes_equal_comparing_sets(spark, folder, request):
    d = request.getfixturevalue(folder)
    rows = [r for r in accepted(lines(spark, d)) if release(r) != "unknown"]
    forms = masked(spark, [r["message"] for r in rows])
    seen, first = defaultdict(Counter), {}
    for r in rows:
        key = (r["log_group"] or "", release(r))
        seen[key][forms[r["message"]][:2]] += 1
        first[key] = min(r["ingested_at"], first.get(key, r["ingested_at"]))
    expected = set()
    for group in {g for g, _ in seen}:
        order = sorted((k[1] for k in seen if k[0] == group), key=lambda v: (first[group, v], v))
        for at in range(1, len(order)):
            now, before = seen[group, order[at]], seen[group, order[at - 1]]
            older = set().union(*(seen[group, v] for v in order[:at]))
            for form in now.keys() | before.keys():
                change = ("kept" if now[form] and before[form] else "gone" if before[form]
                          else "returned" if form in older else "introduced")
                expected.add((group, order[at], order[at - 1], form[1], change, now[form], before[form], form[0]))
    got = triage.release_error_diff(spark, d).collect()
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


def families(texts):
    """Families by comparing all pairs of (text, fingerprint)."""
    words = {fp: text.split(" ") for text, fp in texts}
    root = {fp: fp for fp in words}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sizes = defaultdict(list)
    for fp, w in words.items():
        sizes[len(w)].append(fp)
    for n, group in sizes.items():
        for i, a in enumerate(group if n >= 7 else []):
            for b in group[:i]:
                if words[a][:2] == words[b][:2] or words[a][2:] == words[b][2:] or words[a][-2:] == words[b][-2:]:
                    if sum(x != y for x, y in zip(words[a], words[b])) == 1:
                        low, high = sorted((find(a), find(b)))
                        root[high] = low
    members = defaultdict(list)
    for fp in words:
        members[find(fp)].append(fp)
    return {least: (" ".join(w[0] if len(set(w)) == 1 else "<*>" for w in zip(*(words[m] for m in group))), group)
            for least, group in members.items()}


@FOLDERS
def test_families_equal_comparing_all_pairs(spark, folder, request):
    d = request.getfixturevalue(folder)
    rows = accepted(lines(spark, d))
    forms = masked(spark, [r["message"] for r in rows])
    events = Counter(forms[r["message"]][1] for r in rows)
    expected = {(fp, template, len(group), sum(events[m] for m in group))
                for fp, (template, group) in families({f[:2] for f in forms.values()}).items()}
    got = triage.pattern_families(spark, d).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert folder == "odd" or max(r.patterns for r in got) > 10


def test_a_family_spread_over_many_tasks_has_one_link_for_each_pattern(spark):
    # Made-up patterns: one large family with a free last word, and a text that is like none.
    adaptive, batch = (spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        texts = [f"a b c d e f g{n}" for n in range(3000)] + ["h i j k l m n o"]
        rows = spark.createDataFrame([(f"{n:04}", text, 1, n) for n, text in enumerate(texts)],
                                     "fingerprint STRING, sanitized STRING, events LONG, id LONG")
        links = lookalikes.single_word_links(rows).collect()
        assert {r.place for r in links} == {6} and len({r.id for r in links}) == len(links) == 2999
        assert len({r.least for r in links}) > 1  # several tasks held the family
        got = lookalikes.pattern_families(rows.drop("id")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert {tuple(r) for r in got} == {("0000", "a b c d e f <*>", 3000, 3000), ("3000", texts[-1], 1, 1)}


def lookalike(new, prior):
    """The most similar earlier text of each new one, comparing every pair; ``new`` is {fp: (since, text)}."""
    sets = {fp: (None, set(text[:1024].split(" ")) - {""}) for fp, text in prior.items()}
    sets |= {fp: (since, set(text[:1024].split(" ")) - {""}) for fp, (since, text) in new.items()}
    out = {}
    for fp in new:
        since, own = sets[fp]
        best = (-0.85, "~")
        for other, (at, words) in sets.items():
            if (at is None or at < since) and own and words:
                best = min(best, (-2 * len(own & words) / (len(own) + len(words)), other))
        out[fp] = (best[1], -best[0]) if best[1] != "~" else (None, None)
    return out


@FOLDERS
def test_lookalikes_equal_comparing_all_pairs(spark, folder, request):
    d = request.getfixturevalue(folder)
    prior = known(spark, d)
    new = {fp: ((r["first_seen"], r["first_event_id"]), r["sanitized"])
           for fp, r in registry(spark, lines(spark, d)).items() if fp not in prior}
    got = triage.alert_lookalikes(spark, d).collect()
    assert len(got) == len(new)
    assert {r.fingerprint: (r.similar_to, r.similarity) for r in got} == lookalike(new, prior)


def test_lookalikes_of_short_repeated_and_empty_texts(spark):
    # Made-up patterns: supersets, exchanged words, equal word sets, and texts without words.
    start = dt.datetime(2026, 10, 1)
    texts = ["a b c", "a b c d", "d c b a a", "", " ", "a b c d e f g", "a b c d e f h", "a b c d e f g i", "a b c d e f",
             "x a b c d e f g", "a b", "q r s t u v w x y z", "q r s t u v w x y z 1", "q r s t u v w x y 2 1"]
    new = {f"f{n:02}": ((start + dt.timedelta(hours=7 * (n % 5)), n), text) for n, text in enumerate(texts)}
    prior = {"k1": "a b c d e f", "k2": "", "k0": "q r s t u v w x y z 3 4"}
    rows = spark.createDataFrame([(fp, text, since) for fp, (since, text) in new.items()],
                                 "fingerprint STRING, text STRING, since STRUCT<event_time: TIMESTAMP, event_id: BIGINT>")
    got = lookalikes.most_similar_known(rows, spark.createDataFrame(list(prior.items()), "fingerprint STRING, text STRING"))
    assert {r.fingerprint: (r.similar_to, r.similarity) for r in got.collect()} == lookalike(new, prior)

def test_lookalikes_among_common_words_are_found_by_kind(spark, monkeypatch):
    # Made-up patterns: one family with two free words, which all share their other words.
    monkeypatch.setattr(lookalikes, "COMMON_USES", 3)
    start, family = dt.datetime(2026, 10, 1), "a b c d e f g h i j k l m n"
    texts = [f"{family} x{n % 17} y{n % 5}" + " z" * (n % 3 == 0) for n in range(60)] + ["a b c d e f g h i j k l", "x1 y1", "x2"]
    new = {f"f{n * 37 % 101:03}": ((start + dt.timedelta(hours=7 * (n % 11)), n), text) for n, text in enumerate(texts)}
    prior = {"k1": f"{family} o p q", "k0": f"{family} x3 r s t"}
    rows = spark.createDataFrame([(fp, text, since) for fp, (since, text) in new.items()],
                                 "fingerprint STRING, text STRING, since STRUCT<event_time: TIMESTAMP, event_id: BIGINT>")
    known_rows = spark.createDataFrame(list(prior.items()), "fingerprint STRING, text STRING")
    got = lookalikes.most_similar_known(rows, known_rows)
    assert {r.fingerprint: (r.similar_to, r.similarity) for r in got.collect()} == lookalike(new, prior)
    # Patterns of the family meet no other one by one.
    apart = spark.createDataFrame([(f"{n:03}", f"{family} u{n} v{n}", (start, n)) for n in range(50)], rows.schema)
    assert lookalikes._by_rare_words(lookalikes._word_sets(apart)).filter("fingerprint != similar_to").isEmpty()
