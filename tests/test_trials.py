"""Rule trials and alarm context against plain recomputation."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brute import accepted
from faultline.operators import profiles as prof
from faultline.operators import trials
from faultline.operators.events import accepted_events
from faultline.plans import alarms, learning, profiles
from faultline.schemas import STREAM_PROFILES
from faultline.sources.tables import read_table
from masked import masked


def distinct_forms(events, loaded, group_col="log_group"):
    """Per group: events and distinct fingerprints under whole profiles."""
    rows = prof.with_stream_masking(events, loaded, group_col=group_col, trace=False)
    counts = rows.groupBy(group_col).agg(F.count(F.lit(1)), F.count_distinct("fingerprint")).collect()
    return {r[0]: (r[1], r[2]) for r in counts}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_value_equals_masking_without_each_rule(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = {(r.stream_id, r.name): r for r in profiles.custom_rule_value(spark, d).collect()}
    events = accepted_events(read_table(spark, d, "log_lines")).cache()
    loaded = profiles.loaded_profiles(spark, d).cache()
    whole = distinct_forms(events, loaded)
    packs = {r.stream_id: r.rules for r in loaded.collect()}
    assert set(got) == {(stream, rule.name) for stream, rules in packs.items() for rule in rules}
    for k in range(max(map(len, packs.values()))):
        less = loaded.withColumn("rules", F.concat(F.slice("rules", 1, k) if k else F.slice("rules", 1, 0),
                                                   F.slice("rules", k + 2, 1000)))
        without = distinct_forms(events, less)
        for stream, rules in packs.items():
            if k < len(rules):
                r = got[stream, rules[k].name]
                assert r.ordinal == rules[k].ordinal
                assert (r.events, r.distinct_with) == whole.get(stream, (0, 0))
                assert r.distinct_without == without.get(stream, (0, 0))[1]
                assert r.touched <= r.events and (r.touched or r.distinct_with == r.distinct_without)


def test_rule_value_of_overlapping_rules(spark):
    # Made-up lines: the second rule sees only what the first one leaves.
    lines = spark.createDataFrame([("g", "ERROR job-a1 x"), ("g", "ERROR job-b2 x"), ("g", "ERROR run-c x"), (None, "ERROR")],
                                  "log_group STRING, message STRING")
    rules = [(0, "JOB", r"job-\w+", "<J>", 0), (1, "ANY", r"\b(job|run)-\w+|<J>", "<R>", 0)]
    table = spark.createDataFrame([("g", rules, False, 3, None), ("idle", rules[:1], None, 1, None)], STREAM_PROFILES)
    from faultline.operators.trials import custom_rule_value
    got = {tuple(r) for r in custom_rule_value(lines, prof.load_stream_profiles(table)).collect()}
    assert got == {("g", 0, "JOB", 3, 2, 1, 1), ("g", 1, "ANY", 3, 3, 1, 2), ("idle", 0, "JOB", 0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loop_gain_equals_masking_under_both_profiles(spark, folder, request, scratch_dir):
    d = request.getfixturevalue(folder)
    got = {r.log_group: r for r in learning.closed_loop_gain(spark, d, scratch_dir).collect()}
    merged = spark.read.parquet(f"{scratch_dir}/stream_profiles")
    events = accepted_events(read_table(spark, d, "log_lines")).cache()
    before = distinct_forms(events, profiles.loaded_profiles(spark, d), "group")
    after = distinct_forms(events, prof.load_stream_profiles(merged), "group")
    assert {g: (r.events, r.distinct_before) for g, r in got.items()} == before
    assert {g: (r.events, r.distinct_after) for g, r in got.items()} == after
    assert sum(r.rules_added for r in got.values()) > 0
    assert all(r.rules_added or r.distinct_before == r.distinct_after for r in got.values())
    again = learning.ln.merge_stream_rules(merged.drop("rules_added"),
                                           learning.ln.accepted_rules(learning._validated(spark, d, "cluster_replies")))
    assert again.agg(F.sum("rules_added")).first()[0] == 0
    answered = read_table(spark, d, "cluster_replies").select("cluster_id").distinct()
    queue = spark.read.parquet(f"{scratch_dir}/pattern_queue")
    assert queue.count() == read_table(spark, d, "pattern_queue").count()
    assert {r.status for r in queue.join(answered, "cluster_id").select("status").distinct().collect()} == {"PROCESSED"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rollout_registers_what_new_rules_make_of_known_errors(spark, folder, request, scratch_dir):
    d = request.getfixturevalue(folder)
    got = {r.fingerprint: r for r in learning.rule_rollout_registry(spark, d, scratch_dir).collect()}
    profiles_after = spark.read.parquet(f"{scratch_dir}/stream_profiles")
    events = accepted_events(read_table(spark, d, "log_lines"))
    events = prof.with_stream_masking(events, profiles.loaded_profiles(spark, d), group_col="group", trace=False, prefix="old_")
    events = prof.with_stream_masking(events, prof.load_stream_profiles(profiles_after), group_col="group", trace=False)
    rows = events.collect()
    known = {r.fingerprint for r in read_table(spark, d, "fingerprint_registry").collect()} | {r.old_fingerprint for r in rows}
    behind = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.event_time, r.event_id)):
        if r.fingerprint not in known:
            behind[r.fingerprint].append(r)
    assert got.keys() == behind.keys() and (got or folder == "odd")
    for fingerprint, group in behind.items():
        first = group[0]
        assert tuple(got[fingerprint]) == (
            fingerprint, first.event_time, max(r.event_time for r in group), len(group), first.message[:1024],
            first.sanitized[:1024], first.release, len({r.old_fingerprint for r in group}))
    # Repeating the rollout changes neither table.
    size = lambda: [spark.read.parquet(f"{scratch_dir}/{t}").count() for t in ("fingerprint_registry", "stream_profiles")]
    before = size()
    learning.rule_rollout_registry(spark, d, scratch_dir)
    assert size() == before


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alarm_context_equals_comparing_every_pair(spark, folder, request):
    d = request.getfixturevalue(folder)
    events = accepted([r.asDict() for r in read_table(spark, d, "log_lines").collect()])
    forms = masked(spark, [e["message"] for e in events])
    known = {r.fingerprint for r in read_table(spark, d, "fingerprint_registry").collect()}
    arrivals = [(e["ingested_at"], forms[e["message"]][1], forms[e["message"]][0]) for e in events]
    first = {}
    for at, fingerprint, _ in arrivals:
        first[fingerprint] = min(at, first.get(fingerprint, at))
    expected = defaultdict(int)
    for a in alarms.windowed_alarms(spark, d).collect():
        start = a.window_end - dt.timedelta(minutes=30)
        for at, fingerprint, text in arrivals:
            if start <= at < a.window_end:
                expected[a.alarm, a.window_start, a.window_end, fingerprint,
                         fingerprint not in known and first[fingerprint] >= start, text] += 1
    rows = alarms.alarm_error_context(spark, d).collect()
    assert expected and len(rows) == len(expected)
    assert {(r.alarm, r.window_start, r.window_end, r.fingerprint, r.is_new, r.sanitized): r.events
            for r in rows} == dict(expected)


@pytest.mark.parametrize("report", ["gain", "successors"])
def test_only_events_that_added_rules_change_are_masked_again(spark, monkeypatch, report):
    # Made-up events, of which the added rule changes one in five.
    at = dt.datetime(2026, 10, 1)
    events = spark.createDataFrame([(n, at, "g", f"ERROR {'job-a' if n % 5 == 0 else 'task'}{n} failed", "1.0") for n in range(20)],
                                   "event_id long, event_time timestamp, group string, message string, release string")
    profile = "stream_id string, rules array<struct<ordinal:int,name:string,pattern:string,replacement:string,flags:int>>, base_rules_enabled boolean"
    before = spark.createDataFrame([("g", [], True)], profile)
    after = spark.createDataFrame([("g", [(0, "JOB", "job-a[0-9]+", "<JOB>", 0)], True)], profile)
    masked, with_masking = [], trials.with_masking

    def counted(rows, *args, enabled, **options):
        masked.append(rows.filter(enabled).count())
        return with_masking(rows, *args, enabled=enabled, **options)

    monkeypatch.setattr(trials, "with_masking", counted)
    if report == "gain":
        assert trials.added_rules_gain(events, before, after).collect() == [("g", 20, 20, 17)]
    else:
        registry = spark.createDataFrame([], "fingerprint string")
        assert [(r.occurrence_count, r.replaced) for r in trials.successors(events, before, after, registry).collect()] == [(4, 4)]
    assert sum(masked) == 24
