"""Registry, novelty and alerting against brute force and merge laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brute import accepted, distinct_rows, registry
from faultline.operators import registry as reg
from faultline.operators.events import accepted_events, with_fingerprint
from faultline.plans import detection
from faultline.sources.tables import read_table


def _lines(spark, d):
    return [r.asDict() for r in read_table(spark, d, "log_lines").collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_build_registry_matches_brute_force(spark, folder, request):
    d = request.getfixturevalue(folder)
    expected = registry(spark, _lines(spark, d))
    got = {r.fingerprint: r for r in
           reg.build_registry(with_fingerprint(accepted_events(read_table(spark, d, "log_lines"))))
           .collect()}
    assert set(got) == set(expected)
    for fp, e in expected.items():
        g = got[fp]
        assert (g.first_seen, g.last_seen, g.occurrence_count) == \
            (e["first_seen"], e["last_seen"], e["occurrence_count"])
        assert (g.sample_message, g.sanitized_message, g.release_id) == \
            (e["sample_message"], e["sanitized_message"], e["release_id"])
        assert (g.first_event_id, g.first_group) == (e["first_event_id"], e["first_group"])


def test_alerts_are_one_per_new_fingerprint(spark, sf001):
    expected = registry(spark, _lines(spark, sf001))
    known = {r.fingerprint for r in read_table(spark, sf001, "fingerprint_registry").collect()}
    alerts = detection.new_pattern_alerts(spark, sf001).collect()
    fps = [a.fingerprint for a in alerts]
    assert len(fps) == len(set(fps))
    assert set(fps) == set(expected) - known
    for a in alerts:
        e = expected[a.fingerprint]
        assert a.subject == f"[{e['release_id']}] New Error Pattern Detected"
        assert a.sanitized_pattern == e["sanitized"][:512]
        assert list(a.rules_applied) == e["rules"]
        assert a.enrichment is None


def test_flag_first_occurrence_marks_one_event_per_new_fingerprint(spark, odd):
    rows = detection.flag_first_occurrence(spark, odd).collect()
    ids = [r.event_id for r in rows]
    assert len(ids) == len(set(ids)) == len(distinct_rows(_lines(spark, odd)))
    known = {r.fingerprint for r in read_table(spark, odd, "fingerprint_registry").collect()}
    new = [r for r in rows if r.is_new]
    assert len({r.fingerprint for r in new}) == len(new)
    processed = {r.fingerprint for r in rows if r.status == "processed"}
    assert {r.fingerprint for r in new} == processed - known
    assert all(r.fingerprint is None and not r.is_new for r in rows if r.status == "skipped")


def test_merging_a_time_ordered_split_equals_one_merge(spark, sf001):
    lines = read_table(spark, sf001, "log_lines")
    old = read_table(spark, sf001, "fingerprint_registry")
    cut = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
    t = F.coalesce("ts", "ingested_at")

    def changes(df):
        return reg.build_registry(with_fingerprint(accepted_events(df)))

    whole = reg.merge_registry(old, changes(lines))
    step = reg.merge_registry(old, changes(lines.filter(t < F.lit(cut))))
    step = reg.merge_registry(step, changes(lines.filter(t >= F.lit(cut))))
    assert sorted(whole.collect()) == sorted(step.collect())


def test_registry_counts_sum_to_accepted_events(spark, sf001):
    n = len(accepted(_lines(spark, sf001)))
    total = detection.build_registry(spark, sf001).agg(F.sum("occurrence_count")).first()[0]
    assert total == n


def test_release_summary_and_spread_agree_with_registry(spark, sf001):
    summary = detection.release_pattern_summary(spark, sf001).collect()
    expected = registry(spark, _lines(spark, sf001))
    intro = {}
    for e in expected.values():
        intro[e["release_id"]] = intro.get(e["release_id"], 0) + 1
    assert {r.release_id: r.introduced for r in summary} == intro
    assert all(r.carried == r.fingerprints - r.introduced for r in summary)
    spread = {r.fingerprint: r for r in detection.fingerprint_spread(spark, sf001).collect()}
    for fp, e in expected.items():
        assert spread[fp].events == e["occurrence_count"]
        assert spread[fp].first_group == e["first_group"]


def test_expire_keeps_recent_rows(spark, sf001):
    kept = detection.expire_fingerprints(spark, sf001).collect()
    limit = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    assert all(r.last_seen.replace(tzinfo=dt.timezone.utc) > limit for r in kept)
    allrows = read_table(spark, sf001, "fingerprint_registry").collect()
    assert len(kept) == sum(1 for r in allrows if r.last_seen.replace(tzinfo=dt.timezone.utc) > limit)


def test_approx_distinct_is_within_bounds(spark, sf001):
    approx = {(r.log_group, r.day): r for r in detection.approx_distinct_fingerprints(spark, sf001).collect()}
    exact = {(r.log_group, r.day): r for r in detection.group_novelty_daily(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, r in approx.items():
        n = exact[k].fingerprints
        assert r.events == exact[k].events
        if n <= 10:
            assert r.approx_fingerprints == n
        else:
            assert abs(r.approx_fingerprints - n) <= 0.05 * n


def test_top_fingerprints_by_group_ranks(spark, sf001):
    rows = detection.top_fingerprints_by_group(spark, sf001).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.log_group, []).append(r)
    for g, rs in by_group.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert all(a.events >= b.events for a, b in zip(rs, rs[1:]))


def test_results_do_not_depend_on_partitioning(spark, odd):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(detection.release_new_patterns(spark, odd).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(detection.release_new_patterns(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_days_and_hours_are_utc_whatever_the_session_zone(spark, sf001):
    from faultline.plans import alarms
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = sorted(detection.group_novelty_daily(spark, sf001).collect())
        hours_utc = sorted(alarms.approx_duration_percentiles(spark, sf001).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(detection.group_novelty_daily(spark, sf001).collect())
        hours_other = sorted(alarms.approx_duration_percentiles(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
    assert [(r.component, r.calls) for r in hours_utc] == [(r.component, r.calls) for r in hours_other]


def test_long_messages_hash_whole_text_but_store_prefixes(spark):
    # Made-up lines sharing their first 2,000 characters.
    head = "ERROR " + "x" * 1994
    rows = [(1, dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc), None, "g", "s", head + " tail one", "1.0"),
            (2, None, dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc), "g", "s", head + " tail two", None),
            (2, None, dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc), "g", "s", head + " tail two", None)]
    from faultline.schemas import LOG_LINES
    df = spark.createDataFrame(rows, LOG_LINES)
    got = reg.build_registry(with_fingerprint(accepted_events(df))).collect()
    assert len(got) == 2
    assert {r.occurrence_count for r in got} == {1}
    assert all(len(r.sample_message) == 1024 and len(r.sanitized_message) == 1024 for r in got)
    assert {r.release_id for r in got} == {"1.0", "unknown"}


def test_standing_tables_hold_each_alert_and_pattern_once(spark, odd, scratch_dir):
    import os
    alerts_table = os.path.join(scratch_dir, "alerts")
    queue_table = os.path.join(scratch_dir, "queue")
    read_table(spark, odd, "pattern_queue").write.parquet(queue_table)
    before = spark.read.parquet(queue_table).count()
    for _ in range(2):
        alerts = detection.new_pattern_alerts(spark, odd, alerts_table=alerts_table).count()
        patterns = detection.capture_unknown_patterns(spark, odd, queue_table=queue_table).count()
    assert spark.read.parquet(alerts_table).count() == alerts
    assert spark.read.parquet(queue_table).count() == before + patterns
    assert spark.read.parquet(queue_table).columns == read_table(spark, odd, "pattern_queue").columns
