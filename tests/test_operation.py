"""The daily operation: one pass over many days equals going day by day, and reruns change nothing."""

import base64
import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from faultline import journal
from faultline.functions.timeutil import utc_date
from faultline.operators import learning as ln
from faultline.plans import operation
from faultline.plans.learning import _validated
from faultline.schemas import CLUSTER_REPLIES, LOG_ENVELOPES, PATTERN_QUEUE, REGISTRY, STREAM_PROFILES
from faultline.sources.tables import read_table, table_path
from masked import masked


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def state(spark, data_dir, folder):
    runs = journal.runs(spark, folder)
    return (rows(operation.daily_alerts(spark, folder)), rows(operation.pending_patterns(spark, folder)),
            rows(operation.registry_of(read_table(spark, data_dir, "fingerprint_registry"), runs)),
            rows(operation.profiles_of(read_table(spark, data_dir, "stream_profiles").drop("updated_at"), runs)))


def day(n, hour=0):
    return dt.datetime(2026, 11, n, hour, tzinfo=dt.timezone.utc)


def envelope(name, received, group, *messages):
    """A made-up delivery; each message's event time is an hour before its receipt."""
    body = {"messageType": "DATA_MESSAGE", "logGroup": group, "logStream": "s", "logEvents": [
        {"id": f"{name}-{i}", "timestamp": int((received - dt.timedelta(hours=1)).timestamp() * 1000), "message": m}
        for i, m in enumerate(messages)]}
    return name, received, base64.b64encode(gzip.compress(json.dumps(body).encode())).decode()


@pytest.fixture
def small(spark, scratch_dir):
    """Four made-up days: a rule learned on the second takes effect on the third."""
    known = masked(spark, ["ERROR known"])["ERROR known"][1]
    rule = {"name": "JOB", "pattern": "job-[a-z]+", "replacement": "<JOB>", "flags": 0}
    first = envelope("e1", day(1, 3), "g", "ERROR job-a failed", "ERROR known", "INFO fine")
    tables = {
        "log_envelopes": ([first, (first[0], day(3, 1), first[2]), envelope("e2", day(2, 3), "g", "ERROR job-b failed"),
                           envelope("e3", day(3, 3), "g", "ERROR job-c failed", "ERROR job-d failed"),
                           envelope("e4", day(4, 3), "h", "ERROR job-c failed", "ERROR job-a failed"),
                           ("bad", day(2, 4), "no base64!")], LOG_ENVELOPES),
        "cluster_replies": ([("g", "c", 1, json.dumps(rule), day(2, 9)), ("g", "c", 2, json.dumps(rule), day(3, 9))],
                            CLUSTER_REPLIES),
        "pattern_queue": ([("g", "p", "ERROR job-x failed", "", day(1), "PROCESSED", None, "c")], PATTERN_QUEUE),
        "stream_profiles": ([("g", None, None, 4, day(1))], STREAM_PROFILES),
        "fingerprint_registry": ([(known, day(1), day(1), 9, "ERROR known", "ERROR known", None)], REGISTRY)}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(table_path(scratch_dir, name))
    return scratch_dir


def test_learned_rules_take_effect_the_next_morning(spark, small):
    folder = os.path.join(small, "state")
    alerts = operation.daily_operation(spark, small, folder).collect()
    assert sorted((r.run_day.day, r.log_group, r.envelope_id, r.position, r.sanitized, r.rule_version) for r in alerts) == [
        (1, "g", "e1", 0, "ERROR job-a failed", 4), (2, "g", "e2", 0, "ERROR job-b failed", 4),
        (3, "g", "e3", 0, "ERROR <JOB> failed", 5), (4, "h", "e4", 0, "ERROR job-c failed", 0)]
    registry = {r.sanitized_message: r.occurrence_count for r in operation.registry_of(
        read_table(spark, small, "fingerprint_registry"), journal.runs(spark, folder)).collect()}
    assert registry == {"ERROR known": 10, "ERROR job-a failed": 2, "ERROR job-b failed": 1, "ERROR <JOB> failed": 2,
                        "ERROR job-c failed": 1}
    queue = operation.pending_patterns(spark, folder).collect()
    assert len(queue) == 4 and {r.status for r in queue} == {"UNPROCESSED"}
    bad = journal.runs(spark, folder)[0].table(spark, "quarantine", "envelope_id STRING, reason STRING").collect()
    assert [tuple(r) for r in bad] == [("bad", "bad_base64")]


def test_days_run_apart_or_again_equal_one_pass(spark, small):
    whole, daily = os.path.join(small, "whole"), os.path.join(small, "daily")
    operation.run_days(spark, small, whole)
    for n in range(1, 5):
        operation.run_days(spark, small, daily, last=day(n).date())
    operation.run_days(spark, small, daily, first=day(4).date())
    expected = state(spark, small, whole)
    assert state(spark, small, daily) == expected
    # From here on the state comes from a run whose end was replaced.
    operation.run_days(spark, small, whole, first=day(3).date(), last=day(3).date())
    operation.run_days(spark, small, whole)
    operation.run_days(spark, small, whole)
    assert state(spark, small, whole) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resuming_after_any_day_changes_nothing(spark, folder, request, scratch_dir):
    d = request.getfixturevalue(folder)
    whole, parts = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "parts")
    operation.run_days(spark, d, whole)
    for last in (dt.date(2026, 10, 20), dt.date(2026, 11, 30), None):
        operation.run_days(spark, d, parts, last=last)
    expected = state(spark, d, whole)
    assert expected[0] and state(spark, d, parts) == expected


def test_profile_history_equals_merging_every_day(spark, sf001):
    profiles = read_table(spark, sf001, "stream_profiles").drop("updated_at")
    checked = _validated(spark, sf001, "cluster_replies").withColumn("run_day", utc_date("replied_at")).cache()
    history = ln.profile_history(profiles, ln.accepted_rules(checked, by=("run_day",))).collect()
    got = {(r.run_day, r.stream_id): (r.custom_rules, r.base_rules_enabled, r.rule_version) for r in history}
    days = sorted(r.run_day for r in checked.filter("accepted").select("run_day").distinct().collect())[:8]
    expected = {}
    for n in days:
        merged = ln.merge_stream_rules(profiles, ln.accepted_rules(checked.filter(F.col("run_day") == n))).checkpoint()
        expected |= {(n, r.stream_id): (r.custom_rules, r.base_rules_enabled, r.rule_version)
                     for r in merged.filter("rules_added > 0").collect()}
        profiles = merged.drop("rules_added")
    assert expected and {k: v for k, v in got.items() if k[0] <= days[-1]} == expected
