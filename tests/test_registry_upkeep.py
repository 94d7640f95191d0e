"""Registry snapshots, re-keying and the journal that carries tables between runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from faultline import journal
from faultline.operators import registry as reg
from faultline.plans import registry as jobs
from faultline.schemas import REGISTRY
from faultline.sources.tables import read_table
from faultline.streaming.detect import SNAPSHOTS, current_registry, known_fingerprints
from masked import masked


def folded(start, changes):
    """The registry by one pass over the rows in batch order."""
    out = {r.fingerprint: list(r) for r in start}
    for c in sorted({(r.batch_id, r.fingerprint): r for r in changes}.values(), key=lambda r: r.batch_id):
        row = out.setdefault(c.fingerprint, [c.fingerprint, c.first_seen, c.last_seen, 0, c.sample_message,
                                             c.sanitized_message, c.release_id])
        row[2], row[3] = max(row[2], c.last_seen), row[3] + c.occurrence_count
    return sorted(map(repr, map(tuple, out.values())))


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_equals_one_pass_in_batch_order(spark, folder, request):
    d = request.getfixturevalue(folder)
    expected = folded(read_table(spark, d, "fingerprint_registry").collect(),
                      read_table(spark, d, "registry_changes").collect())
    assert rows(jobs.registry_snapshot_compaction(spark, d)) == expected


def test_compacting_in_steps_equals_compacting_at_once(spark, sf001, scratch_dir):
    start, changes = read_table(spark, sf001, "fingerprint_registry"), read_table(spark, sf001, "registry_changes")
    shuffled = changes.orderBy(F.xxhash64("fingerprint", "batch_id"))
    for through in (3, 3, 8, None, None):
        got = jobs.compact_registry(start, shuffled, scratch_dir, through)
    assert rows(got) == rows(jobs.registry_snapshot_compaction(spark, sf001))
    assert [(r.first, r.last) for r in journal.runs(spark, scratch_dir)][:2] == [(0, 3), (4, 8)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rebased_registry_equals_masking_each_sample(spark, folder, request):
    d = request.getfixturevalue(folder)
    old = read_table(spark, d, "fingerprint_registry").collect()
    forms = masked(spark, [r.sample_message for r in old])
    groups = {}
    for r in old:
        text, fingerprint, _ = forms[r.sample_message]
        cut = len(r.sample_message) >= 1024
        key = r.fingerprint if cut else fingerprint
        groups.setdefault(key, []).append((r.first_seen, r.fingerprint, r, r.sanitized_message if cut else text[:1024]))
    expected = []
    for key, members in groups.items():
        first = min(members, key=lambda m: m[:2])
        expected.append(repr((key, first[0], max(m[2].last_seen for m in members),
                              sum(m[2].occurrence_count for m in members), first[2].sample_message, first[3],
                              first[2].release_id)))
    assert rows(jobs.rebase_registry(spark, d)) == sorted(expected)


def test_rebasing_merges_collisions_once(spark):
    day = lambda n: dt.datetime(2026, 9, n, tzinfo=dt.timezone.utc)
    long = "ERROR cut " + "x" * 1014
    old = spark.createDataFrame([
        # Made-up rows: the first two differ only in what today's rules mask.
        ("b" * 64, day(2), day(3), 5, "ERROR from 10.0.0.1", "ERROR from 10.0.0.1", None),
        ("a" * 64, day(2), day(9), 7, "ERROR from 10.0.0.2", "ERROR from 10.0.0.2", "1.0"),
        ("c" * 64, day(1), day(1), 1, long, "kept", "2.0")], REGISTRY)
    once = reg.rebase_registry(old).cache()
    got = {r.release_id: r for r in once.collect()}
    assert (got["1.0"].occurrence_count, got["1.0"].first_seen.day, got["1.0"].last_seen.day) == (12, 2, 9)
    assert (got["2.0"].fingerprint, got["2.0"].sanitized_message) == ("c" * 64, "kept")
    assert len(got) == 2 and rows(reg.rebase_registry(once)) == rows(once)


def test_journal_replaces_repeated_steps(spark, scratch_dir):
    state = lambda before=None: [(r.folder, r.first, r.last, r.cut) for r in journal.runs(spark, scratch_dir, before)]
    assert state() == []
    journal.add(spark, scratch_dir, 1, 4, "a")
    journal.add(spark, scratch_dir, 5, 9, "b")
    assert state() == [("a", 1, 4, False), ("b", 5, 9, False)]
    assert state(before=5) == [("a", 1, 4, False)]
    journal.add(spark, scratch_dir, 7, 8, "c")
    assert state() == [("a", 1, 4, False), ("b", 5, 6, True), ("c", 7, 8, False)]
    journal.add(spark, scratch_dir, 3, 3, "d")
    assert state() == [("a", 1, 2, True), ("d", 3, 3, False)]
