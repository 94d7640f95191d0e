"""Streaming jobs equal their batch counterparts under any micro-batch split,
and a restart or a replayed micro-batch neither loses nor repeats anything."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from faultline.plans import alarms, profiles
from faultline.streaming import alarms as s_alarms
from faultline.streaming import detect as s_detect
from faultline.streaming.detect import current_registry
from faultline.sources.tables import read_table
from pyspark.sql import DataFrame


def split_table(src_dir, name, dest, parts):
    """Write the table's rows, in file order, as ``parts`` files named in order."""
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def _full_key(r):
    return (r.alarm, r.window_start, r.window_end, r.value)


def test_stream_detection_matches_batch(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_table(odd, "log_lines", src, 3)
    out = os.path.join(scratch_dir, "out")
    alerts = s_detect.stream_detect_new_errors(spark, odd, out_dir=out, source_dir=src).collect()
    batch = profiles.detect_new_errors(spark, odd, out_dir=os.path.join(scratch_dir, "batch")).collect()
    assert sorted(a.fingerprint for a in alerts) == sorted(b.fingerprint for b in batch)
    assert len({a.fingerprint for a in alerts}) == len(alerts)
    reg_stream = current_registry(spark, read_table(spark, odd, "fingerprint_registry"), out)
    reg_batch = spark.read.parquet(os.path.join(scratch_dir, "batch", "registry"))
    cols = ["fingerprint", "occurrence_count", "last_seen"]
    assert sorted(reg_stream.select(*cols).collect()) == sorted(reg_batch.select(*cols).collect())
    rerun = s_detect.stream_detect_new_errors(spark, odd, out_dir=out, source_dir=src).collect()
    assert sorted(rerun) == sorted(alerts)


def test_stream_alarms_match_batch(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_table(odd, "handler_metrics", src, 3)
    got = s_alarms.stream_windowed_alarms(spark, odd, out_dir=os.path.join(scratch_dir, "out"),
                                          source_dir=src).collect()
    want = alarms.windowed_alarms(spark, odd).collect()
    assert sorted(map(_full_key, got)) == sorted(map(_full_key, want))


def test_stream_alarms_with_short_lateness_emit_closed_windows_once(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    t = pq.read_table(os.path.join(sf001, "handler_metrics.parquet")).sort_by("ts")
    os.makedirs(src)
    step = -(-t.num_rows // 4)
    for i in range(4):
        pq.write_table(t.slice(i * step, step), os.path.join(src, f"part-{i:03d}.parquet"))
    got = s_alarms.stream_windowed_alarms(spark, sf001, out_dir=os.path.join(scratch_dir, "out"),
                                          source_dir=src, lateness="10 minutes").collect()
    want = alarms.windowed_alarms(spark, sf001).collect()
    assert want and sorted(map(_full_key, got)) == sorted(map(_full_key, want))


def _metrics(rows, path):
    """Made-up handler calls: (minute, component, failed, duration)."""
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    pq.write_table(pa.table({
        "invocation_id": [str(i) for i in range(len(rows))],
        "ts": pa.array([start + dt.timedelta(minutes=r[0]) for r in rows], pa.timestamp("us", "UTC")),
        "component": [r[1] for r in rows], "failed": pa.array([r[2] for r in rows], pa.int32()),
        "duration_ms": pa.array([r[3] for r in rows], pa.float64())}), path)


def test_alarm_stream_stops_and_goes_on_without_loss_or_repeats(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    # The watermark after the first file is minute 10: exactly the start of the slow window there.
    _metrics([(0, "ingestor", 5, 1.0), (5, "fingerprinter", 0, 20_000.0), (10, "fingerprinter", 0, 20_000.0),
              (20, "ingestor", 1, 1.0)], os.path.join(src, "part-0.parquet"))
    first = s_alarms.stream_windowed_alarms(spark, "", out, src, "10 minutes", input_ends=False)
    minute = lambda r: (r.alarm, r.window_start.minute, r.value)
    assert sorted(map(minute, first.collect())) == [("fingerprinter_duration", 10, 20_000.0), ("ingestor_errors", 0, 5.0)]
    _metrics([(15, "fingerprinter", 0, 30_000.0), (21, "ingestor", 4, 1.0), (40, "fingerprinter_dlq", 1, None)],
             os.path.join(src, "part-1.parquet"))
    want = [("dlq_depth", 40, 1.0), ("fingerprinter_duration", 10, 20_000.0), ("fingerprinter_duration", 15, 30_000.0),
            ("ingestor_errors", 0, 5.0), ("ingestor_errors", 20, 5.0)]
    for _ in range(2):
        assert sorted(map(minute, s_alarms.stream_windowed_alarms(spark, "", out, src, "10 minutes").collect())) == want
