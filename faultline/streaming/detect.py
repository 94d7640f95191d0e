"""Continuous detection of new error patterns over a stream of log lines.

Novelty state is the registry: the starting registry plus the registry
changes written by every earlier micro-batch, folded into snapshots as it goes.  Micro-batch N compares its
fingerprints only with batches before N, so replaying N gives the same
answer, and its outputs (masked events, registry changes, alerts, pending
patterns) overwrite N's own folders.  There is deliberately no watermark on
novelty: an evicted key would alert again.

Repeated deliveries of one accepted event id are dropped by a streaming
de-duplication; lines that detection ignores leave no state.  By default its state is kept for ever, which is exact under
any arrival order; with ``dedup_lateness`` the state is bounded by a watermark
on arrival time, which is exact as long as first deliveries arrive in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import profiles as prof
from faultline.operators import registry as reg
from faultline.operators.events import group_key, release_key
from faultline.operators.filters import accepted_events_filter
from faultline.plans.registry import compact_registry, latest_snapshot
from faultline.schemas import LOG_LINES
from faultline.sources.tables import read_table
from faultline.storage import run_dir
from faultline.streaming.common import SNAPSHOT_EVERY, read_batches, run_until_drained, table_stream, write_batch

#: The folder of a detector's registry snapshots, beside its tables.
SNAPSHOTS = "registry_snapshots"

ALERT_COLUMNS = ("fingerprint", "alert_type", "release_id", "sanitized_pattern", "sample_message",
                 "rules_applied", "log_group", "event_id", "subject")
ALERT_SCHEMA = ("fingerprint STRING, alert_type STRING, release_id STRING, "
                "sanitized_pattern STRING, sample_message STRING, rules_applied ARRAY<STRING>, "
                "log_group STRING, event_id BIGINT, subject STRING")
CHANGES_SCHEMA = ("fingerprint STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, "
                  "occurrence_count BIGINT, sample_message STRING, sanitized_message STRING, "
                  "release_id STRING")


def current_registry(spark: SparkSession, start: DataFrame, out_dir: str) -> DataFrame:
    """The starting registry merged with the changes of the written micro-batches.

    First-seen fields come from the earliest batch holding a fingerprint.  Only
    batches that the newest snapshot lacks are folded.
    """
    snapshot, done = latest_snapshot(start, os.path.join(out_dir, SNAPSHOTS))
    changes = read_batches(spark, out_dir, "changes", CHANGES_SCHEMA)
    return reg.merge_registry(snapshot, reg.fold_changes(changes if done is None
                                                         else changes.filter(F.col("batch_id") > done)))


def known_fingerprints(spark: SparkSession, start: DataFrame, out_dir: str, batch_id: int,
                       every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Fingerprints that the starting registry or a micro-batch before ``batch_id`` saw.

    Every ``every`` micro-batches the registry changes are folded into a new snapshot,
    so a lookup reads one table and the alerts of the few batches since.  Those
    complete the set: whatever else these batches saw was known before them.
    """
    root = os.path.join(out_dir, SNAPSHOTS)
    if batch_id and batch_id % every == 0:
        done = latest_snapshot(start, root)[1]
        new = range(0 if done is None else done + 1, batch_id)
        compact_registry(start, read_batches(spark, out_dir, "changes", CHANGES_SCHEMA, new), root)
    snapshot, done = latest_snapshot(start, root, before=batch_id)
    since = range(0 if done is None else done + 1, batch_id)
    return snapshot.select("fingerprint").unionByName(
        read_batches(spark, out_dir, "alerts", "fingerprint STRING", since).select("fingerprint"))


def start_detection(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                    registry_loader, profiles_loader, dedup_lateness: str | None = None,
                    trigger: dict | None = None):
    accepted = lines.filter(accepted_events_filter(F.col("message")))
    if dedup_lateness:
        deduped = accepted.withWatermark("ingested_at", dedup_lateness) \
            .dropDuplicatesWithinWatermark(["event_id"])
    else:
        deduped = accepted.dropDuplicates(["event_id"])

    def per_batch(df: DataFrame, batch_id: int) -> None:
        ev = (df.withColumn("event_time", F.coalesce("ts", "ingested_at"))
              .withColumn("group", group_key(F.col("log_group")))
              .withColumn("release", release_key(F.col("release_id"))))
        loaded = prof.load_stream_profiles(profiles_loader())
        masked = prof.with_stream_masking(ev, loaded, group_col="group").persist()
        write_batch(masked.select("event_id", "event_time", "group", "release", "fingerprint",
                                  "rules_applied", "rule_version"), out_dir, "events", batch_id)
        known = known_fingerprints(spark, registry_loader(), out_dir, batch_id)
        first = reg.first_sightings(masked, ("rules_applied",)).persist()
        new_first = reg.detect_new_patterns(first, known)
        changes = first.select(
            "fingerprint", "first_seen", "last_seen", "occurrence_count",
            F.substring("first.message", 1, reg.STORED_CHARS).alias("sample_message"),
            F.substring("first.sanitized", 1, reg.STORED_CHARS).alias("sanitized_message"),
            F.col("first.release").alias("release_id"))
        write_batch(reg.alert_rows(new_first), out_dir, "alerts", batch_id)
        write_batch(reg.capture_unknown_patterns(new_first), out_dir, "pattern_queue", batch_id)
        write_batch(changes, out_dir, "changes", batch_id)
        first.unpersist()
        masked.unpersist()

    return (deduped.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_detect_new_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             source_dir: str | None = None,
                             dedup_lateness: str | None = None) -> DataFrame:
    """Detect new fingerprints in ``log_lines`` read as a stream; returns all alerts.

    ``source_dir`` optionally names a folder of log-line files to stream one
    file per micro-batch instead of the table.
    """
    out = out_dir or run_dir(spark, "stream_detect")
    src = (table_stream(spark, source_dir, schema=LOG_LINES, max_files_per_trigger=1)
           if source_dir else table_stream(spark, data_dir, "log_lines"))

    def registry():
        return read_table(spark, data_dir, "fingerprint_registry")

    def profiles():
        return read_table(spark, data_dir, "stream_profiles")

    run_until_drained(start_detection(spark, src, out, os.path.join(out, "_checkpoint"),
                                      registry, profiles, dedup_lateness))
    return read_batches(spark, out, "alerts", ALERT_SCHEMA).select(*ALERT_COLUMNS)
