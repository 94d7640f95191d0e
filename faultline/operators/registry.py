"""The signature registry: build, novelty, merge, alerts, pending capture, expiry.

A registry row summarises one fingerprint: first and last time, how often it
occurred, and the first event's raw and masked text and release.  "First" is
the least (event time, event id), so results do not depend on arrival order or
partitioning.

Every operator is a pure function from DataFrames to a DataFrame.  Grouping is
by fingerprint with partial (map-side) aggregation, so a hot fingerprint holding
a large share of all events is combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.masking import fingerprint_expr, sanitize_expr
from faultline.operators.partitioning import spread_by

# Stored text is cut to this many characters; alerts to ALERT_CHARS.
STORED_CHARS = 1024
ALERT_CHARS = 512
ALERT_TYPE = "NEW_ERROR_FINGERPRINT"

REGISTRY_COLUMNS = ("fingerprint", "first_seen", "last_seen", "occurrence_count",
                    "sample_message", "sanitized_message", "release_id")


def first_sightings(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per fingerprint: first/last time, count, and the first event's fields.

    ``events`` needs fingerprint, event_time, event_id, message, sanitized,
    release and group; ``extra`` names further columns to carry from the first
    event (for instance ``rules_applied``).
    """
    carried = ["message", "sanitized", "release", "group", *extra]
    first = F.min_by(F.struct(*[F.col(c) for c in ["event_id", "event_time", *carried]]),
                     F.struct("event_time", "event_id"))
    return (events.groupBy("fingerprint")
            .agg(F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("occurrence_count"),
                 first.alias("first")))


def build_registry(events: DataFrame) -> DataFrame:
    """A registry built from scratch, plus the first event's id and group."""
    s = first_sightings(events)
    return s.select(
        "fingerprint", "first_seen", "last_seen", "occurrence_count",
        F.substring("first.message", 1, STORED_CHARS).alias("sample_message"),
        F.substring("first.sanitized", 1, STORED_CHARS).alias("sanitized_message"),
        F.col("first.release").alias("release_id"),
        F.col("first.event_id").alias("first_event_id"),
        F.col("first.group").alias("first_group"))


def detect_new_patterns(changes: DataFrame, prior: DataFrame) -> DataFrame:
    """Rows of ``changes`` whose fingerprint the prior registry lacks."""
    return changes.join(prior.select("fingerprint"), "fingerprint", "left_anti")


def merge_registry(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert new fingerprints; advance last_seen and add counts for known ones.

    First-seen time, samples and release of a known fingerprint never change.
    """
    o = old.select(*REGISTRY_COLUMNS).alias("o")
    c = changes.select(*REGISTRY_COLUMNS).alias("c")
    j = o.join(c, F.col("o.fingerprint") == F.col("c.fingerprint"), "full_outer")
    known = F.col("o.fingerprint").isNotNull()

    def keep(name):
        return F.when(known, F.col(f"o.{name}")).otherwise(F.col(f"c.{name}")).alias(name)

    return j.select(
        F.coalesce("o.fingerprint", "c.fingerprint").alias("fingerprint"),
        keep("first_seen"),
        F.greatest("o.last_seen", "c.last_seen").alias("last_seen"),
        (F.coalesce("o.occurrence_count", F.lit(0))
         + F.coalesce("c.occurrence_count", F.lit(0))).cast("bigint").alias("occurrence_count"),
        keep("sample_message"), keep("sanitized_message"), keep("release_id"))


def fold_changes(changes: DataFrame) -> DataFrame:
    """One registry row per fingerprint from the changes that successive batches saw.

    ``changes`` holds registry columns and ``batch_id``.  A batch that was
    replayed repeats its rows, which count once.  The first-seen fields come
    together from the earliest batch, even if a later one saw an earlier event.
    """
    once = changes.dropDuplicates(["batch_id", "fingerprint"])
    first = F.min_by(F.struct("first_seen", "sample_message", "sanitized_message", "release_id"), F.col("batch_id"))
    return (once.groupBy("fingerprint")
            .agg(first.alias("f"), F.max("last_seen").alias("last_seen"),
                 F.sum("occurrence_count").cast("bigint").alias("occurrence_count"))
            .select("fingerprint", "f.first_seen", "last_seen", "occurrence_count", "f.sample_message",
                    "f.sanitized_message", "f.release_id"))


def rebase_registry(registry: DataFrame) -> DataFrame:
    """The registry under today's base rules, so that known errors stay known.

    Every row gets the fingerprint and masked text of its sample.  A sample of
    ``STORED_CHARS`` characters may be cut, and a missing one says nothing, so
    those rows keep what they have.  Rows that now share a fingerprint become
    one, with the samples and release of the first seen.
    """
    whole = F.coalesce(F.length("sample_message") < STORED_CHARS, F.lit(False))
    masked = spread_by(registry.select(*REGISTRY_COLUMNS), "fingerprint").withColumn(
        "masked", F.when(whole, sanitize_expr(F.col("sample_message"))))
    rekeyed = masked.select(
        F.coalesce(fingerprint_expr("masked"), F.col("fingerprint")).alias("fingerprint"),
        F.struct("first_seen", F.col("fingerprint").alias("old")).alias("order"), "last_seen", "occurrence_count",
        F.struct("sample_message",
                 F.coalesce(F.substring("masked", 1, STORED_CHARS), F.col("sanitized_message")).alias("sanitized_message"),
                 "release_id").alias("shown"))
    return (rekeyed.groupBy("fingerprint")
            .agg(F.min("order.first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("occurrence_count").cast("bigint").alias("occurrence_count"),
                 F.min_by("shown", "order").alias("shown"))
            .select("fingerprint", "first_seen", "last_seen", "occurrence_count", "shown.*"))


def alert_rows(first: DataFrame) -> DataFrame:
    """Alert columns from first sightings carrying ``rules_applied``."""
    return first.select(
        "fingerprint",
        F.lit(ALERT_TYPE).alias("alert_type"),
        F.col("first.release").alias("release_id"),
        F.substring("first.sanitized", 1, ALERT_CHARS).alias("sanitized_pattern"),
        F.substring("first.message", 1, ALERT_CHARS).alias("sample_message"),
        F.col("first.rules_applied").alias("rules_applied"),
        F.col("first.group").alias("log_group"),
        F.col("first.event_id").alias("event_id"),
        F.concat(F.lit("["), F.col("first.release"),
                 F.lit("] New Error Pattern Detected")).alias("subject"))


def new_pattern_alerts(events: DataFrame, prior: DataFrame) -> DataFrame:
    """One alert per fingerprint absent from the prior registry, from its first event.

    ``events`` must carry ``rules_applied``.  Enrichment is null here; see
    :func:`faultline.operators.learning.enrich_patterns` for the hook.
    """
    first = detect_new_patterns(first_sightings(events, ("rules_applied",)), prior)
    return alert_rows(first).select(
        "fingerprint", "alert_type", "release_id", "sanitized_pattern", "sample_message",
        "rules_applied",
        F.lit(None).cast("struct<summary:string,severity:string,category:string>")
        .alias("enrichment"),
        "subject")


def pattern_id_expr(stream_id, fingerprint):
    """A stable pattern id: a UUID-shaped digest of stream and fingerprint."""
    h = F.sha2(F.concat_ws("\u0001", stream_id, fingerprint), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def capture_unknown_patterns(first_new: DataFrame) -> DataFrame:
    """One UNPROCESSED pattern-queue row per new fingerprint, under its first group."""
    return first_new.select(
        F.col("first.group").alias("stream_id"),
        pattern_id_expr(F.col("first.group"), F.col("fingerprint")).alias("pattern_id"),
        "fingerprint",
        F.substring("first.message", 1, STORED_CHARS).alias("message"),
        F.substring("first.sanitized", 1, STORED_CHARS).alias("sanitized_message"),
        F.col("first.event_time").alias("ts"),
        F.lit("UNPROCESSED").alias("status"),
        F.lit(None).cast("array<float>").alias("embedding"),
        F.lit(None).cast("string").alias("cluster_id"))


def flag_first_occurrence(events: DataFrame, prior: DataFrame) -> DataFrame:
    """Per event: status, fingerprint, rules and whether it first sighted a new fingerprint.

    ``events`` holds every distinct event with ``event_time``; those with a
    non-empty message carry ``fingerprint`` and ``rules_applied``.  The first
    event of each new fingerprint is found by aggregation and joined back by
    id, which avoids a window over a possibly huge fingerprint group.
    """
    processed = events.filter(F.length("message") > 0)
    firsts = (processed.groupBy("fingerprint")
              .agg(F.min(F.struct("event_time", "event_id")).alias("k"))
              .select("fingerprint", F.col("k.event_id").alias("first_event_id")))
    new_firsts = detect_new_patterns(firsts, prior).select(
        F.col("first_event_id").alias("event_id"), F.lit(True).alias("is_first_new"))
    ok = F.length("message") > 0
    return (events.join(new_firsts, "event_id", "left")
            .select("event_id",
                    F.when(ok, F.lit("processed")).otherwise(F.lit("skipped")).alias("status"),
                    F.when(ok, F.col("fingerprint")).alias("fingerprint"),
                    F.when(ok, F.col("rules_applied")).alias("rules_applied"),
                    F.coalesce("is_first_new", F.lit(False)).alias("is_new")))


def expire_fingerprints(registry: DataFrame,
                        as_of: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc),
                        ttl: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Keep rows seen within ``ttl`` before ``as_of``; expired ones alert as new again."""
    secs = int(ttl.total_seconds())
    limit = F.lit(as_of).cast("timestamp")
    return registry.filter(
        (F.col("last_seen") + F.make_dt_interval(secs=F.lit(secs))) > limit)
