"""Detection jobs over the ``log_lines`` table.

Each job takes a session and the folder that holds the tables, and returns a
lazy DataFrame.  They share one shape: read (filters reach the Parquet scan),
one row per event id, mask with the base pack, aggregate by fingerprint with
map-side combining, then join small results back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.masking import (fingerprint_expr, normalize_whitespace_expr,
                                         with_masking)
from faultline.functions.timeutil import utc_date
from faultline.operators import registry as reg
from faultline.operators.events import (accepted_events, distinct_events,
                                        with_fingerprint)
from faultline.operators.filters import (DEFAULT_EXCLUDED, drop_empty_messages,
                                         exclude_patterns, select_error_logs)
from faultline.operators.queue import KEY, QUEUE_COLUMNS
from faultline.sources.tables import read_table
from faultline.storage import append_new, materialize, run_dir, write_parquet

UTC = dt.timezone.utc


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _accepted_fp(spark, data_dir, trace=False) -> DataFrame:
    return with_fingerprint(accepted_events(_lines(spark, data_dir)), trace=trace)


def _messages(spark, data_dir) -> DataFrame:
    """Distinct events with a non-null message."""
    lines = _lines(spark, data_dir).filter(F.col("message").isNotNull())
    return distinct_events(lines, ("event_id", "message"))


# -- row filters ----------------------------------------------------------------

def select_error_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines carrying the error marker and no deployed excluded phrase (case-sensitive)."""
    return select_error_logs(_lines(spark, data_dir))


def exclude_patterns_job(spark: SparkSession, data_dir: str,
                         phrases: str = ",".join(DEFAULT_EXCLUDED)) -> DataFrame:
    """Lines containing none of the comma-separated phrases, ignoring case."""
    from faultline.operators.filters import parse_phrase_list
    return exclude_patterns(_lines(spark, data_dir), parse_phrase_list(phrases))


def drop_empty_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a non-empty message; whitespace-only messages pass."""
    return drop_empty_messages(_lines(spark, data_dir))


# -- per-event masking ------------------------------------------------------------

def sanitize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked text, fingerprint and traced rule names for every distinct event."""
    df = with_masking(_messages(spark, data_dir), "message")
    return df.select("event_id", "sanitized",
                     fingerprint_expr(F.col("sanitized")).alias("fingerprint"),
                     "rules_applied")


def fingerprint_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-digit signature of every distinct event's fully masked message."""
    return with_fingerprint(_messages(spark, data_dir)).select("event_id", "fingerprint")


def trace_rules_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the base rules that matched each message at their step."""
    df = with_masking(_messages(spark, data_dir), "message", normalize=False)
    return df.select("event_id", "rules_applied",
                     F.size("rules_applied").cast("int").alias("n_rules"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with whitespace runs collapsed to one space and ends trimmed."""
    return _messages(spark, data_dir).select(
        "event_id", normalize_whitespace_expr(F.col("message")).alias("normalized"))


# -- registry -------------------------------------------------------------------------

def build_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry built from scratch, written as a table and read back."""
    out = reg.build_registry(_accepted_fp(spark, data_dir))
    return write_parquet(out, run_dir(spark, "build_registry"))


def detect_new_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows of fingerprints the prior registry lacks."""
    changes = reg.build_registry(_accepted_fp(spark, data_dir))
    prior = read_table(spark, data_dir, "fingerprint_registry")
    return reg.detect_new_patterns(changes, prior).select(*reg.REGISTRY_COLUMNS)


def new_pattern_alerts(spark: SparkSession, data_dir: str,
                       alerts_table: str | None = None) -> DataFrame:
    """One alert per never-seen fingerprint, written for this run and, when
    ``alerts_table`` names one, added to that standing alert table unless it has them."""
    prior = read_table(spark, data_dir, "fingerprint_registry")
    alerts = reg.new_pattern_alerts(_accepted_fp(spark, data_dir, trace=True), prior)
    written = write_parquet(alerts, run_dir(spark, "alerts"))
    append_new(written, alerts_table, "fingerprint")
    return written


def capture_unknown_patterns(spark: SparkSession, data_dir: str,
                             queue_table: str | None = None) -> DataFrame:
    """Pending pattern-queue rows for new fingerprints, written for this run and,
    when ``queue_table`` names one, added to that standing queue table unless it has them."""
    prior = read_table(spark, data_dir, "fingerprint_registry")
    first = reg.detect_new_patterns(reg.first_sightings(_accepted_fp(spark, data_dir)), prior)
    written = write_parquet(reg.capture_unknown_patterns(first), run_dir(spark, "pattern_queue"))
    append_new(written.select(*QUEUE_COLUMNS), queue_table, *KEY)
    return written


def flag_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct event: status, fingerprint, rules, and first sighting of a new one.

    The masked events are written once and read twice (for the first sightings
    and for the per-event rows), so the regex chain runs a single time.
    """
    ev = distinct_events(_lines(spark, data_dir), ("event_id", "ts", "ingested_at", "message"))
    ev = ev.withColumn("event_time", F.coalesce("ts", "ingested_at"))
    ev = with_masking(ev, "message")
    ev = ev.withColumn("fingerprint", fingerprint_expr(F.col("sanitized")))
    ev = write_parquet(ev.drop("ts", "ingested_at", "sanitized"), run_dir(spark, "masked_events"))
    prior = read_table(spark, data_dir, "fingerprint_registry")
    return reg.flag_first_occurrence(ev, prior)


def merge_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior registry merged with this period's sightings, written to a new path."""
    old = read_table(spark, data_dir, "fingerprint_registry")
    changes = reg.build_registry(_accepted_fp(spark, data_dir))
    merged = reg.merge_registry(old, changes)
    return write_parquet(merged, run_dir(spark, "registry"))


def expire_fingerprints(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=UTC),
                        ttl_days: int = 30) -> DataFrame:
    """Registry rows seen within the time-to-live before ``as_of``."""
    return reg.expire_fingerprints(read_table(spark, data_dir, "fingerprint_registry"),
                                   as_of, dt.timedelta(days=ttl_days))


def new_patterns_since(spark: SparkSession, data_dir: str,
                       since: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=UTC),
                       n: int = 20) -> DataFrame:
    """Registry size and the commonest fingerprints first seen since a date.

    The merged registry is written once (it is the period's new registry) and
    both the size and the ranking read it.
    """
    old = read_table(spark, data_dir, "fingerprint_registry")
    merged = write_parquet(reg.merge_registry(old, reg.build_registry(_accepted_fp(spark, data_dir))),
                           run_dir(spark, "registry"))
    size = merged.agg(F.count(F.lit(1))).scalar()
    top = (merged.filter(F.col("first_seen") >= F.lit(since))
           .orderBy(F.desc("occurrence_count"), F.asc("fingerprint")).limit(n))
    w = Window.orderBy(F.desc("occurrence_count"), F.asc("fingerprint"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fingerprint",
                      "first_seen", "occurrence_count", "release_id", "sanitized_message",
                      size.alias("registry_rows"))


# -- release and group reports ------------------------------------------------------------

def release_new_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which error patterns each release introduced, and how often each occurred."""
    s = reg.first_sightings(_accepted_fp(spark, data_dir))
    return s.select(F.col("first.release").alias("release_id"), "fingerprint",
                    F.col("occurrence_count").alias("occurrences"),
                    "first_seen", F.col("first.sanitized").alias("sanitized"))


def _per_key_fingerprint(ev: DataFrame, key: str) -> DataFrame:
    """One aggregate row per (key, fingerprint): events and first (time, id).

    Every per-key and per-fingerprint figure of the reports below derives from
    this one compact aggregate, so the events are masked in a single pass; the
    aggregate is written once to the shared folder because two branches read it.
    """
    per = ev.groupBy(key, "fingerprint").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct("event_time", "event_id")).alias("first_key"))
    return materialize(per, "per_key_fingerprint")


def _first_key_owner(per: DataFrame, key: str) -> DataFrame:
    """Per fingerprint, the key value of its overall first event."""
    return per.groupBy("fingerprint").agg(
        F.min_by(F.col(key), F.col("first_key")).alias(f"first_{key}"),
        F.min("first_key").alias("first_key"))


def release_pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release: events, distinct fingerprints, introduced and carried."""
    per = _per_key_fingerprint(_accepted_fp(spark, data_dir), "release")
    per_release = per.groupBy("release").agg(F.sum("events").alias("events"),
                                             F.count(F.lit(1)).alias("fingerprints"))
    introduced = (_first_key_owner(per, "release")
                  .groupBy(F.col("first_release").alias("release"))
                  .agg(F.count(F.lit(1)).alias("introduced")))
    j = per_release.join(introduced, "release", "left")
    intro = F.coalesce("introduced", F.lit(0)).cast("bigint")
    return j.select(F.col("release").alias("release_id"), F.col("events").cast("bigint"),
                    "fingerprints", intro.alias("introduced"),
                    (F.col("fingerprints") - intro).alias("carried"))


def group_novelty_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and UTC day: events, distinct fingerprints, and new ones first seen there."""
    ev = _accepted_fp(spark, data_dir).withColumn(
        "gd", F.struct(F.col("group"), utc_date("event_time").alias("day")))
    per = _per_key_fingerprint(ev, "gd")
    prior = read_table(spark, data_dir, "fingerprint_registry")
    daily = per.groupBy("gd").agg(F.sum("events").cast("bigint").alias("events"),
                                  F.count(F.lit(1)).alias("fingerprints"))
    new = (reg.detect_new_patterns(_first_key_owner(per, "gd"), prior)
           .groupBy(F.col("first_gd").alias("gd")).agg(F.count(F.lit(1)).alias("new_fingerprints")))
    return (daily.join(new, "gd", "left")
            .select(F.col("gd.group").alias("log_group"), F.col("gd.day").alias("day"), "events",
                    "fingerprints",
                    F.coalesce("new_fingerprints", F.lit(0)).cast("bigint")
                    .alias("new_fingerprints")))


def daily_new_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, new fingerprints first seen that day and the running registry size.

    The running sum is a window over one row per day, so its single partition
    holds only as many rows as there are days.
    """
    prior = read_table(spark, data_dir, "fingerprint_registry")
    new = reg.detect_new_patterns(reg.first_sightings(_accepted_fp(spark, data_dir)), prior)
    per_day = new.groupBy(utc_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_fingerprints"))
    base = prior.agg(F.count(F.lit(1))).scalar()
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "new_fingerprints",
                          (base + F.sum("new_fingerprints").over(w)).cast("bigint")
                          .alias("registry_size"))


def top_fingerprints_by_group(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` commonest fingerprints of every group, ties to the earlier first event.

    The per-(group, fingerprint) aggregate is written once; group totals are a
    plain aggregate of it, and the rank filter runs as a per-task group limit,
    so no group's fingerprints are gathered in one task.
    """
    ev = _accepted_fp(spark, data_dir)
    per = materialize(ev.groupBy("group", "fingerprint").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct("event_time", "event_id")).alias("first_key"),
        F.min_by("sanitized", F.struct("event_time", "event_id")).alias("sanitized")),
        "per_group_fingerprint")
    totals = per.groupBy("group").agg(F.sum("events").alias("group_events"))
    w = Window.partitionBy("group").orderBy(F.desc("events"), F.asc("first_key"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return (ranked.join(totals, "group")
            .select(F.col("group").alias("log_group"), F.col("rank").cast("int"), "fingerprint",
                    "events", (F.col("events") / F.col("group_events")).alias("share"),
                    "sanitized"))


def fingerprint_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fingerprint: events, groups and releases spanned, and where it first appeared."""
    ev = _accepted_fp(spark, data_dir)
    return ev.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("group").alias("groups"),
        F.count_distinct("release").alias("releases"),
        F.min_by(F.struct("group", "release"), F.struct("event_time", "event_id")).alias("f"),
    ).select("fingerprint", "events", "groups", "releases",
             F.col("f.group").alias("first_group"), F.col("f.release").alias("first_release"))


def approx_distinct_fingerprints(spark: SparkSession, data_dir: str,
                                 lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct fingerprints per group and UTC day, from mergeable HLL sketches.

    The sketches keep exact coupon lists while a group-day is small, and at
    ``lg_config_k`` 14 their relative standard error is under 1%.
    """
    ev = _accepted_fp(spark, data_dir).withColumn("day", utc_date("event_time"))
    return ev.groupBy(F.col("group").alias("log_group"), "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("fingerprint", lg_config_k))
        .cast("bigint").alias("approx_fingerprints"))


def events_for_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events with traced fingerprints (input of alerting and enrichment)."""
    return _accepted_fp(spark, data_dir, trace=True)




# Check SQL (DuckDB dialect, tables as views under their names) for the
# row filters, used by the tests as an independent statement of each result.
EXCLUDE_PATTERNS_SQL = """
SELECT * FROM log_lines
WHERE message IS NULL
   OR NOT (contains(lower(message), 'unable to upload to api')
           OR contains(lower(message), 'friendly_reason:'))
"""

DROP_EMPTY_MESSAGES_SQL = """
SELECT * FROM log_lines WHERE length(message) > 0
"""

SELECT_ERROR_LOGS_SQL = """
SELECT event_id, ts, ingested_at, log_group, log_stream, message, release_id FROM (
  SELECT *, CASE WHEN json_valid(message) AND json_type(message) = 'OBJECT'
                      AND json_type(message, '$.message') = 'VARCHAR'
                 THEN json_extract_string(message, '$.message') ELSE message END AS subject
  FROM log_lines WHERE message IS NOT NULL) t
WHERE contains(subject, 'ERROR') AND NOT contains(subject, 'Unable to upload to API')
  AND NOT contains(subject, 'friendly_reason:')
"""

EXPIRE_FINGERPRINTS_SQL = """
SELECT * FROM fingerprint_registry
WHERE last_seen + INTERVAL 30 DAY > TIMESTAMPTZ '2026-10-01 00:00:00+00'
"""


def rule_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base rule: how many distinct events it touched, and its first example.

    The example is the touched event with the least id, shown as the text just
    before the rule's step and just after it, so every rule of the pack is
    visibly at work on real lines.  The full chain runs once over all events to
    find the touches; only the handful of example events are replayed step by
    step.
    """
    from faultline.functions.masking import apply_rule
    from faultline.functions.rules import BASE_RULES
    from faultline.operators.corpus import rule_touches
    ev = _messages(spark, data_dir)
    traced = with_masking(ev, "message", normalize=False)
    first = {"example_event_id": lambda n: F.min(
        F.when(F.array_contains("rules_applied", F.lit(n)), F.col("event_id")))}
    touches = rule_touches(traced, extra=first).withColumnRenamed("messages", "events")
    touches = materialize(touches, "rule_touches")
    examples = ev.join(touches.select(F.col("example_event_id").alias("event_id"), "rule_name",
                                      "rule_order"), "event_id")
    order = F.col("rule_order")
    steps = examples.withColumn("__t0", F.col("message"))
    for i, rule in enumerate(BASE_RULES):
        steps = steps.withColumn(f"__t{i + 1}", apply_rule(F.col(f"__t{i}"), rule))
    texts = [F.col(f"__t{i}") for i in range(len(BASE_RULES) + 1)]
    before = F.element_at(F.array(*texts[:-1]), order.cast("int"))
    after = F.element_at(F.array(*texts[1:]), order.cast("int"))
    shown = steps.select("rule_name", "event_id", order.cast("int").alias("rule_order"),
                         before.alias("before"), after.alias("after"))
    return (touches.join(shown.drop("rule_order"), "rule_name")
            .select("rule_name", F.col("rule_order").cast("int"), "events", "example_event_id",
                    "before", "after")
            .orderBy("rule_order"))
