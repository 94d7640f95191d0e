"""Jobs that mask with per-group profiles, and the batch detection job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.masking import mask_expr
from faultline.operators import profiles as prof
from faultline.operators import registry as reg
from faultline.operators.events import accepted_events, distinct_events, with_fingerprint
from faultline.operators import trials
from faultline.operators.queue import KEY, QUEUE_COLUMNS
from faultline.sources.tables import read_table
from faultline.storage import append_new, run_dir, write_parquet


def loaded_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.load_stream_profiles(read_table(spark, data_dir, "stream_profiles"))


def load_stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's usable custom rules in order, base switch, version and skip count."""
    return loaded_profiles(spark, data_dir)


def invalid_profile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom rules that masking skips, with the reason."""
    return prof.invalid_profile_rules(read_table(spark, data_dir, "stream_profiles"))


def sanitize_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event masked with its group's profile, then base rules, and hashed."""
    lines = read_table(spark, data_dir, "log_lines").filter(F.col("message").isNotNull())
    ev = distinct_events(lines, ("event_id", "log_group", "message"))
    out = prof.with_stream_masking(ev, loaded_profiles(spark, data_dir))
    return out.select("event_id", "log_group", "sanitized", "fingerprint", "rules_applied",
                      "rule_version")


def default_pack_stream(loaded: DataFrame) -> str | None:
    """The profile with the most usable rules (ties to the smaller id)."""
    row = (loaded.orderBy(F.desc(F.size("rules")), F.asc("stream_id"))
           .select("stream_id").first())
    return row["stream_id"] if row else None


def apply_rule_pack(spark: SparkSession, data_dir: str, stream_id: str | None = None) -> DataFrame:
    """Run one profile's usable rules, in order and once each, over every message.

    The pack is one small profile row, so its rules become literal patterns
    that each task compiles once.  Without ``stream_id`` the profile with the
    most usable rules is used.
    """
    loaded = loaded_profiles(spark, data_dir)
    sid = stream_id if stream_id is not None else default_pack_stream(loaded)
    rules = prof.rules_of(loaded, sid) if sid is not None else []
    lines = read_table(spark, data_dir, "log_lines").filter(F.col("message").isNotNull())
    ev = distinct_events(lines, ("event_id", "message"))
    return ev.select("event_id", mask_expr(F.col("message"), rules).alias("masked"))


def _accepted_both(spark, data_dir) -> DataFrame:
    """Accepted events with base-only (``before_``) and profile (``after_``) fingerprints."""
    ev = accepted_events(read_table(spark, data_dir, "log_lines"))
    ev = with_fingerprint(ev, prefix="before_")
    return prof.with_stream_masking(ev, loaded_profiles(spark, data_dir), group_col="group",
                                    trace=False, prefix="after_")


def fingerprint_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which profile fingerprints each base fingerprint becomes, per group, with counts."""
    ev = _accepted_both(spark, data_dir)
    return (ev.groupBy(F.col("group").alias("log_group"),
                       F.col("before_fingerprint"), F.col("after_fingerprint"))
            .agg(F.count(F.lit(1)).alias("events"))
            .withColumn("changed", F.col("before_fingerprint") != F.col("after_fingerprint")))


def rule_change_impact(spark: SparkSession, data_dir: str,
                       unhealthy_below: float = 1.5) -> DataFrame:
    """Per group: distinct fingerprints and compression, base rules versus profiles."""
    ev = _accepted_both(spark, data_dir)
    g = ev.groupBy(F.col("group").alias("log_group")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("before_fingerprint").alias("distinct_before"),
        F.count_distinct("after_fingerprint").alias("distinct_after"))
    ratio_after = F.try_divide(F.col("events").cast("double"), F.col("distinct_after"))
    return g.select("log_group", "events", "distinct_before", "distinct_after",
                    F.try_divide(F.col("events").cast("double"), F.col("distinct_before"))
                    .alias("ratio_before"),
                    ratio_after.alias("ratio_after"),
                    (ratio_after < unhealthy_below).alias("unhealthy"))


def custom_rule_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per custom rule: the events it touches, and its group's distinct fingerprints with and without it."""
    return trials.custom_rule_value(accepted_events(read_table(spark, data_dir, "log_lines")),
                                    loaded_profiles(spark, data_dir))


def detection_outputs(events: DataFrame, prior: DataFrame) -> dict[str, DataFrame]:
    """Alerts, merged registry, pending patterns and per-event flags from masked events.

    ``events`` are accepted events carrying ``fingerprint``, ``sanitized`` and
    ``rules_applied``; ``prior`` is the registry before them.
    """
    first = reg.first_sightings(events, ("rules_applied",))
    new_first = reg.detect_new_patterns(first, prior)
    alerts = reg.alert_rows(new_first)
    changes = first.select(
        "fingerprint", "first_seen", "last_seen", "occurrence_count",
        F.substring("first.message", 1, reg.STORED_CHARS).alias("sample_message"),
        F.substring("first.sanitized", 1, reg.STORED_CHARS).alias("sanitized_message"),
        F.col("first.release").alias("release_id"))
    registry = reg.merge_registry(prior, changes)
    pending = reg.capture_unknown_patterns(new_first)
    firsts = new_first.select(F.col("first.event_id").alias("event_id"),
                              F.lit(True).alias("is_new"))
    status = (events.join(firsts, "event_id", "left")
              .select("event_id", F.lit("processed").alias("status"), "fingerprint",
                      "rules_applied", F.coalesce("is_new", F.lit(False)).alias("is_new")))
    return {"alerts": alerts, "registry": registry, "pattern_queue": pending,
            "event_status": status}


def detect_new_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      queue_table: str | None = None) -> DataFrame:
    """Batch detection: mask per group, update the registry, alert once per new fingerprint.

    Writes, under ``out_dir`` (a new folder under the shared folder by
    default): the masked events, the merged registry, the pending patterns to
    learn from, per-event status and the alerts.  ``queue_table`` names a standing
    pattern queue to which the patterns are added unless it has them.  Returns the alerts.
    """
    out = out_dir or run_dir(spark, "detect_new_errors")
    ev = accepted_events(read_table(spark, data_dir, "log_lines"))
    masked = prof.with_stream_masking(ev, loaded_profiles(spark, data_dir), group_col="group")
    masked = write_parquet(masked, os.path.join(out, "events"))
    prior = read_table(spark, data_dir, "fingerprint_registry")
    outs = detection_outputs(masked, prior)
    for name in ("registry", "pattern_queue", "event_status"):
        written = write_parquet(outs[name], os.path.join(out, name))
        if name == "pattern_queue":
            append_new(written.select(*QUEUE_COLUMNS), queue_table, *KEY)
    return write_parquet(outs["alerts"], os.path.join(out, "alerts"))
