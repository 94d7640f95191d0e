"""The whole system day by day: ingest, detect, alert, register, and learn rules.

A run covers one day or several and starts from the state that the day before
left, kept under one folder (see :mod:`faultline.journal`).  Several days go
through one pass: each event is masked under the profile of its own morning,
and a fingerprint alerts on the first day that has it.  Everything is kept by
day, so a later run can go on, or repeat days, from any of them.

Tables of a run: ``quarantine`` (undecodable envelopes), ``sightings`` (what each
day saw of each fingerprint), ``alerts``, ``pattern_queue`` (one pending pattern
per alert), ``profile_changes`` (profiles after each day that added rules), and
``registry`` and ``stream_profiles`` as the last day left them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline import journal
from faultline.functions.timeutil import utc_date
from faultline.operators import learning as ln
from faultline.operators import profiles as prof
from faultline.operators import registry as reg
from faultline.operators.filters import ERROR_MARKER
from faultline.schemas import PATTERN_QUEUE, REGISTRY, RULE
from faultline.sources import envelopes as env
from faultline.sources.tables import read_table
from faultline.storage import run_dir, write_parquet

ALERTS = ("run_day DATE, fingerprint STRING, log_group STRING, envelope_id STRING, position INT, sanitized STRING, "
          "rule_version BIGINT")
ALERT_COLUMNS = ("run_day", "fingerprint", "log_group", "envelope_id", "position", "sanitized", "rule_version")
SIGHTINGS = (f"run_day DATE, {REGISTRY}, event_time TIMESTAMP, log_group STRING, envelope_id STRING, position INT, "
             "sanitized STRING, rule_version BIGINT")
PROFILES = f"stream_id STRING, custom_rules ARRAY<{RULE}>, base_rules_enabled BOOLEAN, rule_version BIGINT"
PROFILE_CHANGES = f"run_day DATE, {PROFILES}"
QUEUE = f"run_day DATE, {PATTERN_QUEUE}"
EPOCH = dt.date(1970, 1, 1)


def _number(day: dt.date) -> int:
    return (day - EPOCH).days


def _step() -> Column:
    return F.unix_date("run_day")


def _ends(runs: list[journal.Run]) -> tuple[list[journal.Run], list[journal.Run]]:
    """The newest run whose closing tables still hold, as a list of one at most, and the runs since."""
    n = max((i + 1 for i, run in enumerate(runs) if not run.cut), default=0)
    return runs[max(n - 1, 0):n], runs[n:]


def registry_of(start: DataFrame, runs: list[journal.Run]) -> DataFrame:
    """The registry after ``runs``, which began with ``start``."""
    spark, (base, since) = start.sparkSession, _ends(runs)
    start = base[0].table(spark, "registry", REGISTRY) if base else start
    seen = journal.rows(spark, since, "sightings", SIGHTINGS, _step())
    return reg.merge_registry(start, reg.fold_changes(seen.withColumn("batch_id", _step()))) if since else start


def profiles_of(start: DataFrame, runs: list[journal.Run]) -> DataFrame:
    """The profiles after ``runs``, which began with ``start``."""
    spark, (base, since) = start.sparkSession, _ends(runs)
    start = base[0].table(spark, "stream_profiles", PROFILES) if base else start
    return _latest(start, journal.rows(spark, since, "profile_changes", PROFILE_CHANGES, _step()))


def _latest(start: DataFrame, changes: DataFrame) -> DataFrame:
    columns = ("stream_id", "custom_rules", "base_rules_enabled", "rule_version")
    w = Window.partitionBy("stream_id").orderBy(F.desc_nulls_last("run_day"))
    both = start.select(F.lit(None).cast("date").alias("run_day"), *columns).unionByName(changes)
    return both.withColumn("__n", F.row_number().over(w)).filter("__n = 1").select(*columns)


def new_envelopes(deliveries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Envelopes first received on the given days, with ``run_day``; of earlier deliveries only ids are read."""
    midnight = lambda day: F.timestamp_micros(F.lit(_number(day) * 86_400_000_000))
    earlier = deliveries.filter(F.col("received_at") < midnight(first)).select("envelope_id")
    received = deliveries.filter((F.col("received_at") >= midnight(first))
                                 & (F.col("received_at") < midnight(last + dt.timedelta(days=1))))
    fresh = env.distinct_envelopes(received.join(earlier, "envelope_id", "left_anti"))
    return fresh.withColumn("run_day", utc_date("received_at"))


def mask_by_morning(events: DataFrame, profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Mask each event under the profile that its group had on the morning of its ``run_day``.

    ``profiles`` hold on the first morning, ``changes`` from the morning after their ``run_day``.
    """
    versions = profiles.select(F.lit(EPOCH).alias("run_day"), *profiles.columns).unionByName(changes)
    name = lambda day: F.concat_ws("/", day.cast("string"), F.col("stream_id"))
    packs = prof.load_stream_profiles(versions.withColumn("stream_id", name(F.col("run_day"))))
    days = versions.groupBy("stream_id").agg(F.collect_set("run_day").alias("days"))
    dated = events.join(days, F.col("log_group") == F.col("stream_id"), "left")
    valid = F.array_max(F.filter("days", lambda day: day < F.col("run_day")))
    dated = dated.withColumn("profile", F.when(valid.isNotNull(), name(valid))).drop("stream_id", "days")
    return prof.with_stream_masking(dated, packs, group_col="profile", trace=False).drop("profile")


def daily_sightings(events: DataFrame) -> DataFrame:
    """What each day saw of each fingerprint: a registry row, and the place and full text of its first event."""
    at = F.coalesce("ts", "received_at")
    shown = F.struct(at.alias("event_time"), "log_group", "envelope_id", "position", "sanitized", "rule_version",
                     F.substring("message", 1, reg.STORED_CHARS).alias("sample_message"))
    days = events.groupBy("run_day", "fingerprint").agg(
        F.min(at).alias("first_seen"), F.max(at).alias("last_seen"), F.count(F.lit(1)).alias("occurrence_count"),
        F.min_by(shown, F.struct(at, "envelope_id", "position")).alias("f"))
    return days.select("run_day", "fingerprint", "first_seen", "last_seen", "occurrence_count", "f.sample_message",
                       F.substring("f.sanitized", 1, reg.STORED_CHARS).alias("sanitized_message"),
                       F.lit("unknown").alias("release_id"), "f.event_time", "f.log_group", "f.envelope_id", "f.position",
                       "f.sanitized", "f.rule_version")


def run_days(spark: SparkSession, data_dir: str, state_dir: str, first: dt.date | None = None,
             last: dt.date | None = None) -> None:
    """Run the days from ``first`` (by default the day after the last one run) to ``last`` (the last with input).

    Running days again replaces them and all days after them.
    """
    table = lambda name: read_table(spark, data_dir, name)
    deliveries = table("log_envelopes")
    replies = table("cluster_replies").withColumn("run_day", utc_date("replied_at"))
    done = journal.runs(spark, state_dir)
    days = deliveries.select(utc_date("received_at").alias("run_day")).unionByName(replies.select("run_day"))
    earliest, latest = days.agg(F.min("run_day"), F.max("run_day")).first()
    first = first or (EPOCH + dt.timedelta(days=done[-1].last + 1) if done else earliest)
    last = last or latest
    if first is None or last is None or first > last:
        return
    before = journal.runs(spark, state_dir, before=_number(first))
    folder = journal.new_folder(state_dir)

    def write(rows: DataFrame, name: str) -> DataFrame:
        return write_parquet(rows, os.path.join(folder, name))

    decoded = write(env.with_decoded(new_envelopes(deliveries, first, last)), "decoded")
    write(decoded.filter(F.col("error").isNotNull()).select("run_day", "envelope_id", "received_at", "data",
                                                            F.col("error").alias("reason")), "quarantine")
    profiles = write(profiles_of(table("stream_profiles"), before), "morning_profiles")
    answers = ln.validate_rules(ln.parse_rule_replies(replies.filter(F.col("run_day").between(first, last))),
                                ln.cluster_members(table("pattern_queue")))
    rules = ln.accepted_rules(answers.withColumn("run_day", utc_date("replied_at")), by=("run_day",))
    changes = write(ln.profile_history(profiles, rules), "profile_changes")
    events = env.forwarded_events(env.explode_log_events(decoded)).filter(F.col("message").contains(ERROR_MARKER))
    events = events.withColumn("run_day", utc_date("received_at"))
    seen = write(daily_sightings(mask_by_morning(events, profiles, changes)), "sightings")

    known = registry_of(table("fingerprint_registry"), before)
    newest = seen.groupBy("fingerprint").agg(F.min("run_day").alias("run_day"))
    new = reg.detect_new_patterns(seen.join(newest, ["fingerprint", "run_day"], "left_semi"), known)
    alerts = write(new.select(*ALERT_COLUMNS, "event_time", "sample_message",
                              "sanitized_message"), "alerts")
    write(alerts.select("run_day", F.col("log_group").alias("stream_id"),
                        reg.pattern_id_expr(F.col("log_group"), F.col("fingerprint")).alias("pattern_id"),
                        F.col("sample_message").alias("message"), "sanitized_message", F.col("event_time").alias("ts"),
                        F.lit("UNPROCESSED").alias("status"), F.lit(None).cast("array<float>").alias("embedding"),
                        F.lit(None).cast("string").alias("cluster_id")), "pattern_queue")
    write(reg.merge_registry(known, reg.fold_changes(seen.withColumn("batch_id", _step()))), "registry")
    write(_latest(profiles, changes), "stream_profiles")
    journal.add(spark, state_dir, _number(first), _number(last), folder)


def daily_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert of the days run so far."""
    return journal.rows(spark, journal.runs(spark, state_dir), "alerts", ALERTS, _step())


def pending_patterns(spark: SparkSession, state_dir: str) -> DataFrame:
    """The patterns that the days run so far left to learn from."""
    return journal.rows(spark, journal.runs(spark, state_dir), "pattern_queue", QUEUE, _step())


def daily_operation(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run all days that ``state_dir`` lacks (a new state by default) and return every alert."""
    state_dir = state_dir or run_dir(spark, "daily_operation")
    run_days(spark, data_dir, state_dir)
    return daily_alerts(spark, state_dir)
