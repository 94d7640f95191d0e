"""Threshold alarms over handler metrics, per fixed UTC window aligned to the epoch.

* error bursts: a component's failures summed over 5 minutes reach 5;
* slow calls: the fingerprinter's p99 duration reaches 10 s in two adjacent
  5-minute windows (the alarm is dated by the later one);
* dead letters: any fingerprinter dead letter within 1 minute.

Windows without rows never breach.  Adjacent windows are matched by an
equi-join on their start times, not by row order, so a gap never makes two
distant windows look adjacent.  The exact p99 is selected without gathering a
window's values in one task (see :func:`exact_percentile`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_floor
from faultline.storage import materialize


@dataclass(frozen=True)
class AlarmConfig:
    error_seconds: int = 300
    error_threshold: float = 5
    duration_seconds: int = 300
    duration_threshold_ms: float = 10_000
    duration_percentile: float = 0.99
    dlq_seconds: int = 60
    error_components: tuple[tuple[str, str], ...] = (("ingestor_errors", "ingestor"),
                                                     ("fingerprinter_errors", "fingerprinter"))
    duration_component: str = "fingerprinter"
    dlq_component: str = "fingerprinter_dlq"


DEFAULT = AlarmConfig()
ALARM_COLUMNS = ("alarm", "window_start", "window_end", "value")


def _win(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    return df.withColumn("__w", F.window(ts, f"{seconds} seconds"))


def error_bursts(metrics: DataFrame, cfg: AlarmConfig = DEFAULT) -> DataFrame:
    names = F.create_map(*[x for alarm, comp in cfg.error_components
                           for x in (F.lit(comp), F.lit(alarm))])
    comps = [c for _, c in cfg.error_components]
    w = _win(metrics.filter(F.col("component").isin(comps)), "ts", cfg.error_seconds)
    agg = w.groupBy("component", "__w").agg(F.sum("failed").cast("double").alias("value"))
    return agg.filter(F.col("value") >= cfg.error_threshold).select(
        names[F.col("component")].alias("alarm"), F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"), "value")


def exact_percentile(df: DataFrame, keys: list[str], value: str, q: float,
                     accuracy: int = 100_000) -> DataFrame:
    """Exact discrete percentile per key, without gathering a group into one task.

    The result is the smallest value with at least a ``q`` share of the key's
    values at or below it.  A quantile sketch (rank error at most n/accuracy)
    brackets it between two values; values below the bracket are only counted,
    and values inside it are reduced to (value, count) before the one ranking
    step, so a hot key costs about 4n/accuracy distinct values there.
    """
    d = 2.0 / accuracy
    stats = df.groupBy(*keys).agg(
        F.count(value).alias("__n"),
        F.percentile_approx(value, [max(q - d, 0.0), min(q + d, 1.0)], accuracy).alias("__b"))
    stats = stats.select(*keys, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"),
                         F.greatest(F.ceil(F.lit(q) * F.col("__n")), F.lit(1)).alias("__r"))
    j = df.select(*keys, value).join(stats, keys)
    below = j.groupBy(*keys).agg(F.count_if(F.col(value) < F.col("__lo")).alias("__below"))
    inside = (j.filter(F.col(value).between(F.col("__lo"), F.col("__hi")))
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(below, keys).join(stats.select(*keys, "__r"), keys)
              .withColumn("__cum", F.col("__below") + F.sum("__c").over(w)))
    return (ranked.filter(F.col("__cum") >= F.col("__r"))
            .groupBy(*keys).agg(F.min(value).alias("p")))


def window_percentile(metrics: DataFrame, cfg: AlarmConfig = DEFAULT) -> DataFrame:
    """Exact discrete percentile of durations per window (the smallest value with at
    least that share of values at or below it)."""
    rows = metrics.filter((F.col("component") == cfg.duration_component)
                          & F.col("duration_ms").isNotNull())
    w = _win(rows, "ts", cfg.duration_seconds).select(
        F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
        "duration_ms")
    return exact_percentile(w, ["window_start", "window_end"], "duration_ms",
                            cfg.duration_percentile)


def slow_calls(per_window: DataFrame, cfg: AlarmConfig = DEFAULT) -> DataFrame:
    hot = per_window.filter(F.col("p") >= cfg.duration_threshold_ms)
    prev = hot.select((F.col("window_start") + F.make_dt_interval(
        secs=F.lit(cfg.duration_seconds))).alias("window_start"))
    return hot.join(prev, "window_start", "left_semi").select(
        F.lit("fingerprinter_duration").alias("alarm"), "window_start", "window_end",
        F.col("p").cast("double").alias("value"))


def dead_letters(metrics: DataFrame, cfg: AlarmConfig = DEFAULT) -> DataFrame:
    w = _win(metrics.filter(F.col("component") == cfg.dlq_component), "ts", cfg.dlq_seconds)
    return w.groupBy("__w").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("dlq_depth").alias("alarm"), F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"), "value")


def windowed_alarms(metrics: DataFrame, cfg: AlarmConfig = DEFAULT) -> DataFrame:
    return (error_bursts(metrics, cfg)
            .unionByName(slow_calls(window_percentile(metrics, cfg), cfg))
            .unionByName(dead_letters(metrics, cfg)))


def approx_duration_percentiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per component and UTC hour: exact calls and failures, approximate p50 and p99.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error stays below 1/accuracy of the group's count at any scale.
    """
    rows = metrics.filter(F.col("duration_ms").isNotNull())
    return rows.groupBy("component", utc_floor("ts", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("failed").cast("bigint").alias("failures"),
        F.percentile_approx("duration_ms", [0.5, 0.99], accuracy).alias("__p"),
    ).select("component", "hour", "calls", "failures",
             F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p99"))


def alarm_error_context(alarms: DataFrame, arrivals: DataFrame, prior: DataFrame, minutes: int = 30) -> DataFrame:
    """Per alarm: the error patterns that arrived in the ``minutes`` before its window's end.

    ``arrivals`` are accepted events with ``ingested_at``, ``fingerprint`` and
    ``sanitized``.  A pattern is new when ``prior`` lacks it and none of its events
    arrived before that time.  Alarm windows end on whole minutes, so events are
    first counted by minute.  Alarms and minutes then meet in buckets as long as the
    context, at most two for each alarm, so no task compares every alarm with every event.
    """
    by_minute = materialize(
        arrivals.groupBy(utc_floor("ingested_at", MICROS_PER_MINUTE).alias("minute"), "fingerprint", "sanitized")
        .agg(F.count(F.lit(1)).alias("n")), "errors_by_minute")
    patterns = by_minute.groupBy("fingerprint", "sanitized").agg(F.min("minute").alias("first_minute")).join(
        prior.select("fingerprint", F.lit(True).alias("known")), "fingerprint", "left")
    length = F.lit(minutes * MICROS_PER_MINUTE)

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / length)

    start = F.timestamp_micros(F.unix_micros("window_end") - length)
    spans = (alarms.select("alarm", "window_start", "window_end", start.alias("start"))
             .withColumn("bucket", F.explode(F.array_distinct(F.array(
                 bucket(F.col("start")), F.floor((F.unix_micros("window_end") - 1) / length))))))
    context = (spans.join(by_minute.withColumn("bucket", bucket(F.col("minute"))), "bucket")
               .filter((F.col("minute") >= F.col("start")) & (F.col("minute") < F.col("window_end")))
               .groupBy("alarm", "window_start", "window_end", "start", "fingerprint").agg(F.sum("n").alias("events")))
    return context.join(patterns, "fingerprint").select(
        "alarm", "window_start", "window_end", "fingerprint", "events",
        (F.col("known").isNull() & (F.col("first_minute") >= F.col("start"))).alias("is_new"), "sanitized")
