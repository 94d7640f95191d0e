"""Windowed alarms over a stream of handler metrics.

Each metric row feeds the windows it belongs to.  One streaming aggregation, with
a watermark on the window start, keeps a window open until the allowed lateness
has passed; the micro-batch that closes it writes its alarms, once.  Durations are
kept as counts per distinct value, one small state row each, so a busy window has
no state row that grows with its calls.

Windows close in time order.  The slow-call rule, which needs two adjacent slow
windows, therefore has to remember only the newest slow window between
micro-batches.

A stream that ends leaves its last windows open.  :func:`end_input` adds a mark to
a second small source of the same query, which moves the watermark past every
window, so that the stream itself closes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.operators import alarms as al
from faultline.schemas import HANDLER_METRICS
from faultline.storage import run_dir
from faultline.streaming.common import read_batches, run_until_drained, table_stream, write_batch

# Long enough for the whole disorder of a table replayed in file order; a live
# stream arriving nearly in order would use minutes.
DEFAULT_LATENESS = "100 days"
ALARM_SCHEMA = "alarm STRING, window_start TIMESTAMP, window_end TIMESTAMP, value DOUBLE"
SLOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, p DOUBLE"
MARK_SCHEMA = "ts TIMESTAMP"
END_OF_TIME = "9999-01-01 00:00:00"


def _kinds(metrics: DataFrame, cfg: al.AlarmConfig) -> DataFrame:
    """One row per (metric row, alarm kind it feeds), with its window start."""
    c = F.col("component")
    error_kind = F.create_map(*[x for alarm, comp in cfg.error_components
                                for x in (F.lit(comp), F.lit(alarm))])[c]
    no_value = F.lit(None).cast("double").alias("duration_ms")
    kinds = F.array_compact(F.array(
        F.when(error_kind.isNotNull(),
               F.struct(error_kind.alias("kind"), F.lit(cfg.error_seconds).alias("size"), no_value)),
        F.when((c == cfg.duration_component) & F.col("duration_ms").isNotNull(),
               F.struct(F.lit("fingerprinter_duration").alias("kind"), F.lit(cfg.duration_seconds).alias("size"),
                        F.col("duration_ms").cast("double").alias("duration_ms"))),
        F.when(c == cfg.dlq_component,
               F.struct(F.lit("dlq_depth").alias("kind"), F.lit(cfg.dlq_seconds).alias("size"), no_value))))
    rows = metrics.select("ts", F.col("failed").cast("double").alias("failed"), F.explode(kinds).alias("k"))
    us = F.unix_micros("ts")
    start = F.timestamp_micros(us - F.pmod(us, F.col("k.size").cast("long") * 1_000_000))
    return rows.select("k.kind", start.alias("window_start"), "k.size", "k.duration_ms", "failed")


def _marks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The second source: rows of no alarm kind that only move the watermark."""
    folder = os.path.join(out_dir, "input_end")
    spark.createDataFrame([], MARK_SCHEMA).write.mode("ignore").parquet(folder)
    return table_stream(spark, folder, schema=MARK_SCHEMA).select(
        F.lit("input_end").alias("kind"), F.col("ts").alias("window_start"), F.lit(0).alias("size"),
        F.lit(None).cast("double").alias("duration_ms"), F.lit(0.0).alias("failed"))


def end_input(spark: SparkSession, out_dir: str) -> None:
    """Let the next run of the stream close every window; rows that arrive later are too late."""
    folder = os.path.join(out_dir, "input_end")
    if spark.read.schema(MARK_SCHEMA).parquet(folder).isEmpty():
        spark.range(1).select(F.lit(END_OF_TIME).cast("timestamp").alias("ts")).write.mode("append").parquet(folder)


def _slow_windows(counts: DataFrame, cfg: al.AlarmConfig) -> DataFrame:
    """Closed duration windows whose exact percentile reaches the threshold."""
    window = Window.partitionBy("window_start", "window_end")
    up_to = window.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rank = F.greatest(F.ceil(F.lit(cfg.duration_percentile) * F.sum("n").over(window)), F.lit(1))
    return (counts.filter(F.col("kind") == "fingerprinter_duration")
            .select("window_start", "window_end", "duration_ms", (F.sum("n").over(up_to) >= rank).alias("reached"))
            .filter("reached").groupBy("window_start", "window_end").agg(F.min("duration_ms").alias("p"))
            .filter(F.col("p") >= cfg.duration_threshold_ms))


def start_alarms(spark: SparkSession, metrics: DataFrame, out_dir: str, checkpoint: str,
                 lateness: str = DEFAULT_LATENESS, cfg: al.AlarmConfig = al.DEFAULT,
                 trigger: dict | None = None):
    """Start the alarm stream, which writes the ``alarms`` table under ``out_dir``."""
    rows = _kinds(metrics, cfg).unionByName(_marks(spark, out_dir)).withWatermark("window_start", lateness)
    counts = rows.groupBy("kind", "window_start", "size", "duration_ms").agg(
        F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("n"))

    def per_batch(df: DataFrame, batch_id: int) -> None:
        closed = df.withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.col("size"))).persist()
        before = read_batches(spark, out_dir, "newest_slow_window", SLOW_SCHEMA,
                              [batch_id - 1] if batch_id else []).drop("batch_id")
        slow = _slow_windows(closed, cfg).unionByName(before)
        write_batch(slow.orderBy(F.desc("window_start")).limit(1), out_dir, "newest_slow_window", batch_id)
        per_window = closed.groupBy(F.col("kind").alias("alarm"), "window_start", "window_end")
        errors = per_window.agg(F.sum("failed").alias("value")).filter(
            F.col("alarm").isin([a for a, _ in cfg.error_components]) & (F.col("value") >= cfg.error_threshold))
        letters = per_window.agg(F.sum("n").cast("double").alias("value")).filter(F.col("alarm") == "dlq_depth")
        write_batch(errors.unionByName(letters).unionByName(al.slow_calls(slow, cfg)), out_dir, "alarms", batch_id)
        closed.unpersist()

    return (counts.writeStream.outputMode("append").foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_windowed_alarms(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source_dir: str | None = None, lateness: str = DEFAULT_LATENESS,
                           input_ends: bool = True) -> DataFrame:
    """Alarms over ``handler_metrics`` read as a stream, as the stream wrote them.

    ``source_dir`` optionally streams a folder of files, one per micro-batch.  With
    ``input_ends`` false the last windows stay open for a later run on the same ``out_dir``.
    """
    out = out_dir or run_dir(spark, "stream_alarms")

    def drain() -> None:
        source = (table_stream(spark, source_dir, schema=HANDLER_METRICS, max_files_per_trigger=1)
                  if source_dir else table_stream(spark, data_dir, "handler_metrics"))
        run_until_drained(start_alarms(spark, source, out, os.path.join(out, "_checkpoint"), lateness))

    drain()
    if input_ends:
        end_input(spark, out)
        drain()
    return read_batches(spark, out, "alarms", ALARM_SCHEMA).drop("batch_id")
