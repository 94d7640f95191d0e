"""Alarm jobs over ``handler_metrics``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import alarms as al
from faultline.operators.events import accepted_events, with_fingerprint
from faultline.sources.tables import read_table


def windowed_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-burst, slow-call and dead-letter alarms per fixed window."""
    return al.windowed_alarms(read_table(spark, data_dir, "handler_metrics"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 and p99 durations per component and hour."""
    return al.approx_duration_percentiles(read_table(spark, data_dir, "handler_metrics"))


def alarm_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every alarm, the error patterns of the half hour up to it, and which were new."""
    events = with_fingerprint(accepted_events(read_table(spark, data_dir, "log_lines")))
    return al.alarm_error_context(windowed_alarms(spark, data_dir), events,
                                  read_table(spark, data_dir, "fingerprint_registry"))


# Check SQL (DuckDB dialect, tables as views under their names), used by
# the tests as an independent statement of the result.
WINDOWED_ALARMS_SQL = """
WITH m AS (
  SELECT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS w5,
            to_timestamp(floor(epoch(ts) / 60) * 60) AS w1
  FROM handler_metrics),
errs AS (
  SELECT component || '_errors' AS alarm, w5 AS window_start,
         w5 + INTERVAL 5 MINUTE AS window_end, CAST(sum(failed) AS DOUBLE) AS value
  FROM m WHERE component IN ('ingestor', 'fingerprinter') GROUP BY component, w5
  HAVING sum(failed) >= 5),
p AS (
  SELECT w5, quantile_disc(duration_ms, 0.99) AS p99 FROM m
  WHERE component = 'fingerprinter' AND duration_ms IS NOT NULL GROUP BY w5),
slow AS (
  SELECT 'fingerprinter_duration' AS alarm, a.w5 AS window_start,
         a.w5 + INTERVAL 5 MINUTE AS window_end, CAST(a.p99 AS DOUBLE) AS value
  FROM p a JOIN p b ON b.w5 = a.w5 - INTERVAL 5 MINUTE
  WHERE a.p99 >= 10000 AND b.p99 >= 10000),
dlq AS (
  SELECT 'dlq_depth' AS alarm, w1 AS window_start, w1 + INTERVAL 1 MINUTE AS window_end,
         CAST(count(*) AS DOUBLE) AS value
  FROM m WHERE component = 'fingerprinter_dlq' GROUP BY w1)
SELECT * FROM errs UNION ALL SELECT * FROM slow UNION ALL SELECT * FROM dlq
"""
