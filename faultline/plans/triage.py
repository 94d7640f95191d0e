"""Reports for those who answer alerts: what surged, what a release changed, what is really one error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.timeutil import utc_date
from faultline.operators import lookalikes, trends
from faultline.operators import registry as reg
from faultline.operators.events import accepted_events, with_fingerprint
from faultline.sources.tables import read_table


def _errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fingerprint(accepted_events(read_table(spark, data_dir, "log_lines")))


def known_error_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an error that no longer alerts came at least twice as often as in its week before."""
    start = read_table(spark, data_dir, "log_lines").agg(utc_date(F.min("ingested_at"))).scalar()
    return trends.error_surges(_errors(spark, data_dir), read_table(spark, data_dir, "fingerprint_registry"), start)


def release_error_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and release: errors introduced, returned, kept and gone since the release before."""
    return trends.release_changes(_errors(spark, data_dir))


def pattern_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error patterns that differ in single words, as one template each, to write the next rules from."""
    patterns = _errors(spark, data_dir).groupBy("fingerprint", "sanitized").agg(F.count(F.lit(1)).alias("events"))
    return lookalikes.pattern_families(patterns)


def alert_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new pattern the most similar error known before it, if any is close."""
    prior = read_table(spark, data_dir, "fingerprint_registry")
    new = reg.detect_new_patterns(reg.first_sightings(_errors(spark, data_dir)), prior).select(
        "fingerprint", F.col("first.sanitized").alias("text"),
        F.struct("first.event_time", "first.event_id").alias("since"))
    return lookalikes.most_similar_known(new, prior.select("fingerprint", F.col("sanitized_message").alias("text")))
