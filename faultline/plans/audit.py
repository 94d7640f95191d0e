"""Corpus audit and golden-sample jobs over ``log_export_rows`` and ``golden_samples``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import corpus as cp
from faultline.operators import golden as gd
from faultline.operators.events import distinct_events
from faultline.sources.tables import read_table
from faultline.storage import run_dir, write_parquet


def _corpus(spark, data_dir) -> DataFrame:
    return cp.corpus_text(read_table(spark, data_dir, "log_export_rows"))


def read_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean text per usable exported record, keeping its position."""
    return _corpus(spark, data_dir)


def compression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct base-rule fingerprints and their ratio for the exported corpus."""
    return cp.compression_summary(cp.masked_corpus(_corpus(spark, data_dir)))


def rule_hit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base rule, corpus messages touched and their percentage, most used first."""
    return cp.rule_hit_frequency(cp.masked_corpus(_corpus(spark, data_dir), trace=True))


def top_fingerprints(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent corpus fingerprints with rank, count, share and text."""
    return cp.top_fingerprints(cp.masked_corpus(_corpus(spark, data_dir)), n)


def fingerprint_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three raw messages of every corpus fingerprint."""
    return cp.fingerprint_examples(cp.masked_corpus(_corpus(spark, data_dir)))


def compression_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      n: int = 5) -> DataFrame:
    """The full audit: top fingerprints with examples; summary and rule hits written beside.

    The corpus is masked once (traced) and written, so the three reports read
    the same masked rows.
    """
    out = out_dir or run_dir(spark, "compression_audit")
    masked = write_parquet(cp.masked_corpus(_corpus(spark, data_dir), trace=True),
                           os.path.join(out, "masked"))
    write_parquet(cp.compression_summary(masked), os.path.join(out, "summary"))
    write_parquet(cp.rule_hit_frequency(masked), os.path.join(out, "rule_hits"))
    return cp.compression_audit(masked, n)


def categorize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category of every distinct log event's message."""
    lines = read_table(spark, data_dir, "log_lines").filter(F.col("message").isNotNull())
    ev = distinct_events(lines, ("event_id", "message"))
    return gd.categorize(ev).select("event_id", "category")


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded 50-row sample of exported messages, stratified by category."""
    cands = gd.golden_candidates(read_table(spark, data_dir, "log_export_rows"))
    return gd.stratified_sample(cands, seed)


def golden_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fingerprint, masked prefix and rule names of every categorised exported message."""
    cands = gd.golden_candidates(read_table(spark, data_dir, "log_export_rows"))
    snap = gd.snapshot(cands).select("position", "category", "message", "expected_fingerprint",
                                     "sanitized", "rules_applied")
    return write_parquet(snap, out_dir or run_dir(spark, "golden_snapshot"))


def pin_golden_samples(spark: SparkSession, data_dir: str, seed: int = 42,
                       out_dir: str | None = None) -> DataFrame:
    """Draw the stratified sample and pin it as a golden snapshot table."""
    sample = stratified_sample(spark, data_dir, seed)
    snap = gd.snapshot(sample).select("category", "message", "expected_fingerprint",
                                      "sanitized", "rules_applied")
    return write_parquet(snap, out_dir or run_dir(spark, "golden_samples"))


def fingerprint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinned golden fingerprints against those today's base rules give."""
    return gd.fingerprint_drift(read_table(spark, data_dir, "golden_samples"))


def category_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and collapse of the pinned golden sample per category."""
    return gd.category_health(spark, read_table(spark, data_dir, "golden_samples"))


# Check SQL (DuckDB dialect, tables as views under their names), used by
# the tests as an independent statement of each result.  The character class
# is the Unicode whitespace set, written for an RE2 engine.
_WS_RE2 = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
           r"\x{202F}\x{205F}\x{3000}]")

READ_LOG_EXPORT_SQL = f"""
SELECT position, regexp_replace(regexp_replace(t, '^{_WS_RE2}+', ''), '{_WS_RE2}+$', '') AS text
FROM (SELECT position, coalesce(nullif(at_message, ''), nullif(message, '')) AS t
      FROM log_export_rows) s
WHERE t IS NOT NULL
"""

CATEGORIZE_LOGS_SQL = """
SELECT event_id, CASE
  WHEN contains(m, 'aws_cloudwatch_vpcflow') THEN 'vpc_flow'
  WHEN contains(m, 'unauthorized') AND contains(m, 'exception') THEN 'unauthorized'
  WHEN contains(m, 'mimecast') THEN 'mimecast'
  WHEN contains(m, 'unable to get timestamp') THEN 'timestamp_parse'
  WHEN contains(m, 'questionname') OR contains(m, 'ms_dns') THEN 'dns'
  WHEN contains(m, 'mssql') THEN 'mssql'
  WHEN contains(m, 'ms_azure_ad') OR contains(m, 'microsoft-windows-security')
       OR contains(m, 'aadsts') THEN 'ms_auth'
  WHEN contains(m, 'cloudint.api') AND contains(m, 'generic error') THEN 'api_error'
  WHEN contains(m, 'cloudint.o365') OR contains(m, 'cloudint.ms_graph')
       OR contains(m, 'cloudint.duo') THEN 'o365'
  WHEN contains(m, 'helix') THEN 'generic'
  ELSE 'other' END AS category
FROM (SELECT DISTINCT event_id, lower(message) AS m FROM log_lines WHERE message IS NOT NULL) t
"""

CATEGORY_HEALTH_SQL = """
WITH req(category) AS (VALUES ('vpc_flow'), ('unauthorized'), ('mimecast'), ('api_error'),
                              ('timestamp_parse'), ('dns'), ('ms_auth')),
g AS (SELECT category, count(*) AS n, count(DISTINCT expected_fingerprint) AS f
      FROM golden_samples GROUP BY 1)
SELECT coalesce(g.category, req.category) AS category,
       CAST(coalesce(n, 0) AS BIGINT) AS rows, CAST(coalesce(f, 0) AS BIGINT) AS fingerprints,
       NOT ((req.category IS NOT NULL AND coalesce(n, 0) < 2)
            OR (coalesce(g.category, req.category) = 'vpc_flow' AND coalesce(f, 0) > 3)
            OR (coalesce(g.category, req.category) = 'unauthorized' AND coalesce(f, 0) <> 1)) AS ok
FROM g FULL OUTER JOIN req ON g.category = req.category
"""
