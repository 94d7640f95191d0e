"""Explicit schemas for every dataset the engine reads or writes.

Readers always pass these to Spark, so nothing is inferred and a drifting
input fails loudly instead of silently changing types.
"""

RULE = "STRUCT<ordinal: INT, name: STRING, pattern: STRING, replacement: STRING, flags: INT>"

LOG_LINES = ("event_id BIGINT, ts TIMESTAMP, ingested_at TIMESTAMP, log_group STRING, "
             "log_stream STRING, message STRING, release_id STRING")
LOG_ENVELOPES = "envelope_id STRING, received_at TIMESTAMP, data STRING"
LOG_EXPORT_ROWS = "position BIGINT, at_message STRING, message STRING"
PATTERN_QUEUE = ("stream_id STRING, pattern_id STRING, message STRING, sanitized_message STRING, "
                 "ts TIMESTAMP, status STRING, embedding ARRAY<FLOAT>, cluster_id STRING")
RULE_REPLIES = ("stream_id STRING, cluster_id STRING, attempt INT, reply STRING, "
                "replied_at TIMESTAMP")
CLUSTER_REPLIES = RULE_REPLIES
HANDLER_METRICS = ("invocation_id STRING, ts TIMESTAMP, component STRING, failed INT, "
                   "duration_ms DOUBLE")
STREAM_PROFILES = (f"stream_id STRING, custom_rules ARRAY<{RULE}>, base_rules_enabled BOOLEAN, "
                   "rule_version BIGINT, updated_at TIMESTAMP")
REGISTRY = ("fingerprint STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, "
            "occurrence_count BIGINT, sample_message STRING, sanitized_message STRING, "
            "release_id STRING")
REGISTRY_CHANGES = f"batch_id BIGINT, {REGISTRY}"
GOLDEN_SAMPLES = ("category STRING, message STRING, expected_fingerprint STRING, "
                  "sanitized STRING, rules_applied ARRAY<STRING>")
ALERT_ENRICHMENT = "STRUCT<summary: STRING, severity: STRING, category: STRING>"

TABLES = {
    "log_lines": LOG_LINES,
    "log_envelopes": LOG_ENVELOPES,
    "log_export_rows": LOG_EXPORT_ROWS,
    "pattern_queue": PATTERN_QUEUE,
    "rule_replies": RULE_REPLIES,
    "cluster_replies": CLUSTER_REPLIES,
    "registry_changes": REGISTRY_CHANGES,
    "handler_metrics": HANDLER_METRICS,
    "stream_profiles": STREAM_PROFILES,
    "fingerprint_registry": REGISTRY,
    "golden_samples": GOLDEN_SAMPLES,
}
