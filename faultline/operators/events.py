"""Event-level preparation shared by every detection query.

* one row per ``event_id`` (a replayed delivery repeats the whole row),
* an event time that falls back to arrival time,
* normalised group and release keys,
* the level/exclusion filter, and
* masking with the base pack (optionally traced).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.masking import fingerprint_expr, sanitize_expr, with_masking
from faultline.functions.rules import BASE_RULES
from faultline.operators.filters import DEFAULT_EXCLUDED, ERROR_MARKER, accepted_events_filter
from faultline.operators.partitioning import spread_by

EVENT_COLUMNS = ("event_id", "ts", "ingested_at", "log_group", "log_stream", "message",
                 "release_id")
# What detection reads; leaving the rest out lets the scan prune them.
DETECTION_COLUMNS = ("event_id", "ts", "ingested_at", "log_group", "message", "release_id")


def release_key(c: Column) -> Column:
    """Release trimmed and lower-cased; null or empty becomes ``unknown``."""
    return F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit("unknown"))


def group_key(c: Column) -> Column:
    """A missing log group counts as the empty group."""
    return F.coalesce(c, F.lit(""))


def event_time(df: DataFrame) -> Column:
    return F.coalesce(df["ts"], df["ingested_at"])


def distinct_events(df: DataFrame, columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per event id.

    Rows sharing an ``event_id`` are whole copies, so a plain ``distinct`` over
    the needed columns is the same as keeping one row per id, and it plans as a
    hash aggregate with map-side combining instead of a sort.  The exchange is
    a hash partitioning on ``event_id``, which also satisfies the ``distinct``,
    and it spreads the masking that follows over every core (see
    ``faultline.operators.partitioning``).
    """
    picked = df.select(*columns)
    return spread_by(picked, "event_id").distinct()


def accepted_events(log_lines: DataFrame, marker: str = ERROR_MARKER,
                    phrases: Iterable[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Distinct error events that pass the level and exclusion filter.

    Adds ``event_time``, ``group`` ('' for null) and ``release`` (normalised).
    """
    kept = log_lines.filter(accepted_events_filter(F.col("message"), marker, phrases))
    ev = distinct_events(kept, DETECTION_COLUMNS)
    return (ev.withColumn("event_time", F.coalesce("ts", "ingested_at"))
              .withColumn("group", group_key(F.col("log_group")))
              .withColumn("release", release_key(F.col("release_id"))))


def with_fingerprint(df: DataFrame, text_col: str = "message", *, trace: bool = False,
                     rules=BASE_RULES, prefix: str = "") -> DataFrame:
    """Add ``sanitized``, ``fingerprint`` and, when traced, ``rules_applied``."""
    san, fp, hits = f"{prefix}sanitized", f"{prefix}fingerprint", f"{prefix}rules_applied"
    if trace:
        out = with_masking(df, text_col, rules, masked_col=san, hits_col=hits)
    else:
        out = df.withColumn(san, sanitize_expr(F.col(text_col), rules))
    return out.withColumn(fp, fingerprint_expr(F.col(san)))
