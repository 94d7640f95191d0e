"""Row filters of the detection path: level marker, excluded phrases, empties.

All are plain predicates, so Catalyst pushes the literal ``contains`` tests
down to the Parquet scan where it can.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.strict_json import json_object

# The marker a line must carry to count as an error, and the phrases whose
# lines are dropped before fingerprinting (deployed defaults).
ERROR_MARKER = "ERROR"
DEFAULT_EXCLUDED = ("Unable to upload to API", "friendly_reason:")


def parse_phrase_list(text: str | None) -> tuple[str, ...]:
    """Split a comma-separated phrase list, trimming each and dropping blanks."""
    if not text:
        return ()
    return tuple(p.strip() for p in text.split(",") if p.strip())


def excluded_expr(message: Column, phrases: Iterable[str] = DEFAULT_EXCLUDED) -> Column:
    """True when the message holds any phrase as a literal, ignoring case."""
    phrases = [p for p in phrases if p]
    if not phrases:
        return F.lit(False)
    low = F.lower(message)
    out = None
    for p in phrases:
        test = low.contains(F.lit(p.lower()))
        out = test if out is None else (out | test)
    return out


def exclude_patterns(df: DataFrame, phrases: Iterable[str] = DEFAULT_EXCLUDED,
                     col: str = "message") -> DataFrame:
    """Drop rows whose text contains any listed phrase, ignoring case; nulls stay."""
    m = F.col(col)
    return df.filter(m.isNull() | ~excluded_expr(m, phrases))


def drop_empty_messages(df: DataFrame, col: str = "message") -> DataFrame:
    """Keep rows with a non-null, non-empty text; whitespace-only text passes."""
    return df.filter(F.length(F.col(col)) > 0)


def json_message_field(message: Column) -> Column:
    """The string field ``message`` of a message that is one JSON object, else null."""
    field = F.try_variant_get(F.try_parse_json(json_object(F.when(message.rlike(r"^[ \t\r\n]*\{"), message))),
                              "$.message", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def select_error_logs(df: DataFrame, col: str = "message",
                      marker: str = ERROR_MARKER,
                      phrases: Iterable[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """The subscription filter: the marker present and no excluded phrase, case-sensitive.

    For a message that is a JSON object with a string field ``message`` the
    test applies to that field, otherwise to the whole text.
    """
    m = F.col(col)
    subject = F.coalesce(json_message_field(m), m)
    keep = subject.contains(F.lit(marker))
    for p in phrases:
        keep = keep & ~subject.contains(F.lit(p))
    return df.filter(m.isNotNull() & keep)


def accepted_events_filter(message: Column, marker: str = ERROR_MARKER,
                           phrases: Iterable[str] = DEFAULT_EXCLUDED) -> Column:
    """Non-empty, carries the marker (case-sensitive), no excluded phrase (any case)."""
    return ((F.length(message) > 0) & message.contains(F.lit(marker))
            & ~excluded_expr(message, phrases))
