"""UTC calendar helpers that do not depend on the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; reports
defined on UTC days and hours use epoch arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column | str, micros: int) -> Column:
    """The timestamp rounded down to a multiple of ``micros`` since the epoch."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))
