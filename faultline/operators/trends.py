"""How error patterns develop: surges of known errors, and changes from release to release.

Both work on counts per fingerprint and day or release.  Masked text is a grouping
key beside its fingerprint, so the counts combine inside each task, and a window
holds only the days or releases of one fingerprint, however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.timeutil import utc_date
from faultline.storage import materialize

HISTORY_DAYS = 7
SURGE_EVENTS = 5
SURGE_FACTOR = 2


def error_surges(events: DataFrame, registry: DataFrame, first_day: Column) -> DataFrame:
    """Days on which a known fingerprint had ``SURGE_EVENTS`` or more events, against its week before.

    A day counts by arrival, so late events don't change earlier days.  A fingerprint is
    known from the day after its first one, or always if ``registry`` has it.  Days less
    than a week after ``first_day`` are history only.
    """
    daily = (events.groupBy("fingerprint", "sanitized", utc_date("ingested_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("events")).withColumn("at", F.unix_date("day")))
    own = Window.partitionBy("fingerprint").orderBy("at")
    seen = daily.select("*", F.coalesce(F.max("events").over(own.rangeBetween(-HISTORY_DAYS, -1)), F.lit(0)).alias("week_high"),
                        (F.min("at").over(own) < F.col("at")).alias("seen_before"))
    known = registry.select("fingerprint", F.lit(True).alias("registered"))
    busy = seen.filter((F.col("events") >= SURGE_EVENTS) & (F.col("at") >= F.unix_date(first_day) + HISTORY_DAYS))
    return (busy.join(known, "fingerprint", "left").filter(F.col("seen_before") | F.col("registered"))
            .select("fingerprint", "day", "events", "week_high",
                    (F.col("events") >= SURGE_FACTOR * F.col("week_high")).alias("surge"), "sanitized"))


def release_changes(events: DataFrame) -> DataFrame:
    """Per group, each release's fingerprints against those of the release just before it.

    Releases follow each other by their first arrival.  ``events`` holds ``group``,
    ``release`` (``unknown`` ones are left out), ``ingested_at``, ``fingerprint`` and
    ``sanitized``.  A fingerprint is introduced, returned (an earlier release had it),
    kept or gone.
    """
    counts = materialize(events.filter(F.col("release") != "unknown")
                         .groupBy("group", "release", "fingerprint", "sanitized")
                         .agg(F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("first")), "release_counts")
    order = Window.partitionBy("group").orderBy("first", "release")
    releases = (counts.groupBy("group", "release").agg(F.min("first").alias("first"))
                .select("group", "release", F.lag("release").over(order).alias("previous"),
                        F.lead("release").over(order).alias("next"), F.row_number().over(order).alias("place")))
    placed = counts.join(releases, ["group", "release"])
    # Every count serves its own release and, as the earlier figure, the next one.
    own = F.struct("release", "previous", "place", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    later = F.when(F.col("next").isNotNull(), F.struct(
        F.col("next").alias("release"), F.col("release").alias("previous"), (F.col("place") + 1).alias("place"),
        F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))
    pairs = (placed.select("group", "fingerprint", "sanitized", F.inline(F.array_compact(F.array(own, later))))
             .groupBy("group", "fingerprint", "sanitized", "release", "previous", "place")
             .agg(F.sum("now").alias("events"), F.sum("before").alias("events_before")))
    first = F.min("place").over(Window.partitionBy("group", "fingerprint"))
    change = (F.when((F.col("events") > 0) & (F.col("events_before") > 0), "kept").when(F.col("events") == 0, "gone")
              .when(F.col("first_place") < F.col("place"), "returned").otherwise("introduced"))
    return (pairs.withColumn("first_place", first).filter(F.col("previous").isNotNull())
            .select(F.col("group").alias("log_group"), F.col("release").alias("release_id"),
                    F.col("previous").alias("previous_release"), "fingerprint", change.alias("change"),
                    "events", "events_before", "sanitized"))
