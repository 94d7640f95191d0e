"""Splitting a large table by a list of ids without shuffling most of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, which every task holds: 2 MB, however many ids there are.
FILTER_BITS = 1 << 24
_MAP_BITS = 32_768


def mark_possible(rows: DataFrame, ids: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: false where ``key`` is surely not among ``ids`` (column ``key``), else true.

    Ids set bits of a filter of fixed size by their hash, so a true value needs an exact
    join to confirm it.  A null key is never among the ids.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    maps = ids.select(place(key).alias("place")).groupBy(F.floor(F.col("place") / _MAP_BITS).alias("__map")).agg(
        F.bitmap_construct_agg(F.col("place") % _MAP_BITS).alias("__bits"))
    spot = place(key) % _MAP_BITS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(spot / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__map", F.floor(place(key) / _MAP_BITS)).join(F.broadcast(maps), "__map", "left")
            .withColumn(out, F.coalesce(F.getbit(byte, (spot % 8).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull())
            .drop("__map", "__bits"))


def among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is among the distinct ``ids``."""
    return mark_possible(rows, ids, key, "__possible").filter("__possible").drop("__possible").join(ids, key, "left_semi")


def not_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among the distinct ``ids``."""
    marked = mark_possible(rows, ids, key, "__possible")
    unsure = marked.filter("__possible").join(ids, key, "left_anti")
    return marked.filter("not __possible").unionByName(unsure).drop("__possible")
