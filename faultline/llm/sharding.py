"""Placement of rows in a weighted tree of regions, racks and shards.

A layout gives every shard that the tree may ever hold its greatest weight, and so every
rack and region its room.  A key descends by weighted hash draws: to a region, a rack in it
and a shard in that, each drawn by room.  The shard takes the key with the share of its
room that is in use.  Otherwise the key starts again from the top with new draws.

The draws depend on the layout alone.  A shard that is added or grows only takes keys that
it turned away before, and one that shrinks only gives keys away, so no key moves between
other shards.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.columns import let

ROWS_PER_RUN = 50_000
DESCENTS = 64


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 4) -> list[Shard]:
    """``shards`` equal shards, filled rack by rack."""
    return [Shard(n // (per_rack * racks_per_region), n // per_rack, n) for n in range(shards)]


def _nodes(layout: list[Shard], weights: dict[Shard, float]) -> Column:
    """The layout as nested arrays: each region's and rack's ``id``, ``room`` and ``below``, then the shards."""
    def level(shards: list[Shard], names: tuple[str, ...]) -> Column:
        if not names:
            return F.array(*[F.struct(F.lit(s.shard).alias("id"), F.lit(float(s.weight)).alias("room"),
                                      F.lit(float(weights[s])).alias("used")) for s in shards])
        groups: dict[int, list[Shard]] = {}
        for s in shards:
            groups.setdefault(getattr(s, names[0]), []).append(s)
        return F.array(*[F.struct(F.lit(name).alias("id"), F.lit(float(sum(s.weight for s in group))).alias("room"),
                                  level(group, names[1:]).alias("below")) for name, group in groups.items()])

    return level(layout, ("region", "rack"))


def place(key: str, tree: list[Shard], layout: list[Shard]) -> Column:
    """The shard of a key.  It depends on the key, the tree and the layout alone; null is a key too.

    A key that finds no used room in ``DESCENTS`` descents, as can happen in a nearly empty
    layout, takes the first of the tree's shards by one weighted draw of each.
    """
    room = {(s.region, s.rack, s.shard): s for s in layout}
    used = {room.get(s[:3]): s.weight for s in tree if s.weight > 0}
    if not used or len({s.shard for s in layout}) < len(layout) or any(s is None or w > s.weight for s, w in used.items()):
        raise ValueError("a tree needs shards of positive weight, each within its room in a layout that names it once")

    def part(*draw: Column) -> Column:
        # 52 bits of the hash, as a number in (0, 1).
        return (F.shiftrightunsigned(F.xxhash64(F.col(key), *draw), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)

    def drawn(nodes: Column, level: str, descent: Column) -> Column:
        first = F.array_min(F.transform(nodes, lambda n, at: F.struct(
            (-F.log(part(descent, F.lit(level), n["id"])) / n["room"]).alias("arrival"), at.alias("at"))))["at"]
        return F.get(nodes, first)

    def descend(n: Column) -> Column:
        return let(drawn(nodes, "region", n), lambda region: let(drawn(region["below"], "rack", n), lambda rack: let(
            drawn(rack["below"], "shard", n), lambda s: F.when(part(n, F.lit("room"), s["id"]) * s["room"] < s["used"], s["id"]))))

    nodes = _nodes(layout, {s: used.get(s, 0.0) for s in layout})
    found = F.aggregate(F.sequence(F.lit(1), F.lit(DESCENTS)), F.lit(None).cast("int"), lambda shard, n: F.coalesce(shard, descend(n)))
    rest = F.array_min(F.array(*[F.struct((-F.log(part(F.lit(s.shard))) / F.lit(float(w))).alias("at"), F.lit(s.shard).alias("shard"))
                                 for s, w in used.items()]))["shard"]
    return F.coalesce(found, rest)


def with_slots(rows: DataFrame, shard: str, key: str, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Number each shard's rows from 0 without gaps, in column ``slot``.

    A shard's rows are dealt by key into runs of about ``rows_per_run``.  Counts of the
    runs give each run's first slot, and a run numbers its own rows, so no task needs a
    whole shard.  ``shard`` should follow from ``key``: the counts then read that column only.
    """
    shards = max(1, rows.select(shard).distinct().count())
    runs = max(1, -(-rows.count() // (shards * rows_per_run)))
    dealt = rows.withColumn("__run", F.pmod(F.xxhash64(F.col(key), F.lit("run")), F.lit(runs)))
    counts = dealt.groupBy(shard, "__run").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(shard).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(shard, "__run", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    own = Window.partitionBy(shard, "__run").orderBy(key)
    return (dealt.join(firsts, [shard, "__run"])
            .withColumn("slot", F.col("__first") + F.row_number().over(own) - 1).drop("__run", "__first"))


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard], layout: list[Shard], text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Each row's size, checksum, shard, slot, and shard once the tree has ``grown``.

    A null text has no bytes, its checksum is 0, and 16 bytes count for each row's other
    fields.  Equal keys share a shard, repeated rows take a slot each.
    """
    rows = docs.select(F.col(key), (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
                       place(key, tree, layout).alias("shard"), place(key, grown, layout).alias("grown_shard"))
    return with_slots(rows, "shard", key)
