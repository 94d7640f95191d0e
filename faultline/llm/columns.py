"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def scan(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str, block: int = 256) -> Column:
    """Fold ``items`` and list what each step gives: ``step`` turns a state and an item into ``state`` and ``out``.

    ``kind`` is the type of an ``out``; null ones are left out.  Lists grow within blocks only, so
    the work is in proportion to the number of items.
    """
    outs = f"array<{kind}>"

    def one(fold: Column, item: Column) -> Column:
        return let(step(fold["state"], item), lambda r: F.struct(r["state"].alias("state"), F.when(
            r["out"].isNull(), fold["outs"]).otherwise(F.concat(fold["outs"], F.array(r["out"]).cast(outs))).alias("outs")))

    def part(fold: Column, number: Column) -> Column:
        inner = F.aggregate(F.slice(items, number * block + 1, F.lit(block)), F.struct(
            fold["state"].alias("state"), F.array().cast(outs).alias("outs")), one)
        return let(inner, lambda r: F.struct(r["state"].alias("state"), F.concat(fold["outs"], F.array(r["outs"])).alias("outs")))

    numbers = F.sequence(F.lit(0), F.floor(F.size(items) / block).cast("int"))
    return F.flatten(F.aggregate(numbers, F.struct(start.alias("state"), F.array().cast(f"array<{outs}>").alias("outs")), part,
                                 lambda fold: fold["outs"]))
