"""How a job's tables carry over from one run to the next.

A run writes its tables to a new folder and then adds one entry to a journal,
which names the steps (days, micro-batches) that the run covered.  Nothing is
changed in place: a run that fails before its entry leaves the state as it was,
and a run that repeats steps replaces every entry from its first step on.  One
run at a time may write to a journal.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

ENTRY = "entry BIGINT, first BIGINT, last BIGINT, folder STRING"


@dataclass(frozen=True)
class Run:
    """One run whose rows count for the steps ``first`` to ``last``."""

    first: int
    last: int
    folder: str
    #: Whether a later run replaced the end, so that tables stating the end no longer hold.
    cut: bool = False

    def table(self, spark: SparkSession, name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(os.path.join(self.folder, name))


def new_folder(root: str) -> str:
    """A new folder for the tables of one run."""
    return os.path.join(root, "runs", uuid.uuid4().hex)


def _entries(spark: SparkSession, root: str) -> list:
    """The journal's entries, one small row for each run."""
    try:
        return sorted(spark.read.schema(ENTRY).parquet(os.path.join(root, "journal")).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def runs(spark: SparkSession, root: str, before: int | None = None) -> list[Run]:
    """The runs that make up the state, in order; with ``before``, the state ahead of that step."""
    kept: list[Run] = []
    ends = [(e.first, Run(e.first, e.last, e.folder)) for e in _entries(spark, root)]
    for first, run in ends + ([] if before is None else [(before, None)]):
        kept = [r if r.last < first else replace(r, last=first - 1, cut=True) for r in kept if r.first < first]
        kept += [run] if run else []
    return kept


def rows(spark: SparkSession, kept: list[Run], name: str, schema: str, step: Column) -> DataFrame:
    """The rows of a table that grows by steps; ``step`` gives a row's step."""
    table = spark.createDataFrame([], schema)
    whole = [os.path.join(run.folder, name) for run in kept if not run.cut]
    if whole:
        table = spark.read.schema(schema).parquet(*whole)
    for run in kept:
        if run.cut:
            table = table.unionByName(run.table(spark, name, schema).filter(step <= run.last))
    return table


def add(spark: SparkSession, root: str, first: int, last: int, folder: str) -> None:
    """Make a finished run part of the state."""
    entry = [(len(_entries(spark, root)), first, last, folder)]
    spark.createDataFrame(entry, ENTRY).coalesce(1).write.mode("append").parquet(os.path.join(root, "journal"))
