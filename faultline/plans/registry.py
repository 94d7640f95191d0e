"""Jobs that keep the signature registry in order between detection runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import journal
from faultline.operators import registry as reg
from faultline.schemas import REGISTRY
from faultline.sources.tables import read_table
from faultline.storage import run_dir, write_parquet


def latest_snapshot(start: DataFrame, root: str, before: int | None = None) -> tuple[DataFrame, int | None]:
    """The newest registry snapshot under ``root`` and the last batch that it holds.

    Without one it is the registry ``start``, which precedes every batch.
    ``before`` leaves out snapshots that hold that batch or a later one.
    """
    spark = start.sparkSession
    whole = [run for run in journal.runs(spark, root, before) if not run.cut]
    return (whole[-1].table(spark, "registry", REGISTRY), whole[-1].last) if whole else (start, None)


def compact_registry(start: DataFrame, changes: DataFrame, root: str, through: int | None = None) -> DataFrame:
    """Fold the batches that the newest snapshot lacks into a new one; returns the registry.

    ``changes`` may hold any batches: those already folded are passed over, so
    compacting in steps equals compacting at once.  ``through`` stops after a batch.
    """
    spark = start.sparkSession
    snapshot, done = latest_snapshot(start, root)
    fresh = changes if done is None else changes.filter(F.col("batch_id") > done)
    fresh = fresh if through is None else fresh.filter(F.col("batch_id") <= through)
    first, last = fresh.agg(F.min("batch_id"), F.max("batch_id")).first()
    if last is None:
        return snapshot.select(*reg.REGISTRY_COLUMNS)
    folder = journal.new_folder(root)
    merged = write_parquet(reg.merge_registry(snapshot, reg.fold_changes(fresh)), os.path.join(folder, "registry"))
    journal.add(spark, root, first, last, folder)
    return merged


def registry_snapshot_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registry after every micro-batch of a streaming detector, as one table.

    The snapshot is written under ``out_dir``; a later run with the same folder
    adds only the batches that came since, and a detector can start from it.
    """
    return compact_registry(read_table(spark, data_dir, "fingerprint_registry"),
                            read_table(spark, data_dir, "registry_changes"),
                            out_dir or run_dir(spark, "registry_snapshots"))


def rebase_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registry re-keyed under today's base rules, written for the next detection run to start from."""
    rebased = reg.rebase_registry(read_table(spark, data_dir, "fingerprint_registry"))
    return write_parquet(rebased, os.path.join(out_dir or run_dir(spark, "rebased_registry"), "registry"))
