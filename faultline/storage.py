"""Where jobs write their tables, checkpoints and streaming state.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when a local-mode session leaves it unset is a
fresh local folder made and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` of this session."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="faultline-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job, under the shared folder."""
    return os.path.join(shared_dir(spark), "faultline", job, uuid.uuid4().hex)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once into a new table under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but runs the plan a
    single time (a checkpoint of an unpersisted plan computes it twice).
    """
    return write_parquet(df, run_dir(df.sparkSession, job))


def append_new(df: DataFrame, table_path: str | None, *key: str) -> None:
    """Append rows to a standing table, if named, but for those whose key it holds; a rerun adds none."""
    if not table_path:
        return
    try:
        held = df.sparkSession.read.parquet(table_path).select(*key)
        df = df.join(held, list(key), "left_anti").select(df.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    df.write.mode("append").parquet(table_path)
