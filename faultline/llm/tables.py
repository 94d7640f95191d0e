"""Readers of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``, which any Spark file system may hold."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
