"""Readers for the engine's Parquet tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from faultline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the engine's tables from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
