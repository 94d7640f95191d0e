"""Readers for an exported corpus of log records.

An export is an array of records with ``@message`` and/or ``message``.  The
same records may arrive as one JSON array, as JSON Lines, or as Parquet with
``position, at_message, message``; all three give the same rows.  A JSON array
is one document, so Spark reads it in one task; prefer JSON Lines or Parquet
for large exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schemas import LOG_EXPORT_ROWS

JSON_RECORD = "`position` BIGINT, `@message` STRING, `message` STRING"


def read_log_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Export rows as ``position, at_message, message``.

    ``fmt`` is ``parquet``, ``json`` (one JSON array) or ``jsonl``.  Records
    without a ``position`` field are numbered in file order.
    """
    if fmt == "parquet":
        return spark.read.schema(LOG_EXPORT_ROWS).parquet(path)
    reader = spark.read.schema(JSON_RECORD).option("encoding", "UTF-8")
    if fmt == "json":
        reader = reader.option("multiLine", True)
    elif fmt != "jsonl":
        raise ValueError(f"unknown export format: {fmt}")
    df = reader.json(path)
    pos = F.coalesce(F.col("position"), F.monotonically_increasing_id())
    return df.select(pos.alias("position"), F.col("`@message`").alias("at_message"), "message")


def write_log_export(df: DataFrame, path: str, fmt: str = "jsonl") -> None:
    """Write export rows back as JSON Lines (one record per line) or Parquet."""
    out = df.select("position", F.col("at_message").alias("@message"), "message")
    if fmt == "jsonl":
        out.write.option("ignoreNullFields", False).json(path)
    elif fmt == "parquet":
        df.write.parquet(path)
    else:
        raise ValueError(f"unknown export format: {fmt}")
