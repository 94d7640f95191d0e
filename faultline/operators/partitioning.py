"""Partitioning for CPU-heavy stages.

Masking runs two dozen regex passes per row, so its cost is CPU, not bytes.
Adaptive execution sizes shuffle partitions by bytes and would merge a modest
input into a single task; the masking stages therefore hash-partition on their
de-duplication key into a fixed number of partitions, the larger of
``spark.sql.shuffle.partitions`` and the default parallelism.  The same shuffle
serves the de-duplication, so no extra exchange is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def cpu_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition on ``cols`` into :func:`cpu_partitions` partitions."""
    return df.repartition(cpu_partitions(df), *cols)


def rank_within(values: DataFrame, key: str, order: str, out: str) -> DataFrame:
    """0-based rank of each distinct ``order`` value within its ``key``, computed
    without gathering a key's values into one task.

    ``values`` holds distinct (key, order) pairs.  They are range-partitioned
    on (key, order), so a large key spans several partitions in order; each
    partition ranks its own rows, and the counts of the earlier partitions of
    the same key (a table of at most partitions x keys rows) give the offset.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from faultline.storage import materialize
    parts = values.repartitionByRange(cpu_partitions(values), key, order)
    parts = materialize(parts.withColumn("__pid", F.spark_partition_id()), "ranked_parts")
    counts = parts.groupBy("__pid", key).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    local = Window.partitionBy("__pid", key).orderBy(order)
    return (parts.join(offsets.select("__pid", key, "__off"), ["__pid", key])
            .withColumn(out, (F.col("__off") + F.row_number().over(local) - 1).cast("int"))
            .drop("__pid", "__off"))
