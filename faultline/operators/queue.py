"""The learning queue: patterns waiting to be embedded, clustered and learned from.

Rows are keyed by (stream_id, pattern_id).  Updates are pure functions from the
old table and a set of changes to the new table, so a run can be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.registry import STORED_CHARS

QUEUE_COLUMNS = ("stream_id", "pattern_id", "message", "sanitized_message", "ts", "status",
                 "embedding", "cluster_id")
DIM = 64
KEY = ("stream_id", "pattern_id")


def has_vector(embedding: Column, dim: int = DIM) -> Column:
    """A non-null vector of exactly ``dim`` values."""
    return F.coalesce(F.size(embedding) == dim, F.lit(False))


def complete_vector(embedding: Column, dim: int = DIM) -> Column:
    """A non-null vector of exactly ``dim`` values, none of them null."""
    return has_vector(embedding, dim) & ~F.exists(embedding, lambda x: x.isNull())


def usable_vector(embedding: Column, dim: int = DIM) -> Column:
    """A non-null vector of ``dim`` values, none null or NaN."""
    return has_vector(embedding, dim) & ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x))


def norm_status(status: Column) -> Column:
    return F.upper(F.trim(status))


def pattern_backlog(queue: DataFrame, dim: int = DIM) -> DataFrame:
    """Per group and status: rows, oldest time, rows with a vector, rows in a cluster."""
    return queue.groupBy("stream_id", norm_status(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("oldest_ts"),
        F.count_if(has_vector(F.col("embedding"), dim)).alias("with_vector"),
        F.count_if(F.col("cluster_id").isNotNull()).alias("in_cluster"))


def pending_streams(queue: DataFrame, statuses=("UNPROCESSED",)) -> DataFrame:
    """Groups with rows in the given statuses (exact match), sorted, with counts."""
    return (queue.filter(F.col("status").isin(list(statuses)))
            .groupBy("stream_id").agg(F.count(F.lit(1)).alias("pending"))
            .orderBy("stream_id"))


def pending_batch(queue: DataFrame, status: str = "UNPROCESSED", limit: int = 500) -> DataFrame:
    """For every group, its ``limit`` rows of ``status`` with the least pattern ids.

    The rank filter runs as a per-task group limit before the shuffle, so a
    group holding most of the queue sends at most ``limit`` rows per task.
    """
    w = Window.partitionBy("stream_id").orderBy("pattern_id")
    return (queue.filter(F.col("status") == status)
            .withColumn("seq", F.row_number().over(w)).filter(F.col("seq") <= limit)
            .select("stream_id", "pattern_id", "message", "sanitized_message", "ts", "embedding",
                    F.col("seq").cast("int")))


def resume_learning_backlog(queue: DataFrame, dim: int = DIM) -> DataFrame:
    """What a resumed run must do per row: embed, or cluster."""
    s = norm_status(F.col("status"))
    usable = complete_vector(F.col("embedding"), dim)
    action = (F.when(s == "UNPROCESSED", F.lit("embed"))
              .when((s == "EMBEDDED") & ~usable, F.lit("embed"))
              .when(s == "EMBEDDED", F.lit("cluster")))
    return (queue.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("stream_id", "pattern_id", "status", "action"))


def usable_embeddings(queue: DataFrame, dim: int = DIM) -> DataFrame:
    """Embedded rows with a readable vector and the text to show as a sample."""
    text = F.coalesce(F.nullif(F.col("sanitized_message"), F.lit("")), F.col("message"))
    return (queue.filter((F.col("status") == "EMBEDDED") & usable_vector(F.col("embedding"), dim))
            .select("stream_id", "pattern_id", "embedding", text.alias("sample_text")))


def upsert_pattern_vectors(queue: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or wholly replace rows by key; a replaced row restarts as UNPROCESSED.

    ``updates`` holds stream_id, pattern_id, message, sanitized_message, ts and
    embedding.  With repeated keys the latest ``ts`` wins.  Every queue row
    whose key is updated is replaced; keys new to the queue are appended.
    """
    w = Window.partitionBy(*KEY).orderBy(F.desc("ts"))
    latest = (updates.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
              .select(*KEY, F.substring("message", 1, STORED_CHARS).alias("message"),
                      F.substring("sanitized_message", 1, STORED_CHARS).alias("sanitized_message"),
                      "ts", F.lit("UNPROCESSED").alias("status"), "embedding",
                      F.lit(None).cast("string").alias("cluster_id")))
    u = latest.select(*KEY, *[F.col(c).alias(f"__u_{c}") for c in QUEUE_COLUMNS[2:]],
                      F.lit(True).alias("__hit"))
    j = queue.join(u, list(KEY), "left")
    hit = F.coalesce("__hit", F.lit(False))
    replaced = j.select(*KEY, *[F.when(hit, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c)
                                for c in QUEUE_COLUMNS[2:]])
    inserted = latest.join(queue.select(*KEY), list(KEY), "left_anti")
    return replaced.unionByName(inserted.select(*QUEUE_COLUMNS))


def advance_pattern_status(queue: DataFrame, updates: DataFrame) -> DataFrame:
    """Set status (and cluster_id where given) on listed rows; all else is unchanged.

    ``updates`` holds stream_id, pattern_id, status and a nullable cluster_id;
    a null cluster_id leaves the stored one.
    """
    u = updates.select(*KEY, F.col("status").alias("__status"),
                       F.col("cluster_id").alias("__cluster")).dropDuplicates(list(KEY))
    j = queue.join(u, list(KEY), "left")
    return j.select("stream_id", "pattern_id", "message", "sanitized_message", "ts",
                    F.coalesce("__status", "status").alias("status"), "embedding",
                    F.coalesce("__cluster", "cluster_id").alias("cluster_id"))


def cluster_samples(queue: DataFrame, per_cluster: int = 10, chars: int = 200) -> DataFrame:
    """Per cluster: member count and the first member texts by pattern id, shortened."""
    members = queue.filter(F.col("cluster_id").isNotNull())
    counts = members.groupBy("stream_id", "cluster_id").agg(F.count(F.lit(1)).alias("members"))
    w = Window.partitionBy("stream_id", "cluster_id").orderBy("pattern_id")
    first = (members.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= per_cluster)
             .groupBy("stream_id", "cluster_id")
             .agg(F.array_sort(F.collect_list(F.struct("pattern_id", F.substring("message", 1, chars)
                                                       .alias("text")))).alias("s")))
    return (counts.join(first, ["stream_id", "cluster_id"])
            .select("stream_id", "cluster_id", "members",
                    F.transform("s", lambda e: e["text"]).alias("samples")))
