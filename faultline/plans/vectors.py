"""Jobs over the learning queue (``pattern_queue``): backlog, batches, vectors, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import queue as qu
from faultline.operators import vectors as vec
from faultline.sources.tables import read_table
from faultline.storage import shared_dir


def _queue(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "pattern_queue")


def pattern_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and status: rows, oldest time, rows with vectors and in clusters."""
    return qu.pattern_backlog(_queue(spark, data_dir))


def pending_streams(spark: SparkSession, data_dir: str, statuses=("UNPROCESSED",)) -> DataFrame:
    """Groups with patterns waiting in the given statuses, sorted, with counts."""
    return qu.pending_streams(_queue(spark, data_dir), statuses)


def pending_batch(spark: SparkSession, data_dir: str, status: str = "UNPROCESSED",
                  limit: int = 500) -> DataFrame:
    """Every group's next batch of up to ``limit`` patterns in key order."""
    return qu.pending_batch(_queue(spark, data_dir), status, limit)


def resume_learning_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a resumed learning run must embed or cluster."""
    return qu.resume_learning_backlog(_queue(spark, data_dir))


def usable_embeddings(spark: SparkSession, data_dir: str, dim: int = qu.DIM) -> DataFrame:
    """Embedded patterns with readable vectors and their sample text."""
    return qu.usable_embeddings(_queue(spark, data_dir), dim)


def unusable_vector_updates(queue: DataFrame, dim: int = qu.DIM) -> DataFrame:
    """Embedded rows whose vector is missing or of the wrong size, re-sent without one."""
    bad = (F.col("status") == "EMBEDDED") & ~qu.has_vector(F.col("embedding"), dim)
    return queue.filter(bad).select(
        "stream_id", "pattern_id", "message", "sanitized_message", "ts",
        F.lit(None).cast("array<float>").alias("embedding"))


def upsert_pattern_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue with rows of unusable vectors replaced and reset to UNPROCESSED."""
    q = _queue(spark, data_dir)
    return qu.upsert_pattern_vectors(q, unusable_vector_updates(q))


def processed_updates(queue: DataFrame, dim: int = qu.DIM) -> DataFrame:
    """Rows with a vector that are embedded or processed, marked PROCESSED.

    Those whose vector starts with a positive value join a per-group cluster id.
    """
    sel = F.col("status").isin("EMBEDDED", "PROCESSED") & qu.has_vector(F.col("embedding"), dim)
    cid = F.when(F.element_at("embedding", 1) > 0,
                 F.concat(F.lit("k-"), F.substring(F.sha2(F.col("stream_id"), 256), 1, 8)))
    return queue.filter(sel).select("stream_id", "pattern_id", F.lit("PROCESSED").alias("status"),
                                    cid.alias("cluster_id"))


def advance_pattern_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue after marking vector-bearing embedded or processed rows PROCESSED."""
    q = _queue(spark, data_dir)
    return qu.advance_pattern_status(q, processed_updates(q))


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per existing cluster: member count and up to ten 200-character member texts."""
    return qu.cluster_samples(_queue(spark, data_dir))


def _vectors(q: DataFrame, statuses, dim: int = qu.DIM) -> DataFrame:
    """One row per key in the given statuses with a non-null ``dim``-value vector."""
    return (q.filter(F.col("status").isin(*statuses) & qu.has_vector(F.col("embedding"), dim))
            .dropDuplicates(list(qu.KEY)))


def cosine_pairs(spark: SparkSession, data_dir: str, eps: float = 0.15) -> DataFrame:
    """Pairs of usable vectors in the same group within cosine distance ``eps``."""
    pts = _vectors(_queue(spark, data_dir), ("EMBEDDED", "PROCESSED"))
    return vec.cosine_pairs(pts.select("stream_id", "pattern_id", "embedding"), eps)


def search_similar(spark: SparkSession, data_dir: str, k: int = 10,
                   min_score: float = 0.85) -> DataFrame:
    """Exact top-k processed patterns most similar to each embedded one."""
    q = _queue(spark, data_dir)
    return vec.search_similar(_vectors(q, ("EMBEDDED",)), _vectors(q, ("PROCESSED",)), k, min_score)


def approx_similar_patterns(spark: SparkSession, data_dir: str, k: int = 10,
                            min_score: float = 0.85) -> DataFrame:
    """Approximate top-k search over hashed candidates, with exact scores."""
    q = _queue(spark, data_dir)
    return vec.approx_similar(_vectors(q, ("EMBEDDED",)), _vectors(q, ("PROCESSED",)), k, min_score)


def cluster_patterns(spark: SparkSession, data_dir: str, eps: float = 0.15,
                     min_samples: int = 2) -> DataFrame:
    """DBSCAN labels of every embedded pattern, per group, on cosine distance."""
    shared_dir(spark)
    q = _queue(spark, data_dir)
    pts = (q.filter((F.col("status") == "EMBEDDED") & qu.complete_vector(F.col("embedding")))
           .dropDuplicates(list(qu.KEY)))
    return vec.dbscan(pts, eps, min_samples)


# Check SQL (DuckDB dialect, tables as views under their names) for the
# queue reports, used by the tests as an independent statement of each result.
PATTERN_BACKLOG_SQL = """
SELECT stream_id, upper(trim(status)) AS status, count(*) AS rows, min(ts) AS oldest_ts,
       count(*) FILTER (WHERE len(embedding) = 64) AS with_vector,
       count(*) FILTER (WHERE cluster_id IS NOT NULL) AS in_cluster
FROM pattern_queue GROUP BY 1, 2
"""

PENDING_STREAMS_SQL = """
SELECT stream_id, count(*) AS pending FROM pattern_queue
WHERE status = 'UNPROCESSED' GROUP BY 1 ORDER BY 1
"""

PENDING_BATCH_SQL = """
SELECT stream_id, pattern_id, message, sanitized_message, ts, embedding, CAST(seq AS INTEGER) AS seq
FROM (SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY pattern_id) AS seq
      FROM pattern_queue WHERE status = 'UNPROCESSED') t
WHERE seq <= 500
"""

RESUME_LEARNING_BACKLOG_SQL = """
SELECT stream_id, pattern_id, status, action FROM (
  SELECT *, CASE
    WHEN upper(trim(status)) = 'UNPROCESSED' THEN 'embed'
    WHEN upper(trim(status)) = 'EMBEDDED' AND (embedding IS NULL OR len(embedding) <> 64
         OR len(list_filter(embedding, lambda x: x IS NULL)) > 0) THEN 'embed'
    WHEN upper(trim(status)) = 'EMBEDDED' THEN 'cluster' END AS action
  FROM pattern_queue) t
WHERE action IS NOT NULL
"""

USABLE_EMBEDDINGS_SQL = """
SELECT stream_id, pattern_id, embedding,
       coalesce(nullif(sanitized_message, ''), message) AS sample_text
FROM pattern_queue
WHERE status = 'EMBEDDED' AND len(embedding) = 64
  AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
"""

UPSERT_PATTERN_VECTORS_SQL = """
WITH u AS (SELECT DISTINCT stream_id, pattern_id FROM pattern_queue
           WHERE status = 'EMBEDDED' AND (embedding IS NULL OR len(embedding) <> 64))
SELECT q.stream_id, q.pattern_id,
       CASE WHEN u.pattern_id IS NULL THEN q.message ELSE substr(q.message, 1, 1024) END AS message,
       CASE WHEN u.pattern_id IS NULL THEN q.sanitized_message
            ELSE substr(q.sanitized_message, 1, 1024) END AS sanitized_message,
       q.ts,
       CASE WHEN u.pattern_id IS NULL THEN q.status ELSE 'UNPROCESSED' END AS status,
       CASE WHEN u.pattern_id IS NULL THEN q.embedding END AS embedding,
       CASE WHEN u.pattern_id IS NULL THEN q.cluster_id END AS cluster_id
FROM pattern_queue q LEFT JOIN u ON q.stream_id = u.stream_id AND q.pattern_id = u.pattern_id
"""

ADVANCE_PATTERN_STATUS_SQL = """
SELECT stream_id, pattern_id, message, sanitized_message, ts,
       CASE WHEN sel THEN 'PROCESSED' ELSE status END AS status, embedding,
       CASE WHEN sel AND embedding[1] > 0 THEN 'k-' || substr(sha256(stream_id), 1, 8)
            ELSE cluster_id END AS cluster_id
FROM (SELECT *, coalesce(status IN ('EMBEDDED', 'PROCESSED') AND len(embedding) = 64, false) AS sel
      FROM pattern_queue) t
"""

CLUSTER_SAMPLES_SQL = """
SELECT stream_id, cluster_id, count(*) AS members,
       (list(substr(message, 1, 200) ORDER BY pattern_id))[1:10] AS samples
FROM pattern_queue WHERE cluster_id IS NOT NULL GROUP BY 1, 2
"""
