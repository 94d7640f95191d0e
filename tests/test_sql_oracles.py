"""Queries compared with independent SQL statements of their results, run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from faultline.plans import alarms, audit, detection, vectors
from faultline.schemas import TABLES

CASES = [
    (detection.exclude_patterns_job, detection.EXCLUDE_PATTERNS_SQL),
    (detection.drop_empty_messages_job, detection.DROP_EMPTY_MESSAGES_SQL),
    (detection.select_error_logs_job, detection.SELECT_ERROR_LOGS_SQL),
    (detection.expire_fingerprints, detection.EXPIRE_FINGERPRINTS_SQL),
    (vectors.pattern_backlog, vectors.PATTERN_BACKLOG_SQL),
    (vectors.pending_streams, vectors.PENDING_STREAMS_SQL),
    (vectors.pending_batch, vectors.PENDING_BATCH_SQL),
    (vectors.resume_learning_backlog, vectors.RESUME_LEARNING_BACKLOG_SQL),
    (vectors.usable_embeddings, vectors.USABLE_EMBEDDINGS_SQL),
    (vectors.upsert_pattern_vectors, vectors.UPSERT_PATTERN_VECTORS_SQL),
    (vectors.advance_pattern_status, vectors.ADVANCE_PATTERN_STATUS_SQL),
    (vectors.cluster_samples, vectors.CLUSTER_SAMPLES_SQL),
    (audit.read_log_export, audit.READ_LOG_EXPORT_SQL),
    (audit.categorize_logs, audit.CATEGORIZE_LOGS_SQL),
    (audit.category_health, audit.CATEGORY_HEALTH_SQL),
    (alarms.windowed_alarms, alarms.WINDOWED_ALARMS_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(row):
    return repr(row)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_check_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert cols == df.columns
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want)
    assert got == want
