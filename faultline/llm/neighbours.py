"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few directions of the space they spread over, shifted, and
ordered along several Hilbert curves.  Each order is range-partitioned and cut into blocks
of equal row counts, so a dense spot takes more blocks, not larger ones.  A query is compared
with its own block and those beside it on every curve; the results merge and rank again.

How many curves that takes depends on the data: vectors with few underlying directions need
few, evenly spread ones many.  So some of the queries are also compared with every row, and
further curves, with windows twice as wide each time, follow until those queries find the
asked share of their true neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.partitioning import rank_within
from faultline.storage import materialize

CURVES = 8
DIMENSIONS = 7
BITS = 8
BLOCK_ROWS = 1024
RECALL = 0.95
# Rows that the directions are fitted to, and queries that measure recall.
FITTED_ROWS = 4096
MEASURED_QUERIES = 200


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of coordinates below ``2 ** bits``) on a Hilbert curve.

    Coordinates are turned level by level into the curve's transposed index, whose bits
    then interleave.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(n):
            flip = (x[axis] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows other than itself; ties go to smaller ids.

    A matrix product finds the candidates and the distance formula decides among them.
    """
    out: list[tuple] = []
    if len(queries) and len(rows):
        q, v = _matrix(queries["vector"]), _matrix(rows["vector"])
        names, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        lengths = (v ** 2).sum(1)
        for part in np.array_split(np.arange(len(q)), -(-len(q) // 256)):
            own = (q[part] ** 2).sum(1)
            squares = own[:, None] + lengths - 2 * (q[part] @ v.T)
            slack = 1e-9 * (own + lengths.max())
            for at, row, more in zip(part, squares, slack):
                row[ids == names[at]] = np.inf
                bound = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                picked = np.flatnonzero((row <= bound + more) & np.isfinite(row))
                exact = np.sqrt(((v[picked] - q[at]) ** 2).sum(1))
                best = np.lexsort((ids[picked], exact))[:k]
                out.extend((names[at], i, d) for i, d in zip(ids[picked][best], exact[best]))
    return pd.DataFrame(out, columns=["query_id", "id", "score"])


def _some(rows: DataFrame, n: int) -> pd.DataFrame:
    """``n`` rows picked by a hash of their id, the same ones in every run."""
    return rows.orderBy(F.xxhash64("id"), "id").limit(n).select("id", "vector").toPandas()


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The principal axes, as columns, that together hold nine tenths of the variance."""
    spread, axes = np.linalg.eigh(np.atleast_2d(np.cov(vectors.T, bias=True)))
    held = np.cumsum(spread[::-1]) / (spread.sum() or 1.0)
    return axes[:, ::-1][:, :max(int(np.searchsorted(held, 0.9)) + 1, min(DIMENSIONS, len(axes)))]


def nearest(vectors: DataFrame, is_query: str, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            curves: int = CURVES, block_rows: int = BLOCK_ROWS, recall: float = RECALL, seed: int = 7) -> DataFrame:
    """The ``k`` nearest other rows of every row for which the SQL condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the Euclidean distance in
    double precision; ties go to smaller keys.  At least about ``recall`` of all true neighbours
    are found, as measured on some of the queries.  Null and zero vectors and vectors with a null
    or non-finite component take no part.  All vectors must have one length.  Rows that repeat a
    key count once, with the smallest of their vectors.  Of equal vectors only the ``k + 1``
    smallest keys can be results, so the index holds no more.
    """
    spark = vectors.sparkSession
    usable = (F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists(vector, lambda x: x != 0))
    rows = vectors.filter(usable).filter(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    kind = vectors.schema[key].dataType.simpleString()
    # The window keeps each task's first copies before the shuffle, so a vector that is everywhere stays small.
    equal = Window.partitionBy("vector").orderBy("id")
    index = rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1).drop("copy")
    rows = index.withColumn("listed", F.lit(True)).unionByName(rows.filter("asks").withColumn("listed", F.lit(False)))
    rows = materialize(rows.groupBy("id").agg(F.first("vector").alias("vector"), F.first("asks").alias("asks"),
                                              F.max("listed").alias("listed")), "vectors")
    index, asking = rows.filter("listed").select("id", "vector"), rows.filter("asks").select("id", "vector")
    measured = _some(asking, MEASURED_QUERIES)
    if measured.empty:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{key}` {kind}, score double")

    result = f"query_id {kind}, id {kind}, score double"
    fitted = _matrix(_some(rows, FITTED_ROWS)["vector"])
    centre, axes = fitted.mean(0), _directions(fitted)
    random = np.random.default_rng(seed)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    truth = materialize(best(index.mapInPandas(lambda batches: (closest(measured, b, k) for b in batches), result)),
                        "true_neighbours").select("query_id", "id")
    wanted = recall * truth.count()

    found, beside = None, 1
    while True:
        blocks = materialize(_blocks(rows, centre, axes, random, fitted, curves, block_rows, kind), "vector_blocks")
        # Both sides come from one table; renaming its columns to themselves tells them apart.
        held = blocks.join(index, "id")
        held = held.toDF(*held.columns)
        near = blocks.join(asking, "id").withColumn("block", F.explode(F.sequence(
            F.greatest(F.col("block") - beside, F.lit(0)), F.col("block") + beside)))
        seen = near.toDF(*near.columns).groupBy("curve", "block").cogroup(held.groupBy("curve", "block")).applyInPandas(
            lambda q, v: closest(q, v, k), result)
        found = materialize(best(seen if found is None else seen.unionByName(found.drop("rank"))), "curve_neighbours")
        if found.join(truth, ["query_id", "id"]).count() >= wanted or blocks.filter(F.col("block") > beside).isEmpty():
            return found.select("query_id", "rank", F.col("id").alias(key), "score")
        beside *= 2


def _blocks(rows: DataFrame, centre: np.ndarray, axes: np.ndarray, random: np.random.Generator, fitted: np.ndarray,
            curves: int, block_rows: int, kind: str) -> DataFrame:
    """Every row's block on each of ``curves`` new curves, as (curve, id, block)."""
    width = min(DIMENSIONS, axes.shape[1])
    turns = [axes @ np.linalg.qr(random.normal(size=(axes.shape[1], width)))[0] for _ in range(curves)]
    scales = [((fitted - centre) @ turn).std() or 1.0 for turn in turns]
    shifts = random.random((curves, width))

    def place(batches):
        for batch in batches:
            v = _matrix(batch["vector"]) - centre if len(batch) else None
            for curve in range(curves if len(batch) else 0):
                # Three standard deviations each way span the grid; what lies outside joins its edge.
                cells = ((v @ turns[curve] / scales[curve] + 3 + shifts[curve]) / 7 * (1 << BITS)).clip(0, (1 << BITS) - 1)
                yield pd.DataFrame({"curve": curve, "place": hilbert_keys(cells, BITS), "id": batch["id"]})

    placed = rows.select("id", "vector").mapInPandas(place, f"curve int, place long, id {kind}")
    ranked = rank_within(placed.select("curve", F.struct("place", "id").alias("at")), "curve", "at", "position")
    return ranked.select("curve", F.col("at.id").alias("id"), F.floor(F.col("position") / block_rows).alias("block"))
