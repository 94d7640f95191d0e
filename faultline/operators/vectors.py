"""Pattern vectors: cosine pairs, similarity search and density clustering.

Pairwise work is exact and quadratic, so it is cut into bounded groups: rows are
hashed into blocks of about ``block_rows``, and each pair of blocks is scored by
matrix products.  A stream holding a third of all vectors is thus spread over many tasks
instead of landing in one.  Approximate search uses random-hyperplane
locality-sensitive hashing (Charikar, 2002) to propose candidates, then scores
them exactly.

Clustering follows DBSCAN (Ester et al., 1996) on cosine distance: clusters are
connected components of core points, found by iterated min-label propagation
with pointer jumping, writing each round to the shared folder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from faultline.operators.components import connected_components
from faultline.operators.partitioning import rank_within
from faultline.storage import materialize

NORM_FLOOR = 1e-10
BLOCK_ROWS = 2048
#: Rows of a block where only links and counts come out, which are few.
LINKED_ROWS = 8192
#: Unrelated stored vectors in a bucket of the approximate search.
BUCKET_ROWS = 256
#: Rows of a block that one matrix product scores, and what rounding can change in a score.
SCORED_ROWS = 512
ROUNDING = 1e-9


def dot_expr(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm_expr(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine_expr(a: Column, b: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine with each norm floored, so a zero vector scores 0."""
    return dot_expr(a, b) / (F.greatest(norm_a, F.lit(NORM_FLOOR))
                             * F.greatest(norm_b, F.lit(NORM_FLOOR)))


def distance_expr(cos: Column) -> Column:
    return F.least(F.greatest(F.lit(1.0) - cos, F.lit(0.0)), F.lit(2.0))


def _matrix(rows: pa.Table, column: str = "embedding") -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as matrix rows, nulls as NaN, and their floored norms."""
    lists = rows.column(column).combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    return values, np.maximum(np.linalg.norm(values, axis=1), NORM_FLOOR)


# Random-hyperplane hashing: ``tables`` independent keys of ``bits`` sign bits
# each.  With 30 tables of 10 bits, a pair at cosine 0.85 shares at least one
# key with probability above 0.99, while an unrelated pair does so about 3% of
# the time.
LSH_TABLES = 30
LSH_BITS = 10


def hyperplanes(dim: int, tables: int = LSH_TABLES, bits: int = LSH_BITS,
                seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim, tables * bits))


def lsh_keys_udf(planes: np.ndarray, tables: int, bits: int):
    weights = (1 << np.arange(bits, dtype=np.int64))

    @pandas_udf(ArrayType(LongType()))
    def keys(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        m = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
        signs = (m @ planes >= 0).reshape(len(m), tables, bits).astype(np.int64)
        codes = (signs * weights).sum(axis=2)
        return pd.Series(list(codes))

    return keys


def _block_pairs(points: DataFrame, block_rows: int) -> GroupedData:
    """Each stream's rows hashed into blocks; every pair of blocks, taken once, is one group."""
    points = points.withColumn("length", F.size("embedding"))
    sizes = points.groupBy("stream_id", "length").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (points.join(sizes, ["stream_id", "length"])
             .withColumn("own", F.pmod(F.xxhash64("pattern_id"), F.col("blocks")).cast("int")).withColumn("other", other)
             .select("stream_id", "length", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", *[c for c in points.columns if c not in ("stream_id", "length")]))
    return dealt.groupBy("stream_id", "length", "low", "high")


def _near(rows: pa.Table, eps: float) -> tuple[pa.Table, pa.Table, Iterator[tuple[int, np.ndarray]]]:
    """The two blocks of a group, and which rows of the second lie near each row of the first, some rows at a time."""
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    a, b = (rows.filter(pc.equal(rows.column("own"), block)) for block in (low, high))

    def parts() -> Iterator[tuple[int, np.ndarray]]:
        (x, nx), (y, ny) = _matrix(a), _matrix(b)
        for start in range(0, len(a), SCORED_ROWS):
            cosine = x[start:start + SCORED_ROWS] @ y.T / np.outer(nx[start:start + SCORED_ROWS], ny)
            near = np.clip(1 - cosine, 0, 2) <= eps
            if low == high:
                own = np.arange(len(near))
                near[own, start + own] = False
            yield start, near

    return a, b, parts()


def neighbour_counts(points: DataFrame, eps: float, block_rows: int = LINKED_ROWS) -> DataFrame:
    """How many other vectors of its stream lie within ``eps`` of each vector: ``deg``, for those that have any."""
    def counted(rows: pa.Table) -> pa.Table:
        a, b, parts = _near(rows, eps)
        left, right = np.zeros(len(a), int), np.zeros(len(b), int)
        for start, near in parts:
            left[start:start + len(near)] = near.sum(1)
            right += near.sum(0)
        sides = [(a, left)] if rows.column("low")[0] == rows.column("high")[0] else [(a, left), (b, right)]
        return pa.concat_tables([side.select(["stream_id", "pattern_id"]).append_column("deg", pa.array(n, pa.int64())).filter(
            pa.array(n > 0)) for side, n in sides])

    return (_block_pairs(points, block_rows).applyInArrow(counted, "stream_id string, pattern_id string, deg long")
            .groupBy("stream_id", F.col("pattern_id").alias("p")).agg(F.sum("deg").alias("deg")))


def cluster_links(points: DataFrame, eps: float, block_rows: int = LINKED_ROWS) -> DataFrame:
    """Pairs within ``eps`` that connect what all such pairs connect, without listing a dense cluster's pairs.

    ``points`` also holds ``core``.  Among core points each pair of blocks gives a spanning
    forest, so no more links than rows.  Pairs of a core point and another are all listed;
    points that aren't core have few neighbours.
    """
    def linked(rows: pa.Table) -> pa.Table:
        a, b, parts = _near(rows, eps)
        core_a, core_b = (side.column("core").to_numpy() for side in (a, b))
        tree, found = np.arange(len(b)), [(np.empty(0, int), np.empty(0, int))]
        for start, near in parts:
            own = core_a[start:start + len(near)]
            i, j = np.nonzero(near & (own[:, None] != core_b))
            found.append((i + start, j))
            near &= core_b
            for row in np.flatnonzero(own & near.any(1)):
                others = np.flatnonzero(near[row])
                trees = tree[others]
                if (trees == trees[0]).all():
                    first = [0]
                else:
                    joined, first = np.unique(trees, return_index=True)
                    tree[np.isin(tree, joined)] = joined[0]
                found.append((np.full(len(first), row + start), others[first]))
        i, j = map(np.concatenate, zip(*found))
        left = a.select(["stream_id", "pattern_id"]).take(pa.array(i))
        return pa.table([*left.columns, b.column("pattern_id").take(pa.array(j))], names=["stream_id", "pattern_id_a", "pattern_id_b"])

    return _block_pairs(points, block_rows).applyInArrow(linked, "stream_id string, pattern_id_a string, pattern_id_b string")


def cosine_pairs(points: DataFrame, eps: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Unordered pairs in the same stream with cosine distance <= eps.

    ``points`` holds stream_id, pattern_id and embedding.  A stream's rows are
    hashed into blocks, and each pair of blocks, taken once, is one group that a
    matrix product scores, so no task holds more than two blocks however large
    the stream.  Vectors of different lengths make no pair.
    """
    def scored(rows: pa.Table) -> pa.Table:
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        a, b = (rows.filter(pc.equal(rows.column("own"), block)) for block in (low, high))
        (x, nx), (y, ny) = _matrix(a), _matrix(b)
        ids, others = a.column("pattern_id").combine_chunks(), b.column("pattern_id").combine_chunks()
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start in range(0, len(a), SCORED_ROWS):
            cosine = x[start:start + SCORED_ROWS] @ y.T / np.outer(nx[start:start + SCORED_ROWS], ny)
            i, j = np.nonzero(np.clip(1 - cosine, 0, 2) <= eps)
            found.append((i + start, j, cosine[i, j]))
        i, j, cosine = map(np.concatenate, zip(*found))
        first, second = ids.take(pa.array(i)), others.take(pa.array(j))
        # Inside one block every pair comes twice, and each row meets itself.
        kept = pc.less(first, second) if low == high else pc.not_equal(first, second)
        ordered = pc.less(first, second)
        pairs = pa.table([rows.column("stream_id").combine_chunks().take(pa.array(np.zeros(len(i), int))),
                          pc.if_else(ordered, first, second), pc.if_else(ordered, second, first),
                          pa.array(cosine), pa.array(np.clip(1 - cosine, 0, 2))],
                         names=["stream_id", "pattern_id_a", "pattern_id_b", "similarity", "distance"])
        return pairs.filter(kept)

    return _block_pairs(points, block_rows).applyInArrow(
        scored, "stream_id string, pattern_id_a string, pattern_id_b string, similarity double, distance double")


def lsh_cosine_pairs(points: DataFrame, eps: float, dim: int = 64, tables: int = LSH_TABLES,
                     bits: int = LSH_BITS, seed: int = 7) -> DataFrame:
    """Approximate :func:`cosine_pairs`: only pairs sharing a hash key in some table.

    Every returned pair is a true pair (its distance is computed exactly and
    filtered); pairs near the radius may be missed.  Work grows with the
    candidates instead of the square of the stream.
    """
    keys = lsh_keys_udf(hyperplanes(dim, tables, bits, seed), tables, bits)
    p = (points.select("stream_id", "pattern_id", "embedding",
                       norm_expr(F.col("embedding")).alias("norm"))
         .select("*", F.posexplode(keys(F.col("embedding"))).alias("__t", "__key")))
    a = p.select("stream_id", "__t", "__key", F.col("pattern_id").alias("pattern_id_a"),
                 F.col("embedding").alias("ea"), F.col("norm").alias("na"))
    b = p.select("stream_id", "__t", "__key", F.col("pattern_id").alias("pattern_id_b"),
                 F.col("embedding").alias("eb"), F.col("norm").alias("nb"))
    cand = (a.join(b, ["stream_id", "__t", "__key"])
            .filter(F.col("pattern_id_a") < F.col("pattern_id_b"))
            .dropDuplicates(["stream_id", "pattern_id_a", "pattern_id_b"]))
    cos = cosine_expr(F.col("ea"), F.col("eb"), F.col("na"), F.col("nb"))
    return (cand.select("stream_id", "pattern_id_a", "pattern_id_b", cos.alias("similarity"))
            .withColumn("distance", distance_expr(F.col("similarity")))
            .filter(F.col("distance") <= eps))


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    """Best ``k`` per query by score, ties to the smaller stored id; adds ``rank``."""
    w = Window.partitionBy("query_stream_id", "query_id").orderBy(F.desc("score"), "pattern_id")
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def _asked(queries: DataFrame) -> DataFrame:
    return queries.select(*[F.col(c).alias(c) for c in ("stream_id", "pattern_id", "embedding")],
                          F.col("stream_id").alias("query_stream_id"), F.col("pattern_id").alias("query_id"))


SCORED = "query_stream_id string, query_id string, stream_id string, pattern_id string, score double, cluster_id string"


def _best_stored(k: int, min_score: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of some queries and some stored vectors that gives the ``k`` best of these for each query."""
    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        picked = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(asked) and len(held):
            (q, nq), (s, ns) = _matrix(asked), _matrix(held)
            ids = np.array(held.column("pattern_id").to_pylist(), dtype=object)
            for start in range(0, len(q), SCORED_ROWS):
                rough = q[start:start + SCORED_ROWS] @ s.T / np.outer(nq[start:start + SCORED_ROWS], ns)
                for row, scores in enumerate(rough, start):
                    near = np.flatnonzero(scores >= min_score - ROUNDING)
                    if len(near) > k:
                        near = near[scores[near] >= np.partition(scores[near], -k)[-k] - ROUNDING]
                    # Summed row by row, equal vectors get equal scores, which the order of ties needs.
                    exact = (s[near] * q[row]).sum(axis=1) / (nq[row] * ns[near])
                    near, exact = near[exact >= min_score], exact[exact >= min_score]
                    order = sorted(range(len(near)), key=lambda n: (-exact[n], ids[near[n]]))[:k]
                    picked.append((np.full(len(order), row), near[order], exact[order]))
        i, j, score = (np.concatenate(x) for x in zip(*picked))
        left, right = asked.select(["query_stream_id", "query_id"]).take(pa.array(i)), held.take(pa.array(j))
        return pa.table([*left.columns, right.column("stream_id"), right.column("pattern_id"), pa.array(score), right.column("cluster_id")],
                        names=["query_stream_id", "query_id", "stream_id", "pattern_id", "score", "cluster_id"])

    return best


def search_similar(queries: DataFrame, stored: DataFrame, k: int = 10, min_score: float = 0.85,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact top-k stored vectors per query with score >= min_score, across all streams.

    Queries and stored rows are hashed into blocks, and every pair of blocks is
    one group, which a matrix product narrows down to ``k`` rows per query.
    Vectors of different lengths have no score.
    """
    parts = [max(1, math.ceil(rows.count() / block_rows)) for rows in (queries, stored)]

    def dealt(rows: DataFrame, side: int) -> DataFrame:
        names = ("query_block", "stored_block")
        return (rows.withColumn("length", F.size("embedding"))
                .withColumn(names[side], F.pmod(F.xxhash64("stream_id", "pattern_id"), F.lit(parts[side])).cast("int"))
                .withColumn(names[1 - side], F.explode(F.sequence(F.lit(0), F.lit(parts[1 - side] - 1))))
                .groupBy("length", *names))

    # New columns, as both sides may come from one table.
    asked = dealt(_asked(queries), 0)
    held = dealt(stored.select("stream_id", "pattern_id", "embedding", "cluster_id"), 1)
    scored = asked.cogroup(held).applyInArrow(_best_stored(k, min_score), SCORED)
    return _top_k(scored, k).select("query_stream_id", "query_id", "stream_id", "pattern_id",
                                    "score", "rank", "cluster_id")


def search_keys(n: int, min_score: float, recall: float = 0.97) -> tuple[int, int]:
    """Hash tables and bits for a search among ``n`` vectors.

    Bits grow with the rows, so that unrelated vectors fill a bucket with about ``BUCKET_ROWS``.
    A pair at ``min_score`` agrees in a bit with chance 1 - angle / pi and meets in a table
    if all bits agree; there are enough tables that ``recall`` of such pairs meet.
    """
    bits = max(1, math.ceil(math.log2(max(n, 2) / BUCKET_ROWS)))
    agree = 1 - math.acos(min(max(min_score, 0.0), 0.999)) / math.pi
    return max(12, math.ceil(math.log(1 - recall) / math.log(1 - agree ** bits))), bits


def _buckets(rows: DataFrame, stored: DataFrame, min_score: float, dim: int, seed: int) -> DataFrame:
    """``rows`` once for each hash table, with the bucket (``table``, ``key``) that holds them."""
    tables, bits = search_keys(stored.count(), min_score)
    keys = lsh_keys_udf(hyperplanes(dim, tables, bits, seed), tables, bits)
    return rows.select("*", F.posexplode(keys(F.col("embedding"))).alias("table", "key"))


def approx_similar(queries: DataFrame, stored: DataFrame, k: int = 10, min_score: float = 0.85,
                   dim: int = 64, seed: int = 7, block_rows: int = LINKED_ROWS) -> DataFrame:
    """Top-k search in hashed buckets; every returned score is exact.

    A query is scored against the stored vectors of its bucket in every table, and only the
    best ``k`` leave a bucket, however many alike vectors it holds.  Large buckets are cut into
    blocks of about ``block_rows``, every pair of which is one group.
    """
    sides = {"query": _buckets(_asked(queries), stored, min_score, dim, seed),
             "stored": _buckets(stored.select("stream_id", "pattern_id", "embedding", "cluster_id"), stored, min_score, dim, seed)}
    sizes = reduce(DataFrame.unionByName, [rows.select("table", "key", *[F.lit(int(side == s)).alias(f"{s}_parts") for s in sides])
                                           for side, rows in sides.items()])
    crowded = (sizes.groupBy("table", "key").agg(*[F.ceil(F.sum(f"{s}_parts") / block_rows).alias(f"{s}_parts") for s in sides])
               .filter((F.col("query_parts") > 1) | (F.col("stored_parts") > 1)))
    crowded = materialize(crowded, "crowded_buckets")

    def dealt(side: str, other: str) -> GroupedData:
        parts = lambda s: F.greatest(F.coalesce(f"{s}_parts", F.lit(1)), F.lit(1))
        return (sides[side].join(F.broadcast(crowded), ["table", "key"], "left")
                .withColumn(f"{side}_block", F.pmod(F.xxhash64("stream_id", "pattern_id"), parts(side)))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), parts(other) - 1)))
                .drop("query_parts", "stored_parts").groupBy("table", "key", "query_block", "stored_block"))

    found = dealt("query", "stored").cogroup(dealt("stored", "query")).applyInArrow(_best_stored(k, min_score), SCORED)
    pair = ["query_stream_id", "query_id", "stream_id", "pattern_id"]
    return _top_k(found.groupBy(*pair).agg(F.max("score").alias("score")), k).select(*pair, "score", "rank")


def search_candidates(queries: DataFrame, stored: DataFrame, min_score: float = 0.85, dim: int = 64, seed: int = 7) -> DataFrame:
    """The distinct pairs of a query and a stored vector that :func:`approx_similar` scores."""
    asked = _buckets(_asked(queries), stored, min_score, dim, seed).select("query_stream_id", "query_id", "table", "key")
    held = _buckets(stored.select("stream_id", "pattern_id", "embedding"), stored, min_score, dim, seed).drop("embedding")
    return asked.join(held, ["table", "key"]).select("query_stream_id", "query_id", "stream_id", "pattern_id").distinct()


def _node(stream: Column, pid: Column) -> Column:
    return F.concat_ws("\u0001", stream, pid)


def dbscan(points: DataFrame, eps: float = 0.15, min_samples: int = 2,
           block_rows: int = LINKED_ROWS, method: str = "exact") -> DataFrame:
    """DBSCAN per stream on cosine distance: label per point, -1 for noise.

    Neighbours lie within ``eps`` and a point counts itself.  Core points have
    at least ``min_samples`` neighbours; clusters are components of core
    points, numbered from 0 per stream by their least core id (a distributed
    rank, so a stream with very many clusters is not ranked in one task).  A border point
    takes the lowest adjacent cluster number.  Dense clusters are linked by spanning
    forests, so what is written grows with the points, not their pairs.  ``method="lsh"`` finds the
    neighbour pairs by hashing instead of by comparing every pair: faster on
    huge streams, but a pair near the radius can be missed.
    """
    pts = points.select("stream_id", "pattern_id", "embedding")
    degree = None
    if method == "lsh":
        pairs = lsh_cosine_pairs(pts, eps)
    elif method == "exact" and min_samples <= 2:
        # One neighbour makes a core point, and a point with neighbours has a link.
        pairs = cluster_links(pts.withColumn("core", F.lit(True)), eps, block_rows)
    elif method == "exact":
        degree = materialize(neighbour_counts(pts, eps, block_rows), "neighbour_counts")
        core = degree.filter(F.col("deg") + 1 >= min_samples).select("stream_id", F.col("p").alias("pattern_id"), F.lit(True).alias("core"))
        pairs = cluster_links(pts.join(core, ["stream_id", "pattern_id"], "left").withColumn(
            "core", F.coalesce("core", F.lit(False))), eps, block_rows)
    else:
        raise ValueError(f"unknown neighbour method: {method}")
    pairs = materialize(pairs.select("stream_id", "pattern_id_a", "pattern_id_b"), "neighbour_pairs")
    both = pairs.select("stream_id", F.col("pattern_id_a").alias("p"), F.col("pattern_id_b").alias("q")) \
        .unionByName(pairs.select("stream_id", F.col("pattern_id_b").alias("p"),
                                  F.col("pattern_id_a").alias("q")))
    if degree is None:
        degree = both.groupBy("stream_id", "p").agg(F.count(F.lit(1)).alias("deg"))
    base = (pts.select("stream_id", "pattern_id").dropDuplicates()
            .join(degree.withColumnRenamed("p", "pattern_id"), ["stream_id", "pattern_id"], "left")
            .withColumn("core", (F.coalesce("deg", F.lit(0)) + 1) >= min_samples))
    base = materialize(base, "dbscan_points")
    cores = base.filter("core").select("stream_id", "pattern_id")
    core_edges = (both.join(cores.withColumnRenamed("pattern_id", "p"), ["stream_id", "p"], "left_semi")
                  .join(cores.withColumnRenamed("pattern_id", "q"), ["stream_id", "q"], "left_semi"))
    comp = connected_components(
        core_edges.select(_node(F.col("stream_id"), F.col("p")).alias("src"),
                          _node(F.col("stream_id"), F.col("q")).alias("dst")),
        cores.select(_node(F.col("stream_id"), F.col("pattern_id")).alias("node")))
    core_lab = (cores.withColumn("node", _node(F.col("stream_id"), F.col("pattern_id")))
                .join(comp, "node").select("stream_id", "pattern_id", "label"))
    numbering = rank_within(core_lab.select("stream_id", "label").distinct(),
                            "stream_id", "label", "cluster")
    core_num = core_lab.join(numbering, ["stream_id", "label"]).select(
        "stream_id", "pattern_id", "cluster")
    border = (both.join(cores.withColumnRenamed("pattern_id", "q"), ["stream_id", "q"], "left_semi")
              .join(core_num.withColumnRenamed("pattern_id", "q"), ["stream_id", "q"])
              .groupBy("stream_id", F.col("p").alias("pattern_id"))
              .agg(F.min("cluster").alias("border_cluster")))
    out = (base.join(core_num, ["stream_id", "pattern_id"], "left")
           .join(border, ["stream_id", "pattern_id"], "left")
           .select("stream_id", "pattern_id",
                   F.when(F.col("core"), F.col("cluster"))
                   .otherwise(F.coalesce("border_cluster", F.lit(-1))).cast("int").alias("label")))
    first_core = numbering.select("stream_id", "cluster", "label")
    return (out.join(first_core.withColumnRenamed("label", "root")
                     .withColumnRenamed("cluster", "label"), ["stream_id", "label"], "left")
            .select("stream_id", "pattern_id", "label",
                    F.when(F.col("label") >= 0,
                           F.concat(F.lit("c-"), F.substring(F.sha2(F.col("root"), 256), 1, 16)))
                    .alias("cluster_id")))
