"""Hard negatives for contrastive training: other labels that score high, but well below a positive.

Vectors lie in blocks as columns, one for each dimension, and every anchor scans a block by the
BOND method (de Vries and others): its dimensions of greatest magnitude come first, and
after each few the least and most that the rest can add, from the block's extreme values, rule
candidates out.  Only survivors get their full inner product.  One pass finds each anchor's
positives, a second one the negatives in the score window that each positive opens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.storage import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Rows of a block and anchors of a chunk, which one task holds.
BLOCK_ROWS = 8192
CHUNK_ANCHORS = 8192
#: Dimensions read before candidates are ruled out again.
STEP = 8


class Block:
    """Integer vectors as columns, with the extremes of each dimension."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.labels = (rows.column(name).to_numpy() for name in ("id", "label"))
        vectors = rows.column("vector").combine_chunks()
        self.columns = np.ascontiguousarray(vectors.flatten().to_numpy().reshape(len(vectors), -1).T)
        self.least, self.most = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, narrow) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates ``alive`` that ``narrow`` never rules out.

        ``narrow`` gets the least and greatest scores still possible and says which candidates stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        low, high = np.sort([weights * self.least[order], weights * self.most[order]], axis=0)
        # What all dimensions from each place on can add at least and at most.
        low, high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (low, high))
        scores = np.zeros(len(alive), np.int64)
        for start in range(0, len(order), STEP):
            end = min(start + STEP, len(order))
            scores += weights[start:end] @ self.columns[order[start:end]][:, alive]
            stay = narrow(scores + low[end], scores + high[end])
            alive, scores = alive[stay], scores[stay]
        return alive, scores

    def best(self, alive: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest, ties to smaller ids."""
        order = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive][order], scores[order]


def _kth(values: np.ndarray, k: int) -> int:
    """The ``k``-th highest value, or less than any if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else np.iinfo(np.int64).min


def _positives(k: int):
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            block = Block(rows)
            vectors = anchors.column("vector").combine_chunks()
            for anchor, label, vector in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), vectors):
                alive = np.flatnonzero((block.labels == label) & (block.ids != anchor))
                best = block.best(*block.scan(vector.values.to_numpy(), alive, lambda least, most: most >= _kth(least, k)), k)
                out += [(anchor, int(other), int(score)) for other, score in zip(*best)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score"])

    return found


def _negatives(k: int, least_percent: int, most_percent: int):
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            block = Block(rows)
            vectors = anchors.column("vector").combine_chunks()
            for anchor, label, vector, positives in zip(*(anchors.column(n).to_pylist() for n in ("id", "label")), vectors,
                                                        anchors.column("positives").to_pylist()):
                windows = [(p, -(-least_percent * p["score"] // 100), most_percent * p["score"] // 100) for p in positives]
                windows = [w for w in windows if w[1] <= w[2]]

                def narrow(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    stay = np.zeros(len(least), bool)
                    for _, low, high in windows:
                        # Once enough candidates are surely in a window, lower ones are out.
                        sure = least[(least >= low) & (most <= high)]
                        stay |= (most >= max(low, _kth(sure, k))) & (least <= high)
                    return stay

                alive, scores = block.scan(vector.values.to_numpy(), np.flatnonzero(block.labels != label), narrow)
                for positive, low, high in windows:
                    inside = (scores >= low) & (scores <= high)
                    out += [(anchor, positive["id"], positive["score"], int(other), int(score))
                            for other, score in zip(*block.best(alive[inside], scores[inside], k))]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return found


def _ranked(rows: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def integer_vectors(rows: DataFrame, vector: str, scale: int = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def hard_negatives(rows: DataFrame, is_anchor: str, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   most_percent: int = MOST_PERCENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels in the positive's window.

    ``is_anchor`` is a condition in SQL.  A score is the inner product of integer vectors and
    must fit 64 bits; higher ones come first, ties by smaller key.  Rows with a null key or label
    or without a whole finite vector take no part, nor do vectors of different lengths meet.  If a
    key repeats, its row with the least label and vector counts.
    """
    valid = rows.select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"), integer_vectors(rows, vector).alias("vector"),
                        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("anchor")).dropna()
    points = materialize(valid.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("p")).select("id", "p.*"), "vectors")
    n, n_anchors = points.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, chunks = max(1, -(-n // block_rows)), max(1, -(-n_anchors // CHUNK_ANCHORS))
    place = ["length", "chunk", "block"]

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows hashed to one of their own parts and copied for each part of the other side."""
        return (table.withColumn("length", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy(*place))

    def scanned(anchors: DataFrame, found, schema: str) -> DataFrame:
        candidates = dealt(points.select("id", "label", "vector"), "block", blocks, "chunk", chunks)
        return dealt(anchors, "chunk", chunks, "block", blocks).cogroup(candidates).applyInArrow(found, schema)

    # New columns, as Spark takes the same ones on both sides for ambiguous.
    anchors = points.filter("anchor").select(*[F.col(name).alias(name) for name in ("id", "label", "vector")])
    near = materialize(_ranked(scanned(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long"),
                               ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    found = scanned(anchors.join(windows, "id"), _negatives(negatives, least_percent, most_percent),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
