"""Language identification by string kernels.

Two texts are as alike as the share of character n-grams (1 to 4 letters) that both hold;
how often they hold them doesn't count.  The kernel of all texts is approximated from a few
landmark texts (Nystroem), and one ridge regression for each language separates it from
the rest.  The kernel is linear in the n-grams a text holds, so landmarks, approximation
and regressions fold into one weight matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAMS = (1, 2, 3, 4)
SLOTS = 1 << 15
#: Labelled texts of each language that a model learns from, and how many of them are landmarks.
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-2
UNKNOWN = "und"
#: Share of labelled texts that may score below the least score of a known language.
LOST_SHARE = 0.005
#: Scores are first counted in this many bins, which bounds what is ranked one by one.
SCORE_BINS = 1 << 16

_PIECE_CHARS = 1 << 17
_BATCH = 64


def mark_grams(text: str, held: np.ndarray) -> None:
    """Set ``held`` at the slot of every n-gram of the text.

    Case is folded, and anything in ASCII but letters counts as one kind of gap.
    """
    for start in range(0, max(len(text), 1), _PIECE_CHARS):
        piece = text[max(0, start - GRAMS[-1] + 1):start + _PIECE_CHARS].lower()
        chars = np.frombuffer(piece.encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
        chars[(chars < 128) & ((chars < 97) | (chars > 122))] = 32
        grams = np.zeros(len(chars), np.uint32)
        for n in GRAMS:
            if len(chars) < n:
                break
            grams = grams[:len(chars) - n + 1] * np.uint32(1_000_003) + chars[n - 1:] + np.uint32(n)
            held[(grams * np.uint32(2_654_435_761)) >> np.uint32(17)] = 1


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """One row for each text, one column for each language; about 1 for a match, 0 for none."""
        held = np.zeros((len(texts), SLOTS), np.float32)
        for row, text in zip(held, texts):
            mark_grams(text, row)
        return held @ self.weights / np.sqrt(np.maximum(held.sum(1, keepdims=True), 1)) + self.offset


def _unit_rows(slots: list[np.ndarray]) -> np.ndarray:
    """Texts given by the slots of their n-grams, as rows of length one."""
    held = np.zeros((len(slots), SLOTS), np.float32)
    for row, got in zip(held, slots):
        row[got] = 1 / np.sqrt(max(len(got), 1))
    return held


def fit_kernel(slots: list[np.ndarray], labels: list[str], landmarks: list[int]) -> Model:
    """Ridge regressions over the Nystroem features of texts given by the slots of their n-grams."""
    languages = sorted(set(labels))
    anchors = _unit_rows([slots[i] for i in landmarks])
    values, vectors = np.linalg.eigh((anchors @ anchors.T).astype(float))
    kept = values > values[-1] * 1e-6
    to_features = anchors.T @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    features = np.concatenate([_unit_rows(slots[i:i + _BATCH]) @ to_features for i in range(0, len(slots), _BATCH)]).astype(float)
    target = np.array([[label == language for language in languages] for label in labels], float)
    mean, offset = features.mean(0), target.mean(0)
    centred = features - mean
    ridge = np.linalg.solve(centred.T @ centred + RIDGE * len(labels) * np.eye(centred.shape[1]), centred.T @ (target - offset))
    return Model(languages, (to_features @ ridge).astype(np.float32), (offset - mean @ ridge).astype(np.float32))


def train(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
          per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS_PER_LANGUAGE) -> Model:
    """Learn from at most ``per_language`` texts of every label, chosen by a hash of their key.

    Rows without a label or a letter are left out.
    """
    labelled = docs.filter(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    # Each label has a regression of its own, so there are few; rows with high hashes need not be compared.
    counts = dict(labelled.groupBy(label).agg(F.count(F.lit(1))).collect())
    least = F.element_at(F.create_map(*[F.lit(x) for name, n in counts.items() for x in (
        name, int(2 ** 64 * min(1.0, (2 * per_language + 100) / n)) - 2 ** 63 - 1)]), F.col(label)) if counts else F.lit(0)
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    chosen = (labelled.select(key, label).filter(F.xxhash64(key) <= least).withColumn("__n", F.row_number().over(order))
              .filter(F.col("__n") <= per_language).select(key).distinct())

    def held_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for content in batch.column("text"):
                held = np.zeros(SLOTS, np.uint8)
                mark_grams(content.as_py(), held)
                slots.append(np.flatnonzero(held).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(slots, pa.list_(pa.int32()))], names=["label", "slots"])

    # The chosen keys are at most ``per_language`` for each label, so every task can hold them.
    sample = (labelled.join(F.broadcast(chosen), key).select(F.col(text).alias("text"), F.col(label).alias("label"))
              .mapInArrow(held_slots, "label string, slots array<int>").collect())
    if not sample:
        return Model([UNKNOWN], np.zeros((SLOTS, 1), np.float32), np.ones(1, np.float32))
    sample.sort(key=lambda row: (row["label"], row["slots"]))
    labels = [row["label"] for row in sample]
    places = {label: [i for i, other in enumerate(labels) if other == label] for label in set(labels)}
    picked = [i for own in places.values() for i in own[::max(1, len(own) // landmarks)]]
    return fit_kernel([np.array(row["slots"]) for row in sample], labels, sorted(picked))


def language(text: Column, model: Model) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of every row's whole text.

    A null text or one without a letter is ``und`` with score 0.
    """
    def scored(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for start in range(0, len(texts), _BATCH):
            part = [x or "" for x in texts.slice(start, _BATCH).to_pylist()]
            result = model.score(part)
            for content, column, row in zip(part, result.argmax(1), result):
                known = any(map(str.isalpha, content))
                languages.append(model.languages[column] if known else UNKNOWN)
                scores.append(float(min(1.0, max(0.0, row[column]))) if known else 0.0)
        # The worker lives on for later tasks; the freed buffers of earlier batches would stay with it.
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(scored, "lang_pred string, score double")(text)


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with the ``lang_pred`` and ``score`` of their texts, in place of columns of these names."""
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn("__language", language(F.col(text), model)).select(*kept, "__language.*")


def least_score(rated: DataFrame, found: str = "__language", label: str = "lang") -> float:
    """The score that all labelled texts but ``LOST_SHARE`` reach.

    ``found`` is the column that :func:`language` gave; texts without a letter don't count.
    Texts in other languages and noise score lower than nearly all texts in a known one.
    """
    scores = rated.filter(F.col(label).isNotNull() & (F.col(found)["lang_pred"] != UNKNOWN)).select(F.col(found)["score"].alias("score"))
    bin_of = F.floor(F.col("score") * SCORE_BINS).cast("int")
    counts = sorted(map(tuple, scores.groupBy(bin_of.alias("bin")).count().collect()))
    left = max(1, math.ceil(LOST_SHARE * sum(n for _, n in counts)))
    for place, n in counts:
        if left <= n:
            for score, same in sorted(map(tuple, scores.filter(bin_of == place).groupBy("score").count().collect())):
                left -= same
                if left <= 0:
                    return score
        left -= n
    return 0.0
