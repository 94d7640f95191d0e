"""Patterns that are nearly the same: families that differ in single words, and known errors like a new one.

Texts that differ in one word agree in all others, so a key over the others brings
them together without comparing pairs.  A key combines two 64-bit hashes of every word, and
leaving a word out takes its hashes away again: a text of n words gives n keys in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.timeutil import utc_date
from faultline.operators.components import connected_components
from faultline.operators.partitioning import spread_by
from faultline.operators.registry import STORED_CHARS
from faultline.storage import materialize

VARIES = "<*>"
#: Shorter patterns say too little to be one error when a word differs.
FAMILY_WORDS = 7
#: Least similarity of a lookalike, in percent.
ALIKE_PERCENT = 85
#: A word is common if more patterns than this have it.
COMMON_USES = 200


def _xor(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))


def _without_each(rows: DataFrame, hashes: Column, *keep: str) -> DataFrame:
    """One row for each element of ``hashes``: its ``place`` and two hashes, ``a`` and ``b``, that stand for all others."""
    # Summed before the elements are parted, so once for each text.
    sums = rows.select(*keep, hashes.alias("hashes"), _xor(hashes).alias("a"), _xor(F.transform(hashes, lambda h: F.xxhash64(h))).alias("b"))
    return sums.select(*keep, "a", "b", F.posexplode("hashes").alias("place", "h")).select(
        *keep, "place", F.col("a").bitwiseXOR(F.col("h")).alias("a"), F.col("b").bitwiseXOR(F.xxhash64("h")).alias("b"))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every row (``a``, ``b``, ``id``, ``place``), sorted so, to the first of its key (``a``, ``b``).

    The first rows of the first and the last key come out with their key, as other tasks may hold more of these.
    """
    kinds = {"id": pa.int64(), "least": pa.int64(), "place": pa.int32(), "a": pa.int64(), "b": pa.int64()}

    def rows(*columns: np.ndarray | list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))

    last = None
    for batch in batches:
        if not len(batch):
            continue
        a, b, ids, places = (column.to_numpy() for column in batch.columns)
        starts = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        least = ids[np.maximum.accumulate(np.where(starts, np.arange(len(ids)), 0))]
        if last is None:
            yield rows(ids[:1], ids[:1], places[:1], a[:1], b[:1])
        elif last[3:] == (a[0], b[0]):
            least[:np.argmax(np.append(starts[1:], True)) + 1] = last[0]
            starts[0] = False
        more = ~starts
        yield rows(ids[more], least[more], places[more], *[[None] * more.sum()] * 2)
        last = least[-1], least[-1], places[-1], a[-1], b[-1]
    if last is not None:
        yield rows(*[[value] for value in last])


def single_word_links(patterns: DataFrame) -> DataFrame:
    """Links (``id``, ``least``, ``place``) that connect patterns (``id``, ``sanitized``) differing only in the word at ``place``.

    Patterns that agree in all other words are linked to the one with the least id.  A third of all
    patterns may agree so; sorting by key and id spreads them over many tasks and moves every key once.
    """
    words = F.split("sanitized", " ")
    # A word's hash holds its place, so texts of other lengths or with other gaps have other keys.
    keys = _without_each(patterns.filter(F.size(words) >= FAMILY_WORDS), F.transform(words, lambda w, i: F.xxhash64(i, w)), "id")
    order = ["a", "b", "id"]
    found = materialize(keys.select(*order, "place").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _linked, "id long, least long, place int, a long, b long"), "pattern_links")
    ends = found.filter(F.col("a").isNotNull()).select("a", "b", "id", "place")
    across = ends.join(ends.groupBy("a", "b").agg(F.min("id").alias("least")), ["a", "b"]).filter(F.col("id") != F.col("least"))
    return found.filter(F.col("a").isNull()).select("id", "least", "place").unionByName(across.select("id", "least", "place").distinct())


def pattern_families(patterns: DataFrame) -> DataFrame:
    """Patterns linked by single differing words, as one template per family.

    ``patterns`` holds distinct ``fingerprint``, ``sanitized`` and ``events``.  Patterns of
    equally many words, ``FAMILY_WORDS`` or more, are linked if one word differs, and a
    family is all that links connect.  Every place where members differ shows ``VARIES``.
    Links are found between short ids, so texts and fingerprints move only for the result.
    """
    patterns = materialize(patterns.withColumn("id", F.monotonically_increasing_id()), "patterns")
    links = single_word_links(patterns)
    edges = links.select(F.col("id").alias("src"), F.col("least").alias("dst")).distinct()
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = connected_components(edges, edges.select(F.col("src").alias("node")).distinct()).select(
        F.col("node").alias("id"), F.col("label").alias("family"))
    places = (links.select("id", "place").distinct().join(labels, "id").select("family", "place").distinct()
              .groupBy("family").agg(F.collect_list("place").alias("places")))
    families = (patterns.select("id", "fingerprint", "events").join(labels, "id", "left")
                .groupBy(F.coalesce("family", "id").alias("family"))
                .agg(F.min("fingerprint").alias("fingerprint"), F.count(F.lit(1)).alias("patterns"), F.sum("events").alias("events"))
                .join(places, "family", "left"))
    template = F.array_join(F.transform(F.split("sanitized", " "), lambda w, i: F.when(
        F.array_contains("places", i), VARIES).otherwise(w)), " ")
    return (patterns.select("fingerprint", "sanitized").join(families, "fingerprint")
            .select("fingerprint", template.alias("template"), "patterns", "events"))


def _word_sets(texts: DataFrame) -> DataFrame:
    """Each text's distinct words as 64-bit hashes: ``rare`` and ``common`` ones, ``n`` in all; texts without words are left out."""
    words = F.filter(F.split(F.substring("text", 1, STORED_CHARS), " "), lambda w: w != "")
    texts = materialize(texts.select("fingerprint", "since", F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))).alias("words")),
                        "pattern_words")
    frequent = (texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
                .filter(F.col("uses") > COMMON_USES).select("word", F.lit(True).alias("often")))
    # Rows stay where their fingerprint put them, so the single words need no shuffle.
    each = spread_by(texts, "fingerprint").select("fingerprint", "since", F.explode("words").alias("word"))
    often = F.coalesce("often", F.lit(False))
    return (each.join(F.broadcast(frequent), "word", "left").groupBy("fingerprint", "since")
            .agg(F.array_sort(F.collect_list(F.when(~often, F.col("word")))).alias("rare"),
                 F.array_sort(F.collect_list(F.when(often, F.col("word")))).alias("common"))
            .withColumn("n", F.size("rare") + F.size("common")))


def _telling(words: str) -> Column:
    """The first of a set's sorted ``words``: sets that are alike and share any of them share one of these."""
    fewest = F.ceil(F.col("n") * ALIKE_PERCENT / (200 - ALIKE_PERCENT) - 1e-9).cast("int")
    spare = F.col("n") if words == "rare" else F.size(words)
    return F.slice(words, F.lit(1), F.greatest(spare - fewest + 1, F.lit(0)))


def _alike(shared: Column, n: Column, other_n: Column) -> Column:
    """Similarity of two sets, or null below ``ALIKE_PERCENT``."""
    return F.when(200 * shared >= ALIKE_PERCENT * (n + other_n), 2 * shared / (n + other_n))


def _by_rare_words(sets: DataFrame) -> DataFrame:
    """Earlier patterns that share a rare word with a new one."""
    each = sets.select("fingerprint", "since", "rare", "common", "n", F.explode(_telling("rare")).alias("word"))
    other = each.select("word", *[F.col(c).alias(f"k_{c}") for c in ("fingerprint", "since", "rare", "common", "n")])
    shared = F.size(F.array_intersect("rare", "k_rare")) + F.size(F.array_intersect("common", "k_common"))
    return (each.filter(F.col("since").isNotNull()).join(other, "word")
            .filter(F.col("k_since").isNull() | (F.col("k_since") < F.col("since")))
            .select("fingerprint", _alike(shared, F.col("n"), F.col("k_n")).alias("similarity"), F.col("k_fingerprint").alias("similar_to"))
            .filter(F.col("similarity").isNotNull()))


def _new_lows(rows: DataFrame, value: str, *by: str) -> DataFrame:
    """The rows whose ``value`` is less than all earlier ones of their group."""
    before = Window.partitionBy(*by).orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("low", F.min(value).over(before)).filter(F.col("low").isNull() | (F.col(value) < F.col("low"))).drop("low")


def _by_common_words(sets: DataFrame) -> DataFrame:
    """For each new pattern the best earlier one, counting shared common words only."""
    kind, new = ["common", "n"], sets.filter(F.col("since").isNotNull())
    # Of a kind only the patterns matter that had the least fingerprint when they came, a few of each day.
    lows = _new_lows(new.select(*kind, "since", "fingerprint", utc_date("since.event_time").alias("day")), "fingerprint", *kind, "day")
    known = sets.filter(F.col("since").isNull()).groupBy(*kind).agg(F.min("fingerprint").alias("fingerprint"))
    lows = materialize(_new_lows(lows.drop("day").unionByName(known, allowMissingColumns=True), "fingerprint", *kind), "least_patterns")

    kinds = lows.select(*kind).distinct().withColumn("word", F.explode(_telling("common")))
    other = kinds.select("word", F.col("common").alias("k_common"), F.col("n").alias("k_n"))
    alike = _alike(F.size(F.array_intersect("common", "k_common")), F.col("n"), F.col("k_n"))
    pairs = kinds.join(other, "word").withColumn("similarity", alike).filter(F.col("similarity").isNotNull()).drop("word").distinct()
    found = (pairs.join(lows.select(F.col("common").alias("k_common"), F.col("n").alias("k_n"), "since", "fingerprint"), ["k_common", "k_n"])
             .select(*kind, "since", F.struct((-F.col("similarity")).alias("s"), F.col("fingerprint").alias("similar_to")).alias("best")))
    # Written first, so that its size is known and a small one is copied to where the patterns are.
    bests = materialize(_new_lows(found, "best", *kind).groupBy(*kind).agg(F.collect_list(F.struct("since", "best")).alias("bests")),
                        "best_patterns")
    earlier = F.filter("bests", lambda b: b["since"].isNull() | (b["since"] < F.col("since")))
    return (new.join(bests, kind).select("fingerprint", F.array_min(F.transform(earlier, lambda b: b["best"])).alias("best"))
            .filter(F.col("best").isNotNull()).select("fingerprint", (-F.col("best.s")).alias("similarity"), "best.similar_to"))


def most_similar_known(new: DataFrame, known: DataFrame) -> DataFrame:
    """For each new pattern, the most similar one known before it, from ``ALIKE_PERCENT`` on.

    Similarity is twice the shared distinct words over the sum of both word counts, in the
    first ``STORED_CHARS`` characters.  ``known`` (``fingerprint``, ``text``) precedes all of
    ``new``, which adds ``since`` (``event_time``, ``event_id``).  Ties go to the least
    fingerprint; without a lookalike both results are null.

    Patterns that share a rare word are compared one by one, which are few.  For all others
    only common words count, and very many patterns have the same ones, so those are compared
    once for each kind: the common words and the number of all words.  That rates a pattern
    too low if it shares rare words as well, but then the first way has found it.
    """
    new = materialize(new, "new_patterns")
    sets = materialize(_word_sets(known.withColumn("since", F.lit(None).cast(new.schema["since"].dataType)).unionByName(
        new.select("fingerprint", "text", "since"))), "word_sets")
    best = (_by_rare_words(sets).unionByName(_by_common_words(sets)).groupBy("fingerprint")
            .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "similar_to")).alias("best")))
    return new.select("fingerprint").join(best, "fingerprint", "left").select(
        "fingerprint", "best.similar_to", (-F.col("best.s")).alias("similarity"))
