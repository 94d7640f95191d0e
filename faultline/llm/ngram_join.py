"""Exact Jaccard join of texts by their word n-grams, through a matrix of tokens and groups.

A text is the set of its distinct word n-grams, hashed to 64-bit tokens.  The join returns
classes of linked texts and never lists the pairs inside a class:

1. Equal sets become one.  A set with too many tokens of its own can't have a partner, and
   counting a share of all tokens proves that for most.  What is left is counted in full.
2. Any two similar sets share one of the few rarest tokens of each.  Under each such token the
   sets are compared with one hub, the set with the fewest tokens of its own, which gathers
   near copies around their origin at linear cost.
3. The classes so far are cut into groups of bounded size, and each group stores the union of
   its tokens.  A set from elsewhere opens a group only if the two share a rare token and the
   union holds enough of the set's tokens; then its members decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.membership import among
from faultline.operators.components import connected_components
from faultline.storage import materialize

WORDS = 4
PERCENT = 85
#: Tokens counted for all texts, as a multiple of those that a similar set may lack.
COUNTED = 1.7
GROUP_SETS = 256

_PIECE_BYTES = 1 << 18
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BASE = 0x9E3779B97F4A7C15
_ABSENT = np.uint64(0xD6E8FEB86659FD93)
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ x >> np.uint64(32)


class WordHasher:
    """Hashes the words of ASCII-lower-cased UTF-8 text, many bytes at a time."""

    def __init__(self) -> None:
        self._grow(_PIECE_BYTES)

    def _grow(self, n: int) -> None:
        self.powers = _powers(_BASE, n)
        self.inverses = _powers(pow(_BASE, -1, 1 << 64), n)

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of bytes other than ASCII white space."""
        starts, hashes, at = [], [], 0
        while at < len(data):
            end = at + _PIECE_BYTES
            while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
                end += 1
            piece = np.frombuffer(data[at:end].translate(_LOWER), np.uint8)
            if len(piece) > len(self.powers):
                self._grow(len(piece))
            gap = (piece == 32) | (piece - np.uint8(9) < 5)
            edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
            first, last = edges[::2], edges[1::2]
            # A prefix sum of byte * base ** place gives each word's polynomial; the inverse power shifts it to its start.
            sums = np.concatenate([[np.uint64(0)], np.cumsum((piece + np.uint64(1)) * self.powers[:len(piece)], dtype=np.uint64)])
            hashes.append(_mixed((sums[last] - sums[first]) * self.inverses[first]))
            starts.append(first + at)
            at = end
        return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.empty(0, np.int64), np.empty(0, np.uint64))


def token_sets(texts: list[bytes], hasher: WordHasher, n: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct tokens of each text: its ``n``-grams, or all its words if they are fewer."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    starts, words = hasher.words(b" ".join(texts))
    bounds = np.searchsorted(starts, ends).tolist()
    places = np.resize(_PLACES, n) * (2 * np.arange(n, dtype=np.uint64) + np.uint64(1))
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    grams = _mixed(sum(padded[k:k + len(words)] * places[k] for k in range(n)))
    for start, end in zip([0, *bounds], bounds):
        if end - start >= n:
            yield np.unique(grams[start:end - n + 1])
        elif end > start:
            short = np.append(words[start:end], np.full(n - (end - start), _ABSENT))
            yield _mixed((short * places).sum(keepdims=True))
        else:
            yield np.empty(0, np.uint64)


def hashed_sets(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS,
                share: float = 1.0) -> DataFrame:
    """``id``, ``n`` (tokens), ``digest`` of the set, and the ``share`` of its ``tokens`` with the lowest hashes.

    The share is that of all possible tokens, so it holds a token of every set or of none.
    """
    limit = np.uint64(min(int(share * 2 ** 64), 2 ** 64 - 1))
    kind = docs.schema[key].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False)) // (2 * _PIECE_BYTES)
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes)) + 1):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                sets = list(token_sets(rows.column("text").to_pylist(), hasher, words))
                digests = [hashlib.md5(tokens.tobytes(), usedforsecurity=False).digest() for tokens in sets]
                kept = [tokens[:np.searchsorted(tokens, limit, "right")] for tokens in sets] if share else []
                columns = [rows.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())]
                if share:
                    offsets = np.concatenate([[0], np.cumsum(list(map(len, kept)))])
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                            pa.array(np.concatenate(kept).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "digest", "tokens"][:len(columns)])
                rows = columns = None
            # The worker lives on for later tasks; its freed buffers would stay with it.
            batch = None
            pa.default_memory_pool().release_unused()

    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.col(key).alias("id"), content.alias("text"), F.octet_length(content).alias("size")).mapInArrow(
        hashed, f"id {kind}, n long, digest binary" + ", tokens array<long>" * bool(share))


def _spare(n: Column, percent: int) -> Column:
    """How many of ``n`` tokens may be missing from a similar set."""
    return n - F.ceil(n * percent / 100)


def _can_reach(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Are sets of these sizes similar if they share at most ``shared`` tokens?"""
    return shared * 100 >= (n_a + n_b - shared) * percent


def _similar(a: Column, b: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return _can_reach(F.size(F.array_intersect(a, b)), n_a, n_b, percent)


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a partner, with the tokens that occur elsewhere, rarest first."""
    each = sets.select("id", F.explode("tokens").alias("token"))
    common = each.groupBy("token").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    shared = each.join(common, "token").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("uses", "token")))["token"].alias("tokens"))
    return (shared.join(sets.select("id", "n"), "id").withColumn("own", F.col("n") - F.size("tokens"))
            .filter(F.col("own") <= _spare(F.col("n"), percent)).withColumn("held", F.size("tokens")))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``id``, ``other``) of similar sets."""
    a = sets.select("id", "tokens", "n")
    b = sets.select(F.col("id").alias("other"), F.col("tokens").alias("other_tokens"), F.col("n").alias("other_n"))
    return pairs.join(a, "id").join(b, "other").filter(
        _similar(F.col("tokens"), F.col("other_tokens"), F.col("n"), F.col("other_n"), percent)).select("id", "other")


def _classes(links: DataFrame, sets: DataFrame) -> DataFrame:
    """The smallest id of each linked set's class."""
    edges = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other")))
    edges = edges.select(F.col("id").alias("src"), F.col("other").alias("dst"))
    found = connected_components(edges, edges.select(F.col("src").alias("node")).distinct())
    return sets.select("id").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("label", "id").alias("class"))


def _undecided(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """Rare tokens that sets of several classes hold, with those sets."""
    placed = rare.join(classes, "id")
    several = placed.groupBy("token").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a != b")
    return placed.join(several.select("token"), "token")


def linked_sets(sets: DataFrame, percent: int = PERCENT, group_sets: int = GROUP_SETS) -> DataFrame:
    """``id`` and ``class`` (smallest linked id) of distinct sets (``id``, ``n``, ``tokens``) that may have links."""
    sets = materialize(_with_partners(sets, percent), "shared_tokens")
    rare = materialize(sets.select("id", "n", "own", "held", F.explode(F.slice(
        "tokens", F.lit(1), (_spare(F.col("n"), percent) - F.col("own") + 1).cast("int"))).alias("token")), "rare_tokens")
    hubs = rare.groupBy("token").agg(F.min(F.struct(F.col("own") / F.col("n"), "id", "n", "held")).alias("hub"))
    pairs = rare.join(hubs, "token").filter((F.col("id") != F.col("hub.id")) & _can_reach(
        F.least("held", "hub.held"), F.col("n"), F.col("hub.n"), percent)).select("id", F.col("hub.id").alias("other")).distinct()
    links = materialize(_verified(pairs, sets, percent), "hub_links")
    classes = materialize(_classes(links, sets), "hub_classes")

    # Every class is cut into groups; smaller classes ask, larger ones are opened.
    sizes = classes.groupBy("class").agg(F.count(F.lit(1)).alias("members"))
    classes = classes.join(sizes, "class").withColumn("group", F.pmod(
        F.xxhash64("id"), F.ceil(F.col("members") / group_sets)).cast("int"))
    open_ = materialize(_undecided(rare, classes), "undecided_tokens")
    group = ["class", "group"]
    groups = (open_.select("id", *group).distinct().join(sets.select("id", "n", "held", "tokens"), "id").groupBy(*group)
              .agg(F.collect_list(F.struct("id", "n", "held", "tokens")).alias("sets"))
              .withColumn("union", F.array_distinct(F.flatten("sets.tokens"))))
    matrix = open_.groupBy("token", *group, "members").agg(F.min("n").alias("least_n"), F.max("held").alias("most_held"))
    asking = open_.select("token", "id", "n", "held", F.struct("members", "class").alias("asks"))
    asked = (asking.join(matrix, "token").filter((F.col("asks") < F.struct("members", "class")) & _can_reach(
        F.least("held", "most_held"), F.col("n"), F.col("least_n"), percent))
        .groupBy("id", *group).agg(F.min("least_n").alias("least_n")).join(sets.select("id", "n", "held", "tokens"), "id"))
    bound = F.size(F.array_intersect("tokens", "union"))
    members = F.filter("sets", lambda s: _can_reach(F.least("held", s["held"]), F.col("n"), s["n"], percent)
                       & _similar(F.col("tokens"), s["tokens"], F.col("n"), s["n"], percent))
    found = (asked.join(groups, group)
             .filter(_can_reach(bound, F.col("n"), F.col("least_n"), percent)).select("id", F.explode(members["id"]).alias("other")))
    return _classes(materialize(links.unionByName(found), "set_links"), sets)


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS,
                  percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach, of every row.

    Two texts are linked when their sets' Jaccard similarity is at least ``percent`` in a
    hundred.  Words are parted by ASCII white space, A-Z count as a-z, and a text of fewer
    words than an n-gram is one token.  A text without words, null included, has no links and
    is its own component.  A key names one text, though its row may repeat; rows with a null
    key take no part and have a null component.
    """
    rows = materialize(hashed_sets(docs, text, key, words, share=0), "text_sets")
    short = F.xxhash64("digest")
    distinct = rows.filter("n > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n")).withColumn("set", short)
    seen = hashed_sets(docs, text, key, words, COUNTED * (1 - percent / 100)).select(
        short.alias("set"), F.explode("tokens").alias("token"))
    own = (seen.groupBy("token").agg(F.min("set").alias("set"), F.max("set").alias("last"))
           .filter("set = last").groupBy("set").agg(F.count(F.lit(1)).alias("own")))
    hopeful = materialize(distinct.join(own, "set", "left").filter(
        F.coalesce("own", F.lit(0)) <= _spare(F.col("n"), percent)).select(F.col("id").alias(key)), "hopeful_ids")
    sets = materialize(hashed_sets(among(docs.select(key, text), hopeful, key), text, key, words)
                       .dropDuplicates(["id"]), "hopeful_sets")
    linked = linked_sets(sets, percent).withColumnRenamed("class", "component_id")
    classes = distinct.join(linked, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(classes, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
