"""Phrases whose words occur together far more often than apart.

Every task counts its phrases in a burst trie of word ids (after Askitis and Sinha's
HAT-trie): the few upper levels lead to hash tables, each for the phrases of a range of
first words, and a table that grows too large bursts into one for each next word.  When the
trie is full, whole subtrees leave it as sorted runs, the largest first.  Spark parts the runs
by phrase, not by first word, as one word may start a large share of all phrases, and adds up
the counts of a phrase.

Words and pairs are counted first, then triples of frequent pairs: no other triple can be
frequent.  Tasks know the frequent pairs by a bitmap of bounded size, which lets some others
through, and those triples are counted like any.  Scores come from joins of frequent phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.storage import materialize

MAX_WORDS = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one accounts for this percentage of its occurrences.
ABSORBED_PERCENT = 50
TOP = 2000
UNKNOWN = "und"

#: Phrases that a task holds before subtrees leave, and those of one hash table before it bursts.
HELD_PHRASES = 1_000_000
BURST = 50_000

_ID_BITS = 21
#: The trie's levels: 64 first words together, each first word, each second word.
_LEVELS = (2 * _ID_BITS + 6, 2 * _ID_BITS, _ID_BITS)
_CHUNK_BYTES = 1 << 21
_OUT_ROWS = 50_000
#: Parts of a language's phrases that are ranked apart before their best ones meet.
_HEATS = 256
#: Bits for each frequent phrase in the bitmap of frequent parts, and its greatest size (128 MB).
_FILTER_SHARE, _FILTER_BITS = 16, 1 << 30
_MAP_BITS = 32_768
_FACTOR, _MODULUS = 1_000_003, 1 << 31
_GAP = b"\xff"  # Never part of UTF-8 text.
_PLAIN = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else 32 if b == 9 else b for b in range(256))


class Subtree:
    """Counts of phrases (packed word ids) below one node: a hash table until it bursts, then children."""

    __slots__ = ("counts", "children", "level")

    def __init__(self, level: int) -> None:
        self.counts, self.children, self.level = {}, None, level

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted distinct phrases."""
        if self.children is None:
            held = self.counts
            for phrase, n in zip(phrases.tolist(), counts.tolist()):
                held[phrase] = held.get(phrase, 0) + n
            if len(held) > BURST and self.level < len(_LEVELS):
                self.counts, self.children = {}, {}
                self.add(*_sorted(held))
        else:
            nodes = phrases >> _LEVELS[self.level]
            starts = np.flatnonzero(np.diff(nodes, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(nodes)]):
                node = int(nodes[start])
                if node not in self.children:
                    self.children[node] = Subtree(self.level + 1)
                self.children[node].add(phrases[start:end], counts[start:end])

    def __len__(self) -> int:
        return len(self.counts) if self.children is None else sum(map(len, self.children.values()))

    def tables(self) -> Iterator[dict[int, int]]:
        if self.children is None:
            yield self.counts
        else:
            for child in self.children.values():
                yield from child.tables()


def _sorted(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    phrases = np.fromiter(counts.keys(), np.int64, len(counts))
    order = np.argsort(phrases)
    return phrases[order], np.fromiter(counts.values(), np.int64, len(counts))[order]


class Vocabulary(dict):
    """Numbers words from 1 as they come and keeps their hashes; 0 is the gap between pieces."""

    def __init__(self) -> None:
        self[_GAP] = 0
        self.hashes, self.names, self.new = np.zeros(1, np.int64), pa.array([None], pa.string()), []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(zlib.crc32, self.new), np.int64, len(self.new))])
        self.names = pa.concat_arrays([self.names, pa.array(self.new, pa.binary()).cast(pa.string())])
        self.new = []
        return found


class PhraseCounter:
    """Counts the phrases of one task that have one of the ``sizes``, in bounded memory, by language.

    ``frequent`` is a bitmap of hashes (see :func:`phrase_hash`) that those of a phrase's two
    parts of one word less must be in; without it every phrase counts.
    """

    def __init__(self, sizes: tuple[int, ...], frequent: np.ndarray | None = None, held: int = HELD_PHRASES, max_ids: int = 1 << _ID_BITS) -> None:
        self.sizes, self.frequent, self.held, self.max_ids = sizes, frequent, held, max_ids
        self.words, self.tries = Vocabulary(), {}

    def _hopeful(self, language: str, words: list[np.ndarray]) -> np.ndarray:
        """Whether the bitmap has the hash of these phrases."""
        value = np.full(len(words[0]), zlib.crc32(language.encode()) % _MODULUS)
        for ids in words:
            value = (value * _FACTOR + self.words.hashes[ids]) % _MODULUS
        value %= len(self.frequent) * 8
        return self.frequent[value >> 3] >> (value & 7) & 1 == 1

    def _packed(self, language: str, ids: np.ndarray, size: int) -> np.ndarray:
        """The phrases of ``size`` words that end at the third word or later."""
        places = [ids[2 - back:len(ids) - back] for back in reversed(range(size))]
        whole = np.logical_and.reduce([place > 0 for place in places])
        places = [place[whole] for place in places]
        if self.frequent is not None:
            hopeful = self._hopeful(language, places[1:]) & self._hopeful(language, places[:-1])
            places = [place[hopeful] for place in places]
        return sum(place << _ID_BITS * (MAX_WORDS - 1 - n) for n, place in enumerate(places))

    def count(self, language: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """Add the phrases of ``texts``; yields the runs that leave meanwhile, and the number of words."""
        data, at, before, total = _GAP.join(text.encode() for text in texts).translate(_PLAIN), 0, np.zeros(2, np.int64), 0
        while at < len(data):
            # A chunk ends with a word, and the next one knows its last two.
            end = data.find(b" ", at + _CHUNK_BYTES)
            end = len(data) if end < 0 else end
            words = data[at:end].replace(_GAP, b" \xff ").split()
            at = end
            if len(self.words) + len(words) > self.max_ids and len(self.words) > 1:
                yield from self.spill(0)
                carried = [word for number in before for word, known in self.words.items() if known == number]
                self.words = Vocabulary()
                before = self.words.numbers(carried)
            ids = np.concatenate([before, self.words.numbers(words)])
            before = ids[-2:]
            total += int(np.count_nonzero(ids[2:]))
            packed = np.concatenate([self._packed(language, ids, size) for size in self.sizes])
            self.tries.setdefault(language, self._trie()).add(*np.unique(packed, return_counts=True))
            if sum(map(len, self.tries.values())) > self.held:
                yield from self.spill(self.held // 2)
        yield pa.record_batch([pa.array([language]), pa.array([None], pa.string()), pa.array([total], pa.int64())], ["lang", "phrase", "n"])

    @staticmethod
    def _trie() -> Subtree:
        root = Subtree(0)
        root.children = {}
        return root

    def spill(self, kept: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs of whole subtrees, the largest first, until ``kept`` phrases are left."""
        trees = sorted(((len(tree), language, node) for language, trie in self.tries.items() for node, tree in trie.children.items()),
                       reverse=True)
        left, run = sum(size for size, _, _ in trees), {}
        for size, language, node in trees:
            if left <= kept:
                break
            left -= size
            for table in self.tries[language].children.pop(node).tables():
                run.setdefault(language, {}).update(table)
            if len(run[language]) >= _OUT_ROWS:
                yield self._rows(language, run.pop(language))
        for language, counts in run.items():
            yield self._rows(language, counts)

    def _rows(self, language: str, counts: dict[int, int]) -> pa.RecordBatch:
        phrases, n = _sorted(counts)
        mask = (1 << _ID_BITS) - 1
        words = [self.words.names.take(pa.array(phrases >> shift & mask)) for shift in (2 * _ID_BITS, _ID_BITS, 0)]
        text = pc.binary_join_element_wise(*words, " ", null_handling="skip")
        return pa.record_batch([pa.array([language] * len(n), pa.string()), text, pa.array(n)], ["lang", "phrase", "n"])


def phrase_hash(language: Column, words: Column) -> Column:
    """The number by which tasks look up a phrase of frequent words."""
    def code(value: Column) -> Column:
        return F.crc32(value.cast("binary"))

    return F.aggregate(words, code(language) % _MODULUS, lambda value, word: (value * _FACTOR + code(word)) % _MODULUS)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """The hashes of ``phrases`` as bits, ``_FILTER_BITS`` at most."""
    n = phrases.count()
    bits = min(_FILTER_BITS, max(_MAP_BITS, 1 << (n * _FILTER_SHARE).bit_length()))
    place = phrase_hash(F.col("lang"), F.split("phrase", " ")) % bits
    maps = phrases.select(place.alias("place")).groupBy(F.floor(F.col("place") / _MAP_BITS).alias("map")).agg(
        F.bitmap_construct_agg(F.col("place") % _MAP_BITS).alias("bits"))
    held = np.zeros((bits // _MAP_BITS, _MAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        held[row["map"]] = np.frombuffer(row["bits"], np.uint8)
    return held.reshape(-1)


def phrase_counts(docs: DataFrame, sizes: tuple[int, ...], text: str = "text", language: str = "lang", frequent: np.ndarray | None = None,
                  held: int = HELD_PHRASES) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases with one of the ``sizes``; the null phrase counts all words.

    A-Z count as a-z.  Phrases don't cross ``.,;:!?`` or line ends; words are parted by spaces and tabs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(sizes, shared.value, held)
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            for number, name in enumerate(languages.dictionary.to_pylist()):
                own = batch.column("text").filter(pc.equal(languages.indices, number))
                yield from counter.count(name, own.to_pylist())
        yield from counter.spill(0)

    rows = docs.select(F.coalesce(F.col(language), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    runs = rows.mapInArrow(counted, "lang string, phrase string, n long")
    # Tasks have added up their own phrases, so the runs are dealt out as they are.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(parts, "lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(15,0)")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least_count: int = LEAST_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two or three words, by how much oftener they occur than their parts suggest.

    A phrase cut after its first words has ``a`` occurrences, its parts ``l`` and ``r``, and
    scores 1,000,000 * a * a / (l * r), rounded down, at its lowest-scoring cut.  Phrases of
    fewer than ``least_count`` occurrences are left out, and so are those that mostly occur
    inside one longer phrase.  ``n`` is the number of all words of the language; a null language
    is ``und``, and a null or empty text has no words.  Every row counts, also a repeated one.
    """
    def often(counts: DataFrame) -> DataFrame:
        return materialize(counts.filter((F.col("n") >= least_count) | F.col("phrase").isNull()), "phrase_counts")

    short = often(phrase_counts(docs, (1, 2), text, language))
    pairs = bitmap(short.filter(F.contains("phrase", F.lit(" "))))
    totals = short.filter("phrase is null").select("lang", "n")
    frequent = short.unionByName(often(phrase_counts(docs, (3,), text, language, pairs))).filter("phrase is not null")
    words = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).filter(F.size("words") > 1)

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, size).alias("tail"))
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.call_function("div", _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), _exact("l") * _exact("r"))
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: part(start, n))))
    longer = (phrases.filter(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    def best(rows: DataFrame, *by: Column | str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    return (best(best(free, "lang", F.pmod(F.xxhash64("phrase"), F.lit(_HEATS))), "lang").join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
