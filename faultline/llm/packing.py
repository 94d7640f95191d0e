"""Packing of token sequences into windows of fixed length by the sum-of-squares rule.

Each task packs the documents of its partition as they come.  A document is cut into
full windows and a rest, and the rest goes to the open fill level that keeps the sum of
squared counts of partly filled windows smallest; ``levels[h]`` counts the windows filled
to ``h``.  That keeps windows of every fill about, so later rests find a close fit.

Windows still open at the end (or when too many are open, as when all rests have one
awkward length) are closed by cutting documents: the emptiest are emptied into the
fullest until at most one is left partly filled.  No data is shuffled, and a task holds
the ids of its open windows only.
"""

from __future__ import annotations

import functools
import json
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.byte_units import encoding_of_ranks, units

WINDOW = 2048
MAX_OPEN = 4096
#: Words after which an encoder forgets those that haven't come again.
MAX_WORDS = 50_000
#: Rows, and ids in them, that a task gathers before it gives them out.
GIVEN_ROWS, GIVEN_IDS = 20_000, 1 << 19

#: A piece: row number of its document, first id, ids.
Piece = tuple[int, int, np.ndarray]


class WindowPacker:
    """Places rests of documents; ``emit`` receives every closed window's pieces."""

    def __init__(self, size: int, emit: Callable[[list[Piece]], None], max_open: int = MAX_OPEN):
        self.size, self.emit, self.max_open = size, emit, max_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.n_open = 0

    def place(self, piece: Piece) -> None:
        length = len(piece[2])
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (levels[h + length] - levels[h] + 1); a full window leaves the sum, and a
        # new one (h = 0) only enters it.
        after = self.levels[length:].copy()
        after[-1] = 0
        before = self.levels[:self.size - length + 1]
        change = 2 * (after - before) + 2
        change[-1] -= 1
        change[0] = 2 * after[0] + 1
        if length == self.size:
            change[0] = 0
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        # Of equal changes the fullest window wins, which leaves less to fill.
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self._take(level) if level else []
        window.append(piece)
        self._put(level + length, window)
        if self.n_open > self.max_open:
            self.close()

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        if level == self.size:
            self.emit(window)
        elif level:
            self.levels[level] += 1
            self.n_open += 1
            self.open[level].append(window)

    def close(self) -> None:
        """Fill the fullest open windows from the emptiest; one may stay partly filled."""
        windows = [(level, window) for level in range(1, self.size) for window in self.open[level]]
        self.open = [[] for _ in range(self.size + 1)]
        self.levels[:] = 0
        self.n_open = 0
        low = 0
        while windows[low:]:
            level, window = windows.pop()
            while level < self.size and windows[low:]:
                filled, source = windows[low]
                doc, start, ids = source.pop()
                taken = min(len(ids), self.size - level)
                window.append((doc, start + len(ids) - taken, ids[len(ids) - taken:]))
                if taken < len(ids):
                    source.append((doc, start, ids[:-taken]))
                level += taken
                windows[low] = (filled - taken, source)
                low += not source
            self.emit(window)


class _WordIds(dict):
    """Ids of a word with the space before it, encoded when first seen.

    When full it starts anew, and takes over the words of before that come again.
    """

    def __init__(self, encoding):
        self.encoding, self.before = encoding, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word) or array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(self) >= MAX_WORDS:
            self.before = dict(self)
            super().clear()
        self[word] = ids
        return ids

    def clear(self) -> None:
        super().clear()
        self.before = {}


class FastEncoder:
    """Ids as the tokenizers library gives them for a byte-level BPE file, without added tokens.

    Words repeat, so their ids are remembered.  Texts that hold one of the file's own
    special strings go to the library itself.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers.pre_tokenizers import ByteLevel

        self.file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("this tokenizer doesn't split like byte-level BPE")
        self.special = [token["content"] for token in spec["added_tokens"]]
        # The file spells bytes as printable characters; visible ones stand for themselves.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelt = dict(zip(map(chr, plain), plain))
        spelt |= {chr(256 + n): byte for n, byte in enumerate(b for b in range(256) if b not in plain)}
        if set(spelt) != set(ByteLevel.alphabet()):
            raise ValueError("this tokenizer has another byte alphabet")
        self.encoding = encoding_of_ranks({bytes(map(spelt.__getitem__, token)): rank for token, rank
                                           in spec["model"]["vocab"].items() if token not in self.special})
        self.words = _WordIds(self.encoding)

    @functools.cached_property
    def library(self):
        """The library's own tokenizer, which few texts need."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.file)

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        first, *rest = units(text)
        ids = np.array(self.encoding.encode_ordinary(first), "<u4").tobytes()
        return np.frombuffer(ids + b"".join(map(self.words.__getitem__, rest)), "<u4")


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> FastEncoder:
    return FastEncoder(tokenizer_file)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, text: str = "text", key: str = "doc_id",
         window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Pack every row's whole text into windows of ``window`` ids, one row for each piece.

    Returns ``key``, ``start`` (its document's ids before it), ``length``, ``ids_crc32``
    (of little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id``, ``offset`` in
    that sequence, and ``ids`` if asked for.  A document's ids end with ``end_id``, so a
    null or empty text is that one id.  Every id lies in exactly one piece; each task
    leaves at most one window partly filled.  Repeated rows are packed each.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        base = TaskContext.get().partitionId() << 33
        done: list[tuple] = []
        sequences = gathered = 0

        def emit(pieces: list[Piece]) -> None:
            nonlocal sequences, gathered
            offset = 0
            for (name, total), start, ids in pieces:
                done.append((name, start, len(ids), zlib.crc32(ids.tobytes()), total, base + sequences, offset,
                             *[ids] * with_ids))
                offset += len(ids)
            sequences += 1
            gathered += offset

        def flush(types: pa.DataType) -> pa.RecordBatch:
            nonlocal gathered
            columns = list(zip(*done))
            done.clear()
            gathered = 0
            kinds = [types, *[pa.int64()] * 6, *[pa.list_(pa.int32())] * with_ids]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        packer = WindowPacker(window, emit)
        types = None
        for batch in batches:
            types = batch.schema.field("key").type
            for name, content in zip(batch.column("key").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(content.as_py()), np.uint32(end_id))
                doc = (name, len(ids))
                whole = len(ids) - len(ids) % window
                for start in range(0, whole, window):
                    emit([(doc, start, ids[start:start + window])])
                if whole < len(ids):
                    packer.place((doc, whole, ids[whole:].copy()))
                if len(done) >= GIVEN_ROWS or gathered >= GIVEN_IDS:
                    yield flush(types)
        packer.close()
        if done:
            yield flush(types)
        # The worker lives on for later tasks; what this one remembered would stay with it.
        encoder.words.clear()
        batch = None
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(packed, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                   "sequence_id long, offset long" + ", ids array<int>" * with_ids)
