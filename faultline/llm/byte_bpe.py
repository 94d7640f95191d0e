"""Byte-level BPE encoding that encodes each distinct word of the corpus once.

1. Blocks of documents are cut into words with their positions.  A block keeps its
   distinct words once and its documents as positions in that word list.
2. The distinct words of all blocks are shuffled by word.  Equal words meet in one task,
   which encodes the word once and answers every block that asked.
3. The answers join their blocks, and every document is put together by position.

What crosses the network is a block's distinct words, not the corpus, and a word that is
everywhere costs one entry a block.  Blocks have a bounded size, whatever the text.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.byte_units import SPLIT_PATTERN, encoding_of_ranks, parse_ranks, units

#: Characters of a block; a longer document is a block of its own.
BLOCK_CHARS = 24_000_000
MAX_WORDS = 1_000_000


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with their low bytes first, then all second bytes, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(blob: bytes, n: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(blob, n * width, codec="zstd", asbytes=True) if n else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


@functools.lru_cache(maxsize=2)
def _encoding(rank_file: str, pattern: str):
    with open(rank_file, "rb") as file:
        return encoding_of_ranks(parse_ranks(file.read()), pattern)


@functools.lru_cache(maxsize=2)
def _token_bytes(rank_file: str) -> dict[int, bytes]:
    with open(rank_file, "rb") as file:
        return {rank: token for token, rank in parse_ranks(file.read()).items()}


def _block(number: int, keys: list, found: list[np.ndarray], words: list[str], buckets: int,
           key_type: pa.DataType) -> pa.RecordBatch:
    """One block: its documents as word ranks by frequency, its distinct words by bucket.

    Small numbers for common words make the documents compress well; ``places`` leads from
    a rank to the word's place in bucket order.
    """
    bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int32, len(words))
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words), dtype=np.int32)
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    asked = []
    for start, end in itertools.pairwise([*cuts.tolist(), len(words)]):
        coded = [words[i].encode() for i in order[start:end]]
        asked.append({"bucket": int(bucket[order[start]]), "words": end - start,
                      "spelt": _pack(np.frombuffer(b"".join(coded), np.uint8)),
                      "bytes": sum(map(len, coded)), "sizes": _pack(np.fromiter(map(len, coded), np.int32, len(coded)))})
    said = np.concatenate(found)
    common = np.argsort(-np.bincount(said, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int32)
    rank[common] = np.arange(len(words), dtype=np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([number]), pa.array([keys], pa.list_(key_type)), pa.array([[len(at) for at in found]], pa.list_(pa.int32())),
        pa.array([_pack(rank[said])], pa.binary()), pa.array([_pack(place[common])], pa.binary()),
        pa.array([asked], _ASKED)], names=["block", "keys", "lengths", "ranks", "places", "asked"])


_ASKED = pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.int32()), ("spelt", pa.binary()),
                             ("bytes", pa.int64()), ("sizes", pa.binary())]))


def encode(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id",
           pattern: str = SPLIT_PATTERN, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``key`` and ``ids`` (token ids in order) of every row's whole text.

    Ids equal those of the tiktoken library for the file's ranks, each match of the
    split pattern encoded apart and no special tokens.  A null text counts as empty and
    has no ids.  Repeated keys keep a row each; other columns play no part.
    """
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    kind = docs.schema[key].dataType.simpleString()

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << 32)
        keys: list = []
        found: list[np.ndarray] = []
        index: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        chars, key_type = 0, None
        for batch in batches:
            key_type = batch.schema.field("key").type
            for k, t in zip(batch.column("key"), batch.column("text")):
                text = t.as_py()
                if keys and chars + len(text) > block_chars:
                    yield _block(next(numbers), keys, found, list(index), buckets, key_type)
                    keys, found, chars, index = [], [], 0, defaultdict(itertools.count().__next__)
                first, *rest = units(text)
                keys.append(k.as_py())
                found.append(np.fromiter(map(index.__getitem__, itertools.chain((first,), (f" {w}" for w in rest))),
                                         np.int32, len(rest) + 1))
                chars += len(text)
        if keys:
            yield _block(next(numbers), keys, found, list(index), buckets, key_type)

    def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("asked")
            numbers = np.repeat(batch.column("block").to_numpy(), asked.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *asked.flatten().flatten()],
                                             names=["block", "bucket", "words", "spelt", "bytes", "sizes"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file, pattern)
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(_unpack(row["sizes"], row["words"], "int32")).tolist()
                spelt = _unpack(row["spelt"], row["bytes"], "uint8").tobytes()
                ids, start = [], 0
                for end in ends:
                    word = spelt[start:end]
                    start = end
                    got = known.get(word)
                    if got is None:
                        if len(known) >= MAX_WORDS:
                            known.clear()
                        got = known[word] = array("i", encoding.encode_ordinary(word.decode())).tobytes()
                    ids.append(got)
                joined = np.frombuffer(b"".join(ids), np.int32)
                sizes = np.fromiter(map(len, ids), np.int32, len(ids)) >> 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((row["block"], pa.int64()), (row["bucket"], pa.int32()),
                                                   (len(ids), pa.int32()), (len(joined), pa.int64()),
                                                   (_pack(sizes), pa.binary()), (_pack(joined), pa.binary()))],
                    names=["block", "bucket", "words", "tokens", "sizes", "ids"])

    def put_together(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket").to_pylist()
        sizes = np.concatenate([_unpack(a["sizes"], a["words"], "int32") for a in answers])
        ids = np.concatenate([_unpack(a["ids"], a["tokens"], "int32") for a in answers])
        row = block.drop_columns(["asked"]).to_pylist()[0]
        lengths = np.array(row["lengths"])
        words = _unpack(row["places"], len(sizes), "int32")[_unpack(row["ranks"], int(lengths.sum()), "int32")]
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        tokens = sizes[words]
        ends = np.cumsum(tokens, dtype=np.int32)
        # Token j of a document is token (j - its word's first j) of its word's own ids.
        source = np.repeat(starts[words] - (ends - tokens), tokens)
        source += np.arange(ends[-1], dtype=np.int32)
        flat = ids[source]
        offsets = np.concatenate([[0], ends[np.cumsum(lengths) - 1]])
        values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
        return pa.table([pa.array(row["keys"], block.schema.field("keys").type.value_type), values], names=[key, "ids"])

    # Both uses below take whole rows of the same exchange, so Spark cuts and shuffles the blocks once.
    blocks = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(
        to_blocks, f"block long, keys array<{kind}>, lengths array<int>, ranks binary, places binary, "
                   "asked array<struct<bucket int, words int, spelt binary, bytes long, sizes binary>>"
    ).repartition(buckets, "block")
    answers = (blocks.mapInArrow(word_lists, "block long, bucket int, words int, spelt binary, bytes long, sizes binary")
               .repartition(buckets, "bucket")
               .mapInArrow(encode_words, "block long, bucket int, words int, tokens long, sizes binary, ids binary"))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(put_together, f"`{key}` {kind}, ids array<int>"))


def decode(rows: DataFrame, rank_file: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for, by a join with the token-byte table.

    The table has a fixed size, the vocabulary's, so every task holds it.  Null ids give
    null bytes, no ids give empty bytes, and an id outside the vocabulary is an error.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(rank_file).__getitem__
        for batch in batches:
            # One row at a time: a batch's ids as Python numbers would take many times its size.
            texts = [b"".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else None
                     for x in batch.column(batch.schema.get_field_index(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, out])

    return rows.mapInArrow(joined, T.StructType([*rows.schema, T.StructField(out, T.BinaryType())]))
