"""Exact token counts from a finite-state form of a BPE piece model.

Byte-pair encoding gives every prefix of a word one well-defined last token, and
the last tokens of the few prefixes that a piece could still span decide the
next one.  Those few tokens are the state of a deterministic transducer: reading
one more character leads to one next state, and the transition carries how much
the number of emitted tokens changes.  Transitions are compiled when a text first
needs them and kept.

No piece joins a non-space to a following space, so a count can restart there.
A chunk of a text is therefore a small map from the state before it to the state
after it: an open head, the tokens between its first and last restart, and an open
tail.  Such maps compose associatively, so a very long text is counted chunk by chunk
and its maps are joined in chunk order.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK_CHARS = 65_536
#: Compiled states and remembered words of one Python worker; a full table is started anew.
MAX_STATES = 300_000
MAX_WORDS = 600_000

_UNIT = re.compile(" +[^ ]*|[^ ]+")
_HEAD = re.compile(" *[^ ]*")


class _State(dict):
    """Transitions by character, compiled on first use.

    ``spans`` lists (text since a start, token that ends at that start, tokens up to that
    start less tokens up to now) for every start that a piece could still span.
    """

    __slots__ = ("counter", "spans")

    def __init__(self, counter: TokenCounter, spans: tuple):
        self.counter, self.spans = counter, spans

    def __missing__(self, char: str) -> tuple[_State, int]:
        arc = self[char] = self.counter.arc(self.spans, char)
        return arc


class TokenCounter:
    """Counts the tokens that a sentencepiece BPE model gives, without encoding the text."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("pieces of this model join a word to the space after it")
        if model.encode(" a  a", out_type=str) != model.encode(" a  a ", out_type=str)[:-1]:
            raise ValueError("this model removes or changes white space")
        self.prefixes = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self._reset()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}

    def _reset(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state((("", "", 0),))

    def _state(self, spans: tuple) -> _State:
        state = self.states.get(spans)
        if state is None:
            state = self.states[spans] = _State(self, spans)
        return state

    def _merge(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[both], k) for k in range(len(parts) - 1)
                     if (both := parts[k] + parts[k + 1]) in self.scores]
            if not found:
                break
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _adjacent(self, left: str, right: str) -> bool:
        """Can ``right`` follow ``left`` in an encoding?"""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 2 * MAX_WORDS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._merge(left + right) == ([left, right] if left else [right])
        return known

    def arc(self, spans: tuple, char: str) -> tuple[_State, int]:
        """Compile one transition: the next state, and the change of the token count."""
        token, change = char, 0
        for text, before, less in spans:  # the earliest start comes first
            longer = text + char
            if (not text or longer in self.scores) and self._adjacent(before, longer):
                token = longer
                change = less + (1 if longer in self.scores else len(longer.encode()))
                break
        return self._state((*((text + char, before, less - change) for text, before, less in spans
                              if text + char in self.prefixes), ("", token, 0))), change

    def _run(self, unit: str) -> int:
        """Tokens of one run of spaces with the word after it, from the start state."""
        if len(self.states) > MAX_STATES:
            self._reset()
        state, total = self.start, 0
        for char in unit:
            state, change = state[char]
            total += change
        return total

    def _word(self, word: str) -> int:
        if len(self.words) >= MAX_WORDS:
            self.words.clear()
        n = self.words[word] = self._run(SPACE + word)
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text`` when a restart precedes it."""
        if text.startswith(" ") and "  " not in text:
            known = self.words.get
            return sum(n if (n := known(word)) is not None else self._word(word) for word in text[1:].split(" "))
        return sum(self._run(unit.replace(" ", SPACE)) for unit in _UNIT.findall(text))


class ChunkMap(NamedTuple):
    """What a chunk does to the count: ``tail`` is null when the chunk has no restart."""

    head: str
    inner: int
    tail: str | None


def chunk_map(counter: TokenCounter, text: str) -> ChunkMap:
    head = _HEAD.match(text).end()
    if head == len(text):
        return ChunkMap(text, 0, None)
    tail = len(text.rstrip(" ")) if text.endswith(" ") else text.rindex(" ")
    while tail > head and text[tail - 1] == " ":
        tail -= 1
    return ChunkMap(text[:head], counter.count(text[head:tail]) if tail > head else 0, text[tail:])


def compose(counter: TokenCounter, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of two neighbouring chunks; associative."""
    if a.tail is None:
        return ChunkMap(a.head + b.head, b.inner, b.tail)
    if b.tail is None:
        return ChunkMap(a.head, a.inner, a.tail + b.head)
    return ChunkMap(a.head, a.inner + counter.count(a.tail + b.head) + b.inner, b.tail)


@functools.lru_cache(maxsize=2)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Counts equal those of the sentencepiece library without begin and end tokens.
    A null text counts as empty and has no tokens.  Every row is counted by itself,
    so keys may repeat or be null; other columns play no part.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(F.col(key).alias("key"), F.octet_length(whole).cast("long").alias("n_bytes"),
                        whole.alias("whole"), F.length(whole).alias("chars"))
    parts = parts.select("key", "n_bytes", "chars", F.posexplode(F.when(
        F.col("chars") <= chunk_chars, F.array("whole")).otherwise(F.transform(
            F.sequence(F.lit(0), F.expr(f"(chars - 1) div {chunk_chars}").cast("int")),
            lambda i: F.substring("whole", i * chunk_chars + 1, F.lit(chunk_chars))))).alias("chunk", "part"))
    parts = parts.select("key", "n_bytes", "part", ((F.col("chunk") + 1).cast("long") * chunk_chars >= F.col("chars")).alias("last"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A row's chunks follow each other in one task, though they may span batches.
        counter, so_far = _counter(model_file), None
        for batch in batches:
            totals = []
            for part, last in zip(batch.column("part").to_pylist(), batch.column("last").to_pylist()):
                m = chunk_map(counter, part)
                so_far = m if so_far is None else compose(counter, so_far, m)
                if last:
                    head, inner, tail = so_far
                    totals.append(counter.count(" " + head) + inner + counter.count(tail or "") if head else 0)
                    so_far = None
            done = batch.filter(batch.column("last"))
            yield pa.RecordBatch.from_arrays(
                [done.column("key"), done.column("n_bytes"), pa.array(totals, pa.int64())], names=[key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return parts.mapInArrow(counted, f"`{key}` {kind}, n_bytes long, n_tokens long")
