"""Splitting texts for byte-level BPE, whose split pattern never joins a word to a later space."""

from __future__ import annotations

import base64
import re

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BREAK = re.compile(r" (?=\S)")
_WIDE = re.compile(r" (?:\s|$)")


def units(text: str) -> list[str]:
    """Cut before every space that a visible character follows, and drop that space.

    A match of the split pattern always ends at such a cut, so the units encode apart:
    the first as it is, each later one with its space put back.
    """
    return _BREAK.split(text) if _WIDE.search(text) else text.split(" ")


def encoding_of_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}

