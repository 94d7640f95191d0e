"""One-permutation MinHash fingerprints of texts, in column expressions only.

Each shingle of five words is hashed once.  The top bits of the hash choose one of 256
bins and a bin keeps its smallest hash.  An empty bin takes the value of the first filled
bin in an order of its own (optimal densification), so two texts fill it alike when they
are alike.  A fingerprint stores the four low bits of every bin as one hex digit; likeness
is the share of equal digits, corrected for the sixteenth that agree by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.llm.columns import let

SHINGLE_WORDS = 5
BINS = 256
_BIN_SHIFT = 56
_REST = (1 << _BIN_SHIFT) - 1
_PROBES = 32


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


#: The largest hash of each bin marks the end of the bin, and an empty bin holds nothing else.
_BIN_ENDS = [_signed(n << _BIN_SHIFT | _REST) for n in range(BINS)]


def _numbers(values: list[int], kind: str) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})").cast(f"array<{kind}>")


def _shingle_hashes(text: Column) -> Column:
    words = F.split(F.trim(text, F.lit(" \t\n\x0b\x0c\r")), "[ \t-\r]+")

    def joined(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, F.lit(shift + 1), F.greatest(F.size(right), F.lit(1))), lambda a, b: F.xxhash64(a, b))

    # Hashes of two words, then of four, then of five; past a text's end there is nothing to add.
    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda one: let(joined(one, one, 1), lambda two: F.slice(
        joined(joined(two, two, 2), one, 4), F.lit(1), F.greatest(F.size(one) - SHINGLE_WORDS + 1, F.lit(1)))))


def _bin_of(value: Column) -> Column:
    return F.shiftrightunsigned(value, _BIN_SHIFT)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 256 hex digits, or an empty string for a text without words.

    Words are parted by spaces and ASCII line breaks and tabs.  A text of fewer than five
    words is one shingle.  Null counts as empty, and equal texts have equal fingerprints.
    """
    ordered = F.sort_array(F.concat(_shingle_hashes(F.coalesce(text, F.lit(""))), _numbers(_BIN_ENDS, "long")))
    smallest = let(ordered, lambda all_: F.filter(
        all_, lambda value, at: (at == 0) | (_bin_of(value) != _bin_of(F.get(all_, at - 1)))))
    digits = F.transform(smallest, lambda value: F.when(
        value.bitwiseAND(F.lit(_REST)) != F.lit(_REST), F.hex(value.bitwiseAND(F.lit(15)))))
    orders = [_numbers(order, "int") for order in np.random.default_rng(BINS).integers(0, BINS, (_PROBES, BINS)).tolist()]

    def densified(bins: Column, filled: Column) -> Column:
        def last(at: Column) -> Column:
            # After the probes the remaining order is that of a hash of both bins.
            return F.array_min(F.transform(filled, lambda source: F.struct(
                F.xxhash64(at, source), F.get(bins, source).alias("digit"))))["digit"]

        return F.transform(bins, lambda digit, at: F.coalesce(digit, *[F.get(bins, F.get(order, at)) for order in orders], last(at)))

    has_words = F.coalesce(text, F.lit("")).rlike("[^ \t-\r]")
    return F.when(has_words, let(digits, lambda bins: let(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda at: F.get(
        bins, at).isNotNull()), lambda filled: F.lower(F.array_join(densified(bins, filled), ""))))).otherwise("")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the shingles behind two fingerprints.

    Texts without words are like each other and unlike all others.
    """
    equal = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same))
    corrected = (equal / F.lit(BINS) - F.lit(1 / 16)) / F.lit(15 / 16)
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), corrected))))
