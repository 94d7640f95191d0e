"""Secrets in texts, in column expressions only: known forms, and strings that look random.

Known forms are assignments to secret-like names, access key ids and long hex strings.
Beyond them, every long run of key-like characters is a candidate.  Its alphabet (hex,
base 32 or base 64) is inferred, and three statistics test it for randomness: chi-squared
uniformity of the alphabet, the number of runs above and below its middle, and the
correlation of neighbouring characters.  Uniformity is judged against ordinary writing of
the same length: short strings need a wider margin than long ones.  What is ordinary
depends on the alphabet.  In hex it is text of the letters a to f, a number with a few stray
letters, or a repeated block.  In base 32, where short texts are nearly uniform too, rare
letters count as a second sign of randomness.  Benjamini-Hochberg
control over a document's candidates bounds the share of false finds.  Long words, rulers
and bare numbers are no candidates, so ordinary text around a key doesn't hide it.

Long texts are searched in pieces, cut where no secret can reach across, so the work is in
proportion to the length of the text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.llm.columns import let, scan

KINDS = ("assign", "access", "hex", "random")
#: Names count in either case of their letters, also those that Unicode pairs with ASCII ones (``CASED``).
ASSIGN = (r"""(?iu:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
CASED = "\u017f\u212a\u0130\u0131"
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "[0-9a-f]{24,}+"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}+"
#: Pieces of a text, cut after a character that no secret holds, or at a space between words.
PIECE_CHARS = 2048
PIECE = (r"(?s).{%d}.*?(?:(?<=[^A-Za-z0-9+/_.=\-\"':\x20%s])|(?<=[A-Za-z0-9]\x20)(?=[A-Za-z0-9])|\z)|.++" % (PIECE_CHARS, CASED))
#: A block that follows itself at once.
REPEATED = r"(.{4,16})\1"

FALSE_SHARE = 0.01
#: Bound of the runs and serial-correlation statistics, in standard deviations.
MAX_DEVIATION = 3.0
#: Sums of squares and cubes of letter frequencies in ordinary writing.
SQUARES, CUBES = 0.066, 0.0055

#: Uses of each letter, a to z, in 1,000 letters of ordinary writing.
LETTERS = dict(zip(string.ascii_lowercase, (82, 15, 28, 43, 127, 22, 20, 61, 70, 1.5, 7.7, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28,
                                            10, 24, 1.5, 20, 0.7)))
#: The same sums for writing in the letters a to f alone.
HEX_SQUARES, HEX_CUBES = (sum((LETTERS[c] / sum(LETTERS[x] for x in "abcdef")) ** power for c in "abcdef") for power in (2, 3))
#: Share of letters in a number that has some by chance.
STRAY_LETTERS = 0.05
#: Letters rarer than this share count as rare as this, since languages differ in them.
RAREST = 0.01

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

_SPAN = "array<struct<start:int,rank:int,end:int>>"


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _spans(text: Column, pattern: str, rank: int, keep: int = 0) -> Column:
    """Spans of all matches, in code points.  Group 1 must have ``keep`` characters if that is set.

    The text between the matches gives their places: a match starts after all earlier gaps
    and matches.
    """
    def located(found: Column) -> Column:
        sizes = F.zip_with(F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("match"))),
            _matches(text, pattern, 1) if keep else found,
            lambda size, value: F.struct(size["gap"].alias("gap"), size["match"].alias("match"),
                                         (F.length(value) >= keep).alias("kept")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

        def step(state: Column, size: Column) -> Column:
            begins = state["at"] + size["gap"]
            ends = begins + size["match"]
            span = F.array(F.struct(begins.alias("start"), F.lit(rank).alias("rank"), ends.alias("end"))).cast(_SPAN)
            return F.struct(ends.alias("at"), F.when(size["kept"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        return F.aggregate(F.slice(sizes, F.lit(1), F.size(found)), start, step, lambda state: state["spans"])

    return let(_matches(text, pattern), lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(_SPAN)))


def known_spans(text: Column) -> Column:
    """Spans of the known forms by start, then kind: ``start``, ``rank`` (in KINDS), ``end``."""
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, keep=6), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))


def _normal_tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z))


def may_be_key(value: Column) -> Column:
    """Does ``value`` hold a digit, a letter and 16 characters without its padding?"""
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.length(F.rtrim(value, F.lit("="))) >= 16)


def _number_chance(value: Column) -> Column:
    """The chance that a number has as many stray letters as the hex string ``value``."""
    n = F.length(value).cast("double")
    letters = F.length(F.translate(value, string.digits, "")).cast("double")
    return _normal_tail((letters - 0.5 - n * STRAY_LETTERS) / F.sqrt(n * STRAY_LETTERS * (1 - STRAY_LETTERS)))


def _letters_chance(value: Column) -> Column:
    """The chance that ordinary writing has letters as rare as the upper-case ones of ``value``."""
    shares = {c.upper(): uses / sum(LETTERS.values()) for c, uses in LETTERS.items()}
    rarity = {c: -math.log(max(share, RAREST)) for c, share in shares.items()}
    mean = sum(shares[c] * rarity[c] for c in shares)
    variance = sum(shares[c] * (rarity[c] - mean) ** 2 for c in shares)
    symbols = F.array(*[F.struct(F.lit(c).alias("letter"), F.lit(x - mean).alias("excess")) for c, x in rarity.items()])
    excess = F.aggregate(symbols, F.lit(0.0), lambda total, s: total + s["excess"] * (
        F.length(value) - F.length(F.replace(value, s["letter"], F.lit("")))))
    return _normal_tail(excess / F.sqrt(F.length(F.translate(value, string.digits, "")) * F.lit(variance)))


def ordinary_chance(value: Column) -> Column:
    """The chance that ordinary writing looks as random as ``value``, which may be a key; 1 if it fails a test."""
    def test(value: Column, alphabet: str, squares: float = SQUARES, cubes: float = CUBES,
             combined: Callable[[Column], Column] = lambda chance: chance) -> Column:
        a, n = len(alphabet), F.length(value).cast("double")
        count = lambda symbol: (n - F.length(F.replace(value, symbol, F.lit("")))).cast("double")
        pairs = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0), lambda total, symbol: total + count(symbol) * count(symbol))
        chi = pairs * a / n - n
        usual = a * (1 + (n - 1) * squares) - n
        spread = F.sqrt(4 * n * a * a * (cubes - squares ** 2) + 2 * (a * squares) ** 2)
        halves = F.translate(value, alphabet, "0" * (a // 2) + "1" * (a - a // 2))
        changes = sum((n - F.length(F.replace(halves, F.lit(pair), F.lit("")))) / 2 for pair in ("01", "10"))
        runs = F.abs(changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) - (a + 1) / 2)
        serial = let(places, lambda p: F.aggregate(F.zip_with(p, F.slice(p, 2, F.size(p)), lambda x, y: F.coalesce(
            x * y, F.lit(0.0))), F.lit(0.0), lambda total, product: total + product)) / ((a * a - 1) / 12) / F.sqrt(n - 1)
        random = (runs <= MAX_DEVIATION) & (F.abs(serial) <= MAX_DEVIATION)
        return F.when(random, combined(_normal_tail((usual - chi) / spread))).otherwise(1.0)

    # Padding and the URL-safe digits of base 64 stand for the usual ones.
    plain = F.translate(F.rtrim(value, F.lit("=")), "-_=", "+/")
    return (F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), F.when(value.rlike(REPEATED), 1.0).otherwise(test(
                F.lower(value), _HEX, HEX_SQUARES, HEX_CUBES, lambda chance: F.greatest(chance, _number_chance(value)))))
            # Either sign is enough, so the smaller chance counts twice.
            .when(value.rlike("^[A-Z2-7]+=*$"), test(plain, _BASE32, combined=lambda chance: F.least(
                F.lit(1.0), 2 * F.least(chance, _letters_chance(plain)))))
            .otherwise(test(plain, _BASE64)))


def _candidates(text: Column, known: Column) -> Column:
    """Strings of a text that may be keys and touch no known span, each with its span and chance."""
    free = F.filter(_spans(text, CANDIDATE, 3), lambda s: ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    tested = F.filter(F.transform(free, lambda s: F.struct(
        F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("value"), s.alias("span"))), lambda x: may_be_key(x["value"]))
    return F.transform(tested, lambda x: F.struct(ordinary_chance(x["value"]).alias("chance"), x["span"].alias("span")))


def _random(candidates: Column) -> Column:
    """Spans of the candidates that are random, with false finds controlled over all of them."""
    return let(F.array_sort(candidates), lambda c: let(
        # The largest k whose k-th smallest chance is at most k / n of the allowed share.
        F.coalesce(F.array_max(F.transform(c, lambda x, at: F.when(
            x["chance"] <= (at + 1) * FALSE_SHARE / F.size(c), at + 1))), F.lit(0)),
        lambda kept: F.transform(F.slice(c, F.lit(1), kept), lambda x: x["span"])))


def _moved(span: Column, by: Column) -> Column:
    return F.struct((span["start"] + by).alias("start"), span["rank"].alias("rank"), (span["end"] + by).alias("end"))


def secret_spans(text: Column) -> Column:
    """Known and random-looking secrets of a text, known ones first; null counts as empty."""
    def search(piece: Column) -> Column:
        return let(known_spans(piece), lambda known: F.struct(
            F.length(piece).alias("size"), known.alias("known"), _candidates(piece, known).alias("tested")))

    def place(at: Column, found: Column) -> Column:
        return F.struct((at + found["size"]).alias("state"), F.struct(
            F.transform(found["known"], lambda s: _moved(s, at)).alias("known"),
            F.transform(found["tested"], lambda x: F.struct(x["chance"].alias("chance"), _moved(x["span"], at).alias("span")))
            .alias("tested")).alias("out"))

    placed = let(F.transform(_matches(F.coalesce(text, F.lit("")), PIECE), search), lambda pieces: scan(
        pieces, F.lit(0), place, f"struct<known:{_SPAN},tested:array<struct<chance:double,span:struct<start:int,rank:int,end:int>>>>"))
    return let(placed, lambda p: let(F.flatten(F.transform(p, lambda x: x["known"])), lambda known: F.struct(
        known.alias("known"), F.array_sort(F.concat(known, _random(F.flatten(F.transform(p, lambda x: x["tested"]))))).alias("all"))))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of each span; overlapping spans share one mark."""
    def cut(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE_CHARS).cast("int")
            held = F.slice(pieces, first + 1, F.floor(end / PIECE_CHARS).cast("int") - first + 1)
            return F.substring(F.array_join(held, ""), start - first * PIECE_CHARS + 1, end - start)

        def step(at: Column, s: Column) -> Column:
            return F.struct(F.greatest(at, s["end"]).alias("state"), F.when(
                s["start"] >= at, F.concat(between(at, s["start"]), F.lit(mark))).alias("out"))

        return F.concat(F.array_join(scan(spans, F.lit(0), step, "string"), ""),
                        between(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(let(_matches(text, "(?s).{1,%d}" % PIECE_CHARS), cut))
