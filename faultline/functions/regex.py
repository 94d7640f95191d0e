"""Checks on user-supplied regex rules, evaluated by the JVM's own regex engine.

A rule that does not compile would fail a whole job the first time Spark
evaluates it, so rules are checked first, the survivors are materialised, and
only then are they used for masking.  The checks call the JVM through
``try_reflect``, which yields null instead of raising, so a bad rule never
fails the check itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.rules import FLAG_MODIFIERS


def flagged_pattern(pattern: Column, flags: Column) -> Column:
    """The pattern with its integer flags turned into an inline modifier prefix."""
    f = F.coalesce(flags, F.lit(0))
    parts = [F.when((f.bitwiseAND(bit)) != 0, F.lit(m)).otherwise(F.lit("")) for bit, m in FLAG_MODIFIERS]
    parts.append(F.when((f.bitwiseAND(2)) != 0, F.lit("u")).otherwise(F.lit("")))
    mods = F.concat(*parts)
    return F.when(mods == "", pattern).otherwise(F.concat(F.lit("(?"), mods, F.lit(")"), pattern))


def compiles(regex: Column) -> Column:
    """True when the JVM regex engine accepts the pattern."""
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), regex).isNotNull()


def replacement_ok(regex: Column, replacement: Column) -> Column:
    """True when every group the replacement names exists in the (compiling) pattern.

    The probe ``|pattern`` matches the empty string first, which forces the
    replacement to be expanded once.  Group count and names stay, and nothing
    follows the pattern that a comment at its end could swallow.
    """
    probe = F.concat(F.lit("|"), regex)
    return F.call_function(
        "try_reflect", F.lit("org.apache.commons.lang3.RegExUtils"), F.lit("replaceAll"),
        F.lit(""), probe, replacement).isNotNull()


def matches_empty(regex: Column) -> Column:
    """True when the pattern can match the empty string."""
    return F.regexp_like(F.lit(""), regex)


def has_empty_match(text: Column, regex: Column) -> Column:
    """True when the pattern finds a zero-length match somewhere in the text."""
    return F.exists(F.regexp_extract_all(text, regex, 0), lambda m: m == F.lit(""))
