"""Masking, whitespace normalisation and fingerprinting as Spark column expressions.

Everything here is built from ``pyspark.sql.functions``; no Python runs per row.

A rule's regex scans the whole text, so each step first asks what is cheaper: whether the
text holds the literal that the rule needs, and, when rules are traced, whether the rule
matches at all.  A step thus reads the text of the step before more than once.
:func:`_bind` computes that text once and names it; written out instead, the expression
would double with every rule.

Rules whose patterns live in data (per-stream custom rules) are applied with
:func:`with_rule_slots`: the rule array is unrolled into a fixed number of slots, and a row
passes by those it has no rule for.  A slot's regex is compiled again only when it differs
from that of the last row that used the slot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.rules import BASE_RULES, WS, Rule

WS_RUN = WS + "+"
#: Steps that one projection holds; the analyzer gives up on some fifty bound values inside each other.
STEPS = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it.

    ``use`` is called at once and takes one parameter; Spark would fill a second one with the place.
    """
    return F.transform(F.array(value), use)[0]


def apply_rule(text: Column, rule: Rule) -> Column:
    return F.regexp_replace(text, F.lit(rule.regex), F.lit(rule.replacement))


def mask_expr(text: Column | str, rules: Sequence[Rule] = BASE_RULES) -> Column:
    """Apply every rule once, in order, each to the previous rule's output."""
    out = _col(text)
    for rule in rules:
        if rule.needs:
            out = _bind(out, lambda t: F.when(F.contains(t, F.lit(rule.needs)), apply_rule(t, rule)).otherwise(t))
        else:
            out = apply_rule(out, rule)
    return out


def _untouched(text: Column, hits: Column | None = None) -> Column:
    """A text with the names of the rules that matched it so far."""
    return F.struct(text.alias("text"), (F.array().cast("array<string>") if hits is None else hits).alias("hits"))


def _traced(state: Column, hit: Column, text: Column, name: Column) -> Column:
    """The text and names after a rule: both change only where it matched."""
    return F.when(hit, _untouched(text, F.concat(state["hits"], F.array(name)))).otherwise(state)


def trace_expr(state: Column, rules: Sequence[Rule] = BASE_RULES) -> Column:
    """Like :func:`mask_expr`, on a struct of the text and the names of the rules that matched."""
    for rule in rules:
        state = _bind(state, lambda s: _traced(
            s, F.contains(s["text"], F.lit(rule.needs)) & s["text"].rlike(rule.regex),
            apply_rule(s["text"], rule), F.lit(rule.name)))
    return state


def normalize_whitespace_expr(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to one space, then trim both ends."""
    return F.trim(F.regexp_replace(_col(text), F.lit(WS_RUN), F.lit(" ")))


def fingerprint_expr(sanitized: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the masked text."""
    return F.sha2(_col(sanitized), 256)


def sanitize_expr(text: Column | str, rules: Sequence[Rule] = BASE_RULES) -> Column:
    """Masked and whitespace-normalised text (no rule tracing)."""
    return normalize_whitespace_expr(mask_expr(text, rules))


def with_masking(
    df: DataFrame,
    text_col: str,
    rules: Sequence[Rule] = BASE_RULES,
    *,
    masked_col: str = "sanitized",
    hits_col: str | None = "rules_applied",
    enabled: Column | None = None,
    normalize: bool = True,
    prior_hits: Column | None = None,
) -> DataFrame:
    """Add the masked text and, optionally, the ordered names of rules that matched.

    ``enabled`` is an optional boolean column; where it is false the rules are
    skipped (used for profiles that switch the base pack off).  ``prior_hits``
    is an array of names that came from earlier rules (custom rules) and is
    prepended to the trace.
    """
    tmp = f"__mask_{masked_col}"
    # Where the rules are switched off the working text is null, so every step
    # passes it through untouched; the original text is restored at the end.
    source = F.col(text_col) if enabled is None else F.when(enabled, F.col(text_col))
    if hits_col is None:
        cur = df.withColumn(tmp, source)
        for i in range(0, len(rules), STEPS):
            cur = cur.withColumn(tmp, mask_expr(F.col(tmp), rules[i:i + STEPS]))
    else:
        hits = None if prior_hits is None else F.coalesce(prior_hits, F.array().cast("array<string>"))
        cur = df.withColumn(tmp, _untouched(source, hits))
        for i in range(0, len(rules), STEPS):
            cur = cur.withColumn(tmp, trace_expr(F.col(tmp), rules[i:i + STEPS]))
        cur = cur.withColumn(hits_col, F.col(tmp)["hits"]).withColumn(tmp, F.col(tmp)["text"])
    if enabled is not None:
        cur = cur.withColumn(tmp, F.when(enabled, F.col(tmp)).otherwise(F.col(text_col)))
    out = normalize_whitespace_expr(F.col(tmp)) if normalize else F.col(tmp)
    return cur.withColumn(masked_col, out).drop(tmp)


def with_rule_slots(df: DataFrame, text_col: str, rules: Column, slots: int, *,
                    masked_col: str, hits_col: str | None) -> DataFrame:
    """Apply an array of (name, regex, replacement) rules held in a column.

    Slot ``k`` applies the row's ``k``-th rule; a row with fewer rules keeps its text.
    Adds ``masked_col`` (not normalised) and, when ``hits_col`` is given, the names of
    the rules that matched in order.
    """
    tmp = f"__slot_{masked_col}"
    cur, state = df.withColumn(tmp, _untouched(F.col(text_col))), F.col(tmp)
    for k in range(1, slots + 1):
        rule = F.try_element_at(rules, F.lit(k))
        regex, replacement = rule["regex"], F.coalesce(rule["replacement"], F.lit(""))
        # The place of a match, unlike a plain test, keeps the compiled regex from row to row.
        state = _bind(state, lambda s: _traced(
            s, F.regexp_instr(s["text"], regex) > 0, F.regexp_replace(s["text"], regex, replacement), rule["name"]))
        if k % STEPS == 0 or k == slots:
            cur, state = cur.withColumn(tmp, state), F.col(tmp)
    if hits_col is not None:
        cur = cur.withColumn(hits_col, F.array_compact(F.col(tmp)["hits"]))
    return cur.withColumn(masked_col, F.col(tmp)["text"]).drop(tmp)
