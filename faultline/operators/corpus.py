"""Corpus audit: how well the base rules collapse an exported corpus of log records.

The corpus is one text per record, keeping the record's file position.  The
reports are aggregates over the masked corpus: totals and ratio, per-rule hit
counts, the most frequent fingerprints, and the first examples of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.rules import BASE_RULE_NAMES, WS
from faultline.operators.events import with_fingerprint
from faultline.operators.partitioning import spread_by

# Examples longer than this are cut and marked with an ellipsis.
EXAMPLE_CHARS = 120
ELLIPSIS = " …"


def strip_expr(c):
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def corpus_text(df: DataFrame) -> DataFrame:
    """One clean text per usable record: ``@message``, else ``message``, stripped.

    A record whose texts are both null or empty is dropped; a whitespace-only
    text becomes '' and stays.
    """
    text = F.coalesce(F.nullif(F.col("at_message"), F.lit("")), F.nullif(F.col("message"), F.lit("")))
    rows = df.select("position", text.alias("text")).filter(F.col("text").isNotNull())
    return spread_by(rows, "position").select("position", strip_expr(F.col("text")).alias("text"))


def masked_corpus(corpus: DataFrame, trace: bool = False) -> DataFrame:
    return with_fingerprint(corpus, "text", trace=trace)


def compression_summary(masked: DataFrame) -> DataFrame:
    """Rows, exact distinct fingerprints, and their ratio (null for an empty corpus)."""
    return masked.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_distinct("fingerprint").alias("distinct_fingerprints")).select(
        "total_rows", "distinct_fingerprints",
        F.try_divide(F.col("total_rows").cast("double"), F.col("distinct_fingerprints"))
        .alias("ratio"))


def rule_touches(traced: DataFrame, names=BASE_RULE_NAMES, extra=None) -> DataFrame:
    """One row per rule that touched any row: rule_name, rule_order, messages.

    Counted with one conditional count per rule in a single aggregate (no
    explode over the traced rows, which would let the optimizer inline the
    masking chain into the generator's input).  ``extra`` maps output names to
    functions of a rule name giving further aggregate columns.
    """
    aggs = [F.count_if(F.array_contains("rules_applied", F.lit(n))).alias(f"m{i}")
            for i, n in enumerate(names)]
    for label, fn in (extra or {}).items():
        aggs += [fn(n).alias(f"{label}{i}") for i, n in enumerate(names)]
    one = traced.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("rule_name"), F.lit(i + 1).alias("rule_order"),
                              F.col(f"m{i}").alias("messages"),
                              *[F.col(f"{label}{i}").alias(label) for label in (extra or {})])
                     for i, n in enumerate(names)])
    return (one.select(F.inline(rows)).filter(F.col("messages") > 0))


def rule_hit_frequency(traced: DataFrame) -> DataFrame:
    """Per rule that touched any message: messages touched and their percentage."""
    total = traced.agg(F.count(F.lit(1))).scalar()
    hits = rule_touches(traced)
    return (hits.select("rule_name", "messages",
                        (F.lit(100.0) * F.col("messages") / total).alias("pct"), "rule_order")
            .orderBy(F.desc("messages"), F.asc("rule_order")).drop("rule_order"))


def fingerprint_counts(masked: DataFrame) -> DataFrame:
    return masked.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("position").alias("first_position"),
        F.min_by("sanitized", "position").alias("sanitized"))


def top_fingerprints(masked: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent fingerprints, ties to the earlier first position."""
    total = masked.agg(F.count(F.lit(1))).scalar()
    top = fingerprint_counts(masked).orderBy(F.desc("count"), F.asc("first_position")).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc("first_position"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fingerprint", "count",
                      (F.lit(100.0) * F.col("count") / total).alias("pct"), "sanitized",
                      "first_position")


def shorten_expr(c, width: int = EXAMPLE_CHARS):
    return F.when(F.length(c) <= width, c).otherwise(F.concat(F.substring(c, 1, width), F.lit(ELLIPSIS)))


def fingerprint_examples(masked: DataFrame, per_fingerprint: int = 3) -> DataFrame:
    """The first few rows of every fingerprint by position, shortened for display.

    The rank filter plans as a per-task group limit before the shuffle, so a
    fingerprint holding most of the corpus sends only a few rows per task.
    """
    w = Window.partitionBy("fingerprint").orderBy("position")
    return (masked.withColumn("example_no", F.row_number().over(w))
            .filter(F.col("example_no") <= per_fingerprint)
            .select("fingerprint", F.col("example_no").cast("int"), "position",
                    shorten_expr(F.col("text")).alias("example")))


def compression_audit(masked: DataFrame, n: int = 5, per_fingerprint: int = 3) -> DataFrame:
    """The top fingerprints with their first examples gathered into an array."""
    top = top_fingerprints(masked, n)
    ex = (fingerprint_examples(masked.join(top.select("fingerprint"), "fingerprint", "left_semi"),
                               per_fingerprint)
          .groupBy("fingerprint")
          .agg(F.array_sort(F.collect_list(F.struct("example_no", "example"))).alias("ex")))
    return (top.join(ex, "fingerprint", "left")
            .select("rank", "fingerprint", "count", "pct", "sanitized",
                    F.transform(F.coalesce("ex", F.array()), lambda e: e["example"])
                    .alias("examples"))
            .orderBy("rank"))
