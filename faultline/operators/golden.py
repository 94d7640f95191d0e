"""Golden samples: categorise, draw a stratified sample, pin it, and check for drift.

A pinned sample records each message's fingerprint, masked prefix and rule
names under the rules of the day; recomputing later shows which patterns a
rule change would re-key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.functions.masking import fingerprint_expr, with_masking
from faultline.operators.corpus import strip_expr

SNAPSHOT_CHARS = 300
SAMPLE_SIZE = 50


@dataclass(frozen=True)
class Category:
    label: str
    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    quota: int = 0


# Ordered category tests over the lower-cased message (first match wins), and
# each category's share of a 50-row golden sample.
CATEGORIES: tuple[Category, ...] = (
    Category("vpc_flow", any_of=("aws_cloudwatch_vpcflow",), quota=6),
    Category("unauthorized", all_of=("unauthorized", "exception"), quota=5),
    Category("mimecast", any_of=("mimecast",), quota=7),
    Category("timestamp_parse", any_of=("unable to get timestamp",), quota=5),
    Category("dns", any_of=("questionname", "ms_dns"), quota=5),
    Category("mssql", any_of=("mssql",), quota=2),
    Category("ms_auth", any_of=("ms_azure_ad", "microsoft-windows-security", "aadsts"), quota=7),
    Category("api_error", all_of=("cloudint.api", "generic error"), quota=4),
    Category("o365", any_of=("cloudint.o365", "cloudint.ms_graph", "cloudint.duo"), quota=5),
    Category("generic", any_of=("helix",), quota=4),
)
OTHER = "other"

# Health limits of a pinned sample: categories that must hold at least two rows,
# and caps on distinct fingerprints.
REQUIRED_CATEGORIES = ("vpc_flow", "unauthorized", "mimecast", "api_error", "timestamp_parse",
                       "dns", "ms_auth")
MIN_ROWS = 2
MAX_VPC_FLOW_FINGERPRINTS = 3
UNAUTHORIZED_FINGERPRINTS = 1


def category_expr(message: Column, categories=CATEGORIES) -> Column:
    """The label of the first matching category test, else ``other``."""
    low = F.lower(message)
    out = None
    for c in categories:
        tests = [low.contains(F.lit(s)) for s in c.all_of]
        if c.any_of:
            anyt = None
            for s in c.any_of:
                t = low.contains(F.lit(s))
                anyt = t if anyt is None else (anyt | t)
            tests.append(anyt)
        cond = tests[0]
        for t in tests[1:]:
            cond = cond & t
        out = F.when(cond, F.lit(c.label)) if out is None else out.when(cond, F.lit(c.label))
    return out.otherwise(F.lit(OTHER))


def categorize(df: DataFrame, col: str = "message") -> DataFrame:
    return df.withColumn("category", category_expr(F.col(col)))


def golden_candidates(export_rows: DataFrame) -> DataFrame:
    """Rows with a non-blank ``@message``, stripped, with their category."""
    text = strip_expr(F.col("at_message"))
    df = export_rows.select("position", text.alias("message")).filter(F.length("message") > 0)
    return categorize(df)


def stratified_sample(candidates: DataFrame, seed: int = 42, categories=CATEGORIES,
                      size: int = SAMPLE_SIZE) -> DataFrame:
    """Seeded draw without replacement: each category up to its quota, ``other`` tops up.

    Rows are ranked within their category by a seeded hash of their position.
    The rank filter first keeps at most ``size`` rows per category, which Spark
    applies per task before the shuffle, so a huge category costs little.
    """
    w = Window.partitionBy("category").orderBy(F.xxhash64(F.lit(seed), "position"), "position")
    ranked = candidates.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= size)
    quota = F.create_map(*[x for c in categories for x in (F.lit(c.label), F.lit(c.quota))])
    labelled = ranked.filter((F.col("category") != OTHER) & (F.col("rn") <= quota[F.col("category")]))
    taken = labelled.agg(F.count(F.lit(1))).scalar()
    other = ranked.filter((F.col("category") == OTHER) & (F.col("rn") <= F.lit(size) - taken))
    return labelled.unionByName(other).select("position", "category", "message")


def snapshot(df: DataFrame, col: str = "message") -> DataFrame:
    """Add expected_fingerprint, a 300-character masked prefix, and the rule names."""
    m = with_masking(df, col)
    return (m.withColumn("expected_fingerprint", fingerprint_expr(F.col("sanitized")))
            .withColumn("sanitized", F.substring("sanitized", 1, SNAPSHOT_CHARS)))


def fingerprint_drift(golden: DataFrame) -> DataFrame:
    """Each pinned sample's stored fingerprint against today's."""
    m = with_masking(golden.withColumnRenamed("sanitized", "stored_sanitized")
                     .withColumnRenamed("rules_applied", "stored_rules"),
                     "message", masked_col="actual_sanitized", hits_col="actual_rules")
    actual = fingerprint_expr(F.col("actual_sanitized"))
    return m.select(
        "category", "message", "expected_fingerprint", actual.alias("actual_fingerprint"),
        (~F.coalesce(F.col("expected_fingerprint") == actual, F.lit(False))).alias("drifted"),
        F.substring("actual_sanitized", 1, SNAPSHOT_CHARS).alias("actual_sanitized"),
        "actual_rules")


def category_health(spark: SparkSession, golden: DataFrame) -> DataFrame:
    """Per category present or required: rows, distinct fingerprints, and whether it passes."""
    required = spark.createDataFrame([(c,) for c in REQUIRED_CATEGORIES], "category STRING")
    g = golden.groupBy("category").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("expected_fingerprint").alias("fingerprints"))
    j = g.join(required.withColumn("required", F.lit(True)), "category", "full_outer")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    fps = F.coalesce("fingerprints", F.lit(0)).cast("bigint")
    bad = ((F.coalesce("required", F.lit(False)) & (rows < MIN_ROWS))
           | ((F.col("category") == "vpc_flow") & (fps > MAX_VPC_FLOW_FINGERPRINTS))
           | ((F.col("category") == "unauthorized") & (fps != UNAUTHORIZED_FINGERPRINTS)))
    return j.select("category", rows.alias("rows"), fps.alias("fingerprints"), (~bad).alias("ok"))
