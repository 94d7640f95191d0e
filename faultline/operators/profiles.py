"""Per-group masking profiles: loading, validation, and masking with them.

A profile holds a group's ordered custom rules and a switch for the base pack.
Custom rules are user data, so every rule is checked by the JVM regex engine
before use: missing fields, patterns that do not compile, replacements naming
absent groups and repeated names are set aside with a reason, never raised.

Masking with profiles runs the group's valid custom rules first, then the base
rules unless switched off.  The number of rule slots is the longest usable
rule list, read from the (small) profile table.  Profiles are a small
dimension table; they are broadcast only after their row count is checked
against a bound, otherwise the join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.masking import fingerprint_expr, with_masking, with_rule_slots
from faultline.functions.regex import compiles, flagged_pattern, replacement_ok
from faultline.functions.rules import Rule
from faultline.storage import materialize

RULE_TYPE = "struct<ordinal:int,name:string,pattern:string,replacement:string,flags:int>"


def rule_checks(profiles: DataFrame) -> DataFrame:
    """One row per custom rule with ``regex`` (flags applied) and a skip ``reason``."""
    r = profiles.select("stream_id", F.posexplode("custom_rules").alias("pos", "r"))
    r = r.select("stream_id", "pos", "r.*")
    rx = flagged_pattern(F.col("pattern"), F.col("flags"))
    missing = F.col("name").isNull() | F.col("pattern").isNull() | F.col("replacement").isNull()
    w = Window.partitionBy("stream_id", "name").orderBy("ordinal", "pos")
    dup = F.col("name").isNotNull() & (F.row_number().over(w) > 1)
    reason = (F.when(missing, F.lit("missing_field"))
              .when(~compiles(rx), F.lit("bad_pattern"))
              .when(~replacement_ok(rx, F.col("replacement")), F.lit("bad_group_ref"))
              .when(dup, F.lit("duplicate_name")))
    return r.withColumn("regex", F.when(~missing, rx)).withColumn("reason", reason)


def invalid_profile_rules(profiles: DataFrame) -> DataFrame:
    """Every custom rule that masking must skip, with the first reason that applies."""
    return (rule_checks(profiles).filter(F.col("reason").isNotNull())
            .select("stream_id", "ordinal", "name", "reason"))


def load_stream_profiles(profiles: DataFrame) -> DataFrame:
    """Each profile with its usable rules in ordinal order, base switch and version."""
    checked = rule_checks(profiles)
    kept = (checked.groupBy("stream_id").agg(
        F.array_sort(F.collect_list(F.when(
            F.col("reason").isNull(),
            F.struct("ordinal", "name", "pattern", "replacement", "flags")))).alias("rules"),
        F.count_if(F.col("reason").isNotNull()).cast("int").alias("skipped")))
    return (profiles.join(kept, "stream_id", "left")
            .select("stream_id",
                    F.coalesce("rules", F.array().cast(f"array<{RULE_TYPE}>")).alias("rules"),
                    F.coalesce("base_rules_enabled", F.lit(True)).alias("base_rules_enabled"),
                    "rule_version",
                    F.coalesce("skipped", F.lit(0)).cast("int").alias("skipped")))


def rules_for_masking(rules: Column) -> Column:
    """Loaded rules as the (name, regex, replacement) structs the rule slots expect."""
    return F.transform(rules, lambda r: F.struct(
        r["name"].alias("name"), flagged_pattern(r["pattern"], r["flags"]).alias("regex"),
        r["replacement"].alias("replacement")))


def with_stream_masking(events: DataFrame, loaded: DataFrame, *, group_col: str = "log_group",
                        text_col: str = "message", trace: bool = True,
                        prefix: str = "") -> DataFrame:
    """Mask each row with its group's profile, then base rules unless switched off.

    Adds ``{prefix}sanitized``, ``{prefix}fingerprint``, ``{prefix}rules_applied``
    (when traced) and ``{prefix}rule_version`` (0 without a profile).  The
    validated profiles are written once to the shared folder, so the rule
    checks run a single time however often the small table is read.
    """
    prof = materialize(loaded.select(
        F.col("stream_id").alias("__p_stream"),
        rules_for_masking(F.col("rules")).alias("__p_rules"),
        F.col("base_rules_enabled").alias("__p_base"),
        F.col("rule_version").alias("__p_version")), "profiles")
    slots = prof.agg(F.max(F.size("__p_rules"))).first()[0] or 0
    j = events.join(prof, F.col(group_col) == F.col("__p_stream"), "left")
    j = with_rule_slots(j, text_col, F.col("__p_rules"), slots, masked_col="__custom_text",
                        hits_col="__custom_hits" if trace else None)
    san = f"{prefix}sanitized"
    out = with_masking(
        j, "__custom_text", masked_col=san,
        hits_col=f"{prefix}rules_applied" if trace else None,
        enabled=F.coalesce(F.col("__p_base"), F.lit(True)),
        prior_hits=F.col("__custom_hits") if trace else None)
    out = out.withColumn(f"{prefix}fingerprint", fingerprint_expr(F.col(san)))
    out = out.withColumn(f"{prefix}rule_version", F.coalesce("__p_version", F.lit(0)).cast("bigint"))
    return out.drop("__p_stream", "__p_rules", "__p_base", "__p_version", "__custom_hits",
                    "__custom_text")


def rules_of(loaded: DataFrame, stream_id: str) -> list[Rule]:
    """The usable rules of one profile, as literal rules (one small profile row)."""
    row = loaded.filter(F.col("stream_id") == stream_id).select("rules").first()
    if row is None:
        return []
    return [Rule(r["name"], r["pattern"], r["replacement"], r["flags"] or 0) for r in row["rules"]]
