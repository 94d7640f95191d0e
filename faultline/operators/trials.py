"""Masking the same events under several rule lists without starting over for each.

Two questions need this: what would a group's fingerprints be with one custom
rule less, and what with more rules at the end?  Rule lists that share a
beginning share its result, so each event carries the text at the point where a
list departs and the rules that are left from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.masking import fingerprint_expr, with_masking, with_rule_slots
from faultline.operators.profiles import rules_for_masking
from faultline.operators.registry import STORED_CHARS
from faultline.storage import materialize

_RULES = "array<struct<name:string,regex:string,replacement:string>>"
NEVER_MATCHES = "(?!)"


def _longest(rows: DataFrame, rules: str) -> int:
    return rows.agg(F.max(F.size(rules))).first()[0] or 0


def _finish(rows: DataFrame, slots: int) -> DataFrame:
    """Add ``fingerprint``: the rules ``rest`` on ``text``, then the base rules where ``base`` is true."""
    rows = with_rule_slots(rows, "text", F.col("rest"), slots, masked_col="__masked", hits_col=None)
    rows = with_masking(rows, "__masked", masked_col="__clean", hits_col=None, enabled=F.col("base"))
    return rows.withColumn("fingerprint", fingerprint_expr("__clean")).drop("__masked", "__clean", "text", "rest", "base")


def _custom_steps(events: DataFrame, text: str, slots: int) -> DataFrame:
    """Run the custom rules ``rules``; ``before_k`` is the text that rule ``k`` matched, else null."""
    steps = events.withColumn("text", F.col(text))
    for k in range(1, slots + 1):
        rule = F.try_element_at("rules", F.lit(k))
        regex = F.coalesce(rule["regex"], F.lit(NEVER_MATCHES))
        steps = steps.withColumn(f"before_{k}", F.when(F.regexp_like("text", regex), F.col("text")))
        steps = steps.withColumn("text", F.regexp_replace("text", regex, F.coalesce(rule["replacement"], F.lit(""))))
    return steps


def custom_rule_value(events: DataFrame, loaded: DataFrame, group_col: str = "log_group") -> DataFrame:
    """Per usable custom rule: its group's distinct fingerprints with it and without it.

    ``loaded`` holds profiles as :func:`faultline.operators.profiles.load_stream_profiles`
    gives them.  An event is masked again without a rule only if that rule matched
    it, from the text at that step on; every other event keeps its fingerprint.
    Groups without events get zeros, and so do null groups, which match no profile.
    """
    packs = materialize(loaded.filter(F.size("rules") > 0).select(
        "stream_id", rules_for_masking(F.col("rules")).alias("rules"), F.col("base_rules_enabled").alias("base")),
        "rule_packs")
    slots = _longest(packs, "rules")
    steps = _custom_steps(events.join(packs, events[group_col] == packs["stream_id"]), "message", slots)
    touched = F.array_compact(F.array(*[F.when(F.col(f"before_{k}").isNotNull(), F.lit(k)) for k in range(1, slots + 1)]))
    whole = F.struct(F.lit(0).alias("without"), F.col("text").alias("text"), F.array().cast(_RULES).alias("rest"))
    parts = [F.when(F.col(f"before_{k}").isNotNull(), F.struct(
        F.lit(k).alias("without"), F.col(f"before_{k}").alias("text"), F.slice("rules", k + 1, slots).alias("rest")))
        for k in range(1, slots + 1)]
    trials = steps.select("stream_id", "base", F.size("rules").alias("n_rules"), touched.cast("array<int>").alias("touched"),
                          F.inline(F.array_compact(F.array(whole, *parts))))
    # One small row for each way in which a group's events reach a fingerprint.
    forms = materialize(_finish(trials, max(slots - 1, 0)).groupBy("stream_id", "n_rules", "without", "touched", "fingerprint")
                        .agg(F.count(F.lit(1)).alias("events")), "rule_trials")
    full = forms.filter("without = 0")
    groups = full.groupBy("stream_id").agg(F.sum("events").alias("events"), F.count_distinct("fingerprint").alias("with"))
    unchanged = full.select("stream_id", "fingerprint", F.explode(
        F.array_except(F.sequence(F.lit(1), "n_rules"), "touched")).alias("without"))
    changed = forms.filter("without > 0")
    less = (unchanged.unionByName(changed.select("stream_id", "fingerprint", "without")).distinct()
            .groupBy("stream_id", "without").agg(F.count(F.lit(1)).alias("distinct_without")))
    hits = changed.groupBy("stream_id", "without").agg(F.sum("events").alias("touched"))
    rules = loaded.select("stream_id", F.posexplode("rules").alias("place", "rule")).select(
        "stream_id", (F.col("place") + 1).alias("without"), "rule.ordinal", "rule.name")
    count = lambda name, column: F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(name)
    return (rules.join(groups, "stream_id", "left").join(hits, ["stream_id", "without"], "left")
            .join(less, ["stream_id", "without"], "left")
            .select("stream_id", "ordinal", "name", count("events", "events"), count("touched", "touched"),
                    count("distinct_with", "with"), count("distinct_without", "distinct_without")))


def _longer_packs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each group's shared rules ``rules``, the ones added at the end ``more``, and its base switch."""
    old = before.select("stream_id", F.col("rules").alias("old"))
    n_old = F.coalesce(F.size("old"), F.lit(0))
    return materialize(after.join(old, "stream_id", "left").select(
        "stream_id", rules_for_masking(F.slice("rules", F.lit(1), n_old)).alias("rules"),
        rules_for_masking(F.slice("rules", n_old + 1, F.size("rules"))).alias("more"),
        F.col("base_rules_enabled").alias("base")), "rule_packs")


def _with_more_rules(events: DataFrame, packs: DataFrame, group_col: str) -> DataFrame:
    """Events with ``shared``, the text after their group's shared rules, and ``longer``, after the added ones too.

    ``changed`` tells whether the added rules made a difference; without one, the base rules give the same text again.
    """
    rows = events.join(packs, events[group_col] == packs["stream_id"], "left")
    rows = with_rule_slots(rows, "message", F.col("rules"), _longest(packs, "rules"), masked_col="shared", hits_col=None)
    rows = with_rule_slots(rows, "shared", F.col("more"), _longest(packs, "more"), masked_col="longer", hits_col=None)
    return rows.withColumn("base", F.coalesce("base", F.lit(True))).withColumn("changed", F.col("longer") != F.col("shared"))


def added_rules_gain(events: DataFrame, before: DataFrame, after: DataFrame, group_col: str = "group") -> DataFrame:
    """Per group: distinct fingerprints under its profile, and with rules added at the end of it.

    Both profile tables are loaded ones, and ``after`` only has more rules at the
    ends of its lists.  The shared rules run once, and only events whose text the
    added rules change are masked a second time from there.
    """
    steps = _with_more_rules(events, _longer_packs(before, after), group_col)
    now = F.struct(F.lit(True).alias("now"), (~F.col("changed")).alias("then"), F.col("shared").alias("text"))
    then = F.when(F.col("changed"), F.struct(F.lit(False).alias("now"), F.lit(True).alias("then"), F.col("longer").alias("text")))
    trials = steps.select(F.col(group_col).alias("log_group"), "base", F.inline(F.array_compact(F.array(now, then))))
    masked = with_masking(trials, "text", masked_col="clean", hits_col=None, enabled=F.col("base"))
    forms = masked.groupBy("log_group", fingerprint_expr("clean").alias("fingerprint")).agg(
        F.count_if("now").alias("events"), F.bool_or("then").alias("then"))
    return forms.groupBy("log_group").agg(F.sum("events").alias("events"), F.count_if(F.col("events") > 0).alias("distinct_before"),
                                          F.count_if("then").alias("distinct_after"))


def successors(events: DataFrame, before: DataFrame, after: DataFrame, registry: DataFrame,
               group_col: str = "group") -> DataFrame:
    """Registry rows for the fingerprints that known errors only get once rules are added.

    The profile tables are as in :func:`added_rules_gain`.  A row sums up the events that
    will have its fingerprint, and ``replaced`` counts the fingerprints that they have now.
    Fingerprints that some event has now, or that ``registry`` holds, need no row.
    """
    rows = _with_more_rules(events, _longer_packs(before, after), group_col)
    rows = with_masking(rows, "shared", masked_col="__now", hits_col=None, enabled=F.col("base"))
    rows = with_masking(rows, "longer", masked_col="__then", hits_col=None, enabled=F.col("base") & F.col("changed"))
    order = F.struct("event_time", "event_id")
    shown = F.struct(F.substring("message", 1, STORED_CHARS).alias("sample_message"),
                     F.substring("__then", 1, STORED_CHARS).alias("sanitized_message"), F.col("release").alias("release_id"))
    # One row for each way from a fingerprint of today to its successor; unchanged events have none.
    moves = materialize(rows.groupBy(fingerprint_expr("__now").alias("now"),
                                     F.when(F.col("changed"), fingerprint_expr("__then")).alias("fingerprint"))
                        .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                             F.count(F.lit(1)).alias("n"), F.min(order).alias("order"), F.min_by(shown, order).alias("shown")),
                        "fingerprint_moves")
    held = moves.select(F.col("now").alias("fingerprint")).unionByName(registry.select("fingerprint"))
    return (moves.filter(F.col("fingerprint").isNotNull()).join(held, "fingerprint", "left_anti").groupBy("fingerprint")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("n").alias("occurrence_count"), F.min_by("shown", "order").alias("shown"),
                 F.count(F.lit(1)).alias("replaced"))
            .select("fingerprint", "first_seen", "last_seen", "occurrence_count", "shown.*", "replaced"))
