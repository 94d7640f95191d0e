"""Rule-learning jobs over the queue, recorded proposer replies and profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import learning as ln
from faultline.operators import profiles as prof
from faultline.operators import queue as qu
from faultline.operators import registry as reg
from faultline.operators import trials
from faultline.operators import vectors as vec
from faultline.operators.events import accepted_events
from faultline.operators.golden import category_expr
from faultline.plans.detection import events_for_alerts
from faultline.sources.tables import read_table
from faultline.storage import append_new, materialize, run_dir, shared_dir, write_parquet

# The offline embedder spreads a message family less tightly than a trained
# model would, so the learning cycle clusters it with a wider radius.
HASHED_EPS = 0.3


def _validated(spark, data_dir, replies="rule_replies") -> DataFrame:
    members = ln.cluster_members(read_table(spark, data_dir, "pattern_queue"))
    return ln.validate_rules(ln.parse_rule_replies(read_table(spark, data_dir, replies)), members)


def parse_rule_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rule fields parsed from every recorded proposer reply."""
    return ln.parse_rule_replies(read_table(spark, data_dir, "rule_replies"))


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each proposed rule accepted or rejected against its cluster's members."""
    return _validated(spark, data_dir).drop("replied_at")


def merged_profiles(spark, data_dir, replies="rule_replies") -> DataFrame:
    new = ln.accepted_rules(_validated(spark, data_dir, replies))
    return ln.merge_stream_rules(read_table(spark, data_dir, "stream_profiles"), new)


def write_learned(spark: SparkSession, data_dir: str, replies: str, out: str) -> DataFrame:
    """Merge the rules of recorded replies into the profiles, then mark their clusters' patterns.

    Writes ``stream_profiles`` for later masking runs and only then ``pattern_queue``
    with the patterns of every answered cluster PROCESSED, so a run that fails
    in between leaves them to be learned from again.  Returns the profiles.
    """
    profiles = write_parquet(merged_profiles(spark, data_dir, replies), os.path.join(out, "stream_profiles"))
    queue = read_table(spark, data_dir, "pattern_queue")
    answered = read_table(spark, data_dir, replies).select("stream_id", "cluster_id").distinct()
    done = queue.join(answered, ["stream_id", "cluster_id"]).select(*qu.KEY, F.lit("PROCESSED").alias("status"), "cluster_id")
    write_parquet(qu.advance_pattern_status(queue, done), os.path.join(out, "pattern_queue"))
    return profiles


def merge_stream_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles with newly accepted rules appended and versions raised, written before the queue."""
    return write_learned(spark, data_dir, "rule_replies", out_dir or run_dir(spark, "merged_rules")).drop("rules_added")


def closed_loop_gain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per group: what one learning cycle over the recorded cluster replies gains in distinct fingerprints."""
    merged = write_learned(spark, data_dir, "cluster_replies", out_dir or run_dir(spark, "closed_loop"))
    gain = trials.added_rules_gain(accepted_events(read_table(spark, data_dir, "log_lines")),
                                   prof.load_stream_profiles(read_table(spark, data_dir, "stream_profiles")),
                                   prof.load_stream_profiles(merged))
    added = merged.select(F.col("stream_id").alias("log_group"), "rules_added")
    return gain.join(added, "log_group", "left").withColumn("rules_added", F.coalesce("rules_added", F.lit(0)))


def rule_rollout_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registry rows for the fingerprints that known errors get under newly learned rules.

    ``out_dir`` holds one rollout: the registry with these rows, and only then the merged
    profiles, so no masking run uses a rule before the registry knows its fingerprints.
    A rerun adds just what an interrupted one left out.
    """
    out = out_dir or run_dir(spark, "rule_rollout")
    registry = read_table(spark, data_dir, "fingerprint_registry")
    merged = materialize(merged_profiles(spark, data_dir, "cluster_replies").drop("rules_added"), "merged_profiles")
    rows = materialize(trials.successors(
        accepted_events(read_table(spark, data_dir, "log_lines")),
        prof.load_stream_profiles(read_table(spark, data_dir, "stream_profiles")), prof.load_stream_profiles(merged), registry),
        "successors")
    known = registry.select(*reg.REGISTRY_COLUMNS).unionByName(rows.select(*reg.REGISTRY_COLUMNS))
    append_new(known, os.path.join(out, "fingerprint_registry"), "fingerprint")
    append_new(merged, os.path.join(out, "stream_profiles"), "stream_id")
    return rows


def candidate_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: distinct fingerprints under current profiles and with accepted rules merged."""
    current = prof.load_stream_profiles(read_table(spark, data_dir, "stream_profiles"))
    merged_raw = merged_profiles(spark, data_dir)
    merged = prof.load_stream_profiles(merged_raw.drop("rules_added"))
    ev = accepted_events(read_table(spark, data_dir, "log_lines"))
    ev = prof.with_stream_masking(ev, current, group_col="group", trace=False, prefix="cur_")
    ev = prof.with_stream_masking(ev, merged, group_col="group", trace=False, prefix="new_")
    g = ev.groupBy(F.col("group").alias("log_group")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("cur_fingerprint").alias("distinct_current"),
        F.count_distinct("new_fingerprint").alias("distinct_merged"))
    added = merged_raw.select(F.col("stream_id").alias("log_group"), "rules_added")
    return (g.join(added, "log_group", "left")
            .select("log_group", "events", "distinct_current", "distinct_merged",
                    F.coalesce("rules_added", F.lit(0)).cast("int").alias("rules_added")))


def proposals(queue: DataFrame, replies: DataFrame, proposer: ln.ProposeFn | None = None) -> DataFrame:
    """Per cluster: the lowest accepted attempt of ``proposer``, asked twice at most.

    Without a proposer, recorded replies take its place, and clusters that have
    none get the offline template proposal.
    """
    members = ln.cluster_members(queue)
    samples = ln.proposal_samples(members)
    ok = ln.proposed_rules(members, proposer) if proposer else _recorded_rules(members, samples, replies)
    first = ok.groupBy("stream_id", "cluster_id").agg(F.min("attempt").alias("attempt"))
    chosen = ok.join(first, ["stream_id", "cluster_id", "attempt"]).dropDuplicates(
        ["stream_id", "cluster_id"])
    shown = samples.groupBy("stream_id", "cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("pattern_id", "message"))).alias("s"))
    return chosen.join(shown, ["stream_id", "cluster_id"], "left").select(
        "stream_id", "cluster_id", "attempt", "name", "pattern", "replacement", "flags",
        "replied_at", F.transform("s", lambda e: e["message"]).alias("samples"))


def _recorded_rules(members: DataFrame, samples: DataFrame, replies: DataFrame) -> DataFrame:
    recorded = ln.parse_rule_replies(replies.filter(F.col("attempt") <= ln.MAX_ATTEMPTS))
    answered = recorded.select("stream_id", "cluster_id").distinct()
    offline = (ln.template_proposals(samples)
               .join(answered, ["stream_id", "cluster_id"], "left_anti")
               .withColumn("replied_at", F.lit(None).cast("timestamp")))
    cands = recorded.unionByName(offline.select(*recorded.columns))
    return ln.validate_rules(cands, members).filter("accepted")


def propose_rules(spark: SparkSession, data_dir: str, proposer: ln.ProposeFn | None = None) -> DataFrame:
    """One validated rule per cluster from its ten 200-character samples, if any attempt passes."""
    return proposals(read_table(spark, data_dir, "pattern_queue"),
                     read_table(spark, data_dir, "rule_replies"), proposer).drop("replied_at")


def embed_patterns(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Embed every pending pattern's raw text; embedded rows become EMBEDDED, failures stay."""
    q = read_table(spark, data_dir, "pattern_queue")
    pending = q.filter(F.col("status") == "UNPROCESSED").dropDuplicates(list(qu.KEY))
    out = ln.embed_pending(pending, embedder)
    ok = F.col("embedding").isNotNull() & F.col("error").isNull()
    return out.select("stream_id", "pattern_id",
                      F.when(ok, F.lit("EMBEDDED")).otherwise(F.col("status")).alias("status"),
                      "embedding", "error")


def default_enrichment(alerts: DataFrame) -> DataFrame:
    """Offline enrichment: a short summary, a severity from the level, and a category."""
    text = F.col("sample_message")
    severity = (F.when(text.contains("ERROR"), F.lit("high"))
                .when(F.lower(text).contains("warn"), F.lit("medium")).otherwise(F.lit("low")))
    return alerts.withColumn("enrichment", F.struct(
        F.substring("sanitized_pattern", 1, 120).alias("summary"), severity.alias("severity"),
        category_expr(text).alias("category")))


def enrich_patterns(spark: SparkSession, data_dir: str, hook=None) -> DataFrame:
    """New-pattern alerts with enrichment from a hook; a failing hook leaves it null."""
    prior = read_table(spark, data_dir, "fingerprint_registry")
    alerts = reg.new_pattern_alerts(events_for_alerts(spark, data_dir), prior).drop("enrichment")
    if hook is None:
        return default_enrichment(alerts)
    return alerts.withColumn("enrichment", ln.model_enricher(hook)(
        F.col("sanitized_pattern"), F.col("sample_message")))


def learning_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   embedder=None, eps: float | None = None, min_samples: int = 2,
                   proposer: ln.ProposeFn | None = None) -> dict:
    """One learning run for all groups at once; returns its written outputs.

    Steps: embed what is pending (and re-embed unusable vectors), cluster the
    embedded rows per group, propose and validate one rule per cluster, write
    the merged profiles, and only then write the queue with clustered rows
    (noise included) marked PROCESSED.  Stored vectors of another length than
    the embedder's are embedded again.
    """
    dim = ln.vector_length(embedder) if embedder else qu.DIM
    shared_dir(spark)
    out = out_dir or run_dir(spark, "learning")
    eps = eps if eps is not None else (HASHED_EPS if embedder is None else 0.15)
    q = read_table(spark, data_dir, "pattern_queue")
    todo = qu.resume_learning_backlog(q, dim).filter(F.col("action") == "embed").select(*qu.KEY)
    pending = q.join(todo.distinct(), list(qu.KEY), "left_semi").dropDuplicates(list(qu.KEY))
    emb = write_parquet(ln.embed_pending(pending, embedder).select(*qu.KEY, "embedding", "error"),
                        os.path.join(out, "embedded"))
    ok = F.col("e.embedding").isNotNull() & F.col("e.error").isNull()
    q2 = (q.alias("q").join(emb.alias("e"), list(qu.KEY), "left")
          .select("stream_id", "pattern_id", "q.message", "q.sanitized_message", "q.ts",
                  F.when(ok, F.lit("EMBEDDED")).otherwise(F.col("q.status")).alias("status"),
                  F.when(ok, F.col("e.embedding")).otherwise(F.col("q.embedding")).alias("embedding"),
                  "q.cluster_id"))
    points = q2.filter((qu.norm_status(F.col("status")) == "EMBEDDED")
                       & qu.complete_vector(F.col("embedding"), dim)).dropDuplicates(list(qu.KEY))
    labels = write_parquet(vec.dbscan(points, eps, min_samples), os.path.join(out, "labels"))
    clustered = (q2.join(labels.select(*qu.KEY, F.col("cluster_id").alias("new_cluster")),
                         list(qu.KEY), "left")
                 .withColumn("cluster_id", F.coalesce("new_cluster", "cluster_id")))
    props = proposals(clustered, read_table(spark, data_dir, "rule_replies"), proposer)
    new_rules = ln.accepted_rules(props.withColumn("accepted", F.lit(True)))
    profiles = write_parquet(ln.merge_stream_rules(read_table(spark, data_dir, "stream_profiles"),
                                                   new_rules), os.path.join(out, "stream_profiles"))
    done = labels.select(*qu.KEY, F.lit("PROCESSED").alias("status"), "cluster_id")
    new_queue = write_parquet(qu.advance_pattern_status(q2, done), os.path.join(out, "pattern_queue"))
    groups = q.select("stream_id").union(profiles.select("stream_id")).distinct()
    counts = [
        emb.groupBy("stream_id").agg(
            F.count_if(F.col("embedding").isNotNull() & F.col("error").isNull()).alias("embedded"),
            F.count_if(F.col("embedding").isNull() | F.col("error").isNotNull()).alias("failed")),
        profiles.groupBy("stream_id").agg(F.sum("rules_added").alias("rules_generated")),
        done.groupBy("stream_id").agg(F.count(F.lit(1)).alias("processed")),
    ]
    summary = groups
    for c in counts:
        summary = summary.join(c, "stream_id", "left")
    summary = summary.select("stream_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                                            for n in ("embedded", "failed", "rules_generated",
                                                      "processed")])
    summary = write_parquet(summary, os.path.join(out, "summary"))
    return {"pattern_queue": new_queue, "stream_profiles": profiles, "summary": summary,
            "labels": labels}


def learn_stream_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily learning cycle; returns the updated pattern queue."""
    return learning_cycle(spark, data_dir)["pattern_queue"]


def learning_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, what one learning run did: embedded, failed, rules generated, processed."""
    return learning_cycle(spark, data_dir)["summary"]
