"""Reply parsing, rule validation, profile merging and the closed learning loop."""

import datetime as dt

from pyspark.sql import functions as F

from faultline.operators import learning as ln
from faultline.operators import profiles as prof
from faultline.schemas import RULE_REPLIES, STREAM_PROFILES

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

# Replies made up for the test, one per parsing or validation outcome.
REPLIES = [
    ("s", "c1", 1, '```json\n{"rule_name": "JOB", "pattern": "job-[a-z0-9]{4}", "replacement": "<JOB>", "flags": 0}\n```'),
    ("s", "c2", 1, 'Here it is:\n```\n{"name": "X", "pattern": "x", "replacement": "y", "flags": 0}\n```'),
    ("s", "c3", 1, '{"name": "NOFLAGS", "pattern": "a", "replacement": "b"}'),
    ("s", "c4", 1, '{"name": "BAD", "pattern": "[a-z", "replacement": "b", "flags": 0}'),
    ("s", "c5", 1, '{"name": "PY", "pattern": "(?P<k>a)", "replacement": "b", "flags": 0}'),
    ("s", "c6", 1, '{"name": "GRP", "pattern": "(a)", "replacement": "$2", "flags": 0}'),
    ("s", "c7", 1, '{"name": "EMPTY", "pattern": "\\\\b", "replacement": "", "flags": 0}'),
    ("s", "c8", 1, '{"name": "MISS", "pattern": "zzz", "replacement": "q", "flags": 0}'),
    ("s", "c9", 1, "no json at all"),
]
MEMBERS = [("s", c, f"p{c}", "ERROR job-ab12 failed at step 3") for c in
           ("c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8", "c9")]


def _replies(spark):
    return spark.createDataFrame([(s, c, a, r, T0) for s, c, a, r in REPLIES], RULE_REPLIES)


def _members(spark):
    return spark.createDataFrame(MEMBERS, "stream_id STRING, cluster_id STRING, pattern_id STRING, message STRING")


def test_parse_and_validate_reasons(spark):
    parsed = {r.cluster_id: r for r in ln.parse_rule_replies(_replies(spark)).collect()}
    assert parsed["c1"].parsed and parsed["c1"].name == "JOB"
    assert not parsed["c2"].parsed and parsed["c2"].name is None
    assert parsed["c3"].flags is None
    got = {r.cluster_id: (r.accepted, r.reason)
           for r in ln.validate_rules(ln.parse_rule_replies(_replies(spark)), _members(spark)).collect()}
    assert got == {"c1": (True, None), "c2": (False, "unparsed"), "c3": (False, "missing_key"),
                   "c4": (False, "bad_pattern"), "c5": (False, "bad_pattern"),
                   "c6": (False, "bad_group_ref"), "c7": (False, "matches_empty"),
                   "c8": (False, "no_sample_match"), "c9": (False, "unparsed")}


def _rule(stream, name, t):
    return (stream, name, "x", "y", 0, T0 + dt.timedelta(minutes=t), f"c{t}")


def test_merge_versions(spark):
    schema = ("stream_id STRING, name STRING, pattern STRING, replacement STRING, flags INT, "
              "replied_at TIMESTAMP, cluster_id STRING")
    empty = spark.createDataFrame([], STREAM_PROFILES).drop("updated_at")
    v1 = ln.merge_stream_rules(empty, spark.createDataFrame([_rule("s", "A", 1)], schema))
    r1 = v1.first()
    assert (r1.rule_version, r1.base_rules_enabled, [x.name for x in r1.custom_rules]) == (1, True, ["A"])
    v1b = ln.merge_stream_rules(v1.drop("rules_added"), spark.createDataFrame([_rule("s", "A", 2)], schema))
    assert v1b.first().rule_version == 1
    v2 = ln.merge_stream_rules(v1b.drop("rules_added"), spark.createDataFrame(
        [_rule("s", "B", 3), _rule("s", "C", 4)], schema)).first()
    assert v2.rule_version == 2
    assert [(x.ordinal, x.name) for x in v2.custom_rules] == [(0, "A"), (1, "B"), (2, "C")]


def test_closed_loop_learned_rule_collapses_fingerprints(spark):
    # Made-up member messages of one family whose job ids no base rule masks.
    msgs = [f"ERROR worker job-{k}x crashed in phase alpha" for k in ("ab", "cd", "ef", "gh")]
    members = spark.createDataFrame([("s", "c1", f"p{i}", m) for i, m in enumerate(msgs)],
                                    "stream_id STRING, cluster_id STRING, pattern_id STRING, message STRING")
    props = ln.template_proposals(ln.proposal_samples(members))
    checked = ln.validate_rules(props, members).filter("accepted")
    assert checked.count() == 1
    new = checked.withColumn("replied_at", F.lit(T0))
    empty = spark.createDataFrame([], STREAM_PROFILES).drop("updated_at")
    merged = ln.merge_stream_rules(empty, ln.accepted_rules(new)).drop("rules_added")
    ev = spark.createDataFrame([(i, "s", m) for i, m in enumerate(msgs)],
                               "event_id INT, log_group STRING, message STRING")
    before = prof.with_stream_masking(ev, prof.load_stream_profiles(empty)).select("fingerprint").distinct().count()
    after = prof.with_stream_masking(ev, prof.load_stream_profiles(merged)).select("fingerprint").distinct().count()
    assert before == 4 and after == 1


def test_embedder_failures_stay_pending(spark):
    def broken(texts):
        raise RuntimeError("model unavailable")

    df = spark.createDataFrame([("s", "p1", "ERROR a")], "stream_id STRING, pattern_id STRING, message STRING")
    out = ln.embed_pending(df, broken).first()
    assert out.embedding is None and out.error == "RuntimeError"
    ok = ln.embed_pending(df).first()
    assert len(ok.embedding) == 64


def test_replies_with_repeated_keys_keep_the_last(spark):
    # A reply made up for the test.
    reply = '{"name": "A", "name": "JOB", "pattern": "job-[a-z0-9]{4}", "replacement": "<JOB>", "flags": 2, "flags": 0}'
    rows = spark.createDataFrame([("s", "c1", 1, reply, T0)], RULE_REPLIES)
    got = ln.validate_rules(ln.parse_rule_replies(rows), _members(spark)).first()
    assert (got.name, got.flags, got.accepted) == ("JOB", 0, True)


def test_proposer_is_asked_again_only_where_its_first_reply_failed(spark, scratch_dir):
    good = '{"name": "JOB", "pattern": "job-[a-z0-9]{4}", "replacement": "<JOB>", "flags": 0}'

    def proposer(clusters):
        """A made-up proposer: it can't read batches, and fails on a cluster's first call if that mentions a disk."""
        import os
        if len(clusters) > 1:
            raise ValueError("one cluster at a time")
        name = "".join(c for c in clusters[0][0] if c.isalpha())
        calls = len([f for f in os.listdir(scratch_dir) if f.startswith(name + "-")])
        open(os.path.join(scratch_dir, f"{name}-{calls}"), "w").close()
        if "never" in clusters[0][0] or ("disk" in clusters[0][0] and calls == 0):
            return ["no idea"]
        return [good]

    members = spark.createDataFrame(
        [("s", c, f"p{i}", f"ERROR job-ab1{i} {text}") for c, text in (("c1", "net"), ("c2", "disk"), ("c3", "never")) for i in range(2)],
        "stream_id STRING, cluster_id STRING, pattern_id STRING, message STRING").coalesce(1)
    rules = ln.proposed_rules(members, proposer).collect()
    assert sorted((r.cluster_id, r.attempt, r.name) for r in rules) == [("c1", 1, "JOB"), ("c2", 2, "JOB")]
    import os
    calls = os.listdir(scratch_dir)
    assert sorted(sum(part in name for name in calls) for part in ("net", "disk", "never")) == [1, 2, 2]


def test_learning_cycle_takes_vector_length_and_rules_from_its_models(spark, odd):
    from faultline.operators.queue import norm_status
    from faultline.plans.learning import learning_cycle

    def embedder(texts):
        """Made-up vectors of 3 values: texts with the same first word are alike."""
        return [[1.0, float(len(t.split()[0]) if t.split() else 0), 1.0] for t in texts]

    def proposer(clusters):
        return ['{"name": "LEARNED", "pattern": "ERROR", "replacement": "<E>", "flags": 0}'] * len(clusters)

    out = learning_cycle(spark, odd, embedder=embedder, proposer=proposer)
    summary = out["summary"].collect()
    assert sum(r.embedded for r in summary) > 0 and sum(r.processed for r in summary) >= sum(r.embedded for r in summary)
    assert sum(r.rules_generated for r in summary) > 0
    assert {len(r.embedding) for r in out["pattern_queue"].filter(norm_status(F.col("status")) == "PROCESSED")
            .join(out["labels"].select("stream_id", "pattern_id"), ["stream_id", "pattern_id"], "left_semi").collect()} == {3}
