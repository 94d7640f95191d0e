"""Per-group profiles: rule validation, ordering, base switch."""

from pyspark.sql import functions as F

from faultline.operators import profiles as prof
from faultline.schemas import STREAM_PROFILES

# Profiles made up for the test, covering every skip reason.
RULES = [
    ("g1", [(0, "TENANT", r"\b(svc|acct)_[0-9]{3,4}\b", "$1_<ID>", 0),
            (1, "BAD_CLASS", "[a-z", "<X>", 0),
            (2, "PY_NAMED", "(?P<k>key)=[0-9]+", r"\g<k>=<N>", 0),
            (3, "NO_GROUP", "(code) [0-9]+", "$2 <N>", 0),
            (4, None, "x", "y", 0),
            (5, "TENANT", "svc", "S", 0),
            (6, "HOST", r"\b[a-z0-9.]+\.corp\.lan\b", "<HOST>", 2)], True),
    ("g2", [(0, "TENANT", r"\b(svc|acct)_[0-9]{3,4}\b", "$1_<ID>", 0)], False),
    ("g3", None, None),
]


def _profiles(spark):
    rows = [(s, [dict(ordinal=o, name=n, pattern=p, replacement=r, flags=f) for o, n, p, r, f in rules]
             if rules is not None else None, base, 3, None) for s, rules, base in RULES]
    return spark.createDataFrame(rows, STREAM_PROFILES)


def test_invalid_rules_have_first_reason(spark):
    got = {(r.stream_id, r.ordinal): r.reason
           for r in prof.invalid_profile_rules(_profiles(spark)).collect()}
    assert got == {("g1", 1): "bad_pattern", ("g1", 2): "bad_pattern", ("g1", 3): "bad_group_ref",
                   ("g1", 4): "missing_field", ("g1", 5): "duplicate_name"}


def test_loaded_profiles_keep_valid_rules_in_order(spark):
    got = {r.stream_id: r for r in prof.load_stream_profiles(_profiles(spark)).collect()}
    assert [x.name for x in got["g1"].rules] == ["TENANT", "HOST"]
    assert got["g1"].skipped == 5
    assert got["g3"].rules == [] and got["g3"].base_rules_enabled is True


def test_custom_rules_run_first_and_base_switch(spark):
    loaded = prof.load_stream_profiles(_profiles(spark))
    # Made-up log lines for three groups and one without a profile.
    ev = spark.createDataFrame([
        (1, "g1", "user svc_1234 at db1.corp.lan from 10.0.0.1"),
        (2, "g2", "user svc_1234 from 10.0.0.1"),
        (3, "g9", "user svc_1234 from 10.0.0.1"),
        (4, None, "user svc_1234 from 10.0.0.1")], "event_id INT, log_group STRING, message STRING")
    got = {r.event_id: r for r in prof.with_stream_masking(ev, loaded).collect()}
    assert got[1].sanitized == "user svc_<ID> at <HOST> from <IPv4>"
    assert got[1].rules_applied == ["TENANT", "HOST", "IPv4"]
    assert got[1].rule_version == 3
    assert got[2].sanitized == "user svc_<ID> from 10.0.0.1"
    assert got[2].rules_applied == ["TENANT"]
    assert got[3].sanitized == got[4].sanitized == "user svc_1234 from <IPv4>"
    assert got[3].rule_version == 0
    assert got[3].fingerprint == got[4].fingerprint


def test_table_profiles_never_fail_a_job(spark, sf001):
    from faultline.plans import profiles as plan
    n = plan.sanitize_by_stream(spark, sf001).agg(F.count("*")).first()[0]
    assert n > 0
    impact = plan.rule_change_impact(spark, sf001).collect()
    assert all(r.distinct_after <= r.events and r.ratio_after >= 1 for r in impact)
