"""Base rule pack: exact cases, ordering quirks, and laws that every masked line keeps."""

import hashlib
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from faultline.functions.masking import normalize_whitespace_expr, with_masking
from faultline.functions.rules import BASE_RULE_NAMES, BASE_RULES, Rule
from faultline.plans import detection

# Made-up lines for the test, one or more per rule and ordering quirk, with the
# exact masked text each must give.
CASES = [
    ('{"rawmsg" : "2 a b ACCEPT"}', '{"rawmsg":"<VPC-FLOW-RECORD>"}'),
    ("at 2025-03-09T08:07:06.543Z ok", "at <TIMESTAMP> ok"),
    ("at 2025-03-09 08:07:06 ok", "at 2025-03-09 08:07:06 ok"),
    ("req 0a1b2c3d-1111-4abc-8def-00112233aabb", "req <UUID>"),
    ("from 203.0.113.9:8443", "from <IPv4>:8443"),
    ("nic eni-0abc12de", "nic <ENI-ID>"),
    ("t=1712345678901", "t=<EPOCH>"),
    ("acct 170000000000", "acct <EPOCH>"),
    ("acct 444455556666", "acct <AWS-ACCOUNT>"),
    ("acct 44445555666", "acct 44445555666"),
    ("S-1-5-21-111111111-222222222-500", "<SID>"),
    ("S-1-5-21-111111111-1700000000-500", "<SID><EPOCH>-500"),
    ("rc=0xBEEF alt=0xFF", "rc=<HEX> alt=0xFF"),
    ("dstport=8443 port=443", "dstport=<PORT> port=443"),
    ("report 2024", "report <PORT>"),
    ("ThreadId=0A2F", "ThreadId=<THREAD>"),
    ("trace_id=abababababababababababababababab", "trace_id=<TRACE-ID>"),
    ("open D:\\data\\a.txt failed", "open <WIN-PATH> failed"),
    ("copy /tmp/a/b.txt /etc/hosts", "copy <LINUX-PATH> /etc/hosts"),
    ("rows 54321 of 4321", "rows <NUM> of 4321"),
    ('{"n":"42"}', '{"n":"<NUM>"}'),
    ('{"n": 42}', '{"n": <NUM>}'),
    ('"n":42', '"n":42'),
    ("AADSTS12345", "AADSTS<CODE>"),
    ('{"questionname":"a.example.org"}', '{"questionname":"<HOSTNAME>"}'),
    ('{"Xid":"be0f"}', '{"Xid":"<HEX-ID>"}'),
    ('{"Xid":"1234"}', '{"Xid":"<NUM>"}'),
    ('{"InfoMsg": "any text"}', '{"infomsg":"<DNS-MSG>"}'),
    ("took 12.345 not 1.25", "took <FLOAT> not 1.25"),
    ("took 0.123456", "took 0.<NUM>"),
    ("db1.example.com in app.jobs.sync", "<FQDN> in app.jobs.sync"),
    ("java.io.IOException", "<FQDN>.IOException"),
    ('{"agentversion":"v2.1"}', '{"<agent-key>":"<VERSION>"}'),
]


def _mask(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, message STRING")
    out = with_masking(df, "message").withColumn("fingerprint", F.sha2("sanitized", 256))
    return {r.i: r for r in out.collect()}


def test_each_rule_case(spark):
    got = _mask(spark, [c for c, _ in CASES])
    for i, (text, expected) in enumerate(CASES):
        assert got[i].sanitized == expected, text


def test_trace_counts_matches_that_do_not_change_text(spark):
    # The text already holds the replacement, so the rule matches without changing it.
    got = _mask(spark, ['{"rawmsg":"<VPC-FLOW-RECORD>"}', "nothing to mask"])
    assert got[0].rules_applied == ["VPC_FLOW_RAWMSG"]
    assert got[1].rules_applied == []


def test_fingerprint_laws(spark):
    texts = ["2025-01-01T00:00:00.123Z ERROR  down  from 10.0.0.1",
             "2026-02-02T11:22:33.999999Z ERROR down from 192.168.1.200 ",
             "2025-01-01T00:00:00.123Z ERROR up from 10.0.0.1",
             "2025-01-01T00:00:00.123Z error down from 10.0.0.1"]
    got = _mask(spark, texts)
    assert got[0].fingerprint == got[1].fingerprint
    assert got[0].fingerprint != got[2].fingerprint
    assert got[0].fingerprint != got[3].fingerprint


def test_whitespace_only_hashes_as_empty(spark):
    # Odd rows made up for the test: blank, tab/CR/LF, ideographic and unit-separator spaces.
    got = _mask(spark, [" \t\r\n ", "\u3000\x1f", ""])
    for r in got.values():
        assert r.sanitized == ""
        assert r.fingerprint == hashlib.sha256(b"").hexdigest()


def test_unicode_digits_and_boundaries(spark):
    # Made-up text: Arabic-Indic digits count as digits; a letter before a digit run blocks a match.
    cases = [("took \u0661\u0662.\u0661\u0662\u0663", "took <FLOAT>", ["FLOAT_VALUE"]),
             ("x12345 and é12345 and _12345", "x12345 and é12345 and _12345", []),
             ("port\u00a08443", "port <PORT>", ["PORT_NUMBER"])]
    got = _mask(spark, [text for text, _, _ in cases])
    for i, (_, clean, hits) in enumerate(cases):
        assert (got[i].sanitized, got[i].rules_applied) == (clean, hits)


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("  a \t b\u3000c\x1c ",)], "m STRING")
    once = df.select(normalize_whitespace_expr("m").alias("m"))
    twice = once.select(normalize_whitespace_expr("m").alias("m"))
    assert once.first().m == "a b c" == twice.first().m


# What no line may still hold once masked.
LEFT_OVER = re.compile(r"(?a:\b\d{5,10}\b|\b0x[0-9a-f]{4,}\b|\b(?:\d{1,3}\.){3}\d{1,3}\b)|/(?:var|opt|usr|tmp)/\w"
                       r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|AADSTS\d{4}")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_line_of_a_table_is_masked(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = detection.sanitize_logs(spark, data_dir).collect()
    msgs = dict(detection._messages(spark, data_dir).collect())
    assert len(rows) == len(msgs)
    seen = set()
    for r in rows:
        assert not LEFT_OVER.search(r.sanitized), r.sanitized
        assert r.sanitized == " ".join(r.sanitized.split())
        assert r.fingerprint == hashlib.sha256(r.sanitized.encode()).hexdigest()
        assert bool(r.rules_applied) or r.sanitized == " ".join(msgs[r.event_id].split())
        positions = [BASE_RULE_NAMES.index(name) for name in r.rules_applied]
        assert positions == sorted(set(positions))
        seen.update(r.rules_applied)
    assert len(seen) > 15


def test_needed_literals_never_hide_a_match(spark, sf001, odd):
    """Rules give the same text and trace when their regex runs on every line."""
    made_up = spark.createDataFrame([(c,) for c, _ in CASES] + [(None,), ("",), ("threadid:0A2F",)], "message STRING")
    lines = made_up
    for folder in (sf001, odd):
        lines = lines.unionByName(spark.read.parquet(f"{folder}/log_lines.parquet").select("message"))
    rows = with_masking(lines, "message", masked_col="guarded", hits_col="guarded_hits")
    rows = with_masking(rows, "message", [replace(r, needs="") for r in BASE_RULES], masked_col="plain", hits_col="plain_hits")
    rows = with_masking(rows, "message", masked_col="untraced", hits_col=None)
    same = F.col("guarded").eqNullSafe(F.col("plain")) & F.col("untraced").eqNullSafe(F.col("plain"))
    assert rows.filter(~same | (F.col("guarded_hits") != F.col("plain_hits"))).count() == 0


def test_any_number_of_rules_can_be_traced(spark):
    rules = [Rule(f"r{i}", f"<{i}>", f"<{i + 1}>") for i in range(70)]
    row = with_masking(spark.createDataFrame([("a <3> b",)], "message STRING"), "message", rules).first()
    assert row.sanitized == "a <70> b" and row.rules_applied == [f"r{i}" for i in range(3, 70)]
