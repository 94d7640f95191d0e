"""Corpus audit, export readers and golden samples."""

import os
from collections import Counter

from faultline.operators import corpus as cp
from faultline.operators import golden as gd
from faultline.plans import audit
from faultline.sources.export import read_log_export, write_log_export
from faultline.sources.tables import read_table
from masked import masked


def _corpus_brute(spark, d):
    out = []
    for r in read_table(spark, d, "log_export_rows").orderBy("position").collect():
        text = r.at_message or r.message
        if text:
            out.append((r.position, text.strip()))
    return out


def test_corpus_and_summary_match_brute_force(spark, odd):
    corpus = _corpus_brute(spark, odd)
    got = audit.read_log_export(spark, odd).orderBy("position").collect()
    assert [(r.position, r.text) for r in got] == corpus
    fps = {fp for _, fp, _ in masked(spark, [t for _, t in corpus]).values()}
    s = audit.compression_summary(spark, odd).first()
    assert (s.total_rows, s.distinct_fingerprints) == (len(corpus), len(fps))
    assert abs(s.ratio - len(corpus) / len(fps)) < 1e-12


def test_top_examples_and_hits_match_brute_force(spark, sf001):
    corpus = _corpus_brute(spark, sf001)
    forms = masked(spark, [t for _, t in corpus])
    by_fp = {}
    hits = Counter()
    for pos, t in corpus:
        clean, fp, rules = forms[t]
        by_fp.setdefault(fp, []).append(pos)
        hits.update(set(rules))
    order = sorted(by_fp, key=lambda fp: (-len(by_fp[fp]), by_fp[fp][0]))[:5]
    top = audit.top_fingerprints(spark, sf001).orderBy("rank").collect()
    assert [r.fingerprint for r in top] == order
    ex = audit.fingerprint_examples(spark, sf001).collect()
    assert len(ex) == sum(min(3, len(v)) for v in by_fp.values())
    got_hits = {r.rule_name: r.messages for r in audit.rule_hit_frequency(spark, sf001).collect()}
    assert got_hits == dict(hits)


def test_export_forms_give_the_same_rows(spark, sf001, scratch_dir):
    rows = read_table(spark, sf001, "log_export_rows")
    write_log_export(rows, os.path.join(scratch_dir, "jsonl"), "jsonl")
    write_log_export(rows, os.path.join(scratch_dir, "pq"), "parquet")
    a = sorted(read_log_export(spark, os.path.join(scratch_dir, "jsonl"), "jsonl").collect())
    b = sorted(read_log_export(spark, os.path.join(scratch_dir, "pq"), "parquet").collect())
    assert a == b == sorted(rows.collect())


def test_json_array_export(spark, scratch_dir):
    # A made-up export array with @message, message-only and empty records.
    path = os.path.join(scratch_dir, "export.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[{"@message": " ERROR a 10.0.0.1 \\n"}, {"message": "ERROR b"},'
                 ' {"@message": "", "message": null}, {"@message": "  "}]')
    df = cp.corpus_text(read_log_export(spark, path, "json"))
    assert [r.text for r in df.orderBy("position").collect()] == ["ERROR a 10.0.0.1", "ERROR b", ""]


def test_stratified_sample_quotas_and_seed(spark, sf001):
    s1 = audit.stratified_sample(spark, sf001, seed=7).collect()
    s2 = audit.stratified_sample(spark, sf001, seed=7).collect()
    assert sorted(s1) == sorted(s2)
    assert len({r.position for r in s1}) == len(s1) == 50
    cands = Counter(r.category for r in gd.golden_candidates(
        read_table(spark, sf001, "log_export_rows")).collect())
    got = Counter(r.category for r in s1)
    for c in gd.CATEGORIES:
        assert got[c.label] == min(c.quota, cands[c.label])


def test_drift_and_health(spark, sf001):
    drift = audit.fingerprint_drift(spark, sf001).collect()
    forms = masked(spark, [r.message for r in drift])
    for r in drift:
        clean, fp, rules = forms[r.message]
        assert r.actual_fingerprint == fp
        assert r.drifted == (r.expected_fingerprint != fp)
        assert r.actual_sanitized == clean[:300]
    health = {r.category: r for r in audit.category_health(spark, sf001).collect()}
    for c in gd.REQUIRED_CATEGORIES:
        assert c in health


def test_categories_first_match_wins(spark):
    # Made-up messages hitting overlapping category tests.
    df = spark.createDataFrame([("Unauthorized exception via mimecast",), ("MIMECAST poll",),
                                ("cloudint.api generic error",), ("cloudint.api ok",), ("plain",)],
                               "message STRING")
    got = [r.category for r in gd.categorize(df).collect()]
    assert got == ["unauthorized", "mimecast", "api_error", "other", "other"]
