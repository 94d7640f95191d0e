"""Row filters: literal, case-insensitive exclusion and the error-marker filter."""

from pyspark.sql import functions as F

from faultline.functions.masking import normalize_whitespace_expr
from faultline.operators.filters import exclude_patterns, parse_phrase_list, select_error_logs
from faultline.sources.tables import read_table


def test_phrase_list_parsing():
    assert parse_phrase_list(" a , ,B,, c ") == ("a", "B", "c")
    assert parse_phrase_list("") == ()


def test_exclusion_ignores_case_and_is_literal(spark, odd):
    lines = read_table(spark, odd, "log_lines")
    a = sorted(exclude_patterns(lines, ("unable TO upload to api", "FRIENDLY_reason:")).collect())
    b = sorted(exclude_patterns(lines.withColumn("message", F.upper("message")),
                                ("Unable to upload to API", "friendly_reason:"))
               .select("event_id").collect())
    assert [r.event_id for r in a] == sorted(r.event_id for r in b)
    # A made-up line whose text looks like a regex, to show phrases are literals.
    df = spark.createDataFrame([(1, "a.c"), (2, "abc"), (3, None)], "event_id INT, message STRING")
    kept = sorted(r.event_id for r in exclude_patterns(df, (".",)).collect())
    assert kept == [2, 3]
    assert exclude_patterns(df, ()).count() == 3


def test_error_marker_reads_json_message_field(spark):
    # Made-up lines: plain text, JSON with and without a string message field.
    df = spark.createDataFrame([
        (1, "2025 ERROR x"), (2, "2025 error x"), (3, '{"message": "ERROR y", "level": "INFO"}'),
        (4, '{"message": "ok", "level": "ERROR"}'), (5, '{"message": 5, "level": "ERROR"}'),
        (6, '{"message": "ERROR friendly_reason: z"}'), (7, None)],
        "event_id INT, message STRING")
    kept = sorted(r.event_id for r in select_error_logs(df).collect())
    assert kept == [1, 3, 5]


def test_normalize_is_idempotent_on_the_table(spark, odd):
    lines = read_table(spark, odd, "log_lines").select(normalize_whitespace_expr("message").alias("m"))
    twice = lines.select(normalize_whitespace_expr("m").alias("m2"), "m")
    assert twice.filter(~F.col("m").eqNullSafe(F.col("m2"))).count() == 0


def test_message_field_counts_only_in_whole_json_objects(spark):
    # Made-up lines; the marker stands inside the field, outside it, or in one of two repeated keys.
    lines = {'{"message": "fine"} ERROR after it': True, '\r\n {"message": "fine", "level": "ERROR"}': False,
             '\n{"message": "ERROR x"}\t': True, '{"message": "fine", "message": "ERROR"}': True,
             '{"message": "ERROR", "message": "fine"}': False, '{"message": 5, "level": "ERROR"}': True,
             '{"message": null, "level": "ERROR"}': True, '{"message": "fine"} {"level": "ERROR"}': True, '["ERROR"]': True,
             '{"message": "\\u0045RROR"}': True, '{"message": "ERROR", "note": "friendly_reason:"}': True, "{ERROR": True}
    df = spark.createDataFrame(list(enumerate(lines)), "event_id INT, message STRING")
    assert sorted(r.event_id for r in select_error_logs(df).collect()) == [i for i, kept in enumerate(lines.values()) if kept]
