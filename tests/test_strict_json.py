"""Only a text that is one JSON object counts as one."""

from faultline.functions.regex import compiles, flagged_pattern, replacement_ok
from faultline.operators.learning import parse_rule_replies
from pyspark.sql import functions as F


def test_replies_with_text_around_the_object_are_not_parsed(spark):
    # Replies made up for the test.
    rule = '{"rule_name": "job", "pattern": "job-\\\\w+", "replacement": "<JOB>", "flags": 0}'
    replies = {rule: True, f"```json\n{rule}\n```": True, f"{rule} Hope this helps": False, f"{rule} {rule}": False,
               '{"a": 1, "a": 2}': True, "[1]": False, '{"a": NaN}': False, "": False}
    rows = spark.createDataFrame([("s", str(i), 1, None, reply) for i, reply in enumerate([*replies, None])],
                                 "stream_id string, cluster_id string, attempt int, replied_at timestamp, reply string")
    got = {int(r.cluster_id): r for r in parse_rule_replies(rows).collect()}
    assert [got[i].parsed for i in range(len(got))] == [*replies.values(), False]
    assert (got[0].name, got[0].pattern) == ("job", "job-\\w+")


def test_verbose_pattern_may_end_in_a_comment(spark):
    row = spark.createDataFrame([("(a)b+ # comment", 64)], "p string, f int").select(
        flagged_pattern(F.col("p"), F.col("f")).alias("r")).select(
        compiles(F.col("r")).alias("ok"), replacement_ok(F.col("r"), F.lit("<$1>")).alias("one"),
        replacement_ok(F.col("r"), F.lit("<$2>")).alias("two")).first()
    assert (row.ok, row.one, row.two) == (True, True, False)
