"""Masked forms of texts, for tests of what the jobs do with them; the masking itself has its own tests."""

from pyspark.sql import functions as F

from faultline.functions.masking import with_masking


def masked(spark, texts):
    """Sanitized text, fingerprint and applied rules of each distinct text."""
    rows = spark.createDataFrame([(t,) for t in sorted(set(texts))], "message STRING").repartition(8)
    rows = with_masking(rows, "message").withColumn("fp", F.sha2("sanitized", 256)).collect()
    return {r.message: (r.sanitized, r.fp, list(r.rules_applied)) for r in rows}
