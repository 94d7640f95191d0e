"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import language_id, ngram_join, packing, secret_scan
from faultline.llm.membership import not_among
from faultline.llm.tables import read, tokenizer_file
from faultline.storage import materialize, run_dir, write_parquet

END_ID = 1
#: Rows that pass between Spark and Python at once.  Each running task holds several such batches of whole texts.
BATCH_ROWS = "1000"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones teach.

    Texts without a letter go, and those that score lower than nearly all labelled ones.
    """
    model, found = language_id.train(docs), F.col("__language")
    # Every text is scored once, for the least score and for the choice.
    rated = materialize(docs.withColumn("__language", language_id.language(F.col("text"), model)), "rated_documents")
    least = language_id.least_score(rated)
    return rated.filter((found["lang_pred"] != language_id.UNKNOWN) & (found["score"] >= least)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies: 80% of their 5-word shingles in common.

    Every row counts as a document.  If ids are missing or repeat, rows are told apart by a number.
    """
    rows, key = docs, "doc_id"
    if not docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or doc_id is null").isEmpty():
        # The numbers are written once, as they could change when rows are read anew.
        rows, key = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_rows"), "__row"
    classes = ngram_join.similar_texts(rows, key=key, words=5, percent=80)
    copies = materialize(classes.filter(F.col(key) != F.col("component_id")).select(key), "copies")
    return not_among(rows, copies, key).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; a null text stays null."""
    found = docs.withColumn("__spans", secret_scan.secret_spans(F.col("text"))["all"])
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("__spans")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``; each stage's table is written and read again."""
    docs, folder = read(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = write_parquet(stage(spark, docs, data_dir), f"{folder}/{name}")
    finally:
        spark.conf.set(setting, before)
    return docs
