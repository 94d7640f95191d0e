"""Jobs of ``(spark, data_dir)`` that run the corpus operators over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (byte_bpe, collocations, hard_negatives, language_id, neighbours, ngram_join, packing, secret_scan,
                           sharding, token_counts, url_filter, warc)
from faultline.llm.tables import read, tokenizer_file
from faultline.storage import run_dir

CONTEXT_TOKENS = 4096
URL_RULES = (url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096 tokens."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(read(spark, data_dir, "documents"), ranks), ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1,
                        with_ids=False)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of a layout for 64, and its shard if there were one more."""
    rows = sharding.shard_documents(read(spark, data_dir, "documents"), sharding.even_tree(40), sharding.even_tree(41),
                                    sharding.even_tree(64))
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list their captures as the archives' merged index has them.

    Pages without an id keep none.
    """
    path = warc.write_archives(read(spark, data_dir, "pages"), run_dir(spark, "archives"))
    number = lambda name: F.when(~F.startswith(name, F.lit(warc.RECORD_ID + warc.KEYLESS)),
                                 F.replace(name, F.lit(warc.RECORD_ID), F.lit("")).cast("long"))
    return warc.capture_index(spark, path).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"), "url", "url_key", "captured_at")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and digests of the secrets in every document."""
    found = read(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    counts = [F.size(F.filter("found.known", lambda s, n=n: s["rank"] == n)).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(F.col("found.known")).cast("binary"), 256)
                        .alias("base_sha256"), secret_scan.span_list(F.col("found.all")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), is_query="vec_id % 100 = 0")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = language_id.train(docs.filter(~F.col("held_out")))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies: 4-word shingle sets at least 85% alike, linked through others."""
    return ngram_join.similar_texts(read(spark, data_dir, "documents"), words=4, percent=85)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two and three words in each language."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector's label is moved on by one of ten."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read(spark, data_dir, "embeddings").withColumn("label", label), "vec_id % 100 = 0")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the URL rule that fits it, and whether to keep it."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES)
