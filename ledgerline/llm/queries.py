"""Corpus jobs over the stored tables: each takes the session and the data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, license_scan, mixing, near_documents, near_vectors, quality, repeated_bytes, repeated_words, secret_scan, sharding, text_search, url_filter
from ledgerline.plans.common import store_table
from ledgerline.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
LEAST_QUALITY = 0.3
LICENSE_PHRASES = [("mit", "mit license", True), ("apache", "apache license", True), ("gpl", "general public license", True)]


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of the benchmark, and which items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.filter_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in 40 shards of near-equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"),
                         F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def is_held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = quality.train_quality(docs.filter(~is_held_out()), read_table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from each document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    sized = store_table(sized, "document_sizes")  # the mix reads them twice, the texts only once
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 85 percent or more."""
    return near_documents.group_near_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("text_hash")


def near_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors.link_near_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its 400-byte strings that stand elsewhere too."""
    left = repeated_bytes.remove_repeated_strings(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its 50-word passages that an earlier one has."""
    left = repeated_words.remove_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return text_search.search_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names a license, and which licenses its phrases and notices stand for."""
    templates = license_scan.license_templates(spark, [*LICENSE_PHRASES, *license_scan.LICENSES])
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]), templates)
    named = F.filter("passages", lambda p: p["template"].isin([phrase for _, phrase, _ in LICENSE_PHRASES]))
    starts = F.transform("named", lambda p: p["start"].cast("long"))
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        license_scan.labels_of(F.col("named")).alias("base_labels"), license_scan.labels_of(F.col("passages")).alias("labels"),
        F.coalesce(F.array_max(F.transform("passages", lambda p: p["share"])), F.lit(0.0)).alias("score"))
