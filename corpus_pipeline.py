"""Prepares the documents for training: five stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, near_documents, quality, sharding
from ledgerline.llm.queries import LEAST_QUALITY, is_held_out
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table


# What a Python worker holds at once; some texts are very long.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def bounded_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches from now on, so that workers stay small."""
    for name, value in BATCH_LIMITS.items():
        spark.conf.set(name, value)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    bounded_batches(spark)
    model = quality.train_quality(docs.filter(~is_held_out()), read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles agree to 80 percent or more; rows with equal id and text stay once."""
    bounded_batches(spark)
    kept = near_documents.group_near_documents(docs, percent=80, shingle_words=5).filter("kept").select(F.col("doc_id").alias("kept_id"), "text_hash")
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the benchmark's passages."""
    bounded_batches(spark)
    clean = decontamination.remove_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mixing.mix_sources(docs.withColumn("size", mixing.count_words(F.col("text"))))
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.filter("copies > 0").withColumn("copy", repeats).select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-copies", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents after all stages; each stage's result is stored in the shared folder and reread.

    The last result is stored with a folder for each shard. The session's settings are as before afterwards."""
    before = {name: spark.conf.get(name, None) for name in BATCH_LIMITS}
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus_pipeline")
    try:
        for number, (_, stage) in enumerate(STAGES):
            path, out = f"{folder}/{number}", stage(spark, docs, data_dir)
            out.write.partitionBy(*["shard"] if stage is place_in_shards else []).parquet(path)
            docs = spark.read.schema(out.schema).parquet(path).select(*out.columns)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return docs
