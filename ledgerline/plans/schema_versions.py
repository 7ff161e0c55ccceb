"""Registry of schema versions: approved schemas, and new ones that wait for approval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.stored_tables import StoredTable
from ledgerline.sources.feeds import FEEDS
from ledgerline.sources.landing import ORDER_FILE_COLUMNS

SCHEMA_REGISTRY_SCHEMA = ("dataset_name string, version_no int, schema_json string, "
                          "approval_status string, change_note string")


def feed_schema_versions(spark: SparkSession) -> DataFrame:
    """Approved version 1 of each feed's frozen schema."""
    rows = []
    for feed, fields in FEEDS.items():
        schema_json = "[" + ",".join(f'{{"name":"{n}","type":"{t}"}}' for n, t in fields) + "]"
        rows.append((feed, 1, schema_json, "APPROVED", "frozen feed schema"))
    orders = "[" + ",".join(f'{{"name":"{n}","type":"string"}}' for n in ORDER_FILE_COLUMNS) + "]"
    rows.append(("orders_tsv", 1, orders, "APPROVED", "approved order file layout"))
    return spark.createDataFrame(rows, SCHEMA_REGISTRY_SCHEMA)


def add_pending_versions(registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append candidate layouts not yet registered as PENDING versions
    numbered after each dataset's highest version."""
    new = candidates.join(registry.select("dataset_name", "schema_json"), ["dataset_name", "schema_json"],
                          "left_anti")
    top = registry.groupBy("dataset_name").agg(F.max("version_no").alias("__top"))
    numbered = (new.join(top, "dataset_name", "left")
                .withColumn("__rank", F.dense_rank().over(
                    Window.partitionBy("dataset_name").orderBy("schema_json")))
                .select("dataset_name", (F.coalesce("__top", F.lit(0)) + F.col("__rank")).cast("int").alias("version_no"),
                        "schema_json", F.lit("PENDING").alias("approval_status"), "change_note"))
    return registry.unionByName(numbered)


def latest_versions(registry: DataFrame) -> DataFrame:
    """Per dataset: the highest version and the highest APPROVED version."""
    return registry.groupBy("dataset_name").agg(
        F.max("version_no").alias("latest_version"),
        F.max(F.when(F.col("approval_status") == "APPROVED", F.col("version_no"))).alias("latest_approved_version"))


def register_versions(registry: StoredTable, candidates: DataFrame) -> DataFrame:
    """Store candidate schemas that are not known yet as PENDING versions; returns the registry's rows.

    A new registry starts with the approved schemas. Registering the same candidates again adds nothing."""
    known = registry.read() if registry.exists() else feed_schema_versions(candidates.sparkSession)
    updated = add_pending_versions(known, candidates)
    if registry.exists() and updated.count() == known.count():
        return known
    return registry.replace(updated)
