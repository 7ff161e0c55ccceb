"""Structural audit of the bronze layer: load metadata, rescued data and unexpected attributes of every table and feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import METRIC_COLUMNS, missing_columns
from ledgerline.plans.common import DEFAULT_DQ_RUN_ID
from ledgerline.plans.silver import store_metrics
from ledgerline.session import new_work_dir, path_join
from ledgerline.sources.feeds import FEEDS, parse_feed
from ledgerline.sources.tables import CHANGE_LOGS, EVENT_FEED, LANDING_LINES, read_table

STAMPS = ("_ingest_ts", "bronze_load_date")
CATEGORY = "Schema and Structural Checks"
FEED_TABLES = {"review_feed": "reviews", "catalog_feed": "catalog", "product_event_feed": "product_events"}


def bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All change logs and feeds by name; the landed JSON feeds as their loads store them."""
    tables = {log.table: read_table(spark, data_dir, log.table) for log in CHANGE_LOGS.values()}
    tables[EVENT_FEED] = read_table(spark, data_dir, EVENT_FEED)
    lines = read_table(spark, data_dir, LANDING_LINES)
    for name, feed in FEED_TABLES.items():
        tables[name] = parse_feed(lines, feed).withColumns({"_ingest_ts": F.current_timestamp(), "bronze_load_date": F.current_date()})
    return tables


def audit_structure(tables: dict[str, DataFrame], out_dir: str, dq_run_id: str) -> DataFrame:
    """Metrics per table and rule, added to the quality audit under ``out_dir``; failing rows go to ``structure_rejects``.

    A table with a ``_source_file`` column is a feed. Load metadata must be there (DQ001), and a feed must have no rescued
    data (DQ001, DQ002, DQ004). One job reads every table once: it writes the failing rows, as JSON with the names of the
    columns they lack, while Spark counts them."""
    spark = next(iter(tables.values())).sparkSession
    parts, counts, rules = [], [], []
    for name, rows in tables.items():
        feed = "_source_file" in rows.columns
        rescued = F.col("_rescued_data") if feed else F.lit(None).cast("string")
        missing = F.nullif(missing_columns([*STAMPS, *(["_source_file"] if feed else [])]), F.lit(""))
        failing = missing.isNotNull() | rescued.isNotNull()
        parts.append(rows.select(F.lit(name).alias("table_name"), missing.alias("missing_columns"), rescued.alias("rescued_data"),
                                 F.when(failing, F.to_json(F.struct("*"))).alias("row")))
        mine = F.col("table_name") == name
        counts += [F.count_if(mine).alias(f"{name} checked"), F.count_if(mine & F.col("row").isNotNull()).alias(f"{name} DQ001"),
                   F.count_if(mine & F.col("rescued_data").isNotNull()).alias(f"{name} DQ002")]
        rules += [(name, "DQ001", "DQ001", "HIGH"), *([(name, "DQ002", "DQ002", "HIGH"), (name, "DQ004", "DQ002", "MEDIUM")] if feed else [])]
    found = Observation("bronze structure")
    checked = reduce(DataFrame.unionByName, parts).observe(found, *counts)
    checked.filter("row is not null").write.mode("overwrite").partitionBy("table_name").parquet(path_join(out_dir, "structure_rejects"))
    rows = [(dq_run_id, name, rule, CATEGORY, found.get[f"{name} checked"], found.get[f"{name} {count}"], severity) for name, rule, count, severity in rules]
    metrics = spark.createDataFrame(rows, "dq_run_id string, table_name string, rule_name string, rule_category string, "
                                          "total_records_checked long, failed_records_count long, severity string")
    total, failed = F.col("total_records_checked"), F.col("failed_records_count")
    metrics = metrics.withColumns({
        "passed_records_count": total - failed, "status": F.when(failed > 0, "FAILED").otherwise("PASSED"),
        "failure_percentage": F.when(total == 0, 0.0).otherwise(F.round(failed * 100.0 / total, 2))}).select(*METRIC_COLUMNS)
    store_metrics(metrics, out_dir, "overwrite")
    return metrics


def unexpected_attributes(rejects: DataFrame, approved: dict[str, tuple[str, ...]]) -> DataFrame:
    """Attributes that came with a feed but are not in its schema (``approved``, by table), compared exactly, and how many rows had them."""
    known = F.create_map(*[x for name, columns in approved.items() for x in (F.lit(name), F.array(*map(F.lit, columns)))])
    keys = rejects.select("table_name", F.explode(F.json_object_keys("rescued_data")).alias("attribute"))
    new = ~F.array_contains(F.coalesce(F.try_element_at(known, F.col("table_name")), F.array().cast("array<string>")), F.col("attribute"))
    return keys.filter(new & (F.col("attribute") != "_corrupt_record")).groupBy("table_name", "attribute").agg(F.count(F.lit(1)).alias("row_count"))


def bronze_structure_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, dq_run_id: str = DEFAULT_DQ_RUN_ID) -> DataFrame:
    """Structural metrics of the whole bronze layer; rejected rows and ``unexpected_attributes`` are stored with the audit."""
    folder = out_dir or new_work_dir(spark, "bronze_structure_audit")
    tables = bronze_tables(spark, data_dir)
    metrics = audit_structure(tables, folder, dq_run_id)
    approved = {EVENT_FEED: tuple(tables[EVENT_FEED].columns), **{name: tuple(c for c, _ in FEEDS[feed]) for name, feed in FEED_TABLES.items()}}
    rejects = spark.read.schema("missing_columns string, rescued_data string, row string, table_name string").parquet(path_join(folder, "structure_rejects"))
    unexpected_attributes(rejects, approved).write.mode("overwrite").parquet(path_join(folder, "unexpected_attributes"))
    return metrics.drop("dq_run_id")
