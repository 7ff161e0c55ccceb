"""Audits of the bronze layer: capture runs, volumes, reconciliation against
sources, freshness, schema contracts and the data dictionary; plus the
change-log replay into current state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.cdc import change_history as _change_history
from ledgerline.operators.stored_tables import StoredTable, replace_where
from ledgerline.operators.versions import current_state, is_delete
from ledgerline.plans.common import live, store_table
from ledgerline.plans.sql_fragments import ENVELOPE, LIVE_ORDERS, SHOP_TABLES
from ledgerline.sources.tables import (
    CHANGE_LOGS,
    EVENT_FEED,
    LANDING_LINES,
    read_table,
    source_columns,
)


def _logs(spark: SparkSession, data_dir: str, entities=None):
    for entity, log in CHANGE_LOGS.items():
        if entities is None or entity in entities:
            yield entity, log, read_table(spark, data_dir, log.table)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The live order table replayed from the change log: latest version per order.

    The state is stored under ``out_dir`` (by default a new work folder) with soft
    deletes as tombstones, which readers of the returned table do not see."""
    log = read_table(spark, data_dir, CHANGE_LOGS["order"].table)
    state = store_table(current_state(log, ["order_id"]), "current_orders", out_dir)
    return state.filter(~is_delete()).select(*source_columns(log))


def reload_orders(table: StoredTable, fresh: DataFrame, month: _dt.date) -> DataFrame:
    """Delete the stored orders of one month (UTC) and insert their current state from ``fresh``; returns the new table.

    An order belongs to the month by its stored or its fresh date, so one that moved into or out of it is reloaded too.
    The new table becomes visible at once when it is complete; running the reload again changes nothing."""
    after = (month.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    start, end = (_dt.datetime(d.year, d.month, 1, tzinfo=_dt.timezone.utc) for d in (month, after))
    inside = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    return table.replace(replace_where(table.read(), fresh, ["order_id"], inside))


def change_history(spark: SparkSession, data_dir: str, run_id: str | None = "latest") -> DataFrame:
    """Customer changes captured by one run (default: the latest run present),
    in key and time order; ``run_id=None`` lists the whole log."""
    log = read_table(spark, data_dir, CHANGE_LOGS["customer"].table)
    if run_id == "latest":
        latest = log.agg(F.max("cdc_run_id").alias("__r"))
        rows = log.join(F.broadcast(latest), log["cdc_run_id"] == latest["__r"]).drop("__r")
        return _change_history(rows, None, "customer_id")
    return _change_history(log, run_id, "customer_id")


def capture_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture run over all change logs: tables captured, rows, upserts,
    soft deletes and the extraction time span."""
    parts = [df.select("cdc_run_id", "cdc_op", "cdc_extracted_at", F.lit(entity).alias("__t"))
             for entity, _, df in _logs(spark, data_dir)]
    return _union(parts).groupBy("cdc_run_id").agg(
        F.count_distinct("__t").alias("tables_captured"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("cdc_op") == "IU").alias("upserts"),
        F.count_if(F.col("cdc_op") == "SD").alias("soft_deletes"),
        F.min("cdc_extracted_at").alias("first_extracted_at"),
        F.max("cdc_extracted_at").alias("last_extracted_at"))


def volume_anomalies(counts: DataFrame, n: int = 4, ratio: float = 2.0) -> DataFrame:
    """Flag (source_table, cdc_run_id, records) rows that drop below
    ``1/ratio`` or spike above ``ratio`` times the mean of the previous ``n`` runs.

    The window is per table over its runs; its size grows with the number of
    runs, not with the data volume.
    """
    w = Window.partitionBy("source_table").orderBy("cdc_run_id").rowsBetween(-n, -1)
    stats = counts.withColumn("prior_mean", F.avg("records").over(w).cast("double")) \
                  .withColumn("__prior_runs", F.count(F.lit(1)).over(w))
    flagged = stats.filter(F.col("__prior_runs") >= n).withColumn(
        "anomaly",
        F.when(F.col("records") < F.col("prior_mean") / ratio, F.lit("DROP"))
         .when(F.col("records") > F.col("prior_mean") * ratio, F.lit("SPIKE")))
    return flagged.filter(F.col("anomaly").isNotNull()).select(
        "source_table", "cdc_run_id", "records", "prior_mean", "anomaly")


def capture_volume_anomalies(spark: SparkSession, data_dir: str, n: int = 4, ratio: float = 2.0) -> DataFrame:
    """Capture runs whose row volume for a table drops or spikes against that
    table's previous runs."""
    entities = [e for e in CHANGE_LOGS if e != "category"]
    parts = [df.groupBy("cdc_run_id").agg(F.count(F.lit(1)).alias("records"))
               .select(F.lit(entity).alias("source_table"), "cdc_run_id", "records")
             for entity, _, df in _logs(spark, data_dir, entities)]
    return volume_anomalies(_union(parts), n, ratio)


def reconcile_capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed per change log against distinct source rows; a difference
    exposes rows appended twice by retried or repeated loads."""
    parts = []
    for entity, _, df in _logs(spark, data_dir):
        bronze = df.agg(F.count(F.lit(1)).alias("bronze_rows"))
        distinct = df.select(*source_columns(df)).distinct().agg(F.count(F.lit(1)).alias("source_rows"))
        parts.append(bronze.crossJoin(distinct).select(F.lit(entity).alias("table_name"), "bronze_rows",
                                                       "source_rows"))
    out = _union(parts).withColumn("duplicate_rows", F.col("bronze_rows") - F.col("source_rows"))
    return out.withColumn("status", F.when(F.col("duplicate_rows") == 0, F.lit("MATCH"))
                          .otherwise(F.lit("MISMATCH")))


FRESHNESS_TABLES = tuple(log.table for log in CHANGE_LOGS.values()) + (EVENT_FEED,)


def check_freshness(spark: SparkSession, data_dir: str,
                    now: _dt.datetime = _dt.datetime(2025, 1, 1),
                    max_age: _dt.timedelta = _dt.timedelta(hours=72)) -> DataFrame:
    """Per bronze table: rows, latest ingest time and FRESH / STALE / MISSING."""
    parts = [read_table(spark, data_dir, t, ["_ingest_ts"])
             .agg(F.count(F.lit(1)).alias("row_count"), F.max("_ingest_ts").alias("latest_ingest_ts"))
             .select(F.lit(t).alias("table_name"), "row_count", "latest_ingest_ts")
             for t in FRESHNESS_TABLES]
    cutoff = F.lit(now - max_age).cast("timestamp")
    return _union(parts).withColumn(
        "status",
        F.when((F.col("row_count") == 0) | F.col("latest_ingest_ts").isNull(), F.lit("MISSING"))
         .when(F.col("latest_ingest_ts") >= cutoff, F.lit("FRESH"))
         .otherwise(F.lit("STALE")))


class NotReady(RuntimeError):
    """A required bronze table is missing or empty."""


def require_ready(freshness: DataFrame) -> DataFrame:
    """Fail before any load when a table is MISSING; returns the check otherwise."""
    missing = [r["table_name"] for r in freshness.filter(F.col("status") == "MISSING")
               .select("table_name").collect()]
    if missing:
        raise NotReady("bronze tables missing or empty: " + ", ".join(missing))
    return freshness


# Columns each bronze entity table must carry: the shared envelope plus its
# mandatory business columns.
REQUIRED_ENVELOPE = ("cdc_run_id", "updated_at", "is_deleted", "_ingest_ts", "bronze_load_date")
REQUIRED_COLUMNS = {
    "customer": ("customer_id", "first_name", "email", "status_code"),
    "product": ("product_id", "product_name", "brand_id", "default_category_id"),
    "variant": ("product_variant_id", "product_id", "sku", "variant_name"),
    "order": ("order_id", "customer_id", "order_date", "order_status_code"),
    "order_item": ("order_item_id", "order_id", "product_variant_id", "quantity", "line_total_amount"),
    "payment": ("payment_id", "order_id", "payment_method_code", "amount", "payment_status_code"),
}


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze entity table: expected, actual, missing and extra columns,
    FAILED when a required column is absent. Reads only stored schemas."""
    rows = []
    for entity, required in REQUIRED_COLUMNS.items():
        actual = read_table(spark, data_dir, CHANGE_LOGS[entity].table).columns
        rows.append((entity, list(REQUIRED_ENVELOPE + required), actual))
    contracts = spark.createDataFrame(rows, "table_name string, expected array<string>, actual array<string>")
    out = contracts.select(
        "table_name",
        F.array_sort("expected").alias("expected_columns"),
        F.array_sort("actual").alias("actual_columns"),
        F.array_sort(F.array_except("expected", "actual")).alias("missing_columns"),
        F.array_sort(F.array_except("actual", "expected")).alias("extra_columns"))
    return out.withColumn("status", F.when(F.size("missing_columns") > 0, F.lit("FAILED"))
                          .otherwise(F.lit("PASSED")))


DICTIONARY_TABLES = tuple(log.table for log in CHANGE_LOGS.values()) + (EVENT_FEED, LANDING_LINES)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of every bronze and landing table with position and type."""
    rows = []
    for t in DICTIONARY_TABLES:
        schema = read_table(spark, data_dir, t).schema
        layer = "landing" if t == LANDING_LINES else "bronze"
        for i, f in enumerate(schema.fields, start=1):
            rows.append((t, f.name, i, f.dataType.simpleString(), layer))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal_position int, data_type string, data_layer string")


CURRENT_ORDERS_SQL = f"SELECT * EXCLUDE ({ENVELOPE}) FROM {LIVE_ORDERS} x"

CAPTURE_RUN_SUMMARY_SQL = "WITH u AS (" + " UNION ALL ".join(
    f"SELECT cdc_run_id, cdc_op, cdc_extracted_at, '{t}' AS t FROM {t}" for t in SHOP_TABLES) + """)
SELECT cdc_run_id, count(DISTINCT t) AS tables_captured, count(*) AS records,
       count(*) FILTER (WHERE cdc_op = 'IU') AS upserts, count(*) FILTER (WHERE cdc_op = 'SD') AS soft_deletes,
       min(cdc_extracted_at) AS first_extracted_at, max(cdc_extracted_at) AS last_extracted_at
FROM u GROUP BY cdc_run_id
"""
