"""Keeps each product's current price and stock change from the product event feed, load by load.

An event changes only the columns it is about. Events are kept in a log; a load
works out anew the products that its events, or earlier versions of them, are
about, so repeated files, late files and any split into loads give the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.text import upper_code
from ledgerline.operators.stored_tables import StoredTable, merge_columns
from ledgerline.operators.versions import latest_per_key
from ledgerline.session import new_work_dir, path_join
from ledgerline.sources.feeds import parse_feed
from ledgerline.sources.tables import LANDING_LINES
from ledgerline.streaming.jobs import AVAILABLE_NOW, batch_folder, run, start, table_stream

PRICE, STOCK = "PRICE_CHANGE", "STOCK_ADJUST"
STATE_SCHEMA = "product_id string, current_price double, price_changed_at timestamp, stock_change bigint, stock_changed_at timestamp"


def product_states(events: DataFrame) -> DataFrame:
    """Price and stock change of each product from its events, each given once."""
    priced = F.when((F.col("event_type") == PRICE) & F.col("new_price").isNotNull(), F.struct("event_ts", "event_id", "new_price"))
    moved = F.when(F.col("event_type") == STOCK, F.col("stock_delta"))
    return events.filter(F.col("event_type").isin(PRICE, STOCK)).groupBy("product_id").agg(
        F.max(priced).alias("price"), F.coalesce(F.sum(moved), F.lit(0)).alias("stock_change"),
        F.max(F.when(moved.isNotNull(), F.col("event_ts"))).alias("stock_changed_at")).select(
        "product_id", F.col("price.new_price").alias("current_price"), F.col("price.event_ts").alias("price_changed_at"), "stock_change", "stock_changed_at")


def apply_events(load: DataFrame, load_id: int, folder: str) -> DataFrame:
    """Merge one load of product events into the table ``products`` under ``folder``; returns the new table.

    Of rows with one event id, the one with the greatest ``event_ts`` counts (NULL lowest). Rows without an event or
    product id go to ``quarantine``. Applying a load again changes nothing."""
    spark, log_dir = load.sparkSession, path_join(folder, "events")
    whole = F.col("event_id").isNotNull() & F.col("product_id").isNotNull()
    load.filter(~whole).write.mode("overwrite").parquet(batch_folder(path_join(folder, "quarantine"), load_id))
    (load.filter(whole).select("event_id", "product_id", upper_code("event_type").alias("event_type"), "event_ts", "new_price", "stock_delta")
     .write.mode("overwrite").parquet(batch_folder(log_dir, load_id)))
    log = spark.read.parquet(log_dir).drop("batch_id")
    versions = log.join(spark.read.parquet(batch_folder(log_dir, load_id)), "event_id", "left_semi")
    touched = versions.groupBy("product_id").agg(F.bool_or(F.col("event_type") == PRICE).alias("price"), F.bool_or(F.col("event_type") == STOCK).alias("stock"))
    about = log.join(log.join(touched, "product_id", "left_semi"), "event_id", "left_semi")
    changes = touched.join(product_states(latest_per_key(about, ["event_id"], ["event_ts"])), "product_id")
    table = StoredTable(spark, path_join(folder, "products"))
    stored = table.read() if table.exists() else spark.createDataFrame([], STATE_SCHEMA)
    keep = lambda kind, c, empty: F.when(F.col(f"new.{kind}"), F.col(f"new.{c}")).otherwise(F.coalesce(f"old.{c}", empty))
    merged = merge_columns(stored, changes, ["product_id"], {
        "current_price": keep("price", "current_price", F.lit(None)), "price_changed_at": keep("price", "price_changed_at", F.lit(None)),
        "stock_change": keep("stock", "stock_change", F.lit(0)), "stock_changed_at": keep("stock", "stock_changed_at", F.lit(None))})
    left = touched.join(changes, "product_id", "left_anti")  # all their events now belong to other products or types
    return table.replace(merged.join(left, "product_id", "left_anti"))


def product_events_to_state(lines: DataFrame, folder: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream the landed product events into the state table under ``folder``."""
    def load(batch: DataFrame, batch_id: int) -> None:
        apply_events(parse_feed(batch, "product_events"), batch_id, folder)

    return start(lines.writeStream.foreachBatch(load).option("checkpointLocation", path_join(folder, "checkpoint")), trigger)


def product_price_stock_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current price and stock change of every product with such an event; a later call with the same folder loads only new files."""
    folder = out_dir or new_work_dir(spark, "product_price_stock_state")
    run(product_events_to_state(table_stream(spark, data_dir, LANDING_LINES), folder))
    return StoredTable(spark, path_join(folder, "products")).read()
