"""Facts with the dimension keys valid at their time: monthly stock, customer reviews and order events.

Each job writes its fact table under ``out_dir`` (by default a new work folder)
and returns the stored table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import upper_code
from ledgerline.operators.quality import apply_rules, quarantine
from ledgerline.operators.scd2 import key_as_of
from ledgerline.operators.versions import VERSION_ORDER, is_delete
from ledgerline.plans.common import live, store_table
from ledgerline.plans.gold import customer_dimension_scd2, product_dimension_scd2
from ledgerline.plans.landed import silver_review_result
from ledgerline.plans.silver import silver_order_event_result, stock_rules
from ledgerline.plans.sql_fragments import LIVE_VARIANTS
from ledgerline.sources.tables import CHANGE_LOGS, read_table

MONTH_STARTS = tuple(_dt.datetime(2024 + m // 12, m % 12 + 1, 1, tzinfo=_dt.timezone.utc) for m in range(1, 13))


def states_at(log: DataFrame, keys: Sequence[str], times: Sequence[_dt.datetime], columns: Sequence[str]) -> DataFrame:
    """The version of each key that was the latest at each of ``times``: ``snapshot_ts``, the keys and ``columns``.

    Rows are first reduced to the latest version per key and interval between two times, which Spark combines before
    the shuffle; what is left per key, at most one version for each time, is then carried on to the later times. So the
    log is read once for all times, and a key with many versions burdens no single task. Deletes and rows whose key or
    ``updated_at`` is NULL have no state.
    """
    calendar = F.array(*[F.lit(t).cast("timestamp") for t in sorted(times)])
    seen_first = F.get(F.filter(calendar, lambda t: F.col("updated_at") <= t), F.lit(0))
    version = F.struct(*VERSION_ORDER, "cdc_op", "is_deleted", *[c for c in columns if c not in VERSION_ORDER])
    known = log.select(*dict.fromkeys([*keys, *VERSION_ORDER, "cdc_op", "is_deleted", *columns]), seen_first.alias("__seen"))
    latest = (known.dropna(subset=[*keys, "__seen"]).groupBy(*keys, "__seen").agg(F.max(version).alias("__version"))
              .groupBy(*keys).agg(F.collect_list(F.struct("__seen", "__version")).alias("__versions")))
    at = latest.select(*keys, "__versions", F.explode(calendar).alias("snapshot_ts"))
    then = F.array_max(F.filter("__versions", lambda v: v["__seen"] <= F.col("snapshot_ts")))["__version"]
    return at.select("snapshot_ts", *keys, then.alias("__v")).select("snapshot_ts", *keys, "__v.*").filter(~is_delete()).select(
        "snapshot_ts", *keys, *columns)


def fact_inventory_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            times: Sequence[_dt.datetime] = MONTH_STARTS) -> DataFrame:
    """Stock per warehouse and variant at the start of each month, with the product key valid then.

    Stock levels that fail the checks of the silver inventory are left out. A version that came after a snapshot
    changes nothing in it."""
    stock = states_at(read_table(spark, data_dir, CHANGE_LOGS["inventory"].table), CHANGE_LOGS["inventory"].keys, times,
                      ["on_hand_qty", "reserved_qty"])
    valid, _ = quarantine(apply_rules(stock, stock_rules()))
    known = valid.join(live(spark, data_dir, "variant", ["product_id"]), "product_variant_id")  # unknown variants fail a check too
    keyed = key_as_of(known, product_dimension_scd2(spark, data_dir), "product_id", "product_id", "snapshot_ts", "product_key")
    fact = keyed.select("snapshot_ts", "warehouse_id", "product_variant_id", "product_key", "on_hand_qty", "reserved_qty",
                        (F.col("on_hand_qty") - F.col("reserved_qty")).alias("available_qty"))
    return store_table(fact, "fact_inventory_snapshot", out_dir)


def fact_customer_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted reviews with the customer and product keys valid when they were written."""
    reviews = silver_review_result(spark, data_dir).accepted.select(
        "review_id", "customer_id", "product_id", "rating", "is_verified_purchase", "review_created_at")
    keyed = key_as_of(reviews, customer_dimension_scd2(spark, data_dir), "customer_id", "customer_id", "review_created_at", "customer_key")
    keyed = key_as_of(keyed, product_dimension_scd2(spark, data_dir), "product_id", "product_id", "review_created_at", "product_key")
    fact = keyed.select("review_id", "customer_key", "product_key", "rating", "is_verified_purchase", "review_created_at")
    return store_table(fact, "fact_customer_review", out_dir)


def fact_order_event(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted order events with the customer key valid at event time, for shipment tracking."""
    events = silver_order_event_result(spark, data_dir).accepted.withColumn("event_type", upper_code("event_type"))
    keyed = key_as_of(events, customer_dimension_scd2(spark, data_dir), "customer_id", "customer_id", "event_timestamp", "customer_key")
    fact = keyed.select("event_id", "order_id", "shipment_id", "payment_id", "customer_key", "event_type", "event_subtype",
                        "event_status", "event_timestamp")
    return store_table(fact, "fact_order_event", out_dir)


# Stock at month starts, without the product key.
STOCK_AT_MONTH_STARTS_SQL = f"""
WITH times AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS snapshot_ts),
known AS (SELECT t.snapshot_ts, i.*, row_number() OVER (
        PARTITION BY snapshot_ts, warehouse_id, product_variant_id
        ORDER BY updated_at DESC, _ingest_ts DESC NULLS LAST, cdc_extracted_at DESC, cdc_run_id DESC) AS newest
    FROM shop_inventory i JOIN times t ON i.updated_at AT TIME ZONE 'UTC' <= t.snapshot_ts
    WHERE warehouse_id IS NOT NULL AND product_variant_id IS NOT NULL)
SELECT snapshot_ts, warehouse_id, product_variant_id, on_hand_qty, reserved_qty, on_hand_qty - reserved_qty AS available_qty
FROM known
WHERE newest = 1 AND cdc_op <> 'SD' AND NOT coalesce(is_deleted, false)
  AND NOT coalesce(on_hand_qty < 0 OR reserved_qty < 0 OR reserved_qty > on_hand_qty, false)
  AND product_variant_id IN (SELECT product_variant_id FROM {LIVE_VARIANTS} v)
"""
