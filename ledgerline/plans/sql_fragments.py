"""SQL text shared by the reference queries that test the jobs.

The jobs themselves are DataFrame code; these fragments let the reference SQL
constants beside each job state "the live rows of a change log" the same way
everywhere. ``live_sql`` renders the latest non-delete version per key.
"""

from __future__ import annotations


def live_sql(table: str, keys: str, null_keys: bool = False) -> str:
    """A derived table of the live rows of change log ``table`` keyed by ``keys``."""
    where = "" if null_keys else "WHERE " + " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"""(SELECT * EXCLUDE (__rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY updated_at DESC NULLS LAST,
            _ingest_ts DESC NULLS LAST, cdc_extracted_at DESC NULLS LAST, cdc_run_id DESC NULLS LAST,
            cdc_op DESC NULLS LAST, is_deleted DESC NULLS LAST) AS __rn
        FROM {table} {where}) AS __v
      WHERE __rn = 1 AND NOT (cdc_op = 'SD' OR coalesce(is_deleted, false)))"""


def initcap_sql(expr: str) -> str:
    """Each space-separated word with an upper-case first letter, lower-case rest."""
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


LIVE_ORDERS = live_sql("shop_order", "order_id")
LIVE_ORDER_ITEMS = live_sql("shop_order_item", "order_item_id")
LIVE_VARIANTS = live_sql("shop_variant", "product_variant_id")
LIVE_PRODUCTS = live_sql("shop_product", "product_id")
LIVE_CATEGORIES = live_sql("shop_category", "category_id")
LIVE_CUSTOMERS = live_sql("shop_customer", "customer_id")
LIVE_ADDRESSES = live_sql("shop_address", "customer_address_id")
LIVE_PAYMENTS = live_sql("shop_payment", "payment_id")
LIVE_SHIPMENTS = live_sql("shop_shipment", "shipment_id")
LIVE_INVENTORY = live_sql("shop_inventory", "warehouse_id, product_variant_id")

SALES_LINES = f"""(SELECT i.*, o.customer_id, o.order_date
    FROM {LIVE_ORDER_ITEMS} i JOIN {LIVE_ORDERS} o ON i.order_id = o.order_id)"""

SHOP_TABLES = ("shop_category", "shop_customer", "shop_address", "shop_product", "shop_variant", "shop_inventory",
               "shop_order", "shop_order_item", "shop_payment", "shop_shipment")
ENVELOPE = "cdc_run_id, cdc_extracted_at, cdc_op, _ingest_ts, bronze_load_date"
