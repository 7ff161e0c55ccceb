"""Replay, capture summaries, silver customers and gold summaries against DuckDB reference SQL."""

import pytest

from ledgerline.plans import audit, gold, silver
from tests.oracle import assert_same

CASES = [
    (audit.current_orders, audit.CURRENT_ORDERS_SQL),
    (audit.capture_run_summary, audit.CAPTURE_RUN_SUMMARY_SQL),
    (gold.gold_daily_sales, gold.GOLD_DAILY_SALES_SQL),
    (gold.gold_fulfilment_summary, gold.GOLD_FULFILMENT_SUMMARY_SQL),
    (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (silver.silver_addresses, silver.SILVER_ADDRESSES_SQL),
    (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    (silver.silver_variants, silver.SILVER_VARIANTS_SQL),
    (silver.silver_orders, silver.SILVER_ORDERS_SQL),
    (silver.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    (silver.silver_payments, silver.SILVER_PAYMENTS_SQL),
    (silver.silver_shipments, silver.SILVER_SHIPMENTS_SQL),
    (silver.silver_inventory, silver.SILVER_INVENTORY_SQL),
    (silver.silver_order_events, silver.SILVER_ORDER_EVENTS_SQL),
    (gold.order_tracking_document, gold.ORDER_TRACKING_DOCUMENT_SQL),
    (gold.gold_customer_summary, gold.GOLD_CUSTOMER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)
