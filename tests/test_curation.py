"""Curated order lines and the common sales table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import curation
from ledgerline.plans.landed import ORDER_BRONZE_COLUMNS
from tests.oracle import assert_same


def test_curated_lines(spark, sf001, duck001, tmp_path):
    lines = curation.curated_order_lines(spark, sf001, str(tmp_path))
    assert_same(lines, duck001, curation.CURATED_ORDER_LINES_SQL)
    stored = curation.CuratedLines(spark, str(tmp_path))
    monitor = stored.monitor().collect()
    assert len(monitor) == 1 and monitor[0]["status"] == "ALERT"
    assert monitor[0]["total_lines"] == lines.count() == stored.curated().count() + stored.exceptions().count()
    assert monitor[0]["exceptions"] == stored.exceptions().count() > 0
    assert monitor[0]["city_failures"] == lines.filter("city is null").count()


def test_checks_and_monitor(spark, tmp_path):
    line = lambda i, quantity, amount, city="Ivra", product="Lamp": (
        i, 1, 1, "A B", 1, product, 1, city, dt.datetime(2024, 12, 31, 23), quantity, Decimal(amount))
    schema = ("order_item_id long, order_id long, customer_id long, customer_name string, product_id long, product_name string, category_id long, "
              "city string, order_date timestamp, quantity int, amount decimal(12,2)")
    rows = [line(1, 2, 50000), line(2, 1, 500001), line(3, 0, 5), line(4, None, 5), line(5, 1, 0, None), line(6, 1, 9, "", None)]
    checked = curation.check_lines(spark.createDataFrame(rows, schema))
    good = spark.createDataFrame(rows[:1], schema)
    stored = curation.curate_lines(checked, str(tmp_path))
    flags = {r["order_item_id"]: "".join(r[c] for c in (*curation.CHECKS, "all_valid", "high_value_flag")) for r in stored.all().collect()}
    assert flags == {1: "YYYYYYY", 2: "YYYYNNY", 3: "YNYYYNN", 4: "YNYYYNN", 5: "NYNYYNN", 6: "YYYNYNN"}
    again = curation.curate_lines(curation.check_lines(good), str(tmp_path))
    assert [r["order_item_id"] for r in again.all().collect()] == [1] and again.exceptions().isEmpty()
    assert [tuple(r)[1:] for r in again.monitor().orderBy("run_ts").collect()] == [(6, 5, 1, 2, 1, 1, 1, "ALERT"), (1, 0, 0, 0, 0, 0, 0, "HEALTHY")]


def test_file_sales_in_the_common_shape(spark):
    ids = ["OD-12", "OD-9223372036854775808", "OD-1x", "12", None, "OD-12\n", "xOD-12", "OD-"]
    row = {"customer_id": "CU-007", "product_id": "PR-3", "order_ts": dt.datetime(2024, 5, 1), "order_status": " placed ", "quantity": 3,
           "unit_price": Decimal("2.50"), "payment_method": "card", "city": " port IVRA", "discount": None}
    types = {"order_ts": "timestamp", "quantity": "int", "unit_price": "decimal(10,2)", "discount": "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in ORDER_BRONZE_COLUMNS)
    files = spark.createDataFrame([[{**row, "order_id": i}[c] for c in ORDER_BRONZE_COLUMNS] for i in ids], schema)
    got = curation.harmonize(files, "order_file", curation.FILE_SALES).collect()
    assert [r["order_id"] for r in got] == [12, *[None] * 7]
    assert tuple(got[0]) == ("order_file", 12, 7, 3, dt.datetime(2024, 5, 1), "PLACED", "Port Ivra", 3, Decimal("2.50"), Decimal("7.50"))


def test_both_sources_are_whole(spark, sf001):
    sales = curation.harmonized_sales(spark, sf001)
    counts = {r[0]: r[1] for r in sales.groupBy("source_system").count().collect()}
    lines = curation.sales_lines(spark, sf001, [])
    files = curation.order_files_bronze(spark, sf001)
    assert counts["order_db"] == lines.count()
    assert counts["order_file"] == files.select(*ORDER_BRONZE_COLUMNS, "_rescued_data").distinct().count() < files.count()
    assert sales.filter(F.col("amount").isNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()).isEmpty()
