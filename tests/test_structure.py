"""Structural audit of bronze tables, and the nested product document."""

import datetime as dt
import json

from ledgerline.plans.gold import nested_products
from ledgerline.plans.structure import audit_structure, bronze_structure_audit, unexpected_attributes


def test_structure_of_small_tables(spark, tmp_path):
    now, day = dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)
    log = spark.createDataFrame([(1, now, day), (2, None, day), (3, None, None)], "id long, _ingest_ts timestamp, bronze_load_date date")
    feed = spark.createDataFrame([(1, now, day, "f", None), (2, now, day, None, None), (3, now, day, "f", '{"Name":1,"id":"x"}'), (4, now, day, "f", '{"Name":2}')],
                                 "id long, _ingest_ts timestamp, bronze_load_date date, _source_file string, _rescued_data string")
    for _ in range(2):  # a rerun replaces the run's own rows
        got = audit_structure({"log": log, "feed": feed, "none": log.limit(0)}, str(tmp_path), "run").drop("dq_run_id", "rule_category").collect()
    assert sorted(map(tuple, got)) == [("feed", "DQ001", 4, 3, 1, 75.0, "HIGH", "FAILED"), ("feed", "DQ002", 4, 2, 2, 50.0, "HIGH", "FAILED"),
                                       ("feed", "DQ004", 4, 2, 2, 50.0, "MEDIUM", "FAILED"), ("log", "DQ001", 3, 2, 1, 66.67, "HIGH", "FAILED"),
                                       ("none", "DQ001", 0, 0, 0, 0.0, "HIGH", "PASSED")]
    assert spark.read.parquet(f"{tmp_path}/quality_audit").count() == 5
    rejects = spark.read.parquet(f"{tmp_path}/structure_rejects")
    assert sorted((r["table_name"], json.loads(r["row"])["id"], r["missing_columns"]) for r in rejects.collect()) == [
        ("feed", 2, "_source_file"), ("feed", 3, None), ("feed", 4, None), ("log", 2, "_ingest_ts"), ("log", 3, "_ingest_ts, bronze_load_date")]
    assert [tuple(r) for r in unexpected_attributes(rejects, {"feed": ("id", "name")}).collect()] == [("feed", "Name", 2)]


def test_all_bronze_tables(spark, sf001, duck001, tmp_path):
    got = {(r["table_name"], r["rule_name"]): r for r in bronze_structure_audit(spark, sf001, str(tmp_path)).collect()}
    assert len(got) == 22
    for table in ("shop_order", "order_event_feed"):
        bad = "_ingest_ts IS NULL OR bronze_load_date IS NULL" + (" OR _source_file IS NULL OR _rescued_data IS NOT NULL" if table == "order_event_feed" else "")
        row = duck001.execute(f"SELECT count(*), count(*) FILTER (WHERE {bad}) FROM {table}").fetchall()[0]
        assert (got[table, "DQ001"]["total_records_checked"], got[table, "DQ001"]["failed_records_count"]) == row
    attributes = spark.read.parquet(f"{tmp_path}/unexpected_attributes")
    assert attributes.filter("table_name like '%feed'").count() == attributes.count() > 0


def test_product_document(spark):
    products = spark.createDataFrame([(1, "Lamp", 5, 6, True), (2, "Desk", None, 6, None)],
                                     "product_id long, product_name string, brand_id long, default_category_id long, is_active boolean")
    variants = spark.createDataFrame([(12, 1, "b", "B"), (11, 1, "a", "A"), (99, 7, "x", "X")], "product_variant_id long, product_id long, sku string, variant_name string")
    stock = spark.createDataFrame([(1, 11, 4), (2, 11, None), (3, 11, 3), (1, 12, None)], "warehouse_id long, product_variant_id long, available_qty int")
    listings = spark.createDataFrame([(1, 12, "s1", 1.5, "IN"), (1, 11, "s2", 2.5, "IN"), (1, 11, None, None, None), (1, 99, "s3", 1.0, "IN"), (2, 11, "s4", 1.0, "IN"), (None, 11, "s5", 1.0, "IN")],
                                     "product_id long, product_variant_id long, seller_id string, selling_price double, availability_status string")
    reviews = spark.createDataFrame([(1, 5), (1, 2), (3, 1)], "product_id long, rating int")
    got = {r["product_id"]: r for r in nested_products(products, variants, stock, listings, reviews).collect()}
    assert [tuple(v) for v in got[1]["variants"]] == [(11, "a", "A", 7), (12, "b", "B", None)]
    assert [tuple(x) for x in got[1]["listings"]] == [(11, None, None, None), (11, "s2", 2.5, "IN"), (12, "s1", 1.5, "IN")]
    assert tuple(got[1])[-2:] == (2, 3.5) and tuple(got[2]) == (2, "Desk", None, 6, None, [], [], 0, None)
