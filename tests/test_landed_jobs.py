"""Jobs over reviews, seller listings and stock, on small tables made up for the tests."""

import datetime as dt

import pytest

from ledgerline.operators.quality import FAILED_RULES
from ledgerline.plans import gold, landed, silver
from tests.small_tables import write_landing, write_logs

REVIEW = {"review_id": "r", "order_id": 1, "customer_id": 1, "product_id": 1, "product_variant_id": 11, "rating": 4, "is_verified_purchase": False,
          "review_created_at": "2024-05-01 00:00:00", "review_updated_at": None}
LISTING = {"catalog_record_id": "c", "product_id": 1, "product_variant_id": 11, "seller_id": "s", "seller_name": "Shop", "country_of_origin": " in ",
           "selling_price": 5, "mrp": 6.5, "catalog_updated_at": "2024-05-01 00:00:00", "tags": ["x", None, "z"], "image_urls": ["u"]}


@pytest.fixture(scope="module")
def shop(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    write_logs(
        spark, sf001, folder,
        product=[{"product_id": 1, "product_name": "Lamp", "brand_id": 3, "default_category_id": 7}, {"product_id": 2, "product_name": "Desk", "brand_id": 3, "default_category_id": 8},
                 {"product_id": 3, "is_deleted": True}],
        category=[{"category_id": 7, "category_name": "Light"}],
        variant=[{"product_variant_id": 11, "product_id": 1, "sku": "a", "variant_name": "A"}, {"product_variant_id": 12, "product_id": 2, "sku": "b", "variant_name": "B"},
                 {"product_variant_id": 13, "product_id": 3, "sku": "c", "variant_name": "C"}, {"product_variant_id": 14, "product_id": 1, "cdc_op": "SD"}],
        order=[{"order_id": 1, "customer_id": 1}],
        order_item=[{"order_item_id": 1, "order_id": 1, "product_variant_id": 11, "quantity": 1, "line_total_amount": 5, "tax_amount": 0},
                    {"order_item_id": 2, "order_id": 1, "product_variant_id": 11, "quantity": 1, "line_total_amount": 5, "tax_amount": -0.01},
                    {"order_item_id": 3, "order_id": 9, "product_variant_id": 14, "quantity": 0, "line_total_amount": None}],
        inventory=[{"warehouse_id": 1, "product_variant_id": 11, "on_hand_qty": 5, "reserved_qty": 5}, {"warehouse_id": 2, "product_variant_id": 11, "on_hand_qty": -1, "reserved_qty": 0},
                   {"warehouse_id": 3, "product_variant_id": 11, "on_hand_qty": 3, "reserved_qty": -2}, {"warehouse_id": 4, "product_variant_id": 14, "on_hand_qty": None, "reserved_qty": 1},
                   {"warehouse_id": None, "product_variant_id": 11, "on_hand_qty": 1, "reserved_qty": 1}])
    write_landing(spark, folder, {
        "landing/reviews/a.json": [REVIEW, {**REVIEW, "review_id": "old", "rating": 1}, {**REVIEW, "review_id": "zero", "rating": 0}, {**REVIEW, "review_id": "none", "product_id": None},
                                   {**REVIEW, "review_id": "odd", "rating": "five"}, {**REVIEW, "review_id": "other", "customer_id": 2, "is_verified_purchase": True}, "{cut off"],
        "landing/reviews/b.json": [{**REVIEW, "review_id": "old", "rating": 5, "review_updated_at": "2024-05-02 00:00:00"}],
        "landing/catalog/a.json": [LISTING, {**LISTING, "catalog_record_id": "new", "catalog_updated_at": "2024-05-03 00:00:00", "selling_price": 4}, {**LISTING, "catalog_record_id": "gone", "product_variant_id": 14, "seller_id": "t", "tags": None, "image_urls": None},
                                   {**LISTING, "catalog_record_id": "odd", "product_variant_id": 12, "mrp": "NA"}, {**LISTING, "catalog_record_id": "cross", "product_variant_id": 12, "tags": []}],
        "landing/orders/a.tsv": ["order_id\tsize", "OD-1\t5"], "landing/orders/b.tsv": ["order_id\tsize", "OD-2\t5"], "landing/orders/c.tsv": [landed.APPROVED_ORDER_HEADER, "OD-3"]})
    return folder


def rules(rejected, key):
    return {r[key]: r[FAILED_RULES] for r in rejected.select(key, FAILED_RULES).collect()}


def test_reviews(spark, shop):
    result = landed.silver_review_result(spark, shop)
    assert {r["review_id"]: (r["rating"], r["is_verified_purchase"]) for r in result.accepted.collect()} == {"r": (4, True), "old": (5, True), "other": (4, False)}
    assert rules(result.rejected, "review_id") == {"zero": ["DQ034"], "none": ["DQ006", "DQ012"], "odd": ["DQ002"], None: ["DQ002"]}
    assert [(r["review_id"], r["rating"]) for r in result.duplicates.collect()] == [("old", 1)]


def test_listings(spark, shop):
    result = landed.silver_catalog_listing_result(spark, shop)
    assert {r["catalog_record_id"]: (r["country_of_origin"], r["selling_price"]) for r in result.accepted.collect()} == {"new": ("IN", 4.0), "cross": ("IN", 5.0)}
    assert rules(result.rejected, "catalog_record_id") == {"odd": ["DQ002", "DQ004"], "gone": ["DQ031"]}
    assert [r["catalog_record_id"] for r in result.duplicates.collect()] == ["c"]
    checked = {r["catalog_record_id"]: r["check_status"] for r in landed.catalog_product_cross_check(spark, shop).collect()}
    assert checked == {"c": "MATCH", "new": "MATCH", "odd": "MISMATCH", "cross": "MISMATCH"}


def test_listing_parts(spark, shop, tmp_path):
    items = [tuple(r)[2:] for r in landed.catalog_list_items(spark, shop).filter("catalog_record_id = 'c'").orderBy("position").collect()]
    assert items == [(1, "x", "u"), (2, None, None), (3, "z", None)]
    positions = {r[0]: r[1] for r in landed.catalog_list_items(spark, shop).groupBy("catalog_record_id").count().collect()}
    assert positions == {"c": 3, "new": 3, "odd": 3, "cross": 1}
    assert sorted(map(tuple, landed.catalog_sellers(spark, shop, str(tmp_path)).collect())) == [("s", "Shop", 2), ("t", "Shop", 1)]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/seller_variants").collect())) == [("s", 11), ("s", 12), ("t", 14)]


def test_product_master(spark, shop):
    master = {(r["product_variant_id"], r["seller_id"]): (r["product_name"], r["category_id"], r["category_name"], r["selling_price"]) for r in landed.product_master(spark, shop).collect()}
    # variant 12 belongs to another product than its listing says; variant 13's product is deleted
    assert master == {(11, "s"): ("Lamp", 7, "Light", 4.0), (12, None): ("Desk", None, None, None)}


def test_lines_and_stock(spark, shop):
    lines = silver.silver_order_item_result(spark, shop)
    assert [r["order_item_id"] for r in lines.accepted.collect()] == [1]
    assert {k: sorted(v) for k, v in rules(lines.rejected, "order_item_id").items()} == {2: ["DQ033"], 3: ["DQ010", "DQ026", "DQ027", "DQ032"]}
    stock = silver.silver_inventory_result(spark, shop)
    assert [(r["warehouse_id"], r["available_qty"]) for r in stock.accepted.collect()] == [(1, 0)]
    assert {k: sorted(v) for k, v in rules(stock.rejected, "warehouse_id").items()} == {2: ["DQ032", "DQ035"], 3: ["DQ032"], 4: ["DQ030"]}


def test_product_performance(spark, shop):
    got = {r["product_id"]: tuple(r)[1:] for r in gold.gold_product_performance(spark, shop).collect()}
    assert {k: (v[0], v[1], float(v[2]), v[3], v[4]) for k, v in got.items()} == {1: (1, 2, 10.0, 3, 13 / 3)}


def test_order_file_layouts(spark, shop, tmp_path):
    assert [r["order_id"] for r in landed.read_order_files_snapshot(spark, shop, str(tmp_path)).collect()] == ["OD-3"]
    rejected = spark.read.parquet(f"{tmp_path}/rejected_order_files")
    assert sorted(map(tuple, rejected.collect())) == [(f"landing/orders/{f}.tsv", "order_id\tsize") for f in "ab"]
    for _ in range(2):  # a second run stores nothing new
        landed.tsv_header_drift(spark, shop, str(tmp_path))
        registry = landed.StoredTable(spark, f"{tmp_path}/schema_versions")
        versions = registry.read().filter("approval_status = 'PENDING'").collect()
        assert [(r["dataset_name"], r["version_no"]) for r in versions] == [("orders_tsv", 2)] and registry.version()[0] == 1
