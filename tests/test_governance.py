"""Protected views, row-level security, readiness and field checks."""

import datetime as dt

import pytest

from ledgerline.plans import audit, governance, reports
from ledgerline.plans.schema_versions import add_pending_versions, feed_schema_versions, latest_versions
from tests.small_tables import WHEN, write_landing, write_logs


@pytest.fixture(scope="module")
def shop(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    write_logs(
        spark, sf001, folder,
        customer=[{"customer_id": 1, "first_name": "Ann", "email": "ann@mail.example", "phone_number": "0123456789"}, {"customer_id": 2, "first_name": "Bo", "email": "none", "phone_number": "12"}],
        address=[{"customer_address_id": 1, "customer_id": 1, "address_line1": "1 Road", "state": "Kessan"}, {"customer_address_id": 2, "state": "West Veld"}, {"customer_address_id": 3, "state": "Far"}],
        order=[{"order_id": i, "shipping_address_id": i, "grand_total_amount": 10 ** i} for i in (1, 2, 3, 4)])
    return folder


def test_protected_views(spark, shop):
    hidden = governance.masked_customers(spark, shop).orderBy("customer_id").collect()
    assert [(r["email"], r["phone_number"]) for r in hidden] == [("a***@mail.example", "XXXXXX6789"), ("***", "XXXXXX12")]
    assert {(r["address_line1"], r["address_line2"]) for r in spark.table("protected_address").collect()} == {("MASKED_ADDRESS", "MASKED_ADDRESS")}
    clear = governance.masked_customers(spark, shop, ["analysts", "customer_support"]).orderBy("customer_id").collect()
    assert clear[0]["email"] == "ann@mail.example" and {r["address_line1"] for r in spark.table("protected_address").collect()} == {"1 Road", None}


def test_readers_see_their_regions(spark, shop):
    seen = {r["reader"]: (r["visible_orders"], r["total_sales"] and int(r["total_sales"]), r["distinct_regions"]) for r in governance.visible_sales_by_group(spark, shop).collect()}
    assert seen == {"auditor": (4, 11110, 2), "regional": (2, 110, 2), "analyst": (0, None, 0)}


def test_exceptions_are_stored_apart(spark, shop, tmp_path):
    assert reports.customer_field_checks(spark, shop, str(tmp_path)).count() == 2
    parts = {flag: [r["customer_id"] for r in spark.read.parquet(f"{tmp_path}/customer_field_checks/all_valid={flag}").collect()] for flag in "YN"}
    assert parts == {"Y": [1], "N": [2]}


def test_readiness_stops_a_run(spark, shop, sf001):
    spark.read.parquet(f"{sf001}/order_event_feed.parquet").limit(1).write.parquet(f"{shop}/order_event_feed.parquet")
    states = audit.check_freshness(spark, shop, WHEN + dt.timedelta(hours=72))
    assert {r["table_name"]: r["status"] for r in states.collect()}["shop_customer"] == "FRESH"
    with pytest.raises(audit.NotReady, match="shop_product"):
        audit.require_ready(states)
    late = audit.check_freshness(spark, shop, WHEN + dt.timedelta(hours=72, seconds=1))
    assert {r["table_name"]: r["status"] for r in late.collect()}["shop_customer"] == "STALE"


def test_dictionary_and_repeated_captures(spark, shop):
    write_landing(spark, shop, {"landing/orders/a.tsv": ["x"]})
    columns = {(r["table_name"], r["column_name"]): (r["ordinal_position"], r["data_type"], r["data_layer"]) for r in audit.data_dictionary(spark, shop).collect()}
    assert columns["shop_order", "cdc_run_id"] == (1, "string", "bronze") and columns["landing_line", "line_no"] == (2, "int", "landing")
    counts = {r["table_name"]: tuple(r)[1:] for r in audit.reconcile_capture_counts(spark, shop).collect()}
    assert all(c == (c[0], c[0], 0, "MATCH") for c in counts.values())


def test_schema_versions(spark):
    known = feed_schema_versions(spark)
    rows = [("reviews", "b", "n"), ("reviews", "a", "n"), ("new", "a", "n"), tuple(known.filter("dataset_name = 'catalog'").select("dataset_name", "schema_json", "change_note").first())]
    versions = add_pending_versions(known, spark.createDataFrame(rows, "dataset_name string, schema_json string, change_note string"))
    latest = {r["dataset_name"]: tuple(r)[1:] for r in latest_versions(versions).collect()}
    assert latest == {"reviews": (3, 1), "new": (1, None), "catalog": (1, 1), "product_events": (1, 1), "orders_tsv": (1, 1)}
