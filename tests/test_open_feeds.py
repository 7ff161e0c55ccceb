"""Feeds whose tables widen: fields that nobody foresaw, restarts, and schema versions. All files are made up for the tests."""

import datetime as dt
import json

from ledgerline.operators.stored_tables import StoredTable
from ledgerline.plans.landed import order_files_bronze
from ledgerline.streaming.jobs import ingest_review_feed
from ledgerline.streaming.open_feeds import APPROVED, evolving_feed_tables

HEADER = "order_id\torder_ts\tquantity\tCity\tgift note\torder_id"


def land(spark, folder, files):
    rows = [(name, n, line, dt.datetime(2024, 1, day)) for name, day, lines in files for n, line in enumerate(lines, 1)]
    (spark.createDataFrame(rows, "source_file string, line_no int, line string, arrived_at timestamp")
     .coalesce(1).write.mode("append").parquet(f"{folder}/landing_line.parquet"))


def test_tables_widen_and_restart(spark, tmp_path):
    event = lambda **more: json.dumps({"event_id": "e", "product_id": "p", "new_price": 1.5, **more})
    land(spark, tmp_path, [("landing/orders/a.tsv", 2, [HEADER, "OD-1\t2024-01-01 00:00:00\tfive\tOrt\t\tlost", ""]),
                           ("landing/product_events/a.json", 2, [event(Event_Id="x"), event(new_price="NA"), "not json"])])
    once = lambda: {(r["feed"], r["field_name"]): tuple(r)[2:] for r in evolving_feed_tables(spark, str(tmp_path), f"{tmp_path}/out", "open_test_").collect()}
    registry = StoredTable(spark, f"{tmp_path}/out/schema_versions")
    versions = lambda: {(r["dataset_name"], r["version_no"]): r["approval_status"] for r in registry.read().collect()}
    first, day = once(), dt.datetime(2024, 1, 2)
    assert first["orders", "quantity"] == ("RETYPED", 1, 1, day) and first["orders", "city"] == ("REMOVED", 0, 0, None)
    assert first["orders", "City"] == ("MISCASED", 1, 0, day) and first["orders", "gift note"] == ("ADDED", 0, 0, day)
    assert first["orders", "order_id"] == ("SAME", 1, 0, day)
    assert first["product_events", "new_price"] == ("RETYPED", 2, 1, day) and first["product_events", "Event_Id"] == ("MISCASED", 1, 0, day)
    orders = spark.table("open_test_orders").collect()
    assert len(orders) == 1 and orders[0]["gift note"] is None and json.loads(orders[0]["_rescued_data"]) == {"quantity": "five", "City": "Ort"}
    before = versions()
    assert before["orders_tsv", 2] == before["product_events", 2] == "PENDING" and ("reviews", 3) not in before

    assert once() == first and versions() == before  # nothing new has landed

    spark.sql("DROP TABLE open_test_orders")  # as after a restart with an empty catalog
    land(spark, tmp_path, [("landing/orders/b.tsv", 3, ["order_id\tgift note\tsize", "OD-2\thello\t7"]),
                           ("landing/product_events/b.json", 3, [event(colour={"r": 1}), event(colour="red"), event(colour=None)])])
    second = once()
    assert second["orders", "gift note"] == ("ADDED", 1, 0, day) and second["orders", "size"] == ("ADDED", 1, 0, dt.datetime(2024, 1, 3))
    assert {(r["order_id"], r["gift note"], r["size"]) for r in spark.table("open_test_orders").collect()} == {("OD-1", None, None), ("OD-2", "hello", "7")}
    events = spark.table("open_test_product_events")
    assert events.count() == 6 and {r["colour"] for r in events.collect()} == {None, "red", '{"r":1}'}
    assert second["product_events", "colour"][:2] == ("ADDED", 2)
    assert set(versions()) - set(before) == {("orders_tsv", 3), ("product_events", 3)}


def test_all_landed_feeds(spark, sf001):
    changes = {(r["feed"], r["field_name"]): r for r in evolving_feed_tables(spark, sf001, table_prefix="all_feeds_").collect()}
    assert {f for f, _ in changes} == set(APPROVED)
    for feed, approved in APPROVED.items():
        gained = {c for c in spark.table(f"all_feeds_{feed}").columns if c not in approved and not c.startswith("_")} - {"bronze_load_date", "batch_id"}
        assert gained == {name for (f, name), r in changes.items() if f == feed and r["change"] == "ADDED"}
    files = order_files_bronze(spark, sf001)
    assert changes["orders", "unit_price"]["misfit_count"] == files.filter("_rescued_data like '%unit_price%'").count() > 0
    reviews = ingest_review_feed(spark, sf001)
    rated = reviews.filter("rating is not null or get_json_object(_rescued_data, '$.rating') is not null").count()
    assert changes["reviews", "rating"]["value_count"] == rated
