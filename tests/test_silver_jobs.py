"""Silver jobs on small change logs: what is accepted, rejected, superseded and measured, and reruns."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.profile import exact_quantiles
from ledgerline.plans import gold, governance, silver
from ledgerline.sources.tables import read_table
from tests.oracle import data_dir

DAY = dt.datetime(2024, 5, 1)
MONEY = dict(total_item_amount=Decimal(10), total_discount_amount=Decimal(1), total_tax_amount=Decimal(2), total_shipping_amount=Decimal(0))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A folder of change logs with the stored tables' columns; columns not named are NULL."""
    folder, stored = str(tmp_path_factory.mktemp("shop")), data_dir("sf0.001")

    def table(name, rows):
        schema = read_table(spark, stored, name).schema
        full = [tuple({"cdc_op": "IU", "cdc_run_id": "r1", "updated_at": DAY, "_ingest_ts": DAY, **row}.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")

    order = dict(customer_id=1, order_date=DAY, order_status_code=" placed ", grand_total_amount=Decimal("11.00"), **MONEY)
    table("shop_customer", [dict(customer_id=1, first_name=" Ada ", email=" A@X.ORG", status_code="active"),
                            dict(customer_id=2, first_name="Bo", email="b@x.org", status_code="a", cdc_op="SD"),
                            dict(customer_id=None, first_name="Cy", email="c@x.org", status_code="a")])
    table("shop_order", [
        {**order, "order_id": 1}, {**order, "order_id": 1, "updated_at": DAY - dt.timedelta(1)}, {**order, "order_id": 1},  # older, and a copy
        {**order, "order_id": 2, "grand_total_amount": Decimal("11.01")}, {**order, "order_id": 3, "grand_total_amount": Decimal("11.02")},
        {**order, "order_id": 4, "customer_id": 2}, {**order, "order_id": 5, "customer_id": None},
        {**order, "order_id": 6, "cdc_op": "SD"}, {**order, "order_id": 7, "grand_total_amount": None},
        {**order, "order_id": 8, "total_tax_amount": Decimal(-2), "grand_total_amount": Decimal(7)}])
    event = dict(bronze_load_date=DAY.date(), _source_file="f1", event_timestamp=DAY, city=" new york", event_status="ok ")
    table("order_event_feed", [
        {**event, "event_id": "a"}, {**event, "event_id": "a"}, {**event, "event_id": "a", "event_timestamp": None},  # a copy, and an older one
        {**event, "event_id": "b", "city": None}, {**event, "event_id": None}, {**event, "event_id": None},
        {**event, "event_id": "a", "_ingest_ts": None}, {**event, "event_id": "c", "_rescued_data": "{}", "bronze_load_date": None}])
    return folder


def test_orders_are_checked_and_a_rerun_leaves_one_copy(spark, shop, tmp_path):
    result = silver.silver_order_result(spark, shop)
    for mode in ("errorifexists", "overwrite"):
        accepted = result.write(str(tmp_path), mode)
        assert sorted((r["order_id"], r["order_status_code"]) for r in accepted.collect()) == [(1, "PLACED"), (2, "PLACED"), (7, "PLACED")]
        rejected = spark.read.parquet(f"{tmp_path}/silver_order_rejects").collect()
        assert {r["order_id"]: (r["dq_failed_rules"], r["dq_missing_columns"]) for r in rejected} == {
            3: (["DQ036"], None), 4: (["DQ025"], None), 5: (["DQ009"], "customer_id"), 8: (["DQ033"], None)}
        assert [r["order_id"] for r in spark.read.parquet(f"{tmp_path}/silver_order_duplicates").collect()] == [1, 1]
        metrics = spark.read.parquet(f"{tmp_path}/quality_audit").collect()
        assert {r["rule_name"]: (r["total_records_checked"], r["failed_records_count"]) for r in metrics} == {
            "DQ009": (7, 1), "DQ025": (7, 1), "DQ033": (7, 1), "DQ036": (7, 1)} and len(metrics) == 4
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        result.write(str(tmp_path))


def test_order_events_are_measured_without_reading_the_feed_again(spark, shop, tmp_path):
    result = silver.silver_order_event_result(spark, shop)
    accepted = result.write(str(tmp_path))
    assert sorted((r["event_id"], r["city"], r["event_status"]) for r in accepted.collect()) == [("a", "New York", "OK"), ("b", None, "OK")]
    rejected = spark.read.parquet(f"{tmp_path}/silver_order_event_rejects").collect()
    assert sorted((r["event_id"] or "", r["dq_failed_rules"], r["dq_missing_columns"]) for r in rejected) == [
        ("", ["DQ023"], "event_id"), ("", ["DQ023"], "event_id"), ("a", ["DQ001"], "_ingest_ts"), ("c", ["DQ001", "DQ002", "DQ004"], "bronze_load_date")]
    duplicates = spark.read.parquet(f"{tmp_path}/silver_order_event_duplicates").collect()
    assert sorted((r["event_id"], r["event_timestamp"] is None) for r in duplicates) == [("a", False), ("a", True)]
    metrics = spark.read.parquet(f"{tmp_path}/quality_audit").collect()
    assert {r["rule_name"]: (r["total_records_checked"], r["failed_records_count"], r["passed_records_count"]) for r in metrics} == {
        "DQ001": (8, 2, 6), "DQ002": (8, 1, 7), "DQ004": (8, 1, 7), "DQ023": (8, 2, 6)}

    again = silver.silver_order_event_result(spark, shop)
    for step in again.shared:
        step.persist()
    try:
        assert again.rejected.count() == 4 and again.metrics.inputFiles() == []
    finally:
        for step in again.shared:
            step.unpersist()


def test_customers_without_a_key_are_rejected(spark, shop):
    rows = silver.silver_customers(spark, shop).collect()
    assert [(r["customer_id"], r["full_name"], r["email"], r["status_code"]) for r in rows] == [(1, "Ada", "a@x.org", "ACTIVE")]


def test_quality_summary_counts_keys(spark, shop, monkeypatch):
    monkeypatch.setattr(gold, "SILVER_JOBS", {k: gold.SILVER_JOBS[k] for k in ("customer", "order")})
    assert sorted(map(tuple, gold.gold_dq_summary(spark, shop).collect())) == [("customer", 1, 1, 0, 0.0), ("order", 7, 3, 4, 57.14)]


def test_exact_quantiles(spark):
    values = [5, 1, 1, 1, 9, 7, 7, 3, None, -2]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    known = sorted(v for v in values if v is not None)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    assert exact_quantiles(df, "v", probs) == [next(v for v in known if sum(x <= v for x in known) >= p * len(known)) for p in probs]
    assert exact_quantiles(df.filter(F.col("v").isNull()), "v", probs) == [None] * 5


def test_audit_reports(spark):
    at = lambda run, minute: dt.datetime(2024, 5, run, 0, minute)
    events = [(f"r{r}", "extract_order", s, at(r, m), n, n, None) for r, n in enumerate((10, 10, 10, 10, 50), 1)
              for s, m, n in (("STARTED", 0, None), ("SUCCESS", 5, n))]
    events += [("r5", "extract_customer", "STARTED", at(5, 6), None, None, None), ("r5", "extract_customer", "FAILED", at(5, 7), None, None, "lost")]
    schema = "cdc_run_id string, pipeline_step string, status string, event_ts timestamp, records_read long, records_written long, message string"
    rows = governance.audit_reports(spark.createDataFrame(events, schema)).collect()
    of = lambda name: [r for r in rows if r["report"] == name]
    assert len(of("task")) == 6 and len(of("run")) == 5
    assert [(r["task"], r["message"]) for r in of("failed_task") + of("latest_failure")] == [("extract_customer", "lost")] * 2
    assert [(r["layer"], r["tasks"], r["failed"], r["records"]) for r in of("layer")] == [("bronze", 6, 1, 90)]
    assert [(r["run_id"], r["task"], r["status"]) for r in of("volume_anomaly")] == [("r5", "extract_order", "SPIKE")]
