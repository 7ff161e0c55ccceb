"""The whole refresh, its retries and its audit."""

import datetime as dt
import threading

from ledgerline.plans.gold import reconcile_fact
from ledgerline.plans.refreshes import refresh_slots
from ledgerline.plans.scheduled_refresh import run_stages, scheduled_refresh


def test_failed_tasks_are_tried_again_and_stop_later_stages(spark, tmp_path):
    calls, together = [], threading.Barrier(2, timeout=60)

    def shaky():
        calls.append("shaky")
        if calls.count("shaky") < 3:
            raise ValueError("not yet")
        return 7

    def broken():
        raise ValueError("never")

    side_by_side = lambda: together.wait() and None
    stages = [("bronze", {"a": side_by_side, "b": side_by_side}), ("silver", {"shaky": shaky}), ("gold", {"broken": broken, "fine": lambda: 1}), ("gold", {"late": lambda: calls.append("late")})]
    assert not run_stages(spark, stages, f"{tmp_path}/audit", "r1")
    log = spark.read.parquet(f"{tmp_path}/audit")
    ends = sorted((r["task_name"], r["status"], r["records_processed"]) for r in log.filter("status <> 'STARTED'").collect() if r["task_name"] not in "ab")
    assert ends == [("broken", "FAILED", None)] * 3 + [("fine", "SUCCESS", 1)] + [("shaky", "FAILED", None)] * 2 + [("shaky", "SUCCESS", 7)]
    assert "late" not in calls and log.filter("error_message like '%never%'").count() == 3


def test_refresh_reaches_gold(spark, sf001, tmp_path):
    log = scheduled_refresh(spark, sf001, f"{tmp_path}/run")
    failed = log.filter("status = 'FAILED'").collect()
    assert not failed, failed[0]["error_message"]
    slot = refresh_slots(log).collect()
    assert len(slot) == 1 and slot[0]["outcome"] == "ON_TIME" and slot[0]["unfinished_attempts"] == 0
    fact = spark.read.parquet(f"{tmp_path}/run/gold/fact_sales")
    assert fact.count() == log.filter("task_name = 'gold_checks' and status = 'SUCCESS'").first()["records_processed"]
    lost = reconcile_fact(spark, sf001, fact.limit(10)).first()
    assert (lost["fact_rows"], lost["status"]) == (10, "FAIL")


def test_nothing_is_loaded_when_a_table_is_missing(spark, sf001, tmp_path):
    for name in ("category", "customer", "address", "product", "variant", "inventory", "order", "order_item", "payment", "shipment"):
        table = spark.read.parquet(f"{sf001}/shop_{name}.parquet")
        table.limit(0 if name == "order" else 5).write.parquet(f"{tmp_path}/shop_{name}.parquet")
    for name in ("order_event_feed", "landing_line"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    log = scheduled_refresh(spark, str(tmp_path), f"{tmp_path}/run", dt.datetime(2025, 1, 1)).collect()
    assert {(r["task_name"], r["status"]) for r in log} == {("readiness", "STARTED"), ("readiness", "FAILED")}
    assert "shop_order" in next(r["error_message"] for r in log if r["status"] == "FAILED")
