"""Six-hourly refresh slots and exact duplicates, against SQL over the same tables."""

import datetime as dt

from ledgerline.plans.refreshes import REFRESH_SLA_REPORT_SQL, refresh_sla_report, refresh_slots
from ledgerline.plans.reports import EXACT_DUPLICATE_CUSTOMERS_SQL, exact_duplicate_customers
from tests.oracle import assert_same


def test_slots_match_sql(spark, sf001, duck001):
    assert_same(refresh_sla_report(spark, sf001), duck001, REFRESH_SLA_REPORT_SQL)


def test_slot_outcomes(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, minutes=minute)
    task = lambda run, name, status, start, end=None: ("p", run, name, status, start, end)
    rows = [task("a", "x", "STARTED", at(0, 5)), task("a", "silver_to_gold", " success", at(1), at(6)), task("b", "silver_to_gold", "FAILED", at(6), at(7)),
            task("c", "silver_to_gold", "SUCCESS", at(18), at(24, 1)), task("c", "x", "STARTED", at(25))]
    audit = spark.createDataFrame(rows * 2, "pipeline_name string, run_id string, task_name string, status string, started_ts timestamp, ended_ts timestamp")
    got = [tuple(r)[1:] for r in refresh_slots(audit).orderBy("slot_ts").collect()]
    assert got == [(at(0), 1, 2, 0, 1, at(6), "ON_TIME"), (at(6), 1, 1, 1, 0, None, "FAILED"), (at(12), 0, 0, 0, 0, None, "MISSING"),
                   (at(18), 1, 2, 0, 1, at(24, 1), "LATE")]


def test_exact_duplicates(spark, sf001, duck001, tmp_path):
    found = exact_duplicate_customers(spark, sf001, str(tmp_path))
    assert_same(found, duck001, EXACT_DUPLICATE_CUSTOMERS_SQL)
    kept, others = (spark.read.parquet(f"{tmp_path}/customers_{part}") for part in ("kept", "duplicates"))
    log = spark.read.parquet(f"{sf001}/shop_customer.parquet")
    assert others.count() > 0 and kept.unionByName(others).exceptAll(log).isEmpty() and log.exceptAll(kept.unionByName(others)).isEmpty()
