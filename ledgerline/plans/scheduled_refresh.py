"""The whole refresh of the shop's data in one run: readiness, bronze loads, checks, silver, gold and reconciliation.

A scheduler starts this job every six hours. Tasks of one stage run side by side;
a stage starts when the one before it has succeeded. Each attempt adds a STARTED
and an outcome row to the run audit, in the layout that the refresh report reads.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import audit, gold, landed, silver
from ledgerline.plans.common import store_table
from ledgerline.session import new_work_dir, path_join
from ledgerline.sources.feeds import FEEDS
from ledgerline.sources.tables import LANDING_LINES
from ledgerline.streaming.jobs import feed_to_table, order_files_to_bronze, run, table_stream

PIPELINE = "shop_refresh"
AUDIT_SCHEMA = ("run_id string, pipeline_name string, layer_name string, task_name string, status string, started_ts timestamp, ended_ts timestamp, "
                "records_processed long, error_message string, created_ts timestamp")
SILVER_TASKS = {**gold.SILVER_JOBS, "address": silver.silver_address_result, "order_event": silver.silver_order_event_result,
                "review": landed.silver_review_result, "catalog_listing": landed.silver_catalog_listing_result}

Task = Callable[[], int | None]  # does its work and returns how many records it processed


class StepFailed(RuntimeError):
    """A check of the run did not pass."""


def run_stages(spark: SparkSession, stages: Sequence[tuple[str, dict[str, Task]]], audit_dir: str, run_id: str, retries: int = 2,
               retry_seconds: float = 0.0) -> bool:
    """Run the stages (layer name, tasks) in order and log every attempt under ``audit_dir``; False if a task kept failing.

    A failed task is tried again up to ``retries`` times. The other tasks of its stage still finish; later stages don't
    start."""
    def attempt(layer: str, name: str, task: Task) -> tuple[bool, list[tuple]]:
        rows = []
        for number in range(retries + 1):
            if number:
                time.sleep(retry_seconds)
            started, records, error = _dt.datetime.now(_dt.timezone.utc), None, None
            try:
                records = task()
            except Exception as failure:  # whatever stops a task belongs in the audit
                error = f"{type(failure).__name__}: {failure}"[:2000]
            ended = _dt.datetime.now(_dt.timezone.utc)
            base = (run_id, PIPELINE, layer, name)
            rows += [(*base, "STARTED", started, None, None, None, started), (*base, "FAILED" if error else "SUCCESS", started, ended, records, error, ended)]
            if not error:
                return True, rows
        return False, rows

    for layer, tasks in stages:
        with ThreadPoolExecutor(len(tasks)) as pool:
            results = [f.result() for f in [pool.submit(attempt, layer, name, task) for name, task in tasks.items()]]
        spark.createDataFrame([row for _, rows in results for row in rows], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_dir)
        if not all(passed for passed, _ in results):
            return False
    return True


def refresh_stages(spark: SparkSession, data_dir: str, folder: str, now: _dt.datetime) -> list[tuple[str, dict[str, Task]]]:
    """The tasks of one refresh; their tables go under ``folder``."""
    lines = lambda: table_stream(spark, data_dir, LANDING_LINES)
    bronze, states = path_join(folder, "bronze"), path_join(folder, "streams")

    def load_feed(feed: str) -> int:
        name = f"{feed}_{folder.rsplit('/', 1)[-1]}"
        run(feed_to_table(lines(), feed, name, path_join(states, feed), path_join(bronze, feed)))
        return spark.table(name).count()

    def load_orders() -> int:
        run(order_files_to_bronze(lines(), path_join(bronze, "orders"), path_join(states, "orders")))
        return spark.read.parquet(path_join(bronze, "orders")).count()

    def quality_summary() -> int:
        audits = [spark.read.parquet(path_join(folder, "silver", entity, "quality_audit")) for entity in SILVER_TASKS if entity != "address"]  # has no rules
        summary = reduce(DataFrame.unionByName, audits).groupBy("table_name").agg(
            F.max("total_records_checked").alias("checked"), F.sum("failed_records_count").alias("failures"))
        return store_table(summary, "quality_summary", path_join(folder, "silver"), "overwrite").count()

    def reconcile() -> int:
        found = gold.reconcile_fact(spark, data_dir, spark.read.parquet(path_join(folder, "gold", "fact_sales"))).first()
        if found["source_rows"] != found["fact_rows"] or found["source_amount"] != found["fact_amount"]:
            raise StepFailed(f"sales fact does not match its source lines: {found.asDict()}")
        return found["fact_rows"]

    # a task that is tried again replaces what it left in the run's own folder
    store = lambda job: lambda: store_table(job(spark, data_dir), job.__name__, path_join(folder, "gold"), "overwrite").count()
    write_silver = lambda entity, job: lambda: job(spark, data_dir).write(path_join(folder, "silver", entity), "overwrite").count()
    return [
        ("bronze", {"readiness": lambda: audit.require_ready(audit.check_freshness(spark, data_dir, now)).count()}),
        ("bronze", {"orders_to_bronze": load_orders, **{f"{feed}_to_bronze": lambda feed=feed: load_feed(feed) for feed in FEEDS}}),
        ("bronze", {"bronze_checks": lambda: audit.reconcile_capture_counts(spark, data_dir).agg(F.sum("bronze_rows")).first()[0]}),
        ("silver", {f"silver_{entity}": write_silver(entity, job) for entity, job in SILVER_TASKS.items()}),
        ("silver", {"silver_dq_summary": quality_summary}),
        ("gold", {"silver_to_gold": store(gold.fact_sales), "daily_sales": store(gold.gold_daily_sales), "product_performance": store(gold.gold_product_performance)}),
        ("gold", {"gold_checks": reconcile}),
    ]


def scheduled_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, now: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """One refresh from the landed and captured data to gold; returns the run's audit rows. Tables go under ``out_dir``, which must be new."""
    folder = out_dir or new_work_dir(spark, "scheduled_refresh")
    run_id = f"{PIPELINE}_{_dt.datetime.now(_dt.timezone.utc):%Y%m%d_%H%M%S}"
    run_stages(spark, refresh_stages(spark, data_dir, folder, now), path_join(folder, "job_audit"), run_id)
    return spark.read.parquet(path_join(folder, "job_audit"))
