"""Did every scheduled refresh take place, and was gold ready in time? From the run audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import upper_code
from ledgerline.sources.tables import read_table

JOB_AUDIT = "job_audit"
SLOT = "6 hours"
GOLD_TASK = "silver_to_gold"


def refresh_slots(audit: DataFrame) -> DataFrame:
    """One row per pipeline and six-hour slot from its first run to its last: runs, task attempts, and when gold was ready.

    A run belongs to the slot in which it started. An attempt is one start of a task in a run, however often it was
    logged. Slots without a run are MISSING; with runs but no gold FAILED; else ON_TIME within six hours, or LATE."""
    status, run = upper_code("status"), ["pipeline_name", "run_id"]
    attempts = audit.groupBy(*run, "task_name", "started_ts").agg(
        F.bool_or(status == "FAILED").alias("failed"), F.bool_or(status.isin("SUCCESS", "FAILED")).alias("finished"),
        F.min(F.when((status == "SUCCESS") & (F.col("task_name") == GOLD_TASK), F.col("ended_ts"))).alias("gold_ready_ts"))
    runs = attempts.groupBy(*run).agg(F.min("started_ts").alias("started_ts"), F.count(F.lit(1)).alias("attempts"), F.count_if("failed").alias("failed_attempts"),
                                      F.count_if(~F.col("finished")).alias("unfinished_attempts"), F.min("gold_ready_ts").alias("gold_ready_ts"))
    counts = ["attempts", "failed_attempts", "unfinished_attempts"]
    slots = runs.groupBy("pipeline_name", F.window("started_ts", SLOT)["start"].alias("slot_ts")).agg(
        F.count(F.lit(1)).alias("run_count"), *[F.sum(c).alias(c) for c in counts], F.min("gold_ready_ts").alias("gold_ready_ts"))
    due = slots.groupBy("pipeline_name").agg(F.explode(F.sequence(F.min("slot_ts"), F.max("slot_ts"), F.expr(f"interval {SLOT}"))).alias("slot_ts"))
    outcome = (F.when(F.col("run_count") == 0, "MISSING").when(F.col("gold_ready_ts").isNull(), "FAILED")
               .when(F.col("gold_ready_ts") <= F.col("slot_ts") + F.expr(f"interval {SLOT}"), "ON_TIME").otherwise("LATE"))
    return due.join(slots, ["pipeline_name", "slot_ts"], "left").fillna(0, ["run_count", *counts]).select(
        "pipeline_name", "slot_ts", "run_count", *counts, "gold_ready_ts", outcome.alias("outcome"))


def refresh_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slots of all audited pipelines."""
    return refresh_slots(read_table(spark, data_dir, JOB_AUDIT))


REFRESH_SLA_REPORT_SQL = """
WITH a AS (SELECT *, upper(trim(status)) AS s FROM job_audit),
t AS (SELECT pipeline_name, run_id, task_name, started_ts, bool_or(s = 'FAILED') AS failed, bool_or(s IN ('SUCCESS', 'FAILED')) AS finished FROM a GROUP BY ALL),
g AS (SELECT pipeline_name, run_id, min(ended_ts) FILTER (WHERE s = 'SUCCESS' AND task_name = 'silver_to_gold') AS gold FROM a GROUP BY ALL),
r AS (SELECT pipeline_name, run_id, time_bucket(INTERVAL 6 HOURS, min(started_ts) AT TIME ZONE 'UTC', TIMESTAMP '2000-01-01') AS slot_ts, count(*) AS n,
             count(*) FILTER (WHERE failed) AS f, count(*) FILTER (WHERE NOT finished) AS u FROM t GROUP BY ALL),
due AS (SELECT pipeline_name, unnest(generate_series(min(slot_ts), max(slot_ts), INTERVAL 6 HOURS)) AS slot_ts FROM r GROUP BY pipeline_name)
SELECT d.pipeline_name, d.slot_ts, count(r.run_id) AS run_count, coalesce(sum(r.n), 0) AS attempts, coalesce(sum(r.f), 0) AS failed_attempts,
       coalesce(sum(r.u), 0) AS unfinished_attempts, min(g.gold) AS gold_ready_ts,
       CASE WHEN count(r.run_id) = 0 THEN 'MISSING' WHEN min(g.gold) IS NULL THEN 'FAILED'
            WHEN min(g.gold) AT TIME ZONE 'UTC' <= d.slot_ts + INTERVAL 6 HOURS THEN 'ON_TIME' ELSE 'LATE' END AS outcome
FROM due d LEFT JOIN r ON d.pipeline_name = r.pipeline_name AND d.slot_ts = r.slot_ts
LEFT JOIN g ON r.pipeline_name = g.pipeline_name AND r.run_id = g.run_id GROUP BY d.pipeline_name, d.slot_ts
"""
