"""Merging of captured changes, and marks that cannot be read."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerline.operators.cdc import (
    AUDIT_SCHEMA,
    CaptureStore,
    DuplicateKeyBatch,
    capture_table,
    capture_tables,
    merge_changes,
    read_or_empty,
    reduce_batch,
    register_watermarks,
    watermarks_before,
)

COLUMNS = ("cdc_run_id string, cdc_extracted_at string, cdc_op string, order_id long, status string, "
           "updated_at string, is_deleted boolean, _ingest_ts string")


def _row(run, status, order_id=1, updated="2024-01-02"):
    return (run, "2024-01-03", "IU", order_id, status, updated, False, "2024-01-03")


def test_a_row_captured_again_by_a_retried_run_merges(spark):
    state = spark.createDataFrame([_row("r0", "PLACED", updated="2024-01-01"), _row("r0", "PLACED", 2)], COLUMNS)
    batch = spark.createDataFrame([_row("r1", "SHIPPED"), _row("r2", "SHIPPED"), _row("r2", "SHIPPED")], COLUMNS)
    merged = merge_changes(state, reduce_batch(batch, ["order_id"]), ["order_id"]).collect()
    assert sorted((r["order_id"], r["status"], r["cdc_run_id"]) for r in merged) == [(1, "SHIPPED", "r2"), (2, "PLACED", "r0")]


def test_different_rows_tied_for_the_latest_version_are_refused(spark):
    batch = spark.createDataFrame([_row("r1", "SHIPPED"), _row("r1", "CANCELLED")], COLUMNS)
    with pytest.raises(DuplicateKeyBatch):
        reduce_batch(batch, ["order_id"])


def test_only_a_missing_mark_table_counts_as_empty(spark, tmp_path):
    store = CaptureStore(str(tmp_path))
    assert watermarks_before(spark, store, ["shop_order"], "r1")["shop_order"].year == 1900
    register_watermarks(spark, store, ["shop_order"])
    with pytest.raises(AnalysisException):
        read_or_empty(spark, store.watermarks, "source_table string, source_table string")


SOURCE = "id long, updated_at timestamp, is_deleted boolean"
DAYS = [dt.datetime(2024, 5, day) for day in range(1, 6)]


def test_a_capture_starts_after_the_recorded_mark(spark, tmp_path):
    store = CaptureStore(str(tmp_path))
    register_watermarks(spark, store, ["a"], initial=DAYS[1])
    register_watermarks(spark, store, ["a", "b"], initial=DAYS[4])  # the mark of a is kept
    assert watermarks_before(spark, store, ["a", "b", "c"], "r1") == {"a": DAYS[1], "b": DAYS[4], "c": dt.datetime(1900, 1, 1)}
    source = spark.createDataFrame([(1, DAYS[1], False), (2, DAYS[2], True), (3, DAYS[3], None), (4, None, False)], SOURCE)
    for _ in range(2):  # a rerun captures the same rows again, once
        first = capture_table(spark, source, "a", store, "r1", DAYS[4])
        assert sorted((r["cdc_run_id"], r["id"], r["cdc_op"]) for r in first.rows.collect()) == [("r1", 2, "SD"), ("r1", 3, "IU")]
        assert (first.records_written, first.mark, first.new_mark) == (2, DAYS[1], DAYS[3])
    later = capture_table(spark, source, "a", store, "r2", DAYS[4])
    assert (later.rows.count(), later.records_written, later.mark, later.new_mark) == (0, 0, DAYS[3], DAYS[3])


def test_a_run_stops_at_the_first_table_that_fails(spark, tmp_path):
    store = CaptureStore(str(tmp_path))
    good = spark.createDataFrame([(1, DAYS[1], False)], SOURCE)
    bad = good.withColumn("id", F.raise_error(F.lit("no such page")).cast("long"))
    with pytest.raises(Exception, match="no such page"):
        capture_tables(spark, {"a": good, "b": bad, "c": good}, store, "r1", DAYS[4])
    events = read_or_empty(spark, store.audit, AUDIT_SCHEMA).collect()
    assert sorted((r["pipeline_step"], r["status"]) for r in events) == [
        ("extract_a", "STARTED"), ("extract_a", "SUCCESS"), ("extract_b", "FAILED"), ("extract_b", "STARTED")]
    assert all("no such page" in r["message"] for r in events if r["status"] == "FAILED")
    assert watermarks_before(spark, store, ["a", "b"], "r2") == {"a": DAYS[1], "b": dt.datetime(1900, 1, 1)}
