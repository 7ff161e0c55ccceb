"""Rules, quarantine and metrics on small rows, including NULLs and empty input."""

from pyspark.sql import functions as F

from ledgerline.operators.quality import (
    Rule,
    apply_rules,
    completeness,
    flag_reference,
    quarantine,
    rule_metrics,
)


def test_completeness_lists_missing_columns_in_order(spark):
    df = spark.createDataFrame([(1, "a", "x@y.z"), (None, None, ""), (3, None, None)], "id int, name string, email string")
    flagged = apply_rules(df, [completeness("DQ007", ["id", "name", "email"])])
    got = {r["id"]: r["dq_missing_columns"] for r in flagged.collect()}
    assert got == {1: None, None: "id, name", 3: "name, email"}
    valid, rejected = quarantine(flagged)
    assert valid.count() == 1 and rejected.count() == 2


def test_null_comparison_passes_a_range_rule(spark):
    df = spark.createDataFrame([(5,), (0,), (None,)], "rating int")
    flagged = apply_rules(df, [Rule("DQ034", "RANGE", ~F.col("rating").between(1, 5))])
    assert [r["dq_flag"] for r in flagged.orderBy(F.col("rating").asc_nulls_first()).collect()] == [0, 1, 0]


def test_metrics_on_empty_input(spark):
    df = spark.createDataFrame([], "id int")
    m = rule_metrics(df, [completeness("DQ001", ["id"])], "t", "run").collect()[0]
    assert (m["total_records_checked"], m["failed_records_count"], m["failure_percentage"], m["status"]) == \
        (0, 0, 0.0, "PASSED")


def test_metrics_round_to_two_places(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "id int")
    m = rule_metrics(df, [completeness("DQ001", ["id"])], "t", "run").collect()[0]
    assert (m["failed_records_count"], m["passed_records_count"], m["failure_percentage"], m["status"]) == \
        (2, 1, 66.67, "FAILED")


def test_repeated_parent_keys_do_not_multiply_children(spark):
    child = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, parent int")
    parent = spark.createDataFrame([(10,), (10,)], "pid int")
    flagged = flag_reference(child, parent, "parent", "pid", "ok")
    got = sorted((r["id"], r["ok"]) for r in flagged.collect())
    assert got == [(1, True), (2, False), (3, False)]
