"""Whole replacement of stored tables, and changes of some rows or columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.stored_tables import StoredTable, merge_columns, replace_where, update_where
from ledgerline.plans.audit import reload_orders


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t")
    assert not table.exists()
    table.replace(spark.range(5))
    table.replace(table.read().filter("id > 1"))
    assert rows_of(table.read()) == [(2,), (3,), (4,)] and table.version()[0] == 2
    with pytest.raises(Exception, match="stopped half way"):
        table.replace(table.read().withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped half way")).cast("long"))))
    assert rows_of(table.read()) == [(2,), (3,), (4,)]


def test_two_columns_trade_places(spark):
    rows = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], "k int, x string, y string")
    assert rows_of(update_where(rows, F.col("k") == 1, {"x": F.col("y"), "y": F.col("x")})) == [(1, "b", "a"), (2, "c", "d")]
    changes = spark.createDataFrame([(2, "new"), (3, "more")], "k int, x string")
    merged = merge_columns(rows, changes, ["k"], {"x": F.col("old.y"), "y": F.coalesce("old.x", "new.x")})
    assert rows_of(merged) == [(1, "a", "b"), (2, "d", "c"), (3, None, "more")]


def test_moved_keys_are_neither_lost_nor_doubled(spark):
    stored = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, 6), (5, None)], "k int, month int")
    fresh = spark.createDataFrame([(1, 7), (3, 5), (4, 9), (5, 8), (6, 5)], "k int, month int")
    once = replace_where(stored, fresh, ["k"], F.col("month") == 5)
    assert rows_of(once) == [(1, 7), (3, 5), (4, 6), (5, None), (6, 5)]
    assert rows_of(replace_where(once, fresh, ["k"], F.col("month") == 5)) == rows_of(once)


def test_month_ends_in_utc(spark, tmp_path):
    at = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
    order = lambda *rows: spark.createDataFrame(rows, "order_id long, order_date timestamp, state string")
    table = StoredTable(spark, f"{tmp_path}/orders")
    table.replace(order((1, at(2024, 12, 1), "old"), (2, at(2025, 1, 1), "old"), (3, at(2024, 12, 31, 23, 59), "old"), (4, None, "old")))
    new = reload_orders(table, order((1, at(2024, 12, 1), "new"), (2, at(2025, 1, 1), "new"), (4, None, "new")), dt.date(2024, 12, 1))
    assert sorted((r["order_id"], r["state"]) for r in new.collect()) == [(1, "new"), (2, "old"), (4, "old")]
