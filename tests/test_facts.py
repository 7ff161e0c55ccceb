"""Facts: states at a point in time, and keys that lead back to the dimension row valid then."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.scd2 import scd2
from ledgerline.plans import facts
from ledgerline.plans.gold import customer_dimension_scd2, product_dimension_scd2
from ledgerline.plans.landed import silver_review_result
from ledgerline.plans.silver import silver_order_event_result
from tests.oracle import assert_same

LOG = "cdc_run_id string, cdc_extracted_at timestamp, cdc_op string, id bigint, qty int, updated_at timestamp, is_deleted boolean, _ingest_ts timestamp"


def day(month, n=1):
    return dt.datetime(2024, month, n)


def version(key, qty, at, op="IU", run="r1", deleted=None):
    return run, day(12), op, key, qty, at, deleted, day(12)


def test_states_at_a_time_ignore_later_versions(spark):
    rows = [version(1, 5, day(1, 9)), version(1, 6, day(3)), version(1, 7, day(3, 2)), version(1, 8, day(6), "SD"), version(1, 9, day(8)),
            version(2, 1, day(3)), version(2, 2, day(3), run="r2"), version(None, 3, day(1)), version(3, 4, None), version(4, 4, day(2), deleted=True)]
    times = [day(5), day(2), day(3), day(7), day(9)]
    at = lambda r: sorted(map(tuple, facts.states_at(spark.createDataFrame(r * 2, LOG), ["id"], times, ["qty"]).collect()))
    got = at(rows)
    assert got == [(day(2), 1, 5), (day(3), 1, 6), (day(3), 2, 2), (day(5), 1, 7), (day(5), 2, 2), (day(7), 2, 2), (day(9), 1, 9), (day(9), 2, 2)]
    later = at([*rows, version(1, 99, day(8, 2)), version(2, 0, day(8, 2), "SD")])
    assert [r for r in later if r[0] < day(8)] == [r for r in got if r[0] < day(8)]


def test_keys_of_any_size_are_unique_and_stable(spark):
    keys = [0, 1, -1, -2**63, 2**63 - 1, 2**43 - 1, 2**43, 10**17]
    rows = [version(k, q, day(q)) for k in keys for q in (1, 2, 3)]
    one, two = (scd2(spark.createDataFrame(r, LOG), "id", ["qty"], "sk").collect() for r in (rows, rows[::-1]))
    assert len({r["sk"] for r in one}) == len(rows) and sorted(one) == sorted(two)


def test_stock_at_month_starts(spark, sf001, duck001):
    fact = facts.fact_inventory_snapshot(spark, sf001)
    assert_same(fact.drop("product_key"), duck001, facts.STOCK_AT_MONTH_STARTS_SQL)
    variants = spark.read.parquet(f"{sf001}/shop_variant.parquet").select("product_variant_id", "product_id")
    assert_leads_back(fact, product_dimension_scd2(spark, sf001), "product_key", "snapshot_ts")
    back = fact.join(product_dimension_scd2(spark, sf001), "product_key").select("product_variant_id", "product_id")
    assert back.exceptAll(back.join(variants, back.columns, "left_semi")).isEmpty()


def assert_leads_back(fact, dimension, key, at):
    """Every key stands for one dimension row that was valid at the fact's time."""
    joined = fact.filter(F.col(key).isNotNull()).join(dimension, key, "left")
    assert joined.count() == fact.filter(F.col(key).isNotNull()).count() > 0
    valid = (F.col("effective_from_ts") <= F.col(at)) & (F.col("effective_to_ts").isNull() | (F.col(at) < F.col("effective_to_ts")))
    assert joined.filter(~F.coalesce(valid, F.lit(False))).isEmpty()


def assert_no_key_is_missing(fact, source, dimension, row, owner, key, at):
    """A key is NULL only where no dimension row of the owner was valid."""
    open_ = fact.filter(F.col(key).isNull()).select(row).join(source, row).join(dimension, owner)
    assert open_.filter((F.col("effective_from_ts") <= F.col(at)) & (F.col("effective_to_ts").isNull() | (F.col(at) < F.col("effective_to_ts")))).isEmpty()


def test_review_and_event_facts(spark, sf001):
    customers, products = customer_dimension_scd2(spark, sf001), product_dimension_scd2(spark, sf001)
    reviews, fact = silver_review_result(spark, sf001).accepted, facts.fact_customer_review(spark, sf001)
    assert sorted(r[0] for r in fact.select("review_id").collect()) == sorted(r[0] for r in reviews.select("review_id").collect())
    for dimension, owner, key in ((customers, "customer_id", "customer_key"), (products, "product_id", "product_key")):
        assert_leads_back(fact, dimension, key, "review_created_at")
        assert_no_key_is_missing(fact, reviews, dimension, "review_id", owner, key, "review_created_at")
    events, fact = silver_order_event_result(spark, sf001).accepted, facts.fact_order_event(spark, sf001)
    assert fact.count() == events.count()
    assert_leads_back(fact, customers, "customer_key", "event_timestamp")
    assert_no_key_is_missing(fact, events.drop("event_timestamp").join(fact.select("event_id", "event_timestamp"), "event_id"),
                             customers, "event_id", "customer_id", "customer_key", "event_timestamp")
    assert fact.filter("event_type <> upper(trim(event_type))").isEmpty()
