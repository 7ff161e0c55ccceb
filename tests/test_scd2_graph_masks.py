"""Type-2 dimension walk, cycle-guarded closure and masks."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.masks import mask_email, mask_phone
from ledgerline.functions.text import format_national_phone
from ledgerline.operators.graph import closure
from ledgerline.operators.scd2 import scd2

SCHEMA = ("cdc_run_id string, cdc_extracted_at timestamp, cdc_op string, id bigint, name string, "
          "updated_at timestamp, is_deleted boolean, _ingest_ts timestamp")


def d(day):
    return dt.datetime(2024, 1, day)


def test_scd2_walk(spark):
    rows = [
        ("r1", d(1), "IU", 1, "a", d(1), False, d(1)),
        ("r2", d(2), "IU", 1, "a", d(2), False, d(2)),   # no change
        ("r3", d(3), "IU", 1, "b", d(3), False, d(3)),   # change
        ("r4", d(4), "SD", 1, "b", d(4), True, d(4)),    # delete closes
        ("r5", d(5), "IU", 1, "b", d(5), False, d(5)),   # re-insert opens
        ("r5", d(5), "IU", 1, "b", d(5), False, d(5)),   # repeated row
    ]
    dim = scd2(spark.createDataFrame(rows, SCHEMA), "id", ["name"], "sk").orderBy("effective_from_ts").collect()
    assert [(r["name"], r["effective_from_ts"].day, r["effective_to_ts"] and r["effective_to_ts"].day,
             r["is_current"]) for r in dim] == [("a", 1, 3, "N"), ("b", 3, 4, "N"), ("b", 5, None, "Y")]
    assert len({r["sk"] for r in dim}) == 3


def test_closure_guards_cycles(spark):
    edges = spark.createDataFrame([(2, 1), (3, 2), (4, 5), (5, 4), (6, 6)], "child long, parent long")
    got = sorted(tuple(r) for r in closure(edges).select("node", "ancestor", "depth").collect())
    assert got == [(2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 5, 1), (5, 4, 1)]


def test_masks_and_phone_format(spark):
    # Made-up contact values for the test.
    df = spark.createDataFrame([("amit@example.com", "98765-43210"), ("no-at-sign", "123"), (None, None),
                                ("a@b@c.org", "(0)9876543210")], "email string, phone string")
    got = df.select(mask_email("email").alias("e"), mask_phone("phone").alias("p"),
                    format_national_phone(F.col("phone")).alias("f")).collect()
    assert [tuple(r) for r in got] == [
        ("a***@example.com", "XXXXXX3210", "+91-9876543210"),
        ("***", "XXXXXX123", "123"),
        (None, None, None),
        ("a***@c.org", "XXXXXX3210", "+91-9876543210"),
    ]


def test_closure_gives_each_ancestor_once_with_least_depth(spark):
    from ledgerline.operators.graph import closure

    links = [("d", "b"), ("d", "c"), ("b", "a"), ("c", "a"), ("d", "a"), ("a", "r"), ("r", "a"), ("x", None)]
    got = {(r["node"], r["ancestor"]): r["depth"] for r in closure(spark.createDataFrame(links, "child string, parent string")).collect()}
    assert {k: v for k, v in got.items() if k[0] == "d"} == {("d", "b"): 1, ("d", "c"): 1, ("d", "a"): 1, ("d", "r"): 2}
    assert got[("a", "r")] == 1 and ("a", "a") not in got
