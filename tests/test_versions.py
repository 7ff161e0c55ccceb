"""Latest-version resolution, deletes, ties and the version split."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.versions import VERSIONS, live_rows, split_versions

SCHEMA = ("cdc_run_id string, cdc_extracted_at timestamp, cdc_op string, k bigint, v string, "
          "updated_at timestamp, is_deleted boolean, _ingest_ts timestamp, bronze_load_date date")


def t(h):
    return dt.datetime(2024, 1, 1, h)


ROWS = [
    # key 1: newer version wins; a NULL updated_at is lowest
    ("r1", t(1), "IU", 1, "old", t(1), False, t(1), None),
    ("r2", t(2), "IU", 1, "new", t(2), False, t(2), None),
    ("r3", t(3), "IU", 1, "nullts", None, False, t(3), None),
    # key 2: latest version is a soft delete -> hidden
    ("r1", t(1), "IU", 2, "a", t(1), False, t(1), None),
    ("r2", t(2), "SD", 2, "a", t(2), True, t(2), None),
    # key 3: same updated_at, later ingest wins; repeated identical row
    ("r1", t(1), "IU", 3, "first", t(5), None, t(1), None),
    ("r2", t(2), "IU", 3, "second", t(5), None, t(2), None),
    ("r2", t(2), "IU", 3, "second", t(5), None, t(2), None),
    # NULL key is ignored by readers
    ("r1", t(1), "IU", None, "orphan", t(9), False, t(9), None),
]


def test_live_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["k"]: r["v"] for r in live_rows(df, ["k"], ["v"]).collect()}
    assert got == {1: "new", 3: "second"}


def test_live_rows_independent_of_row_order(spark):
    df = spark.createDataFrame(list(reversed(ROWS)), SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in live_rows(df, ["k"], ["v"]).collect())
    assert got == [(1, "new"), (3, "second")]


def test_split_versions_covers_every_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    split = split_versions(df, ["k"], drop_null_keys=False)
    latest = split.latest.collect()
    superseded = split.superseded.collect()
    assert len(latest) == 4
    assert len(latest) + len(superseded) == len(ROWS)
    assert sorted(r["v"] for r in superseded) == ["a", "first", "nullts", "old", "second"]


def test_only_keys_with_several_rows_are_searched_for_superseded_ones(spark):
    df = spark.createDataFrame(ROWS + [ROWS[-1]] * 2 + [("r1", t(1), "IU", 4, "single", t(1), False, t(1), None)], SCHEMA)
    split = split_versions(df, ["k"], drop_null_keys=False)
    assert {r["k"]: r[VERSIONS] for r in split.counted.collect()} == {1: 3, 2: 2, 3: 3, None: 3, 4: 1}
    assert sorted(r["v"] for r in split.superseded.collect()) == ["a", "first", "nullts", "old", "orphan", "orphan", "second"]
    assert split.find_superseded(split.counted.withColumn(VERSIONS, F.lit(1))).isEmpty()
