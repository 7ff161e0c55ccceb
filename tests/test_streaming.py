"""Streams drain, restart from their checkpoint and match the batch answer."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans.landed import order_file_lines
from ledgerline.streaming.jobs import (
    bronze_order_stream,
    counts_complete,
    counts_update,
    first_arrivals,
    order_files_to_bronze,
    placed_orders_to_files,
    read_latest_version,
    read_bronze_orders,
    read_updates,
    run,
    table_stream,
)


def _landing_stream(spark, folder):
    schema = "source_file string, line_no int, line string, arrived_at timestamp"
    return spark.readStream.schema(schema).parquet(folder)


def test_restart_writes_each_file_once_and_counts_continue(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    lines = order_file_lines(spark, sf001)
    files = sorted(r["source_file"] for r in lines.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    lines.filter(F.col("source_file").isin(half)).write.parquet(os.path.join(landing, "part1"))
    placed = os.path.join(root, "placed")
    bronze = os.path.join(root, "bronze")
    counts = os.path.join(root, "counts")
    updates = os.path.join(root, "updates")

    def drain():
        run(placed_orders_to_files(_landing_stream(spark, landing + "/*"), placed, os.path.join(root, "c1")))
        run(order_files_to_bronze(_landing_stream(spark, landing + "/*"), bronze, os.path.join(root, "c2")))
        run(counts_complete(bronze_order_stream(spark, bronze).select("city"), "city", counts,
                            os.path.join(root, "c3")))
        run(counts_update(bronze_order_stream(spark, bronze).select("city"), "city", updates,
                          os.path.join(root, "c4")))

    drain()
    drain()  # a restart with nothing new changes nothing
    lines.filter(~F.col("source_file").isin(half)).write.parquet(os.path.join(landing, "part2"))
    drain()

    from ledgerline.plans.landed import order_files_bronze

    batch = order_files_bronze(spark, sf001)
    assert spark.read.parquet(placed).count() == batch.filter(F.col("order_status") == "PLACED").count()
    expected = {r["city"]: r["n"] for r in batch.groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    complete = {r["city"]: r["order_count"] for r in read_latest_version(spark, counts).collect()}
    update = {r["city"]: r["order_count"] for r in read_updates(spark, updates, ["city"]).collect()}
    assert complete == expected and update == expected


def test_lines_wait_for_their_header_and_folder_tables_are_read(spark, tmp_path):
    """One file's lines arrive over three batches, the header last but one."""
    table = tmp_path / "landing_line.parquet"
    path = "landing/orders/a.tsv"
    header = "order_id\torder_status\tquantity\tunit_price\tcity\tdiscount"
    parts = [[(path, 3, "OD-2\tPLACED\t2\t1.50\tOrt\t0.5")], [(path, 1, header)],
             [(path, 2, "OD-1\tPLACED\t1\t9.00\tOrt\t"), (path, 4, "")]]
    for number, rows in enumerate(parts):
        lines = spark.createDataFrame(rows, "source_file string, line_no int, line string")
        lines.withColumn("arrived_at", F.lit("2024-01-01").cast("timestamp")).coalesce(1).write.mode("append").parquet(str(table))
        stream = table_stream(spark, str(tmp_path), "landing_line", max_files=1)
        run(order_files_to_bronze(stream, str(tmp_path / "bronze"), str(tmp_path / "c1")))
        run(placed_orders_to_files(stream, str(tmp_path / "placed"), str(tmp_path / "c2")))
        bronze = read_bronze_orders(spark, str(tmp_path / "bronze"))
        assert bronze.count() == number
        assert ("discount" in bronze.columns) == (number > 0)
    found = {(r["order_id"], r["quantity"], r["discount"]) for r in bronze.collect()}
    assert found == {("OD-1", 1, None), ("OD-2", 2, 0.5)}
    placed = spark.read.parquet(str(tmp_path / "placed")).collect()
    assert sorted((r["order_id"], r["order_amount"]) for r in placed) == [("OD-1", 9.0), ("OD-2", 3.0)]


def test_first_arrival_of_each_event_survives_restarts(spark, tmp_path):
    columns = ("event_id string, order_id long, _source_file string, arrived string")
    batches = [[("a", 1, "f2", "2024-01-02"), ("b", 1, "f2", None), (None, 9, "f2", "2024-01-02")],
               [("a", 2, "f3", "2024-01-03"), ("b", 2, "f3", "2024-01-03")],
               [("a", 3, "f1", "2024-01-01"), ("c", 3, "f1", "2024-01-01")]]
    for rows in batches:
        events = spark.createDataFrame(rows, columns).withColumns({
            "customer_id": F.lit(None).cast("long"), "event_type": F.lit("PLACED"),
            "event_timestamp": F.lit(None).cast("timestamp"), "_ingest_ts": F.col("arrived").cast("timestamp")})
        events.write.mode("append").parquet(str(tmp_path / "order_event_feed.parquet"))
        stream = table_stream(spark, str(tmp_path), "order_event_feed")
        run(first_arrivals(stream, str(tmp_path / "out"), str(tmp_path / "c")))
    found = {r["event_id"]: r["order_id"] for r in read_updates(spark, str(tmp_path / "out"), ["event_id"]).collect()}
    assert found == {"a": 3, "b": 2, "c": 3}
