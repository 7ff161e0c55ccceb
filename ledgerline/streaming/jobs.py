"""Structured Streaming jobs over landed files and the order event feed.

Sources are streamed Parquet tables of lines (``landing_line`` shape) or
events; each job takes its checkpoint and output folders as arguments, so a
restart resumes from the committed offsets and state. ``trigger`` is
``"available_now"`` (drain the backlog, then stop) or a processing-time
interval such as ``"10 seconds"``.

Order files need their header, which lives in line 1, to bind fields by
name. A file's lines may be spread over several micro-batches in any order, so
headers are kept between batches, and lines wait until theirs has arrived. The
binding runs inside ``foreachBatch`` and writes one folder per batch id: a
replayed batch replaces its own folder, so every line lands exactly once.
Running counts read that bronze folder as a second stream and keep their
counting state in the checkpoint's state store.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.text import upper_code
from ledgerline.plans.landed import ORDER_BRONZE_COLUMNS, ORDER_FILE_SUFFIX, ORDER_FILES_PREFIX, parse_order_files
from ledgerline.session import new_work_dir, path_join
from ledgerline.sources.feeds import FEEDS, parse_feed
from ledgerline.sources.landing import ORDER_FILE_COLUMNS, ORDER_TS_FORMAT, bind_by_header, landing_files
from ledgerline.sources.tables import EVENT_FEED, LANDING_LINES, table_path

AVAILABLE_NOW = "available_now"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table, one file or a folder of them, read as a stream (new files are picked up)."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a plain path must be a folder; a pattern may also match a single file
    return reader.parquet(path.removesuffix("parquet") + "{parquet}")


def start(writer, trigger: str) -> StreamingQuery:
    """Start a stream that drains what is there, or runs at an interval."""
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run(query: StreamingQuery, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Wait for an available-now query to drain; raise its error if it failed."""
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    return query


def batch_folder(root: str, batch_id: int) -> str:
    """A batch's own part of a stored table; a batch that runs again replaces it."""
    return path_join(root, f"batch_id={batch_id}")


# ------------------------------------------------------------- order files

def bindable_lines(batch: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """Order file lines to bind in this batch, with the headers of their files (one line per file).

    Lines whose header has not come yet are stored for the next batch. Earlier headers are read only for lines that came
    after theirs. Each batch writes only its own folders and reads earlier ones, so it can be replayed.
    """
    spark = batch.sparkSession
    files = landing_files(batch, ORDER_FILES_PREFIX, ORDER_FILE_SUFFIX)
    headers, waiting = path_join(state_dir, "headers"), path_join(state_dir, "waiting")
    files.filter("line_no = 1").write.mode("overwrite").parquet(batch_folder(headers, batch_id))
    known = spark.read.parquet(batch_folder(headers, batch_id))
    body = files.filter("line_no > 1")
    if batch_id > 0:
        body = body.unionByName(spark.read.parquet(batch_folder(waiting, batch_id - 1)))
    late = body.join(known, "source_file", "left_anti").select(*files.columns)
    if batch_id > 0 and not late.isEmpty():
        earlier = spark.read.parquet(headers).filter(F.col("batch_id") < batch_id).join(late, "source_file", "left_semi").select(*files.columns)
        late = late.join(earlier, "source_file", "left_anti").select(*files.columns)
        known = known.unionByName(earlier)
    late.write.mode("overwrite").parquet(batch_folder(waiting, batch_id))
    return known.unionByName(body)


def order_files_to_bronze(lines: DataFrame, bronze_dir: str, checkpoint: str,
                          trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Incrementally load landed order files into a bronze folder.

    Fields bind by header name, values are typed with rescue, and each file's
    path, load time and load date are stamped. A column appears in the bronze
    data from the first batch whose files carry it, so readers using
    ``mergeSchema`` see the table widen and older rows read NULL.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = bindable_lines(batch, batch_id, path_join(checkpoint, "files"))
        parsed = parse_order_files(lines, _dt.datetime.now(_dt.timezone.utc))
        widened = (F.col("line_no") == 1) & F.array_contains(F.split("line", "\t"), "discount")
        keep = ORDER_FILE_COLUMNS if lines.filter(widened).isEmpty() else ORDER_BRONZE_COLUMNS
        parsed.select(*keep, "_rescued_data", "_source_file", "_ingest_ts", "bronze_load_date") \
              .write.mode("overwrite").parquet(batch_folder(bronze_dir, batch_id))

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", path_join(checkpoint, "stream"))
    return start(writer, trigger)


def read_bronze_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze order table with its columns widened across batches."""
    return spark.read.option("mergeSchema", "true").parquet(bronze_dir).drop("batch_id")


BRONZE_ORDER_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("order_id", "customer_id", "product_id")],
    T.StructField("order_ts", T.TimestampType()), T.StructField("order_status", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("payment_method", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("discount", T.DoubleType()), T.StructField("_rescued_data", T.StringType()),
    T.StructField("_source_file", T.StringType()), T.StructField("_ingest_ts", T.TimestampType()),
    T.StructField("bronze_load_date", T.DateType()), T.StructField("batch_id", T.LongType()),
])


def bronze_order_stream(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze order folder read as a stream (for downstream running counts)."""
    return spark.readStream.schema(BRONZE_ORDER_SCHEMA).parquet(bronze_dir)


def placed_orders_to_files(lines: DataFrame, out_dir: str, checkpoint: str,
                           trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append the PLACED orders of new order files, with the derived order
    amount, to a Parquet folder; each file's rows are written once."""
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = bindable_lines(batch, batch_id, path_join(checkpoint, "files"))
        rows = bind_by_header(lines, ("order_id", "customer_id", "product_id", "order_ts", "order_status",
                                      "quantity", "unit_price", "city"))
        placed = rows.filter(F.col("order_status") == F.lit("PLACED")).select(
            "order_id", "customer_id", "product_id",
            F.try_to_timestamp(F.col("order_ts"), F.lit(ORDER_TS_FORMAT)).alias("order_ts"),
            F.col("quantity").try_cast("int").alias("quantity"),
            F.col("unit_price").try_cast("double").alias("unit_price"), "city")
        placed.withColumn("order_amount", (F.col("quantity") * F.col("unit_price")).cast("double")) \
              .select("order_id", "customer_id", "product_id", "order_ts", "quantity", "unit_price",
                      "order_amount", "city") \
              .write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", path_join(checkpoint, "stream"))
    return start(writer, trigger)


def counts_complete(stream: DataFrame, key: str, out_dir: str, checkpoint: str,
                    trigger: str = AVAILABLE_NOW, count_col: str = "order_count") -> StreamingQuery:
    """Running count per ``key`` in complete mode; after every micro-batch the
    whole count table is stored, replacing the previous copy (written as a
    new version folder, never over the one readers may be reading)."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path_join(out_dir, f"version={batch_id}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def read_latest_version(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest stored copy of a complete-mode table."""
    df = spark.read.parquet(out_dir)
    latest = df.agg(F.max("version")).first()[0]
    return df.filter(F.col("version") == latest).drop("version")


def counts_update(stream: DataFrame, key: str, out_dir: str, checkpoint: str,
                  trigger: str = AVAILABLE_NOW, count_col: str = "order_count") -> StreamingQuery:
    """Running count per ``key`` in update mode: each micro-batch stores only
    the keys whose count changed; ``read_updates`` folds them into the table."""
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def read_updates(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current table from update-mode batches: the latest update per key."""
    df = spark.read.parquet(out_dir)
    value_cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *value_cols)).alias("__u"))
    return latest.select(*keys, *[F.col(f"__u.{c}").alias(c) for c in value_cols])


# -------------------------------------------------------------- JSON feeds

def feed_to_table(lines: DataFrame, feed: str, table: str, checkpoint: str, path: str | None = None,
                  trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append a JSON feed to a named bronze table with a frozen schema and rescued data.

    The table is created when it is missing, at ``path`` if given. Each file is loaded once (the file sink's commit log
    makes a replayed batch idempotent)."""
    parsed = parse_feed(lines, feed).withColumns({
        "_ingest_ts": F.current_timestamp(), "bronze_load_date": F.current_date()})
    writer = parsed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.option("path", path) if path else writer
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.toTable(table)


# ------------------------------------------------------------- event feed

EVENT_DEDUP_COLUMNS = ("event_id", "order_id", "customer_id", "event_type", "event_timestamp",
                       "_source_file", "_ingest_ts")


def first_arrivals(events: DataFrame, out_dir: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Keep each event id's first arrival (by ingest time, then file, then event
    time; NULL times last); ``read_updates`` gives the events without repeats.

    The first arrival of every id is a running minimum in the state store, so a
    restart drops repeats of earlier events, an earlier arrival that is read
    later wins, and a batch looks up only the ids it holds. Rows without an
    event id are left out; ``events_without_id`` stores them.
    """
    rest = [c for c in EVENT_DEDUP_COLUMNS if c not in ("event_id", "_ingest_ts", "_source_file", "event_timestamp")]
    arrival = F.struct(F.col("_ingest_ts").isNull().alias("__a"), "_ingest_ts", "_source_file",
                       F.col("event_timestamp").isNull().alias("__b"), "event_timestamp", *rest)
    firsts = (events.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min(arrival).alias("__f"))
              .select("event_id", *[F.col(f"__f.{c}").alias(c) for c in EVENT_DEDUP_COLUMNS if c != "event_id"]))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    writer = firsts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def events_without_id(events: DataFrame, quarantine_dir: str, checkpoint: str,
                      trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append the events that have no id to a quarantine folder."""
    writer = (events.filter(F.col("event_id").isNull()).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", quarantine_dir))
    return start(writer, trigger)


def hourly_event_counts(events: DataFrame, out_dir: str, checkpoint: str, lateness: str = "6 hours",
                        trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Hourly event counts per event type. The event-time watermark lets an
    hour's state close once events are ``lateness`` behind the newest event
    time, after which late events for that hour are dropped."""
    counted = (events.filter(F.col("event_timestamp").isNotNull())
               .withWatermark("event_timestamp", lateness)
               .groupBy(F.window("event_timestamp", "1 hour").alias("w"),
                        upper_code("event_type").alias("event_type"))
               .agg(F.count(F.lit(1)).alias("event_count"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "event_type", "event_count"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))

    writer = counted.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


# ------------------------------------------------ jobs over the stored tables

def _dirs(spark: SparkSession, job: str) -> Callable[[str], str]:
    root = new_work_dir(spark, job)
    return lambda name: path_join(root, name)


def _order_bronze(spark: SparkSession, data_dir: str, d) -> str:
    run(order_files_to_bronze(table_stream(spark, data_dir, LANDING_LINES), d("bronze_orders"),
                              d("ckpt_bronze")))
    return d("bronze_orders")


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order files loaded incrementally into bronze (drained once)."""
    d = _dirs(spark, "ingest_order_files")
    bronze = read_bronze_orders(spark, _order_bronze(spark, data_dir, d))
    if "discount" not in bronze.columns:
        bronze = bronze.withColumn("discount", F.lit(None).cast("double"))
    return bronze.select(*ORDER_BRONZE_COLUMNS, "_rescued_data", "_source_file", "_ingest_ts")


def stream_placed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLACED orders streamed from the landed order files into a file sink."""
    d = _dirs(spark, "stream_placed_orders")
    run(placed_orders_to_files(table_stream(spark, data_dir, LANDING_LINES), d("placed"), d("ckpt")))
    return spark.read.parquet(d("placed")).drop("batch_id")


def stream_city_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order count per city (complete mode; the final table)."""
    d = _dirs(spark, "stream_city_order_counts")
    bronze = _order_bronze(spark, data_dir, d)
    run(counts_complete(bronze_order_stream(spark, bronze).select("city"), "city", d("counts"), d("ckpt")))
    return read_latest_version(spark, d("counts"))


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durable running order count per raw status (complete mode; the final table)."""
    d = _dirs(spark, "stream_status_counts")
    bronze = _order_bronze(spark, data_dir, d)
    run(counts_complete(bronze_order_stream(spark, bronze).select("order_status"), "order_status",
                        d("counts"), d("ckpt")))
    return read_latest_version(spark, d("counts"))


def _feed_job(spark: SparkSession, data_dir: str, feed: str, job: str) -> DataFrame:
    """Drain the feed into a named table of its own."""
    folder = new_work_dir(spark, job)
    table = f"{job}_{folder.rsplit('/', 1)[-1]}"
    run(feed_to_table(table_stream(spark, data_dir, LANDING_LINES), feed, table, path_join(folder, "ckpt"), path_join(folder, "bronze")))
    return spark.table(table).select(*[n for n, _ in FEEDS[feed]], "_rescued_data", "_source_file")


def ingest_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review feed loaded incrementally into bronze with rescued data."""
    return _feed_job(spark, data_dir, "reviews", "ingest_review_feed")


def ingest_catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller catalog feed loaded incrementally into bronze with rescued data."""
    return _feed_job(spark, data_dir, "catalog", "ingest_catalog_feed")


def ingest_product_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and stock event feed loaded incrementally into bronze with rescued data."""
    return _feed_job(spark, data_dir, "product_events", "ingest_product_event_feed")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event feed streamed with repeated events dropped (first arrival kept)."""
    d = _dirs(spark, "stream_event_dedup")
    events = table_stream(spark, data_dir, EVENT_FEED)
    run(first_arrivals(events, d("events"), d("ckpt_events")))
    run(events_without_id(events, d("quarantine"), d("ckpt_quarantine")))
    return read_updates(spark, d("events"), ["event_id"]).select(*EVENT_DEDUP_COLUMNS)


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event counts per event type with an event-time watermark."""
    d = _dirs(spark, "stream_hourly_event_counts")
    run(hourly_event_counts(table_stream(spark, data_dir, EVENT_FEED), d("counts"), d("ckpt")))
    return read_updates(spark, d("counts"), ["window_start", "window_end", "event_type"])
