"""Loads landed feeds into named tables that gain a column for every unforeseen field.

A feed has approved fields with types. Any other field that turns up becomes a
text column of the feed's table, from the batch that brings it; older rows read
NULL there. Values that do not fit their type, and fields that differ from an
approved one only in case, stay in ``_rescued_data``. Each batch replaces its
own partition of the table, so a batch that runs again after a stop adds
nothing twice. What fields each batch had is kept beside the checkpoint, and
tells how a feed now differs from its approved schema.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.stored_tables import StoredTable, read_if_there
from ledgerline.plans.common import store_table
from ledgerline.plans.schema_versions import register_versions
from ledgerline.session import new_work_dir, path_join
from ledgerline.sources.feeds import FEEDS, TEXT, feed_lines, parse_json_lines
from ledgerline.sources.landing import ORDER_FILE_COLUMNS, named_fields, order_file_casts
from ledgerline.sources.tables import LANDING_LINES
from ledgerline.streaming.jobs import AVAILABLE_NOW, batch_folder, bindable_lines, run, start, table_stream

ORDERS = "orders"
ORDER_TYPES = {"order_ts": "timestamp", "quantity": "int", "unit_price": "decimal(10,2)"}
APPROVED = {ORDERS: {c: ORDER_TYPES.get(c, "string") for c in ORDER_FILE_COLUMNS}, **{feed: dict(fields) for feed, fields in FEEDS.items()}}
DATASETS = {ORDERS: "orders_tsv"}  # names in the schema registry, where they differ from the feed's
LOAD_COLUMNS = {"_rescued_data": "string", "_source_file": "string", "_ingest_ts": "timestamp", "bronze_load_date": "date"}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class OpenTable:
    """A named table of a feed: approved fields, fields found since, and load columns; a partition for each batch."""

    def __init__(self, spark: SparkSession, name: str, path: str, approved: dict[str, str]):
        self.spark, self.name, self.path, self.approved = spark, name, path, approved

    def create(self) -> None:
        """Create the table, or find it again in its folder when the catalog has lost it."""
        if self.spark.catalog.tableExists(self.name):
            return
        columns = ", ".join(f"{_quoted(c)} {kind}" for c, kind in {**self.approved, **LOAD_COLUMNS, "batch_id": "bigint"}.items())
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY (batch_id) LOCATION '{self.path}'")
        stored = read_if_there(self.spark.read.option("mergeSchema", "true"), self.path)
        if stored is not None:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            self.widen(stored.columns)

    def found_fields(self) -> list[str]:
        """Columns that the table gained."""
        return [c for c in self.spark.table(self.name).columns if c not in self.approved and c not in LOAD_COLUMNS and c != "batch_id"]

    def widen(self, fields: Iterable[str]) -> None:
        """Add a text column for each new field. Names that differ only in case can't both be columns; the first one is."""
        taken = {c.lower() for c in self.spark.table(self.name).columns}
        for field in sorted(fields):
            if field.strip() and field.lower() not in taken:
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_quoted(field)} STRING)")
                taken.add(field.lower())

    def store_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the batch's partition, in place of what it held."""
        columns = [_quoted(c) for c in self.spark.table(self.name).columns if c != "batch_id"]
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch_id = {batch_id}) SELECT * FROM {{rows}}", rows=rows.select(*columns))


def typed_orders(records: DataFrame, approved: dict[str, str], found: list[str]) -> DataFrame:
    """Order records (``named_fields``) as typed columns; what does not fit or has no column goes to ``_rescued_data``."""
    names = [*approved, *found]
    text = records.select("source_file", "fields", *[F.col("fields")[c].alias(c) for c in names])
    casts = order_file_casts(False)
    failed = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & typed.isNull(), F.lit(c)) for c, typed in casts.items()]))
    flagged = text.withColumn("__failed", failed)
    kept = F.map_filter("fields", lambda k, v: v.isNotNull() & (~k.isin(names) | F.array_contains("__failed", k)))
    return flagged.withColumn("_rescued_data", F.when(F.size(kept) > 0, F.to_json(kept))).withColumns(casts).drop("fields", "__failed")


def load_open_feed(lines: DataFrame, feed: str, table: OpenTable, state_dir: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream the landed lines of one feed into its table; ``state_dir`` holds the checkpoint and the fields of each batch."""
    spark = lines.sparkSession
    table.create()

    def load(batch: DataFrame, batch_id: int) -> None:
        if feed == ORDERS:
            records = named_fields(bindable_lines(batch, batch_id, path_join(state_dir, "files")))
            entries = records.select("arrived_at", F.explode("fields"))
            has_value = F.col("value").isNotNull()
        else:
            records = feed_lines(batch, feed)
            entries = records.select("arrived_at", F.explode(F.from_json("line", "map<string,variant>")))
            has_value = F.col("value").isNotNull() & (F.schema_of_variant("value") != "VOID")
        seen = batch_folder(path_join(state_dir, "fields"), batch_id)
        (entries.groupBy("key").agg(F.count_if(has_value).alias("value_count"), F.min("arrived_at").alias("first_seen_at"))
         .write.mode("overwrite").parquet(seen))
        approved = {name.lower() for name in table.approved}
        table.widen(r["key"] for r in spark.read.parquet(seen).select("key").collect() if r["key"].lower() not in approved)
        found = table.found_fields()
        if feed == ORDERS:
            typed = typed_orders(records, table.approved, found)
        else:
            typed = parse_json_lines(records, [*table.approved.items(), *((c, TEXT) for c in found)])
        table.store_batch(typed.withColumnRenamed("source_file", "_source_file").withColumns(
            {"_ingest_ts": F.current_timestamp(), "bronze_load_date": F.current_date()}), batch_id)
        stored = spark.table(table.name).filter(F.col("batch_id") == batch_id)
        (stored.select(F.explode(F.json_object_keys("_rescued_data")).alias("key")).filter(F.col("key").isin(*table.approved))
         .groupBy("key").agg(F.count(F.lit(1)).alias("misfit_count"))
         .write.mode("overwrite").parquet(batch_folder(path_join(state_dir, "misfits"), batch_id)))

    return start(lines.writeStream.foreachBatch(load).option("checkpointLocation", path_join(state_dir, "stream")), trigger)


def field_changes(spark: SparkSession, feed: str, approved: dict[str, str], state_dir: str) -> DataFrame:
    """How the fields of all loaded records differ from the approved ones: one row per approved or found field."""
    seen = (spark.read.parquet(path_join(state_dir, "fields")).groupBy("key")
            .agg(F.sum("value_count").alias("value_count"), F.min("first_seen_at").alias("first_seen_at")))
    misfits = spark.read.parquet(path_join(state_dir, "misfits")).groupBy("key").agg(F.sum("misfit_count").alias("misfit_count"))
    fields = spark.createDataFrame(list(approved.items()), "key string, type string")
    joined = fields.join(seen, "key", "full_outer").join(misfits, "key", "left").fillna(0, ["value_count", "misfit_count"])
    change = (F.when(F.col("type").isNotNull() & F.col("first_seen_at").isNull(), "REMOVED").when(F.col("misfit_count") > 0, "RETYPED")
              .when(F.col("type").isNotNull(), "SAME").when(F.lower("key").isin(*[c.lower() for c in approved]), "MISCASED").otherwise("ADDED"))
    return joined.select(F.lit(feed).alias("feed"), F.col("key").alias("field_name"), change.alias("change"), "value_count", "misfit_count",
                         "first_seen_at", "type")


def register_changes(registry: StoredTable, changes: DataFrame) -> DataFrame:
    """Store the schema of each changed feed as a PENDING version, unless that schema is stored already.

    A schema lists the fields that came, by name; a field whose values do not all fit its type counts as text."""
    kind = F.when(F.col("change").isin("SAME"), F.col("type")).otherwise("string")
    now = F.when(F.col("change") != "REMOVED", F.struct(F.col("field_name").alias("name"), kind.alias("type")))
    dataset = F.coalesce(*[F.when(F.col("feed") == f, d) for f, d in DATASETS.items()], F.col("feed"))
    notes = F.when(F.col("change") != "SAME", F.concat(F.lower("change"), F.lit(" "), "field_name"))
    found = (changes.groupBy(dataset.alias("dataset_name"))
             .agg(F.to_json(F.array_sort(F.collect_list(now))).alias("schema_json"), F.array_join(F.array_sort(F.collect_list(notes)), ", ").alias("change_note"))
             .filter("change_note <> ''"))
    return register_versions(registry, found)


def evolving_feed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, table_prefix: str | None = None) -> DataFrame:
    """Load all landed feeds into named tables (``<table_prefix><feed>``) and report how their fields differ from the approved ones.

    Tables, checkpoints and schema versions live under ``out_dir``; a later call with the same folder and prefix loads only
    what has landed since. By default both are new."""
    folder = out_dir or new_work_dir(spark, "evolving_feed_tables")
    prefix = table_prefix or f"landed_{folder.rsplit('/', 1)[-1]}_"
    state = {feed: path_join(folder, "state", feed) for feed in APPROVED}
    streams = [load_open_feed(table_stream(spark, data_dir, LANDING_LINES), feed,
                              OpenTable(spark, f"{prefix}{feed}", path_join(folder, "tables", feed), approved), state[feed])
               for feed, approved in APPROVED.items()]
    for stream in streams:  # they run side by side
        run(stream)
    changes = reduce(DataFrame.unionByName, [field_changes(spark, feed, approved, state[feed]) for feed, approved in APPROVED.items()])
    stored = store_table(changes, "field_changes", new_work_dir(spark, "field_changes"))
    register_changes(StoredTable(spark, path_join(folder, "schema_versions")), stored)
    return stored.drop("type")
