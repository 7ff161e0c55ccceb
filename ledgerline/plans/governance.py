"""Governance: masked views, row-level security, lineage, schema versions and run audits.

The reader's groups are arguments. These operators build protected *views
and extracts*; they do not stop anyone who can read the underlying files.
Masks and row filters are small and declared here; the rows they apply to come
from the stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.masks import (
    MASKED_ADDRESS,
    mask_email,
    mask_phone,
    sees_clear_text,
)
from ledgerline.operators.graph import closure
from ledgerline.plans.audit import volume_anomalies
from ledgerline.plans.common import live, money_sum
from ledgerline.plans.landed import header_drift, order_file_lines, pending_layouts
from ledgerline.plans.schema_versions import add_pending_versions, feed_schema_versions, latest_versions
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.tables import LANDING_LINES, read_table

# ------------------------------------------------------------ masked views


def masked_customers(spark: SparkSession, data_dir: str, groups: Sequence[str] = ("analysts",)) -> DataFrame:
    """Live customers as a reader's groups may see them (see ``protected_views``)."""
    return spark.table(protected_views(spark, data_dir, groups)["customer"])


def protected_views(spark: SparkSession, data_dir: str, groups: Sequence[str], prefix: str = "protected_") -> dict[str, str]:
    """Create views of live customers and addresses for a reader; returns their names.

    Unless one of the groups sees clear text, e-mails and phone numbers are masked, and street lines read
    'MASKED_ADDRESS', also where there is none."""
    customers = live(spark, data_dir, "customer", ["first_name", "last_name", "email", "phone_number", "status_code"])
    addresses = live(spark, data_dir, "address", ["customer_id", "address_line1", "address_line2", "city", "state", "postal_code", "country_code"])
    if not sees_clear_text(groups):
        customers = customers.withColumns({"email": mask_email("email"), "phone_number": mask_phone("phone_number")})
        addresses = addresses.withColumns({c: F.lit(MASKED_ADDRESS) for c in ("address_line1", "address_line2")})
    views = {"customer": f"{prefix}customer", "address": f"{prefix}address"}
    customers.createOrReplaceTempView(views["customer"])
    addresses.createOrReplaceTempView(views["address"])
    return views


# ------------------------------------------------------ row-level security

# Shipping states by sales region.
REGION_STATES = {
    "north": ("North Avar", "Kessan"),
    "south": ("South Avar", "Marrow"),
    "west": ("West Veld", "Tolin"),
    "east": ("East Veld", "Ushan"),
}
# Groups that see every row, and groups limited to one region.
SEE_ALL_GROUPS = ("governance_auditors", "finance")
REGION_GROUPS = {"north_support": "north", "south_support": "south", "west_support": "west"}

# Readers of the regional sales view and their groups.
SALES_READERS = {
    "auditor": ("governance_auditors",),
    "regional": ("north_support", "west_support"),
    "analyst": ("analysts",),
}


def region_of(state: Column) -> Column:
    """Sales region of a shipping state; NULL for any other state."""
    pairs = []
    for region, states in REGION_STATES.items():
        for s in states:
            pairs += [F.lit(s), F.lit(region)]
    return F.try_element_at(F.create_map(*pairs), state)


def row_filter(groups: Sequence[str], region: Column) -> Column:
    """Row predicate for a reader: see-all groups see every row, regional
    groups their regions (groups add up), others nothing; a NULL region is
    seen only by see-all groups."""
    if set(groups) & set(SEE_ALL_GROUPS):
        return F.lit(True)
    regions = sorted({REGION_GROUPS[g] for g in groups if g in REGION_GROUPS})
    if not regions:
        return F.lit(False)
    return F.coalesce(region.isin(*regions), F.lit(False))


def regional_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders with the region of their live shipping address."""
    orders = live(spark, data_dir, "order", ["shipping_address_id", "grand_total_amount"])
    addresses = live(spark, data_dir, "address", ["state"])
    joined = orders.join(addresses, orders["shipping_address_id"] == addresses["customer_address_id"], "left")
    return joined.select("order_id", "grand_total_amount", region_of(F.col("state")).alias("region"))


def visible_sales_by_group(spark: SparkSession, data_dir: str,
                           readers: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Per reader: the orders, sales and regions their groups may see."""
    regions = regional_orders(spark, data_dir).groupBy("region").agg(
        F.count("*").alias("orders"), money_sum("grand_total_amount").alias("sales"))
    rows = []
    for reader, groups in (readers or SALES_READERS).items():
        seen = row_filter(groups, F.col("region"))
        rows.append(F.struct(
            F.lit(reader).alias("reader"), F.coalesce(F.sum(F.when(seen, F.col("orders"))), F.lit(0)).alias("visible_orders"),
            F.sum(F.when(seen, F.col("sales"))).cast("decimal(22,2)").alias("total_sales"),
            F.count(F.when(seen, F.col("region"))).alias("distinct_regions")))
    return regions.agg(F.array(*rows).alias("readers")).select(F.inline("readers"))


PIPELINE_EDGES = (
    *[(f"silver_{e}s" if e not in ("inventory", "address") else f"silver_{e}", f"shop_{e}")
      for e in ("customer", "product", "variant", "order", "payment", "shipment")],
    ("silver_order_items", "shop_order_item"), ("silver_addresses", "shop_address"),
    ("silver_inventory", "shop_inventory"), ("silver_order_events", "order_event_feed"),
    ("bronze_reviews", "landing_line"), ("bronze_catalog", "landing_line"),
    ("silver_reviews", "bronze_reviews"), ("silver_reviews", "silver_orders"),
    ("silver_reviews", "silver_order_items"), ("silver_catalog_listings", "bronze_catalog"),
    ("silver_catalog_listings", "silver_variants"),
    ("customer_dimension_scd2", "shop_customer"), ("product_dimension_scd2", "shop_product"),
    ("fact_sales", "silver_order_items"), ("fact_sales", "silver_orders"), ("fact_sales", "silver_variants"),
    ("fact_sales", "customer_dimension_scd2"), ("fact_sales", "product_dimension_scd2"),
    ("gold_daily_sales", "fact_sales"), ("gold_product_performance", "fact_sales"),
    ("gold_product_performance", "silver_reviews"), ("gold_customer_summary", "silver_customers"),
    ("gold_customer_summary", "silver_orders"), ("gold_fulfilment_summary", "silver_shipments"),
)


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage registry: the pipeline's dataset edges plus file-level edges
    from every landed file to the bronze table it feeds."""
    static = spark.createDataFrame(list(PIPELINE_EDGES), "downstream string, upstream string")
    lines = read_table(spark, data_dir, LANDING_LINES, ["source_file"])
    feeds = {"reviews": "bronze_reviews", "catalog": "bronze_catalog", "orders": "bronze_orders",
             "product_events": "bronze_product_events"}
    target = F.lit(None).cast("string")
    for folder, table in feeds.items():
        target = F.when(F.col("source_file").startswith(f"landing/{folder}/"), F.lit(table)).otherwise(target)
    files = (lines.select("source_file").distinct()
             .select(target.alias("downstream"), F.col("source_file").alias("upstream"))
             .filter(F.col("downstream").isNotNull()))
    return static.unionByName(files)


def lineage_closure_of(edges: DataFrame, direction: str = "upstream") -> DataFrame:
    """All ancestors ('upstream') or dependants ('downstream') of every dataset, with depth."""
    if direction == "upstream":
        links = edges.select(F.col("downstream").alias("child"), F.col("upstream").alias("parent"))
    else:
        links = edges.select(F.col("upstream").alias("child"), F.col("downstream").alias("parent"))
    return closure(links).select(F.col("node").alias("dataset"), F.col("ancestor").alias("related_dataset"),
                                 F.col("depth").cast("int"), F.lit(direction).alias("direction"))


def lineage_closure(spark: SparkSession, data_dir: str, dataset: str = "gold_product_performance",
                    direction: str = "upstream") -> DataFrame:
    """Every upstream ancestor (or downstream dependant) of a dataset, with depth."""
    return lineage_closure_of(lineage_edges(spark, data_dir), direction).filter(F.col("dataset") == dataset)


# ---------------------------------------------------------- schema registry

def schema_version_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema versions per dataset after registering drifted order-file
    layouts as PENDING, with each dataset's latest and latest approved version."""
    registry = add_pending_versions(feed_schema_versions(spark),
                                    pending_layouts(header_drift(order_file_lines(spark, data_dir))))
    return registry.join(latest_versions(registry), "dataset_name").orderBy("dataset_name", "version_no")


# ---------------------------------------------------------------- run audits

LAYERS = {"extract": "bronze", "silver": "silver", "gold": "gold"}  # by the first part of a task's name


def audited_tasks(events: DataFrame) -> DataFrame:
    """One row per run and task of the audit events that jobs append: the last
    status, first and last event time, rows written and error message."""
    last = F.max(F.struct("event_ts", "status", "records_written", "message"))
    layer = F.create_map(*[F.lit(x) for pair in LAYERS.items() for x in pair])
    return (events.groupBy(F.col("cdc_run_id").alias("run_id"), F.col("pipeline_step").alias("task"))
            .agg(F.min("event_ts").alias("started_at"), last.alias("__last"))
            .select("run_id", F.try_element_at(layer, F.substring_index("task", "_", 1)).alias("layer"), "task",
                    F.col("__last.status").alias("status"), "started_at", F.col("__last.event_ts").alias("ended_at"),
                    F.col("__last.records_written").alias("records"), F.col("__last.message").alias("message")))


def audit_reports(events: DataFrame) -> DataFrame:
    """Reports over the audit events of all runs, told apart by ``report``.

    ``task``: every task of every run. ``failed_task``: those that failed.
    ``latest_failure``: the last of them. ``run`` and ``layer``: tasks, failed
    tasks and records of each. ``volume_anomaly``: tasks whose records drop or
    spike against the four runs before, with DROP or SPIKE as status.
    """
    ensure_checkpoint_dir(events.sparkSession)
    tasks = audited_tasks(events).withColumns({
        "tasks": F.lit(1).cast("long"), "failed": (F.col("status") == "FAILED").cast("long")}).checkpoint()
    failed = tasks.filter("failed = 1")
    latest = failed.agg(F.max(F.struct("ended_at", *[c for c in tasks.columns if c != "ended_at"])).alias("f")).filter("f is not null")
    totals = [F.sum(c).alias(c) for c in ("tasks", "failed", "records")]
    times = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")]
    counts = tasks.filter("status = 'SUCCESS'").select(F.col("task").alias("source_table"), F.col("run_id").alias("cdc_run_id"), "records")
    odd = volume_anomalies(counts).select(F.col("cdc_run_id").alias("run_id"), F.col("source_table").alias("task"),
                                          F.col("anomaly").alias("status"), "records")
    reports = {"task": tasks, "failed_task": failed, "latest_failure": latest.select("f.*"), "run": tasks.groupBy("run_id").agg(*totals, *times),
               "layer": tasks.groupBy("layer").agg(*totals, *times), "volume_anomaly": odd}
    named = [rows.withColumn("report", F.lit(name)) for name, rows in reports.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select("report", *tasks.columns)
