"""Batch jobs over landed files: order-file snapshots and header drift, the
seller catalog and review feeds, and their silver tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import upper_code
from ledgerline.operators.quality import Rule, apply_rules, completeness, flag_reference, quarantine, rule_metrics
from ledgerline.operators.stored_tables import StoredTable
from ledgerline.operators.versions import split_versions
from ledgerline.plans.common import DEFAULT_DQ_RUN_ID, live, sales_lines, store_table
from ledgerline.plans.schema_versions import register_versions
from ledgerline.plans.silver import DEFAULT_RUN_TS, SilverResult, stored
from ledgerline.session import ensure_checkpoint_dir, new_work_dir, path_join
from ledgerline.sources.feeds import parse_feed
from ledgerline.sources.landing import (
    ORDER_FILE_COLUMNS,
    ORDER_TS_FORMAT,
    bind_by_header,
    bind_by_position,
    file_headers,
    landing_files,
    order_file_casts,
    typed_with_rescue,
)
from ledgerline.sources.tables import LANDING_LINES, read_table

ORDER_FILES_PREFIX = "landing/orders/"
ORDER_FILE_SUFFIX = ".tsv"
APPROVED_ORDER_HEADER = "\t".join(ORDER_FILE_COLUMNS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_LINES)


def order_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed tab-separated order files."""
    return landing_files(_lines(spark, data_dir), ORDER_FILES_PREFIX, ORDER_FILE_SUFFIX)


# ---------------------------------------------------------------- order files

def read_order_files_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed order files read with the fixed layout.

    Files whose header differs are rejected whole instead of binding columns by position; they are listed with their
    header in ``rejected_order_files`` under ``out_dir`` (by default a new work folder)."""
    rows, rejected = bind_by_position(order_file_lines(spark, data_dir), ORDER_FILE_COLUMNS, APPROVED_ORDER_HEADER)
    store_table(rejected, "rejected_order_files", out_dir)
    return rows


ORDER_BRONZE_COLUMNS = (*ORDER_FILE_COLUMNS, "discount")


def parse_order_files(lines: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Order file lines bound by header name and typed, with rescued values,
    the source path, load time and load date."""
    bound = bind_by_header(lines, ORDER_BRONZE_COLUMNS)
    typed = typed_with_rescue(bound, order_file_casts(True))
    ingest = F.lit(load_ts).cast("timestamp") if load_ts else F.current_timestamp()
    return typed.select(*ORDER_BRONZE_COLUMNS, "_rescued_data", F.col("source_file").alias("_source_file"),
                        ingest.alias("_ingest_ts"), F.to_date(ingest).alias("bronze_load_date"))


def order_files_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed order files parsed into the bronze order shape (batch)."""
    return parse_order_files(order_file_lines(spark, data_dir))


ORDER_TIME_LAYOUTS = {  # every part with all its digits
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}": ORDER_TS_FORMAT,
    r"[0-9]{2}/[0-9]{2}/[0-9]{4}": "MM/dd/yyyy",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}": "yyyy-MM-dd",
    r"[0-9]{4}/[0-9]{2}/[0-9]{2}": "yyyy/MM/dd",
}


def check_order_types(lines: DataFrame) -> DataFrame:
    """Per order line, which text values fit their type, and the order date read
    from any of ``ORDER_TIME_LAYOUTS``. Spaces around a value do not count; a
    missing value does not fit."""
    rows = bind_by_header(lines, ("order_id", "order_ts", "quantity", "unit_price"))
    time, quantity, price = (F.trim(c) for c in ("order_ts", "quantity", "unit_price"))
    stamp = F.coalesce(*[F.when(time.rlike(f"^{pattern}\\z"), F.try_to_timestamp(time, F.lit(layout)))
                         for pattern, layout in ORDER_TIME_LAYOUTS.items()])
    whole = quantity.rlike(r"^[+-]?[0-9]+\z") & quantity.try_cast("int").isNotNull()
    decimal = price.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    checked = rows.select(
        F.col("source_file").alias("_source_file"), "line_no", "order_id", F.to_date(stamp).alias("order_date"),
        F.year(stamp).alias("order_year"), F.month(stamp).alias("order_month"), stamp.isNotNull().alias("order_ts_cast_ok"),
        F.coalesce(whole, F.lit(False)).alias("quantity_cast_ok"), F.coalesce(decimal, F.lit(False)).alias("unit_price_cast_ok"))
    fits = F.col("order_ts_cast_ok") & F.col("quantity_cast_ok") & F.col("unit_price_cast_ok")
    return checked.withColumn("dq_datatype_violation_flag", (~fits).cast("int"))


def order_file_type_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type check of all landed order files before they are loaded."""
    return check_order_types(order_file_lines(spark, data_dir))


def header_drift(lines: DataFrame, approved=ORDER_FILE_COLUMNS) -> DataFrame:
    """Per file: header columns, added and missing names, whether common names
    keep their relative order, and MISSING / ADDED / REORDERED / SAME."""
    expected = F.array(*[F.lit(c) for c in approved])
    h = F.col("header_columns")
    same_order = (F.filter(h, lambda x: F.array_contains(expected, x))
                  == F.filter(expected, lambda x: F.array_contains(h, x)))
    out = file_headers(lines).select("source_file", F.col("header").alias("header_columns")).select(
        "source_file", "header_columns",
        F.array_sort(F.array_except(h, expected)).alias("added_columns"),
        F.array_sort(F.array_except(expected, h)).alias("missing_columns"),
        same_order.alias("same_order"))
    return out.withColumn(
        "status",
        F.when(F.size("missing_columns") > 0, F.lit("MISSING"))
         .when(F.size("added_columns") > 0, F.lit("ADDED"))
         .when(~F.col("same_order"), F.lit("REORDERED"))
         .otherwise(F.lit("SAME")))


def tsv_header_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schema drift of the landed order files against the approved layout.

    Each new layout is stored once, as a PENDING version in ``schema_versions`` under ``out_dir`` (by default a new work
    folder)."""
    drift = header_drift(order_file_lines(spark, data_dir))
    registry = StoredTable(spark, path_join(out_dir or new_work_dir(spark, "tsv_header_drift"), "schema_versions"))
    register_versions(registry, pending_layouts(drift))
    return drift


def pending_layouts(drift: DataFrame, dataset: str = "orders_tsv") -> DataFrame:
    """One PENDING schema-version candidate per distinct drifted header layout."""
    layouts = (drift.filter(F.col("status") != "SAME")
               .groupBy("header_columns").agg(F.min("source_file").alias("first_file")))
    return layouts.select(
        F.lit(dataset).alias("dataset_name"),
        F.to_json(F.transform("header_columns", lambda c: F.struct(c.alias("name"), F.lit("string").alias("type"))))
         .alias("schema_json"),
        F.lit("PENDING").alias("approval_status"),
        F.concat(F.lit("layout first seen in "), F.col("first_file")).alias("change_note"))


# ------------------------------------------------------------------- catalog

def catalog_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed seller listings from the catalog feed, with ``_rescued_data``,
    ``_source_file`` and the file's ``arrived_at``.

    Parsed once and checkpointed to the shared checkpoint folder, so jobs
    that use the listings in several branches do not parse the feed again.
    """
    ensure_checkpoint_dir(spark)
    return parse_feed(_lines(spark, data_dir), "catalog", keep=("source_file", "arrived_at")).checkpoint()


def catalog_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per position of each listing's parallel tag and image lists."""
    listings = catalog_listings(spark, data_dir)
    n = F.greatest(F.coalesce(F.size("tags"), F.lit(0)), F.coalesce(F.size("image_urls"), F.lit(0)))
    n = F.when(F.col("tags").isNull() & F.col("image_urls").isNull(), F.lit(0)).otherwise(n)
    positions = F.when(n > 0, F.sequence(F.lit(1), n))
    exploded = listings.select("catalog_record_id", "_source_file", "tags", "image_urls",
                               F.explode(positions).alias("position"))
    return exploded.select("catalog_record_id", "_source_file", F.col("position").cast("int"),
                           F.get(F.col("tags"), F.col("position") - 1).alias("tag"),
                           F.get(F.col("image_urls"), F.col("position") - 1).alias("image_url"))


def catalog_sellers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct (seller_id, seller_name) pairs with their count of listed variants.

    The link table of distinct (seller_id, product_variant_id) pairs is written to
    ``seller_variants`` under ``out_dir`` (by default a new work folder)."""
    listings = catalog_listings(spark, data_dir)
    links = listings.select("seller_id", "product_variant_id").distinct()
    links.write.parquet(path_join(out_dir or new_work_dir(spark, "catalog_sellers"), "seller_variants"))
    return listings.groupBy("seller_id", "seller_name").agg(
        F.count_distinct("product_variant_id").alias("listed_variants"))


def catalog_product_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does each listing's product id match the product of its live variant."""
    listings = catalog_listings(spark, data_dir).select("catalog_record_id", "product_variant_id",
                                                        F.col("product_id").alias("catalog_product_id"))
    variants = live(spark, data_dir, "variant", ["product_id"]).withColumnRenamed("product_id", "master_product_id")
    joined = listings.join(variants, "product_variant_id", "inner")
    match = F.col("catalog_product_id") == F.col("master_product_id")
    return joined.select("catalog_record_id", "product_variant_id", "catalog_product_id", "master_product_id",
                         F.when(F.coalesce(match, F.lit(False)), F.lit("MATCH")).otherwise(F.lit("MISMATCH"))
                          .alias("check_status"))


LISTING_ORDER = ("catalog_updated_at", "arrived_at", "_source_file", "catalog_record_id")
LISTING_COLUMNS = ("catalog_record_id", "product_id", "product_variant_id", "seller_id", "seller_name",
                   "listing_title", "country_of_origin", "mrp", "selling_price", "available_stock",
                   "availability_status", "catalog_updated_at", "_source_file")


def silver_catalog_listing_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                                  run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Seller listings.

    Rows with rescued data are quarantined (DQ002 / DQ004); country of origin
    is standardized; one listing per (variant, seller) survives (DQ024); then
    listings of NULL or unknown variants are quarantined (DQ031)."""
    listings = catalog_listings(spark, data_dir)
    structural = [Rule("DQ002", "STRUCTURE", F.col("_rescued_data").isNotNull()),
                  Rule("DQ004", "STRUCTURE", F.col("_rescued_data").isNotNull(), "MEDIUM")]
    typed = apply_rules(listings, structural)
    clean, rejected_structure = quarantine(typed)
    clean = clean.withColumn("country_of_origin", upper_code("country_of_origin"))
    split = split_versions(clean, ("product_variant_id", "seller_id"), LISTING_ORDER, drop_null_keys=False)
    variants = live(spark, data_dir, "variant", [])
    flagged = flag_reference(split.latest, variants, "product_variant_id", "product_variant_id", "__known")
    known = [Rule("DQ031", "REFERENTIAL_INTEGRITY", F.col("product_variant_id").isNull() | ~F.col("__known"))]
    checked = apply_rules(flagged, known)
    accepted, rejected_reference = quarantine(checked)
    rejected = rejected_structure.unionByName(rejected_reference.drop("__known"), allowMissingColumns=True)

    def metrics() -> DataFrame:
        return rule_metrics(typed, structural, "catalog_listing", dq_run_id, run_ts).unionByName(
            rule_metrics(checked, known, "catalog_listing", dq_run_id, run_ts))

    return SilverResult("catalog_listing", accepted.select(*LISTING_COLUMNS), rejected, checked, lambda: split.superseded, metrics,
                        (split.counted, checked))


def silver_catalog_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver seller listings: one clean listing per variant and seller."""
    return stored(silver_catalog_listing_result(spark, data_dir))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live variants with their live product and category and their silver
    listings: one row per listing, unlisted variants kept."""
    variants = live(spark, data_dir, "variant", ["product_id", "sku", "variant_name"])
    products = live(spark, data_dir, "product", ["product_name", "brand_id", "default_category_id"])
    categories = live(spark, data_dir, "category", ["category_name"])
    listings = silver_catalog_listing_result(spark, data_dir).accepted.select(
        "product_id", "product_variant_id", "seller_id", "selling_price", "mrp")
    base = variants.join(products, "product_id", "inner")
    with_cat = base.join(categories, base["default_category_id"] == categories["category_id"], "left")
    out = with_cat.join(listings, ["product_id", "product_variant_id"], "left")
    return out.select("product_variant_id", "product_id", "sku", "variant_name", "product_name", "brand_id",
                      categories["category_id"], "category_name", "seller_id", "selling_price", "mrp")


# ------------------------------------------------------------------- reviews

REVIEW_ORDER = ("review_updated_at", "review_created_at", "arrived_at", "_source_file")
REVIEW_COLUMNS = ("review_id", "order_id", "customer_id", "product_id", "product_variant_id", "rating",
                  "review_title", "review_text", "review_status", "review_created_at", "review_updated_at",
                  "is_verified_purchase", "_source_file")


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews from the review feed with ``_rescued_data``, file and
    arrival time (parsed once and checkpointed, as for the listings)."""
    ensure_checkpoint_dir(spark)
    return parse_feed(_lines(spark, data_dir), "reviews", keep=("source_file", "arrived_at")).checkpoint()


def silver_review_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                         run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Product reviews.

    Rows with rescued data are quarantined (DQ002); the latest edit per review
    survives (DQ022); then reviews missing mandatory fields (DQ006, DQ012) or
    rated outside 1 to 5 (DQ034) are quarantined; ``is_verified_purchase`` is
    recomputed from live orders and order lines."""
    reviews = review_rows(spark, data_dir)
    structural = [Rule("DQ002", "STRUCTURE", F.col("_rescued_data").isNotNull())]
    typed = apply_rules(reviews, structural)
    clean, rejected_structure = quarantine(typed)
    split = split_versions(clean, ("review_id",), REVIEW_ORDER, drop_null_keys=False)
    rules = [
        completeness("DQ006", ["review_id", "product_id", "customer_id", "rating", "review_created_at"]),
        completeness("DQ012", ["review_id", "product_id", "customer_id", "rating", "review_created_at"]),
        Rule("DQ034", "RANGE", ~F.col("rating").between(1, 5)),
    ]
    checked = apply_rules(split.latest, rules)
    accepted, rejected_rules = quarantine(checked)
    purchases = (sales_lines(spark, data_dir, ["product_variant_id"], ["customer_id"])
                 .select("customer_id", "product_variant_id").distinct()
                 .withColumn("__bought", F.lit(True)))
    verified = accepted.drop("is_verified_purchase").join(purchases, ["customer_id", "product_variant_id"], "left")
    verified = verified.withColumn("is_verified_purchase", F.coalesce(F.col("__bought"), F.lit(False)))
    rejected = rejected_structure.unionByName(rejected_rules, allowMissingColumns=True)

    def metrics() -> DataFrame:
        return rule_metrics(typed, structural, "review", dq_run_id, run_ts).unionByName(
            rule_metrics(checked, rules, "review", dq_run_id, run_ts))

    return SilverResult("review", verified.select(*REVIEW_COLUMNS), rejected, checked, lambda: split.superseded, metrics,
                        (split.counted, checked))


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver product reviews: one checked, latest edit per review."""
    return stored(silver_review_result(spark, data_dir))
