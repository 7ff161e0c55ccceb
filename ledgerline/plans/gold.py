"""Gold models: type-2 dimensions, the sales fact, summaries, nested serving
documents, reconciliation, and category-tree roll-ups.

Nested documents gather each parent's children with ``collect_list`` after a
shuffle on the parent key. Children of a very large parent (the shared guest
account owns a large share of all orders) are first gathered per key range of
the child id in parallel and the sorted pieces are then concatenated, so the
gathering work is spread over many tasks even though the finished document
is one row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import lower_trim, trim_spaces, upper_code
from ledgerline.operators.graph import closure
from ledgerline.operators.quality import FAIL_FLAG
from ledgerline.operators.scd2 import key_as_of, scd2
from ledgerline.plans.common import live, money_sum, sales_lines
from ledgerline.plans.landed import silver_catalog_listing_result, silver_review_result
from ledgerline.plans.silver import (
    SILVER_CUSTOMERS_SQL,
    silver_customer_result,
    silver_inventory_result,
    silver_order_item_result,
    silver_order_result,
    silver_payment_result,
    silver_product_result,
    silver_shipment_result,
    silver_variant_result,
)
from ledgerline.plans.sql_fragments import LIVE_ORDER_ITEMS, LIVE_ORDERS, LIVE_PAYMENTS, LIVE_SHIPMENTS, SALES_LINES
from ledgerline.sources.tables import CHANGE_LOGS, read_table

# Children of one parent are gathered in slices of this many child ids
# before being concatenated in order.
DOCUMENT_SLICE = 1_000_000


# ------------------------------------------------------------- dimensions

def customer_dimension_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer dimension over standardized names, e-mail and status."""
    log = read_table(spark, data_dir, CHANGE_LOGS["customer"].table).withColumns({
        "first_name": trim_spaces("first_name"), "last_name": trim_spaces("last_name"),
        "email": lower_trim("email"), "status_code": upper_code("status_code")})
    return scd2(log, "customer_id", ["first_name", "last_name", "email", "status_code"], "customer_key")


def product_dimension_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 product dimension over name, brand, default category and activity."""
    log = read_table(spark, data_dir, CHANGE_LOGS["product"].table)
    return scd2(log, "product_id", ["product_name", "brand_id", "default_category_id", "is_active"], "product_key")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line sales fact with the customer and product keys valid at order time."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "quantity", "line_total_amount"],
                        ["customer_id", "order_date"])
    variants = live(spark, data_dir, "variant", ["product_id"])
    lines = lines.join(variants, "product_variant_id", "left")
    with_customer = key_as_of(lines, customer_dimension_scd2(spark, data_dir), "customer_id", "customer_id",
                              "order_date", "customer_key")
    with_product = key_as_of(with_customer, product_dimension_scd2(spark, data_dir), "product_id", "product_id",
                             "order_date", "product_key")
    return with_product.select("order_item_id", "order_id", "order_date", "customer_key", "product_key",
                               "quantity", "line_total_amount")


def reconcile_fact(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Row counts, NULL dimension keys and amounts of the fact (``stored``, or built anew) against its source lines."""
    source = sales_lines(spark, data_dir, ["line_total_amount"]).agg(
        F.count(F.lit(1)).alias("source_rows"), money_sum("line_total_amount").alias("source_amount"))
    fact = (fact_sales(spark, data_dir) if stored is None else stored).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("customer_key").isNull()).alias("null_customer_keys"),
        F.count_if(F.col("product_key").isNull()).alias("null_product_keys"),
        money_sum("line_total_amount").alias("fact_amount"))
    joined = source.crossJoin(fact)
    ok = ((F.col("source_rows") == F.col("fact_rows")) & (F.col("null_customer_keys") == 0)
          & (F.col("null_product_keys") == 0) & F.col("source_amount").eqNullSafe(F.col("fact_amount")))
    return joined.select("source_rows", "fact_rows", "null_customer_keys", "null_product_keys",
                         "source_amount", "fact_amount",
                         F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


# -------------------------------------------------------------- summaries

def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, units and sales per UTC order date."""
    lines = sales_lines(spark, data_dir, ["quantity", "line_total_amount"], ["order_date"])
    return lines.groupBy(F.to_date("order_date").alias("sales_date")).agg(
        F.count_distinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"), money_sum("line_total_amount").alias("gross_sales"))


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, sales, orders and review ratings per product."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "quantity", "line_total_amount"])
    variants = live(spark, data_dir, "variant", ["product_id"])
    sales = (lines.join(variants, "product_variant_id", "inner").filter(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count_distinct("order_id").alias("order_count"),
                                        F.sum("quantity").cast("bigint").alias("units"),
                                        money_sum("line_total_amount").alias("sales")))
    reviews = (silver_review_result(spark, data_dir).accepted.filter(F.col("product_id").isNotNull())
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"),
                                          F.avg("rating").cast("double").alias("avg_rating")))
    joined = sales.join(reviews, "product_id", "full_outer")
    return joined.select(
        "product_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("sales", F.lit(0)).cast("decimal(22,2)").alias("sales"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "avg_rating")


def gold_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers with lifetime orders, spend and first and last order times."""
    customers = silver_customer_result(spark, data_dir).accepted.select("customer_id", "full_name", "status_code")
    orders = live(spark, data_dir, "order", ["customer_id", "order_date", "grand_total_amount"])
    per = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("grand_total_amount").alias("total_spend"),
        F.min("order_date").alias("first_order_at"), F.max("order_date").alias("last_order_at"))
    joined = customers.join(per, "customer_id", "left")
    return joined.select(
        "customer_id", "full_name", "status_code",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_spend", F.lit(0)).cast("decimal(22,2)").alias("total_spend"),
        "first_order_at", "last_order_at")


def gold_fulfilment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments, deliveries, mean delivery hours and negative durations per warehouse."""
    shipments = live(spark, data_dir, "shipment", ["warehouse_id", "shipped_date", "delivered_date"])
    hours = (F.unix_micros("delivered_date") - F.unix_micros("shipped_date")) / F.lit(3_600_000_000.0)
    valid = F.col("delivered_date") >= F.col("shipped_date")
    return shipments.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delivered_date").isNotNull()).alias("delivered"),
        F.avg(F.when(valid, hours)).cast("double").alias("avg_delivery_hours"),
        F.count_if(F.col("delivered_date") < F.col("shipped_date")).alias("negative_durations"))


SILVER_JOBS = {
    "customer": silver_customer_result, "product": silver_product_result, "variant": silver_variant_result,
    "order": silver_order_result, "order_item": silver_order_item_result, "payment": silver_payment_result,
    "shipment": silver_shipment_result, "inventory": silver_inventory_result,
}


def gold_dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate, accepted and rejected rows per silver entity."""
    parts = []
    for entity, job in SILVER_JOBS.items():
        checked = job(spark, data_dir).checked
        has_key = reduce(and_, [F.col(k).isNotNull() for k in CHANGE_LOGS[entity].keys])
        parts.append(checked.agg(F.count_if(has_key).alias("candidate_rows"),
                                 F.count_if(F.col(FAIL_FLAG) == 0).alias("accepted_rows"))
                     .select(F.lit(entity).alias("entity"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rejected = F.col("candidate_rows") - F.col("accepted_rows")
    return out.select(
        "entity", "candidate_rows", "accepted_rows", rejected.alias("rejected_rows"),
        F.when(F.col("candidate_rows") == 0, F.lit(0.0))
         .otherwise(F.round(rejected * 100.0 / F.col("candidate_rows"), 2)).cast("double").alias("rejected_pct"))


# -------------------------------------------------------------- documents

def nest_children(children: DataFrame, parent_key: str, child_key: str, fields: dict[str, Column],
                  name: str) -> DataFrame:
    """(parent_key, name): each parent's children as an array of structs of
    ``fields`` sorted by ``child_key``.

    Children are gathered per (parent, slice of child ids) first and the
    sorted slices concatenated per parent, spreading a very large parent's
    gathering over many tasks.
    """
    item = F.struct(F.col(child_key).alias("__k"), *[c.alias(n) for n, c in fields.items()])
    slices = (children.filter(F.col(parent_key).isNotNull())
              .withColumn("__slice", F.floor(F.col(child_key) / F.lit(DOCUMENT_SLICE)))
              .groupBy(parent_key, "__slice").agg(F.array_sort(F.collect_list(item)).alias("__items")))
    merged = slices.groupBy(parent_key).agg(
        F.array_sort(F.collect_list(F.struct("__slice", "__items"))).alias("__parts"))
    flat = F.flatten(F.transform("__parts", lambda p: p["__items"]))
    return merged.select(parent_key, F.transform(flat, lambda x: F.struct(
        *[x[n].alias(n) for n in fields])).alias(name))


def _empty_if_null(c: str, element: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(f"array<{element}>"))


def order_tracking_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per live order: header, lines, payments and shipments."""
    orders = live(spark, data_dir, "order", ["customer_id", "order_date", "order_status_code", "grand_total_amount"])
    lines = nest_children(
        live(spark, data_dir, "order_item", ["order_id", "product_variant_id", "quantity", "line_total_amount"]),
        "order_id", "order_item_id",
        {c: F.col(c) for c in ("order_item_id", "product_variant_id", "quantity", "line_total_amount")},
        "lines")
    payments = nest_children(
        live(spark, data_dir, "payment", ["order_id", "payment_status_code", "amount", "payment_date"]),
        "order_id", "payment_id",
        {"payment_id": F.col("payment_id"), "payment_status_code": upper_code("payment_status_code"),
         "amount": F.col("amount"), "payment_date": F.col("payment_date")}, "payments")
    shipments = nest_children(
        live(spark, data_dir, "shipment", ["order_id", "shipment_status_code", "shipped_date", "delivered_date"]),
        "order_id", "shipment_id",
        {"shipment_id": F.col("shipment_id"), "shipment_status_code": upper_code("shipment_status_code"),
         "shipped_date": F.col("shipped_date"), "delivered_date": F.col("delivered_date")}, "shipments")
    doc = orders.join(lines, "order_id", "left").join(payments, "order_id", "left").join(shipments, "order_id", "left")
    return doc.select(
        "order_id", "customer_id", "order_date", upper_code("order_status_code").alias("order_status_code"),
        "grand_total_amount",
        _empty_if_null("lines", "struct<order_item_id:bigint,product_variant_id:bigint,quantity:int,"
                                "line_total_amount:decimal(12,2)>").alias("lines"),
        _empty_if_null("payments", "struct<payment_id:bigint,payment_status_code:string,amount:decimal(12,2),"
                                   "payment_date:timestamp>").alias("payments"),
        _empty_if_null("shipments", "struct<shipment_id:bigint,shipment_status_code:string,"
                                    "shipped_date:timestamp,delivered_date:timestamp>").alias("shipments"))


def customer_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per silver customer: profile, addresses and orders."""
    customers = silver_customer_result(spark, data_dir).accepted.select("customer_id", "full_name", "email", "status_code")
    addresses = nest_children(
        live(spark, data_dir, "address", ["customer_id", "city", "state", "country_code", "is_default"]),
        "customer_id", "customer_address_id",
        {c: F.col(c) for c in ("customer_address_id", "city", "state", "country_code", "is_default")},
        "addresses")
    orders = nest_children(
        live(spark, data_dir, "order", ["customer_id", "order_date", "order_status_code", "grand_total_amount"]),
        "customer_id", "order_id",
        {"order_id": F.col("order_id"), "order_date": F.col("order_date"),
         "order_status_code": upper_code("order_status_code"),
         "grand_total_amount": F.col("grand_total_amount")}, "orders")
    doc = customers.join(addresses, "customer_id", "left").join(orders, "customer_id", "left")
    return doc.select(
        "customer_id", "full_name", "email", "status_code",
        _empty_if_null("addresses", "struct<customer_address_id:bigint,city:string,state:string,"
                                    "country_code:string,is_default:boolean>").alias("addresses"),
        _empty_if_null("orders", "struct<order_id:bigint,order_date:timestamp,order_status_code:string,"
                                 "grand_total_amount:decimal(12,2)>").alias("orders"))


def nested_products(products: DataFrame, variants: DataFrame, stock: DataFrame, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """One document per product: its variants with their stock over all warehouses, their seller listings, and its rating.

    Stock and reviews are summed up first. All children then meet their product in one shuffle. Listings of variants
    that the product does not have are left out; lists are never NULL."""
    in_stock = stock.groupBy("product_variant_id").agg(F.sum("available_qty").cast("bigint").alias("available_qty"))
    rated = reviews.groupBy("product_id").agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")).alias("review"))
    variant = F.struct("product_variant_id", "sku", "variant_name", "available_qty").alias("variant")
    listing = F.struct("product_variant_id", "seller_id", "selling_price", "availability_status").alias("listing")
    children = (variants.join(in_stock, "product_variant_id", "left").select("product_id", variant)
                .unionByName(listings.select("product_id", listing), allowMissingColumns=True).unionByName(rated, allowMissingColumns=True))
    gathered = children.filter("product_id is not null").groupBy("product_id").agg(
        F.sort_array(F.collect_list("variant")).alias("variants"), F.sort_array(F.collect_list("listing")).alias("listings"), F.max("review").alias("review"))
    own = F.filter("listings", lambda x: F.array_contains("variants.product_variant_id", x["product_variant_id"]))
    doc = products.join(gathered.withColumn("listings", own), "product_id", "left")
    empty = {c: F.coalesce(c, F.array().cast(gathered.schema[c].dataType)).alias(c) for c in ("variants", "listings")}
    return doc.select("product_id", "product_name", "brand_id", "default_category_id", "is_active", *empty.values(),
                      F.coalesce("review.n", F.lit(0)).cast("bigint").alias("review_count"), F.col("review.mean").alias("avg_rating"))


def product_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per silver product, with variants, stock, listings and review score."""
    return nested_products(
        silver_product_result(spark, data_dir).accepted, silver_variant_result(spark, data_dir).accepted,
        silver_inventory_result(spark, data_dir).accepted, silver_catalog_listing_result(spark, data_dir).accepted,
        silver_review_result(spark, data_dir).accepted)


# ---------------------------------------------------------- category tree

def _live_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return live(spark, data_dir, "category", ["parent_category_id"])


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every live category with its depth, guarded against cycles."""
    cats = _live_categories(spark, data_dir)
    known = cats.select(F.col("category_id").alias("__id"))
    edges = (cats.join(known, cats["parent_category_id"] == known["__id"], "left_semi")
             .select(F.col("category_id").alias("child"), F.col("parent_category_id").alias("parent")))
    return closure(edges).select(F.col("node").alias("category_id"), F.col("ancestor").alias("ancestor_id"),
                                 F.col("depth").cast("int"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category_id, top_category_id): each live category's root, when its
    walk reaches a live category without a parent."""
    cats = _live_categories(spark, data_dir)
    roots = cats.filter(F.col("parent_category_id").isNull()).select(F.col("category_id").alias("__root"))
    closed = category_closure(spark, data_dir)
    via = (closed.join(roots, closed["ancestor_id"] == roots["__root"])
           .groupBy("category_id").agg(F.max(F.struct("depth", "ancestor_id")).alias("__top"))
           .select("category_id", F.col("__top.ancestor_id").alias("top_category_id")))
    own = roots.select(F.col("__root").alias("category_id"), F.col("__root").alias("top_category_id"))
    return via.unionByName(own)


def sales_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales rolled up the category tree to top-level categories."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "line_total_amount"])
    variants = live(spark, data_dir, "variant", ["product_id"])
    products = live(spark, data_dir, "product", ["default_category_id"])
    tops = top_categories(spark, data_dir)
    joined = (lines.join(variants, "product_variant_id", "left")
              .join(products, "product_id", "left")
              .join(tops, F.col("default_category_id") == tops["category_id"], "left"))
    return joined.groupBy("top_category_id").agg(
        F.count_distinct("order_id").alias("order_count"), money_sum("line_total_amount").alias("total_sales"))


GOLD_DAILY_SALES_SQL = f"""
SELECT CAST(o.order_date AT TIME ZONE 'UTC' AS DATE) AS sales_date, count(DISTINCT i.order_id) AS order_count,
       count(*) AS line_count, sum(i.quantity) AS units, sum(i.line_total_amount) AS gross_sales
FROM {LIVE_ORDER_ITEMS} i JOIN {LIVE_ORDERS} o ON i.order_id = o.order_id GROUP BY 1
"""

GOLD_FULFILMENT_SUMMARY_SQL = f"""
SELECT warehouse_id, count(*) AS shipments, count(delivered_date) AS delivered,
       avg(CASE WHEN delivered_date >= shipped_date
                THEN (epoch_us(delivered_date) - epoch_us(shipped_date)) / 3600000000.0 END) AS avg_delivery_hours,
       count(*) FILTER (WHERE delivered_date < shipped_date) AS negative_durations
FROM {LIVE_SHIPMENTS} x GROUP BY warehouse_id
"""

GOLD_CUSTOMER_SUMMARY_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}),
o AS (SELECT customer_id, count(*) AS n, sum(grand_total_amount) AS s, min(order_date) AS f, max(order_date) AS l
      FROM {LIVE_ORDERS} x WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.status_code, coalesce(o.n, 0) AS order_count,
       coalesce(o.s, 0) AS total_spend, o.f AS first_order_at, o.l AS last_order_at
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
"""

# The sales fact without its dimension keys.
SALES_FACT_LINES_SQL = f"SELECT order_item_id, order_id, order_date, quantity, line_total_amount FROM {SALES_LINES} x"

ORDER_TRACKING_DOCUMENT_SQL = f"""
WITH l AS (SELECT order_id, list({{'order_item_id': order_item_id, 'product_variant_id': product_variant_id, 'quantity': quantity,
                                  'line_total_amount': line_total_amount}} ORDER BY order_item_id) AS lines FROM {LIVE_ORDER_ITEMS} x GROUP BY order_id),
p AS (SELECT order_id, list({{'payment_id': payment_id, 'payment_status_code': upper(trim(payment_status_code)), 'amount': amount,
                             'payment_date': payment_date}} ORDER BY payment_id) AS payments FROM {LIVE_PAYMENTS} x GROUP BY order_id),
s AS (SELECT order_id, list({{'shipment_id': shipment_id, 'shipment_status_code': upper(trim(shipment_status_code)), 'shipped_date': shipped_date,
                             'delivered_date': delivered_date}} ORDER BY shipment_id) AS shipments FROM {LIVE_SHIPMENTS} x GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, upper(trim(o.order_status_code)) AS order_status_code, o.grand_total_amount,
       coalesce(lines, []) AS lines, coalesce(payments, []) AS payments, coalesce(shipments, []) AS shipments
FROM {LIVE_ORDERS} o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN s ON o.order_id = s.order_id
"""
