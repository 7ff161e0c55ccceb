"""Sales reports, order and customer checks, and profiles of the bronze data.

Every report reads the live rows it needs (only the needed columns reach the
Parquet scan), joins on equality keys and aggregates with map-side partial
aggregation, so a hot key such as the shared guest account is combined inside
each input task rather than in one reducer. Joins carry no hints: adaptive
execution broadcasts a side only once its measured size is below the
broadcast threshold and otherwise shuffles, splitting skewed partitions.

Each ``*_SQL`` constant is a DuckDB query over the bronze tables that states
the same result, used by the tests as a reference.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import (
    canonicalize,
    digits_only,
    format_national_phone,
    full_name,
    split_name,
    title_words,
    upper_code,
    yes_no,
)
from ledgerline.operators.profile import (
    approx_distinct_profile as _approx_distinct_profile,
    approx_quartiles,
    column_profile as _column_profile,
    iqr_outliers,
    value_distribution,
)
from ledgerline.operators.quality import Rule, flag_reference, not_positive, orphans, rule_violations
from ledgerline.operators.versions import latest_per_key, split_versions
from ledgerline.plans.common import live, money_sum, sales_lines, store_split, store_table, with_variant_product
from ledgerline.plans.governance import REGION_STATES, region_of
from ledgerline.plans.sql_fragments import (
    LIVE_ADDRESSES,
    LIVE_CATEGORIES,
    LIVE_CUSTOMERS,
    LIVE_INVENTORY,
    LIVE_ORDER_ITEMS,
    LIVE_ORDERS,
    LIVE_PAYMENTS,
    LIVE_PRODUCTS,
    LIVE_SHIPMENTS,
    LIVE_VARIANTS,
    SALES_LINES,
    initcap_sql,
)
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import CHANGE_LOGS, EVENT_FEED, MARKET_DEMAND, WEATHER, read_table

ORDER_MONEY = ("total_item_amount", "total_discount_amount", "total_tax_amount",
               "total_shipping_amount", "grand_total_amount")


def _expected_total() -> Column:
    return (F.col("total_item_amount") - F.col("total_discount_amount")
            + F.col("total_tax_amount") + F.col("total_shipping_amount"))


# ---------------------------------------------------------------- sales reports

def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and sales per product of the live variant, largest sales first."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "quantity", "line_total_amount"])
    return (with_variant_product(spark, data_dir, lines)
            .groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 money_sum("line_total_amount").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id").asc_nulls_last()))


SALES_BY_PRODUCT_SQL = f"""
SELECT v.product_id, count(DISTINCT s.order_id) AS order_count, sum(s.quantity) AS total_quantity,
       sum(s.line_total_amount) AS total_sales
FROM {SALES_LINES} s LEFT JOIN {LIVE_VARIANTS} v ON s.product_variant_id = v.product_variant_id
GROUP BY v.product_id ORDER BY total_sales DESC NULLS LAST, v.product_id
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sales and mean sales per order per default product category."""
    lines = with_variant_product(
        spark, data_dir, sales_lines(spark, data_dir, ["product_variant_id", "line_total_amount"]))
    products = live(spark, data_dir, "product", ["default_category_id"])
    categories = live(spark, data_dir, "category", ["category_name"])
    joined = (lines.join(products, "product_id", "left")
              .withColumnRenamed("default_category_id", "category_id")
              .join(categories, "category_id", "left"))
    agg = joined.groupBy("category_id", "category_name").agg(
        F.count_distinct("order_id").alias("order_count"),
        money_sum("line_total_amount").alias("total_sales"))
    return agg.withColumn(
        "avg_order_value",
        F.when(F.col("order_count") > 0, F.col("total_sales").cast("double") / F.col("order_count")))


SALES_BY_CATEGORY_SQL = f"""
SELECT p.default_category_id AS category_id, c.category_name, count(DISTINCT s.order_id) AS order_count,
       sum(s.line_total_amount) AS total_sales,
       CASE WHEN count(DISTINCT s.order_id) > 0
            THEN CAST(sum(s.line_total_amount) AS DOUBLE) / count(DISTINCT s.order_id) END AS avg_order_value
FROM {SALES_LINES} s
LEFT JOIN {LIVE_VARIANTS} v ON s.product_variant_id = v.product_variant_id
LEFT JOIN {LIVE_PRODUCTS} p ON v.product_id = p.product_id
LEFT JOIN {LIVE_CATEGORIES} c ON p.default_category_id = c.category_id
GROUP BY 1, 2
"""


def sales_by_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per shipping city (title case) and state."""
    orders = live(spark, data_dir, "order", ["shipping_address_id", "grand_total_amount"])
    addresses = live(spark, data_dir, "address", ["city", "state"])
    joined = orders.join(addresses, orders["shipping_address_id"] == addresses["customer_address_id"], "left")
    return (joined.groupBy(title_words(addresses["city"]).alias("city"), addresses["state"].alias("state"))
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum("grand_total_amount").alias("total_sales")))


SALES_BY_CITY_STATE_SQL = f"""
SELECT {initcap_sql('trim(a.city)')} AS city, a.state, count(*) AS order_count,
       sum(o.grand_total_amount) AS total_sales
FROM {LIVE_ORDERS} o LEFT JOIN {LIVE_ADDRESSES} a ON o.shipping_address_id = a.customer_address_id
GROUP BY 1, 2
"""


def sales_by_place_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, sales and mean sale per product category for each shipping
    city, state and region; ``level`` names the place a row is summed up for."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "quantity", "line_total_amount"], ["shipping_address_id"])
    products = live(spark, data_dir, "product", ["default_category_id"])
    addresses = live(spark, data_dir, "address", ["city", "state"])
    placed = (with_variant_product(spark, data_dir, lines).join(products, "product_id", "left")
              .join(addresses, F.col("shipping_address_id") == addresses["customer_address_id"], "left")
              .select("order_id", "quantity", "line_total_amount", F.col("default_category_id").alias("category_id"),
                      region_of(F.col("state")).alias("region"), "state", title_words("city").alias("city")))
    places = ["region", "state", "city", "category_id"]
    levels = [places, ["region", "state", "category_id"], ["region", "category_id"]]
    level = F.when(F.grouping("state") == 1, "region").when(F.grouping("city") == 1, "state").otherwise("city")
    return (placed.groupingSets(levels, *places)
            .agg(level.alias("level"), F.count_distinct("order_id").alias("order_count"), F.count("*").alias("line_count"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"), money_sum("line_total_amount").alias("total_sales"),
                 # a mean of decimals would be rounded to six places
                 F.try_divide(F.sum("line_total_amount").cast("double"), F.count("line_total_amount")).alias("avg_sales"))
            .select("level", *places, "order_count", "line_count", "total_quantity", "total_sales", "avg_sales"))


_REGION_CASES = " ".join(f"WHEN a.state = '{state}' THEN '{region}'" for region, states in REGION_STATES.items() for state in states)

SALES_BY_PLACE_AND_CATEGORY_SQL = f"""
WITH placed AS (
  SELECT s.order_id, s.quantity, s.line_total_amount, p.default_category_id AS category_id,
         CASE {_REGION_CASES} END AS region, a.state, {initcap_sql('trim(a.city)')} AS city
  FROM {SALES_LINES} s
  JOIN {LIVE_ORDERS} o ON s.order_id = o.order_id
  LEFT JOIN {LIVE_VARIANTS} v ON s.product_variant_id = v.product_variant_id
  LEFT JOIN {LIVE_PRODUCTS} p ON v.product_id = p.product_id
  LEFT JOIN {LIVE_ADDRESSES} a ON o.shipping_address_id = a.customer_address_id)
SELECT CASE WHEN grouping(state) = 1 THEN 'region' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END AS level,
       region, state, city, category_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(quantity) AS total_quantity, sum(line_total_amount) AS total_sales,
       avg(line_total_amount) AS avg_sales
FROM placed
GROUP BY GROUPING SETS ((region, state, city, category_id), (region, state, category_id), (region, category_id))
"""


def orders_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of live orders with the weather of their shipping city and day and the
    market demand of their product's category and month.

    An order without lines is one row. ``external_data_coverage_flag`` is Y where
    both a weather condition and a market signal are known.
    """
    orders = live(spark, data_dir, "order", ["order_date", "shipping_address_id"])
    lines = live(spark, data_dir, "order_item", ["order_id", "product_variant_id", "quantity", "line_total_amount"])
    products = live(spark, data_dir, "product", ["default_category_id"])
    addresses = live(spark, data_dir, "address", ["city"])
    placed = (with_variant_product(spark, data_dir, orders.join(lines, "order_id", "left")).join(products, "product_id", "left")
              .join(addresses, F.col("shipping_address_id") == addresses["customer_address_id"], "left")
              .select("order_id", "order_item_id", "quantity", "line_total_amount", F.col("default_category_id").alias("category_id"),
                      title_words("city").alias("city"), F.to_date("order_date").alias("weather_date"),
                      F.date_format("order_date", "yyyy-MM").alias("year_month")))
    covered = F.col("weather_condition").isNotNull() & F.col("market_signal").isNotNull()
    return (placed.join(read_table(spark, data_dir, WEATHER), ["city", "weather_date"], "left")
            .join(read_table(spark, data_dir, MARKET_DEMAND), ["category_id", "year_month"], "left")
            .withColumnRenamed("weather_date", "order_date")
            .withColumn("external_data_coverage_flag", yes_no(covered)))


def external_signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many order lines have outside weather and market data, and sales per signal.

    ``level`` names what a row is summed up for: ``all`` lines, each pair of
    ``signals``, or each pair of signals in a category and ``city``.
    """
    signals = ["weather_condition", "market_signal"]
    groups = ["category_id", "city", *signals]
    level = F.when(F.grouping("market_signal") == 1, "all").when(F.grouping("city") == 1, "signals").otherwise("city")
    # grouped columns are NULL in sums over them, so coverage is counted on columns of its own
    rows = orders_with_signals(spark, data_dir).select(
        *groups, "order_id", "quantity", "line_total_amount", F.col("weather_condition").isNull().alias("no_weather"),
        F.col("market_signal").isNull().alias("no_market"), (F.col("external_data_coverage_flag") == "Y").alias("covered"))
    return (rows.groupingSets([groups, signals, []], *groups)
            .agg(level.alias("level"), F.count_distinct("order_id").alias("order_count"), F.count("*").alias("line_count"),
                 F.count_if("no_weather").alias("missing_weather_lines"), F.count_if("no_market").alias("missing_market_lines"),
                 F.count_if("covered").alias("covered_lines"), F.sum("quantity").cast("bigint").alias("total_quantity"),
                 money_sum("line_total_amount").alias("total_sales"),
                 F.try_divide(F.sum("line_total_amount").cast("double"), F.count("line_total_amount")).alias("avg_sales"))
            .select("level", *groups, "order_count", "line_count", "missing_weather_lines", "missing_market_lines",
                    "covered_lines", "total_quantity", "total_sales", "avg_sales"))


EXTERNAL_SIGNAL_COVERAGE_SQL = f"""
WITH joined AS (
  SELECT o.order_id, i.quantity, i.line_total_amount, p.default_category_id AS category_id,
         {initcap_sql('trim(a.city)')} AS city, w.weather_condition, m.market_signal,
         w.weather_condition IS NULL AS no_weather, m.market_signal IS NULL AS no_market
  FROM {LIVE_ORDERS} o
  LEFT JOIN {LIVE_ORDER_ITEMS} i ON o.order_id = i.order_id
  LEFT JOIN {LIVE_VARIANTS} v ON i.product_variant_id = v.product_variant_id
  LEFT JOIN {LIVE_PRODUCTS} p ON v.product_id = p.product_id
  LEFT JOIN {LIVE_ADDRESSES} a ON o.shipping_address_id = a.customer_address_id
  LEFT JOIN weather_daily w ON w.city = {initcap_sql('trim(a.city)')}
       AND CAST(w.weather_date AS DATE) = CAST(o.order_date AT TIME ZONE 'UTC' AS DATE)
  LEFT JOIN market_demand m ON m.category_id = p.default_category_id
       AND m.year_month = strftime(o.order_date AT TIME ZONE 'UTC', '%Y-%m'))
SELECT CASE WHEN grouping(market_signal) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'signals' ELSE 'city' END AS level,
       category_id, city, weather_condition, market_signal, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       count(*) FILTER (no_weather) AS missing_weather_lines, count(*) FILTER (no_market) AS missing_market_lines,
       count(*) FILTER (NOT no_weather AND NOT no_market) AS covered_lines, sum(quantity) AS total_quantity,
       sum(line_total_amount) AS total_sales, avg(line_total_amount) AS avg_sales
FROM joined
GROUP BY GROUPING SETS ((category_id, city, weather_condition, market_signal), (weather_condition, market_signal), ())
"""


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per calendar year and month of the order date (UTC)."""
    orders = live(spark, data_dir, "order", ["order_date", "grand_total_amount"])
    return (orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum("grand_total_amount").alias("total_sales")))


SALES_BY_MONTH_SQL = f"""
SELECT CAST(year(order_date AT TIME ZONE 'UTC') AS INTEGER) AS order_year,
       CAST(month(order_date AT TIME ZONE 'UTC') AS INTEGER) AS order_month,
       count(*) AS order_count, sum(grand_total_amount) AS total_sales
FROM {LIVE_ORDERS} o GROUP BY 1, 2
"""


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: live orders, spend, mean order value and distinct products bought."""
    orders = live(spark, data_dir, "order", ["customer_id", "grand_total_amount"])
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("grand_total_amount").alias("total_spend"),
        F.avg("grand_total_amount").cast("double").alias("avg_order_value"))
    lines = with_variant_product(
        spark, data_dir, sales_lines(spark, data_dir, ["product_variant_id"], ["customer_id"]))
    products = (lines.groupBy("customer_id")
                .agg(F.count_distinct("product_id").alias("distinct_products")))
    joined = per_customer.join(products, per_customer["customer_id"].eqNullSafe(products["customer_id"]), "left")
    return joined.select(per_customer["customer_id"], "order_count", "total_spend", "avg_order_value",
                         F.coalesce(products["distinct_products"], F.lit(0)).cast("bigint").alias("distinct_products"))


CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH o AS (SELECT * FROM {LIVE_ORDERS}),
p AS (SELECT o.customer_id, count(DISTINCT v.product_id) AS n
      FROM {LIVE_ORDER_ITEMS} i JOIN o ON i.order_id = o.order_id
      LEFT JOIN {LIVE_VARIANTS} v ON i.product_variant_id = v.product_variant_id
      GROUP BY o.customer_id)
SELECT o.customer_id, count(*) AS order_count, sum(o.grand_total_amount) AS total_spend,
       avg(CAST(o.grand_total_amount AS DOUBLE)) AS avg_order_value,
       coalesce(max(p.n), 0) AS distinct_products
FROM o LEFT JOIN p ON o.customer_id IS NOT DISTINCT FROM p.customer_id
GROUP BY o.customer_id
"""


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per channel, split by a high-value flag (>= 50,000)."""
    orders = live(spark, data_dir, "order", ["order_channel_code", "grand_total_amount"])
    flag = yes_no(F.col("grand_total_amount") >= 50000).alias("high_value_flag")
    return (orders.groupBy("order_channel_code", flag)
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum("grand_total_amount").alias("total_sales")))


SALES_BY_CHANNEL_SQL = f"""
SELECT order_channel_code, CASE WHEN grand_total_amount >= 50000 THEN 'Y' ELSE 'N' END AS high_value_flag,
       count(*) AS order_count, sum(grand_total_amount) AS total_sales
FROM {LIVE_ORDERS} o GROUP BY 1, 2
"""


def value_band(c: Column, edges: tuple[float, float] = (30000, 80000),
               labels: tuple[str, str, str] = ("Low", "Medium", "High")) -> Column:
    """Band a value: below the first edge, below the second, else the last; NULL gives NULL."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c < edges[0], F.lit(labels[0]))
            .when(c < edges[1], F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders counted per value band (Low < 30,000 <= Medium < 80,000 <= High)."""
    orders = live(spark, data_dir, "order", ["grand_total_amount"])
    return (orders.groupBy(value_band(F.col("grand_total_amount")).alias("value_band"))
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum("grand_total_amount").alias("total_sales")))


ORDER_VALUE_BANDS_SQL = f"""
SELECT CASE WHEN grand_total_amount IS NULL THEN NULL WHEN grand_total_amount < 30000 THEN 'Low'
            WHEN grand_total_amount < 80000 THEN 'Medium' ELSE 'High' END AS value_band,
       count(*) AS order_count, sum(grand_total_amount) AS total_sales
FROM {LIVE_ORDERS} o GROUP BY 1
"""


# ------------------------------------------------------- order quality metrics

def _order_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of order quality counts over live orders (single aggregate)."""
    orders = live(spark, data_dir, "order", ["customer_id", "order_date", "order_status_code", *ORDER_MONEY])
    customers = live(spark, data_dir, "customer", [])
    flagged = flag_reference(orders, customers, "customer_id", "customer_id", "__has_customer")
    negative = F.lit(False)
    for c in ORDER_MONEY:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    incomplete = (F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("order_date").isNull()
                  | F.col("order_status_code").isNull())
    mismatch = F.abs(F.col("grand_total_amount") - _expected_total()) > F.lit(0.01)
    orphan = F.col("customer_id").isNotNull() & ~F.col("__has_customer")
    return flagged.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
        F.count_if(F.col("grand_total_amount").isNull()).alias("missing_amount"),
        F.count_if(negative).alias("negative_amount"),
        F.count_if(F.col("grand_total_amount") > 500000).alias("amount_outlier"),
        F.count_if(orphan).alias("orphan_customer"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("amount_mismatch"),
        F.count_if(incomplete).alias("incomplete"),
    )


KPI_NAMES = ("total_orders", "missing_customer", "missing_amount", "negative_amount", "amount_outlier",
             "orphan_customer", "amount_mismatch")


def order_quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order quality KPIs as one wide row."""
    return _order_quality_counts(spark, data_dir).select(*[F.col(k).cast("bigint") for k in KPI_NAMES])


def order_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order quality KPIs as (metric_name, metric_value) rows."""
    wide = order_quality_dashboard(spark, data_dir)
    return wide.unpivot([], list(KPI_NAMES), "metric_name", "metric_value")


ORDER_QUALITY_KPIS_SQL = f"""
WITH o AS (SELECT * FROM {LIVE_ORDERS}), c AS (SELECT customer_id FROM {LIVE_CUSTOMERS}),
f AS (SELECT o.*, (o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id)) AS orphan
      FROM o),
k AS (SELECT count(*) AS total_orders,
        count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
        count(*) FILTER (WHERE grand_total_amount IS NULL) AS missing_amount,
        count(*) FILTER (WHERE total_item_amount < 0 OR total_discount_amount < 0 OR total_tax_amount < 0
                          OR total_shipping_amount < 0 OR grand_total_amount < 0) AS negative_amount,
        count(*) FILTER (WHERE grand_total_amount > 500000) AS amount_outlier,
        count(*) FILTER (WHERE orphan) AS orphan_customer,
        count(*) FILTER (WHERE abs(grand_total_amount - (total_item_amount - total_discount_amount
                          + total_tax_amount + total_shipping_amount)) > 0.01) AS amount_mismatch
      FROM f)
UNPIVOT k ON total_orders, missing_customer, missing_amount, negative_amount, amount_outlier,
             orphan_customer, amount_mismatch INTO NAME metric_name VALUE metric_value
"""


def quality_monitor(spark: SparkSession, data_dir: str, job_name: str = "orders_bronze_to_silver",
                    run_ts: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Run-level monitor of the order silver step: counts per failure kind and
    ALERT when any is positive, else HEALTHY."""
    counts = _order_quality_counts(spark, data_dir)
    kinds = ["incomplete", "negative_amount", "amount_mismatch", "orphan_customer"]
    alert = F.greatest(*[F.col(k) for k in kinds]) > 0
    return counts.select(
        F.lit(job_name).alias("job_name"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        F.col("total_orders").cast("bigint").alias("total_records"),
        F.col("incomplete").cast("bigint").alias("incomplete"),
        F.col("negative_amount").cast("bigint").alias("negative_amounts"),
        F.col("amount_mismatch").cast("bigint").alias("amount_mismatches"),
        F.col("orphan_customer").cast("bigint").alias("orphan_customers"),
        F.when(alert, F.lit("ALERT")).otherwise(F.lit("HEALTHY")).alias("status"))


QUALITY_MONITOR_SQL = f"""
WITH o AS (SELECT * FROM {LIVE_ORDERS}), c AS (SELECT customer_id FROM {LIVE_CUSTOMERS}),
k AS (SELECT count(*) AS total_records,
        count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
                          OR order_status_code IS NULL) AS incomplete,
        count(*) FILTER (WHERE total_item_amount < 0 OR total_discount_amount < 0 OR total_tax_amount < 0
                          OR total_shipping_amount < 0 OR grand_total_amount < 0) AS negative_amounts,
        count(*) FILTER (WHERE abs(grand_total_amount - (total_item_amount - total_discount_amount
                          + total_tax_amount + total_shipping_amount)) > 0.01) AS amount_mismatches,
        count(*) FILTER (WHERE customer_id IS NOT NULL
                          AND customer_id NOT IN (SELECT customer_id FROM c)) AS orphan_customers
      FROM o)
SELECT 'orders_bronze_to_silver' AS job_name, TIMESTAMP '2025-01-01 00:00:00' AS run_ts, *,
       CASE WHEN incomplete + negative_amounts + amount_mismatches + orphan_customers > 0
            THEN 'ALERT' ELSE 'HEALTHY' END AS status
FROM k
"""


def line_amount_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line pricing consistency: matched, mismatched and NULL amounts, and
    lines of unknown variants."""
    lines = live(spark, data_dir, "order_item", ["product_variant_id", "quantity", "base_unit_price",
                                                 "discount_amount", "tax_amount", "shipping_amount",
                                                 "line_total_amount"])
    variants = live(spark, data_dir, "variant", [])
    flagged = flag_reference(lines, variants, "product_variant_id", "product_variant_id", "__known")
    computed = (F.col("quantity") * F.col("base_unit_price") - F.col("discount_amount")
                + F.col("tax_amount") + F.col("shipping_amount"))
    equal = computed == F.col("line_total_amount")
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        F.count_if(~F.col("__known")).cast("bigint").alias("unmapped_variants"),
        F.count_if(F.coalesce(equal, F.lit(False))).cast("bigint").alias("matched_amounts"),
        F.count_if(F.coalesce(~equal, F.lit(False))).cast("bigint").alias("mismatched_amounts"),
        F.count_if(equal.isNull()).cast("bigint").alias("null_amounts"))


LINE_AMOUNT_MATCH_SQL = f"""
WITH l AS (SELECT * FROM {LIVE_ORDER_ITEMS}), v AS (SELECT product_variant_id FROM {LIVE_VARIANTS}),
e AS (SELECT l.*, (quantity * base_unit_price - discount_amount + tax_amount + shipping_amount)
                  = line_total_amount AS eq,
             (l.product_variant_id IS NULL OR NOT EXISTS
                (SELECT 1 FROM v WHERE v.product_variant_id = l.product_variant_id)) AS unmapped
      FROM l)
SELECT count(*) AS total_lines, count(*) FILTER (WHERE unmapped) AS unmapped_variants,
       count(*) FILTER (WHERE eq) AS matched_amounts, count(*) FILTER (WHERE NOT eq) AS mismatched_amounts,
       count(*) FILTER (WHERE eq IS NULL) AS null_amounts
FROM e
"""


def enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with order header, the order's latest payment and shipment,
    and the variant's SKU; one row per line."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "quantity", "line_total_amount"],
                        ["customer_id", "order_date", "order_status_code"])
    payments = live(spark, data_dir, "payment", ["order_id", "payment_date", "payment_status_code"])
    latest_payment = latest_per_key(payments, ["order_id"], ["payment_date", "payment_id"],
                                    ["payment_id", "payment_status_code"])
    shipments = live(spark, data_dir, "shipment", ["order_id", "shipped_date", "shipment_status_code"])
    latest_shipment = latest_per_key(shipments, ["order_id"], ["shipped_date", "shipment_id"],
                                     ["shipment_id", "shipment_status_code"])
    variants = live(spark, data_dir, "variant", ["sku"])
    joined = (lines.join(latest_payment, "order_id", "left")
              .join(latest_shipment, "order_id", "left")
              .join(variants, "product_variant_id", "left"))
    return joined.select(
        "order_item_id", "order_id", "customer_id", "order_date",
        upper_code("order_status_code").alias("order_status_code"),
        "product_variant_id", "sku", "quantity", "line_total_amount", "payment_id",
        upper_code("payment_status_code").alias("payment_status_code"), "shipment_id",
        upper_code("shipment_status_code").alias("shipment_status_code"))


ENRICHED_ORDER_LINES_SQL = f"""
WITH p AS (SELECT * FROM (SELECT order_id, payment_id, payment_status_code,
             row_number() OVER (PARTITION BY order_id ORDER BY payment_date DESC NULLS LAST,
                                payment_id DESC NULLS LAST) AS rn
           FROM {LIVE_PAYMENTS} x WHERE order_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT * FROM (SELECT order_id, shipment_id, shipment_status_code,
             row_number() OVER (PARTITION BY order_id ORDER BY shipped_date DESC NULLS LAST,
                                shipment_id DESC NULLS LAST) AS rn
           FROM {LIVE_SHIPMENTS} x WHERE order_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT * FROM {LIVE_ORDERS})
SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date, upper(trim(o.order_status_code)) AS order_status_code,
       i.product_variant_id, v.sku, i.quantity, i.line_total_amount, p.payment_id,
       upper(trim(p.payment_status_code)) AS payment_status_code, s.shipment_id,
       upper(trim(s.shipment_status_code)) AS shipment_status_code
FROM {LIVE_ORDER_ITEMS} i JOIN o ON i.order_id = o.order_id
LEFT JOIN p ON i.order_id = p.order_id LEFT JOIN s ON i.order_id = s.order_id
LEFT JOIN {LIVE_VARIANTS} v ON i.product_variant_id = v.product_variant_id
"""


# ------------------------------------------------------------- row-level checks

def customer_field_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Y/N validity of live customers' e-mail pattern, phone length and mandatory fields.

    Under ``out_dir`` (by default a new work folder) the exceptions, with any N, and the clean rows are stored apart, as
    ``customer_field_checks/all_valid=N`` and ``=Y``."""
    customers = live(spark, data_dir, "customer", ["first_name", "email", "phone_number"])
    email_ok = F.trim(F.col("email")).rlike(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$")
    phone_ok = F.length(digits_only("phone_number")).between(10, 11)
    mandatory = F.col("customer_id").isNotNull() & F.col("first_name").isNotNull() & F.col("email").isNotNull()
    out = customers.select("customer_id", yes_no(email_ok).alias("email_valid"),
                           yes_no(phone_ok).alias("phone_valid"),
                           yes_no(mandatory).alias("mandatory_fields_valid"))
    all_ok = ((F.col("email_valid") == "Y") & (F.col("phone_valid") == "Y")
              & (F.col("mandatory_fields_valid") == "Y"))
    return store_split(out.withColumn("all_valid", yes_no(all_ok)), "customer_field_checks", "all_valid", out_dir)


CUSTOMER_FIELD_CHECKS_SQL = f"""
WITH c AS (SELECT customer_id,
  CASE WHEN regexp_full_match(trim(email), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}') THEN 'Y' ELSE 'N' END AS email_valid,
  CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) BETWEEN 10 AND 11 THEN 'Y' ELSE 'N' END AS phone_valid,
  CASE WHEN customer_id IS NOT NULL AND first_name IS NOT NULL AND email IS NOT NULL THEN 'Y' ELSE 'N' END
    AS mandatory_fields_valid
  FROM {LIVE_CUSTOMERS} x)
SELECT *, CASE WHEN email_valid = 'Y' AND phone_valid = 'Y' AND mandatory_fields_valid = 'Y' THEN 'Y' ELSE 'N' END
  AS all_valid FROM c
"""

ORDER_STATUSES = ("PLACED", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
ORDER_CHANNELS = ("WEB", "APP", "STORE", "MARKETPLACE")


def order_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y/N domain checks of live orders: status and channel lists, positive amount."""
    orders = live(spark, data_dir, "order", ["order_status_code", "order_channel_code", "grand_total_amount"])
    return orders.select(
        "order_id",
        yes_no(upper_code("order_status_code").isin(*ORDER_STATUSES)).alias("status_valid"),
        yes_no(F.col("order_channel_code").isin(*ORDER_CHANNELS)).alias("channel_valid"),
        yes_no(F.col("grand_total_amount") > 0).alias("amount_valid"))


ORDER_DOMAIN_CHECKS_SQL = f"""
SELECT order_id,
  CASE WHEN upper(trim(order_status_code)) IN ('PLACED','CONFIRMED','SHIPPED','DELIVERED','CANCELLED') THEN 'Y' ELSE 'N' END AS status_valid,
  CASE WHEN order_channel_code IN ('WEB','APP','STORE','MARKETPLACE') THEN 'Y' ELSE 'N' END AS channel_valid,
  CASE WHEN grand_total_amount > 0 THEN 'Y' ELSE 'N' END AS amount_valid
FROM {LIVE_ORDERS} x
"""

def sales_rule_violations(spark: SparkSession, data_dir: str, single_unit_limit: int = 500_000) -> DataFrame:
    """Live order lines that break a rule, once for each rule: values outside their domain (quantity or amount of 0 or
    less), and sales that make no business sense (one unit above ``single_unit_limit``, or a discount above the price)."""
    lines = live(spark, data_dir, "order_item", ["order_id", "quantity", "base_unit_price", "discount_amount", "line_total_amount"])
    return rule_violations(lines, [
        not_positive("QUANTITY_NOT_POSITIVE", "quantity"),
        not_positive("AMOUNT_NOT_POSITIVE", "line_total_amount"),
        Rule("SINGLE_UNIT_ABOVE_LIMIT", "BUSINESS", (F.col("quantity") == 1) & (F.col("line_total_amount") > single_unit_limit)),
        Rule("DISCOUNT_ABOVE_PRICE", "BUSINESS", (F.col("quantity") > 0) & (F.col("discount_amount") > F.col("quantity") * F.col("base_unit_price"))),
    ], ["order_item_id", "order_id", "quantity", "line_total_amount"])


SALES_RULE_VIOLATIONS_SQL = f"""
WITH l AS (SELECT * FROM {LIVE_ORDER_ITEMS} x)
SELECT order_item_id, order_id, quantity, line_total_amount, 'RANGE' AS rule_category, 'QUANTITY_NOT_POSITIVE' AS rule_name
FROM l WHERE quantity <= 0
UNION ALL SELECT order_item_id, order_id, quantity, line_total_amount, 'RANGE', 'AMOUNT_NOT_POSITIVE' FROM l WHERE line_total_amount <= 0
UNION ALL SELECT order_item_id, order_id, quantity, line_total_amount, 'BUSINESS', 'SINGLE_UNIT_ABOVE_LIMIT'
FROM l WHERE quantity = 1 AND line_total_amount > 500000
UNION ALL SELECT order_item_id, order_id, quantity, line_total_amount, 'BUSINESS', 'DISCOUNT_ABOVE_PRICE'
FROM l WHERE quantity > 0 AND discount_amount > quantity * base_unit_price
"""


def customer_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full name of each live customer, and its first word and the rest as mailing lists address them."""
    named = live(spark, data_dir, "customer", ["first_name", "last_name"]).select("customer_id", full_name("first_name", "last_name").alias("full_name"))
    given, family = split_name("full_name")
    return named.select("customer_id", "full_name", given.alias("given_name"), family.alias("family_name"))


CUSTOMER_NAME_PARTS_SQL = f"""
WITH c AS (SELECT customer_id, concat_ws(' ', trim(first_name), trim(last_name)) AS full_name FROM {LIVE_CUSTOMERS} x)
SELECT customer_id, full_name, regexp_extract(trim(full_name), '^(\\S*)', 1) AS given_name,
       regexp_extract(trim(full_name), '^\\S+\\s+(.*)$', 1) AS family_name
FROM c
"""

COUNTRY_SYNONYMS = {"in": "IN", "ind": "IN", "india": "IN", "bharat": "IN", "us": "US", "usa": "US"}


def canonical_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live address country values mapped through synonyms to two-letter codes."""
    addresses = live(spark, data_dir, "address", ["country_code"])
    return addresses.select("customer_address_id", F.col("country_code").alias("country_raw"),
                            canonicalize("country_code", COUNTRY_SYNONYMS).alias("country_code"))


CANONICAL_COUNTRIES_SQL = f"""
SELECT customer_address_id, country_code AS country_raw,
  CASE WHEN lower(trim(country_code)) IN ('in','ind','india','bharat') THEN 'IN'
       WHEN lower(trim(country_code)) IN ('us','usa') THEN 'US'
       ELSE upper(trim(country_code)) END AS country_code
FROM {LIVE_ADDRESSES} x
"""


def format_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live customer phone numbers in the national '+91-' layout where possible."""
    customers = live(spark, data_dir, "customer", ["phone_number"])
    return customers.select("customer_id", F.col("phone_number").alias("phone_raw"),
                            format_national_phone("phone_number").alias("phone_formatted"))


FORMAT_PHONES_SQL = f"""
WITH c AS (SELECT customer_id, phone_number AS phone_raw,
                  regexp_replace(phone_number, '[^0-9]', '', 'g') AS d FROM {LIVE_CUSTOMERS} x)
SELECT customer_id, phone_raw,
  CASE WHEN length(d) = 10 THEN '+91-' || d
       WHEN length(d) = 11 AND starts_with(d, '0') THEN '+91-' || substr(d, 2, 10)
       ELSE d END AS phone_formatted
FROM c
"""


def flag_and_cap_quantities(spark: SparkSession, data_dir: str, low: int = 1, high: int = 10) -> DataFrame:
    """Order-line quantities flagged outside ``low..high`` and clamped into it."""
    lines = live(spark, data_dir, "order_item", ["quantity"])
    q = F.col("quantity")
    return lines.select(
        "order_item_id", "quantity",
        yes_no((q < low) | (q > high)).alias("quantity_outlier"),
        F.when(q.isNull(), F.lit(None).cast("int")).when(q < low, F.lit(low))
         .when(q > high, F.lit(high)).otherwise(q).cast("int").alias("quantity_capped"))


FLAG_AND_CAP_QUANTITIES_SQL = f"""
SELECT order_item_id, quantity,
  CASE WHEN quantity < 1 OR quantity > 10 THEN 'Y' ELSE 'N' END AS quantity_outlier,
  CAST(CASE WHEN quantity IS NULL THEN NULL WHEN quantity < 1 THEN 1 WHEN quantity > 10 THEN 10
       ELSE quantity END AS INTEGER) AS quantity_capped
FROM {LIVE_ORDER_ITEMS} x
"""


# ------------------------------------------------------------------ profiling

def status_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order status codes in the bronze log with counts and shares."""
    log = read_table(spark, data_dir, CHANGE_LOGS["order"].table, ["order_status_code"])
    return value_distribution(log, "order_status_code")


STATUS_VALUE_DISTRIBUTION_SQL = """
SELECT order_status_code, count(*) AS row_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM shop_order) AS share
FROM shop_order GROUP BY 1 ORDER BY row_count DESC, order_status_code ASC NULLS FIRST
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the bronze order log."""
    return _column_profile(read_table(spark, data_dir, CHANGE_LOGS["order"].table))


def order_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of live order grand totals."""
    orders = live(spark, data_dir, "order", ["grand_total_amount"])
    return approx_quartiles(orders, "grand_total_amount")


def order_value_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders whose grand total lies outside the exact interquartile fences."""
    orders = live(spark, data_dir, "order", ["grand_total_amount"])
    return iqr_outliers(orders, "grand_total_amount").select(
        "order_id", "grand_total_amount", "lower_bound", "upper_bound")


ORDER_VALUE_IQR_OUTLIERS_SQL = f"""
WITH o AS (SELECT order_id, grand_total_amount FROM {LIVE_ORDERS} x),
v AS (SELECT grand_total_amount AS g FROM o WHERE grand_total_amount IS NOT NULL),
q AS (SELECT quantile_disc(g, 0.25) AS q1, quantile_disc(g, 0.75) AS q3 FROM v),
b AS (SELECT CAST(q1 AS DOUBLE) - 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS lower_bound,
             CAST(q3 AS DOUBLE) + 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS upper_bound FROM q)
SELECT o.order_id, o.grand_total_amount, b.lower_bound, b.upper_bound
FROM o, b WHERE CAST(o.grand_total_amount AS DOUBLE) < b.lower_bound
             OR CAST(o.grand_total_amount AS DOUBLE) > b.upper_bound
"""

EVENT_PROFILE_COLUMNS = ("event_id", "order_id", "customer_id", "city", "ip_address", "actor_id")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of high-cardinality event feed columns."""
    feed = read_table(spark, data_dir, EVENT_FEED, list(EVENT_PROFILE_COLUMNS))
    return _approx_distinct_profile(feed, EVENT_PROFILE_COLUMNS)


# ------------------------------------------------------------ event feed keys

def event_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids that are NULL or repeated, with row and distinct-row counts."""
    feed = read_table(spark, data_dir, EVENT_FEED)
    whole = F.struct(*[F.col(c) for c in feed.columns])
    grouped = feed.groupBy("event_id").agg(F.count(F.lit(1)).alias("row_count"),
                                           F.count_distinct(whole).alias("distinct_rows"))
    return (grouped.filter(F.col("event_id").isNull() | (F.col("row_count") > 1))
            .withColumn("violation", F.when(F.col("event_id").isNull(), F.lit("NULL_KEY"))
                        .otherwise(F.lit("DUPLICATE_KEY"))))


EVENT_KEY_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_event_feed),
n AS (SELECT event_id, count(*) AS distinct_rows FROM d GROUP BY event_id),
r AS (SELECT event_id, count(*) AS row_count FROM order_event_feed GROUP BY event_id)
SELECT r.event_id, r.row_count, n.distinct_rows,
       CASE WHEN r.event_id IS NULL THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS violation
FROM r JOIN n ON r.event_id IS NOT DISTINCT FROM n.event_id
WHERE r.event_id IS NULL OR r.row_count > 1
"""


def drop_exact_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event feed with exact whole-row copies removed (NULLs equal)."""
    return read_table(spark, data_dir, EVENT_FEED).dropDuplicates()


DROP_EXACT_DUPLICATE_EVENTS_SQL = "SELECT DISTINCT * FROM order_event_feed"


CUSTOMER_RECORD = ("customer_id", "first_name", "last_name", "email", "phone_number", "status_code")


def exact_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest row of each repeated customer record of the raw log, and how many others it had (NULL equals NULL).

    The kept rows and the others are stored as ``customers_kept`` and ``customers_duplicates`` under ``out_dir`` (by
    default a new work folder)."""
    folder = out_dir or new_work_dir(spark, "exact_duplicate_customers")
    split = split_versions(read_table(spark, data_dir, CHANGE_LOGS["customer"].table), CUSTOMER_RECORD, ("updated_at", "_ingest_ts"), drop_null_keys=False)
    kept, others = store_table(split.latest, "customers_kept", folder), store_table(split.superseded, "customers_duplicates", folder)
    rows = kept.select(*CUSTOMER_RECORD, "updated_at", F.lit(0).alias("n")).unionByName(
        others.select(*CUSTOMER_RECORD, F.lit(None).cast("timestamp").alias("updated_at"), F.lit(1).alias("n")))
    return rows.groupBy(*CUSTOMER_RECORD).agg(F.max("updated_at").alias("updated_at"), F.sum("n").alias("duplicate_rows"))


EXACT_DUPLICATE_CUSTOMERS_SQL = f"""
SELECT {", ".join(CUSTOMER_RECORD)}, max(updated_at) AS updated_at, count(*) - 1 AS duplicate_rows
FROM shop_customer GROUP BY {", ".join(CUSTOMER_RECORD)}
"""


# ---------------------------------------------------------- referential report

# (child entity, child reference column, parent entity, parent key)
REFERENCE_LINKS = (
    ("address", "customer_id", "customer", "customer_id"),
    ("order", "customer_id", "customer", "customer_id"),
    ("order_item", "order_id", "order", "order_id"),
    ("order_item", "product_variant_id", "variant", "product_variant_id"),
    ("payment", "order_id", "order", "order_id"),
    ("shipment", "order_id", "order", "order_id"),
    ("inventory", "product_variant_id", "variant", "product_variant_id"),
)


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live child row whose parent reference is NULL or has no live parent."""
    parts = []
    for child, column, parent, parent_key in REFERENCE_LINKS:
        keys = CHANGE_LOGS[child].keys
        rows = live(spark, data_dir, child, [column] if column not in keys else [])
        parents = live(spark, data_dir, parent, [])
        if len(keys) == 1:
            child_key = F.col(keys[0]).cast("string")
        else:
            child_key = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
        missing = orphans(rows, parents, column, parent_key)
        parts.append(missing.select(
            F.lit(child).alias("child_table"), child_key.alias("child_key"), F.lit(parent).alias("parent_table"),
            F.col(column).cast("bigint").alias("referenced_id"),
            F.when(F.col(column).isNull(), F.lit("NULL_REFERENCE")).otherwise(F.lit("MISSING_PARENT")).alias("issue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphan_sql(child: str, key_expr: str, column: str, parent: str, live_child: str, live_parent: str,
                parent_key: str) -> str:
    return f"""SELECT '{child}' AS child_table, {key_expr} AS child_key, '{parent}' AS parent_table,
        c.{column} AS referenced_id,
        CASE WHEN c.{column} IS NULL THEN 'NULL_REFERENCE' ELSE 'MISSING_PARENT' END AS issue
      FROM {live_child} c WHERE c.{column} IS NULL
        OR NOT EXISTS (SELECT 1 FROM {live_parent} p WHERE p.{parent_key} = c.{column})"""


ORPHAN_REPORT_SQL = "\nUNION ALL\n".join([
    _orphan_sql("address", "CAST(c.customer_address_id AS VARCHAR)", "customer_id", "customer",
                LIVE_ADDRESSES, LIVE_CUSTOMERS, "customer_id"),
    _orphan_sql("order", "CAST(c.order_id AS VARCHAR)", "customer_id", "customer",
                LIVE_ORDERS, LIVE_CUSTOMERS, "customer_id"),
    _orphan_sql("order_item", "CAST(c.order_item_id AS VARCHAR)", "order_id", "order",
                LIVE_ORDER_ITEMS, LIVE_ORDERS, "order_id"),
    _orphan_sql("order_item", "CAST(c.order_item_id AS VARCHAR)", "product_variant_id", "variant",
                LIVE_ORDER_ITEMS, LIVE_VARIANTS, "product_variant_id"),
    _orphan_sql("payment", "CAST(c.payment_id AS VARCHAR)", "order_id", "order",
                LIVE_PAYMENTS, LIVE_ORDERS, "order_id"),
    _orphan_sql("shipment", "CAST(c.shipment_id AS VARCHAR)", "order_id", "order",
                LIVE_SHIPMENTS, LIVE_ORDERS, "order_id"),
    _orphan_sql("inventory", "CAST(c.warehouse_id AS VARCHAR) || '/' || CAST(c.product_variant_id AS VARCHAR)",
                "product_variant_id", "variant",
                LIVE_INVENTORY,
                LIVE_VARIANTS, "product_variant_id"),
])
