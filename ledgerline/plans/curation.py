"""Curated sales: order lines with their customer, product and place, checked and split, and one table for all sales sources."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import title_words, upper_code, yes_no
from ledgerline.plans.common import live, sales_lines, store_table
from ledgerline.plans.landed import order_files_bronze
from ledgerline.plans.silver import SILVER_CUSTOMERS_SQL, silver_customer_result
from ledgerline.plans.sql_fragments import LIVE_ADDRESSES, LIVE_ORDERS, LIVE_ORDER_ITEMS, LIVE_PRODUCTS, LIVE_VARIANTS, initcap_sql
from ledgerline.session import new_work_dir, path_join

HIGH_VALUE = 50_000
SINGLE_UNIT_LIMIT = 500_000  # a line of one unit above this amount breaks a business rule
CHECKS = ("city_valid", "quantity_valid", "amount_valid", "product_valid", "rule_valid")
LINE_COLUMNS = ("order_item_id", "order_id", "customer_id", "customer_name", "product_id", "product_name", "category_id", "city",
                "order_date", "order_year", "order_month", "quantity", "amount", "high_value_flag", *CHECKS, "all_valid")


def described_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live lines of live orders with the names of their customer and product and the city they went to; none is lost."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "quantity", "line_total_amount"],
                        ["customer_id", "order_date", "shipping_address_id"])
    customers = silver_customer_result(spark, data_dir).accepted.select("customer_id", F.col("full_name").alias("customer_name"))
    products = live(spark, data_dir, "product", ["product_name", "default_category_id"])
    places = live(spark, data_dir, "address", ["city"]).select(F.col("customer_address_id").alias("shipping_address_id"), title_words("city").alias("city"))
    return (lines.join(live(spark, data_dir, "variant", ["product_id"]), "product_variant_id", "left")
            .join(products, "product_id", "left").join(customers, "customer_id", "left").join(places, "shipping_address_id", "left")
            .withColumnsRenamed({"line_total_amount": "amount", "default_category_id": "category_id"}))


def check_lines(lines: DataFrame) -> DataFrame:
    """Add the date parts, the high-value flag and a Y/N flag per check; a check that meets NULL gives N."""
    checked = lines.withColumns({
        "order_year": F.year("order_date"), "order_month": F.month("order_date"),
        "high_value_flag": yes_no(F.col("amount") >= HIGH_VALUE),
        "city_valid": yes_no(F.col("city").isNotNull()), "quantity_valid": yes_no(F.col("quantity") > 0),
        "amount_valid": yes_no(F.col("amount") > 0), "product_valid": yes_no(F.col("product_name").isNotNull()),
        "rule_valid": yes_no(~F.coalesce((F.col("quantity") == 1) & (F.col("amount") > SINGLE_UNIT_LIMIT), F.lit(False)))})
    return checked.withColumn("all_valid", yes_no(F.array_min(F.array(*CHECKS)) == "Y")).select(*LINE_COLUMNS)


@dataclass
class CuratedLines:
    """Stored outputs of one curation run under ``folder``."""

    spark: SparkSession
    folder: str

    def all(self) -> DataFrame:
        """Every line, good or not."""
        lines = self.spark.read.parquet(path_join(self.folder, "lines"))
        return lines.withColumn("all_valid", F.col("all_valid").cast("string")).select(*LINE_COLUMNS)

    def curated(self) -> DataFrame:
        return self.all().filter("all_valid = 'Y'")

    def exceptions(self) -> DataFrame:
        return self.all().filter("all_valid = 'N'")

    def monitor(self) -> DataFrame:
        """One row per run: lines, failures per check, and ALERT if there was any, else HEALTHY."""
        return self.spark.read.parquet(path_join(self.folder, "monitor"))


def curate_lines(checked: DataFrame, folder: str, run_ts: _dt.datetime | None = None) -> CuratedLines:
    """Store the good lines, the exceptions and a monitor row, all from one pass over ``checked``.

    Good lines and exceptions are the two parts of one table, so a line is in exactly one; Spark counts the failures
    while it writes. A rerun replaces the lines and adds a monitor row."""
    spark, counts = checked.sparkSession, Observation("order curation")
    failures = [F.count_if(F.col(c) == "N").alias(c.replace("_valid", "_failures")) for c in CHECKS]
    observed = checked.observe(counts, F.count(F.lit(1)).alias("total_lines"), F.count_if(F.col("all_valid") == "N").alias("exceptions"), *failures)
    observed.write.mode("overwrite").partitionBy("all_valid").parquet(path_join(folder, "lines"))
    names = ["total_lines", "exceptions", *[c.replace("_valid", "_failures") for c in CHECKS]]
    found = [counts.get[n] for n in names]
    row = (run_ts or _dt.datetime.now(_dt.timezone.utc), *found, "ALERT" if found[1] else "HEALTHY")
    schema = f"run_ts timestamp, {', '.join(f'{n} long' for n in names)}, status string"
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path_join(folder, "monitor"))
    return CuratedLines(spark, folder)


def curated_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All order lines after curation; good lines, exceptions and the monitor are stored under ``out_dir``."""
    folder = out_dir or new_work_dir(spark, "curated_order_lines")
    return curate_lines(check_lines(described_lines(spark, data_dir)), folder).all()


# ------------------------------------------------------------- harmonized sales

#: Columns of the common table, with their types.
COMMON_SALES = {"order_id": "bigint", "customer_id": "bigint", "product_id": "bigint", "sale_ts": "timestamp", "order_status": "string",
                "city": "string", "quantity": "int", "unit_price": "decimal(12,2)"}
NUMBER_AFTER = r"try_cast(nullif(regexp_extract({column}, '^{prefix}([0-9]+)\\z', 1), '') AS bigint)"  # NULL in any other form, or when too large
#: How each source's columns become the common ones, as SQL; a column not listed has the same name there.
DATABASE_SALES = {"sale_ts": "order_date", "order_status": "order_status_code", "unit_price": "base_unit_price"}
FILE_SALES = {"order_id": NUMBER_AFTER.format(column="order_id", prefix="OD-"), "customer_id": NUMBER_AFTER.format(column="customer_id", prefix="CU-"),
              "product_id": NUMBER_AFTER.format(column="product_id", prefix="PR-"), "sale_ts": "order_ts"}


def harmonize(rows: DataFrame, source: str, mapping: dict[str, str]) -> DataFrame:
    """Rows of one source in the common shape: mapped, cast, codes and cities standardized, and the amount derived."""
    common = rows.select(F.lit(source).alias("source_system"), *[F.expr(mapping.get(c, c)).cast(kind).alias(c) for c, kind in COMMON_SALES.items()])
    return common.withColumns({"order_status": upper_code("order_status"), "city": title_words("city"),
                               "amount": (F.col("quantity") * F.col("unit_price")).cast("decimal(23,2)")})


def harmonized_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales of the order database and of the landed order files in one table.

    Rows of order files that were delivered twice count once; a sale known to both sources stays in both."""
    lines = sales_lines(spark, data_dir, ["product_variant_id", "quantity", "base_unit_price"],
                        ["customer_id", "order_date", "order_status_code", "shipping_address_id"])
    places = live(spark, data_dir, "address", ["city"]).withColumnRenamed("customer_address_id", "shipping_address_id")
    database = lines.join(live(spark, data_dir, "variant", ["product_id"]), "product_variant_id", "left").join(places, "shipping_address_id", "left")
    files = order_files_bronze(spark, data_dir).drop("_source_file", "_ingest_ts", "bronze_load_date").distinct()
    sales = harmonize(database, "order_db", DATABASE_SALES).unionByName(harmonize(files, "order_file", FILE_SALES))
    return store_table(sales, "harmonized_sales", out_dir)


CURATED_ORDER_LINES_SQL = f"""
WITH names AS ({SILVER_CUSTOMERS_SQL}),
lines AS (
    SELECT i.order_item_id, i.order_id, o.customer_id, n.full_name AS customer_name, v.product_id, p.product_name,
           p.default_category_id AS category_id, {initcap_sql("trim(a.city)")} AS city, o.order_date,
           year(o.order_date AT TIME ZONE 'UTC') AS order_year, month(o.order_date AT TIME ZONE 'UTC') AS order_month,
           i.quantity, i.line_total_amount AS amount
    FROM {LIVE_ORDER_ITEMS} i JOIN {LIVE_ORDERS} o USING (order_id)
    LEFT JOIN {LIVE_VARIANTS} v ON i.product_variant_id = v.product_variant_id
    LEFT JOIN {LIVE_PRODUCTS} p ON v.product_id = p.product_id
    LEFT JOIN names n ON o.customer_id = n.customer_id
    LEFT JOIN {LIVE_ADDRESSES} a ON o.shipping_address_id = a.customer_address_id),
checked AS (
    SELECT *, CASE WHEN amount >= 50000 THEN 'Y' ELSE 'N' END AS high_value_flag,
           CASE WHEN city IS NOT NULL THEN 'Y' ELSE 'N' END AS city_valid, CASE WHEN quantity > 0 THEN 'Y' ELSE 'N' END AS quantity_valid,
           CASE WHEN amount > 0 THEN 'Y' ELSE 'N' END AS amount_valid, CASE WHEN product_name IS NOT NULL THEN 'Y' ELSE 'N' END AS product_valid,
           CASE WHEN quantity = 1 AND amount > 500000 THEN 'N' ELSE 'Y' END AS rule_valid
    FROM lines)
SELECT *, CASE WHEN city_valid || quantity_valid || amount_valid || product_valid || rule_valid = 'YYYYY' THEN 'Y' ELSE 'N' END AS all_valid
FROM checked
"""
