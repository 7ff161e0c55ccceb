"""Bronze-to-silver jobs for the order database entities and the event feed.

Each job runs in the order: standardize, latest version per key, drop soft
deletes, then row rules and reference checks, then quarantine. A
``SilverResult`` exposes the accepted rows, the rejected rows (with failed rule
names and missing columns), the superseded versions, and one metrics row per
rule; ``write`` stores them from one evaluation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import digits_only, full_name, lower_trim, title_words, trim_spaces, upper_code
from ledgerline.operators.quality import (
    METRIC_COLUMNS,
    Rule,
    apply_rules,
    below_zero,
    completeness,
    flag_reference,
    not_positive,
    quarantine,
    rule_metrics,
)
from ledgerline.operators.versions import VERSIONS, is_delete, live_keys, split_versions
from ledgerline.plans.common import DEFAULT_DQ_RUN_ID
from ledgerline.plans.sql_fragments import LIVE_CUSTOMERS, LIVE_ORDERS, LIVE_VARIANTS, initcap_sql, live_sql
from ledgerline.session import new_work_dir, path_join
from ledgerline.sources.tables import CHANGE_LOGS, EVENT_FEED, read_table

DEFAULT_RUN_TS = _dt.datetime(2025, 1, 1)

MONEY_ORDER = ("total_item_amount", "total_discount_amount", "total_tax_amount",
               "total_shipping_amount", "grand_total_amount")
MONEY_LINE = ("base_unit_price", "discount_amount", "tax_amount", "shipping_amount", "line_total_amount")


@dataclass
class SilverResult:
    """Outputs of one bronze-to-silver job, all views over the steps in ``shared``.

    ``checked`` holds the accepted and the rejected rows with their rule columns.
    Plans of the duplicates and the metrics are built once asked for, as most readers take the accepted rows alone."""

    entity: str
    accepted: DataFrame
    rejected: DataFrame
    checked: DataFrame
    find_duplicates: Callable[[], DataFrame]
    measure: Callable[[], DataFrame]
    shared: tuple[DataFrame, ...]

    @cached_property
    def duplicates(self) -> DataFrame:
        return self.find_duplicates()

    @cached_property
    def metrics(self) -> DataFrame:
        return self.measure()

    def write(self, out_dir: str, mode: str = "errorifexists") -> DataFrame:
        """Write the silver, rejection and duplicates tables, add the metrics to the
        quality audit, and return the stored silver table.

        The shared steps are evaluated once. With mode "overwrite" a rerun replaces
        the three tables and the run's own metrics; by default it is refused. The
        target folder must not be one of the job's inputs.
        """
        target = path_join(out_dir, f"silver_{self.entity}")
        for step in self.shared:
            step.persist()
        try:
            self.accepted.write.mode(mode).parquet(target)
            self.rejected.write.mode(mode).parquet(f"{target}_rejects")
            self.duplicates.write.mode(mode).parquet(f"{target}_duplicates")
            store_metrics(self.metrics, out_dir, mode)
        finally:
            for step in self.shared:
                step.unpersist()
        return self.accepted.sparkSession.read.schema(self.accepted.schema).parquet(target)


def store_metrics(metrics: DataFrame, out_dir: str, mode: str = "append") -> str:
    """Add metrics rows to the quality audit under ``out_dir``; returns its path.

    With mode "overwrite" they replace those of the same run and table.
    """
    path = path_join(out_dir, "quality_audit")
    (metrics.write.mode("overwrite" if mode == "overwrite" else "append").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dq_run_id", "table_name").parquet(path))
    return path


def _log(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGE_LOGS[entity].table)


def _ref_rule(df: DataFrame, parent_keys: DataFrame, column: str, parent_column: str, name: str,
              null_fails: bool = False) -> tuple[DataFrame, Rule]:
    flag = f"__ref_{name}"
    df = flag_reference(df, parent_keys, column, parent_column, flag)
    missing = F.col(column).isNotNull() & ~F.col(flag)
    if null_fails:
        missing = F.col(column).isNull() | ~F.col(flag)
    return df, Rule(name, "REFERENTIAL_INTEGRITY", missing)


def _run(entity: str, std: DataFrame, keys: tuple[str, ...], rules_for, out_cols: list[str],
         drop_null_keys: bool, dq_run_id: str, run_ts: _dt.datetime,
         derive: dict[str, Column] | None = None) -> SilverResult:
    split = split_versions(std, keys, drop_null_keys=drop_null_keys)
    # references are looked up before deletes are dropped, so that one stored step serves all outputs
    versions, rules = rules_for(split.counted.withColumns(derive) if derive else split.counted)
    flagged = apply_rules(versions.filter(~is_delete()).drop(VERSIONS), rules)
    valid, rejected = quarantine(flagged)
    helper = [c for c in flagged.columns if c.startswith("__ref_")]
    return SilverResult(entity, valid.select(*out_cols), rejected.drop(*helper), flagged, lambda: split.find_superseded(versions),
                        lambda: rule_metrics(flagged, rules, entity, dq_run_id, run_ts), (versions,))


def silver_customer_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                           run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Customers: standardize names, e-mail, phone and status; latest live
    version; quarantine records missing customer_id, first_name, email or
    status_code (DQ007)."""
    std = _log(spark, data_dir, "customer").withColumns({
        "first_name": trim_spaces("first_name"),
        "last_name": trim_spaces("last_name"),
        "email": lower_trim("email"),
        "phone_number": digits_only("phone_number"),
        "status_code": upper_code("status_code"),
    })

    def rules(df):
        return df, [completeness("DQ007", ["customer_id", "first_name", "email", "status_code"])]

    out = ["customer_id", "first_name", "last_name", "full_name", "email", "phone_number",
           "status_code", "created_at", "updated_at"]
    return _run("customer", std, ("customer_id",), rules, out, False, dq_run_id, run_ts,
                {"full_name": full_name("first_name", "last_name")})


def silver_address_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                          run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Addresses: city in title case, country code trimmed and upper-cased;
    latest live version per address."""
    std = _log(spark, data_dir, "address").withColumns({
        "city": title_words("city"),
        "country_code": upper_code("country_code"),
    })
    out = ["customer_address_id", "customer_id", "address_line1", "address_line2", "landmark", "city",
           "state", "postal_code", "country_code", "address_type_code", "is_default", "updated_at"]
    return _run("address", std, ("customer_address_id",), lambda df: (df, []), out, True,
                dq_run_id, run_ts)


def silver_product_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                          run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Products: latest live version; quarantine records missing mandatory fields (DQ008)."""
    def rules(df):
        return df, [completeness("DQ008", ["product_id", "product_name", "brand_id", "default_category_id"])]

    out = ["product_id", "product_name", "brand_id", "default_category_id", "short_description",
           "is_active", "updated_at"]
    return _run("product", _log(spark, data_dir, "product"), ("product_id",), rules, out, False,
                dq_run_id, run_ts)


def silver_variant_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                          run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Variants: latest live version; quarantine records missing mandatory fields (DQ008)."""
    def rules(df):
        return df, [completeness("DQ008", ["product_variant_id", "product_id", "sku", "variant_name"])]

    out = ["product_variant_id", "product_id", "sku", "variant_name", "is_active", "updated_at"]
    return _run("variant", _log(spark, data_dir, "variant"), ("product_variant_id",), rules, out, False,
                dq_run_id, run_ts)


def silver_order_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                        run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Order headers: status standardized; latest live version; quarantine on
    completeness (DQ009), negative money (DQ033), grand-total reconciliation
    beyond 0.01 (DQ036) and unknown customer (DQ025)."""
    std = _log(spark, data_dir, "order").withColumn("order_status_code", upper_code("order_status_code"))
    customers = live_keys(_log(spark, data_dir, "customer").select(
        "customer_id", "updated_at", "_ingest_ts", "cdc_extracted_at", "cdc_run_id", "cdc_op", "is_deleted"),
        ["customer_id"])

    def rules(df):
        df, ref = _ref_rule(df, customers, "customer_id", "customer_id", "DQ025")
        return df, [
            completeness("DQ009", ["order_id", "customer_id", "order_date", "order_status_code"]),
            below_zero("DQ033", MONEY_ORDER),
            Rule("DQ036", "RECONCILIATION",
                 F.abs(F.col("grand_total_amount") - F.col("expected_grand_total")) > F.lit(0.01)),
            ref,
        ]

    expected = (F.col("total_item_amount") - F.col("total_discount_amount")
                + F.col("total_tax_amount") + F.col("total_shipping_amount"))
    out = ["order_id", "customer_id", "order_date", "order_status_code", "order_channel_code",
           "currency_code", "billing_address_id", "shipping_address_id", *MONEY_ORDER,
           "expected_grand_total", "updated_at"]
    return _run("order", std, ("order_id",), rules, out, False, dq_run_id, run_ts,
                {"expected_grand_total": expected.cast("decimal(15,2)")})


def silver_order_item_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                             run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Order lines: latest live version; quarantine on completeness (DQ010),
    quantity (DQ032), negative money (DQ033), unknown order (DQ026) or
    variant (DQ027)."""
    cols = ["updated_at", "_ingest_ts", "cdc_extracted_at", "cdc_run_id", "cdc_op", "is_deleted"]
    orders = live_keys(_log(spark, data_dir, "order").select("order_id", *cols), ["order_id"])
    variants = live_keys(_log(spark, data_dir, "variant").select("product_variant_id", *cols),
                         ["product_variant_id"])

    def rules(df):
        df, order_ref = _ref_rule(df, orders, "order_id", "order_id", "DQ026")
        df, variant_ref = _ref_rule(df, variants, "product_variant_id", "product_variant_id", "DQ027")
        return df, [
            completeness("DQ010", ["order_item_id", "order_id", "product_variant_id", "quantity",
                                   "line_total_amount"]),
            not_positive("DQ032", "quantity"),
            below_zero("DQ033", MONEY_LINE),
            order_ref,
            variant_ref,
        ]

    out = ["order_item_id", "order_id", "product_variant_id", "quantity", *MONEY_LINE, "updated_at"]
    return _run("order_item", _log(spark, data_dir, "order_item"), ("order_item_id",), rules, out, False,
                dq_run_id, run_ts)


def silver_payment_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                          run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Payments: status standardized; latest live version; quarantine on
    completeness (DQ011), negative amount (DQ033), unknown order (DQ028)."""
    std = _log(spark, data_dir, "payment").withColumn("payment_status_code", upper_code("payment_status_code"))
    orders = live_keys(_log(spark, data_dir, "order").select(
        "order_id", "updated_at", "_ingest_ts", "cdc_extracted_at", "cdc_run_id", "cdc_op", "is_deleted"),
        ["order_id"])

    def rules(df):
        df, ref = _ref_rule(df, orders, "order_id", "order_id", "DQ028")
        return df, [
            completeness("DQ011", ["payment_id", "order_id", "payment_method_code", "amount",
                                   "payment_status_code"]),
            below_zero("DQ033", ["amount"]),
            ref,
        ]

    out = ["payment_id", "order_id", "payment_method_code", "payment_status_code", "amount",
           "currency_code", "transaction_reference", "payment_date", "updated_at"]
    return _run("payment", std, ("payment_id",), rules, out, False, dq_run_id, run_ts)


def silver_shipment_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                           run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Shipments: status standardized; latest live version; quarantine
    shipments whose order is NULL or unknown (DQ029)."""
    std = _log(spark, data_dir, "shipment").withColumn("shipment_status_code", upper_code("shipment_status_code"))
    orders = live_keys(_log(spark, data_dir, "order").select(
        "order_id", "updated_at", "_ingest_ts", "cdc_extracted_at", "cdc_run_id", "cdc_op", "is_deleted"),
        ["order_id"])

    def rules(df):
        df, ref = _ref_rule(df, orders, "order_id", "order_id", "DQ029", null_fails=True)
        return df, [ref]

    out = ["shipment_id", "order_id", "warehouse_id", "carrier_name", "shipment_status_code",
           "tracking_number", "shipped_date", "delivered_date", "updated_at"]
    return _run("shipment", std, ("shipment_id",), rules, out, True, dq_run_id, run_ts)


def stock_rules() -> list[Rule]:
    """Checks of a stock level itself: negative quantities, and more reserved than on hand."""
    return [Rule("DQ032", "RANGE", (F.col("on_hand_qty") < 0) | (F.col("reserved_qty") < 0)),
            Rule("DQ035", "CONSISTENCY", F.col("reserved_qty") > F.col("on_hand_qty"))]


def silver_inventory_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                            run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Stock levels: latest live row per warehouse and variant, available
    quantity derived (not clamped); quarantine negative quantities (DQ032),
    reserved above on hand (DQ035) and unknown variants (DQ030)."""
    variants = live_keys(_log(spark, data_dir, "variant").select(
        "product_variant_id", "updated_at", "_ingest_ts", "cdc_extracted_at", "cdc_run_id", "cdc_op",
        "is_deleted"), ["product_variant_id"])

    def rules(df):
        df, ref = _ref_rule(df, variants, "product_variant_id", "product_variant_id", "DQ030")
        return df, [*stock_rules(), ref]

    out = ["warehouse_id", "product_variant_id", "on_hand_qty", "reserved_qty", "available_qty",
           "last_updated_at", "updated_at"]
    return _run("inventory", _log(spark, data_dir, "inventory"), ("warehouse_id", "product_variant_id"),
                rules, out, True, dq_run_id, run_ts,
                {"available_qty": F.col("on_hand_qty") - F.col("reserved_qty")})


EVENT_ORDER = ("event_timestamp", "_ingest_ts", "_source_file")


def silver_order_event_result(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                              run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SilverResult:
    """Order events: quarantine rows missing load metadata (DQ001) or carrying
    rescued data (DQ002, DQ004); standardize city and status; keep one row per
    event id (DQ023), the latest by event time, then load time, then file."""
    feed = read_table(spark, data_dir, EVENT_FEED)
    structural = [
        completeness("DQ001", ["_ingest_ts", "bronze_load_date", "_source_file"]),
        Rule("DQ002", "STRUCTURE", F.col("_rescued_data").isNotNull()),
        Rule("DQ004", "STRUCTURE", F.col("_rescued_data").isNotNull(), "MEDIUM"),
        completeness("DQ023", ["event_id"]),
    ]
    flagged = apply_rules(feed, structural)
    clean, rejected = quarantine(flagged)
    std = clean.withColumns({"city": title_words("city"), "event_status": upper_code("event_status")})
    split = split_versions(std, ("event_id",), EVENT_ORDER, drop_null_keys=True)
    out = [c for c in feed.columns if c != "_rescued_data"]

    def metrics():
        # every row is either rejected or counted among its event's versions, so the feed isn't read again
        passed = split.counted.agg(F.sum(VERSIONS))
        return rule_metrics(rejected, structural, "order_event", dq_run_id, run_ts, passed)

    return SilverResult("order_event", split.latest.select(*out), rejected, flagged, lambda: split.superseded,
                        metrics, (split.counted, rejected))


# Each of these runs a job, stores its tables in a new folder of the shared work
# folder and returns the stored silver table.

def stored(result: SilverResult) -> DataFrame:
    """Write a job's outputs to a new work folder; returns the silver table."""
    return result.write(new_work_dir(result.accepted.sparkSession, f"silver_{result.entity}"))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers (see ``silver_customer_result``)."""
    return stored(silver_customer_result(spark, data_dir))


def silver_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customer addresses (see ``silver_address_result``)."""
    return stored(silver_address_result(spark, data_dir))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver products (see ``silver_product_result``)."""
    return stored(silver_product_result(spark, data_dir))


def silver_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver product variants (see ``silver_variant_result``)."""
    return stored(silver_variant_result(spark, data_dir))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver order headers (see ``silver_order_result``)."""
    return stored(silver_order_result(spark, data_dir))


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver order lines (see ``silver_order_item_result``)."""
    return stored(silver_order_item_result(spark, data_dir))


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payments (see ``silver_payment_result``)."""
    return stored(silver_payment_result(spark, data_dir))


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver shipments (see ``silver_shipment_result``)."""
    return stored(silver_shipment_result(spark, data_dir))


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stock levels (see ``silver_inventory_result``)."""
    return stored(silver_inventory_result(spark, data_dir))


def silver_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver order events (see ``silver_order_event_result``)."""
    return stored(silver_order_event_result(spark, data_dir))


COMPLETENESS_RULES = {
    "customer": ("DQ007", ("customer_id", "first_name", "email", "status_code")),
    "product": ("DQ008", ("product_id", "product_name", "brand_id", "default_category_id")),
    "variant": ("DQ008", ("product_variant_id", "product_id", "sku", "variant_name")),
    "order": ("DQ009", ("order_id", "customer_id", "order_date", "order_status_code")),
    "order_item": ("DQ010", ("order_item_id", "order_id", "product_variant_id", "quantity", "line_total_amount")),
    "payment": ("DQ011", ("payment_id", "order_id", "payment_method_code", "amount", "payment_status_code")),
}


def dq_rule_metrics(spark: SparkSession, data_dir: str, dq_run_id: str = DEFAULT_DQ_RUN_ID,
                    out_dir: str | None = None) -> DataFrame:
    """Quality audit rows of the completeness rules over the live rows of six
    tables (rows with a NULL key form one group, as they share no key), added to
    the quality audit under ``out_dir`` (by default a new work folder)."""
    from ledgerline.operators.versions import live_rows

    parts = []
    for entity, (rule_name, cols) in COMPLETENESS_RULES.items():
        log = CHANGE_LOGS[entity]
        df = read_table(spark, data_dir, log.table)
        checked = live_rows(df, log.keys, list(cols), drop_null_keys=False)
        parts.append(rule_metrics(checked, [completeness(rule_name, cols)], entity, dq_run_id))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    audit = spark.read.parquet(store_metrics(out, out_dir or new_work_dir(spark, "dq_rule_metrics"), "overwrite"))
    return audit.filter(F.col("dq_run_id") == dq_run_id).select(*METRIC_COLUMNS)


STANDARDIZED_CUSTOMERS = """(SELECT * REPLACE (trim(first_name) AS first_name, trim(last_name) AS last_name,
    lower(trim(email)) AS email, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number,
    upper(trim(status_code)) AS status_code) FROM shop_customer)"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name, email,
       phone_number, status_code, created_at, updated_at
FROM {live_sql(STANDARDIZED_CUSTOMERS, "customer_id")} x
WHERE first_name IS NOT NULL AND email IS NOT NULL AND status_code IS NOT NULL
"""


def _accepted_sql(columns: str, table: str, keys: str, complete: str = "", conditions: str = "") -> str:
    """Live rows of ``table`` whose ``complete`` columns are set and that fail no other condition (NULL fails none)."""
    tests = [f"{c.strip()} IS NOT NULL" for c in complete.split(",") if c.strip()] + [f"coalesce({c.strip()}, true)" for c in conditions.split(";") if c.strip()]
    return f"SELECT {columns} FROM {live_sql(table, keys)} x" + (f" WHERE {' AND '.join(tests)}" if tests else "")


def _standardized(table: str, **codes: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{sql} AS {c}' for c, sql in codes.items())}) FROM {table})"


KNOWN_ORDER, KNOWN_VARIANT = (f"order_id IN (SELECT order_id FROM {LIVE_ORDERS} o)", f"product_variant_id IN (SELECT product_variant_id FROM {LIVE_VARIANTS} v)")

SILVER_ADDRESSES_SQL = _accepted_sql(
    "customer_address_id, customer_id, address_line1, address_line2, landmark, city, state, postal_code, country_code, address_type_code, is_default, updated_at",
    _standardized("shop_address", city=initcap_sql("trim(city)"), country_code="upper(trim(country_code))"), "customer_address_id")

SILVER_PRODUCTS_SQL = _accepted_sql("product_id, product_name, brand_id, default_category_id, short_description, is_active, updated_at",
                                    "shop_product", "product_id", "product_id, product_name, brand_id, default_category_id")

SILVER_VARIANTS_SQL = _accepted_sql("product_variant_id, product_id, sku, variant_name, is_active, updated_at",
                                    "shop_variant", "product_variant_id", "product_variant_id, product_id, sku, variant_name")

SILVER_ORDERS_SQL = _accepted_sql(
    f"""order_id, customer_id, order_date, order_status_code, order_channel_code, currency_code, billing_address_id, shipping_address_id,
    {", ".join(MONEY_ORDER)}, total_item_amount - total_discount_amount + total_tax_amount + total_shipping_amount AS expected_grand_total, updated_at""",
    _standardized("shop_order", order_status_code="upper(trim(order_status_code))"), "order_id", "order_id, customer_id, order_date, order_status_code",
    "; ".join([*(f"{c} >= 0" for c in MONEY_ORDER), f"customer_id IN (SELECT customer_id FROM {LIVE_CUSTOMERS} c)",
               "abs(grand_total_amount - (total_item_amount - total_discount_amount + total_tax_amount + total_shipping_amount)) <= 0.01"]))

SILVER_ORDER_ITEMS_SQL = _accepted_sql(
    f"order_item_id, order_id, product_variant_id, quantity, {', '.join(MONEY_LINE)}, updated_at", "shop_order_item", "order_item_id",
    "order_item_id, order_id, product_variant_id, quantity, line_total_amount",
    "; ".join(["quantity > 0", *(f"{c} >= 0" for c in MONEY_LINE), KNOWN_ORDER, KNOWN_VARIANT]))

SILVER_PAYMENTS_SQL = _accepted_sql(
    "payment_id, order_id, payment_method_code, payment_status_code, amount, currency_code, transaction_reference, payment_date, updated_at",
    _standardized("shop_payment", payment_status_code="upper(trim(payment_status_code))"), "payment_id",
    "payment_id, order_id, payment_method_code, amount, payment_status_code", f"amount >= 0; {KNOWN_ORDER}")

SILVER_SHIPMENTS_SQL = _accepted_sql(
    "shipment_id, order_id, warehouse_id, carrier_name, shipment_status_code, tracking_number, shipped_date, delivered_date, updated_at",
    _standardized("shop_shipment", shipment_status_code="upper(trim(shipment_status_code))"), "shipment_id", "order_id", KNOWN_ORDER)

SILVER_INVENTORY_SQL = _accepted_sql(
    "warehouse_id, product_variant_id, on_hand_qty, reserved_qty, on_hand_qty - reserved_qty AS available_qty, last_updated_at, updated_at",
    "shop_inventory", "warehouse_id, product_variant_id", "", f"on_hand_qty >= 0; reserved_qty >= 0; reserved_qty <= on_hand_qty; {KNOWN_VARIANT}")

SILVER_ORDER_EVENTS_SQL = f"""
SELECT * EXCLUDE (_rescued_data, newest) FROM (
    SELECT * REPLACE ({initcap_sql("trim(city)")} AS city, upper(trim(event_status)) AS event_status), row_number() OVER (
        PARTITION BY event_id ORDER BY event_timestamp DESC NULLS LAST, _ingest_ts DESC NULLS LAST, _source_file DESC) AS newest
    FROM order_event_feed
    WHERE event_id IS NOT NULL AND _ingest_ts IS NOT NULL AND bronze_load_date IS NOT NULL AND _source_file IS NOT NULL AND _rescued_data IS NULL) x
WHERE newest = 1
"""
