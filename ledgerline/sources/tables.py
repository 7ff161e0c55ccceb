"""Bronze table registry and readers.

Every ``shop_*`` table is an append-only change log of one source table. Each
row carries the capture envelope (``cdc_run_id``, ``cdc_extracted_at``,
``cdc_op``), the source columns, and the bronze stamps (``_ingest_ts``,
``bronze_load_date``). No key is declared in the source, so the natural keys
are listed here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Capture envelope columns written in front of the source columns.
CAPTURE_COLUMNS = ("cdc_run_id", "cdc_extracted_at", "cdc_op")
# Bronze stamps appended after the source columns.
BRONZE_STAMPS = ("_ingest_ts", "bronze_load_date")
NON_SOURCE_COLUMNS = CAPTURE_COLUMNS + BRONZE_STAMPS


@dataclass(frozen=True)
class ChangeLog:
    """A bronze change log and the natural key of its source table."""

    table: str
    keys: tuple[str, ...]

    @property
    def entity(self) -> str:
        """The source table's name without the ``shop_`` prefix."""
        return self.table[len("shop_"):] if self.table.startswith("shop_") else self.table


CHANGE_LOGS: dict[str, ChangeLog] = {
    log.entity: log
    for log in (
        ChangeLog("shop_category", ("category_id",)),
        ChangeLog("shop_customer", ("customer_id",)),
        ChangeLog("shop_address", ("customer_address_id",)),
        ChangeLog("shop_product", ("product_id",)),
        ChangeLog("shop_variant", ("product_variant_id",)),
        ChangeLog("shop_inventory", ("warehouse_id", "product_variant_id")),
        ChangeLog("shop_order", ("order_id",)),
        ChangeLog("shop_order_item", ("order_item_id",)),
        ChangeLog("shop_payment", ("payment_id",)),
        ChangeLog("shop_shipment", ("shipment_id",)),
    )
}

EVENT_FEED = "order_event_feed"
LANDING_LINES = "landing_line"
# Bought-in outside data.
WEATHER = "weather_daily"
MARKET_DEMAND = "market_demand"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None,
               limit: int | None = None) -> DataFrame:
    """Scan a stored table, optionally projecting columns or taking a preview.

    Projection happens before any other operator so the Parquet scan reads only
    the requested columns.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def read_log(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Scan the change log of a source entity (e.g. ``'order'``)."""
    return read_table(spark, data_dir, CHANGE_LOGS[entity].table)


def source_columns(log_df: DataFrame) -> list[str]:
    """The source table's columns inside a change log, in stored order."""
    return [c for c in log_df.columns if c not in NON_SOURCE_COLUMNS]
