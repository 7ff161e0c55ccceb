"""Shared inputs of the jobs: live tables and sales lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.versions import VERSION_ORDER, DELETE_MARKERS, live_rows
from ledgerline.session import new_work_dir, path_join
from ledgerline.sources.tables import CHANGE_LOGS, read_table

# Default identifiers of a quality run, used when a job is not given its own.
DEFAULT_DQ_RUN_ID = "dq_20250101"


def live(spark: SparkSession, data_dir: str, entity: str,
         columns: Sequence[str] | None = None) -> DataFrame:
    """Live rows of a source entity's change log, projected to ``columns``.

    Only the keys, the version-order and delete columns and ``columns`` are
    read from storage.
    """
    log = CHANGE_LOGS[entity]
    if columns is None:
        df = read_table(spark, data_dir, log.table)
    else:
        needed = list(dict.fromkeys([*log.keys, *VERSION_ORDER, *DELETE_MARKERS, *columns]))
        df = read_table(spark, data_dir, log.table, needed)
    return live_rows(df, log.keys, columns)


def sales_lines(spark: SparkSession, data_dir: str, line_columns: Sequence[str],
                order_columns: Sequence[str] = ()) -> DataFrame:
    """Live order lines inner-joined to live orders on ``order_id``."""
    lines = live(spark, data_dir, "order_item", [c for c in line_columns if c != "order_item_id"] + ["order_id"])
    lines = lines.select(*dict.fromkeys(["order_item_id", "order_id", *line_columns]))
    orders = live(spark, data_dir, "order", [c for c in order_columns if c != "order_id"])
    return lines.join(orders, "order_id", "inner")


def with_variant_product(spark: SparkSession, data_dir: str, df: DataFrame,
                         how: str = "left") -> DataFrame:
    """Attach ``product_id`` of the live variant on ``product_variant_id``."""
    variants = live(spark, data_dir, "variant", ["product_id"])
    return df.join(variants, "product_variant_id", how)


def money_sum(col: str) -> F.Column:
    """Sum of a DECIMAL(12,2) money column as DECIMAL(22,2); NULLs skipped."""
    return F.sum(F.col(col)).cast("decimal(22,2)")


def store_table(df: DataFrame, name: str, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as table ``name`` under ``out_dir`` (by default a new work folder); returns the stored table.

    An existing table is refused, unless ``mode`` says otherwise."""
    spark = df.sparkSession
    path = path_join(out_dir or new_work_dir(spark, name), name)
    df.write.mode(mode).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_split(df: DataFrame, name: str, flag: str, out_dir: str | None = None) -> DataFrame:
    """Store ``df`` under ``out_dir`` as table ``name`` with a part for each value of ``flag``; returns all of it.

    The parts are tables of their own: ``<name>/<flag>=N`` can be handed on without the rest."""
    spark = df.sparkSession
    path = path_join(out_dir or new_work_dir(spark, name), name)
    df.write.partitionBy(flag).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
