"""Landed files as rows of lines, and tab-separated files bound by header.

A landing table holds one row per line: ``source_file``, ``line_no`` (1-based),
``line`` and ``arrived_at``. ``read_landing_folder`` builds the same shape from
a real folder of text files (each file read whole, so its header and body
stay together in one batch, also when streaming).

Binding by header joins each body line to its file's header row on
``source_file``. The header side has one row per file; adaptive execution
broadcasts it when its measured size is small and otherwise shuffles both
sides, splitting a very large file's lines across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of the order files, in the approved order.
ORDER_FILE_COLUMNS = ("order_id", "customer_id", "product_id", "order_ts", "order_status", "quantity",
                      "unit_price", "payment_method", "city")
ORDER_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def landing_files(lines: DataFrame, prefix: str, suffix: str | None = None) -> DataFrame:
    """Lines of the files whose path starts with ``prefix`` (and ends with ``suffix``)."""
    cond = F.col("source_file").startswith(prefix)
    if suffix:
        cond = cond & F.col("source_file").endswith(suffix)
    return lines.filter(cond)


def read_landing_folder(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` in the landing-table shape.

    Each file is read whole (``wholetext``) and split into numbered lines; a
    trailing line end does not create an extra line.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(path)
    files = files.select(F.col("_metadata.file_path").alias("source_file"),
                         F.col("_metadata.file_modification_time").alias("arrived_at"),
                         F.regexp_replace("value", r"\r?\n$", "").alias("__text"))
    return files.select("source_file", F.posexplode(F.split("__text", r"\r?\n")).alias("__pos", "line"),
                        "arrived_at").select(
        "source_file", (F.col("__pos") + 1).cast("int").alias("line_no"), "line", "arrived_at")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its line 1 and the tab-separated names in it."""
    return lines.filter(F.col("line_no") == 1).select(
        "source_file", F.col("line").alias("header_line"), F.split("line", "\t").alias("header"))


def body_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, split into tab-separated fields."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "source_file", "line_no", "arrived_at", F.split("line", "\t", -1).alias("fields"))


def named_fields(lines: DataFrame) -> DataFrame:
    """Body lines as ``fields``, a map from header name to text (NULL when missing or empty), with ``source_file`` and ``arrived_at``.

    Of header columns with one name, the first counts; fields beyond the header are ignored."""
    joined = body_lines(lines).join(file_headers(lines).drop("header_line"), "source_file")
    value = lambda i: F.nullif(F.get("fields", i), F.lit(""))
    named = F.transform("header", lambda name, i: F.struct(name.alias("name"), value(i).alias("value"), (F.array_position("header", name) == i + 1).alias("first")))
    firsts = F.transform(F.filter(named, lambda x: x["first"]), lambda x: F.struct(x["name"], x["value"]))
    return joined.select("source_file", "arrived_at", F.map_from_entries(firsts).alias("fields"))


def field_by_name(name: str) -> Column:
    """The field under header name ``name`` (NULL when absent or empty)."""
    idx = F.array_position(F.col("header"), F.lit(name))
    value = F.when(idx > 0, F.get(F.col("fields"), (idx - 1).cast("int")))
    return F.nullif(value, F.lit(""))


def field_by_position(pos: int) -> Column:
    """The field at 0-based position ``pos`` (NULL when absent or empty)."""
    return F.nullif(F.get(F.col("fields"), F.lit(pos)), F.lit(""))


def bind_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Body lines as rows of text ``columns`` bound to header names, not
    positions; fields beyond the header are ignored, absent names give NULL.
    Keeps ``header``, ``source_file``, ``line_no`` and ``arrived_at``."""
    joined = body_lines(lines).join(file_headers(lines).drop("header_line"), "source_file")
    return joined.select("source_file", "line_no", "arrived_at", "header",
                         *[field_by_name(c).alias(c) for c in columns])


def bind_by_position(lines: DataFrame, columns: Sequence[str], expected_header: str) -> tuple[DataFrame, DataFrame]:
    """(rows of files whose line 1 equals ``expected_header``, bound by
    position; rejected files with their header line)."""
    headers = file_headers(lines)
    accepted = headers.filter(F.col("header_line") == F.lit(expected_header)).select("source_file")
    rejected = headers.filter(~(F.col("header_line") == F.lit(expected_header))).select(
        "source_file", "header_line")
    rows = body_lines(lines).join(accepted, "source_file", "left_semi")
    return rows.select(*[field_by_position(i).alias(c) for i, c in enumerate(columns)],
                       F.col("source_file").alias("_source_file")), rejected


def typed_with_rescue(rows: DataFrame, casts: dict[str, Column], header_col: str = "header") -> DataFrame:
    """Replace text columns by typed values; a value that does not fit its type
    becomes NULL and is kept, as its original text, in ``_rescued_data`` (a
    JSON object in header order; NULL when nothing was rescued).

    ``casts`` maps a column name to its typed expression over the text column.
    """
    entries = []
    for name, typed in casts.items():
        failed = F.col(name).isNotNull() & typed.isNull()
        entries.append(F.when(failed, F.struct(
            F.array_position(F.col(header_col), F.lit(name)).alias("pos"),
            F.lit(name).alias("key"), F.col(name).alias("value"))))
    failures = F.array_sort(F.array_compact(F.array(*entries)))
    rescued = F.when(F.size(failures) > 0, F.to_json(F.map_from_entries(
        F.transform(failures, lambda x: F.struct(x["key"], x["value"])))))
    return rows.withColumn("_rescued_data", rescued).withColumns(casts)


def order_file_casts(has_discount: bool = True) -> dict[str, Column]:
    """Typed expressions of the order file columns."""
    casts = {
        "order_ts": F.try_to_timestamp(F.col("order_ts"), F.lit(ORDER_TS_FORMAT)),
        "quantity": F.col("quantity").try_cast("int"),
        "unit_price": F.col("unit_price").try_cast("decimal(10,2)"),
    }
    if has_discount:
        casts["discount"] = F.col("discount").try_cast("double")
    return casts
