"""Profiling operators: null, distinct and numeric profiles, value
distributions, quantiles and interquartile-range outliers.

Whole-table profiles are single aggregates, apart from exact distinct counts, which
read and shuffle one column each, with map-side de-duplication. Exact quantiles avoid any single task holding all values: distinct values are dealt
into ranges, and only the range that holds a wanted rank is put in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import ensure_checkpoint_dir

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: type, rows, NULLs, exact distinct non-NULL values,
    and min / max / mean as double for integer and decimal columns.

    Distinct values are counted column by column: a task then holds narrow rows of one
    column, not every row once for each column."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if isinstance(f.dataType, NUMERIC_TYPES):
            aggs += [F.min(c).cast("double").alias(f"__min{i}"), F.max(c).cast("double").alias(f"__max{i}"),
                     F.avg(c).cast("double").alias(f"__avg{i}")]
    totals = df.agg(*aggs)
    null_double = F.lit(None).cast("double")
    rows = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NUMERIC_TYPES)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").cast("bigint").alias("row_count"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
            (F.col(f"__min{i}") if numeric else null_double).alias("min_value"),
            (F.col(f"__max{i}") if numeric else null_double).alias("max_value"),
            (F.col(f"__avg{i}") if numeric else null_double).alias("mean_value"),
        ))
    distinct = reduce(DataFrame.unionByName, [
        df.select(F.col(f.name).alias("v")).distinct().agg(F.count("v").alias("distinct_count"))
          .select(F.lit(f.name).alias("column_name"), "distinct_count") for f in fields])
    return totals.select(F.inline(F.array(*rows))).join(distinct, "column_name").select(
        "column_name", "data_type", "row_count", "null_count", "distinct_count", "min_value", "max_value", "mean_value")


def approx_distinct_profile(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column (HyperLogLog++, one pass)."""
    totals = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"__a{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"__a{i}").cast("bigint").alias("approx_distinct"))
            for i, c in enumerate(columns)]
    return totals.select(F.inline(F.array(*rows)))


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Distinct values with row counts and share of all rows, most frequent first.

    The total is a one-row aggregate joined back, so no single-partition
    window is needed.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .select(column, "row_count", (F.col("row_count") / F.col("__total")).cast("double").alias("share"))
            .orderBy(F.col("row_count").desc(), F.col(column).asc_nulls_first()))


def approx_quartiles(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """One row: approximate q1, median, q3 as double (rank error <= n / accuracy)."""
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("__q")).select(
        F.col("__q")[0].cast("double").alias("q1"),
        F.col("__q")[1].cast("double").alias("median"),
        F.col("__q")[2].cast("double").alias("q3"))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list:
    """Exact discrete quantiles: for each p the smallest value v with at least
    a fraction p of the non-NULL values <= v. Returns Python values (None when
    there are no values).

    Distinct values are counted and dealt into ranges; the ranges' totals tell
    which one holds a rank, and only that range is put in order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull()).groupBy("v").agg(F.count("*").alias("c"))
    dealt = values.repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint()
    ranges = dealt.groupBy("part").agg(F.min("v").alias("low"), F.sum("c").alias("c")).orderBy("low").collect()
    total = sum(r["c"] for r in ranges)
    result = []
    for p in probs:
        rank, found = max(1, math.ceil(p * total)), None
        for r in ranges:
            if rank <= r["c"]:
                running = F.sum("c").over(Window.partitionBy("part").orderBy("v"))
                found = (dealt.filter(F.col("part") == r["part"]).withColumn("upto", running)
                         .filter(F.col("upto") >= rank).agg(F.min("v")).first()[0])
                break
            rank -= r["c"]
        result.append(found)
    return result


def iqr_bounds(df: DataFrame, column: str, k: float = 1.5) -> tuple[float, float] | None:
    """(lower, upper) interquartile fences from exact quartiles; None without values."""
    q1, q3 = exact_quantiles(df, column, [0.25, 0.75])
    if q1 is None:
        return None
    q1, q3 = float(q1), float(q3)
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_outliers(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the interquartile fences, with the fences."""
    bounds = iqr_bounds(df, column, k)
    if bounds is None:
        return (df.limit(0).withColumn("lower_bound", F.lit(None).cast("double"))
                .withColumn("upper_bound", F.lit(None).cast("double")))
    lower, upper = bounds
    v = F.col(column).cast("double")
    return (df.filter((v < F.lit(lower)) | (v > F.lit(upper)))
            .withColumn("lower_bound", F.lit(lower).cast("double"))
            .withColumn("upper_bound", F.lit(upper).cast("double")))
