"""Type-2 slowly changing dimensions from change logs, and point-in-time
lookups of their keys.

Versions of one business key are walked in time order with ``lag`` / ``lead``
windows partitioned by that key, so the work per task is bounded by the
number of versions of a key, not by the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.versions import is_delete

SCD_ORDER = ("updated_at", "_ingest_ts", "cdc_extracted_at")
ORDINAL_BITS = 20
PACKED_KEYS = 2 ** (63 - ORDINAL_BITS)  # business keys from 0 below this are packed


def _surrogate(key: Column, ordinal: Column) -> Column:
    """A key for the ``ordinal``-th state of a business key, the same in every rerun.

    Business keys from 0 to 2^43 with fewer than 2^20 states are packed with the
    ordinal into a number from 0 up, so they never clash. All others get a
    negative number from a 63-bit hash of both, of which ``n`` clash with a
    chance of about n^2 / 2^64.
    """
    packed = key.between(0, PACKED_KEYS - 1) & (ordinal < 2 ** ORDINAL_BITS)
    hashed = F.xxhash64(key, ordinal).bitwiseOR(F.lit(-2 ** 63))
    return F.when(packed, F.shiftleft(key, ORDINAL_BITS) + ordinal).otherwise(hashed)


def scd2(log: DataFrame, key: str, tracked: Sequence[str], surrogate: str) -> DataFrame:
    """One row per distinct tracked state of each key, with validity range.

    A version starts a row when no row is open or its tracked values differ
    from the open row's (NULLs equal); a delete version closes the open row.
    ``effective_to_ts`` is the next start's or closing delete's time, NULL
    while open; ``is_current`` is 'Y' for the open row.
    """
    df = log.filter(F.col(key).isNotNull() & F.col("updated_at").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in SCD_ORDER] + [F.col("cdc_run_id").asc_nulls_first()]
    w = Window.partitionBy(key).orderBy(*order)
    values = F.struct(*[F.col(c) for c in tracked])
    flagged = (df.select(key, *tracked, *SCD_ORDER, "cdc_run_id", is_delete().alias("__del"),
                         values.alias("__vals"))
               .withColumn("__prev_del", F.lag("__del").over(w))
               .withColumn("__prev_vals", F.lag("__vals").over(w)))
    starts = ~F.col("__del") & (F.col("__prev_del").isNull() | F.col("__prev_del")
                                | ~F.col("__prev_vals").eqNullSafe(F.col("__vals")))
    closes = F.col("__del") & (F.col("__prev_del") == F.lit(False))
    events = flagged.filter(starts | closes).withColumn("__start", ~F.col("__del"))
    w2 = Window.partitionBy(key).orderBy(*order)
    ranged = (events.withColumn("effective_to_ts", F.lead("updated_at").over(w2))
              .filter(F.col("__start"))
              .withColumn("__ordinal", F.row_number().over(w2)))
    return ranged.select(
        _surrogate(F.col(key), F.col("__ordinal")).alias(surrogate), key, *tracked,
        F.col("updated_at").alias("effective_from_ts"), "effective_to_ts",
        F.when(F.col("effective_to_ts").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("is_current"))


def key_as_of(facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str, at: str,
              surrogate: str) -> DataFrame:
    """Attach the dimension's surrogate key valid at time ``at``:
    ``effective_from_ts <= at < effective_to_ts`` (open end unbounded).

    An equi-join on the business key with a range condition; validity ranges
    of one key never overlap, so at most one dimension row matches.
    """
    dim = dimension.select(F.col(dim_key).alias("__dk"), F.col(surrogate).alias("__sk"),
                           "effective_from_ts", "effective_to_ts")
    cond = ((facts[fact_key] == dim["__dk"]) & (dim["effective_from_ts"] <= facts[at])
            & (dim["effective_to_ts"].isNull() | (facts[at] < dim["effective_to_ts"])))
    joined = facts.join(dim, cond, "left")
    return joined.drop("__dk", "effective_from_ts", "effective_to_ts").withColumnRenamed("__sk", surrogate)
