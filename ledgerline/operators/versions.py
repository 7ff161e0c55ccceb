"""Resolving change logs into current state.

A change log holds one row per captured version of a source row. The latest
version of a key is the row with the greatest ``updated_at``, then
``_ingest_ts``, then ``cdc_extracted_at``, then ``cdc_run_id`` (NULL lowest in
each). A version is a delete when ``cdc_op`` is ``'SD'`` or ``is_deleted`` is
true; a key whose latest version is a delete is hidden from readers but kept as
a tombstone in stored state.

Design for scale: the winner per key is found with ``max(struct(...))``, an
aggregate that Spark combines map-side before the shuffle, so a key holding a
large share of all rows (a guest account, NULL keys) is reduced inside each
input task instead of landing whole in one reducer. Spark compares structs
field by field with NULL lowest, which is exactly the version order; the
remaining payload fields only break exact ties, deterministically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Version order of change-log rows, most significant first.
VERSION_ORDER = ("updated_at", "_ingest_ts", "cdc_extracted_at", "cdc_run_id")
# Delete markers compared right after the version order, so a tie between a
# delete and an upsert resolves the same way in every job.
DELETE_MARKERS = ("cdc_op", "is_deleted")

_ORDER_PREFIX = "__ord_"
_WINNER = "__winner"
VERSIONS = "__versions"  # how many rows a key has


def is_delete(df: DataFrame | None = None) -> Column:
    """True for a soft delete: ``cdc_op = 'SD'`` or ``is_deleted`` true."""
    return (F.col("cdc_op") == F.lit("SD")) | F.coalesce(F.col("is_deleted"), F.lit(False))


def _null_safe_join_cond(left: str, right: str, keys: Sequence[str]) -> Column:
    """Key equality between two aliased sides, NULL equal to NULL."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def _ranking_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    payload: Sequence[str]) -> Column:
    """struct(order..., payload...) with order fields renamed to avoid clashes."""
    fields = [F.col(c).alias(f"{_ORDER_PREFIX}{i}") for i, c in enumerate(order)]
    fields += [F.col(c) for c in payload if c not in keys]
    return F.struct(*fields)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER,
                   columns: Sequence[str] | None = None, drop_null_keys: bool = True,
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the greatest version by ``order`` (NULL lowest).

    ``columns`` limits the carried payload (the scan then reads only those
    columns plus keys and order columns); by default every column is kept.
    With ``drop_null_keys`` false, rows whose key is NULL form one group, as
    in SQL ``PARTITION BY``. ``count_as`` names a column for the rows of each key.
    """
    order = list(order)
    if columns is None:
        payload = [c for c in df.columns if c not in keys]
    else:
        payload = [c for c in columns if c not in keys]
    tiebreak = [c for c in payload if c not in order]
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.filter(cond)
    aggs = [F.max(_ranking_struct(df, keys, order, tiebreak)).alias(_WINNER)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    winners = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    out += [F.col(f"{_WINNER}.{_ORDER_PREFIX}{order.index(c)}").alias(c) if c in order
            else F.col(f"{_WINNER}.{c}") for c in payload]
    if count_as:
        out.append(F.col(count_as))
    return winners.select(*out)


def live_rows(log: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
              drop_null_keys: bool = True) -> DataFrame:
    """The live table of a change log: latest version per key, deletes hidden.

    ``columns`` are the source columns to return (keys are always returned);
    by default all source columns. Ordering and delete columns are read but
    not returned unless requested.
    """
    from ledgerline.sources.tables import source_columns

    wanted = list(columns) if columns is not None else source_columns(log)
    wanted = [c for c in wanted if c not in keys]
    helper = [c for c in (*VERSION_ORDER, *DELETE_MARKERS) if c not in wanted]
    latest = latest_per_key(log, keys, VERSION_ORDER, [*helper, *wanted], drop_null_keys)
    return latest.filter(~is_delete()).select(*keys, *wanted)


def current_state(log: DataFrame, keys: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """Latest version per key with delete tombstones kept (stored state)."""
    return latest_per_key(log, keys, VERSION_ORDER, None, drop_null_keys)


def live_keys(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys whose latest version is not a delete (NULL keys excluded)."""
    return live_rows(log, keys, columns=[])


@dataclass
class VersionSplit:
    """Latest versions and the versions they supersede, whose plan is built once asked for.

    ``counted`` is ``latest`` with the number of rows of each key in column ``VERSIONS``: the step to
    keep when both sides are read."""

    latest: DataFrame
    counted: DataFrame
    find_superseded: Callable[[DataFrame], DataFrame]

    @cached_property
    def superseded(self) -> DataFrame:
        return self.find_superseded(self.counted)


def split_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER,
                   drop_null_keys: bool = True) -> VersionSplit:
    """Split rows into the latest version per key and everything it supersedes.

    Every input row lands in exactly one side: ``latest`` has one row per key;
    ``superseded`` has older versions and repeated copies of the winner.
    Skew-safe: the winner is found by a map-side-combined aggregate, older
    versions by a join to one row per key, and copies of the winner by a
    count per key, so no single task ever holds a whole hot key's rows.
    """
    cols = df.columns
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.filter(cond)
    counted = latest_per_key(df, keys, order, cols, drop_null_keys=False, count_as=VERSIONS).select(*cols, VERSIONS)
    return VersionSplit(counted.select(*cols), counted, lambda winners: _superseded(df, winners, keys))


def _superseded(df: DataFrame, counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` other than one copy of each key's latest version in ``counted``.

    Only keys with several rows are joined. Rows are compared after the join, and copies
    counted without a filter, so that both branches read the same shuffled rows."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    latest = counted.filter(F.col(VERSIONS) > 1).select(*cols)
    winners = latest.select(*keys, F.struct(*rest).alias(_WINNER))
    joined = df.alias("r").join(winners.alias("w"), _null_safe_join_cond("r", "w", keys))
    same = F.struct(*[F.col(f"r.{c}") for c in rest]).eqNullSafe(F.col(f"w.{_WINNER}"))
    older = joined.filter(~same).select(*[F.col(f"r.{c}") for c in cols])
    copies = (joined.groupBy(*[F.col(f"r.{k}").alias(k) for k in keys])
              .agg(F.count_if(same).alias("__n"))
              .filter(F.col("__n") > 1))
    repeated = (latest.alias("l")
                .join(copies.alias("c"), _null_safe_join_cond("l", "c", keys))
                .select(*[F.col(f"l.{c}") for c in cols], F.col("c.__n"))
                .withColumn("__copy", F.explode(F.sequence(F.lit(2), F.col("__n"))))
                .select(*cols))
    return older.unionByName(repeated)
