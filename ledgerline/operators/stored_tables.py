"""Stored tables that change as a whole or not at all, and changes of some of their rows or columns.

A version of a table is a folder of its own. A small list of versions names the
folder that readers see; a new one joins the list only once its folder is
complete. So a table can be replaced from its own rows, readers never see half
of a change, and a job that stops before the end leaves the old table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import path_join

OLD, NEW = "old", "new"


def read_if_there(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet files under ``path``; None when there are none yet."""
    try:
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class StoredTable:
    """A table in version folders under ``path``. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._versions = path_join(path, "versions")

    def version(self) -> tuple[int, str] | None:
        """Number and folder of the current version; None before the first."""
        listed = read_if_there(self.spark.read.schema("number long, folder string"), self._versions)
        if listed is None:
            return None
        newest = listed.agg(F.max(F.struct("number", "folder"))).first()[0]
        return tuple(newest) if newest else None

    def read(self) -> DataFrame:
        """The current version."""
        return self.spark.read.parquet(path_join(self.path, self.version()[1]))

    def exists(self) -> bool:
        return self.version() is not None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may be read from this table, its new content; returns the stored rows."""
        now = self.version()
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(path_join(self.path, folder))
        # a single file that appears at once
        self.spark.createDataFrame([((now[0] if now else 0) + 1, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(self._versions)
        return self.read()


def update_where(rows: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """``rows`` with new ``values`` where the condition is true. All values are taken from the old row, so two
    columns can trade places."""
    return rows.withColumns({name: F.when(condition, value).otherwise(F.col(name)) for name, value in values.items()})


def merge_columns(stored: DataFrame, changes: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """``stored`` with the listed columns changed where ``changes`` has its key, and new keys added.

    ``values`` are expressions over ``old.column`` and ``new.column``; other columns keep what they had, NULL in added
    rows. ``changes`` must hold a key once; NULL keys match nothing and are added as they are."""
    marked = changes.withColumn("__changed", F.lit(True)).alias(NEW)
    joined = stored.alias(OLD).join(marked, [F.col(f"{OLD}.{k}") == F.col(f"{NEW}.{k}") for k in keys], "full_outer")
    changed = F.col(f"{NEW}.__changed")
    out = [F.coalesce(f"{OLD}.{k}", f"{NEW}.{k}").alias(k) for k in keys]
    out += [F.when(changed, values[c]).otherwise(F.col(f"{OLD}.{c}")).alias(c) if c in values else F.col(f"{OLD}.{c}")
            for c in stored.columns if c not in keys]
    return joined.select(*out).select(*stored.columns)


def replace_where(stored: DataFrame, fresh: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """``stored`` with every key that meets ``condition`` in either table taken from ``fresh``, or gone if not there.

    Keys that moved into or out of the condition's range are therefore neither lost nor doubled."""
    touched = stored.filter(condition).select(*keys).union(fresh.filter(condition).select(*keys)).distinct()
    return stored.join(touched, list(keys), "left_anti").select(*stored.columns).unionByName(fresh.join(touched, list(keys), "left_semi"))
