"""Timestamp-based change capture into append-only change logs, and merging
captured changes into stored current state.

Storage layout under a capture store folder (any shared file system URI)::

    changes/<table>/cdc_run_id=<run>/   captured rows of one run (Parquet)
    watermarks/                          append-only mark events
    audit/                               append-only job audit events

Safety: a run writes its own ``cdc_run_id`` partition (a rerun replaces it, it
never appends a second copy), the new mark is observed on the very rows that the
write commits, and a run always starts from the mark recorded by an earlier run, so a crash between the write and the mark update - or a
retry - never duplicates or skips rows. Audit and mark updates are appended
as data rows, never spliced into SQL text.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.operators.versions import VERSION_ORDER, is_delete, latest_per_key
from ledgerline.session import path_join
from ledgerline.sources.tables import source_columns

DEFAULT_MARK = _dt.datetime(1900, 1, 1)

WATERMARK_SCHEMA = "source_table string, cdc_run_id string, last_watermark_ts timestamp, recorded_at timestamp"
AUDIT_SCHEMA = ("cdc_run_id string, pipeline_step string, status string, event_ts timestamp, "
                "records_read bigint, records_written bigint, message string")


def extract_changes(source: DataFrame, mark: _dt.datetime, ts_col: str = "updated_at") -> DataFrame:
    """Rows changed strictly after ``mark``; a NULL timestamp never qualifies.

    The mark is a literal of the column's type, so the filter reaches the
    Parquet scan as a pushed predicate.
    """
    return source.filter(F.col(ts_col) > F.lit(mark).cast("timestamp"))


def change_op() -> Column:
    """'SD' for a soft delete (is_deleted true), else 'IU' (NULL included)."""
    return F.when(F.col("is_deleted") == F.lit(True), F.lit("SD")).otherwise(F.lit("IU"))


def tag_changes(changes: DataFrame, run_id: str, extracted_at: _dt.datetime) -> DataFrame:
    """Prefix captured rows with run id, extraction time and operation."""
    return changes.select(F.lit(run_id).alias("cdc_run_id"),
                          F.lit(extracted_at).cast("timestamp").alias("cdc_extracted_at"),
                          change_op().alias("cdc_op"), *changes.columns)


@dataclass(frozen=True)
class CaptureStore:
    """Folders of one capture store."""

    root: str

    def changes(self, table: str) -> str:
        return path_join(self.root, "changes", table)

    def run_partition(self, table: str, run_id: str) -> str:
        return path_join(self.changes(table), f"cdc_run_id={run_id}")

    @property
    def watermarks(self) -> str:
        return path_join(self.root, "watermarks")

    @property
    def audit(self) -> str:
        return path_join(self.root, "audit")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty if nothing is stored there; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def register_watermarks(spark: SparkSession, store: CaptureStore, tables: Sequence[str],
                        initial: _dt.datetime = DEFAULT_MARK, now: _dt.datetime | None = None) -> None:
    """Give tables without a mark a starting mark; existing marks are kept."""
    existing = read_or_empty(spark, store.watermarks, WATERMARK_SCHEMA).select("source_table").distinct()
    new = spark.createDataFrame([(t,) for t in tables], "source_table string")
    missing = new.join(existing, "source_table", "left_anti").select(
        "source_table", F.lit(None).cast("string").alias("cdc_run_id"),
        F.lit(initial).cast("timestamp").alias("last_watermark_ts"),
        F.lit(now or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp").alias("recorded_at"))
    missing.write.mode("append").parquet(store.watermarks)


def watermarks_before(spark: SparkSession, store: CaptureStore, tables: Sequence[str], run_id: str) -> dict[str, _dt.datetime]:
    """The mark a run starts from, for each table: the latest mark recorded before
    ``run_id`` (registrations count as earliest); 1900-01-01 when there is none."""
    marks = read_or_empty(spark, store.watermarks, WATERMARK_SCHEMA).filter(
        F.col("source_table").isin(*tables) & (F.col("cdc_run_id").isNull() | (F.col("cdc_run_id") < F.lit(run_id))))
    latest = marks.groupBy("source_table").agg(F.max(F.struct("cdc_run_id", "recorded_at", "last_watermark_ts")).alias("m"))
    found = {r["source_table"]: r["m"]["last_watermark_ts"] for r in latest.collect()}
    return {table: found.get(table) or DEFAULT_MARK for table in tables}


def _audit(spark: SparkSession, store: CaptureStore, run_id: str, step: str, status: str,
           read: int | None = None, written: int | None = None, message: str | None = None) -> None:
    row = [(run_id, step, status, _dt.datetime.now(_dt.timezone.utc), read, written, message)]
    spark.createDataFrame(row, AUDIT_SCHEMA).write.mode("append").parquet(store.audit)


@dataclass
class CaptureResult:
    """Outcome of one table's capture."""

    table: str
    run_id: str
    mark: _dt.datetime
    new_mark: _dt.datetime
    records_read: int
    records_written: int
    rows: DataFrame


def capture_table(spark: SparkSession, source: DataFrame, table: str, store: CaptureStore,
                  run_id: str, extracted_at: _dt.datetime, ts_col: str = "updated_at",
                  mark: _dt.datetime | None = None) -> CaptureResult:
    """Capture one source table's changes for run ``run_id``, from ``mark`` (by default the table's recorded one).

    Audits STARTED, writes the run's partition of the change log (replacing
    any earlier attempt of the same run), observes the count and the new mark
    during that write, records the mark, and audits SUCCESS - or audits
    FAILED with the error and re-raises it.
    """
    step = f"extract_{table}"
    _audit(spark, store, run_id, step, "STARTED")
    try:
        mark = mark or watermarks_before(spark, store, [table], run_id)[table]
        tagged = tag_changes(extract_changes(source, mark, ts_col), run_id, extracted_at)
        partition = store.run_partition(table, run_id)
        seen = Observation()
        rows = tagged.drop("cdc_run_id").observe(seen, F.count(F.lit(1)).alias("n"), F.max(ts_col).alias("newest"))
        rows.write.mode("overwrite").parquet(partition)
        written, new_mark = seen.get["n"], seen.get["newest"] or mark
        spark.createDataFrame([(table, run_id, new_mark, _dt.datetime.now(_dt.timezone.utc))],
                              WATERMARK_SCHEMA).write.mode("append").parquet(store.watermarks)
        _audit(spark, store, run_id, step, "SUCCESS", written, written)
    except Exception as exc:
        _audit(spark, store, run_id, step, "FAILED", message=f"{type(exc).__name__}: {exc}")
        raise
    committed = spark.read.schema(rows.schema).parquet(partition)
    return CaptureResult(table, run_id, mark, new_mark, written, written,
                         committed.select(F.lit(run_id).alias("cdc_run_id"), *committed.columns))


def capture_tables(spark: SparkSession, sources: dict[str, DataFrame], store: CaptureStore,
                   run_id: str, extracted_at: _dt.datetime) -> DataFrame:
    """One capture run over several tables under one run id, stopping at (and
    re-raising) the first failure. Returns one audit row per captured table."""
    marks = watermarks_before(spark, store, list(sources), run_id)
    for table, source in sources.items():
        capture_table(spark, source, table, store, run_id, extracted_at, mark=marks[table])
    return run_audit(spark, store, run_id)


def run_audit(spark: SparkSession, store: CaptureStore, run_id: str) -> DataFrame:
    """Latest audit state per table of one run, with the mark it recorded."""
    audit = read_or_empty(spark, store.audit, AUDIT_SCHEMA).filter(F.col("cdc_run_id") == run_id)
    latest = audit.groupBy("cdc_run_id", "pipeline_step").agg(
        F.max(F.struct("event_ts", "status", "records_read", "records_written")).alias("e"))
    marks = (read_or_empty(spark, store.watermarks, WATERMARK_SCHEMA)
             .filter(F.col("cdc_run_id") == run_id)
             .groupBy("source_table").agg(F.max(F.struct("recorded_at", "last_watermark_ts")).alias("w")))
    out = latest.select(
        F.regexp_replace("pipeline_step", "^extract_", "").alias("source_table"), "cdc_run_id",
        F.col("pipeline_step").alias("audit_step"), F.col("e.status").alias("status"),
        F.col("e.records_read").alias("records_read"), F.col("e.records_written").alias("records_written"))
    return out.join(marks.select("source_table", F.col("w.last_watermark_ts").alias("new_watermark_ts")),
                    "source_table", "left")


def read_change_log(spark: SparkSession, store: CaptureStore, table: str) -> DataFrame:
    """The whole change log of a table (partition column ``cdc_run_id`` restored)."""
    df = spark.read.parquet(store.changes(table))
    return df.select("cdc_run_id", *[c for c in df.columns if c != "cdc_run_id"])


def change_history(log: DataFrame, run_id: str | None, key: str) -> DataFrame:
    """One run's captured rows (or the whole log) ordered by key, updated_at,
    extraction time, NULLs first."""
    rows = log if run_id is None else log.filter(F.col("cdc_run_id") == F.lit(run_id))
    return rows.orderBy(F.col(key).asc_nulls_first(), F.col("updated_at").asc_nulls_first(),
                        F.col("cdc_extracted_at").asc_nulls_first())


class DuplicateKeyBatch(ValueError):
    """A change batch holds two different rows for one key after reduction."""


def reduce_batch(batch: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Latest version per key of a change batch; raises ``DuplicateKeyBatch``
    when two different source rows tie for a key's latest version."""
    latest = latest_per_key(batch, keys, order)
    ordered = F.struct(*[F.col(c) for c in order])
    tops = latest.select(*keys, ordered.alias("__top"))
    cand = batch.select(*keys, ordered.alias("__ord"), F.struct(*source_columns(batch)).alias("__row")).alias("b")
    ties = (cand.join(tops.alias("t"), [F.col(f"b.{k}") == F.col(f"t.{k}") for k in keys])
            .filter(F.col("b.__ord").eqNullSafe(F.col("t.__top")))
            .groupBy(*[F.col(f"b.{k}") for k in keys])
            .agg(F.count_distinct(F.col("b.__row")).alias("n"))
            .filter(F.col("n") > 1))
    if ties.limit(1).count() > 0:
        raise DuplicateKeyBatch("change batch holds different rows for one key")
    return latest


def merge_changes(state: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Merge reduced changes into stored state (one row per key, tombstones kept).

    A key in both takes the batch version when it ranks at least as high as
    the stored one (NULL lowest); keys only in the batch are inserted. The
    result keeps tombstones; ``live_view`` hides them.
    """
    cols = state.columns
    s = state.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("s"),
                     F.struct(*[F.col(c) for c in order]).alias("s_ord"))
    b = batch.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("b"),
                     F.struct(*[F.col(c) for c in order]).alias("b_ord"))
    joined = s.join(b, list(keys), "full_outer")
    take_b = F.col("b").isNotNull() & (F.col("s").isNull() | (F.col("b_ord") >= F.col("s_ord")))
    winner = F.when(take_b, F.col("b")).otherwise(F.col("s"))
    return joined.select(winner.alias("w")).select("w.*")


def live_view(state: DataFrame) -> DataFrame:
    """Readers' view of stored state: tombstones hidden."""
    return state.filter(~is_delete())


def replay(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored current state from a whole change log (tombstones kept)."""
    return latest_per_key(log.filter(F.col(keys[0]).isNotNull()), keys, VERSION_ORDER)
