"""Data-quality rules, quarantine and rule metrics.

A rule is a named Column predicate that is true when a row *fails*. A NULL
predicate passes (a comparison with NULL never quarantines); completeness
rules test ``isNull`` explicitly, so NULL fails them.

All of a table's row rules are evaluated in one projection, and all of its
metrics in one aggregate, so a rule set costs one scan of its input however
many rules it holds.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_RULES = "dq_failed_rules"
MISSING_COLUMNS = "dq_missing_columns"
FAIL_FLAG = "dq_flag"


@dataclass(frozen=True)
class Rule:
    """A named check. ``fails`` is true for a failing row; NULL passes."""

    name: str
    category: str
    fails: Column
    severity: str = "HIGH"
    required: tuple[str, ...] = field(default=())


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def completeness(name: str, columns: Sequence[str], severity: str = "HIGH") -> Rule:
    """Fails when any of ``columns`` is NULL (a blank string passes)."""
    return Rule(name, "COMPLETENESS", _any([F.col(c).isNull() for c in columns]),
                severity, tuple(columns))


def below_zero(name: str, columns: Sequence[str], severity: str = "HIGH") -> Rule:
    """Fails when any amount is below 0."""
    return Rule(name, "RANGE", _any([F.col(c) < 0 for c in columns]), severity)


def not_positive(name: str, column: str, severity: str = "HIGH") -> Rule:
    """Fails when the value is 0 or less."""
    return Rule(name, "RANGE", F.col(column) <= 0, severity)


def outside(name: str, column: str, low, high, severity: str = "HIGH") -> Rule:
    """Fails when the value lies outside ``low..high`` inclusive."""
    return Rule(name, "RANGE", ~F.col(column).between(low, high), severity)


def missing_columns(columns: Sequence[str]) -> Column:
    """Names of the NULL columns among ``columns``, in argument order, joined by ', '."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.concat_ws(", ", F.array_compact(names))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise when a required column is absent from the schema (never skip it)."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"required columns missing from schema: {', '.join(absent)}")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the failing rule names, the missing required columns and a 0/1 flag."""
    required = [c for r in rules for c in r.required]
    require_columns(df, required)
    failing = F.array_distinct(F.array_compact(F.array(
        *[F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.name)) for r in rules])))
    # computed from the rules, not from their names, which readers of the valid rows don't need
    fails = _any([F.coalesce(r.fails, F.lit(False)) for r in rules]) if rules else F.lit(False)
    seen: list[str] = []
    for c in required:
        if c not in seen:
            seen.append(c)
    missing = missing_columns(seen) if seen else F.lit("")
    return (df.withColumn(FAILED_RULES, failing)
              .withColumn(MISSING_COLUMNS, F.nullif(missing, F.lit("")))
              .withColumn(FAIL_FLAG, fails.cast("int")))


def rule_violations(df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]) -> DataFrame:
    """One row of ``columns``, ``rule_category`` and ``rule_name`` for each rule that a row of ``df`` breaks."""
    broken = F.array(*[F.when(F.coalesce(r.fails, F.lit(False)), F.struct(F.lit(r.category).alias("rule_category"), F.lit(r.name).alias("rule_name")))
                       for r in rules])
    return df.select(*columns, F.inline(F.array_compact(broken)))


def quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the rule columns, rejected rows with them)."""
    valid = flagged.filter(F.col(FAIL_FLAG) == 0).drop(FAILED_RULES, MISSING_COLUMNS, FAIL_FLAG)
    rejected = flagged.filter(F.col(FAIL_FLAG) == 1)
    return valid, rejected


METRIC_COLUMNS = (
    "dq_run_id", "table_name", "rule_name", "rule_category", "total_records_checked",
    "failed_records_count", "passed_records_count", "failure_percentage", "severity", "status",
)


def rule_metrics(df: DataFrame, rules: Sequence[Rule], table_name: str, dq_run_id: str,
                 run_ts: _dt.datetime | None = None, passed: DataFrame | None = None) -> DataFrame:
    """One metrics row per rule, from a single aggregate over ``df``.

    Rules sharing a name are combined (a row fails the rule if it fails any
    part). On empty input counts are 0, the percentage 0.0 and status PASSED.
    ``passed``, one row with one number, counts checked rows that are not in
    ``df`` because they are known to pass every rule.
    """
    if not rules:
        schema = ("dq_run_id string, table_name string, rule_name string, rule_category string, "
                  "total_records_checked bigint, failed_records_count bigint, passed_records_count bigint, "
                  "failure_percentage double, severity string, status string")
        empty = df.sparkSession.createDataFrame([], schema)
        return empty if run_ts is None else empty.withColumn("run_timestamp", F.lit(run_ts).cast("timestamp"))
    by_name: dict[str, list[Rule]] = {}
    for r in rules:
        by_name.setdefault(r.name, []).append(r)
    aggs = [F.count(F.lit(1)).alias("__checked")]
    for i, (name, group) in enumerate(by_name.items()):
        cond = _any([F.coalesce(r.fails, F.lit(False)) for r in group])
        aggs.append(F.count_if(cond).alias(f"__f{i}"))
    totals = df.agg(*aggs)
    if passed is not None:
        totals = (totals.crossJoin(passed.toDF("__passed"))
                  .withColumn("__checked", F.col("__checked") + F.coalesce("__passed", F.lit(0))))
    rows = []
    for i, (name, group) in enumerate(by_name.items()):
        rows.append(F.struct(F.lit(name).alias("rule_name"),
                             F.lit(group[0].category).alias("rule_category"),
                             F.lit(group[0].severity).alias("severity"),
                             F.col(f"__f{i}").alias("failed")))
    exploded = totals.select(F.col("__checked"), F.inline(F.array(*rows)))
    checked = F.col("__checked")
    failed = F.col("failed")
    out = exploded.select(
        F.lit(dq_run_id).alias("dq_run_id"),
        F.lit(table_name).alias("table_name"),
        "rule_name", "rule_category",
        checked.cast("bigint").alias("total_records_checked"),
        failed.cast("bigint").alias("failed_records_count"),
        (checked - failed).cast("bigint").alias("passed_records_count"),
        F.when(checked == 0, F.lit(0.0))
         .otherwise(F.round(failed * 100.0 / checked, 2)).cast("double").alias("failure_percentage"),
        "severity",
        F.when(failed > 0, F.lit("FAILED")).otherwise(F.lit("PASSED")).alias("status"),
    )
    if run_ts is not None:
        out = out.withColumn("run_timestamp", F.lit(run_ts).cast("timestamp"))
    return out


def flag_reference(child: DataFrame, parent_keys: DataFrame, child_col: str, parent_col: str,
                   flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``child_col`` is not NULL and matches a parent key.

    The parent side is reduced to distinct keys first, so a repeated parent
    key never multiplies child rows. Adaptive execution picks a broadcast when
    the measured parent side is small and a shuffle join otherwise.
    """
    marker = (parent_keys.select(F.col(parent_col).alias("__ref_key"))
              .filter(F.col("__ref_key").isNotNull()).distinct()
              .withColumn(flag, F.lit(True)))
    joined = child.join(marker, child[child_col] == marker["__ref_key"], "left")
    return joined.drop("__ref_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphans(child: DataFrame, parent_keys: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose reference is NULL or has no parent (child columns only)."""
    parents = parent_keys.select(F.col(parent_col).alias("__ref_key")).filter(F.col("__ref_key").isNotNull())
    return child.join(parents, child[child_col] == parents["__ref_key"], "left_anti")


def matched(child: DataFrame, parent_keys: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows with a parent; a semi join, so repeated parents never multiply rows."""
    parents = parent_keys.select(F.col(parent_col).alias("__ref_key"))
    return child.join(parents, child[child_col] == parents["__ref_key"], "left_semi")
