"""Small stored tables for tests: change logs and landed files with only the columns that matter filled in."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ledgerline.sources.tables import CHANGE_LOGS

WHEN = dt.datetime(2024, 5, 1)
ENVELOPE = {"cdc_run_id": "cdc_20240501_060000", "cdc_extracted_at": WHEN, "cdc_op": "IU", "updated_at": WHEN, "is_deleted": False,
            "_ingest_ts": WHEN, "bronze_load_date": WHEN.date()}


def write_logs(spark: SparkSession, model_dir: str, folder: str, **rows: list[dict]) -> None:
    """Write a change log for every entity; ``rows`` gives those that are not empty. Types come from ``model_dir``."""
    for entity, log in CHANGE_LOGS.items():
        schema = spark.read.parquet(f"{model_dir}/{log.table}.parquet").schema
        values = [{**ENVELOPE, **row} for row in rows.get(entity, [])]
        unknown = {c for row in values for c in row} - set(schema.names)
        assert not unknown, unknown
        for row in values:
            for field in schema:
                if isinstance(field.dataType, T.DecimalType) and row.get(field.name) is not None:
                    row[field.name] = Decimal(str(row[field.name]))
        spark.createDataFrame([[row.get(c) for c in schema.names] for row in values], schema).write.parquet(f"{folder}/{log.table}.parquet")


def write_landing(spark: SparkSession, folder: str, files: dict[str, list]) -> None:
    """Write landed files: text lines, or objects for JSON files. Later files arrive a day later each."""
    rows = [(name, n, line if isinstance(line, str) else json.dumps(line), WHEN + dt.timedelta(days=day))
            for day, (name, lines) in enumerate(files.items()) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "source_file string, line_no int, line string, arrived_at timestamp").write.parquet(f"{folder}/landing_line.parquet")
