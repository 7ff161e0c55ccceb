"""Broadcast of Python objects to executors that do not have this package."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def broadcast_object(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value``; the function returned gives it back inside a task (call it once per task)."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(sent.value)
