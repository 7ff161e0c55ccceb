"""Session helpers: recommended Spark settings and shared work folders.

Jobs that persist intermediate state (streaming checkpoints, change logs,
iterative graph walks) need a folder that every executor can reach. The
library takes it from the session's ``spark.checkpoint.dir`` (or the
SparkContext checkpoint folder) and only falls back to a folder under the
warehouse directory when neither is set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured shuffle sizes (a join side becomes a broadcast only once its real
# size is known to be small), coalesces small partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Recording the Python line of every column expression takes a third of the time in which large plans are built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` or the SparkContext checkpoint folder;
    when both are unset, a folder under ``spark.sql.warehouse.dir`` is used and
    registered as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = _join(warehouse, "_ledgerline_checkpoints")
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_join(root, "rdd"))
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the checkpoint root."""
    return _join(checkpoint_root(spark), "ledgerline", job, uuid.uuid4().hex)


def path_join(base: str, *parts: str) -> str:
    """Join path segments with '/', for local paths and object-store URIs alike."""
    return _join(base, *parts)
