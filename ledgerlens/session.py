"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs durable scratch space and none is configured."""


def builder(master: str | None = None, app_name: str = "ledgerlens") -> SparkSession.Builder:
    """A session builder preloaded with :data:`RECOMMENDED_CONF`."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory if
    one was set programmatically). Only a local-mode session, where one
    machine runs every task, falls back to a temporary folder; on a cluster a
    machine-local folder would not survive the loss of an executor, so the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        # One machine runs every task, so a local folder is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise CheckpointDirMissing(
        "set spark.checkpoint.dir to a folder shared by all executors "
        "(for example an HDFS or object-store path)"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def concurrently(*builders: Callable[[], Any], max_threads: int = 8) -> list[Any]:
    """Run independent builders from separate driver threads and return their
    results in order.

    Builders that start Spark jobs (materialising a table, fetching a small
    result) then have their jobs scheduled side by side instead of one after
    another; the first exception is re-raised.
    """
    if len(builders) <= 1:
        return [b() for b in builders]
    with ThreadPoolExecutor(max_workers=min(max_threads, len(builders))) as pool:
        futures = [pool.submit(b) for b in builders]
        return [f.result() for f in futures]
