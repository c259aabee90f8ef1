"""Intermediate tables in the shared checkpoint folder, removed when no longer needed."""

from __future__ import annotations

import atexit
import contextlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.files import delete
from ledgerlens.session import scratch_path


class Scratch:
    """Tables written by one run of a job.

    :meth:`save` writes a table and reads it back, which cuts its lineage: a lost
    executor costs the tasks it ran, not the job. :meth:`release` deletes the named
    tables once nothing reads them. What is left, the tables that the job's lazy
    result still reads, goes when the Python process ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)
        self._kept = False

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and return it read back."""
        if not self._kept:
            self._kept = True
            atexit.register(self._clear)
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, *names: str) -> None:
        """Delete tables that :meth:`save` wrote in this run."""
        for name in names:
            delete(self.spark, f"{self.root}/{name}")

    def _clear(self) -> None:
        with contextlib.suppress(Exception):  # the session may have ended first
            delete(self.spark, self.root)
