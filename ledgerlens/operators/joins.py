"""Materialising intermediate tables, and broadcasting derived tables only when proven small."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

# Largest row count a derived lookup table may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a Parquet table in a fresh folder under the shared
    checkpoint folder, and read it back, cutting its lineage.

    Used for derived tables that several later stages read (per-group
    statistics, offsets, the numbered ledger), so they are neither recomputed
    nor re-sampled, their exact size is cheap to check, and the planner sees
    their real size. A written table survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fetch_bounded(df: DataFrame, max_rows: int) -> list | None:
    """The rows of ``df`` if there are at most ``max_rows``, else None.

    Partitions are streamed to the driver one at a time and reading stops at
    row ``max_rows + 1``, so a table over the bound costs the driver no more
    than the bound.
    """
    rows = list(islice(df.toLocalIterator(prefetchPartitions=True), max_rows + 1))
    return rows if len(rows) <= max_rows else None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Compute a derived table once and decide its join strategy from its size.

    At most ``max_rows + 1`` rows are fetched (:func:`fetch_bounded`). Within the bound the
    rows become a local table with a broadcast hint: a broadcast ships the
    same rows through the driver to every task anyway. Beyond it the table is
    written to the shared folder and returned unhinted, so joins shuffle (and
    AQE may still choose from measured sizes).

    Returns the table and its row count (``max_rows + 1`` meaning "more").
    """
    rows = fetch_bounded(df, max_rows)
    if rows is not None:
        local = df.sparkSession.createDataFrame(rows, df.schema)
        return F.broadcast(local), len(rows)
    return materialize(df), max_rows + 1


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys with more rows than a shuffle partition holds on average, and how many partitions they would fill.

    There are fewer of them than shuffle partitions, so the result, ``key`` and ``copies``, is a
    local table to broadcast. Counts are exact.

    :param df: a table that is cheap to scan (a written one).
    """
    spark = df.sparkSession
    share = max(1.0, df.count() / int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    frequent = counts.where(F.col("_n") > share).select(key, F.ceil(F.col("_n") / share).cast("int").alias("copies"))
    return F.broadcast(spark.createDataFrame(frequent.collect(), frequent.schema))


def spread_left_join(big: DataFrame, lookup: DataFrame, key: str, frequent: DataFrame, spread_by: str) -> DataFrame:
    """Left join a large table to a lookup table, rows of frequent keys dealt over several tasks.

    The lookup row of a frequent key is repeated, and each row with that key meets one of the
    copies. Rows with a null key match nothing and are dealt over all partitions.

    :param lookup: has ``key``, unique, and the columns to add.
    :param frequent: of :func:`frequent_keys`.
    :param spread_by: a column of ``big`` with many values, whose hash deals the rows.
    """
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.coalesce("copies", F.lit(1))
    targets = F.when(F.col(key).isNull(), partitions).otherwise(copies)
    dealt = big.join(frequent, key, "left").withColumn("_copy", F.pmod(F.hash(spread_by), targets)).drop("copies")
    repeated = lookup.join(frequent, key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return dealt.join(repeated.drop("copies"), [key, "_copy"], "left").drop("_copy")
