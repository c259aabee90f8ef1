"""Gap-free row numbering without a single-partition window.

Rows are range-partitioned and sorted over many tasks and written once with their task and
their place in it. The tasks' row counts, one small row each, give the number that each task starts with.

* :func:`number_rows_by_key` numbers every row 1..N in ascending order of a key.
* :func:`number_sorted_files` does so for a table whose files are sorted already, and moves no rows.
* :func:`number_distinct_sorted` numbers distinct values 1..k in ascending order (strings in code-point order).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import materialize

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def sorted_over_tasks(rows: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """The rows as a written table, with the task (``_part``) that sorted them and their place in it (``_pos``).

    Equal rows are dealt over tasks too, by where they were read, so one value on half of the rows doesn't fill a task.
    Writing the table fixes the sampled bounds between tasks.
    """
    partitions = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("_read", F.monotonically_increasing_id()).repartitionByRange(partitions, *order, F.col("_read"))
    tagged = spread.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    return materialize(
        tagged.select(*rows.columns, F.shiftright("_at", _POS_BITS).cast("int").alias("_part"), F.col("_at").bitwiseAND(F.lit(_POS_MASK)).alias("_pos"))
    )


def _numbered(tagged: DataFrame, id_col: str, first: int) -> DataFrame:
    counts = sorted(tuple(r) for r in tagged.groupBy("_part").count().collect())  # a row for each task
    starts = accumulate((n for _, n in counts), initial=first)
    offsets = tagged.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "_part int, _start long")
    columns = [c for c in tagged.columns if c not in ("_part", "_pos")]
    return tagged.join(F.broadcast(offsets), "_part").select((F.col("_start") + F.col("_pos")).alias(id_col), *columns)


def number_rows_by_key(df: DataFrame, key: str, id_col: str, first: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering all rows from ``first`` in ascending ``key`` order.

    Rows that share a key go by their other columns; rows without a key come last. Copies get
    consecutive ids. Ids don't depend on how the input is partitioned, and keys may have gaps of any size.
    """
    order = [F.col(c).asc_nulls_last() for c in [key, *[c for c in df.columns if c != key]]]
    return _numbered(sorted_over_tasks(df, order, partitions), id_col, first)


def number_sorted_files(table: DataFrame, key: str, id_col: str, first: int = 1) -> DataFrame:
    """Add ``id_col`` numbering the rows of a written Parquet table from ``first`` in ascending ``key`` order, null last.

    :param table: reads files whose rows are in that order, and whose ranges of keys don't overlap.
    """
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    files = placed.groupBy("_file").agg(F.min(key).alias("_low"), F.count(F.lit(1)).alias("_rows")).orderBy(F.col("_low").asc_nulls_last()).collect()
    starts = accumulate((f["_rows"] for f in files), initial=first)
    offsets = table.sparkSession.createDataFrame([(f["_file"], s) for f, s in zip(files, starts)], "_file string, _start long")
    return placed.join(F.broadcast(offsets), "_file").select((F.col("_start") + F.col("_pos")).alias(id_col), *table.columns)


def number_distinct_sorted(keys: DataFrame, key: str, id_col: str, num_partitions: int | None = None, first: int = 1) -> DataFrame:
    """Number the distinct non-null values of ``keys[key]`` from ``first`` in ascending order; returns ``(id_col, key)``."""
    values = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return _numbered(sorted_over_tasks(values, [F.col(key).asc()], num_partitions), id_col, first)
