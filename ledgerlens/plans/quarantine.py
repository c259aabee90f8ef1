"""Rows that the warehouse must not take, each with its reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import materialize

#: Columns of a transaction that may not be null.
REQUIRED = ["step", "type", "amount", "name_orig", "name_dest", "is_fraud", "is_flagged_fraud"]


def _reasons(*rules: tuple[Column, str, str]) -> Column:
    return F.array_compact(F.array(*[F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"))) for broken, c, r in rules]))


def transaction_faults() -> Column:
    """The rules that a transaction breaks: an array of ``column_name`` and ``rule``, empty for a good row."""
    return _reasons(*[(F.col(c).isNull(), c, "not_null") for c in REQUIRED], (F.col("amount") < 0, "amount", "non_negative"))


def judge_complaints(complaints: DataFrame) -> DataFrame:
    """Complaints with their ``faults``: no id, or an id that an accepted row has already.

    Copies are first numbered within each piece of the table that one task reads, and only each piece's first meet,
    so a complaint that is repeated very often fills no task.
    """
    written = materialize(complaints).withColumns({"_piece": F.spark_partition_id(), "_order": F.xxhash64(*complaints.columns)})
    in_piece = written.withColumn("_nth", F.row_number().over(Window.partitionBy("complaint_id", "_piece").orderBy("_order")))
    meet = Window.partitionBy("complaint_id", F.when(F.col("_nth") > 1, F.col("_piece"))).orderBy("_order", "_piece")
    first = (F.col("_nth") == 1) & (F.row_number().over(meet) == 1)
    judged = in_piece.withColumn("_first", first)
    faults = _reasons((F.col("complaint_id").isNull(), "complaint_id", "not_null"), (F.col("complaint_id").isNotNull() & ~F.col("_first"), "complaint_id", "unique"))
    return judged.select(*complaints.columns, faults.alias("faults"))


def quarantine(transactions: DataFrame, complaints: DataFrame, folder: str, line_id: str = "transaction_id") -> DataFrame:
    """Split transactions and complaints into rows that a load accepts and rows that it would fail on.

    Each table is judged and written in one pass, to ``<folder>/transactions`` and ``<folder>/complaints``, parted by ``accepted``;
    rejected rows keep their ``faults``. Read the good ones with :func:`accepted_rows`. Each task writes its rows by ascending id.

    :param transactions: ledger rows. Repeated lines are judged like any others.
    :param complaints: staged complaints.
    :param line_id: the column that names a transaction in the result.
    :return: a row for each rejected row and rule that it breaks: ``source_table``, ``row_id``, ``column_name`` and ``rule``.
    """
    spark, folder = transactions.sparkSession, folder.rstrip("/")
    reasons = []
    for name, key, judged in (
        ("transactions", line_id, transactions.withColumn("faults", transaction_faults())),
        ("complaints", "complaint_id", judge_complaints(complaints)),
    ):
        path = f"{folder}/{name}"
        split = judged.withColumn("accepted", F.size("faults") == 0)
        split.sortWithinPartitions("accepted", F.col(key).asc_nulls_last()).write.partitionBy("accepted").parquet(path)
        rejected = spark.read.schema(split.schema).parquet(path).where(~F.col("accepted"))
        reasons.append(rejected.select(F.lit(name).alias("source_table"), F.col(key).alias("row_id"), F.explode("faults").alias("fault")))
    return reasons[0].unionByName(reasons[1]).select("source_table", "row_id", "fault.column_name", "fault.rule")


def accepted_rows(transactions_or_complaints: DataFrame) -> DataFrame:
    """The good rows of a table that :func:`quarantine` wrote, in their own columns."""
    return transactions_or_complaints.where(F.col("accepted").cast("boolean")).drop("accepted", "faults")
