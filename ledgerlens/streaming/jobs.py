"""Streaming ingest and running aggregates over landed files.

* Ingest queries append to a Parquet file sink; the sink's commit log and the
  query checkpoint make every landed row appear exactly once across restarts.
* Running aggregates keep their counts in the state store (checkpointed), one row
  per group, and write all of them after each micro-batch. Two folders take turns, so
  the batch before stays whole until the next is complete, a replayed batch replaces
  itself, and the number of files stays constant (:func:`latest_values`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.files import names
from ledgerlens.functions.ledger import percent, sim_day
from ledgerlens.plans.ledger import LEDGER_COLUMNS, ledger_rows
from ledgerlens.plans.rules import amount_limits, fraud_alerts
from ledgerlens.sources.complaints import stage_complaints
from ledgerlens.sources.transactions import stage_transactions


def _run(query_builder, available_now: bool) -> None:
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_transaction_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stage and transform landed transaction files as they arrive, appending
    ledger rows (without ids) to a Parquet table; exactly once across restarts."""
    rows = ledger_rows(stage_transactions(_file_stream(spark, source, schema, max_files_per_trigger)))
    writer = (
        rows.select(*LEDGER_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", out_path)
    )
    _run(writer, available_now)


def stream_complaint_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the two analysed products' eight columns of landed complaint rows,
    appending them to a Parquet table; exactly once across restarts."""
    staged = stage_complaints(_file_stream(spark, source, schema, max_files_per_trigger))
    writer = (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", out_path)
    )
    _run(writer, available_now)


def stream_fraud_alerts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    published: DataFrame,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append transactions that at least two fraud rules flag to a Parquet table as they land; exactly once across restarts.

    The rules compare amounts with those of ``published``, an earlier period's ledger rows. These limits are taken
    when the stream first starts and stay beside its checkpoint, so neither restarts nor later publications change an alert.
    """
    limits_path = f"{checkpoint_path.rstrip('/')}-limits"
    if "_SUCCESS" not in names(spark, limits_path):
        amount_limits(published).coalesce(1).write.mode("overwrite").parquet(limits_path)
    rows = ledger_rows(stage_transactions(_file_stream(spark, source, schema, max_files_per_trigger)))
    alerts = fraud_alerts(rows, spark.read.parquet(limits_path))
    writer = (
        alerts.select("source_row", "step", "type", "amount", "name_orig", "name_dest", "r01", "r02", "r05", "flag_count")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", out_path)
    )
    _run(writer, available_now)


def _counts_writer(out_path: str) -> Callable[[DataFrame, int], None]:
    def write(counts: DataFrame, epoch_id: int) -> None:
        folder = f"{out_path.rstrip('/')}/turn={epoch_id % 2}"
        counts.withColumn("epoch_id", F.lit(epoch_id)).repartition(1).write.mode("overwrite").parquet(folder)

    return write


def latest_values(spark: SparkSession, out_path: str, columns: list[str]) -> DataFrame:
    """The groups' values after the latest micro-batch."""
    counts = spark.read.parquet(out_path)
    latest = counts.agg(F.max("epoch_id").alias("epoch_id"))
    return counts.join(latest, "epoch_id", "left_semi").select(*columns)


def stream_fraud_counts_by_type(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Running rows and fraud rows per transaction type (null types left out).

    State holds one row per type.
    """
    rows = ledger_rows(stage_transactions(_file_stream(spark, source, schema, max_files_per_trigger)))
    counts = (
        rows.where(F.col("type").isNotNull())
        .groupBy(F.col("type").alias("type_name"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud_transactions"),
        )
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_counts_writer(out_path))
    )
    _run(writer, available_now)


def fraud_rate_from_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current per-type fraud rates from the running counts."""
    latest = latest_values(spark, out_path, ["type_name", "total_transactions", "fraud_transactions"])
    return latest.select(
        "type_name",
        "total_transactions",
        "fraud_transactions",
        percent(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate"),
    )


def stream_daily_fraud(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Running fraud count per simulated day of each row's own step.

    State holds one row per day, so it needs no watermark and a line counts however late it is.
    """
    rows = stage_transactions(_file_stream(spark, source, schema, max_files_per_trigger))
    fraud = rows.where((F.col("is_fraud") == 1) & F.col("step").isNotNull())
    days = fraud.groupBy(sim_day("step").cast("int").alias("sim_day")).agg(F.count(F.lit(1)).alias("fraud_count"))
    writer = (
        days.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_counts_writer(out_path))
    )
    _run(writer, available_now)


def daily_fraud_from_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current per-day fraud counts ."""
    return latest_values(spark, out_path, ["sim_day", "fraud_count"])
