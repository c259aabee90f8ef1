"""Publishing the warehouse from the raw exports: what can be repaired is repaired, the rest is set aside."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import frequent_keys
from ledgerlens.operators.numbering import number_sorted_files
from ledgerlens.plans.ledger import LEDGER_COLUMNS, ledger_rows
from ledgerlens.plans.load import load_warehouse
from ledgerlens.plans.quarantine import accepted_rows, quarantine
from ledgerlens.schemas import COMPLAINT_PRODUCTS, TRANSACTION_TYPES
from ledgerlens.sources.complaints import complaints_table, normalize_complaint_headers, stage_complaints
from ledgerlens.sources.transactions import stage_transactions


def known_name(column: str, names: list[str]) -> Column:
    """The one of ``names`` that a text equals but for the case of a to z and blanks at its ends; other texts stay as they are."""

    def plain(text: Column) -> Column:
        return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)

    return F.coalesce(*[F.when(plain(F.col(column)) == plain(F.lit(name)), F.lit(name)) for name in names], F.col(column))


def repair_transactions(raw: DataFrame) -> DataFrame:
    """Each line of the transaction export once, with its type's usual spelling. Every task gets a range of line numbers.

    Lines that were delivered very often are reduced to one copy first, so their copies fill no task.
    """
    often = frequent_keys(raw, "source_row")
    others = raw.join(often, "source_row", "left_anti")
    lines = others.unionByName(raw.join(often, "source_row", "left_semi").dropDuplicates(["source_row"]))
    partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = lines.repartitionByRange(partitions, F.col("source_row").asc_nulls_last())
    return ranges.dropDuplicates(["source_row"]).withColumn("type", known_name("type", TRANSACTION_TYPES))


def repair_complaints(raw: DataFrame) -> DataFrame:
    """Each complaint once, with its product's usual spelling and dates of the form MM/DD/YYYY turned into YYYY-MM-DD. Rows without an id all stay."""
    raw = normalize_complaint_headers(raw)
    unnamed = F.col("complaint_id").isNull()
    once = raw.where(~unnamed).dropDuplicates(["complaint_id"]).unionByName(raw.where(unnamed))
    date = F.regexp_replace("date_received", r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2")
    return once.withColumns({"product": known_name("product", COMPLAINT_PRODUCTS), "date_received": date})


def publish_repaired_log(transactions: DataFrame, complaints: DataFrame, warehouse_dir: str, quarantine_dir: str) -> DataFrame:
    """Publish what is good after the repairs; return the fact table, whose ids number the published lines by line number.

    Rows that the load would fail on stay in ``quarantine_dir`` with their ``faults`` (see :func:`ledgerlens.plans.quarantine.quarantine`).
    The load's own checks must pass before a new version is published.
    """
    spark = transactions.sparkSession
    lines = ledger_rows(stage_transactions(repair_transactions(transactions)))
    quarantine(lines, stage_complaints(repair_complaints(complaints)), quarantine_dir, line_id="source_row")
    good, good_complaints = (accepted_rows(spark.read.parquet(f"{quarantine_dir}/{name}")) for name in ("transactions", "complaints"))
    numbered = number_sorted_files(good, "source_row", "transaction_id").select("transaction_id", *LEDGER_COLUMNS)
    return load_warehouse(spark, good.withColumnRenamed("is_fraud", "isFraud"), numbered, complaints_table(good_complaints), warehouse_dir)
