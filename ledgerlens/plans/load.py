"""Validated publication of the warehouse: full loads and further deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.files import delete
from ledgerlens.operators.numbering import number_distinct_sorted, number_rows_by_key
from ledgerlens.plans import complaints as cp
from ledgerlens.plans import fraud as fr
from ledgerlens.plans import quality as qc
from ledgerlens.plans import transactions as tx
from ledgerlens.plans.ledger import LEDGER_COLUMNS
from ledgerlens.plans.published import Version, Warehouse
from ledgerlens.plans.quarantine import transaction_faults
from ledgerlens.plans.warehouse import LoadError, account_names, build_tables, dim_time, fact_as_ledger, lookup_fact, unmatched_fact_rows
from ledgerlens.scratch import Scratch

VIEW_NAMES = ["monthly_volume", "fraud_share_by_type", "complaints_by_year_month", "balance_anomalies"]


def analysis_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four analysis views, computed from warehouse tables alone."""
    ledger = fact_as_ledger(tables["fact_transactions"], tables["dim_transaction_type"])
    return {
        "monthly_volume": tx.monthly_volume(ledger),
        "fraud_share_by_type": fr.fraud_share_by_type(ledger),
        "complaints_by_year_month": cp.complaints_by_year_month(tables["complaints"]),
        "balance_anomalies": tx.balance_anomalies(ledger),
    }


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register the warehouse tables and the four analysis views as temporary
    views, so users can query them with ``spark.sql``."""
    for name, df in (tables | analysis_views(tables)).items():
        df.createOrReplaceTempView(name)


def delivery_digest(ledger: DataFrame) -> str:
    """Tells deliveries apart by their rows, in any order."""
    rows = ledger.select(F.xxhash64(*LEDGER_COLUMNS).alias("a"), F.xxhash64(F.lit(1), *LEDGER_COLUMNS).alias("b"))
    n, total, mixed = rows.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38, 0)")), F.bit_xor("b")).first()
    return f"{n}:{total}:{mixed}"


def load_warehouse(spark: SparkSession, raw: DataFrame, transformed: DataFrame, complaints: DataFrame, warehouse_dir: str) -> DataFrame:
    """Build, validate and publish the five tables; return the fact table.

    Tables are written once, to a folder of their own. The quality gate, the declared constraints and the
    comparison of fact rows with raw rows must all pass before a new version names them; otherwise the folder is removed
    and the published version stays. Numbering and lookups are deterministic, so a rerun publishes identical tables.

    :param transformed: the numbered ledger. It is read several times, so it should be a written table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    current, folder = warehouse.version(), warehouse.new_folder()
    try:
        tables = build_tables(transformed, complaints, f"{warehouse.folder}/{folder}")
        qc.enforce_gate(qc.quality_gate_report(transformed, raw, tables["dim_transaction_type"], tables["dim_account"], tables["dim_time"]))
        for row in qc.check_constraints(tables).collect():
            if row["violations"]:
                raise qc.DataQualityError(f"{row['table_name']}.{row['column_name']} {row['rule']}", int(row["violations"]))
        fact_rows, source_rows = tables["fact_transactions"].count(), raw.count()
        if fact_rows != source_rows:
            raise LoadError(f"fact rows {fact_rows} differ from source rows {source_rows}")
        version = Version(current.number + 1, {name: [f"{folder}/{name}"] for name in tables}, (delivery_digest(transformed),))
        warehouse.publish(version)
    except Exception:
        delete(spark, f"{warehouse.folder}/{folder}")
        raise
    published = warehouse.tables(version)
    register_views(published)
    return published["fact_transactions"]


def _check_delivery(rows: DataFrame) -> None:
    broken = rows.select(F.explode(transaction_faults()).alias("fault")).groupBy("fault").count().orderBy("fault").first()
    if broken:
        raise qc.DataQualityError(f"{broken['fault']['column_name']} {broken['fault']['rule']}", broken["count"])


def append_transactions(ledger: DataFrame, warehouse_dir: str) -> DataFrame:
    """Add a delivery of transactions to the published warehouse; return the whole fact table.

    What is published keeps its ids and its files. New rows, types and accounts are numbered on from the highest
    id so far: rows by line number, names in code-point order. A delivery that breaks a rule fails and
    changes nothing; one that was added before is ignored, whatever the order of its rows.

    :param ledger: typed ledger rows without ids.
    """
    spark = ledger.sparkSession
    warehouse, scratch = Warehouse(spark, warehouse_dir), Scratch(spark, "delivery")
    current, folder = warehouse.version(), warehouse.new_folder()
    if not current.number:
        raise LoadError(f"no warehouse is published in {warehouse_dir}")
    rows = scratch.save(ledger, "rows")
    digest = delivery_digest(rows)
    if digest in current.deliveries or not rows.take(1):
        return warehouse.table("fact_transactions", current)
    _check_delivery(rows)

    published, folders = warehouse.tables(current), {name: list(f) for name, f in current.tables.items()}

    def extend(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.parquet(f"{warehouse.folder}/{path}")
        folders[name].append(path)
        return warehouse.table(name, replace(current, tables=folders))

    def next_id(name: str, column: str) -> int:
        return (published[name].agg(F.max(column)).first()[0] or 0) + 1

    try:
        new_types = rows.select(F.col("type").alias("type_name")).distinct().join(published["dim_transaction_type"], "type_name", "left_anti")
        new_types = number_distinct_sorted(new_types, "type_name", "id", first=next_id("dim_transaction_type", "id"))
        types = extend("dim_transaction_type", new_types.select(F.col("id").cast("int").alias("id"), "type_name"))
        new_names = account_names(rows).distinct().join(published["dim_account"], "name", "left_anti")
        accounts = extend("dim_account", number_distinct_sorted(new_names, "name", "id", first=next_id("dim_account", "id")))
        extend("dim_time", dim_time(rows).join(published["dim_time"], "step", "left_anti"))
        numbered = number_rows_by_key(rows, "source_row", "transaction_id", first=next_id("fact_transactions", "transaction_id"))
        path = f"{warehouse.folder}/{folder}/fact_transactions"
        extend("fact_transactions", lookup_fact(numbered, types, accounts))
        added = spark.read.parquet(path)
        fact_rows, unmatched = added.count(), unmatched_fact_rows(added)
        if unmatched or fact_rows != rows.count():
            raise LoadError(f"{fact_rows} fact rows, {unmatched} of them without a type or account, for {rows.count()} delivered rows")
        version = Version(current.number + 1, folders, (*current.deliveries, digest))
        warehouse.publish(version)
    except Exception:
        delete(spark, f"{warehouse.folder}/{folder}")
        raise
    return warehouse.table("fact_transactions", version)
