"""Star schema: three dimensions, the fact table and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import hour_of_day, sim_day, sim_week
from ledgerlens.operators.joins import bounded_broadcast, frequent_keys, spread_left_join
from ledgerlens.operators.numbering import number_distinct_sorted
from ledgerlens.session import concurrently
from ledgerlens.sources.common import write_parquet

FACT_COLUMNS = [
    "transaction_id",
    "step",
    "transaction_type_id",
    "amount",
    "log_amount",
    "balance_drain",
    "sender_account_id",
    "receiver_account_id",
    "is_fraud",
    "is_flagged_fraud",
    "old_balance_sender",
    "new_balance_sender",
    "old_balance_receiver",
    "new_balance_receiver",
]

# Lookup tables with at most this many rows are broadcast to the fact scan.
TYPE_BROADCAST_ROWS = 100_000


def dim_transaction_type(ledger: DataFrame) -> DataFrame:
    """Distinct non-null type names, numbered 1..k in code-point order."""
    numbered = number_distinct_sorted(ledger.select(F.col("type").alias("type_name")), "type_name", "id")
    return numbered.select(F.col("id").cast("int").alias("id"), "type_name")


def account_names(ledger: DataFrame) -> DataFrame:
    """``name`` of every row's sender and receiver."""
    return ledger.select(F.col("name_orig").alias("name")).unionByName(ledger.select(F.col("name_dest").alias("name")))


def dim_account(ledger: DataFrame) -> DataFrame:
    """Every distinct sender or receiver name, numbered 1..k in code-point order.

    The union is deduplicated with map-side partial aggregation first, so a hot
    merchant receiving a large share of rows collapses early; numbering never
    uses a single-partition window.
    """
    return number_distinct_sorted(account_names(ledger), "name", "id").select("id", "name")


def dim_time(ledger: DataFrame) -> DataFrame:
    """For each step that occurs: its simulated day, week and hour of day."""
    steps = ledger.select("step").where(F.col("step").isNotNull()).distinct()
    return steps.select(
        F.col("step").cast("int").alias("step"),
        sim_day("step").alias("sim_day"),
        sim_week("step").alias("sim_week"),
        hour_of_day("step").alias("hour_of_day"),
    )


def lookup_fact(transformed: DataFrame, types: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact columns with ids looked up; unmatched or null names give null ids.

    The type dimension is broadcast once its size is checked. Accounts can be
    larger than the fact table, so both account lookups are shuffle joins that
    deal the rows of a frequent sender or receiver (a merchant taking a large
    share of all rows) over several tasks.
    """
    type_lookup, _ = bounded_broadcast(
        types.select(F.col("type_name").alias("type"), F.col("id").alias("transaction_type_id")),
        TYPE_BROADCAST_ROWS,
    )
    senders = accounts.select(F.col("name").alias("name_orig"), F.col("id").alias("sender_account_id"))
    receivers = accounts.select(F.col("name").alias("name_dest"), F.col("id").alias("receiver_account_id"))
    frequent = {key: frequent_keys(transformed, key) for key in ("name_orig", "name_dest")}
    joined = transformed.join(type_lookup, "type", "left")
    for lookup, key in ((senders, "name_orig"), (receivers, "name_dest")):
        joined = spread_left_join(joined, lookup, key, frequent[key], "transaction_id")
    return joined.select(
        "transaction_id",
        "step",
        "transaction_type_id",
        "amount",
        "log_amount",
        "balance_drain",
        "sender_account_id",
        "receiver_account_id",
        "is_fraud",
        "is_flagged_fraud",
        F.col("old_balance_org").alias("old_balance_sender"),
        F.col("new_balance_org").alias("new_balance_sender"),
        F.col("old_balance_dest").alias("old_balance_receiver"),
        F.col("new_balance_dest").alias("new_balance_receiver"),
    )


def fact_transactions(transformed: DataFrame, types: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows whose type, sender and receiver all match their dimensions."""
    fact = lookup_fact(transformed, types, accounts)
    return fact.where(
        F.col("transaction_type_id").isNotNull()
        & F.col("sender_account_id").isNotNull()
        & F.col("receiver_account_id").isNotNull()
    )


def fact_as_ledger(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Ledger-shaped rows over the warehouse (type names restored), so the
    analyses can run on published tables as well as on the raw log."""
    names = types.select(F.col("id").alias("transaction_type_id"), F.col("type_name").alias("type"))
    return fact.join(names, "transaction_type_id", "left").select(
        "transaction_id",
        "step",
        "type",
        "amount",
        F.col("old_balance_sender").alias("old_balance_org"),
        F.col("new_balance_sender").alias("new_balance_org"),
        F.col("old_balance_receiver").alias("old_balance_dest"),
        F.col("new_balance_receiver").alias("new_balance_dest"),
        "is_fraud",
        "is_flagged_fraud",
        "balance_drain",
        "log_amount",
    )


class LoadError(RuntimeError):
    """The warehouse failed validation; nothing was replaced."""


def build_tables(transformed: DataFrame, complaints: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write all five tables below ``folder`` and read them back. Fact rows without a matching name have null ids."""
    spark = transformed.sparkSession
    tables = {}

    def write(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.parquet(f"{folder}/{name}")

    concurrently(
        lambda: write("dim_transaction_type", dim_transaction_type(transformed)),
        lambda: write("dim_account", dim_account(transformed)),
        lambda: write("dim_time", dim_time(transformed)),
        lambda: write("complaints", complaints),
    )
    write("fact_transactions", lookup_fact(transformed, tables["dim_transaction_type"], tables["dim_account"]))
    return tables


def unmatched_fact_rows(fact: DataFrame) -> int:
    """Fact rows whose type, sender or receiver has no id."""
    ids = [F.col(c).isNull() for c in ("transaction_type_id", "sender_account_id", "receiver_account_id")]
    return fact.where(ids[0] | ids[1] | ids[2]).count()
