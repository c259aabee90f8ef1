"""The transformed ledger: typed flags, derived features and gap-free ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.functions.ledger import balance_drain, flag_to_bool, log_amount
from ledgerlens.operators.numbering import number_rows_by_key
from ledgerlens.sources.common import write_parquet

LEDGER_COLUMNS = [
    "source_row",
    "step",
    "type",
    "amount",
    "name_orig",
    "old_balance_org",
    "new_balance_org",
    "name_dest",
    "old_balance_dest",
    "new_balance_dest",
    "is_fraud",
    "is_flagged_fraud",
    "balance_drain",
    "log_amount",
]


def ledger_rows(staged: DataFrame) -> DataFrame:
    """Typed ledger rows without ids: boolean flags, balance drain, log amount.

    A pure projection of the staged table (no shuffle); the analyses that do
    not report transaction ids read this, so they never pay for numbering.
    """
    return staged.select(
        *[c for c in staged.columns if c not in ("is_fraud", "is_flagged_fraud")],
        flag_to_bool("is_fraud").alias("is_fraud"),
        flag_to_bool("is_flagged_fraud").alias("is_flagged_fraud"),
        balance_drain().alias("balance_drain"),
        log_amount().alias("log_amount"),
    ).select(*LEDGER_COLUMNS)


def transform_transactions(staged: DataFrame) -> DataFrame:
    """Ledger rows with ``transaction_id`` numbering them 1..N in file order.

    File order is ascending ``source_row``; copies of a re-delivered line get
    consecutive ids. Ids are the same whatever the partitioning.
    """
    numbered = number_rows_by_key(ledger_rows(staged), "source_row", "transaction_id")
    return numbered.select("transaction_id", *LEDGER_COLUMNS)


def write_transformed(staged: DataFrame, path: str) -> None:
    """Transform the staged table and overwrite the transformed Parquet table."""
    write_parquet(transform_transactions(staged), path)
