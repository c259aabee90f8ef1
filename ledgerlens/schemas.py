"""Column definitions of the raw inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw transaction export: required columns in the order they are checked.
TRANSACTION_REQUIRED = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

# Raw header -> staged snake-case name (note "Org" against "Orig" in the raw names).
TRANSACTION_RENAMES = {
    "nameOrig": "name_orig",
    "oldbalanceOrg": "old_balance_org",
    "newbalanceOrig": "new_balance_org",
    "nameDest": "name_dest",
    "oldbalanceDest": "old_balance_dest",
    "newbalanceDest": "new_balance_dest",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}

# Types of the staged columns; values are cast by name, never by position.
STAGED_TRANSACTION_TYPES = {
    "source_row": T.LongType(),
    "step": T.IntegerType(),
    "type": T.StringType(),
    "amount": T.DoubleType(),
    "name_orig": T.StringType(),
    "old_balance_org": T.DoubleType(),
    "new_balance_org": T.DoubleType(),
    "name_dest": T.StringType(),
    "old_balance_dest": T.DoubleType(),
    "new_balance_dest": T.DoubleType(),
    "is_fraud": T.IntegerType(),
    "is_flagged_fraud": T.IntegerType(),
}

# Complaint export: the eight columns kept at ingest, in output order.
COMPLAINT_COLUMNS = [
    "complaint_id",
    "date_received",
    "product",
    "sub_product",
    "issue",
    "company",
    "state",
    "company_response",
]

# Raw CSV headers of the public complaint download, mapped to the staged names.
COMPLAINT_CSV_HEADERS = {
    "Complaint ID": "complaint_id",
    "Date received": "date_received",
    "Product": "product",
    "Sub-product": "sub_product",
    "Issue": "issue",
    "Company": "company",
    "State": "state",
    "Company response to consumer": "company_response",
}

# Transaction types of the export.
TRANSACTION_TYPES = ["CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT"]

# Product categories the complaint analyses keep (exact text).
COMPLAINT_PRODUCTS = ["Checking or savings account", "Credit card"]

# Macro series the analyses use (other landed series are loaded but not analysed).
CPI_SERIES = "CPIAUCSL"
UNEMPLOYMENT_SERIES = "UNRATE"

# Text tokens read as null in landed CSV files.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "None", "null", "NULL"]

# Declared rules of the warehouse tables: (table, rule, column[, referenced table.column]).
WAREHOUSE_RULES = [
    ("dim_transaction_type", "primary_key", "id"),
    ("dim_transaction_type", "unique", "type_name"),
    ("dim_transaction_type", "not_null", "id"),
    ("dim_transaction_type", "not_null", "type_name"),
    ("dim_account", "primary_key", "id"),
    ("dim_account", "unique", "name"),
    ("dim_account", "not_null", "id"),
    ("dim_account", "not_null", "name"),
    ("dim_time", "primary_key", "step"),
    ("dim_time", "not_null", "step"),
    ("dim_time", "not_null", "sim_day"),
    ("dim_time", "not_null", "sim_week"),
    ("dim_time", "not_null", "hour_of_day"),
    ("fact_transactions", "primary_key", "transaction_id"),
    ("fact_transactions", "not_null", "step"),
    ("fact_transactions", "not_null", "transaction_type_id"),
    ("fact_transactions", "not_null", "amount"),
    ("fact_transactions", "not_null", "sender_account_id"),
    ("fact_transactions", "not_null", "receiver_account_id"),
    ("fact_transactions", "not_null", "is_fraud"),
    ("fact_transactions", "not_null", "is_flagged_fraud"),
    ("fact_transactions", "foreign_key", "step", "dim_time.step"),
    ("fact_transactions", "foreign_key", "transaction_type_id", "dim_transaction_type.id"),
    ("fact_transactions", "foreign_key", "sender_account_id", "dim_account.id"),
    ("fact_transactions", "foreign_key", "receiver_account_id", "dim_account.id"),
    ("complaints", "primary_key", "complaint_id"),
]
