"""Quality checks of the ledger and the warehouse, the publishing gate and the
declared constraint rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quality import null_count, repeated_values
from ledgerlens.schemas import WAREHOUSE_RULES


class DataQualityError(RuntimeError):
    """A quality check found violations."""

    def __init__(self, check: str, violations: int):
        super().__init__(f"quality check {check!r} failed with {violations} violations")
        self.check = check
        self.violations = violations


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(transformed: DataFrame, raw: DataFrame, complaint_feed: DataFrame) -> DataFrame:
    """Repeated key values of transaction ids, raw line numbers and complaint ids."""
    parts = [
        ("transaction_id", transformed, "transaction_id"),
        ("source_row", raw, "source_row"),
        ("complaint_id", complaint_feed, "complaint_id"),
    ]
    return _union(
        [repeated_values(df, col).select(F.lit(name).alias("check"), "violations") for name, df, col in parts]
    )


def check_not_null(raw: DataFrame) -> DataFrame:
    """Rows of the raw log whose fraud label is missing."""
    return raw.agg(null_count("isFraud").alias("violations")).select(
        F.lit("is_fraud_not_null").alias("check"), "violations"
    )


def check_non_negative(raw: DataFrame) -> DataFrame:
    """Rows of the raw log with a negative amount (zero and null pass)."""
    return raw.agg(F.count_if(F.col("amount") < 0).alias("violations")).select(
        F.lit("amount_non_negative").alias("check"), "violations"
    )


def unmatched_rows(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: rows of ``df`` whose ``column`` has no exact match among ``keys`` (null never matches).

    Rows are counted per value first, so a frequent value reaches the join as one row.
    """
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    missing = counts.join(keys.select(F.col(key).alias("_key")), F.col("_value") == F.col("_key"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))


def _foreign_keys(
    ledger: DataFrame, types: DataFrame, accounts: DataFrame, times: DataFrame, first: int, prefix: str = ""
) -> DataFrame:
    """Ledger rows whose type, sender, receiver or step is missing in its dimension, numbered from ``first``."""
    keys = [
        ("type", "type", types, "type_name"),
        ("sender", "name_orig", accounts, "name"),
        ("receiver", "name_dest", accounts, "name"),
        ("step", "step", times, "step"),
    ]
    return _union(
        [
            unmatched_rows(ledger, column, dimension, key).select(
                F.lit(order).alias("check_order"), F.lit(prefix + name).alias("check"), "violations"
            )
            for order, (name, column, dimension, key) in enumerate(keys, first)
        ]
    )


def check_foreign_keys(ledger: DataFrame, types: DataFrame, accounts: DataFrame, times: DataFrame) -> DataFrame:
    """Four rows (check_order, check, violations): type, sender, receiver, step."""
    return _foreign_keys(ledger, types, accounts, times, first=1)


def quality_gate_report(
    transformed: DataFrame, raw: DataFrame, types: DataFrame, accounts: DataFrame, times: DataFrame
) -> DataFrame:
    """The four checks in gate order as seven rows with a ``passed`` flag."""
    duplicates = repeated_values(transformed, "transaction_id").select(
        F.lit(1).alias("check_order"), F.lit("duplicate_transaction_id").alias("check"), "violations"
    )
    not_null = check_not_null(raw).select(F.lit(2).alias("check_order"), "check", "violations")
    fks = _foreign_keys(transformed, types, accounts, times, first=3, prefix="fk_")
    non_negative = check_non_negative(raw).select(F.lit(7).alias("check_order"), "check", "violations")
    report = _union([duplicates, not_null, fks, non_negative])
    return report.select(
        F.col("check_order").cast("int").alias("check_order"),
        "check",
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def enforce_gate(report: DataFrame, check_col: str = "check") -> list[dict]:
    """Collect a (small) check report and raise at its first failing row.

    The report has one row per check, so collecting it is bounded.
    """
    order = "check_order" if "check_order" in report.columns else check_col
    rows = [r.asDict() for r in report.orderBy(order).collect()]
    for row in rows:
        if row["violations"]:
            raise DataQualityError(str(row[check_col]), int(row["violations"]))
    return rows


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule: table_name, rule, column_name, violations.

    ``tables`` maps the five warehouse names to their frames; the fact frame
    should carry looked-up ids that are null when unmatched. Null counts of a
    table run in one pass; each key column needs one grouping.
    """
    results: list[DataFrame] = []
    by_table: dict[str, list[tuple]] = {}
    for rule in WAREHOUSE_RULES:
        by_table.setdefault(rule[0], []).append(rule)

    def rule_rows(frame: DataFrame, table: str, entries: list[tuple[str, str, str]]) -> DataFrame:
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(rule).alias("rule"),
                        F.lit(col).alias("column_name"),
                        F.col(src).cast("long").alias("violations"),
                    )
                    for rule, col, src in entries
                ]
            )
        )
        return frame.select(stacked.alias("_r")).select("_r.*")

    for table, rules in by_table.items():
        df = tables[table]
        null_cols = sorted({c for _, r, c, *_ in rules if r in ("not_null", "primary_key")})
        nulls = df.agg(*[null_count(c).alias(f"_null_{c}") for c in null_cols])
        entries = [(r, c, f"_null_{c}") for _, r, c, *_ in rules if r in ("not_null", "primary_key")]
        results.append(rule_rows(nulls, table, entries))
        # A primary key's violations are its null rows plus its repeated values.
        for _, r, c, *_ in rules:
            if r in ("primary_key", "unique"):
                results.append(rule_rows(repeated_values(df, c), table, [(r, c, "violations")]))

        for _, r, c, *ref in rules:
            if r == "foreign_key":
                ref_table, ref_col = ref[0].split(".")
                results.append(rule_rows(unmatched_rows(df, c, tables[ref_table], ref_col), table, [(r, c, "violations")]))
    order = {(t, r, c): i for i, (t, r, c, *_) in enumerate(WAREHOUSE_RULES)}
    summed = _union(results).groupBy("table_name", "rule", "column_name").agg(F.sum("violations").alias("violations"))
    rank = F.lit(None).cast("int")
    for (t, r, c), i in order.items():
        rank = F.when((F.col("table_name") == t) & (F.col("rule") == r) & (F.col("column_name") == c), F.lit(i)).otherwise(rank)
    return summed.select(
        "table_name", "rule", "column_name", F.col("violations").cast("long").alias("violations"), rank.alias("rule_order")
    ).orderBy("rule_order").drop("rule_order")
