"""Publishing from the raw exports, with their repeated, misspelt and faulty rows."""

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.numbering import number_sorted_files
from ledgerlens.plans.published import Warehouse
from ledgerlens.plans.repair import known_name, publish_repaired_log, repair_complaints, repair_transactions
from ledgerlens.sources.common import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_published_and_set_aside_lines_are_all_lines(spark, data_root, scratch, tables):
    log, feed = (read_table(spark, f"{data_root}/{tables}", name) for name in ("txn_log", "complaint_feed"))
    fact = publish_repaired_log(log, feed, f"{scratch}/warehouse", f"{scratch}/aside")
    aside = spark.read.parquet(f"{scratch}/aside/transactions").where("not accepted")
    lines = log.select("source_row").distinct().count()
    published = fact.count()
    assert 0 < published < lines and published + aside.count() == lines
    assert aside.where(F.size("faults") == 0).count() == 0
    assert fact.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id")).first() == (1, published, published)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    assert len(warehouse.tables()) == 5
    assert {r["type_name"] for r in warehouse.table("dim_transaction_type").collect()} <= {"CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT"}
    again = publish_repaired_log(log.unionByName(log.limit(50)), feed, f"{scratch}/again", f"{scratch}/aside-again")
    assert again.exceptAll(fact).count() == 0 and again.count() == published


def test_each_line_stays_once_in_ranges_of_line_numbers(spark):
    # lines made up for the test; one was delivered a thousand times
    lines = spark.range(1000).selectExpr("if(id % 2 = 0, 77, id * 5) AS source_row", "' debit' AS type")
    repaired = repair_transactions(lines.unionByName(lines)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["source_row"] for r in repaired) == sorted({77, *range(5, 5000, 10)})
    assert {r["type"] for r in repaired} == {"DEBIT"}
    tasks = [r["task"] for r in sorted(repaired, key=lambda r: r["source_row"])]
    assert tasks == sorted(tasks) and len(set(tasks)) > 1


def test_names_and_dates_are_repaired(spark):
    names = spark.createDataFrame([(" cash_Out ",), ("CASH OUT",), ("\tDEBIT",), (None,)], "type string")
    assert [r[0] for r in names.select(known_name("type", ["CASH_OUT", "DEBIT"])).collect()] == ["CASH_OUT", "CASH OUT", "\tDEBIT", None]
    rows = [(1, "credit CARD", "03/31/2020"), (1, "credit CARD", "03/31/2020"), (None, "Loan", "2020-03-31"), (None, "Loan", None)]
    repaired = repair_complaints(spark.createDataFrame(rows, "complaint_id long, product string, date_received string"))
    assert sorted(map(tuple, repaired.collect()), key=str) == [(1, "Credit card", "2020-03-31"), (None, "Loan", "2020-03-31"), (None, "Loan", None)]


def test_report_from_the_warehouse_equals_the_analyses_of_the_export(spark, data_root):
    from ledgerlens.plans import transactions as tx

    tables = f"{data_root}/sf0.01"
    report = {(r["section"], r["type_name"], r["point"]): r["value"] for r in jobs.transaction_analysis_report(spark, tables).collect()}
    ledger = jobs._clean_ledger(spark, tables)
    volume = {("daily_volume", r["type_name"], r["sim_day"]): r["transaction_count"] for r in tx.daily_volume(ledger).collect()}
    drains = {("balance_drain_histogram", "all", r["bin_index"]): r["row_count"] for r in tx.balance_drain_histogram(ledger).collect()}
    assert volume == {k: v for k, v in report.items() if k[0] == "daily_volume"}
    assert drains == {k: v for k, v in report.items() if k[0] == "balance_drain_histogram"}
    assert report["inconsistent_balance_pct", "all", 0] == pytest.approx(tx.inconsistent_balance_pct(ledger).first()[0])
    assert {k[0] for k in report} == {"daily_volume", "daily_fraud", "daily_mean_amount", "normal_fit_curve", "balance_drain_histogram", "inconsistent_balance_pct"}


def test_sorted_files_are_numbered_in_place(spark, scratch):
    order = F.col("line").asc_nulls_last()
    lines = spark.createDataFrame([(k,) for k in (10**12, 3, None, 250, 8, 7, 1)], "line long")
    lines.repartitionByRange(3, order).sortWithinPartitions(order).write.parquet(f"{scratch}/lines")
    numbered = number_sorted_files(spark.read.parquet(f"{scratch}/lines"), "line", "id", first=5)
    assert sorted(map(tuple, numbered.collect())) == [(5, 1), (6, 3), (7, 7), (8, 8), (9, 250), (10, 10**12), (11, None)]
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
