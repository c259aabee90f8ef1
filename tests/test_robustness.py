"""Rows, counts and controls survive odd inputs: missing keys, late lines, plain exports, exact lines."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.stats import correlation_p_value
from ledgerlens.operators.numbering import number_rows_by_key
from ledgerlens.plans.ledger import transform_transactions
from ledgerlens.sources.transactions import stage_transactions, with_line_numbers

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"


def test_rows_without_a_key_are_numbered_last(spark):
    rows = spark.createDataFrame([(5, "a"), (None, "b"), (2, "c"), (None, "d"), (10**12, "e")], "k long, v string")
    got = number_rows_by_key(rows, "k", "id").orderBy("id").collect()
    assert [r.id for r in got] == [1, 2, 3, 4, 5]
    assert [r.v for r in got] == ["c", "a", "e", "b", "d"]
    assert number_rows_by_key(rows.filter("k is null"), "k", "id").count() == 2


def test_export_without_line_numbers_keeps_file_order(spark, scratch):
    # made up for the test
    lines = [f"{1 + k % 700},PAYMENT,{k}.5,C{k},1,0,M1,0,0,0,0" for k in range(3000)]
    with open(f"{scratch}/export.csv", "w") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        export = spark.read.csv(f"{scratch}/export.csv", header=True)
        assert export.rdd.getNumPartitions() > 3
        got = transform_transactions(stage_transactions(with_line_numbers(export))).orderBy("transaction_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert [(r.transaction_id, r.amount) for r in got] == [(k + 1, k + 0.5) for k in range(3000)]


@pytest.mark.parametrize("r", [1.0, -1.0, 1.0000000000000002, -1.0000000000000002])
@pytest.mark.parametrize("n", [3, 4, 9, 30, 31])
def test_exact_lines_have_p_value_zero(spark, r, n):
    p = spark.range(1).select(correlation_p_value(F.lit(r), F.lit(n))).first()[0]
    assert p == pytest.approx(0, abs=1e-12)


def test_fraud_lines_count_however_late(spark, scratch):
    from ledgerlens.streaming.jobs import daily_fraud_from_counts, stream_daily_fraud

    # made up for the test: fraud lines at these steps land one file at a time, with a restart after each
    schema = spark.read.csv(spark.sparkContext.parallelize([HEADER, "1,TRANSFER,1.0,C1,1.0,0.0,C2,0.0,0.0,1,0"]), header=True, inferSchema=True).schema
    for k, step in enumerate([700, 701, 600, 10, 10]):
        row = (step, "TRANSFER", 1.0, "C1", 1.0, 0.0, "C2", 0.0, 0.0, 1, 0)
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch}/in")
        stream_daily_fraud(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/state")
    got = {r.sim_day: r.fraud_count for r in daily_fraud_from_counts(spark, f"{scratch}/out").collect()}
    assert got == {30: 2, 25: 1, 1: 2}


def plan_without_small_tables(spark, build) -> str:
    """The plan of ``build()`` when Spark takes no table for small enough to broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_numbering_an_export_sorts_no_piece_of_a_file(spark, scratch):
    spark.range(0, 500, 1, 5).selectExpr("id", "id * 2 AS twice").write.csv(f"{scratch}/export", header=True)
    plan = plan_without_small_tables(spark, lambda: with_line_numbers(spark.read.csv(f"{scratch}/export", header=True)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
