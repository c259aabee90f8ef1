"""The fraud score on the corrected export, and what it may not depend on."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.joins import materialize
from ledgerlens.plans.fraud_model import fraud_model, ranking_quality
from ledgerlens.plans.ledger import transform_transactions
from ledgerlens.sources.common import read_table
from ledgerlens.sources.transactions import stage_transactions


@pytest.fixture(scope="module")
def ledger(spark, data_root):
    return materialize(transform_transactions(stage_transactions(read_table(spark, f"{data_root}/sf0.1", "txn_clean"))))


def test_later_fraud_scores_higher_and_later_labels_change_nothing(spark, ledger, scratch):
    later = F.col("step") > 18 * 24
    scores = {r["transaction_id"]: r["score"] for r in fraud_model(ledger, f"{scratch}/a").collect()}
    assert len(scores) == ledger.where(later).count()
    assert all(0 <= s <= 1 for s in scores.values())
    quality = spark.read.parquet(f"{scratch}/a/quality").first()
    assert quality["frauds"] >= 100 and quality["quality"] >= 0.92
    changed = ledger.withColumn("is_fraud", F.when(later, ~F.col("is_fraud")).otherwise(F.col("is_fraud"))).repartition(5)
    assert scores == {r["transaction_id"]: r["score"] for r in fraud_model(changed, f"{scratch}/b").collect()}


def test_nothing_to_learn_from_fails(ledger, scratch):
    with pytest.raises(ValueError, match="both fraud and other"):
        fraud_model(ledger.where(~F.col("is_fraud")), f"{scratch}/c")


def test_quality_counts_ties_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.95, None)]
    assert tuple(ranking_quality(spark.createDataFrame(rows, "score double, is_fraud boolean")).first()) == (2, 3, 3.5 / 6)
