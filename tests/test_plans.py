"""Physical-plan properties that matter at scale."""

import pytest

from ledgerlens import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["daily_volume", "fraud_rate_by_type", "transform_transactions", "fact_transactions", "amount_statistics",
     "fraud_by_drain_percentile", "log_amount_kde", "balance_drain_histogram", "check_foreign_keys", "spike_months",
     "macro_correlations", "fraud_summary", "z_score_box_stats"],
)
def test_no_python_in_row_plans(spark, data_root, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    plan = executed_plan(jobs.log_amounts_by_type(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<type:string,amount:double>" in plan
    assert "In(type, [CASH_OUT,TRANSFER])" in plan or "In(type, [TRANSFER,CASH_OUT])" in plan
    plan = executed_plan(jobs.frequent_senders(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<nameOrig:string>" in plan


def test_numbering_uses_no_single_partition_step(spark, data_root):
    from ledgerlens.plans.ledger import transform_transactions

    staged = jobs.staged(spark, f"{data_root}/sf0.001")
    plan = executed_plan(transform_transactions(staged))
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_aggregations_combine_map_side(spark, data_root):
    plan = executed_plan(jobs.daily_volume(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan
