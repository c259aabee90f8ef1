"""The published warehouse: deliveries, quarantine, parity of views and fraud rules."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.files import names
from ledgerlens.operators.joins import materialize
from ledgerlens.plans import load, parity, rules
from ledgerlens.plans.ledger import ledger_rows, transform_transactions
from ledgerlens.plans.published import Warehouse
from ledgerlens.plans.quality import DataQualityError
from ledgerlens.plans.quarantine import accepted_rows, judge_complaints, quarantine
from ledgerlens.sources.complaints import complaints_table, stage_complaints
from ledgerlens.sources.transactions import stage_transactions


def _clean(spark, data_root):
    tables = f"{data_root}/sf0.001"
    return spark.read.parquet(f"{tables}/txn_clean.parquet"), complaints_table(stage_complaints(spark.read.parquet(f"{tables}/complaint_clean.parquet")))


def _publish(spark, rows, complaints, folder):
    return load.load_warehouse(spark, rows, materialize(transform_transactions(stage_transactions(rows))), complaints, folder)


def _state(warehouse):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in warehouse.tables().items()}


def test_deliveries_extend_the_warehouse(spark, data_root, scratch):
    rows, complaints = _clean(spark, data_root)
    first, second = rows.where("step <= 432"), rows.where("step > 432")
    _publish(spark, first, complaints, scratch)
    warehouse = Warehouse(spark, scratch)
    before = _state(warehouse)
    delivery = ledger_rows(stage_transactions(second))
    fact = load.append_transactions(delivery, scratch)
    after = _state(warehouse)

    for name, published in before.items():  # nothing published changes
        assert set(published) <= set(after[name])
    for name in ("dim_transaction_type", "dim_account"):
        assert sorted(r[0] for r in after[name]) == list(range(1, len(after[name]) + 1))
        added = sorted(set(after[name]) - set(before[name]))
        assert [r[1] for r in added] == sorted(r[1] for r in added)
    accounts, types = dict(after["dim_account"]), dict(after["dim_transaction_type"])
    order = [r for part in (first, second) for r in part.orderBy("source_row").collect()]
    got = {r.transaction_id: (r.step, types[r.transaction_type_id], r.amount, accounts[r.sender_account_id], accounts[r.receiver_account_id]) for r in fact.collect()}
    assert got == {k: (r.step, r.type, r.amount, r.nameOrig, r.nameDest) for k, r in enumerate(order, 1)}
    assert {r[0] for r in after["dim_time"]} == {r.step for r in order}

    version = warehouse.version()
    for again in (delivery, delivery.repartition(3), ledger_rows(stage_transactions(first)), delivery.limit(0)):
        load.append_transactions(again, scratch)
    assert warehouse.version() == version and warehouse.version(1).number == 1


def test_failed_deliveries_change_nothing(spark, data_root, scratch, monkeypatch):
    rows, complaints = _clean(spark, data_root)
    with pytest.raises(load.LoadError):
        load.append_transactions(ledger_rows(stage_transactions(rows)), scratch)
    _publish(spark, rows.where("step <= 432"), complaints, scratch)
    warehouse = Warehouse(spark, scratch)
    before, folders = _state(warehouse), names(spark, f"{scratch}/data")
    second = ledger_rows(stage_transactions(rows.where("step > 432")))
    with pytest.raises(DataQualityError, match="amount non_negative"):
        load.append_transactions(second.withColumn("amount", F.when(F.col("source_row") % 5 == 0, -1.0).otherwise(F.col("amount"))), scratch)

    def broken(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as m:  # after the dimensions are written
        m.setattr(load, "lookup_fact", broken)
        with pytest.raises(OSError):
            load.append_transactions(second, scratch)
    with monkeypatch.context() as m:
        m.setattr(load.Warehouse, "publish", broken)
        with pytest.raises(OSError):
            _publish(spark, rows, complaints, scratch)
    assert _state(warehouse) == before and names(spark, f"{scratch}/data") == folders


def test_accepted_rows_load_without_violation(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    transactions, complaints = materialize(transform_transactions(jobs.staged(spark, tables))), jobs.staged_complaints(spark, tables)
    reasons = quarantine(transactions, complaints, f"{scratch}/split").collect()
    split = {name: spark.read.parquet(f"{scratch}/split/{name}") for name in ("transactions", "complaints")}
    for name, given in (("transactions", transactions), ("complaints", complaints)):
        assert split[name].where("not accepted").count() >= len({r.row_id for r in reasons if r.source_table == name}) > 0
        assert sorted(map(repr, split[name].select(*given.columns).collect())) == sorted(map(repr, given.collect()))
    accepted = accepted_rows(split["transactions"])
    raw = accepted.withColumnRenamed("is_fraud", "isFraud")
    fact = load.load_warehouse(spark, raw, accepted, complaints_table(accepted_rows(split["complaints"])), f"{scratch}/warehouse")
    assert fact.count() == accepted.count() > 0


def test_one_of_many_copies_of_a_complaint_is_accepted(spark):
    rows = [(1, "a")] * 50 + [(2, "b")] + [(3, "c"), (3, "d")] + [(None, "e")] * 2
    judged = judge_complaints(spark.createDataFrame(rows, "complaint_id long, issue string").repartition(7)).collect()
    assert len(judged) == len(rows)
    assert sorted(r.complaint_id for r in judged if not r.faults) == [1, 2, 3]
    assert {f.rule for r in judged if r.complaint_id is None for f in r.faults} == {"not_null"}


def test_rows_are_compared_with_repeats_and_rounding(spark):
    schema = "k string, n int, x double, y double"
    rows = [("a", 1, 1.0, 2.0), ("a", 1, 1.0, 2.0), ("b", None, None, 3.0), ("c", 2, 1e9, -5.0)]
    left = spark.createDataFrame(rows, schema)

    def against(other):
        return tuple(parity.compare_rows(left, spark.createDataFrame(other, schema)).first())

    assert against(rows[::-1]) == (4, 4, 0, 0)
    assert against([("a", 1, 1.0 + 1e-12, 2.0), ("a", 1, 1.0, 2.0 - 1e-12), *rows[2:]]) == (4, 4, 0, 0)
    assert against(rows[1:]) == (4, 3, 1, 0)
    assert against([*rows, rows[3]]) == (4, 5, 0, 1)
    assert against([*rows[:3], ("c", 2, 1e9 + 10, -5.0)]) == (4, 4, 1, 1)
    assert against([]) == (4, 0, 4, 0)


def test_views_show_lost_doubled_and_altered_facts(spark, data_root, scratch):
    rows, complaints = _clean(spark, data_root)
    _publish(spark, rows, complaints, scratch)
    tables = Warehouse(spark, scratch).tables()
    fact, views = tables["fact_transactions"], load.analysis_views(tables)

    def differences(changed):
        result = parity.view_parity(load.analysis_views(tables | {"fact_transactions": changed}), views).collect()
        return {r.view_name: (r.only_in_view, r.only_in_ledger) for r in result}

    one = fact.where("transaction_id = 7")
    assert set(differences(fact).values()) == {(0, 0)}
    for changed in (fact.where("transaction_id <> 7"), fact.unionByName(one), fact.withColumn("amount", F.col("amount") + F.when(F.col("transaction_id") == 7, 1).otherwise(0))):
        assert differences(changed)["monthly_volume"] == (1, 1)


def test_alerts_do_not_depend_on_labels(spark, data_root):
    ledger = jobs.ledger(spark, f"{data_root}/sf0.001")
    limits = materialize(rules.amount_limits(ledger))
    alerts = rules.fraud_alerts(ledger, limits)
    relabelled = rules.fraud_alerts(ledger.withColumn("is_fraud", F.lit(True)), limits)
    assert sorted(map(repr, alerts.drop("is_fraud").collect())) == sorted(map(repr, relabelled.drop("is_fraud").collect())) != []
    card = {r.rule: r.flagged for r in rules.rule_scorecard(ledger, limits).collect()}
    assert card["flag_count >= 2"] == alerts.count()
    assert rules.fraud_alerts(ledger.limit(0), materialize(rules.amount_limits(ledger.limit(0)))).count() == 0


def test_fraud_rules_on_worked_numbers(spark):
    # 20 payments of 10 and one of 1000: median 10, mean 57.14, deviation 216.03, so only an amount above 705.2 fires R02
    rows = [("PAYMENT", 10.0, 5.0, -5.0)] * 20 + [("PAYMENT", 1000.0, 0.0, 0.5), (None, 11.0, 0.0, None), ("DEBIT", 12.0, 0.0, 1.5)]
    ledger = spark.createDataFrame(rows, "type string, amount double, new_balance_org double, balance_drain double")
    judged = rules.with_rules(ledger, materialize(rules.amount_limits(ledger))).where("flag_count > 0").orderBy("amount").collect()
    assert [(r.amount, r.r01, r.r02, r.r05, r.flag_count) for r in judged] == [(11.0, True, False, False, 1), (12.0, True, False, False, 1), (1000.0, True, True, True, 3)]


def test_streamed_alerts_survive_restarts_and_later_publications(spark, data_root, scratch):
    from ledgerlens.streaming.jobs import stream_fraud_alerts

    raw = spark.read.parquet(f"{data_root}/sf0.001/txn_log.parquet")
    published = ledger_rows(stage_transactions(spark.read.parquet(f"{data_root}/sf0.001/txn_clean.parquet")))
    source = os.path.join(scratch, "landing")
    for k in range(3):
        raw.where(F.col("source_row") % 3 == 2 - k).write.mode("append").parquet(source)
        for limits in (published, published.withColumn("amount", F.lit(0.0))):  # the second comes too late to count
            stream_fraud_alerts(spark, source, raw.schema, limits, f"{scratch}/alerts", f"{scratch}/checkpoint", max_files_per_trigger=1)
    got = spark.read.parquet(f"{scratch}/alerts")
    want = rules.fraud_alerts(ledger_rows(stage_transactions(raw)), materialize(rules.amount_limits(published))).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []
