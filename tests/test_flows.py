"""Money followed from one transaction to the next. All transactions are made up for the tests."""

import random

from pyspark.sql import functions as F

from ledgerlens.plans import flows
from ledgerlens.plans.cutoffs import tuned_amount_cutoffs

LINE = "source_row long, step int, type string, amount double, name_orig string, name_dest string, is_fraud int"


def reached(lines):
    """Every trail followed hour by hour: the earliest hour and the fewest payments for each account."""
    moves = {(*((d, o) if t == "CASH_IN" else (o, d)), step, fraud == 1) for _, step, t, _, o, d, fraud in lines if o and d}
    trails = {(payee, step): 1 for _, payee, step, fraud in moves if fraud}
    for payer, payee, step, _ in sorted(moves, key=lambda m: m[2]):
        hops = [n + 1 for (account, at), n in trails.items() if account == payer and at < step]
        if hops:
            trails[payee, step] = min([*hops, trails.get((payee, step), len(lines))])
    accounts = {a for a, _ in trails}
    return {a: (min(s for b, s in trails if b == a), min(n for (b, _), n in trails.items() if b == a)) for a in accounts}


def trace(spark, lines):
    return {r["account"]: (r["first_step"], r["hops"]) for r in flows.stolen_money_trace(spark.createDataFrame(lines, LINE)).collect()}


def test_trace_equals_following_every_trail(spark):
    rng = random.Random(11)
    names = [None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    lines = [
        (i, rng.randrange(1, 25), rng.choice(["TRANSFER", "CASH_IN", None]), 1.0, rng.choice(names), rng.choice(names), rng.choice([0] * 20 + [None, 1]))
        for i in range(90)
    ]
    found = trace(spark, lines + lines[:30])
    assert found == reached(lines)
    assert max(hops for _, hops in found.values()) > 2


def test_money_moves_on_in_a_later_hour_only(spark):
    lines = [(1, 5, "TRANSFER", 1.0, "A", "B", 1), (2, 5, "TRANSFER", 1.0, "B", "C", 0), (3, 6, "CASH_IN", 1.0, "D", "B", 0)]
    assert trace(spark, lines) == {"B": (5, 1), "D": (6, 2)}
    assert trace(spark, lines[1:]) == {}


def test_velocity_counts_earlier_hours_only(spark):
    lines = [(i, step, "PAYMENT", 10.0, f"S{i}", "shop", 0) for i, step in enumerate([1, 1, 25, 26])] + [(4, 26, "PAYMENT", 7.0, None, "else", 0)]
    ledger = spark.createDataFrame(lines, LINE).withColumn("transaction_id", F.col("source_row"))
    found = sorted(tuple(r) for r in flows.transaction_velocity(ledger).collect())
    assert found == [(0, 0, 0, 0, 0), (1, 0, 0, 0, 0), (2, 0, 0, 2, 20), (3, 0, 0, 1, 10), (4, 0, 0, 0, 0)]


def test_withdrawal_takes_the_latest_transfer(spark):
    lines = [
        (1, 1, "TRANSFER", 50.0, "A", "X", 1),
        (2, 3, "TRANSFER", 50.0, "B", "X", 0),
        (3, 3, "TRANSFER", 50.0, "C", "X", 1),
        (4, 4, "TRANSFER", 51.0, "D", "X", 0),
        (5, 2, "CASH_OUT", 50.0, "E", "Y", 1),
        (6, 27, "CASH_OUT", 50.0, "F", "Y", None),
        (6, 27, "CASH_OUT", 50.0, "F", "Y", None),
        (7, 28, "CASH_OUT", 50.0, "G", "Y", 1),
        (8, 3, "CASH_OUT", 0.0, "H", "Y", 0),
        (9, 3, "TRANSFER", 0.0, "H", "Y", 0),
    ]
    found = sorted(tuple(r) for r in flows.cashed_out_transfers(spark.createDataFrame(lines, LINE)).collect())
    assert found == [(5, 1, 50.0, 1, "A", "E", True), (6, 3, 50.0, 24, "C", "F", False)]


def test_cutoff_takes_the_highest_of_equally_good_amounts(spark):
    rows = [("T", a, f) for a, f in [(10.0, False), (20.0, True), (20.0, False), (30.0, False), (40.0, True)]] + [("P", 5.0, None)]
    (best,) = tuned_amount_cutoffs(spark.createDataFrame(rows, "type string, amount double, is_fraud boolean")).collect()
    assert tuple(best) == ("T", 40.0, 1, 1, 1.0, 0.5, 2 / 3)
