"""Following money from one transaction to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import is_true
from ledgerlens.operators.ordered import with_previous
from ledgerlens.scratch import Scratch

#: Hours that the velocity of accounts and the pairing of withdrawals look back.
LOOK_BACK = 24
#: A balance may differ by this much from the one before without counting as a break.
TOLERANCE = 1.0


def _traffic(ledger: DataFrame, name: str, role: str, hours: int) -> DataFrame:
    """For each account and hour in which it occurs as ``name``: its transactions in the hours before.

    Rows are summed up by hour first, so even the busiest account has no more rows in its window than there are hours.
    """
    hourly = ledger.where(F.col(name).isNotNull() & F.col("step").isNotNull()).groupBy(name, "step").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
    before = Window.partitionBy(name).orderBy("step").rangeBetween(-hours, -1)
    return hourly.select(name, "step", F.sum("_n").over(before).alias(f"{role}_count"), F.sum("_sum").over(before).alias(f"{role}_amount"))


def transaction_velocity(ledger: DataFrame, hours: int = LOOK_BACK) -> DataFrame:
    """How often and how much each transaction's sender sent, and its receiver received, in the ``hours`` before its own.

    Transactions of the same hour don't count. Without any the count and the amount are 0, as they are for a missing name.

    :param ledger: numbered ledger rows. They are read several times, so they should be a written table.
    """
    rows = ledger.select("transaction_id", "step", "name_orig", "name_dest")
    sent, received = _traffic(ledger, "name_orig", "sender", hours), _traffic(ledger, "name_dest", "receiver", hours)
    joined = rows.join(sent, ["name_orig", "step"], "left").join(received, ["name_dest", "step"], "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("sender_count", "receiver_count")}
    amounts = {c: F.coalesce(c, F.lit(0.0)) for c in ("sender_amount", "receiver_amount")}
    return joined.withColumns(counts | amounts).select("transaction_id", "sender_count", "sender_amount", "receiver_count", "receiver_amount")


def latest_transfers(staged: DataFrame, hours: int = LOOK_BACK) -> DataFrame:
    """For each amount and hour in which cash was withdrawn: the latest transfer of that amount, at most ``hours`` before.

    Returns ``amount``, ``step`` and ``transfer``, a struct of the transfer's ``step``, ``source_row``, ``name_orig`` and ``is_fraud``.
    Each amount has one row for each hour at most, however common it is.
    """
    moved = staged.where((F.col("amount") > 0) & F.col("type").isin("TRANSFER", "CASH_OUT"))
    line = F.when(F.col("type") == "TRANSFER", F.struct("step", "source_row", "name_orig", "is_fraud"))
    hourly = moved.groupBy("amount", "step").agg(F.max_by(line, F.when(line.isNotNull(), F.col("source_row"))).alias("_transfer"), F.max(F.col("type") == "CASH_OUT").alias("_cash"))
    before = Window.partitionBy("amount").orderBy("step").rangeBetween(-hours, 0)
    latest = hourly.withColumn("transfer", F.last("_transfer", ignorenulls=True).over(before))
    return latest.where(F.col("_cash") & F.col("transfer").isNotNull()).select("amount", "step", "transfer")


def cashed_out_transfers(staged: DataFrame, hours: int = LOOK_BACK) -> DataFrame:
    """Each cash withdrawal with the latest transfer of exactly its amount in the ``hours`` before it or in its own hour.

    Stolen money is transferred to an account of the thief's and withdrawn there. The log doesn't link the two lines by name, only by the amount.
    Of several transfers in one hour the one with the highest line number counts. Withdrawals without a match are absent.

    :param staged: staged transactions; repeated deliveries of a line count once.
    """
    lines = staged.dropDuplicates(["source_row"])
    cash = lines.where(F.col("type") == "CASH_OUT").select("amount", "step", "source_row", "name_orig", "is_fraud")
    return cash.join(latest_transfers(lines, hours), ["amount", "step"]).select(
        F.col("source_row").alias("cash_out_row"),
        F.col("transfer.source_row").alias("transfer_row"),
        "amount",
        (F.col("step") - F.col("transfer.step")).alias("steps_between"),
        F.col("transfer.name_orig").alias("transfer_sender"),
        F.col("name_orig").alias("cash_out_sender"),
        is_true((F.col("is_fraud") == 1) & (F.col("transfer.is_fraud") == 1)).alias("both_fraud"),
    )


def account_statement_audit(staged: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Accounts with at least two postings, and where their balance doesn't go on from the posting before.

    A line is a posting to its sender and one to its receiver. An account's postings go by hour, then by line number, the sending side first.
    ``largest_gap`` is null if no two balances could be compared.

    :param staged: staged transactions; repeated deliveries of a line count once.
    """
    sides = [
        F.struct(F.col(name).alias("account"), F.lit(side).alias("side"), F.col(old).alias("before"), F.col(new).alias("after"))
        for side, name, old, new in ((0, "name_orig", "old_balance_org", "new_balance_org"), (1, "name_dest", "old_balance_dest", "new_balance_dest"))
    ]
    lines = staged.dropDuplicates(["source_row"]).select("step", "source_row", F.explode(F.array(*sides)).alias("posting"))
    postings = lines.select("step", "source_row", "posting.*").where(F.col("account").isNotNull())
    linked = with_previous(postings, ["account", "step", "source_row", "side"], ["account", "after"])
    gap = F.when(F.col("previous.account") == F.col("account"), F.abs(F.col("before") - F.col("previous.after")))
    broken = F.col("gap") > tolerance
    return (
        linked.select("account", "step", gap.alias("gap"))
        .groupBy("account")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_if(broken).alias("breaks"),
            F.min(F.when(broken, F.col("step"))).alias("first_break_step"),
            F.max("gap").alias("largest_gap"),
        )
        .where(F.col("postings") > 1)
    )


def stolen_money_trace(staged: DataFrame) -> DataFrame:
    """Accounts that money from a fraud can have reached: ``account``, ``first_step`` (the earliest hour) and ``hops`` (the fewest payments).

    Money moves on from an account in any later hour than it came. Each round follows the payments of accounts that were reached, or reached
    earlier, in the round before, and of these only payments that no earlier round could follow: each payment is followed once at most.
    There are no more rounds than hours in the log.
    """
    scratch = Scratch(staged.sparkSession, "trace")
    inflow = F.col("type").eqNullSafe("CASH_IN")
    payer = F.when(inflow, F.col("name_dest")).otherwise(F.col("name_orig"))
    payee = F.when(inflow, F.col("name_orig")).otherwise(F.col("name_dest"))
    moves = staged.select(payer.alias("payer"), payee.alias("account"), "step", is_true(F.col("is_fraud") == 1).alias("fraud")).dropna()
    payments = scratch.save(moves.groupBy("payer", "account", "step").agg(F.max("fraud").alias("fraud")), "payments")

    found = payments.where("fraud").groupBy("account").agg(F.min("step").alias("first_step"))
    latest = scratch.save(found.select("account", "first_step", F.lit(None).cast("int").alias("known"), F.lit(1).alias("hops")), "reached-1")
    reached, hops = latest, 1
    while latest.take(1):
        hops += 1
        source = latest.select(F.col("account").alias("payer"), "first_step", "known")
        onward = payments.join(source, "payer").where((F.col("step") > F.col("first_step")) & (F.col("known").isNull() | (F.col("step") <= F.col("known"))))
        paid = onward.groupBy("account").agg(F.min("step").alias("first_step"))
        so_far = reached.groupBy("account").agg(F.min("first_step").alias("known"))
        earlier = paid.join(so_far, "account", "left").where(F.col("known").isNull() | (F.col("first_step") < F.col("known")))
        latest = scratch.save(earlier.select("account", "first_step", "known", F.lit(hops).alias("hops")), f"reached-{hops}")
        reached = reached.unionByName(latest)
    return reached.groupBy("account").agg(F.min("first_step").alias("first_step"), F.min("hops").alias("hops"))
