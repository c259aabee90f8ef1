"""Column expressions of the ledger: simulated time, balance drain, log amount, rates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
DAYS_PER_SIM_MONTH = 30


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(col: Column | str, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, as an int column."""
    return F.floor(_c(col) / F.lit(float(divisor))).cast("int")


def sim_day(step: Column | str = "step") -> Column:
    """Simulated day of an hour counter starting at 1: (step - 1) div 24 + 1."""
    return (int_div(_c(step) - 1, HOURS_PER_DAY) + 1).cast("int")


def sim_week(step: Column | str = "step") -> Column:
    """Simulated week: (step - 1) div 168 + 1."""
    return (int_div(_c(step) - 1, HOURS_PER_WEEK) + 1).cast("int")


def hour_of_day(step: Column | str = "step") -> Column:
    """Hour within the simulated day: (step - 1) mod 24, in 0..23."""
    return F.pmod(_c(step) - 1, F.lit(HOURS_PER_DAY)).cast("int")


def sim_month(step: Column | str = "step") -> Column:
    """30-day simulated month of a step: floor((sim_day - 1) / 30) + 1."""
    return (int_div(sim_day(step) - 1, DAYS_PER_SIM_MONTH) + 1).cast("int")


def balance_drain(
    old_balance: Column | str = "old_balance_org",
    new_balance: Column | str = "new_balance_org",
    amount: Column | str = "amount",
) -> Column:
    """Old sender balance minus new sender balance minus amount, in that order.

    The formula assumes an outflow, so a consistent inflow shows -2 x amount.
    Null when any operand is null.
    """
    return _c(old_balance) - _c(new_balance) - _c(amount)


def log_amount(amount: Column | str = "amount") -> Column:
    """ln(1 + amount); null when the amount is null or at most -1."""
    a = _c(amount)
    return F.when(a > F.lit(-1.0), F.log1p(a))


def nan_to_null(col: Column | str) -> Column:
    """Turn floating NaN into SQL null (Spark orders NaN above every number)."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def flag_to_bool(col: Column | str) -> Column:
    """0/1 flag to boolean; null stays null."""
    return _c(col).cast("boolean")


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def fraction(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_true(col: Column | str) -> Column:
    """True only for true; false and null count as false."""
    return F.coalesce(_c(col), F.lit(False))


def normal_density(x: Column, mean: Column, sd: Column) -> Column:
    """Normal probability density at x."""
    z = (x - mean) / sd
    return F.exp(-(z * z) / F.lit(2.0)) / (sd * F.lit(math.sqrt(2.0 * math.pi)))
