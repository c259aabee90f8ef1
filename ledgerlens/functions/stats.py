"""Statistical expressions: moment corrections and Student's t tail probability.

The NumPy functions compute the same tail probability outside Spark (used to
check the Spark expression)."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def corrected_skewness(g1: Column, n: Column) -> Column:
    """Bias-corrected sample skewness from Spark's population g1:
    g1 * sqrt(n(n-1)) / (n-2); null for n < 3."""
    n = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_excess_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected excess kurtosis from Spark's population excess g2:
    ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); null for n < 4."""
    n = n.cast("double")
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the regularized incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 400):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        if np.all(np.abs(delta - 1.0) < 1e-16):
            break
    return h


def regularized_incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays, with the usual symmetry switch for convergence."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    lg = np.vectorize(math.lgamma)
    out = np.full(x.shape, np.nan)
    ok = (x >= 0) & (x <= 1) & (a > 0) & (b > 0)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        front = np.exp(lg(ai + bi) - lg(ai) - lg(bi) + ai * np.log(xi) + bi * np.log1p(-xi))
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = res
    return out


def t_test_p_values(r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Two-sided p-value of a correlation r over n pairs (Student's t, n - 2 df).

    With t = r sqrt((n-2)/(1-r^2)) the tail is I_{1-r^2}((n-2)/2, 1/2).
    Null (NaN) for n < 3 or an undefined r.
    """
    r = np.asarray(r, dtype=float)
    n = np.asarray(n, dtype=float)
    nu = n - 2.0
    c = 1.0 - r * r
    p = np.full(r.shape, np.nan)
    valid = np.isfinite(r) & (nu >= 1) & (np.abs(r) <= 1.0)
    if valid.any():
        p[valid] = regularized_incomplete_beta(nu[valid] / 2.0, np.full(valid.sum(), 0.5), np.clip(c[valid], 0.0, 1.0))
    return p


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a sample correlation r over n pairs, in Spark SQL.

    Student's t with integer nu = n - 2 degrees of freedom has a finite series
    (Abramowitz and Stegun 26.7.3-4). With a = |r|, c = 1 - r^2, o = nu mod 2,
    u_0 = 1, u_j = u_(j-1) c (2j - 1 + o) / (2j + o) and S the sum of u_j for
    j = 0 .. nu div 2 - 1: for even nu, p = 1 - a S; for odd nu,
    p = 1 - (2/pi)(asin a + a sqrt(c) S), with S = 0 when nu = 1.
    The series runs JVM-side with cost linear in n; it is applied to
    aggregated rows only. Null for n < 3 or a null r.
    """
    nu = (n - 2).cast("long")
    a = F.least(F.lit(1.0), F.abs(r).cast("double"))  # rounding can take r past 1
    c = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    odd = (nu % 2).cast("double")
    terms = (F.floor(nu / 2) - 1).cast("int")

    def step(acc: Column, j: Column) -> Column:
        jd = j.cast("double")
        u = acc["u"] * c * (2 * jd - 1 + odd) / (2 * jd + odd)
        return F.struct(u.alias("u"), (acc["s"] + u).alias("s"))

    series = F.aggregate(
        F.sequence(F.lit(1), F.greatest(terms, F.lit(1))),
        F.struct(F.lit(1.0).alias("u"), F.lit(1.0).alias("s")),
        step,
        lambda acc: acc["s"],
    )
    total = F.when(terms >= 1, series).otherwise(F.lit(1.0))
    even_p = F.lit(1.0) - a * total
    odd_total = F.when(nu == 1, F.lit(0.0)).otherwise(total)
    odd_p = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(a) + a * F.sqrt(c) * odd_total)
    p = F.when(odd == 0, even_p).otherwise(odd_p)
    return F.when(r.isNotNull() & (n >= 3), F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))
