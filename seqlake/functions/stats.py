"""Multiple-testing corrections and exact discrete tails.

Corrections are window expressions partitioned by the test family (a
comparison, a grid cell), so each family is sorted on its own executor.
The hypergeometric and Fisher computations run as Arrow-batched pandas UDFs,
vectorised with NumPy across the rows of a batch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def with_bh(df: DataFrame, keys, p_col: str = "pvalue", out_col: str = "bh",
            tie_col: str | None = None) -> DataFrame:
    """Add Benjamini-Hochberg adjusted p-values within each ``keys`` family.

    Null p-values stay null and do not count toward m.  The adjusted value is
    the running minimum of p*m/i from the largest p down, capped at 1, so tied
    p-values share one adjusted value.
    """
    keys = list(keys)
    tested = df.filter(F.col(p_col).isNotNull())
    order = [F.col(p_col).desc()] + ([F.col(tie_col)] if tie_col else [])
    fam = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (tested
              .withColumn("_m", F.count("*").over(fam))
              .withColumn("_i", F.col("_m") - F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) + 1))
    adjusted = ranked.withColumn(
        out_col, F.least(F.lit(1.0), F.min(F.col(p_col) * F.col("_m") / F.col("_i")).over(running)))
    return adjusted.drop("_m", "_i")


def with_storey_q(df: DataFrame, keys, p_col: str = "pvalue", bh_col: str = "bh",
                  lam: float = 0.05, out_col: str = "q", pi0_col: str = "pi0") -> DataFrame:
    """Add Storey's pi0 (at a single lambda) and q = pi0 * BH within each family."""
    fam = Window.partitionBy(*keys)
    m = F.count(p_col).over(fam)
    above = F.count(F.when(F.col(p_col) >= lam, 1)).over(fam)
    pi0 = F.least(F.lit(1.0), above / ((1.0 - lam) * m))
    return df.withColumn(pi0_col, pi0).withColumn(out_col, F.col(pi0_col) * F.col(bh_col))


# --- special functions (NumPy, vectorised) --------------------------------------------

# Lanczos approximation (g = 7, 9 terms) for log-gamma of positive arguments.
_LANCZOS_G = 7.0
_LANCZOS = np.array([
    0.99999999999980993, 676.5203681218851, -1259.1392167224028,
    771.32342877765313, -176.61502916214059, 12.507343278686905,
    -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7,
])


def lgamma(x):
    """log Gamma(x) for x > 0, element-wise on NumPy arrays."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    a = np.full_like(z, _LANCZOS[0])
    for k in range(1, 9):
        a = a + _LANCZOS[k] / (z + k)
    t = z + _LANCZOS_G + 0.5
    big = 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(a)
    with np.errstate(divide="ignore", invalid="ignore"):
        refl = math.log(math.pi) - np.log(np.abs(np.sin(math.pi * x))) - big
    return np.where(small, refl, big)


def log_choose(n, k):
    n = np.asarray(n, dtype=float)
    k = np.asarray(k, dtype=float)
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def log_hypergeom_upper(k, N, M, n):
    """log P(X >= k) for X ~ Hypergeometric(population N, successes M, draws n).

    Terms are summed in log space as the term-ratio recurrence gives them, all
    rows together, so p-values far below the smallest double keep their order.
    """
    k = np.asarray(k, dtype=float)
    N = np.asarray(N, dtype=float)
    M = np.asarray(M, dtype=float)
    n = np.asarray(n, dtype=float)
    lo = np.maximum(0.0, n - (N - M))
    hi = np.minimum(n, M)
    x = np.maximum(k, lo)
    valid = x <= hi
    with np.errstate(divide="ignore", invalid="ignore"):
        term = np.where(valid, log_choose(M, x) + log_choose(N - M, n - x) - log_choose(N, n), -np.inf)
        total = term.copy()
        for _ in range(int(np.max(np.where(valid, hi - x, 0), initial=0))):
            ratio = ((M - x) * (n - x)) / ((x + 1.0) * (N - M - n + x + 1.0))
            term = np.where(x < hi, term + np.log(ratio), -np.inf)
            total = np.logaddexp(total, term)
            x = x + 1.0
    return np.where(k <= lo, 0.0, np.minimum(0.0, total))


def hypergeom_upper(k, N, M, n):
    """P(X >= k); 0 where it is below the smallest double."""
    return np.exp(log_hypergeom_upper(k, N, M, n))


@pandas_udf(T.DoubleType())
def hypergeom_upper_udf(k: pd.Series, N: pd.Series, M: pd.Series, n: pd.Series) -> pd.Series:
    """Column form of :func:`hypergeom_upper`."""
    return pd.Series(hypergeom_upper(k.to_numpy(float), N.to_numpy(float),
                                     M.to_numpy(float), n.to_numpy(float)))


def fisher_greater(a, b, c, d):
    """One-sided (greater) Fisher exact p for tables [[a, b], [c, d]]."""
    a, b, c, d = (np.asarray(v, dtype=float) for v in (a, b, c, d))
    return hypergeom_upper(a, a + b + c + d, a + b, a + c)


def _odds_ratio_one(a: float, b: float, c: float, d: float) -> float:
    """Conditional maximum-likelihood odds ratio of one 2x2 table.

    Solves E[X | psi] = a under Fisher's noncentral hypergeometric
    distribution by bisection on log(psi).
    """
    N, M, n = a + b + c + d, a + b, a + c
    lo, hi = max(0.0, n - (N - M)), min(n, M)
    if a <= lo and a >= hi:
        return float("nan")
    if a <= lo:
        return 0.0
    if a >= hi:
        return float("inf")
    xs = np.arange(lo, hi + 1.0)
    logd = log_choose(M, xs) + log_choose(N - M, n - xs)

    def mean(lpsi):
        w = logd + xs * lpsi
        w = np.exp(w - w.max())
        return float((xs * w).sum() / w.sum())

    left, right = -60.0, 60.0
    for _ in range(100):
        mid = 0.5 * (left + right)
        if mean(mid) < a:
            left = mid
        else:
            right = mid
        if right - left < 1e-10:
            break
    return math.exp(0.5 * (left + right))


def odds_ratio_mle(a, b, c, d, chunk: int = 256) -> np.ndarray:
    """:func:`_odds_ratio_one` for many tables at once.

    Rows are bisected together in chunks of similar support width, so each
    step is one array operation over the chunk instead of a Python loop per
    table.  Every row starts from the same bracket and takes the same number
    of halvings, so the results equal the one-table version.
    """
    a, b, c, d = (np.asarray(v, dtype=float) for v in (a, b, c, d))
    N, M, n = a + b + c + d, a + b, a + c
    lo, hi = np.maximum(0.0, n - (N - M)), np.minimum(n, M)
    out = np.full(a.shape, np.nan)
    out[(a <= lo) & ~(a >= hi)] = 0.0
    out[(a >= hi) & ~(a <= lo)] = np.inf
    inner = np.nonzero((a > lo) & (a < hi))[0]
    inner = inner[np.argsort(hi[inner] - lo[inner], kind="stable")]
    for begin in range(0, len(inner), chunk):
        rows = inner[begin:begin + chunk]
        width = int(np.max(hi[rows] - lo[rows])) + 1
        xs = lo[rows, None] + np.arange(width)[None, :]
        valid = xs <= hi[rows, None]
        xs = np.where(valid, xs, lo[rows, None])
        with np.errstate(invalid="ignore"):
            logd = log_choose(M[rows, None], xs) + log_choose(N[rows, None] - M[rows, None], n[rows, None] - xs)
        logd = np.where(valid, logd, -np.inf)
        left = np.full(len(rows), -60.0)
        right = np.full(len(rows), 60.0)
        for _ in range(100):
            mid = 0.5 * (left + right)
            w = logd + xs * mid[:, None]
            w = np.exp(w - w.max(axis=1, keepdims=True))
            mean = (xs * w).sum(axis=1) / w.sum(axis=1)
            below = mean < a[rows]
            left = np.where(below, mid, left)
            right = np.where(below, right, mid)
            if right[0] - left[0] < 1e-10:
                break
        out[rows] = np.exp(0.5 * (left + right))
    return out


@pandas_udf(T.StructType([T.StructField("p", T.DoubleType()), T.StructField("neg_log10_p", T.DoubleType()),
                           T.StructField("odds", T.DoubleType())]))
def fisher_udf(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
    """One-sided Fisher p, its -log10 and conditional-MLE odds ratio per row."""
    av, bv, cv, dv = (s.to_numpy(float) for s in (a, b, c, d))
    log_p = log_hypergeom_upper(av, av + bv + cv + dv, av + bv, av + cv)
    return pd.DataFrame({"p": np.exp(log_p), "neg_log10_p": np.abs(log_p) / math.log(10), "odds": odds_ratio_mle(av, bv, cv, dv)})


def neg_log10(col: Column) -> Column:
    """-log10(x), null for x <= 0."""
    return F.when(col > 0, F.lit(0.0) - F.log10(col))


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - betainc(b, a, 1.0 - x)
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2.0 * m - 1.0) * (a + 2.0 * m))
        else:
            num = -(a + m) * (a + b + m) * x / ((a + 2.0 * m) * (a + 2.0 * m + 1.0))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0) / a


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    if not math.isfinite(df) or df > 1e7:
        return math.erfc(abs(t) / math.sqrt(2.0))
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def normal_two_sided(z):
    """Two-sided normal p-values, element-wise."""
    z = np.abs(np.asarray(z, dtype=float))
    return np.array([math.erfc(v / math.sqrt(2.0)) if np.isfinite(v) else np.nan for v in z.ravel()]
                    ).reshape(z.shape)
