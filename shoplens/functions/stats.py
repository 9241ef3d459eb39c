"""Distribution functions for test statistics.

Student's t tail probabilities run JVM-side through the regularized incomplete
beta function of the Apache Commons Math library that ships with Spark. The
t quantile (for confidence intervals) has no SQL form; it runs as a vectorized
pandas UDF, only ever on aggregated rows (one per segment).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal quantiles used by the readouts.
Z_95_ONE_SIDED = 1.6448536  # 0.95 quantile
Z_995 = 2.5758293  # 0.995 quantile, the two-sided 99 % band


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), null when any input is null or not finite."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & ~F.isnan(x) & ~F.isnan(a) & ~F.isnan(b)
    val = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                    x.cast("double"), a.cast("double"), b.cast("double")).cast("double")
    return F.when(ok, val)


def chi_square_tail(x: Column, dof: Column) -> Column:
    """P(X >= x) for a chi-squared variable with ``dof`` degrees of freedom; null where that is null or 0."""
    val = F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                    (dof / 2).cast("double"), (x / 2).cast("double")).cast("double")
    return F.when(x.isNotNull() & (dof > 0), val)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of a t statistic: I(df / (df + t^2); df / 2, 1 / 2)."""
    return regularized_beta(dof / (dof + t * t), dof / 2, F.lit(0.5))


def t_upper_tail(t: Column, dof: Column) -> Column:
    """P(T > t) for Student's t with ``dof`` degrees of freedom."""
    half = t_two_sided_p(t, dof) / 2
    return F.when(t >= 0, half).otherwise(F.lit(1.0) - half)


# ---- t quantile, numpy side -------------------------------------------------

def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 400):
        m2 = 2 * m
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
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def betainc(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularized incomplete beta I_x(a, b), vectorized."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    _lgamma = np.vectorize(math.lgamma, otypes=[float])
    x = np.clip(x, 0.0, 1.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        lbt = (_lgamma(a + b) - _lgamma(a) - _lgamma(b)).astype(float) \
            + a * np.log(np.where(x > 0, x, 1.0)) + b * np.log(np.where(x < 1, 1.0 - x, 1.0))
        bt = np.where((x == 0) | (x == 1), 0.0, np.exp(lbt))
        direct = x < (a + 1.0) / (a + b + 2.0)
        res_direct = bt * _betacf(a, b, np.where(direct, x, 0.5)) / a
        res_flip = 1.0 - bt * _betacf(b, a, np.where(direct, 0.5, 1.0 - x)) / b
    out = np.where(direct, res_direct, res_flip)
    out = np.where(x == 0, 0.0, np.where(x == 1, 1.0, out))
    return out


def t_cdf_np(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    t, dof = np.asarray(t, float), np.asarray(dof, float)
    tail = 0.5 * betainc(dof / 2.0, np.full_like(dof, 0.5), dof / (dof + t * t))
    return np.where(t >= 0, 1.0 - tail, tail)


def t_quantile_np(p: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Quantile of Student's t by bisection on the CDF (to about 1e-12)."""
    p, dof = np.asarray(p, float), np.asarray(dof, float)
    lo = np.full_like(dof, -1e4)
    hi = np.full_like(dof, 1e4)
    for _ in range(120):
        mid = (lo + hi) / 2
        below = t_cdf_np(mid, dof) < p
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    out = (lo + hi) / 2
    return np.where(np.isfinite(dof) & (dof > 0), out, np.nan)


def _t_quantile_series(p: pd.Series, dof: pd.Series) -> pd.Series:
    mask = p.notna() & dof.notna()
    out = pd.Series(np.nan, index=p.index)
    if mask.any():
        out[mask] = t_quantile_np(p[mask].to_numpy(float), dof[mask].to_numpy(float))
    return out


def t_quantile(p: Column | float, dof: Column) -> Column:
    """Column of the ``p`` quantile of Student's t; null where ``dof`` is null."""
    pc = p if isinstance(p, Column) else F.lit(float(p))
    q = F.pandas_udf(_t_quantile_series, "double")(pc, dof)
    return F.when(dof.isNotNull() & ~F.isnan(dof), F.when(~F.isnan(q), q))
