"""Time-series operators that process every series of a long (key, time, value) table in one job."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import Z_995


def rolling_median(df: DataFrame, key: str, time: str, value: str, before: int = 5,
                   after: int = 4) -> DataFrame:
    """Centred rolling median over rows i-before .. i+after of each key's time-ordered rows.

    Null unless every row of the frame exists and is non-null. Each key's
    series is one window partition, bounded by its number of time points.
    """
    size = before + after + 1
    w = Window.partitionBy(key).orderBy(time).rowsBetween(-before, after)
    med = F.percentile(F.col(value), 0.5).over(w)
    full = (F.count(F.col(value)).over(w) == size)
    return df.withColumn("rolling_median", F.when(full, med))


def log_series(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """ln(value) in time order, leaving out rows whose value is null or not positive; adds ``t`` (0-based)."""
    s = df.where(F.col(value).isNotNull() & (F.col(value) > 0)) \
        .select(key, time, F.ln(F.col(value).cast("double")).alias("y"))
    w = Window.partitionBy(key).orderBy(time)
    return s.withColumn("t", F.row_number().over(w) - 1)


def lag_products(series: DataFrame, key: str, time: str, max_lag: int = 40) -> DataFrame:
    """Per key and lag k in 1..max_lag: sum of d[t] * d[t+k] with d the deviations from the key's mean.

    Also carries n and the lag-0 sum of squares. Lags come from ``lag`` over
    one window per key, then a single aggregate; keys x lags rows result.
    """
    w_all = Window.partitionBy(key)
    w = Window.partitionBy(key).orderBy(time)
    d = series.withColumn("d", F.col("y") - F.avg("y").over(w_all))
    lags = [F.lag("d", k).over(w).alias(f"l{k}") for k in range(1, max_lag + 1)]
    x = d.select(key, "d", *lags)
    sums = x.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("d") * F.col("d")).alias("s0"),
                              *[F.sum(F.col("d") * F.col(f"l{k}")).alias(f"s{k}") for k in range(1, max_lag + 1)])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("sk"))
                                 for k in range(1, max_lag + 1)]))
    return sums.select(key, "n", "s0", stacked.alias("_l")).select(key, "n", "s0", "_l.lag", "_l.sk")


def acf(series: DataFrame, key: str, time: str, max_lag: int = 40) -> DataFrame:
    """Autocorrelation per key and lag 1..min(max_lag, n - 1), with the 99 % band 2.576 / sqrt(n)."""
    lp = lag_products(series, key, time, max_lag)
    lp = lp.where(F.col("lag") <= F.least(F.lit(max_lag), F.col("n") - 1))
    return lp.select(key, F.col("lag").cast("int").alias("lag"),
                     F.try_divide(F.coalesce(F.col("sk"), F.lit(0.0)), F.col("s0")).alias("acf"),
                     (F.lit(Z_995) / F.sqrt(F.col("n"))).alias("band"), F.col("n").cast("long").alias("n"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r[1..K]; NaN from the first singular order."""
    K = len(r)
    out = np.full(K, np.nan)
    phi = np.zeros(K + 1)
    v = 1.0
    for k in range(1, K + 1):
        if not np.isfinite(v) or abs(v) <= 1e-12:  # with divisor n - k it may be negative
            break
        acc = r[k - 1] - np.dot(phi[1:k], r[k - 2::-1][:k - 1]) if k > 1 else r[0]
        pk = acc / v
        if not np.isfinite(pk):
            break
        new = phi.copy()
        new[k] = pk
        for j in range(1, k):
            new[j] = phi[j] - pk * phi[k - j]
        phi = new
        v = v * (1 - pk * pk)
        out[k - 1] = pk
    return out


def pacf(series: DataFrame, key: str, time: str, max_lag: int = 40) -> DataFrame:
    """Partial autocorrelation per key, lags 1..min(max_lag, n - 2), Yule-Walker by Durbin-Levinson.

    Autocovariances use divisor n - k, scaled by the lag-0 value with divisor
    n. The recursion runs per key on its at most ``max_lag`` aggregated rows.
    """
    lp = lag_products(series, key, time, max_lag)
    lp = lp.where(F.col("lag") <= F.least(F.lit(max_lag), F.col("n") - 2))
    r = lp.select(key, "lag", "n", F.try_divide(F.try_divide(F.coalesce("sk", F.lit(0.0)), F.col("n") - F.col("lag")),
                                                F.try_divide(F.col("s0"), F.col("n"))).alias("r"))
    key_type = dict(series.dtypes)[key]
    schema = f"{key} {key_type}, lag int, pacf double, band double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        rr = pdf["r"].to_numpy(dtype=float)
        p = _durbin_levinson(np.nan_to_num(rr, nan=np.nan)) if len(rr) else np.array([])
        n = float(pdf["n"].iloc[0]) if len(pdf) else 1.0
        return pd.DataFrame({key: pdf[key].to_numpy(), "lag": pdf["lag"].astype("int32").to_numpy(),
                             "pacf": np.where(np.isfinite(p), p, np.nan),
                             "band": np.full(len(pdf), Z_995 / np.sqrt(n))})

    out = r.groupBy(key).applyInPandas(solve, schema)
    return out.withColumn("pacf", F.when(~F.isnan("pacf"), F.col("pacf")))


def trend(df: DataFrame, key: str, x: str, y: str, tolerance: float = 0.0) -> DataFrame:
    """Least-squares slope of y on x per key, labelled up, down or flat (|slope| <= tolerance)."""
    ok = F.col(y).isNotNull() & F.col(x).isNotNull()
    # keys without a usable point keep their row
    out = df.groupBy(key).agg(F.count_if(ok).alias("n_points"), F.regr_slope(F.col(y), F.col(x)).alias("_s"),
                              F.var_pop(F.when(ok, F.col(x))).alias("_vx"))
    slope = F.when((F.col("n_points") >= 2) & (F.col("_vx") > 0), F.col("_s"))
    out = out.withColumn("slope", slope)
    direction = (F.when(F.col("slope").isNull(), F.lit(None).cast("string"))
                 .when(F.col("slope") > tolerance, "up").when(F.col("slope") < -tolerance, "down")
                 .otherwise("flat"))
    return out.select(key, "n_points", "slope", direction.alias("direction"))


# ---- ARMA fit and forecast -------------------------------------------------

def hannan_rissanen(y: np.ndarray, p: int, q: int, long_ar: int | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    """ARMA(p, q) with intercept by Hannan-Rissanen two-stage least squares.

    Returns (ar coefficients, ma coefficients, intercept). Raises on too
    little data or a singular design.
    """
    n = len(y)
    m = long_ar or max(p + q, min(int(np.ceil(np.log(n) ** 2)), n // 4))
    if n < m + max(p, q) + 10:
        raise ValueError("series too short")
    # stage 1: long autoregression for the innovations
    X1 = np.column_stack([np.ones(n - m)] + [y[m - j:n - j] for j in range(1, m + 1)])
    b1, *_ = np.linalg.lstsq(X1, y[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = y[m:] - X1 @ b1
    # stage 2: regress on lagged values and lagged innovations
    s = m + max(p, q)
    cols = [np.ones(n - s)] + [y[s - j:n - j] for j in range(1, p + 1)] + [e[s - j:n - j] for j in range(1, q + 1)]
    X2 = np.column_stack(cols)
    if np.linalg.matrix_rank(X2) < X2.shape[1]:
        raise ValueError("singular design")
    b2, *_ = np.linalg.lstsq(X2, y[s:], rcond=None)
    c, ar, ma = b2[0], b2[1:1 + p], b2[1 + p:]
    return ar, ma, float(c)


def arma_forecast(y: np.ndarray, ar: np.ndarray, ma: np.ndarray, c: float, horizon: int) -> np.ndarray:
    """Dynamic forecast: future innovations zero, past ones from the fitted recursion."""
    p, q = len(ar), len(ma)
    n = len(y)
    e = np.zeros(n)
    for t in range(n):
        pred = c + sum(ar[j] * y[t - 1 - j] for j in range(p) if t - 1 - j >= 0) \
            + sum(ma[j] * e[t - 1 - j] for j in range(q) if t - 1 - j >= 0)
        e[t] = y[t] - pred
    hist = list(y)
    errs = list(e)
    out = []
    for _ in range(horizon):
        pred = c + sum(ar[j] * hist[-1 - j] for j in range(p)) + sum(ma[j] * errs[-1 - j] for j in range(q))
        hist.append(pred)
        errs.append(0.0)
        out.append(pred)
    return np.array(out)


def forecast(series: DataFrame, key: str, time: str, p: int = 5, q: int = 1, horizon: int = 24,
             min_points: int = 30) -> DataFrame:
    """Fit ARMA(p, q) to each key's series ``y`` and forecast ``horizon`` days after its last date.

    One group per series (bounded by its number of days). Short series and
    failed or non-finite fits keep their rows, with null forecasts and status
    'failed'. Columns: key, step, forecast_date, log_forecast, status, ar, ma.
    """
    key_type = dict(series.dtypes)[key]
    schema = T.StructType([
        T.StructField(key, T._parse_datatype_string(key_type)), T.StructField("step", T.IntegerType()),
        T.StructField("forecast_date", T.DateType()), T.StructField("log_forecast", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("ar", T.ArrayType(T.DoubleType())), T.StructField("ma", T.ArrayType(T.DoubleType()))])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        y = pdf["y"].to_numpy(dtype=float)
        last = pd.Timestamp(pdf[time].iloc[-1])
        dates = [(last + pd.Timedelta(days=s)).date() for s in range(1, horizon + 1)]
        status, vals, ar, ma = "failed", [None] * horizon, None, None
        if len(y) >= min_points:
            try:
                a, m, c = hannan_rissanen(y, p, q)
                f = arma_forecast(y, a, m, c, horizon)
                if np.all(np.isfinite(f)) and np.all(np.abs(f) < 1e6):
                    status, vals, ar, ma = "ok", list(f), list(a), list(m)
            except (ValueError, np.linalg.LinAlgError):
                pass
        return pd.DataFrame({key: [pdf[key].iloc[0]] * horizon, "step": list(range(1, horizon + 1)),
                             "forecast_date": dates, "log_forecast": vals, "status": [status] * horizon,
                             "ar": [ar] * horizon, "ma": [ma] * horizon})

    return series.select(key, time, "y").groupBy(key).applyInPandas(fit, schema)
