"""A/B test readouts: Welch t tests, intervals and proportion z statistics per segment.

All segments are tested in one job: one conditional aggregate computes
count, mean and sample variance per arm for every (dimension, level); the
statistics are then closed-form column expressions on those few rows.
Differences are control minus treatment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import stats
from .segments import explode_dimensions


def arm_moments(df: DataFrame, value: str, arm: str, group_cols: Sequence[str],
                control=0, treatment=1) -> DataFrame:
    """n, mean and sample variance of ``value`` per arm (nulls ignored) per group."""
    v = F.col(value)
    a = F.col(arm)
    aggs = []
    for tag, lvl in (("0", control), ("1", treatment)):
        vv = F.when(a == F.lit(lvl), v)
        aggs += [F.count(vv).alias(f"n{tag}"), F.avg(vv).alias(f"m{tag}"),
                 F.var_samp(vv).alias(f"v{tag}")]
    return df.groupBy(*group_cols).agg(*aggs)


def welch_columns(n0: Column, m0: Column, v0: Column, n1: Column, m1: Column, v1: Column,
                  level: float = 0.95) -> dict[str, Column]:
    """Welch statistics from arm moments; null when an arm has < 2 rows or zero SE."""
    a = v0 / n0
    b = v1 / n1
    se2 = a + b
    ok = (n0 >= 2) & (n1 >= 2) & (se2 > 0)
    diff = m0 - m1
    t = F.when(ok, diff / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / (a * a / (n0 - 1) + b * b / (n1 - 1)))
    return {"diff": diff, "t": t, "df": dof, "se": F.when(ok, F.sqrt(se2)), "level": F.lit(level)}


def welch_test(df: DataFrame, value: str, arm: str, group_cols: Sequence[str] = (),
               level: float = 0.95) -> DataFrame:
    """Welch t test of ``value``, control minus treatment, per group.

    Columns: group columns, n_control, n_treatment, mean_control,
    mean_treatment, diff, t, df, p_value, ci_low, ci_high.
    """
    m = arm_moments(df, value, arm, group_cols)
    w = welch_columns(F.col("n0"), F.col("m0"), F.col("v0"), F.col("n1"), F.col("m1"), F.col("v1"), level)
    out = m.select(*group_cols, F.col("n0").alias("n_control"), F.col("n1").alias("n_treatment"),
                   F.col("m0").alias("mean_control"), F.col("m1").alias("mean_treatment"),
                   w["diff"].alias("diff"), w["t"].alias("t"), w["df"].alias("df"),
                   w["se"].alias("_se"))
    q = stats.t_quantile(F.lit(0.5 + level / 2), F.col("df"))
    out = out.withColumn("p_value", stats.t_two_sided_p(F.col("t"), F.col("df"))) \
        .withColumn("_q", q) \
        .withColumn("ci_low", F.col("diff") - F.col("_q") * F.col("_se")) \
        .withColumn("ci_high", F.col("diff") + F.col("_q") * F.col("_se"))
    return out.drop("_q", "_se")


def welch_by_segment(df: DataFrame, value: str, arm: str, dims: Sequence,
                     include_all: bool = True, level: float = 0.95) -> DataFrame:
    """Welch tests overall and per (dimension, level) in one aggregate."""
    x = explode_dimensions(df, dims, include_all)
    return welch_test(x, value, arm, ["dimension", "level"], level)


def proportion_z(n0: Column, p0: Column, n1: Column, p1: Column) -> Column:
    """Unpooled two-proportion z: (p0 - p1) / sqrt(p0(1-p0)/n0 + p1(1-p1)/n1)."""
    se2 = p0 * (1 - p0) / n0 + p1 * (1 - p1) / n1
    ok = (n0 >= 2) & (n1 >= 2) & (se2 > 0)
    return F.when(ok, (p0 - p1) / F.sqrt(se2))


def verdict(t: Column, confidence: float = 0.95) -> Column:
    """One-sided decision that control beats treatment: t above the normal quantile."""
    if abs(confidence - 0.95) > 1e-12:
        from statistics import NormalDist
        z = NormalDist().inv_cdf(confidence)
    else:
        z = stats.Z_95_ONE_SIDED
    return F.coalesce(t > F.lit(z), F.lit(False))


def balance_check(df: DataFrame, experiment: str, arm: str, dims: Sequence[str], level: float = 0.05) -> DataFrame:
    """Pearson's chi-squared test, per experiment and dimension, that arms were dealt independently of its levels.

    A missing value is a level of its own. Statistic, p-value and verdict are null with one level or one arm.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dims]))
    cells = df.select(experiment, F.col(arm).alias("_arm"), pairs.alias("_p")).select(experiment, "_arm", "_p.*") \
        .groupBy(experiment, "dimension", "level", "_arm").agg(F.count(F.lit(1)).alias("_n"))
    key = [experiment, "dimension"]
    expected = F.sum("_n").over(Window.partitionBy(*key, "level")) * F.sum("_n").over(Window.partitionBy(*key, "_arm")) \
        / F.sum("_n").over(Window.partitionBy(*key))
    out = cells.withColumn("_e", expected).groupBy(*key).agg(
        F.sum("_n").alias("users"), F.count_distinct(F.struct("level")).alias("levels"),
        F.count_distinct("_arm").alias("_arms"),
        # combinations without users add their expected count, which is what the others leave of the total
        (F.sum((F.col("_n") - F.col("_e")) ** 2 / F.col("_e")) + F.sum("_n") - F.sum("_e")).alias("_chi2"))
    df_ = (F.col("levels") - 1) * (F.col("_arms") - 1)
    chi2 = F.when(df_ > 0, F.greatest(F.col("_chi2"), F.lit(0.0)))
    p = stats.chi_square_tail(chi2, df_)
    return out.select(*key, "users", "levels", chi2.alias("chi2"), df_.alias("df"), p.alias("p_value"),
                      (p >= level).alias("balanced"))
