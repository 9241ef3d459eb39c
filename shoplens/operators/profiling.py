"""Data profiling: completeness, summary statistics, key checks, join coverage and correlations.

Each table is profiled by one aggregate over a single scan, and percentiles by
sorting the counted values of all its numeric columns across tasks; the
per-column results are unpivoted into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .evaluation import running_sums

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def present(c: Column, dtype: T.DataType) -> Column:
    """Not missing: non-null; finite for floats; not empty or blank for text."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    if isinstance(dtype, T.StringType):
        return c.isNotNull() & (F.trim(c) != "")
    return c.isNotNull()


def _iso(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, present, pct_present, numeric summary and ISO min/max for times."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    specs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        ok = present(c, f.dataType)
        aggs.append(F.count_if(ok).alias(f"_p{i}"))
        if isinstance(f.dataType, _NUMERIC):
            v = F.when(ok, c.cast("double"))
            aggs += [F.avg(v).alias(f"_mean{i}"), F.stddev_samp(v).alias(f"_sd{i}"), F.min(v).alias(f"_min{i}"),
                     F.max(v).alias(f"_max{i}")]
            specs.append((i, f.name, "num"))
        elif isinstance(f.dataType, _TIMES):
            aggs += [F.min(c).alias(f"_tmin{i}"), F.max(c).alias(f"_tmax{i}")]
            specs.append((i, f.name, "time"))
        else:
            specs.append((i, f.name, "other"))
    a = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = []
    for i, name, kind in specs:
        types = dict((fld.name, fld.dataType) for fld in df.schema.fields)
        if kind == "num":
            stats = [F.col(f"_mean{i}"), F.col(f"_sd{i}"), F.col(f"_min{i}"), F.col(f"_max{i}"), null_s, null_s]
        elif kind == "time":
            stats = [null_d] * 4 + [_iso(F.col(f"_tmin{i}"), types[name]), _iso(F.col(f"_tmax{i}"), types[name])]
        else:
            stats = [null_d] * 4 + [null_s, null_s]
        names = ["mean", "stddev", "min", "max", "min_text", "max_text"]
        rows.append(F.struct(F.lit(name).alias("column_name"), F.col(f"_p{i}").alias("present"),
                             *[s.alias(n) for s, n in zip(stats, names)]))
    out = a.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("_c")).select("rows", "_c.*")
    numeric = {f.name: F.when(present(F.col(f"`{f.name}`"), f.dataType), F.col(f"`{f.name}`").cast("double"))
               for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)}
    if numeric:
        out = out.join(percentiles(df, numeric, {"p25": 0.25, "p50": 0.5, "p75": 0.75}), "column_name", "left")
    else:
        out = out.select("*", *[null_d.alias(p) for p in ("p25", "p50", "p75")])
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "present",
                      (100 * F.try_divide(F.col("present"), F.col("rows"))).alias("pct_present"),
                      "mean", "stddev", "min", "p25", "p50", "p75", "max", "min_text", "max_text")


def percentiles(df: DataFrame, values: dict[str, Column], fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles, interpolated linearly, of several value columns: column_name and one column per fraction.

    Equal values are counted first and the distinct ones sorted across tasks, so a column of ids fits too.
    """
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), v.alias("v")) for n, v in values.items()]))
    counts = df.select(each.alias("_v")).select("_v.*").where(F.col("v").isNotNull()) \
        .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    upto = running_sums(counts, [F.col("column_name").asc(), F.col("v").asc()], ["n"])
    size = upto.groupBy("column_name").agg(F.min(F.col("n_cum") - F.col("n")).alias("_before"), F.sum("n").alias("_size"))
    x = upto.join(F.broadcast(size), "column_name").withColumn("_end", F.col("n_cum") - F.col("_before"))
    found, out = [], []
    for name, p in fractions.items():
        at = F.lit(p) * (F.col("_size") - 1)
        for side, place in (("low", F.floor(at)), ("high", F.ceil(at))):
            here = (place < F.col("_end")) & (place >= F.col("_end") - F.col("n"))
            found.append(F.max(F.when(here, F.col("v"))).alias(f"_{side}_{name}"))
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        out.append(F.when(F.floor(at) == F.ceil(at), low)
                   .otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high).alias(name))
    return x.groupBy("column_name", "_size").agg(*found).select("column_name", *out)


def preview(df: DataFrame, key: Sequence[str], table_name: str, n: int = 5) -> DataFrame:
    """The ``n`` first and last rows in key order, each as its key and as JSON with every column."""
    row_key = F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("row_key")
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_text")
    sides = []
    for side, order in (("first", [F.asc(k) for k in key]), ("last", [F.desc(k) for k in key])):
        few = df.orderBy(*order).limit(n)
        sides.append(few.select(F.lit(table_name).alias("table_name"), F.lit(side).alias("side"),
                                F.row_number().over(Window.orderBy(*order)).alias("position"), row_key, text))
    return sides[0].unionByName(sides[1])


def key_report(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Rows, distinct keys, exact repeat rows, keys held by differing rows and rows with a null key part."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    null_key = None
    for k in key:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    per_key = distinct_rows.where(~null_key).groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"))
    k_stats = per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                          F.count_if(F.col("_variants") > 1).alias("conflicting_keys"))
    r_stats = distinct_rows.agg(F.sum("_m").alias("rows"), F.count(F.lit(1)).alias("_distinct_rows"),
                                F.sum(F.when(null_key, F.col("_m")).otherwise(0)).alias("null_keys"))
    return r_stats.select(
        F.lit(table_name).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.lit(k_stats.select("distinct_keys").scalar()).cast("long").alias("distinct_keys"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct_rows")).cast("long").alias("repeat_rows"),
        F.lit(k_stats.select("conflicting_keys").scalar()).cast("long").alias("conflicting_keys"),
        F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"))


def join_coverage(left: DataFrame, right: DataFrame, on: str, pair: str, right_on: str | None = None) -> DataFrame:
    """Rows of ``left`` and how many find ``on`` among the distinct keys of ``right``."""
    keys = right.select(F.col(right_on or on).alias(on)).where(F.col(on).isNotNull()).distinct() \
        .withColumn("_hit", F.lit(1))
    j = left.select(on).join(keys, on, "left")
    return coverage_row(j.agg(F.count(F.lit(1)).alias("rows"), F.count("_hit").alias("matched")), pair)


def coverage_row(counts: DataFrame, pair: str) -> DataFrame:
    return counts.select(F.lit(pair).alias("pair"), F.col("rows").cast("long").alias("rows"),
                         F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
                         (100 * F.try_divide(F.col("matched"), F.col("rows"))).alias("pct_matched"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows, one aggregate.

    Null when either column is constant on those rows or fewer than two rows remain.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"_n{i}"),
                 F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"_r{i}")]
    a = df.agg(*aggs)
    entries = []
    for i, (ca, cb) in enumerate(pairs):
        raw = F.col(f"_r{i}")
        # clamp rounding overshoot; when() keeps a null correlation null (least/greatest would not)
        clamped = F.when(raw > 1.0, F.lit(1.0)).when(raw < -1.0, F.lit(-1.0)).otherwise(raw)
        r = F.when(F.col(f"_n{i}") >= 2, clamped)
        entries.append(F.struct(F.lit(ca).alias("col_a"), F.lit(cb).alias("col_b"), F.col(f"_n{i}").alias("n"), r.alias("corr")))
        if ca != cb:
            entries.append(F.struct(F.lit(cb).alias("col_a"), F.lit(ca).alias("col_b"), F.col(f"_n{i}").alias("n"), r.alias("corr")))
    return a.select(F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table_name).alias("table_name"), "_e.col_a", "_e.col_b", F.col("_e.n").cast("long").alias("n"), "_e.corr")
