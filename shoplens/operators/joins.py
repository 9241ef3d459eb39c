"""Joins Spark has no single operator for: membership flags, range lookups,
interval counting and series alignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_membership(df: DataFrame, on: str, flags: dict[str, DataFrame]) -> DataFrame:
    """Add a 0/1 column per entry of ``flags``: does ``on`` appear in that table?

    Each flag table is reduced to its distinct keys before the join, so the
    result has exactly the rows of ``df``, never more.
    """
    out = df
    for name, other in flags.items():
        keys = other.select(F.col(on)).where(F.col(on).isNotNull()).distinct() \
            .withColumn(name, F.lit(1))
        out = out.join(keys, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return out


def event_flags(df: DataFrame, events: DataFrame, on: str, kind_col: str,
                kinds: dict[str, str]) -> DataFrame:
    """0/1 flags per kind of event in one pre-aggregated join.

    ``kinds`` maps output column to the event kind value. Events are first
    reduced to one row per key (a max per flag, combined map-side), then
    left-joined, so ``df`` keeps exactly its rows.
    """
    aggs = [F.max(F.when(F.col(kind_col) == v, 1).otherwise(0)).alias(k) for k, v in kinds.items()]
    per_key = events.where(F.col(on).isNotNull()).groupBy(on).agg(*aggs)
    out = df.join(per_key, on, "left")
    for k in kinds:
        out = out.withColumn(k, F.coalesce(F.col(k), F.lit(0)).cast("int"))
    return out


def range_lookup(df: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
                 payload: Sequence[str], order_by: Sequence[str], bin_width: float,
                 row_id: str) -> DataFrame:
    """Theta join of ``value`` into inclusive [lo, hi] ranges, keeping every row of ``df``.

    Ranges are exploded into the fixed-width bins they cover and equi-joined
    to the bin of each value, with the ``between`` test as a residual
    condition, so no nested loop runs over the fact rows. Ranges wider than
    ``bin_width`` * 64 go to a coarse level instead of exploding. When several
    ranges match, the smallest ``order_by`` tuple wins. Misses keep null
    payload columns.
    """
    coarse_factor = 64
    r = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    bw_f, bw_c = float(bin_width), float(bin_width) * coarse_factor
    span = F.floor(F.col(hi) / bw_f) - F.floor(F.col(lo) / bw_f)
    fine = r.where(span < coarse_factor).withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col(lo) / bw_f).cast("long"), F.floor(F.col(hi) / bw_f).cast("long"))))
    fine = fine.withColumn("_lvl", F.lit(0))
    coarse = r.where(span >= coarse_factor).withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col(lo) / bw_c).cast("long"), F.floor(F.col(hi) / bw_c).cast("long"))))
    coarse = coarse.withColumn("_lvl", F.lit(1))
    binned = fine.unionByName(coarse).select(
        "_lvl", "_bin", F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        *[F.col(c).alias(f"_p_{c}") for c in payload],
        *[F.col(c).alias(f"_o_{c}") for c in order_by if c not in payload])
    v = F.col(value)
    facts = df.select(row_id, value).where(v.isNotNull())
    probes = facts.withColumn("_lvl", F.explode(F.array(F.lit(0), F.lit(1)))) \
        .withColumn("_bin", F.when(F.col("_lvl") == 0, F.floor(v / bw_f)).otherwise(F.floor(v / bw_c)).cast("long"))
    matched = probes.join(binned, ["_lvl", "_bin"], "inner") \
        .where((v >= F.col("_lo")) & (v <= F.col("_hi")))
    order_cols = [F.col(f"_p_{c}") if c in payload else F.col(f"_o_{c}") for c in order_by]
    pick = matched.groupBy(row_id).agg(
        F.min_by(F.struct(*[F.col(f"_p_{c}").alias(c) for c in payload]), F.struct(*order_cols)).alias("_m"))
    out = df.join(pick, row_id, "left")
    return out.select(*df.columns, *[F.col(f"_m.{c}").alias(c) for c in payload])


def active_count(df: DataFrame, start: str, end: str, by: Sequence[str], first_day: str,
                 last_day: str, out_day: str = "day", out_count: str = "headcount") -> DataFrame:
    """Rows whose [start, end] interval covers each day, per ``by`` group and day.

    Both ends count; a null end is open. Each interval adds +1 on its start
    day and -1 the day after its end, earlier starts are moved to
    ``first_day``; a running sum over each group's days, on a calendar of
    every day up to ``last_day`` generated from the deltas, gives the count.
    Days with a zero count are left out. Work grows with groups x days, not
    with rows x days.
    """
    f_day, l_day = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    s = F.greatest(F.col(start), f_day)
    e_next = F.date_add(F.col(end), 1)
    iv = df.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    iv = iv.where(F.col(start) <= l_day).where(F.col(end).isNull() | (F.col(end) >= f_day))
    plus = iv.select(*by, s.alias("_d"), F.lit(1).alias("_delta"))
    minus = iv.where(F.col(end).isNotNull() & (e_next <= l_day)).select(*by, e_next.alias("_d"), F.lit(-1).alias("_delta"))
    deltas = plus.unionByName(minus).groupBy(*by, "_d").agg(F.sum("_delta").alias("_delta"))
    # each group's calendar: from its first delta day to the last day
    spans = deltas.groupBy(*by).agg(F.min("_d").alias("_from"))
    days = spans.select(*by, F.explode(F.sequence(F.col("_from"), l_day)).alias("_d"))
    filled = days.join(deltas, [*by, "_d"], "left").fillna(0, subset=["_delta"])
    w = Window.partitionBy(*by).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = filled.withColumn(out_count, F.sum("_delta").over(w).cast("long"))
    return counted.where(F.col(out_count) > 0).select(*by, F.col("_d").alias(out_day), out_count)


def align_series(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Every key on every time seen anywhere, value null where the key has no row.

    The distinct keys x distinct times grid is generated from the small
    distinct-key table with the time list collected into one array (both are
    bounded by the number of series and dates, not by rows).
    """
    times = df.select(F.sort_array(F.collect_set(time)).alias("_ts"))
    grid = df.select(key).distinct().withColumn("_ts", times.select("_ts").scalar()) \
        .select(key, F.explode("_ts").alias(time))
    vals = df.select(key, time, value)
    return grid.join(vals, [key, time], "left")
