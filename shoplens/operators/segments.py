"""Rates, counts and statistics per segment, many segment dimensions in one scan.

Every analysis that reports "overall and per country, source, band ..." runs
as one job: each row is expanded into one (dimension, level) pair per
dimension, then a single grouped aggregate computes all segments. The
expansion and the partial aggregate run in the same stage, so the shuffle
carries one partial row per segment and task, not the expanded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "all"


def _dim(spec) -> tuple[str, Column]:
    if isinstance(spec, str):
        return spec, F.col(spec)
    name, col = spec
    return name, (F.col(col) if isinstance(col, str) else col)


def explode_dimensions(df: DataFrame, dims: Sequence, include_all: bool = True,
                       all_label: str = ALL) -> DataFrame:
    """Add ``dimension`` and ``level`` (text) columns, one output row per dimension.

    ``dims`` holds column names or (name, Column) pairs. With ``include_all``
    an extra ('all', 'all') pair covers every row. A null level stays null and
    forms its own segment.
    """
    pairs = []
    if include_all:
        pairs.append(F.struct(F.lit(all_label).alias("dimension"), F.lit(all_label).alias("level")))
    for spec in dims:
        name, col = _dim(spec)
        pairs.append(F.struct(F.lit(name).alias("dimension"), col.cast("string").alias("level")))
    return df.withColumn("_seg", F.explode(F.array(*pairs))) \
        .withColumn("dimension", F.col("_seg.dimension")) \
        .withColumn("level", F.col("_seg.level")).drop("_seg")


def segment_rates(df: DataFrame, flag: str, dims: Sequence, count_name: str = "rows",
                  hits_name: str = "hits", rate_name: str = "rate", include_all: bool = True,
                  scale: float = 1.0, denominator: str = "rows") -> DataFrame:
    """Rate of a 0/1 flag overall and per segment.

    ``denominator`` is 'rows' (every row of the segment) or 'present' (rows
    whose flag is not null). ``scale`` 100 gives percent.
    """
    x = explode_dimensions(df, dims, include_all)
    f = F.col(flag)
    den = F.count(F.lit(1)) if denominator == "rows" else F.count(f)
    out = x.groupBy("dimension", "level").agg(
        den.alias(count_name), F.sum(f.cast("long")).alias(hits_name))
    out = out.withColumn(hits_name, F.coalesce(F.col(hits_name), F.lit(0)).cast("long"))
    return out.withColumn(rate_name, F.lit(scale) * F.try_divide(F.col(hits_name), F.col(count_name)))


def segment_stats(df: DataFrame, value: str, dims: Sequence, by: Sequence[str] = (),
                  include_all: bool = True, count_name: str = "rows",
                  mean_name: str = "mean", median_name: str = "median") -> DataFrame:
    """Count, mean and exact median of ``value`` per segment (and ``by`` columns)."""
    x = explode_dimensions(df, dims, include_all)
    v = F.col(value)
    return x.groupBy("dimension", "level", *by).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(v).alias(mean_name),
        F.median(v).alias(median_name))


def frequencies(df: DataFrame, cols: Sequence[str], total: bool = True) -> DataFrame:
    """Rows per stored level of each column (as text, null its own level), one scan."""
    x = explode_dimensions(df, list(cols), include_all=False)
    out = x.groupBy(F.col("dimension").alias("column_name"), "level").agg(F.count(F.lit(1)).alias("n"))
    if total:
        n_rows = df.select(F.count(F.lit(1))).scalar()
        out = out.withColumn("pct", F.lit(100.0) * F.col("n") / n_rows)
    return out


def group_completeness(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                       text_cols: Sequence[str] = ()) -> DataFrame:
    """Rows and non-missing count of each column per group; blank text counts as missing."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        if c in text_cols:
            aggs.append(F.count(F.when(F.trim(F.col(c)) != "", F.lit(1))).alias(c))
        else:
            aggs.append(F.count(F.col(c)).alias(c))
    return df.groupBy(*by).agg(*aggs)
