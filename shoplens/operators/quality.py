"""Validation with reasons, quarantine of invalid rows and clean-table writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.files import write_table


def tag_invalid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the name of the first rule whose condition is true, else null.

    A rule whose condition evaluates to null does not fire; write conditions
    so that missing values are caught explicitly (``isNull``).
    """
    reason = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        reason = F.when(c, F.lit(name)) if reason is None else reason.when(c, F.lit(name))
    return df.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))


def clean_and_quarantine(spark: SparkSession, df: DataFrame, rules: Sequence[tuple[str, Column]],
                         key: Sequence[str], out_dir: str, dedupe: bool = True) -> DataFrame:
    """Validate, quarantine and deduplicate in one written table; return the clean rows.

    One job tags every row, keeps one copy per key among valid rows (copies are
    identical), and writes valid and invalid rows as the ``status=clean`` and
    ``status=quarantine`` partitions of ``out_dir``, replacing the previous
    run. The clean rows are read back from the written files, so the result
    does not depend on recomputing the input.
    """
    tagged = tag_invalid(df, rules)
    valid = tagged.where(F.col("reason").isNull())
    if dedupe:
        valid = valid.dropDuplicates(list(key))
    return write_tagged(spark, valid.unionByName(tagged.where(F.col("reason").isNotNull())), out_dir).select(*df.columns)


def write_tagged(spark: SparkSession, tagged: DataFrame, out_dir: str) -> DataFrame:
    """Write rows with a ``reason`` as the table's quarantine and the others as its clean part; return the clean part."""
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_table(tagged.withColumn("status", status), out_dir, partition_by=["status"])
    return spark.read.parquet(out_dir).where(F.col("status") == "clean").drop("status", "reason")


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows of a clean-table write, with their reason."""
    return spark.read.parquet(out_dir).where(F.col("status") == "quarantine").drop("status")


_PYTHON = {T.StringType: str, T.DoubleType: (int, float), T.LongType: int, T.IntegerType: int, T.BooleanType: bool}


def replace_values(df: DataFrame, key: str, column: str, values: Mapping, only_missing: bool = False) -> DataFrame:
    """Set ``column`` to ``values[key]`` in the rows whose ``key`` is listed; with ``only_missing``, only where it is null.

    For known exceptions to a source table. Values must have the column's type and not be null.
    """
    kind = df.schema[column].dataType
    wrong = [v for v in values.values() if not isinstance(v, _PYTHON.get(type(kind), ())) or
             isinstance(v, bool) != isinstance(kind, T.BooleanType)]
    if wrong:
        raise TypeError(f"{column} is {kind.simpleString()}: it can't hold {wrong[0]!r}")
    if not values:
        return df
    listed = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
    new = F.try_element_at(listed, F.col(key)).cast(kind)
    return df.withColumn(column, F.coalesce(column, new) if only_missing else F.coalesce(new, column))
