"""CSV readers and writers and write-once ("materialized") tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read a header CSV.

    Without ``types`` the column types are inferred. With ``types`` (column name
    to type) the schema is declared: Spark binds a CSV schema by position, so
    the header is read first and the schema is laid out in header order;
    columns not named in ``types`` are read as text.
    """
    if not types:
        return spark.read.csv(path, header=True, inferSchema=True)
    names = [n.strip() for n in spark.read.csv(path, header=True).columns] or list(types)
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in names])
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=True)


def write_csv(df: DataFrame, path: str) -> None:
    """Save a result table as header CSV files, replacing an earlier result."""
    df.write.mode("overwrite").option("header", True).csv(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.format("text").load(path.rstrip("/") + "/_SUCCESS").limit(0).collect()
        return True
    except AnalysisException:
        return False


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
    """Load a derived table if a previous write of it completed, else build, write and load it.

    Only a write that finished (committed its ``_SUCCESS`` marker) is reused; a
    half-written folder from a lost job is overwritten. Reading the written
    table back cuts the lineage, so later jobs start from Parquet.
    """
    if not is_complete(spark, path):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing the previous run's output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
