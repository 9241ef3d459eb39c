"""Seeded sampling, holdout splits and class balancing by id hash.

Every choice depends only on h(id) (see ``functions.hashing``), so results
survive repartitioning and lost executors re-computing a partition.

Taking the n rows with the smallest hash exactly does not go through a
global sort or a single-task top-n: the hash range is cut into fixed buckets,
bucket counts (a small table whatever the data size) locate the bucket that
holds the n-th row, and only that one bucket is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_SEED, HASH_RANGE, seeded_hash

_BUCKET_BITS = 16  # hash buckets used to locate an exact top-n boundary


def fraction_sample(df: DataFrame, id_col: str, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows whose seeded hash lies under ``fraction`` of the hash range."""
    return df.where(seeded_hash(id_col, seed) < F.lit(fraction * HASH_RANGE))


def smallest_by_hash(df: DataFrame, id_col: str, n: int | Column, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly the ``n`` rows with the smallest (h(id), id); all rows if fewer.

    ``n`` may be a constant or a scalar Column (for example a scalar subquery).
    Rows are assumed unique per id.
    """
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    h = df.withColumn("_h", seeded_hash(id_col, seed)) \
          .withColumn("_b", F.shiftright(F.col("_h"), 32 - _BUCKET_BITS))
    counts = h.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # Bucket counts are bounded by 2^16 rows whatever the input size.
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_cnt").over(w)).withColumn("_before", F.col("_cum") - F.col("_cnt"))
    cut = cum.where(F.col("_cum") >= n_col).agg(F.min("_b").alias("_cut_b"))
    cut_b = cut.select("_cut_b").scalar()
    before = cum.where(F.col("_b") == cut_b).select(F.max("_before")).scalar()
    whole = h.where(F.coalesce(F.col("_b") < cut_b, F.lit(True)))
    edge = h.where(F.col("_b") == cut_b) \
        .withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", id_col))) \
        .where(F.col("_r") <= n_col - before).drop("_r")
    return whole.unionByName(edge).drop("_h", "_b")


def split_column(id_col: str, test_fraction_num: int = 1, test_fraction_den: int = 3,
                 seed: int = DEFAULT_SEED) -> Column:
    """'test' when h(id) < 16^8 * num / den (integer division), else 'train'."""
    bound = HASH_RANGE * test_fraction_num // test_fraction_den
    return F.when(seeded_hash(id_col, seed) < F.lit(bound), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED,
                     test_num: int = 1, test_den: int = 3) -> tuple[DataFrame, DataFrame]:
    s = split_column(id_col, test_num, test_den, seed)
    tagged = df.withColumn("_split", s)
    return (tagged.where(F.col("_split") == "train").drop("_split"),
            tagged.where(F.col("_split") == "test").drop("_split"))


def undersample(df: DataFrame, id_col: str, label: str, seed: int = DEFAULT_SEED,
                positive=1) -> DataFrame:
    """All positive rows plus as many seeded-random negatives (all if fewer)."""
    pos = df.where(F.col(label) == F.lit(positive))
    neg = df.where(F.col(label) != F.lit(positive))
    m = pos.select(F.count(F.lit(1))).scalar()
    return pos.unionByName(smallest_by_hash(neg, id_col, m, seed))
