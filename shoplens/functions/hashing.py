"""Seeded, portable row hashing for sampling and splits.

h(id) is the first 8 hex digits of md5('<seed>:<id>') read as an unsigned
integer in [0, 16^8). It depends only on the id and the seed, so a sample or
split is the same whatever the partitioning, and any SQL engine with md5 can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 16 ** 8  # number of distinct hash values
DEFAULT_SEED = 1234


def seeded_hash(id_col: Column | str, seed: int = DEFAULT_SEED) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_below(id_col: Column | str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """True for ids whose hash falls under ``fraction`` of the hash range."""
    return seeded_hash(id_col, seed) < F.lit(fraction * HASH_RANGE)
