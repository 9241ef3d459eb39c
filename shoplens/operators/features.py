"""Feature preparation fitted on training rows only: z-scores and one-hot indicators.

The fitted state (means, population deviations and category levels) is a
handful of numbers and a bounded vocabulary per column; it is computed by one
aggregate over the training rows and applied to any table as column
expressions, so scoring never re-reads the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Encoding:
    numeric: list[str]
    categorical: list[str]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """Encoded feature names: numeric columns, then 'column=level' indicators."""
        return list(self.numeric) + [f"{c}={lv}" for c in self.categorical for lv in self.levels[c]]

    def columns(self) -> list:
        cols = []
        for c in self.numeric:
            sd = self.stds.get(c) or 0.0
            x = F.col(c).cast("double")
            z = (x - F.lit(self.means[c])) / F.lit(sd) if sd > 0 else x - F.lit(self.means[c])
            cols.append(F.coalesce(z, F.lit(0.0)).alias(f"_f_{c}"))
        for c in self.categorical:
            for i, lv in enumerate(self.levels[c]):
                cols.append(F.when(F.col(c).cast("string") == F.lit(lv), 1.0).otherwise(0.0).alias(f"_f_{c}__{i}"))
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str] = (), output: str = "features") -> DataFrame:
        """Add a dense ``features`` vector; ``keep`` columns are carried along."""
        x = df.select(*keep, *self.columns())
        inputs = [c for c in x.columns if c.startswith("_f_")]
        out = VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep").transform(x)
        return out.select(*keep, output)

    def array_column(self):
        """The encoded features as one ARRAY<DOUBLE> expression."""
        return F.array(*self.columns())


def fit_encoding(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> Encoding:
    """Fit z-scores (population deviation) and category levels on ``train``.

    Every level seen gets an indicator. A missing category has no level, so
    its indicators are all zero.
    """
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    stats = train.agg(*aggs).collect()[0] if aggs else None
    enc = Encoding(list(numeric), list(categorical))
    for c in numeric:
        enc.means[c] = float(stats[f"m_{c}"] or 0.0)
        enc.stds[c] = float(stats[f"s_{c}"] or 0.0)
    if categorical:
        # all vocabularies in one job: (column, level, rows) for every categorical column
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("lv"))
                                    for c in categorical]))
        counts = train.select(pairs.alias("_p")).where(F.col("_p.lv").isNotNull()) \
            .select("_p.c", "_p.lv").distinct().collect()
        for c in categorical:
            enc.levels[c] = sorted(r["lv"] for r in counts if r["c"] == c)
    return enc
