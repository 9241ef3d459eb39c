"""Document quality by a regularised quadratic discriminant over text statistics.

Each class is a normal distribution over transformed statistics of the text. Its covariance is shrunk
towards its diagonal, and both classes keep the Cholesky factor of it, so a score costs two triangular
products: the difference of the log-densities, each a Mahalanobis distance and a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, slices, words

#: Statistics in the order of the feature array. Shares are of bytes, words or lines.
STATISTICS = ("log_words", "word_length", "capitals", "digits", "signs", "space", "distinct_words", "repeated_next",
              "distinct_pairs", "distinct_lines")


def _distinct(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Number of distinct values in each row."""
    keys = np.sort(row.astype(np.uint64) << np.uint64(44) | mix(values) >> np.uint64(20))
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=rows)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for every text; an empty or null one counts as having no words."""
    w = words(column)
    rows, counts = len(column), np.diff(w.first)
    row = np.repeat(np.arange(rows), counts)
    size, n = np.maximum(np.diff(w.limits), 1), np.maximum(counts, 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of)])[w.limits]) / size

    raw = w.raw
    digits, capitals = (raw >= 48) & (raw <= 57), (raw >= 65) & (raw <= 90)
    small = (raw >= 97) & (raw <= 122) | (raw >= 128)
    space = (raw == 32) | (raw >= 9) & (raw <= 13)
    same_row = row[1:] == row[:-1] if len(row) else np.zeros(0, bool)
    again = np.bincount(row[1:][same_row & (w.hashes[1:] == w.hashes[:-1])], minlength=rows)
    with np.errstate(over="ignore"):
        pairs = (w.hashes[:-1] * np.uint64(3) + w.hashes[1:])[same_row]
    starts = np.flatnonzero(w.after_break(b""))  # a line is known by the sum of its words' hashes
    lines = np.add.reduceat(w.hashes, starts) if len(starts) else np.zeros(0, np.uint64)
    line_row = row[starts]

    def spread(x: np.ndarray) -> np.ndarray:
        return np.log(x + 0.01)  # pulls small shares apart, as a logarithm needs more than zero

    return np.column_stack([
        np.log1p(counts), np.log1p(np.bincount(row, w.stop - w.start, minlength=rows) / n), spread(share(capitals)),
        spread(share(digits)), spread(share(~(digits | capitals | small | space))), spread(share(space)),
        spread(_distinct(w.hashes, row, rows) / n), spread(again / n),
        spread(_distinct(pairs, row[1:][same_row], rows) / np.maximum(counts - 1, 1)),
        spread(_distinct(lines, line_row, rows) / np.maximum(np.bincount(line_row, minlength=rows), 1))])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``features`` (array of double, in the order of STATISTICS) of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = statistics(batch.column(1))
            limits = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(limits, values.ravel())],
                                  names=["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(measure, "doc_id long, features array<double>")


@dataclass
class Discriminant:
    """For label 0 and 1: mean, inverse Cholesky factor of the covariance, and log prior less its half log-determinant."""

    mean: list[np.ndarray]
    whiten: list[np.ndarray]
    constant: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        if not self.mean:
            return np.full(len(x), 0.5)
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, c in zip(self.mean, self.whiten, self.constant, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(rows: DataFrame, shrinkage: float = 0.1, floor: float = 0.03) -> Discriminant:
    """Fit on ``features`` and ``label`` (0 or 1; other rows are left out). Spark gathers only sums.

    ``shrinkage`` is the weight of the diagonal, to which ``floor`` is added so that a statistic that never
    varies can't rule out a text. With fewer than two rows of either label every score is 0.5.
    """
    d = len(STATISTICS)
    x = [F.col("features")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = rows.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance")).orderBy("label").collect()
    if len(sums) < 2 or min(s["n"] for s in sums) < 2:
        return Discriminant([], [], [])
    model = Discriminant([], [], [])
    total = sum(s["n"] for s in sums)
    for s in sums:
        full = np.zeros((d, d))
        for (i, j), value in zip(pairs, s["covariance"], strict=True):
            full[i, j] = full[j, i] = value
        full = (1 - shrinkage) * full + np.diag(shrinkage * np.diag(full) + floor)
        factor = np.linalg.cholesky(full)
        model.mean.append(np.array(s["mean"]))
        model.whiten.append(np.linalg.inv(factor))
        model.constant.append(float(np.log(s["n"] / total) - np.log(np.diag(factor)).sum()))
    return model


def score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id and score (0 to 1: how likely label 1 is) of rows with ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return rows.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")
