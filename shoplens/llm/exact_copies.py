"""Exact copies of documents, found by sorting their normalised texts.

Splitters sampled by Spark cut the order of texts into ranges, an external sort brings equal texts next to
each other, and each text is compared in full with the one before it. A splitter holds the first characters
of a text, its hash and the doc_id, so neither long texts, nor long common beginnings, nor one text with a
third of all rows makes a range too large. A group that is cut between ranges is put together from the few
runs at their ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .words import slices

SPLITTER = 32  # leading characters of a text that a splitter holds


def normalised(text: Column) -> Column:
    """The text with every run of spaces, tabs and line breaks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _numbered(runs: list[tuple], number: int, edges: set) -> pa.RecordBatch:
    """One row per document of the runs (ids, text, hash), numbered from ``number``."""
    ids = [pa.concat_arrays(r[0]) for r in runs]
    sizes = np.array([len(i) for i in ids])
    row = np.repeat(np.arange(len(runs)), sizes)
    place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
    per_run = pa.table({
        "keep_id": pa.array([i[0].as_py() for i in ids], pa.int64()), "run": number + np.arange(len(runs)), "size": sizes,
        "text_sha256": [hashlib.sha256(r[1].encode()).hexdigest() for r in runs]}).take(row)
    cut = np.full(len(row), None, dtype=object)
    cut[place == 0] = [r[1] if r[2] in edges else None for r in runs]
    return pa.record_batch([pa.concat_arrays(ids), *(c.combine_chunks() for c in per_run.columns), pa.array(place == 0), pa.array(cut, pa.string())],
                           names=["doc_id", "keep_id", "run", "size", "text_sha256", "first", "cut"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (doc_id, hash, text) of a sorted range with their runs of equal texts.

    ``cut`` holds the text, on the first row of a run, where a neighbouring range may continue the run: its
    hash is the first or the last one of the range. Of a run that isn't over only the ids are kept.
    """
    number, held, edge = TaskContext.get().partitionId() << 40, [], None
    for batch in slices(batches, 2):
        ids, hashes, texts = batch.column(0), batch.column(1).to_numpy(), batch.column(2)
        new = np.append(not held or held[-1][1] != texts[0].as_py(),
                        pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)).astype(bool)
        for a, b in pairwise([0, *(np.flatnonzero(new[1:]) + 1), len(ids)]):
            if new[a]:
                held.append(([], texts[int(a)].as_py(), hashes[a]))
            held[-1][0].append(ids[a:b])
        edge = held[0][2] if edge is None else edge
        over = [r for r in held if r[2] != hashes[-1]]
        if over:
            yield _numbered(over, number, {edge})
            number += len(over)
            held = [r for r in held if r[2] == hashes[-1]]
    if held:
        yield _numbered(held, number, {held[-1][2]})


def exact_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document (doc_id, text).

    Texts are equal when they are the same after ``normalised``, so all null and empty texts are one group.
    The row with the smallest doc_id of a group stays. Of rows that repeat both doc_id and text one stays. A
    row without doc_id stays only if its whole group has none. Other columns don't matter; an empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = [F.col("start"), F.col("hash")]
    by_id = F.col("doc_id").asc_nulls_last()
    ranges = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text")) \
        .select("doc_id", F.xxhash64("text").alias("hash"), "text", F.substring("text", 1, SPLITTER).alias("start")) \
        .repartitionByRange(*order, by_id).sortWithinPartitions(*order, "text", by_id)
    rows = ranges.select("doc_id", "hash", "text").mapInArrow(
        _runs, "doc_id long, keep_id long, run long, size long, text_sha256 string, first boolean, cut string").checkpoint()
    # groups of runs that ranges may have cut: at most a few per range, compared by their whole texts
    whole = rows.where("cut is not null").groupBy("cut").agg(
        F.min(F.struct(F.col("keep_id").isNull().alias("none"), "keep_id", "run")).alias("stays"),
        F.sum("size").alias("total"), F.collect_list("run").alias("runs"))
    whole = whole.select(F.explode("runs").alias("run"), "stays", "total")
    return rows.join(F.broadcast(whole), "run", "left").select(
        "doc_id", F.when(F.col("stays").isNull(), F.col("keep_id")).otherwise(F.col("stays.keep_id")).alias("keep_id"),
        F.coalesce("total", "size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("stays.run") == F.col("run"), F.lit(True))).alias("kept"), "text_sha256")
