"""Remove passages that repeat across documents, keeping the earliest copy.

Texts are cut into units: lines, and within them sentences. As pasted passages may begin in the middle of
a sentence, a capitalised word after an uncapitalised one also begins a unit. A unit's digest ignores
case and white space. Digests are grouped over all documents; the occurrence with the smallest doc_id and
place is kept. A run of later occurrences is removed once it is ``min_words`` long, so that common short
lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import code_points, mix, slices, words

UNITS = "digest long, doc_id long, unit int, start int, stop int, words int"


def text_units(docs: DataFrame) -> DataFrame:
    """Units of every document (doc_id, text): digest, place, code-point range and number of words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column(1))
            capital, begins = w.capitalised(), w.after_break()
            begins[1:] |= capital[1:] & ~capital[:-1]
            first = np.flatnonzero(begins)
            if not len(first):
                continue
            size = np.diff(np.append(first, len(begins)))
            row = np.searchsorted(w.limits, w.start[first], side="right") - 1
            # a word's place within its unit counts, its place in the text does not
            place = (np.arange(len(begins)) - np.repeat(first, size)).astype(np.uint64)
            with np.errstate(over="ignore"):
                digest = np.add.reduceat(mix(w.hashes + place * np.uint64(0x9E3779B97F4A7C15)), first)
            number = np.arange(len(first)) - np.searchsorted(row, row)
            ids = batch.column(0).to_numpy(zero_copy_only=False)[row]
            last = w.stop[np.append(first[1:], len(begins)) - 1]
            yield pa.record_batch(
                [pa.array(digest.view(np.int64)), pa.array(ids),
                 *(pa.array(c.astype(np.int32)) for c in (number, code_points(w, w.start[first], row), code_points(w, last, row), size))],
                names=["digest", "doc_id", "unit", "start", "stop", "words"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(cut, UNITS)


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Spans to remove: doc_id and an array of start and stop (code points, the end exclusive) in order.

    Only documents with such a span have a row. Rows without a doc_id take no part. Of repeated rows with
    equal doc_id one counts.
    """
    units = text_units(docs)
    # the first place of every digest that occurs again; sums of one place drop out before the join
    first = units.groupBy("digest").agg(F.min(F.struct("doc_id", "unit")).alias("_first"),
                                        F.max(F.struct("doc_id", "unit")).alias("_last")).where("_first < _last")
    later = units.join(first, "digest").where(F.struct("doc_id", "unit") > F.col("_first"))
    # neighbouring units form a run: their number less their rank stays the same
    per_doc = later.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("unit", "start", "stop", "words"))).alias("_u"))
    runs = F.aggregate("_u", F.expr("array_repeat(struct(-9 as unit, 0 as start, 0 as stop, 0 as words), 0)"), _join_runs)
    spans = F.transform(F.filter(runs, lambda r: r["words"] >= min_words), lambda r: F.struct(r["start"], r["stop"]))
    return per_doc.select("doc_id", spans.alias("spans")).where(F.size("spans") > 0)


def _join_runs(done, unit):
    """Extend the last run by the next unit, or begin another."""
    last = F.element_at(done, -1)
    longer = F.struct(unit["unit"].alias("unit"), last["start"].alias("start"), unit["stop"].alias("stop"),
                      (last["words"] + unit["words"]).alias("words"))
    return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["unit"] == unit["unit"] - 1),
                  F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))) \
        .otherwise(F.concat(done, F.array(unit)))


def remove_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """doc_id, the text without repeated passages, and ``removed``: their spans in the original text.

    Every document stays, in case with an empty text; a null text stays null.
    """
    spans = repeated_passages(docs, min_words)
    kept = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("spans")))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(spans, "doc_id", "left") \
        .select("doc_id", kept.alias("text"),
                F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,stop:int>>)")).alias("removed"))


def _without(text, spans):
    """``text`` without ``spans``, which are in order."""
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")
