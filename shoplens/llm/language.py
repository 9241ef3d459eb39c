"""Language identification with one Bloom filter per language, stored slot by slot.

A slot of the filter holds a bit for every language, so one look-up of an n-gram (four bytes of lowered
text, other signs taken as spaces) returns all languages that use it. The share of a document's n-grams
found in a language, less what the filter answers by accident, is the language's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, slices, text_bytes

UNKNOWN = "und"
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of every row and the row limits; those with two spaces in a row are left out."""
    empty, three, one = (pa.scalar(x, pa.large_string()) for x in ("", "   ", " "))
    padded = pc.binary_join_element_wise(empty, pc.fill_null(column.cast(pa.large_string()), ""), three, one)
    raw, limits = text_bytes(padded)
    letters = _LETTERS[raw]
    grams = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24 if len(raw) > 3 else letters[:0]
    space = letters == 32
    keep = ~(space[:-3] & space[1:-2] | space[1:-2] & space[2:-1] | space[2:-1] & space[3:]) if len(raw) > 3 else space[:0]
    before = np.concatenate([[0], np.cumsum(keep)])
    return grams[keep], before[np.minimum(limits, len(keep))]


def _slots(grams: np.ndarray, size: int, hashes: int) -> Iterator[np.ndarray]:
    """The slots of every n-gram, one array per hash function."""
    h = mix(grams.astype(np.uint64))
    for k in range(hashes):
        yield (h >> np.uint64(k * 21)).astype(np.int64) & (size - 1)


@dataclass
class LanguageFilter:
    """``slots`` holds a byte for every eight languages and slot; ``false_rate`` is per language."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    hashes: int = 2

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray], bits: int = 20, hashes: int = 2) -> LanguageFilter:
        languages = sorted(ngrams)
        slots = np.zeros((-(-len(languages) // 8) or 1, 1 << bits), dtype=np.uint8)
        for i, name in enumerate(languages):
            for at in _slots(ngrams[name], 1 << bits, hashes):
                slots[i // 8, at] |= np.uint8(1 << i % 8)
        full = [np.count_nonzero(slots[i // 8] & (1 << i % 8)) / slots.shape[1] for i in range(len(languages))]
        return cls(languages, slots, np.array(full) ** hashes, hashes)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Share of each row's n-grams that each language knows, corrected for false positives."""
        grams, limits = _ngrams(column)
        out = np.zeros((len(column), len(self.languages)))
        places = list(_slots(grams, self.slots.shape[1], self.hashes))
        count = np.maximum(np.diff(limits), 1)
        for word, table in enumerate(self.slots):
            known = table[places[0]]
            for at in places[1:]:
                known = known & table[at]
            for i in range(word * 8, min(word * 8 + 8, len(self.languages))):
                hits = np.concatenate([[0], np.cumsum(known >> (i % 8) & 1, dtype=np.int64)])
                out[:, i] = np.diff(hits[limits]) / count
        return np.clip((out - self.false_rate) / (1 - self.false_rate), 0, 1)


def fit(docs: DataFrame, language_texts: int = 5_000, least_share: float = 1e-5) -> LanguageFilter:
    """Learn a filter from documents with text and lang; rows where either is null are left out.

    Fits on about ``language_texts`` different texts of each language, chosen by a hash, or on all where a
    language has no more, so a rare language is learned however large the table is. A language's filter gets
    the n-grams that make up at least ``least_share`` of its text, which bounds their number by the inverse.
    """
    rows = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")
    digest = F.xxhash64("text")
    texts = rows.select("lang", digest.alias("_digest")).distinct().groupBy("lang").agg(F.count("*").alias("_texts"))
    rows = rows.join(F.broadcast(texts), "lang").where(digest / 2.0 ** 64 + 0.5 <= language_texts / F.col("_texts")) \
        .select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for name in pc.unique(batch.column(0)).to_pylist():
                grams, _ = _ngrams(batch.column(1).filter(pc.equal(batch.column(0), name)))
                values, times = np.unique(grams, return_counts=True)
                yield pa.record_batch([pa.array([name] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                                       pa.array(times)], names=["lang", "gram", "n"])

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = counts.groupBy("lang").agg(F.sum("n").alias("_total"))
    common = counts.join(total, "lang").where(F.col("n") >= F.col("_total") * least_share)
    found = common.select("lang", "gram").toArrow()
    names = found.column("lang")
    return LanguageFilter.build({name: found.filter(pc.equal(names, name)).column("gram").to_numpy()
                                 for name in pc.unique(names).to_pylist()})


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document.

    The language is ``und`` with score 0 where the text is null or has no letter. Equal scores go to the
    first language in alphabetical order. A model that has learned no language answers ``und``.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            has_letter = np.array(pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_pylist(), dtype=bool)
            if model.languages and len(batch):
                scores = model.scores(batch.column(1))
                best, names = scores.argmax(axis=1), np.array(model.languages, dtype=object)
                name, score = np.where(has_letter, names[best], UNKNOWN), np.where(has_letter, scores.max(axis=1), 0.0)
            else:
                name, score = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            yield pa.record_batch([batch.column(0), pa.array(name, pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageFilter, least_score: float = 0.2) -> DataFrame:
    """The documents, with all their columns, whose text has letters and fits a learned language.

    Texts with less than ``least_score`` of their n-grams in the best language are noise or another language.
    """
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            text = batch.column(at)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False)
            known = model.scores(text).max(axis=1, initial=0) >= least_score
            yield batch.filter(pc.and_(letters, pa.array(known)))

    return docs.mapInArrow(keep, docs.schema)
