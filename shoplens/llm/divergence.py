"""How much the words of each source differ from those of the other sources in its language.

Every task folds whole documents into hash stripes: each term with the number of documents that hold it and
its count per source. A full table of stripes is emitted, Spark sorts the stripes by term, and equal terms
are merged in one pass. So a frequent term costs one stripe per table, not one row per occurrence, and
merging needs no memory for it. The merged stripes then give the divergences directly.

All numbers are exact integers. Shares are in billionths; see ``share``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .words import slices

SPILL = 400_000  # entries of a table of stripes
_PIECE = 1 << 20  # bytes of a text split into terms at a time
_CELLS = 1 << 20  # counts compared at a time
_STRIPE = ["lang", "term", "documents", "sources", "counts"]
_TYPES = [pa.string(), pa.binary(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]

# bytes to letters: A-Z lowered, a-z and everything beyond ASCII kept, the rest to spaces
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str) -> Iterator[list[bytes]]:
    """Runs of letters of a text, in lists of bounded length; ASCII letters are lowered."""
    raw = text.encode().translate(_LETTERS)
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + _PIECE)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes (lang, term, documents, sources, counts) of rows (lang, source, text), once per full table."""
    documents: dict[str, Counter] = defaultdict(Counter)
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def spill() -> Iterator[pa.RecordBatch]:
        for lang, held in documents.items():
            number = dict(zip(held, range(len(held)), strict=True))
            of = counts[lang]
            sizes = [len(c) for c in of.values()]
            term = np.fromiter((number[t] for c in of.values() for t in c), np.int64, sum(sizes))
            count = np.fromiter((n for c in of.values() for n in c.values()), np.int64, sum(sizes))
            yield _striped(pa.array([lang]).take(pa.array(np.zeros(len(held), np.int64))), pa.array(held, pa.binary()),
                           np.fromiter(held.values(), np.int64, len(held)), term, np.repeat(np.arange(len(of)), sizes), list(of), count)
        documents.clear()
        counts.clear()

    for batch in slices(batches, 2):
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen: set[bytes] = set()
            for found in terms(text):
                counts[lang][source].update(found)
                seen.update(found)
            documents[lang].update(seen)
        if sum(map(len, documents.values())) + sum(len(c) for held in counts.values() for c in held.values()) > SPILL:
            yield from spill()
    yield from spill()


def _striped(langs: pa.Array, found: pa.Array, documents: np.ndarray, term: np.ndarray, source: np.ndarray,
             names: list[str], count: np.ndarray) -> pa.RecordBatch:
    """Stripes of the terms ``found``; entry i adds ``count[i]`` for a source to term ``term[i]``."""
    cell, at = np.unique(term * len(names) + source, return_inverse=True)
    sums = np.zeros(len(cell), np.int64)
    np.add.at(sums, at, count)
    offsets = pa.array(np.searchsorted(cell, np.arange(len(found) + 1) * len(names)).astype(np.int32))
    sources = pa.array(names, pa.string()).take(pa.array(cell % max(1, len(names))))
    return pa.record_batch([langs, found, pa.array(documents), pa.ListArray.from_arrays(offsets, sources),
                            pa.ListArray.from_arrays(offsets, pa.array(sums))], names=_STRIPE)


def _merged(least: int):
    """Stripes in the order of their terms, equal ones added up, without terms in fewer than ``least`` documents."""
    def merge(rows: pa.RecordBatch) -> pa.RecordBatch:
        """One stripe per term of the rows; the last one may be in too few documents, as more rows may follow."""
        lang, term, documents = rows.column(0), rows.column(1), rows.column(2).to_numpy()
        new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
        start = np.append(0, np.flatnonzero(new) + 1)
        total = np.add.reduceat(documents, start)
        keep = total >= least
        keep[-1] = True
        run = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(rows))))
        rows = rows.filter(pa.array(keep[run]))
        run = np.cumsum(keep)[run[keep[run]]] - 1
        sources = rows.column(3).flatten().dictionary_encode()
        first = pa.array(start[keep])
        return _striped(lang.take(first), term.take(first), total[keep],
                        np.repeat(run, pc.list_value_length(rows.column(3)).to_numpy()), sources.indices.to_numpy().astype(np.int64),
                        sources.dictionary.to_pylist(), rows.column(4).flatten().to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if len(batch):
                batch = batch.cast(pa.schema(zip(_STRIPE, _TYPES, strict=True)))
                merged = merge(batch if last is None else pa.concat_batches([last, batch]))
                yield merged[:-1]
                last = merged[-1:]
        if last is not None and last.column(2)[0].as_py() >= least:
            yield last

    return run


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), by long division, which stays within 64 bits."""
    rest = count + 1
    out = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _divergences(sizes: dict[str, int], totals: dict[str, dict[str, int]], top: int):
    """(lang, source, part, item, value) of merged stripes: sums for pairs of sources, and each source's ``top`` terms.

    ``sizes``: kept terms per lang. ``totals``: occurrences of kept terms per lang and source.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(of), len(of)), dtype=np.int64) for lang, of in totals.items()}
        best: dict[tuple[str, str], list] = defaultdict(list)
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in dict.fromkeys(langs):
                rows = batch.filter(pa.array([x == lang for x in langs]))
                step = max(1, _CELLS // len(totals[lang]))
                for at in range(0, len(rows), step):
                    _compare(lang, rows.slice(at, step), pairs[lang], best)
        for lang, sums in pairs.items():
            names = list(totals[lang])
            for i, source in enumerate(names):
                yield _values(lang, source, "pair", [(-v, n.encode()) for v, n in zip(sums[i].tolist(), names, strict=True) if n != source])
        for (lang, source), found in best.items():
            yield _values(lang, source, "term", found)

    def _compare(lang: str, rows: pa.RecordBatch, pairs: np.ndarray, best: dict) -> None:
        names, size = list(totals[lang]), sizes[lang]
        column = {source: i for i, source in enumerate(names)}
        counts = np.zeros((len(rows), len(names)), dtype=np.int64)
        held = rows.column(3)
        row = np.repeat(np.arange(len(rows)), np.diff(held.offsets.to_numpy()))
        counts[row, [column[s] for s in held.flatten().to_pylist()]] = rows.column(4).flatten().to_numpy()
        total = np.array(list(totals[lang].values()), dtype=np.int64)
        p = share(counts, total + size)
        for j in range(len(names)):
            pairs[:, j] += _excess(p, p[:, j:j + 1]).sum(axis=0)
        q = share(counts.sum(axis=1), int(total.sum()) + size)
        over = _excess(p, q[:, None])
        over[(counts == 0) | (p <= q[:, None])] = -1
        for i, source in enumerate(names):
            value = over[:, i]
            least = max(0, np.partition(value, -top)[-top]) if len(value) > top else 0
            at = np.flatnonzero(value >= least)
            found = zip((-value[at]).tolist(), rows.column(1).take(pa.array(at)).to_pylist(), strict=True)
            best[lang, source] = nsmallest(top, [*best[lang, source], *found])

    return run


def _values(lang: str, source: str, part: str, found: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x] * len(found), pa.string()) for x in (lang, source, part)] +
                           [pa.array([t for _, t in found], pa.binary()).cast(pa.string()), pa.array([-v for v, _ in found], pa.int64())],
                           names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank: how the sources of ``docs`` (text, lang, source) differ.

    Terms are runs of letters, A-Z lowered; a language keeps those that at least ``least`` of its documents
    hold. The share p of a term is ``share`` of its count, with the occurrences of all kept terms plus their
    number as total, in a source or in the whole language. A share p exceeds another one q by
    floor((p - q)**2 / q). Part "pair" has, for each source and each other source of its language, that
    excess summed over all kept terms; part "term" has the ``top`` terms with the largest excess of a source
    over its language. Ranks go by value, largest first, then by item.

    Null text, lang or source counts as ''. Sources without any term take part too. Repeated rows count as
    often as they occur, and other columns don't matter. The names and totals of all sources go to every
    task: the result has a row for each pair of them, so they are few. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripe = "lang string, term binary, documents long, sources array<string>, counts array<long>"
    kept = read.mapInArrow(_stripes, stripe).repartition("lang", "term").sortWithinPartitions("term", "lang") \
        .mapInArrow(_merged(least), stripe).checkpoint()
    groups = read.select("lang", "source").distinct().checkpoint()
    sizes = {r.lang: r[1] for r in kept.groupBy("lang").count().collect()}
    counted = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c")) \
        .groupBy("lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("total"))
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for r in groups.join(counted, ["lang", "source"], "left").collect():
        if r.lang in sizes:
            totals[r.lang][r.source] = r.total or 0
    found = kept.mapInArrow(_divergences(sizes, dict(totals), top), "lang string, source string, part string, item string, value long")
    other = groups.select("lang", F.col("source").alias("item"))
    none = groups.join(other, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.unionByName(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")) \
        .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
