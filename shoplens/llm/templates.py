"""Find benchmark items in documents, also when their numbers, names or units were exchanged.

Numbers, names (capitalised words inside a sentence) and units (after a number) become typed
placeholders. Windows of the resulting template are hashed and joined with those of the benchmark. A
match stands only if the exchanged values are consistent: each value of the item always has the same
counterpart in the document. Two values may have the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Words, mix, slices, words

#: Units of measure and money, singular, plural and short forms, that count as such after a number.
UNITS = """% °c °f am c cent cents centimeters centimetres cm cup cups day days degree degrees dollar dollars euro euros f
feet foot ft g gallon gallons gram grams h hour hours hr hrs inch inches kg kilogram kilograms kilometer kilometers
kilometre kilometres km kmh kph l lb lbs liter liters litre litres m meter meters metre metres mg mile miles min minute
minutes ml mm month months mph ounce ounces oz pence percent pm pound pounds s sec second seconds week weeks yard yards
year years yen""".split()
NUMBER, NAME, UNIT = (np.uint64(n) for n in (0x11, 0x22, 0x33))
BLOCK = 1 << 20  # benchmark windows that a pass over the documents looks for, 8 MB of hashes
NEAR = 8  # words by which parts of one copy may have moved against each other
SHORT = 5  # words; a shorter item is too common inside other texts to be a leak there
WINDOW = "id long, at int, hash long, slots array<long>, words int"


def _unit_hashes() -> np.ndarray:
    return np.sort(_cores(words(pa.array(UNITS)))[0])


def _cores(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without the signs around them, and whether a word is a number."""
    kind = np.zeros(256, dtype=np.uint8)  # 1 letters, 2 digits
    kind[65:91] = kind[97:123] = kind[128:] = 1
    kind[48:58] = 2
    if not len(w.start):
        return w.hashes, np.zeros(0, bool)
    # signs at the end tell "thing," from "thing"; a hash over the letters and digits alone doesn't
    base, value = np.uint64(0x9E3779B97F4A7C15), kind[w.raw]
    size = w.stop - w.start
    lower = np.where((w.raw >= 65) & (w.raw <= 90), w.raw + 32, w.raw)
    used = value > 0
    rank = np.concatenate([[0], np.cumsum(used)])
    power = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(int(min(rank[-1], 1 << 12)), base)]))
    word = np.repeat(np.arange(len(size)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + w.start[word]
    at, word = at[used[at]], word[used[at]]
    with np.errstate(over="ignore"):
        part = lower[at].astype(np.uint64) * power[(rank[at] - rank[w.start[word]]) % len(power)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
    edge = np.searchsorted(word, np.arange(len(size) + 1))
    plain = edge[1:] == edge[:-1]  # only signs: the word itself, as "%" is a unit
    core = np.where(plain, w.hashes, mix(sums[edge[1:]] - sums[edge[:-1]]))
    digits = np.concatenate([[0], np.cumsum(value[at] == 2)])
    return core, ~plain & (digits[edge[1:]] - digits[edge[:-1]] == edge[1:] - edge[:-1])


def template(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Template token of every word, and the value of its placeholder (0 for ordinary words)."""
    core, number = _cores(w)
    if not len(core):
        return core, core
    capital = w.capitalised()
    known = _unit_hashes()
    unit = np.zeros(len(core), dtype=bool)
    unit[1:] = number[:-1] & (known[np.minimum(np.searchsorted(known, core[1:]), len(known) - 1)] == core[1:])
    # in running capitals every word would be a name, so the word before must not be capitalised
    name = capital & ~w.after_break(b".!?:\"")
    name[1:] &= ~capital[:-1] | w.after_break(b".!?:\"")[:-1]
    token = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, core)))
    return token, np.where(token == core, np.uint64(0), core)


def _at_start(w: Words, token: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens and values that words would have as the first and as the second word of a text."""
    core, number = np.where(slot == 0, token, slot), token == NUMBER
    first = np.where(number, NUMBER, core)
    name = w.capitalised() & ~w.after_break(b".!?:\"") & (token != NUMBER) & (token != UNIT)
    second = np.where(name, NAME, token)
    return first, np.where(number, core, np.uint64(0)), second, np.where(name, core, slot)


def template_windows(rows: DataFrame, key: str, size: int, wanted: np.ndarray | None = None,
                     lengths: list[int] | None = None) -> DataFrame:
    """Windows of template tokens: id, first word, hash and placeholder values.

    Without ``wanted``, texts are cut into windows of ``size`` words, and a shorter text is one window.
    Windows with more placeholders than ordinary words say too little: they are left out, or stand for
    their exact words where a text has no others. With ``wanted`` (sorted hashes), windows of all
    ``lengths`` with such a hash are returned, also those that match only as the start of a text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.uint64(0x9E3779B97F4A7C15)
        for batch in slices(batches, size=2 << 20):
            w = words(batch.column(1))
            token, slot = template(w)
            counts = np.diff(w.first)
            if wanted is not None and len(token):
                token1, slot1, token2, slot2 = _at_start(w, token, slot)
                differs = token1 != token
                differs[:-1] |= token2[1:] != token[1:]
            for n in lengths or range(1, size + 1):
                fits = counts >= n if wanted is not None or n == size else counts == n
                made = np.where(fits, counts - n + 1, 0)
                if not made.any():
                    continue
                row = np.repeat(np.arange(len(counts)), made)
                number = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
                start = np.zeros(len(row), dtype=bool)
                if wanted is not None:
                    again = np.flatnonzero(differs[w.first[row] + number])
                    row, number = np.append(row, row[again]), np.append(number, number[again])
                    start = np.append(start, np.ones(len(again), dtype=bool))
                at = w.first[row] + number

                def word(k: int, some: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
                    i = at[some] + k
                    if k > 1 or wanted is None:
                        return token[i], slot[i]
                    t, v = (token1, slot1) if k == 0 else (token2, slot2)
                    return np.where(start[some], t[i], token[i]), np.where(start[some], v[i], slot[i])

                values, ordinary = np.full(len(row), n, np.uint64), np.zeros(len(row), np.int64)
                with np.errstate(over="ignore"):
                    for k in range(n):
                        t, v = word(k)
                        values = values * base + t
                        ordinary += v == 0
                    heavy = np.flatnonzero(2 * ordinary < n)
                    exact = np.full(len(heavy), ~np.uint64(n))
                    for k in range(n):
                        t, v = word(k, heavy)
                        exact = exact * base + np.where(v == 0, t, v)
                values[heavy] = exact
                values = mix(values)
                if wanted is None:
                    light = np.bincount(row[2 * ordinary >= n], minlength=len(counts)) > 0
                    keep = (2 * ordinary >= n) | ~light[row]
                else:
                    keep = wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values
                keep = np.flatnonzero(keep)
                slots = np.stack([word(k, keep)[1] for k in range(n)], axis=1).view(np.int64)
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(row[keep])), pa.array(number[keep].astype(np.int32)),
                     pa.array(values[keep].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(keep) + 1, dtype=np.int32) * n), pa.array(slots.ravel())),
                     pa.array(counts[row[keep]].astype(np.int32))],
                    names=["id", "at", "hash", "slots", "words"])

    return rows.select(F.col(key).cast("long"), F.col("text").cast("string")).where(F.col(key).isNotNull()).mapInArrow(cut, WINDOW)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10, min_share: float = 0.5) -> DataFrame:
    """Pairs of doc_id and item_id where at least ``min_share`` of the item's windows stand in the document.

    ``share`` is that part and ``changed`` tells whether any number, name or unit differs. Documents are
    read once per block of benchmark windows, so only a block's hashes are ever sent to the tasks. Null
    or empty texts match nothing, and an item of fewer than SHORT words only a document that holds nothing
    else. Repeated rows of either table count once.
    """
    items = template_windows(benchmark.select("item_id", "text").distinct(), "item_id", size).dropDuplicates(["id", "at"]).checkpoint()
    total = items.groupBy(F.col("id").alias("item_id")).agg(F.count("*").alias("_windows"))
    blocks = max(1, -(-items.count() // BLOCK))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod("hash", F.lit(blocks)) == block).select("hash", F.size("slots").alias("n")).distinct().toArrow()
        wanted = np.sort(part.column("hash").to_numpy().view(np.uint64))
        if len(wanted):
            hits = template_windows(docs, "doc_id", size, wanted, sorted(set(part.column("n").to_pylist())))
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = template_windows(docs.limit(0), "doc_id", size)
    pairs = found.select(F.col("id").alias("doc_id"), F.col("at").alias("_at"), "hash", F.col("slots").alias("_theirs"), F.col("words").alias("_words")) \
        .join(items.select(F.col("id").alias("item_id"), "at", "hash", "slots", "words"), "hash") \
        .where((F.col("words") >= SHORT) | (F.col("words") == F.col("_words")))
    # a copy keeps its distance to the item's words, or nearly so where words were added or removed; every two
    # distances up to NEAR apart share one of the overlapping ranges
    shift = F.col("_at") - F.col("at")
    part = F.floor(shift / NEAR)
    ranges = [F.struct(F.lit(width).alias("width"), first.cast("long").alias("first"))
              for width, first in ((1, shift), (2 * NEAR, part), (2 * NEAR, part + 1))]
    places = F.filter(F.transform(F.arrays_zip("slots", "_theirs"), lambda v, i: F.struct(
        (F.col("at") + i).alias("place"), v["slots"].alias("item"), v["_theirs"].alias("doc"))), lambda v: v["item"] != 0)
    copies = pairs.select("doc_id", "item_id", "at", places.alias("_places"), F.explode(F.array(*ranges)).alias("_range")) \
        .groupBy("doc_id", "item_id", "_range").agg(
            F.count_distinct("at").alias("_found"), F.array_distinct(F.flatten(F.collect_set("_places"))).alias("_values")) \
        .join(total, "item_id").where(F.col("_found") >= min_share * F.col("_windows"))

    def everywhere(v: Column) -> Column:
        """Whether the document's value stands at every place of the item's."""
        same = F.filter("_values", lambda x: x["item"] == v["item"])
        return F.size(F.filter(same, lambda x: x["doc"] == v["doc"])) == F.size(F.array_distinct(same["place"]))

    def n_items(values: Column) -> Column:
        return F.size(F.array_distinct(values["item"]))

    steady = copies.withColumn("_steady", F.filter("_values", everywhere))
    return steady.where(n_items(F.col("_steady")) == n_items(F.col("_values"))).groupBy("doc_id", "item_id").agg(
        F.max(F.col("_found") / F.col("_windows")).alias("share"),
        F.min(n_items(F.filter("_steady", lambda v: v["item"] == v["doc"])) < n_items(F.col("_values"))).alias("changed"))
