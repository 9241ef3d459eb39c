"""Toxic text by a support vector machine over a subsequence string kernel.

Two words are alike as far as they share three letters in order, gaps allowed and each step of a gap
weighing less, so "id-iot", "idiiot" and "i d i o t" stay close to the insult they hide. A sentence's
kernel with a landmark word is the sum over its different words, and a document's the sum over its
sentences: one open insult marks a document, weaker signs only if they come back. The Nystroem method turns
the kernel values with all landmarks into coordinates in which the machine is linear. As both steps are sums
over words, a word has one value, which is computed once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, range_hashes, slices, words

LONGEST = 24  # letters that the kernel looks at; a longer word is also compared piece by piece
PIECES = 1 << 15  # pieces compared at a time, which bounds the temporary arrays
SPAN = 7  # letters that three matching ones may spread over
DECAY = 0.6  # weight of every letter between the first and the last match
ALIKE = 0.55  # kernel values up to this count as no likeness
CHANCE = 1.0  # words that chance alone may make landmarks
SHARED = 0.6  # and so do words that share less than this of their own or the landmark's close letter pairs

# Five bits a letter: a to z, and five groups of other bytes. Everything else is left out of a word.
_LETTER = np.zeros(256, dtype=np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 5
CODES = 1 << 15


def _codes(raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all byte ranges in a row, and the limits of each range in them."""
    size = stop - start
    row = np.repeat(np.arange(len(start)), size)
    code = _LETTER[raw[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + start[row]]]
    return code[code > 0], np.searchsorted(row[code > 0], np.arange(len(start) + 1))


def _rows(code: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Runs of at most LONGEST letters, left-aligned in rows, zero-filled."""
    step = np.arange(LONGEST)
    return np.where(step < size[:, None], np.append(code, 0)[np.minimum(first[:, None] + step, len(code))], 0)


def letters(raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Letter codes of each byte range, left-aligned in rows of LONGEST, zero-filled."""
    code, limits = _codes(raw, start, stop)
    return _rows(code, limits[:-1], np.diff(limits))


def _triples(word: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Codes of all three letters in order (0 where there are none), with their weight."""
    for last in range(2, SPAN):
        for middle in range(1, last):
            a, b, c = word[:, :-last], word[:, middle:middle - last], word[:, last:]
            yield np.where(c > 0, a << 10 | b << 5 | c, 0), DECAY ** (last - 2)


def spectrum(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequence weights of words, each of length one: word number, code and weight, by word."""
    keys, weights = [], []
    for code, weight in _triples(word):
        row, at = np.nonzero(code)
        keys.append(row * CODES + code[row, at])
        weights.append(np.full(len(row), weight))
    keys, back = np.unique(np.concatenate(keys), return_inverse=True)
    weight = np.bincount(back, np.concatenate(weights), minlength=len(keys))
    row = keys // CODES
    return row, keys % CODES, weight / np.sqrt(np.bincount(row, weight * weight, minlength=len(word)))[row]


def _pair_set(word: np.ndarray) -> np.ndarray:
    """Pairs of letters up to two places apart, as 64 hashed bits."""
    out = np.zeros(len(word), dtype=np.uint64)
    for step in (1, 2):
        a, b = word[:, :-step], word[:, step:]
        bit = (a * 37 + b * 11 & 63).astype(np.uint64)
        out |= np.bitwise_or.reduce((b > 0).astype(np.uint64) << bit, axis=1)
    return out


def _keys(word: np.ndarray) -> np.ndarray:
    """Letter codes of every word as one value that can be looked up."""
    return np.ascontiguousarray(word.astype(np.uint8)).view(f"S{LONGEST}")[:, 0]


def padded(word: np.ndarray, landmark_words: np.ndarray) -> np.ndarray:
    """The landmark that each word is once a letter between its first and last is left out, or -1."""
    out = np.full(len(word), -1)
    size = np.count_nonzero(word, axis=1)
    for i, mark in enumerate(landmark_words):
        n = np.count_nonzero(mark)
        if not 3 <= n < LONGEST:
            continue
        at = np.flatnonzero((size == n + 1) & (word[:, 0] == mark[0]) & (word[:, n] == mark[n - 1]))
        head = np.cumprod(word[at, :n] == mark[:n], axis=1).sum(axis=1)
        tail = np.cumprod(word[at, n:0:-1] == mark[n - 1::-1][:n], axis=1).sum(axis=1)
        out[at[head + tail >= n]] = i
    return out


def likeness(word: np.ndarray, landmark_words: np.ndarray, plain: np.ndarray | None = None) -> np.ndarray:
    """Kernel of words with landmarks, both as letter codes: 0 up to ALIKE, then rising to 1.

    One letter more changes most triples of a short word, so a landmark with an inserted letter counts as the
    landmark itself, unless it is one of the ``plain`` words.
    """
    mark = padded(word, landmark_words)
    if plain is not None and len(plain):
        mark[np.isin(_keys(word), _keys(plain))] = -1
    if (mark >= 0).any():
        word = np.where((mark >= 0)[:, None], landmark_words[mark], word)
    out = np.zeros((len(word), len(landmark_words)), dtype=np.float32)
    if not out.size:
        return out
    marks = np.zeros((CODES, len(landmark_words)), dtype=np.float32)
    row, code, weight = spectrum(landmark_words)
    marks[code, row] = weight
    own, theirs = _pair_set(word), _pair_set(landmark_words)
    size = np.bitwise_count(own)
    near = np.zeros(len(word), dtype=bool)
    least = np.maximum(np.ceil(SHARED * size), 1).astype(np.uint8)
    for pairs in theirs:
        near |= np.bitwise_count(own & pairs) >= np.maximum(least, np.uint8(np.ceil(SHARED * int(pairs).bit_count())))
    at = np.flatnonzero(near)
    # a bound that needs one look-up per triple, the largest weight in any landmark, rules out most of the rest
    largest, part = marks.max(axis=1), word[at]
    bound, norm = np.zeros(len(part)), np.zeros(len(part))
    for code, weight in _triples(part):
        bound += weight * largest[code].sum(axis=1)
        norm += weight * weight * np.count_nonzero(code, axis=1)  # repeated triples only make the norm larger
    at = at[bound > ALIKE * np.sqrt(norm)]
    for i in range(0, len(at), 500):
        row, code, weight = spectrum(word[at[i:i + 500]])
        rows, first = np.unique(row, return_index=True)
        if len(rows):
            out[at[i + rows]] = np.add.reduceat(marks[code] * weight[:, None].astype(np.float32), first)
    return np.clip((out - ALIKE) / (1 - ALIKE), 0, 1)


def piece_likeness(code: np.ndarray, size: np.ndarray, landmark_words: np.ndarray, plain: np.ndarray | None = None) -> np.ndarray:
    """The largest likeness of any piece of each word, given as letter codes in a row, with each landmark.

    Pieces start at every letter and are as long as a landmark or one letter longer, as an insult would be
    lost among the other letters of a longer piece.
    """
    out = np.zeros((len(size), len(landmark_words)), dtype=np.float32)
    word = np.repeat(np.arange(len(size)), size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(code))  # letters from here to the word's end
    sizes = np.count_nonzero(landmark_words, axis=1)
    for n in np.unique([sizes, np.minimum(sizes + 1, LONGEST)]):
        mine = np.flatnonzero((sizes == n) | (sizes + 1 == n))
        first = np.flatnonzero(left >= n)
        for i in range(0, len(first), PIECES):
            at = first[i:i + PIECES]
            like = likeness(_rows(code, at, np.full(len(at), n)), landmark_words[mine], plain)
            hit = np.flatnonzero(like.any(axis=1))
            np.maximum.at(out, (word[at[hit]][:, None], mine), like[hit])
    return out


def joined_letters(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges and hashes of words and where sentences start; three or more single letters in a row are one word."""
    starts = w.after_break()
    if not len(starts):
        return w.start, w.stop, w.hashes, np.zeros(0, np.int64)
    single = (w.stop - w.start == 1) & (_LETTER[w.raw[w.start]] > 0)
    follows = np.zeros(len(single), dtype=bool)
    follows[1:] = single[1:] & single[:-1] & ~starts[1:]
    head = np.flatnonzero(~follows)
    size = np.diff(np.append(head, len(single)))
    keep = ~follows | np.repeat(size < 3, size)
    start, stop, hashes = w.start[keep], w.stop[keep], w.hashes[keep]
    spelled = head[size >= 3]
    if len(spelled):
        at = (np.cumsum(keep) - 1)[spelled]
        stop[at] = w.stop[spelled + size[size >= 3] - 1]
        hashes[at] = range_hashes(w.raw, start[at], stop[at])
    return start, stop, hashes, np.flatnonzero(starts[keep])


@dataclass
class Signs:
    """Words of a text column that are like a landmark, each counted once a sentence.

    Sign k stands in row ``row[k]``, in sentence ``sentence[k]``, and has kernel values ``like[word[k]]``.
    """

    row: np.ndarray
    sentence: np.ndarray
    word: np.ndarray
    like: np.ndarray


def find_signs(column: pa.Array, landmark_words: np.ndarray, plain: np.ndarray | None = None) -> Signs:
    """Look for words like a landmark. Each distinct word of the column is compared once."""
    w = words(column)
    start, stop, hashes, first = joined_letters(w)
    _, at, back = np.unique(hashes, return_index=True, return_inverse=True)
    code, limits = _codes(w.raw, start[at], stop[at])
    size = np.diff(limits)
    like = likeness(_rows(code, limits[:-1], size), landmark_words, plain)
    # where one word ends and the next begins is also lost in a sentence that is spelled out
    spelled = (size > 3) & (stop[at] - start[at] >= 2 * size - 1)
    cut = (size > LONGEST) | spelled
    if cut.any():
        like[cut] = np.maximum(like[cut], piece_likeness(code[np.repeat(cut, size)], size[cut], landmark_words, plain))
    place = np.flatnonzero(like.any(axis=1)[back])
    sentence = np.searchsorted(first, place, side="right") - 1
    _, once = np.unique(sentence.astype(np.int64) * max(len(at), 1) + back[place], return_index=True)
    row = np.searchsorted(w.limits, start[place[once]], side="right") - 1
    return Signs(row, sentence[once], back[place[once]], like)


@dataclass
class ToxicityModel:
    """``weight`` is the machine's weight per kernel value, the Nystroem projection included.

    ``plain`` holds ordinary words that only look like a landmark with an inserted letter.
    """

    landmark_words: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float = 4.0
    plain: np.ndarray | None = None

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability-like score of every text from the signs in its sentences."""
        signs = find_signs(column, self.landmark_words, self.plain)
        total = np.zeros(len(column))
        if len(signs.row):
            np.add.at(total, signs.row, (signs.like @ self.weight)[signs.word])
        return 1 / (1 + np.exp(-self.slope * np.clip(total + self.bias, -50, 50)))


def squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a linear machine, the bias last, by Newton steps on the squared hinge loss. y is -1 or 1."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        inside = y * (x @ w) < 1
        a, c = x[inside], (cost * weight[inside])[:, None]
        new = np.linalg.solve(ridge + a.T @ (c * a), a.T @ (c[:, 0] * y[inside]))
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, landmarks: int = 128) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, label 0 or 1).

    Uses about ``sample_rows`` labels of each kind, chosen by a hash of doc_id, or all where there are no
    more; those are broadcast. Landmarks are the words that stand in toxic documents more often than chance
    explains, the surest ``landmarks`` of them. Sentences of toxic documents teach the machine only if one of
    their words is like a landmark, as the others carry no sign of it. Without toxic labels every text
    scores below 0.5. Repeated rows count as often as they occur.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", "label")
    sizes = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    part = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5
    chosen = labels.where(part <= F.when(F.col("label") == 1, sample_rows / sizes.get(1, 1)).otherwise(sample_rows / sizes.get(0, 1)))
    clean = min(sizes.get(0, 0), sample_rows) or 1
    toxic = min(sizes.get(1, 0), sample_rows) or 1
    sample = docs.select("doc_id", F.col("text").cast("string")).where("text is not null") \
        .join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            w = words(batch.column(0))
            row = np.repeat(np.arange(len(batch)), np.diff(w.first))
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            _, first, back = np.unique(w.hashes, return_index=True, return_inverse=True)
            once = np.unique(back * len(batch) + row)  # a word counts once a document
            back, row = once // len(batch), once % len(batch)
            n = np.bincount(back, minlength=len(first))
            t = np.bincount(back, toxic[row], minlength=len(first)).astype(np.int64)
            text = [w.raw[a:b].tobytes().lower().strip(b".,;:!?\"'()*#$%&") for a, b in zip(w.start[first], w.stop[first], strict=True)]
            yield pa.record_batch([pa.array(text, pa.binary()), pa.array(t), pa.array(n - t)], names=["word", "toxic", "clean"])

    counted = sample.mapInArrow(evidence, "word binary, toxic long, clean long").where(F.length("word") >= 3) \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= 3)
    every = counted.agg(F.count("*").alias("words"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    usual = min(max((every["toxic"] or 0) / ((every["toxic"] or 0) + (every["clean"] or 0) or 1), 1e-9), 0.999)
    # Chernoff's bound on the chance of so many toxic documents, for any of all words
    times, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    surprise = times * (share * F.log(share / usual) + rest)
    found = counted.where(F.col("toxic") > 0).where(share > usual).select("word", surprise.alias("surprise")) \
        .where(F.col("surprise") > float(np.log(max(every["words"], 1) / CHANCE))) \
        .orderBy(F.desc("surprise"), "word").limit(landmarks).collect()
    if not found:
        return ToxicityModel(np.zeros((0, LONGEST), np.int64), np.zeros(0), -1.0)
    raw = np.frombuffer(b"".join(bytes(r["word"]) for r in found), np.uint8)
    ends = np.cumsum([len(r["word"]) for r in found])
    marks = letters(raw, np.append(0, ends[:-1]), ends)

    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            w = words(batch.column(0))
            _, first, back = np.unique(w.hashes, return_index=True, return_inverse=True)
            code = letters(w.raw, w.start[first], w.stop[first])
            row = np.repeat(np.arange(len(batch)), np.diff(w.first))
            at = np.flatnonzero((padded(code, marks) >= 0)[back])
            once = np.unique(back[at] * len(batch) + row[at])
            word = [code[i].astype(np.uint8).tobytes() for i in once // len(batch)]
            yield pa.record_batch([pa.array(word, pa.binary()), batch.column(1).take(pa.array(once % len(batch)))],
                                  names=["word", "label"])

    # "flat" is no "fat": such words are as common in clean documents as in toxic ones
    ordinary = sample.mapInArrow(lookalikes, "word binary, label int").groupBy("word") \
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")) \
        .where(F.col("clean") / clean >= F.col("toxic") / toxic).collect()
    plain = np.frombuffer(b"".join(bytes(r["word"]) for r in ordinary), np.uint8).reshape(-1, LONGEST).astype(np.int64)
    values, vectors = np.linalg.eigh(likeness(marks, marks, marks).astype(float))
    project = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])  # Nystroem coordinates

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            signs = find_signs(batch.column(0), marks, plain)
            _, first = np.unique(signs.row, return_index=True)
            sums = np.add.reduceat(signs.like[signs.word], first) if len(first) else np.zeros((0, len(marks)))
            label = batch.column(1).to_numpy(zero_copy_only=False)[signs.row[first]]
            yield pa.record_batch([pa.array(list(np.round(sums.astype(float), 2)), pa.list_(pa.float64())),
                                   pa.array(label.astype(np.int32))], names=["x", "label"])

    # equal sums are counted, not repeated; a document without a sign of toxicity is one more clean row
    seen = sample.mapInArrow(documents, "x array<double>, label int").groupBy("x", "label").agg(F.count("*").alias("n")).toArrow()
    x = np.array([*seen.column("x").to_pylist(), [0.0] * len(marks)]) @ project
    y = np.append(np.where(seen.column("label").to_numpy() == 1, 1.0, -1.0), -1.0)
    n = np.append(seen.column("n").to_numpy(), clean).astype(float)
    w = squared_hinge(x, y, n)
    return ToxicityModel(marks, project @ w[:-1], float(w[-1]), plain=plain)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document; a null or empty text has no sentence and scores lowest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
