"""Groups of near-duplicate documents by an exact similarity join on word shingles.

Documents with equal shingle sets are one text. An inverted index, spread over hashed buckets, counts the
texts of every shingle. A shingle of one text can't be shared, so a text whose other shingles are too few
for the threshold is done. The rest sort their shingles rarest first and index only a prefix:

* a shingle of at most ``RARE`` texts is a key by itself;
* where the prefix reaches frequent shingles, neighbouring pairs of all frequent ones are keys. If two
  texts share nothing rare, the fewer frequent ones they have, the more of these pairs must be common, so
  each indexes only those with the smallest hashes that can't all be missed.

Texts with a common key are candidates, and their whole sets decide. In long lists each text is first
compared with a few hubs. Only pairs that are still in different groups are compared one by one, and of
those only pairs with enough frequent shingles, at a key that leaves enough others to share. Nor are texts
paired if a few parity bits prove that too many shingles differ. So a group of thousands of copies never
becomes all its pairs, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.clustering import connected_components
from ..session import ensure_checkpoint_dir
from .words import mix, shingles, slices, words

RARE = 8  # texts that a shingle may have to be a key by itself
HUBS = 8  # orders in which the texts of a long list choose a hub
BUCKET = 2_000_000  # shingles that one task indexes
PARITY = 256  # bits that tell which of as many parts of a text's shingles are odd in number
LOW = np.uint64((1 << 48) - 1)


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (48 bits) of each row by row, their limits, and a digest of each set."""
    hashes, limits = shingles(words(column), size)
    row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(limits))
    keys = np.sort(row << np.uint64(48) | hashes & LOW)
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    limits = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(48))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix((keys & LOW) + np.uint64(1)), dtype=np.uint64)])
    return keys & LOW, limits, mix(sums[limits[1:]] - sums[limits[:-1]]).view(np.int64)


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """doc_id, n (distinct shingles) and a digest of the set for every document (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, limits, digest = _sets(batch.column(1), size)
            yield pa.record_batch([batch.column(0), pa.array(np.diff(limits)), pa.array(digest)], names=["doc_id", "n", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, digest long")


def _blobs(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(bucket, bytes of each column) for rows that are sorted by bucket."""
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
        if b > a:
            yield (int(bucket[a]), *(c[a:b].tobytes() for c in columns))


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def shared_shingles(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed rows (bucket of the text, digest, n, shingle, texts) of all shingles that several texts have."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            token, limits, digest = _sets(batch.column(0), size)
            n = np.diff(limits)
            _, once = np.unique(digest, return_index=True)  # copies in one slice are posted once
            use = np.zeros(len(n), dtype=bool)
            use[once] = n[once] > 1
            row = np.repeat(np.arange(len(n)), n)
            token, row = token[use[row]], row[use[row]]
            order = np.argsort(token)
            token, row = token[order], row[order]
            out = []
            for bucket, t, r in _blobs((token * np.uint64(buckets) >> np.uint64(48)).astype(np.int64), token, row.astype(np.int64)):
                mine, back = np.unique(np.frombuffer(r, np.int64), return_inverse=True)
                out.append((bucket, (np.frombuffer(t, np.uint64) << np.uint64(16) | back.astype(np.uint64)).tobytes(),
                            digest[mine].tobytes(), n[mine].astype(np.int32).tobytes(), len(mine)))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(
                list(zip(*out, strict=True)) or [()] * 5, (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()), strict=True)],
                names=["bucket", "postings", "digests", "sizes", "texts"])

    def count(table: pa.Table) -> pa.Table:
        postings = table.column("postings").to_pylist()
        shift = np.concatenate([[0], np.cumsum(table.column("texts").to_numpy())])
        text = np.concatenate([(np.frombuffer(p, np.uint64) & np.uint64(0xFFFF)).astype(np.int64) + s
                               for p, s in zip(postings, shift, strict=False)])
        token = np.concatenate([np.frombuffer(p, np.uint64) >> np.uint64(16) for p in postings])
        digest, n = _column(table, "digests", np.int64), _column(table, "sizes", np.int32)
        names, text_number = np.unique(digest, return_inverse=True)
        sizes = np.zeros(len(names), np.int32)
        sizes[text_number] = n
        text = text_number[text]
        order = np.lexsort((text, token))
        token, text = token[order], text[order]
        new = np.append(True, (token[1:] != token[:-1]) | (text[1:] != text[:-1]))
        token, text = token[new], text[new]
        first = np.append(True, token[1:] != token[:-1])
        df = np.diff(np.append(np.flatnonzero(first), len(token)))[np.cumsum(first) - 1]
        token, text, df = token[df > 1], text[df > 1], df[df > 1]
        home = (mix(names.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)[text]
        order = np.argsort(home, kind="stable")
        rows = list(_blobs(home[order], names[text][order], sizes[text][order], token[order], df[order].astype(np.int32)))
        return pa.table([pa.array(c, k) for c, k in zip(
            list(zip(*rows, strict=True)) or [()] * 5, (pa.int64(), *[pa.binary()] * 4), strict=True)],
            names=["home", "digests", "sizes", "tokens", "texts"])

    posted = docs.select(F.col("text").cast("string")).mapInArrow(
        post, "bucket long, postings binary, digests binary, sizes binary, texts long")
    return posted.groupBy("bucket").applyInArrow(count, "home long, digests binary, sizes binary, tokens binary, texts binary")


def prefix_keys(token: np.ndarray, df: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, int]:
    """Index keys of a text with ``n`` shingles, of which ``token`` are shared, each by ``df`` texts.

    Keys of pairs come first, in the order of their hashes. The second value counts the frequent shingles.
    """
    order = np.lexsort((token, df))
    token, df = token[order], df[order]
    prefix = n - -(-percent * n // 100) + 1 - (n - len(token))  # the shingles of this text alone come first
    rare = int(np.searchsorted(df, RARE, side="right"))
    keys = token[:min(prefix, rare)]
    if prefix > rare:
        frequent = token[rare:]
        with np.errstate(over="ignore"):
            pairs = np.sort(mix(frequent[:-1] * np.uint64(0x9E3779B97F4A7C15) + frequent[1:]) | np.uint64(1 << 63))
        # common pairs are at least 3 s - 1 less the frequent shingles of both, with s shingles in common
        share = percent / (100 + percent)
        common = int(np.ceil((3 * share - 1) * (1 + percent / 100) * n - 1 - 1e-9)) + n - len(frequent)
        keys = np.concatenate([pairs[:max(0, len(pairs) - max(1, common) + 1)], keys])
    return keys, len(token) - rare


def parity(token: np.ndarray) -> np.ndarray:
    """One bit per part of the shingles, set if their number is odd, in 64-bit integers.

    Every bit in which two texts differ stands for a shingle that only one of them has.
    """
    return np.packbits(np.bincount((token % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) & 1).view(np.int64)


def candidate_texts(shared: DataFrame, percent: int) -> DataFrame:
    """The texts that can have a partner: digest, n, number of frequent and of shared shingles, the shared ones
    in order (packed), their parity bits and the text's keys."""
    def run(table: pa.Table) -> pa.Table:
        digest, n = _column(table, "digests", np.int64), _column(table, "sizes", np.int32)
        token, df = _column(table, "tokens", np.uint64), _column(table, "texts", np.int32)
        order = np.lexsort((token, digest))
        digest, n, token, df = digest[order], n[order], token[order], df[order]
        first = np.flatnonzero(np.append(True, digest[1:] != digest[:-1])) if len(digest) else np.zeros(0, np.int64)
        out = []
        for a, b in zip(first, np.append(first[1:], len(digest)), strict=True):
            if 100 * (b - a) >= percent * int(n[a]):
                keys, frequent = prefix_keys(token[a:b], df[a:b], int(n[a]), percent)
                out.append((int(digest[a]), int(n[a]), frequent, b - a, token[a:b].tobytes(), parity(token[a:b]), keys.view(np.int64)))
        return pa.table([pa.array(c, k) for c, k in zip(
            list(zip(*out, strict=True)) or [()] * 7, (*[pa.int64()] * 4, pa.binary(), *[pa.list_(pa.int64())] * 2), strict=True)],
            names=["digest", "n", "frequent", "shared", "tokens", "parity", "keys"])

    return shared.groupBy("home").applyInArrow(
        run, "digest long, n long, frequent long, shared long, tokens binary, parity array<long>, keys array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, na, nb = (batch.column(i).to_numpy() for i in range(4))
            common = np.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                               for x, y in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)], dtype=np.int64)
            yes = 100 * common >= percent * (na + nb - common)
            yield pa.record_batch([pa.array(a[yes]), pa.array(b[yes])], names=["a", "b"])

    left, right = (texts.select(F.col("digest").alias(s), F.col("n").alias(f"n{s}"), F.col("tokens").alias(f"t{s}")) for s in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "na", "nb", "ta", "tb").mapInArrow(run, "a long, b long")


def _needed(percent: int) -> Column:
    """Shingles that texts of na and nb shingles must have in common."""
    return F.ceil((percent * (F.col("na") + F.col("nb"))) / F.lit(100 + percent) - 1e-9)


def _most_common() -> Column:
    """Twice the shingles that texts can have in common, by their numbers of shared ones (sa, sb) and parity bits (pa, pb)."""
    return F.col("sa") + F.col("sb") - sum(F.bit_count(F.col("pa")[i].bitwiseXOR(F.col("pb")[i])) for i in range(PARITY // 64))


def _keys(texts: DataFrame) -> DataFrame:
    """One row per text and key. Texts that meet first at this key share at most ``usable`` shingles and at
    most ``left`` keys of its kind."""
    pair = F.col("key") < 0
    return texts.select("digest", "n", "frequent", F.posexplode("keys").alias("place", "key")).select(
        "digest", "n", "key", F.when(pair, F.col("frequent")).otherwise(F.col("n")).alias("usable"),
        F.when(pair, F.col("frequent") - 1 - F.col("place")).otherwise(F.col("n")).alias("left"))


def _smaller(label: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (node, label) where each b takes the smallest label that its links (a, b) lead to, or keeps its own."""
    offered = links.join(label.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("label").alias("_offered"))
    return label.join(offered, "node", "left").select("node", F.least("label", "_offered").alias("label"))


def text_groups(texts: DataFrame, percent: int, rounds: int = 3) -> DataFrame:
    """digest and label of every text that is similar to another one; links lead between texts with equal labels."""
    keys = _keys(texts)
    lists = keys.groupBy("key").agg(F.count("*").alias("_texts")).where("_texts > 1")
    keys = keys.join(lists, "key").drop("_texts").checkpoint()
    label = texts.select(F.col("digest").alias("node"), F.col("digest").alias("label"))
    found = []
    for turn in range(rounds + 1):
        placed = keys.join(label.withColumnRenamed("node", "digest"), "digest")
        several = placed.groupBy("key").agg(
            F.min("label").alias("_a"), F.max("label").alias("_b"),
            F.min(F.struct(F.xxhash64("digest", F.pmod("key", F.lit(HUBS)), F.lit(turn)).alias("h"), "digest", "n", "label", "usable")).alias("_hub")
        ).where("_a < _b")
        if turn < rounds:  # every text with the hub of its list, chosen in one of a few orders
            pairs = placed.join(several, "key").select(
                F.col("_hub.digest").alias("a"), F.col("_hub.n").alias("na"), F.col("_hub.label").alias("la"),
                F.col("_hub.usable").alias("ua"), F.col("digest").alias("b"), F.col("n").alias("nb"),
                F.col("label").alias("lb"), F.col("usable").alias("ub")).where("la <> lb")
        else:  # all pairs that share a key and are not yet in one group
            left = placed.join(several.select("key", "_a", "_b"), "key").join(texts.select("digest", "shared", "parity"), "digest")
            # the group with the smallest label is often nearly the whole list: it is not compared with itself
            a, b = (left.where(other).select("key", F.col("digest").alias(s), F.col("n").alias(f"n{s}"), F.col("label").alias(f"l{s}"),
                                             F.col("usable").alias(f"u{s}"), F.col("left").alias(f"r{s}"),
                                             F.col("shared").alias(f"s{s}"), F.col("parity").alias(f"p{s}"))
                    for s, other in (("a", "label < _b"), ("b", "label > _a")))
            pairs = a.join(b, "key").where("la < lb").where(
                F.least("ra", "rb") >= 3 * _needed(percent) - F.col("ua") - F.col("ub") - 1).where(
                _most_common() >= 2 * _needed(percent))
        pairs = pairs.where(F.least("ua", "ub") >= _needed(percent)).select("a", "b").distinct()
        found.append(_verified(pairs, texts, percent).checkpoint())
        if turn < rounds:  # equal labels need not name whole groups yet: they only save comparisons
            label = _smaller(_smaller(label, found[-1].toDF("b", "a")), found[-1]).checkpoint()
    links = reduce(DataFrame.unionByName, found)
    return connected_components(links.selectExpr("explode(array(a, b)) as node"), links).withColumnRenamed("node", "digest")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every document (doc_id, text).

    Words are cut at white space, A-Z lowered. Documents are linked when the distinct ``size``-word
    shingles in common are at least ``percent`` % of those in either. component_id is the smallest doc_id
    that links lead to. A text with fewer words is one shingle; without words it is linked with nothing.
    Repeated rows are copies of each other.
    """
    if not 67 <= percent <= 100:
        raise ValueError("pairs of frequent shingles find all links only for 67 % or more")
    ensure_checkpoint_dir(docs.sparkSession)
    sets = shingle_sets(docs, size).checkpoint()
    total = sets.agg(F.sum("n")).first()[0] or 0
    texts = candidate_texts(shared_shingles(docs, size, -(-total // BUCKET) or 1), percent).checkpoint()
    group = text_groups(texts, percent)
    first = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("_first"))
    first = first.join(group, "digest", "left")
    smallest = first.where("label is not null").groupBy("label").agg(F.min("_first").alias("_smallest"))
    place = first.join(smallest, "label", "left").select("digest", F.coalesce("_smallest", "_first").alias("_component"))
    empty = sets.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("_component"))
    return sets.where("n > 0").join(place, "digest").select("doc_id", "n", "_component").unionByName(empty) \
        .select("doc_id", F.col("n").alias("n_shingles"), F.col("_component").alias("component_id"))
