"""Exact copies, source divergences and centroid clusters against brute force. All rows are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import centroids, divergence, exact_copies


def test_exact_copies_equal_brute_force(spark):
    rng = random.Random(4)
    begin = "the same beginning of every text, longer than a splitter "
    texts = [None, "", " ", "\n\t ", "a b", "a  b", "a b", "A b", " a b", "word " * 300_000]
    texts += [begin + rng.choice("abcdef") * rng.randrange(3) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1000 + i, "a  third of\r\nall rows", "x") for i in range(150)]
    rows += [(None, "a b", "x"), (None, "only without id", "x"), (None, "only without id", "x"), (4, "a b", "x"), (4, "a b", "x")]
    rng.shuffle(rows)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = Counter()
    for t, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(t.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, key=lambda i: (i is None, i))):
            expected[i, keep, len(ids), n == 0, sha] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    assert Counter(map(tuple, exact_copies.exact_copies(docs).collect())) == expected
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_a_group_cut_between_ranges_is_one_group(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.range(2000).selectExpr("id as doc_id", "if(id % 3 = 0, concat('own ', id), 'shared') as text")
        got = exact_copies.exact_copies(docs.repartition(7))
        assert got.where("kept").count() == 667 + 1
        assert [tuple(r) for r in got.where("group_size > 1").select("keep_id", "group_size").distinct().collect()] == [(1, 1333)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def brute_divergence(rows, least, top):
    docs, count, occurring = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang].update(set(found))
        count[lang, source].update(found)
        occurring[lang].add(source)
    out = set()
    for lang, sources in occurring.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((count[lang, s] for s in sources), Counter())

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p, q = {s: shares(count[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources - {s}]
            over = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, len(pairs)), ("term", over, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                out |= {(lang, s, part, item, v, r) for r, (v, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("spill", [400_000, 50])
def test_source_divergence_equals_brute_force(spark, monkeypatch, spill):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcDEéß中" for b in "xyZw"] + ["it's", "3d", " nbsp", "x" * 70_000]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(60))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None, "é"]))
            for _ in range(300)]
    rows += [(None, "en", "only null"), ("once", "rare", "a"), ("", "rare", "b"), ("the " * 600_000, "en", "long")]
    monkeypatch.setattr(divergence, "SPILL", spill)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    got = [tuple(r) for r in divergence.source_divergence(docs, top=9).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_divergence(rows, 3, 9)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts = [0, 1, 7, 10**12, 3 * 10**14]
    total = 9 * 10**14
    assert divergence.share(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def brute_clusters(vectors, k, rounds):
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"2:{vectors[i][0]}".encode()).hexdigest())
    points = [vectors[i][1] for i in order[:k]]
    for turn in range(rounds + 1):
        gaps = [[sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in points] for _, x in vectors]
        near = [g.index(min(g)) for g in gaps]
        if turn < rounds:
            for j in set(near):
                mine = [x for (_, x), n in zip(vectors, near, strict=True) if n == j]
                points[j] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    inertia = Counter()
    for g, n in zip(gaps, near, strict=True):
        inertia[n] += g[n]
    def fits(n):  # in 64 bits
        return n if n < 1 << 63 else None

    return {(i, n, fits(g[n]), fits(inertia[n]), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, points[n])).encode()).hexdigest())
            for (i, _), g, n in zip(vectors, gaps, near, strict=True)}


@pytest.mark.parametrize("scale", [1, 1e7])  # with the larger one, sums of squares need more than 64 bits on the way
def test_clusters_equal_brute_force(spark, scale):
    rng = random.Random(6)
    rows = [(i, [float(scale) * rng.choice([-1, -0.5, 0, 0.251, 1]) for _ in range(4)]) for i in range(300)]  # many ties
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0] * 5), (904, [1.0, None, 1.0, 1.0]), (905, [float("nan")] * 4),
           (906, [float("-inf"), 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    got = {tuple(r) for r in centroids.cluster(frame, k=12, rounds=3, size=4).collect()}
    exact = [(i, [int(np.floor(256 * v)) for v in x]) for i, x in rows]
    assert got == brute_clusters(exact, 12, 3)
    few = {tuple(r) for r in centroids.cluster(frame.where("vec_id < 5 or vec_id >= 900"), k=12, rounds=3, size=4).collect()}
    assert few == brute_clusters(exact[:5], 12, 3)
    assert centroids.cluster(frame.where("vec_id >= 900"), size=4).count() == 0
