"""Clustering: k-means on MLlib, density clustering (DBSCAN) on a grid and k-th neighbour distances.

Density clustering in two dimensions runs on a grid of cells of side
eps / sqrt(2): any two points in one cell are within eps of each other, so
all core points of a cell belong to one cluster and the cluster graph can be
built between cells instead of between points. Points at identical
coordinates are merged into one weighted location first, so a location
holding a large share of all rows costs one row. Neighbour counts and
cell-to-cell links are computed in NumPy tasks that each hold tiles of cells
with a margin; connected components of the cell graph come from
hook-and-contract rounds with pointer jumping, each written to the shared
folder to cut the lineage.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.files import write_table

_OFFSET = 1 << 30  # keeps cell coordinates non-negative when packed into one id


# ---- k-means -----------------------------------------------------------------

def fit_kmeans(df: DataFrame, k: int, seed: int = 1234, features: str = "features", max_iter: int = 100):
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter, tol=1e-6,
                  initMode="k-means||").fit(df)


_SUMMARY = 64  # small groups of rows that several clusterings start from


def fit_kmeans_for_each(df: DataFrame, ks: Sequence[int], seed: int = 1234, features: str = "features",
                        max_iter: int = 100, tol: float = 1e-6) -> dict[int, tuple[np.ndarray, float]]:
    """k-means for several k: the centres and the sum of squared distances to them, per k.

    k-means|| over all rows finds ``_SUMMARY`` small groups, and each k starts with the best of several
    clusterings of those. The rounds that move the centres to the means of their rows then serve every k that
    still moves, so all rows are read once a round instead of once a round and k.
    """
    groups = np.array(fit_kmeans(df, _SUMMARY, seed, features, max_iter=1).clusterCenters())
    size = groups.shape[1]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary())], names=["x"])

    rows = df.select(*[vector_to_array(features)[i].alias(f"x{i}") for i in range(size)]).mapInArrow(packed, "x binary").cache()
    count, total, _ = _cluster_sums(rows, {0: groups})[0]
    means, weight = total[count > 0] / count[count > 0, None], count[count > 0]
    moving = {int(k): _first_centers(means, weight, int(k), seed) for k in ks}
    done: dict[int, tuple[np.ndarray, float]] = {}
    for left in range(max_iter - 1, -1, -1):
        found = _cluster_sums(rows, moving)
        for k, (count, total, cost) in found.items():
            centers = moving[k]
            moved = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centers)  # one without rows stays
            if not left or (((moved - centers) ** 2).sum(1) <= tol ** 2).all():
                done[k] = centers, cost
                del moving[k]
            else:
                moving[k] = moved
        if not moving:
            break
    rows.unpersist()
    return {int(k): done[int(k)] for k in ks}


def _first_centers(points: np.ndarray, weight: np.ndarray, k: int, seed: int, tries: int = 20) -> np.ndarray:
    """The best of several k-means++ clusterings of a few weighted points."""
    random, best = np.random.default_rng(seed), (np.inf, points[:1])
    for _ in range(tries):
        centers = np.zeros((0, points.shape[1]))
        chance = weight
        while len(centers) < k and chance.sum() > 0:
            centers = np.vstack([centers, points[random.choice(len(points), p=chance / chance.sum())]])
            chance = weight * ((points[:, None] - centers) ** 2).sum(2).min(1)
        for _ in range(30):
            gap = ((points[:, None] - centers) ** 2).sum(2)
            mine = (gap.argmin(1)[:, None] == np.arange(len(centers))) * weight[:, None]
            held = mine.sum(0)[:, None]
            centers = np.where(held > 0, mine.T @ points / np.maximum(held, 1), centers)
        best = min(best, ((weight * gap.min(1)).sum(), centers), key=lambda b: b[0])
    return best[1]


def _cluster_sums(rows: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """Per k: number and sum of the rows nearest to each centre, and the squared distances of all rows to theirs."""
    size = next(iter(centers.values())).shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((len(c), size + 2)) for k, c in centers.items()}  # count, sum of each feature, squared distances
        for block in (b for batch in batches for b in batch.column(0)):
            x = np.frombuffer(block.as_buffer()).reshape(size, -1)
            square = (x ** 2).sum(0)
            for k, c in centers.items():
                gap = (c ** 2).sum(1)[:, None] - 2 * c @ x
                near, best = np.zeros(x.shape[1], np.int64), gap[0]
                for j in range(1, len(c)):
                    np.copyto(near, j, where=gap[j] < best)
                    best = np.minimum(best, gap[j])
                for i, v in enumerate((None, *x, np.maximum(best + square, 0))):
                    sums[k][:, i] += np.bincount(near, v, len(c))
        for k, part in sums.items():
            yield pa.record_batch([pa.array(np.full(len(part), k, np.int32)), pa.array(np.arange(len(part), dtype=np.int32)), *map(pa.array, part.T)],
                                  names=["k", "center", *names])

    names = [f"s{i}" for i in range(size + 2)]
    parts = rows.mapInArrow(run, ", ".join(["k int", "center int", *[f"{n} double" for n in names]])) \
        .groupBy("k", "center").agg(*[F.sum(n).alias(n) for n in names]).collect()
    out = {k: np.zeros((len(c), size + 2)) for k, c in centers.items()}
    for r in parts:
        out[r["k"]][r["center"]] = r[2:]
    return {k: (v[:, 0], v[:, 1:-1], float(v[:, -1].sum())) for k, v in out.items()}


def nearest_center(features: str, centers: np.ndarray) -> Column:
    """Number of the centre that is nearest to an array column."""
    gaps = F.array(*[sum(((F.col(features)[i] - F.lit(float(v))) ** 2 for i, v in enumerate(c)), F.lit(0.0)) for c in centers])
    return (F.array_position(gaps, F.array_min(gaps)) - 1).cast("int")


# ---- locations ------------------------------------------------------------------

def weighted_locations(points: DataFrame, id_col: str, x: str, y: str) -> DataFrame:
    """Distinct coordinates with their row count (w) and smallest id (loc_id)."""
    p = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return p.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count(F.lit(1)).alias("w"), F.min(id_col).alias("loc_id"))


# ---- DBSCAN ----------------------------------------------------------------------

_PAIR_BUDGET = 1_000_000  # location pairs materialized at once inside one task
_TILE = 16  # cells along a tile's side
_HALO = 4  # cells around a tile: two for links, two more for the neighbour counts of what is linked
_BUCKET_ROWS = 400_000
_SHIFTS = sorted(((dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)), key=lambda d: (d[0] ** 2 + d[1] ** 2, d))


def _pairs(rows: np.ndarray, start: np.ndarray, size: np.ndarray):
    """Yield (row, partner) positions, where row i has the ``size[i]`` partners from ``start[i]`` on, in bounded chunks."""
    ends = np.cumsum(size)
    lo = 0
    while lo < len(rows):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + _PAIR_BUDGET, "right")))
        n = size[lo:hi]
        yield np.repeat(rows[lo:hi], n), np.arange(n.sum()) + np.repeat(start[lo:hi] - (np.cumsum(n) - n), n)
        lo = hi


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def _touching(a: np.ndarray, b: np.ndarray, eps2: float) -> bool:
    """True when a point of ``a`` is within the radius of a point of ``b``; only points near the other's box are compared."""
    for _ in range(2):
        gap = np.maximum(np.maximum(b.min(0) - a, a - b.max(0)), 0)
        a, b = b, a[(gap ** 2).sum(1) <= eps2]
        if not len(b):
            return False
    step = max(1, _PAIR_BUDGET // len(b))
    return any((((a[s:s + step, None] - b[None]) ** 2).sum(2) <= eps2).any() for s in range(0, len(a), step))


def _tile_density(rows: pd.DataFrame, eps_values: Sequence[float], top: int, by_location: bool) -> pd.DataFrame:
    """Neighbour counts, reach and cell links of the tiles in ``rows`` (see ``dbscan_density``)."""
    rows = rows.assign(tile=rows.groupby(["e", "tx", "ty"], sort=False).ngroup())
    eps = np.asarray(eps_values, float)[rows["e"].to_numpy()]
    cx, cy = (np.floor(np.nan_to_num(rows[c].to_numpy(float)) / (eps / math.sqrt(2.0))).astype(np.int64) for c in "xy")
    # 32 > tile and halo, so a neighbour cell's key is this one's plus 32 * dx + dy
    key = rows["tile"].to_numpy(np.int64) * 1024 + (cx - rows["tx"].to_numpy(np.int64) * _TILE + _HALO) * 32 \
        + cy - rows["ty"].to_numpy(np.int64) * _TILE + _HALO
    order = np.argsort(key, kind="stable")
    key, eps, ids = key[order], eps[order], ((cx + _OFFSET) * (1 << 31) + cy + _OFFSET)[order]
    x, y, w, loc_id = (rows[c].to_numpy()[order] for c in ("x", "y", "w", "loc_id"))
    eps2 = eps ** 2 * (1 + 1e-12)
    start = _runs(key)
    cells, size = key[start], np.diff(np.append(start, len(key)))
    cell = np.repeat(np.arange(len(cells)), size)
    lx, ly = cells % 1024 // 32, cells % 32

    def inside(margin: int) -> np.ndarray:
        return (np.minimum(lx, ly) >= margin) & (np.maximum(lx, ly) < _TILE + 2 * _HALO - margin)

    def beside(of: np.ndarray, dx: int, dy: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the cells ``of`` have a neighbour at (dx, dy), and that neighbour."""
        at = np.minimum(np.searchsorted(cells, cells[of] + 32 * dx + dy), len(cells) - 1)
        return cells[at] == cells[of] + 32 * dx + dy, at

    def within_eps(of: np.ndarray, dx: int, dy: int):
        has, at = beside(cell[of], dx, dy)
        for i, j in _pairs(of[has], start[at[has]], size[at[has]]):
            ok = (x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2 <= eps2[i]
            if ok.any():
                yield i[ok], j[ok]

    # all points of a cell are within eps of each other, so a full cell needs no counting
    full = np.add.reduceat(w, start) >= top
    count = np.where(full[cell] & np.isfinite(x + y), top, 0)
    counted = np.flatnonzero((~full & inside(2))[cell])
    for dx, dy in _SHIFTS:
        for i, j in within_eps(counted[count[counted] < top], dx, dy):
            at = _runs(i)
            count[i[at]] += np.add.reduceat(w[j], at)
    count = np.minimum(count, top)

    own, reach = inside(_HALO), count.copy()
    sparse = np.flatnonzero((own & ~full)[cell])
    links, borders = [], []
    for dx, dy in _SHIFTS:
        for i, j in within_eps(sparse, dx, dy):
            at = _runs(i)
            reach[i[at]] = np.maximum(reach[i[at]], np.maximum.reduceat(count[j], at))
            if by_location:
                edge = (count[i] < top) & (count[j] >= top)
                bi, bj = i[edge], j[edge]
                if len(bi):
                    borders.append((bi[_runs(bi)], ids[bj[_runs(bi)]]))
            if (dx, dy) != (0, 0):
                at = _runs(cell[i])
                links.append((i[at], j[at], np.maximum.reduceat(np.minimum(count[i], count[j]), at)))
    # two full cells are linked if any two of their points are near; their outermost points mostly are
    low, high = (np.stack([f.reduceat(v, start) for v in (x, y)], 1) for f in (np.minimum, np.maximum))
    rich = np.flatnonzero(own & full)
    for dx, dy in (d for d in _SHIFTS if d > (0, 0)):
        has, at = beside(rich, dx, dy)
        a, b = rich[has], at[has]
        a, b = a[full[b]], b[full[b]]
        if not len(a):
            continue
        along = x * dx + y * dy
        far, near = (np.flatnonzero(along == f.reduceat(along, start)[cell]) for f in (np.maximum, np.minimum))
        far, near = far[np.searchsorted(cell[far], a)], near[np.searchsorted(cell[near], b)]
        linked = (x[far] - x[near]) ** 2 + (y[far] - y[near]) ** 2 <= eps2[far]
        gap = np.maximum(np.maximum(low[b] - high[a], low[a] - high[b]), 0)
        for k in np.flatnonzero(~linked & ((gap ** 2).sum(1) <= eps2[start[a]])):
            pa, pb = (np.stack([v[start[c]:start[c] + size[c]] for v in (x, y)], 1) for c in (a[k], b[k]))
            linked[k] = _touching(pa, pb, eps2[start[a[k]]])
        links.append((start[a[linked]], start[b[linked]], np.full(linked.sum(), top)))

    here = np.flatnonzero(own[cell])
    locations = pd.DataFrame({"kind": 0, "eps": eps[here], "cell": ids[here], "x": x[here], "y": y[here], "other": loc_id[here],
                              "w": w[here], "count": count[here], "reach": reach[here]})
    if not by_location:
        locations = locations.groupby(["kind", "eps", "cell", "count", "reach"], as_index=False, sort=False)["w"].sum() \
            .assign(x=np.nan, y=np.nan, other=0)
    i, j, strength = (np.concatenate(v) for v in zip((np.zeros(0, np.int64),) * 3, *links, strict=True))
    at, other = (np.concatenate(v) for v in zip((np.zeros(0, np.int64),) * 2, *borders, strict=True))
    return pd.concat([
        locations,
        pd.DataFrame({"kind": 1, "eps": eps[i], "cell": ids[i], "x": np.nan, "y": np.nan, "other": ids[j], "w": 0, "count": strength, "reach": 0}),
        pd.DataFrame({"kind": 2, "eps": eps[at], "cell": ids[at], "x": x[at], "y": y[at], "other": other, "w": 0, "count": 0, "reach": 0}),
    ], ignore_index=True)[["kind", "eps", "cell", "x", "y", "other", "w", "count", "reach"]]


def dbscan_density(points: DataFrame, id_col: str, x: str, y: str, eps_values: Sequence[float], top: int,
                   by_location: bool = True) -> DataFrame:
    """Neighbour structure of DBSCAN for several radii and every minimum-points setting up to ``top``.

    Rows of three kinds, each with its eps and cell. Kind 0, locations: x, y, w (rows there), other (the
    smallest id there), count (rows within eps, itself included) and reach (the largest count within eps);
    without ``by_location``, w is summed over a cell's locations of equal count and reach. Kind 1, links to
    the cell ``other``: count is the largest min(count_a, count_b) over location pairs within eps. Kind 2, with
    ``by_location``: a location with fewer than ``top`` rows around it has one in cell ``other`` that has them.
    Counts stop at ``top``.

    A task holds tiles of cells with a margin around them. Only cells with fewer than ``top`` rows have their
    points compared, so the work grows with the number of points, not with how close they lie.
    """
    ensure_checkpoint_dir(points.sparkSession)
    locs = weighted_locations(points, id_col, x, y).checkpoint()
    n = max(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            2 * locs.count() * len(eps_values) // _BUCKET_ROWS)

    def tiles(c: str):
        first, last = (F.floor((F.floor(F.col(c) / (F.col("_e.eps") / F.lit(math.sqrt(2.0)))) + F.lit(d)) / F.lit(_TILE)).cast("int")
                       for d in (-_HALO, _HALO))
        return F.explode(F.sequence(first, last))

    radii = F.array(*[F.struct(F.lit(i).alias("e"), F.lit(float(e)).alias("eps")) for i, e in enumerate(eps_values)])
    tiled = locs.withColumn("_e", F.explode(radii)).withColumn("tx", tiles("x")).withColumn("ty", tiles("y")) \
        .select("_e.e", "tx", "ty", "x", "y", "w", "loc_id").withColumn("_bucket", F.pmod(F.xxhash64("e", "tx", "ty"), F.lit(n)))
    return tiled.groupBy("_bucket").applyInPandas(
        lambda rows: _tile_density(rows, eps_values, top, by_location),
        "kind int, eps double, cell long, x double, y double, other long, w long, count long, reach long").checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Smallest reachable node id (label) for every node, per ``key`` partition of the graph.

    ``nodes``: key..., node. ``edges``: key..., a, b (either direction).
    Hook-and-contract: each round every node of the current graph points to
    its smallest neighbour (or itself), pointers are jumped until every node
    points at a root, and the edges are rewritten between roots with
    self-loops and repeats dropped. Every tree of pointers holds at least two
    nodes, so the number of nodes with edges at least halves per round and
    the rounds grow with the logarithm of the graph size. Intermediate tables
    are written to the shared folder and read again. Checkpoints would cut the
    lineage too, but they keep the size that Spark estimates for a join, the
    product of its sides: it would square with every jump, until planning takes
    longer than the work.
    """
    key = list(key)
    spark = nodes.sparkSession
    folder, step = f"{ensure_checkpoint_dir(spark)}/components/{uuid.uuid4().hex}", itertools.count()

    def written(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(step)}"
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    labels = written(nodes.select(*key, "node", F.col("node").alias("label")).distinct())
    und = edges.select(*key, "a", "b").unionByName(edges.select(*key, F.col("b").alias("a"), F.col("a").alias("b")))
    und = written(und.where(F.col("a") != F.col("b")).distinct())
    while und.limit(1).count():
        parent = written(und.groupBy(*key, "a").agg(F.min("b").alias("_m"))
                         .select(*key, F.col("a").alias("node"), F.least("a", "_m").alias("parent")))
        while True:
            up = parent.select(*key, F.col("node").alias("parent"), F.col("parent").alias("_pp"))
            nxt = written(parent.join(up, [*key, "parent"], "left")
                          .select(*key, "node", F.coalesce("_pp", "parent").alias("parent"),
                                  F.coalesce(F.col("_pp") != F.col("parent"), F.lit(False)).alias("_moved")))
            moved = nxt.where(F.col("_moved")).limit(1).count()
            parent = nxt.drop("_moved")
            if moved == 0:
                break
        roots = parent.withColumnRenamed("node", "label")
        labels = written(labels.join(roots, [*key, "label"], "left")
                         .select(*key, "node", F.coalesce("parent", "label").alias("label")))
        pa = parent.select(*key, F.col("node").alias("a"), F.col("parent").alias("_pa"))
        pb = parent.select(*key, F.col("node").alias("b"), F.col("parent").alias("_pb"))
        und = written(und.join(pa, [*key, "a"]).join(pb, [*key, "b"])
                      .select(*key, F.col("_pa").alias("a"), F.col("_pb").alias("b"))
                      .where(F.col("a") != F.col("b")).distinct())
    return labels


def dbscan_labels(points: DataFrame, id_col: str, x: str, y: str, eps: float, min_points: int) -> DataFrame:
    """DBSCAN labels: (id, cluster, is_core) with noise -1.

    A cluster is named by its smallest core id; a border point takes the
    smallest name among the clusters of cores within eps.
    """
    found = dbscan_density(points, id_col, x, y, [eps], min_points)
    cores = found.where((F.col("kind") == 0) & (F.col("count") >= min_points))
    cells = cores.groupBy("cell").agg(F.min("other").alias("first"))
    edges = found.where((F.col("kind") == 1) & (F.col("count") >= min_points)).select(F.col("cell").alias("a"), F.col("other").alias("b"))
    comp = connected_components(cells.select(F.col("cell").alias("node")), edges).withColumnRenamed("node", "cell")
    named = comp.join(cells, "cell").groupBy("label").agg(F.min("first").alias("cluster"))
    cell_cluster = comp.join(named, "label").select("cell", "cluster")
    # core locations take their cell's cluster, border locations the smallest one among the cores within eps
    core_named = cores.join(cell_cluster, "cell").select("x", "y", "cluster", F.lit(True).alias("is_core"))
    border = found.where(F.col("kind") == 2).select("x", "y", F.col("other").alias("cell")).join(cell_cluster, "cell") \
        .groupBy("x", "y").agg(F.min("cluster").alias("cluster"))
    labelled = core_named.unionByName(border.withColumn("is_core", F.lit(False)))
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(id_col, F.col(x).alias("x"), F.col(y).alias("y"))
    out = pts.join(labelled, ["x", "y"], "left")
    return out.select(id_col, F.coalesce("cluster", F.lit(-1)).cast("long").alias("cluster"),
                      F.coalesce("is_core", F.lit(False)).alias("is_core"))


def _region(cell, shift: int):
    """Square of 2^shift x 2^shift cells that holds ``cell`` (an integer array or scalar)."""
    return (cell >> 31 >> shift) << 31 | (cell & (1 << 31) - 1) >> shift


def _contract(shift: int, edges: pd.DataFrame) -> pd.DataFrame:
    """Settle the forest links of one region; what other regions can still change stays.

    The strongest links without a cycle are kept. A cell without links to other regions then needs no
    further look: its strongest link is in the forest for certain, and it merges with that neighbour.
    """
    eps, region = edges["eps"].iat[0], edges["region"].iat[0]
    a, b, strength = (edges[c].to_numpy(np.int64) for c in ("a", "b", "strength"))
    in_a, in_b = _region(a, shift) == region, _region(b, shift) == region
    inner, outward = np.flatnonzero(in_a & in_b), np.flatnonzero(in_a & ~in_b)
    edge_cells = set(a[in_a & ~in_b].tolist()) | set(b[in_b & ~in_a].tolist())
    root: dict[int, int] = {}
    tree: dict[int, dict[int, int]] = {}

    def find(cell: int) -> int:
        while root.setdefault(cell, cell) != cell:
            root[cell] = root[root[cell]]
            cell = root[cell]
        return cell

    inner = inner[np.argsort(-strength[inner], kind="stable")]
    for u, v, s in zip(a[inner].tolist(), b[inner].tolist(), strength[inner].tolist(), strict=True):
        ru, rv = find(u), find(v)
        if ru != rv:
            root[ru] = rv
            tree.setdefault(u, {})[v] = s
            tree.setdefault(v, {})[u] = s
    settled: dict[int, int] = {}
    ready = [c for c in tree if c not in edge_cells and len(tree[c]) <= 2]
    while ready:
        cell = ready.pop()
        ends = tree.pop(cell, None)
        if not ends:
            continue
        for other in ends:
            del tree[other][cell]
        best = max(ends.values())
        settled[best] = settled.get(best, 0) + 1
        if len(ends) == 2:
            u, v = ends
            tree[u][v] = tree[v][u] = min(ends.values())
        ready += [c for c in ends if c not in edge_cells and len(tree[c]) <= 2]
    rows = [(u, v, s, 0) for u, ends in tree.items() for v, s in ends.items() if u < v]
    rows += [(-1, -1, s, n) for s, n in settled.items()]
    rows += [(u, v, s, 0) for u, v, s in zip(a[outward].tolist(), b[outward].tolist(), strength[outward].tolist(), strict=True)]
    out = pd.DataFrame(rows, columns=["a", "b", "strength", "links"], dtype="int64")
    out.insert(0, "eps", float(eps))
    return out


def forest_links(links: DataFrame, shifts: Sequence[int] = (8, 11, 14, 31)) -> DataFrame:
    """How many links of each strength a maximum spanning forest of the cells has, per radius: (eps, strength, links).

    ``links``: eps, a, b, strength. Squares of cells are settled first, then squares of those, so that a
    task holds one small square or what is left on the borders of smaller ones. The last shift must be 31.
    """
    def settle(shift: int):
        return lambda edges: _contract(shift, edges)

    done = []
    for shift in shifts:
        regions = F.array_distinct(F.array(*[
            F.shiftleft(F.shiftright(c, 31 + shift) if shift < 31 else F.lit(0).cast("long"), 31)
            .bitwiseOR(F.shiftright(F.col(c).bitwiseAND(F.lit((1 << 31) - 1)), shift)) for c in ("a", "b")]))
        out = links.select("eps", "a", "b", "strength", F.explode(regions).alias("region")) \
            .groupBy("eps", "region").applyInPandas(
                settle(shift), "eps double, a long, b long, strength long, links long").checkpoint()
        done.append(out.where("links > 0").select("eps", "strength", "links"))
        links = out.where("links = 0")
    total = done[0]
    for d in done[1:]:
        total = total.unionByName(d)
    return total.groupBy("eps", "strength").agg(F.sum("links").alias("links"))


def dbscan_summary(points: DataFrame, id_col: str, x: str, y: str, eps_values: Sequence[float],
                   min_points: Sequence[int]) -> DataFrame:
    """Cluster, noise and core counts for every (radius, minimum-points) setting.

    Each radius has its own grid, but the tiles of all grids are dealt out in one shuffle. With
    m minimum points, the clusters are the cells with a core less the links of strength m or more in a
    maximum spanning forest of the cells, so one forest per radius serves every m.
    """
    top, ms = int(max(min_points)), F.explode(F.array(*[F.lit(int(m)) for m in min_points])).alias("min_points")
    found = dbscan_density(points, id_col, x, y, list(eps_values), top, by_location=False)
    locations, links = found.where(F.col("kind") == 0), found.where(F.col("kind") == 1)
    levels = locations.groupBy("eps", "count", F.col("reach").alias("near")).agg(F.sum("w").alias("w"))
    counts = levels.select("*", ms).groupBy("eps", "min_points").agg(
        F.sum(F.when(F.col("count") >= F.col("min_points"), F.col("w")).otherwise(0)).alias("n_core"),
        F.sum(F.when(F.col("near") < F.col("min_points"), F.col("w")).otherwise(0)).alias("n_noise"))
    cells = locations.groupBy("eps", "cell").agg(F.max("count").alias("strength")) \
        .groupBy("eps", "strength").agg(F.count(F.lit(1)).alias("n"))
    strong = links.where(F.col("count") >= int(min(min_points))).select(
        "eps", F.least("cell", "other").alias("a"), F.greatest("cell", "other").alias("b"), F.col("count").alias("strength"))
    joined = forest_links(strong).select("eps", "strength", (-F.col("links")).alias("n"))
    n_clusters = cells.unionByName(joined).select("*", ms).where(F.col("strength") >= F.col("min_points")) \
        .groupBy("eps", "min_points").agg(F.sum("n").alias("n_clusters"))
    return counts.join(n_clusters, ["eps", "min_points"], "left").select(
        "eps", F.col("min_points").cast("int").alias("min_points"),
        F.coalesce("n_clusters", F.lit(0)).cast("long").alias("n_clusters"),
        F.col("n_noise").cast("long").alias("n_noise"), F.col("n_core").cast("long").alias("n_core"))


# ---- k-th neighbour distance --------------------------------------------------------

_REGION_ROWS = 100_000  # locations that a task searches at once


def _leaves(xy: np.ndarray, size: int) -> np.ndarray:
    """Rows of about ``size`` near points, as positions in ``xy``; positions from len(xy) on only fill the rows up."""
    depth = max(1, len(xy) // size).bit_length() - 1
    slots = np.arange(-(-len(xy) // (1 << depth)) << depth)[None]
    for _ in range(depth):
        points = xy[slots % len(xy)]
        widest = np.ptp(points, axis=1).argmax(1)
        order = np.take_along_axis(points, widest[:, None, None], 2)[..., 0].argsort(1)
        slots = np.take_along_axis(slots, order, 1).reshape(2 * len(slots), -1)
    return slots


def _nearest_squared(asked: np.ndarray, limit: np.ndarray | None, xy: np.ndarray, k: int) -> np.ndarray:
    """The k smallest squared distances up to ``limit`` from each point asked for to those of ``xy``, else infinity.

    Without a limit the points asked for are ``xy`` themselves, and each finds itself at distance 0.
    """
    slots = _leaves(xy, 4 * k)
    points, fill = xy[slots % len(xy)], slots >= len(xy)
    if limit is None:
        limit = np.full(len(xy), np.inf)
        step = max(1, _PAIR_BUDGET // slots.shape[1] ** 2)
        for s in range(0, len(slots) if slots.shape[1] >= k else 0, step):
            part = points[s:s + step]
            d = (part[:, :, None, 0] - part[:, None, :, 0]) ** 2 + (part[:, :, None, 1] - part[:, None, :, 1]) ** 2
            d = np.partition(np.where(fill[s:s + step, None], np.inf, d), k - 1, axis=2)[:, :, k - 1]
            limit[slots[s:s + step][~fill[s:s + step]]] = d[~fill[s:s + step]]
    boxes = [(points.min(1), points.max(1))]
    while len(boxes[0][0]) > 1:
        low, high = boxes[0]
        boxes.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
    out = np.full((len(asked), k), np.inf)
    for s in range(0, len(asked), 8192):
        i = np.arange(s, min(s + 8192, len(asked)))
        node = np.zeros(len(i), np.int64)
        for level, (low, high) in enumerate(boxes):
            if level:
                i, node = np.repeat(i, 2), np.stack([2 * node, 2 * node + 1], 1).ravel()
            gap = np.maximum(np.maximum(low[node] - asked[i], asked[i] - high[node]), 0)
            near = gap[:, 0] ** 2 + gap[:, 1] ** 2 <= limit[i]
            i, node = i[near], node[near]
        d = (points[node, :, 0] - asked[i, 0, None]) ** 2 + (points[node, :, 1] - asked[i, 1, None]) ** 2
        row, col = np.nonzero((d <= limit[i, None]) & ~fill[node])
        if len(row):
            i, d = i[row], d[row, col]
            order = np.lexsort((d, i))
            i, d, start = i[order], d[order], _runs(i[order])
            rank = np.arange(len(i)) - np.repeat(start, np.diff(np.append(start, len(i))))
            out[i[rank < k], rank[rank < k]] = d[rank < k]
    return out


def _rectangles(tree: tuple[np.ndarray, np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of the regions that a split tree cuts the plane into."""
    low, high = np.full((1, 2), -np.inf), np.full((1, 2), np.inf)
    for level in range(depth):
        node = np.arange(len(low))
        dim, cut = (v[(1 << level) - 1:(2 << level) - 1] for v in tree)
        low, high = np.repeat(low, 2, 0), np.repeat(high, 2, 0)
        high[2 * node, dim] = np.minimum(high[2 * node, dim], cut)
        low[2 * node + 1, dim] = np.maximum(low[2 * node + 1, dim], cut)
    return low, high


def kth_neighbor_distance(points: DataFrame, id_col: str, x: str, y: str, k: int,
                          region_rows: int = _REGION_ROWS) -> DataFrame:
    """Distance from each point to its k-th nearest other point (equal distances counted separately): (id, kd).

    Exact. The plane is cut at medians of a sample into regions of about ``region_rows`` locations, however
    crowded they are. Each region finds its locations' nearest ones inside it; only locations that lie closer
    to another region than to their k-th neighbour are then looked up there as well. Points with fewer than k
    others get null, as do those without finite coordinates.
    """
    from .neighbors import _cell_column, _split_tree

    ensure_checkpoint_dir(points.sparkSession)
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(id_col, F.col(x).alias("x"), F.col(y).alias("y")).cache()
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    locs = weighted_locations(pts.where(finite), id_col, "x", "y").select("x", "y", F.least("w", F.lit(k + 1)).alias("w")).checkpoint()
    depth = max(1, locs.count() // region_rows).bit_length() - 1
    sample = locs.orderBy(F.xxhash64("x", "y")).limit(64 << depth).select("x", "y").toPandas().to_numpy(float)
    tree = _split_tree(sample.reshape(-1, 2), depth)
    low, high = _rectangles(tree, depth)
    locs = locs.withColumn("region", _cell_column(tree, depth)(F.array("x", "y")))

    def inside(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        xy, w = rows[["x", "y"]].to_numpy(float), rows["w"].to_numpy()
        near = _nearest_squared(np.repeat(xy, w, 0), None, np.repeat(xy, w, 0), k + 1)[np.cumsum(w) - w]
        more = np.full(len(xy), None, object)
        border = np.minimum(xy - low[key[0]], high[key[0]] - xy).min(1) ** 2
        for i in np.flatnonzero(border < near[:, k]):
            gap = np.maximum(np.maximum(low - xy[i], xy[i] - high), 0)
            reached = np.flatnonzero((gap ** 2).sum(1) < near[i, k])
            more[i] = reached[reached != key[0]]
        return pd.DataFrame({"x": xy[:, 0], "y": xy[:, 1], "near": list(near), "more": more})

    def across(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        near = np.zeros((0, k + 1))
        if len(asked) and len(rows):
            xy = np.repeat(rows[["x", "y"]].to_numpy(float), rows["w"].to_numpy(), 0)
            near = _nearest_squared(asked[["x", "y"]].to_numpy(float), asked["reach"].to_numpy(float), xy, k + 1)
        return pd.DataFrame({"x": asked["x"].to_numpy()[:len(near)], "y": asked["y"].to_numpy()[:len(near)],
                             "near": pd.Series(list(near), dtype=object)})

    schema = "x double, y double, near array<double>"
    found = locs.groupBy("region").applyInPandas(inside, f"{schema}, more array<int>").checkpoint()
    open_ = found.where(F.size("more") > 0)
    asked = open_.select("x", "y", F.col("near")[k].alias("reach"), F.explode("more").alias("region"))
    further = asked.groupBy("region").cogroup(locs.groupBy("region")).applyInPandas(across, schema)
    settled = open_.select("x", "y", "near").unionByName(further).groupBy("x", "y") \
        .agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    near = found.where(F.coalesce(F.size("more"), F.lit(0)) <= 0).select("x", "y", "near").unionByName(settled)
    kd = F.when(F.col("near")[k] < float("inf"), F.sqrt(F.col("near")[k]))
    return pts.join(near.select("x", "y", kd.alias("kd")), ["x", "y"], "left").select(id_col, "kd")
