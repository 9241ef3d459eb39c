"""Approximate nearest neighbours by cosine, with a neighbour graph built by NN-descent.

Every vector starts with its best neighbours from a few random cells. Each round then joins the
neighbours of every vector with each other: neighbours of a neighbour are likely neighbours. Queries walk
the graph greedily from their own place, always on from the nearest vectors found. Equal vectors are one
node that keeps its smallest ids, so a vector that a third of all rows share costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

EDGE = "u long, v long, sim float"
CELL = 128  # vectors of a random cell, all compared with each other


def vector_nodes(vectors: DataFrame, keep: int) -> DataFrame:
    """x, norm, node (smallest vec_id) and the ``keep`` smallest ids of each distinct vector.

    Vectors that are null or empty, zero, or hold a null or non-finite component take no part.
    """
    x = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    usable = ~F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).where(
        F.col("vec_id").isNotNull() & (F.size("x") > 0) & usable).withColumn("norm", norm).where("norm > 0 and norm < double('infinity')")
    # only the first few rows of a vector are kept, and Spark drops the others before the shuffle
    first = rows.dropDuplicates(["vec_id"]).withColumn("_n", F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))) \
        .where(F.col("_n") <= keep)
    return first.groupBy("x").agg(F.min("vec_id").alias("node"), F.first("norm").alias("norm"),
                                  F.sort_array(F.collect_list("vec_id")).alias("ids"))


def directions(x: pa.Array, rows: int) -> np.ndarray:
    """Vectors of length one from rounded components."""
    x = x.flatten().to_numpy().reshape(rows, -1).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest neighbours of every node."""
    w = Window.partitionBy("u").orderBy(F.desc("sim"), "v")
    return edges.dropDuplicates(["u", "v"]).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def _pairs_within(rows: DataFrame, best: int) -> DataFrame:
    """Edges between the members of each row's ``near`` list (node, worst, x), best first, if they improve on worst."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column(0)
            limits = near.offsets.to_numpy() - near.offsets[0].as_py()
            node, worst, x = near.flatten().flatten()
            node, worst = node.to_numpy(), worst.to_numpy()
            x = directions(x, len(node))
            out: list[tuple] = []
            for a, b in zip(limits, limits[1:], strict=False):
                if b - a < 2:
                    continue
                sim = x[a:b] @ x[a:b].T
                np.fill_diagonal(sim, -2)
                top = np.argpartition(-sim, min(best, b - a - 1) - 1, axis=1)[:, :best]
                value = np.take_along_axis(sim, top, axis=1)
                i, j = np.nonzero((value > worst[a:b, None]) & (value > -2))
                out.append((node[a + i], node[a + top[i, j]], value[i, j]))
            u, v, s = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
            yield pa.record_batch([pa.array(u), pa.array(v), pa.array(s.astype(np.float32))], names=["u", "v", "sim"])

    return rows.select("near").mapInArrow(run, EDGE)


def neighbour_graph(nodes: DataFrame, k: int = 32, rounds: int = 6, starts: int = 2) -> DataFrame:
    """Edges (u, v, sim) from every node (node, unit) to about its ``k`` nearest others."""
    cells = -(-nodes.count() // CELL) or 1
    lone = F.struct(F.col("node"), F.lit(-2.0).cast("float").alias("worst"), F.col("unit").alias("x"))
    edges = None
    for salt in range(1 if cells == 1 else starts):
        cell = nodes.groupBy(F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(cells))).agg(F.collect_list(lone).alias("near"))
        part = _pairs_within(cell, k)
        edges = part if edges is None else edges.unionByName(part)
    edges = _best(edges, k).checkpoint()
    for _ in range(0 if cells == 1 else rounds):
        worst = edges.groupBy("u").agg(F.when(F.count("*") >= k, F.min("sim")).otherwise(-2.0).cast("float").alias("worst"))
        # a node's neighbours and the nearest of those that have it as theirs
        back = _best(edges.select(F.col("v").alias("u"), F.col("u").alias("v"), "sim"), k)
        around = edges.unionByName(back).select("u", "v").distinct()
        member = nodes.select(F.col("node").alias("v"), F.col("unit").alias("x")).join(worst.withColumnRenamed("u", "v"), "v")
        near = around.join(member, "v").groupBy("u").agg(
            F.collect_list(F.struct(F.col("v").alias("node"), "worst", "x")).alias("near"))
        edges = _best(edges.unionByName(_pairs_within(near, 6)), k).checkpoint()
    return edges


def _similarity(pairs: DataFrame) -> DataFrame:
    """q, node and sim of rows with the units ``a`` and ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (directions(batch.column(i), len(batch)) for i in (2, 3))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.einsum("ij,ij->i", a, b))], names=["q", "node", "sim"])

    return pairs.select("q", "node", "a", "b").mapInArrow(run, "q long, node long, sim float")


def search(nodes: DataFrame, edges: DataFrame, queries: DataFrame, width: int = 64, hops: int = 4) -> DataFrame:
    """q, node and sim of the nearest nodes found for each query node (q), itself included.

    Each hop follows the edges, in both directions, of the ``width`` nearest nodes that were not yet left.
    """
    unit = nodes.select("node", F.col("unit").alias("b"))
    asked = queries.join(nodes.select(F.col("node").alias("q"), F.col("unit").alias("a")), "q")
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    found = queries.select("q", F.col("q").alias("node"), F.lit(1.0).cast("float").alias("sim"), F.lit(0).alias("seen"))
    order = Window.partitionBy("q").orderBy(F.desc("sim"), "node")
    for hop in range(hops):
        step = found.where(F.col("seen") == hop).select("q", F.col("node").alias("u")).join(both, "u") \
            .select("q", F.col("v").alias("node")).distinct().join(found.select("q", "node"), ["q", "node"], "left_anti")
        fresh = _similarity(step.join(asked, "q").join(unit, "node")).withColumn("seen", F.lit(hop + 1))
        found = found.unionByName(fresh).withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= width).drop("_r").checkpoint()
    return found.drop("seen")


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors (vec_id, embedding) of every row for which ``is_query`` holds.

    Returns query_id, rank from 1, vec_id and score, the cosine in double precision; ties go to the smaller
    vec_id. Vectors must have one length. Unusable vectors neither ask nor answer; of repeated ids one counts.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # a byte per component is enough to find the way; scores are computed from the vectors themselves
    largest = F.array_max(F.transform("x", F.abs))
    nodes = vector_nodes(vectors, k + 1).withColumn("_m", largest) \
        .withColumn("unit", F.transform("x", lambda v: F.round(v / F.col("_m") * 127).cast("byte"))).drop("_m").checkpoint()
    edges = neighbour_graph(nodes)
    # a query row is found by its vector, as only the smallest ids of a node are kept
    asking = vectors.where(is_query).select(F.col("vec_id").cast("long").alias("query_id"),
                                            F.col("embedding").cast("array<double>").alias("x")).dropDuplicates(["query_id"]) \
        .join(nodes.select("x", F.col("node").alias("q")), "x").select("query_id", "q").checkpoint()
    found = search(nodes, edges, asking.select("q").distinct())
    a = nodes.select(F.col("node").alias("q"), F.col("x").alias("a"), F.col("norm").alias("na"))
    b = nodes.select("node", "ids", F.col("x").alias("b"), F.col("norm").alias("nb"))
    dot = F.aggregate(F.zip_with("a", "b", lambda p, r: p * r), F.lit(0.0), lambda s, v: s + v)
    scored = found.join(a, "q").join(b, "node").select("q", "ids", (dot / (F.col("na") * F.col("nb"))).alias("score"))
    answers = asking.join(scored, "q").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
