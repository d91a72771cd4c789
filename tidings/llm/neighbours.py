"""Approximate nearest neighbours by inner product, with stable projections and kd-trees.

Vectors are lengthened so that the largest inner product is the smallest
distance, then projected to a few dimensions by random normal directions. The
projected distance of a vector, divided by its true one, follows a chi
distribution; so a kd-tree over the projections hands out neighbours from near
to far, their true products are computed, and the search ends as soon as a
chi-square test finds it unlikely that anything nearer is left.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read_table

DIMENSIONS = 8
LEAF = 64
SHARD_ROWS = 1 << 15
BLOCK_QUERIES = 1 << 13
QUERIES_AT_ONCE = 256


class Tree(NamedTuple):
    """Rows by leaf (-1 fills up short leaves), and the corners of each leaf's box."""

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(points: np.ndarray) -> Tree:
    """Halve the points along their widest dimension until LEAF or fewer are left."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        part = points[rows]
        order = part[:, np.ptp(part, axis=0).argmax()].argpartition(len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    members = np.full((len(leaves), LEAF), -1)
    for leaf, rows in zip(members, leaves):
        leaf[: len(rows)] = rows
    return Tree(members, np.stack([points[r].min(axis=0) for r in leaves]), np.stack([points[r].max(axis=0) for r in leaves]))


def chi_square(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Probability that a chi-square variable stays below ``x``; for an even number of dimensions."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, confidence: float):
    """Ids and inner products of each query's k best vectors, best first; -1 where there are fewer."""
    norms = np.einsum("ij,ij->i", vectors, vectors)
    reach = norms.max()
    directions = np.random.default_rng(5).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
    tree = build_tree(np.column_stack([vectors, np.sqrt(reach - norms)]) @ directions)
    found_ids, found = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    for begin in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[begin : begin + QUERIES_AT_ONCE]
        scale = np.sqrt(reach / np.einsum("ij,ij->i", some, some))
        points = (some * scale[:, None]) @ directions[:-1]
        gaps = np.maximum(np.maximum(tree.low - points[:, None], points[:, None] - tree.high), 0)
        bounds = np.einsum("qld,qld->ql", gaps, gaps)
        order = np.argsort(bounds, axis=1)
        best_ids, best = found_ids[begin : begin + len(some)], found[begin : begin + len(some)]
        active = np.arange(len(some))
        for turn in range(order.shape[1]):
            distance = np.maximum(2 * reach - 2 * scale[active] * best[active, -1], 1e-12)
            left = chi_square(bounds[active, order[active, turn]] / distance) < confidence
            active = active[left | np.isinf(distance)]
            if not len(active):
                break
            rows = tree.members[order[active, turn]]
            products = np.einsum("qld,qd->ql", vectors[rows], some[active])
            new_ids = ids[rows]
            products[(rows < 0) | (new_ids == own[begin + active][:, None])] = -np.inf
            new_ids = np.concatenate([best_ids[active], new_ids], axis=1)
            products = np.concatenate([best[active], products], axis=1)
            ranked = np.lexsort((new_ids, -products), axis=1)[:, :k]
            best_ids[active] = np.take_along_axis(new_ids, ranked, axis=1)
            best[active] = np.take_along_axis(products, ranked, axis=1)
    found_ids[np.isinf(found)] = -1
    return found_ids, found


def usable(vector: Column) -> Column:
    """Whether a vector is there, is not zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = 0.7) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its k best others by inner product.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the query rows.
    Every usable row is indexed. Equal vectors beyond the k + 1 with the
    smallest ids can never be asked for and are left out, so a vector that very
    many rows share stays cheap. Rows are indexed in shards and queries come in
    blocks, each pair a task of bounded size; the shards' answers are merged.

    Scores are double precision on the original vectors; ties go to the smaller
    vec_id. Null ids and vectors that are null, zero or not finite take no part;
    only vectors of equal length are compared; repeated rows count once. Fewer
    candidates than k are all returned; an empty table gives no rows.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query")
    ).distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    queries = rows.where("is_query")
    shards = math.ceil(points.count() / SHARD_ROWS) or 1
    blocks = math.ceil(queries.count() / BLOCK_QUERIES) or 1

    def dealt(part: DataFrame, asks: bool) -> DataFrame:
        spot = F.pmod(F.xxhash64("vec_id"), F.lit(blocks if asks else shards)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit((shards if asks else blocks) - 1)))
        shard, block = (every, spot) if asks else (spot, every)
        return part.select(
            F.size("embedding").alias("length"), shard.alias("shard"), block.alias("block"), F.lit(asks).alias("asks"), "vec_id", "embedding"
        )

    def answer(table: pa.Table) -> pa.Table:
        asks, ids = table.column("asks").to_numpy(), table.column("vec_id").to_numpy()
        matrix = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.all() or not asks.any():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        found, scores = search(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k, confidence)
        real = ~np.isinf(scores)
        return pa.table({"query_id": np.repeat(ids[asks], k)[real.ravel()], "vec_id": found[real], "score": scores[real]})

    both = dealt(points, False).union(dealt(queries, True))
    found = both.groupBy("length", "shard", "block").applyInArrow(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose vec_id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
