"""Approximate nearest neighbours by largest inner product, with a forest of random-projection trees.

Every tree halves the vectors by planes between two random ones until leaves are small. A search walks all trees at once:
one priority queue holds the unexplored branches of the whole forest, nearest plane first, until the leaves reached hold
enough vectors. Candidates from these leaves are ranked by their exact inner product in double precision.

The planes come from a bounded sample; every vector is then indexed. An added coordinate gives all vectors the same
length, which makes the largest inner product the smallest angle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import materialize

SAMPLE = 50_000
TREES = 12
LEAVES = 64
SEARCHED = 0.08
BLOCK = 4096


@dataclass
class Forest:
    """Planes (normal, offset) and the branches on either side; a branch below zero is the leaf of the number -1 - it."""

    length: float
    normals: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)
    sides: list[tuple[int, int]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    shares: list[float] = field(default_factory=list)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each tree that each vector belongs to."""
        margins = self.lifted(vectors) @ np.array(self.normals).T - self.offsets if self.normals else None
        sides, rows = np.array(self.sides).reshape(-1, 2), np.arange(len(vectors))
        found = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := at >= 0).any():
                at[inner] = sides[at[inner], (margins[rows[inner], at[inner]] > 0).astype(int)]
            found[:, tree] = -1 - at
        return found

    def search(self, queries: np.ndarray, searched: float, least: float = 0.0) -> Iterator[list[int]]:
        """For each query the leaves to look through, which hold ``searched`` of the vectors, summed over the trees.

        As the leaves of one tree have no vector in common, the search goes on until those of some tree hold ``least`` of
        the vectors, or all leaves are reached.
        """
        flat = np.hstack([queries, np.zeros((len(queries), 1))])
        margins = flat @ np.array(self.normals).T - self.offsets if self.normals else np.zeros((len(queries), 0))
        for own in margins.tolist():
            queue, found, seen = [(-np.inf, root, tree) for tree, root in enumerate(self.roots)], [], 0.0
            held = [0.0] * len(self.roots)
            heapq.heapify(queue)
            while queue and (seen < searched * len(self.roots) or max(held) < least):
                cost, at, tree = heapq.heappop(queue)
                while at >= 0:
                    margin = own[at]
                    near, far = self.sides[at][margin > 0], self.sides[at][margin <= 0]
                    heapq.heappush(queue, (max(cost, abs(margin)), far, tree))
                    at = near
                found.append(-1 - at)
                seen += self.shares[-1 - at]
                held[tree] += self.shares[-1 - at]
            yield found


def grow(sample: np.ndarray, length: float, leaf_share: float, trees: int = TREES, seed: int = 11) -> Forest:
    """A forest whose leaves hold ``leaf_share`` of the sample at most, where its vectors can be told apart."""
    forest, rng = Forest(length), np.random.default_rng(seed)
    lifted = forest.lifted(sample)
    least = max(8, leaf_share * len(sample))

    def branch(rows: np.ndarray) -> int:
        for _ in range(3 if len(rows) > least else 0):
            a, b = lifted[rng.choice(rows, 2, replace=False)]
            normal = a - b
            if (size := np.linalg.norm(normal)) < 1e-9:
                continue
            normal = normal / size
            along = lifted[rows] @ normal
            offset = float(np.median(along))
            above = along > offset
            if not 0.1 < above.mean() < 0.9:
                continue
            place = len(forest.normals)
            forest.normals.append(normal)
            forest.offsets.append(offset)
            forest.sides.append((0, 0))
            forest.sides[place] = (branch(rows[~above]), branch(rows[above]))
            return place
        forest.shares.append(len(rows) / max(len(sample), 1))
        return -len(forest.shares)

    forest.roots = [branch(np.arange(len(sample))) for _ in range(trees)]
    return forest


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (vec_id, embedding) whose embedding has only finite components, not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return kept.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, searched: float = SEARCHED) -> DataFrame:
    """The ``k`` rows of ``vectors`` found with the largest inner product for each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank from 1, vec_id, score, ties to the smaller vec_id. A query is not its own neighbour. Embeddings
    that are null, all zero or hold null or non-finite components take no part; all others must have the same length.
    Of equal embeddings only the k + 1 with the smallest ids can ever be among the nearest, so only these are indexed.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    index = usable(vectors).withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1).drop("place")
    index = materialize(index)
    queries = usable(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, length = index.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    picked = index.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int(SAMPLE / count * 1.1 * (1 << 20))) if count > SAMPLE else index
    sample = np.array([row.embedding for row in picked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toLocalIterator()])
    forest = grow(sample, length, 1 / LEAVES)

    def leaves_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = forest.leaves(np.stack(batch["embedding"]))
                yield pd.DataFrame({"vec_id": batch["vec_id"], "embedding": batch["embedding"], "leaves": list(found)})

    def leaves_near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = forest.search(np.stack(batch["embedding"]), searched, min((k + 1.5) / count, 1 - 0.5 / count))
                yield pd.DataFrame({"vec_id": batch["vec_id"], "embedding": batch["embedding"], "leaves": list(found)})

    schema = "vec_id long, embedding array<double>, leaves array<long>"
    placed = [
        rows.mapInPandas(step, schema).select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        for rows, step in ((index, leaves_of), (queries, leaves_near))
    ]
    # Both sides of a crowded leaf are dealt into blocks, and each pair of blocks is a group of its own.
    sizes = [rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias(name)) for rows, name in zip(placed, ("vec_blocks", "query_blocks"), strict=True)]
    blocks = materialize(sizes[0].join(sizes[1], "leaf"))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = placed[0].join(blocks, "leaf").withColumn("vec_block", deal("vec_blocks")).withColumn("query_block", every("query_blocks"))
    asked = placed[1].join(blocks, "leaf").withColumn("query_block", deal("query_blocks")).withColumn("vec_block", every("vec_blocks"))

    def ranked(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left = left.sort_values("vec_id")
        ids, vectors, asking = left["vec_id"].to_numpy(), np.stack(left["embedding"]), np.stack(right["embedding"])
        queries, others, products = [], [], []
        for query, vector, scores in zip(right["vec_id"], asking, asking @ vectors.T, strict=True):
            limit = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
            near = np.flatnonzero(scores >= limit - 1e-9 * abs(limit)) if limit > -np.inf else np.arange(len(scores))
            near = near[ids[near] != query]
            exact = (vectors[near] * vector).sum(axis=1)  # the same sum for a pair in whichever group it is met
            best = np.lexsort((ids[near], -exact))[:k]
            queries.append(np.full(len(best), query))
            others.append(ids[near][best])
            products.append(exact[best])
        return pd.DataFrame({"query_id": np.concatenate(queries), "vec_id": np.concatenate(others), "score": np.concatenate(products)})

    keys = ["leaf", "vec_block", "query_block"]
    pairs = own.select(*keys, "vec_id", "embedding").groupBy(keys).cogroup(asked.select(*keys, "vec_id", "embedding").groupBy(keys))
    found = pairs.applyInPandas(ranked, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
