"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is put into one of its
leaves.  A query visits leaves best bin first: a priority queue always opens the node
whose centre has the largest product with the query.  How many leaves a query visits
is widened until queries with known answers reach the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateboard.llm.common import read_table, stored
from plateboard.llm.vectors import matrix, sorted_groups, usable

NEIGHBOURS = 20
QUERY_EVERY = 20
#: Vectors that the tree is fitted on, and queries whose exact answers set the number of leaves.
FIT_ROWS, CALIBRATION_QUERIES = 20_000, 100
BRANCHES, LEAF_ROWS = 8, 100
WANTED_RECALL = 0.97
#: Vectors, and queries, of a leaf that are compared at a time.
BLOCK = 4_096
SEED = 5


class ClusterTree:
    """Nested k-means clusters; the leaves are numbered from 0."""

    def __init__(self, vectors: np.ndarray):
        self.centres, self.children, self.leaf = [], [], []
        self.leaves = 0
        self._grow(vectors, np.random.default_rng(SEED))

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.leaf)
        self.centres.append(None)
        self.children.append([])
        self.leaf.append(-1)
        groups = self._split(vectors, rng) if len(vectors) > LEAF_ROWS else []
        if len(groups) > 1:
            self.centres[node] = np.array([g.mean(axis=0) for g in groups])
            self.children[node] = [self._grow(g, rng) for g in groups]
        else:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    @staticmethod
    def _split(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
        for _ in range(10):
            nearest = (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            centres = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        nearest = (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        return [vectors[nearest == i] for i in range(BRANCHES) if (nearest == i).any()]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to: the nearest centre at every level."""
        out = np.empty(len(vectors), dtype=np.int32)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            centres = self.centres[node]
            nearest = (vectors[rows] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return out

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """The leaves, most promising first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
                continue
            for score, child in zip((self.centres[node] @ query).tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (-score, child))


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best vectors of each query: query row, vector row and score; ties go to the smaller id.

    Matrix products may differ in the last digit between equal rows, so what they leave is scored again row by row.
    """
    asked, found, scores = [], [], []
    for at in range(0, len(queries), 256):
        rough = queries[at : at + 256] @ vectors.T
        rough[query_ids[at : at + 256, None] == vec_ids[None, :]] = -np.inf
        bound = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
        for i, row in enumerate(rough):
            near = np.flatnonzero((row >= bound[i] - 1e-9 * (1 + abs(bound[i]) if np.isfinite(bound[i]) else 0)) & (row > -np.inf))
            score = (vectors[near] * queries[at + i]).sum(axis=1)
            best = np.lexsort((vec_ids[near], -score))[:k]
            asked.append(np.full(len(best), at + i))
            found.append(near[best])
            scores.append(score[best])
    return tuple(np.concatenate(x) if x else np.zeros(0, t) for x, t in ((asked, np.int64), (found, np.int64), (scores, np.float64)))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _leaves_needed(points: DataFrame, queries: DataFrame, tree: ClusterTree, k: int) -> int:
    """How many leaves queries must visit, judged by the exact neighbours of a bounded sample of them."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(CALIBRATION_QUERIES).toArrow()
    if not len(sample):
        return 1
    asked, ids, numbers = matrix(sample["vector"]), sample["vec_id"].to_numpy(), sample["query"].to_numpy()

    def exact(batches):
        for batch in batches:
            if batch.num_rows:
                query, row, score = _nearest(asked, ids, matrix(batch.column("vector")), batch.column("vec_id").to_numpy(), k)
                columns = [pa.array(numbers[query]), *(batch.column(c).take(pa.array(row)) for c in ("vec_id", "leaf")), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "vec_id", "leaf", "score"])

    truth = _best(points.mapInArrow(exact, "query long, vec_id long, leaf int, score double"), k).select("query", "leaf").toArrow()
    turns = {int(n): {leaf: turn for turn, leaf in enumerate(tree.best_first(q), 1)} for n, q in zip(numbers, asked, strict=True)}
    needed = sorted(turns[q][leaf] for q, leaf in zip(truth["query"].to_pylist(), truth["leaf"].to_pylist(), strict=True))
    return needed[int(np.ceil(WANTED_RECALL * len(needed))) - 1] if needed else 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score`` (the product in double precision); ties go to the smaller
    vec_id.  Rows with the query's own vec_id are left out; repeated queries are answered
    once.  Null, zero and non-finite vectors and null ids take no part.  All vectors must have
    the same length.
    """
    plain = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")]
    points = vectors.select(*plain).where(usable("vector") & F.col("vec_id").isNotNull())
    sample = points.orderBy(F.xxhash64("vec_id", "vector")).limit(FIT_ROWS).select("vector").toArrow()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(sample):
        return empty
    tree = ClusterTree(matrix(sample["vector"]))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(matrix(batch.column("vector")))))

    points = stored(points.mapInArrow(place, "vec_id long, vector array<double>, leaf int"), "vector_leaves")
    asked = queries.select(*plain).where(usable("vector") & F.col("vec_id").isNotNull()).distinct()
    asked = stored(asked.select(F.monotonically_increasing_id().alias("query"), "*"), "vector_queries")
    visits = _leaves_needed(points, asked, tree, k)

    def visit(batches):
        for batch in batches:
            leaves = [list(islice(tree.best_first(q), visits)) for q in matrix(batch.column("vector"))] if batch.num_rows else []
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))

    visiting = asked.mapInArrow(visit, "query long, vec_id long, vector array<double>, leaves array<int>").select(
        "query", "vec_id", "vector", F.explode("leaves").alias("leaf")
    )
    blocks = F.ceil(F.count("*") / BLOCK)
    # At most one row per leaf, and the leaves are bounded by the fitting sample.
    sizes = points.groupBy("leaf").agg(blocks.alias("blocks")).join(visiting.groupBy("leaf").agg(blocks.alias("query_blocks")), "leaf")
    sizes = F.broadcast(sizes)
    one = lambda n: F.explode(F.expr(f"sequence(0L, {n} - 1)"))
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    no_query = F.lit(None).cast("long").alias("query")
    left = points.join(sizes, "leaf").select(no_query, "vec_id", "vector", "leaf", own("vec_id", "blocks").alias("b"), one("query_blocks").alias("q"))
    right = visiting.join(sizes, "leaf").select("query", "vec_id", "vector", "leaf", one("blocks").alias("b"), own("query", "query_blocks").alias("q"))
    rows = left.union(right).select("query", "vec_id", "vector", F.xxhash64("leaf", "b", "q").alias("pair")).repartition("pair").sortWithinPartitions("pair")

    def search(batches):
        for group in sorted_groups(batches, "pair"):
            asks = group["query"].is_valid().to_numpy()
            points, asking = group.filter(pa.array(~asks)), group.filter(pa.array(asks))
            if len(points) and len(asking):
                query, row, score = _nearest(matrix(asking["vector"]), asking["vec_id"].to_numpy(), matrix(points["vector"]), points["vec_id"].to_numpy(), k)
                numbers, query_ids, vec_ids = asking["query"].to_numpy(), asking["vec_id"].to_numpy(), points["vec_id"].to_numpy()
                columns = [numbers[query], query_ids[query], vec_ids[row], score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "query_id", "vec_id", "score"])

    found = rows.mapInArrow(search, "query long, query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
