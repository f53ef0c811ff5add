"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then indexed in each
of them. A query takes its leaves from one priority queue over all trees, and
the vectors found there are ranked by their exact inner products. Leaves are the
groups that Spark distributes: a task sees the vectors and the queries of one
leaf. Equal vectors are folded first, keeping as many of their smallest ids as
an answer can hold, so that they cannot fill a leaf.

How many leaves to visit is a share of a tree, because where neighbours are
hardly nearer than other vectors no index can leave out much. The default
finds nine tenths of the true neighbours among unstructured vectors of 64
components; for clustered vectors a much smaller share will do.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.session import materialize, read_table


@dataclass
class Forest:
    """Trees that halve the vectors at the median of a random projection, one
    direction for each tree and level. Vectors get one more component that makes
    them equally long, so the largest inner product becomes the smallest angle."""
    longest: float
    directions: np.ndarray  # tree, level, component
    splits: np.ndarray  # tree, inner node of a full binary tree

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, levels: int, trees: int, seed: int = 0) -> Forest:
        # Directions of a tree are at right angles as long as there are enough components.
        rng, size = np.random.default_rng(seed), sample.shape[1] + 1
        directions = np.array([np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0]
                                               for _ in range(levels // size + 1)])[:levels]
                               for _ in range(trees)])
        forest = cls(longest, directions, np.zeros((trees, max(1, 2 ** levels - 1))))
        for tree, along in enumerate(forest._project(sample)):
            node = np.zeros(len(sample), int)
            for level in range(levels):
                order = np.lexsort((along[:, level], node))
                held, first, count = np.unique(node[order], return_index=True, return_counts=True)
                low, high = order[first + (count - 1) // 2], order[first + count // 2]
                forest.splits[tree, held] = (along[low, level] + along[high, level]) / 2
                node = 2 * node + 1 + (along[:, level] > forest.splits[tree, node])
        return forest

    def _project(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Projections by tree, vector and level."""
        lengths = (vectors ** 2).sum(1)
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest ** 2 - lengths, 0))
        full = np.column_stack([vectors / np.sqrt(lengths)[:, None] * self.longest if queries else vectors, rest])
        return np.einsum("nd,tld->tnl", full, self.directions, optimize=True)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, (tree, vector)."""
        levels = self.directions.shape[1]
        found = []
        for tree, along in enumerate(self._project(vectors)):
            node = np.zeros(len(vectors), int)
            for level in range(levels):
                node = 2 * node + 1 + (along[:, level] > self.splits[tree, node])
            found.append(node)
        return np.array(found)

    def search(self, queries: np.ndarray, leaves: int) -> list[list[tuple[int, int]]]:
        """For each query the ``leaves`` most promising (tree, leaf), taken from one
        queue over all trees. What a branch costs is the squared distance to the
        splits that the query is on the other side of."""
        along, inner, found = self._project(queries, queries=True), self.splits.shape[1], []
        levels, splits = self.directions.shape[1], self.splits
        for q in range(len(queries)):
            queue, taken = [(0.0, tree, 0, 0) for tree in range(len(along))], []
            own = along[:, q].tolist()
            while queue and len(taken) < leaves:
                cost, tree, level, node = heapq.heappop(queue)
                while level < levels:
                    gap = own[tree][level] - splits[tree, node]
                    near = 2 * node + 1 + (gap > 0)
                    heapq.heappush(queue, (cost + gap * gap, tree, level + 1, 4 * node + 3 - near))
                    node, level = near, level + 1
                taken.append((tree, int(node)))
            found.append(taken)
        return found


def _rows(forest: Forest, leaves: int | None, names: str):
    """Spread ``id, vector`` over the cells (a leaf of a tree) that hold the vector,
    or with ``leaves`` over as many cells that a query visits."""
    width = 2 ** (forest.directions.shape[1] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                vectors = np.array(part.column(1).to_pylist(), float)
                if leaves is None:
                    cells = (forest.leaves(vectors) + width * np.arange(len(forest.splits))[:, None]).T
                else:
                    cells = np.array([[t * width + leaf for t, leaf in found]
                                      for found in forest.search(vectors, leaves)])
                each = np.repeat(np.arange(len(vectors)), cells.shape[1])
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.reshape(-1).astype(np.int64)), part.column(0).take(pa.array(each)),
                     packed.take(pa.array(each))], names.split())
    return run


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Row by row, summed in the order of the components, so that equal vectors get
    equal scores in whatever company they are computed."""
    total = np.zeros(len(one))
    for a, b in zip(one.T, other.T):
        total += a * b
    return total


def _rank(most: int):
    """For the queries of a leaf, its ``most`` best vectors and any equal to the last."""
    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        unpack = lambda column: np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)
        queries, ends, scores, ids = asked["query"], [np.zeros(1, int)], [np.zeros(0)], [np.zeros(0, int)]
        if not len(held):
            queries = queries[:0]
        elif len(asked):
            vectors, own = unpack(held["vector"]), held["id"].to_numpy()
            for first in range(0, len(asked), 256):
                part = unpack(asked["vector"][first:first + 256])
                rough = part @ vectors.T
                if len(own) > most:
                    least = np.partition(rough, -most, axis=1)[:, -most]
                    slack = 1e-9 * (np.abs(least) + 1)
                    query, best = np.nonzero(rough >= (least - slack)[:, None])
                else:
                    query, best = np.nonzero(np.ones_like(rough))
                scores.append(-inner_products(part[query], vectors[best]))
                ids.append(own[best])
                ends.append(ends[-1][-1] + np.cumsum(np.bincount(query, minlength=len(part))))
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(np.concatenate(ids))],
                                           ["minus", "id"])
        found = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), found)
        return pa.table({"query": queries, "found": found})
    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part: an id, no null or
    non-finite component, not all zero, and as many components as most rows."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.8, trees: int = 4,
                       leaf_rows: int = 1024, sample_rows: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` (``vec_id``,
    ``embedding``) where ``is_query`` holds, the ``k`` other rows found of largest
    inner product, ties to the smaller id.

    Unusable rows (see :func:`usable_vectors`) neither ask nor answer. Exact
    repeats of a row count once. A query visits ``share`` times the leaves of a
    tree; trees are fitted on ``sample_rows`` vectors.
    """
    marked = materialize(usable_vectors(vectors).withColumn(
        "copy", F.concat_ws(":", F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector")))))
    in_copy = F.row_number().over(Window.partitionBy("copy").orderBy("vec_id"))
    unique = materialize(marked.withColumn("n", in_copy).where(F.col("n") <= k + 1)
                         .groupBy("copy").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"),
                                              F.first("vector").alias("vector"))
                         .withColumn("id", F.col("ids")[0]))
    n, longest = unique.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x)))).first()
    sample = unique.select("id", "vector").orderBy(F.xxhash64("id")).limit(sample_rows).toPandas()
    levels = max(0, int(np.ceil(np.log2(max(n, 1) / leaf_rows))))
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = Forest.fit(np.array(sample["vector"].tolist(), float), longest, levels, trees)
    visited = min(trees * 2 ** levels, max(trees, round(share * 2 ** levels)))

    asking = marked.where(is_query)
    queries = unique.join(asking.select("copy").distinct(), "copy", "left_semi").select("id", "vector")
    index = unique.select("id", "vector").mapInArrow(_rows(forest, None, "cell id vector"),
                                                     "cell long, id long, vector binary")
    asked = queries.mapInArrow(_rows(forest, visited, "cell query vector"), "cell long, query long, vector binary")
    found = index.groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(
        _rank(k + 1), "query long, found array<struct<minus: double, id: long>>")
    # A vector is found in each tree at most once, with the same score.
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, trees * (k + 1))
    best = found.groupBy("query").agg(F.slice(F.array_distinct(merged), 1, k + 1).alias("found"))
    # Each vector found stands for all its copies.
    answers = (best.select("query", F.explode("found").alias("hit")).join(unique.select("id", "ids"),
                                                                          F.col("hit.id") == F.col("id"))
               .select("query", "hit.minus", F.explode("ids").alias("vec_id"))
               .groupBy("query").agg(F.slice(F.sort_array(F.collect_list(
                   F.struct("minus", "vec_id"))), 1, k + 1).alias("answer")))
    by_copy = answers.join(unique.select(F.col("id").alias("query"), F.col("copy").alias("same")), "query")
    joined = asking.select(F.col("vec_id").alias("query_id"), "copy").join(
        by_copy, F.reverse("copy") == F.reverse("same"))
    others = F.slice(F.filter("answer", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return joined.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
