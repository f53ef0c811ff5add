"""Neighbour search against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from wattlake.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def exact(rows, k):
    usable = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
              if i is not None and v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    for i in sorted(usable):
        if i % 20 == 0:
            near = sorted((-float(np.sum(usable[i] * v)), j) for j, v in usable.items() if j != i)[:k]
            yield i, [j for _, j in near], [-s for s, _ in near]


def made_up():
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(1500)]
    rows += [(i, [0.5] * 8, 0) for i in range(1500, 1900)]  # a vector with many copies
    rows += [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, [None] * 8, 0),
             (2020, [float("inf")] + [1.0] * 7, 0), (2040, [1.0] * 3, 0), (None, [1.0] * 8, 0), rows[0]]
    return rows


def test_recall_and_exact_scores(spark):
    rows, hits, total = made_up(), 0, 0
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10, leaf_rows=100)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for query, ids, scores in exact(rows, 10):
        mine = found.pop(query)
        assert [r for r, *_ in mine] == list(range(1, 11))
        assert mine == sorted(mine, key=lambda x: (-x[2], x[1]))
        hits += len(set(ids) & {i for _, i, _ in mine})
        total += 10
        best = dict(zip(ids, scores))
        assert all(abs(best[i] - s) < 1e-12 for _, i, s in mine if i in best)
    assert not found and hits >= 0.9 * total


def test_a_single_leaf_is_exact(spark):
    rows = made_up()[:60]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=100)
    found = {}
    for r in got.orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {q: ids for q, ids, _ in exact(rows, 100)}
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
