"""Vector searches on small made-up vectors, against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mirrorlens.llm import block_search, vector_graph

ROWS = "vec_id long, embedding array<float>, label int"
# Made up for the tests: vectors that take no part.
ODD = [(9001, None, 1), (9002, [0.0] * 8, 1), (9003, [float("nan")] * 8, 1), (None, [1.0] * 8, 1), (9004, [None] * 8, 1)]


def _vectors(spark):
    x = np.random.default_rng(4).normal(size=(700, 8)).astype(np.float32)
    x[100:160] = x[100]  # one common vector
    return x, spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD, ROWS)


def _best(scores, query, k):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return order[order != query][:k].tolist()


def test_block_search_is_exact(spark):
    x, rows = _vectors(spark)
    whole = np.floor(256 * x.astype(float)).astype(np.int64)
    got = {}
    for r in block_search.exact_search(rows, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        if r["query_id"] < 9000 and r["vec_id"] < 9000:
            got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {i: _best(whole @ whole[i], i, 5) for i in range(0, 700, 50)}


def test_graph_search_finds_nearly_all(spark):
    x, rows = _vectors(spark)
    got = {}
    for r in vector_graph.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    shares = [len(set(got[i]) & set(_best(x.astype(float) @ x[i].astype(float), i, 10))) / 10 for i in range(0, 700, 20)]
    assert np.mean(shares) >= 0.9


def test_searches_of_tables_without_usable_vectors(spark):
    for rows in (spark.createDataFrame([], ROWS), spark.createDataFrame(ODD[:1], ROWS)):
        assert block_search.exact_search(rows, F.lit(True), 5).count() == 0
        assert vector_graph.nearest_neighbours(rows, F.lit(True), 5).count() == 0
