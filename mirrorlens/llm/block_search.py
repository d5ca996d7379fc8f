"""Exact top-k search by inner product, over blocks that are skipped once they cannot matter."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.llm.vectors import best_results, search_shards, usable_vectors

SHARD_ROWS = 8192
BLOCK_ROWS = 64


def block_order(x: np.ndarray, size: int = BLOCK_ROWS) -> list[np.ndarray]:
    """Row numbers in blocks of at most ``size`` similar rows: halved at the median of the widest term."""
    done, waiting = [], [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        term = np.argmax(np.var(x[rows], axis=0))
        rows = rows[np.argsort(x[rows, term], kind="stable")]
        waiting += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


def top_k(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer scores (queries x k) of the best rows other than the query's own; id -1 where there are fewer.

    Each query takes the blocks in order of their bound, the sum over terms of
    the most that the term can add in that block, and stops when the bound is
    below its k-th best score.
    """
    blocks = block_order(x)
    low, high = (np.array([f(x[b], axis=0) for b in blocks]) for f in (np.min, np.max))
    bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    width = max(map(len, blocks))
    members = np.array([np.pad(b, (0, width - len(b)), constant_values=-1) for b in blocks])
    least = np.iinfo(np.int64).min
    best = np.full((len(q), k), least)
    best_ids = np.full((len(q), k), -1, np.int64)
    active = np.arange(len(q))
    for turn in range(len(blocks)):
        block = order[active, turn]
        near = bound[active, block] >= best[active, -1]
        active, block = active[near], block[near]
        if not len(active):
            break
        rows = members[block]
        scores = np.matmul(x[rows], q[active][:, :, None])[:, :, 0]
        found = ids[rows]
        out = (rows < 0) | (found == query_ids[active][:, None])
        scores, found = np.where(out, least, scores), np.where(out, -1, found)
        scores, found = np.hstack([best[active], scores]), np.hstack([best_ids[active], found])
        first = np.lexsort((found, -np.maximum(scores, least + 1), found < 0), axis=1)[:, :k]
        best[active] = np.take_along_axis(scores, first, 1)
        best_ids[active] = np.take_along_axis(found, first, 1)
    return best_ids, best


def exact_search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each query row.

    ``vectors`` holds (vec_id, embedding); each component x counts as
    floor(256 * x). Queries are the rows where ``is_query`` holds, candidates
    all rows with another vec_id. Ties go to the smaller vec_id; with fewer
    than ``k`` candidates all are returned.

    Vectors that are null or empty or hold null or non-finite components take
    no part, and repeated rows count once. All vectors need the same length;
    components beyond +-2**31 / 256 are cut to that.
    """
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-(2.0**31)), F.least(F.lit(2.0**31), F.floor(256 * x))).cast("long"))
    rows = usable_vectors(vectors).withColumn("vector", whole)
    shards = ceil(max(rows.count(), 1) / SHARD_ROWS)

    def search(asked: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        queries = asking["vec_id"].to_numpy()
        ids, scores = top_k(
            asked["vec_id"].to_numpy(), np.stack(asked["vector"]), queries, np.stack(asking["vector"]), k
        )
        found = pd.DataFrame({"query_id": np.repeat(queries, k), "vec_id": ids.ravel(), "score": scores.ravel()})
        return found[found["vec_id"] >= 0]

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return best_results(
        search_shards(dealt, shards, rows.where(is_query), search, "query_id long, vec_id long, score long"), k
    )
