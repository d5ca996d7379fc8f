"""Approximate nearest neighbours: a pruned directed graph for each shard, searched by a beam.

The graph joins each vector to near ones but drops a neighbour that lies much
closer to another kept neighbour, so the kept edges point in diverse directions
and a greedy walk gets anywhere in few steps.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlens.llm.tables import staged
from mirrorlens.llm.vectors import best_results, search_shards, usable_vectors

SHARD_ROWS = 4096
DEGREE = 32
BEAM = 64
RELAX = 1.2  # how much closer to a kept neighbour a dropped one must be
BATCH = 512
ENTRIES = 24


def _distances(x: np.ndarray, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its own list of rows; infinite where the row is -1."""
    near = x[rows]
    d = (near * near).sum(-1) - 2 * np.matmul(near, points[:, :, None])[:, :, 0] + (points * points).sum(-1)[:, None]
    return np.where(rows < 0, np.inf, np.maximum(d, 0))


def beam_search(x: np.ndarray, edges: np.ndarray, points: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each point the ``beam`` nearest rows met on a greedy walk, nearest first; -1 where fewer were met."""
    n, each = len(x), np.arange(len(points))
    entries = np.unique(np.linspace(0, n - 1, min(ENTRIES, n)).astype(int))
    rows = np.full((len(points), beam), -1)
    rows[:, : len(entries)] = entries[:beam]
    dist = _distances(x, rows, points)
    seen = np.zeros((len(points), n + 1), bool)  # the last column stands for -1
    seen[:, entries] = seen[:, n] = True
    open_ = rows >= 0
    while True:
        order = np.argsort(dist, axis=1, kind="stable")
        rows, dist, open_ = (np.take_along_axis(a, order, 1)[:, :beam] for a in (rows, dist, open_))
        active = each[open_.any(1)]
        if not len(active):
            return rows
        place = open_[active].argmax(1)
        open_[active, place] = False
        near = np.full((len(points), edges.shape[1]), -1)
        near[active] = np.sort(edges[rows[active, place]], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1  # edges may repeat
        near[np.take_along_axis(seen, near, 1)] = -1
        np.put_along_axis(seen, near, True, 1)
        rows, dist = np.hstack([rows, near]), np.hstack([dist, _distances(x, near, points)])
        open_ = np.hstack([open_, near >= 0])


def prune(x: np.ndarray, owners: np.ndarray, options: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """At most ``degree`` diverse neighbours of each owner from its row of options (-1: none)."""
    if len(owners) > BATCH:
        parts = np.array_split(np.arange(len(owners)), ceil(len(owners) / BATCH))
        return np.concatenate([prune(x, owners[part], options[part], degree) for part in parts])
    options = np.where(options == owners[:, None], -1, options)
    dist = _distances(x, options, x[owners])
    order = np.argsort(dist, axis=1, kind="stable")
    options, dist = np.take_along_axis(options, order, 1), np.take_along_axis(dist, order, 1)
    near = x[options]
    length = (near * near).sum(-1)
    kept, each = np.full((len(owners), degree), -1), np.arange(len(owners))
    for turn in range(degree):
        place = np.isfinite(dist).argmax(1)
        found = np.isfinite(dist[each, place])
        if not found.any():
            break
        chosen = options[each, place]
        kept[found, turn] = chosen[found]
        apart = length + length[each, place][:, None] - 2 * np.matmul(near, near[each, place][:, :, None])[:, :, 0]
        covered = RELAX * apart <= dist
        dist = np.where(covered | (options == chosen[:, None]), np.inf, dist)
    return kept


def build_graph(x: np.ndarray, seed: int = 3) -> np.ndarray:
    """Neighbours (rows x DEGREE, -1: none) of every row, by two passes of search, prune and back links."""
    rng = np.random.default_rng(seed)
    n = len(x)
    edges = np.full((n, DEGREE), -1)
    edges[:, : DEGREE // 4] = rng.integers(0, n, (n, DEGREE // 4))
    for _ in range(2):
        for rows in np.array_split(rng.permutation(n), ceil(n / BATCH)):
            edges[rows] = prune(x, rows, np.hstack([beam_search(x, edges, x[rows]), edges[rows]]))
            source, target = np.repeat(rows, DEGREE), edges[rows].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            owners, first, count = np.unique(target, return_index=True, return_counts=True)
            if len(owners):
                back = np.full((len(owners), min(count.max(), 2 * DEGREE)), -1)
                turn = np.arange(len(target)) - np.repeat(first, count)
                kept = turn < back.shape[1]
                back[np.searchsorted(owners, target[kept]), turn[kept]] = source[kept]
                options = np.hstack([edges[owners], back])
                room = (options >= 0).sum(1) <= DEGREE
                edges[owners[room]] = -np.sort(-options[room], axis=1)[:, :DEGREE]
                edges[owners[~room]] = prune(x, owners[~room], options[~room])
    return edges


def build_index(vectors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """The graph index of (vec_id, vector) rows, and its number of shards.

    Rows are (shard, ids, vector, point, edges): equal vectors share a row that
    names the ``k`` + 1 smallest of their ids, all that a search for ``k``
    results can need. ``point`` has one more component, which makes the largest
    inner product the nearest point for vectors of any length.
    """
    # Smallest ids first within parts of a vector's rows, so a very common vector is no large group.
    part = Window.partitionBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    least = vectors.withColumn("place", F.row_number().over(part)).where(F.col("place") <= k + 1)
    ids = F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1)
    distinct = staged(least.groupBy("vector").agg(ids.alias("ids")), "distinct_vectors")
    shards = ceil(max(distinct.count(), 1) / SHARD_ROWS)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows["vector"])
        length = (x * x).sum(1)
        points = np.hstack([x, np.sqrt(np.maximum(length.max() - length, 0))[:, None]]).astype(np.float32)
        return rows.assign(point=list(points), edges=list(build_graph(points)), row=np.arange(len(rows)))

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    schema = "vector array<double>, ids array<long>, shard int, point array<float>, edges array<int>, row int"
    return staged(dealt.groupBy("shard").applyInPandas(build, schema), "vector_graph"), shards


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` largest inner products of each query row.

    ``vectors`` holds (vec_id, embedding). Queries are the rows where
    ``is_query`` holds, candidates all rows with another vec_id. ``score`` is
    the inner product in double precision; ties go to the smaller vec_id.

    Vectors that are null, empty or zero or hold null or non-finite components
    take no part, and repeated rows count once. All need the same length.
    """
    rows = usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0))
    index, shards = build_index(rows, k)

    def search(asked: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        asked = asked.sort_values("row")
        x, points, edges = (np.stack(asked[c]) for c in ("vector", "point", "edges"))
        ids, found = asked["ids"].to_numpy(), []
        for part in np.array_split(np.arange(len(asking)), ceil(len(asking) / BATCH)):
            queries, q = asking["vec_id"].to_numpy()[part], np.stack(asking["vector"].iloc[part])
            near = beam_search(points, edges, np.hstack([q, np.zeros((len(q), 1))]).astype(np.float32), max(BEAM, 2 * k))
            for query, vector, met in zip(queries, q, near, strict=True):
                met = met[met >= 0]
                size = [len(ids[i]) for i in met]
                result = pd.DataFrame({"query_id": query, "vec_id": np.concatenate(ids[met]), "score": np.repeat(x[met] @ vector, size)})
                result = result[result["vec_id"] != query]
                found.append(result.sort_values(["score", "vec_id"], ascending=[False, True]).head(k))
        return pd.concat(found)

    columns = index.select("shard", "row", "ids", "vector", "point", "edges")
    found = search_shards(columns, shards, rows.where(is_query), search, "query_id long, vec_id long, score double")
    return best_results(found, k)
