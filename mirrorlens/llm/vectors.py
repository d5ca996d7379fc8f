"""Shared steps of the vector searches: usable vectors, shards against query blocks, best results."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 1024


def usable_vectors(df: DataFrame) -> DataFrame:
    """(vec_id, vector) without repeated rows, null ids, and vectors that are null, empty or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).distinct()


def search_shards(
    shards: DataFrame, n_shards: int, queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    result: str,
) -> DataFrame:
    """``search(shard rows, query rows)`` for every shard and every block of queries.

    Shards (column ``shard``) have a bounded size and so have the blocks, so a
    task holds one of each, however many rows there are.
    """
    blocks = ceil(max(queries.count(), 1) / QUERY_BLOCK)
    spread = lambda df, column, n: df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    asked = spread(shards, "block", blocks)
    asking = spread(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), "shard", n_shards)
    return asked.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInPandas(search, result)


def best_results(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows (query_id, vec_id, score) of each query, ranked; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
