"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.llm.tables import staged


def _scrambled(c: Column) -> Column:
    """Another order of 64-bit integers: distinct values stay distinct."""
    c = c.bitwiseXOR(F.shiftleft(c, 13))
    c = c.bitwiseXOR(F.shiftrightunsigned(c, 7))
    return c.bitwiseXOR(F.shiftleft(c, 17))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a long, b long).

    The component is its smallest node. Each round merges every node into its
    smallest neighbour and drops edges that became loops; node numbers are
    scrambled anew each round, so long chains shrink by a constant factor too.
    Edges may repeat, point either way and join a node to itself; an edge with
    a null end is ignored. No edges give no rows.
    """
    edges = staged(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna(), "edges")
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = staged(ends.withColumn("root", _scrambled(F.col("node"))), "labels")
    edges = edges.select(_scrambled(F.col("a")).alias("a"), _scrambled(F.col("b")).alias("b"))
    edges = edges.where("a <> b")
    while True:
        edges = staged(edges, "edges")
        if edges.isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        into = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "contraction")
        labels = staged(
            labels.join(into, labels["root"] == into["a"], "left").select(
                "node", _scrambled(F.coalesce("to", "root")).alias("root")
            ),
            "labels",
        )
        left, right = into.toDF("a", "to_a"), into.toDF("b", "to_b")
        edges = (
            edges.join(left, "a")
            .join(right, "b")
            .where("to_a <> to_b")
            .select(_scrambled(F.least("to_a", "to_b")).alias("a"), _scrambled(F.greatest("to_a", "to_b")).alias("b"))
            .distinct()
        )
    least = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(least, "root").select("node", "component")
