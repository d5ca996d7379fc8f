"""Readers for the input tables, always with the explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorlens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Reading with the schema (never inferring) keeps the plan stable across
    partitions written by different producers and lets Parquet prune columns
    and push filters into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).commits`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
