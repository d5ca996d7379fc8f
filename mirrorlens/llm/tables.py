"""Readers of the text and vector tables, and tables staged between steps."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from mirrorlens.session import scratch_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread of these files, not a
    rerun of the steps before them. The files' sizes also let the planner
    choose broadcast joins by measured size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """The rows of a table whose size is bounded by a parameter; more than ``max_rows`` are an error."""
    rows = df.limit(max_rows + 1).toArrow().to_pandas()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows")
    return rows
