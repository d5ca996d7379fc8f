"""Helpers for comparing Spark results with SQL or hand-made expectations."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "commits", "tags", "manifest_raw", "dataset_md", "asset_md", "whereis", "api_assets",
    "datasets", "units", "config_lines", "log_lines", "annex_metadata",
)


def duckdb_result(root: Path, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date" and field.name in expected.columns:
            expected[field.name] = [
                None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[field.name]
            ]
    cols, got = spark_rows(spark_df)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    want = rows_of(expected, cols)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
