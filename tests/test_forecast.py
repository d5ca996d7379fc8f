"""The storage forecast agrees with its SQL up to rounding in the last digits."""

from __future__ import annotations

import pytest

from mirrorlens import jobs
from mirrorlens.operators.forecast import STORAGE_FORECAST_SQL, storage_forecast
from tests.helpers import duckdb_result


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_matches_sql(spark, data_dir, tables):
    root = data_dir / tables
    got = {str(r[0]): (r[1], r[2]) for r in jobs.storage_forecast(spark, str(root)).collect()}
    want = {str(r[0])[:10]: (r[1], r[2]) for r in duckdb_result(root, STORAGE_FORECAST_SQL).itertuples(index=False)}
    assert got.keys() == want.keys() and len(got) > 12
    for month, (total, ahead) in want.items():
        assert got[month] == (pytest.approx(total, rel=1e-9), ahead)


def test_one_month_stays_constant_and_no_keys_give_no_rows(spark):
    commits = spark.sql("select 'd' dataset_id, 'c' committish, timestamp '2024-01-31 12:00:00' created")
    raw = spark.sql("select 'd' dataset_id, 'c' version_id, 'k' key, 'SHA256E' backend, 7L bytesize")
    rows = storage_forecast(raw, commits, months=2).orderBy("month").collect()
    assert [(str(r[0]), r[1], r[2]) for r in rows] == [("2024-01-01", 7, False), ("2024-02-01", 7, True), ("2024-03-01", 7, True)]
    assert storage_forecast(raw.filter("false"), commits).count() == 0
