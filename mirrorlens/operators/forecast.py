"""How much storage a full backup needs: growth by month so far and its straight continuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlens.functions.columns import is_annexed, utc_date


def storage_forecast(raw: DataFrame, commits: DataFrame, months: int = 12, fitted: int = 24) -> DataFrame:
    """``month, total_bytes, forecast``: bytes of all content ever committed.

    Content counts once per key across all datasets, with the greatest size
    recorded for it (0 if unknown), from the UTC month of the first commit that
    holds it.  The history has a row for every month up to the latest commit.
    ``months`` further rows lie on the least-squares line through the last
    ``fitted`` totals; a single total stays constant.  No keys, no rows.

    Only sums by month leave the grouping by key, so what follows it is small.
    """
    month = F.trunc(utc_date("created"), "month")
    held = commits.groupBy("dataset_id", F.col("committish").alias("version_id")).agg(F.min(month).alias("month"))
    sizes = raw.filter(is_annexed("backend") & F.col("key").isNotNull())
    sizes = sizes.groupBy("dataset_id", "version_id", "key").agg(F.max("bytesize").alias("size"))
    keys = sizes.join(held, ["dataset_id", "version_id"]).groupBy("key").agg(
        F.coalesce(F.max("size"), F.lit(0)).alias("size"), F.min("month").alias("month")
    )
    arrived = keys.groupBy("month").agg(F.sum("size").alias("arrived"))
    last = commits.agg(F.max(month).alias("last"))
    calendar = arrived.agg(F.min("month").alias("first")).crossJoin(last)
    calendar = calendar.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    one = Window.partitionBy(F.lit(0))  # a row per month
    history = calendar.join(arrived, "month", "left").select(
        "month",
        F.sum(F.coalesce("arrived", F.lit(0))).over(one.orderBy("month")).cast("double").alias("total_bytes"),
        (-F.row_number().over(one.orderBy(F.desc("month")))).alias("x"),
    )
    line = history.filter(F.col("x") >= -fitted).agg(
        F.max("month").alias("last"),
        F.coalesce(F.regr_slope("total_bytes", "x"), F.lit(0.0)).alias("slope"),
        F.avg("total_bytes").alias("mean"),
        F.avg("x").alias("middle"),
    )
    ahead = F.explode(F.array(*(F.lit(h) for h in range(1, months + 1)))).alias("h")
    future = line.filter("last is not null").select("*", ahead).select(
        F.add_months("last", F.col("h")).alias("month"),
        (F.col("mean") + F.col("slope") * (F.col("h") - 1 - F.col("middle"))).alias("total_bytes"),
        F.lit(True).alias("forecast"),
    )
    return history.select("month", "total_bytes", F.lit(False).alias("forecast")).unionByName(future)


STORAGE_FORECAST_SQL = """
WITH k AS (
  SELECT m.key, coalesce(max(m.bytesize), 0) AS size, date_trunc('month', min(c.created))::DATE AS month
  FROM manifest_raw m JOIN commits c ON c.dataset_id = m.dataset_id AND c.committish = m.version_id
  WHERE m.backend <> '' AND m.key IS NOT NULL GROUP BY m.key
), cal AS (
  SELECT unnest(generate_series((SELECT min(month) FROM k)::TIMESTAMP,
    (SELECT date_trunc('month', max(created)) FROM commits)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
), h AS (
  SELECT cal.month, (SELECT sum(size) FROM k WHERE k.month <= cal.month)::DOUBLE AS total,
    row_number() OVER (ORDER BY cal.month) AS x, count(*) OVER () AS n FROM cal
), f AS (
  SELECT coalesce(regr_slope(total, x), 0) AS a, avg(total) AS y, avg(x) AS mx, max(n) AS n, max(month) AS last
  FROM h WHERE x > n - 24
)
SELECT month, total AS total_bytes, false AS forecast FROM h
UNION ALL
SELECT (last + to_months(i::INT))::DATE, y + a * (n + i - mx), true FROM f, range(1, 13) r(i) WHERE last IS NOT NULL
"""
