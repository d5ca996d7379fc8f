"""Approximate statistics against exact answers, and plan properties that
keep the jobs distributed: no row-at-a-time Python, no cross products,
pruned scans and no driver-side collection in library code."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorlens import jobs
from mirrorlens.functions.columns import extension_of
from mirrorlens.operators import approx, snapshot
from mirrorlens.sources.tables import Tables

LIBRARY = Path(__file__).resolve().parents[1] / "mirrorlens"


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.01"))


def test_approx_distinct_keys_close_to_exact(t):
    est = {r[0]: r[1] for r in approx.approx_distinct_keys(t.manifest_raw).collect()}
    exact = (
        snapshot.normalize_manifest(t.manifest_raw)
        .groupBy("dataset_id")
        .agg(F.countDistinct("key").alias("n"))
        .collect()
    )
    for ds, n in exact:
        assert abs(est[ds] - n) <= max(2, 0.05 * n), (ds, est[ds], n)


def test_approx_quantiles_within_rank_error(t):
    got = {r[0]: r for r in approx.approx_file_size_quantiles(t.manifest_raw, t.commits).collect()}
    files = snapshot.current_files(t.manifest_raw, t.commits).filter(F.col("size").isNotNull())
    sizes = {}
    for ds, size in files.select("dataset_id", "size").collect():
        sizes.setdefault(ds, []).append(size)
    for ds, values in sizes.items():
        v = np.sort(np.array(values))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = np.searchsorted(v, got[ds][col], side="right") / len(v)
            assert abs(rank - q) <= 0.02 + 1.0 / len(v), (ds, col, rank)


def test_full_sample_of_remote_bytes_is_exact(t):
    est = {r[0]: r[1] for r in approx.exact_archive_bytes_by_remote(t.whereis, t.manifest_raw).collect()}
    sizes = (
        t.manifest_raw.filter((F.coalesce("backend", F.lit("")) != "") & F.col("key").isNotNull())
        .groupBy("dataset_id", "key")
        .agg(F.max("bytesize").alias("size"))
    )
    held = t.whereis.select("dataset_id", "key", "remote_name").distinct()
    exact = held.join(sizes, ["dataset_id", "key"], "left").groupBy("remote_name").agg(
        F.sum(F.coalesce("size", F.lit(0))).alias("b")
    )
    for remote, b in exact.collect():
        assert est[remote] == pytest.approx(float(b))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["snapshot_delta", "since_latest_delta", "consecutive_snapshot_deltas", "change_report",
     "remote_coverage", "offsite_missing_stats", "metadata_diff", "file_extension_breakdown"],
)
def test_plans_stay_in_the_jvm_and_avoid_cross_products(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    assert "BatchEvalPython" not in plan  # no row-at-a-time Python UDF
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.snapshot_delta(spark, str(data_dir / "sf0.01")))
    commit_scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "message" in line]
    assert commit_scans and all("config_text" not in line and "parents" not in line for line in commit_scans)


def test_library_never_collects_to_the_driver():
    pattern = re.compile(r"\.(collect|toPandas|toLocalIterator|localCheckpoint)\(")
    hits = [
        f"{p.relative_to(LIBRARY)}:{i}"
        for p in LIBRARY.rglob("*.py")
        for i, line in enumerate(p.read_text().splitlines(), start=1)
        if pattern.search(line)
    ]
    assert hits == []


def test_remote_bytes_estimate_within_ten_percent_for_large_remotes(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.1"))
    keys = {
        r[0]: r[1]
        for r in t.whereis.select("dataset_id", "key", "remote_name").distinct()
        .groupBy("remote_name").count().collect()
    }
    est = {r[0]: r[1] for r in approx.approx_archive_bytes_by_remote(t.whereis, t.manifest_raw).collect()}
    exact = {r[0]: r[1] for r in approx.exact_archive_bytes_by_remote(t.whereis, t.manifest_raw).collect()}
    large = [r for r, n in keys.items() if n > 10_000]
    assert large
    for r in large:
        assert abs(est[r] - exact[r]) <= 0.10 * exact[r], (r, est[r], exact[r])


def test_key_size_is_read_from_the_key(spark):
    df = spark.createDataFrame(
        [("SHA256E-s20228--80.nwb",), ("MD5-s0--ab",), ("plainhash",), (None,)], "key string"
    )
    got = [r[0] for r in df.select(approx.key_declared_size("key")).collect()]
    assert got == [20228.0, 0.0, None, None]


def test_broadcast_only_below_the_checked_size(spark):
    from mirrorlens.functions.joins import broadcast_if_small

    small = spark.range(10)
    big = spark.range(100)
    a = spark.range(1000).join(broadcast_if_small(small, max_rows=50), "id")
    b = spark.range(1000).join(broadcast_if_small(big, max_rows=50), "id")
    assert "broadcast" in a._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "broadcast" not in b._jdf.queryExecution().optimizedPlan().toString().lower()
    assert a.count() == 10 and b.count() == 100


@pytest.mark.parametrize(
    "name",
    ["snapshot_delta", "consecutive_snapshot_deltas", "offsite_missing_stats", "key_lifetime",
     "cross_dataset_shared_keys", "release_key_coverage", "key_size_conflicts", "dataset_growth_timeline"],
)
def test_key_shuffles_are_pre_aggregated(spark, data_dir, name):
    """A content key may hold a third of all rows: every shuffle keyed on the
    key must carry rows already combined by a map-side aggregation."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.split("\n")
    keyed = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "key#" in line]
    assert keyed, name
    for i in keyed:
        child = lines[i + 1]
        assert "HashAggregate" in child, (name, lines[i].strip()[:120], child.strip()[:120])


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_top_extensions_within_one_percent_of_rows(spark, data_dir, tables):
    t = Tables(spark, str(data_dir / tables))
    files = snapshot.normalize_manifest(t.manifest_raw)
    total = files.count()
    exact = {
        r[0]: r[1]
        for r in files.groupBy(extension_of("path").alias("ext")).count().collect()
    }
    got = {r[0]: r[1] for r in approx.approx_top_extensions(t.manifest_raw).collect()}
    assert len(got) == min(20, len(exact))
    for ext, n in exact.items():
        if n > 0.05 * total:
            assert ext in got, ext
    for ext, est in got.items():
        assert abs(est - exact[ext]) <= 0.01 * total, (ext, est, exact[ext])
