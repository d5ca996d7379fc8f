"""Writers: published tables, resumable reports, idempotent upserts and
streaming restarts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from mirrorlens.functions.columns import utc_hour
from mirrorlens.operators import logs, snapshot, urls
from mirrorlens.plans import  tables
from mirrorlens.sources.schemas import LOG_LINES
from mirrorlens.sources.tables import Tables
from mirrorlens.streaming import incremental


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.001"))


def test_published_partitions_are_replaced_not_rewritten(spark, out):
    schema = "dataset_id string, v int"
    tables.publish_table(spark.createDataFrame([("a", 1), ("b", 1)], schema), out, ["dataset_id"])
    tables.publish_table(spark.createDataFrame([("b", 2)], schema), out, ["dataset_id"])
    got = tables.read_published(spark, out, schema, ["dataset_id"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 2)]
    # both versions of b are still on disk; readers take the newest
    assert len(glob.glob(f"{out}/data/*/dataset_id=b")) == 2


@pytest.fixture()
def large_tables(spark):
    """Tables count as too large for Spark to broadcast them by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_unlogged_run_is_invisible(spark, out):
    schema = "k string"
    tables.publish_table(spark.createDataFrame([("x",)], schema), out)
    # a run that wrote data but stopped before its log row
    spark.createDataFrame([("y",)], schema).write.parquet(f"{out}/data/publish_run=rstopped")
    got = tables.read_published(spark, out, schema)
    assert [r["k"] for r in got.collect()] == ["x"]


def test_incremental_ingest_adds_nothing_on_rerun(spark, small, out):
    t = small
    tables.ingest_new_snapshots(spark, t.manifest_raw, t.commits, out)
    n = tables.read_ingested(spark, out).count()
    again = tables.ingest_new_snapshots(spark, t.manifest_raw, t.commits, out)
    assert again.count() == 0
    assert tables.read_ingested(spark, out).count() == n
    expected = snapshot.normalize_manifest(
        t.manifest_raw,
        t.commits.select("dataset_id", F.col("committish").alias("version_id")).distinct(),
    )
    assert n == expected.count()


def test_current_merge_matches_latest_snapshot(spark, small, out):
    t = small
    tables.merge_current_snapshot(spark, t.manifest_raw, t.commits, out)
    second = tables.merge_current_snapshot(spark, t.manifest_raw, t.commits, out)
    assert second.count() == 0  # nothing newer to merge
    cur = tables.read_current_table(spark, out).select("dataset_id", "path", "key", "size")
    want = snapshot.current_files(t.manifest_raw, t.commits).select("dataset_id", "path", "key", "size")
    assert sorted(tuple(r) for r in cur.collect()) == sorted(tuple(r) for r in want.collect())


def test_alert_stream_restart_resumes_without_repeats(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    work = str(tmp_path / "stream")
    for _ in range(2):  # the second start finds its checkpoint and no new files
        src = incremental.file_stream(spark, root, LOG_LINES, "log_lines.parquet")
        incremental.start(
            incremental.backup_alerts(src), f"{work}/checkpoint", f"{work}/out"
        ).awaitTermination()
    got = incremental.alerts_view(incremental.read_upserts(spark, f"{work}/out", ["run"]))
    batch = logs.backup_run_alerts(Tables(spark, root).log_lines).select("run", "n_lines", "text")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())
    assert len(os.listdir(f"{work}/out")) >= 1


def _run_stream(df, work):
    incremental.start(df, f"{work}/checkpoint", f"{work}/out").awaitTermination()


def test_hourly_error_stream_equals_batch_counts(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    work = str(tmp_path / "hourly")
    for _ in range(2):
        src = incremental.file_stream(spark, root, LOG_LINES, "log_lines.parquet")
        _run_stream(incremental.error_rate_hourly(src), work)
    got = incremental.read_upserts(spark, f"{work}/out", ["hour"])
    rows = logs.log_rows(Tables(spark, root).log_lines)
    want = rows.groupBy(utc_hour("logged_at").alias("hour")).agg(
        F.count_if(F.col("stream") == "err").alias("n_err"),
        F.count_if(logs.is_noise()).alias("n_noise"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    assert sorted(tuple(r) for r in got.select("hour", "n_err", "n_noise", "n_lines").collect()) == sorted(
        tuple(r) for r in want.collect()
    )


def test_latest_commit_stream_equals_batch(spark, data_dir, tmp_path):
    from mirrorlens.operators import history
    from mirrorlens.sources.schemas import COMMITS

    root = str(data_dir / "odd")
    work = str(tmp_path / "latest")
    src = incremental.file_stream(spark, root, COMMITS, "commits.parquet")
    _run_stream(incremental.latest_commit(src), work)
    got = incremental.read_upserts(spark, f"{work}/out", ["dataset_id"])
    e = history.commit_endpoints(Tables(spark, root).commits)
    c = history.backup_commits(Tables(spark, root).commits)
    last = c.groupBy("dataset_id").agg(
        F.max_by("committish", F.struct("created", "log_pos")).alias("last_commit"),
        F.countDistinct("committish").alias("n_commits"),
    )
    want = {tuple(r) for r in last.collect()}
    assert {tuple(r) for r in got.select("dataset_id", "last_commit", "n_commits").collect()} == want
    assert e.count() == len(want)


def test_registry_change_stream_equals_batch_plan(spark, data_dir, tmp_path):
    from mirrorlens.sources.schemas import WHEREIS

    root = str(data_dir / "odd")
    work = str(tmp_path / "registry")
    for _ in range(2):  # a restart emits nothing twice
        src = incremental.file_stream(spark, root, WHEREIS, "whereis.parquet")
        incremental.start_registry_changes(src, f"{work}/checkpoint", f"{work}/out").awaitTermination()
    got = spark.read.schema("dataset_id string, key string, old_url string, new_url string").parquet(
        f"{work}/out"
    )
    want = urls.draft_url_migration_plan(Tables(spark, root).whereis)
    assert got.count() == want.count()
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_current_merge_writes_only_changed_paths(spark, tmp_path):
    from tests.fixtures import commits as commit_rows
    from tests.fixtures import manifest as manifest_rows

    table = str(tmp_path / "current")
    log_rows = [
        ("d", "c1", "2024-01-01", 2, "[snapbackup]"),
        ("d", "c2", "2024-01-02", 1, "[snapbackup]"),
        ("d", "c3", "2024-01-03", 0, "[snapbackup]"),
    ]
    raw = manifest_rows(
        spark,
        [("d", "c1", "a", "file", "SHA256E", "K1", 1), ("d", "c1", "b", "file", "SHA256E", "K2", 2),
         ("d", "c1", "c", "file", "SHA256E", "K3", 3),
         ("d", "c2", "a", "file", "SHA256E", "K1", 1), ("d", "c2", "b", "file", "SHA256E", "K9", 9),
         ("d", "c2", "e", "file", "SHA256E", "K5", 5),
         ("d", "c3", "a", "file", "SHA256E", "K1", 1)],
    )

    def merge(upto):
        c = commit_rows(spark, log_rows[:upto])
        entry = tables.merge_current_snapshot(spark, raw, c, table, runs_per_base=2).collect()
        rows = tables.read_current_table(spark, table).collect()
        # every current row carries the last merged commit
        assert {r["version_id"] for r in rows} <= {log_rows[upto - 1][1]}
        return entry, {(r["path"], r["key"]) for r in rows}

    (e1,), cur = merge(1)
    assert (e1["seq"], e1["base"], e1["n_insert"]) == (1, True, 3)
    assert cur == {("a", "K1"), ("b", "K2"), ("c", "K3")}

    (e2,), cur = merge(2)
    assert (e2["seq"], e2["base"]) == (2, False)
    assert (e2["n_insert"], e2["n_update"], e2["n_delete"]) == (1, 1, 1)
    assert cur == {("a", "K1"), ("b", "K9"), ("e", "K5")}
    written = spark.read.parquet(f"{table}/data").filter(F.col("run") == e2["run"])
    assert sorted(r["path"] for r in written.collect()) == ["b", "c", "e"]  # 'a' is unchanged

    (e3,), cur = merge(3)
    assert (e3["seq"], e3["base"]) == (3, True)  # every second run after a base is a base
    assert (e3["n_insert"], e3["n_update"], e3["n_delete"]) == (0, 0, 2)
    assert cur == {("a", "K1")}

    assert merge(3)[0] == []  # nothing newer: no run


def test_stream_of_a_folder_table_takes_up_new_part_files(spark, small, out):
    rows = small.whereis.repartition(3)
    schema = rows.schema
    rows.write.parquet(f"{out}/root/whereis.parquet")

    def seen() -> int:
        stream = incremental.table_stream(spark, f"{out}/root", "whereis", schema)
        run = (
            stream.writeStream.format("parquet").option("path", f"{out}/copy").option("checkpointLocation", f"{out}/state")
            .trigger(availableNow=True).start()
        )
        run.awaitTermination()
        return spark.read.schema(schema).parquet(f"{out}/copy").count()

    n = rows.count()
    assert seen() == n
    small.whereis.limit(5).write.mode("append").parquet(f"{out}/root/whereis.parquet")
    assert seen() == n + 5


def test_partitioned_tables_get_few_files(spark, out):
    rows = spark.range(4000, numPartitions=32).selectExpr("cast(id % 5 as string) as dataset_id", "id")
    tables.publish_table(rows, out, ["dataset_id"])
    assert len(spark.read.parquet(f"{out}/data").inputFiles()) <= 10


def test_incremental_ingest_redoes_a_run_stopped_before_its_log(spark, small, out, monkeypatch):
    t = small

    def stop(entries, table):
        raise RuntimeError("stopped")  # made up: a lost driver between data and log

    monkeypatch.setattr(tables, "_log_ingested", stop)
    with pytest.raises(RuntimeError):
        tables.ingest_new_snapshots(spark, t.manifest_raw, t.commits, out)
    monkeypatch.undo()
    assert tables.read_ingested(spark, out).count() == 0  # data without a log row is invisible
    tables.ingest_new_snapshots(spark, t.manifest_raw, t.commits, out)
    expected = snapshot.normalize_manifest(
        t.manifest_raw,
        t.commits.select("dataset_id", F.col("committish").alias("version_id")).distinct(),
    )
    assert tables.read_ingested(spark, out).count() == expected.count()


def test_partition_filter_with_two_columns(spark):
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1)], "ds string, day int")
    table = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 2, "z"), ("b", 1, "w")], "ds string, day int, v string")
    kept = table.filter(tables.partition_filter(batch, ["ds", "day"]))
    assert sorted(r["v"] for r in kept.collect()) == ["x", "z"]
    empty = spark.createDataFrame([], "ds string, day int")
    assert table.filter(tables.partition_filter(empty, ["ds", "day"])).count() == 0
