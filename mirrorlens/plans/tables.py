"""Writers for plan and result tables, and restartable table maintenance.

All writes go through Spark's file commit protocol, so a job either commits
all of its files or none (uncommitted attempts stay in hidden ``_temporary``
folders that readers skip).  Tables that are maintained across runs use a
commit log: data of run ``R`` is written first, then a small log row names
run ``R`` as the owner of its datasets or versions; readers only take data
whose run is logged.  A stop between the two steps leaves an unlogged run
that is ignored and redone, so reruns never duplicate or lose rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mirrorlens.functions.joins import broadcast_if_small
from mirrorlens.operators.history import latest_commits
from mirrorlens.operators.snapshot import normalize_manifest
from mirrorlens.session import checkpoint_root


# Partition column naming the run that wrote a version of a published table.
VERSION_COLUMN = "publish_run"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API so it
    works the same on local disk and on shared cluster storage."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_if_exists(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet.

    Tables partitioned by text columns such as ``dataset_id`` must be read
    with their ``schema``: partition discovery would otherwise turn
    ``000001`` into the number 1.
    """
    if not _fs_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def new_run_id() -> str:
    """Identifier of one run: starts with ``r`` (never numeric-looking) and
    sorts by start time, then a random part keeps concurrent runs apart."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:12]}"


CURRENT_DATA = (
    "dataset_id string, path string, key string, size bigint, version_id string, seq bigint, "
    "action string, run string"
)
INGESTED_DATA = (
    "dataset_id string, version_id string, path string, size bigint, key string, "
    "subject string, annexed boolean, run string"
)


def regrouped(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of a table partition together, large ones split by size.

    Without this every task would write a file of its own into every partition.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), run: str | None = None
) -> str:
    """Write ``df`` as a new committed version of the table at ``path``.

    Data goes to ``<path>/data/publish_run=<run>`` (partitioned by ``partition_by``),
    then one row naming the run is appended to ``<path>/log``.  Nothing
    already in the table is rewritten or deleted; :func:`read_published`
    takes, per partition value, the newest logged run, so a new version of a
    partition replaces the old one for readers, and a run stopped before its
    log row is invisible and simply redone.  Returns the run id.
    """
    spark = df.sparkSession
    run = run or new_run_id()
    w = regrouped(df, partition_by).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/data/{VERSION_COLUMN}={run}")
    spark.createDataFrame(
        [(run, ",".join(partition_by))], f"{VERSION_COLUMN} string, partition_by string"
    ).withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(
        f"{path}/log"
    )
    return run


def read_published(
    spark: SparkSession, path: str, schema: str | StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rows of a table written by :func:`publish_table`.

    ``schema`` names every stored column including the partition columns
    (read with it, so text keys such as ``000001`` stay text).  Without
    partitions the newest logged run is the table; with partitions each
    partition value comes from the newest logged run that wrote it.
    """
    empty = spark.createDataFrame([], schema)
    cols = empty.columns
    stored = StructType(empty.schema.fields + [StructField(VERSION_COLUMN, StringType())])
    log = read_if_exists(
        spark, f"{path}/log", f"{VERSION_COLUMN} string, partition_by string, committed_at timestamp"
    )
    data = read_if_exists(spark, f"{path}/data", stored)
    if log is None or data is None:
        return empty
    if not partition_by:
        # A global aggregate: exactly one row.
        newest = log.agg(F.max_by(VERSION_COLUMN, "committed_at").alias(VERSION_COLUMN))
        return data.join(F.broadcast(newest), VERSION_COLUMN, "left_semi").select(*cols)
    parts = list(partition_by)
    written = data.select(*parts, VERSION_COLUMN).distinct().join(
        broadcast_if_small(log), VERSION_COLUMN
    )
    newest = written.groupBy(*parts).agg(
        F.max_by(VERSION_COLUMN, "committed_at").alias(VERSION_COLUMN)
    )
    # One row per partition value, frozen and broadcast, so that the table's own
    # rows are not shuffled: a large partition would meet in one task.
    checkpoint_root(spark)
    newest = broadcast_if_small(newest.checkpoint(eager=True))
    return data.join(newest, [*parts, VERSION_COLUMN], "left_semi").select(*cols)


def publish_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``path`` and return
    the table as readers now see it (later steps then scan the written rows
    instead of recomputing ``df``)."""
    publish_table(df, path, partition_by)
    return read_published(df.sparkSession, path, df.schema, partition_by)


def partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """A filter selecting the partitions that the rows of ``df`` fall in.

    The distinct partition values of one batch are few (the days a log dump
    spans, the datasets of one run), so they come back as one small array
    and become a literal filter that Spark applies to the folder listing
    before any file is read.
    """
    parts = list(partition_by)
    values = df.agg(F.collect_set(F.struct(*parts)).alias("v")).first()["v"] or []
    if len(parts) == 1:
        return F.col(parts[0]).isin([v[0] for v in values])
    cond = F.lit(False)
    for v in values:
        match = F.lit(True)
        for name, value in zip(parts, v):
            match = match & (F.col(name) == F.lit(value))
        cond = cond | match
    return cond


def append_new_rows(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows of ``df`` whose ``keys`` the table does not hold yet.

    Idempotent: a rerun after a stop adds nothing twice, and existing rows are
    never rewritten.  Copies of a row share their partition values, so only
    the existing partitions that the new rows fall in are read and compared
    (:func:`partition_filter`); an append costs what its batch touches, not
    the whole table.
    """
    existing = read_if_exists(spark, path, df.schema)
    new = df.dropDuplicates(list(keys))
    if existing is not None:
        cols = list(dict.fromkeys([*partition_by, *keys]))
        old = existing.select(*cols)
        if partition_by:
            old = old.filter(partition_filter(new, partition_by))
        new = new.join(old.distinct(), cols, "left_anti")
    w = regrouped(new, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_text(
    df: DataFrame, path: str, text: str, partition_by: Sequence[str] = (), run: str | None = None
) -> str:
    """Write one text column as files, one folder per ``partition_by`` value
    (for example one report per dataset) under ``<path>/publish_run=<run>``.

    Like :func:`publish_table` it never rewrites earlier runs; callers keep
    their own record of which run holds the current text.
    """
    run = run or new_run_id()
    df.select(*partition_by, text).write.mode("errorifexists").partitionBy(
        *partition_by
    ).text(f"{path}/{VERSION_COLUMN}={run}")
    return run


# --------------------------------------------------------------------------
# Current-files table maintained by merging newer snapshots
# --------------------------------------------------------------------------

CURRENT_COLUMNS = ("dataset_id", "path", "key", "size", "version_id")
MERGE_LOG = (
    "dataset_id string, version_id string, run string, seq bigint, base boolean, "
    "merged_at timestamp, n_insert bigint, n_update bigint, n_delete bigint"
)


def _merge_log(spark: SparkSession, table: str) -> DataFrame | None:
    return read_if_exists(spark, f"{table}/merge_log", MERGE_LOG)


def _live_rows(
    spark: SparkSession, table: str, log: DataFrame, only: Column | None = None
) -> DataFrame:
    """Change rows that readers consider: those of logged runs from each
    dataset's newest base on (older runs are superseded by that base)."""
    data = spark.read.schema(CURRENT_DATA).parquet(f"{table}/data")
    if only is not None:
        data = data.filter(only)
        log = log.filter(only)
    base = log.filter("base").groupBy("dataset_id").agg(F.max("seq").alias("base_seq"))
    runs = log.join(base, "dataset_id").filter(F.col("seq") >= F.col("base_seq")).select(
        "dataset_id", "run"
    )
    return data.join(broadcast_if_small(runs), ["dataset_id", "run"], "left_semi")


def read_current_table(
    spark: SparkSession, table: str, datasets: DataFrame | None = None
) -> DataFrame:
    """Rows of the current-files table.

    Each merge run writes only the paths it changed (``action`` insert,
    update or delete) and a full snapshot now and then (a base, whose
    unchanged paths have a null action).  The current row of
    a path is its row with the greatest merge sequence since the dataset's
    newest base; the greatest sequence per path is found with an integer
    hash aggregation and joined back, then deletions are dropped.  With
    ``datasets`` (a small frame of ``dataset_id``) only their partitions are
    read.
    """
    log = _merge_log(spark, table)
    if log is None:
        return spark.createDataFrame(
            [], "dataset_id string, path string, key string, size bigint, version_id string"
        )
    only = partition_filter(datasets, ["dataset_id"]) if datasets is not None else None
    rows = _live_rows(spark, table, log, only)
    newest = rows.groupBy("dataset_id", "path").agg(F.max("seq").alias("seq"))
    # Every current row belongs to the dataset's last merged commit, also the
    # paths that last changed in an earlier merge (one row per dataset).
    head = log.groupBy("dataset_id").agg(F.max_by("version_id", "seq").alias("head"))
    return (
        rows.join(newest, ["dataset_id", "path", "seq"], "left_semi")
        .filter(F.coalesce(F.col("action"), F.lit("keep")) != "delete")
        .join(head, "dataset_id")
        .select("dataset_id", "path", "key", "size", F.col("head").alias("version_id"))
    )


def merge_current_snapshot(
    spark: SparkSession,
    raw: DataFrame,
    commits: DataFrame,
    table: str,
    runs_per_base: int = 24,
) -> DataFrame:
    """Bring the current-files table up to each dataset's newest commit.

    For datasets whose newest commit differs from the last merged one, the
    new snapshot is compared with the table by (dataset_id, path): inserted
    and updated paths are written as rows, vanished paths as deletion
    markers, under a fresh run; unchanged paths are not written.  A
    dataset's first merge, and every ``runs_per_base``-th after its last
    base, writes the whole snapshot instead (a base), which bounds how many
    runs a reader combines.  Data is written first, then one log row per
    merged dataset with its sequence number and insert/update/delete
    counts; a stop in between leaves an unlogged run that readers ignore
    and the next merge redoes.  Returns the log rows of this run.
    """
    checkpoint_root(spark)
    run = new_run_id()
    log = _merge_log(spark, table)
    head = latest_commits(commits).select("dataset_id", "version_id")
    if log is not None:
        last = log.groupBy("dataset_id").agg(
            F.max_by("version_id", "seq").alias("merged_version"),
            F.max("seq").alias("last_seq"),
            F.max(F.when(F.col("base"), F.col("seq"))).alias("last_base"),
        )
        todo = head.join(last, "dataset_id", "left").filter(
            F.col("merged_version").isNull() | (F.col("merged_version") != F.col("version_id"))
        )
    else:
        todo = head.select(
            "dataset_id", "version_id",
            F.lit(None).cast("string").alias("merged_version"),
            F.lit(None).cast("bigint").alias("last_seq"),
            F.lit(None).cast("bigint").alias("last_base"),
        )
    seq = F.coalesce(F.col("last_seq"), F.lit(0)) + 1
    plan = todo.select(
        "dataset_id",
        "version_id",
        seq.alias("seq"),
        (F.col("last_base").isNull() | (seq - F.col("last_base") >= runs_per_base)).alias("base"),
    )
    plan = plan.checkpoint(eager=True)

    new = normalize_manifest(raw, plan.select("dataset_id", "version_id")).select(
        "dataset_id", "path", F.struct("key", "size").alias("n")
    )
    old = read_current_table(spark, table, plan.select("dataset_id"))
    diff = old.select("dataset_id", "path", F.struct("key", "size").alias("o")).join(
        new, ["dataset_id", "path"], "full_outer"
    ).join(plan, "dataset_id")
    action = (
        F.when(F.col("o").isNull(), F.lit("insert"))
        .when(F.col("n").isNull(), F.lit("delete"))
        .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("update"))
    )
    diff = diff.withColumn("action", action)
    keep = F.col("action").isNotNull() | (F.col("base") & F.col("n").isNotNull())
    rows = diff.filter(keep).select(
        "dataset_id",
        "path",
        F.col("n.key").alias("key"),
        F.col("n.size").alias("size"),
        "version_id",
        "seq",
        "action",
        F.lit(run).alias("run"),
    )
    regrouped(rows, ["dataset_id"]).write.mode("append").partitionBy("run", "dataset_id").parquet(f"{table}/data")

    written = spark.read.schema(CURRENT_DATA).parquet(f"{table}/data").filter(F.col("run") == run)
    counts = written.groupBy("dataset_id").agg(
        F.count_if(F.col("action") == "insert").alias("n_insert"),
        F.count_if(F.col("action") == "update").alias("n_update"),
        F.count_if(F.col("action") == "delete").alias("n_delete"),
    )
    entries = plan.join(counts, "dataset_id", "left").select(
        "dataset_id",
        "version_id",
        F.lit(run).alias("run"),
        F.col("seq").cast("bigint").alias("seq"),
        "base",
        F.current_timestamp().alias("merged_at"),
        F.coalesce("n_insert", F.lit(0)).cast("bigint").alias("n_insert"),
        F.coalesce("n_update", F.lit(0)).cast("bigint").alias("n_update"),
        F.coalesce("n_delete", F.lit(0)).cast("bigint").alias("n_delete"),
    )
    entries.write.mode("append").parquet(f"{table}/merge_log")
    return _merge_log(spark, table).filter(F.col("run") == run)


# --------------------------------------------------------------------------
# Incremental manifest ingest
# --------------------------------------------------------------------------


def ingest_new_snapshots(
    spark: SparkSession, raw: DataFrame, commits: DataFrame, table: str
) -> DataFrame:
    """Ingest normalized manifests of every commit not ingested before.

    Data of this run is written first, then one log row per ingested version;
    a stop in between leaves unlogged data that readers ignore and the next
    run redoes.  Returns the log rows written by this run.
    """
    run = new_run_id()
    log = read_if_exists(spark, f"{table}/ingest_log")
    versions = commits.select("dataset_id", F.col("committish").alias("version_id")).distinct()
    if log is not None:
        versions = versions.join(log, ["dataset_id", "version_id"], "left_anti")
    rows = normalize_manifest(raw, versions).withColumn("run", F.lit(run))
    regrouped(rows, ["dataset_id"]).write.mode("append").partitionBy("run", "dataset_id").parquet(f"{table}/data")
    _log_ingested(versions.select("dataset_id", "version_id", F.lit(run).alias("run")), table)
    return spark.read.parquet(f"{table}/ingest_log").filter(F.col("run") == run)


def _log_ingested(entries: DataFrame, table: str) -> None:
    """Commit an ingest run: append its log rows (the last step of a run)."""
    entries.write.mode("append").parquet(f"{table}/ingest_log")


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Normalized manifest rows of all logged (committed) ingest runs."""
    log = read_if_exists(spark, f"{table}/ingest_log")
    if log is None:
        return spark.createDataFrame(
            [],
            "dataset_id string, version_id string, path string, size bigint, "
            "key string, subject string, annexed boolean",
        )
    data = spark.read.schema(INGESTED_DATA).parquet(f"{table}/data")
    return data.join(log, ["dataset_id", "version_id", "run"], "left_semi").select(
        "dataset_id", "version_id", "path", "size", "key", "subject", "annexed"
    )
