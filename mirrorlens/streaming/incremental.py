"""Structured Streaming variants of the incremental jobs.

Each job reads an input table as a file stream, keeps its state in Spark's
state store under a checkpoint location (so a restart resumes without loss
or repeats) and writes results through ``foreachBatch`` into an upsert log:
every micro-batch's updated rows go to ``<out>/batch_id=<n>/attempt=<id>``;
a replayed batch whose rows are already committed is skipped, and readers
keep the newest row per key.  The upsert log needs no table format beyond
Parquet, never rewrites a file and makes replays idempotent.

Repeated input rows are absorbed by the aggregations themselves (sets keyed by
line number, de-duplication state) rather than by dropping late data, so the
final result equals the batch job over the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mirrorlens.functions.columns import WEB_REMOTE_UUID, is_backup
from mirrorlens.operators.logs import is_noise
from mirrorlens.operators.urls import ASSET_URL, DRAFT_URL, is_draft_url
from mirrorlens.plans.tables import new_run_id


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching
    ``file_glob``) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The table ``<root>/<name>.parquet`` as a stream, be it one file or a folder of part files.

    New part files of a folder are picked up as they arrive. The path is given
    as a pattern that only the table's own name matches, because a stream takes
    a plain path for a folder.
    """
    return file_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema)


def _batch_committed(spark: SparkSession, folder: str) -> bool:
    """Whether some attempt below ``folder`` finished its commit."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def upsert_log_writer(out_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink appending each batch's updated rows by batch id.

    A batch replayed after a restart is skipped when one of its attempts
    already committed; otherwise it is written as a new attempt.  Two
    committed attempts of one batch hold the same rows, so readers may take
    either.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_path}/batch_id={batch_id}"
        if _batch_committed(batch.sparkSession, folder):
            return
        batch.write.mode("errorifexists").parquet(f"{folder}/attempt={new_run_id()}")

    return write


def read_upserts(spark: SparkSession, out_path: str, keys: Sequence[str]) -> DataFrame:
    """Newest row per key of an upsert log (the current result table)."""
    log = spark.read.parquet(out_path)
    values = [c for c in log.columns if c not in (*keys, "batch_id", "attempt")]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def start(
    df: DataFrame,
    checkpoint: str,
    out_path: str,
    mode: str = "update",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query writing to an upsert log under ``out_path``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(upsert_log_writer(out_path))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def backup_alerts(log_stream: DataFrame) -> DataFrame:
    """Per run, the set of (line_no, line) error rows seen so far.

    A set absorbs repeated rows and late rows simply join it, so the state
    converges to the batch result whatever the arrival order.  There is no
    watermark, because a late line must still reach its run; the state holds
    only error rows, one entry per run that had any (runs are hourly).
    """
    return (
        log_stream.filter(F.col("stream") == "err")
        .groupBy("run")
        .agg(F.collect_set(F.struct("line_no", "line")).alias("err"))
    )


def alerts_view(upserts: DataFrame) -> DataFrame:
    """``run, n_lines, text`` from the stored error-row sets."""
    return upserts.select(
        "run",
        F.size("err").cast("bigint").alias("n_lines"),
        F.array_join(F.transform(F.array_sort("err"), lambda x: x["line"]), "\n").alias("text"),
    )


def error_rate_hourly(log_stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Error, noise and total lines per UTC hour of log time.

    Rows are de-duplicated by (run, stream, line_no) within the watermark;
    rows up to ``lateness`` behind the newest seen time still count in their
    own hour.
    """
    rows = (
        log_stream.withWatermark("logged_at", lateness)
        .dropDuplicatesWithinWatermark(["run", "stream", "line_no"])
    )
    # An event-time window on the watermarked column (hours are aligned to
    # the epoch, so they are UTC hours): state of an hour is dropped once the
    # watermark passes it, after its final counts were emitted.
    return rows.groupBy(F.window("logged_at", "1 hour").alias("w")).agg(
        F.count_if(F.col("stream") == "err").alias("n_err"),
        F.count_if(is_noise()).alias("n_noise"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select(F.col("w.start").alias("hour"), "n_err", "n_noise", "n_lines")


def latest_commit(commit_stream: DataFrame) -> DataFrame:
    """Per dataset: newest backup commit by (created, log_pos) and count."""
    # Author times can be far out of order, so there is no watermark: the
    # de-duplication state holds one entry per backup commit.
    c = commit_stream.filter(is_backup("message")).dropDuplicates(["dataset_id", "committish"])
    order = F.struct("created", "log_pos")
    return c.groupBy("dataset_id").agg(
        F.max_by("committish", order).alias("last_commit"),
        F.max_by("created", order).alias("created"),
        F.count(F.lit(1)).alias("n_commits"),
    )


def registry_changes(registry_stream: DataFrame) -> DataFrame:
    """Draft-URL migration plan rows, each emitted once across batches."""
    w = registry_stream.filter(
        (F.col("remote_uuid") == WEB_REMOTE_UUID) & is_draft_url("url")
    )
    return (
        w.select("dataset_id", "key", F.col("url").alias("old_url"))
        .dropDuplicates(["dataset_id", "key", "old_url"])
        .withColumn("new_url", F.regexp_replace("old_url", DRAFT_URL, ASSET_URL))
    )


def start_registry_changes(
    registry_stream: DataFrame, checkpoint: str, out_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append plan rows to a Parquet table (exactly once via the checkpoint)."""
    w = (
        registry_changes(registry_stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
