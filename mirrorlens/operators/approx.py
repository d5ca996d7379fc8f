"""Approximate statistics: sketches and hash samples instead of full shuffles.

These run where an exact answer would need a large shuffle of distinct values:
HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles (both
merge partial sketches map-side), and a hash-based key sample, weighted by
the size written into each annex key, that selects the same keys in every
table without exchanging them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.columns import (
    IGNORED_TOP_LEVEL,
    col,
    extension_of,
    is_annexed,
    top_component,
)
from mirrorlens.operators.history import latest_commits
from mirrorlens.operators.snapshot import restrict_versions

# Resolution of the hash sample: keys whose hash bucket is below f * this.
SAMPLE_BUCKETS = 1 << 30


def _file_rows(raw: DataFrame) -> DataFrame:
    """Normalized file rows without the de-duplicating shuffle.

    Repeated raw rows do not change a distinct count, so distinct-count
    sketches can read the filtered scan directly.
    """
    annexed = is_annexed("backend")
    return raw.filter(
        (F.col("type") == "file") & ~top_component("path").isin(*IGNORED_TOP_LEVEL)
    ).select(
        "dataset_id",
        F.when(annexed, F.col("key")).otherwise(F.col("gitshasum")).alias("key"),
    )


def approx_distinct_keys(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct content keys per dataset over all snapshots."""
    return _file_rows(raw).groupBy("dataset_id").agg(
        F.approx_count_distinct("key", rsd).alias("n_keys_approx")
    )


def approx_file_size_quantiles(
    raw: DataFrame, commits: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate p50, p90 and p99 file size per current snapshot.

    ``accuracy`` bounds the rank error to ``1 / accuracy`` of the rows.
    Repeated raw rows are removed on (dataset, 64-bit hash of version and
    path, size) only, so the de-duplicating shuffle carries a few numbers
    per file rather than whole manifest rows.
    """
    annexed = is_annexed("backend")
    current = restrict_versions(raw, latest_commits(commits)).filter(
        (F.col("type") == "file") & ~top_component("path").isin(*IGNORED_TOP_LEVEL)
    )
    files = current.select(
        "dataset_id",
        F.xxhash64("version_id", "path").alias("row_hash"),
        F.when(annexed, F.col("bytesize")).otherwise(F.col("blob_size")).alias("size"),
    ).filter(F.col("size").isNotNull()).distinct()
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return files.groupBy("dataset_id").agg(q.alias("q")).select(
        "dataset_id",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_extensions(raw: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent file suffixes over all snapshots of the archive.

    Normalized rows are distinct (dataset_id, version_id, path) file rows, so
    repeated raw rows must not count twice.  Instead of de-duplicating whole
    manifest rows, each row is reduced to its suffix and a 64-bit hash of
    (dataset_id, version_id, path) before the shuffle: the de-duplication
    moves about a dozen bytes per row, spread evenly by the hash, and counts
    are exact up to hash collisions (a few in ten billion rows).  The top
    ``n`` comes from a top-k merge.
    """
    rows = raw.filter(
        (F.col("type") == "file") & ~top_component("path").isin(*IGNORED_TOP_LEVEL)
    ).select(
        extension_of("path").alias("ext"),
        F.xxhash64("dataset_id", "version_id", "path").alias("row_hash"),
    )
    counts = rows.distinct().groupBy("ext").agg(F.count(F.lit(1)).alias("n_rows_approx"))
    return counts.orderBy(F.desc("n_rows_approx"), F.asc("ext")).limit(n)


def _key_uniform() -> Column:
    """A uniform number in [0, 1) fixed by the (dataset_id, key) pair."""
    bucket = F.pmod(F.xxhash64(F.col("dataset_id"), F.col("key")), F.lit(SAMPLE_BUCKETS))
    return bucket.cast("double") / float(SAMPLE_BUCKETS)


def key_declared_size(key: str | Column = "key") -> Column:
    """Content size written into an annex key (``...-s<bytes>--...``), or null."""
    digits = F.nullif(F.regexp_extract(col(key), r"-s([0-9]+)--", 1), F.lit(""))
    return digits.cast("double")


def inclusion_probability(fraction: float, tau: float | None) -> Column:
    """Probability of sampling a key: at least ``fraction``, growing with the
    size declared in the key (``size / tau``) up to 1, so every key of
    ``tau`` bytes or more is always included."""
    base = F.lit(float(min(1.0, fraction)))
    if not tau:
        return base
    by_size = F.least(F.lit(1.0), F.coalesce(key_declared_size("key"), F.lit(0.0)) / F.lit(tau))
    return F.greatest(base, by_size)


def approx_archive_bytes_by_remote(
    whereis: DataFrame, raw: DataFrame, fraction: float = 0.01
) -> DataFrame:
    """Bytes per remote estimated from a size-aware sample of registry keys.

    Key sizes span bytes to tens of gigabytes, so a uniform sample of keys
    mostly misses the few keys that hold most bytes.  Each (dataset_id, key)
    is therefore kept when a hash of the pair falls below its inclusion
    probability: at least ``fraction``, and ``size / tau`` for large keys,
    where the size is the one written into the annex key and ``tau`` is the
    mean annexed row size divided by ``fraction`` (keys of ``tau`` bytes or
    more are always kept).  The probability depends on the key alone, so the
    registry and the manifest are filtered independently, before any
    shuffle, and keep the same keys.  Each kept key counts its manifest size
    divided by its probability (an unbiased estimate); ``fraction = 1``
    gives the exact sum.
    """
    annexed = raw.filter(is_annexed("backend") & F.col("key").isNotNull())
    total, rows = annexed.agg(
        F.sum("bytesize").cast("double"), F.count("bytesize")
    ).first()
    tau = (total / rows) / fraction if rows and total else None
    p = inclusion_probability(fraction, tau)
    kept = _key_uniform() < p
    held = whereis.filter(kept).select("dataset_id", "key", "remote_name").distinct()
    sizes = (
        annexed.filter(kept)
        .groupBy("dataset_id", "key")
        .agg(F.max("bytesize").alias("size"))
    )
    estimate = (
        held.join(sizes, ["dataset_id", "key"], "left")
        .groupBy("remote_name")
        .agg(F.sum(F.coalesce(F.col("size") / p, F.lit(0.0))).alias("est_bytes"))
    )
    # A remote without a sampled key still has a row.
    every = whereis.select("remote_name").distinct().withColumn("est_bytes", F.lit(0.0))
    return every.unionByName(estimate).groupBy("remote_name").agg(F.sum("est_bytes").alias("est_bytes"))


def exact_archive_bytes_by_remote(whereis: DataFrame, raw: DataFrame) -> DataFrame:
    """Exact bytes per remote (the sample fraction 1)."""
    return approx_archive_bytes_by_remote(whereis, raw, fraction=1.0)
