"""Snapshot (file manifest) operators.

The manifest is the largest table.  Every operator here

* filters and projects the raw rows first, so Parquet prunes columns and the
  snapshot restriction (a join with a per-dataset version list, bounded by the
  number of commits) is applied before any shuffle;
* removes repeated raw rows with one shuffle on (dataset, version, path);
* aggregates by content key before aggregating by dataset, so a dataset that
  holds a large share of all rows is spread over many tasks by key and only
  its small per-key partial results meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorlens.functions.columns import (
    IGNORED_TOP_LEVEL,
    extension_of,
    iec_size,
    is_annexed,
    subject_of,
    top_component,
    utc_date,
)
from mirrorlens.functions.joins import broadcast_if_small
from mirrorlens.functions.sql import (
    BACKUP,
    CURRENT,
    NORMALIZED,
    PAIR_DELTAS,
    RANGE_PAIRS,
    with_ctes,
)
from mirrorlens.functions.sql import PAIR_KEYS as PAIR_KEY_COUNTS
from mirrorlens.operators.history import (
    commit_endpoints,
    distinct_commits,
    latest_commits,
    latest_tags,
)

NORMALIZED_COLUMNS = ("dataset_id", "version_id", "path", "size", "key", "subject", "annexed")


def restrict_versions(raw: DataFrame, versions: DataFrame | None) -> DataFrame:
    """Keep manifest rows of the (dataset_id, version_id) pairs listed."""
    if versions is None:
        return raw
    v = versions.select("dataset_id", "version_id").distinct()
    return raw.join(broadcast_if_small(v), ["dataset_id", "version_id"], "left_semi")


def normalize_manifest(raw: DataFrame, versions: DataFrame | None = None, by_path: bool = False) -> DataFrame:
    """Raw manifest rows -> files with size, key, subject and annexed flag.

    Keeps ``type = 'file'`` rows whose first path component is not one of the
    ignored metadata names.  Annexed files (non-empty backend) use the annex
    key and size, plain files the git blob hash and blob size.  One row per
    (dataset_id, version_id, path); ``versions`` optionally restricts the
    snapshots before the de-duplicating shuffle.  Repeated raw rows are
    whole-row copies, so a plain ``distinct`` (a hash aggregate without
    buffers) removes them.

    With ``by_path`` the same shuffle brings all snapshots of a path together,
    sorted by version, so that later steps can compare them where they are.
    """
    annexed = is_annexed("backend")
    rows = restrict_versions(raw, versions).filter(
        (F.col("type") == "file") & ~top_component("path").isin(*IGNORED_TOP_LEVEL)
    )
    files = rows.select(
        "dataset_id",
        "version_id",
        "path",
        F.when(annexed, F.col("bytesize")).otherwise(F.col("blob_size")).alias("size"),
        F.when(annexed, F.col("key")).otherwise(F.col("gitshasum")).alias("key"),
        subject_of("path").alias("subject"),
        annexed.alias("annexed"),
    )
    if not by_path:
        return files.distinct()
    copies = Window.partitionBy("dataset_id", "path", "version_id", "key", "size", "annexed")
    copy = F.row_number().over(copies.orderBy("path"))
    return files.repartition("dataset_id", "path").withColumn("copy", copy).where("copy = 1").drop("copy")


def current_files(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Normalized files of each dataset's current (latest) commit."""
    return normalize_manifest(raw, latest_commits(commits))


def current_raw_paths(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct raw manifest rows of each dataset's current commit."""
    return restrict_versions(raw, latest_commits(commits)).distinct()


# --------------------------------------------------------------------------
# Pairwise snapshot deltas
# --------------------------------------------------------------------------

PAIR_KEYS = ("dataset_id", "pair_id")


def _pair_ends(pairs: DataFrame) -> DataFrame:
    """(dataset_id, pair_id, version_id, side) with side 1 = from, 2 = to."""
    return pairs.select(
        "dataset_id",
        "pair_id",
        F.explode(
            F.array(
                F.struct(F.col("from_version").alias("version_id"), F.lit(1).alias("side")),
                F.struct(F.col("to_version").alias("version_id"), F.lit(2).alias("side")),
            )
        ).alias("e"),
    ).select("dataset_id", "pair_id", "e.version_id", "e.side")


def paired_files(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Normalized files of both snapshots of every pair, tagged with a side.

    ``pairs`` has ``dataset_id, pair_id, from_version, to_version``.  Both
    snapshots of a path come together, so that an unchanged file is counted as
    one row before the counts per key are shuffled.
    """
    ends = _pair_ends(pairs)
    files = normalize_manifest(raw, ends, by_path=True)
    return files.join(broadcast_if_small(ends), ["dataset_id", "version_id"])


def pair_key_counts(files: DataFrame) -> DataFrame:
    """Per pair and content key: copies in each side and the key's size.

    The size is the key's size in the second snapshot if present there, else
    in the first (a key whose size changed weighs its newer size).  Rows
    without a key carry no content key and are left out, so per dataset the
    added minus removed keys of consecutive pairs add up to the change in
    distinct keys.
    """
    side1 = F.col("side") == 1
    side2 = F.col("side") == 2
    return files.filter(F.col("key").isNotNull()).groupBy(*PAIR_KEYS, "key").agg(
        F.count_if(side1).alias("n1"),
        F.count_if(side2).alias("n2"),
        F.coalesce(
            F.max(F.when(side2, F.col("size"))), F.max(F.when(side1, F.col("size")))
        ).alias("size"),
    )


def pair_asset_delta(key_counts: DataFrame) -> DataFrame:
    """Unique-key and duplicate deltas per pair from per-key counts."""
    added = (F.col("n1") == 0) & (F.col("n2") > 0)
    removed = (F.col("n2") == 0) & (F.col("n1") > 0)
    size = F.coalesce(F.col("size"), F.lit(0))
    extra1 = F.greatest(F.col("n1") - 1, F.lit(0))
    extra2 = F.greatest(F.col("n2") - 1, F.lit(0))
    return key_counts.groupBy(*PAIR_KEYS).agg(
        F.count_if(added).alias("added_qty"),
        F.sum(F.when(added, size).otherwise(0)).alias("added_bytes"),
        F.count_if(removed).alias("removed_qty"),
        F.sum(F.when(removed, size).otherwise(0)).alias("removed_bytes"),
        (F.sum(extra2) - F.sum(extra1)).alias("dup_delta"),
        (F.sum(extra2 * size) - F.sum(extra1 * size)).alias("dup_delta_size"),
        F.sum(extra2).alias("dup_remaining"),
    )


def pair_subject_delta(files: DataFrame) -> DataFrame:
    """Subjects added and removed per pair (aggregated by subject first)."""
    per_subject = (
        files.filter(F.col("subject").isNotNull())
        .groupBy(*PAIR_KEYS, "subject")
        .agg(
            F.bool_or(F.col("side") == 1).alias("in1"),
            F.bool_or(F.col("side") == 2).alias("in2"),
        )
    )
    return per_subject.groupBy(*PAIR_KEYS).agg(
        F.count_if(F.col("in2") & ~F.col("in1")).alias("subjects_added"),
        F.count_if(F.col("in1") & ~F.col("in2")).alias("subjects_removed"),
    )


DELTA_COLUMNS = (
    "added_qty",
    "added_bytes",
    "removed_qty",
    "removed_bytes",
    "dup_delta",
    "dup_delta_size",
    "dup_remaining",
)


def pair_deltas(raw: DataFrame, pairs: DataFrame, subjects: bool = True) -> DataFrame:
    """All asset deltas for every pair; empty snapshots give zeros.

    Output: the ``pairs`` columns plus the delta columns (and subject counts
    when ``subjects``).  Both aggregations read the same de-duplicated
    exchange, which Spark reuses.
    """
    files = paired_files(raw, pairs)
    assets = pair_asset_delta(pair_key_counts(files))
    out = pairs.join(assets, list(PAIR_KEYS), "left")
    fill = {c: 0 for c in DELTA_COLUMNS}
    if subjects:
        out = out.join(pair_subject_delta(files), list(PAIR_KEYS), "left")
        fill.update({"subjects_added": 0, "subjects_removed": 0})
    return out.fillna(fill)


def range_pairs(commits: DataFrame, from_ts=None, to_ts=None) -> DataFrame:
    """First-to-last backup commit pair per dataset with at least 2 commits."""
    e = commit_endpoints(commits, from_ts, to_ts).filter(F.col("first").isNotNull())
    return e.select(
        "dataset_id",
        F.lit("range").alias("pair_id"),
        F.col("first.committish").alias("from_version"),
        F.col("last.committish").alias("to_version"),
    )


def since_latest_pairs(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Latest tag (over all time) to last backup commit, per dataset."""
    e = commit_endpoints(commits).filter(F.col("first").isNotNull())
    t = latest_tags(tags)
    return e.join(t, "dataset_id").select(
        "dataset_id",
        F.lit("since_latest").alias("pair_id"),
        F.col("committish").alias("from_version"),
        F.col("last.committish").alias("to_version"),
        F.col("tag"),
    )


def snapshot_delta(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Keys added/removed by count and bytes, first to last backup commit."""
    d = pair_deltas(raw, range_pairs(commits), subjects=False)
    return d.select(
        "dataset_id", "from_version", "to_version",
        "added_qty", "added_bytes", "removed_qty", "removed_bytes",
    )


def duplicate_delta(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Change in excess copies between first and last backup commit."""
    d = pair_deltas(raw, range_pairs(commits), subjects=False)
    return d.select("dataset_id", "dup_delta", "dup_delta_size", "dup_remaining")


def subject_delta(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Subjects appearing and disappearing between first and last backup."""
    pairs = range_pairs(commits)
    files = paired_files(raw, pairs)
    s = pairs.join(pair_subject_delta(files), list(PAIR_KEYS), "left")
    return s.select(
        "dataset_id",
        F.coalesce("subjects_added", F.lit(0)).cast("bigint").alias("subjects_added"),
        F.coalesce("subjects_removed", F.lit(0)).cast("bigint").alias("subjects_removed"),
    )


def since_latest_delta(raw: DataFrame, commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Asset and duplicate deltas from the latest tag to the last backup."""
    d = pair_deltas(raw, since_latest_pairs(commits, tags), subjects=False)
    return d.select(
        "dataset_id", "tag", "from_version", "to_version",
        "added_qty", "added_bytes", "removed_qty", "removed_bytes",
        "dup_delta", "dup_delta_size",
    )


def consecutive_pairs(commits: DataFrame) -> DataFrame:
    """Every commit with its predecessor in (created, log_pos) order."""
    c = distinct_commits(commits).select("dataset_id", "committish", "created", "log_pos")
    w = Window.partitionBy("dataset_id").orderBy("created", "log_pos")
    return (
        c.withColumn("from_version", F.lag("committish").over(w))
        .filter(F.col("from_version").isNotNull())
        .select(
            "dataset_id",
            F.col("committish").alias("pair_id"),
            "from_version",
            F.col("committish").alias("to_version"),
            F.col("created").alias("to_created"),
        )
    )


def consecutive_snapshot_deltas(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Keys added and removed between every pair of consecutive commits."""
    d = pair_deltas(raw, consecutive_pairs(commits), subjects=False)
    return d.select(
        "dataset_id", "from_version", "to_version",
        "added_qty", "added_bytes", "removed_qty", "removed_bytes",
    )


def daily_archive_changes(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Consecutive deltas summed per UTC day of the later commit."""
    d = pair_deltas(raw, consecutive_pairs(commits), subjects=False)
    return d.groupBy(utc_date("to_created").alias("day")).agg(
        F.count(F.lit(1)).alias("n_deltas"),
        F.sum("added_qty").alias("added_qty"),
        F.sum("added_bytes").alias("added_bytes"),
        F.sum("removed_qty").alias("removed_qty"),
        F.sum("removed_bytes").alias("removed_bytes"),
    )


# --------------------------------------------------------------------------
# Per-snapshot summaries
# --------------------------------------------------------------------------


def dataset_growth_timeline(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Files, distinct keys and bytes of every snapshot, one row per commit."""
    files = normalize_manifest(raw)
    per_key = files.groupBy("dataset_id", "version_id", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("size", F.lit(0))).alias("bytes"),
    )
    per_version = per_key.groupBy("dataset_id", "version_id").agg(
        F.sum("n").alias("n_files"),
        F.count("key").alias("n_keys"),
        F.sum("bytes").alias("total_bytes"),
    )
    c = distinct_commits(commits).select(
        "dataset_id", F.col("committish").alias("version_id"), "created"
    )
    return c.join(per_version, ["dataset_id", "version_id"], "left").select(
        "dataset_id",
        F.col("version_id").alias("committish"),
        "created",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def commit_sequence(commits: DataFrame) -> DataFrame:
    """``dataset_id, version_id, seq, n_commits``: each commit's 1-based
    position in its dataset's history by (created, log_pos).

    A window per dataset over the commits table only (one row per commit),
    so later aggregations over manifest rows can order versions by an
    integer and stay hash aggregations.
    """
    order = Window.partitionBy("dataset_id").orderBy("created", "log_pos", "committish")
    c = distinct_commits(commits).select(
        "dataset_id",
        F.col("committish").alias("version_id"),
        F.row_number().over(order).alias("seq"),
        F.count(F.lit(1)).over(Window.partitionBy("dataset_id")).alias("n_commits"),
    )
    return c


def key_lifetime(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """First and last commit whose snapshot references each content key.

    ``dataset_id, key, first_version, last_version, n_versions,
    in_current``: over every snapshot of every dataset, in commit order by
    (created, log_pos).  Keys that left the current snapshot long ago (and
    may still be held by remotes) have ``in_current`` false.  Files are
    reduced to one row per (dataset, version, key) and then per (dataset,
    key), both with map-side partial aggregation of integer positions, so a
    key shared by very many files or versions is combined before any shuffle.
    """
    seq = commit_sequence(commits)
    # Which versions hold which key: de-duplicating (dataset, version, key)
    # absorbs repeated rows and paths sharing a key, so the whole-row
    # de-duplication of the normalized manifest is not needed here.
    annexed = is_annexed("backend")
    held = (
        raw.filter((F.col("type") == "file") & ~top_component("path").isin(*IGNORED_TOP_LEVEL))
        .select(
            "dataset_id",
            "version_id",
            F.when(annexed, F.col("key")).otherwise(F.col("gitshasum")).alias("key"),
        )
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    per_version = held.join(seq, ["dataset_id", "version_id"]).select(
        "dataset_id", "key", "seq", "n_commits"
    )
    per_key = per_version.groupBy("dataset_id", "key").agg(
        F.min("seq").alias("lo"),
        F.max("seq").alias("hi"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max("n_commits").alias("n_commits"),
    )
    first = seq.select("dataset_id", F.col("seq").alias("lo"), F.col("version_id").alias("first_version"))
    last = seq.select("dataset_id", F.col("seq").alias("hi"), F.col("version_id").alias("last_version"))
    return (
        per_key.join(first, ["dataset_id", "lo"])
        .join(last, ["dataset_id", "hi"])
        .select(
            "dataset_id",
            "key",
            "first_version",
            "last_version",
            F.col("n_versions").cast("bigint").alias("n_versions"),
            (F.col("hi") == F.col("n_commits")).alias("in_current"),
        )
    )


def current_dataset_bytes(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """``dataset_id, total_bytes`` of every dataset's current snapshot."""
    sums = current_files(raw, commits).groupBy("dataset_id").agg(
        F.sum(F.coalesce("size", F.lit(0))).alias("total_bytes")
    )
    ids = latest_commits(commits).select("dataset_id")
    return ids.join(sums, "dataset_id", "left").select(
        "dataset_id", F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes")
    )


def _rank_top(top: DataFrame, sort_key: Column, fields: list[str]) -> DataFrame:
    """Number the (at most k) rows left by a top-k limit: they are sorted in
    one array by ``sort_key`` (ascending) and exploded with their position."""
    arr = top.agg(
        F.array_sort(F.collect_list(F.struct(sort_key.alias("o"), *[F.col(f) for f in fields]))).alias("a")
    )
    out = arr.select(F.posexplode("a").alias("pos", "r"))
    return out.select(
        (F.col("pos") + 1).cast("int").alias("rank"), *[F.col(f"r.{f}").alias(f) for f in fields]
    )


def largest_datasets_topk(raw: DataFrame, commits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` datasets with the most current bytes (ties by id)."""
    top = (
        current_dataset_bytes(raw, commits)
        .orderBy(F.desc("total_bytes"), F.asc("dataset_id"))
        .limit(k)
    )
    return _rank_top(
        top, F.struct((-F.col("total_bytes")).alias("b"), F.col("dataset_id").alias("d")),
        ["dataset_id", "total_bytes"],
    )


def largest_files_topk(raw: DataFrame, commits: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest current files of the archive (ties by dataset, path).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no task ever sees more than ``k`` rows per input partition.
    """
    order = [F.desc("size"), F.asc("dataset_id"), F.asc("path")]
    top = (
        current_files(raw, commits)
        .filter(F.col("size").isNotNull())
        .select("dataset_id", "path", "size")
        .orderBy(*order)
        .limit(k)
    )
    key = F.struct(
        (-F.col("size")).alias("s"), F.col("dataset_id").alias("d"), F.col("path").alias("p")
    )
    return _rank_top(top, key, ["dataset_id", "path", "size"])


def subject_counts_per_version(raw: DataFrame) -> DataFrame:
    """Files and bytes per subject in every snapshot."""
    return (
        normalize_manifest(raw)
        .filter(F.col("subject").isNotNull())
        .groupBy("dataset_id", "version_id", "subject")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum(F.coalesce("size", F.lit(0))).alias("total_bytes"),
        )
    )


def file_extension_breakdown(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Files and bytes per file-type suffix in each current snapshot."""
    return (
        current_files(raw, commits)
        .groupBy("dataset_id", extension_of("path").alias("ext"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum(F.coalesce("size", F.lit(0))).alias("total_bytes"),
        )
    )


def key_size_conflicts(raw: DataFrame) -> DataFrame:
    """Content keys recorded with more than one size in a dataset."""
    files = normalize_manifest(raw).filter(
        F.col("key").isNotNull() & F.col("size").isNotNull()
    )
    per_size = files.select("dataset_id", "key", "size").distinct()
    return (
        per_size.groupBy("dataset_id", "key")
        .agg(
            F.count(F.lit(1)).alias("n_sizes"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
        )
        .filter(F.col("n_sizes") >= 2)
    )


def cross_dataset_shared_keys(raw: DataFrame) -> DataFrame:
    """Annexed content keys used by at least two datasets."""
    rows = raw.filter(
        (F.col("type") == "file") & is_annexed("backend") & F.col("key").isNotNull()
    )
    per_ds = rows.groupBy("key", "dataset_id").agg(F.max("bytesize").alias("size"))
    return (
        per_ds.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_datasets"), F.max("size").alias("size"))
        .filter(F.col("n_datasets") >= 2)
    )


def annexed_size_report(
    raw: DataFrame, commits: DataFrame, distinct_keys: bool = False
) -> DataFrame:
    """Annexed bytes of each current snapshot plus a grand total row.

    By default every annexed path counts; with ``distinct_keys`` a content
    key used by several paths of a snapshot counts once (its largest size),
    which is the storage the snapshot actually needs.
    """
    cur = current_raw_paths(raw, commits).filter(is_annexed("backend"))
    if distinct_keys:
        cur = cur.groupBy("dataset_id", "key").agg(F.max("bytesize").alias("bytesize"))
    sums = cur.groupBy("dataset_id").agg(
        F.sum(F.coalesce("bytesize", F.lit(0))).alias("bytes")
    )
    per_ds = latest_commits(commits).select("dataset_id").join(sums, "dataset_id", "left")
    per_ds = per_ds.select(
        "dataset_id", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")
    )
    rolled = per_ds.rollup("dataset_id").agg(
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.grouping("dataset_id").alias("g"),
    )
    is_total = F.col("g") == 1
    return rolled.select(
        F.when(is_total, F.lit("TOTAL")).otherwise(F.col("dataset_id")).alias("dataset_id"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        iec_size(F.coalesce("bytes", F.lit(0))).alias("human"),
        is_total.alias("is_total"),
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

KEY_LIFETIME_SQL = with_ctes(NORMALIZED) + """,
c AS (
  SELECT dataset_id, committish,
    row_number() OVER (PARTITION BY dataset_id ORDER BY created, log_pos, committish) AS seq,
    count(*) OVER (PARTITION BY dataset_id) AS n
  FROM (SELECT DISTINCT dataset_id, committish, created, log_pos FROM commits)
),
k AS (
  SELECT DISTINCT nm.dataset_id, nm.key, c.seq, c.n FROM nm
  JOIN c ON nm.dataset_id = c.dataset_id AND nm.version_id = c.committish
  WHERE nm.key IS NOT NULL
),
g AS (
  SELECT dataset_id, key, min(seq) AS lo, max(seq) AS hi, count(*) AS nv, max(n) AS n
  FROM k GROUP BY dataset_id, key
)
SELECT g.dataset_id, g.key, a.committish AS first_version, b.committish AS last_version,
  g.nv AS n_versions, g.hi = g.n AS in_current
FROM g JOIN c a ON a.dataset_id = g.dataset_id AND a.seq = g.lo
JOIN c b ON b.dataset_id = g.dataset_id AND b.seq = g.hi"""

NORMALIZE_MANIFEST_SQL = with_ctes(NORMALIZED) + "SELECT * FROM nm"

SNAPSHOT_DELTA_SQL = with_ctes(NORMALIZED, BACKUP, RANGE_PAIRS, PAIR_KEY_COUNTS, PAIR_DELTAS) + """
SELECT dataset_id, from_version, to_version, added_qty, added_bytes, removed_qty, removed_bytes
FROM pd"""

DUPLICATE_DELTA_SQL = with_ctes(NORMALIZED, BACKUP, RANGE_PAIRS, PAIR_KEY_COUNTS, PAIR_DELTAS) + """
SELECT dataset_id, dup_delta, dup_delta_size, dup_remaining FROM pd"""

SUBJECT_DELTA_SQL = with_ctes(NORMALIZED, BACKUP, RANGE_PAIRS) + """
, s AS (
  SELECT p.dataset_id, m.subject,
    bool_or(m.version_id = p.from_version) AS in1,
    bool_or(m.version_id = p.to_version) AS in2
  FROM pairs p JOIN nm m
    ON m.dataset_id = p.dataset_id AND m.version_id IN (p.from_version, p.to_version)
  WHERE m.subject IS NOT NULL
  GROUP BY ALL
)
SELECT p.dataset_id,
  CAST(count(*) FILTER (WHERE in2 AND NOT in1) AS BIGINT) AS subjects_added,
  CAST(count(*) FILTER (WHERE in1 AND NOT in2) AS BIGINT) AS subjects_removed
FROM pairs p LEFT JOIN s ON s.dataset_id = p.dataset_id
GROUP BY p.dataset_id"""

SINCE_LATEST_DELTA_SQL = with_ctes(
    NORMALIZED,
    BACKUP,
    RANGE_PAIRS.replace("pairs AS", "rpairs AS"),
    """
latest AS (
  SELECT dataset_id, tag, committish FROM (
    SELECT dataset_id, tag, committish,
      row_number() OVER (PARTITION BY dataset_id ORDER BY created DESC, tag DESC) AS r
    FROM (SELECT DISTINCT dataset_id, tag, committish, created FROM tags)
  ) WHERE r = 1
)""",
    """
pairs AS (
  SELECT r.dataset_id, l.tag, l.committish AS from_version, r.to_version
  FROM rpairs r JOIN latest l ON l.dataset_id = r.dataset_id
)""",
    PAIR_KEY_COUNTS,
    PAIR_DELTAS,
) + """
SELECT p.dataset_id, p.tag, p.from_version, p.to_version, d.added_qty, d.added_bytes,
  d.removed_qty, d.removed_bytes, d.dup_delta, d.dup_delta_size
FROM pairs p JOIN pd d ON d.dataset_id = p.dataset_id"""

CONSECUTIVE_SNAPSHOT_DELTAS_SQL = with_ctes(
    NORMALIZED,
    """
pairs AS (
  SELECT dataset_id, from_version, to_version FROM (
    SELECT dataset_id, committish AS to_version,
      lag(committish) OVER (PARTITION BY dataset_id ORDER BY created, log_pos) AS from_version
    FROM (SELECT DISTINCT dataset_id, committish, created, log_pos FROM commits)
  ) WHERE from_version IS NOT NULL
)""",
    PAIR_KEY_COUNTS,
    PAIR_DELTAS,
) + """
SELECT dataset_id, from_version, to_version, added_qty, added_bytes, removed_qty, removed_bytes
FROM pd"""

DATASET_GROWTH_TIMELINE_SQL = with_ctes(NORMALIZED) + """
, v AS (
  SELECT dataset_id, version_id, count(*) AS n_files, count(DISTINCT key) AS n_keys,
    sum(coalesce(size, 0)) AS total_bytes
  FROM nm GROUP BY ALL
)
SELECT c.dataset_id, c.committish, c.created,
  CAST(coalesce(v.n_files, 0) AS BIGINT) AS n_files,
  CAST(coalesce(v.n_keys, 0) AS BIGINT) AS n_keys,
  CAST(coalesce(v.total_bytes, 0) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT dataset_id, committish, created FROM commits) c
LEFT JOIN v ON v.dataset_id = c.dataset_id AND v.version_id = c.committish"""

LARGEST_DATASETS_TOPK_SQL = with_ctes(NORMALIZED, CURRENT) + """
, t AS (
  SELECT c.dataset_id, CAST(coalesce(sum(coalesce(m.size, 0)), 0) AS BIGINT) AS total_bytes
  FROM cur c LEFT JOIN nm m ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  GROUP BY c.dataset_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, dataset_id) AS INTEGER) AS rank,
    dataset_id, total_bytes FROM t
) WHERE rank <= 20"""

LARGEST_FILES_TOPK_SQL = with_ctes(NORMALIZED, CURRENT) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY m.size DESC, m.dataset_id, m.path) AS INTEGER) AS rank,
    m.dataset_id, m.path, m.size
  FROM nm m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  WHERE m.size IS NOT NULL
) WHERE rank <= 100"""

SUBJECT_COUNTS_PER_VERSION_SQL = with_ctes(NORMALIZED) + """
SELECT dataset_id, version_id, subject, count(*) AS n_files,
  CAST(sum(coalesce(size, 0)) AS BIGINT) AS total_bytes
FROM nm WHERE subject IS NOT NULL GROUP BY ALL"""

FILE_EXTENSION_BREAKDOWN_SQL = with_ctes(NORMALIZED, CURRENT) + """
SELECT m.dataset_id,
  lower(coalesce(regexp_extract(regexp_extract(m.path, '[^/]*$', 0), '^[^.]*\\.(.*)$', 1), '')) AS ext,
  count(*) AS n_files, CAST(sum(coalesce(m.size, 0)) AS BIGINT) AS total_bytes
FROM nm m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
GROUP BY ALL"""

KEY_SIZE_CONFLICTS_SQL = with_ctes(NORMALIZED) + """
SELECT dataset_id, key, count(DISTINCT size) AS n_sizes, min(size) AS min_size,
  max(size) AS max_size
FROM nm WHERE key IS NOT NULL AND size IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT size) >= 2"""

CROSS_DATASET_SHARED_KEYS_SQL = """
SELECT key, count(DISTINCT dataset_id) AS n_datasets, max(bytesize) AS size
FROM manifest_raw
WHERE type = 'file' AND coalesce(backend, '') <> '' AND key IS NOT NULL
GROUP BY key HAVING count(DISTINCT dataset_id) >= 2"""

DAILY_ARCHIVE_CHANGES_SQL = with_ctes(
    NORMALIZED,
    """
pairs AS (
  SELECT dataset_id, from_version, to_version, created FROM (
    SELECT dataset_id, committish AS to_version, created,
      lag(committish) OVER (PARTITION BY dataset_id ORDER BY created, log_pos) AS from_version
    FROM (SELECT DISTINCT dataset_id, committish, created, log_pos FROM commits)
  ) WHERE from_version IS NOT NULL
)""",
    PAIR_KEY_COUNTS,
    PAIR_DELTAS,
) + """
SELECT CAST(timezone('UTC', p.created) AS DATE) AS day, count(*) AS n_deltas,
  CAST(sum(d.added_qty) AS BIGINT) AS added_qty, CAST(sum(d.added_bytes) AS BIGINT) AS added_bytes,
  CAST(sum(d.removed_qty) AS BIGINT) AS removed_qty,
  CAST(sum(d.removed_bytes) AS BIGINT) AS removed_bytes
FROM pairs p JOIN pd d ON d.dataset_id = p.dataset_id AND d.to_version = p.to_version
GROUP BY ALL"""


def _iec_sql(n: str) -> str:
    """IEC human size of integer expression ``n`` in DuckDB SQL (rounding up)."""
    parts = []
    for power, suffix in enumerate("KMGTP", start=1):
        v = f"({n} / {float(1024 ** power)})"
        rounded = f"(CASE WHEN ceil({v} * 10) / 10 < 10 THEN ceil({v} * 10) / 10 ELSE ceil({v}) END)"
        text = (
            f"CASE WHEN {rounded} < 10 THEN printf('%.1f', {rounded}) || '{suffix}' "
            f"ELSE CAST(CAST({rounded} AS BIGINT) AS VARCHAR) || '{suffix}' END"
        )
        cond = f"{v} < 1024" if suffix != "P" else "true"
        parts.append(f"WHEN {cond} THEN {text}")
    return f"CASE WHEN {n} < 1024 THEN CAST({n} AS VARCHAR) " + " ".join(parts) + " END"


ANNEXED_SIZE_REPORT_SQL = with_ctes(CURRENT) + """
, per AS (
  SELECT c.dataset_id, CAST(coalesce(sum(coalesce(m.bytesize, 0)), 0) AS BIGINT) AS bytes
  FROM cur c LEFT JOIN (
    SELECT DISTINCT dataset_id, version_id, path, bytesize FROM manifest_raw
    WHERE coalesce(backend, '') <> ''
  ) m ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  GROUP BY c.dataset_id
), allrows AS (
  SELECT dataset_id, bytes, false AS is_total FROM per
  UNION ALL SELECT 'TOTAL', CAST(sum(bytes) AS BIGINT), true FROM per
)
SELECT dataset_id, bytes, """ + _iec_sql("bytes") + """ AS human, is_total FROM allrows"""
