"""What happened to each file: changelogs between versions, histories over commits.

Both operators number the snapshots of a dataset and look at each path's rows
in that order, once.  Neighbouring numbers mean that the path was there all
along, a gap that it was away.  So no snapshot is paired with another one, and
the work of a dataset is spread over its paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlens.functions.joins import broadcast_if_small
from mirrorlens.functions.sql import NORMALIZED, with_ctes
from mirrorlens.operators.snapshot import commit_sequence, normalize_manifest


def version_sequence(tags: DataFrame) -> DataFrame:
    """``dataset_id, version_id, seq, n_versions, tag, previous_tag``: tags
    numbered from 1 in order of (created, tag), whatever their names."""
    whole = Window.partitionBy("dataset_id")
    order = whole.orderBy("created", "tag")
    return tags.dropDuplicates(["dataset_id", "tag"]).select(
        "dataset_id",
        F.col("committish").alias("version_id"),
        F.row_number().over(order).alias("seq"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n_versions"),
        "tag",
        F.lag("tag").over(order).alias("previous_tag"),
    )


def _path_events(files: DataFrame) -> DataFrame:
    """``dataset_id, seq, path, key, size, change``: paths that are new in
    version ``seq``, have other content there, or are gone (with their last
    content).  The first version counts as given."""
    at = Window.partitionBy("dataset_id", "path").orderBy("seq")
    stayed = F.coalesce(F.lag("seq").over(at) == F.col("seq") - 1, F.lit(False))
    same = F.col("key").eqNullSafe(F.lag("key").over(at))
    stays = F.coalesce(F.lead("seq").over(at) == F.col("seq") + 1, F.lit(False))
    here = F.when(~stayed & (F.col("seq") > 1), "added").when(stayed & ~same, "changed")
    gone = F.when(~stays & (F.col("seq") < F.col("n_versions")), "removed")
    seen = files.select("dataset_id", "path", "key", "size", "seq", here.alias("here"), gone.alias("gone"))
    events = F.array(
        F.struct("seq", F.col("here").alias("change")),
        F.struct((F.col("seq") + 1).alias("seq"), F.col("gone").alias("change")),
    )
    rows = seen.where("here is not null or gone is not null").select(
        "dataset_id", "path", "key", "size", F.explode(events).alias("event")
    )
    return rows.where("event.change is not null").select("dataset_id", "event.seq", "path", "key", "size", "event.change")


def version_changelog(raw: DataFrame, tags: DataFrame) -> DataFrame:
    """Files added, removed, changed and moved in every version but the first.

    ``dataset_id, tag, path, previous_tag, change, old_path, size``: one row
    per path that differs from the version before.  A new path whose content
    belonged to a vanished one counts as moved from the least such path, and
    vanished paths whose content went elsewhere give no row of their own.
    Content without a key is never taken for moved.

    Moves are found through one row per content key, so copies of a common
    key are not paired with each other.
    """
    versions = version_sequence(tags)
    numbered = broadcast_if_small(versions.select("dataset_id", "version_id", "seq", "n_versions"))
    files = normalize_manifest(raw, versions).select("dataset_id", "version_id", "path", "key", "size")
    events = _path_events(files.join(numbered, ["dataset_id", "version_id"]))
    moved = (
        events.where("change != 'changed' and key is not null")
        .groupBy("dataset_id", "seq", "key")
        .agg(F.min(F.when(F.col("change") == "removed", F.col("path"))).alias("from_path"), F.bool_or(F.col("change") == "added").alias("kept"))
        .where("from_path is not null and kept")
    )
    judged = events.join(moved, ["dataset_id", "seq", "key"], "left").where("change != 'removed' or kept is null")
    is_move = (F.col("change") == "added") & F.col("kept").isNotNull()
    names = broadcast_if_small(versions.select("dataset_id", "seq", "tag", "previous_tag"))
    return judged.join(names, ["dataset_id", "seq"]).select(
        "dataset_id", "tag", "path", "previous_tag",
        F.when(is_move, "moved").otherwise(F.col("change")).alias("change"),
        F.when(is_move, F.col("from_path")).alias("old_path"),
        "size",
    )


def file_version_history(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """The spans of consecutive commits over which each path kept its content.

    ``dataset_id, path, first_commit, end_commit, key, size, n_commits``:
    ``end_commit`` is the first commit without that content, null while it is
    current.  A path that comes back after a gap, or gets earlier content
    back, starts a new span.  Commits are ordered by (created, log_pos); one
    without files is an empty snapshot.
    """
    order = broadcast_if_small(commit_sequence(commits).select("dataset_id", "version_id", "seq"))
    # Commits go by their numbers: these are shorter than names, and the files come sorted by them.
    numbered = raw.join(order, ["dataset_id", "version_id"]).withColumn("version_id", F.col("seq"))
    files = normalize_manifest(numbered, by_path=True).withColumnRenamed("version_id", "seq")
    at = Window.partitionBy("dataset_id", "path").orderBy("seq")
    came = (F.lag("seq").over(at) == F.col("seq") - 1) & F.col("key").eqNullSafe(F.lag("key").over(at))
    stays = (F.lead("seq").over(at) == F.col("seq") + 1) & F.col("key").eqNullSafe(F.lead("key").over(at))
    edges = files.select(
        "dataset_id", "path", "key", "size", "seq",
        (~F.coalesce(came, F.lit(False))).alias("starts"),
        (~F.coalesce(stays, F.lit(False))).alias("ends"),
    ).where("starts or ends")
    # A span's first row is followed by its last one, unless it is that itself.
    last = F.when(F.col("ends"), F.col("seq")).otherwise(F.lead("seq").over(at))
    spans = edges.withColumn("n_commits", (last - F.col("seq") + 1).cast("bigint")).where("starts")
    first = order.select("dataset_id", "seq", F.col("version_id").alias("first_commit"))
    end = order.select("dataset_id", F.col("seq").alias("end_seq"), F.col("version_id").alias("end_commit"))
    return (
        spans.withColumn("end_seq", F.col("seq") + F.col("n_commits"))
        .join(first, ["dataset_id", "seq"])
        .join(end, ["dataset_id", "end_seq"], "left")
        .select("dataset_id", "path", "first_commit", "end_commit", "key", "size", "n_commits")
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

# Every version is joined in full with the one before it.
VERSION_CHANGELOG_SQL = with_ctes(NORMALIZED) + """
, v AS (
  SELECT dataset_id, tag, committish, lag(tag) OVER w AS previous_tag, lag(committish) OVER w AS previous
  FROM (SELECT DISTINCT dataset_id, tag, committish, created FROM tags)
  WINDOW w AS (PARTITION BY dataset_id ORDER BY created, tag)
), new AS (
  SELECT v.dataset_id, v.tag, nm.path, nm.key, nm.size FROM v JOIN nm
  ON nm.dataset_id = v.dataset_id AND nm.version_id = v.committish WHERE v.previous_tag IS NOT NULL
), old AS (
  SELECT v.dataset_id, v.tag, nm.path, nm.key, nm.size FROM v JOIN nm
  ON nm.dataset_id = v.dataset_id AND nm.version_id = v.previous WHERE v.previous_tag IS NOT NULL
), fresh AS (
  SELECT * FROM new ANTI JOIN old USING (dataset_id, tag, path)
), gone AS (
  SELECT * FROM old ANTI JOIN new USING (dataset_id, tag, path)
), origin AS (
  SELECT dataset_id, tag, key, min(path) AS old_path FROM gone WHERE key IS NOT NULL GROUP BY ALL
), change AS (
  SELECT dataset_id, tag, new.path, 'changed' AS change, NULL AS old_path, new.size
  FROM new JOIN old USING (dataset_id, tag, path) WHERE new.key IS DISTINCT FROM old.key
  UNION ALL
  SELECT dataset_id, tag, path, CASE WHEN old_path IS NULL THEN 'added' ELSE 'moved' END, old_path, size
  FROM fresh LEFT JOIN origin USING (dataset_id, tag, key)
  UNION ALL
  SELECT dataset_id, tag, path, 'removed', NULL, size FROM gone ANTI JOIN fresh USING (dataset_id, tag, key)
)
SELECT change.dataset_id, change.tag, path, previous_tag, change, old_path, size
FROM change JOIN v USING (dataset_id, tag)"""

# Commits with the same content lie as far apart as their numbers among all of them.
FILE_VERSION_HISTORY_SQL = with_ctes(NORMALIZED) + """
, c AS (
  SELECT dataset_id, committish, row_number() OVER (PARTITION BY dataset_id ORDER BY created, log_pos) AS seq
  FROM (SELECT DISTINCT dataset_id, committish, created, log_pos FROM commits)
), f AS (
  SELECT nm.dataset_id, path, key, size, seq,
    seq - row_number() OVER (PARTITION BY nm.dataset_id, path, key ORDER BY seq) AS span
  FROM nm JOIN c ON c.dataset_id = nm.dataset_id AND c.committish = nm.version_id
), s AS (
  SELECT dataset_id, path, key, span, min(seq) AS lo, count(*) AS n_commits, arg_min_null(size, seq) AS size
  FROM f GROUP BY ALL
)
SELECT s.dataset_id, path, a.committish AS first_commit, b.committish AS end_commit, key, size, n_commits
FROM s JOIN c a ON a.dataset_id = s.dataset_id AND a.seq = s.lo
LEFT JOIN c b ON b.dataset_id = s.dataset_id AND b.seq = s.lo + s.n_commits"""
