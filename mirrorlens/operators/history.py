"""Commit and tag history operators.

Histories are small next to manifests (one row per commit), so the
per-dataset windows used here partition by ``dataset_id`` without salting; the
heavy manifest work elsewhere never shuffles by dataset alone.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorlens.functions.columns import (
    commit_order,
    count_occurrences,
    is_backup,
    is_release_tag,
    utc_date,
)
from mirrorlens.functions.sql import BACKUP, with_ctes
from mirrorlens.functions.times import parse_time

COMMIT_INFO = ("committish", "short_id", "created", "tz_offset")


def time_bound(value: datetime | str, zone: str = "UTC") -> Column:
    """An instant from a window bound.

    Text is read by :func:`mirrorlens.functions.times.parse_time`; text without
    an offset, and a naive ``datetime``, is the wall time in ``zone``.
    """
    if isinstance(value, str):
        value = parse_time(value, zone)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=ZoneInfo(zone)))


def in_window(
    created: Column, from_ts: datetime | str | None, to_ts: datetime | str | None, zone: str = "UTC"
) -> Column:
    """Half-open time filter ``from_ts <= created < to_ts``; bounds optional,
    wall times in ``zone`` where they have no offset."""
    cond = F.lit(True)
    if from_ts is not None:
        cond = cond & (created >= time_bound(from_ts, zone))
    if to_ts is not None:
        cond = cond & (created < time_bound(to_ts, zone))
    return cond


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per commit (repeated log rows are copies of one commit)."""
    return commits.dropDuplicates(["dataset_id", "committish"])


def backup_commits(commits: DataFrame) -> DataFrame:
    return distinct_commits(commits.filter(is_backup("message")))


def commit_endpoints(
    commits: DataFrame,
    from_ts: datetime | str | None = None,
    to_ts: datetime | str | None = None,
) -> DataFrame:
    """First and last backup commit per dataset inside ``[from_ts, to_ts)``.

    Returns ``dataset_id, first, last, n_commits`` where ``first``/``last`` are
    structs of (committish, short_id, created, tz_offset) chosen by least /
    greatest (created, log_pos) and both null when ``n_commits < 2``.
    """
    c = backup_commits(commits).filter(in_window(F.col("created"), from_ts, to_ts))
    info = F.struct(*[F.col(x) for x in COMMIT_INFO])
    g = c.groupBy("dataset_id").agg(
        F.min_by(info, commit_order()).alias("first"),
        F.max_by(info, commit_order()).alias("last"),
        F.count(F.lit(1)).alias("n_commits"),
    )
    enough = F.col("n_commits") >= 2
    return g.select(
        "dataset_id",
        F.when(enough, F.col("first")).alias("first"),
        F.when(enough, F.col("last")).alias("last"),
        "n_commits",
    )


def commit_range(
    commits: DataFrame,
    from_ts: datetime | str | None = None,
    to_ts: datetime | str | None = None,
) -> DataFrame:
    """``dataset_id, first_commit, last_commit, n_commits`` per dataset."""
    e = commit_endpoints(commits, from_ts, to_ts)
    return e.select(
        "dataset_id",
        F.col("first.committish").alias("first_commit"),
        F.col("last.committish").alias("last_commit"),
        "n_commits",
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Current commit of every dataset: greatest (created, log_pos), any kind.

    Returns ``dataset_id, version_id, created`` (one row per dataset, so it is
    bounded by the number of datasets and joins as a broadcast side).
    """
    return commits.groupBy("dataset_id").agg(
        F.max_by(F.col("committish"), commit_order()).alias("version_id"),
        F.max_by(F.col("created"), commit_order()).alias("created"),
    )


def published_versions(
    tags: DataFrame,
    from_ts: datetime | str | None = None,
    to_ts: datetime | str | None = None,
) -> DataFrame:
    """Tags per dataset in ``[from_ts, to_ts)`` ordered by (created, tag).

    Returns ``dataset_id, versions array<string>, latest, latest_created,
    latest_committish, version_info array<struct>``.
    """
    t = tags.dropDuplicates(["dataset_id", "tag"]).filter(
        in_window(F.col("created"), from_ts, to_ts)
    )
    g = t.groupBy("dataset_id").agg(
        F.array_sort(
            F.collect_list(F.struct("created", "tag", "committish", "tz_offset"))
        ).alias("version_info")
    )
    last = F.try_element_at("version_info", F.lit(-1))
    return g.select(
        "dataset_id",
        F.transform("version_info", lambda v: v["tag"]).alias("versions"),
        last["tag"].alias("latest"),
        last["created"].alias("latest_created"),
        last["committish"].alias("latest_committish"),
        "version_info",
    )


def latest_tags(tags: DataFrame) -> DataFrame:
    """Latest tag per dataset over all time by (created, tag)."""
    t = tags.dropDuplicates(["dataset_id", "tag"])
    order = F.struct("created", "tag")
    return t.groupBy("dataset_id").agg(
        F.max_by("tag", order).alias("tag"),
        F.max_by("committish", order).alias("committish"),
        F.max_by("created", order).alias("created"),
        F.max_by("tz_offset", order).alias("tz_offset"),
    )


def nonlinear_history(commits: DataFrame) -> DataFrame:
    """``dataset_id, nonlinear``: some backup commit has more than one parent."""
    return backup_commits(commits).groupBy("dataset_id").agg(
        F.coalesce(F.bool_or(F.size("parents") > 1), F.lit(False)).alias("nonlinear")
    )


def stale_datasets(commits: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Datasets whose last backup commit is before ``cutoff`` or missing."""
    g = commits.groupBy("dataset_id").agg(
        F.max(F.when(is_backup("message"), F.col("created"))).alias("last_backup")
    )
    return g.filter(
        F.col("last_backup").isNull() | (F.col("last_backup") < time_bound(cutoff))
    )


def report_window(
    commits: DataFrame,
    tags: DataFrame,
    from_ts: datetime | str | None = None,
    to_ts: datetime | str | None = None,
) -> DataFrame:
    """Effective start and end of each dataset's report window.

    With at least two backup commits in the window the bounds default to the
    first/last commit times and are widened to the latest in-window tag's
    time; otherwise they are the given bounds (null when not given).
    """
    ids = commits.select("dataset_id").distinct()
    e = commit_endpoints(commits, from_ts, to_ts)
    v = published_versions(tags, from_ts, to_ts).select("dataset_id", "latest_created")
    j = ids.join(e, "dataset_id", "left").join(v, "dataset_id", "left")
    lo = time_bound(from_ts) if from_ts is not None else F.lit(None).cast("timestamp")
    hi = time_bound(to_ts) if to_ts is not None else F.lit(None).cast("timestamp")
    enough = F.coalesce(F.col("n_commits"), F.lit(0)) >= 2
    start = F.coalesce(lo, F.col("first.created"))
    end = F.coalesce(hi, F.col("last.created"))
    tag_ts = F.col("latest_created")
    return j.select(
        "dataset_id",
        F.when(enough, F.when(tag_ts.isNull(), start).otherwise(F.least(start, tag_ts)))
        .otherwise(lo)
        .alias("start_ts"),
        F.when(enough, F.when(tag_ts.isNull(), end).otherwise(F.greatest(end, tag_ts)))
        .otherwise(hi)
        .alias("end_ts"),
    )


def config_occurrence_changes(commits: DataFrame, needle: str = "EMBARGOED") -> DataFrame:
    """Commits where the count of ``needle`` in the config text changes.

    Commits of a dataset are ordered by (created, log_pos); the first commit is
    compared with zero, so both introduction and removal are reported.
    """
    c = distinct_commits(commits).select(
        "dataset_id",
        "committish",
        "created",
        "log_pos",
        count_occurrences("config_text", needle).alias("n_after"),
    )
    w = Window.partitionBy("dataset_id").orderBy("created", "log_pos")
    return (
        c.withColumn("n_before", F.lag("n_after", 1, 0).over(w))
        .filter(F.col("n_before") != F.col("n_after"))
        .select("dataset_id", "committish", "n_before", "n_after")
    )


def embargo_history(commits: DataFrame, datasets: DataFrame) -> DataFrame:
    """When each dataset's config first and last declared an embargo."""
    e = (
        commits.filter(F.col("config_text").contains("embargo-status = EMBARGOED"))
        .groupBy("dataset_id")
        .agg(
            F.min("created").alias("first_embargoed"),
            F.max("created").alias("last_embargoed"),
        )
    )
    status = datasets.select("dataset_id", "embargo_status").dropDuplicates(["dataset_id"])
    return e.join(status, "dataset_id", "left").select(
        "dataset_id",
        "first_embargoed",
        "last_embargoed",
        F.coalesce(F.col("embargo_status"), F.lit("OPEN")).alias("current_status"),
    )


def tag_commit_consistency(tags: DataFrame, commits: DataFrame) -> DataFrame:
    """Tags naming an unknown commit, or created before the commit they name."""
    t = tags.dropDuplicates(["dataset_id", "tag", "committish", "created"]).alias("t")
    c = distinct_commits(commits).select(
        "dataset_id", "committish", F.col("created").alias("commit_created")
    )
    j = t.join(c, ["dataset_id", "committish"], "left")
    problem = F.when(F.col("commit_created").isNull(), F.lit("unknown_commit")).when(
        F.col("created") < F.col("commit_created"), F.lit("before_commit")
    )
    return j.select("dataset_id", "tag", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def tag_outside_backup(tags: DataFrame, commits: DataFrame) -> DataFrame:
    """Published versions whose tag names a commit that is not a backup.

    ``dataset_id, tag, committish, created, message``: tags on a known
    commit of their dataset whose message carries no backup marker, that is
    releases cut by hand outside the backup tool.  Tags on unknown commits
    are reported by :func:`tag_commit_consistency` instead.
    """
    t = tags.dropDuplicates(["dataset_id", "tag"]).select("dataset_id", "tag", "committish")
    c = distinct_commits(commits).filter(~is_backup("message")).select(
        "dataset_id", "committish", "created", "message"
    )
    return t.join(c, ["dataset_id", "committish"]).select(
        "dataset_id", "tag", "committish", "created", "message"
    )


def version_release_cadence(tags: DataFrame) -> DataFrame:
    """Published release versions per dataset per UTC calendar month."""
    t = tags.filter(is_release_tag("tag")).dropDuplicates(["dataset_id", "tag"])
    return t.groupBy(
        "dataset_id", F.trunc(utc_date("created"), "MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_versions"))


def commit_log(commits: DataFrame) -> DataFrame:
    """Typed commit history with backup and merge flags, one row per commit."""
    return distinct_commits(commits).select(
        "dataset_id",
        "committish",
        "created",
        "tz_offset",
        "log_pos",
        is_backup("message").alias("is_backup"),
        (F.coalesce(F.size("parents"), F.lit(0)) > 1).alias("is_merge"),
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

COMMIT_RANGE_SQL = with_ctes(BACKUP) + """
, r AS (
  SELECT dataset_id, committish,
    row_number() OVER (PARTITION BY dataset_id ORDER BY created, log_pos) AS r_first,
    row_number() OVER (PARTITION BY dataset_id ORDER BY created DESC, log_pos DESC) AS r_last,
    count(*) OVER (PARTITION BY dataset_id) AS n
  FROM bc
)
SELECT dataset_id,
  max(CASE WHEN r_first = 1 AND n >= 2 THEN committish END) AS first_commit,
  max(CASE WHEN r_last = 1 AND n >= 2 THEN committish END) AS last_commit,
  CAST(max(n) AS BIGINT) AS n_commits
FROM r GROUP BY dataset_id"""

PUBLISHED_VERSIONS_SQL = """
WITH t AS (SELECT DISTINCT dataset_id, tag, created FROM tags)
SELECT dataset_id, list(tag ORDER BY created, tag) AS versions,
  list(tag ORDER BY created, tag)[-1] AS latest
FROM t GROUP BY dataset_id"""

NONLINEAR_HISTORY_SQL = with_ctes(BACKUP) + """
SELECT dataset_id, bool_or(len(parents) > 1) AS nonlinear FROM bc GROUP BY dataset_id"""

STALE_DATASETS_SQL = """
SELECT dataset_id, last_backup FROM (
  SELECT dataset_id,
    max(CASE WHEN contains(message, '[snapbackup]') OR contains(message, 'Ran snapbackup.py')
        THEN created END) AS last_backup
  FROM commits GROUP BY dataset_id
) WHERE last_backup IS NULL OR last_backup < TIMESTAMPTZ '2026-01-01 00:00:00+00'"""

CONFIG_OCCURRENCE_CHANGES_SQL = """
WITH c AS (
  SELECT dataset_id, committish, created, log_pos,
    CAST((length(coalesce(config_text, '')) - length(replace(coalesce(config_text, ''),
      'EMBARGOED', ''))) / 9 AS BIGINT) AS n_after
  FROM (SELECT DISTINCT dataset_id, committish, created, log_pos, config_text FROM commits)
), l AS (
  SELECT *, coalesce(lag(n_after) OVER (PARTITION BY dataset_id ORDER BY created, log_pos), 0)
    AS n_before FROM c
)
SELECT dataset_id, committish, n_before, n_after FROM l WHERE n_before <> n_after"""

EMBARGO_HISTORY_SQL = """
SELECT c.dataset_id, min(c.created) AS first_embargoed, max(c.created) AS last_embargoed,
  coalesce(any_value(d.embargo_status), 'OPEN') AS current_status
FROM commits c LEFT JOIN datasets d ON d.dataset_id = c.dataset_id
WHERE contains(c.config_text, 'embargo-status = EMBARGOED')
GROUP BY c.dataset_id"""

TAG_COMMIT_CONSISTENCY_SQL = """
WITH t AS (SELECT DISTINCT dataset_id, tag, committish, created FROM tags),
c AS (SELECT DISTINCT dataset_id, committish, created FROM commits)
SELECT t.dataset_id, t.tag,
  CASE WHEN c.committish IS NULL THEN 'unknown_commit' ELSE 'before_commit' END AS problem
FROM t LEFT JOIN c ON c.dataset_id = t.dataset_id AND c.committish = t.committish
WHERE c.committish IS NULL OR t.created < c.created"""

TAG_OUTSIDE_BACKUP_SQL = """
SELECT t.dataset_id, t.tag, t.committish, c.created, c.message
FROM (SELECT DISTINCT dataset_id, tag, committish FROM tags) t
JOIN (SELECT DISTINCT dataset_id, committish, created, message FROM commits) c
  ON c.dataset_id = t.dataset_id AND c.committish = t.committish
WHERE NOT (contains(c.message, '[snapbackup]') OR contains(c.message, 'Ran snapbackup.py'))"""

VERSION_RELEASE_CADENCE_SQL = """
SELECT dataset_id, CAST(date_trunc('month', CAST(timezone('UTC', created) AS DATE)) AS DATE)
  AS month, count(*) AS n_versions
FROM (SELECT DISTINCT dataset_id, tag, created FROM tags)
WHERE regexp_matches(tag, '^[0-9]\\.[0-9]{6}\\.[0-9]{4}')
GROUP BY ALL"""

COMMIT_LOG_INGEST_SQL = """
SELECT DISTINCT dataset_id, committish, created, tz_offset, log_pos,
  contains(message, '[snapbackup]') OR contains(message, 'Ran snapbackup.py') AS is_backup,
  len(parents) > 1 AS is_merge
FROM commits WHERE created IS NOT NULL"""

REPORT_WINDOW_SQL = with_ctes(BACKUP) + """
, e AS (
  SELECT dataset_id, count(*) AS n, min(created) AS first_created, max(created) AS last_created
  FROM bc GROUP BY dataset_id
), t AS (
  SELECT dataset_id, max(created) AS tag_created FROM tags GROUP BY dataset_id
)
SELECT ids.dataset_id,
  CASE WHEN coalesce(e.n, 0) >= 2 THEN least(e.first_created, coalesce(t.tag_created, e.first_created)) END AS start_ts,
  CASE WHEN coalesce(e.n, 0) >= 2 THEN greatest(e.last_created, coalesce(t.tag_created, e.last_created)) END AS end_ts
FROM (SELECT DISTINCT dataset_id FROM commits) ids
LEFT JOIN e ON e.dataset_id = ids.dataset_id
LEFT JOIN t ON t.dataset_id = ids.dataset_id"""
