"""Where content is kept: what to copy offsite, and what can be restored from where."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorlens.functions.columns import is_annexed, is_release_tag
from mirrorlens.functions.sql import CURRENT, with_ctes
from mirrorlens.operators.history import latest_commits, time_bound
from mirrorlens.operators.snapshot import restrict_versions

# Groups whose sizes are summed one by one before keys are dealt to workers.
SIZE_GROUPS = 4096


def wanted_keys(raw: DataFrame, commits: DataFrame, annex_metadata: DataFrame) -> DataFrame:
    """``dataset_id, key, size``: the annexed content of each current snapshot
    whose distribution nothing restricts, at its greatest recorded size."""
    restricted = annex_metadata.where(F.col("field") == "distribution-restrictions").select("dataset_id", "key")
    keys = (
        restrict_versions(raw, latest_commits(commits))
        .where(is_annexed("backend") & F.col("key").isNotNull())
        .groupBy("dataset_id", "key")
        .agg(F.coalesce(F.max("bytesize"), F.lit(0)).alias("size"))
    )
    return keys.join(restricted, ["dataset_id", "key"], "left_anti")


def deal_by_size(items: DataFrame, keys: list[str], workers: int) -> DataFrame:
    """``items`` with a ``worker`` from 1 to ``workers``, balanced by ``size``.

    All items are laid end to end and the whole length is cut into equal
    parts; an item goes to the part in which it begins.  So no worker gets more than
    its equal share plus one item.  The beginnings are running sums in two
    steps, over groups of items and within each group, so no task sorts all.
    """
    grouped = items.withColumn("size_group", F.pmod(F.xxhash64(*keys), F.lit(SIZE_GROUPS)))
    sums = grouped.groupBy("size_group").agg(F.sum(F.col("size").cast("decimal(20,0)")).alias("group_size"))
    before = Window.orderBy("size_group").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = sums.select(  # at most SIZE_GROUPS rows
        "size_group",
        F.coalesce(F.sum("group_size").over(before), F.lit(0)).cast("decimal(28,0)").alias("group_start"),
        F.sum("group_size").over(everything).cast("decimal(28,0)").alias("total"),
    )
    within = Window.partitionBy("size_group").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("group_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.least(F.floor(start * workers / F.nullif("total", F.lit(0))), F.lit(workers - 1))
    placed = grouped.join(F.broadcast(offsets), "size_group")
    return placed.withColumn("worker", (F.coalesce(part, F.lit(0)) + 1).cast("int")).select(*items.columns, "worker")


def offsite_copy_schedule(
    raw: DataFrame,
    commits: DataFrame,
    whereis: DataFrame,
    annex_metadata: DataFrame,
    workers: int = 3,
    remote: str = "offsite-backup",
) -> DataFrame:
    """``dataset_id, key, size, worker``: wanted content that some remote
    holds but ``remote`` does not, dealt to ``workers`` by size."""
    held = whereis.select("dataset_id", "key", (F.col("remote_name") == remote).alias("there"))
    elsewhere = held.groupBy("dataset_id", "key").agg(F.bool_or(F.coalesce("there", F.lit(False))).alias("there")).where("not there")
    missing = wanted_keys(raw, commits, annex_metadata).join(elsewhere, ["dataset_id", "key"], "left_semi")
    return deal_by_size(missing, ["dataset_id", "key"], workers)


def unheld_wanted_keys(raw: DataFrame, commits: DataFrame, whereis: DataFrame, annex_metadata: DataFrame) -> DataFrame:
    """``dataset_id, key, size``: wanted content that no remote holds, so that it cannot be copied."""
    return wanted_keys(raw, commits, annex_metadata).join(whereis, ["dataset_id", "key"], "left_anti")


def snapshots_at(commits: DataFrame, at: datetime | str) -> DataFrame:
    """``dataset_id, version_id, created``: each dataset's last commit made by the instant ``at``."""
    return latest_commits(commits.where(F.col("created") <= time_bound(at)))


def key_places(whereis: DataFrame) -> DataFrame:
    """``dataset_id, key, remotes, urls``: the distinct remotes and URLs of each key, sorted."""
    return whereis.groupBy("dataset_id", "key").agg(
        F.array_sort(F.collect_set("remote_name")).alias("remotes"), F.array_sort(F.collect_set("url")).alias("urls")
    )


def point_in_time_restore_plan(
    commits: DataFrame, raw: DataFrame, whereis: DataFrame, at: datetime | str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """Every file as it stood at the instant ``at``, with where to get it from now.

    ``dataset_id, path, version_id, key, size, state, remotes, urls``, where
    ``state`` is ``in_repository`` for plain files, ``available`` for annexed
    content that a remote holds and ``lost`` for other content.  Array stores
    have backups of their own and are left out.
    """
    annexed = is_annexed("backend")
    files = restrict_versions(raw, snapshots_at(commits, at)).where("type is null or type != 'dataset'").select(
        "dataset_id", "path", "version_id",
        F.when(annexed, F.col("key")).alias("key"),
        F.when(annexed, F.col("bytesize")).otherwise(F.col("blob_size")).alias("size"),
        annexed.alias("annexed"),
    ).distinct()
    # Files without a key look for their path: they find nothing, but spread over all tasks.
    places = key_places(whereis).withColumnRenamed("key", "sought")
    found = files.withColumn("sought", F.coalesce("key", "path")).join(places, ["dataset_id", "sought"], "left")
    listed = lambda name: F.when(F.col("key").isNotNull() & F.col(name).isNotNull(), F.col(name)).otherwise(
        F.array().cast("array<string>")
    )
    return found.withColumns({"remotes": listed("remotes"), "urls": listed("urls")}).select(
        "dataset_id", "path", "version_id", "key", "size", restore_state(F.col("annexed"), F.col("remotes")).alias("state"), "remotes", "urls"
    )


def restore_state(annexed: Column, remotes: Column) -> Column:
    """Whether a file's content is in the repository itself, on a remote, or lost."""
    return F.when(~annexed, "in_repository").when(F.size(remotes) > 0, "available").otherwise("lost")


def release_content(tags: DataFrame, raw: DataFrame, whereis: DataFrame) -> DataFrame:
    """``dataset_id, version_id, key, size, lost``: the annexed content of every
    released commit, and whether no remote holds it any more.  Commits without
    any manifest row are absent; those with none but plain files have one row
    without a key."""
    released = tags.where(is_release_tag("tag")).select("dataset_id", F.col("committish").alias("version_id"))
    key = F.when(is_annexed("backend"), F.col("key"))
    size = F.when(key.isNotNull(), F.col("bytesize"))
    keys = (
        restrict_versions(raw, released)
        .groupBy("dataset_id", "version_id", key.alias("key"))
        .agg(F.coalesce(F.max(size), F.lit(0)).alias("size"))
    )
    held = whereis.select("dataset_id", "key").distinct().withColumn("held", F.lit(True))
    return keys.join(held, ["dataset_id", "key"], "left").select(
        "dataset_id", "version_id", "key", "size", (F.col("key").isNotNull() & F.col("held").isNull()).alias("lost")
    )


def release_restore_audit(tags: DataFrame, content: DataFrame) -> DataFrame:
    """Whether each released version can still be restored in full.

    ``content`` comes from :func:`release_content`.  ``dataset_id, tag,
    n_keys, n_lost, lost_bytes, restorable``; ``restorable`` is null where the
    version's manifest is unknown.
    """
    sums = content.groupBy("dataset_id", "version_id").agg(
        F.count("key").alias("n_keys"),
        F.count_if("lost").alias("n_lost"),
        F.sum(F.when(F.col("lost"), F.col("size")).otherwise(0)).alias("lost_bytes"),
    )
    released = tags.where(is_release_tag("tag")).select("dataset_id", "tag", F.col("committish").alias("version_id")).distinct()
    return released.join(sums, ["dataset_id", "version_id"], "left").select(
        "dataset_id", "tag",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_keys", "n_lost", "lost_bytes")),
        (F.col("n_lost") == 0).alias("restorable"),
    )


def lost_release_files(tags: DataFrame, raw: DataFrame, content: DataFrame) -> DataFrame:
    """``dataset_id, tag, path, key, size``: the files of released versions whose content is lost."""
    released = tags.where(is_release_tag("tag")).select("dataset_id", "tag", F.col("committish").alias("version_id")).distinct()
    files = restrict_versions(raw, released).where(is_annexed("backend")).select("dataset_id", "version_id", "path", "key").distinct()
    lost = content.where("lost").select("dataset_id", "version_id", "key", "size")
    return files.join(lost, ["dataset_id", "version_id", "key"]).join(released, ["dataset_id", "version_id"]).select(
        "dataset_id", "tag", "path", "key", "size"
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

# Which worker gets a key is open, so only the keys and sizes are stated.
OFFSITE_COPY_KEYS_SQL = with_ctes(CURRENT) + """
SELECT m.dataset_id, m.key, coalesce(max(bytesize), 0) AS size
FROM manifest_raw m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
WHERE coalesce(backend, '') <> '' AND m.key IS NOT NULL
  AND (m.dataset_id, m.key) IN (SELECT (dataset_id, key) FROM whereis)
  AND (m.dataset_id, m.key) NOT IN (SELECT (dataset_id, key) FROM whereis WHERE remote_name = 'offsite-backup')
  AND (m.dataset_id, m.key) NOT IN
    (SELECT (dataset_id, key) FROM annex_metadata WHERE field = 'distribution-restrictions')
GROUP BY m.dataset_id, m.key"""

POINT_IN_TIME_RESTORE_PLAN_SQL = """
WITH snap AS (
  SELECT dataset_id, arg_max(committish, (created, log_pos)) AS version_id FROM commits
  WHERE created <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY dataset_id
), f AS (
  SELECT DISTINCT m.dataset_id, m.path, m.version_id, coalesce(backend, '') <> '' AS annexed,
    CASE WHEN coalesce(backend, '') <> '' THEN key END AS key,
    CASE WHEN coalesce(backend, '') <> '' THEN bytesize ELSE blob_size END AS size
  FROM manifest_raw m JOIN snap s ON m.dataset_id = s.dataset_id AND m.version_id = s.version_id
  WHERE m.type <> 'dataset'
), p AS (
  SELECT dataset_id, key, list_sort(list(DISTINCT remote_name)) AS remotes,
    coalesce(list_sort(list(DISTINCT url) FILTER (WHERE url IS NOT NULL)), []) AS urls
  FROM whereis GROUP BY ALL
)
SELECT f.dataset_id, path, version_id, f.key, size,
  CASE WHEN NOT annexed THEN 'in_repository' WHEN p.key IS NULL THEN 'lost' ELSE 'available' END AS state,
  coalesce(remotes, []) AS remotes, coalesce(urls, []) AS urls
FROM f LEFT JOIN p ON p.dataset_id = f.dataset_id AND p.key = f.key"""

RELEASE_RESTORE_AUDIT_SQL = r"""
WITH t AS (
  SELECT DISTINCT dataset_id, tag, committish FROM tags WHERE regexp_matches(tag, '^[0-9]\.[0-9]{6}\.[0-9]{4}')
), k AS (
  SELECT dataset_id, version_id, key, coalesce(max(bytesize), 0) AS size,
    (dataset_id, key) NOT IN (SELECT (dataset_id, key) FROM whereis) AS lost
  FROM manifest_raw WHERE coalesce(backend, '') <> '' AND key IS NOT NULL GROUP BY ALL
)
SELECT t.dataset_id, t.tag, count(k.key) AS n_keys, count(*) FILTER (WHERE lost) AS n_lost,
  CAST(coalesce(sum(size) FILTER (WHERE lost), 0) AS BIGINT) AS lost_bytes,
  CASE WHEN (t.dataset_id, t.committish) IN (SELECT (dataset_id, version_id) FROM manifest_raw)
       THEN count(*) FILTER (WHERE lost) = 0 END AS restorable
FROM t LEFT JOIN k ON k.dataset_id = t.dataset_id AND k.version_id = t.committish
GROUP BY t.dataset_id, t.tag, t.committish"""
