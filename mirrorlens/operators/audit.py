"""Audits and reconciliations between snapshots, registry and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.columns import (
    WEB_REMOTE_UUID,
    is_annexed,
    is_release_tag,
    top_component,
)
from mirrorlens.functions.sql import CURRENT, NORMALIZED, with_ctes
from mirrorlens.operators.history import latest_commits
from mirrorlens.operators.snapshot import current_files, restrict_versions


def _current_raw(raw: DataFrame, commits: DataFrame) -> DataFrame:
    return restrict_versions(raw, latest_commits(commits))


def key_locations(whereis: DataFrame, remotes: tuple[str, ...]) -> DataFrame:
    """Per (dataset_id, key): one boolean column per named remote."""
    aggs = [
        F.bool_or(F.col("remote_name") == r).alias(r.replace("-", "_")) for r in remotes
    ]
    return (
        whereis.filter(F.col("remote_name").isin(*remotes))
        .groupBy("dataset_id", "key")
        .agg(*aggs)
    )


def offsite_missing_stats(
    raw: DataFrame, commits: DataFrame, whereis: DataFrame, remote: str = "offsite-backup"
) -> DataFrame:
    """Current files on the web but not on ``remote``, and those held here.

    Files are first counted per (dataset, key) with map-side partial
    aggregation, so the join with the per-key location flags has one row per
    key on each side however many files share a key.
    """
    files = (
        _current_raw(raw, commits)
        .filter(
            (F.col("type") == "file")
            & is_annexed("backend")
            & ~F.col("path").startswith("|")
        )
        .select("dataset_id", "path", "key")
        .distinct()
    )
    per_key = files.groupBy("dataset_id", "key").agg(F.count(F.lit(1)).alias("n_files"))
    loc = key_locations(whereis, ("web", "here", remote))
    off = remote.replace("-", "_")
    j = per_key.join(loc, ["dataset_id", "key"], "left").fillna(False, ["web", "here", off])
    g = j.groupBy("dataset_id").agg(
        F.sum(F.when(F.col("web") & ~F.col(off), F.col("n_files")).otherwise(0))
        .cast("bigint")
        .alias("n_missing"),
        F.sum(F.when(F.col("here") & ~F.col(off), F.col("n_files")).otherwise(0))
        .cast("bigint")
        .alias("n_missing_here"),
    )
    return g.filter(F.col("n_missing") > 0)


def subject_count_audit(
    dataset_md: DataFrame, raw: DataFrame, commits: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Declared subject counts that differ from the current snapshot's.

    ``actual`` counts distinct top-level entries named ``sub-*`` (files or
    directories) in the current commit; the comparison is textual.
    """
    cur = latest_commits(commits).select("dataset_id", "version_id")
    declared = (
        dataset_md.join(cur, ["dataset_id", "version_id"], "left_semi")
        .dropDuplicates(["dataset_id", "version_id"])
        .select("dataset_id", "version_id", F.col("number_of_subjects").alias("declared"))
    )
    tops = (
        restrict_versions(raw, cur)
        .select("dataset_id", top_component("path").alias("top"))
        .filter(F.col("top").startswith("sub-"))
        .distinct()
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    pub = datasets.select("dataset_id", "most_recent_published").dropDuplicates(["dataset_id"])
    j = (
        declared.filter(F.col("declared").isNotNull() & (F.col("declared") != ""))
        .join(tops, "dataset_id", "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0)).cast("bigint"))
        .filter(F.col("declared") != F.col("actual").cast("string"))
    )
    return j.join(pub, "dataset_id", "left").select(
        "dataset_id", "declared", "actual", "most_recent_published"
    )


def tag_release_plan(tags: DataFrame, datasets: DataFrame) -> DataFrame:
    """Tags of a dataset that have no hosted release of the same name."""
    t = tags.select("dataset_id", "tag").distinct()
    rel = datasets.select(
        "dataset_id", F.explode("release_names").alias("tag")
    ).distinct()
    return t.join(rel, ["dataset_id", "tag"], "left_anti")


def release_keys(tags: DataFrame, raw: DataFrame) -> DataFrame:
    """(dataset_id, key, tag) for annexed keys referenced by release tags."""
    rel = (
        tags.filter(is_release_tag("tag"))
        .select("dataset_id", "tag", F.col("committish").alias("version_id"))
        .distinct()
    )
    keyed = (
        restrict_versions(raw, rel)
        .filter(is_annexed("backend") & F.col("key").isNotNull())
        .select("dataset_id", "version_id", "key")
        .distinct()
    )
    return keyed.join(rel, ["dataset_id", "version_id"]).select(
        "dataset_id", "key", "tag"
    ).distinct()


def release_key_marking(tags: DataFrame, raw: DataFrame, annex_metadata: DataFrame) -> DataFrame:
    """New in-release marks: release keys not yet marked with that tag."""
    existing = annex_metadata.filter(F.col("field") == "in-release").select(
        "dataset_id", "key", F.col("value").alias("tag")
    )
    return release_keys(tags, raw).join(existing, ["dataset_id", "key", "tag"], "left_anti")


def released_fetch_plan(tags: DataFrame, raw: DataFrame, whereis: DataFrame) -> DataFrame:
    """Released keys on the web remote that are not held here yet."""
    keys = release_keys(tags, raw).select("dataset_id", "key").distinct()
    web = whereis.filter(F.col("remote_name") == "web").select("dataset_id", "key")
    here = whereis.filter(F.col("remote_name") == "here").select("dataset_id", "key")
    return keys.join(web, ["dataset_id", "key"], "left_semi").join(
        here, ["dataset_id", "key"], "left_anti"
    )


def key_release_tags(annex_metadata: DataFrame) -> DataFrame:
    """Sorted set of release tags each marked key belongs to."""
    return (
        annex_metadata.filter(F.col("field") == "in-release")
        .select("dataset_id", "key", "value")
        .distinct()
        .groupBy("dataset_id", "key")
        .agg(F.array_sort(F.collect_list("value")).alias("tags"))
        .select("dataset_id", "key", "tags", F.size("tags").cast("bigint").alias("n_tags"))
    )


def release_key_coverage(
    raw: DataFrame, commits: DataFrame, annex_metadata: DataFrame
) -> DataFrame:
    """Share of each dataset's current annexed keys marked as released.

    ``dataset_id, n_keys, n_marked, share``: distinct non-null keys of
    annexed files in the current snapshot, how many of them carry an
    ``in-release`` mark, and their ratio.  Datasets with no annexed key in
    their current snapshot are absent.  Marks are reduced to one row per
    (dataset, key) before the join, so a key marked for many releases is
    combined map-side.
    """
    keys = (
        _current_raw(raw, commits)
        .filter(is_annexed("backend") & F.col("key").isNotNull())
        .select("dataset_id", "key")
        .distinct()
    )
    marked = (
        annex_metadata.filter(F.col("field") == "in-release")
        .select("dataset_id", "key")
        .distinct()
        .withColumn("marked", F.lit(True))
    )
    g = keys.join(marked, ["dataset_id", "key"], "left").groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.coalesce("marked", F.lit(False))).alias("n_marked"),
    )
    return g.select("dataset_id", "n_keys", "n_marked", (F.col("n_marked") / F.col("n_keys")).alias("share"))


def under_replicated_keys(
    raw: DataFrame, commits: DataFrame, whereis: DataFrame, min_copies: int = 2
) -> DataFrame:
    """Current annexed keys held by fewer than ``min_copies`` remotes.

    ``dataset_id, key, n_remotes, remotes`` (sorted remote names; empty when
    the registry has no location for the key): content at risk of loss.
    Locations are reduced to one row per (dataset, key, remote) before the
    per-key aggregation, so the collected name list is bounded by the number
    of remotes.
    """
    keys = (
        _current_raw(raw, commits)
        .filter(is_annexed("backend") & F.col("key").isNotNull())
        .select("dataset_id", "key")
        .distinct()
    )
    held = (
        whereis.select("dataset_id", "key", "remote_name")
        .distinct()
        .join(keys, ["dataset_id", "key"], "left_semi")
        .groupBy("dataset_id", "key")
        .agg(F.array_sort(F.collect_list("remote_name")).alias("remotes"))
    )
    j = keys.join(held, ["dataset_id", "key"], "left").select(
        "dataset_id",
        "key",
        F.coalesce("remotes", F.array().cast("array<string>")).alias("remotes"),
    )
    return j.select(
        "dataset_id", "key", F.size("remotes").cast("bigint").alias("n_remotes"), "remotes"
    ).filter(F.col("n_remotes") < min_copies)


def orphan_registry_keys(whereis: DataFrame, raw: DataFrame) -> DataFrame:
    """Registry keys that no snapshot of their dataset references."""
    used = raw.filter(F.col("key").isNotNull()).select("dataset_id", "key").distinct()
    per_remote = whereis.select("dataset_id", "key", "remote_uuid").distinct()
    return (
        per_remote.join(used, ["dataset_id", "key"], "left_anti")
        .groupBy("dataset_id", "key")
        .agg(F.count(F.lit(1)).alias("n_locations"))
    )


def remote_coverage(raw: DataFrame, commits: DataFrame, whereis: DataFrame) -> DataFrame:
    """Share of each dataset's current annexed keys held by each remote."""
    keys = (
        current_files(raw, commits)
        .filter(F.col("annexed") & F.col("key").isNotNull())
        .select("dataset_id", "key")
        .distinct()
    )
    totals = keys.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_total"))
    held = (
        whereis.select("dataset_id", "key", "remote_name")
        .distinct()
        .join(keys, ["dataset_id", "key"], "left_semi")
        .groupBy("dataset_id", "remote_name")
        .agg(F.count(F.lit(1)).alias("n_keys"))
    )
    return held.join(totals, "dataset_id").select(
        "dataset_id",
        "remote_name",
        "n_keys",
        "n_total",
        (F.col("n_keys") / F.col("n_total")).alias("fraction"),
    )


def unregistered_web_keys(raw: DataFrame, commits: DataFrame, whereis: DataFrame) -> DataFrame:
    """Current annexed files whose key has no URL on the web remote."""
    files = current_files(raw, commits).filter(F.col("annexed")).select(
        "dataset_id", "path", "key"
    )
    web = whereis.filter(
        (F.col("remote_uuid") == WEB_REMOTE_UUID) & F.col("url").isNotNull()
    ).select("dataset_id", "key")
    return files.join(web, ["dataset_id", "key"], "left_anti").select("dataset_id", "path", "key")


def transfer_wanted_files(raw: DataFrame, commits: DataFrame, annex_metadata: DataFrame) -> DataFrame:
    """Current annexed files whose key has no distribution restriction."""
    files = (
        _current_raw(raw, commits)
        .filter(is_annexed("backend"))
        .select("dataset_id", "path", "key")
        .distinct()
    )
    restricted = annex_metadata.filter(
        F.col("field") == "distribution-restrictions"
    ).select("dataset_id", "key")
    return files.join(restricted, ["dataset_id", "key"], "left_anti").select(
        "dataset_id", "path", "key"
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

_RELEASE = "regexp_matches(tag, '^[0-9]\\.[0-9]{6}\\.[0-9]{4}')"

OFFSITE_MISSING_STATS_SQL = with_ctes(CURRENT) + """
, f AS (
  SELECT DISTINCT m.dataset_id, m.path, m.key
  FROM manifest_raw m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  WHERE m.type = 'file' AND coalesce(m.backend, '') <> '' AND NOT starts_with(m.path, '|')
), loc AS (
  SELECT dataset_id, key,
    bool_or(remote_name = 'web') AS web, bool_or(remote_name = 'here') AS here,
    bool_or(remote_name = 'offsite-backup') AS off
  FROM whereis GROUP BY ALL
)
SELECT * FROM (
  SELECT f.dataset_id,
    count(*) FILTER (WHERE coalesce(web, false) AND NOT coalesce(off, false)) AS n_missing,
    count(*) FILTER (WHERE coalesce(here, false) AND NOT coalesce(off, false)) AS n_missing_here
  FROM f LEFT JOIN loc ON loc.dataset_id = f.dataset_id AND loc.key = f.key
  GROUP BY f.dataset_id
) WHERE n_missing > 0"""

SUBJECT_COUNT_AUDIT_SQL = with_ctes(CURRENT) + """
, d AS (
  SELECT DISTINCT md.dataset_id, md.number_of_subjects AS declared
  FROM dataset_md md JOIN cur c ON md.dataset_id = c.dataset_id AND md.version_id = c.version_id
), a AS (
  SELECT m.dataset_id, count(DISTINCT split_part(m.path, '/', 1)) AS actual
  FROM manifest_raw m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  WHERE starts_with(split_part(m.path, '/', 1), 'sub-')
  GROUP BY m.dataset_id
)
SELECT d.dataset_id, d.declared, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual,
  ds.most_recent_published
FROM d LEFT JOIN a ON a.dataset_id = d.dataset_id
LEFT JOIN datasets ds ON ds.dataset_id = d.dataset_id
WHERE d.declared IS NOT NULL AND d.declared <> ''
  AND d.declared <> CAST(coalesce(a.actual, 0) AS VARCHAR)"""

TAG_RELEASE_PLAN_SQL = """
SELECT DISTINCT t.dataset_id, t.tag FROM tags t
LEFT JOIN datasets d ON d.dataset_id = t.dataset_id
WHERE NOT coalesce(list_contains(d.release_names, t.tag), false)"""

_RELEASE_KEYS = f"""
rk AS (
  SELECT DISTINCT m.dataset_id, m.key, t.tag
  FROM (SELECT DISTINCT dataset_id, tag, committish FROM tags WHERE {_RELEASE}) t
  JOIN manifest_raw m ON m.dataset_id = t.dataset_id AND m.version_id = t.committish
  WHERE coalesce(m.backend, '') <> '' AND m.key IS NOT NULL
)"""

RELEASE_KEY_MARKING_SQL = with_ctes(_RELEASE_KEYS) + """
SELECT * FROM rk
WHERE NOT EXISTS (
  SELECT 1 FROM annex_metadata a
  WHERE a.dataset_id = rk.dataset_id AND a.key = rk.key AND a.field = 'in-release'
    AND a.value = rk.tag
)"""

RELEASED_FETCH_PLAN_SQL = with_ctes(_RELEASE_KEYS) + """
SELECT DISTINCT dataset_id, key FROM rk
WHERE EXISTS (SELECT 1 FROM whereis w WHERE w.dataset_id = rk.dataset_id AND w.key = rk.key
              AND w.remote_name = 'web')
  AND NOT EXISTS (SELECT 1 FROM whereis w WHERE w.dataset_id = rk.dataset_id
                  AND w.key = rk.key AND w.remote_name = 'here')"""

RELEASE_KEY_COVERAGE_SQL = with_ctes(CURRENT) + """,
k AS (
  SELECT DISTINCT m.dataset_id, m.key FROM manifest_raw m
  JOIN cur ON m.dataset_id = cur.dataset_id AND m.version_id = cur.version_id
  WHERE coalesce(m.backend, '') <> '' AND m.key IS NOT NULL
),
r AS (SELECT DISTINCT dataset_id, key FROM annex_metadata WHERE field = 'in-release')
SELECT k.dataset_id, count(*) AS n_keys, count(r.key) AS n_marked, count(r.key) / count(*) AS share
FROM k LEFT JOIN r ON r.dataset_id = k.dataset_id AND r.key = k.key
GROUP BY k.dataset_id"""

KEY_RELEASE_TAGS_SQL = """
SELECT dataset_id, key, list_sort(list(DISTINCT value)) AS tags,
  CAST(count(DISTINCT value) AS BIGINT) AS n_tags
FROM annex_metadata WHERE field = 'in-release' GROUP BY ALL"""

UNDER_REPLICATED_KEYS_SQL = with_ctes(CURRENT) + """,
k AS (
  SELECT DISTINCT m.dataset_id, m.key FROM manifest_raw m
  JOIN cur ON m.dataset_id = cur.dataset_id AND m.version_id = cur.version_id
  WHERE coalesce(m.backend, '') <> '' AND m.key IS NOT NULL
),
w AS (SELECT DISTINCT dataset_id, key, remote_name FROM whereis)
SELECT k.dataset_id, k.key, count(w.remote_name) AS n_remotes,
  coalesce(list_sort(list(w.remote_name) FILTER (WHERE w.remote_name IS NOT NULL)), []) AS remotes
FROM k LEFT JOIN w ON w.dataset_id = k.dataset_id AND w.key = k.key
GROUP BY k.dataset_id, k.key
HAVING count(w.remote_name) < 2"""

ORPHAN_REGISTRY_KEYS_SQL = """
SELECT w.dataset_id, w.key, count(DISTINCT w.remote_uuid) AS n_locations
FROM whereis w
WHERE NOT EXISTS (SELECT 1 FROM manifest_raw m WHERE m.dataset_id = w.dataset_id
                  AND m.key = w.key)
GROUP BY ALL"""

REMOTE_COVERAGE_SQL = with_ctes(NORMALIZED, CURRENT) + """
, k AS (
  SELECT DISTINCT m.dataset_id, m.key
  FROM nm m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  WHERE m.annexed AND m.key IS NOT NULL
), t AS (SELECT dataset_id, count(*) AS n_total FROM k GROUP BY dataset_id),
h AS (
  SELECT w.dataset_id, w.remote_name, count(DISTINCT w.key) AS n_keys
  FROM whereis w JOIN k ON k.dataset_id = w.dataset_id AND k.key = w.key
  GROUP BY ALL
)
SELECT h.dataset_id, h.remote_name, h.n_keys, t.n_total,
  h.n_keys::DOUBLE / t.n_total AS fraction
FROM h JOIN t ON t.dataset_id = h.dataset_id"""

UNREGISTERED_WEB_KEYS_SQL = with_ctes(NORMALIZED, CURRENT) + """
SELECT m.dataset_id, m.path, m.key
FROM nm m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
WHERE m.annexed AND NOT EXISTS (
  SELECT 1 FROM whereis w WHERE w.dataset_id = m.dataset_id AND w.key = m.key
    AND w.remote_uuid = '00000000-0000-0000-0000-000000000001' AND w.url IS NOT NULL)"""

TRANSFER_WANTED_FILES_SQL = with_ctes(CURRENT) + """
SELECT DISTINCT m.dataset_id, m.path, m.key
FROM manifest_raw m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
WHERE coalesce(m.backend, '') <> '' AND NOT EXISTS (
  SELECT 1 FROM annex_metadata a WHERE a.dataset_id = m.dataset_id AND a.key = m.key
    AND a.field = 'distribution-restrictions')"""
