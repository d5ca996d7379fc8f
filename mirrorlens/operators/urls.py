"""URL-registry maintenance: migration and reconciliation plans.

Plans are DataFrames of actions; nothing here touches the registry itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.columns import (
    DEFAULT_API_HOST,
    OBSOLETE_STORE_MARKER,
    WEB_REMOTE_UUID,
    col,
    is_annexed,
)
from mirrorlens.functions.sql import CURRENT, with_ctes
from mirrorlens.operators.history import config_occurrence_changes, latest_commits
from mirrorlens.operators.snapshot import restrict_versions

# Versioned draft download URL of an asset: https://DOMAIN/api/datasets/ID/
# versions/draft/assets/ASSET/download/ (full match; \z = absolute end).
DRAFT_URL = r"^https://([^/]+)/api/datasets/[0-9]+/versions/draft/assets/([^/?]+)/download/\z"
# Its version-free replacement.
ASSET_URL = "https://$1/api/assets/$2/download/"


def web_rows(whereis: DataFrame) -> DataFrame:
    return whereis.filter(F.col("remote_uuid") == WEB_REMOTE_UUID)


def is_draft_url(url: str | Column = "url") -> Column:
    return F.coalesce(col(url).rlike(DRAFT_URL), F.lit(False))


def draft_url_migration_plan(whereis: DataFrame) -> DataFrame:
    """Replace versioned draft download URLs by version-free asset URLs.

    One row per distinct (dataset_id, key, old_url) of web-remote rows.
    """
    w = web_rows(whereis).filter(is_draft_url("url"))
    return (
        w.select("dataset_id", "key", F.col("url").alias("old_url"))
        .distinct()
        .withColumn("new_url", F.regexp_replace("old_url", DRAFT_URL, ASSET_URL))
    )


def plan_actions(plan: DataFrame) -> DataFrame:
    """Expand a migration plan into ordered unregister/register actions."""
    return plan.select(
        "dataset_id",
        "key",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("step"), F.lit("unregister").alias("action"), F.col("old_url").alias("url")),
                F.struct(F.lit(2).alias("step"), F.lit("register").alias("action"), F.col("new_url").alias("url")),
            )
        ).alias("a"),
    ).select("dataset_id", "key", "a.step", "a.action", "a.url")


def url_plan_apply(whereis: DataFrame) -> DataFrame:
    """Web-remote registry after applying the draft-URL migration plan.

    ``(dataset_id, key, url)`` rows, distinct; a second application changes
    nothing because no URL of the draft form remains.
    """
    w = web_rows(whereis)
    url = F.when(is_draft_url("url"), F.regexp_replace("url", DRAFT_URL, ASSET_URL)).otherwise(
        F.col("url")
    )
    return w.select("dataset_id", "key", url.alias("url")).distinct()


def bucket_url(redirect_url: str | Column, object_version: str | Column) -> Column:
    """Redirect target with its query replaced by ``versionId=<version>``.

    The query is the text from the first '?' up to '#' or the end; a
    fragment is kept; a URL without a query gains one.
    """
    u = col(redirect_url)
    v = col(object_version)
    base = F.regexp_extract(u, r"^([^?#]*)", 1)
    fragment = F.regexp_extract(u, r"^[^#]*(#.*)$", 1)
    return F.when(u.isNull() | v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(base, F.lit("?versionId="), v, fragment)
    )


def download_url(dataset_id: str | Column, asset_id: str | Column, host: str = DEFAULT_API_HOST) -> Column:
    return F.format_string(
        "https://%s/api/datasets/%s/versions/draft/assets/%s/download/",
        F.lit(host),
        col(dataset_id),
        col(asset_id),
    )


def expected_asset_urls(api_assets: DataFrame, host: str = DEFAULT_API_HOST) -> DataFrame:
    """Expected bucket and download URL of every API asset.

    One row per (dataset_id, path, asset_id); when repeated listing rows of
    an asset disagree, the greatest non-null bucket URL is kept, so the
    result does not depend on row order.
    """
    a = api_assets.select(
        "dataset_id",
        "path",
        "asset_id",
        bucket_url("redirect_url", "object_version").alias("bucket_url"),
    )
    return a.groupBy("dataset_id", "path", "asset_id").agg(
        F.max("bucket_url").alias("bucket_url")
    ).select(
        "dataset_id",
        "path",
        "asset_id",
        "bucket_url",
        download_url("dataset_id", "asset_id", host).alias("download_url"),
    )


def unsaved_datasets(worktree_status: DataFrame) -> DataFrame:
    """``dataset_id``: datasets whose working copy has changes that are not
    saved, so that plans should leave them alone.  Ignored files are no change."""
    return worktree_status.where("code != '!!'").select("dataset_id").distinct()


def asset_url_reconcile_plan(
    api_assets: DataFrame,
    raw: DataFrame,
    whereis: DataFrame,
    commits: DataFrame,
    host: str = DEFAULT_API_HOST,
    marker: str = OBSOLETE_STORE_MARKER,
    refuse: DataFrame | None = None,
) -> DataFrame:
    """URL additions and removals for annexed API assets.

    Each annexed file of the current snapshot that the API lists with a
    redirect and object version should carry its bucket URL and draft download
    URL on the web remote: missing ones are added.  URLs on the obsolete store
    are removed (judged on the URLs before additions).  Datasets listed in
    ``refuse`` (``dataset_id``; e.g. with unsaved registry changes) are left
    out.
    """
    files = (
        restrict_versions(raw, latest_commits(commits))
        .filter(is_annexed("backend"))
        .select("dataset_id", "path", "key")
        .distinct()
    )
    assets = (
        api_assets.filter(F.col("redirect_url").isNotNull() & F.col("object_version").isNotNull())
        .select("dataset_id", "path", "asset_id", "redirect_url", "object_version")
        .distinct()
    )
    if refuse is not None:
        assets = assets.join(refuse.select("dataset_id").distinct(), "dataset_id", "left_anti")
    todo = assets.join(files, ["dataset_id", "path"])
    expected = todo.select(
        "dataset_id",
        "path",
        "key",
        F.explode(
            F.array(
                bucket_url("redirect_url", "object_version"),
                download_url("dataset_id", "asset_id", host),
            )
        ).alias("url"),
    )
    current = web_rows(whereis).filter(F.col("url").isNotNull()).select(
        "dataset_id", "key", "url"
    ).distinct()
    adds = expected.join(current, ["dataset_id", "key", "url"], "left_anti").select(
        "dataset_id", "path", F.lit("add").alias("action"), "url"
    )
    keys = todo.select("dataset_id", "path", "key").distinct()
    removes = (
        keys.join(current.filter(F.col("url").contains(marker)), ["dataset_id", "key"])
        .select("dataset_id", "path", F.lit("remove").alias("action"), "url")
    )
    return adds.unionByName(removes).distinct()


def obsolete_url_inventory(whereis: DataFrame, marker: str = OBSOLETE_STORE_MARKER) -> DataFrame:
    """Registry URLs on the obsolete asset store, counted per dataset."""
    w = web_rows(whereis).filter(F.col("url").contains(marker)).select(
        "dataset_id", "key", "url"
    ).distinct()
    per_key = w.groupBy("dataset_id", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("dataset_id").agg(
        F.sum("n").cast("bigint").alias("n_urls"), F.count(F.lit(1)).alias("n_keys")
    )


# Forms of registry URLs, first match wins: any versioned download URL of an
# asset (other than the full draft form), the version-free asset download URL
# and a bucket object URL pinned to an object version.
VERSIONED_URL = r"^https://[^/]+/api/datasets/[0-9]+/versions/[^/]+/assets/[^/?]+/download/"
ASSET_DOWNLOAD_URL = r"^https://[^/]+/api/assets/[^/?]+/download/\z"
PINNED_OBJECT_URL = r"[?&]versionId="


def url_form(url: str | Column = "url", marker: str = OBSOLETE_STORE_MARKER) -> Column:
    """Form of a registry URL: ``draft_download``, ``version_download``,
    ``asset_download``, ``obsolete_store``, ``bucket_versioned`` or ``other``."""
    u = col(url)
    return (
        F.when(u.rlike(DRAFT_URL), F.lit("draft_download"))
        .when(u.rlike(VERSIONED_URL), F.lit("version_download"))
        .when(u.rlike(ASSET_DOWNLOAD_URL), F.lit("asset_download"))
        .when(u.contains(marker), F.lit("obsolete_store"))
        .when(u.rlike(PINNED_OBJECT_URL), F.lit("bucket_versioned"))
        .otherwise(F.lit("other"))
    )


def url_form_inventory(whereis: DataFrame, marker: str = OBSOLETE_STORE_MARKER) -> DataFrame:
    """Web-remote URLs per dataset and URL form: how much of the registry
    still needs migrating (draft and versioned URLs, obsolete store) and how
    much is already in its final form.

    ``dataset_id, form, n_urls, n_keys`` over distinct (key, url) rows.  Keys
    are counted per form in two steps (per key, then per form) so a key with
    many URLs is combined map-side.
    """
    w = (
        web_rows(whereis)
        .filter(F.col("url").isNotNull())
        .select("dataset_id", "key", "url")
        .distinct()
    )
    per_key = w.groupBy("dataset_id", url_form("url", marker).alias("form"), "key").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_key.groupBy("dataset_id", "form").agg(
        F.sum("n").cast("bigint").alias("n_urls"), F.count(F.lit(1)).alias("n_keys")
    )


def embargo_reregister_plan(
    datasets: DataFrame,
    commits: DataFrame,
    raw: DataFrame,
    legacy_remote: str = "legacy-store",
    needle: str = "EMBARGOED",
) -> DataFrame:
    """Move keys off the legacy remote in open, once-embargoed datasets.

    A dataset qualifies when its embargo status (unset = OPEN) is OPEN, its
    remotes include the legacy remote and the number of ``needle``
    occurrences in its config text changed between some commit and the one
    before it.  Every non-null annexed key of its current snapshot moves.
    """
    touched = config_occurrence_changes(commits, needle).select("dataset_id").distinct()
    eligible = (
        datasets.filter(
            (F.coalesce(F.col("embargo_status"), F.lit("OPEN")) == "OPEN")
            & F.coalesce(F.array_contains("remotes", legacy_remote), F.lit(False))
        )
        .select("dataset_id")
        .distinct()
        .join(touched, "dataset_id", "left_semi")
    )
    cur = latest_commits(commits).join(eligible, "dataset_id", "left_semi")
    keys = (
        restrict_versions(raw, cur)
        .filter(is_annexed("backend") & F.col("key").isNotNull())
        .select("dataset_id", "key")
        .distinct()
    )
    return keys.select(
        "dataset_id",
        "key",
        F.lit(legacy_remote).alias("from_source"),
        F.lit("web").alias("to_source"),
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

_DRAFT_RE = "^https://([^/]+)/api/datasets/[0-9]+/versions/draft/assets/([^/?]+)/download/$"
_WEB = "remote_uuid = '00000000-0000-0000-0000-000000000001'"

DRAFT_URL_MIGRATION_PLAN_SQL = f"""
SELECT DISTINCT dataset_id, key, url AS old_url,
  regexp_replace(url, '{_DRAFT_RE}', 'https://\\1/api/assets/\\2/download/') AS new_url
FROM whereis WHERE {_WEB} AND regexp_full_match(url, '{_DRAFT_RE}')"""

URL_PLAN_APPLY_SQL = f"""
SELECT DISTINCT dataset_id, key,
  CASE WHEN regexp_full_match(url, '{_DRAFT_RE}')
       THEN regexp_replace(url, '{_DRAFT_RE}', 'https://\\1/api/assets/\\2/download/')
       ELSE url END AS url
FROM whereis WHERE {_WEB}"""

EXPECTED_ASSET_URLS_SQL = """
SELECT dataset_id, path, asset_id,
  max(CASE WHEN redirect_url IS NOT NULL AND object_version IS NOT NULL
    THEN regexp_extract(redirect_url, '^[^?#]*') || '?versionId=' || object_version
         || coalesce(regexp_extract(redirect_url, '#.*$'), '') END) AS bucket_url,
  'https://api.archive.example/api/datasets/' || dataset_id || '/versions/draft/assets/'
    || asset_id || '/download/' AS download_url
FROM api_assets GROUP BY dataset_id, path, asset_id"""

URL_FORM_INVENTORY_SQL = f"""
WITH w AS (SELECT DISTINCT dataset_id, key, url FROM whereis WHERE {_WEB} AND url IS NOT NULL),
c AS (
  SELECT dataset_id, key, url,
    CASE WHEN regexp_full_match(url, '{_DRAFT_RE}') THEN 'draft_download'
         WHEN regexp_matches(url, '^https://[^/]+/api/datasets/[0-9]+/versions/[^/]+/assets/[^/?]+/download/')
           THEN 'version_download'
         WHEN regexp_full_match(url, '^https://[^/]+/api/assets/[^/?]+/download/') THEN 'asset_download'
         WHEN contains(url, 'legacy-bucket.objects.example/old-assetstore/') THEN 'obsolete_store'
         WHEN regexp_matches(url, '[?&]versionId=') THEN 'bucket_versioned'
         ELSE 'other' END AS form
  FROM w
)
SELECT dataset_id, form, count(*) AS n_urls, count(DISTINCT key) AS n_keys FROM c GROUP BY dataset_id, form"""

OBSOLETE_URL_INVENTORY_SQL = f"""
SELECT dataset_id, count(DISTINCT (key, url)) AS n_urls, count(DISTINCT key) AS n_keys
FROM whereis
WHERE {_WEB} AND contains(url, 'legacy-bucket.objects.example/old-assetstore/')
GROUP BY dataset_id"""

ASSET_URL_RECONCILE_PLAN_SQL = with_ctes(CURRENT) + f""",
files AS (
  SELECT DISTINCT m.dataset_id, m.path, m.key FROM manifest_raw m
  JOIN cur ON m.dataset_id = cur.dataset_id AND m.version_id = cur.version_id
  WHERE coalesce(m.backend, '') <> ''
),
a AS (
  SELECT DISTINCT dataset_id, path, asset_id, redirect_url, object_version FROM api_assets
  WHERE redirect_url IS NOT NULL AND object_version IS NOT NULL
),
t AS (SELECT a.*, f.key FROM a JOIN files f USING (dataset_id, path)),
expected AS (
  SELECT dataset_id, path, key,
    regexp_extract(redirect_url, '^[^?#]*') || '?versionId=' || object_version
      || coalesce(regexp_extract(redirect_url, '#.*$'), '') AS url FROM t
  UNION
  SELECT dataset_id, path, key, 'https://api.archive.example/api/datasets/' || dataset_id
    || '/versions/draft/assets/' || asset_id || '/download/' FROM t
),
cu AS (SELECT DISTINCT dataset_id, key, url FROM whereis WHERE {_WEB} AND url IS NOT NULL)
SELECT DISTINCT e.dataset_id, e.path, 'add' AS action, e.url FROM expected e
WHERE NOT EXISTS (
  SELECT 1 FROM cu WHERE cu.dataset_id = e.dataset_id AND cu.key = e.key AND cu.url = e.url
)
UNION
SELECT DISTINCT k.dataset_id, k.path, 'remove' AS action, cu.url
FROM (SELECT DISTINCT dataset_id, path, key FROM t) k
JOIN cu ON cu.dataset_id = k.dataset_id AND cu.key = k.key
WHERE contains(cu.url, 'legacy-bucket.objects.example/old-assetstore/')"""

EMBARGO_REREGISTER_PLAN_SQL = with_ctes(CURRENT) + """,
c AS (
  SELECT dataset_id, created, log_pos,
    (length(coalesce(config_text, '')) - length(replace(coalesce(config_text, ''), 'EMBARGOED', '')))
      // 9 AS n
  FROM (SELECT DISTINCT dataset_id, committish, created, log_pos, config_text FROM commits)
),
touched AS (
  SELECT DISTINCT dataset_id FROM (
    SELECT dataset_id, n,
      coalesce(lag(n) OVER (PARTITION BY dataset_id ORDER BY created, log_pos), 0) AS prev
    FROM c
  ) WHERE n <> prev
),
eligible AS (
  SELECT dataset_id FROM datasets
  WHERE coalesce(embargo_status, 'OPEN') = 'OPEN' AND list_contains(remotes, 'legacy-store')
    AND dataset_id IN (SELECT dataset_id FROM touched)
)
SELECT DISTINCT m.dataset_id, m.key, 'legacy-store' AS from_source, 'web' AS to_source
FROM manifest_raw m JOIN cur ON m.dataset_id = cur.dataset_id AND m.version_id = cur.version_id
WHERE m.dataset_id IN (SELECT dataset_id FROM eligible)
  AND coalesce(m.backend, '') <> '' AND m.key IS NOT NULL"""
