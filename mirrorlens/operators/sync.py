"""Mirror against listing: what the next update has to add, replace or delete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.columns import IGNORED_TOP_LEVEL, is_annexed, top_component
from mirrorlens.functions.sql import CURRENT, with_ctes
from mirrorlens.operators.history import latest_commits
from mirrorlens.operators.snapshot import restrict_versions


def key_digest(key: Column) -> Column:
    """The content hash in an annex key: the text after ``--`` up to the next dot; null without one."""
    return F.nullif(F.regexp_extract(key, r"--([^.]*)", 1), F.lit(""))


def mirror_sync_plan(api_assets: DataFrame, raw: DataFrame, commits: DataFrame) -> DataFrame:
    """The files to add, update or delete so that each mirror matches its listing.

    ``dataset_id, path, action, size``: ``size`` is the greatest listed size,
    null for deletions.  Sizes and digests count only where both sides know
    them.  A path listed more than once is up to date if any of its rows
    agrees with the mirrored file.  Datasets that the listing lacks altogether
    get no actions, so a failed listing never empties a mirror;
    :func:`unlisted_datasets` names them.
    """
    asset_path = ~top_component("path").isin(*IGNORED_TOP_LEVEL)
    listed = api_assets.where(asset_path).select("dataset_id", "path", "size", F.lower("digest").alias("digest")).distinct()
    mirrored = restrict_versions(raw, latest_commits(commits)).where(asset_path).select(
        "dataset_id",
        "path",
        F.when(is_annexed("backend"), F.col("bytesize")).otherwise(F.col("blob_size")).alias("mirrored_size"),
        F.lower(key_digest(F.col("key"))).alias("mirrored_digest"),
        F.lit(True).alias("mirrored"),
    ).distinct()

    unequal = lambda a, b: F.coalesce(F.col(a) != F.col(b), F.lit(False))
    differs = unequal("size", "mirrored_size") | unequal("digest", "mirrored_digest")
    compared = listed.join(mirrored, ["dataset_id", "path"], "left").groupBy("dataset_id", "path").agg(
        F.bool_or(F.coalesce("mirrored", F.lit(False))).alias("mirrored"),
        F.bool_and(differs).alias("differs"),
        F.max("size").alias("size"),
    )
    wanted = compared.where("differs or not mirrored").select(
        "dataset_id", "path", F.when(F.col("mirrored"), "update").otherwise("add").alias("action"), "size"
    )
    gone = (
        mirrored.join(listed, ["dataset_id", "path"], "left_anti")
        .join(api_assets.select("dataset_id").distinct(), "dataset_id", "left_semi")
        .select("dataset_id", "path", F.lit("delete").alias("action"), F.lit(None).cast("bigint").alias("size"))
    )
    return wanted.unionByName(gone)


def unlisted_datasets(api_assets: DataFrame, commits: DataFrame) -> DataFrame:
    """``dataset_id, version_id, created``: mirrored datasets that the listing
    does not know, with their last commit."""
    return latest_commits(commits).join(api_assets.select("dataset_id").distinct(), "dataset_id", "left_anti")


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

MIRROR_SYNC_PLAN_SQL = with_ctes(CURRENT) + """
, m AS (
  SELECT DISTINCT m.dataset_id, m.path,
    CASE WHEN coalesce(backend, '') <> '' THEN bytesize ELSE blob_size END AS size,
    CASE WHEN contains(key, '--') THEN lower(split_part(substr(key, strpos(key, '--') + 2), '.', 1)) END AS digest
  FROM manifest_raw m JOIN cur c ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  WHERE m.dataset_id IN (SELECT dataset_id FROM api_assets)
), a AS (
  SELECT dataset_id, path, max(size) AS size, list({'size': size, 'digest': lower(digest)}) AS listings
  FROM api_assets GROUP BY ALL
), j AS (
  SELECT coalesce(a.dataset_id, m.dataset_id) AS dataset_id, coalesce(a.path, m.path) AS path, a.size,
    CASE WHEN m.path IS NULL THEN 'add' WHEN a.path IS NULL THEN 'delete'
         WHEN len(list_filter(listings, lambda x:
           coalesce(x.size = m.size, true) AND coalesce(x.digest = m.digest, true))) = 0 THEN 'update' END AS action
  FROM a FULL JOIN m ON a.dataset_id = m.dataset_id AND a.path = m.path
)
SELECT dataset_id, path, action, size FROM j
WHERE action IS NOT NULL
  AND split_part(path, '/', 1) NOT IN ('.archive', '.meta', '.gitattributes', 'dataset.yaml')"""
