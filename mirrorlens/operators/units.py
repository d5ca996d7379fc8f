"""Backed-up array units: triage, attach plans and id lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.joins import broadcast_if_small
from mirrorlens.functions.sql import CURRENT, with_ctes
from mirrorlens.operators.history import latest_commits
from mirrorlens.operators.snapshot import restrict_versions

STATES = ("skip_other", "skip_present", "partial_incomplete", "partial_unsaved", "attach")


def path_prefixes(raw: DataFrame) -> DataFrame:
    """Every path and each of its ancestor directories, per dataset.

    ``a/b/c`` yields ``a``, ``a/b`` and ``a/b/c``: a unit path "exists" when
    it equals a manifest path or is a directory above one, which becomes an
    equi-join on this column instead of a prefix (theta) join.  Rows are not
    de-duplicated here; callers match them against the few paths they look
    for first.
    """
    parts = F.split(F.col("path"), "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    return raw.select("dataset_id", F.explode(prefixes).alias("prefix"))


def triage_units(
    units: DataFrame, raw: DataFrame, commits: DataFrame, target: str | None = None
) -> DataFrame:
    """Classify backup units; first matching rule wins.

    ``skip_other`` (owner is not the target, or unknown), ``skip_present``
    (its path exists in the target's current snapshot), ``partial_incomplete``
    (no checksum), ``partial_unsaved`` (a status line not starting with '#'),
    else ``attach``.  ``needs_push`` when unsaved or attach and the branch
    line (first status line) has the word ``gone``.  With ``target=None``
    each unit is judged against its own owner.
    """
    tgt = F.lit(target) if target is not None else F.col("owner")
    u = units.withColumn("target", tgt)
    cur = latest_commits(commits)
    if target is not None:
        cur = cur.filter(F.col("dataset_id") == target)
    # Prefixes of current files are matched against the unit paths (a
    # size-checked broadcast) before de-duplicating, so only matching
    # prefixes are shuffled, not every directory of the archive.
    wanted = broadcast_if_small(u.select("target", "path").distinct())
    present = (
        path_prefixes(restrict_versions(raw, cur))
        .withColumnRenamed("dataset_id", "target")
        .withColumnRenamed("prefix", "path")
        .join(wanted, ["target", "path"], "left_semi")
        .distinct()
        .withColumn("present", F.lit(True))
    )
    j = u.join(present, ["target", "path"], "left")
    lines = F.coalesce(F.col("status_lines"), F.array().cast("array<string>"))
    dirty = F.exists(lines, lambda l: ~l.startswith("#"))
    gone = F.coalesce(F.try_element_at(lines, F.lit(1)).rlike(r"\bgone\b"), F.lit(False))
    state = (
        F.when(F.col("owner").isNull() | (F.col("owner") != F.col("target")), F.lit("skip_other"))
        .when(F.coalesce(F.col("present"), F.lit(False)), F.lit("skip_present"))
        .when(~F.coalesce(F.col("has_checksum"), F.lit(False)), F.lit("partial_incomplete"))
        .when(F.coalesce(dirty, F.lit(False)), F.lit("partial_unsaved"))
        .otherwise(F.lit("attach"))
    )
    return j.withColumn("state", state).select(
        "unit_id",
        "owner",
        "path",
        "url",
        "commit_date",
        "state",
        (F.col("state").isin("partial_unsaved", "attach") & gone).alias("needs_push"),
    )


def partial_unit_triage(
    units: DataFrame, raw: DataFrame, commits: DataFrame, target: str
) -> DataFrame:
    """``unit_id, state, needs_push`` for units judged against ``target``."""
    return triage_units(units, raw, commits, target).select("unit_id", "state", "needs_push")


def unit_state_summary(units: DataFrame, raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Units per owner and state (each judged against its own owner)."""
    t = triage_units(units, raw, commits, None)
    return t.groupBy("owner", "state").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count_if("needs_push").alias("n_push"),
    )


# States of units that are backed up but not yet attached to their dataset.
BACKLOG_STATES = ("partial_incomplete", "partial_unsaved", "attach")


def unit_backup_backlog(units: DataFrame, raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Backed-up units of each owner dataset still waiting to be attached.

    ``owner, n_backlog, n_incomplete, n_unsaved, n_ready, oldest_commit``:
    units judged against their own owner whose state is incomplete,
    unsaved or ready to attach, and the earliest last-commit time among
    them (``commit_date`` text with its offset, as an instant).
    """
    t = triage_units(units, raw, commits, None).filter(F.col("state").isin(*BACKLOG_STATES))
    when = F.try_to_timestamp(F.col("commit_date"), F.lit("yyyy-MM-dd HH:mm:ss xx"))
    return t.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_backlog"),
        F.count_if(F.col("state") == "partial_incomplete").alias("n_incomplete"),
        F.count_if(F.col("state") == "partial_unsaved").alias("n_unsaved"),
        F.count_if(F.col("state") == "attach").alias("n_ready"),
        F.min(when).alias("oldest_commit"),
    )


def loose_unit_attach_plan(units: DataFrame) -> DataFrame:
    """The save row that attaches each unit at its path.

    ``unit`` is the last non-empty segment of the backup URL; the message is
    the backup tool's own commit message for an attached unit.
    """
    unit = F.nullif(F.regexp_extract(F.col("url"), r"([^/]+)/*$", 1), F.lit(""))
    return units.select(
        "unit_id",
        unit.alias("unit"),
        "path",
        F.col("commit_date").alias("author_date"),
        F.concat(F.lit("[snapbackup] Backed up unit "), unit, F.lit(" to "), F.col("path")).alias(
            "message"
        ),
    )


def unit_ids_by_path(api_assets: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve requested paths to array-unit ids, keeping request order.

    ``requests``: ``dataset_id, ordinal, path`` (paths may repeat).  Returns
    ``(resolved, conflicts)``: one row per request (``ordinal, path, zarr``;
    zarr null when the path is not listed) except requests whose path has
    several distinct ids, which are returned as ``conflicts`` instead.
    """
    ids = (
        api_assets.filter(F.col("zarr").isNotNull())
        .select("dataset_id", "path", "zarr")
        .distinct()
        .groupBy("dataset_id", "path")
        .agg(F.min("zarr").alias("zarr"), F.count(F.lit(1)).alias("n_ids"))
    )
    j = requests.join(ids, ["dataset_id", "path"], "left")
    ok = F.coalesce(F.col("n_ids"), F.lit(0)) <= 1
    resolved = j.filter(ok).select(F.col("ordinal").cast("int"), "path", "zarr")
    conflicts = j.filter(~ok).select("dataset_id", F.col("ordinal").cast("int"), "path", "n_ids")
    return resolved, conflicts


def unit_sync_selection(api_assets: DataFrame, requests: DataFrame) -> DataFrame:
    """First listed asset (least path) of each requested unit id.

    ``requests``: ``dataset_id, zarr``.  One row per distinct requested id:
    ``zarr, matched_path, found``.
    """
    req = requests.select("dataset_id", "zarr").distinct()
    first = (
        api_assets.filter(F.col("zarr").isNotNull())
        .join(req, ["dataset_id", "zarr"], "left_semi")
        .groupBy("dataset_id", "zarr")
        .agg(F.min("path").alias("matched_path"))
    )
    return req.join(first, ["dataset_id", "zarr"], "left").select(
        "zarr", "matched_path", F.col("matched_path").isNotNull().alias("found")
    )


def last_path_segment(url: Column) -> Column:
    """The last non-empty segment of a URL's path, without query and fragment; null without one."""
    path = F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return F.nullif(F.regexp_extract(path, r"([^/]+)/*$", 1), F.lit(""))


def array_store_backup_plan(api_assets: DataFrame, config_lines: DataFrame, units: DataFrame) -> DataFrame:
    """How far the backup of every listed array store has come.

    ``dataset_id, zarr, state, paths, size``.  A store is ``attached`` when
    the submodule config of its own dataset has a backup URL that ends in its
    id, else ``awaiting`` when a backup unit has its id, whoever owns it, else
    ``missing``.
    """
    stores = api_assets.where("zarr is not null").groupBy("dataset_id", "zarr").agg(
        F.array_sort(F.collect_set("path")).alias("paths"), F.max("size").alias("size")
    )
    url = F.regexp_extract(F.regexp_replace("line", r"^\s+|\s+$", ""), r"^url = (.+)$", 1)
    owner = F.regexp_extract("file", r"^([^/]+)/\.gitmodules\z", 1)
    attached = config_lines.select(owner.alias("dataset_id"), last_path_segment(url).alias("zarr"), F.lit(True).alias("attached"))
    backed_up = units.select(F.col("unit_id").alias("zarr"), F.lit(True).alias("backed_up")).distinct()
    known = stores.join(attached.where("zarr is not null").distinct(), ["dataset_id", "zarr"], "left").join(backed_up, "zarr", "left")
    state = F.when(F.col("attached"), "attached").when(F.col("backed_up"), "awaiting").otherwise("missing")
    return known.select("dataset_id", "zarr", state.alias("state"), "paths", "size")


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

LOOSE_UNIT_ATTACH_PLAN_SQL = """
SELECT unit_id, nullif(regexp_extract(url, '([^/]+)/*$', 1), '') AS unit, path,
  commit_date AS author_date,
  '[snapbackup] Backed up unit ' || nullif(regexp_extract(url, '([^/]+)/*$', 1), '')
    || ' to ' || path AS message
FROM units"""


def _triage_sql(target: str | None) -> str:
    tgt = f"'{target}'" if target is not None else "u.owner"
    return with_ctes(CURRENT) + f"""
, present AS (
  SELECT DISTINCT u.unit_id
  FROM units u JOIN cur c ON c.dataset_id = {tgt}
  JOIN manifest_raw m ON m.dataset_id = c.dataset_id AND m.version_id = c.version_id
  WHERE m.path = u.path OR starts_with(m.path, u.path || '/')
), t AS (
  SELECT u.unit_id, u.owner,
    CASE WHEN u.owner IS NULL OR u.owner <> {tgt} THEN 'skip_other'
         WHEN p.unit_id IS NOT NULL THEN 'skip_present'
         WHEN NOT coalesce(u.has_checksum, false) THEN 'partial_incomplete'
         WHEN len(list_filter(u.status_lines, lambda x: NOT starts_with(x, '#'))) > 0
           THEN 'partial_unsaved'
         ELSE 'attach' END AS state,
    coalesce(regexp_matches(u.status_lines[1], '\\bgone\\b'), false) AS gone
  FROM units u LEFT JOIN present p ON p.unit_id = u.unit_id
)"""


PARTIAL_UNIT_TRIAGE_SQL = _triage_sql("000001") + """
SELECT unit_id, state, state IN ('partial_unsaved', 'attach') AND gone AS needs_push FROM t"""

UNIT_STATE_SUMMARY_SQL = _triage_sql(None) + """
SELECT owner, state, count(*) AS n_units,
  count(*) FILTER (WHERE state IN ('partial_unsaved', 'attach') AND gone) AS n_push
FROM t GROUP BY ALL"""

UNIT_BACKUP_BACKLOG_SQL = _triage_sql(None) + """
SELECT t.owner, count(*) AS n_backlog,
  count(*) FILTER (WHERE t.state = 'partial_incomplete') AS n_incomplete,
  count(*) FILTER (WHERE t.state = 'partial_unsaved') AS n_unsaved,
  count(*) FILTER (WHERE t.state = 'attach') AS n_ready,
  min(try_strptime(u.commit_date, '%Y-%m-%d %H:%M:%S %z')) AS oldest_commit
FROM t JOIN units u ON u.unit_id = t.unit_id
WHERE t.state IN ('partial_incomplete', 'partial_unsaved', 'attach')
GROUP BY t.owner"""

ARRAY_STORE_BACKUP_PLAN_SQL = r"""
WITH u AS (
  SELECT DISTINCT file, list_filter(string_split(substr(trim(line, E' \t\n\r'), 7), '/'), lambda x: x <> '')[-1] AS zarr
  FROM config_lines WHERE starts_with(trim(line, E' \t\n\r'), 'url = ')
)
SELECT dataset_id, zarr,
  CASE WHEN (dataset_id || '/.gitmodules', zarr) IN (SELECT (file, zarr) FROM u) THEN 'attached'
       WHEN zarr IN (SELECT unit_id FROM units) THEN 'awaiting' ELSE 'missing' END AS state,
  list_sort(list(DISTINCT path)) AS paths, max(size) AS size
FROM api_assets WHERE zarr IS NOT NULL GROUP BY dataset_id, zarr"""
