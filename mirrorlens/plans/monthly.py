"""Monthly upload reports: what each dataset gained, lost and published per month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.columns import commit_order, decimal_size, month_in, without_scheme
from mirrorlens.functions.sql import BACKUP, CURRENT, NORMALIZED, PAIR_DELTAS, PAIR_KEYS, with_ctes
from mirrorlens.operators.history import backup_commits, in_window, latest_commits
from mirrorlens.operators.snapshot import pair_deltas
from mirrorlens.plans.tables import publish_and_read, publish_text

DEFAULT_ZONE = "America/New_York"
DELTAS = ("added_qty", "added_bytes", "removed_qty", "removed_bytes")


def archive_ids(dataset_md: DataFrame, commits: DataFrame) -> DataFrame:
    """``dataset_id, archive_id``: each dataset's identifier at its last commit, without its scheme."""
    current = latest_commits(commits).select("dataset_id", "version_id")
    return dataset_md.join(current, ["dataset_id", "version_id"], "left_semi").select(
        "dataset_id", without_scheme("identifier").alias("archive_id")
    ).distinct()


def monthly_upload_reports(
    commits: DataFrame,
    tags: DataFrame,
    raw: DataFrame,
    dataset_md: DataFrame,
    from_ts: datetime | str | None = None,
    to_ts: datetime | str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Net change of every dataset over each calendar month of ``zone``.

    ``dataset_id, month, archive_id, n_commits, first_commit, last_commit,
    added_qty, added_bytes, removed_qty, removed_bytes, versions`` for months
    with a backup commit or a published version in ``[from_ts, to_ts)``.  The
    month's first and last backup snapshots are compared by content key; with
    fewer than two there is nothing to compare.  Bounds without an offset are
    wall times in ``zone``.

    A commit belongs to one month, so all months of all datasets are compared
    in one pass over the manifest.
    """
    inside = in_window(F.col("created"), from_ts, to_ts, zone)
    month = month_in("created", zone).alias("month")

    ends = backup_commits(commits).where(inside).groupBy("dataset_id", month).agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.min_by("committish", commit_order()).alias("from_version"),
        F.max_by("committish", commit_order()).alias("to_version"),
    )
    pairs = ends.where("n_commits >= 2").select("dataset_id", F.col("month").alias("pair_id"), "from_version", "to_version")
    deltas = pair_deltas(raw, pairs, subjects=False).select(
        "dataset_id",
        F.col("pair_id").alias("month"),
        F.col("from_version").alias("first_commit"),
        F.col("to_version").alias("last_commit"),
        *DELTAS,
    )
    versions = tags.dropDuplicates(["dataset_id", "tag"]).where(inside).groupBy("dataset_id", month).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("created", "tag"))), lambda v: v["tag"]).alias("versions")
    )
    months = ends.select("dataset_id", "month", "n_commits").join(versions, ["dataset_id", "month"], "full")
    return (
        months.join(deltas, ["dataset_id", "month"], "left")
        .join(archive_ids(dataset_md, commits), "dataset_id", "left")
        .select(
            "dataset_id", "month", "archive_id",
            F.coalesce("n_commits", F.lit(0)).alias("n_commits"),
            "first_commit", "last_commit", *DELTAS,
            F.coalesce("versions", F.array().cast("array<string>")).alias("versions"),
        )
    )


def _markdown(months: Column) -> Column:
    def row(m: Column) -> Column:
        change = lambda qty, size: F.when(
            m["n_commits"] >= 2, F.concat(m[qty].cast("string"), F.lit(" ("), decimal_size(m[size]), F.lit(")"))
        ).otherwise("")
        cells = (
            F.date_format(m["month"], "yyyy-MM"), m["n_commits"].cast("string"), change("added_qty", "added_bytes"),
            change("removed_qty", "removed_bytes"), F.array_join(m["versions"], ", "),
        )
        return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |\n"))

    head = "| month | backups | files added | files removed | published |\n| --- | ---: | ---: | ---: | --- |\n"
    title = F.concat(F.lit("# Dataset "), F.coalesce("archive_id", "dataset_id"), F.lit("\n\n"))
    return F.concat(title, F.lit(head), F.array_join(F.transform(months, row), ""))


def _json(months: Column) -> Column:
    return F.to_json(F.struct("dataset_id", "archive_id", months.alias("months")), {"ignoreNullFields": "false"})


def _yaml(months: Column) -> Column:
    def block(m: Column) -> Column:
        text = lambda v: F.coalesce(F.concat(F.lit('"'), v, F.lit('"')), F.lit("null"))
        fields = {
            "month": F.date_format(m["month"], "yyyy-MM-dd"), "n_commits": m["n_commits"].cast("string"),
            "first_commit": text(m["first_commit"]), "last_commit": text(m["last_commit"]),
            **{d: F.coalesce(m[d].cast("string"), F.lit("null")) for d in DELTAS}, "versions": F.to_json(m["versions"]),
        }
        return F.concat(F.lit("  - "), F.concat_ws("\n    ", *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items())), F.lit("\n"))

    name = lambda c: F.coalesce(F.concat(F.lit('"'), F.col(c), F.lit('"')), F.lit("null"))
    return F.concat(
        F.lit("dataset_id: "), name("dataset_id"), F.lit("\narchive_id: "), name("archive_id"),
        F.lit("\nmonths:\n"), F.array_join(F.transform(months, block), ""),
    )


RENDERERS = {"markdown": _markdown, "json": _json, "yaml": _yaml}


def render_monthly(reports: DataFrame, layout: str = "markdown") -> DataFrame:
    """``dataset_id, text``: each dataset's months in order, as one markdown, JSON or YAML document."""
    if layout not in RENDERERS:
        raise ValueError(f"unknown layout {layout!r}; choose one of {', '.join(RENDERERS)}")
    fields = [c for c in reports.columns if c not in ("dataset_id", "archive_id")]
    grouped = reports.groupBy("dataset_id", "archive_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("months"))
    return grouped.select("dataset_id", RENDERERS[layout](F.col("months")).alias("text"))


def run_monthly_upload_reports(reports: DataFrame, out: str, layout: str = "markdown") -> DataFrame:
    """Write the report table, and each dataset's months as a document in ``layout``."""
    written = publish_and_read(reports, f"{out}/reports")
    publish_text(render_monthly(written, layout), f"{out}/{layout}", "text", ["dataset_id"])
    return written


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

_MONTHS = """
bm AS (
  SELECT dataset_id, CAST(date_trunc('month', timezone('America/New_York', created)) AS DATE) AS month,
    committish, created, log_pos FROM bc
), ends AS (
  SELECT dataset_id, month, count(*) AS n_commits, arg_min(committish, (created, log_pos)) AS from_version,
    arg_max(committish, (created, log_pos)) AS to_version FROM bm GROUP BY ALL
), pairs AS (
  SELECT dataset_id, from_version, to_version FROM ends WHERE n_commits >= 2
)"""

MONTHLY_UPLOAD_REPORTS_SQL = with_ctes(NORMALIZED, BACKUP, CURRENT, _MONTHS, PAIR_KEYS, PAIR_DELTAS) + """
, v AS (
  SELECT dataset_id, CAST(date_trunc('month', timezone('America/New_York', created)) AS DATE) AS month,
    list(tag ORDER BY created, tag) AS versions
  FROM (SELECT DISTINCT dataset_id, tag, created FROM tags) GROUP BY ALL
), a AS (
  SELECT DISTINCT d.dataset_id, CASE WHEN strpos(substr(identifier, 2), ':') > 0
    THEN substr(identifier, strpos(substr(identifier, 2), ':') + 2) ELSE identifier END AS archive_id
  FROM dataset_md d JOIN cur ON d.dataset_id = cur.dataset_id AND d.version_id = cur.version_id
), m AS (
  SELECT coalesce(e.dataset_id, v.dataset_id) AS dataset_id, coalesce(e.month, v.month) AS month,
    coalesce(n_commits, 0) AS n_commits, from_version, to_version, coalesce(versions, []) AS versions
  FROM ends e FULL JOIN v ON e.dataset_id = v.dataset_id AND e.month = v.month
)
SELECT m.dataset_id, month, archive_id, n_commits, pd.from_version AS first_commit, pd.to_version AS last_commit,
  added_qty, added_bytes, removed_qty, removed_bytes, versions
FROM m LEFT JOIN pd ON n_commits >= 2 AND pd.dataset_id = m.dataset_id
  AND pd.from_version = m.from_version AND pd.to_version = m.to_version
LEFT JOIN a ON a.dataset_id = m.dataset_id"""
