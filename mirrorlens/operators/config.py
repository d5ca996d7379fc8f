"""Configuration files and dataset lists: submodule blocks, statuses, shards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A submodule block header: [submodule "NAME"] with optional trailing space.
SUBMODULE_HEADER = r'^\[submodule "(.+)"\]\s*\z'

# Datasets backed up by their own job instead of the hourly update shard.
DEFAULT_HEAVY_IDS = ("000001",)


def config_blocks(config_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split config files into blocks: a header line plus the lines after it.

    Returns ``(blocks, bad_files)``; ``blocks`` has ``file, block_no, name,
    block`` (lines joined with newline in line order), ``bad_files`` the files
    with text before their first header (they give no blocks).

    Block numbers come from a running count of headers over each file's lines
    (a window per file: config files are small, one task holds one file).
    """
    lines = config_lines.dropDuplicates(["file", "line_no"])
    is_header = F.coalesce(F.col("line").rlike(SUBMODULE_HEADER), F.lit(False))
    w = Window.partitionBy("file").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = lines.select(
        "file",
        "line_no",
        "line",
        F.when(is_header, F.regexp_extract("line", SUBMODULE_HEADER, 1)).alias("header_name"),
        F.sum(is_header.cast("int")).over(w).alias("block_no"),
    )
    bad = numbered.filter(F.col("block_no") == 0).select("file").distinct()
    good = numbered.join(bad, "file", "left_anti")
    blocks = good.groupBy("file", "block_no").agg(
        F.max("header_name").alias("name"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"),
    )
    return (
        blocks.select(
            "file",
            "block_no",
            "name",
            F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("block"),
        ),
        bad,
    )


def gitmodules_dedup(config_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the first block of each submodule name, blocks sorted by name.

    Returns ``(blocks, bad_files)`` with ``blocks``: ``file, name, block,
    ordinal`` (1-based rank of the name in code-point order).
    """
    blocks, bad = config_blocks(config_lines)
    first = blocks.groupBy("file", "name").agg(
        F.min_by("block", "block_no").alias("block")
    )
    w = Window.partitionBy("file").orderBy("name")
    return (
        first.select(
            "file", "name", "block", F.row_number().over(w).cast("int").alias("ordinal")
        ),
        bad,
    )


def submodules(config_lines: DataFrame) -> DataFrame:
    """``dataset_id, name, path, url, unit_id``: the submodules that each
    dataset's config names, with their settings (null where not set).

    The first block of a name counts, and in it the last of equal settings,
    whose names ignore case.  Lines that are neither header nor setting, and
    lines before the first header, are passed over.
    """
    header = F.regexp_extract("line", SUBMODULE_HEADER, 1)
    so_far = Window.partitionBy("file").orderBy("line_no")
    lines = config_lines.dropDuplicates(["file", "line_no"]).select(
        "file", "line_no", "line", F.when(F.col("line").rlike(SUBMODULE_HEADER), F.struct("line_no", header.alias("name"))).alias("header")
    )
    setting = r"^\s*([^=]*?)\s*=\s*(.*?)\s*\z"
    placed = lines.select(
        "file", "line_no", F.last("header", ignorenulls=True).over(so_far).alias("block"),
        F.when(F.col("header").isNull(), F.lower(F.regexp_extract("line", setting, 1))).alias("field"),
        F.regexp_extract("line", setting, 2).alias("value"),
    )
    value = lambda field: F.max_by("value", F.when(F.col("field") == field, F.col("line_no")))
    blocks = placed.where("block is not null").groupBy("file", "block").agg(
        F.struct(value("path").alias("path"), value("url").alias("url"), value("unit-id").alias("unit_id")).alias("settings")
    )
    first = blocks.groupBy(F.substring_index("file", "/", 1).alias("dataset_id"), F.col("block.name").alias("name")).agg(
        F.min_by("settings", "block.line_no").alias("settings")
    )
    return first.select("dataset_id", "name", "settings.*")


def rewritten_config_text(deduped: DataFrame) -> DataFrame:
    """Whole rewritten file text per file: blocks in ordinal order."""
    return deduped.groupBy("file").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("ordinal", "block"))),
                lambda x: x["block"],
            ),
            "\n",
        ).alias("text")
    )


def access_status_listing(datasets: DataFrame, pattern: str) -> DataFrame:
    """Datasets whose access status contains a match of ``pattern``."""
    return (
        datasets.filter(F.coalesce(F.col("access_status").rlike(pattern), F.lit(False)))
        .select("dataset_id")
        .distinct()
    )


def update_shard_assignment(
    datasets: DataFrame, heavy_ids: Iterable[str] = DEFAULT_HEAVY_IDS
) -> DataFrame:
    """Regular hourly shard versus the heavy shard run by separate jobs."""
    heavy = list(heavy_ids)
    return datasets.select("dataset_id").distinct().select(
        "dataset_id",
        F.when(F.col("dataset_id").isin(*heavy), F.lit("heavy"))
        .otherwise(F.lit("regular"))
        .alias("shard"),
    )


# --------------------------------------------------------------------------
# Test SQL (DuckDB dialect over the input tables) stating the same results
# --------------------------------------------------------------------------

ACCESS_STATUS_LISTING_SQL = """
SELECT DISTINCT dataset_id FROM datasets
WHERE access_status IS NOT NULL AND regexp_matches(access_status, 'open')"""

UPDATE_SHARD_ASSIGNMENT_SQL = """
SELECT DISTINCT dataset_id,
  CASE WHEN dataset_id IN ('000001') THEN 'heavy' ELSE 'regular' END AS shard
FROM datasets"""

GITMODULES_DEDUP_SQL = r"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM config_lines),
n AS (
  SELECT *, regexp_full_match(line, '\[submodule "(.+)"\]\s*') AS is_header,
    sum(CASE WHEN regexp_full_match(line, '\[submodule "(.+)"\]\s*') THEN 1 ELSE 0 END)
      OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_no
  FROM l
), good AS (
  SELECT * FROM n WHERE file NOT IN (SELECT file FROM n WHERE block_no = 0)
), b AS (
  SELECT file, block_no,
    max(CASE WHEN is_header THEN regexp_extract(line, '\[submodule "(.+)"\]', 1) END) AS name,
    string_agg(line, chr(10) ORDER BY line_no) AS block
  FROM good GROUP BY file, block_no
), f AS (
  SELECT file, name, arg_min(block, block_no) AS block FROM b GROUP BY file, name
)
SELECT file, name, block,
  CAST(row_number() OVER (PARTITION BY file ORDER BY name) AS INTEGER) AS ordinal
FROM f"""
