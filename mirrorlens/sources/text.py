"""Readers for the mirror's raw text and JSON files.

Before they become Parquet tables, the inputs come as files: tag listings,
per-dataset JSON documents found by scanning dataset folders, registry
dumps (one JSON object per key), submodule config files, flat config
listings and user request lists.  These readers turn such files into the
rows the operators take, with Spark's file sources: the dataset of a file is
taken from its path (``_metadata.file_path``), never from a driver-side
listing, and every file is read by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlens.sources.hidden import read_folder_files
from mirrorlens.sources.schemas import TAGS, WHEREIS

# A dataset folder name: exactly six digits.
DATASET_ID = r"^[0-9]{6}\z"


def _file() -> F.Column:
    """Path of the file each row was read from."""
    return F.col("_metadata.file_path")


def _segment_after(root: str, depth: int = 0) -> F.Column:
    """Path segment ``depth`` levels below ``root`` of each file's path."""
    base = root.rstrip("/").split("://")[-1].lstrip("/")
    rel = F.regexp_extract(_file(), "(?:^|/)" + _quote(base) + r"/(.*)$", 1)
    return F.split(rel, "/").getItem(depth)


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)


def _lines(text: F.Column) -> F.Column:
    """Lines of a whole text; a final line terminator ends the last line
    rather than starting an empty one."""
    body = F.regexp_replace(text, r"\r?\n\z", "")
    return F.split(body, r"\r?\n")


def read_dataset_documents(spark: SparkSession, root: str, relative_path: str) -> DataFrame:
    """``dataset_id, text``: the file ``<root>/<ID>/<relative_path>`` of every
    dataset folder whose name is six digits.

    Folders without the file are simply absent (the glob finds nothing
    there); other folder names are skipped.  Each file is one row read
    whole, which suits per-dataset documents such as the asset list.
    """
    df = spark.read.text(f"{root.rstrip('/')}/*/{relative_path}", wholetext=True)
    ds = _segment_after(root, 0)
    return df.select(ds.alias("dataset_id"), F.col("value").alias("text")).filter(
        F.col("dataset_id").rlike(DATASET_ID)
    )


def read_asset_documents(
    spark: SparkSession, root: str, relative_path: str, version_id: str | None = None
) -> DataFrame:
    """Asset metadata documents of the datasets' working copies as
    ``asset_md`` rows (``version_id`` as given, e.g. the checked-out commit)."""
    docs = read_dataset_documents(spark, root, relative_path)
    return docs.select(
        "dataset_id", F.lit(version_id).cast("string").alias("version_id"),
        F.col("text").alias("assets_json"),
    )


def read_config_files(spark: SparkSession, root: str, relative_path: str) -> DataFrame:
    """``config_lines`` rows (``file, line_no, line``) of every
    ``<root>/*/<relative_path>`` file, such as ``.gitmodules``; ``file`` is
    the path below ``root`` and ``line_no`` counts from 1."""
    rows = read_folder_files(spark, root, relative_path).select(
        "file", F.posexplode(_lines(F.col("text"))).alias("pos", "line")
    )
    return rows.select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_tag_lines(spark: SparkSession, path: str, dataset_pattern: str = r"([0-9]{6})[^/]*$") -> DataFrame:
    """Tag listings as ``tags`` rows.

    Each line is ``<ISO-8601 creation time with offset> <tag name>`` (split
    at the first space, so names keep any later spaces), one listing file
    per dataset whose id is the first group of ``dataset_pattern`` matched
    against the file name.  A listing names no commit, so the tag itself is the
    ``committish``: manifests listed at a tag carry its name.
    """
    df = spark.read.text(path)
    parts = F.split(F.col("value"), " ", 2)
    stamp = parts.getItem(0)
    offset = F.regexp_extract(stamp, r"([+-][0-9]{2}):?([0-9]{2})$", 0)
    tz = F.when(stamp.endswith("Z"), F.lit("+0000")).otherwise(F.regexp_replace(offset, ":", ""))
    rows = df.filter(F.trim("value") != "").select(
        F.regexp_extract(_file(), dataset_pattern, 1).alias("dataset_id"),
        parts.getItem(1).alias("tag"),
        parts.getItem(1).alias("committish"),
        F.to_timestamp(stamp).alias("created"),
        tz.alias("tz_offset"),
    )
    return rows.select(*[f.name for f in TAGS.fields])


_ANNEX_WHEREIS = (
    "key string, file string, "
    "whereis array<struct<uuid:string, description:string, urls:array<string>>>"
)


def _registry_lines(spark: SparkSession, path: str, dataset_pattern: str) -> DataFrame:
    """``dataset_id, line, r``: each line of registry dumps with its parsed entry; ``r.broken`` where it does not parse."""
    options = {"columnNameOfCorruptRecord": "broken"}
    return spark.read.text(path).filter(F.trim("value") != "").select(
        F.regexp_extract(_file(), dataset_pattern, 1).alias("dataset_id"),
        F.col("value").alias("line"),
        F.from_json("value", _ANNEX_WHEREIS + ", broken string", options).alias("r"),
    )


def broken_registry_lines(
    spark: SparkSession, path: str, dataset_pattern: str = r"([0-9]{6})[^/]*$"
) -> DataFrame:
    """``dataset_id, line``: the lines of registry dumps that :func:`read_registry_dump` cannot read."""
    return _registry_lines(spark, path, dataset_pattern).filter("r.broken is not null").select("dataset_id", "line")


def read_registry_dump(
    spark: SparkSession, path: str, dataset_pattern: str = r"([0-9]{6})[^/]*$"
) -> DataFrame:
    """``whereis`` rows from JSON-lines registry dumps.

    Each line describes one key: ``{"key", "file", "whereis": [{"uuid",
    "description", "urls": [...]}]}``; the dataset id comes from the dump's
    file name.  One row per key, remote and URL, and one row with a null URL
    for a remote that holds the key without URLs.  Lines that do not parse
    give no rows; :func:`broken_registry_lines` returns them.
    """
    lines = _registry_lines(spark, path, dataset_pattern).filter("r.broken is null")
    remotes = lines.select("dataset_id", "r.key", F.explode("r.whereis").alias("r"))
    rows = remotes.select(
        "dataset_id",
        "key",
        F.col("r.uuid").alias("remote_uuid"),
        F.col("r.description").alias("remote_name"),
        F.explode_outer("r.urls").alias("url"),
    )
    return rows.select(*[f.name for f in WHEREIS.fields])


def read_config_entries(spark: SparkSession, path: str) -> DataFrame:
    """Flat ``section.name.attribute=value`` config listings as
    ``file, section, name, attribute, value``; the name may contain dots."""
    df = spark.read.text(path)
    pat = r"^([^.=]+)\.(.*)\.([^.=]+)=(.*)$"
    v = F.col("value")
    return df.filter(v.rlike(pat)).select(
        _file().alias("file"),
        F.regexp_extract(v, pat, 1).alias("section"),
        F.regexp_extract(v, pat, 2).alias("name"),
        F.regexp_extract(v, pat, 3).alias("attribute"),
        F.regexp_extract(v, pat, 4).alias("value"),
    )


def read_request_list(spark: SparkSession, path: str, dataset_id: str) -> DataFrame:
    """A user's request list (one path or id per line) as ``dataset_id,
    ordinal, value`` with the line's 1-based position.

    Request lists are written by hand or by a script and stay small, so each
    file is read whole to keep its line order; blank lines are skipped but
    still count as positions.
    """
    df = spark.read.text(path, wholetext=True)
    rows = df.select(F.posexplode(_lines(F.col("value"))).alias("pos", "value"))
    return rows.filter(F.trim("value") != "").select(
        F.lit(dataset_id).alias("dataset_id"),
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.trim("value").alias("value"),
    )


def read_metadata_documents(
    spark: SparkSession, root: str, relative_path: str = "dataset.yaml", version_id: str | None = None
) -> DataFrame:
    """Typed ``dataset_md`` rows from each dataset folder's YAML metadata
    file, parsed once here in Arrow batches (see
    :func:`mirrorlens.sources.ingest.parse_metadata_documents`)."""
    from mirrorlens.sources.ingest import parse_metadata_documents

    docs = read_dataset_documents(spark, root, relative_path)
    return parse_metadata_documents(
        docs.select(
            "dataset_id",
            F.lit(version_id).cast("string").alias("version_id"),
            F.col("text").alias("yaml_text"),
        )
    )
