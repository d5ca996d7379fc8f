"""Builders for small hand-made input tables with the library's schemas.

Every builder takes plain tuples in the table's column order and returns a
DataFrame with the explicit input schema, so tests exercise the same types
the jobs read from Parquet.
"""

from __future__ import annotations

from datetime import datetime, timezone

from mirrorlens.sources import schemas

WEB = "00000000-0000-0000-0000-000000000001"


def ts(text: str) -> datetime:
    """A UTC instant from ``YYYY-MM-DD[ HH:MM[:SS]]``."""
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(text)


def naive(text: str) -> datetime:
    """The UTC instant of ``text`` as the naive datetime Spark collects."""
    return ts(text).replace(tzinfo=None)


def frame(spark, schema, rows):
    return spark.createDataFrame(list(rows), schema)


def commits(spark, rows):
    """Rows: (dataset_id, committish, created, log_pos, message[, parents, config_text,
    tz_offset])."""
    out = []
    for r in rows:
        ds, c, created, pos, msg, *rest = r
        parents = rest[0] if len(rest) > 0 else ["p"]
        config = rest[1] if len(rest) > 1 else None
        tz = rest[2] if len(rest) > 2 else "+0000"
        out.append((ds, c, c[:7], ts(created), tz, parents, msg, pos, config))
    return frame(spark, schemas.COMMITS, out)


def tags(spark, rows):
    """Rows: (dataset_id, tag, committish, created[, tz_offset])."""
    return frame(
        spark,
        schemas.TAGS,
        [(d, t, c, ts(cr), rest[0] if rest else "+0000") for d, t, c, cr, *rest in rows],
    )


def manifest(spark, rows):
    """Rows: (dataset_id, version_id, path, type, backend, key, size).

    Annexed rows (non-empty backend) carry the size as ``bytesize``; plain
    files carry the key as ``gitshasum`` and the size as ``blob_size``.
    """
    out = []
    for ds, v, path, typ, backend, key, size in rows:
        if backend:
            out.append((ds, v, path, typ, backend, key, size, "g" + key, None))
        else:
            out.append((ds, v, path, typ, backend, None, None, key, size))
    return frame(spark, schemas.MANIFEST_RAW, out)


def whereis(spark, rows):
    """Rows: (dataset_id, key, remote_name, url); the web remote gets its uuid."""
    return frame(
        spark,
        schemas.WHEREIS,
        [(d, k, WEB if r == "web" else "uuid-" + r, r, u) for d, k, r, u in rows],
    )


def asset_md(spark, rows):
    return frame(spark, schemas.ASSET_MD, rows)


def dataset_md(spark, rows):
    return frame(spark, schemas.DATASET_MD, rows)


def config_lines(spark, rows):
    return frame(spark, schemas.CONFIG_LINES, rows)


def annex_metadata(spark, rows):
    return frame(spark, schemas.ANNEX_METADATA, rows)


def datasets(spark, rows):
    """Rows: (dataset_id, embargo_status, remotes[, release_names, access_status])."""
    out = []
    for d, emb, remotes, *rest in rows:
        releases = rest[0] if rest else []
        access = rest[1] if len(rest) > 1 else None
        out.append((d, emb, access, remotes, None, releases, False))
    return frame(spark, schemas.DATASETS, out)


def collect_set(df, *cols):
    """The rows of ``df`` (or of the given columns) as a set of tuples."""
    sel = df.select(*cols) if cols else df
    return {tuple(r) for r in sel.collect()}
