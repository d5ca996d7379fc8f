"""Explicit schemas of the mirror's input tables (no inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


_NAME_LIST = T.ArrayType(_fields(("name", S)))

COMMITS = _fields(
    ("dataset_id", S),
    ("committish", S),
    ("short_id", S),
    ("created", TS),
    ("tz_offset", S),
    ("parents", T.ArrayType(S)),
    ("message", S),
    ("log_pos", T.IntegerType()),
    ("config_text", S),
)

TAGS = _fields(
    ("dataset_id", S),
    ("tag", S),
    ("committish", S),
    ("created", TS),
    ("tz_offset", S),
)

MANIFEST_RAW = _fields(
    ("dataset_id", S),
    ("version_id", S),
    ("path", S),
    ("type", S),
    ("backend", S),
    ("key", S),
    ("bytesize", T.LongType()),
    ("gitshasum", S),
    ("blob_size", T.LongType()),
)

DATASET_MD = _fields(
    ("dataset_id", S),
    ("version_id", S),
    ("identifier", S),
    ("number_of_subjects", S),
    (
        "assets_summary",
        _fields(
            ("species", _NAME_LIST),
            ("measurement_technique", _NAME_LIST),
            ("approach", _NAME_LIST),
        ),
    ),
    ("about", T.ArrayType(_fields(("schema_key", S), ("name", S)))),
)

ASSET_MD = _fields(("dataset_id", S), ("version_id", S), ("assets_json", S))

WHEREIS = _fields(
    ("dataset_id", S),
    ("key", S),
    ("remote_uuid", S),
    ("remote_name", S),
    ("url", S),
)

API_ASSETS = _fields(
    ("dataset_id", S),
    ("path", S),
    ("asset_id", S),
    ("zarr", S),
    ("digest", S),
    ("size", T.LongType()),
    ("redirect_url", S),
    ("object_version", S),
)

DATASETS = _fields(
    ("dataset_id", S),
    ("embargo_status", S),
    ("access_status", S),
    ("remotes", T.ArrayType(S)),
    ("most_recent_published", S),
    ("release_names", T.ArrayType(S)),
    ("declared_heavy", T.BooleanType()),
)

UNITS = _fields(
    ("unit_id", S),
    ("owner", S),
    ("path", S),
    ("has_checksum", T.BooleanType()),
    ("status_lines", T.ArrayType(S)),
    ("url", S),
    ("commit_date", S),
)

CONFIG_LINES = _fields(("file", S), ("line_no", T.IntegerType()), ("line", S))

LOG_LINES = _fields(
    ("run", S),
    ("stream", S),
    ("line_no", T.IntegerType()),
    ("logged_at", TS),
    ("line", S),
)

ANNEX_METADATA = _fields(
    ("dataset_id", S), ("key", S), ("field", S), ("value", S)
)

WORKTREE_STATUS = _fields(("dataset_id", S), ("code", S), ("path", S))

TABLES: dict[str, T.StructType] = {
    "commits": COMMITS,
    "tags": TAGS,
    "manifest_raw": MANIFEST_RAW,
    "dataset_md": DATASET_MD,
    "asset_md": ASSET_MD,
    "whereis": WHEREIS,
    "api_assets": API_ASSETS,
    "datasets": DATASETS,
    "units": UNITS,
    "config_lines": CONFIG_LINES,
    "log_lines": LOG_LINES,
    "annex_metadata": ANNEX_METADATA,
    "worktree_status": WORKTREE_STATUS,
}
