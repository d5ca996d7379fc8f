"""Column expressions shared by the operators.

Everything here is a built-in Spark expression (no Python UDF), so it stays
inside whole-stage code generation and is pushed to the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commit-message markers written by the backup tool; a commit is a backup
# commit when its message contains either text (case-sensitive, anywhere).
BACKUP_MARKERS = ("[snapbackup]", "Ran snapbackup.py")

# First path components that hold dataset metadata rather than assets.
IGNORED_TOP_LEVEL = (".archive", ".meta", ".gitattributes", "dataset.yaml")

# The web remote's uuid in the location registry.
WEB_REMOTE_UUID = "00000000-0000-0000-0000-000000000001"

# Substring that marks URLs of the obsolete asset store.
OBSOLETE_STORE_MARKER = "legacy-bucket.objects.example/old-assetstore/"

# Release tag names: version 0.YYMMDD.HHMM style, anchored at the start only.
RELEASE_TAG_PATTERN = r"^[0-9]\.[0-9]{6}\.[0-9]{4}"

# The out-line the update runs print when a dataset had nothing to save.
NOISE_LINE = "nothing to save, working tree clean"

# Host of the archive API in the download URLs that plans expect.
DEFAULT_API_HOST = "api.archive.example"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_backup(message: str | Column = "message") -> Column:
    m = col(message)
    cond = None
    for marker in BACKUP_MARKERS:
        term = m.contains(marker)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def commit_order(created: str = "created", log_pos: str = "log_pos") -> Column:
    """Sort key of commits: author time, then log position."""
    return F.struct(F.col(created), F.col(log_pos))


def is_annexed(backend: str | Column = "backend") -> Column:
    return F.coalesce(col(backend), F.lit("")) != ""


def top_component(path: str | Column = "path") -> Column:
    return F.substring_index(col(path), "/", 1)


def subject_of(path: str | Column = "path") -> Column:
    """Subject label of a path: ``sub-<label>/...``; null without the slash."""
    return F.nullif(F.regexp_extract(col(path), r"^sub-([^/]+)/", 1), F.lit(""))


def extension_of(path: str | Column = "path") -> Column:
    """Lower-cased text after the first '.' of the last path segment, or ''.

    ``x.ome.zarr`` gives ``ome.zarr``; a name without a dot gives ``''``.
    """
    seg = F.substring_index(col(path), "/", -1)
    return F.lower(F.regexp_extract(seg, r"^[^.]*\.(.*)$", 1))


def count_occurrences(text: str | Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle``; null text counts 0."""
    t = F.coalesce(col(text), F.lit(""))
    return (
        (F.length(t) - F.length(F.replace(t, F.lit(needle), F.lit(""))))
        / F.lit(len(needle))
    ).cast("bigint")


def is_release_tag(tag: str | Column = "tag") -> Column:
    return F.coalesce(col(tag).rlike(RELEASE_TAG_PATTERN), F.lit(False))


def without_scheme(identifier: str | Column) -> Column:
    """An identifier without its scheme: ``ARC:000002`` gives ``000002``; others stay."""
    return F.regexp_replace(col(identifier), r"^.+?:", "")


def month_in(ts: str | Column, zone: str) -> Column:
    """First day of the calendar month of an instant in ``zone``, whatever the session time zone."""
    return F.trunc(utc_date(F.from_utc_timestamp(col(ts), zone)), "MM")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / 3600) * 3600)


def offset_seconds(tz_offset: str | Column) -> Column:
    """Seconds east of UTC of a ``+HHMM`` / ``-HHMM`` offset text."""
    o = col(tz_offset)
    sign = F.when(F.substring(o, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(o, 2, 2).cast("int")
    minutes = F.substring(o, 4, 2).cast("int")
    return sign * (hours * 3600 + minutes * 60)


def short_datetime(ts: str | Column, tz_offset: str | Column) -> Column:
    """Compact display of an instant in its own offset.

    * ``YYYY-MM-DD`` when the local time of day minus the offset is exactly
      zero without wrapping (midnight UTC, or e.g. 05:00 at +0500);
    * ``YYYY-MM-DD +HHMM`` at other local midnights;
    * ``YYYY-MM-DD HH:MM:SS[.ffffff]+HH:MM`` otherwise.

    Computed from epoch arithmetic so the session time zone does not matter.
    """
    micros = F.unix_micros(col(ts))
    frac = F.pmod(micros, F.lit(1_000_000))
    off = offset_seconds(tz_offset)
    local = F.floor(micros / 1_000_000) + off
    tod = F.pmod(local, F.lit(86400))
    day = F.date_format(
        F.date_from_unix_date(F.floor(local / 86400).cast("int")), "yyyy-MM-dd"
    )
    o = col(tz_offset)
    clock = F.format_string(
        "%02d:%02d:%02d", (tod / 3600).cast("int"), ((tod % 3600) / 60).cast("int"), (tod % 60).cast("int")
    )
    clock = F.when(frac == 0, clock).otherwise(
        F.concat(clock, F.format_string(".%06d", frac))
    )
    colon_offset = F.concat(F.substring(o, 1, 3), F.lit(":"), F.substring(o, 4, 2))
    return (
        F.when((frac == 0) & (tod - off == 0), day)
        .when((frac == 0) & (tod == 0), F.concat(day, F.lit(" "), o))
        .otherwise(F.concat(day, F.lit(" "), clock, colon_offset))
    )


def iec_size(nbytes: str | Column) -> Column:
    """Binary human size with the units K/M/G/T/P, rounded up.

    Below 1024 the integer; otherwise one decimal below 10 and an integer
    from 10 on, always rounding up (1024 -> 1.0K, 1025 -> 1.1K, 10241 -> 11K,
    1048575 -> 1024K).  The first unit in which the value itself is below 1024
    is used.
    """
    n = col(nbytes).cast("double")
    scaled = None
    for power, suffix in enumerate(["K", "M", "G", "T", "P"], start=1):
        v = n / float(1024**power)
        tenths = F.ceil(v * 10) / 10
        rounded = F.when(tenths < 10, tenths).otherwise(F.ceil(v).cast("double"))
        text = F.when(
            rounded < 10, F.format_string("%.1f%s", rounded, F.lit(suffix))
        ).otherwise(F.format_string("%d%s", rounded.cast("bigint"), F.lit(suffix)))
        fits = (v < 1024) if suffix != "P" else F.lit(True)
        scaled = F.when(fits, text) if scaled is None else scaled.when(fits, text)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n < 1024, col(nbytes).cast("bigint").cast("string"))
        .otherwise(scaled)
    )


def decimal_size(nbytes: str | Column) -> Column:
    """Decimal human size: '1 Byte', 'N Bytes', then '%.1f kB/MB/GB/TB/PB'."""
    n = col(nbytes)
    a = F.abs(n).cast("double")
    expr = F.when(n.isNull(), F.lit(None).cast("string")).when(
        F.abs(n) == 1, F.concat(n.cast("string"), F.lit(" Byte"))
    ).when(a < 1000, F.concat(n.cast("string"), F.lit(" Bytes")))
    for power, unit in enumerate(["kB", "MB", "GB", "TB", "PB", "EB"], start=1):
        cond = a < float(1000 ** (power + 1)) if unit != "EB" else F.lit(True)
        expr = expr.when(
            cond, F.format_string("%.1f %s", n.cast("double") / float(1000**power), F.lit(unit))
        )
    return expr


def sorted_comma_list(arr: str | Column, empty: str, missing: str) -> Column:
    """Sorted, comma-joined set with placeholders for empty and null sets."""
    a = col(arr)
    return (
        F.when(a.isNull(), F.lit(missing))
        .when(F.size(a) == 0, F.lit(empty))
        .otherwise(F.array_join(F.array_sort(a), ", "))
    )
