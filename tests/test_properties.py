"""Operators against brute-force Python on random small inputs."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirrorlens.functions.columns import short_datetime
from mirrorlens.operators import config, snapshot
from tests.fixtures import config_lines, manifest

FEW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

KEYS = st.sampled_from(["K1", "K2", "K3", "K4", "K5"])
PATHS = st.sampled_from(["a", "b", "sub-1/x", "sub-2/y", "sub-3/z", "sub-3/w", ".meta/m", "c/d"])
SIZE_OF = {"K1": 10, "K2": 200, "K3": 3000, "K4": 1, "K5": 0}
SNAPSHOT = st.dictionaries(PATHS, KEYS, max_size=8)


def _brute(first: dict, second: dict) -> dict:
    def files(snap):
        return {p: k for p, k in snap.items() if not p.startswith(".meta/")}

    a, b = Counter(files(first).values()), Counter(files(second).values())
    added = [k for k in b if k not in a]
    removed = [k for k in a if k not in b]
    keys = set(a) | set(b)

    def subjects(snap):
        return {p.split("/")[0][4:] for p in files(snap) if p.startswith("sub-") and "/" in p}

    s1, s2 = subjects(first), subjects(second)
    return {
        "added_qty": len(added),
        "added_bytes": sum(SIZE_OF[k] for k in added),
        "removed_qty": len(removed),
        "removed_bytes": sum(SIZE_OF[k] for k in removed),
        "dup_delta": sum(max(b[k] - 1, 0) for k in keys) - sum(max(a[k] - 1, 0) for k in keys),
        "dup_delta_size": sum(max(b[k] - 1, 0) * SIZE_OF[k] for k in keys)
        - sum(max(a[k] - 1, 0) * SIZE_OF[k] for k in keys),
        "dup_remaining": sum(max(b[k] - 1, 0) for k in keys),
        "subjects_added": len(s2 - s1),
        "subjects_removed": len(s1 - s2),
    }


@FEW
@given(first=SNAPSHOT, second=SNAPSHOT)
def test_pair_delta_matches_brute_force(spark, first, second):
    rows = [("d", "v1", p, "file", "SHA256E", k, SIZE_OF[k]) for p, k in first.items()]
    rows += [("d", "v2", p, "file", "SHA256E", k, SIZE_OF[k]) for p, k in second.items()]
    rows += rows[:1]  # a repeated row changes nothing
    pairs = spark.createDataFrame(
        [("d", "p", "v1", "v2")], "dataset_id string, pair_id string, from_version string, to_version string"
    )
    got = snapshot.pair_deltas(manifest(spark, rows), pairs).first()
    want = _brute(first, second)
    assert {k: got[k] for k in want} == want


HEADER_NAMES = st.sampled_from(["a", "b", "B", "a b", "z"])
BLOCKS = st.lists(
    st.tuples(HEADER_NAMES, st.lists(st.sampled_from(["\tpath = x", "\turl = y", ""]), max_size=2)),
    min_size=1,
    max_size=6,
)


@FEW
@given(blocks=BLOCKS)
def test_block_dedup_matches_brute_force(spark, blocks):
    lines = []
    for name, body in blocks:
        lines.append(f'[submodule "{name}"]')
        lines.extend(body)
    df = config_lines(spark, [("f", i + 1, t) for i, t in enumerate(lines)])
    got = sorted((r["ordinal"], r["name"], r["block"]) for r in config.gitmodules_dedup(df)[0].collect())
    first = {}
    for name, body in blocks:
        first.setdefault(name, "\n".join([f'[submodule "{name}"]', *body]))
    want = [(i + 1, n, first[n]) for i, n in enumerate(sorted(first))]
    assert got == want


INSTANTS = st.datetimes(min_value=datetime(2020, 1, 1), max_value=datetime(2026, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)
OFFSETS = st.sampled_from([-720, -300, -210, 0, 60, 330, 345, 600, 840])


def _brute_short(instant: datetime, minutes: int) -> str:
    tz = timezone(timedelta(minutes=minutes))
    local = instant.replace(tzinfo=timezone.utc).astimezone(tz)
    sign = "+" if minutes >= 0 else "-"
    off = f"{sign}{abs(minutes) // 60:02d}{abs(minutes) % 60:02d}"
    seconds = local.hour * 3600 + local.minute * 60 + local.second
    if seconds - minutes * 60 == 0:
        return local.strftime("%Y-%m-%d")
    if seconds == 0:
        return f"{local:%Y-%m-%d} {off}"
    return local.isoformat(sep=" ")


@FEW
@given(instant=INSTANTS, minutes=OFFSETS)
def test_short_datetime_matches_python(spark, instant, minutes):
    sign = "+" if minutes >= 0 else "-"
    off = f"{sign}{abs(minutes) // 60:02d}{abs(minutes) % 60:02d}"
    df = spark.createDataFrame(
        [(instant.replace(tzinfo=timezone.utc), off)], "created timestamp, tz_offset string"
    )
    got = df.select(short_datetime(F.col("created"), F.col("tz_offset"))).first()[0]
    assert got == _brute_short(instant, minutes)
