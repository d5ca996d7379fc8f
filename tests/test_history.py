"""Commit ranges, published versions, display dates and config history."""

from __future__ import annotations

import pytest

from mirrorlens.functions.columns import short_datetime
from mirrorlens.operators import history
from tests.fixtures import commits, naive, tags, ts

LOG = [
    ("d1", "c3", "2024-01-03", 0, "[snapbackup] 1 file added"),
    ("d1", "x", "2024-01-02 12:00", 1, "manual edit"),
    ("d1", "c2", "2024-01-02", 2, "Ran snapbackup.py"),
    ("d1", "c1", "2024-01-01", 3, "[snapbackup] init"),
]


def _ends(spark, lo=None, hi=None, rows=LOG):
    r = history.commit_endpoints(commits(spark, rows), lo, hi).first()
    first = r["first"]["committish"] if r["first"] else None
    last = r["last"]["committish"] if r["last"] else None
    return first, last, r["n_commits"]


def test_whole_history(spark):
    assert _ends(spark) == ("c1", "c3", 3)


def test_upper_bound_is_exclusive(spark):
    assert _ends(spark, ts("2024-01-02"), ts("2024-01-03")) == (None, None, 1)


def test_lower_bound_is_inclusive(spark):
    assert _ends(spark, ts("2024-01-02"), ts("2024-01-04")) == ("c2", "c3", 2)


def test_equal_times_resolve_by_log_position(spark):
    rows = [("d1", "a", "2024-05-05", 0, "[snapbackup] a"), ("d1", "b", "2024-05-05", 1, "[snapbackup] b")]
    # the greater log position is older in log order but sorts later
    assert _ends(spark, rows=rows) == ("a", "b", 2)


def test_marker_inside_a_longer_message_counts(spark):
    rows = [
        ("d1", "a", "2024-01-01", 1, "manual: revert [snapbackup] change"),
        ("d1", "b", "2024-01-02", 0, "ran snapbackup.py"),  # wrong case: not a backup
    ]
    assert _ends(spark, rows=rows)[2] == 1


def test_published_versions_in_window(spark):
    t = tags(
        spark,
        [("d1", "0.1", "c1", "2024-01-01"), ("d1", "0.2", "c3", "2024-01-05"),
         ("d1", "0.0", "c0", "2023-12-31")],
    )
    r = history.published_versions(t, ts("2024-01-01"), ts("2024-01-04")).first()
    assert r["latest"] == "0.1"
    assert list(r["versions"]) == ["0.1"]
    r = history.published_versions(t).first()
    assert list(r["versions"]) == ["0.0", "0.1", "0.2"]
    assert r["latest"] == "0.2"


def test_nonlinear_history_looks_at_backup_commits(spark):
    rows = [
        ("d1", "a", "2024-01-01", 1, "[snapbackup] a", ["p"]),
        ("d1", "m", "2024-01-02", 0, "[snapbackup] merge", ["a", "b"]),
        ("d2", "n", "2024-01-02", 0, "manual merge", ["a", "b"]),
    ]
    got = {r[0]: r[1] for r in history.nonlinear_history(commits(spark, rows)).collect()}
    assert got["d1"] is True
    assert got.get("d2") in (None, False)


@pytest.mark.parametrize(
    "created,offset,text",
    [
        ("2024-01-01 00:00", "+0000", "2024-01-01"),
        ("2024-01-01 00:00", "+0500", "2024-01-01"),  # 05:00 local minus 5 h = 0
        ("2024-01-01 05:00", "-0500", "2024-01-01 -0500"),  # local midnight
        ("2024-01-02 00:00", "-0500", "2024-01-01 19:00:00-05:00"),
        ("2024-03-04 10:11:12", "+0130", "2024-03-04 11:41:12+01:30"),
    ],
)
def test_short_datetime(spark, created, offset, text):
    df = spark.createDataFrame([(ts(created), offset)], "created timestamp, tz_offset string")
    assert df.select(short_datetime("created", "tz_offset")).first()[0] == text


def test_occurrence_changes_count_introduction_and_removal(spark):
    texts = ["x", "x EMBARGOED", "y EMBARGOED", "y"]
    rows = [
        ("d1", f"c{i}", f"2024-01-0{i}", 4 - i, "[snapbackup]", ["p"], t)
        for i, t in enumerate(texts, start=1)
    ]
    out = history.config_occurrence_changes(commits(spark, rows), "EMBARGOED")
    assert sorted(r["committish"] for r in out.collect()) == ["c2", "c4"]


def test_stale_datasets(spark):
    rows = [
        ("old", "a", "2020-01-01", 0, "[snapbackup]"),
        ("new", "b", "2026-06-01", 0, "[snapbackup]"),
        ("none", "c", "2026-06-01", 0, "manual"),
    ]
    got = {r["dataset_id"] for r in history.stale_datasets(commits(spark, rows), ts("2026-01-01")).collect()}
    assert got == {"old", "none"}


def test_report_window_widens_to_latest_version(spark):
    t = tags(spark, [("d1", "0.9", "c1", "2023-12-30")])
    w = history.report_window(commits(spark, LOG), t).first()
    assert (w["start_ts"], w["end_ts"]) == (naive("2023-12-30"), naive("2024-01-03"))


@pytest.mark.parametrize(
    "text,zone,want",
    [
        ("2024-03-01", "UTC", "2024-03-01 00:00"),
        ("2024-03-01 10:30", "UTC", "2024-03-01 10:30"),
        ("2024-03-01T10:30:15", "UTC", "2024-03-01 10:30:15"),
        ("2024-03-01 10:30", "America/New_York", "2024-03-01 15:30"),
        ("2024-03-01T10:30:00+05:00", "America/New_York", "2024-03-01 05:30"),
        ("2024-03-01T10:30:00Z", "Asia/Tokyo", "2024-03-01 10:30"),
    ],
)
def test_time_bound_layouts_and_zones(spark, text, zone, want):
    got = spark.range(1).select(history.time_bound(text, zone).alias("t")).first()["t"]
    assert got == naive(want)


def test_tags_outside_backup_commits(spark):
    c = commits(spark, LOG)
    t = tags(
        spark,
        [("d1", "0.1", "c1", "2024-01-01"), ("d1", "0.2", "x", "2024-01-02 12:00"),
         ("d1", "0.3", "nope", "2024-01-05"), ("d1", "0.2", "x", "2024-01-02 12:00")],
    )
    got = [(r["tag"], r["committish"], r["message"]) for r in history.tag_outside_backup(t, c).collect()]
    assert got == [("0.2", "x", "manual edit")]  # unknown commits belong to the consistency audit


@pytest.mark.parametrize(
    "name", ["short_datetime_format", "version_release_cadence", "daily_archive_changes", "report_window"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    import json

    from mirrorlens import jobs

    def rows():
        df = getattr(jobs, name)(spark, str(data_dir / "sf0.01"))
        return sorted(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())

    utc = rows()
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows() == utc, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
