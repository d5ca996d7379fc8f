"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from mirrorlens import __main__ as cli
from mirrorlens.operators.history import parse_time


def test_job_names_cover_the_jobs():
    names = cli.job_names()
    assert "change_report" in names and "snapshot_delta" in names
    assert all(not n.startswith("_") for n in names)


def test_runner_writes_and_refuses_to_overwrite(spark, data_dir, tmp_path):
    out = str(tmp_path / "result")
    cli.main(["offsite_missing_stats", str(data_dir / "sf0.001"), out])
    got = spark.read.parquet(out)
    assert got.columns == ["dataset_id", "n_missing", "n_missing_here"]
    with pytest.raises(Exception):
        cli.main(["offsite_missing_stats", str(data_dir / "sf0.001"), out])


def test_times_in_iso_and_mail_form():
    want = datetime(2021, 9, 22, 18, 21, 43, tzinfo=timezone.utc)
    for text in ("2021-09-22T14:21:43-04:00", "2021-09-22 14:21:43 -0400", "Wed, 22 Sep 2021 14:21:43 -0400"):
        assert parse_time(text) == want
    assert parse_time("2021-09-22 14:21:43", "America/New_York") == want
    assert parse_time("2021-09-22") == datetime(2021, 9, 22, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "text,want",
    [
        ("Wed Sep 22 14:21:43 EDT 2021", "2021-09-22T18:21:43+00:00"),
        ("Wed Sep 22 14:21:43 UTC 2021", "2021-09-22T14:21:43+00:00"),
        ("Sun Nov  7 01:30:00 EDT 2021", "2021-11-07T05:30:00+00:00"),  # the hour that comes twice
        ("Sun Nov  7 01:30:00 EST 2021", "2021-11-07T06:30:00+00:00"),
        ("2021-12-01", "2021-12-01T05:00:00+00:00"),
    ],
)
def test_zone_names_of_the_given_zone(text, want):
    assert parse_time(text, "America/New_York") == datetime.fromisoformat(want)


@pytest.mark.parametrize(
    "text", ["", "yesterday", "2021", "2021-02-30", "22.9.2021", "2021-09-22 25:00", "Wed Sep 22 14:21:43 CEST 2021"]
)
def test_unreadable_times_are_errors(text):
    with pytest.raises(ValueError):
        parse_time(text, "America/New_York")


def test_window_only_for_jobs_that_take_one(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["snapshot_delta", str(tmp_path), str(tmp_path / "x"), "--from", "2021-01-01"])
