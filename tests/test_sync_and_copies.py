"""Mirror updates, copy schedules and restore plans on small hand-made tables."""

from __future__ import annotations

import json
import random

import pytest
import yaml

from mirrorlens import jobs
from mirrorlens.operators import copies, sync, units
from mirrorlens.plans import monthly
from mirrorlens.sources import schemas
from tests.fixtures import (
    annex_metadata, collect_set, commits, config_lines, dataset_md, frame, manifest, tags, ts, whereis,
)
from tests.helpers import duckdb_result, rows_of


def _listing(spark, rows):
    """Rows: (dataset_id, path, size, digest[, zarr])."""
    full = [(d, p, "A", r[0] if r else None, g, s, None, None) for d, p, s, g, *r in rows]
    return frame(spark, schemas.API_ASSETS, full)


def test_sync_compares_only_what_both_sides_know(spark):
    log = commits(spark, [(d, f"{d}1", "2024-01-01", 0, "x") for d in ("d", "e", "gone")])
    annexed = lambda d, path, key, size: (d, f"{d}1", path, "file", "SHA256E", key, size)
    raw = manifest(spark, [
        annexed("d", "same", "SHA256E-s5--AB12.nwb", 5), annexed("d", "digest", "SHA256E-s5--ab12.nwb", 5),
        annexed("d", "size", "SHA256E-s5--ab12", 5), annexed("d", "unknown", "URL-x", None),
        annexed("d", "either", "SHA256E-s5--ab12", 5), annexed("d", "old", "K--1", 5),
        ("d", "d1", "plain", "file", None, "G", 7), ("d", "d1", ".meta/x", "file", None, "G", 7),
        ("gone", "gone1", "f", "file", None, "G", 7),
    ])
    listed = _listing(spark, [
        ("d", "same", 5, "ab12"), ("d", "digest", 5, "ff"), ("d", "size", 6, "ab12"), ("d", "unknown", 9, "ff"),
        ("d", "either", 5, "ff"), ("d", "either", 5, None), ("d", "either", 8, "ab12"),  # one row agrees
        ("d", "plain", 8, None), ("d", "plain", 9, "ff"), ("d", "new", 1, None), ("d", "new", 3, None),
        ("d", "dataset.yaml", 1, None), ("e", "first", 2, None), ("e", "first", 2, None),
    ])
    plan = sync.mirror_sync_plan(listed, raw, log)
    assert collect_set(plan) == {
        ("d", "digest", "update", 5), ("d", "size", "update", 6), ("d", "plain", "update", 9), ("d", "new", "add", 3),
        ("d", "old", "delete", None), ("e", "first", "add", 2),
    }
    assert plan.count() == 6
    assert collect_set(sync.unlisted_datasets(listed, log), "dataset_id") == {("gone",)}


@pytest.mark.parametrize("seed,workers", [(0, 1), (1, 3), (2, 7), (3, 50)])
def test_no_worker_gets_more_than_its_share_and_one_item(spark, seed, workers):
    rng = random.Random(seed)
    sizes = [int(10 ** rng.uniform(0, 15)) for _ in range(400)] + [0] * 20
    items = spark.createDataFrame(list(enumerate(sizes)), "key int, size long")
    dealt = copies.deal_by_size(items, ["key"], workers).toPandas()
    assert sorted(dealt["key"]) == list(range(len(sizes)))
    assert dealt["worker"].between(1, workers).all()
    assert dealt.groupby("worker")["size"].sum().max() <= sum(sizes) / workers + max(sizes)


def test_items_without_size_are_dealt_too(spark):
    items = spark.createDataFrame([(1, 0), (2, 0)], "key int, size long")
    assert copies.deal_by_size(items, ["key"], 3).count() == 2
    assert copies.deal_by_size(items.limit(0), ["key"], 3).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_schedule_holds_the_missing_content(spark, data_dir, tables):
    root = data_dir / tables
    got = jobs.offsite_copy_schedule(spark, str(root)).toPandas()
    want = duckdb_result(root, copies.OFFSITE_COPY_KEYS_SQL)
    columns = ["dataset_id", "key", "size"]
    assert rows_of(got, columns) == rows_of(want, columns)
    assert got.groupby("worker")["size"].sum().max() <= got["size"].sum() / 3 + got["size"].max()


def test_restore_plan_takes_the_snapshot_of_that_time(spark):
    log = commits(spark, [("d", "c1", "2024-01-01", 1, "x"), ("d", "c2", "2024-01-01", 2, "x"), ("d", "c3", "2024-02-01", 0, "x"), ("e", "e1", "2025-01-01", 0, "x")])
    raw = manifest(spark, [
        ("d", "c1", "early", "file", None, "G", 1), ("d", "c3", "late", "file", None, "G", 1),
        ("d", "c2", "a", "file", "SHA256E", "K", 5), ("d", "c2", "b", "symlink", "SHA256E", "L", 6),
        ("d", "c2", "K", "file", None, "G", 1), ("d", "c2", "store", "dataset", None, "G", None),
    ])
    places = whereis(spark, [("d", "K", "web", "u2"), ("d", "K", "web", "u1"), ("d", "K", "here", None), ("d", "K", "here", None)])
    plan = copies.point_in_time_restore_plan(log, raw, places, "2024-01-15")
    got = {r["path"]: (r["version_id"], r["key"], r["size"], r["state"], r["remotes"], r["urls"]) for r in plan.collect()}
    assert got == {
        "a": ("c2", "K", 5, "available", ["here", "web"], ["u1", "u2"]),
        "b": ("c2", "L", 6, "lost", [], []),
        "K": ("c2", None, 1, "in_repository", [], []),  # a plain file named like a key
    }
    assert copies.point_in_time_restore_plan(log, raw, places, "2023-01-01").count() == 0


def test_array_stores_take_the_first_state_that_holds(spark):
    listed = _listing(spark, [("d", "b", 1, None, "z1"), ("d", "a", 3, None, "z1"), ("d", "c", 1, None, "z2"), ("d", "d", 1, None, "z3"), ("e", "x", 1, None, "z1"), ("d", "plain", 1, None)])
    lines = config_lines(spark, [
        ("d/.gitmodules", 1, "\turl = https://h/z3/z1//"), ("d/.gitmodules", 2, "\turl = https://z2"),
        ("d/.gitmodules", 3, "\turl=https://h/z3"), ("e/other", 1, "url = https://h/z1"),
    ])
    unit = frame(spark, schemas.UNITS, [(z, "other", "p", True, [], "u", "") for z in ("z1", "z2")])
    plan = units.array_store_backup_plan(listed, lines, unit)
    assert collect_set(plan, "dataset_id", "zarr", "state", "size") == {
        ("d", "z1", "attached", 3), ("d", "z2", "awaiting", 1), ("d", "z3", "missing", 1), ("e", "z1", "awaiting", 1),
    }
    assert plan.where("zarr = 'z1' and dataset_id = 'd'").first()["paths"] == ["a", "b"]


def _monthly_tables(spark):
    mark = "[snapbackup]"
    log = commits(spark, [
        ("d", "c1", "2024-03-01 04:59:59", 0, mark),  # still February in New York
        ("d", "c2", "2024-03-01 05:00", 0, mark), ("d", "c3", "2024-03-10 12:00", 0, mark),
        ("d", "c4", "2024-04-01 03:59", 0, mark), ("d", "c5", "2024-04-01 04:00", 0, "manual"),  # summer time by then
    ])
    raw = manifest(spark, [("d", "c2", "a", "file", "SHA256E", "K", 5), ("d", "c4", "b", "file", "SHA256E", "L", 6), ("d", "c4", "c", "file", "SHA256E", "M", 1000)])
    named = tags(spark, [("d", "v1", "c3", "2024-05-02"), ("d", "v0", "c3", "2024-05-02")])
    return log, named, raw, dataset_md(spark, [("d", "c5", "ARC:sub:000009", None, None, None)])


def test_months_follow_the_zone_and_its_summer_time(spark):
    reports = monthly.monthly_upload_reports(*_monthly_tables(spark))
    got = {str(r["month"]): tuple(r)[2:] for r in reports.collect()}
    assert got == {
        "2024-02-01": ("sub:000009", 1, None, None, None, None, None, None, []),
        "2024-03-01": ("sub:000009", 3, "c2", "c4", 2, 1006, 1, 5, []),
        "2024-05-01": ("sub:000009", 0, None, None, None, None, None, None, ["v0", "v1"]),
    }


def test_month_bounds_are_half_open_wall_times(spark):
    tables = _monthly_tables(spark)
    bounded = monthly.monthly_upload_reports(*tables, "2024-03-01", "Sun Mar 31 23:59:00 EDT 2024")
    assert collect_set(bounded, "n_commits", "first_commit", "last_commit") == {(2, "c2", "c3")}
    assert monthly.monthly_upload_reports(*tables, ts("2025-01-01")).count() == 0
    with pytest.raises(ValueError):
        monthly.monthly_upload_reports(*tables, "last spring")


def test_monthly_documents_in_three_layouts(spark, tmp_path):
    reports = monthly.monthly_upload_reports(*_monthly_tables(spark))
    text = {name: monthly.render_monthly(reports, name).first()["text"] for name in ("markdown", "json", "yaml")}
    lines = text["markdown"].splitlines()
    assert lines[0] == "# Dataset sub:000009"
    assert "| 2024-03 | 3 | 2 (1.0 kB) | 1 (5 Bytes) |  |" in lines and "| 2024-05 | 0 |  |  | v0, v1 |" in lines
    as_json = json.loads(text["json"])
    as_yaml = yaml.safe_load(text["yaml"])
    assert [m["added_qty"] for m in as_json["months"]] == [None, 2, None]
    for m in as_yaml["months"]:
        m["month"] = m["month"].isoformat()
    assert as_yaml == as_json
    with pytest.raises(ValueError):
        monthly.render_monthly(reports, "html")
    monthly.run_monthly_upload_reports(reports, str(tmp_path), "yaml")
    assert spark.read.text(f"{tmp_path}/yaml", wholetext=True).first()["value"].startswith('dataset_id: "d"')
