"""URL plans, audits, unit triage, config blocks and log alerts on small
hand-made tables with hand-computed answers."""

from __future__ import annotations

from datetime import datetime

import pytest

from mirrorlens.operators import audit, config, logs, units, urls
from mirrorlens.sources import schemas
from tests.fixtures import (
    annex_metadata,
    collect_set,
    commits,
    config_lines,
    datasets,
    frame,
    manifest,
    tags,
    whereis,
)

DRAFT = "https://api.x.org/api/datasets/000003/versions/draft/assets/ab-1/download/"


def test_draft_url_rewrite_needs_draft_and_full_match(spark):
    w = whereis(
        spark,
        [
            ("d", "k1", "web", DRAFT),
            ("d", "k2", "web", DRAFT.replace("draft", "0.210812.1515")),
            ("d", "k3", "web", DRAFT + "?a=1"),
            ("d", "k4", "offsite", DRAFT),  # other remotes are untouched
            ("d", "k1", "web", DRAFT),  # repeated row
            ("d", "k5", "here", None),  # key without a web entry
        ],
    )
    plan = urls.draft_url_migration_plan(w)
    assert collect_set(plan, "key", "new_url") == {("k1", "https://api.x.org/api/assets/ab-1/download/")}
    applied = urls.url_plan_apply(w)
    after = {r["url"] for r in applied.collect()}
    assert DRAFT not in after and DRAFT + "?a=1" in after  # only full matches move
    # applying to the result again changes nothing
    again = urls.url_plan_apply(applied.withColumn("remote_uuid", urls.F.lit(urls.WEB_REMOTE_UUID)))
    assert collect_set(again) == collect_set(applied)


def test_bucket_url_replaces_query_and_keeps_fragment(spark):
    df = spark.createDataFrame(
        [("https://b.s3.example/blobs/1?sig=z", "V9"), ("https://b/x#frag", "V1"),
         ("https://b/y?q=1#f", "V2"), (None, "V3"), ("https://b/z", None)],
        "u string, v string",
    )
    got = [r[0] for r in df.select(urls.bucket_url("u", "v")).collect()]
    assert got == [
        "https://b.s3.example/blobs/1?versionId=V9", "https://b/x?versionId=V1#frag",
        "https://b/y?versionId=V2#f", None, None,
    ]


def test_reconcile_adds_missing_and_removes_obsolete(spark):
    c = commits(spark, [("d", "c1", "2024-01-01", 0, "x")])
    raw = manifest(
        spark,
        [("d", "c1", "a.nwb", "file", "SHA256E", "K1", 5), ("d", "c1", "b.txt", "file", None, "G1", 1)],
    )
    api = frame(
        spark,
        schemas.API_ASSETS,
        [("d", "a.nwb", "A1", None, "dg", 5, "https://bucket/blobs/a?sig=1", "OV"),
         ("d", "b.txt", "A2", None, "dg", 1, "https://bucket/blobs/b?sig=1", "OV")],
    )
    obsolete = "https://legacy-bucket.objects.example/old-assetstore/q"
    w = whereis(spark, [("d", "K1", "web", obsolete)])
    plan = urls.asset_url_reconcile_plan(api, raw, w, c)
    assert collect_set(plan, "path", "action", "url") == {
        ("a.nwb", "add", "https://bucket/blobs/a?versionId=OV"),
        ("a.nwb", "add", "https://api.archive.example/api/datasets/d/versions/draft/assets/A1/download/"),
        ("a.nwb", "remove", obsolete),
    }
    # refused datasets get no actions
    refuse = spark.createDataFrame([("d",)], "dataset_id string")
    assert urls.asset_url_reconcile_plan(api, raw, w, c, refuse=refuse).count() == 0


def test_reconcile_can_refuse_unsaved_datasets(spark, data_dir):
    from mirrorlens import jobs
    from mirrorlens.sources.tables import Tables

    root = str(data_dir / "sf0.1")
    status = Tables(spark, root).worktree_status.collect()
    unsaved = {r["dataset_id"] for r in status if r["code"] != "!!"}
    assert {r["dataset_id"] for r in status} - unsaved  # some datasets only list ignored files
    every = collect_set(jobs.asset_url_reconcile_plan(spark, root))
    assert collect_set(jobs.asset_url_reconcile_plan(spark, root, refuse_unsaved=True)) == {r for r in every if r[0] not in unsaved}


def test_embargo_reregister_selects_open_once_embargoed_datasets(spark):
    ds = datasets(
        spark,
        [("A", None, ["legacy-store"]), ("B", "EMBARGOED", ["legacy-store"]),
         ("C", "OPEN", []), ("D", "OPEN", ["legacy-store"])],
    )
    rows = []
    for d in "ABCD":
        texts = ["x", "EMBARGOED" if d != "D" else "x"]
        for i, t in enumerate(texts):
            rows.append((d, f"{d}{i}", f"2024-01-0{i + 1}", 1 - i, "[snapbackup]", ["p"], t))
    c = commits(spark, rows)
    raw = manifest(
        spark,
        [(d, f"{d}1", "f.nwb", "file", "SHA256E", f"K{d}", 1) for d in "ABCD"]
        + [("A", "A1", "g.txt", "file", None, "GA", 1)],
    )
    plan = urls.embargo_reregister_plan(ds, c, raw)
    assert collect_set(plan) == {("A", "KA", "legacy-store", "web")}


def test_offsite_missing_counts(spark):
    c = commits(spark, [("d", "c", "2024-01-01", 0, "x"), ("e", "c2", "2024-01-01", 0, "x")])
    raw = manifest(
        spark,
        [("d", "c", f"p{i}", "file", "SHA256E", f"K{i}", 1) for i in range(1, 5)]
        + [("e", "c2", "q", "file", "SHA256E", "KE", 1)],
    )
    w = whereis(
        spark,
        [("d", "K1", "web", "u"), ("d", "K2", "web", "u"), ("d", "K2", "here", None),
         ("d", "K3", "web", "u"), ("d", "K3", "offsite-backup", None), ("d", "K4", "here", None),
         ("e", "KE", "web", "u"), ("e", "KE", "offsite-backup", None)],
    )
    assert collect_set(audit.offsite_missing_stats(raw, c, w)) == {("d", 2, 2)}


def test_tag_release_plan_and_release_marks(spark):
    t = tags(
        spark,
        [("d", "0.1", "c1", "2024-01-01"), ("d", "0.2", "c1", "2024-01-01"),
         ("d", "0.3", "c1", "2024-01-01")],
    )
    ds = datasets(spark, [("d", None, [], ["0.2", "9.9"])])
    assert collect_set(audit.tag_release_plan(t, ds)) == {("d", "0.1"), ("d", "0.3")}

    t2 = tags(
        spark,
        [("d", "0.210812.1515", "c1", "2024-01-01"), ("d", "draft", "c1", "2024-01-01"),
         ("d", "10.210812.1515", "c1", "2024-01-01")],
    )
    raw = manifest(
        spark,
        [("d", "c1", "a", "file", "SHA256E", "K1", 1), ("d", "c1", "b", "file", "SHA256E", "K2", 1),
         ("d", "c1", "c", "file", None, "G1", 1)],
    )
    meta = annex_metadata(spark, [("d", "K1", "in-release", "0.210812.1515")])
    assert collect_set(audit.release_key_marking(t2, raw, meta)) == {("d", "K2", "0.210812.1515")}


def test_released_fetch_and_transfer_wanted(spark):
    t = tags(spark, [("d", "0.210812.1515", "c1", "2024-01-01")])
    c = commits(spark, [("d", "c1", "2024-01-01", 0, "x")])
    raw = manifest(spark, [("d", "c1", f"p{i}", "file", "SHA256E", f"K{i}", 1) for i in (1, 2, 3)])
    w = whereis(
        spark,
        [("d", "K1", "web", "u"), ("d", "K2", "web", "u"), ("d", "K2", "here", None),
         ("d", "K3", "offsite-backup", None)],
    )
    assert collect_set(audit.released_fetch_plan(t, raw, w)) == {("d", "K1")}
    meta = annex_metadata(
        spark, [("d", "K1", "distribution-restrictions", "x"), ("d", "K2", "note", "y")]
    )
    assert collect_set(audit.transfer_wanted_files(raw, c, meta), "path") == {("p2",), ("p3",)}


def test_unit_triage_cascade(spark):
    c = commits(spark, [("T", "c1", "2024-01-01", 0, "x")])
    raw = manifest(spark, [("T", "c1", "present.zarr/0/0", "file", "SHA256E", "K", 1)])
    u = frame(
        spark,
        schemas.UNITS,
        [
            ("u1", "OTHER", "a.zarr", True, ["## main"], "https://h/u1", "2024-01-01 00:00:00 +0000"),
            ("u2", None, "b.zarr", True, ["## main"], "https://h/u2", "2024-01-01 00:00:00 +0000"),
            ("u3", "T", "present.zarr", False, ["## main"], "https://h/u3", "2024-01-01 00:00:00 +0000"),
            ("u4", "T", "c.zarr", False, ["## main [gone]", " M x"], "https://h/u4", "2024-01-01 00:00:00 +0000"),
            ("u5", "T", "d.zarr", True, ["## main [gone]", " M x"], "https://h/u5/", "2024-01-01 00:00:00 +0000"),
            ("u6", "T", "e.zarr", True, ["## main...origin/main [gone]"], "https://h/u6", "2024-01-01 00:00:00 +0000"),
            ("u7", "T", "f.zarr", True, ["## main-gone-x"], "https://h/u7", "2024-01-01 00:00:00 +0000"),
        ],
    )
    got = {r[0]: (r[1], r[2]) for r in units.partial_unit_triage(u, raw, c, "T").collect()}
    assert got == {
        "u1": ("skip_other", False),
        "u2": ("skip_other", False),
        "u3": ("skip_present", False),
        "u4": ("partial_incomplete", False),
        "u5": ("partial_unsaved", True),
        "u6": ("attach", True),
        "u7": ("attach", True),  # 'gone' is a whole word between hyphens
    }
    plan = {r["unit_id"]: r["unit"] for r in units.loose_unit_attach_plan(u).collect()}
    assert plan["u5"] == "u5"  # trailing slash of the backup URL is ignored


def test_gitmodules_keeps_first_block_sorted_by_name(spark):
    lines = ['[submodule "b"]', " path = b", '[submodule "a"]  ', " path = a",
             '[submodule "b"]', " path = other", '[submodule "B"]', " path = B"]
    bad_file = ["# comment", '[submodule "z"]', " path = z"]
    cl = config_lines(
        spark,
        [("f1", i + 1, t) for i, t in enumerate(lines)] + [("f2", i + 1, t) for i, t in enumerate(bad_file)],
    )
    blocks, bad = config.gitmodules_dedup(cl)
    got = sorted((r["ordinal"], r["name"], r["block"]) for r in blocks.collect())
    assert got == [
        (1, "B", '[submodule "B"]\n path = B'),
        (2, "a", '[submodule "a"]  \n path = a'),
        (3, "b", '[submodule "b"]\n path = b'),
    ]
    assert [r["file"] for r in bad.collect()] == ["f2"]
    # deduplicating the rewritten file again changes nothing
    text = config.rewritten_config_text(blocks).first()["text"]
    again = config_lines(spark, [("f1", i + 1, t) for i, t in enumerate(text.split("\n"))])
    assert sorted(tuple(r) for r in config.gitmodules_dedup(again)[0].collect()) == sorted(
        tuple(r) for r in blocks.collect()
    )


def test_access_status_is_an_unanchored_search(spark):
    ds = datasets(
        spark,
        [("1", None, [], [], "open"), ("2", None, [], [], "open-pending"),
         ("3", None, [], [], "private"), ("4", None, [], [], None)],
    )
    assert collect_set(config.access_status_listing(ds, "open")) == {("1",), ("2",)}
    shards = config.update_shard_assignment(ds, ["3"])
    assert collect_set(shards) == {("1", "regular"), ("2", "regular"), ("3", "heavy"), ("4", "regular")}


def test_backup_run_alerts_only_runs_with_errors(spark):
    t = datetime(2024, 1, 1)
    rows = [
        ("r1", "out", 1, t, "nothing to save, working tree clean  "),
        ("r1", "out", 2, t, "saved 3 files"),
        ("r1", "out", 5, t, "saved 3 files"),  # the same text on another line
        ("r1", "out", 6, t, "  "),
        ("r1", "err", 4, t, "second"),
        ("r1", "err", 3, t, "first"),
        ("r1", "err", 3, t, "first"),  # repeated row
        ("r2", "out", 1, t, "nothing to save, working tree clean"),
        ("r3", "out", 1, t, ""),
    ]
    df = frame(spark, schemas.LOG_LINES, rows)
    assert collect_set(logs.backup_run_alerts(df)) == {("r1", 2, "first\nsecond", 2)}
    assert collect_set(logs.filtered_update_output(df), "run", "line") == {("r1", "saved 3 files"), ("r1", "  "), ("r3", "")}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reconcile_plan_applied_then_replanned_leaves_only_keyless_files(spark, data_dir, tables):
    from pyspark.sql import functions as F

    from mirrorlens.operators.history import latest_commits
    from mirrorlens.operators.snapshot import restrict_versions
    from mirrorlens.sources.tables import Tables

    t = Tables(spark, str(data_dir / tables))
    plan = urls.asset_url_reconcile_plan(t.api_assets, t.manifest_raw, t.whereis, t.commits)
    assert plan.count() > 0
    keys = (
        restrict_versions(t.manifest_raw, latest_commits(t.commits))
        .filter(F.coalesce("backend", F.lit("")) != "")
        .select("dataset_id", "path", "key")
        .distinct()
    )
    acts = plan.join(keys, ["dataset_id", "path"])
    removed = acts.filter(F.col("action") == "remove").select("dataset_id", "key", "url")
    added = acts.filter(F.col("action") == "add").select(
        "dataset_id", "key", F.lit(urls.WEB_REMOTE_UUID).alias("remote_uuid"),
        F.lit("web").alias("remote_name"), "url",
    )
    web = t.whereis.filter(F.col("remote_uuid") == urls.WEB_REMOTE_UUID)
    kept = web.join(removed, ["dataset_id", "key", "url"], "left_anti")
    others = t.whereis.filter(F.col("remote_uuid") != urls.WEB_REMOTE_UUID)
    applied = kept.unionByName(others).unionByName(added)
    again = urls.asset_url_reconcile_plan(t.api_assets, t.manifest_raw, applied, t.commits)
    # only files without a content key come back: the registry cannot hold
    # their URLs, so their additions are planned again
    left = again.join(keys, ["dataset_id", "path"], "left")
    assert left.filter(F.col("key").isNotNull()).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_draft_plan_applied_then_replanned_is_empty(spark, data_dir, tables):
    from pyspark.sql import functions as F

    from mirrorlens.sources.tables import Tables

    t = Tables(spark, str(data_dir / tables))
    plan = urls.draft_url_migration_plan(t.whereis)
    assert plan.count() > 0
    web = t.whereis.filter(F.col("remote_uuid") == urls.WEB_REMOTE_UUID)
    gone = plan.select("dataset_id", "key", F.col("old_url").alias("url"))
    added = plan.select(
        "dataset_id", "key", F.lit(urls.WEB_REMOTE_UUID).alias("remote_uuid"),
        F.lit("web").alias("remote_name"), F.col("new_url").alias("url"),
    )
    applied = web.join(gone, ["dataset_id", "key", "url"], "left_anti").unionByName(added)
    assert urls.draft_url_migration_plan(applied).count() == 0


def test_expected_urls_one_row_per_asset_whatever_the_row_order(spark):
    rows = [
        ("d", "a.nwb", "A1", None, "dg", 5, "https://b/x?sig=1", None),
        ("d", "a.nwb", "A1", None, "dg", 5, "https://b/x?sig=2", "V2"),
        ("d", "a.nwb", "A1", None, "dg", 5, "https://b/x?sig=2", "V2"),
    ]
    for order in (rows, rows[::-1]):
        got = urls.expected_asset_urls(frame(spark, schemas.API_ASSETS, order)).collect()
        assert [(r["path"], r["bucket_url"]) for r in got] == [("a.nwb", "https://b/x?versionId=V2")]


def test_url_forms(spark):
    cases = {
        DRAFT: "draft_download",
        DRAFT + "?a=1": "version_download",  # not a full match of the draft form
        DRAFT.replace("draft", "0.210812.1515"): "version_download",
        "https://api.x.org/api/assets/ab-1/download/": "asset_download",
        "https://api.x.org/api/assets/ab-1/download/?x=1": "other",
        "https://legacy-bucket.objects.example/old-assetstore/q": "obsolete_store",
        "https://bucket/blobs/a?versionId=V1": "bucket_versioned",
        "https://bucket/blobs/a?sig=1&versionId=V1#f": "bucket_versioned",
        "https://bucket/blobs/a": "other",
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r[0]: r[1] for r in df.select("url", urls.url_form("url")).collect()}
    assert got == cases
    rows = [("d", f"k{i}", "web", u) for i, u in enumerate(cases)] + [("d", "k0", "here", None)]
    inv = {r["form"]: (r["n_urls"], r["n_keys"]) for r in urls.url_form_inventory(whereis(spark, rows)).collect()}
    assert inv["version_download"] == (2, 2) and inv["other"] == (2, 2) and inv["draft_download"] == (1, 1)


def test_added_audits_on_a_small_archive(spark):
    from mirrorlens.operators import snapshot

    c = commits(spark, [("d", "c1", "2024-01-01", 1, "[snapbackup]"), ("d", "c2", "2024-01-02", 0, "[snapbackup]")])
    raw = manifest(
        spark,
        [("d", "c1", "a", "file", "SHA256E", "K1", 1), ("d", "c1", "b", "file", "SHA256E", "K2", 2),
         ("d", "c2", "a", "file", "SHA256E", "K1", 1), ("d", "c2", "c", "file", "SHA256E", "K3", 3),
         ("d", "c2", "c2", "file", "SHA256E", "K3", 3)],
    )
    w = whereis(
        spark,
        [("d", "K1", "web", "u"), ("d", "K1", "here", None), ("d", "K3", "web", "u"),
         ("d", "K3", "web", "u2"), ("d", "K2", "web", "u")],
    )
    risky = {(r["key"], r["n_remotes"], tuple(r["remotes"])) for r in audit.under_replicated_keys(raw, c, w).collect()}
    assert risky == {("K3", 1, ("web",))}  # K1 has two remotes; K2 is not current

    meta = annex_metadata(spark, [("d", "K1", "in-release", "0.1"), ("d", "K1", "in-release", "0.2")])
    cov = audit.release_key_coverage(raw, c, meta).first()
    assert (cov["n_keys"], cov["n_marked"], cov["share"]) == (2, 1, 0.5)

    life = {r["key"]: tuple(r)[2:] for r in snapshot.key_lifetime(raw, c).collect()}
    assert life == {"K1": ("c1", "c2", 2, True), "K2": ("c1", "c1", 1, False), "K3": ("c2", "c2", 1, True)}
