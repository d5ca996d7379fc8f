"""Snapshot deltas on a hand-made manifest with hand-computed answers.

Two snapshots of one dataset: ``v1`` has a key used by two paths, a metadata
file and a plain file; ``v2`` has a key used by three paths, a top-level
``sub-04.nwb`` (no subject: the slash is required) and a symlink.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mirrorlens.functions.columns import iec_size
from mirrorlens.operators import snapshot
from tests.fixtures import commits, manifest

V1 = [
    ("d1", "v1", "sub-01/a.nwb", "file", "SHA256E", "K1", 100),
    ("d1", "v1", "sub-01/b.nwb", "file", "SHA256E", "K2", 200),
    ("d1", "v1", "sub-02/a.nwb", "file", "SHA256E", "K1", 100),
    ("d1", "v1", ".archive/assets.json", "file", "", "G0", 9),
    ("d1", "v1", "notes.txt", "file", None, "G1", 5),
]
V2 = [
    ("d1", "v2", "sub-01/a.nwb", "file", "SHA256E", "K1", 100),
    ("d1", "v2", "sub-03/c.nwb", "file", "SHA256E", "K3", 300),
    ("d1", "v2", "sub-03/d.nwb", "file", "SHA256E", "K3", 300),
    ("d1", "v2", "sub-03/e.nwb", "file", "SHA256E", "K3", 300),
    ("d1", "v2", "sub-04.nwb", "file", "SHA256E", "K4", 50),
    ("d1", "v2", "code/run", "symlink", None, "G2", 1),
    # an exact repeated row must count once
    ("d1", "v2", "sub-03/e.nwb", "file", "SHA256E", "K3", 300),
]


def _pairs(spark, *pairs):
    return spark.createDataFrame(
        [("d1", f"p{i}", a, b) for i, (a, b) in enumerate(pairs)],
        "dataset_id string, pair_id string, from_version string, to_version string",
    )


@pytest.fixture(scope="module")
def deltas(spark):
    raw = manifest(spark, V1 + V2)
    out = snapshot.pair_deltas(raw, _pairs(spark, ("v1", "v2"), ("v1", "v1"), ("v2", "v1")))
    return {r["pair_id"]: r.asDict() for r in out.collect()}


def test_forward_delta(deltas):
    d = deltas["p0"]
    assert (d["added_qty"], d["added_bytes"]) == (2, 350)  # K3, K4
    assert (d["removed_qty"], d["removed_bytes"]) == (2, 205)  # K2, G1
    assert (d["dup_delta"], d["dup_delta_size"], d["dup_remaining"]) == (1, 500, 2)
    assert (d["subjects_added"], d["subjects_removed"]) == (1, 1)


def test_same_snapshot_is_all_zero(deltas):
    d = deltas["p1"]
    assert d["added_qty"] == d["removed_qty"] == d["added_bytes"] == d["removed_bytes"] == 0
    assert d["dup_delta"] == d["dup_delta_size"] == 0
    assert d["dup_remaining"] == 1
    assert d["subjects_added"] == d["subjects_removed"] == 0


def test_swapping_snapshots_swaps_and_negates(deltas):
    fwd, back = deltas["p0"], deltas["p2"]
    assert (back["added_qty"], back["added_bytes"]) == (fwd["removed_qty"], fwd["removed_bytes"])
    assert (back["removed_qty"], back["removed_bytes"]) == (fwd["added_qty"], fwd["added_bytes"])
    assert back["dup_delta"] == -fwd["dup_delta"]
    assert back["dup_delta_size"] == -fwd["dup_delta_size"]
    assert back["dup_remaining"] == 1


def test_later_size_of_a_key_wins(spark):
    rows = [r for r in V1 if r[5] != "K1"] + [
        ("d1", "v1", "sub-01/a.nwb", "file", "SHA256E", "K1", 100),
        ("d1", "v1", "sub-02/a.nwb", "file", "SHA256E", "K1", 100),
        ("d1", "v2", "sub-01/a.nwb", "file", "SHA256E", "K1", 120),
        ("d1", "v2", "x/y.nwb", "file", "SHA256E", "K1", 120),
        ("d1", "v2", "x/z.nwb", "file", "SHA256E", "K1", 120),
    ]
    d = snapshot.pair_deltas(manifest(spark, rows), _pairs(spark, ("v1", "v2"))).first()
    # duplicates: v1 one excess copy, v2 two, both weighed with the v2 size 120
    assert (d["dup_delta"], d["dup_delta_size"]) == (1, 120)


def test_normalize_manifest_rules(spark):
    rows = V1 + [
        ("d1", "v1", "x/sub-9/f.nwb", "file", "SHA256E", "K9", 1),
        ("d1", "v1", "deep/.archive/kept.json", "file", "", "G9", 2),
        ("d1", "v1", "sub-05/zarr", "dataset", None, "S1", None),
    ]
    n = snapshot.normalize_manifest(manifest(spark, rows))
    got = {r["path"]: (r["size"], r["key"], r["subject"], r["annexed"]) for r in n.collect()}
    assert ".archive/assets.json" not in got  # ignored top-level folder
    assert "sub-05/zarr" not in got  # only files
    assert got["deep/.archive/kept.json"] == (2, "G9", None, False)  # only the first component
    assert got["x/sub-9/f.nwb"][2] is None  # subject pattern is anchored
    assert got["sub-01/a.nwb"] == (100, "K1", "01", True)
    assert got["notes.txt"] == (5, "G1", None, False)


def test_first_to_last_backup_pair(spark):
    c = commits(
        spark,
        [
            ("d1", "c1", "2024-01-01", 2, "[snapbackup] init"),
            ("d1", "x", "2024-01-03", 0, "manual edit"),
            ("d1", "c2", "2024-01-02", 1, "Ran snapbackup.py"),
        ],
    )
    raw = manifest(spark, [(d, "c1" if v == "v1" else "c2", *rest) for d, v, *rest in V1 + V2])
    d = snapshot.snapshot_delta(raw, c).first()
    assert (d["from_version"], d["to_version"]) == ("c1", "c2")
    assert (d["added_qty"], d["removed_qty"]) == (2, 2)


@pytest.mark.parametrize(
    "n,text",
    [(0, "0"), (1023, "1023"), (1024, "1.0K"), (1025, "1.1K"), (10241, "11K"),
     (1048575, "1024K"), (1048576, "1.0M"), (11266, "12K")],
)
def test_iec_size_rounds_up(spark, n, text):
    got = spark.range(1).select(iec_size(F.lit(n).cast("bigint")).alias("t")).first()["t"]
    assert got == text


def test_annexed_size_report_has_grand_total(spark):
    c = commits(spark, [("a", "ca", "2024-01-01", 0, "x"), ("b", "cb", "2024-01-01", 0, "x")])
    raw = manifest(
        spark,
        [
            ("a", "ca", "f", "file", "SHA256E", "KA", 1025),
            ("b", "cb", "f", "file", "SHA256E", "KB", 10241),
            ("b", "cb", "plain", "file", None, "GB", 99999),
        ],
    )
    rows = {r[0]: tuple(r) for r in snapshot.annexed_size_report(raw, c).collect()}
    assert rows["a"][1:3] == (1025, "1.1K")
    assert rows["b"][1:3] == (10241, "11K")
    total = [r for r in rows.values() if r[-1]]
    assert len(total) == 1 and total[0][1:3] == (11266, "12K")


def test_size_report_can_count_shared_keys_once(spark):
    c = commits(spark, [("a", "ca", "2024-01-01", 0, "x")])
    raw = manifest(
        spark,
        [("a", "ca", "f", "file", "SHA256E", "K", 1000), ("a", "ca", "g", "file", "SHA256E", "K", 1000),
         ("a", "ca", "h", "file", "SHA256E", "L", 24)],
    )
    per_path = {r[0]: r[1] for r in snapshot.annexed_size_report(raw, c).collect()}
    per_key = {r[0]: r[1] for r in snapshot.annexed_size_report(raw, c, distinct_keys=True).collect()}
    assert per_path["a"] == 2024 and per_key["a"] == 1024 and per_key["TOTAL"] == 1024


def test_snapshots_of_a_path_meet_before_keys_are_counted(spark):
    c = commits(spark, [("d1", "v1", "2024-01-01", 0, "x"), ("d1", "v2", "2024-01-02", 1, "x")])
    plan = snapshot.consecutive_snapshot_deltas(manifest(spark, V1 + V2), c)._jdf.queryExecution().executedPlan().toString()
    by_path = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line and "path#" in line]
    assert len(by_path) == 1 and "version_id#" not in by_path[0] and "key#" not in by_path[0]


def test_consecutive_deltas_with_repeats_missing_keys_and_empty_snapshots(spark):
    log = [("d", f"c{i}", f"2024-01-0{i}", i, "x") for i in (1, 2, 3, 4)]
    rows = [
        ("d", "c1", "a", "file", "SHA256E", "K", 10),
        ("d", "c1", "b", "file", "SHA256E", "none", 7),
        ("d", "c2", "a", "file", "SHA256E", "L", None),
        ("d", "c2", "b", "file", "SHA256E", "K", 12),
        ("d", "c2", "c", "file", None, "G", 3),
        ("d", "c4", "c", "file", None, "G", 3),
        ("d", "lost", "c", "file", None, "H", 3),
    ]
    raw = manifest(spark, rows * 3).withColumn("key", F.expr("nullif(key, 'none')"))
    got = snapshot.consecutive_snapshot_deltas(raw, commits(spark, log * 2))
    assert sorted(map(tuple, got.collect())) == [
        ("d", "c1", "c2", 2, 3, 0, 0),
        ("d", "c2", "c3", 0, 0, 3, 15),
        ("d", "c3", "c4", 1, 3, 0, 0),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_consecutive_deltas_telescope(spark, data_dir, tables):
    from mirrorlens.operators import history
    from mirrorlens.sources.tables import Tables

    t = Tables(spark, str(data_dir / tables))
    d = snapshot.consecutive_snapshot_deltas(t.manifest_raw, t.commits)
    net = {
        r[0]: r[1]
        for r in d.groupBy("dataset_id").agg(F.sum(F.col("added_qty") - F.col("removed_qty"))).collect()
    }
    files = snapshot.normalize_manifest(t.manifest_raw)
    keys = files.groupBy("dataset_id", "version_id").agg(F.countDistinct("key").alias("n")).collect()
    n_keys = {(r[0], r[1]): r[2] for r in keys}
    order = history.distinct_commits(t.commits).collect()
    by_ds = {}
    for c in order:
        by_ds.setdefault(c["dataset_id"], []).append((c["created"], c["log_pos"], c["committish"]))
    for ds, cs in by_ds.items():
        if len(cs) < 2:
            continue
        cs.sort()
        first, last = cs[0][2], cs[-1][2]
        assert net.get(ds, 0) == n_keys.get((ds, last), 0) - n_keys.get((ds, first), 0), ds


@pytest.mark.parametrize(
    "n,text",
    [(0, "0 Bytes"), (1, "1 Byte"), (999, "999 Bytes"), (1000, "1.0 kB"), (1500, "1.5 kB"),
     (999_949, "999.9 kB"), (1_000_000, "1.0 MB"), (2_340_000_000, "2.3 GB"),
     (5 * 10**12, "5.0 TB"), (7 * 10**15, "7.0 PB")],
)
def test_decimal_size_text(spark, n, text):
    from mirrorlens.functions.columns import decimal_size

    got = spark.range(1).select(decimal_size(F.lit(n).cast("bigint")).alias("t")).first()["t"]
    assert got == text
