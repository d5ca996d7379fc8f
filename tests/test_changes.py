"""Changelogs and file histories against a plain walk over random snapshots."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mirrorlens.operators import changes
from mirrorlens.sources.tables import Tables
from tests.fixtures import collect_set, commits, manifest, tags


def _random_archive(seed: int):
    """Snapshots {dataset: [{path: (key, size)}]}; some are empty, files come, go, return and swap content."""
    rng = random.Random(seed)
    archive = {}
    for dataset in ("d1", "d2"):
        files, snapshots = {}, []
        for _ in range(12):
            for path in "abcdef":
                if rng.random() < 0.3:
                    files.pop(path, None)
                elif rng.random() < 0.4:
                    key = rng.choice("KLM")
                    files[path] = (key, ord(key))
            snapshots.append({} if rng.random() < 0.15 else dict(files))
        archive[dataset] = snapshots
    return archive


def _tables(spark, archive):
    raw, log, named = [], [], []
    for dataset, snapshots in archive.items():
        for i, files in enumerate(snapshots):
            version = f"{dataset}-{i:02}"
            log.append((dataset, version, f"2024-01-{i // 2 + 1:02}", i, "x"))  # two commits share a time
            named.append((dataset, f"v{i:02}", version, f"2024-01-{i // 2 + 1:02}"))
            raw += [(dataset, version, p, "file", "SHA256E", k, s) for p, (k, s) in files.items()] * 2
    return manifest(spark, raw), commits(spark, log), tags(spark, named)


@pytest.mark.parametrize("seed", range(4))
def test_changelog_equals_a_walk_over_the_versions(spark, seed):
    archive = _random_archive(seed)
    want = set()
    for dataset, snapshots in archive.items():
        for i in range(1, len(snapshots)):
            old, new = snapshots[i - 1], snapshots[i]
            names = (f"v{i:02}", f"v{i - 1:02}")
            gone, fresh = old.keys() - new.keys(), new.keys() - old.keys()
            for path in new.keys() & old.keys():
                if new[path] != old[path]:
                    want.add((dataset, names[0], path, names[1], "changed", None, new[path][1]))
            for path in fresh:
                origin = min((p for p in gone if old[p][0] == new[path][0]), default=None)
                want.add((dataset, names[0], path, names[1], "moved" if origin else "added", origin, new[path][1]))
            for path in gone:
                if not any(new[p][0] == old[path][0] for p in fresh):
                    want.add((dataset, names[0], path, names[1], "removed", None, old[path][1]))
    raw, _, named = _tables(spark, archive)
    got = changes.version_changelog(raw, named)
    assert collect_set(got) == want and got.count() == len(want)


@pytest.mark.parametrize("seed", range(4))
def test_history_equals_a_walk_over_the_commits(spark, seed):
    archive = _random_archive(seed)
    want = set()
    for dataset, snapshots in archive.items():
        for path in "abcdef":
            held = [s.get(path) for s in snapshots]
            start = 0
            for i in range(1, len(held) + 1):
                if i == len(held) or held[i] != held[start]:
                    if held[start]:
                        end = f"{dataset}-{i:02}" if i < len(held) else None
                        want.add((dataset, path, f"{dataset}-{start:02}", end, *held[start], i - start))
                    start = i
    raw, log, _ = _tables(spark, archive)
    got = changes.file_version_history(raw, log)
    assert collect_set(got) == want and got.count() == len(want)
    files = defaultdict(int)
    for r in got.collect():
        files[r["dataset_id"]] += r["n_commits"]
    assert files == {d: sum(map(len, s)) for d, s in archive.items()}


def test_versions_of_one_commit_do_not_differ(spark):
    raw = manifest(spark, [("d", "c1", "a", "file", None, "G", 1), ("d", "c2", "b", "file", None, "G", 1)])
    named = tags(spark, [("d", "1", "c1", "2024-01-01"), ("d", "2", "c1", "2024-01-02"), ("d", "3", "c2", "2024-01-03"), ("d", "4", "lost", "2024-01-04")])
    assert collect_set(changes.version_changelog(raw, named), "tag", "path", "change", "old_path") == {
        ("3", "b", "moved", "a"), ("4", "b", "removed", None),
    }


def test_a_common_key_is_not_paired_with_itself(spark):
    n = 3000  # all pairs of them would be nine million rows
    rows = [("d", "c1", f"old/{i:04}", "file", "SHA256E", "K", 1) for i in range(n)]
    rows += [("d", "c2", f"new/{i:04}", "file", "SHA256E", "K", 1) for i in range(n)]
    named = tags(spark, [("d", "1", "c1", "2024-01-01"), ("d", "2", "c2", "2024-01-02")])
    got = changes.version_changelog(manifest(spark, rows), named)
    assert got.count() == n and collect_set(got, "change", "old_path") == {("moved", "old/0000")}


def test_history_with_missing_keys_repeats_and_unknown_commits(spark):
    log = [("d", f"c{i}", f"2024-01-0{i}", i, "x") for i in (1, 2, 3, 4)]
    rows = [("d", c, "a", "file", "SHA256E", "none", size) for c, size in (("c1", 1), ("c2", 2), ("c4", None))]
    rows += [("d", "c3", "a", "file", None, "G", 5), ("d", "lost", "a", "file", None, "G", 5), ("other", "c1", "a", "file", None, "G", 5)]
    rows += [("d", "c4", "b", "file", "", "G", None), ("d", "c1", ".meta/b", "file", None, "G", 1)]
    raw = manifest(spark, rows * 3).withColumn("key", F.expr("nullif(key, 'none')"))
    got = changes.file_version_history(raw, commits(spark, log * 2))
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("d", "a", "c1", "c3", None, 1, 2),
        ("d", "a", "c3", "c4", "G", 5, 1),
        ("d", "a", "c4", None, None, None, 1),
        ("d", "b", "c4", None, "G", None, 1),
    ]


def test_history_shuffles_the_files_once(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.001"))
    plan = changes.file_version_history(t.manifest_raw, t.commits)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "path#" in line for line in plan.split("\n")) == 1
