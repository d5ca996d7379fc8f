"""Readers of the raw text and JSON files, on small files the tests write.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import json

from mirrorlens.operators import config
from mirrorlens.sources import text
from mirrorlens.sources.hidden import read_folder_files
from tests.fixtures import naive


def _write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)


def test_dataset_documents_scan_only_six_digit_folders(spark, tmp_path):
    root = tmp_path / "mirror"
    _write(root / "000001" / ".archive" / "assets.json", '[{"asset_id": "a"}]')
    _write(root / "000002" / ".archive" / "assets.json", "[]\n")
    _write(root / "00010x" / ".archive" / "assets.json", "[]")
    (root / "000003").mkdir()  # a dataset without the file is skipped
    docs = text.read_asset_documents(spark, str(root), ".archive/assets.json", "HEAD")
    got = sorted((r["dataset_id"], r["version_id"], r["assets_json"]) for r in docs.collect())
    assert got == [("000001", "HEAD", '[{"asset_id": "a"}]'), ("000002", "HEAD", "[]\n")]


def test_config_files_become_numbered_lines(spark, tmp_path):
    root = tmp_path / "mirror"
    _write(root / "000001" / ".gitmodules", '[submodule "b"]\n\tpath = b\n[submodule "a"]\n\tpath = a\n')
    _write(root / "000002" / ".gitmodules", "# note\n[submodule \"z\"]\n")
    lines = text.read_config_files(spark, str(root), ".gitmodules")
    got = sorted(tuple(r) for r in lines.collect())
    assert got[:4] == [
        ("000001/.gitmodules", 1, '[submodule "b"]'),
        ("000001/.gitmodules", 2, "\tpath = b"),
        ("000001/.gitmodules", 3, '[submodule "a"]'),
        ("000001/.gitmodules", 4, "\tpath = a"),
    ]
    assert len(got) == 6
    blocks, bad = config.gitmodules_dedup(lines)
    assert [r["name"] for r in blocks.orderBy("ordinal").collect()] == ["a", "b"]
    assert [r["file"] for r in bad.collect()] == ["000002/.gitmodules"]


def test_tag_lines_split_at_the_first_space(spark, tmp_path):
    _write(
        tmp_path / "tags" / "000007.txt",
        "2024-01-02T03:04:05+05:30 0.240102.0304\n2024-02-01T00:00:00Z draft two\n\n",
    )
    rows = text.read_tag_lines(spark, str(tmp_path / "tags")).collect()
    got = sorted((r["dataset_id"], r["tag"], r["created"], r["tz_offset"]) for r in rows)
    assert got == [
        ("000007", "0.240102.0304", naive("2024-01-01 21:34:05"), "+0530"),
        ("000007", "draft two", naive("2024-02-01"), "+0000"),
    ]


def test_registry_dump_rows_per_key_remote_and_url(spark, tmp_path):
    lines = [
        {"key": "K1", "file": "a.nwb", "whereis": [
            {"uuid": "u-web", "description": "web", "urls": ["https://x/1", "https://x/2"]},
            {"uuid": "u-here", "description": "here", "urls": []}]},
        {"key": "K2", "file": "b.nwb", "whereis": []},
    ]
    # the last line is cut off on purpose (made up for the test)
    _write(tmp_path / "dumps" / "000004.jsonl", "\n".join(json.dumps(x) for x in lines) + "\n{broken\n")
    rows = text.read_registry_dump(spark, str(tmp_path / "dumps")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("000004", "K1", "u-here", "here", None),
        ("000004", "K1", "u-web", "web", "https://x/1"),
        ("000004", "K1", "u-web", "web", "https://x/2"),
    ]
    broken = text.broken_registry_lines(spark, str(tmp_path / "dumps"))
    assert [tuple(r) for r in broken.collect()] == [("000004", "{broken")]


def test_flat_config_entries_keep_dotted_names(spark, tmp_path):
    _write(
        tmp_path / "cfg" / "list.txt",
        "submodule.000001.access-status=open\nsubmodule.a.b.c.access-status=private\nnot an entry\n",
    )
    rows = text.read_config_entries(spark, str(tmp_path / "cfg")).collect()
    got = sorted((r["section"], r["name"], r["attribute"], r["value"]) for r in rows)
    assert got == [
        ("submodule", "000001", "access-status", "open"),
        ("submodule", "a.b.c", "access-status", "private"),
    ]


def test_request_list_keeps_line_positions(spark, tmp_path):
    _write(tmp_path / "req.txt", "sub-1/a.zarr\n\n  sub-2/b.zarr \nsub-1/a.zarr\n")
    rows = text.read_request_list(spark, str(tmp_path / "req.txt"), "000001").collect()
    assert [(r["ordinal"], r["value"]) for r in rows] == [
        (1, "sub-1/a.zarr"), (3, "sub-2/b.zarr"), (4, "sub-1/a.zarr"),
    ]


def test_yaml_metadata_files_become_typed_rows(spark, tmp_path):
    root = tmp_path / "mirror"
    _write(
        root / "000009" / "dataset.yaml",
        "identifier: ARC:000009\nnumberOfSubjects: 03\n"
        "assetsSummary:\n  species:\n  - name: Mus musculus\n  approach: null\n"
        "about:\n- schemaKey: Anatomy\n  name: cortex\n",
    )
    _write(root / "000010" / "dataset.yaml", "identifier: '000010'\nnumberOfSubjects: '7' # quoted\n")
    rows = {r["dataset_id"]: r for r in text.read_metadata_documents(spark, str(root), version_id="HEAD").collect()}
    a = rows["000009"]
    assert a["identifier"] == "ARC:000009" and a["version_id"] == "HEAD"
    assert a["number_of_subjects"] == "03"  # kept as written, not the number 3
    assert [s["name"] for s in a["assets_summary"]["species"]] == ["Mus musculus"]
    assert a["assets_summary"]["approach"] is None
    assert [(x["schema_key"], x["name"]) for x in a["about"]] == [("Anatomy", "cortex")]
    b = rows["000010"]
    assert b["identifier"] == "000010" and b["assets_summary"] is None and b["about"] is None
    assert b["number_of_subjects"] == "7"


def test_hidden_config_files_are_read_in_place(spark, tmp_path):
    for i in range(250):  # more folders than one task takes
        _write(tmp_path / f"{i:06}" / ".gitmodules", f'[submodule "s{i}"]\n\tpath = p{i}\n')
    (tmp_path / "no config").mkdir()
    _write(tmp_path / "loose.txt", "not a folder")
    got = read_folder_files(spark, f"file://{tmp_path}", ".gitmodules")
    assert got.rdd.getNumPartitions() > 1
    assert {r["file"] for r in got.collect()} == {f"{i:06}/.gitmodules" for i in range(250)}
    assert read_folder_files(spark, str(tmp_path / "no config"), ".gitmodules").count() == 0


def test_submodules_take_the_first_block_and_the_last_setting(spark, tmp_path):
    text_of_config = """url = before any header
[submodule "a b"]
\tPath = one
\tpath = two=2
 unit-id=U
[submodule "c"]  \nnonsense
[other "x"]
\turl = https://h/c
[submodule "a b"]
\turl = https://h/late
"""
    _write(tmp_path / "000003" / ".gitmodules", text_of_config)
    rows = config.submodules(text.read_config_files(spark, str(tmp_path), ".gitmodules")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("000003", "a b", "two=2", None, "U"), ("000003", "c", None, "https://h/c", None),
    ]
