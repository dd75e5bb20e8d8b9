"""Tests for file ingestion. Some inputs are intentionally malformed."""

import json

from searchlens.plans.collector import CollectedTables, load_collector_folder
from searchlens.plans.snapshots import scan_snapshots
from tests.support import (
    make_landing_df,
    node,
    payload,
    snapshot,
    read_latest_report,
    collect_sorted_rows,
    utc,
)


def test_folder_load_reports_status_of_every_file(spark, tmp_path):
    file_cases = {
        "a b+c.csv": ("date,Böots,Hats\n2025-01-05,1,2\n", "batch", "loaded", 2),
        "categories_1.json": (
            json.dumps({"children": [node(1, "a", node(2, "b"))]}),
            "tree",
            "loaded",
            2,
        ),
        "categories_2.json": ("[]", "tree", "empty", 0),
        "cut.json": ('{"trending_sea', "snapshot", "malformed", 0),
        "error.json": ('{"error": "quota"}', "snapshot", "empty", 0),
        "header.csv": ("date,Boots\n", "batch", "empty", 0),
        "refused.csv": ("Too many requests", "batch", "malformed", 0),
        "trending_GB_20251220_120000.json": (
            json.dumps(payload({"query": "tea"})),
            "snapshot",
            "loaded",
            1,
        ),
    }
    (input_dir := tmp_path / "inbox").mkdir()
    for name, (text, *_) in file_cases.items():
        (input_dir / name).write_text(text, encoding="utf-8")
    (input_dir / "about.jsonl").write_text(
        '{"file": "a b+c.csv", "source_id": 7, "geo": ""}'
    )
    tables = CollectedTables.at(str(tmp_path))
    load_report_df = load_collector_folder(spark, str(input_dir), tables)

    rows = collect_sorted_rows(
        load_report_df, "path", "byte_count", "kind", "status", "row_count"
    )
    assert [row[1:] for row in rows] == [
        (len(text.encode()), *expected) for text, *expected in file_cases.values()
    ]
    assert collect_sorted_rows(
        tables.bronze.read(spark), "request_id", "geo", "keyword"
    ) == [(7, "", "Böots"), (7, "", "Hats")]
    assert collect_sorted_rows(tables.trends.read(spark), "region", "collected_at") == [
        ("GB", utc("2025-12-20 12:00"))
    ]
    quarantined_df = read_latest_report(spark, tmp_path, "malformed_files")
    assert collect_sorted_rows(quarantined_df, "body") == [
        ("Too many requests",),
        ('{"trending_sea',),
    ]


def test_empty_folder_is_logged(spark, tmp_path, caplog):
    (input_dir := tmp_path / "inbox").mkdir()
    assert load_collector_folder(
        spark, str(input_dir), CollectedTables.at(str(tmp_path))
    ).isEmpty()
    assert "no files" in caplog.text


def test_all_malformed_snapshots_are_quarantined_with_raw_payload(spark, tmp_path):
    rows = [
        snapshot(snapshot_id, f'{{"cut {snapshot_id}') for snapshot_id in range(80)
    ] + [snapshot(80, payload({"query": "tea"}))]
    assert collect_sorted_rows(
        scan_snapshots(
            make_landing_df(spark, "trending_snapshots", rows), str(tmp_path)
        ),
        "query",
    ) == [("tea",)]
    assert (
        collect_sorted_rows(read_latest_report(spark, tmp_path, "malformed_snapshots"))
        == rows[:80]
    )
