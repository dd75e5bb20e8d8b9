import csv
import itertools
import json
import logging
import os
from datetime import date
from pathlib import Path

import pytest
from searchlens.plans import snapshots
from searchlens.sources import exports
from searchlens.sources.landing import read_landed
from searchlens.sources.snapshots import read_trends
from tests.support import (
    make_df,
    read_json_lines,
    make_landing_df,
    node,
    payload,
    snapshot,
    collect_sorted_rows,
    utc,
)

RUN_AT = utc("2026-01-05 06:00:07")
TAXONOMY = [
    node(1, "Shopping", node(None, "Café, bar", node(3, "Deep"))),
    node(4, "Arts"),
]


def read_csv_rows(folder) -> list[dict]:
    rows = []
    for path in Path(folder).glob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_edge_case_strings_round_trip_through_csv_and_json(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product('a,"\n\r \t\\#😀', repeat=size)
    ]
    texts += [None, "NA", "null", "\\N", "x" * 100_000]
    timestamp = utc("2025-01-05 23:59:59.123456")
    rows = [
        (text, index, date(2025, 1, 5), timestamp, text)
        for index, text in enumerate(texts)
    ]
    source_df = make_df(
        spark, rows, "first string, id int, day date, at timestamp, last string"
    )
    exports.write_csv(source_df, str(tmp_path / "csv"))
    exports.write_json(source_df, str(tmp_path / "json"))
    assert collect_sorted_rows(
        exports.read_csv(spark, str(tmp_path / "csv"), source_df.schema)
    ) == collect_sorted_rows(source_df)
    assert collect_sorted_rows(
        exports.read_json(spark, str(tmp_path / "json"), source_df.schema)
    ) == collect_sorted_rows(source_df)
    stdlib_csv_values = {
        int(row["id"]): row["last"] for row in read_csv_rows(tmp_path / "csv")
    }
    assert stdlib_csv_values == {index: text or "" for index, text in enumerate(texts)}


def test_exports_are_named_by_run_time_and_not_overwritten(spark, tmp_path):
    rows = [
        snapshot(1, payload({"query": "shoe sale"}, {"query": "rain"})),
        snapshot(2, payload({}), region="GB"),
    ]
    snapshots_df = make_landing_df(spark, "trending_snapshots", rows)
    first = snapshots.export_retail(snapshots_df, str(tmp_path), run_at=RUN_AT)
    second = snapshots.export_retail(
        snapshots_df, str(tmp_path), regions=["GB"], run_at=RUN_AT
    )
    assert sorted(os.listdir(tmp_path)) == [
        "all_trends_20260105_060007",
        "all_trends_20260105_060007_2",
        "retail_trends_20260105_060007",
    ]
    assert (
        len(read_csv_rows(first.all_folder)),
        collect_sorted_rows(first.retail, "query"),
    ) == (3, [("shoe sale",)])
    assert (len(read_csv_rows(second.all_folder)), second.retail_folder) == (1, None)
    assert second.retail.columns == first.retail.columns


def test_archive_keeps_valid_days_in_order_and_quarantines_malformed_json(
    spark, tmp_path
):
    days = [
        {"date": "2025-12-01", "data": {"error": "quota"}},
        {"date": "2025-12-02", "data": payload()},
    ]
    undated_payload = payload({"query": "ツ"}, {"query": "é"})
    rows = [
        snapshot(1, undated_payload, at="2025-12-20 23:30"),
        snapshot(2, days),
        snapshot(3, "[{"),
    ]
    archive = snapshots.archive_snapshots(
        make_landing_df(spark, "trending_snapshots", rows), str(tmp_path)
    )
    undated, dated = sorted(
        read_json_lines(Path(archive.folder, "snapshots")),
        key=lambda row: row["snapshot_id"],
    )
    assert (undated["region"], undated["collected_at"]) == (
        "US",
        "2025-12-20T23:30:00.000000Z",
    )
    assert [day["date"] for day in undated["days"] + dated["days"]] == [
        "2025-12-20",
        "2025-12-02",
    ]
    assert [
        trend["query"] for trend in undated["days"][0]["data"]["trending_searches"]
    ] == ["ツ", "é"]
    assert [
        row["body"] for row in read_json_lines(Path(archive.folder, "malformed"))
    ] == ["[{"]


def test_archive_round_trip_preserves_trends_and_order(spark, odd_tables, tmp_path):
    snapshots_df = read_landed(spark, odd_tables, "trending_snapshots")
    archived_df = snapshots.read_archive(
        spark, snapshots.archive_snapshots(snapshots_df, str(tmp_path)).folder
    )
    before, after = (
        collect_sorted_rows(read_trends(df).drop("day_pos", "snapshot_date"))
        for df in (snapshots_df, archived_df)
    )
    assert before == after


def test_report_reads_folder_single_file_or_latest_file(spark, tmp_path, caplog):
    bodies = {
        "cut": "[{",
        "new": json.dumps(payload({}, {})),
        "old": json.dumps(payload({})),
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(body)
        os.utime(tmp_path / f"{name}.json", (0, 2000 if name == "new" else 1000))

    def count_trends(path, **kwargs):
        return (
            snapshots.report_on_files(spark, str(path), **kwargs)
            .filter("label = 'trends'")
            .first()
            .value
        )

    assert count_trends(tmp_path) == 3
    quarantine_log = next(
        message
        for message in caplog.messages
        if message.startswith("malformed_snapshots: 1 rows in ")
    )
    assert (
        spark.read.parquet(quarantine_log.partition(" in ")[2])
        .first()
        .snapshot_id.endswith("cut.json")
    )
    assert count_trends(tmp_path, newest_only=True) == 2
    assert count_trends(tmp_path / "old.json") == 1


def test_report_logs_empty_folder_and_raises_on_missing_path(spark, tmp_path, caplog):
    assert (
        collect_sorted_rows(
            snapshots.report_on_files(spark, str(tmp_path)), "section", "value"
        )
        == [("summary", 0)] * 7
    )
    assert "no snapshot files" in caplog.text
    with pytest.raises(FileNotFoundError):
        snapshots.report_on_files(spark, str(tmp_path / "absent"))
