import pytest

from searchlens.cli import main
from searchlens.queries import layers_sql, series_sql, streams_sql
from searchlens.sources.tables import Table
from tests.support import assert_matches_sql, collect_sorted_rows


def test_full_refresh_then_silver_export(spark, small_tables, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    main(["full-refresh", "--landing", small_tables, "--warehouse", warehouse])
    main(["export-silver", "--warehouse", warehouse, "--target", str(tmp_path)])
    gold = Table.at("gold", warehouse).read(spark).drop("updated_at")
    assert_matches_sql(gold, layers_sql.FULL_GOLD_OF_BATCHES, small_tables)
    assert list(tmp_path.glob("silver_*/part-*.csv"))


def test_incremental_jobs_can_be_chained(spark, small_tables, tmp_path):
    table_args = ["--warehouse", str(tmp_path), "--database", "chained_jobs"]
    main(
        [
            "follow-batches",
            "--landing",
            small_tables,
            *table_args,
            "--checkpoint",
            str(tmp_path / "batches-seen"),
        ]
    )
    main(["follow-bronze", *table_args, "--checkpoint", str(tmp_path / "bronze-seen")])
    assert_matches_sql(
        spark.table("chained_jobs.bronze"),
        streams_sql.BRONZE_OF_DISTINCT_REQUESTS,
        small_tables,
    )
    assert not spark.table("chained_jobs.gold").isEmpty()


def test_layers_can_be_built_by_separate_jobs(spark, small_tables, tmp_path):
    landing_args = ["--landing", small_tables]
    warehouse_args = ["--warehouse", str(tmp_path)]
    for job in (
        ["load-history", *landing_args],
        ["load-bronze", *landing_args],
        ["refresh-silver"],
        ["rebuild-gold"],
    ):
        main([*job, *warehouse_args])
    main(["weekly", *landing_args, *warehouse_args])
    gold = Table.at("gold", str(tmp_path)).read(spark).drop("updated_at")
    assert_matches_sql(gold, layers_sql.GOLD_WITH_BATCHES, small_tables)
    assert len(list(tmp_path.glob("gold_reports/top_keywords_*"))) == 2


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(
            "follow-snapshots",
            "flat_trends",
            streams_sql.FLAGGED_TRENDS,
            id="snapshots",
        ),
        pytest.param(
            "follow-hourly-volume",
            "hourly_volume",
            streams_sql.HOURLY_VOLUME,
            id="hourly-volume",
        ),
        pytest.param(
            "follow-alerts", "keyword_alerts", streams_sql.KEYWORD_ALERTS, id="alerts"
        ),
        pytest.param(
            "follow-episodes",
            "trend_episodes",
            streams_sql.TREND_EPISODES,
            id="episodes",
        ),
    ],
)
def test_snapshot_backlog_is_processed_one_file_per_micro_batch(
    spark, odd_tables, tmp_path, job, table, statement
):
    path_args = [
        "--landing",
        odd_tables,
        "--warehouse",
        str(tmp_path),
        "--checkpoint",
        str(tmp_path / "seen"),
    ]
    main([job, *path_args, "--files-per-batch", "1"])
    assert list(tmp_path.glob("seen/**/commits/1"))
    output_df = Table.at(table, str(tmp_path)).read(spark)
    assert_matches_sql(
        output_df.drop("stream_id", "batch_id", "slots"), statement, odd_tables
    )


@pytest.mark.parametrize(
    ("job", "output"),
    [
        ("export-retail --regions US", "retail_trends_*"),
        ("export-taxonomy --depth 0 --label top", "categories_top_*/json"),
        (
            "export-seed-lists --sources daily_trending --formats csv",
            "seed_lists_*/csv/trending_searches",
        ),
        ("export-companies --geo GB", "companies_*/timeseries"),
        ("archive-snapshots", "snapshot_archive_*/account"),
    ],
)
def test_exports_write_to_new_folder_under_target(
    spark, small_tables, tmp_path, job, output
):
    main([*job.split(), "--landing", small_tables, "--target", str(tmp_path)])
    assert list(tmp_path.glob(f"{output}/part-*"))


@pytest.mark.parametrize(
    ("job", "output"),
    [
        ("export-retail", "retail_trends_*"),
        ("archive-snapshots", "snapshot_archive_*/snapshots/*"),
        ("export-taxonomy --retail --keyword shoe", "categories_*/csv"),
        (
            "research-categories --depth 0 --formats csv",
            "category_research_*/csv/selection",
        ),
    ],
)
def test_exports_accept_standalone_json_files(spark, tmp_path, job, output):
    snapshot_and_tree_json = '{"trending_searches": [{"query": "shoe deal"}], "children": [{"id": 1, "name": "shoe deal"}]}'
    (tmp_path / "saved.json").write_text(snapshot_and_tree_json)
    main(
        [
            *job.split(),
            "--files",
            str(tmp_path / "saved.json"),
            "--target",
            str(tmp_path),
        ]
    )
    assert any(
        "shoe deal" in part.read_text() for part in tmp_path.glob(f"{output}/part-*")
    )


def test_report_prints_to_stdout(spark, tmp_path, capsys):
    (tmp_path / "snapshot.json").write_text(
        '{"trending_searches": [{"query": "shoe sale"}]}'
    )
    main(["report", str(tmp_path), "--newest"])
    assert "shoe sale" in capsys.readouterr().out


def test_query_runs_by_name(spark, small_tables, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "low_interest", "--landing", small_tables, "--output", output])
    assert_matches_sql(
        spark.read.parquet(output), series_sql.LOW_INTEREST, small_tables
    )


def test_query_accepts_parameters(spark, small_tables, tmp_path):
    def run_query(name, *parameters):
        main(
            [
                "query",
                name,
                "--landing",
                small_tables,
                "--output",
                str(tmp_path / name),
                "--set",
                *parameters,
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    assert run_query("momentum", "as_of=1999-12-31").isEmpty()
    assert set(
        collect_sorted_rows(run_query("flatten_taxonomy", "max_depth=0"), "depth")
    ) == {(0,)}
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        run_query("taxonomy_search", "colour=red")


def test_bundle_export_writes_one_folder_per_included_part(
    spark, small_tables, tmp_path
):
    main(
        [
            "export-bundles",
            "--landing",
            small_tables,
            "--target",
            str(tmp_path),
            "--without",
            "breakdowns",
            "related",
        ]
    )
    parts = sorted(path.name for path in tmp_path.glob("bundles_*/*"))
    assert parts == [
        "interest_by_country",
        "interest_over_time",
        "metadata",
        "multi_country_data",
        "summary",
    ]


def test_jobs_that_write_tables_require_warehouse_or_database(capsys):
    with pytest.raises(SystemExit):
        main(["rebuild-gold"])
    assert "--warehouse, --database or both" in capsys.readouterr().err
