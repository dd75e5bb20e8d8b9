import logging
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from searchlens.plans import layers
from searchlens.plans.layers import Layers
from tests.support import (
    SimulatedJobFailure,
    make_landing_df,
    fail_before_replace,
    read_latest_report,
    collect_sorted_rows,
    utc,
)

FIRST_RUN = utc("2025-03-03")
SECOND_RUN = utc("2025-03-10")
MONTHS = [f"{2024 + index // 12}-{index % 12 + 1:02}-01" for index in range(14)]


def make_batches_df(spark, collected_at, *bodies):
    rows = [
        (index, collected_at, None, "shoes", "today 5-y", body)
        for index, body in enumerate(bodies)
    ]
    return make_landing_df(spark, "interest_batches", rows)


def make_constant_series_csv(value, months=MONTHS):
    return "date,Boots\n" + "".join(f"{month},{value}\n" for month in months)


def test_stages_run_individually_on_catalog_tables(spark, caplog):
    caplog.set_level(logging.INFO, "searchlens")
    tables = Layers.at(database=f"db_{uuid.uuid4().hex}")
    bronze_result = layers.load_bronze(
        make_batches_df(spark, FIRST_RUN, make_constant_series_csv(10), "refused"),
        tables.bronze,
    )
    assert collect_sorted_rows(bronze_result.counts) == [("shoes", None, 14, 14)]
    assert collect_sorted_rows(bronze_result.skipped, "request_id", "status") == [
        (1, "failed")
    ]

    silver_result = layers.refresh_silver(
        spark, tables.bronze, tables.silver, SECOND_RUN
    )
    assert silver_result.quality["actual_silver_rows"] == 14
    assert set(
        collect_sorted_rows(spark.table(tables.silver.name), "keyword", "cleaned_at")
    ) == {("boots", SECOND_RUN)}

    gold_result = layers.rebuild_gold(spark, tables.silver, tables.gold, SECOND_RUN)
    assert gold_result.row_count == 2
    assert (
        collect_sorted_rows(
            spark.table(tables.gold.name), "yoy_growth_pct", "updated_at"
        )
        == [(0, SECOND_RUN)] * 2
    )
    for (
        title
    ) in "skipped_batches bronze_counts bronze_quality silver_profile top_yoy_movers top_keywords".split():
        assert title in caplog.text


def test_incremental_merge_leaves_other_rows_unchanged(spark, tmp_path):
    tables = Layers.at(str(tmp_path))
    for run_at, body in (
        (FIRST_RUN, make_constant_series_csv(10)),
        (SECOND_RUN, make_constant_series_csv(5, MONTHS[-1:])),
    ):
        layers.load_bronze(make_batches_df(spark, run_at, body), tables.bronze)
        result = layers.refresh_silver(
            spark, tables.bronze, tables.silver, run_at=run_at
        )
    assert result.quality["total_rows"] == 1
    assert (
        collect_sorted_rows(result.silver, "interest_value", "cleaned_at")
        == [(5, SECOND_RUN)] + [(10, FIRST_RUN)] * 13
    )


def test_empty_bronze_load_writes_nothing(spark, tmp_path):
    result = layers.load_bronze(
        make_batches_df(spark, FIRST_RUN, None, "date,Boots\n"),
        Layers.at(str(tmp_path)).bronze,
    )
    assert result.appended.isEmpty()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_failed_weekly_run_can_be_retried(spark, tmp_path, stage):
    tables = Layers.at(str(tmp_path))
    layers.update_layers(
        make_batches_df(spark, FIRST_RUN, make_constant_series_csv(10)), tables
    )
    revision_df = make_batches_df(
        spark, SECOND_RUN, make_constant_series_csv(5, MONTHS[-1:])
    )
    with fail_before_replace(getattr(tables, stage)), pytest.raises(
        (SimulatedJobFailure, StreamingQueryException)
    ):
        layers.update_layers(revision_df, tables)
    assert collect_sorted_rows(tables.gold.read(spark), "yoy_growth_pct") == [
        (0,),
        (0,),
    ]
    assert collect_sorted_rows(
        layers.update_layers(revision_df, tables), "yoy_growth_pct"
    ) == [(-50,), (0,)]
    assert tables.silver.read(spark).count() == len(MONTHS)
    assert tables.bronze.read(spark).count() == len(MONTHS) + 1


def test_late_arriving_batch_is_merged_and_rewrites_only_affected_year(spark, tmp_path):
    tables = Layers.at(str(tmp_path))
    layers.update_layers(
        make_batches_df(spark, SECOND_RUN, make_constant_series_csv(10)), tables
    )
    prior_year_paths = sorted(tmp_path.glob("silver/2024_*"))
    layers.update_layers(
        make_batches_df(
            spark, FIRST_RUN, make_constant_series_csv(5, [MONTHS[-1], "2025-02-08"])
        ),
        tables,
    )
    assert (
        prior_year_paths and sorted(tmp_path.glob("silver/2024_*")) == prior_year_paths
    )
    assert collect_sorted_rows(tables.silver.read(spark), "interest_value") == [
        (5,)
    ] + [(10,)] * len(MONTHS)


def test_weekly_reports_are_written_without_truncation(spark, tmp_path):
    rows = [
        (
            n,
            FIRST_RUN,
            "US",
            f"g{n}",
            None,
            f"date,k{n}\n2025-01-05,1" if n < 70 else "no",
        )
        for n in range(130)
    ]
    reports_df = layers.run_weekly(
        make_landing_df(spark, "interest_batches", rows), Layers.at(str(tmp_path))
    )
    assert read_latest_report(spark, tmp_path, "skipped_batches").count() == 60
    for name in ("bronze_counts", "silver_profile", "top_keywords"):
        assert (
            read_latest_report(spark, tmp_path, name).count()
            == reports_df.filter(reports_df.section == name).count()
            == 70
        )


def test_full_refresh_overwrites_all_layers_and_counts_dropped_rows(spark, tmp_path):
    tables = Layers.at(str(tmp_path))
    layers.refresh_all(
        make_batches_df(spark, FIRST_RUN, make_constant_series_csv(10)), tables
    )
    body = "date,Hats\n2025-01-05,4\n2025-01-12,0\n2025-01-19,-1\nn/a,\n"
    result = layers.refresh_all(
        make_batches_df(spark, SECOND_RUN, body),
        tables,
        carry=["timeframe"],
        run_at=SECOND_RUN,
    )
    assert result.dropped == {
        "valid_interest": 2,
        "valid_keyword": 0,
        "valid_date": 1,
        "all": 2,
    }
    assert tables.bronze.read(spark).count() == 4
    assert collect_sorted_rows(
        tables.silver.read(spark), "request_id", "timeframe", "cleaned_at"
    ) == [(0, "today 5-y", SECOND_RUN)]
    assert collect_sorted_rows(
        result.gold, "keyword", "avg_interest", "prev_year_interest"
    ) == [("hats", 4, None)]
