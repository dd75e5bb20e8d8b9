"""Test physical plan properties that matter at scale but are not visible in results on small tables."""

from unittest import mock

import pytest

from searchlens.queries import layers, research, seeds, series, trending
from searchlens.session import DEFAULTS
from searchlens.sources.landing import read_landed
from searchlens.sources.scratch import materialize, create_scratch_folder
from tests.support import settings

STATIC_LARGE_PLAN = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.maxMetadataStringLength": 999,
}


@pytest.fixture
def plan(spark, small_tables, capsys):
    def explain(query):
        """Return the query's physical plan with automatic broadcast joins and adaptive query execution disabled."""
        with settings(spark, STATIC_LARGE_PLAN):
            query(spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [series.yoy_growth, series.yoy_calendar, series.seasonality, series.fad_spikes],
)
def test_series_are_partially_aggregated_before_first_of_two_shuffles(plan, query):
    _, _, pre_shuffle_plan = plan(query).split("Exchange hashpartitioning")
    assert "partial" in pre_shuffle_plan.lower()


@pytest.mark.parametrize(
    "query",
    [
        trending.flatten_trending,
        trending.trending_digest,
        trending.trending_summary,
        trending.related_query_frequency,
        trending.retail_by_context,
        trending.approx_distinct_queries,
    ],
)
def test_snapshots_are_parsed_once(plan, query):
    assert plan(query).count("from_json") == 1


@pytest.mark.parametrize(
    "query", [trending.category_frequency, trending.retail_by_query]
)
def test_occurrences_are_parsed_once_and_partially_aggregated_before_shuffle(
    plan, query
):
    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    with mock.patch(
        "searchlens.operators.trending.materialize", explain_and_materialize
    ):
        _, parsing_plan, ranking_plan = plan(query).split("== Physical Plan ==")
    assert (
        parsing_plan.count("from_json") == 1
        and "Exchange" not in parsing_plan
        and "from_json" not in ranking_plan
    )
    pre_shuffle_plans = [
        branch.rpartition("Exchange")[2]
        for branch in ranking_plan.split("FileScan")[:-1]
    ]
    assert len(pre_shuffle_plans) == 2 and all(
        "partial" in subplan.lower() for subplan in pre_shuffle_plans
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (series.demand_scorecard, "interest_bronze"),
        (research.validated_opportunities, "interest_bronze"),
        (research.company_share_of_search, "interest_bronze"),
        (research.enrich_with_volume, "trending_snapshots"),
    ],
)
def test_branches_share_one_scan(plan, query, table):
    assert plan(query).count(f"{table}.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        layers.bronze_counts,
        research.company_snapshot,
        research.complete_dataset,
        research.enrich_same_week,
        research.spike_news_match,
        seeds.taxonomy_changes,
        trending.latest_snapshot,
    ],
)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(plan, query):
    plan_text = plan(query)
    assert not [
        operator
        for operator in ("Cartesian", "Broadcast", "Python")
        if operator in plan_text
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    scan = next(
        line
        for line in plan(series.scope_interest).splitlines()
        if "interest_bronze" in line
    )
    assert "EqualTo(geo,US)" in scan
    assert "category" not in scan


def test_read_does_not_shuffle_or_modify_session_config(spark, small_tables, capsys):
    session = spark.newSession()
    read_landed(session, small_tables, "trending_snapshots").explain()
    assert "Exchange" not in capsys.readouterr().out
    assert not [key for key in DEFAULTS if session.conf.get(key, None)]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")
