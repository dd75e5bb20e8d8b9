import json

import pytest

from searchlens.operators import digests, enrichment, trending
from searchlens.sources.snapshots import (
    malformed_snapshots,
    read_snapshot_files,
    read_trends,
)
from tests.support import (
    make_df,
    make_landing_df,
    payload,
    snapshot,
    collect_sorted_rows,
    utc,
)

CUP_FINAL = {
    "query": "cup final",
    "search_volume": 1_000_000,
    "increase_percentage": 1000,
    "active": True,
    "categories": [{"id": 17, "name": "Sports"}],
    "trend_breakdown": ["final score", "ticket price"],
}
BORDER_NEWS = {
    "query": "Border News",
    "search_volume": 200_000,
    "increase_percentage": 700,
    "categories": [{"id": 17, "name": "Sports"}, {"id": 9}],
    "trend_breakdown": ["final score"],
}
DAYS = [
    {"date": "2025-12-17", "data": payload(CUP_FINAL, BORDER_NEWS, {"query": "xbox"})}
]


@pytest.fixture
def files(spark):
    return make_landing_df(spark, "trending_snapshots", [snapshot(1, DAYS)])


@pytest.fixture
def trends(files):
    return read_trends(files)


@pytest.mark.parametrize("document", [DAYS, DAYS[0]["data"]])
def test_truncated_json_or_trailing_data_yields_no_trends(spark, document):
    # The malformed bodies are synthetic: valid JSON that is truncated or has trailing data appended.
    valid_json = json.dumps(document)
    bodies = [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("}", "]", ",", " x", valid_json)
    ]
    snapshots_df = make_landing_df(
        spark,
        "trending_snapshots",
        [snapshot(index, body) for index, body in enumerate(bodies)],
    )
    assert read_trends(snapshots_df).isEmpty()
    assert read_trends(snapshots_df, "query").isEmpty()
    assert malformed_snapshots(snapshots_df).count() == len(bodies)


def test_summary_treats_missing_metrics_as_zero(files):
    assert collect_sorted_rows(digests.trending_summary(files)) == [
        (1, "US", 3, 1_200_000, pytest.approx(1700 / 3), "2025-12-17")
    ]


def test_missing_category_name_is_unknown_in_counts_and_empty_when_concatenated(trends):
    assert collect_sorted_rows(trending.category_frequency(trends, per=())) == [
        (1, "Sports", 2, ["cup final", "Border News"], 2),
        (2, "Unknown", 1, ["Border News"], 2),
    ]
    assert collect_sorted_rows(
        trending.flatten_trending(trends), "pos", "categories"
    ) == [(1, "Sports"), (2, "Sports, "), (3, "")]


def test_retail_context_and_query_filters_match_different_fields(trends):
    assert collect_sorted_rows(trending.retail_by_context(trends), "query") == [
        ("Border News",),
        ("cup final",),
    ]
    assert collect_sorted_rows(trending.retail_by_query(trends), "query") == [
        ("Border News",),
        ("xbox",),
    ]


def test_retail_filters_support_custom_terms_and_whole_word_matching(trends):
    assert collect_sorted_rows(
        trending.retail_by_query(trends, whole_word=True), "query"
    ) == [("xbox",)]
    assert collect_sorted_rows(
        trending.retail_by_query(trends, terms=["CUP f", "b.rder"]), "query"
    ) == [("cup final",)]
    assert trending.retail_by_context(trends, terms=[], whole_word=True).isEmpty()


def test_enrichment_is_case_sensitive_unless_normalized(spark, trends):
    interest_df = make_df(spark, [("border news",), ("xbox",)], "keyword string")
    exact_df, normalized_df = (
        enrichment.enrich_with_volume(interest_df, trends, normalize=normalize)
        for normalize in (False, True)
    )
    assert collect_sorted_rows(exact_df) == [
        ("border news", None, None, None),
        ("xbox", "xbox", 0, 0),
    ]
    assert collect_sorted_rows(normalized_df)[0] == (
        "border news",
        "Border News",
        200_000,
        700,
    )


def test_region_and_timestamp_are_parsed_from_file_name(spark, tmp_path):
    (tmp_path / "trending_GB_20251217_141512.json").write_text(
        json.dumps(DAYS, indent=2)
    )
    (tmp_path / "unnamed.json").write_text("{}")
    parsed_row, fallback_row = collect_sorted_rows(
        read_snapshot_files(spark, str(tmp_path))
    )
    assert parsed_row[1:3] == ("GB", utc("2025-12-17 14:15:12"))
    assert fallback_row[1:3] == ("", fallback_row[3])
