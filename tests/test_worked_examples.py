"""Check queries against hand-calculated results on small synthetic datasets, including edge cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from searchlens.queries import layers, research, seeds, series, trending
from tests.support import (
    node,
    payload,
    snapshot,
    sundays,
    tree,
    collect_sorted_rows,
    utc,
    write_landing,
)

OLD = utc("2026-01-01")
MIDDLE = utc("2026-01-02")
NEW = utc("2026-01-03")
JANUARY = date(2025, 1, 1)
WEEK_1 = date(2025, 1, 5)
WEEK_2 = date(2025, 1, 12)
WEEK_3 = date(2025, 1, 19)
COUNTRIES = [
    ("Aland", "US", "a", True),
    ("Bland", "GB", "b", False),
    ("Cland", "CC", "c", True),
    ("Dland", "DD", "d", True),
]
ELEVEN_SEARCHES = {"realtime_searches": [{"query": f"q{n}"} for n in range(1, 12)]}
EXAMPLES = []


def example(expected_by_query: dict, **tables: list[tuple]) -> None:
    EXAMPLES.extend((query, tables, rows) for query, rows in expected_by_query.items())


def seen(day, keyword, value, geo="US", category="c", at=OLD, request=None) -> tuple:
    return str(day), keyword, value, geo, category, at, request


def make_thirteen_month_series(
    keyword, baseline_value, latest_value, geo="US"
) -> list[tuple]:
    baseline_rows = [
        seen(date(2024, month, 1), keyword, baseline_value, geo)
        for month in range(1, 13)
    ]
    return [*baseline_rows, seen(JANUARY, keyword, latest_value, geo)]


def make_categorized_trend(query, volume, *category_names, **extra_fields) -> dict:
    return {
        "query": query,
        "search_volume": volume,
        "categories": [{"name": name} for name in category_names],
    } | extra_fields


example(
    {
        series.anchor_rescaled_interest: [
            (1, None, "gift card", WEEK_1, 10, 20, 50),
            (1, None, "gift card", WEEK_2, 30, 20, 150),
            (1, None, "hat", WEEK_1, 50, 20, 250),
        ]
    },
    interest_bronze=[
        *(
            seen(day, " Gift Card", value, None, request=1)
            for day, value in [(WEEK_1, 5), (WEEK_1, 10), (WEEK_2, 30)]
        ),
        *(
            seen(WEEK_1, "hat", 50, None, request=request)
            for request in (1, 2, 3, None)
        ),
        seen(WEEK_1, "gift card", 0, None, request=2),
        seen(WEEK_1, "gift card", 9, None),
    ],
)
example(
    {series.revision_drift: [("hat", None, 2, 1, 3.5, 7)]},
    interest_bronze=[
        *(
            seen(WEEK_1, "hat", value, None, at=at)
            for value, at in [(1, OLD), (10, OLD), (99, MIDDLE), (3, NEW)]
        ),
        *(
            seen(day, "hat", 4, None, at=at)
            for day, at in [(WEEK_2, OLD), (WEEK_2, NEW), (WEEK_3, OLD), (WEEK_3, OLD)]
        ),
    ],
)
example(
    {
        series.series_gaps: [
            ("hat", None, WEEK_2, date(2025, 1, 20), 1, 0),
            ("hat", None, date(2025, 1, 20), date(2025, 4, 1), 10, 2),
        ]
    },
    interest_bronze=[
        seen(day, "hat", 0, None)
        for day in (WEEK_1, WEEK_2, "2025-01-20", "2025-04-01")
    ],
)
example(
    {
        series.momentum: [
            ("hat", None, 2, 4, 30, 20, 1.5),
            ("old", "US", 0, 1, None, 5, None),
            ("zero", "US", 1, 1, 0, 0, None),
        ]
    },
    interest_bronze=[
        *(seen(day, "hat", 99, None) for day in ("2020-12-31", "2026-01-01")),
        *(seen(day, "hat", 10, None) for day in ("2021-01-01", "2024-12-31")),
        *(seen(day, "hat", 30, None) for day in ("2025-01-01", "2025-12-31")),
        seen("2022-01-01", "old", 5),
        seen(WEEK_1, "zero", 0),
    ],
)
example(
    {
        series.top_yoy_movers: [
            (1, JANUARY, "c", "a", 30, 200),
            (2, JANUARY, "c", "a", 4, 33.33),
            (3, JANUARY, "c", "b", 8, 33.33),
            (4, JANUARY, "c", "d", 5, -50),
            (5, JANUARY, "c", "z", 5, None),
        ],
        series.latest_yoy: [
            ("c", "a", JANUARY, "US", 4, 33.33),
            ("c", "b", JANUARY, "US", 8, 33.33),
            ("c", "d", JANUARY, "US", 5, -50),
        ],
        series.growth_leaderboard: [
            ("c", "a", JANUARY, "US", 4, 33.33, 1),
            ("c", "b", JANUARY, "US", 8, 33.33, 1),
            ("c", "d", JANUARY, "US", 5, -50, 3),
        ],
        series.monthly_preview: [
            (
                5 * (month - 1) + rank,
                date(2024, month, 1),
                "c",
                keyword,
                geo,
                value,
                value,
                value,
                1,
            )
            for month in (1, 2)
            for rank, keyword, geo, value in zip(
                range(1, 6), "adbaz", [None, *["US"] * 4], (10, 10, 6, 3, 0)
            )
        ],
    },
    interest_bronze=[
        row
        for spec in [
            ("a", 3, 4),
            ("a", 10, 30, None),
            ("b", 6, 8),
            ("d", 10, 5),
            ("z", 0, 5),
        ]
        for row in make_thirteen_month_series(*spec)
    ],
)
example(
    {
        series.tag_category: [
            (WEEK_1, "cap", "US", "x", 30),
            (WEEK_1, "cap", "US", "y", 30),
        ],
        series.multi_country_series: [
            (WEEK_1, "cap", 30, "US", "Aland", None),
            (WEEK_2, "hat", 20, "US", "Aland", "c"),
        ],
        layers.silver_profile: [
            ("c", 4, 2, WEEK_1, WEEK_2, 5),
            (None, 1, 1, WEEK_1, WEEK_1, 30),
        ],
        research.company_share_of_search: [
            ("A", "US", JANUARY, None, 30, 3, 0.375),
            ("B", "US", JANUARY, None, 30, 3, 0.375),
            ("C", "US", JANUARY, None, 20, 3, 0.25),
        ],
    },
    interest_bronze=[
        seen(WEEK_1, "cap", 90),
        seen(WEEK_1, "Cap ", 30, category=None, at=NEW),
        seen(WEEK_2, "hat", 20),
        *(seen(WEEK_1, "sock", 0, geo) for geo in ("us", "GB", None)),
    ],
    keyword_groups=[("x", "CAP"), ("x", " cap"), ("y", "cap"), ("y", None)],
    countries=COUNTRIES,
    company_profiles=[
        ("A", None, "cap"),
        ("B", None, " CAP"),
        ("C", None, "hat"),
        ("D", None, None),
    ],
)
example(
    {
        research.breakout_queries: [
            ("hat", None, "rising", "flat", 5_000, "rising", 2),
            ("hat", None, "rising", "new", None, "rising", 4),
            ("hat", None, "rising", "tied", 5_000, "rising", 2),
            ("hat", None, "rising", "tiny", 5_001, "breakout", 1),
            ("hat", None, "top", "big", 9_000, "top", 1),
        ],
        research.validated_opportunities: [
            (None, "hat", "flat", 5_000, False, "steady", True, 1),
            (None, "hat", "gone", 7, False, "unverified", False, None),
            (None, "hat", "new", None, False, "unverified", False, None),
            (None, "hat", "tied", 5_000, False, "unverified", False, None),
            (None, "hat", "tiny", 5_001, True, "too_niche", False, None),
        ],
    },
    related_lists=[
        (9, OLD, None, "hat", None, [("gone", 7)]),
        (
            1,
            NEW,
            None,
            "Hat",
            [("big", 9_000)],
            [("Flat", 5_000), ("flat", 1), ("tiny", 5_001), ("new", None)],
        ),
        (1, NEW, None, "hat", [], [("tied", 5_000), (None, 1)]),
    ],
    interest_bronze=[
        seen(day, *spec)
        for day in sundays(date(2021, 1, 3), 260)
        for spec in [("flat", 50, None), ("tiny", 0, None), ("tied", 50, "US")]
    ],
)
example(
    {
        research.ingest_related_queries: [
            (1, OLD, None, "Hat ", "top", 1, "Cap", 9),
            (1, OLD, None, "Hat ", "top", 2, None, None),
            (1, OLD, None, "Hat ", "top", 3, "Cap", 9),
        ]
    },
    related_lists=[(1, OLD, None, "Hat ", [("Cap", 9), None, ("Cap", 9)], None)],
)
example(
    {
        research.regional_heatmap: [
            ("x", "US", "East", 1, 20, 1),
            ("x", "US", "North", 2, 20, 1),
            ("x", "US", "West", 1, 1, 3),
        ]
    },
    place_interest=[
        (
            1,
            OLD,
            "US",
            "REGION",
            "North",
            None,
            [("hat", 99), ("cap", 0), ("unlisted", 9)],
        ),
        (2, NEW, "US", "REGION", "North", None, [("Hat", 40), ("cap", -1)]),
        (2, NEW, "US", "REGION", "East", None, [("hat", 20)]),
        (2, NEW, "US", "REGION", "West", None, [("hat", 1)]),
        (3, NEW, "US", "region", "South", None, [("hat", 50)]),
        (4, NEW, None, "REGION", "South", None, [("hat", 50)]),
    ],
    keyword_groups=[("x", "hat"), ("x", "HAT"), ("x", "cap")],
)
example(
    {
        research.enrich_same_week: [
            (WEEK_2, "hat", "US", 20, 2, 18, 0),
            (WEEK_3, "hat", "US", 10, 1, 19, 0),
        ],
        research.spike_news_match: [
            ("hat", "US", WEEK_2, 20, 4, True),
            ("hat", None, WEEK_2, 20, 0, False),
        ],
    },
    interest_bronze=[
        seen(day, "hat", value, geo)
        for day, value in [(WEEK_1, 5), (WEEK_2, 20), (WEEK_3, 10)]
        for geo in ("US", None)
    ],
    trending_snapshots=[
        snapshot(
            day, payload(make_categorized_trend("Hat ", day)), at=f"2025-01-{day} 23:59"
        )
        for day in (12, 18, 19, 26)
    ],
    realtime_fetches=[
        (day, "US", utc(f"2025-01-{day} 23:59"), [("t", ["Hat", "hat "])] * 2)
        for day in (11, 12, 18, 19)
    ],
)
example(
    {
        trending.latest_snapshot: [
            ("GB", 4, utc("2025-01-12"), True, 0),
            ("US", 3, utc("2025-01-12"), False, 2),
        ],
        trending.related_query_frequency: [
            ("US", 1, "y", 2, 4, 3),
            ("US", 2, "z", 1, 4, 3),
            ("US", 3, "Y", 1, 4, 3),
        ],
        trending.category_combo_frequency: [
            ("US", 1, "A", 2),
            ("US", 2, "", 1),
            ("US", 3, "A, ", 1),
        ],
        trending.top_by_volume: [
            ("US", 1, 3, 1, 2, "Hat ", 15, 0),
            ("US", 2, 1, 1, 2, "hat", 10, 0),
            ("US", 3, 3, 1, 1, "hat", 10, 0),
            ("US", 4, 1, 1, 1, "N/A", 0, 0),
        ],
        trending.trend_week_comparison: [
            ("US", "A", WEEK_1, 1, 10, None, None),
            ("US", "A", WEEK_2, 1, 15, 10, 50),
            ("US", "Unknown", WEEK_1, 1, 10, None, None),
        ],
    },
    trending_snapshots=[
        snapshot(
            1,
            payload(
                {},
                make_categorized_trend("hat", 10, "A", None, trend_breakdown=[*"zyYy"]),
            ),
            at="2025-01-11 23:59",
        ),
        snapshot(
            2,
            payload(make_categorized_trend("lost", 99, "A")) | {"error": "quota"},
            at="2025-01-12",
        ),
        snapshot(
            3,
            payload(
                make_categorized_trend("hat", 10, "A"),
                make_categorized_trend("Hat ", 15, "A"),
            ),
            at="2025-01-12",
        ),
        snapshot(4, "{", "GB", at="2025-01-12"),
    ],
)
example(
    {
        trending.trending_digest: [
            (1, pos, "US", 16, "N/A", pos, 0, "A, N/A", "a, b, c")
            for pos in range(1, 16)
        ],
        trending.realtime_digest: [
            (2, pos, "US", 11, f"q{pos}", "N/A") for pos in range(1, 11)
        ],
        seeds.ingest_realtime_trending: [
            (1, pos, "US", OLD, "same", None, pos <= 10) for pos in range(1, 12)
        ],
    },
    trending_snapshots=[
        snapshot(
            1,
            payload(
                *(
                    make_categorized_trend(
                        None, pos, "A", None, trend_breakdown=[*"abcd"]
                    )
                    for pos in range(1, 17)
                )
            ),
        ),
        snapshot(2, [{"data": ELEVEN_SEARCHES}, {"data": payload({})}]),
    ],
    realtime_fetches=[(1, "US", OLD, [("same", None)] * 11), (2, "US", OLD, None)],
)
example(
    {
        seeds.word_frequency: [(1, "rain", 4), (3, "storm", 1)],
        seeds.cross_country_terms: [(OLD.date(), "rain", 3, 1, "Aland")],
        seeds.trends_per_country: [
            (1, "Aland", 1, 3),
            (1, "Bland", 3, 1),
            (1, "Cland", 1, 2),
            (1, "Dland", 1, 4),
        ],
        seeds.countries_covered: [(1, 6, ["Bland", "Cland", "Aland", "Dland"])],
        seeds.top_per_country: [
            (1, 1, 1, "Bland", 1, None),
            (1, 1, 2, "Bland", 2, "Rain "),
            (1, 1, 3, "Bland", 1, "a b c d e f g eleventh"),
            (1, 2, 1, "Cland", 1, "the storm\tRAIN"),
            (1, 3, 1, "Aland", 1, "rain"),
        ],
    },
    daily_trending=[
        (1, 1, OLD, "Aland", []),
        (2, 1, OLD, "Bland", [None, "Rain "]),
        (3, 1, OLD, "aland", ["rain"]),
        (4, 1, OLD, "Cland", ["the storm\tRAIN"]),
        (5, 1, OLD, "Aland", ["rain"]),
        (6, 1, OLD, "Dland", ["rain"]),
        (7, 1, OLD, "Bland", ["a b c d e f g eleventh"]),
    ],
    countries=COUNTRIES,
)
example(
    {
        seeds.taxonomy_changes: [
            (3, 2, "moved", "en", 1),
            (3, 2, "renamed", "en", 1),
            (3, 3, "removed", "en", 1),
            (3, 4, "added", "en", 1),
        ],
        seeds.taxonomy_depth_counts: [
            (1, "Level-1", 1, 2),
            (1, "TOTAL", None, 3),
            (1, "Top-level", 0, 1),
            (2, "TOTAL", None, 0),
            (3, "Level-1", 1, 3),
            (3, "TOTAL", None, 4),
            (3, "Top-level", 0, 1),
        ],
        seeds.taxonomy_lookup: [
            ("name", 1, "1", 1, "Shopping", "Shopping", 0),
            ("name", 3, "1.1", 1, "Shopping", "All > Shopping", 1),
            ("top_level", 1, "1", 1, "Shopping", "Shopping", 0),
            ("top_level", 3, "1", None, "All", "All", 0),
        ],
    },
    category_trees=[
        tree(1, [node(1, "Shopping", node(2, "Hats"), node(3, "shopping"))]),
        tree(2, "{}"),
        tree(
            3, [node(None, "All", node(1, "Shopping"), node(2, "Caps"), node(4, "New"))]
        ),
    ],
)
example(
    {
        research.keyword_discovery: [
            ("border", 1, 1, 1, 2, 4, OLD, NEW, True),
            ("tea", 0, 0, 1, 0, 1, NEW, NEW, False),
        ]
    },
    daily_trending=[
        (1, 1, OLD, "Aland", ["Border", "border ", " ", None, "hat"]),
        (2, 1, OLD, "Nowhere", ["tea"]),
    ],
    trending_snapshots=[
        snapshot(
            1, payload({"query": "border"}, {"query": "BORDER"}, {}), at="2026-01-02"
        )
    ],
    realtime_fetches=[
        (
            1,
            "US",
            NEW,
            [("t", None), None, ("t", ["border", "tea", "Acme"]), ("u", ["tea"])],
        )
    ],
    related_lists=[
        (request, MIDDLE, None, "hat", [("top only", 1)], [("border", 1)])
        for request in (1, 1, 2)
    ],
    keyword_groups=[("x", " HAT"), ("x", None)],
    company_profiles=[("A", None, "acme")],
    countries=COUNTRIES,
)
# 3,000 fetches at one-minute intervals with alternating scales. Consecutive fetches overlap by one day.
example(
    {
        series.stitched_series: [
            ("hat", None, JANUARY + timedelta(n), 10 + n % 2 * 10, 2 - n % 2, 20)
            for n in range(3_000)
        ]
    },
    interest_bronze=[
        seen(
            JANUARY + timedelta(min(n + offset, 2_999)),
            "hat",
            10 + n % 2 * 10,
            None,
            at=OLD + timedelta(minutes=n),
        )
        for n in range(3_000)
        for offset in (0, 1)
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries concurrently and yield their futures, keyed by query."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        landing_dirs = {
            query: write_landing(tmp_path_factory.mktemp("example"), **tables)
            for query, tables, _ in EXAMPLES
        }
        yield {
            query: pool.submit(
                lambda query_fn: collect_sorted_rows(
                    query_fn(spark, landing_dirs[query_fn])
                ),
                query,
            )
            for query in landing_dirs
        }


@pytest.mark.parametrize(
    ("query", "expected"), [(query, rows) for query, _, rows in EXAMPLES]
)
def test_query_returns_expected_rows(results, query, expected):
    assert results[query].result() == expected
