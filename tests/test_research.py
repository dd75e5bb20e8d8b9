import random
from datetime import date

import pytest

from searchlens.operators import companies, graph, places, related
from searchlens.plans.bundles import BundleOptions, build_bundles
from searchlens.sources.landing import empty_table
from tests.support import (
    make_df,
    make_landing_df,
    points,
    collect_sorted_rows,
    utc,
    write_landing,
)

NOW = utc("2025-12-29")
BREAKDOWNS = [
    (1, NOW, "US", "REGION", "North", "N", [("Boots", 0), ("shop.com", 7)]),
    (2, NOW, "", "COUNTRY", "Nalund", "NA", [("boots", 9)]),
    (3, NOW, "US", "city", "Lowercase", None, [("boots", 1)]),
]


def make_related_lists_df(spark, edges):
    return make_landing_df(
        spark,
        "related_lists",
        [(1, NOW, "US", source, [(target, 1)], None) for source, target in edges],
    )


def test_geo_interest_supports_pivot_and_low_volume_filter(spark):
    df = make_landing_df(spark, "place_interest", BREAKDOWNS)
    pivoted_df = places.pivot_geo_interest(
        places.geo_interest(df), ["shop.com", "absent"]
    )
    assert pivoted_df.columns[-2:] == ["shop.com", "absent"]
    assert [row[4:] for row in collect_sorted_rows(pivoted_df)] == [
        ("North", "N", 7, None)
    ]
    assert collect_sorted_rows(
        places.geo_interest(df, include_low_volume=False), "interest_value"
    ) == [(7,), (9,)]
    assert collect_sorted_rows(places.unknown_resolutions(df)) == [("city", 1)]


def test_company_sections_are_returned_separately_and_preserve_schema_when_empty(spark):
    snapshot = companies.company_snapshot(
        make_landing_df(spark, "company_profiles", [("Bootery", "shoes", " BOOTS")]),
        points(spark),
        empty_table(spark, "countries"),
        make_landing_df(spark, "place_interest", BREAKDOWNS),
    )
    sections = [
        snapshot.sections()[name]
        for name in ("timeseries", "by_region", "by_city", "by_country")
    ]
    assert [collect_sorted_rows(section, "place") for section in sections] == [
        [],
        [("North",)],
        [],
        [("Nalund",)],
    ]
    assert all(section.dtypes == snapshot.combined().dtypes for section in sections)


def test_bundle_datasets_can_be_missing_or_disabled(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path,
        keyword_groups=[("shoes", "Boots"), ("shoes", "boots "), ("shoes", "clogs")],
        interest_bronze=[
            (day, "boots", 5, "US", None, NOW, None)
            for day in ("2025-01-05", "2025-12-21")
        ],
        place_interest=BREAKDOWNS,
    )
    options = BundleOptions(
        timeframe="3m", breakdowns=["REGION"], worldwide=False, comparison=False
    )
    bundles = build_bundles(spark, landing_dir, options, NOW)
    assert list(bundles.datasets) == [
        "interest_over_time",
        "by_region",
        "related_queries",
    ]
    assert collect_sorted_rows(
        bundles.datasets["interest_over_time"], "category", "date"
    ) == [("shoes", date(2025, 12, 21))]
    assert bundles.datasets["related_queries"].isEmpty()
    assert collect_sorted_rows(bundles.summary) == [
        ("shoes", "by_region", 1, 2, 2),
        ("shoes", "interest_over_time", 1, 2, 2),
    ]
    assert collect_sorted_rows(bundles.metadata) == [
        ("shoes", keyword, "US", "3m", NOW) for keyword in ("boots", "clogs")
    ]


def test_attributes_are_extracted_from_latest_top_queries_matching_product(spark):
    top_queries = [
        ("Wool Socks LARGE", 60),
        ("socks set of 4", 20),
        ("wool socks for kids in green", None),
        ("wool socks for sale", 90),
        ("wool socks enlarged", 90),
        ("steel kettle", 90),
        (None, 1),
        None,
    ]
    rows = [
        (1, utc("2025-01-01"), "US", "wool socks", [("silk socks", 99)], None),
        *[(2, NOW, "US", "Wool Socks", top_queries, [("bamboo socks", 900)])] * 2,
        (3, NOW, None, "wool socks", [("large cotton socks", 20)], None),
        (4, NOW, "US", " ", [("large", 1)], None),
    ]
    assert collect_sorted_rows(
        related.product_attributes(make_landing_df(spark, "related_lists", rows))
    ) == [
        ("wool socks", "colour", "green", 1, 0, None, 1),
        ("wool socks", "material", "cotton", 1, 20, 1.0, 1),
        ("wool socks", "size", "large", 2, 80, 0.8, 1),
        ("wool socks", "size", "set of 4", 1, 20, 0.2, 2),
        ("wool socks", "use_case", "for kids", 1, 0, None, 1),
    ]


def test_vocabulary_phrases_use_longest_whole_word_match(spark):
    vocabulary = [
        *(
            ("material", phrase)
            for phrase in (
                " steel",
                "Stainless Steel",
                "stainless",
                "tin",
                "хлопок",
                None,
                " - ",
            )
        ),
        *(
            ("size", phrase)
            for phrase in (
                "set of 4",
                "set-of-4",
                "set of 40",
                "1.5 l",
                "5 l",
                '12" SIZE',
            )
        ),
        ("Material", "STEEL"),
        ("use_case", "set of 4"),
    ]
    top_queries = [
        ("Stainless-Steel kettle", 60),
        ("steel kettle, steel lid kettle", 20),
        ("tiny kettle 1.5 L", 30),
        ("kettle (set of 4)", 10),
        ('kettle 12" size хлопок', None),
        ("steel pan", 90),
        ("kettle", 90),
    ]
    related_lists_df = make_landing_df(
        spark,
        "related_lists",
        [(1, NOW, None, "Kettle", top_queries, [("tin kettle", 900)])] * 2,
    )
    assert collect_sorted_rows(
        related.listed_attributes(
            related_lists_df, make_landing_df(spark, "attribute_vocabulary", vocabulary)
        )
    ) == [
        ("kettle", "material", "stainless steel", 1, 60, 0.75, 1),
        ("kettle", "material", "steel", 1, 20, 0.25, 2),
        ("kettle", "material", "хлопок", 1, 0, 0.0, 3),
        ("kettle", "size", "1.5 l", 1, 30, 0.75, 1),
        ("kettle", "size", '12" size', 1, 0, 0.0, 3),
        ("kettle", "size", "set of 4", 1, 10, 0.25, 2),
        ("kettle", "use_case", "set of 4", 1, 10, 1.0, 1),
    ]


def test_reach_handles_long_chains_and_cycles_and_breaks_ties_by_min_seed(spark):
    chain = [(f"t{hop}", f"t{hop + 1}") for hop in range(1, 14)]
    related_lists_df = make_related_lists_df(
        spark,
        [
            ("b", "t1"),
            ("a", "T1 "),
            ("t9", "a"),
            ("t3", "t3"),
            ("upstream", "a"),
            *chain,
        ],
    )
    seeds_df = make_df(
        spark, [("B",), ("a",), ("alone",), (None,), (" ",)], "keyword string"
    )
    expected = [("a", 0, "a"), ("alone", 0, "alone"), ("b", 0, "b")]
    expected += [(f"t{hop}", hop, "a") for hop in range(1, 15)]
    assert collect_sorted_rows(
        graph.related_query_reach(related_lists_df, seeds_df)
    ) == sorted(expected)


@pytest.mark.parametrize("seed", [6, 7])
def test_niches_match_reference_connected_components(spark, seed):
    rng = random.Random(seed)
    terms = [f"t{number}" for number in rng.sample(range(900), 900)]
    chain_nodes = terms[:300]
    star_nodes = terms[300:600]
    random_nodes = terms[600:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((term, star_nodes[0]) for term in star_nodes),
        *((term, "no keyword") for term in terms),
    ]
    edges += [tuple(rng.sample(random_nodes, 2)) for _ in range(170)]

    components = {term: {term} for term in terms}
    for source, target in edges:
        if target in components:
            components.update(
                dict.fromkeys(merged := components[source] | components[target], merged)
            )
    expected = sorted(
        (term, min(component), len(component)) for term, component in components.items()
    )
    assert (
        collect_sorted_rows(
            graph.related_keyword_niches(make_related_lists_df(spark, edges))
        )
        == expected
    )
