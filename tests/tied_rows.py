"""Generate low-cardinality synthetic tables where ties, nulls and duplicate keys frequently occur together."""

import random
from datetime import date, timedelta

from tests.support import node, snapshot, tree, utc

TERMS = ["a", "A ", "b", "c", "", " ", "gift card", "shoe sale", "é", "É"]
GEOS = ["US", "US", "GB", ""]
NAMES = ["x", "X", "y", "", "Unknown", "Shopping", "> Fashion"]
COUNTRIES = [
    ("One", "US", "one", True),
    ("Two", "GB", "two", True),
    ("3", "DE", "c", False),
    ("4", "NA", "d", False),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, *choices):
        return None if self.random() < 0.12 else self.choice(choices)

    def several(self, factory, max_size):
        return self.maybe([factory() for _ in range(self.randrange(max_size + 1))])

    def run_time(self):
        return utc("2025-12-29") - timedelta(days=self.randrange(4) * 5)

    def day(self):
        return str(
            date(2025, 12, 31)
            - timedelta(days=self.randrange(160) * 7 + self.choice([3] * 20 + [0]))
        )

    def interest(self):
        return self.maybe(-1, 0, 0, 1, 1, 2, 5, 20, 80)


def _generate_batch(rng: _RandomDataGenerator, request_id: int) -> tuple:
    keywords = rng.choices(TERMS, k=rng.randrange(4))
    csv_rows = [
        [rng.day(), *(str(rng.interest()) for _ in range(rng.randrange(5)))]
        for _ in range(40)
    ]
    body = "\n".join(",".join(fields) for fields in [["date", *keywords], *csv_rows])
    return (
        request_id,
        rng.run_time(),
        rng.maybe(*GEOS),
        rng.maybe(*NAMES),
        rng.maybe("today 5-y"),
        rng.maybe(body),
    )


def _generate_snapshot(rng: _RandomDataGenerator, snapshot_id: int) -> tuple:
    def make_trend():
        return {
            "query": rng.maybe(*TERMS),
            "search_volume": rng.maybe(0, 100, 200),
            "increase_percentage": rng.maybe(-50, 499, 500),
            "categories": rng.several(
                lambda: {"name": rng.maybe(*NAMES, *"0123456")}, 3
            ),
            "trend_breakdown": rng.several(
                lambda: rng.choice([*TERMS, *"0123456789"]), 7
            ),
        }

    def make_payload():
        return {
            "trending_searches": rng.several(make_trend, 6),
            "realtime_searches": rng.several(lambda: {"query": rng.maybe(*TERMS)}, 12),
            "error": rng.choice([None, None, None, "quota"]),
        }

    body = rng.choice(
        [
            make_payload(),
            rng.several(
                lambda: {
                    "date": rng.maybe(rng.day()),
                    "data": rng.maybe(make_payload()),
                },
                3,
            ),
        ]
    )
    timestamp = f"2025-12-{rng.choice([6, 20, 21]):02} {rng.randrange(0, 24, 6):02}:00"
    return snapshot(snapshot_id, body, rng.choice(GEOS), timestamp)


def _generate_category_nodes(rng: _RandomDataGenerator, depth: int = 0) -> list[dict]:
    num_nodes = rng.randrange(4 - depth)
    return [
        node(
            rng.maybe(*range(8)),
            rng.maybe(*NAMES),
            *_generate_category_nodes(rng, depth + 1),
        )
        for _ in range(num_nodes)
    ]


def generate_tied_rows(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    maybe = rng.maybe
    several = rng.several
    run_time = rng.run_time

    def make_request():
        return rng.randrange(3), run_time(), maybe(*GEOS)

    def make_keyword_values():
        return several(lambda: maybe((maybe(*TERMS), rng.interest())), 3)

    def make_related_queries():
        return several(
            lambda: maybe(
                (maybe(*TERMS, *["large a b c card"] * 4), maybe(1, 5000, 5001))
            ),
            2,
        )

    def make_terms():
        return several(lambda: maybe(*TERMS, "long words tie here"), 7)

    def make_bronze_row():
        return (
            maybe(rng.day()),
            maybe(*TERMS),
            rng.interest(),
            maybe(*GEOS),
            maybe("x", "y"),
            run_time(),
            maybe(1, 2),
        )

    return {
        "interest_bronze": [make_bronze_row() for _ in range(12_000)],
        "interest_batches": rng.choices(
            [_generate_batch(rng, index) for index in range(20)], k=30
        ),
        "place_interest": [
            (
                *make_request(),
                maybe("REGION", "CITY", "COUNTRY"),
                maybe("n", "m"),
                maybe("1"),
                make_keyword_values(),
            )
            for _ in range(400)
        ],
        "related_lists": [
            (
                *make_request(),
                rng.choice(TERMS),
                make_related_queries(),
                make_related_queries(),
            )
            for _ in range(60)
        ],
        "trending_snapshots": [_generate_snapshot(rng, index) for index in range(40)],
        "daily_trending": [
            (
                index,
                rng.randrange(4),
                run_time(),
                maybe("One", "Two", "3", "4", "?"),
                make_terms(),
            )
            for index in range(50)
        ],
        "realtime_fetches": [
            (
                index,
                rng.choice(GEOS),
                run_time(),
                several(lambda: maybe((maybe("t"), make_terms())), 12),
            )
            for index in range(2, 12)
        ],
        "category_trees": [
            tree(
                index,
                _generate_category_nodes(rng),
                rng.choice("pq"),
                f"{run_time():%F}",
            )
            for index in range(30)
        ],
        "keyword_groups": [(rng.choice(NAMES), maybe(*TERMS)) for _ in range(20)],
        "company_profiles": [
            (f"company {index}", maybe("x", "y"), maybe(*TERMS)) for index in range(6)
        ],
        "series_reviews": [
            (index, maybe(*TERMS), maybe(*GEOS), maybe("fad", "low"), run_time())
            for index in range(30)
        ],
        "countries": COUNTRIES,
        "attribute_vocabulary": [
            (kind, word) for kind in "ab" for term in TERMS for word in term.split()
        ],
    }
