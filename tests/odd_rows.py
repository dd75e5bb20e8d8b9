"""Edge-case rows for the landing tables. All data is synthetic, including the deliberately malformed bodies."""

from datetime import date, timedelta

from tests.support import node, payload, snapshot, sundays, tree, utc

OLD = utc("2025-06-02 06:00")
MID = utc("2025-06-02 06:00:00.000001")
NEW = utc("2025-12-29 06:00")
SPECIAL_CHARS = 'A,"b"\tÉ \\ 😀'
WEEKS = sundays(date(2022, 1, 2), 209)
BASE_ID = 9_000_000


def _make_series_rows(
    keyword, geo, value_fn, category="odd", at=NEW, days=WEEKS, request_id=BASE_ID
):
    return [
        (str(day), keyword, value_fn(index, day), geo, category, at, request_id)
        for index, day in enumerate(days)
    ]


EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "2024",
        "2024-01",
        "2024-1-7",
        "2024-01-7 0",
        " 2024-01-07",
        "2023-02-29",
        "2024-02-29",
    ),
    *(
        "2024-01-07T10:00",
        "2024-01-07x",
        "2024-01-071",
        "2024-01-07 25:00:00",
        "2024-01-07 10:00",
        "２０２４-01-07",
    ),
    *(
        "1969-12-28",
        "1500-03-01",
        "9999-12-31",
        "2025-12-29 05:00:00",
        "2025-12-29 05:00:01",
        "2025-12-29 06:00:01",
    ),
    *(
        "2025-11-29 06:00:00",
        "2025-11-29 06:00:01",
        "2020-12-29 06:00:00",
        "2024-01-07\n",
    ),
]

BRONZE_ROWS = [
    *((text, "Odd Dates", 5, "US", "odd", NEW, BASE_ID) for text in EDGE_CASE_DATES),
    *_make_series_rows("all zero", "US", lambda index, day: 0),
    *_make_series_rows("constant", None, lambda index, day: 33, category=None),
    *_make_series_rows("  ", "", lambda index, day: index % 7),
    *_make_series_rows(
        SPECIAL_CHARS, "NA", lambda index, day: 90 if day.month == 12 else 10
    ),
    *_make_series_rows(
        "spiky", "US", lambda index, day: 100 if index in (100, 205) else 3
    ),
    *_make_series_rows(
        "two groups",
        "GB",
        lambda index, day: index % 50,
        days=WEEKS[::2],
        category=None,
    ),
    *_make_series_rows(
        "two groups", "GB", lambda index, day: 50, days=WEEKS[1::2], category=""
    ),
    *_make_series_rows(
        "gappy",
        "US",
        lambda index, day: 100 - index,
        days=WEEKS[:30] + WEEKS[70:100] + WEEKS[102:130],
    ),
    *_make_series_rows(
        "chained",
        None,
        lambda index, day: 40,
        at=OLD - timedelta(days=9),
        days=WEEKS[:60],
    ),
    *_make_series_rows(
        "chained", None, lambda index, day: 0, at=OLD, days=WEEKS[10:20]
    ),
    *_make_series_rows(
        "chained", None, lambda index, day: 30, at=MID, days=WEEKS[30:50]
    ),
    *_make_series_rows("Chained ", None, lambda index, day: 10, days=WEEKS[40:55]),
    *_make_series_rows("GIFT CARD", None, lambda index, day: index, days=WEEKS[:5]),
    *_make_series_rows("gift card", "", lambda index, day: 0, days=WEEKS[:5]),
    *(
        ("2024-01-07", "tied", value, "US", category, at, request_id)
        for value, at in (
            (2**31 - 1, OLD),
            (7, MID),
            (6, MID),
            (0, NEW),
            (None, NEW),
            (-(2**31), NEW),
        )
        for category in (None, "b", "a", "Z")
        for request_id in (None, BASE_ID + 1, BASE_ID + 2)
    ),
    (None, None, None, None, None, NEW, None),
    (None, None, None, None, None, NEW, None),
]

_BATCH_BODIES = [
    'date,"a,b","say ""hi""",,isPartial\r\n2025-01-05,1,2,3,False\r\n\r\n2025-01-12,<1,,1.5\r\n,4\r\n',
    "date,isPartial,twin,twin,k3,k4,k5,k6,k7\n2025-01-05,True,1,2,3,4,5,6,99999999999,8,9",
    '"date",date\n2025-01-05,-3\n2025-01-05,-3\n',
    "date\n2025-01-05\n",
    "date,header only",
    "Date,upper\n2025-01-05,1\n",
    "",
    None,
]
BATCHES = [
    (BASE_ID + index, NEW, None if index else "", None, None, body)
    for index, body in enumerate(_BATCH_BODIES)
]

_KEYWORD_VALUES = [
    (" Spiky", 5),
    ("spiky", 9),
    (None, 1),
    None,
    ("gappy", None),
    ("constant", -1),
]
PLACE_INTEREST_ROWS = [
    (BASE_ID, NEW, "US", "CITY", "Twin", None, _KEYWORD_VALUES),
    (BASE_ID, NEW, "US", "CITY", "Twin", None, _KEYWORD_VALUES),
    (BASE_ID, NEW, "US", "CITY", "Twin", None, _KEYWORD_VALUES[:2]),
    (BASE_ID + 1, OLD, "US", "CITY", "Older", None, _KEYWORD_VALUES),
    (BASE_ID + 2, NEW, "US", "REGION", None, None, _KEYWORD_VALUES),
    (BASE_ID + 3, NEW, "US", "REGION", "North", "N", _KEYWORD_VALUES[1:]),
    (BASE_ID + 4, NEW, "", "COUNTRY", "Nalund", "NA", _KEYWORD_VALUES),
    (BASE_ID + 5, NEW, None, "REGION", "North", "N", _KEYWORD_VALUES),
    (BASE_ID + 6, NEW, "US", None, "North", "N", _KEYWORD_VALUES),
    (BASE_ID + 7, NEW, "US", "DMA", "Metro", "007", None),
]

RELATED_LISTS = [
    (
        BASE_ID,
        OLD,
        None,
        "Constant",
        [("gone", 1)],
        [("constant", 5001), ("all zero", 5000)],
    ),
    (BASE_ID + 1, NEW, None, "constant ", [], None),
    (
        BASE_ID + 2,
        NEW,
        "US",
        "spiky",
        [None, (None, 3), ("A", None), ("a ", 7), ("b", 7), ("c", None)],
        [("Gappy", None)],
    ),
    (
        BASE_ID + 2,
        NEW,
        "US",
        "SPIKY",
        None,
        [("spiky", 9000), ("all zero", 1), (" ", 2), ("odd dates", 3)],
    ),
    (BASE_ID + 3, NEW, "NA", "gappy", [("constant", 1)], [(SPECIAL_CHARS, 10)]),
    (BASE_ID + 4, NEW, "", " ", [("spiky", 1)], [("", 10)]),
]

_FULL_TREND = {
    "query": "spiky",
    "search_volume": 3_000_000_000,
    "increase_percentage": 500,
    "active": True,
    "start_timestamp": -1,
    "categories": [{"id": 1}, {"name": "Named"}, {"name": "Named"}, {"name": None}],
    "trend_breakdown": ["", "BEST", "buy", "a", "a", "sixth"],
    "unknown": {"nested": [1, {"query": "decoy"}]},
}
_SHOPPING_TREND = {
    "query": f' Best Buy\r\n{SPECIAL_CHARS}\n" ',
    "categories": [{}, {}],
    "trend_breakdown": None,
}
_BODIES_WITHOUT_TRENDS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    "[]",
    "{}",
    "[{}]",
    "{} x",
    "[{]",
    "{'a': 1}",
]
SNAPSHOTS = [
    snapshot(
        BASE_ID,
        payload(_FULL_TREND, _FULL_TREND, {}, _SHOPPING_TREND, {"query": ""}),
        at="2025-12-13 23:59:59",
    ),
    snapshot(
        BASE_ID + 1,
        payload({"query": " SPIKY", "increase_percentage": 499}),
        at="2025-12-14 05:59:59",
    ),
    snapshot(BASE_ID + 2, payload({"query": "spiky"}), at="2025-12-14 11:59:59.000001"),
    snapshot(
        BASE_ID + 3,
        [
            {"date": "2025-12-01", "data": payload(_FULL_TREND) | {"error": ""}},
            {"date": "2025-12-02", "data": None},
            {"data": payload(_SHOPPING_TREND) | {"error": None}},
            payload(_FULL_TREND),
        ],
        region="NA",
    ),
    snapshot(
        BASE_ID + 4,
        {"realtime_searches": [{}, {"query": "", "formatted_traffic": "1K+"}]},
        region="ZZ",
    ),
    snapshot(
        BASE_ID + 5, {"date": "2025-12-01", "data": payload(_FULL_TREND)}, region="ZZ"
    ),
    snapshot(
        -BASE_ID,
        ' \n\t{"trending_searches": [{"query": "border", "search_volume": 3000000000}]}\n',
    ),
    *(
        snapshot(BASE_ID + 10 + index, body, region="ZZ")
        for index, body in enumerate(_BODIES_WITHOUT_TRENDS)
    ),
]

DAILY_TRENDS = [
    (BASE_ID, BASE_ID, utc("2025-03-01 23:59"), "Nalund", []),
    (
        BASE_ID + 1,
        BASE_ID,
        utc("2025-03-01 23:59"),
        "Delvora",
        [None, "", " Same word　word\t", "same"],
    ),
    (
        BASE_ID + 2,
        BASE_ID,
        utc("2025-03-01 23:59"),
        "Nalund",
        ["SAME ", "word " * 500, "the " * 900],
    ),
    (
        BASE_ID + 3,
        BASE_ID,
        utc("2025-03-01 23:59"),
        "Delvora",
        [f"more {index}" for index in range(12)],
    ),
    (BASE_ID + 4, BASE_ID, utc("2025-03-02 00:00"), "Xuvé", ["same"]),
    (BASE_ID + 5, BASE_ID, utc("2025-03-02 00:00"), "Usmarra", ["fourth country"]),
    (BASE_ID + 6, BASE_ID + 1, NEW, None, ["lost"]),
    (BASE_ID + 7, BASE_ID + 1, NEW, "nalund", None),
]

STORIES = [
    (
        BASE_ID + 2,
        "US",
        utc("2025-12-13 23:59"),
        [None, (None, None), (SPECIAL_CHARS, [" SPIKY", "spiky", None])] * 5,
    ),
    (BASE_ID + 3, "US", utc("2025-12-14 00:00"), [("a week late", ["spiky"])]),
    (BASE_ID + 4, "NA", NEW, None),
]

_SHOPPING_BRANCH = node(5, "Shopping", node(6, f"FOOT-WEAR ]]{SPECIAL_CHARS}"))
TREES = [
    tree(
        BASE_ID + 5,
        [
            node(1, " > A", node(2, "B", node(3, ""))),
            node(None, None, node(4, " x"), node(2, "B2")),
        ],
        "zz",
    ),
    tree(BASE_ID + 6, '{"children": [{"id": 1', "zz", "2025-06-02"),
    tree(BASE_ID + 7, [], "zz", "2025-06-03"),
    tree(
        BASE_ID + 8, [node(4, " x"), node(2, "B"), _SHOPPING_BRANCH], "zz", "2025-06-04"
    ),
    tree(BASE_ID + 9, [node(None, "no ids")], "zz", "2025-06-04"),
    tree(BASE_ID + 10, None, "zz"),
    tree(BASE_ID + 11, '{"id": 1, "name": "root", "children": null}', "zz"),
]

EDGE_CASE_ROWS = {
    "interest_bronze": BRONZE_ROWS,
    "interest_batches": [*BATCHES, BATCHES[0]],
    "place_interest": PLACE_INTEREST_ROWS,
    "related_lists": [*RELATED_LISTS, RELATED_LISTS[2]],
    "trending_snapshots": SNAPSHOTS,
    "daily_trending": DAILY_TRENDS,
    "realtime_fetches": STORIES,
    "category_trees": TREES,
    "keyword_groups": [
        ("odd", "Spiky"),
        ("odd", " spiky"),
        ("other", "spiky"),
        ("odd", ""),
        ("unused", None),
    ],
    "company_profiles": [
        ("Odd One", None, " SPIKY"),
        ("Odd Two", None, "spiky"),
        ("Odd Three", "zeros", "all zero"),
        ("Odd Four", "odd", "odd dates"),
        ("Odd Five", "odd", None),
        ("Odd Six", "odd", "constant"),
    ],
    "series_reviews": [
        (BASE_ID, None, None, "fad", NEW),
        (BASE_ID + 1, "Constant", None, "steady", NEW),
    ],
    "countries": [("Second Name", "NA", "second_name", True)],
    "attribute_vocabulary": [
        ("size", None),
        ("size", " - "),
        ("Size", "LARGE "),
        ("use_case", "large"),
    ],
}
