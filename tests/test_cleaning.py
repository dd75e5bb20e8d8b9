import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from searchlens.functions.dates import parse_date_prefix
from searchlens.operators import bundling, cleaning, quality
from searchlens.operators.bronze import add_bronze_metadata, unpivot_interest
from searchlens.sources.landing import read_landed
from tests.support import make_df, make_landing_df, settings, collect_sorted_rows, utc

EARLY, LATE = utc("2024-02-01"), utc("2024-02-08")


@pytest.fixture
def dirty(spark):
    rows = [
        ("2024-01-07", "Boots", 80, "US", EARLY),
        ("2024-01-07", "Boots", 79, "US", LATE),
        ("2024-01-07", " BOOTS ", 81, "US", EARLY),
        ("2024-01-14", "Boots", 0, "US", EARLY),
        ("2024-01-21", "Boots", -1, "US", EARLY),
        ("2024-01-28", "Boots", None, "US", EARLY),
        (None, None, 50, "US", EARLY),
        ("n/a", "Hats", 40, "US", EARLY),
        ("2024-01-07", "Socks", 30, "GB", EARLY),
    ]
    return make_landing_df(
        spark, "interest_bronze", [(*row[:4], "apparel", row[4], None) for row in rows]
    )


def test_cleaning_keeps_latest_valid_revision(dirty):
    expected = [
        (date(2024, 1, 7), "boots", 79),
        (date(2024, 1, 7), "socks", 30),
        (date(2024, 1, 14), "boots", 0),
    ]
    columns = ("date", "keyword", "interest_value")
    assert collect_sorted_rows(cleaning.clean_silver(dirty), *columns) == expected
    assert collect_sorted_rows(cleaning.series_points(dirty), *columns) == expected
    assert (
        collect_sorted_rows(cleaning.clean_silver(dirty, drop_zero=True), *columns)
        == expected[:2]
    )


def test_cleaning_is_idempotent_and_ignores_row_order_and_duplicates(spark, odd_tables):
    bronze = read_landed(spark, odd_tables, "interest_bronze")
    silver = cleaning.clean_silver(bronze)
    expected = collect_sorted_rows(silver)
    assert collect_sorted_rows(cleaning.clean_silver(silver)) == expected
    assert (
        collect_sorted_rows(cleaning.clean_silver(bronze.union(bronze).repartition(5)))
        == expected
    )


def test_block_cleaning_matches_row_level_deduplication(spark):
    days = [
        "0001-01-01",
        "1969-12-25",
        "1969-12-31",
        "1970-01-01",
        "1970-04-16",
        "1970-04-23 10:00:00",
        "9999-12-31",
    ]
    labels = [None, "", "US", "é"]
    choices = [
        days,
        ["Boots", "boots ", ""],
        [None, 0, 2**31 - 1],
        labels,
        labels,
        [None, EARLY, LATE],
        [None, 1, 2],
    ]
    rng = random.Random(0)
    bronze = make_landing_df(
        spark,
        "interest_bronze",
        [tuple(map(rng.choice, choices)) for _ in range(1_500)],
    )
    expected = cleaning.dedup_observations(cleaning.valid_observations(bronze))
    assert collect_sorted_rows(
        cleaning.clean_silver(bronze, keep_extra_columns=True)
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        cleaning.clean_silver(bronze, by_series=True)
    ) == collect_sorted_rows(expected.drop("request_id"))


def test_cleaning_and_quality_report_are_exact_across_chunks(spark, monkeypatch):
    # All dates and names are synthetic, including the invalid ones.
    days = [
        None,
        "",
        "2024-02-30",
        "1969-12-31",
        "1971-03-18",
        "1971-03-18 10:00:00",
        "1971-03-25",
        "9999-12-31",
    ]
    keywords = [None, "", "Boots", "boots ", "Ünï"]
    labels = [None, "", "US"]
    choices = [
        days,
        keywords,
        [None, -1, 0, 120],
        labels,
        labels,
        [EARLY, LATE],
        [None],
    ]
    rng = random.Random(1)
    rows = [tuple(map(rng.choice, choices)) for _ in range(600)]
    bronze = make_landing_df(spark, "interest_bronze", rows)
    silver = collect_sorted_rows(
        cleaning.dedup_observations(cleaning.valid_observations(bronze)).drop(
            "request_id"
        )
    )
    invalid_counts = [
        *(sum(row[index] is None for row in rows) for index in (1, 0, 2)),
        sum(row[2] == -1 for row in rows),
    ]
    key_count = len({(row[0], row[1], row[3]) for row in rows})

    monkeypatch.setattr(bundling, "CHUNK_ROWS", 20)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert collect_sorted_rows(cleaning.clean_silver(bronze)) == silver
        assert collect_sorted_rows(quality.quality_report(bronze)) == [
            (
                600,
                *invalid_counts,
                600 - key_count,
                key_count - sum(invalid_counts),
                len(silver),
            )
        ]


@pytest.mark.parametrize(
    ("kind", "less", "more"), [("double", -1.5, 2.5), ("array<int>", [1], [1, 2])]
)
def test_extra_columns_of_other_types_break_ties(spark, kind, less, more):
    rows = [
        ("2024-01-07", "boots", 5, "US", "apparel", EARLY, extra)
        for extra in (less, more, None)
    ]
    schema = "date string, keyword string, interest_value int, geo string, category string, ingested_at timestamp"
    silver = cleaning.clean_silver(
        make_df(spark, rows, f"{schema}, extra {kind}"), keep_extra_columns=True
    )
    assert collect_sorted_rows(silver, "extra") == [(more,)]


def test_parse_date_prefix_requires_valid_iso_date(spark):
    years = ["2024", "2023", " 024", "+024", "20245", "024"]
    parts = ["02", "2", "29", "13", "00", "2 ", " 2", "2T", ""]
    texts = [
        "-".join(fields) + suffix
        for *fields, suffix in itertools.product(
            years, parts, parts, ["", "1", " 10:00"]
        )
    ]

    def parse(text):
        try:
            return date.fromisoformat(text[:10])
        except ValueError:
            return None

    parsed_df = make_df(spark, [(text,) for text in texts], "text string").withColumn(
        "day", parse_date_prefix(F.col("text"))
    )
    assert dict(collect_sorted_rows(parsed_df)) == {text: parse(text) for text in texts}


def test_string_interest_values_are_cast_to_int_or_null(spark):
    rows = [("2024-01-07", value, value) for value in ("12", "12.7", "<1", "1e99")]
    normalized_df = cleaning.normalize_interest(
        make_df(spark, rows, "date string, keyword string, interest_value string")
    )
    assert dict(collect_sorted_rows(normalized_df, "keyword", "interest_value")) == {
        "12": 12,
        "12.7": 12,
        "<1": None,
        "1e99": None,
    }


def test_wide_dataframe_is_unpivoted_to_bronze(spark):
    wide_df = make_df(
        spark,
        [(date(2024, 1, 7), 1, 2, None, True)],
        "a date, b int, c bigint, d int, e boolean",
    )
    long_df = unpivot_interest(
        wide_df.toDF("date", "shop.com", "Hat", "hat", "isPartial"), geo=""
    )
    assert collect_sorted_rows(add_bronze_metadata(long_df, "apparel", LATE)) == [
        ("2024-01-07", "Hat", 2, "", "apparel", LATE),
        ("2024-01-07", "hat", None, "", "apparel", LATE),
        ("2024-01-07", "shop.com", 1, "", "apparel", LATE),
    ]


def test_add_bronze_metadata_preserves_existing_category(dirty):
    assert set(
        collect_sorted_rows(add_bronze_metadata(dirty, "other"), "category")
    ) == {("apparel",)}


def test_estimated_silver_row_count_differs_from_actual(dirty):
    assert collect_sorted_rows(quality.quality_report(dirty)) == [
        (9, 1, 1, 1, 1, 1, 4, 3)
    ]


def test_expectations_accept_custom_rules_and_treat_null_as_failure(dirty):
    rules = {"strong": "interest_value > 45", "home": F.col("geo") == "US"}
    assert collect_sorted_rows(quality.expectation_counts(dirty, rules)) == [
        ("all", 4, 5),
        ("home", 8, 1),
        ("strong", 4, 5),
    ]
    assert collect_sorted_rows(
        quality.expect_or_drop(dirty, rules), "interest_value"
    ) == [(50,), (79,), (80,), (81,)]
    with pytest.raises(ValueError, match="reserved"):
        quality.expect_or_drop(dirty, {"all": "true"})
