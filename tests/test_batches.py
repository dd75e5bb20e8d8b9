import csv
import io
import random

from searchlens.sources.batches import batch_status, batches_to_bronze, read_batch_files
from tests.support import make_landing_df, collect_sorted_rows, utc


def make_batches_df(spark, *bodies):
    rows = [
        (index, utc("2026-01-05"), "US", "shoes", "today 12-m", body)
        for index, body in enumerate(bodies)
    ]
    return make_landing_df(spark, "interest_batches", rows)


def test_random_csv_headers_round_trip(spark):
    rng = random.Random(1)
    bodies, expected = [], []
    for request_id in range(200):
        keywords = [
            "".join(rng.choices('a,"\n\r \\é😀', k=rng.randrange(6)))
            for _ in range(rng.randint(1, 9))
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerows(
            [
                ["date", *keywords, "isPartial"],
                ["2025-01-05", *range(len(keywords)), True],
            ]
        )
        bodies.append(buffer.getvalue())
        expected += [
            (request_id, value, keyword) for value, keyword in enumerate(keywords)
        ]
    assert (
        collect_sorted_rows(
            batches_to_bronze(make_batches_df(spark, *bodies)),
            "request_id",
            "interest_value",
            "keyword",
        )
        == expected
    )


def test_cells_are_loaded_without_cleaning(spark):
    body = 'date,12" pan,b\nn/a,-1,<1\n,7\n'
    assert collect_sorted_rows(
        batches_to_bronze(make_batches_df(spark, body)),
        "date",
        "keyword",
        "interest_value",
    ) == [
        ("n/a", '12" pan', -1),
        ("n/a", "b", None),
        (None, '12" pan', 7),
        (None, "b", None),
    ]


def test_batch_status_distinguishes_failed_from_empty(spark):
    bodies = [
        "date,a\n2025-01-05,1",
        "refused\ncode,429",
        None,
        "",
        "date,a\n",
        "date,isPartial\n2025-01-05,True",
    ]
    statuses = [
        status
        for _, status in collect_sorted_rows(
            batch_status(make_batches_df(spark, *bodies)), "request_id", "status"
        )
    ]
    assert statuses == ["loaded", "failed", "empty", "empty", "empty", "empty"]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("date,boots,socks\n2025-01-05,1,2\n")
    (tmp_path / "two.csv").write_text("date,hats\n2025-01-05,3\n")
    (tmp_path / "notes.txt").write_text("date,ignored\n2025-01-05,4\n")
    bronze = batches_to_bronze(read_batch_files(spark, str(tmp_path), geo=""))
    assert collect_sorted_rows(bronze, "keyword", "interest_value", "geo") == [
        ("boots", 1, ""),
        ("hats", 3, ""),
        ("socks", 2, ""),
    ]
    assert bronze.select("request_id").distinct().count() == 2
