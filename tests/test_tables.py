import uuid
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from searchlens.operators.merge import DuplicateKeyError
from searchlens.plans.merging import merge_into
from searchlens.sources import files
from searchlens.sources.periods import PartitionSpec
from searchlens.sources.tables import Table
from tests.support import SimulatedJobFailure, make_df, collect_sorted_rows

BY_YEAR = PartitionSpec("day", "year")
LAST_YEAR = date(2024, 1, 7)
THIS_YEAR = date(2025, 1, 5)
NEXT_WEEK = date(2025, 1, 12)


@pytest.fixture(params=["name", "path", "both"])
def table(request, tmp_path):
    base_dir = str(tmp_path / "it's a folder") if request.param != "name" else None
    return Table.at(
        "facts", base_dir, f"db_{uuid.uuid4().hex}" if request.param != "path" else None
    )


def days(spark, *rows):
    return make_df(spark, list(rows), "day date, value int")


def assert_table_rows(spark, table, expected):
    actual_df = table.read(spark)
    assert collect_sorted_rows(actual_df) == expected
    assert (
        collect_sorted_rows(
            spark.read.parquet(table.folder(spark), mergeSchema=True),
            *actual_df.columns,
        )
        == expected
    )
    if table.name:
        assert sorted(spark.table(table.name).columns) == sorted(actual_df.columns)
        assert (
            collect_sorted_rows(spark.table(table.name), *actual_df.columns) == expected
        )
        assert (
            collect_sorted_rows(Table(table.name).read(spark), *actual_df.columns)
            == expected
        )


def test_append_evolves_schema_and_preserves_existing_rows(spark, table):
    assert not table.exists(spark)
    table.append(make_df(spark, [(1,)], "a int"))
    table.append(make_df(spark, [(2, "new")], "a int, b string"))
    table.append(make_df(spark, [(3,)], "a int"))
    assert_table_rows(spark, table, [(1, None), (2, "new"), (3, None)])
    assert collect_sorted_rows(table.read(spark, "a int, absent string")) == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_replace_overwrites_data_and_schema(spark, table):
    table.replace(days(spark, (LAST_YEAR, 1), (THIS_YEAR, 2)), BY_YEAR)
    table.replace(table.read(spark).select((F.col("value") * 10).alias("tens")))
    assert_table_rows(spark, table, [(10,), (20,)])
    table.replace(days(spark))
    assert_table_rows(spark, table, [])
    assert table.read(spark).columns == ["day", "value"]


def test_merge_rewrites_only_affected_partitions(spark, table):
    merge_into(table, days(spark, (LAST_YEAR, 1), (THIS_YEAR, 2)), ["day"], BY_YEAR)
    files_before = {
        name[:4]: name for name in files.list_visible_names(spark, table.folder(spark))
    }
    changes_df = merge_into(
        table, days(spark, (THIS_YEAR, None), (NEXT_WEEK, 3)), ["day"], BY_YEAR
    )
    files_after = {
        name[:4]: name for name in files.list_visible_names(spark, table.folder(spark))
    }
    assert collect_sorted_rows(changes_df) == [
        (LAST_YEAR, 1, "kept"),
        (THIS_YEAR, None, "updated"),
        (NEXT_WEEK, 3, "inserted"),
    ]
    assert_table_rows(spark, table, [(LAST_YEAR, 1), (THIS_YEAR, None), (NEXT_WEEK, 3)])
    assert files_before["2024"] == files_after["2024"]
    assert files_before["2025"] != files_after["2025"]


def test_merge_upserts_rows_with_null_dates(spark, tmp_path):
    table = Table(path=str(tmp_path))
    for value in (1, 2):
        merge_into(table, days(spark, (None, value)), ["day"], BY_YEAR)
    assert_table_rows(spark, table, [(None, 2)])


def test_replace_rejects_table_created_by_append(spark, table):
    table.append(days(spark, (LAST_YEAR, 1)))
    with pytest.raises(ValueError, match="holds other data"):
        table.replace(days(spark))
    assert_table_rows(spark, table, [(LAST_YEAR, 1)])


def test_replace_rejects_name_registered_to_another_table(spark, tmp_path):
    existing_table = Table(f"db_{uuid.uuid4().hex}.facts")
    existing_table.append(days(spark, (LAST_YEAR, 1)))
    with pytest.raises(ValueError, match="belongs to another table"):
        Table(existing_table.name, str(tmp_path)).replace(days(spark))
    assert_table_rows(spark, existing_table, [(LAST_YEAR, 1)])


def test_merge_rejects_duplicate_source_keys(spark, tmp_path):
    table = Table(path=str(tmp_path))
    duplicates_df = days(spark, (THIS_YEAR, 1), (THIS_YEAR, 2))
    with pytest.raises(DuplicateKeyError):
        merge_into(table, duplicates_df, ["day"], BY_YEAR)
    assert not table.exists(spark)
    table.replace(days(spark, (THIS_YEAR, 0)), BY_YEAR)
    with pytest.raises(DuplicateKeyError):
        merge_into(table, duplicates_df, ["day"], BY_YEAR)
    assert_table_rows(spark, table, [(THIS_YEAR, 0)])


def test_merge_rejects_mismatched_partition_spec(spark, tmp_path):
    table = Table(path=str(tmp_path))
    table.replace(days(spark, (THIS_YEAR, 0)))
    with pytest.raises(ValueError, match="split by"):
        merge_into(table, days(spark, (THIS_YEAR, 1)), ["day"], BY_YEAR)
    assert_table_rows(spark, table, [(THIS_YEAR, 0)])


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    table = Table(path=str(tmp_path))
    days(spark, (LAST_YEAR, 1)).write.parquet(
        str(tmp_path / "_temporary/0/task_202501010000000000_0001_m_000000")
    )
    assert not table.exists(spark)
    table.append(days(spark, (LAST_YEAR, 1)))
    assert_table_rows(spark, table, [(LAST_YEAR, 1)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(path=str(tmp_path))
    table.replace(days(spark, (LAST_YEAR, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).withColumn(
                "value", F.when(F.col("id") == 8, F.raise_error("lost")).otherwise(1)
            )
        )
    assert_table_rows(spark, table, [(LAST_YEAR, 1)])


def test_external_reader_sees_current_rows_and_replaced_files_are_retained(
    spark, tmp_path
):
    table = Table(path=str(tmp_path))
    table.replace(days(spark, (LAST_YEAR, 1), (THIS_YEAR, 1)), BY_YEAR)
    merge_into(table, days(spark, (THIS_YEAR, 2)), ["day"], BY_YEAR)
    assert pq.read_table(tmp_path).to_pydict() == {
        "day": [LAST_YEAR, THIS_YEAR],
        "value": [1, 2],
    }
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, tmp_path.glob("_replaced/*/*.parquet")))
    ) == [(THIS_YEAR, 1)]


@pytest.mark.parametrize("moves_done", range(2, 8))
def test_catalog_table_stays_readable_and_recovers_from_failure_at_any_commit_step(
    spark, tmp_path, moves_done
):
    table = Table(f"db_{uuid.uuid4().hex}.facts", str(tmp_path))
    original_move = files.move
    allowed_moves = iter(range(moves_done))
    table.replace(days(spark, (THIS_YEAR, 1)), BY_YEAR)

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise SimulatedJobFailure
        original_move(*args)

    with mock.patch.object(files, "move", move_or_fail), pytest.raises(
        SimulatedJobFailure
    ):
        table.replace(days(spark, (THIS_YEAR, 2)), BY_YEAR)
    assert not spark.table(table.name).isEmpty()
    assert (
        collect_sorted_rows(table.read(spark))
        == collect_sorted_rows(spark.table(table.name))
        == [(THIS_YEAR, 1 if moves_done == 2 else 2)]
    )


def test_create_file_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_file(spark, str(tmp_path), "pointer", b"first")
    with pytest.raises(FileExistsError):
        files.create_file(spark, str(tmp_path), "pointer", b"second")
    assert files.read_file(spark, str(tmp_path / "pointer")) == b"first"
