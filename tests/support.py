"""Helpers for building small inputs and comparing results."""

import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchlens.schemas import LANDING_SCHEMAS
from searchlens.sources.tables import Table


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_landing_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, LANDING_SCHEMAS[table])


def write_landing(folder: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given landing table and return the landing folder path."""
    for table, rows in tables.items():
        append_parquet_file(
            folder, table, make_arrow_table(rows, LANDING_SCHEMAS[table])
        )
    return str(folder)


def append_parquet_file(folder: Path, table: str, rows: pa.Table) -> None:
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")


def snapshot(
    snapshot_id: int, body, region: str = "US", at: str = "2025-12-20 12:00"
) -> tuple:
    """Build a ``trending_snapshots`` row. A list or dict body is serialized to JSON."""
    return (
        snapshot_id,
        region,
        utc(at),
        utc(at),
        json.dumps(body) if isinstance(body, list | dict) else body,
    )


def payload(*trends: dict) -> dict:
    return {"trending_searches": list(trends)}


def tree(run_id: int, body, locale: str = "en", at: str = "2025-06-01") -> tuple:
    """Build a ``category_trees`` row. A list body is treated as the top-level nodes."""
    return (
        run_id,
        locale,
        utc(at),
        json.dumps({"children": body}) if isinstance(body, list) else body,
    )


def node(node_id: int | None, name: str | None, *children: dict) -> dict:
    return {"id": node_id, "name": name} | (
        {"children": list(children)} if children else {}
    )


def points(spark: SparkSession, **series: dict[date, int]) -> DataFrame:
    """Build a DataFrame of cleaned time series points for the given keywords, all in the US geo."""
    rows = [
        (keyword, "US", day, value)
        for keyword, values in series.items()
        for day, value in values.items()
    ]
    return make_df(
        spark, rows, "keyword string, geo string, date date, interest_value int"
    )


def sundays(start_date: date, num_weeks: int) -> list[date]:
    return [start_date + timedelta(weeks=week) for week in range(num_weeks)]


def read_json_lines(folder: str | Path) -> list[dict]:
    texts = (
        path.read_text(encoding="utf-8") for path in Path(folder).rglob("part-*.json")
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def read_latest_report(spark: SparkSession, folder: str | Path, name: str) -> DataFrame:
    """Read the latest report with the given name, searching the folder recursively."""
    return spark.read.parquet(str(max(Path(folder).rglob(f"{name}_2*"))))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [(value is None, _normalize_value(value)) for value in row],
    )


def _normalize_value(value):
    return json.dumps(value, default=str) if isinstance(value, list | dict) else value


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily set Spark session configs. On exit the keys are unset, not restored to previous values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def fail_before_replace(table: Table) -> AbstractContextManager:
    original_replace = Table.replace

    def replace_or_fail(target, *args, **kwargs):
        if target == table:
            raise SimulatedJobFailure
        original_replace(target, *args, **kwargs)

    return mock.patch.object(Table, "replace", replace_or_fail)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a landing folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in LANDING_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, sql: str, folder: str | Path
) -> None:
    """Assert that the schema and rows match a DuckDB query, ignoring row order and floating-point rounding error."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    with connect_duckdb(folder) as connection:
        actual, expected = connection.from_arrow(arrow_table), connection.sql(sql)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        sort_columns = sorted(
            zip(actual.columns, actual.types), key=lambda column: column[1] == "DOUBLE"
        )
        order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
        actual, expected = (
            relation.order(order_by).to_arrow_table() for relation in (actual, expected)
        )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_floating(left.type):
            assert left.is_null() == right.is_null(), name
            np.testing.assert_allclose(
                left.drop_null(),
                right.drop_null(),
                rtol=1e-10,
                atol=1e-10,
                err_msg=name,
            )
        elif left != right:
            row = next(
                index for index in range(len(left)) if left[index] != right[index]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )
