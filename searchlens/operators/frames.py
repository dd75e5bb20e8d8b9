"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.dates import run_time


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_audit_timestamp(
    df: DataFrame, column: str, run_at: datetime | None = None
) -> DataFrame:
    """Add an audit column with the run timestamp, which defaults to the current time."""
    return df.withColumn(column, F.lit(run_time(run_at)))
