"""Pack observations into wide rows, so that a series key is stored and shuffled once per block of days.

A block covers the same weekday over sixteen consecutive weeks, so weekly and daily series pack equally densely. Each
day is a separate column rather than an array element, which lets plain aggregates compare the revisions of all days
in a block at once.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.operators.bundling import DAY, KEY_INDEX, aggregate_days, reduce_by
from searchlens.schemas import SERIES_KEY

BLOCK = "_first_day"
SERIES_BLOCK = (*SERIES_KEY, BLOCK)
WEEK_COLUMNS = tuple(f"_week_{offset}" for offset in range(16))


def pack(observations: DataFrame, *keys: str) -> DataFrame:
    """Pivot observations to one row per ``keys`` and block.

    ``WEEK_COLUMNS`` hold each day's maximum ``interest_value``, or null if the day has none.
    """

    def pivot_to_blocks(points: pa.Table) -> pa.Table:
        day = points[DAY].to_numpy()
        offset = day // 7 % len(WEEK_COLUMNS)
        weeks = {
            week: pc.if_else(offset == i, points["interest_value"], None)
            for i, week in enumerate(WEEK_COLUMNS)
        }
        return reduce_by(
            pa.table({KEY_INDEX: points[KEY_INDEX], BLOCK: day - 7 * offset, **weeks}),
            [KEY_INDEX, BLOCK],
            "max",
        )

    daily = observations.select(*keys, F.unix_date("date").alias(DAY), "interest_value")
    return aggregate_days(
        daily,
        keys,
        "max",
        pivot_to_blocks,
        ", ".join(f"{name} int" for name in (BLOCK, *WEEK_COLUMNS)),
    )


def unpack_blocks(blocks: DataFrame, value_col: str = "interest_value") -> DataFrame:
    """Unpivot blocks to one row per non-null day, with its ``date``, ``value_col`` and the block's other columns."""
    return (
        blocks.select(
            "*", F.posexplode(F.array(*WEEK_COLUMNS)).alias("_place", value_col)
        )
        .filter(F.col(value_col).isNotNull())
        .withColumn("date", F.date_from_unix_date(F.col(BLOCK) + 7 * F.col("_place")))
        .drop(BLOCK, "_place", *WEEK_COLUMNS)
    )


def aggregate_blocks_by_day(
    blocks: DataFrame, agg_func: Callable[[Column], Column], value_col: str
) -> DataFrame:
    """Aggregate the values of each series and day, and unpack the days whose result is not null.

    ``agg_func`` also receives a null for every block that has no value for the day.
    """
    return unpack_blocks(
        blocks.groupBy(*SERIES_BLOCK).agg(
            *(agg_func(F.col(week)).alias(week) for week in WEEK_COLUMNS)
        ),
        value_col,
    )
