"""Clean and deduplicate bronze into silver, which has one value per day, keyword and geo.

Runs repeatedly fetch the same weeks, and most requests include an anchor keyword, so bronze is skewed. Revisions are
therefore pre-aggregated within each task and then shuffled by day or block of days, which spreads hot keys across
partitions. A deduplicated series has at most one row per day, so it safely fits in a window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from searchlens.functions.dates import (
    day_bit,
    day_block,
    parse_date_prefix,
    parse_date_prefix_unchecked,
)
from searchlens.functions.text import normalize_term
from searchlens.operators.blocks import SERIES_BLOCK, pack, aggregate_blocks_by_day
from searchlens.operators.bundling import KEY_TYPES
from searchlens.operators.ranking import top_n_rows
from searchlens.schemas import SERIES_KEY, SILVER_COLUMNS, SILVER_KEY
from searchlens.sources.sizes import repartition_by_size

# Bronze is unsorted and holds every revision, so it is several times the size of the resulting silver.
_BRONZE_SCALE = 4


def _cast_interest_to_int(bronze: DataFrame) -> Column:
    value = F.col("interest_value")
    is_string = isinstance(bronze.schema["interest_value"].dataType, StringType)
    return (value.try_cast("double") if is_string else value).try_cast("int")


def _cast_columns(bronze: DataFrame, date_col: Column) -> DataFrame:
    columns = {
        "date": date_col,
        "keyword": normalize_term("keyword"),
        "interest_value": _cast_interest_to_int(bronze),
    }
    return bronze.withColumns(columns)


def normalize_interest(bronze: DataFrame) -> DataFrame:
    """Cast the date and value and normalise the keyword. Unparseable values become null; no rows are dropped."""
    return _cast_columns(bronze, parse_date_prefix(F.col("date").cast("string")))


def valid_observations(bronze: DataFrame, *, drop_zero: bool = False) -> DataFrame:
    """Return normalised rows with a valid date, a keyword and a non-negative value, including all revisions."""
    date_str = F.col("date").cast("string")
    min_value = 1 if drop_zero else 0
    is_valid = (
        parse_date_prefix(date_str).isNotNull()
        & F.col("keyword").isNotNull()
        & (_cast_interest_to_int(bronze) >= min_value)
    )
    return _cast_columns(bronze.filter(is_valid), parse_date_prefix_unchecked(date_str))


def day_sort_key() -> Column:
    """Return a numeric sort prefix that is derived from an observation's key and rarely collides.

    Spark sorts by the first eight bytes of a key and compares whole rows when those tie, as they do for all rows of
    a keyword. Using this prefix as a window's first partition column avoids most of those comparisons.
    """
    return F.shiftleft(F.hash(*SERIES_KEY).cast("long"), 31) + F.unix_date("date")


def dedup_observations(
    observations: DataFrame, tie_breakers: Sequence[Column] | None = None
) -> DataFrame:
    """Deduplicate by day, keyword and geo, preferring the latest ingestion, then highest value, then lowest category.

    Remaining ties are resolved by ``tie_breakers``, which defaults to the other columns in descending order, so that
    the result never depends on input order.
    """
    if tie_breakers is None:
        tie_breakers = [
            F.desc_nulls_last(name)
            for name in observations.columns
            if name not in SILVER_COLUMNS
        ]
    order_by = [
        F.desc("ingested_at"),
        F.desc("interest_value"),
        F.asc_nulls_last("category"),
        *tie_breakers,
    ]
    return top_n_rows(
        observations, order_by, 1, per=[day_sort_key(), *SILVER_KEY], name="_place"
    ).drop("_place")


def clean_silver(
    bronze: DataFrame,
    *,
    drop_zero: bool = False,
    keep_extra_columns: bool = False,
    by_series: bool = False
) -> DataFrame:
    """Validate and normalise bronze, then deduplicate it in blocks using the same rules as ``dedup_observations``.

    A zero means insufficient data. ``drop_zero`` removes zeros before deduplication, so an older positive value is
    kept instead. ``by_series`` partitions the blocks by series, which avoids a shuffle in a downstream per-series step.
    """
    projected = bronze if keep_extra_columns else bronze.select(*SILVER_COLUMNS)
    extra_cols = [
        name for name in projected.columns if name.lower() not in SILVER_COLUMNS
    ]
    observations = valid_observations(projected, drop_zero=drop_zero)
    if not all(
        isinstance(projected.schema[name].dataType, KEY_TYPES) for name in extra_cols
    ):
        # Arrays and structs cannot be part of a block key.
        return dedup_observations(observations)
    blocks = pack(observations, *SERIES_KEY, "ingested_at", "category", *extra_cols)
    if by_series:
        blocks = repartition_by_size(blocks, *SERIES_KEY)
    else:
        blocks = repartition_by_size(blocks, *SERIES_BLOCK, scale=_BRONZE_SCALE)
    category_rank = F.dense_rank().over(
        Window.partitionBy(*SERIES_BLOCK).orderBy(F.desc_nulls_first("category"))
    )

    def get_latest_revision(value: Column) -> Column:
        revision = F.struct(
            "ingested_at",
            value.alias("interest_value"),
            "_preference",
            "category",
            *extra_cols
        )
        return F.max(F.when(value.isNotNull(), revision))

    latest = aggregate_blocks_by_day(
        blocks.withColumn("_preference", category_rank), get_latest_revision, "_winner"
    )
    return latest.select(*SILVER_KEY, "_winner.*").select(*projected.columns)


def series_points(bronze: DataFrame) -> DataFrame:
    """Compute the ``keyword``, ``geo``, ``date`` and ``interest_value`` columns of ``clean_silver`` without sorting."""
    # Encoding ingestion time and value as a single numeric ordering key lets Spark use a hash aggregation.
    precedence = F.unix_micros("ingested_at").cast("decimal(19, 0)") * F.lit(
        2**31
    ) + F.col("interest_value")
    latest_value = F.max_by("interest_value", precedence).alias("interest_value")
    return valid_observations(bronze).groupBy(*SILVER_KEY).agg(latest_value)


def count_series_points(bronze: DataFrame) -> DataFrame:
    """Count each series' ``data_points`` in silver. Counting distinct days avoids having to deduplicate revisions."""
    return (
        valid_observations(bronze)
        .groupBy(*SERIES_KEY, day_block("date"))
        .agg(F.bit_count(F.bit_or(day_bit("date"))).alias("days"))
        .groupBy(*SERIES_KEY)
        .agg(F.sum("days").alias("data_points"))
    )
