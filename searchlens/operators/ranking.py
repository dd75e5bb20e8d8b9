"""Ranking and ordering operators that stay distributed when group sizes are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import time_bucket
from searchlens.session import get_shuffle_partitions

_SHARDS_PER_TASK = 4
_BANDS_PER_UNIT = 64


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    per: Sequence[Column | str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, or overall, ranked from 1.

    Spark applies the limit within each task before the shuffle, so even a large group shuffles few rows.
    """
    if not per:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def top_n_with_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    per: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Like ``top_n_rows``, but also add sums over all rows of each group, in a single pass over the input.

    A window over a whole group would run in one task. Each group is therefore split into hash shards that compute
    their own top rows and partial sums, and only those results are merged.
    """
    shard_count = _SHARDS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    shard_window = Window.partitionBy(*per, "_shard").orderBy(*order_by)
    full_shard_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shard_top_n = (
        df.withColumn("_shard", F.pmod(F.xxhash64(*df.columns), F.lit(shard_count)))
        .withColumns(
            {"_place": F.row_number().over(shard_window)}
            | {
                name: F.sum(expr).over(full_shard_window)
                for name, expr in totals.items()
            }
        )
        .filter(F.col("_place") <= limit)
    )
    group_window = Window.partitionBy(*per)
    is_first_in_shard = F.col("_place") == 1
    with_totals = shard_top_n.withColumns(
        {
            name: F.sum(F.when(is_first_in_shard, F.col(name))).over(group_window)
            for name in totals
        }
    )
    return top_n_rows(with_totals.drop("_shard", "_place"), order_by, limit, per)


def rank_descending(df: DataFrame, value_col: str, name: str = "rank") -> DataFrame:
    """Add a global descending rank by ``value_col`` without a single-partition sort.

    The rank is 1 plus the number of rows with a higher value. Distinct values are ranked within log-scale bands.
    Only the band counts go to a single task, and finite doubles span fewer than 100,000 bands. ``df`` is read more
    than once. A null value gets a null rank.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_band",
            F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_UNIT),
        )
    )

    def count_preceding_rows(window):
        return F.sum("_rows").over(window) - F.col("_rows")

    band_offsets = (
        value_counts.groupBy("_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            "_band",
            count_preceding_rows(Window.orderBy(F.desc("_band"))).alias("_ahead"),
        )
    )
    offset_in_band = count_preceding_rows(
        Window.partitionBy("_band").orderBy(F.desc(value_col))
    )
    ranks = value_counts.join(band_offsets, "_band").select(
        value_col, (F.col("_ahead") + offset_in_band + 1).alias(name)
    )
    return df.join(ranks, value_col, "left").select(*df.columns, name)


def with_previous_key(
    df: DataFrame, per: str, time_col: str, key_col: str, name: str
) -> DataFrame:
    """Add the unique ``key_col`` of the previous row in each group, ordered by ``time_col`` and then ``key_col``.

    Rows are sorted within hourly buckets, and only the last row of each hour enters the group-wide window. ``df`` is
    read twice.
    """
    hourly = df.withColumn("_hour", time_bucket(time_col, 3_600))
    hour_boundaries = (
        hourly.groupBy(per, "_hour")
        .agg(F.max(F.struct(time_col, key_col))[key_col].alias("_last"))
        .select(
            per,
            "_hour",
            F.lag("_last")
            .over(Window.partitionBy(per).orderBy("_hour"))
            .alias("_before_hour"),
        )
    )
    previous_in_hour = F.lag(key_col).over(
        Window.partitionBy(per, "_hour").orderBy(time_col, key_col)
    )
    previous_key = F.coalesce(previous_in_hour, "_before_hour")
    return hourly.join(hour_boundaries, [per, "_hour"]).select(
        *df.columns, previous_key.alias(name)
    )
