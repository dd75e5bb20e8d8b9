"""Join helpers for nullable, skewed and high-fan-out keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.session import get_shuffle_partitions


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data explicitly so that AQE does not coalesce it into too few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys such as an unknown geo match. Key columns come from the left."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def look_up(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed key to a lookup table aggregated by that key.

    A plain join would reuse the aggregate's partitioning. Adaptive query execution (AQE) could then neither split the
    skewed partition nor switch to a broadcast join, because it needs both sides to come directly from a shuffle. A
    null-safe join against a lookup table without null keys produces that plan and returns the same result.
    """
    return join_null_safe(df, lookup.filter(F.col(key).isNotNull()), [key], how)


def filter_by_keys(df: DataFrame, allowed_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key appears in the single-column DataFrame ``allowed_keys``."""
    return look_up(df, allowed_keys.toDF(key).distinct(), key, "left_semi")


def keep_latest_request(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows from each key's latest request by ``fetched_at``, breaking ties by highest ``request_id``."""
    order_cols = ("fetched_at", "request_id")
    latest = (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("newest"))
        .select(*keys, "newest.*")
    )
    return join_null_safe(df, latest, [*keys, *order_cols], "left_semi")


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, lane_rows: int = 1_000
) -> DataFrame:
    """Left-join on a key that is skewed on the right, using salting to distribute each key's output across tasks.

    AQE detects skew from a partition's input size, so it misses partitions with large output. Each key gets one salt
    bucket (``_lane``) per ``lane_rows`` right rows, and its left rows are replicated to every bucket. Duplicate right
    rows are shuffled once with a count and expanded after the join.
    """
    right_counts = right.groupBy(*right.columns).agg(F.count("*").alias("_copies"))
    hot_keys = (
        right_counts.groupBy(key)
        .agg(F.ceil(F.sum("_copies") / lane_rows).alias("_lanes"))
        .filter(F.col("_lanes") > 1)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    chunks = right_counts.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(lane_rows))),
    )
    salted_right = look_up(chunks, hot_keys, key, "left").select(
        *right.columns,
        F.pmod(F.xxhash64(*right.columns, "_start"), num_salts).alias("_lane"),
        F.least(F.col("_copies") - F.col("_start"), F.lit(lane_rows))
        .cast("int")
        .alias("_copies"),
    )
    in_empty_bucket = F.col("_lanes").isNotNull() & F.col("_copies").isNull()
    return (
        look_up(left, hot_keys, key, "left")
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .join(salted_right, [key, "_lane"], "left")
        .filter(~in_empty_bucket)
        .withColumn(
            "_copy",
            F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))),
        )
        .select(*left.columns, *(name for name in right.columns if name != key))
    )
