"""Filter and deduplicate wide text rows using narrow id tables to minimize shuffling.

An id set is materialized as bitmaps of 64 consecutive ids, so Spark knows its size. A set below
``spark.sql.autoBroadcastJoinThreshold`` is broadcast and no text is shuffled. Otherwise the join shuffles on the
bitmap's block number, with at most 64 ids per join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.joins import look_up
from searchlens.operators.ranking import top_n_rows
from searchlens.reporting import log
from searchlens.sources.scratch import materialize


def id_block(key: Column | str) -> Column:
    """Return the block number of the bitmap that contains an id."""
    return F.shiftright(key, 6).cast("long")


def id_bit(key: Column | str) -> Column:
    """Return the bitmask of an id within its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int")
    )


def id_bitmaps(ids: DataFrame, key: str) -> DataFrame:
    """Aggregate an id column into bitmaps with ``block`` and ``bits`` columns."""
    return ids.groupBy(id_block(key).alias("block")).agg(
        F.bit_or(id_bit(key)).alias("bits")
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    block_col = unused_column_name(df, "block")
    bits_col = unused_column_name(df, "bits")
    bitmaps = materialize(id_bitmaps(ids, key).toDF(block_col, bits_col), "ids")
    return df.join(
        bitmaps,
        (id_block(key) == F.col(block_col))
        & (id_bit(key).bitwiseAND(F.col(bits_col)) != 0),
        how,
    )


def keep_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is in ``ids`` (left semi join)."""
    return _join_ids(df, ids, key, "left_semi")


def drop_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is not in ``ids`` (left anti join)."""
    return _join_ids(df, ids, key, "left_anti")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` for each key.

    Logs a warning if any key is null or duplicated. Only the ids and the rows with duplicate ids are shuffled.
    """
    invalid_ids = (
        df.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())
    )
    affected_count = invalid_ids.agg(F.sum("count")).first()[0]
    if not affected_count:
        return df
    log.warning(
        "%d rows have a null or repeated %s. One row is kept for each id.",
        affected_count,
        key,
    )
    non_null = df.filter(F.col(key).isNotNull())
    rank_col = unused_column_name(df, "place")
    deduped = top_n_rows(
        keep_ids(non_null, invalid_ids, key),
        [F.desc(content_col), F.to_json(F.struct(non_null["*"]))],
        1,
        [key],
        rank_col,
    )
    return drop_ids(non_null, invalid_ids, key).union(deduped.drop(rank_col))


def find_exact_duplicates(digests: DataFrame, key: str) -> DataFrame:
    """Map each duplicate's id to ``original``, the smallest id with the same ``digest``. Originals get no row."""
    groups = digests.groupBy("digest").agg(
        F.min(key).alias("original"), F.count("*").alias("copies")
    )
    duplicates = look_up(digests, groups.filter(F.col("copies") > 1), "digest")
    return duplicates.filter(F.col(key) != F.col("original")).select(key, "original")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of ``value_col``, excluding the current row. ``order_by`` must be a unique sort key.

    Sums are computed within range partitions, and only the partition totals are combined globally. The partitioned
    data is materialized because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        "_range",
        (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias(
            output_col
        ),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - F.col(value_col)
    return (
        partitioned.join(offsets, "_range")
        .withColumn(output_col, F.col(output_col) + local_sum)
        .drop("_range")
    )
