"""Upserts: matched rows are fully replaced, new rows are inserted, and all other rows are kept."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators.frames import union_by_name
from searchlens.sources.sizes import repartition_by_size


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result depend on row order."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError``, with an example, if any key occurs more than once."""
    if (
        duplicate := df.groupBy(*keys)
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .head()
    ):
        raise DuplicateKeyError(f"The source repeats a key: {duplicate.asDict()}")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Merge a source with unique keys into a target. ``action`` is ``inserted``, ``updated`` or ``kept``.

    Columns missing from either side are filled with nulls. Without ``null_safe`` a null key never matches, as in a
    plain SQL ``MERGE``, so its row is inserted again on every run.

    ``spread_by`` is the subset of ``keys`` to repartition by and defaults to all of them. Using the tables' sort keys
    keeps adjacent rows in the same partition, which improves compression.
    """
    if not set(spread_by) <= set(keys):
        raise ValueError(
            f"Rows can be spread only by their keys, not by {list(spread_by)}."
        )
    is_source = F.col("_in_source")
    key_cols = [F.col(f"`{name}`") for name in keys]
    combined = union_by_name(
        [
            target.withColumn("_in_source", F.lit(False)),
            source.withColumn("_in_source", F.lit(True)),
        ]
    )
    can_match = reduce(
        and_,
        [] if null_safe else [key_col.isNotNull() for key_col in key_cols],
        F.lit(True),
    )
    target_count, source_count = (
        F.count_if(can_match & side).over(Window.partitionBy(*key_cols))
        for side in (~is_source, is_source)
    )
    match_count = F.col("_matches")
    return (
        repartition_by_size(combined, *(f"`{name}`" for name in spread_by or keys))
        .withColumn(
            "_matches",
            F.when(is_source, target_count).otherwise(source_count).cast("int"),
        )
        .filter(is_source | (match_count == 0))
        # If the target has duplicate keys, each matching row is replaced.
        .withColumn(
            "_copy",
            F.explode(F.array_repeat(F.lit(0), F.greatest(match_count, F.lit(1)))),
        )
        .select(
            "*",
            F.when(~is_source, "kept")
            .when(match_count > 0, "updated")
            .otherwise("inserted")
            .alias("action"),
        )
        .drop("_in_source", "_matches", "_copy")
    )
