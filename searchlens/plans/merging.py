"""Merge rows into tables, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.operators.joins import join_null_safe
from searchlens.operators.merge import require_unique, upsert
from searchlens.sources.periods import PartitionSpec
from searchlens.sources.scratch import (
    materialize,
    new_scratch_table_path,
    write_with_metrics,
)
from searchlens.sources.sizes import repartition_by_size
from searchlens.sources.tables import Table

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def stage(
    df: DataFrame, partition_spec: PartitionSpec, condition: Column | None = None
) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` in a scratch table and return it with its sorted partition values.

    If ``condition`` is given, all rows are still staged, but only partitions with a matching row are listed.
    """
    path = new_scratch_table_path(df.sparkSession, "merge")
    partition_value = (
        partition_spec.period(df)
        if condition is None
        else F.when(condition, partition_spec.period(df))
    )
    staged, metrics = write_with_metrics(
        df, path, periods=F.collect_set(partition_value)
    )
    return staged, sorted(metrics["periods"])


def merge_partitions(
    table: Table,
    source: DataFrame,
    partition_spec: PartitionSpec,
    merge_fn: MergeFunction,
) -> None:
    """Overwrite the affected partitions with ``merge_fn(existing, source)``, creating the table if it is missing.

    The column of ``partition_spec`` must be part of the merge key used by ``merge_fn``.
    """
    spark = source.sparkSession
    if not table.exists(spark):
        table.replace(source, partition_spec)
        return
    source, partitions = stage(source, partition_spec)
    if partitions:
        table.replace(
            merge_fn(table.read_periods(spark, partitions), source),
            partition_spec,
            only=partitions,
        )


def replace_rows(
    table: Table,
    old_rows: DataFrame,
    new_rows: DataFrame,
    partition_spec: PartitionSpec,
    audit: Sequence[str] = (),
) -> None:
    """Replace the table's existing ``old_rows`` with ``new_rows``. Neither input may contain duplicates.

    Rows that differ only in their ``audit`` columns are left unchanged, and unchanged partitions are not rewritten.
    """
    compare_cols = [name for name in new_rows.columns if name not in audit]
    signed_rows = old_rows.withColumn("_sign", F.lit(-1)).unionByName(
        new_rows.withColumn("_sign", F.lit(1)), allowMissingColumns=True
    )
    net_changes = signed_rows.groupBy(*compare_cols).agg(
        F.sum("_sign").alias("_sign"), *(F.max(name).alias(name) for name in audit)
    )
    changes, partitions = stage(net_changes.filter("_sign != 0"), partition_spec)
    if partitions:
        existing = table.read_periods(old_rows.sparkSession, partitions)
        unchanged = join_null_safe(
            existing,
            changes.filter("_sign < 0").select(*compare_cols),
            compare_cols,
            "left_anti",
        )
        inserts = changes.filter("_sign > 0").drop("_sign")
        table.replace(
            unchanged.unionByName(inserts, allowMissingColumns=True),
            partition_spec,
            only=partitions,
        )


def merge_into(
    table: Table, source: DataFrame, keys: Sequence[str], partition_spec: PartitionSpec
) -> DataFrame:
    """Upsert into a table and return all resulting rows, each labeled with its merge ``action``.

    A source with duplicate keys is rejected before the table is modified.
    """
    spark = source.sparkSession
    source, partitions = stage(source, partition_spec)
    repartition_cols = [name for name in partition_spec.order if name in keys]
    require_unique(
        repartition_by_size(source, *repartition_cols) if repartition_cols else source,
        keys,
    )
    if not table.exists(spark):
        table.replace(source, partition_spec)
        return source.withColumn("action", F.lit("inserted"))
    merged = materialize(
        upsert(
            table.read_periods(spark, partitions),
            source,
            keys,
            spread_by=repartition_cols,
        ),
        "merge",
    )
    if partitions:
        table.replace(merged.drop("action"), partition_spec, only=partitions)
    unchanged = table.read_periods(spark, set(table.periods(spark)) - set(partitions))
    return merged.unionByName(
        unchanged.withColumn("action", F.lit("kept")), allowMissingColumns=True
    )
