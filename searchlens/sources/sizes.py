"""Derive shuffle partition counts from the size of the input files."""

import math

from pyspark.sql import DataFrame

# Stored series take two to four bytes per row, so this is one to two million rows.
TASK_BYTES = 4 << 20
_UNKNOWN_SIZE_THRESHOLD = 1 << 60


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate input size from plan statistics, which, unlike the input file list, are available for a micro-batch."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_THRESHOLD)


def estimate_task_count(df: DataFrame, scale: int = 1) -> int:
    """Estimate one task per ``scale * TASK_BYTES`` of input, rounded up to a multiple of the default parallelism.

    Return zero if the input size is unknown.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return parallelism * math.ceil(
        estimate_source_bytes(df) / (scale * TASK_BYTES * parallelism)
    )


def repartition_by_size(df: DataFrame, *keys: str, scale: int = 1) -> DataFrame:
    """Repartition by ``keys``, taking the number of partitions from ``estimate_task_count``.

    Adaptive query execution (AQE) sizes partitions by compressed shuffle bytes. Rows clustered by series compress so
    well that such a partition would not fit in memory, so AQE decides only when a single wave of tasks is enough.
    """
    num_partitions = estimate_task_count(df, scale)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > parallelism
        else df.repartition(*keys)
    )
