"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from searchlens.sources import files


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access and that is deleted when the application exits."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        base_dir = tempfile.gettempdir()
    return files.create_temporary_folder(spark, base_dir, f"searchlens-{label}")


def new_scratch_table_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new scratch folder."""
    return files.join(create_scratch_folder(spark, label), "rows")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. This truncates lineage and survives executor loss."""
    return _write_and_reload(df, new_scratch_table_path(df.sparkSession, label))


def write_with_metrics(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a DataFrame to a new folder. Return the reloaded data and the metrics observed during the write."""
    observation = Observation()
    reloaded_df = _write_and_reload(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return reloaded_df, observation.get


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
