"""Run streaming queries to completion with the ``availableNow`` trigger."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from searchlens.sources import files
from searchlens.sources.tables import Table


def _run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch and its id, resuming from ``checkpoint``.

    The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    _run_to_completion(stream_df.writeStream.foreachBatch(process_batch), checkpoint)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the unique query id of a started stream. A checkpoint recreated in the same folder gets a new id."""
    return json.loads(files.read_file(spark, files.join(checkpoint, "metadata")))["id"]


def run_file_sink(stream_df: DataFrame, checkpoint: str, target: Table) -> None:
    """Append new rows to a table exactly once through Spark's file sink, resuming from ``checkpoint``."""
    spark = stream_df.sparkSession
    target = Table(target.name, target.folder(spark))
    _run_to_completion(
        stream_df.writeStream.format("parquet").option("path", target.path), checkpoint
    )
    if target.exists(spark):
        target.register_log(spark, stream_df.schema)
