"""Readers for the landing folder, which holds one Parquet file or folder per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchlens.schemas import LANDING_SCHEMAS
from searchlens.sources import files

# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def landed_path(folder: str, table: str) -> str:
    """Return the path of a table in a landing folder."""
    return files.join(folder, f"{table}.parquet")


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(landed_path(folder, table))


def read_landed_or_empty(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an optional landing table, returning an empty DataFrame if it does not exist."""
    if files.exists(spark, landed_path(folder, table)):
        return read_landed(spark, folder, table)
    return empty_table(spark, table)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the schema of a landing table."""
    return spark.createDataFrame([], LANDING_SCHEMAS[table]).limit(0)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream. ``files_per_batch`` splits a backlog into checkpointed micro-batches."""
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    if files.is_file(spark, path):
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit_options, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def stream_landed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a stream, with its declared schema."""
    return stream_parquet(
        spark, landed_path(folder, table), LANDING_SCHEMAS[table], files_per_batch
    )
