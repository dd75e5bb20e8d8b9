"""Overwrite all or some partitions of a plain Parquet folder by staging new files and then committing them.

Spark cannot overwrite a table that it is reading, and a failed overwrite loses the table. Here a failed write leaves
the table unchanged, and an interrupted commit is completed by the next job.
File names are prefixed with their period (the partition value), so partitions can be read and overwritten separately
while readers see one flat folder. Replaced files are archived in ``_replaced``. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from searchlens.functions.dates import run_time, utc_day
from searchlens.sources import files
from searchlens.sources.sizes import repartition_by_size

# A schema-only file. Readers infer the schema from the first file by name, and an empty table needs a schema too.
_SCHEMA_FILE_TEMPLATE = "0.columns.{}.parquet"
_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_STAGING_DIR = "_incoming"
_PERIOD_COLUMN = "period"


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table by the UTC year or day of a column. Rows are distributed and sorted by ``order``."""

    column: str
    unit: Literal["year", "day"]
    order: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"the {self.unit} of {self.column}"

    def period(self, df: DataFrame) -> Column:
        """Return each row's partition value, as a string that sorts chronologically."""
        is_timestamp = isinstance(df.schema[self.column].dataType, TimestampType)
        day = utc_day(self.column) if is_timestamp else F.col(self.column)
        partition_value = (
            day.cast("string")
            if self.unit == "day"
            else F.lpad(F.year(day).cast("string"), 4, "0")
        )
        return F.coalesce(partition_value, F.lit("undated"))


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and non-empty partitions of a table written by ``overwrite_partitions``."""

    root: str
    schema: StructType
    split: str
    periods: list[str]

    def read(
        self, spark: SparkSession, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        pattern = "*" if periods is None else f"{{{','.join(['none', *periods])}}}_*"
        return spark.read.schema(self.schema).parquet(self.root, pathGlobFilter=pattern)


def _commit_staged_files(spark: SparkSession, root: str) -> None:
    """Move staged files into the table and archive the files they replace. Every step is idempotent."""
    staging_dir = files.join(root, _STAGING_DIR)
    if not files.exists(spark, staging_dir):
        return
    manifest = json.loads(
        files.read_file(spark, files.join(staging_dir, "_switch.json"))
    )
    moves = [
        (files.join(staging_dir, source), files.join(root, name))
        for source, name in manifest["incoming"].items()
    ]
    moves += [
        (files.join(root, name), files.join(staging_dir, name))
        for name in manifest["outgoing"]
    ]
    for source, target in moves:
        if files.exists(spark, source):
            files.move(spark, source, target)
    files.move(spark, staging_dir, files.join(root, "_replaced", manifest["name"]))


def read_layout(spark: SparkSession, root: str) -> TableLayout | None:
    """Complete any pending commit and return the table's layout, or None if nothing was committed to ``root``."""
    _commit_staged_files(spark, root)
    if not (
        schema_file := files.find_last_match(
            spark, root, _SCHEMA_FILE_TEMPLATE.format("*")
        )
    ):
        return None
    metadata = pq.read_schema(
        pa.BufferReader(files.read_file(spark, files.join(root, schema_file)))
    ).metadata
    schema = StructType.fromJson(json.loads(metadata[_SCHEMA_KEY]))
    return TableLayout(
        root, schema, metadata[b"split"].decode(), metadata[b"periods"].decode().split()
    )


def _header(
    schema: StructType, spec: PartitionSpec | None, periods: Collection[str]
) -> bytes:
    metadata = {
        _SCHEMA_KEY: schema.json(),
        "split": str(spec),
        "periods": " ".join(sorted(periods)),
    }
    buffer = pa.BufferOutputStream()
    pq.ParquetWriter(
        buffer, to_arrow_schema(schema.toNullable()).with_metadata(metadata)
    ).close()
    return buffer.getvalue().to_pybytes()


def overwrite_partitions(
    df: DataFrame,
    root: str,
    spec: PartitionSpec | None,
    periods: Collection[str] | None = None,
    *,
    shuffle: bool = True,
) -> None:
    """Overwrite the partitions listed in ``periods`` with ``df``. By default, overwrite the whole table."""
    spark = df.sparkSession
    commit_id = f"{run_time(None):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    layout, retained_periods = read_layout(spark, root), set()
    if layout and periods is not None:
        if layout.split != str(spec):
            raise ValueError(
                f"{root} is split by {layout.split}, so it cannot be updated by {spec}."
            )
        retained_periods = set(layout.periods) - set(periods)

    temp_dir = files.join(root, f"_draft_{commit_id}")
    output_df = df.withColumn(_PERIOD_COLUMN, spec.period(df) if spec else F.lit("all"))
    if spec and shuffle:
        output_df = (
            repartition_by_size(output_df, *spec.order)
            if spec.order
            else output_df.hint("rebalance", _PERIOD_COLUMN)
        )
    if spec:
        output_df = output_df.sortWithinPartitions(_PERIOD_COLUMN, *spec.order)
    output_df.write.partitionBy(_PERIOD_COLUMN).parquet(files.join(temp_dir, "_new"))
    written_periods = {
        subdir.partition("=")[2]
        for subdir in files.list_visible_names(spark, files.join(temp_dir, "_new"))
    }
    if conflicting_periods := sorted(retained_periods & written_periods):
        raise ValueError(
            f"Rows fall in periods that were to be kept: {conflicting_periods}"
        )

    files.create_file(
        spark,
        temp_dir,
        "_header",
        _header(df.schema, spec, retained_periods | written_periods),
    )
    files_to_add = {"_header": _SCHEMA_FILE_TEMPLATE.format(commit_id)}
    for period in written_periods:
        subdir = f"_new/{_PERIOD_COLUMN}={period}"
        files_to_add |= {
            f"{subdir}/{file}": f"{period}_{file}"
            for file in files.list_visible_names(spark, files.join(temp_dir, subdir))
        }
    files_to_archive = [
        file
        for file in files.list_visible_names(spark, root)
        if file.partition("_")[0] not in retained_periods
    ]
    manifest = {
        "name": commit_id,
        "incoming": files_to_add,
        "outgoing": files_to_archive,
    }
    files.create_file(spark, temp_dir, "_switch.json", json.dumps(manifest).encode())
    files.move(spark, temp_dir, files.join(root, _STAGING_DIR))
    _commit_staged_files(spark, root)
