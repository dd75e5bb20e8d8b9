"""Parquet tables identified by catalog name, by path, or by both."""

import secrets
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.reporting import log
from searchlens.sources import catalog, files
from searchlens.sources.landing import stream_parquet
from searchlens.sources.periods import (
    TableLayout,
    PartitionSpec,
    read_layout,
    overwrite_partitions,
)


@dataclass(frozen=True)
class Table:
    """A table reference. With both a name and a path, data is written to the path and registered under the name.

    A table is either append-only, such as bronze, or overwritten in full or by partition, such as silver and gold.
    Both kinds are plain Parquet folders that any reader can open by path.
    """

    name: str | None = None
    path: str | None = None

    def __post_init__(self) -> None:
        if not self.name and not self.path:
            raise ValueError("A table needs a name or a path.")

    @classmethod
    def at(
        cls, name: str, folder: str | None = None, database: str | None = None
    ) -> "Table":
        """Return a reference to the named table in a folder, a database, or both."""
        return cls(
            f"{database}.{name}" if database else None,
            files.join(folder, name) if folder else None,
        )

    def __str__(self) -> str:
        return self.name or str(self.path)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has been written."""
        return self._layout(spark) is not None or self._is_log(spark)

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. If ``schema`` is given, extra columns are dropped and missing ones are null."""
        if layout := self._layout(spark):
            df = layout.read(spark)
        elif not self.path:
            df = spark.table(self.name)
        elif schema is None:
            df = spark.read.option("mergeSchema", True).parquet(self.path)
        else:
            return spark.read.schema(schema).parquet(self.path)
        return df if schema is None else _conform_to_schema(df, schema)

    def folder(self, spark: SparkSession) -> str:
        """Return the table's location, which may not exist yet, creating its database if needed."""
        if self.name:
            catalog.create_database(spark, self.name)
        return self._root(spark)

    def stream(
        self, spark: SparkSession, schema: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an append-only table as a stream."""
        return stream_parquet(spark, self.folder(spark), schema, files_per_batch)

    def reports_folder(self, spark: SparkSession) -> str:
        """Return the folder for this table's reports: its location with a ``_reports`` suffix."""
        return f"{self.folder(spark).rstrip('/')}_reports"

    def periods(self, spark: SparkSession) -> list[str]:
        """List the non-empty partitions of a table written by ``replace``."""
        return self._required_layout(spark).periods

    def read_periods(self, spark: SparkSession, periods: Collection[str]) -> DataFrame:
        """Read the given partitions of a table written by ``replace``, without scanning the others."""
        return self._required_layout(spark).read(spark, periods)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed. New columns extend the schema and are null in existing rows.

        Each task writes a single file, so its rows become visible atomically.
        """
        spark = df.sparkSession
        if self._layout(spark):
            raise ValueError(
                f"{self} is replaced by its jobs and cannot be appended to."
            )
        if self.path:
            _append_writer(df).save(self.path)
            self.register_log(spark, df.schema)
            return
        catalog.create_database(spark, self.name)
        if spark.catalog.tableExists(self.name):
            catalog.add_new_columns(spark, self.name, df.schema)
            df = (
                spark.table(self.name)
                .limit(0)
                .unionByName(df, allowMissingColumns=True)
            )
        _append_writer(df).saveAsTable(self.name)

    def register_log(self, spark: SparkSession, schema: StructType) -> None:
        """If the table has a name, register its path as an external table with at least the columns in ``schema``."""
        if not self.name:
            return
        if not spark.catalog.tableExists(self.name):
            catalog.create_external(
                spark, self.name, self.read(spark).schema, self.path
            )
        catalog.require_external(spark, self.name, self.path)
        catalog.add_new_columns(spark, self.name, schema)
        spark.catalog.refreshTable(self.name)

    def replace(
        self,
        df: DataFrame,
        split: PartitionSpec | None = None,
        only: Collection[str] | None = None,
        *,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the table's data and schema. A failed write leaves the table unchanged.

        ``split`` partitions the rows by period, and ``only`` limits the overwrite to the listed partitions.
        Disable ``shuffle`` if the DataFrame's partitions are already balanced and reasonably small.
        """
        spark = df.sparkSession
        if self._layout(spark) is None and self._is_log(spark):
            raise ValueError(
                f"{self} holds other data, which would be hidden by replacing it."
            )
        folder = self.folder(spark)
        overwrite_partitions(df, folder, split, only, shuffle=shuffle)
        if self.name:
            catalog.register_view(spark, self.name, folder)
        log.info("Replaced %s of %s.", "all" if only is None else ", ".join(only), self)

    def _root(self, spark: SparkSession) -> str | None:
        return self.path or catalog.get_table_location(spark, self.name)

    def _layout(self, spark: SparkSession) -> TableLayout | None:
        root = self._root(spark)
        return read_layout(spark, root) if root else None

    def _required_layout(self, spark: SparkSession) -> TableLayout:
        if layout := self._layout(spark):
            return layout
        raise ValueError(f"{self} was not written in periods.")

    def _is_log(self, spark: SparkSession) -> bool:
        if self.path:
            return bool(
                files.find_last_match(spark, self.path, "[!_.]*")
            ) or files.is_file(spark, self.path)
        return spark.catalog.tableExists(self.name)


def _append_writer(df: DataFrame) -> DataFrameWriter:
    # Hadoop stages all jobs under attempt 0 by default, so the next append would commit a killed job's leftover files.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    return (
        df.write.format("parquet")
        .mode("append")
        .options(maxRecordsPerFile=0, **attempt_options)
    )


def _conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    padded_df = df.withColumns(
        {name: F.lit(None) for name in target_schema.names if name not in df.columns}
    )
    return padded_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in target_schema)
    )
