"""Helpers for registering and inspecting tables and views in the Spark catalog."""

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from searchlens.sources import files

_FOLDER_PROPERTY = "searchlens.folder"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(table)}").collect()
    }


def _get_view_folder(spark: SparkSession, table: str) -> str | None:
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(table)}").collect()
    ).get(_FOLDER_PROPERTY)


def create_database(spark: SparkSession, table: str) -> None:
    """Create the database for a qualified table name if it does not exist."""
    if database := table.rpartition(".")[0]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")


def get_table_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's location, or its default location if it does not exist yet.

    Return None for a view that was not created by ``register_view``.
    """
    if spark.catalog.tableExists(table):
        return _describe_table(spark, table).get("Location") or _get_view_folder(
            spark, table
        )
    database, _, name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(database):
        return files.join(
            spark.conf.get("spark.sql.warehouse.dir"),
            f"{database.lower()}.db",
            name.lower(),
        )
    return files.join(
        unquote(spark.catalog.getDatabase(database).locationUri), name.lower()
    )


def add_new_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add any columns in ``schema`` that are missing from the table."""
    existing_columns = {name.lower() for name in spark.table(table).columns}
    if new_fields := [
        field
        for field in schema.toNullable()
        if field.name.lower() not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table)} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )


def require_external(spark: SparkSession, table: str, path: str) -> None:
    """Raise ``ValueError`` unless ``table`` is an external table located at ``path``."""
    details = _describe_table(spark, table)
    if details.get("Type") != "EXTERNAL" or files.qualify_path(
        spark, details["Location"]
    ) != files.qualify_path(spark, path):
        raise ValueError(
            f"The name {table} belongs to another table than the one at {path}."
        )


def create_external(
    spark: SparkSession,
    table: str,
    schema: StructType,
    path: str,
    partition_column: str | None = None,
) -> None:
    """Create an external table over the Parquet files at ``path``."""
    create_database(spark, table)
    partition_clause = (
        f"PARTITIONED BY ({partition_column} STRING)" if partition_column else ""
    )
    spark.sql(
        f"CREATE TABLE {_quote_identifier(table)} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {_quote_literal(files.qualify_path(spark, path))}"
    )


def register_view(spark: SparkSession, table: str, folder: str) -> None:
    """Create or replace a view over a Parquet folder, with schema evolution.

    Uses a single statement, so an existing view is never dropped first.
    """
    folder = files.qualify_path(spark, folder)
    if spark.catalog.tableExists(table) and _get_view_folder(spark, table) != folder:
        raise ValueError(
            f"The name {table} belongs to another table than the one at {folder}."
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(table)} WITH SCHEMA EVOLUTION "
        f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_quote_literal(folder)}) "
        f"AS SELECT * FROM parquet.`{folder.replace('`', '``')}`"
    )
