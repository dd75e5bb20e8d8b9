"""Parse wide-format interest responses: CSV with a date column and one column per keyword.

Every response has its own header. A single CSV scan over many responses would apply one header to all and mislabel
the keywords, so each response is stored whole in a ``body`` column and parsed within its row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.arrays import evaluate_once
from searchlens.functions.documents import csv_fields, split_csv_records

DATE_COLUMN = "date"
PARTIAL_COLUMN = "isPartial"


def read_batch_files(
    spark: SparkSession,
    path: str,
    *,
    geo: str,
    category: str | None = None,
    timeframe: str | None = None
) -> DataFrame:
    """Read a folder of ``*.csv`` responses as landed batches. The request ID is a hash of the file path."""
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.csv").select(
        F.xxhash64("_metadata.file_path").alias("request_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(geo).alias("geo"),
        F.lit(category).cast("string").alias("category"),
        F.lit(timeframe).cast("string").alias("timeframe"),
        F.col("value").alias("body"),
    )


def _keyword_columns(records: Column) -> Column:
    """Return the header's keywords and their column indexes, or null if it is not a valid response header."""

    def parse_header(header: Column) -> Column:
        columns = F.transform(
            header,
            lambda name, index: F.struct(name.alias("keyword"), index.alias("index")),
        )
        keywords = F.filter(
            columns,
            lambda column, index: (index > 0) & (column["keyword"] != PARTIAL_COLUMN),
        )
        return F.when(header[0] == DATE_COLUMN, keywords)

    return evaluate_once(csv_fields(F.get(records, 0)), parse_header)


def is_response(body: Column) -> Column:
    """Check whether ``body`` starts with a valid response header."""
    return _keyword_columns(split_csv_records(body)).isNotNull()


def batch_status(batches: DataFrame) -> DataFrame:
    """Classify each batch as ``loaded``, ``failed`` (invalid response header) or ``empty`` (no data cells)."""

    def classify_batch(records: Column) -> Column:
        def get_status(keyword_columns: Column) -> Column:
            has_data = (F.array_size(records) > 1) & (F.array_size(keyword_columns) > 0)
            has_invalid_header = (F.array_size(records) > 0) & keyword_columns.isNull()
            return (
                F.when(has_data, "loaded")
                .when(has_invalid_header, "failed")
                .otherwise("empty")
            )

        return evaluate_once(_keyword_columns(records), get_status)

    status = evaluate_once(split_csv_records(F.col("body")), classify_batch)
    return batches.select(
        "request_id", "fetched_at", "geo", "category", status.alias("status")
    )


def batches_to_bronze(batches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Unpivot responses into one bronze row per data record and keyword, skipping failed and empty batches.

    No cleaning is applied: dates remain strings and non-integer values become null. ``carry`` lists additional
    batch columns to pass through.
    """
    return (
        batches.withColumn("records", split_csv_records(F.col("body")))
        .withColumn("keyword_columns", _keyword_columns(F.col("records")))
        .withColumn(
            "cells",
            F.explode(
                F.transform(F.filter("records", lambda _, index: index > 0), csv_fields)
            ),
        )
        # With a plain explode, Catalyst would infer a non-empty array filter that parses every body again.
        .withColumn("column", F.explode_outer("keyword_columns"))
        .filter(F.col("column").isNotNull())
        .select(
            F.nullif(F.get("cells", 0), F.lit("")).alias("date"),
            "column.keyword",
            F.get("cells", F.col("column.index"))
            .try_cast("int")
            .alias("interest_value"),
            "geo",
            "category",
            F.col("fetched_at").alias("ingested_at"),
            "request_id",
            *carry,
        )
    )
