"""Queries for the bronze, silver and gold jobs and their data quality checks."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import cleaning, quality
from searchlens.plans.layers import (
    SILVER_PARTITION_SPEC,
    Layers,
    load_bronze,
    rebuild_gold,
    refresh_all,
    refresh_silver,
    run_weekly,
    update_layers,
)
from searchlens.plans.merging import merge_into
from searchlens.schemas import SILVER_KEY
from searchlens.sources import batches, exports
from searchlens.sources.landing import landed_path, read_landed
from searchlens.sources.scratch import create_scratch_folder
from searchlens.sources.tables import Table

LATEST_RUN_START = datetime(2025, 12, 29, tzinfo=timezone.utc)


def _read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "interest_bronze")


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "interest_batches")


def _create_empty_layers(spark: SparkSession) -> Layers:
    return Layers.at(create_scratch_folder(spark, "layers"))


def _create_layers_with_history(spark: SparkSession, folder: str) -> Layers:
    layers = _create_empty_layers(spark)
    layers.bronze.append(_read_bronze(spark, folder))
    return layers


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed wide-format responses to a copy of bronze and return the appended rows."""
    return load_bronze(
        _read_batches(spark, folder), _create_layers_with_history(spark, folder).bronze
    ).appended


def ingest_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the landed wide-format responses to one row per date and keyword, without writing them."""
    return batches.batches_to_bronze(_read_batches(spark, folder))


def batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response as loaded, failed or empty, to identify those that need refetching."""
    return batches.batch_status(_read_batches(spark, folder))


def append_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Append to a copy of bronze with schema evolution (a new ``timeframe`` column), then aggregate all rows."""
    bronze = _create_layers_with_history(spark, folder).bronze
    bronze.append(
        batches.batches_to_bronze(_read_batches(spark, folder), carry=["timeframe"])
    )
    return (
        bronze.read(spark)
        .groupBy("category", "geo", "timeframe")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("interest_value").alias("interest_sum"),
        )
    )


def normalize_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bronze rows with parsed dates and normalized keywords."""
    return cleaning.normalize_interest(_read_bronze(spark, folder))


def clean_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid observation per day, keyword and geo, without writing it."""
    return cleaning.clean_silver(_read_bronze(spark, folder))


def clean_silver_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned silver rows, treating zeros as missing data and keeping extra bronze columns."""
    return cleaning.clean_silver(
        _read_bronze(spark, folder), drop_zero=True, keep_extra_columns=True
    )


def silver_clean_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run quality checks on bronze, upsert the cleaned rows into a new silver table, and return that table."""
    source = Table(path=landed_path(folder, "interest_bronze"))
    return refresh_silver(
        spark, source, _create_empty_layers(spark).silver
    ).silver.drop("cleaned_at")


def silver_merge_changes(
    spark: SparkSession, folder: str, newest_from: datetime = LATEST_RUN_START
) -> DataFrame:
    """Merge the latest run into silver built from earlier runs, labeling each row as inserted, updated or kept."""
    bronze = _read_bronze(spark, folder)
    silver = _create_empty_layers(spark).silver
    is_new = F.col("ingested_at") >= F.lit(newest_from)
    silver.replace(
        cleaning.clean_silver(bronze.filter(~is_new)),
        SILVER_PARTITION_SPEC,
        shuffle=False,
    )
    return merge_into(
        silver,
        cleaning.clean_silver(bronze.filter(is_new)),
        SILVER_KEY,
        SILVER_PARTITION_SPEC,
    )


def silver_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export silver to gzip-compressed CSV and read it back."""
    silver = clean_silver(spark, folder)
    path = exports.build_export_path(
        spark, create_scratch_folder(spark, "exports"), "silver"
    )
    exports.write_csv(silver, path, "gzip")
    return exports.read_csv(spark, path, silver.schema)


def gold_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver, rebuild gold from it, and return the stored gold table."""
    layers = _create_empty_layers(spark)
    layers.silver.replace(
        clean_silver(spark, folder), SILVER_PARTITION_SPEC, shuffle=False
    )
    return rebuild_gold(spark, layers.silver, layers.gold).gold.drop("updated_at")


def gold_comparable(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly load: append landed responses to a copy of bronze, merge into silver, and return the new gold."""
    return update_layers(
        _read_batches(spark, folder), _create_layers_with_history(spark, folder)
    ).drop("updated_at")


def weekly_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly pipeline on tables preloaded with earlier runs and return all its reports."""
    layers = _create_layers_with_history(spark, folder)
    refresh_silver(spark, layers.bronze, layers.silver)
    return run_weekly(_read_batches(spark, folder), layers)


def gold_full(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the landed responses, dropping zeros and keeping every month, and return gold."""
    return refresh_all(
        _read_batches(spark, folder), _create_empty_layers(spark)
    ).gold.drop("updated_at")


def expect_or_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized bronze rows that pass the silver validation rules."""
    return quality.expect_or_drop(normalize_interest(spark, folder))


def expectation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bronze rows that pass and fail each silver validation rule."""
    return quality.expectation_counts(normalize_interest(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report nulls, negative values and duplicate keys in bronze, with estimated and actual silver row counts."""
    return quality.quality_report(_read_bronze(spark, folder))


def bronze_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze rows per keyword group and geo."""
    return quality.bronze_counts(_read_bronze(spark, folder))


def silver_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, keyword count, date range and mean interest for each keyword group in silver."""
    return quality.silver_profile(clean_silver(spark, folder))
