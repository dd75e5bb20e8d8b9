"""Jobs that load the bronze, silver and gold tables, individually or as an end-to-end pipeline."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.actions import run_concurrently
from searchlens.functions.dates import run_time
from searchlens.operators import cleaning, growth, quality
from searchlens.operators.frames import with_audit_timestamp, union_by_name
from searchlens.plans.merging import stage
from searchlens.reporting import log, report
from searchlens.schemas import BRONZE_SCHEMA, SERIES_KEY
from searchlens.sources import files
from searchlens.sources.batches import batch_status, batches_to_bronze
from searchlens.sources.periods import PartitionSpec
from searchlens.sources.sizes import repartition_by_size
from searchlens.sources.tables import Table
from searchlens.streaming.runner import run_foreach_batch

# Partition by year, so merging a twelve-month refetch rewrites only two partitions.
# Sorting by series key lets selective keyword lookups skip most row groups.
SILVER_PARTITION_SPEC = PartitionSpec("date", "year", SERIES_KEY)
GOLD_PARTITION_SPEC = PartitionSpec("month", "year", SERIES_KEY)

_REPORT_COLUMNS = (
    "section category geo keyword rank month row_count total_rows unique_keywords earliest_date latest_date "
    "avg_interest yoy_growth_pct overall_avg all_time_peak active_weeks"
).split()


@dataclass(frozen=True)
class Layers:
    """The tables for the three medallion layers."""

    bronze: Table
    silver: Table
    gold: Table

    @classmethod
    def at(cls, folder: str | None = None, database: str | None = None) -> "Layers":
        """Return tables named ``bronze``, ``silver`` and ``gold``, located in a folder, a database, or both."""
        return cls(
            *(
                Table.at(layer, folder, database)
                for layer in ("bronze", "silver", "gold")
            )
        )


@dataclass(frozen=True)
class BronzeLoadResult:
    """The appended rows, the skipped batches, and the table's row counts by category and geo."""

    appended: DataFrame
    skipped: DataFrame
    counts: DataFrame


@dataclass(frozen=True)
class SilverRefreshResult:
    """The stored silver table, data quality metrics for the new bronze rows, and the silver profile per category."""

    silver: DataFrame
    quality: dict[str, int]
    profile: DataFrame


@dataclass(frozen=True)
class GoldBuildResult:
    """The stored gold table, its row count, and the top mover and keyword rankings."""

    gold: DataFrame
    row_count: int
    top_movers: DataFrame
    top_keywords: DataFrame


@dataclass(frozen=True)
class FullRefreshResult:
    """The stored gold table and the number of rows dropped by each silver validation rule."""

    gold: DataFrame
    dropped: dict[str, int]


def _report_skipped_batches(
    batches: DataFrame, reports_folder: str | None
) -> DataFrame:
    skipped = batch_status(batches).filter(F.col("status") != "loaded")
    return report("skipped_batches", skipped, reports_folder, logging.WARNING)


def _append_new_batches(
    batches: DataFrame, bronze: Table, carry: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Append unprocessed batches to bronze. Return the appended rows and the skipped batch report.

    Batches are logged only after their rows are written, so a failure in between causes duplicates rather than
    data loss (at-least-once).
    """
    spark = batches.sparkSession
    batch_key = ["request_id", "fetched_at"]
    load_log = Table(path=files.join(bronze.folder(spark), "_loads", "deliveries"))
    if load_log.exists(spark):
        batches = batches.join(
            load_log.read(spark, batches.select(batch_key).schema),
            batch_key,
            "left_anti",
        )
    new_rows = batches_to_bronze(batches, carry)
    if new_rows.isEmpty():
        log.warning("No new batch has any rows.")
        return new_rows.limit(0), _report_skipped_batches(
            batches, bronze.reports_folder(spark) if bronze.exists(spark) else None
        )
    reports_folder = bronze.reports_folder(spark)
    _, skipped = run_concurrently(
        spark,
        lambda: bronze.append(new_rows),
        lambda: _report_skipped_batches(batches, reports_folder),
    )
    load_log.append(batches.select(batch_key))
    return new_rows, skipped


def upsert_silver(
    bronze: DataFrame, silver: Table, run_at: datetime | None = None
) -> DataFrame:
    """Clean bronze rows, upsert them into silver, and return them. Only a newer revision replaces an existing row."""
    spark = bronze.sparkSession
    incoming = with_audit_timestamp(cleaning.clean_silver(bronze), "cleaned_at", run_at)
    if not silver.exists(spark):
        silver.replace(incoming, SILVER_PARTITION_SPEC, shuffle=False)
        return silver.read(spark)
    incoming, years = stage(incoming, SILVER_PARTITION_SPEC)
    existing = silver.read_periods(spark, years).withColumn("_arrived", F.lit(False))
    candidates = repartition_by_size(
        union_by_name([existing, incoming.withColumn("_arrived", F.lit(True))]),
        *SERIES_KEY,
    )
    # On a tie, keep the existing row and its audit timestamp. Years with no inserts or updates are not rewritten.
    deduplicated, changed_years = stage(
        cleaning.dedup_observations(candidates, [F.asc("_arrived")]),
        SILVER_PARTITION_SPEC,
        F.col("_arrived"),
    )
    if changed_years:
        rows_to_write = deduplicated.filter(
            SILVER_PARTITION_SPEC.period(deduplicated).isin(changed_years)
        )
        silver.replace(
            rows_to_write.drop("_arrived"), SILVER_PARTITION_SPEC, only=changed_years
        )
    return incoming


def _merge_new_files(
    spark: SparkSession, bronze: Table, silver: Table, run_at: datetime | None
) -> dict[str, int]:
    """Run quality checks on unprocessed bronze files and merge them into silver, including late-arriving data."""
    quality_reports = []

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        report_quality = partial(
            report,
            "bronze_quality",
            quality.quality_report(batch_df),
            silver.reports_folder(spark),
        )
        quality_reports.append(
            run_concurrently(
                batch_df.sparkSession,
                report_quality,
                lambda: upsert_silver(batch_df, silver, run_at),
            )[0]
        )

    if bronze.exists(spark):
        run_foreach_batch(
            bronze.stream(spark, BRONZE_SCHEMA),
            files.join(silver.folder(spark), "_merged_files"),
            merge_batch,
        )
    if not quality_reports:
        merge_batch(spark.createDataFrame([], BRONZE_SCHEMA).limit(0), 0)
    metrics = quality_reports[0].first().asDict()
    log.info("Bronze quality: %s", metrics)
    return metrics


def _replace_gold(gold: DataFrame, target: Table, run_at: datetime | None) -> DataFrame:
    target.replace(
        with_audit_timestamp(gold, "updated_at", run_at),
        GOLD_PARTITION_SPEC,
        shuffle=False,
    )
    return target.read(gold.sparkSession)


def load_bronze(
    batches: DataFrame, target: Table, carry: Sequence[str] = ()
) -> BronzeLoadResult:
    """Append landed wide-format responses to bronze.

    ``carry`` lists batch columns to pass through, such as ``timeframe``. Batches processed by an earlier load are
    ignored, but duplicates within this load are kept.
    """
    spark = batches.sparkSession
    appended, skipped = _append_new_batches(batches, target, carry)
    if not target.exists(spark):
        return BronzeLoadResult(appended, skipped, quality.bronze_counts(appended))
    counts = report(
        "bronze_counts",
        quality.bronze_counts(target.read(spark, BRONZE_SCHEMA)),
        target.reports_folder(spark),
    )
    return BronzeLoadResult(appended, skipped, counts)


def refresh_silver(
    spark: SparkSession, source: Table, target: Table, run_at: datetime | None = None
) -> SilverRefreshResult:
    """Run quality checks on new bronze files, clean them, and merge them into silver. The merge is idempotent."""
    if not source.exists(spark):
        raise FileNotFoundError(f"There is no bronze table {source}.")
    metrics = _merge_new_files(spark, source, target, run_at)
    silver = target.read(spark)
    profile = report(
        "silver_profile", quality.silver_profile(silver), target.reports_folder(spark)
    )
    return SilverRefreshResult(silver, metrics, profile)


def rebuild_gold(
    spark: SparkSession, source: Table, target: Table, run_at: datetime | None = None
) -> GoldBuildResult:
    """Overwrite gold with the monthly index and growth computed from silver, and report top movers and keywords."""
    silver = source.read(spark)
    reports_folder = target.reports_folder(spark)
    gold, top_keywords = run_concurrently(
        spark,
        lambda: _replace_gold(growth.build_gold(silver), target, run_at),
        lambda: report("top_keywords", growth.top_keywords(silver), reports_folder),
    )
    row_count, top_movers = run_concurrently(
        spark,
        gold.count,
        lambda: report("top_yoy_movers", growth.top_yoy_movers(gold), reports_folder),
    )
    log.info("Wrote %d rows to %s.", row_count, target)
    return GoldBuildResult(gold, row_count, top_movers, top_keywords)


def update_layers(
    batches: DataFrame, layers: Layers, run_at: datetime | None = None
) -> DataFrame:
    """Process landed responses through all three layers and return the stored gold table.

    Zeros are kept, and gold includes only months that have a previous value. Only new batches are appended and
    only new bronze files are merged. Rerun the job to recover from a failure at any stage.
    """
    spark = batches.sparkSession
    run_at = run_time(run_at)
    _append_new_batches(batches, layers.bronze)
    _merge_new_files(spark, layers.bronze, layers.silver, run_at)
    return _replace_gold(
        growth.build_gold(layers.silver.read(spark)), layers.gold, run_at
    )


def run_weekly(
    batches: DataFrame, layers: Layers, run_at: datetime | None = None
) -> DataFrame:
    """Update all layers, write each table's reports, and return their union labeled by ``section``."""
    spark = batches.sparkSession
    gold = update_layers(batches, layers, run_at)
    silver = layers.silver.read(spark)
    bronze = (
        layers.bronze.read(spark, BRONZE_SCHEMA)
        if layers.bronze.exists(spark)
        else spark.createDataFrame([], BRONZE_SCHEMA)
    )
    row_count = F.count("*").alias("row_count")
    sections = {
        "bronze_rows": (layers.bronze, bronze.agg(row_count)),
        "bronze_counts": (layers.bronze, quality.bronze_counts(bronze)),
        "silver_rows": (layers.silver, silver.agg(row_count)),
        "silver_profile": (layers.silver, quality.silver_profile(silver)),
        "gold_rows": (layers.gold, gold.agg(row_count)),
        "top_yoy_movers": (layers.gold, growth.top_yoy_movers(gold)),
        "top_keywords": (layers.gold, growth.top_keywords(silver)),
    }
    write_tasks = (
        partial(report, name, df, table.reports_folder(spark))
        for name, (table, df) in sections.items()
    )
    reports = zip(sections, run_concurrently(spark, *write_tasks))
    return union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in reports
    ).select(*_REPORT_COLUMNS)


def refresh_all(
    batches: DataFrame,
    layers: Layers,
    rules: quality.Rules = quality.SILVER_RULES,
    carry: Sequence[str] = (),
    run_at: datetime | None = None,
) -> FullRefreshResult:
    """Run a full refresh from the landed responses only, overwriting all three tables.

    Unlike the incremental load, this treats zeros as missing data, passes extra bronze columns through to silver,
    and keeps every month in gold along with its previous value.
    """
    spark = batches.sparkSession
    run_at = run_time(run_at)
    bronze = batches_to_bronze(batches, carry)
    reports_folder = layers.bronze.reports_folder(spark)
    run_concurrently(
        spark,
        lambda: layers.bronze.replace(bronze),
        lambda: _report_skipped_batches(batches, reports_folder),
    )

    normalized = cleaning.normalize_interest(layers.bronze.read(spark))
    positive_rows = quality.expect_or_drop(normalized, rules).filter(
        F.col("interest_value") > 0
    )
    silver = with_audit_timestamp(
        cleaning.dedup_observations(positive_rows), "cleaned_at", run_at
    )
    rule_results, _ = run_concurrently(
        spark,
        quality.expectation_counts(normalized, rules).collect,
        lambda: layers.silver.replace(silver, SILVER_PARTITION_SPEC),
    )
    dropped_counts = {result.rule: result.failed for result in rule_results}
    log.info("Rows dropped per rule: %s", dropped_counts)

    gold = growth.build_gold(layers.silver.read(spark), require_previous=False)
    return FullRefreshResult(_replace_gold(gold, layers.gold, run_at), dropped_counts)
