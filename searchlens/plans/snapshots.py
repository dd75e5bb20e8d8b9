"""Jobs that archive trending snapshots, report on them and export them to CSV."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.actions import cached, run_concurrently
from searchlens.functions.arrays import coalesce_to_empty
from searchlens.functions.dates import run_time, utc_day
from searchlens.operators import trending
from searchlens.operators.digests import get_latest_snapshot
from searchlens.operators.frames import union_by_name
from searchlens.operators.ranking import top_n_rows
from searchlens.reporting import log, report
from searchlens.sources import exports, files
from searchlens.sources.scratch import materialize
from searchlens.sources.snapshots import (
    TREND_POSITION,
    build_days_schema,
    explode_trends,
    is_bare_payload,
    parse_days,
    read_snapshot_files,
    read_trends,
    payload_or_null,
)


@dataclass(frozen=True)
class Archive:
    """An archive's folder and manifest. The folder contains ``snapshots``, ``malformed`` and ``account``."""

    folder: str
    account: DataFrame


@dataclass(frozen=True)
class RetailExport:
    """Both export folders and the retail rows read back from CSV. ``retail_folder`` is None if no rows matched."""

    all_folder: str
    retail_folder: str | None
    retail: DataFrame


def _valid_days(days: Column) -> Column:
    """Filter to days that have a list of searches and no error. A bare payload uses its collection date."""

    def is_valid(day: Column) -> Column:
        payload = payload_or_null(day)
        return (
            payload["trending_searches"].isNotNull()
            | payload["realtime_searches"].isNotNull()
        )

    def normalize_day(day: Column) -> Column:
        date = F.when(F.col("is_bare"), F.col("collected_on").cast("string")).otherwise(
            day["date"]
        )
        return F.struct(
            date.alias("date"), day["data"].dropFields("error").alias("data")
        )

    return F.transform(F.filter(coalesce_to_empty(days), is_valid), normalize_day)


def archive_snapshots(
    snapshots: DataFrame, output_folder: str, run_at: datetime | None = None
) -> Archive:
    """Archive each file's valid days as JSON, quarantine malformed files with their raw text, and write a manifest.

    Each archived file becomes one JSON line with its region and collection time, partitioned by collection date.
    The manifest records each input file's ``status`` as ``malformed``, ``saved``, ``error`` or ``empty``.
    """
    spark = snapshots.sparkSession
    folder = exports.build_export_path(spark, output_folder, "snapshot_archive", run_at)
    parsed, days = F.col("parsed"), F.col("days")
    status = (
        F.when(parsed.isNull(), "malformed")
        .when(F.size(days) > 0, "saved")
        .when(F.exists(parsed, lambda day: day["data"]["error"].isNotNull()), "error")
        .otherwise("empty")
    )
    classified = (
        snapshots.withColumns(
            {
                "parsed": parse_days(F.col("body")),
                "is_bare": is_bare_payload(F.col("body")),
                "collected_on": utc_day("collected_at"),
            }
        )
        .withColumn("days", _valid_days(parsed))
        .withColumns({"status": status, "body": F.when(parsed.isNull(), F.col("body"))})
        .drop("parsed", "is_bare")
    )
    metadata_cols = ("snapshot_id", "region", "collected_at", "modified_at")
    valid = classified.filter(F.col("status") == "saved").select(
        *metadata_cols, "collected_on", "days"
    )
    malformed = classified.filter(F.col("status") == "malformed").select(
        *metadata_cols, "body"
    )
    manifest = classified.select(
        "snapshot_id",
        "region",
        "status",
        F.size(days).alias("saved_days"),
        F.size(F.flatten(F.array_compact(days["data"]["trending_searches"])))
        .cast("long")
        .alias("saved_trends"),
        F.get(days, 0)["date"].alias("first_date"),
    )
    with cached(classified):
        exports.write_json(valid, files.join(folder, "snapshots"), "collected_on")
        run_concurrently(
            spark,
            lambda: exports.write_json(malformed, files.join(folder, "malformed")),
            lambda: exports.write_json(manifest, files.join(folder, "account")),
        )
    return Archive(
        folder, exports.read_json(spark, files.join(folder, "account"), manifest.schema)
    )


def read_archive(
    spark: SparkSession, folder: str, id_type: str = "bigint"
) -> DataFrame:
    """Read an archive as snapshot input for any analysis. Archives built from raw files have ``string`` IDs."""
    schema = f"snapshot_id {id_type}, region string, collected_at timestamp, modified_at timestamp, days {build_days_schema()}"
    archived = exports.read_json(spark, files.join(folder, "snapshots"), schema)
    return archived.withColumn("body", F.to_json("days")).drop("days")


def export_retail(
    snapshots: DataFrame,
    output_folder: str,
    regions: Collection[str] | None = None,
    run_at: datetime | None = None,
) -> RetailExport:
    """Export flattened trends for ``regions`` (default: all) to CSV, plus a separate export of shopping queries."""
    spark = snapshots.sparkSession
    run_at = run_time(run_at)
    if regions is not None:
        snapshots = snapshots.filter(F.col("region").isin(*regions))
    trends = trending.flatten_trending(read_trends(snapshots))
    retail = trends.filter(trending.query_has_shopping_term())
    all_folder = exports.build_export_path(spark, output_folder, "all_trends", run_at)
    retail_folder = exports.build_export_path(
        spark, output_folder, "retail_trends", run_at
    )
    with cached(trends):
        exports.write_csv(trends, all_folder)
        if retail.isEmpty():
            log.info("No trend signals shopping, so only %s was written.", all_folder)
            return RetailExport(all_folder, None, retail.limit(0))
        exports.write_csv(retail, retail_folder)
    return RetailExport(
        all_folder, retail_folder, exports.read_csv(spark, retail_folder, trends.schema)
    )


def _build_section(
    name: str, df: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        "rank",
        F.col(label_col).alias("label"),
        F.col(value_col).cast("double").alias("value"),
    )


def _build_summary(
    trends: DataFrame, category_counts: DataFrame, related_counts: DataFrame
) -> DataFrame:
    labels = (
        "trends",
        "total_volume",
        "mean_increase",
        "categories",
        "related_total",
        "related_unique",
        "retail_matches",
    )
    aggregates = [
        trends.agg(
            F.count("*").alias("trends"),
            F.sum("search_volume").alias("total_volume"),
            F.avg(F.zeroifnull("increase_percentage")).alias("mean_increase"),
            F.count_if(trending.context_has_shopping_term()).alias("retail_matches"),
        ),
        category_counts.agg(F.count("*").alias("categories")),
        related_counts.agg(
            F.sum("occurrences").alias("related_total"),
            F.count("*").alias("related_unique"),
        ),
    ]
    metrics = union_by_name(
        df.unpivot([], df.columns, "label", "value") for df in aggregates
    )
    rank = F.array_position(F.lit(list(labels)), F.col("label")).cast("int")
    return metrics.withColumns({"rank": rank, "value": F.zeroifnull("value")})


def scan_snapshots(
    snapshots: DataFrame, reports_folder: str | None = None
) -> DataFrame:
    """Parse files once into typed trends, quarantining malformed files and their raw text in ``reports_folder``."""
    days = F.col("days")
    parsed = snapshots.withColumn("days", parse_days(F.col("body")))
    parsed = materialize(
        parsed.withColumn("body", F.when(days.isNull(), F.col("body"))), "snapshots"
    )
    report(
        "malformed_snapshots",
        parsed.filter(days.isNull()).drop("days"),
        reports_folder,
        logging.WARNING,
    )
    return explode_trends(parsed, days)


def trending_report(
    snapshots: DataFrame, reports_folder: str | None = None
) -> DataFrame:
    """Build a report with five sections: ``summary``, ``volume``, ``category``, ``related`` and ``retail``.

    The files are parsed once into a scratch table, so all sections use the same input. Malformed files are
    quarantined in ``reports_folder``.
    """
    if snapshots.isEmpty():
        log.warning("There are no snapshot files to report on.")
    trends = scan_snapshots(snapshots, reports_folder)
    category_counts = trending.count_occurrences(
        trends, trending.category_tags(), "category", per=()
    )
    related_counts = trending.count_occurrences(
        trends, F.col("trend_breakdown"), "related_query", per=()
    )
    retail = trending.retail_by_context(trends)
    frequency_order = [F.desc("occurrences"), "first_seen"]
    return union_by_name(
        [
            _build_section(
                "summary",
                _build_summary(trends, category_counts, related_counts),
                "label",
                "value",
            ),
            _build_section(
                "volume",
                trending.top_by_volume(trends, 20, per=()),
                "query",
                "search_volume",
            ),
            _build_section(
                "category",
                top_n_rows(category_counts, frequency_order, 10),
                "category",
                "occurrences",
            ),
            _build_section(
                "related",
                top_n_rows(related_counts, frequency_order, 15),
                "related_query",
                "occurrences",
            ),
            _build_section(
                "retail",
                top_n_rows(retail, TREND_POSITION, 10),
                "query",
                "search_volume",
            ),
        ]
    )


def report_on_files(
    spark: SparkSession, path: str, *, newest_only: bool = False
) -> DataFrame:
    """Run ``trending_report`` on a JSON file, a folder of JSON files, or only the latest file in a folder."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There are no snapshot files at {path}.")
    snapshots = read_snapshot_files(spark, path)
    return trending_report(get_latest_snapshot(snapshots) if newest_only else snapshots)
