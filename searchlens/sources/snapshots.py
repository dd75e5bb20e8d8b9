"""Read and parse trending snapshots: JSON files that hold a single payload or an array of daily payloads.

A snapshots DataFrame has one row per file, with ``snapshot_id``, ``region``, ``collected_at``, ``modified_at`` and
``body``. It comes from the landing table or ``read_snapshot_files``. ``snapshot_id`` may be of any orderable type.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.arrays import evaluate_once, coalesce_to_empty
from searchlens.functions.documents import first_json_char, parse_strict_json
from searchlens.sources.landing import UNLIMITED_FILE_AGE

TREND_FIELDS = {
    "query": "string",
    "search_volume": "bigint",
    "increase_percentage": "bigint",
    "active": "boolean",
    "start_timestamp": "bigint",
    "categories": "array<struct<id: bigint, name: string>>",
    "trend_breakdown": "array<string>",
}
TREND_POSITION = ("snapshot_id", "day_pos", "pos")

_FILE_NAME_PATTERN = r"_([A-Za-z-]*)_(\d{8}_\d{6})\.json$"
_MAX_EPOCH_SECONDS = 2**63 // 10**6


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``*.json`` snapshot, or a folder of them, using the file path as ``snapshot_id``.

    Region and UTC collection time are parsed from names that end in ``_<region>_<yyyyMMdd>_<HHmmss>.json``. For other
    files, the region defaults to worldwide and the collection time to the modification time.
    """
    return with_snapshot_metadata(
        spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    )


def stream_snapshot_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of snapshots as a stream, with the same schema as ``read_snapshot_files``."""
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    reader = spark.readStream.options(
        **rate_limit_options, maxFileAge=UNLIMITED_FILE_AGE
    )
    return with_snapshot_metadata(
        reader.text(folder, wholetext=True, pathGlobFilter="*.json")
    )


def with_snapshot_metadata(text_df: DataFrame) -> DataFrame:
    """Convert ``wholetext`` rows to the snapshot schema, using each file's name and modification time."""
    file_name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")
    file_name_ts = F.try_to_timestamp(
        F.concat(F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2), F.lit("Z")),
        F.lit("yyyyMMdd_HHmmssX"),
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("snapshot_id"),
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1).alias("region"),
        F.coalesce(file_name_ts, modified_at).alias("collected_at"),
        modified_at.alias("modified_at"),
        F.col("value").alias("body"),
    )


def is_bare_payload(body: Column) -> Column:
    """Return whether a body is a single payload rather than an array of days."""
    return first_json_char(body) == "{"


def build_days_schema(fields: Collection[str] = TREND_FIELDS) -> str:
    """Build the DDL schema for an array of days, with the given trend fields."""
    trend_ddl = ", ".join(f"{name}: {TREND_FIELDS[name]}" for name in fields)
    payload_ddl = (
        f"trending_searches: array<struct<{trend_ddl}>>, "
        "realtime_searches: array<struct<query: string, formatted_traffic: string>>, error: string"
    )
    return f"array<struct<date: string, data: struct<{payload_ddl}>>>"


def parse_days(body: Column, fields: Collection[str] = TREND_FIELDS) -> Column:
    """Parse a body in either format into an array of ``(date, data)``, or null if it is malformed.

    A bare payload becomes one day with a null date. The parser skips trend fields not listed in ``fields``.
    """
    array_json = evaluate_once(
        first_json_char(body),
        lambda first_char: F.when(first_char == "[", body).when(
            first_char == "{", F.concat(F.lit('[{"data":'), body, F.lit("}]"))
        ),
    )
    return parse_strict_json(array_json, build_days_schema(fields))


def payload_or_null(day: Column) -> Column:
    """Return a day's payload, or null if it reports an error."""
    return F.when(day["data"]["error"].isNull(), day["data"])


def all_trends(days: Column) -> Column:
    """Flatten a file's daily trends into one array, skipping days that report an error."""
    return F.flatten(
        F.transform(
            coalesce_to_empty(days),
            lambda day: coalesce_to_empty(payload_or_null(day)["trending_searches"]),
        )
    )


def read_trends(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Parse snapshots into one typed row per trend, with its position in the file in ``day_pos`` and ``pos``.

    Malformed files and error payloads are skipped. Catalyst cannot prune fields inside a JSON parse, so pass only the
    ``TREND_FIELDS`` that you need; the default is all. ``start_timestamp`` is returned as ``started_at`` and
    ``categories`` as ``category_names``. Missing arrays are empty, and other missing values are null.
    """
    fields = fields or tuple(TREND_FIELDS)
    return explode_trends(snapshots, parse_days(F.col("body"), fields), fields)


def explode_trends(
    snapshots: DataFrame, days: Column, fields: Collection[str] = TREND_FIELDS
) -> DataFrame:
    """Explode already parsed days into one row per trend, with the same schema as ``read_trends``."""
    file_columns = ("snapshot_id", "region", "collected_at")
    trend = F.col("trend")
    start_seconds = F.col("trend.start_timestamp")
    converted_columns = {
        "start_timestamp": F.timestamp_seconds(
            F.when(
                start_seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
                start_seconds,
            )
        ).alias("started_at"),
        "categories": coalesce_to_empty("trend.categories.name").alias(
            "category_names"
        ),
        "trend_breakdown": coalesce_to_empty("trend.trend_breakdown").alias(
            "trend_breakdown"
        ),
    }
    return (
        snapshots.select(*file_columns, F.posexplode(days).alias("day_index", "day"))
        .select(
            "*",
            F.posexplode(payload_or_null(F.col("day"))["trending_searches"]).alias(
                "index", "trend"
            ),
        )
        .select(
            "snapshot_id",
            (F.col("day_index") + 1).alias("day_pos"),
            (F.col("index") + 1).alias("pos"),
            "region",
            "collected_at",
            F.col("day.date").alias("snapshot_date"),
            *(converted_columns.get(name, trend[name].alias(name)) for name in fields),
        )
    )


def malformed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the raw snapshots whose body is not a complete JSON object or array matching the declared schema."""
    return snapshots.filter(parse_days(F.col("body")).isNull())
