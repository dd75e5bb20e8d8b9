"""Load a folder of raw collector files into tables and record each file's status in a load manifest.

A ``*.csv`` file is a wide-format interest response, a ``categories*.json`` file is a category tree, and any other
``*.json`` file is a trending snapshot. An optional JSON Lines sidecar, ``about.jsonl`` (a file or folder), supplies
the ``METADATA_SCHEMA`` fields for each ``file`` name. Without metadata, a file's ID is a hash of its path and its
timestamp comes from its name or modification time.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.actions import run_concurrently
from searchlens.functions.documents import is_valid_json
from searchlens.operators.frames import union_by_name
from searchlens.operators.trending import flatten_trending
from searchlens.reporting import log, report
from searchlens.sources import exports, files
from searchlens.sources.batches import batches_to_bronze, is_response
from searchlens.sources.scratch import materialize
from searchlens.sources.snapshots import with_snapshot_metadata, read_trends
from searchlens.sources.tables import Table
from searchlens.sources.trees import flatten_trees

METADATA_FILE_NAME = "about.jsonl"
METADATA_SCHEMA = "file string, source_id bigint, collected_at timestamp, region string, geo string, category string"


@dataclass(frozen=True)
class CollectedTables:
    """Target tables for a load. ``snapshot_id``, ``run_id`` and ``request_id`` join to ``account.source_id``."""

    trends: Table
    categories: Table
    bronze: Table
    account: Table

    @classmethod
    def at(
        cls, folder: str | None = None, database: str | None = None
    ) -> "CollectedTables":
        """Return tables prefixed with ``collected_``, located in a folder, a database, or both."""
        names = ("trends", "categories", "bronze", "account")
        return cls(*(Table.at(f"collected_{name}", folder, database) for name in names))


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    raw_files = with_snapshot_metadata(
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.{json,csv}")
    )
    encoded_name = F.replace(
        F.substring_index("snapshot_id", "/", -1), F.lit("+"), F.lit("%2B")
    )
    raw_files = raw_files.withColumn("file", F.url_decode(encoded_name))
    metadata_path = files.join(folder, METADATA_FILE_NAME)
    metadata = (
        exports.read_json(spark, metadata_path, METADATA_SCHEMA)
        if files.exists(spark, metadata_path)
        else spark.createDataFrame([], METADATA_SCHEMA)
    )
    name = F.col("file")
    kind = (
        F.when(name.endswith(".csv"), "batch")
        .when(name.startswith("categories"), "tree")
        .otherwise("snapshot")
    )
    return (
        raw_files.alias("found")
        .join(metadata.dropDuplicates(["file"]).alias("about"), "file", "left")
        .select(
            kind.alias("kind"),
            F.coalesce("source_id", F.xxhash64("snapshot_id")).alias("source_id"),
            F.date_trunc(
                "second", F.coalesce("about.collected_at", "found.collected_at")
            ).alias("collected_at"),
            F.col("snapshot_id").alias("path"),
            F.coalesce("about.region", "found.region").alias("region"),
            "geo",
            "category",
            "body",
        )
    )


def _is_malformed() -> Column:
    body = F.col("body")
    return ~F.when(F.col("kind") == "batch", is_response(body)).otherwise(
        is_valid_json(body)
    )


def load_collector_folder(
    spark: SparkSession, folder: str, tables: CollectedTables
) -> DataFrame:
    """Overwrite the tables with the folder's contents, quarantine malformed files, and return the stored manifest.

    The manifest lists each file's ``kind``, ``source_id``, ``collected_at``, ``byte_count``, ``status`` (``loaded``,
    ``malformed`` or ``empty``), ``row_count`` and ``path``.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    raw_files = materialize(
        _read_files(spark, folder).withColumn("is_malformed", _is_malformed()),
        "collected",
    )
    if raw_files.isEmpty():
        log.warning("There are no files in %s.", folder)

    def filter_by_kind(kind: str, id_col: str) -> DataFrame:
        return raw_files.filter(F.col("kind") == kind).withColumnRenamed(
            "source_id", id_col
        )

    responses = filter_by_kind("batch", "request_id").withColumnRenamed(
        "collected_at", "fetched_at"
    )
    loads = [
        (
            "snapshot",
            "snapshot_id",
            tables.trends,
            flatten_trending(read_trends(filter_by_kind("snapshot", "snapshot_id"))),
        ),
        (
            "tree",
            "run_id",
            tables.categories,
            flatten_trees(filter_by_kind("tree", "run_id")),
        ),
        ("batch", "request_id", tables.bronze, batches_to_bronze(responses)),
    ]
    malformed = raw_files.filter("is_malformed").select(
        "kind", "source_id", "path", "body"
    )
    run_concurrently(
        spark,
        partial(
            report,
            "malformed_files",
            malformed,
            tables.account.reports_folder(spark),
            logging.WARNING,
        ),
        *(partial(table.replace, df) for _, _, table, df in loads),
    )
    loaded_ids = [
        table.read(spark).select(F.lit(kind), id_col).toDF("kind", "source_id")
        for kind, id_col, table, _ in loads
    ]
    row_counts = union_by_name(loaded_ids).groupBy("kind", "source_id").count()
    status = (
        F.when(F.col("count") > 0, "loaded")
        .when(F.col("is_malformed"), "malformed")
        .otherwise("empty")
    )
    tables.account.replace(
        raw_files.join(row_counts, ["kind", "source_id"], "left").select(
            "kind",
            "source_id",
            "collected_at",
            F.octet_length("body").cast("long").alias("byte_count"),
            status.alias("status"),
            F.zeroifnull("count").alias("row_count"),
            "path",
        )
    )
    return tables.account.read(spark)
