"""Logging and persisted reports of job results and skipped data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.sources.exports import build_export_path
from searchlens.sources.scratch import create_scratch_folder, write_with_metrics

log = logging.getLogger("searchlens")

REPORTS_DIR_CONF = "spark.searchlens.reports.dir"


def report(
    name: str, rows: DataFrame, folder: str | None = None, level: int = logging.INFO
) -> DataFrame:
    """Write a full report as Parquet to ``<folder>/<name>_<time>``, log its row count and path, and read it back.

    If set, ``REPORTS_DIR_CONF`` overrides ``folder`` for all reports in the session. If neither is set, the report
    is written to a scratch folder.
    """
    spark = rows.sparkSession
    folder = (
        spark.conf.get(REPORTS_DIR_CONF, None)
        or folder
        or create_scratch_folder(spark, "reports")
    )
    path = build_export_path(spark, folder, name)
    report_df, metrics = write_with_metrics(rows, path, size=F.count("*"))
    log.log(
        level if metrics["size"] else logging.INFO,
        "%s: %d rows in %s",
        name,
        metrics["size"],
        path,
    )
    return report_df
