"""CSV and JSON exports that round-trip losslessly."""

import itertools
import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchlens.functions.dates import run_time
from searchlens.sources import files

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_export_path(
    spark: SparkSession,
    folder: str,
    name: str,
    run_at: datetime | None = None,
    label: str = "",
) -> str:
    """Return an unused path of the form ``<folder>/<name>[_<label>]_<yyyyMMdd_HHmmss>``.

    Later runs in the same second get a numeric suffix, so earlier exports are never overwritten.
    """
    slug = re.sub(r"\W+", "_", label.lower()).strip("_")
    base_path = files.join(
        folder,
        "_".join(filter(None, [name, slug, f"{run_time(run_at):%Y%m%d_%H%M%S}"])),
    )
    candidates = itertools.chain(
        [base_path], (f"{base_path}_{suffix}" for suffix in itertools.count(2))
    )
    return next(path for path in candidates if not files.exists(spark, path))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV with a header and standard quoting to a new folder.

    Nulls are written as empty fields and empty strings as ``""``. Setting ``compression`` (e.g. ``gzip``) is
    worthwhile for long series, which repeat their identifiers on every line.
    """
    df.write.options(**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS).csv(
        path, compression=compression
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by ``write_csv``."""
    # Empty fields are always read as null. A random nullValue that matches no data keeps "" from becoming null too.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path)
    )


def write_json(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write UTF-8 JSON Lines to a new folder, including null fields."""
    df.write.options(**_TIMESTAMP_OPTIONS, ignoreNullFields=False).partitionBy(
        list(partition_by)
    ).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by ``write_json``, failing on malformed records instead of returning rows of nulls."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
