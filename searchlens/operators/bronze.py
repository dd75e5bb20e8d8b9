"""Build bronze rows from collector responses that arrive as wide DataFrames rather than CSV text."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.frames import with_audit_timestamp
from searchlens.sources.batches import DATE_COLUMN, PARTIAL_COLUMN


def unpivot_interest(
    wide_df: DataFrame, geo: str, id_cols: Sequence[str] = (DATE_COLUMN,)
) -> DataFrame:
    """Unpivot a DataFrame with one column per keyword to long format, and add a ``geo`` column.

    The ``isPartial`` column is dropped, but partial weeks and null values are kept.
    """
    keywords = [
        name for name in wide_df.columns if name not in (*id_cols, PARTIAL_COLUMN)
    ]
    # Keywords may contain dots or differ only in case, so their columns are referenced by position.
    renamed = wide_df.toDF(
        *(
            f"_{index}" if name in keywords else name
            for index, name in enumerate(wide_df.columns)
        )
    )
    keyword_structs = [
        F.struct(
            F.lit(name).alias("keyword"),
            F.col(f"_{index}").try_cast("int").alias("interest_value"),
        )
        for index, name in enumerate(wide_df.columns)
        if name in keywords
    ]
    struct_array = F.array(*keyword_structs).cast(
        "array<struct<keyword: string, interest_value: int>>"
    )
    return renamed.select(*id_cols, F.inline(struct_array), F.lit(geo).alias("geo"))


def add_bronze_metadata(
    df: DataFrame, category: str | None = None, run_at: datetime | None = None
) -> DataFrame:
    """Prepare long-format rows for bronze: cast the date to string, add a category if absent, and ``ingested_at``."""
    if "category" not in df.columns:
        df = df.withColumn("category", F.lit(category).cast("string"))
    return with_audit_timestamp(
        df.withColumn("date", F.col("date").cast("string")), "ingested_at", run_at
    )
