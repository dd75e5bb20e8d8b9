"""Search interest by place: countries, regions, cities and metro areas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import normalize_term
from searchlens.operators.scope import tag_category

RESOLUTIONS = ("COUNTRY", "REGION", "CITY", "DMA")
PLACE_COLUMNS = (
    "request_id",
    "fetched_at",
    "geo",
    "resolution",
    "geo_name",
    "geo_code",
)


def geo_interest(places: DataFrame, *, include_low_volume: bool = True) -> DataFrame:
    """Explode into one row per request, place and keyword. Low-volume places have an interest value of zero."""
    exploded = places.filter(F.col("resolution").isin(*RESOLUTIONS)).select(
        *PLACE_COLUMNS, F.inline("cells")
    )
    with_keyword = exploded.filter(F.col("keyword").isNotNull())
    return (
        with_keyword
        if include_low_volume
        else with_keyword.filter(~F.col("interest_value").eqNullSafe(0))
    )


def area_interest(
    places: DataFrame, areas: Mapping[str, tuple[str, str]], area_col: str
) -> DataFrame:
    """Return ``geo_interest`` for the named (geo, resolution) pairs in ``areas``, with the name in ``area_col``.

    Keywords are normalized and input rows are deduplicated.
    """
    area_name = F.lit(None).cast("string")
    for name, (geo, resolution) in areas.items():
        area_name = F.when(
            (F.col("geo") == geo) & (F.col("resolution") == resolution), name
        ).otherwise(area_name)
    interest = geo_interest(places.filter(area_name.isNotNull()).distinct())
    return interest.withColumns(
        {"keyword": normalize_term("keyword"), area_col: area_name}
    )


def unknown_resolutions(places: DataFrame) -> DataFrame:
    """Count rows per null or unknown resolution. ``geo_interest`` skips these rows."""
    unknown = places.filter(
        F.col("resolution").isNull() | ~F.col("resolution").isin(*RESOLUTIONS)
    )
    return unknown.groupBy("resolution").agg(F.count("*").alias("row_count"))


def pivot_geo_interest(interest: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Pivot ``geo_interest`` to one row per request and place, with one column for each of ``keywords``.

    Places with identical keys, such as two cities with the same name, collapse into one row with the maximum values.
    """
    filtered = interest.filter(F.col("keyword").isin(*keywords))
    return (
        filtered.groupBy(*PLACE_COLUMNS)
        .pivot("keyword", list(dict.fromkeys(keywords)))
        .agg(F.max("interest_value"))
    )


def regional_heatmap(places: DataFrame, keyword_groups: DataFrame) -> DataFrame:
    """Average each keyword group's latest interest by region, and rank the regions within each geo."""
    latest_interest = (
        geo_interest(places)
        .filter((F.col("resolution") == "REGION") & (F.col("interest_value") >= 0))
        .filter(F.col("geo").isNotNull() & F.col("geo_name").isNotNull())
        .groupBy("geo", "geo_name", normalize_term("keyword").alias("keyword"))
        .agg(
            F.max(F.struct("fetched_at", "interest_value"))["interest_value"].alias(
                "interest_value"
            )
        )
    )
    return (
        tag_category(latest_interest, keyword_groups)
        .groupBy("category", "geo", "geo_name")
        .agg(
            F.count("*").alias("keyword_count"),
            F.avg("interest_value").alias("avg_interest"),
        )
        .withColumn(
            "rank",
            F.rank().over(
                Window.partitionBy("category", "geo").orderBy(F.desc("avg_interest"))
            ),
        )
    )
