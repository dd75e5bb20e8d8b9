"""Build the combined datasets for all keyword groups and companies."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import run_time, parse_utc_timestamp
from searchlens.functions.text import normalize_term
from searchlens.operators.cleaning import series_points, count_series_points
from searchlens.operators.companies import CompanySnapshot, company_snapshot
from searchlens.operators.frames import union_by_name
from searchlens.operators.places import area_interest
from searchlens.operators.scope import (
    ALL_TIME,
    in_lookback,
    tag_category,
    get_tracked_keywords,
)
from searchlens.schemas import PRIMARY_GEO, WORLDWIDE
from searchlens.sources.landing import read_landed, read_landed_or_empty

_BREAKDOWNS = {"REGION": "by_region", "CITY": "by_city", "DMA": "by_metro"}


@dataclass(frozen=True)
class BundleOptions:
    """Options that control what the bundles include. ``timeframe`` is a lookback preset that filters the series."""

    geo: str = PRIMARY_GEO
    timeframe: str = ALL_TIME
    breakdowns: Collection[str] = ("REGION", "CITY")
    related: bool = True
    worldwide: bool = True
    comparison: bool = True

    def areas(self) -> dict[str, tuple[str, str]]:
        """Return the geo and resolution of each enabled geographic dataset."""
        domestic_areas = {
            _BREAKDOWNS[resolution]: (self.geo, resolution)
            for resolution in self.breakdowns
        }
        return domestic_areas | (
            {"interest_by_country": (WORLDWIDE, "COUNTRY")} if self.worldwide else {}
        )


@dataclass(frozen=True)
class Bundles:
    """Datasets keyed by name, with every row tagged with its ``category``.

    ``metadata`` has one row per group and keyword. ``summary`` has one row per group and non-empty dataset, where
    ``data_points`` counts series rows, distinct places in a breakdown, or keywords with related searches.
    """

    datasets: dict[str, DataFrame]
    metadata: DataFrame
    summary: DataFrame


def _series_geos(countries: DataFrame, options: BundleOptions) -> DataFrame:
    """Map geos to their time series ``dataset``, so one join produces both datasets from a single scan."""
    primary_geo = countries.sparkSession.range(1).select(
        F.lit(options.geo).alias("geo"), F.lit("interest_over_time").alias("dataset")
    )
    comparison_geos = countries.filter(F.col("compared") & F.lit(options.comparison))
    return union_by_name(
        [
            primary_geo,
            comparison_geos.select(
                "geo", "country_name", F.lit("multi_country_data").alias("dataset")
            ),
        ]
    )


def _summarize(
    point_counts: DataFrame, geo_interest: DataFrame, groups: DataFrame
) -> DataFrame:
    """Sum keyword ``data_points`` per group and dataset, counting distinct places for the geographic datasets."""
    places = (
        tag_category(geo_interest, groups)
        .select("category", "dataset", "geo_name", "geo_code")
        .distinct()
    )
    return (
        union_by_name(
            [
                tag_category(point_counts, groups),
                places.withColumn("data_points", F.lit(1)),
            ]
        )
        .groupBy("category", "dataset")
        .agg(F.sum("data_points").alias("data_points"))
        .join(
            get_tracked_keywords(groups)
            .groupBy("category")
            .agg(F.count("*").alias("total_keywords")),
            "category",
        )
        .withColumn(
            "total_datasets",
            F.count("*").over(Window.partitionBy("category")).cast("int"),
        )
    )


def _filter_dataset(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("dataset") == name).drop("dataset")


def build_bundles(
    spark: SparkSession,
    landing_folder: str,
    options: BundleOptions | None = None,
    run_at: datetime | None = None,
) -> Bundles:
    """Build the time series, breakdowns, related searches and country comparison for every keyword group.

    A missing or empty source table yields an empty dataset and does not affect the others.
    """
    options, run_at = options or BundleOptions(), run_time(run_at)
    groups = read_landed(spark, landing_folder, "keyword_groups")
    bronze, countries, places, related_lists = (
        read_landed_or_empty(spark, landing_folder, name)
        for name in ("interest_bronze", "countries", "place_interest", "related_lists")
    )
    if options.timeframe != ALL_TIME:
        bronze = bronze.filter(
            in_lookback(
                parse_utc_timestamp(F.substring("date", 1, 10)),
                options.timeframe,
                run_at,
            )
        )
    geos = _series_geos(countries, options)
    points = series_points(bronze).join(geos, "geo")
    point_counts = count_series_points(bronze).join(geos, "geo")
    geo_interest = area_interest(places, options.areas(), "dataset")

    untagged_datasets = {
        "interest_over_time": _filter_dataset(points, "interest_over_time").drop(
            "country_name"
        )
    }
    untagged_datasets |= {
        name: _filter_dataset(geo_interest, name) for name in options.areas()
    }
    if options.related:
        related = (
            related_lists.filter(F.col("geo") == options.geo)
            .withColumn("keyword", normalize_term("keyword"))
            .distinct()
        )
        untagged_datasets["related_queries"] = related
        related_counts = related.select(
            "keyword",
            F.lit("related_queries").alias("dataset"),
            F.lit(1).alias("data_points"),
        )
        point_counts = union_by_name([point_counts, related_counts.distinct()])
    if options.comparison:
        untagged_datasets["multi_country_data"] = _filter_dataset(
            points, "multi_country_data"
        )

    metadata = get_tracked_keywords(groups).withColumns(
        {
            "geo": F.lit(options.geo),
            "timeframe": F.lit(options.timeframe),
            "collected_at": F.lit(run_at),
        }
    )
    datasets = {
        name: tag_category(df, groups) for name, df in untagged_datasets.items()
    }
    return Bundles(datasets, metadata, _summarize(point_counts, geo_interest, groups))


def build_company_snapshot(
    spark: SparkSession, landing_folder: str, home_geo: str = PRIMARY_GEO
) -> CompanySnapshot:
    """Build the time series and geographic breakdowns for every company. A missing table yields an empty section."""
    bronze, countries, places = (
        read_landed_or_empty(spark, landing_folder, name)
        for name in ("interest_bronze", "countries", "place_interest")
    )
    companies = read_landed(spark, landing_folder, "company_profiles")
    return company_snapshot(
        companies, series_points(bronze), countries, places, home_geo
    )
