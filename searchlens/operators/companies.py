"""Search interest views for companies tracked by keyword, computed for all companies at once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import normalize_term
from searchlens.operators.joins import (
    join_null_safe,
    filter_by_keys,
    keep_latest_request,
)
from searchlens.operators.places import area_interest
from searchlens.operators.scope import multi_country_series
from searchlens.schemas import PRIMARY_GEO, SERIES_KEY, WORLDWIDE


@dataclass(frozen=True)
class CompanySnapshot:
    """Time series and geographic breakdowns per company. All sections share the same schema, even when empty."""

    timeseries: DataFrame
    breakdowns: DataFrame

    def sections(self) -> dict[str, DataFrame]:
        """Return one DataFrame per section: time series, home-country regions and cities, and countries worldwide."""
        geo_sections = {
            name: self.breakdowns.filter(F.col("section") == name)
            for name in _areas(PRIMARY_GEO)
        }
        return {"timeseries": self.timeseries} | geo_sections

    def combined(self) -> DataFrame:
        """Return the union of all four sections."""
        return self.timeseries.unionByName(self.breakdowns)


def _areas(home_geo: str) -> dict[str, tuple[str, str]]:
    return {
        "by_region": (home_geo, "REGION"),
        "by_city": (home_geo, "CITY"),
        "by_country": (WORLDWIDE, "COUNTRY"),
    }


def _select_company_profiles(companies: DataFrame) -> DataFrame:
    return companies.select(
        "company", "category", normalize_term("keyword").alias("keyword")
    )


def _filter_company_keywords(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Filter to company keywords. If ``companies`` is small enough to broadcast, Spark filters before deduplicating."""
    return filter_by_keys(
        df, _select_company_profiles(companies).select("keyword"), "keyword"
    )


def company_snapshot(
    companies: DataFrame,
    points: DataFrame,
    countries: DataFrame,
    places: DataFrame,
    home_geo: str = PRIMARY_GEO,
) -> CompanySnapshot:
    """Return each company's series in the comparison countries and its latest region, city and country breakdowns."""
    series = multi_country_series(
        _filter_company_keywords(points, companies), countries
    ).withColumns(
        {
            "section": F.lit("timeseries"),
            "place": F.col("country_name"),
            "geo_code": F.lit(None).cast("string"),
        }
    )

    breakdowns = _filter_company_keywords(
        area_interest(places, _areas(home_geo), "section"), companies
    ).withColumns({"place": F.col("geo_name"), "date": F.lit(None).cast("date")})

    def join_companies(df: DataFrame) -> DataFrame:
        return df.join(_select_company_profiles(companies), "keyword").select(
            "company",
            "category",
            "section",
            "geo",
            "place",
            "geo_code",
            "date",
            "interest_value",
        )

    return CompanySnapshot(
        join_companies(series),
        join_companies(keep_latest_request(breakdowns, ["keyword", "section"])),
    )


def share_of_search(companies: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each company's share of monthly search interest among the companies in its category, per geo."""
    monthly = (
        _filter_company_keywords(points, companies)
        .groupBy(*SERIES_KEY, F.trunc("date", "month").alias("month"))
        .agg(F.avg("interest_value").alias("avg_interest"))
        .join(_select_company_profiles(companies), "keyword")
    )
    peer_keys = ("category", "geo", "month")
    peers = monthly.groupBy(*peer_keys).agg(
        F.count("*").alias("peer_count"), F.sum("avg_interest").alias("peer_total")
    )
    share = F.try_divide("avg_interest", "peer_total").alias("share")
    return join_null_safe(monthly, peers, peer_keys).select(
        "company", "geo", "month", "category", "avg_interest", "peer_count", share
    )
