"""Queries over daily searches, news stories, category trees and the seed lists built from them."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import daily, taxonomy
from searchlens.operators.frames import union_by_name
from searchlens.operators.taxonomy import Selection
from searchlens.plans.seed_lists import (
    SeedListOptions,
    export_taxonomy,
    find_category_ids,
    save_category_research,
    save_seed_lists,
)
from searchlens.reporting import report
from searchlens.sources.landing import read_landed
from searchlens.sources.scratch import create_scratch_folder
from searchlens.sources.trees import flatten_trees


def _read_ranked_searches(
    spark: SparkSession, folder: str, countries: Collection[str] | None = None
) -> DataFrame:
    return daily.ranked_searches(resolve_countries(spark, folder, countries))


def _read_category_trees(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "category_trees")


def _read_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_trees(_read_category_trees(spark, folder)).drop(
        "parent_id", "parent_name"
    )


def resolve_countries(
    spark: SparkSession, folder: str, countries: Collection[str] | None = None
) -> DataFrame:
    """Return the daily lists with country codes for ``countries`` (default: all known countries)."""
    daily_lists = read_landed(spark, folder, "daily_trending")
    country_lookup = read_landed(spark, folder, "countries")
    return daily.resolve_countries(daily_lists, country_lookup, countries)


def unknown_countries(
    spark: SparkSession, folder: str, countries: Collection[str] | None = None
) -> DataFrame:
    """Count the skipped daily lists for each unknown country name."""
    daily_lists = read_landed(spark, folder, "daily_trending")
    country_lookup = read_landed(spark, folder, "countries")
    return daily.unknown_countries(daily_lists, country_lookup, countries)


def ingest_daily_trending(
    spark: SparkSession, folder: str, countries: Collection[str] | None = None
) -> DataFrame:
    """Return ranked daily searches for ``countries`` (default: all known countries), and log unknown names."""
    report(
        "unknown_countries",
        unknown_countries(spark, folder, countries),
        level=logging.WARNING,
    )
    return _read_ranked_searches(spark, folder, countries)


def ingest_realtime_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per real-time news story, flagging the first ten of each fetch as headlines."""
    return daily.realtime_stories(read_landed(spark, folder, "realtime_fetches"))


def trends_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count searches per run and country, numbering the countries in first-seen order."""
    return daily.trends_per_country(_read_ranked_searches(spark, folder))


def countries_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's search count and its list of countries in first-seen order."""
    return daily.countries_covered(_read_ranked_searches(spark, folder))


def top_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten searches per country for the first three countries in each run."""
    return daily.top_per_country(_read_ranked_searches(spark, folder))


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten most frequent words in the daily searches, then filter out short words."""
    return daily.word_frequency(_read_ranked_searches(spark, folder))


def cross_country_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find searches that trend in multiple countries on the same day."""
    return daily.cross_country_terms(_read_ranked_searches(spark, folder))


def scan_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each fetched tree: loaded, empty or malformed."""
    return taxonomy.tree_statuses(_read_category_trees(spark, folder))


def flatten_taxonomy(
    spark: SparkSession, folder: str, max_depth: int | None = None
) -> DataFrame:
    """Flatten the category trees into a table of paths, and log trees with no categories."""
    trees = _read_category_trees(spark, folder)
    report("skipped_trees", taxonomy.skipped_trees(trees), level=logging.WARNING)
    return flatten_trees(trees, max_depth)


def taxonomy_search(
    spark: SparkSession,
    folder: str,
    pattern: str = "fashion|foot.?wear",
    *,
    literal: bool = False
) -> DataFrame:
    """Find categories whose path matches ``pattern`` as a regex, or as a substring if ``literal`` is set."""
    return taxonomy.search_categories(
        _read_category_paths(spark, folder), pattern, literal=literal
    )


def taxonomy_retail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retail-related categories."""
    return taxonomy.retail_categories(_read_category_paths(spark, folder))


def taxonomy_lookup(
    spark: SparkSession, folder: str, name: str = "Shopping"
) -> DataFrame:
    """Return the top-level categories and those that match ``name`` exactly."""
    return taxonomy.lookup_categories(_read_category_paths(spark, folder), name)


def taxonomy_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tree's categories in outline order."""
    return taxonomy.outline(_read_category_trees(spark, folder))


def taxonomy_depth_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the categories at each depth of each tree, with a total per tree."""
    return taxonomy.depth_counts(_read_category_trees(spark, folder))


def category_research(
    spark: SparkSession, folder: str, max_depth: int = 2, keyword: str = "fashion"
) -> DataFrame:
    """Return retail categories up to ``max_depth`` and ``keyword`` matches, each with an outline and depth counts."""
    trees = _read_category_trees(spark, folder)
    output_folder = create_scratch_folder(spark, "exports")
    selections = {
        "retail": Selection(max_depth, retail_only=True),
        keyword: Selection(keyword=keyword),
    }
    return union_by_name(
        save_category_research(
            trees, output_folder, selection, name, formats=()
        ).select(F.lit(name).alias("selection"), "*")
        for name, selection in selections.items()
    )


def taxonomy_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories that were added, removed, renamed or moved between consecutive fetches."""
    return taxonomy.tree_changes(_read_category_trees(spark, folder))


def taxonomy_export(
    spark: SparkSession, folder: str, max_depth: int | None = 2, label: str = "upper"
) -> DataFrame:
    """Export the trees up to ``max_depth`` as CSV and JSON, and return the reloaded CSV."""
    output_folder = create_scratch_folder(spark, "exports")
    return export_taxonomy(
        _read_category_trees(spark, folder), output_folder, Selection(max_depth), label
    ).categories


def seed_list_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Save every run's seed list as JSON and CSV, and return the saved summaries."""
    return save_seed_lists(
        spark, folder, create_scratch_folder(spark, "exports")
    ).summary.drop("generated_at")


def seed_list_reload(
    spark: SparkSession, folder: str, text: str = "shopping"
) -> DataFrame:
    """Save the taxonomies as JSON seed lists, and find the IDs of categories matching ``text`` in the saved files."""
    options = SeedListOptions(sources=["category_trees"], formats=["json"])
    return find_category_ids(
        save_seed_lists(
            spark, folder, create_scratch_folder(spark, "exports"), options
        ),
        text,
    )
