"""Per-file summaries of snapshots. Each is computed within the file's row to avoid shuffling its trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import MISSING, join_names, fill_missing_text
from searchlens.sources.snapshots import all_trends, parse_days, payload_or_null


def _extract_first_entries(
    snapshots: DataFrame, days: Column, array_field: str, limit: int
) -> DataFrame:
    """Explode the first ``limit`` elements of ``array_field`` in each file's first payload into an ``entry`` column."""
    return (
        snapshots.select(
            "snapshot_id", "region", F.explode(F.slice(days, 1, 1)).alias("day")
        )
        .select(
            "snapshot_id",
            "region",
            payload_or_null(F.col("day"))[array_field].alias("entries"),
        )
        .withColumn("item_count", F.size("entries"))
        .select("*", F.posexplode(F.slice("entries", 1, limit)).alias("index", "entry"))
        .select(
            "snapshot_id",
            (F.col("index") + 1).alias("pos"),
            "region",
            "item_count",
            "entry",
        )
    )


def trending_digest(
    snapshots: DataFrame, limit: int = 15, related_limit: int = 3
) -> DataFrame:
    """Return each file's first ``limit`` trends in source order, with their categories and first related searches."""
    fields = (
        "query",
        "search_volume",
        "increase_percentage",
        "categories",
        "trend_breakdown",
    )
    entries = _extract_first_entries(
        snapshots, parse_days(F.col("body"), fields), "trending_searches", limit
    )
    return entries.withColumns(
        {
            "query": fill_missing_text("entry.query"),
            "search_volume": F.zeroifnull("entry.search_volume"),
            "increase_percentage": F.zeroifnull("entry.increase_percentage"),
            "categories": join_names("entry.categories.name", MISSING),
            "related": join_names(F.slice("entry.trend_breakdown", 1, related_limit)),
        }
    ).drop("entry")


def realtime_digest(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """Return each file's first ``limit`` real-time searches, with their traffic labels."""
    entries = _extract_first_entries(
        snapshots, parse_days(F.col("body"), ()), "realtime_searches", limit
    )
    text_cols = {
        name: fill_missing_text(f"entry.{name}")
        for name in ("query", "formatted_traffic")
    }
    return entries.withColumns(text_cols).drop("entry")


def trending_summary(snapshots: DataFrame) -> DataFrame:
    """Compute trend count, total volume and mean increase per file. Missing values and malformed files count as 0."""

    def sum_field(field: str) -> Column:
        return F.aggregate(
            f"trends.{field}",
            F.lit(0).cast("long"),
            lambda acc, value: acc + F.zeroifnull(value),
        )

    return (
        snapshots.withColumn(
            "days", parse_days(F.col("body"), ("search_volume", "increase_percentage"))
        )
        .withColumn("trends", all_trends(F.col("days")))
        .select(
            "snapshot_id",
            "region",
            F.size("trends").cast("long").alias("trend_count"),
            sum_field("search_volume").alias("total_volume"),
            F.zeroifnull(
                F.try_divide(sum_field("increase_percentage"), F.size("trends"))
            ).alias("avg_increase"),
            F.get("days", 0)["date"].alias("first_date"),
        )
    )


def _arrival_sort_key() -> Column:
    return F.struct("modified_at", "snapshot_id")


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot by ``modified_at``, breaking ties by ``snapshot_id``."""
    return snapshots.filter(
        F.col("snapshot_id")
        == snapshots.agg(F.max(_arrival_sort_key())["snapshot_id"]).scalar()
    )


def get_latest_snapshots_by_region(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per region, with its trend count. Only those files are parsed."""
    latest_by_region = snapshots.groupBy("region").agg(
        F.max(_arrival_sort_key()).alias("arrival")
    )
    latest_overall_id = latest_by_region.agg(F.max("arrival")["snapshot_id"]).scalar()
    return snapshots.join(
        latest_by_region.select("arrival.snapshot_id"), "snapshot_id", "left_semi"
    ).select(
        "region",
        "snapshot_id",
        "modified_at",
        (F.col("snapshot_id") == latest_overall_id).alias("newest_overall"),
        F.size(all_trends(parse_days(F.col("body"), ())))
        .cast("long")
        .alias("trend_count"),
    )
