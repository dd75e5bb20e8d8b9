"""Cluster series by seasonal profile, so that inventory and campaigns can be planned per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.schemas import SERIES_KEY
from searchlens.sources.scratch import materialize


def year_profiles(points: DataFrame) -> DataFrame:
    """Return each series' mean per calendar month, normalised by its highest monthly mean.

    Series that are missing a month or are all zero have no seasonal profile and are excluded.
    """
    max_mean = F.col("highest")
    return (
        points.groupBy(*SERIES_KEY, F.month("date").alias("month"))
        .agg(F.avg("interest_value").alias("mean"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "mean")))["mean"].alias(
                "means"
            )
        )
        .withColumn("highest", F.array_max("means"))
        .filter((F.size("means") == 12) & (max_mean > 0))
        .select(
            *SERIES_KEY,
            F.array_position("means", max_mean).cast("int").alias("peak_month"),
            F.transform("means", lambda mean: mean / max_mean).alias("profile"),
        )
    )


def cluster_by_seasonality(
    points: DataFrame, num_clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Run k-means on ``year_profiles`` to assign each series to one of at most ``num_clusters`` clusters."""
    profiles = materialize(year_profiles(points), "year-profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        # The default solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            maxIter=50,
            tol=0.005,
            seed=seed,
            solver="row",
            predictionCol="cluster",
        )
        clustered = kmeans.fit(profiles).transform(profiles)
    return clustered.select(*SERIES_KEY, "peak_month", "cluster")
