"""Find the most correlated series with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Correlation is the cosine similarity of centred series, so random hyperplanes tend to hash correlated series to the
same bucket (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Each of several hash tables
partitions a geo into enough buckets (the ``cell`` column) to keep them small, and series are compared only within
blocks of bounded size. The cost is linear in the number of series.

The functions that run on executors are closures, so they work without this package being installed there.
"""

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.operators.joins import join_null_safe, force_repartition
from searchlens.operators.ranking import top_n_rows
from searchlens.operators.signals import monthly_means
from searchlens.schemas import SERIES_KEY
from searchlens.sources.scratch import materialize

_MAX_HYPERPLANES = 48
_CELLS_PER_BLOCK = 2


def monthly_profiles(points: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return each series' ordered monthly means over the given years, excluding incomplete and constant series."""
    points_in_range = points.filter(
        F.col("date").between(date(first_year, 1, 1), date(last_year, 12, 31))
    )
    return (
        monthly_means(points_in_range)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "mean")))["mean"].alias(
                "profile"
            )
        )
        .filter(F.size("profile") == 12 * (last_year - first_year + 1))
        .filter(F.array_min("profile") < F.array_max("profile"))
    )


def _compute_lsh_signatures(num_tables: int, profile_length: int, seed: int) -> Column:
    """Compute one signature per hash table, where each bit records which side of a hyperplane the profile lies on.

    The normal vectors are orthogonal and each sums to zero, so profiles need no centring before projection. An extra
    first table has no hyperplanes. It splits a geo into random blocks, giving every series a full set of candidates.
    """
    num_planes = min(profile_length - 1, _MAX_HYPERPLANES)
    directions = np.random.default_rng(seed).standard_normal(
        (num_tables, profile_length, num_planes)
    )
    planes = np.linalg.qr(directions - directions.mean(axis=1, keepdims=True))[0]

    @F.arrow_udf("array<bigint>")
    def hash_profiles(profiles: pa.Array) -> pa.Array:
        vectors = profiles.flatten().to_numpy().reshape(len(profiles), profile_length)
        signatures = (vectors @ planes > 0) @ (1 << np.arange(num_planes))
        return pa.ListArray.from_arrays(
            np.arange(len(profiles) + 1) * num_tables, signatures.T.ravel()
        )

    return F.array_prepend(hash_profiles("profile"), F.lit(0).cast("long"))


def _assign_blocks(
    profiles: DataFrame, signatures: Column, block_rows: int
) -> DataFrame:
    """Replicate each profile to one ``block`` per hash table. Oversized buckets are salted across several blocks."""
    num_buckets = F.ceil(
        F.pow(2, F.ceil(F.log2(F.col("series") * _CELLS_PER_BLOCK / block_rows)))
    )
    bucket_ids = F.transform(
        "signatures",
        lambda signature, table_id: F.xxhash64(table_id, signature % num_buckets),
    )
    geo_sizes = profiles.groupBy("geo").agg(F.count("*").alias("series"))
    bucketed = join_null_safe(
        profiles.withColumn("signatures", signatures), geo_sizes, ["geo"]
    ).select(*SERIES_KEY, "profile", F.explode(bucket_ids).alias("cell"))
    block_counts = bucketed.groupBy("geo", "cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("keyword", "cell"), "blocks")
    return join_null_safe(bucketed, block_counts, ["geo", "cell"]).withColumn(
        "block", block_id
    )


def _make_block_top_k_search(limit: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that finds each series' ``limit`` most correlated neighbours within a block."""

    def find_top_k(block: pa.Table) -> pa.Table:
        block = block.sort_by("keyword")
        num_rows = block.num_rows
        vectors = (
            block["profile"].combine_chunks().flatten().to_numpy().reshape(num_rows, -1)
        )
        vectors = vectors - vectors.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        correlations = vectors @ vectors.T
        np.fill_diagonal(correlations, -np.inf)
        k = min(limit, num_rows - 1)
        row_indices = np.repeat(np.arange(num_rows), k)
        neighbour_indices = np.argpartition(correlations, num_rows - k - 1, axis=1)[
            :, num_rows - k :
        ].ravel()
        return pa.table(
            {
                "keyword": block["keyword"].take(row_indices),
                "geo": block["geo"].take(row_indices),
                "neighbour": block["keyword"].take(neighbour_indices),
                "correlation": correlations[row_indices, neighbour_indices].clip(-1, 1),
            }
        )

    return find_top_k


def find_nearest_profiles(
    profiles: DataFrame,
    length: int,
    limit: int = 5,
    *,
    num_tables: int = 8,
    block_rows: int = 1024,
    seed: int = 7
) -> DataFrame:
    """Find the ``limit`` most correlated neighbours in the same geo for each ``profile`` of the given length.

    Correlations are exact, but the neighbour search is approximate. Increase ``num_tables`` or ``block_rows`` to
    improve recall. ``profiles`` is read more than once.
    """
    keys = ("geo", "cell", "block")
    candidates = (
        force_repartition(
            _assign_blocks(
                profiles, _compute_lsh_signatures(num_tables, length, seed), block_rows
            ),
            *keys
        )
        .groupBy(*keys)
        .applyInArrow(
            _make_block_top_k_search(limit),
            "keyword string, geo string, neighbour string, correlation double",
        )
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "neighbour")
        .agg(F.max("correlation").alias("correlation"))
    )
    nearest = top_n_rows(
        candidates, [F.desc("correlation"), "neighbour"], limit, per=SERIES_KEY
    )
    return nearest.select(*SERIES_KEY, "rank", "neighbour", "correlation")


def similar_series(
    points: DataFrame, first_year: int, last_year: int, limit: int = 5
) -> DataFrame:
    """Find each series' most correlated keywords in the same geo, based on monthly means over the given years."""
    profiles = materialize(monthly_profiles(points, first_year, last_year), "profiles")
    return find_nearest_profiles(profiles, 12 * (last_year - first_year + 1), limit)
