"""Graph algorithms on related searches: reachability from seed keywords, and connected components (niches).

Both jobs iterate until convergence. Each pass is checkpointed to the shared scratch folder, which keeps query plans
short and limits recomputation after an executor failure to the current pass.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.arrays import coalesce_to_empty
from searchlens.functions.text import normalize_term
from searchlens.operators.frames import union_by_name
from searchlens.operators.joins import filter_by_keys, look_up
from searchlens.sources import files
from searchlens.sources.scratch import (
    materialize,
    create_scratch_folder,
    write_with_metrics,
)

_HOPS_PER_PASS = 3


def _distinct_terms(df: DataFrame) -> DataFrame:
    return (
        df.select(normalize_term("keyword").alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )


def related_links(related_lists: DataFrame) -> DataFrame:
    """Return distinct, normalized edges from a keyword (``source``) to each other term in its lists (``target``)."""
    queries = F.concat(
        coalesce_to_empty("top_queries.query"),
        coalesce_to_empty("rising_queries.query"),
    )
    return (
        related_lists.select(
            normalize_term("keyword").alias("source"), F.explode(queries).alias("query")
        )
        .select("source", normalize_term("query").alias("target"))
        .filter(
            (F.col("source") != "")
            & (F.col("target") != "")
            & (F.col("source") != F.col("target"))
        )
        .distinct()
    )


def _advance_one_hop(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    joined = look_up(edges, frontier.withColumnRenamed("term", "source"), "source")
    return joined.select(
        F.col("target").alias("term"), (F.col("hops") + 1).alias("hops"), "seed"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("term")
        .agg(F.min(F.struct("hops", "seed")).alias("best"))
        .select("term", "best.*")
    )


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, visited: DataFrame
) -> DataFrame:
    """Find paths to unvisited terms within ``_HOPS_PER_PASS`` hops. All hops reuse one shuffle of the edges."""
    paths = []
    for _ in range(_HOPS_PER_PASS):
        frontier = _keep_shortest_paths(_advance_one_hop(frontier, edges))
        paths.append(frontier)
    return union_by_name(paths).join(visited.select("term"), "term", "left_anti")


def related_query_reach(related_lists: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find every term reachable through related searches from ``seeds.keyword``.

    ``hops`` is the shortest distance from any seed, and ``seed`` is the smallest seed at that distance. Most terms
    are leaf nodes with no list of their own. The breadth-first search excludes them, and a final hop adds them.
    """
    spark = related_lists.sparkSession
    folder = create_scratch_folder(spark, "reach")
    edges = related_links(related_lists)
    internal_edges = materialize(
        filter_by_keys(edges, _distinct_terms(related_lists), "target"), "links"
    )

    frontier = _distinct_terms(seeds).select(
        "term", F.lit(0).alias("hops"), F.col("term").alias("seed")
    )
    frontier = _keep_shortest_paths(
        frontier.unionByName(_expand_frontier(frontier, internal_edges, frontier))
    )
    checkpoint_paths = []
    for depth in itertools.count(_HOPS_PER_PASS, _HOPS_PER_PASS):
        checkpoint_paths.append(files.join(folder, f"hops-{depth}"))
        frontier, metrics = write_with_metrics(
            frontier, checkpoint_paths[-1], farthest=F.max("hops")
        )
        visited = spark.read.schema(frontier.schema).parquet(*checkpoint_paths)
        if metrics["farthest"] != depth:
            break
        frontier = _keep_shortest_paths(
            _expand_frontier(
                frontier.filter(F.col("hops") == depth), internal_edges, visited
            )
        )
    return _keep_shortest_paths(visited.unionByName(_advance_one_hop(visited, edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbor, if it is smaller."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return look_up(edges, min_neighbors, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        look_up(edges, min_neighbors, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``term`` to its ``root``, the smallest term in its component. Roots have no row of their own.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
    converges quickly even on long chains, never increases the edge count, and never collects adjacency lists.
    """
    folder = create_scratch_folder(links.sparkSession, "components")
    edges = (
        links.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
        .distinct()
    )
    previous_fingerprint = None
    for step in itertools.count():
        edges, fingerprint = write_with_metrics(
            edges,
            files.join(folder, f"pass-{step}"),
            edges=F.count("*"),
            checksum=F.bit_xor(F.xxhash64("high", "low")),
        )
        if fingerprint == previous_fingerprint or not fingerprint["edges"]:
            break
        previous_fingerprint = fingerprint
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("high").alias("term"), F.col("low").alias("root"))


def related_keyword_niches(related_lists: DataFrame) -> DataFrame:
    """Group keywords into niches (connected components), each labeled with its smallest keyword."""
    keywords = _distinct_terms(related_lists)
    roots = connected_components(
        filter_by_keys(related_links(related_lists), keywords, "target")
    )
    sizes = roots.groupBy(F.col("root").alias("niche")).agg(
        F.count("*").alias("others")
    )
    members = (
        keywords.join(roots, "term", "left")
        .select("term", F.coalesce("root", "term"))
        .toDF("keyword", "niche")
    )
    niche_size = (F.zeroifnull("others") + 1).alias("niche_size")
    return look_up(members, sizes, "niche", "left").select(
        "keyword", "niche", niche_size
    )
