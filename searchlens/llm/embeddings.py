"""Find near-duplicate embeddings by bucketing vectors into lattice cells and verifying their cosine similarity.

Edges are aggregated within each task, so individual pairs are never shuffled. Two vectors can collide in several hash
tables, so each carries all its cell keys and an edge is counted only at its first collision. Skewed cells are split
into tiles to spread the comparisons across tasks.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.components import find_component_roots, with_component
from searchlens.llm.ids import drop_ids, find_exact_duplicates, deduplicate_by_id
from searchlens.llm.lattice import LatticeHash
from searchlens.llm.ragged import Ragged, find_run_offsets
from searchlens.llm.tasks import Batches, map_batches
from searchlens.operators.joins import look_up, force_repartition
from searchlens.sources.scratch import materialize

_LANE_VECTORS = 256
_ROWS_PER_STEP = 2_048


def _normalize_vectors(embeddings: pa.Array) -> Ragged:
    """L2-normalize vectors in double precision, scaling by the largest magnitude first to avoid overflow."""
    vectors = Ragged.from_lists(embeddings)
    row_indices = vectors.owners
    values = vectors.values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), vectors.offsets[:-1])[row_indices]
    return Ragged(
        values / np.sqrt(Ragged(values**2, vectors.offsets).sums())[row_indices],
        vectors.offsets,
    )


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
    )


def _with_cells(
    vectors: DataFrame, lattice: LatticeHash, threshold: float
) -> DataFrame:
    radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
    width = lattice.tables * (1 + lattice.probes)

    def add_cell_keys(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            unit_vectors = _normalize_vectors(batch["embedding"])
            keys = np.empty((len(batch), width), np.int64)
            for dimensions in np.unique(unit_vectors.lengths).tolist():
                rows = np.flatnonzero(unit_vectors.lengths == dimensions)
                matrix = unit_vectors.take(rows).values.reshape(-1, dimensions)
                keys[rows] = lattice.cells(
                    matrix, batch["group"].to_numpy()[rows], radius
                ).reshape(-1, width)
            yield batch.append_column(
                "cells",
                Ragged(keys.ravel(), np.arange(len(batch) + 1) * width).to_lists(),
            )

    return map_batches(
        vectors, add_cell_keys, f"{vectors.schema.toDDL()}, cells array<long>"
    )


def _assign_tiles(vectors: DataFrame, keys_per_table: int) -> DataFrame:
    """Replicate vectors to comparison tiles, skipping cells that cannot produce a pair.

    A vector is on the build side (``is_host``) of its home cell and the probe side (``is_visitor``) of all its cells.
    """
    entries = vectors.select("vec_id", F.posexplode("cells").alias("place", "cell"))
    is_home = F.col("place") % keys_per_table == 0
    cell_counts = (
        entries.groupBy("cell")
        .agg(F.count_if(is_home).alias("hosts"), F.count("*").alias("visitors"))
        .filter("hosts > 0 AND visitors > 1")
    )
    num_rows, num_columns = (
        F.ceil(F.col(side) / _LANE_VECTORS) for side in ("hosts", "visitors")
    )
    row = F.pmod(F.xxhash64("vec_id"), num_rows)
    column = F.pmod(F.xxhash64("vec_id"), num_columns)
    probe_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    build_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    assignments = (
        look_up(entries, cell_counts, "cell")
        .withColumn(
            "tile",
            F.explode(
                F.when(is_home, F.array_union(build_tiles, probe_tiles)).otherwise(
                    probe_tiles
                )
            ),
        )
        .select(
            "vec_id",
            F.xxhash64("cell", "tile").alias("tile"),
            F.floor(F.col("place") / keys_per_table).alias("table"),
            (is_home & (F.floor(F.col("tile") / num_columns) == row)).alias("is_host"),
            (F.col("tile") % num_columns == column).alias("is_visitor"),
        )
    )
    return force_repartition(
        assignments.join(vectors.drop("group"), "vec_id"), "tile"
    ).sortWithinPartitions("tile")


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    remainder = []
    for chunk in _split_batches(batches):
        batch = pa.concat_batches([*remainder, chunk])
        last_tile_start = find_run_offsets(batch["tile"].to_numpy())[-2]
        remainder = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from remainder


def _find_similar_pairs(batch: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the build and probe row indices of pairs in each tile that meet the threshold, including self-pairs."""
    unit_vectors = _normalize_vectors(batch["embedding"])
    pairs = []
    is_build, is_probe = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("is_host", "is_visitor")
    )
    for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy()).tolist()):
        tile = unit_vectors.values[
            unit_vectors.offsets[start] : unit_vectors.offsets[end]
        ].reshape(end - start, -1)
        build_rows = np.flatnonzero(is_build[start:end])
        probe_rows = np.flatnonzero(is_probe[start:end])
        build_matches, probe_matches = np.nonzero(
            tile[build_rows] @ tile[probe_rows].T >= threshold
        )
        pairs.append(
            start + np.array([build_rows[build_matches], probe_rows[probe_matches]])
        )
    return np.concatenate(pairs, axis=1)


def _deduplicate_pairs(
    batch: pa.RecordBatch, pairs: np.ndarray, num_tables: int
) -> np.ndarray:
    """Keep each pair only in the first hash table where it collides.

    If each vector probes the other's home cell, keep the pair with the smaller id on the build side.
    """
    cells = batch["cells"].flatten().to_numpy().reshape(len(batch), num_tables, -1)
    ids = batch["vec_id"].to_numpy()
    tables = batch["table"].to_numpy()
    deduped = []
    for table in range(num_tables):
        build_rows, probe_rows = pairs
        forward_hit = (cells[probe_rows, table] == cells[build_rows, table, :1]).any(
            axis=1
        )
        reverse_hit = (cells[build_rows, table] == cells[probe_rows, table, :1]).any(
            axis=1
        )
        deduped.append(
            pairs[
                :,
                (tables[build_rows] == table)
                & (~reverse_hit | (ids[build_rows] < ids[probe_rows])),
            ]
        )
        pairs = pairs[:, ~(forward_hit | reverse_hit)]
    return np.concatenate(deduped, axis=1)


def _summarize_links(batch: pa.RecordBatch, edges: np.ndarray) -> pa.RecordBatch:
    """Return each connected vector's degree (``n_links``) and its component's smallest id, both local to the batch."""
    ids, nodes = np.unique(batch["vec_id"].to_numpy(), return_inverse=True)
    src = nodes[edges].ravel()
    dst = nodes[edges[::-1]].ravel()
    degrees = np.bincount(
        src, batch["copies"].to_numpy()[edges[::-1]].ravel(), len(ids)
    ).astype(np.int64)
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return pa.record_batch(
        {"vec_id": ids, "n_links": degrees, "root": ids[roots]}
    ).filter(pa.array(degrees > 0))


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.98, lattice: LatticeHash = LatticeHash()
) -> DataFrame:
    """Cluster vectors by connecting those with the same label and a cosine similarity of at least ``threshold``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label`` columns. Returns each id with ``n_links`` (its
    degree), ``component_id`` (the smallest id in its component) and ``kept`` (whether it is that smallest id). There
    are no false positives. With the default hash, recall is over 99% at the threshold and higher for closer pairs.

    A vector has no edges if its label is null, or if it is null, empty, zero or contains a null or non-finite value.
    Vectors of different dimensions are not compared, and exact duplicates are always connected. Null and duplicate ids
    are resolved by ``deduplicate_by_id``.
    """
    df = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding", "label"),
        "vec_id",
        "embedding",
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = df.filter(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.array(
        *(F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    )
    duplicates = materialize(
        find_exact_duplicates(valid.select("vec_id", digest.alias("digest")), "vec_id"),
        "copies",
    )
    duplicate_counts = duplicates.groupBy("original").count().toDF("vec_id", "further")
    distinct = drop_ids(valid, duplicates, "vec_id").join(
        duplicate_counts, "vec_id", "left"
    )
    distinct = distinct.select(
        "vec_id", "embedding", F.xxhash64("label"), F.zeroifnull("further") + 1
    )
    vectors = _with_cells(
        distinct.toDF("vec_id", "embedding", "group", "copies"), lattice, threshold
    )

    def compare_within_tiles(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            yield _summarize_links(
                batch,
                _deduplicate_pairs(
                    batch, _find_similar_pairs(batch, threshold), lattice.tables
                ),
            )

    tiles = _assign_tiles(materialize(vectors, "vectors"), 1 + lattice.probes)
    summaries = materialize(
        map_batches(
            tiles, compare_within_tiles, "vec_id long, n_links long, root long"
        ),
        "links",
    )
    roots = find_component_roots(
        summaries.select("vec_id", "root").union(duplicates), "vec_id"
    )
    degrees = (
        summaries.drop("root")
        .union(duplicate_counts)
        .groupBy("vec_id")
        .sum("n_links")
        .toDF("original", "n_links")
    )
    id_map = df.join(duplicates, "vec_id", "left").select(
        "vec_id", F.coalesce("original", "vec_id").alias("original")
    )
    nodes = look_up(id_map, degrees, "original", "left").select(
        "vec_id", F.zeroifnull("n_links").alias("n_links")
    )
    return with_component(nodes, roots, "vec_id").withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )
