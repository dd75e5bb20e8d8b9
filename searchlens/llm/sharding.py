"""Deterministically shuffle documents into shards whose row counts differ by at most one.

Documents get zero-based row numbers in id order, and a keyed Feistel network permutes those numbers. Shuffled position
``p`` maps to slot ``p // shards`` of shard ``p % shards``. This needs no sort on random keys and no stored ordering:
the row count and seed are enough to compute the mapping between rows and slots in either direction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.hashing import seeded_hash
from searchlens.llm.ids import (
    id_bitmaps,
    id_block,
    deduplicate_by_id,
    unused_column_name,
    with_exclusive_prefix_sum,
)
from searchlens.llm.tasks import ship_library
from searchlens.sources.scratch import materialize

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``.

    The Feistel network's domain is rounded up to a power of four. Cycle walking reapplies it until the result is in
    range, which takes fewer than four passes on average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").
    """

    size: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(
            row_numbers, seeded_hash(np.arange(_FEISTEL_ROUNDS), self.seed)
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(
            positions, seeded_hash(np.arange(_FEISTEL_ROUNDS), self.seed)[::-1]
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (seeded_hash(right, key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` within it, contiguous from 0, replacing any such columns.

    The result depends only on the set of ids and the seed, not on texts, files or partitions, so duplicate texts are
    distributed like any others. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    ship_library(docs.sparkSession)
    docs = deduplicate_by_id(docs)
    bitmaps = id_bitmaps(docs, "doc_id").withColumn("rows", F.bit_count("bits"))
    bitmaps = materialize(
        with_exclusive_prefix_sum(bitmaps, ["block"], "rows", "before"), "numbers"
    )
    permutation = Permutation(bitmaps.agg(F.sum("rows")).first()[0] or 0, seed)

    @F.arrow_udf("long")
    def position_of(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    block, bits, offset, position = (
        unused_column_name(docs, name)
        for name in ("block", "bits", "before", "position")
    )
    prefix_bits = F.call_function(
        "shiftleft", F.col(bits), (63 - F.pmod("doc_id", F.lit(64))).cast("int")
    )
    shard_columns = {
        "shard": (F.col(position) % shards).cast("int"),
        "slot": F.expr(f"{position} div {shards}"),
    }
    return (
        docs.join(
            bitmaps.drop("rows").toDF(block, bits, offset),
            id_block("doc_id") == F.col(block),
        )
        .withColumn(position, position_of(F.col(offset) + F.bit_count(prefix_bits) - 1))
        .withColumns(shard_columns)
        .drop(block, bits, offset, position)
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int, seed: int = 0, part_rows: int = 4_096
) -> DataFrame:
    """Write the shuffled documents to a new folder and read them back, with the columns from ``assign_shards``.

    The Parquet file in ``shard=S/part=P`` holds ``part_rows`` slots in order, starting at ``P * part_rows``. Parts are
    written by different tasks, so a low shard count does not limit write parallelism.
    """
    sharded = assign_shards(docs, shards, seed)
    part_col = unused_column_name(sharded, "part")
    parts = sharded.withColumn(part_col, F.expr(f"slot div {part_rows}"))
    ordered = parts.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    ordered.write.partitionBy("shard", part_col).parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(parts.schema).parquet(folder).drop(part_col)
