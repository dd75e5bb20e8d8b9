"""Store token IDs in flat binary shards, with constant-time lookup by document ID.

A store is a directory containing:

- ``shard-N.bin``: raw little-endian token IDs, with documents sorted by ascending ID across all shards.
- ``index-N.mph``: the index partition for document IDs that hash to N. It holds the pilots of a minimal perfect hash,
  followed by one ``INDEX_ENTRY_DTYPE`` entry per slot. Entries store a fingerprint instead of the document ID, so
  lookups of unknown IDs have a false positive rate of about one in four billion.
- ``manifest.json``: the token dtype and the size of each file. It is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm import storage
from searchlens.llm.hashing import seeded_hash
from searchlens.llm.ids import deduplicate_by_id
from searchlens.llm.perfect_hash import (
    PILOT_DTYPE,
    find_pilots,
    find_slots,
    pilot_count,
)
from searchlens.llm.ragged import Ragged, lengths_to_offsets, find_run_offsets
from searchlens.llm.tasks import (
    Batches,
    rows_to_batches,
    iter_rows,
    map_batches,
    split_text_blocks,
)
from searchlens.llm.tokens import Vocabulary
from searchlens.sources import files
from searchlens.sources.scratch import materialize

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<i8"), ("length", "<u4")]
)

_PART_SEED, _FINGERPRINT_SEED = 2 << 40, 3 << 40
_ITEMS_PER_READ = 4_096
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, length long"
_FETCHED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def _shard_file(directory: str, shard_id: int) -> str:
    return files.join(directory, f"shard-{shard_id:06d}.bin")


def _index_file(directory: str, partition_id: int) -> str:
    return files.join(directory, f"index-{partition_id:06d}.mph")


def _assign_index_parts(doc_ids: np.ndarray, num_partitions: int) -> np.ndarray:
    return (seeded_hash(doc_ids, _PART_SEED) % np.uint64(num_partitions)).astype(
        np.int64
    )


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return seeded_hash(doc_ids, _FINGERPRINT_SEED).astype(np.uint32)


def _with_part(df: DataFrame, num_partitions: int) -> DataFrame:
    def add_partition_column(batches: Batches) -> Batches:
        return (
            batch.append_column(
                "part",
                pa.array(
                    _assign_index_parts(batch["doc_id"].to_numpy(), num_partitions)
                ),
            )
            for batch in batches
        )

    return map_batches(df, add_partition_column, f"{df.schema.toDDL()}, part long")


def _group_indices_by_value(values: np.ndarray) -> Ragged:
    """Return the indices at which each distinct value occurs."""
    order = np.argsort(values, kind="stable")
    return Ragged(order, find_run_offsets(values[order]))


def _read_items(
    file: pa.NativeFile, byte_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the items at ``indices`` from an array stored in a file, coalescing nearby reads."""
    items = np.empty(len(indices), dtype)
    for group in _group_indices_by_value(indices // _ITEMS_PER_READ):
        first = int(indices[group].min())
        last = int(indices[group].max())
        buffer = file.read_at(
            (last - first + 1) * dtype.itemsize, byte_offset + first * dtype.itemsize
        )
        items[group] = np.frombuffer(buffer, dtype)[indices[group] - first]
    return items


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. Use ``get`` in data loaders without Spark, and ``fetch`` for bulk lookups with Spark."""

    folder: str
    dtype: np.dtype
    shard_tokens: list[int]
    index_slots: list[int]

    @classmethod
    def open(cls, directory: str) -> "TokenStore":
        """Open a fully written store by reading its manifest."""
        with storage.open_file(files.join(directory, "manifest.json")) as file:
            manifest = json.loads(file.read())
        return cls(
            directory,
            np.dtype(manifest["dtype"]),
            manifest["shard_tokens"],
            manifest["index_slots"],
        )

    def _locate(self, doc_ids: np.ndarray) -> pa.RecordBatch:
        entries = np.zeros(len(doc_ids), INDEX_ENTRY_DTYPE)
        is_found = np.zeros(len(doc_ids), bool)
        partition_ids = _assign_index_parts(doc_ids, len(self.index_slots))
        for rows in _group_indices_by_value(partition_ids):
            if num_slots := self.index_slots[partition_ids[rows[0]]]:
                with storage.open_file(
                    _index_file(self.folder, partition_ids[rows[0]])
                ) as file:
                    slots = find_slots(
                        doc_ids[rows],
                        num_slots,
                        lambda indices: _read_items(file, 0, PILOT_DTYPE, indices),
                    )
                    entries[rows] = _read_items(
                        file,
                        pilot_count(num_slots) * PILOT_DTYPE.itemsize,
                        INDEX_ENTRY_DTYPE,
                        slots,
                    )
                is_found[rows] = entries["fingerprint"][rows] == _fingerprints(
                    doc_ids[rows]
                )
        locations = {
            name: entries[name][is_found].astype(np.int64)
            for name in ("shard", "offset", "length")
        }
        return pa.record_batch({"doc_id": doc_ids[is_found]} | locations)

    def _read(self, file: pa.NativeFile, location: dict) -> bytes:
        num_bytes = location["length"] * self.dtype.itemsize
        if (
            len(
                packed_ids := file.read_at(
                    num_bytes, location["offset"] * self.dtype.itemsize
                )
            )
            < num_bytes
        ):
            raise EOFError(f"{_shard_file(self.folder, location['shard'])} is cut off.")
        return packed_ids

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Reads one pilot, one index entry and the tokens."""
        for location in self._locate(np.array([doc_id], np.int64)).to_pylist():
            with storage.open_file(_shard_file(self.folder, location["shard"])) as file:
                return np.frombuffer(self._read(file, location), self.dtype)
        return None

    def fetch(self, doc_ids_df: DataFrame) -> DataFrame:
        """Return the packed ``ids`` and global ``start`` offset for each distinct requested ``doc_id`` in the store."""
        keys_df = doc_ids_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        partitioned_df = (
            _with_part(keys_df, len(self.index_slots))
            .repartition("part")
            .sortWithinPartitions("part")
        )

        def locate_documents(batches: Batches) -> Batches:
            return (self._locate(batch["doc_id"].to_numpy()) for batch in batches)

        def read_documents(locations: Iterator[dict]) -> Iterator[dict]:
            shard_offsets = lengths_to_offsets(np.array(self.shard_tokens, np.int64))
            for shard_id, shard_locations in groupby(
                locations, lambda location: location["shard"]
            ):
                with storage.open_file(_shard_file(self.folder, shard_id)) as file:
                    for location in shard_locations:
                        yield location | {
                            "start": shard_offsets[shard_id] + location["offset"],
                            "ids": self._read(file, location),
                        }

        def read_partition(batches: Batches) -> Batches:
            return rows_to_batches(
                read_documents(iter_rows(batches)),
                _FETCHED_SCHEMA,
                lambda row: len(row["ids"]),
            )

        locations_df = (
            map_batches(partitioned_df, locate_documents, _LOCATION_SCHEMA)
            .repartition("shard")
            .sortWithinPartitions("shard", "offset")
        )
        return map_batches(
            locations_df, read_partition, "doc_id long, start long, ids binary"
        )


def _write_shards(
    docs_df: DataFrame, directory: str, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    def write_shard(batches: Batches) -> Batches:
        blocks = split_text_blocks(batches)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        if (first_block := next(blocks, None)) is None:
            return
        with storage.create_file(_shard_file(directory, shard_id)) as file:
            for block in chain([first_block], blocks):
                ids = vocabulary.encode(block["text"], end_id)
                file.write(ids.values.data)
                locations = {
                    "shard": np.full(len(ids), shard_id),
                    "offset": tokens_written + ids.offsets[:-1],
                    "length": ids.lengths,
                }
                yield pa.record_batch({"doc_id": block["doc_id"]} | locations)
                tokens_written += len(ids.values)

    sorted_df = docs_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(map_batches(sorted_df, write_shard, _LOCATION_SCHEMA), "places")


def _write_index(
    locations_df: DataFrame, directory: str, num_partitions: int
) -> list[int]:
    def write_index_partition(partition: pa.Table) -> pa.Table:
        doc_ids = partition["doc_id"].to_numpy()
        pilots = find_pilots(doc_ids)
        entries = np.zeros(len(doc_ids), INDEX_ENTRY_DTYPE)
        slots = find_slots(doc_ids, len(doc_ids), pilots.take)
        entries["fingerprint"][slots] = _fingerprints(doc_ids)
        for name in ("shard", "offset", "length"):
            entries[name][slots] = partition[name].to_numpy()
        with storage.create_file(
            _index_file(directory, partition["part"][0].as_py())
        ) as file:
            file.write(pilots.tobytes() + entries.tobytes())
        return pa.table({"part": partition["part"][:1], "slots": [len(doc_ids)]})

    slot_counts = dict(
        _with_part(locations_df, num_partitions)
        .groupBy("part")
        .applyInArrow(write_index_partition, "part long, slots long")
        .collect()
    )
    return [slot_counts.get(partition_id, 0) for partition_id in range(num_partitions)]


def write_token_store(
    docs_df: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    end_id: int,
    docs_per_index: int = 50_000,
) -> TokenStore:
    """Tokenize documents and write them to an empty directory, with one shard per shuffle partition.

    ``end_id`` is appended to each document, so null or empty text is stored as just ``end_id``. Null and duplicate
    document IDs are handled by ``deduplicate_by_id``.
    """
    spark = docs_df.sparkSession
    directory = storage.require_empty_folder(spark, directory)
    locations_df = _write_shards(
        deduplicate_by_id(docs_df.select(F.col("doc_id").cast("long"), "text")),
        directory,
        vocabulary,
        end_id,
    )
    shard_stats = (
        locations_df.groupBy("shard")
        .agg(F.sum("length").alias("tokens"), F.count("*").alias("docs"))
        .collect()
    )
    token_counts = {row.shard: row.tokens for row in shard_stats}
    manifest = {
        "dtype": vocabulary.dtype.str,
        "end_id": end_id,
        "shard_tokens": [
            token_counts.get(shard_id, 0)
            for shard_id in range(max(token_counts, default=-1) + 1)
        ],
        "index_slots": _write_index(
            locations_df,
            directory,
            sum(row.docs for row in shard_stats) // docs_per_index + 1,
        ),
    }
    files.create_file(spark, directory, "manifest.json", json.dumps(manifest).encode())
    return TokenStore.open(directory)
