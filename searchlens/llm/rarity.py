"""Count the shingles of each document that occur in no other document in the corpus.

A corpus has about one shingle per word, too many to shuffle as rows. Each block of documents therefore packs its
distinct shingles, at six bytes each, into one row (a cell) per hash range (a slice). The task for a slice finds the
duplicate keys and returns to each block the documents that contain them. Shingles are deduplicated per block, which
limits skew: a passage repeated in a third of the corpus adds at most one entry per block to its slice, and those
entries are processed as they stream in.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from searchlens.llm.ragged import Ragged, find_run_offsets
from searchlens.llm.tasks import Batches, map_text_blocks
from searchlens.llm.words import split_on_whitespace
from searchlens.session import get_shuffle_partitions

_TEXT_BYTES_PER_SLICE = 8 << 20
_CELL_BYTES_PER_STEP = 32 << 20
_CELL_SCHEMA = "slice long, sender long, block long, keys binary, owners binary, roster binary, cells long"
_DOC_COUNTS_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_shingles", "<i8"), ("n_unique", "<i8")]
)
_MULTIPLE_OWNERS = 0xFFFF


def _pack_cells(
    block: pa.RecordBatch, shingle_words: int, n_slices: int
) -> pa.RecordBatch:
    """Pack a block's shingles into cells by slice, plus one metadata cell holding only its per-document counts."""
    shingle_sets = split_on_whitespace(block["text"]).shingles(shingle_words).distinct()
    entries = np.sort(
        shingle_sets.values >> 16 << 16 | shingle_sets.owners.astype(np.uint64)
    )
    run_offsets = find_run_offsets(entries >> 16)
    entries = entries[run_offsets[:-1]]
    owners = np.where(np.diff(run_offsets) > 1, _MULTIPLE_OWNERS, entries.astype("<u2"))
    slice_ids = ((entries >> 32) * np.uint64(n_slices) >> 32).astype(np.int64)
    cell_offsets = np.append(find_run_offsets(slice_ids), len(entries))

    doc_counts = np.empty(len(shingle_sets), _DOC_COUNTS_DTYPE)
    doc_counts["doc_id"], doc_counts["n_shingles"] = (
        block["doc_id"].to_numpy(),
        shingle_sets.lengths,
    )
    doc_counts["n_unique"] = np.bincount(
        owners[owners != _MULTIPLE_OWNERS], minlength=len(shingle_sets)
    )
    partition_id = TaskContext.get().partitionId()
    n_cells = len(cell_offsets) - 1
    return pa.record_batch(
        {
            "slice": np.append(slice_ids[cell_offsets[:-2]], partition_id % n_slices),
            "sender": np.full(n_cells, partition_id),
            "block": np.full(
                n_cells, xxhash.xxh3_64_intdigest(doc_counts.tobytes()) >> 1
            ),
            "keys": Ragged((entries >> 16).astype("<u4"), cell_offsets).to_binary(),
            "owners": Ragged(owners, cell_offsets).to_binary(),
            "roster": pa.array([b""] * (n_cells - 1) + [doc_counts.tobytes()]),
            "cells": np.full(n_cells, n_cells),
        }
    )


def _is_duplicate_key(keys: np.ndarray, shared_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once or are already in ``shared_keys``."""
    all_keys = np.concatenate([keys, shared_keys], dtype=np.uint64)
    sorted_entries = np.sort(all_keys << 32 | np.arange(len(all_keys), dtype=np.uint64))
    duplicate_indices = np.flatnonzero(
        sorted_entries[1:] >> 32 == sorted_entries[:-1] >> 32
    )
    is_shared = np.zeros(len(all_keys), bool)
    is_shared[
        sorted_entries[
            np.concatenate([duplicate_indices, duplicate_indices + 1])
        ].astype(np.uint32)
    ] = True
    return is_shared[: len(keys)]


def _build_shared_key_batch(
    cells: pa.RecordBatch, is_shared: np.ndarray
) -> pa.RecordBatch:
    owners = Ragged.from_binary(cells["owners"], "<u2")
    shared_owners = owners.filter(
        is_shared & (owners.values != _MULTIPLE_OWNERS)
    ).to_binary()
    updated_columns = {
        "keys": pa.nulls(len(owners), pa.binary()),
        "owners": shared_owners,
    }
    return pa.record_batch(
        {name: updated_columns.get(name, cells[name]) for name in cells.column_names}
    )


def _find_shared_keys(arriving: Batches) -> Batches:
    """Filter each cell of a slice to the owners of keys that also occur in another cell.

    Only cells with a key that is still unique stay buffered until the end. Memory use therefore scales with the
    number of distinct keys in the slice, regardless of how many blocks send the same keys.
    """
    buffer = []
    shared_keys = np.zeros(0, "<u4")
    new_bytes = 0
    for batch in arriving:
        if new_bytes >= _CELL_BYTES_PER_STEP:
            cells = pa.concat_batches(buffer)
            keys = Ragged.from_binary(cells["keys"], "<u4")
            is_shared = _is_duplicate_key(keys.values, shared_keys)
            pending = keys.filter(~is_shared).lengths > 0
            yield _build_shared_key_batch(cells, is_shared).filter(~pending)
            buffer = [cells.filter(pending)]
            shared_keys = np.union1d(shared_keys, keys.values[is_shared])
            new_bytes = 0
        buffer.append(batch)
        new_bytes += batch.nbytes
    cells = pa.concat_batches(buffer)
    yield _build_shared_key_batch(
        cells,
        _is_duplicate_key(Ragged.from_binary(cells["keys"], "<u4").values, shared_keys),
    )


def _aggregate_unique_counts(answers: pa.Table) -> pa.Table:
    doc_counts = Ragged.from_binary(answers["roster"], _DOC_COUNTS_DTYPE).values
    n_unique = np.zeros(len(doc_counts), np.int64)
    # A retried task may split its rows into different blocks. Unless all cells are present, count nothing as unique.
    if answers.num_rows == answers["cells"][0].as_py():
        shared_owners = Ragged.from_binary(answers["owners"], "<u2").values
        n_unique = doc_counts["n_unique"] - np.bincount(
            shared_owners, minlength=len(doc_counts)
        )
    return pa.table(
        {
            "doc_id": doc_counts["doc_id"],
            "n_shingles": doc_counts["n_shingles"],
            "n_unique": n_unique,
        }
    )


def count_unique_shingles(
    docs: DataFrame, shingle_words: int, text_bytes: int
) -> DataFrame:
    """Return ``n_shingles`` and ``n_unique`` per ``doc_id``, given documents with unique ids and their total size.

    Shingles are compared by 48-bit hash, so collisions can make ``n_unique`` slightly too low, but never too high.
    """
    n_slices = max(
        2 * get_shuffle_partitions(docs.sparkSession),
        text_bytes // _TEXT_BYTES_PER_SLICE,
    )
    cells = map_text_blocks(
        docs.select("doc_id", "text"),
        lambda block: _pack_cells(block, shingle_words, n_slices),
        _CELL_SCHEMA,
    )
    slice_results = cells.groupBy("slice").applyInArrow(_find_shared_keys, _CELL_SCHEMA)
    by_block = slice_results.repartition("sender").groupBy("sender", "block")
    return by_block.applyInArrow(
        _aggregate_unique_counts, "doc_id long, n_shingles long, n_unique long"
    )
