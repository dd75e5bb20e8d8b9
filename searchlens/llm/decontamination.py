"""Detect benchmark contamination in training documents, based on Zhu et al., "LSH Ensemble" (2016).

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document that contains it.
Items are therefore partitioned by size, and documents are split into sliding windows sized for each partition.
Within a partition, the containment threshold gives a lower bound on item-window similarity, which determines the
number of hashes. Each MinHash collision yields a candidate, which is verified against the whole document's shingles.

A sparse item, with very few distinct shingles for its size, has low similarity to every window and would need
thousands of hashes. Sparse items go in a separate partition, where each window is a single shingle and each item is
indexed by its few smallest hashes.

The item index is shipped to the tasks, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.hashing import seeded_hash
from searchlens.llm.ids import drop_ids, with_exclusive_prefix_sum
from searchlens.llm.ragged import Ragged, find_run_offsets
from searchlens.llm.tasks import map_text_blocks
from searchlens.llm.words import extract_alphanumeric_words
from searchlens.operators.frames import union_by_name
from searchlens.sources.scratch import materialize

_HITS_SCHEMA = "doc_id long, item_id long, shared_shingles long, item_shingles long"
_MIN_STRIDE = 16
_MIN_FILL_RATIO = 0.25
_POSTING_BYTES = 8


def _required_hash_count(fill_ratio: float, threshold: float, miss_rate: float) -> int:
    """Return the hash count for items with at least ``fill_ratio * stride`` distinct shingles.

    A window spans two strides.
    """
    min_similarity = threshold * fill_ratio / (2 + (1 - threshold) * fill_ratio)
    return math.ceil(math.log(miss_rate, 1 - min_similarity))


def _compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute MinHashes with one row per hash function and one column per segment delimited by ``starts``."""
    shingles32 = shingles.astype(np.uint32)
    multipliers = seeded_hash(np.arange(num_hashes), 0).astype(np.uint32) | 1
    return np.stack(
        [
            np.minimum.reduceat(shingles32 * multiplier, starts)
            for multiplier in multipliers
        ]
    )


@dataclass(frozen=True)
class _Partition:
    """An index partition with one sorted row of ``minima`` per hash function. Postings start at ``first_posting``."""

    minima: np.ndarray
    first_posting: int

    def collisions(
        self, windows: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the document index, posting offset and posting count of each window-item MinHash collision."""
        width = self.minima.shape[1]
        mask = np.uint32((64 << min(width.bit_length(), 18)) - 1)
        for row, (window_hashes, item_hashes) in enumerate(zip(windows, self.minima)):
            is_present = np.zeros(mask + 1, bool)
            is_present[item_hashes & mask] = True
            candidates = np.flatnonzero(is_present[window_hashes & mask])
            lo, hi = (
                np.searchsorted(item_hashes, window_hashes[candidates], side)
                for side in ("left", "right")
            )
            yield np.stack(
                [
                    doc_indices[candidates],
                    self.first_posting + row * width + lo,
                    hi - lo,
                ]
            )[:, lo < hi]


class _ItemIndex:
    """LSH index of benchmark items. ``partitions`` holds MinHashes by stride and ``postings`` maps them to items."""

    def __init__(
        self, items: pa.Table, shingle_words: int, threshold: float, miss_rate: float
    ) -> None:
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.item_ids = items["item_id"].combine_chunks()
        words = extract_alphanumeric_words(items["text"].combine_chunks())
        shingles = words.shingles(shingle_words)
        self.sets = shingles.distinct()
        strides = 2 ** np.ceil(
            np.log2(np.maximum(shingles.lengths, _MIN_STRIDE))
        ).astype(np.int64)
        strides[self.sets.lengths < _MIN_FILL_RATIO * strides] = 1
        is_searchable = np.diff(words.offsets) >= shingle_words
        self.partitions = {}
        self.postings = np.zeros(0, np.int32)
        for stride in np.unique(strides[is_searchable]).tolist():
            item_indices = np.flatnonzero(is_searchable & (strides == stride)).astype(
                np.int32
            )
            minhashes, set_indices = self._sketch(
                stride, self.sets.take(item_indices), miss_rate
            )
            self.partitions[stride] = _Partition(np.sort(minhashes), len(self.postings))
            self.postings = np.append(
                self.postings, item_indices[set_indices][np.argsort(minhashes)]
            )

    def _sketch(
        self, stride: int, sets: Ragged, miss_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash matrix, with one row per hash function, and the set index of each column."""
        if stride > 1:
            num_hashes = _required_hash_count(
                sets.lengths.min() / stride, self.threshold, miss_rate
            )
            return _compute_minhashes(
                sets.values, sets.offsets[:-1], num_hashes
            ), np.arange(len(sets))
        # Prefix filter: a document that contains an item must have at least one of these shingles.
        max_missing = sets.lengths - np.maximum(
            (self.threshold * sets.lengths).astype(np.int64), 1
        )
        prefixes = Ragged.ranges(sets.offsets[:-1], max_missing + 1).look_up(
            sets.values
        )
        return prefixes.values.astype(np.uint32)[None], prefixes.owners

    def _collisions(self, shingles: Ragged) -> Iterator[np.ndarray]:
        """Yield the collisions from all partitions. A window spans two adjacent strides of a document."""
        pending = dict(self.partitions)
        stride = _MIN_STRIDE
        if sparse_partition := pending.pop(1, None):
            yield from sparse_partition.collisions(
                shingles.values.astype(np.uint32)[None], shingles.owners
            )
        if not pending or not len(shingles.values):
            return
        segments = Ragged.ranges(
            np.zeros(len(shingles), np.int64), -(-shingles.lengths // stride)
        )
        docs, positions = segments.owners, segments.values
        num_hashes = max(len(partition.minima) for partition in pending.values())
        minhashes = _compute_minhashes(
            shingles.values, shingles.offsets[docs] + positions * stride, num_hashes
        )
        while pending:
            has_next = np.append(docs[1:] == docs[:-1], False)
            windows = np.minimum(
                minhashes, minhashes.take(np.arange(len(docs)) + has_next, axis=1)
            )
            if partition := pending.pop(stride, None):
                yield from partition.collisions(windows, docs)
            # Every other window becomes one stride at the next size.
            even = np.flatnonzero(positions % 2 == 0)
            minhashes = windows.take(even, axis=1)
            docs = docs[even]
            positions = positions[even] // 2
            stride = 2 * stride

    def _candidates(self, shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document index with its candidate items.

        Documents are yielded one at a time because a common phrase can make every item a candidate for each of them.
        """
        docs, starts, counts = np.concatenate(
            [np.zeros((3, 0), np.int64), *self._collisions(shingles)], axis=1
        )
        unique_indices = np.unique(docs << 32 | starts, return_index=True)[1]
        for start, end in pairwise(find_run_offsets(docs[unique_indices]).tolist()):
            indices = unique_indices[start:end]
            yield docs[indices[0]], np.unique(
                self.postings[Ragged.ranges(starts[indices], counts[indices]).values]
            )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = extract_alphanumeric_words(batch["text"]).shingles(
            self.shingle_words
        )
        hits = [np.zeros((4, 0), np.int64)]
        item_sizes = self.sets.lengths
        for doc, items in self._candidates(shingles):
            doc_set = np.sort(shingles[doc])
            sizes = item_sizes[items]
            item_sets = Ragged.ranges(self.sets.offsets[items], sizes).look_up(
                self.sets.values
            )
            is_shared = (
                doc_set.take(np.searchsorted(doc_set, item_sets.values), mode="clip")
                == item_sets.values
            )
            overlaps = item_sets.filter(is_shared).lengths
            pairs = np.stack([np.full(len(items), doc), items, overlaps, sizes])
            hits.append(pairs[:, overlaps / sizes >= self.threshold])
        docs, items, overlaps, sizes = np.concatenate(hits, axis=1)
        id_columns = {
            "doc_id": batch["doc_id"].take(docs),
            "item_id": self.item_ids.take(items),
        }
        return pa.record_batch(
            id_columns | {"shared_shingles": overlaps, "item_shingles": sizes}
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    index_bytes: int = 96 << 20,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns ``doc_id``, ``item_id``, ``shared_shingles``,
    ``item_shingles`` and their ratio, ``containment``. Case, punctuation and whitespace are ignored. The false negative
    rate is at most ``miss_rate`` for an item quoted contiguously. Items are split into slices whose index takes about
    ``index_bytes``, and the corpus is scanned once per slice.

    Null items and items shorter than one shingle are not evidence of contamination and never match. Duplicate item
    rows count once. Each document row is searched independently, and null or duplicate ids are passed through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = F.octet_length("text") + _POSTING_BYTES * _required_hash_count(
        _MIN_FILL_RATIO, threshold, miss_rate
    )
    items = with_exclusive_prefix_sum(
        items.withColumn("bytes", item_bytes), ["item_id", "text"], "bytes", "before"
    )
    items = materialize(
        items.select(
            "item_id", "text", F.floor(F.col("before") / index_bytes).alias("slice")
        ),
        "items",
    )
    hits = []
    for slice_id in range((items.agg(F.max("slice")).first()[0] or 0) + 1):
        index = _ItemIndex(
            items.filter(F.col("slice") == slice_id).toArrow(),
            shingle_words,
            threshold,
            miss_rate,
        )
        hits.append(
            materialize(
                map_text_blocks(texts, index.search, _HITS_SCHEMA), "contamination"
            )
        )
    return union_by_name(hits).withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Rows with the same id, including null, are kept or dropped together.
    """
    hits = find_contamination(docs, benchmark, shingle_words, threshold)
    if not hits.filter(F.col("doc_id").isNull()).isEmpty():
        docs = docs.filter(F.col("doc_id").isNotNull())
    return drop_ids(docs, hits)
