"""Pack tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

A document is split only if it exceeds the sequence capacity. The bin packing problem is then fully described by a
histogram of piece lengths, regardless of corpus size. The packing plan is computed from that histogram, and each
piece is assigned a position based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.ids import deduplicate_by_id, with_exclusive_prefix_sum
from searchlens.llm.ragged import Ragged
from searchlens.llm.tasks import map_text_blocks
from searchlens.llm.tokens import Vocabulary
from searchlens.sources.scratch import materialize

_PIECES_PER_SALT_BUCKET = 512


def find_best_fill(length_counts: Mapping[int, int], free_space: int) -> Counter:
    """Return the multiset of lengths from ``length_counts`` with the largest sum not exceeding ``free_space``.

    Solves bounded subset sum with a bitset: bit ``s`` of ``sums`` is set if the lengths tried so far can sum to ``s``.
    Copies of a length are tried in groups of 1, 2, 4 and so on. Long pieces go first, leaving short ones to fill gaps.
    """
    sums, mask, steps = 1, (2 << free_space) - 1, []
    for length in sorted(
        (length for length in length_counts if length <= free_space), reverse=True
    ):
        remaining = min(length_counts[length], free_space // length)
        group_size = 1
        while copies := min(group_size, remaining):
            steps.append((length, copies, sums))
            sums |= sums << length * copies & mask
            remaining = remaining - copies
            group_size = 2 * group_size
        if sums >> free_space:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for length, copies, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def plan_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, sequence count)`` pairs. Each pattern is the longest remaining piece plus its best fill."""
    remaining = +Counter(length_counts)
    while remaining:
        longest = max(remaining)
        remaining[longest] -= 1
        pattern = Counter([longest]) + find_best_fill(remaining, capacity - longest)
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= n_sequences * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def _build_placement_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table mapping ranges of piece numbers (ordered by length) to sequences and offsets."""
    lengths = sorted(length_counts)
    next_number = dict(
        zip(
            lengths,
            np.cumsum([0, *(length_counts[length] for length in lengths)]).tolist(),
        )
    )
    rows, first_sequence = [], 0
    for pattern, n_sequences in plan_patterns(length_counts, capacity):
        first_offset = 0
        for length, copies in pattern.items():
            first, next_number[length] = (
                next_number[length],
                next_number[length] + n_sequences * copies,
            )
            rows.append(
                (
                    length,
                    first,
                    next_number[length],
                    copies,
                    first_sequence,
                    first_offset,
                )
            )
            first_offset += length * copies
        first_sequence += n_sequences
    column_names = [
        "length",
        "first",
        "end",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _split_into_pieces(
    block: pa.RecordBatch, vocabulary: Vocabulary, end_id: int, capacity: int
) -> pa.RecordBatch:
    token_ids = vocabulary.encode(block["text"], end_id)
    piece_indices = Ragged.ranges(
        np.zeros(len(token_ids), np.int64), -(-token_ids.lengths // capacity)
    )
    doc_indices = piece_indices.owners
    starts = piece_indices.values * capacity
    pieces = Ragged(
        token_ids.values,
        np.append(token_ids.offsets[doc_indices] + starts, len(token_ids.values)),
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts,
            "length": pieces.lengths,
            "doc_tokens": token_ids.lengths[doc_indices],
            "ids": pieces.to_binary(),
        }
    )


def _number_by_length(pieces: DataFrame, length_counts: DataFrame) -> DataFrame:
    """Add a zero-based row ``number`` ordered by ``length``. Frequent lengths are salted to avoid window skew."""
    salt = F.pmod(
        F.xxhash64("doc_id", "start"), F.ceil(F.col("count") / _PIECES_PER_SALT_BUCKET)
    )
    salted = (
        pieces.join(F.broadcast(length_counts), "length")
        .withColumn("lane", salt)
        .drop("count")
    )
    offsets = with_exclusive_prefix_sum(
        salted.groupBy("length", "lane").count(), ["length", "lane"], "count", "before"
    )
    rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            F.xxhash64("doc_id"), "doc_id", "start"
        )
    )
    ranked = salted.withColumn("within", rank).join(offsets, ["length", "lane"])
    return ranked.select(
        *pieces.columns, (F.col("before") + F.col("within") - 1).alias("number")
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 1_024
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack the pieces into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, the packed
    ``ids``, ``sequence_id`` and ``offset``. Sequences and offsets are contiguous from 0 and independent of
    partitioning. Null or empty text encodes to just ``end_id``. Null and duplicate document ids are handled by
    ``deduplicate_by_id``.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = map_text_blocks(
        texts,
        lambda block: _split_into_pieces(block, vocabulary, end_id, capacity),
        schema,
    )
    pieces = materialize(pieces, "pieces")
    # Both tables are small: there are at most ``capacity`` distinct lengths, and each pattern nearly exhausts one.
    counts = pieces.groupBy("length").count().toArrow()
    placements = _build_placement_table(
        dict(zip(counts["length"].to_pylist(), counts["count"].to_pylist())), capacity
    )
    return (
        _number_by_length(pieces, spark.createDataFrame(counts))
        .join(F.broadcast(spark.createDataFrame(placements)), "length")
        .filter("first <= number AND number < end")
        .select(
            *pieces.columns,
            F.expr("first_sequence + (number - first) div copies").alias("sequence_id"),
            F.expr("first_offset + (number - first) % copies * length").alias("offset"),
        )
    )


def build_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, pad_id: int, capacity: int = 1_024
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``ids`` and per-piece ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which fits a smaller batch shape.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(
        ids,
        capacity * vocabulary.dtype.itemsize,
        F.lit(np.array(pad_id, vocabulary.dtype).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )
