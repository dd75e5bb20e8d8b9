import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np

from searchlens.llm.packing import (
    build_sequences,
    pack_documents,
    plan_patterns,
    find_best_fill,
)
from searchlens.llm.queries import checksummed_pieces
from searchlens.llm.tokens import Vocabulary
from tests.llm.support import (
    crc32_of_ids,
    documents,
    reference_token_ids,
    make_edge_case_documents,
    read_table_rows,
)
from tests.support import collect_sorted_rows

TOKENIZER_NAME = "byte_bpe_50k.json"


def test_best_fill_matches_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(200):
        length_counts, capacity = {
            rng.randrange(1, 40): rng.randrange(6) for _ in range(4)
        }, rng.randrange(90)
        subset_sums = (
            np.dot(multiplicities, list(length_counts))
            for multiplicities in product(
                *(range(count + 1) for count in length_counts.values())
            )
        )
        fill = find_best_fill(length_counts, capacity)
        assert fill <= Counter(length_counts) and sum(fill.elements()) == max(
            total for total in subset_sums if total <= capacity
        )


def test_large_packing_plan_is_compact_and_complete_with_little_padding():
    length_counts = {length: 10**10 // (length + 100) for length in range(1, 1_025)}
    patterns = list(plan_patterns(length_counts, 1_024))
    packed_counts = Counter()
    for pattern, n_sequences in patterns:
        assert sum(pattern.elements()) <= 1_024
        packed_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert packed_counts == length_counts and len(patterns) < 3_000
    assert 1_024 * sum(n_sequences for _, n_sequences in patterns) < 1.001 * sum(
        length * count for length, count in length_counts.items()
    )


def test_packs_each_token_once_without_gaps(spark, small_tables):
    rows, texts = make_edge_case_documents()
    sample_texts = [
        text for (text,) in read_table_rows(small_tables, "documents", "text")
    ]
    extra_texts = dict(
        enumerate(
            [
                *sample_texts,
                *["same"] * 1_500,
                *(" a" * n_words for n_words in (1_022, 1_023, 1_024)),
            ],
            100,
        )
    )
    pieces = (
        checksummed_pieces(documents(spark, [*rows, *extra_texts.items()]))
        .orderBy("doc_id", "start")
        .collect()
    )

    expected = {
        n: [*reference_token_ids(TOKENIZER_NAME, text), 0]
        for n, text in (texts | extra_texts).items()
    }
    actual = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u2").tolist()
        assert (piece.start, piece.length, piece.ids_crc32) == (
            len(actual[piece.doc_id]),
            len(ids),
            crc32_of_ids(ids),
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        actual[piece.doc_id] += ids
    assert actual == expected
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1_024
    )
    assert len(sequence_lengths) <= 1.02 * math.ceil(sequence_lengths.total() / 1_024)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    vocabulary, (token_id,) = Vocabulary.load(TOKENIZER_NAME), reference_token_ids(
        TOKENIZER_NAME, " a"
    )
    docs_df = documents(
        spark, [(1, " a" * 7), (2, " a" * 8), (3, " a" * 6), (4, " a" * 2)]
    )
    sequences_df = build_sequences(
        pack_documents(docs_df, vocabulary, 0, capacity=10), vocabulary, 9, capacity=10
    )
    assert [
        (doc_ids, np.frombuffer(ids, "<u2").tolist())
        for doc_ids, ids in collect_sorted_rows(sequences_df, "doc_ids", "ids")
    ] == [
        ([1], [token_id] * 7 + [0]),
        ([2], [token_id] * 8 + [0, 9]),
        ([3, 4], [token_id] * 6 + [0, token_id, token_id, 0]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert checksummed_pieces(documents(spark, [])).isEmpty()
