import random
import re
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from searchlens.llm import jaccard, queries, rarity
from searchlens.llm.rarity import count_unique_shingles
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
    read_table_rows,
)
from tests.support import settings, collect_sorted_rows


def shingle_set(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_join(
    texts: dict, width: int, threshold_pct: int
) -> tuple[list[tuple], list[tuple]]:
    shingles_by_doc_id = {
        doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            shingles_by_doc_id.items(), 2
        )
        if 0
        < threshold_pct * max(len(left), len(right))
        <= 100 * min(len(left), len(right))
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]
    component_ids = reference_connected_components(shingles_by_doc_id, edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingles_by_doc_id.items()
    ], edges


def make_near_duplicates() -> list[str]:
    """Generate near-duplicates above and below the threshold: variants of an omitted base text, edit chains and prefixes."""
    rng, texts = random.Random(0), []
    for base_seed in range(12):
        base_text = chained_text = generate_text(
            base_seed, rng.choice([30, 90, 400]), rng.choice([6, 5_000])
        )
        texts += [
            apply_random_edits(
                base_text, seed, rng.randrange(1, 2 + len(base_text) // 250)
            )
            for seed in range(12)
        ]
        texts += [
            chained_text := apply_random_edits(
                chained_text, 100 + seed, 1 + len(base_text) // 400
            )
            for seed in range(8)
        ]
        texts += [" ".join(base_text.split()[:n_words]) for n_words in range(15, 30, 2)]
    return texts


def test_components_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rows, texts = make_edge_case_documents()
    long_text = max(filter(None, texts.values()), key=len)
    extra_texts = dict(
        enumerate(
            [
                *make_near_duplicates(),
                "A B",
                "a\tb",
                "a b a b a b",
                "b a b a b",
                apply_random_edits(long_text, 0, 500),
            ],
            100,
        )
    )
    with mock.patch.object(jaccard, "_LANE_POSTINGS", 4), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result = collect_sorted_rows(
            jaccard.jaccard_components(
                documents(spark, [*rows, *extra_texts.items()]).repartition(3), 4, 0.85
            )
        )
    assert result == reference_jaccard_join(texts | extra_texts, 4, 85)[0]


@pytest.mark.parametrize("percent", [50, 80])
def test_pairs_match_brute_force_on_distinct_texts(spark, percent):
    texts = dict(
        enumerate(
            sorted(
                set(make_near_duplicates())
                | {generate_text(99, n_words) for n_words in (8, 9, 12)}
            )
        )
    )
    pairs_df = jaccard.jaccard_pairs(documents(spark, texts.items()), 5, percent / 100)
    assert (
        collect_sorted_rows(pairs_df, "low", "high")
        == reference_jaccard_join(texts, 5, percent)[1]
    )


def test_verified_pair_count_is_linear_for_large_near_duplicate_cluster(spark):
    base_text = generate_text(0, 200)
    verified_pairs = []
    original_verify = jaccard._verify
    docs_df = documents(
        spark,
        [(n, apply_random_edits(base_text, n, 1)) for n in range(1_500)]
        + [(-1, "alone"), (-2, None), (-3, None)],
    )

    def record_and_verify(pairs_df, *args):
        verified_pairs.extend(collect_sorted_rows(pairs_df))
        return original_verify(pairs_df, *args)

    with mock.patch.object(jaccard, "_verify", record_and_verify):
        assert collect_sorted_rows(
            jaccard.drop_near_duplicates(docs_df)
        ) == collect_sorted_rows(docs_df.filter("doc_id <= 0"))
    assert len(verified_pairs) == len(set(verified_pairs)) < 10 * 1_500


def test_counts_unique_shingles_across_partitions(spark):
    docs_df = documents(
        spark, [(1, "a b c d"), (2, "c d e"), (3, "x y x y"), (4, None), (5, "d e")]
    ).repartition(3)
    assert collect_sorted_rows(count_unique_shingles(docs_df, 2, 0)) == [
        (1, 3, 2),
        (2, 2, 0),
        (3, 2, 2),
        (4, 0, 0),
        (5, 1, 0),
    ]


def test_streams_results_for_hot_keys_with_bounded_buffering():
    keys_by_block = [[7], [7, 1], [2], *[[7]] * 500, [3, 1], []]
    owners_by_block, max_pending = {}, 0

    def generate_batches():
        nonlocal max_pending
        for block, keys in enumerate(keys_by_block):
            max_pending = max(max_pending, block - len(owners_by_block))
            packed_columns = {
                name: [np.array(keys, dtype).tobytes()]
                for name, dtype in (("keys", "<u4"), ("owners", "<u2"))
            }
            yield pa.record_batch({"block": [block]} | packed_columns)

    with mock.patch.object(rarity, "_CELL_BYTES_PER_STEP", 200):
        for batch in rarity._find_shared_keys(generate_batches()):
            owners_by_block |= {
                row["block"]: np.frombuffer(row["owners"], "<u2").tolist()
                for row in batch.to_pylist()
            }
    assert owners_by_block == {
        block: [key for key in keys if key in (1, 7)]
        for block, keys in enumerate(keys_by_block)
    }
    assert max_pending < 20


def test_empty_input_returns_no_components(spark):
    assert jaccard.jaccard_components(documents(spark, [])).isEmpty()


def test_jaccard_groups_query_matches_brute_force(spark, small_tables):
    texts = dict(read_table_rows(small_tables, "documents", "doc_id", "text"))
    assert (
        collect_sorted_rows(queries.jaccard_groups(spark, small_tables))
        == reference_jaccard_join(texts, 4, 85)[0]
    )
