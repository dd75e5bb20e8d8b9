import numpy as np
import pytest

from searchlens.llm import queries
from searchlens.llm.perfect_hash import find_pilots, find_slots
from searchlens.llm.token_store import TokenStore, write_token_store
from searchlens.llm.tokens import Vocabulary
from tests.llm.support import (
    crc32_of_ids,
    documents,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, settings, collect_sorted_rows

TOKENIZER_NAME = "word_bpe_49k.json"


@pytest.mark.parametrize("count", [1, 2, 3, 17, 20_000])
def test_perfect_hash_maps_one_key_to_each_slot(count):
    for keys in (
        np.arange(count) - 5,
        np.random.default_rng(count).integers(-(2**63), 2**63, count),
    ):
        assert sorted(find_slots(keys, count, find_pilots(keys).take)) == list(
            range(count)
        )


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([1, 1]))


def test_shards_store_raw_token_ids_in_order_and_index_finds_each_document(
    spark, tmp_path
):
    texts = {37 * n % 1_000: generate_text(n, n % 9) for n in range(300)}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_store(
            documents(spark, texts.items()),
            str(tmp_path),
            Vocabulary.load(TOKENIZER_NAME),
            1,
            docs_per_index=70,
        )
    expected = {
        doc_id: [*reference_token_ids(TOKENIZER_NAME, text), 1]
        for doc_id, text in sorted(texts.items())
    }
    shards = [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("*.bin"))]
    token_stream = np.concatenate(shards)
    assert len(shards) > 1 and token_stream.tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]

    store = TokenStore.open(str(tmp_path))
    assert {
        n: ids.tolist() for n in range(-50, 1_050) if (ids := store.get(n)) is not None
    } == expected
    fetched_rows = collect_sorted_rows(
        store.fetch(
            make_df(spark, [(n,) for n in [None, 37, *range(1_050)]], "doc_id long")
        )
    )
    assert [doc_id for doc_id, _, _ in fetched_rows] == list(expected)
    for doc_id, start, ids in fetched_rows:
        assert ids == token_stream[start : start + len(expected[doc_id])].tobytes()


def test_edge_case_documents_round_trip_through_token_store(spark, tmp_path):
    rows, texts = make_edge_case_documents()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*reference_token_ids(TOKENIZER_NAME, text), 1]
        expected.append((doc_id, start, len(ids), crc32_of_ids(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, str(tmp_path))) == expected


def test_empty_store_returns_no_documents(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), Vocabulary.load(TOKENIZER_NAME), 1
    )
    assert store.get(0) is None and store.fetch(documents(spark, [(0, "x")])).isEmpty()
