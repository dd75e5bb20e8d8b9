import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from searchlens.llm import queries
from searchlens.llm.sharding import Permutation, write_shards
from tests.llm.support import documents, make_edge_case_documents
from tests.support import settings, collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_covers_range_and_is_invertible(size):
    row_indices = np.arange(size)
    permutation = Permutation(size, seed=3)
    positions = permutation.position_of(row_indices)
    assert (
        sorted(positions)
        == permutation.row_at(positions).tolist()
        == row_indices.tolist()
    )


def test_different_seeds_produce_uncorrelated_permutations():
    row_indices = np.arange(10_000)
    permutations = [
        row_indices,
        *(
            Permutation(len(row_indices), seed).position_of(row_indices)
            for seed in (0, 1)
        ),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05


def test_shard_files_follow_permutation_regardless_of_partitioning(spark, tmp_path):
    doc_ids = list(range(-300, 3_000, 7))
    docs_df = documents(
        spark, [(doc_id, "same") for doc_id in reversed(doc_ids)]
    ).repartition(5)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, spark_conf):
        shards_df = write_shards(
            docs_df, str(tmp_path / "out"), shards=3, seed=9, part_rows=50
        )
    assert sorted(shards_df.columns) == sorted(docs_df.columns) and set(
        collect_sorted_rows(shards_df, "part", "bits")
    ) == {("mine", "mine")}
    shuffled_ids = [
        doc_ids[i] for i in Permutation(len(doc_ids), 9).row_at(np.arange(len(doc_ids)))
    ]
    for shard in range(3):
        part_files = sorted(
            (tmp_path / "out" / f"shard={shard}").rglob("part-*.parquet")
        )
        assert [
            n
            for path in part_files
            for n in pq.ParquetFile(path).read()["doc_id"].to_pylist()
        ] == shuffled_ids[shard::3]


def test_edge_case_documents_get_contiguous_slots(spark, tmp_path):
    rows, texts = make_edge_case_documents()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_sorted_rows(queries.shuffled_shards(spark, str(tmp_path)))
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())
    }
    assert [row[:4] for row in result] == [
        (n, len(text) + 1, zlib.crc32(text), "rows")
        for n, text in encoded_texts.items()
    ]
    assert sorted(8 * slot + shard for *_, shard, slot, _ in result) == list(
        range(len(texts))
    )


def test_empty_input_returns_empty_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "out"), shards=8).isEmpty()
