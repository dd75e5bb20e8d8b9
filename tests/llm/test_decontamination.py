import re
import tracemalloc

import pyarrow as pa
import pytest

from searchlens.llm import queries
from searchlens.llm.decontamination import (
    _ItemIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
HIT_COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")


def reference_hits(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in items]
    return {
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    }


@pytest.mark.parametrize("index_bytes", [5_000, 1 << 20])
def test_finds_items_of_any_length_at_any_offset(spark, index_bytes):
    items = [
        (n_words, generate_text(-n_words - 50, n_words))
        for n_words in (5, 6, 9, 20, 21, 36, 37, 70, 300, 900, 1_000)
    ]
    rows = make_edge_case_documents()[0]
    for _, item in items:
        for offset in (0, 3, 15, 31, 6_000):
            variants = (
                item,
                item.upper().replace(" ", ",\n"),
                apply_random_edits(item, offset, 1),
                item[: len(item) // 2],
                item[:-1],
            )
            rows += enumerate(
                [
                    f"{generate_text(offset + 2, offset)} {variant} {generate_text(7, offset % 7)}"
                    for variant in variants
                ],
                len(rows),
            )
    rows += [(None, items[3][1]), rows[-5]]
    items += [
        items[0],
        (None, items[1][1]),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "w1 " * 40),
    ]
    hits_df = find_contamination(
        documents(spark, rows),
        with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA)),
        index_bytes=index_bytes,
    )
    assert set(collect_sorted_rows(hits_df, *HIT_COLUMNS)) == reference_hits(
        rows, items
    )


def search_with_peak_memory(
    texts: list[str], items: list[str]
) -> tuple[set[tuple], int]:
    """Return the hits and peak traced memory in bytes for a single search task."""
    tracemalloc.start()
    try:
        index = _ItemIndex(
            pa.table({"item_id": range(len(items)), "text": items}), 5, 0.8, 1e-6
        )
        hits = index.search(
            pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        )
        return {
            tuple(hit.values()) for hit in hits.to_pylist()
        }, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_finds_repetitive_items_with_bounded_memory():
    phrase = f"{generate_text(-1, 20)} "
    items = ["ha " * 5_000, phrase * 30, generate_text(3, 6), generate_text(4, 30)]
    words = (phrase * 2).split()
    excerpts = [
        " ".join(words[start : start + length])
        for start in range(20)
        for length in (19, 20)
    ]
    texts = [
        *(generate_text(seed, 300) for seed in range(2, 400)),
        "so ha ha ha ha ha",
        "ha ha ha ha",
        *excerpts,
    ]
    hits, peak_bytes = search_with_peak_memory(texts, items)
    assert (
        hits == reference_hits(list(enumerate(texts)), list(enumerate(items)))
        and len(hits) == 23
    )
    assert peak_bytes < 50 << 20


def test_memory_is_bounded_when_all_items_and_texts_share_a_prefix():
    prefix = "which of the following statements about the passage is true"
    items, texts = (
        [f"{prefix} {generate_text(seed, 8)}" for seed in seeds]
        for seeds in (range(1_000), range(995, 1_500))
    )
    hits, peak_bytes = search_with_peak_memory(texts, items)
    assert (
        hits == reference_hits(list(enumerate(texts)), list(enumerate(items)))
        and len(hits) == 5
    )
    assert peak_bytes < 50 << 20


def test_drops_only_contaminated_documents(spark):
    item = generate_text(0, 20)
    docs_df = documents(
        spark,
        [
            (1, f"before {item} after"),
            (None, item),
            (2, generate_text(1, 50)),
            (3, None),
        ],
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, make_df(spark, [(0, item)], ITEMS_SCHEMA))
    ) == collect_sorted_rows(docs_df.filter("doc_id > 1"))


def test_empty_input_returns_no_hits(spark):
    rows = [(0, generate_text(0, 20))]
    assert find_contamination(
        documents(spark, rows), make_df(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), make_df(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()


def test_benchmark_leaks_query_matches_brute_force(spark, medium_tables):
    docs = read_table_rows(medium_tables, "documents", "doc_id", "text")
    expected = reference_hits(
        docs, read_table_rows(medium_tables, "benchmark", "item_id", "text")
    )
    assert expected and collect_sorted_rows(
        queries.benchmark_leaks(spark, medium_tables), *HIT_COLUMNS
    ) == sorted(expected)
