import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from searchlens.llm.tasks import BLOCK_BYTES, split_text_blocks
from searchlens.llm.tokens import Vocabulary
from searchlens.llm.words import Words, extract_alphanumeric_words, split_on_whitespace
from tests.llm.support import reference_token_ids

_FRAGMENTS = [
    *"aZ7 \t\n\r\x0b\x00\x1f.'<é😀中  　́\u0085Σ—",
    "  ",
    " the",
    " separate",
    ",",
    "'s",
    "<|endoftext|>",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@hypothesis_settings
@given(texts)
def test_word_splitting_matches_reference_regexes(rows):
    column = pa.array(["skipped", *rows], pa.string())[1:]
    assert to_word_lists(split_on_whitespace(column)) == [
        re.findall(r"[^ \t-\r]+", (row or "").replace("Z", "z")) for row in rows
    ]
    lowercase_rows = [(row or "").replace("Σ", "σ").lower() for row in rows]
    assert to_word_lists(extract_alphanumeric_words(column)) == [
        re.findall("[\\ẃ]+", row) for row in lowercase_rows
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a", "a\x00", "12345678", "123456789", "x" * 16, "x" * 17]
            ),
            max_size=9,
        )
    )
)
def test_shingle_hashes_match_iff_words_match(rows):
    hashes = split_on_whitespace(
        pa.array([" ".join(row) for row in rows], pa.string())
    ).shingles(3)
    expected = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, bool(row)))]
        for row in rows
    ]
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    flat_shingles = [shingle for row in expected for shingle in row]
    assert (
        len(set(zip(flat_shingles, hashes.values)))
        == len(set(flat_shingles))
        == len(set(hashes.values))
    )
    assert hashes.distinct().lengths.tolist() == [len(set(row)) for row in expected]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    vocabulary = Vocabulary.load(name)

    @hypothesis_settings
    @given(texts)
    def assert_matches_reference(rows):
        encoded = vocabulary.encode(pa.array(rows, pa.string()), end_id=1)
        assert [ids.tolist() for ids in encoded] == [
            [*reference_token_ids(name, row), 1] for row in rows
        ]

    assert_matches_reference()


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "o": 2, "e ": 3}, [("e", " ")]))
    assert Vocabulary(tokenizer.to_str()).encode(pa.array(["e o"])).values.tolist() == [
        3,
        2,
    ]


def test_blocks_are_bounded_without_splitting_long_texts():
    rows = [
        "a" * (BLOCK_BYTES // 2),
        None,
        "b" * (BLOCK_BYTES // 2),
        "c" * (2 * BLOCK_BYTES),
        "d",
    ]
    assert [
        block["text"].to_pylist()
        for block in split_text_blocks([pa.record_batch({"text": rows})])
    ] == [
        rows[:3],
        rows[3:4],
        rows[4:],
    ]
