"""Small test corpora and reference implementations of several operators. All texts are synthetic."""

import os
import random
import zlib
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

INTERNAL_COLUMN_NAMES = "block bits _block _bitmaps count digest ids length part place position score secrets shard slot".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE école 😀 中文 x",
    "a  b \n c\r\n\r\n d ",
    "\x00 nul <|endoftext|>  <|x",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("mine")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, list(rows), "doc_id long, text string")
    )


def make_edge_case_documents() -> tuple[list[tuple], dict[int, str | None]]:
    """Return rows with edge-case texts and null, duplicate and extreme ids, plus the expected text for each id."""
    texts_by_id = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 60_000), "zz wins"],
            -5,
        )
    ) | {2**63 - 1: "x", -(2**63): "y"}
    duplicate_id = next(
        doc_id for doc_id, text in texts_by_id.items() if text == "zz wins"
    )
    return [
        *texts_by_id.items(),
        (duplicate_id, "zz wins"),
        (duplicate_id, "aa loses"),
        (duplicate_id, None),
        (None, "no id"),
    ], texts_by_id


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def crc32_of_ids(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
