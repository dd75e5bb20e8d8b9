"""End-to-end tests for each CLI command. The texts, insult and password are synthetic test data."""

import os
import uuid
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from searchlens.llm import cli
from searchlens.llm.token_store import TokenStore
from tests.llm.support import reference_token_ids, generate_text
from tests.support import make_arrow_table, collect_sorted_rows

TOKENIZER_NAME = "byte_bpe_50k.json"
DOCUMENTS_SCHEMA = "doc_id long, text string"
TEXTS = [
    (1, "log in with password=madeup123"),
    (2, generate_text(0, 40)),
    (3, generate_text(0, 40)),
    (4, None),
]


@pytest.fixture
def table(tmp_path):
    def write_parquet(rows: list[tuple], schema: str = DOCUMENTS_SCHEMA) -> Path:
        path = tmp_path / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(rows, schema), path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda _: spark)

    def run_job(job: str, input_path, *options) -> str:
        cli.main([str(arg) for arg in (job, input_path, tmp_path / job, *options)])
        return str(tmp_path / job)

    return run_job


def test_finds_secrets_with_stored_index_and_redacts_them(spark, table, run):
    docs_path = table(TEXTS)
    secrets_path = run(
        "find-secrets", docs_path, "--index", run("index-trigrams", docs_path)
    )
    assert collect_sorted_rows(spark.read.parquet(secrets_path)) == [
        (1, "assign", 21, 30)
    ]
    redacted_path = run("redact-secrets", docs_path, "--mark", "*")
    assert collect_sorted_rows(spark.read.parquet(redacted_path)) == [
        (1, "log in with password=*"),
        *TEXTS[1:],
    ]


def test_archived_pages_round_trip(spark, table, run):
    pages_path = table(
        [(1, "http://a.test/", "<p>x"), (2, None, "<p>x")],
        "page_id long, url string, html string",
    )
    chunks_df = spark.read.parquet(
        run("read-archives", run("archive-pages", pages_path))
    )
    assert collect_sorted_rows(chunks_df, "record_type", "chunk") == [
        ("response", b"<p>x"),
        ("revisit", b""),
    ]
    with pytest.raises(FileExistsError):
        run("archive-pages", pages_path)


def test_saved_toxicity_model_filters_new_corpus(spark, table, run):
    docs_path = table(
        [(n, generate_text(n, 30, 300) + " snarglewump" * (n % 2)) for n in range(200)]
    )
    labels_path = table([(n, n % 2) for n in range(200)], "doc_id long, toxic int")
    model_path = run("train-toxicity", docs_path, "--labels", labels_path)
    filtered_path = run(
        "drop-toxic", table([*TEXTS, (5, "you snarglewump")]), "--model", model_path
    )
    assert collect_sorted_rows(spark.read.parquet(filtered_path)) == TEXTS


def test_detects_duplicates_and_benchmark_contamination(spark, table, run):
    docs_path = table(TEXTS)
    benchmark_path = table([(0, generate_text(0, 20))], "item_id long, text string")
    assert collect_sorted_rows(
        spark.read.parquet(run("drop-near-duplicates", docs_path)), "doc_id"
    ) == [(1,), (2,), (4,)]
    assert collect_sorted_rows(
        spark.read.parquet(
            run("drop-contaminated", docs_path, "--benchmark", benchmark_path)
        ),
        "doc_id",
    ) == [(1,), (4,)]
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0)]
    groups_path = run(
        "group-embeddings",
        table(rows, "vec_id long, embedding array<float>, label int"),
    )
    assert collect_sorted_rows(spark.read.parquet(groups_path), "vec_id", "kept") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_writes_token_store_shards_sequences_and_chat_windows(spark, table, run):
    docs_path = table(TEXTS)
    tokenizer_args = ("--tokenizer", Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
    store = TokenStore.open(
        run("store-tokens", docs_path, *tokenizer_args, "--end-id", 7)
    )
    assert store.get(1).tolist() == [
        *reference_token_ids(TOKENIZER_NAME, TEXTS[0][1]),
        7,
    ]
    shards_df = spark.read.parquet(run("shard", docs_path, "--shards", 2))
    assert collect_sorted_rows(shards_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    [(n_tokens, ids)] = collect_sorted_rows(
        spark.read.parquet(run("pack", docs_path, *tokenizer_args, "--end-id", 7)),
        "n_tokens",
        "ids",
    )
    assert (
        n_tokens == sum(store.shard_tokens) and len(np.frombuffer(ids, "<u2")) == 1_024
    )
    turns_path = table(
        [(1, 0, "user", "hi")], "conv_id long, turn long, role string, text string"
    )
    windows_df = spark.read.parquet(run("format-chats", turns_path, *tokenizer_args))
    assert collect_sorted_rows(windows_df, "text") == [
        ("<|im_start|>user\nhi<|im_end|>\n",)
    ]


def test_exits_on_missing_required_option(table, run):
    with pytest.raises(SystemExit):
        run("shard", table(TEXTS))
