from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    documents,
    apply_random_edits,
    library_tokenizer,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def write_corpus(
    spark,
    corpus_dir,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    documents(spark, docs).withColumn("n_chars", F.length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_each_cleaning_stage_and_packs_remaining_documents(spark, tmp_path):
    rows, expected = make_edge_case_documents()
    # The insult and password are synthetic test data.
    labelled_texts = {
        n: generate_text(n, 40, 300) + " snarglewump" * (n % 3 == 0)
        for n in range(100, 300)
    }
    original_text = generate_text(2, 200)
    benchmark_text = generate_text(3, 25)
    injected_texts = {
        400: original_text,
        401: original_text,
        402: apply_random_edits(original_text, 0, 2),
        403: f"{generate_text(4, 500)} {benchmark_text}",
        404: "login with password=madeup123 please",
    }
    labels = [(n, int(n % 3 == 0)) for n in labelled_texts]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, *labelled_texts.items(), *injected_texts.items()],
        labels,
        [(0, benchmark_text)],
    )
    expected |= {n: text for n, text in labelled_texts.items() if n % 3}
    expected |= {400: original_text, 404: "login with password=<SECRET> please"}
    min_id_by_text = {
        text: n
        for n, text in sorted(expected.items(), reverse=True)
        if text and text.strip()
    }

    tokens_by_doc_id = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "start", "ids"
    ):
        tokens_by_doc_id.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u2").tolist()
        )
    decode = library_tokenizer("byte_bpe_50k.json").decode
    decoded_texts = {
        n: decode(ids[:-1], skip_special_tokens=False)
        for n, ids in tokens_by_doc_id.items()
    }
    assert decoded_texts == {
        n: text or ""
        for n, text in expected.items()
        if min_id_by_text.get(text, n) == n
    }


def test_redaction_preserves_schema_and_updates_n_chars(spark):
    # The password is synthetic test data.
    docs_df = documents(spark, [(1, "passwd=madeup12345"), (2, None)]).withColumn(
        "n_chars", F.lit(18).cast("long")
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "")
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [
        ("passwd=<SECRET>", 15),
        (None, 18),
    ]


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(
        spark, tmp_path / "corpus", [(1, "one"), (2, "two")], [], []
    )
    output_dir = str(tmp_path / "out")
    first_stage = mock.Mock(
        side_effect=lambda spark, docs_df, input_dir: docs_df.filter("doc_id = 2")
    )

    def fail_on_write(spark, docs_df, input_dir):
        return docs_df.withColumn("text", F.raise_error("stopped").cast("string"))

    monkeypatch.setattr(corpus_pipeline, "get_session", lambda _: spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("packing", fail_on_write)]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.main([corpus_dir, output_dir])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first_stage), ("packing", corpus_pipeline.pack)],
    )
    corpus_pipeline.main([corpus_dir, output_dir])
    assert first_stage.call_count == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/sequences"), "doc_ids", "n_tokens"
    ) == [([2], 2)]

    other_corpus_dir = write_corpus(spark, tmp_path / "other", [], [], [])
    for existing_dir in (output_dir, corpus_dir):
        with pytest.raises(FileExistsError):
            corpus_pipeline.run(spark, other_corpus_dir, existing_dir)
