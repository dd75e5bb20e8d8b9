import random

import pyarrow as pa
import pytest

from searchlens.llm import queries
from searchlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ["snarglewump", "blatherskrog", "frumplegriss"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{generate_text(n, 30, 300)} {rng.choice(INSULTS) if n % 4 == 0 else ''}")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    docs_df = documents(spark, [*rows, rows[0], (400, None), (None, "x")])
    return fit_toxicity(
        docs_df, with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    )


def test_detects_unseen_misspellings(model):
    words = ["SNARGLEWUMPS!", "blatherskr0g", "frrumplegriss", "marmalade", ""]
    scores = model.predict(
        pa.array([f"{generate_text(1_000, 12, 300)} {word}" for word in words])
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False, False]


def test_edge_case_scores_match_local_predictions(spark, model):
    rows = make_edge_case_documents()[0]
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "text", "score"
    )
    assert len(scored_rows) == len(rows)
    for text, score in scored_rows:
        assert 0 <= score < 0.5 and score == pytest.approx(
            model.predict(pa.array([text or ""]))[0]
        )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(5, 20_000, 300) + " snarglewump" * 2_000),
            (2, generate_text(5, 20_000, 300)),
        ],
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        docs_df.filter("doc_id = 2")
    )


def test_predicts_non_toxic_when_training_set_is_empty(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert model.predict(pa.array(["snarglewump", None])).max() < 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_predicts_class_prior_when_training_texts_are_null(spark):
    docs_df = documents(spark, [(n, None) for n in range(4)])
    labels = [(n, int(n == 0)) for n in range(4)]
    model = fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert model.predict(pa.array(["any"]))[0] == pytest.approx(0.25, abs=0.01)


def test_held_out_recall_meets_per_class_thresholds(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_tables).collect()
    assert len(rows) == len(read_table_rows(medium_tables, "documents", "doc_id"))
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall
