"""Train a trend category classifier on labelled queries and predict categories for unlabelled ones.

The model is naive Bayes over the words of a query and its related queries. It is a table of word weights that is
trained by aggregation and applied with a join, so the vocabulary never has to fit on one machine.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.actions import run_concurrently
from searchlens.functions.text import words
from searchlens.models.evaluation import (
    Classification,
    score_classification,
    time_split,
)
from searchlens.operators.joins import look_up
from searchlens.operators.trending import normalize_queries
from searchlens.sources.scratch import materialize


def _build_examples(trends: DataFrame, test_from: datetime) -> DataFrame:
    """Return one row per query, labelled with its most frequent first-listed category."""
    label = F.mode(F.get("category_names", 0), deterministic=True)
    split = time_split(label, F.min("collected_at"), test_from)
    return trends.groupBy("query").agg(split.alias("split"), label.alias("label"))


def _extract_query_words(trends: DataFrame) -> DataFrame:
    """Return the distinct words of each query, so that frequently collected queries carry no extra weight."""
    text = F.concat_ws(" ", "query", "trend_breakdown")
    return trends.select(
        "query", F.explode(F.array_distinct(words(text))).alias("word")
    ).distinct()


def _predict_category(
    query_words: DataFrame, train: DataFrame, smoothing: float
) -> DataFrame:
    """Predict the most likely category for each query, among the categories that share a word with it.

    Each in-vocabulary word adds the category's unseen-word log probability to its score, and ``evidence`` corrects
    this where the word did occur with the category. Only observed (word, category) pairs therefore need a weight.
    """
    word_counts = materialize(
        query_words.join(train, "query").groupBy("word", "label").count(), "word-counts"
    )
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    category_stats = (
        word_counts.groupBy("label")
        .agg(F.sum("count").alias("words"))
        .join(train.groupBy("label").agg(F.log(F.count("*")).alias("prior")), "label")
        .select(
            "label",
            "prior",
            F.log(smoothing / (F.col("words") + smoothing * vocab_size)).alias(
                "unseen"
            ),
        )
    )
    weights = word_counts.withColumns(
        {
            "evidence": F.log1p(F.col("count") / smoothing),
            "first_of_word": F.row_number().over(
                Window.partitionBy("word").orderBy("label")
            )
            == 1,
        }
    )
    evidence = (
        look_up(query_words, weights, "word")
        .groupBy("query", "label")
        .agg(
            F.sum("evidence").alias("evidence"),
            F.count_if("first_of_word").alias("known_words"),
        )
        .withColumn(
            "known_words", F.sum("known_words").over(Window.partitionBy("query"))
        )
    )
    # Round so that ties do not depend on the floating-point summation order across tasks.
    score = F.round(
        F.col("prior") + F.col("known_words") * F.col("unseen") + F.col("evidence"), 9
    )
    top_label = F.max(F.struct(score, "label"))["label"].alias("likeliest")
    return look_up(evidence, category_stats, "label").groupBy("query").agg(top_label)


def classify_trends(
    trends: DataFrame, test_from: datetime, smoothing: float = 0.1
) -> Classification:
    """Predict a category for each distinct query, and evaluate on those first seen at or after ``test_from``.

    Queries with no in-vocabulary words fall back to the most frequent training category.
    """
    normalized = normalize_queries(trends)
    examples, query_words = run_concurrently(
        trends.sparkSession,
        lambda: materialize(_build_examples(normalized, test_from), "searches"),
        lambda: materialize(_extract_query_words(normalized), "search-words"),
    )
    train = examples.filter(F.col("split") == "train").select("query", "label")
    majority_label = train.agg(F.mode("label", deterministic=True)).scalar()
    predictions = examples.join(
        _predict_category(query_words, train, smoothing), "query", "left"
    ).select(
        "query",
        "split",
        "label",
        F.coalesce("likeliest", majority_label).alias("predicted_category"),
    )
    return score_classification(predictions, "predicted_category")
