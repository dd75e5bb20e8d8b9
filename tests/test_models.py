from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.models import (
    clusters,
    forecast,
    series_types,
    similarity,
    trend_categories,
)
from searchlens.queries import learning
from searchlens.queries.series import clean_points
from searchlens.sources.landing import read_landed
from searchlens.sources.scratch import materialize
from searchlens.sources.snapshots import read_trends
from tests.support import (
    make_df,
    make_landing_df,
    payload,
    points,
    snapshot,
    sundays,
    collect_sorted_rows,
    utc,
)

WEEKS = sundays(date(2022, 1, 2), 209)


@pytest.fixture(scope="module")
def landed_points(spark, medium_tables):
    return materialize(clean_points(spark, medium_tables), "test-points")


def test_neighbours_in_small_geos_match_brute_force_search(landed_points):
    history_df = landed_points.filter(F.year("date").between(2024, 2025)).withColumn(
        "month", F.trunc("date", "month")
    )
    monthly_means = (
        history_df.fillna({"geo": "?"})
        .toPandas()
        .pivot_table("interest_value", ["geo", "keyword"], "month")
        .dropna()
    )
    neighbours_pdf = (
        similarity.similar_series(landed_points, 2024, 2025)
        .fillna({"geo": "?"})
        .toPandas()
    )
    expected_count = 0
    for geo, series in monthly_means[monthly_means.nunique(axis=1) > 1].groupby("geo"):
        correlations = series.droplevel("geo").T.corr()
        expected_count += len(series) * min(5, len(series) - 1)
        for row in neighbours_pdf[neighbours_pdf.geo == geo].itertuples():
            candidate_correlations = correlations[row.keyword].drop(row.keyword)
            assert row.correlation == pytest.approx(
                candidate_correlations[row.neighbour], abs=1e-9
            )
            assert row.correlation == pytest.approx(
                candidate_correlations.nlargest(5).iloc[row.rank - 1], abs=1e-9
            )
    assert len(neighbours_pdf) == expected_count > 0


def test_approximate_neighbours_of_landed_series_are_within_tolerance(landed_points):
    profiles_df = similarity.monthly_profiles(landed_points, 2024, 2025).filter(
        "geo = 'US'"
    )
    vectors = dict(profiles_df.select("keyword", "profile").collect())
    ranked_correlations = dict(
        zip(vectors, np.sort(np.corrcoef(list(vectors.values())))[:, ::-1])
    )
    neighbours = similarity.find_nearest_profiles(
        profiles_df, 24, block_rows=24
    ).collect()
    assert len(vectors) > 48 and len(neighbours) == 5 * len(vectors)
    assert (
        np.mean(
            [
                ranked_correlations[row.keyword][row.rank] - row.correlation <= 0.1
                for row in neighbours
            ]
        )
        >= 0.9
    )


def test_approximate_neighbours_in_geo_with_many_blocks_are_within_tolerance(spark):
    # Random noise is the worst case because it has no clear nearest neighbours. A third of the series are identical.
    vectors = np.random.default_rng(8).normal(50, 10, (3000, 24))
    vectors[2000:] = vectors[0]
    rows = [(str(index), None, vector.tolist()) for index, vector in enumerate(vectors)]
    profiles_df = make_df(
        spark,
        [*rows, ("alone", "GB", rows[0][2])],
        "keyword string, geo string, profile array<double>",
    )
    neighbours_pdf = similarity.find_nearest_profiles(
        profiles_df, 24, block_rows=128
    ).toPandas()

    correlations = np.corrcoef(vectors) - 9 * np.eye(len(vectors))
    series_ids = neighbours_pdf.keyword.astype(int)
    neighbour_ids = neighbours_pdf.neighbour.astype(int)
    assert len(neighbours_pdf.drop_duplicates(["keyword", "neighbour"])) == 5 * len(
        vectors
    )
    np.testing.assert_allclose(
        neighbours_pdf.correlation, correlations[series_ids, neighbour_ids], atol=1e-9
    )
    correlation_gap = (
        np.sort(correlations)[series_ids, -neighbours_pdf["rank"]]
        - neighbours_pdf.correlation
    )
    assert (correlation_gap[series_ids < 2000] <= 0.1).mean() >= 0.9


def test_series_classifier_does_not_leak_test_labels(
    spark, medium_tables, landed_points
):
    reviews_df = read_landed(spark, medium_tables, "series_reviews")
    test_from = learning.TEST_REVIEWS_FROM
    result = series_types.classify_series(landed_points, reviews_df, test_from)
    assert result.test_rows >= 30
    assert result.accuracy >= 0.7

    is_test = (F.col("reviewed_at") >= test_from) & F.col("label").isNotNull()
    relabelled_df = reviews_df.withColumn(
        "label", F.when(is_test, "leaked").otherwise(F.col("label"))
    )
    assert (
        series_types.classify_series(landed_points, relabelled_df, test_from).accuracy
        == 0
    )


@pytest.mark.parametrize(
    ("reviewed_at", "split", "predicted"),
    [("2026-01-01", "train", "low"), ("2026-01-06", "test", None)],
)
def test_series_classifier_handles_one_or_zero_training_classes(
    spark, reviewed_at, split, predicted
):
    history_df = points(
        spark,
        boots=dict.fromkeys(WEEKS[:52], 0),
        hats=dict.fromkeys(WEEKS, 9),
        short={WEEKS[0]: 1},
    )
    reviews = [
        (index, " Boots", "US", label, utc(reviewed_at))
        for index, label in enumerate(["fad", "low", None])
    ]
    result = series_types.classify_series(
        history_df, make_landing_df(spark, "series_reviews", reviews), utc("2026-01-06")
    )
    assert collect_sorted_rows(result.predictions.drop("geo")) == [
        ("boots", split, "low", predicted),
        ("hats", "unlabelled", None, predicted),
    ]


def test_binary_series_classifier_can_be_retrained_in_same_session(spark):
    levels = {f"k{index}": 60 * (index % 2) for index in range(12)}
    history_df = points(
        spark,
        **{
            keyword: dict.fromkeys(WEEKS[:52], level)
            for keyword, level in levels.items()
        },
    )
    labels = {
        keyword: "steady" if level else "low" for keyword, level in levels.items()
    }
    rows = [
        (index, keyword, "US", label, utc("2026-01-01"))
        for index, (keyword, label) in enumerate(labels.items())
    ]
    for _ in range(2):
        result = series_types.classify_series(
            history_df,
            make_landing_df(spark, "series_reviews", rows[2:]),
            utc("2026-01-06"),
        )
        assert (
            dict(collect_sorted_rows(result.predictions, "keyword", "predicted_label"))
            == labels
        )


def test_clusters_have_low_variance_and_assign_profiles_to_nearest_centroid(
    landed_points,
):
    history_pdf = (
        landed_points.withColumn("month", F.month("date"))
        .fillna({"geo": "?"})
        .toPandas()
    )
    monthly_means = history_pdf.pivot_table(
        "interest_value", ["keyword", "geo"], "month"
    ).dropna()
    profiles = monthly_means.div(monthly_means.max(axis=1), axis=0).dropna()
    clusters_pdf = (
        clusters.cluster_by_seasonality(landed_points)
        .fillna({"geo": "?"})
        .toPandas()
        .set_index(["keyword", "geo"])
    )
    assert sorted(clusters_pdf.index) == list(profiles.index)
    clusters_pdf = clusters_pdf.loc[profiles.index]
    assert list(clusters_pdf.peak_month) == list(profiles.idxmax(axis=1))
    assert set(clusters_pdf.cluster) <= set(range(8))

    centroids = profiles.groupby(clusters_pdf.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        centroids.index[distances.argmin(axis=1)] == clusters_pdf.cluster
    ).mean() >= 0.95
    within_cluster_sse = (
        (profiles.to_numpy() - centroids.loc[clusters_pdf.cluster].to_numpy()) ** 2
    ).sum()
    assert (
        within_cluster_sse <= 0.4 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    summer_peak = {day: 80 if day.month == 7 else 8 for day in WEEKS}
    history_df = points(
        spark,
        a=summer_peak,
        b=summer_peak,
        flat=dict.fromkeys(WEEKS, 5),
        zero=dict.fromkeys(WEEKS, 0),
    )
    a, b, flat = (
        row[1:]
        for row in collect_sorted_rows(
            clusters.cluster_by_seasonality(history_df),
            "keyword",
            "peak_month",
            "cluster",
        )
    )
    assert a == b
    assert (a[0], flat[0]) == (7, 1)
    assert a[1] != flat[1]


def test_forecast_outperforms_naive_baseline(landed_points):
    result = forecast.backtest(landed_points, learning.FORECAST_ORIGIN)
    assert result.error < 0.75 * result.naive_error
    assert result.forecasts.filter(
        ~F.col("forecast").between(0, 100) | F.col("forecast").isNull()
    ).isEmpty()


def test_forecast_captures_seasonality_and_ignores_fads_and_future_data(spark):
    origin = date(2025, 9, 28)
    history_df = points(
        spark,
        fad={day: 100 if day == date(2024, 11, 3) else 10 for day in WEEKS},
        seasonal={day: 120 if day.month == 12 else 10 for day in WEEKS},
        stale=dict.fromkeys(WEEKS[:104], 7),
        too_short={day: 5 for day in WEEKS[-116:]},
        jumps_later={day: 10 if day <= origin else 90 for day in WEEKS},
    )
    forecasts_pdf = (
        forecast.backtest(history_df, origin)
        .forecasts.toPandas()
        .pivot(index="date", columns="keyword")
    )
    assert list(forecasts_pdf.index) == sundays(date(2025, 10, 5), 13)
    assert list(forecasts_pdf["forecast"]) == [
        "fad",
        "jumps_later",
        "seasonal",
        "stale",
    ]
    assert (
        set(forecasts_pdf["forecast", "fad"])
        == set(forecasts_pdf["forecast", "jumps_later"])
        == {10}
    )
    assert list(forecasts_pdf["forecast", "seasonal"].iloc[[0, -2]]) == [10, 100]
    assert set(forecasts_pdf["forecast", "stale"]) == {7}
    assert forecasts_pdf["actual", "stale"].isna().all()
    assert set(forecasts_pdf["actual", "jumps_later"]) == {90}


def test_trend_classifier_generalizes_to_unseen_queries(spark, medium_tables):
    trends_df = read_trends(read_landed(spark, medium_tables, "trending_snapshots"))
    result = trend_categories.classify_trends(trends_df, learning.TEST_TRENDS_FROM)
    assert result.test_rows >= 50
    assert result.accuracy >= 0.7


def test_trend_classifier_uses_only_training_labels_and_text(spark):
    def make_trend(query, category=None, *related_queries):
        return {
            "query": query,
            "categories": [{"name": category}, {"name": "Second"}],
            "trend_breakdown": related_queries,
        }

    first_train_payload = payload(
        make_trend("cup final", "Sports"),
        make_trend("Cup Final ", "Weather"),
        make_trend("cup final"),
    )
    second_train_payload = payload(
        make_trend("derby", "Sports"),
        make_trend("storm", "Weather", "heavy rain"),
        make_trend(" ", "Sports"),
    )
    test_payload = payload(
        make_trend("flood", "Unseen", "rain today"),
        make_trend("cup draw"),
        make_trend("zzz"),
        make_trend("storm"),
    )
    rows = [
        snapshot(1, first_train_payload),
        snapshot(2, second_train_payload),
        snapshot(3, test_payload, at="2025-12-25"),
    ]
    result = trend_categories.classify_trends(
        read_trends(make_landing_df(spark, "trending_snapshots", rows)),
        utc("2025-12-25"),
    )
    assert collect_sorted_rows(result.predictions) == [
        ("cup draw", "unlabelled", None, "Sports"),
        ("cup final", "train", "Sports", "Sports"),
        ("derby", "train", "Sports", "Sports"),
        ("flood", "test", "Unseen", "Weather"),
        ("storm", "train", "Weather", "Weather"),
        ("zzz", "unlabelled", None, "Sports"),
    ]
    assert (result.test_rows, result.accuracy) == (1, 0)
