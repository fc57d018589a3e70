"""Test model performance on held-out data and check for data leakage."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart import schema
from reelmart.models import queries
from reelmart.models.anomalies import popularity_anomalies
from reelmart.models.forecast import forecast_popularity
from reelmart.models.genres import suggest_genres
from reelmart.models.revenue import predict_revenue
from reelmart.models.segments import segment_movies
from reelmart.reports.views import latest_facts
from reelmart.sources.store import read_tables
from tests.builders import make_df
from tests.compare import connect, rows

_GENRE_TRAINING_FILTER = "release_date < '2020-01-01' AND movie_id IN (SELECT movie_id FROM bridge_movie_genre)"
EXPECTED_MOVIES = {
    queries.predict_revenue: "FROM dim_movie WHERE release_date >= '2020-01-01' AND budget_usd > 0",
    queries.suggest_genres: f"FROM dim_movie WHERE ({_GENRE_TRAINING_FILTER}) IS NOT TRUE",
    queries.forecast_popularity: """
        FROM fact_movie_daily WHERE popularity >= 0
        QUALIFY date_id > min(date_id) OVER (PARTITION BY movie_id)
            AND date_id > (SELECT max(date_id) - 14 FROM fact_movie_daily)""",
    queries.segment_movies: """
        FROM fact_movie_daily QUALIFY date_id = max(date_id) OVER (PARTITION BY movie_id)
            AND popularity >= 0 AND vote_average IS NOT NULL AND vote_count > 0""",
}


@pytest.fixture(scope="module")
def tables(spark, generated_data):
    """Return the movie dimension, the genre, company and country bridge tables, and the daily facts."""
    return read_tables(
        spark,
        generated_data,
        schema.DIM_MOVIE,
        *schema.BRIDGES[:3],
        schema.FACT_MOVIE_DAILY,
    )


def _root_mean_square(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.parametrize("query", EXPECTED_MOVIES, ids=lambda query: query.__name__)
def test_edge_cases_preserve_rows_and_yield_finite_predictions(
    spark, request, query, data
):
    folder = request.getfixturevalue(data)
    result = query(spark, folder)
    expected = (
        connect(folder)
        .execute(f"SELECT movie_id {EXPECTED_MOVIES[query]} ORDER BY 1")
        .fetchall()
    )
    assert rows(result, "movie_id") == expected
    assert all(math.isfinite(row[-1]) for row in rows(result))


def test_revenue_model_beats_mean_baseline_without_target_leakage(tables):
    movies, *links, _ = tables
    result = predict_revenue(movies, *links)
    predictions = rows(result.predictions)
    log_rmse = _root_mean_square(
        math.log(predicted / actual) for _, actual, predicted in predictions if actual
    )
    assert result.model == pytest.approx(log_rmse) and log_rmse < 0.6 * result.baseline
    masked_movies = movies.withColumn(
        "revenue_usd", F.expr("IF(release_date < '2020-01-01', revenue_usd, 1)")
    )
    masked_predictions = rows(predict_revenue(masked_movies, *links).predictions)
    assert [row[2] for row in masked_predictions] == pytest.approx(
        [row[2] for row in predictions]
    )


def test_forecast_beats_naive_baseline_without_lookahead(tables):
    facts = tables[-1]
    result = forecast_popularity(facts)
    predictions = rows(result.predictions)
    log_rmse = _root_mean_square(
        math.log1p(row[4]) - math.log1p(row[2]) for row in predictions
    )
    assert result.model == pytest.approx(log_rmse) and log_rmse < 0.95 * result.baseline
    cutoff = predictions[len(predictions) // 2][0]
    perturbed_facts = facts.withColumn(
        "popularity",
        F.col("popularity") * F.when(F.col("date_id") >= cutoff, 9).otherwise(1),
    )
    perturbed_predictions = rows(forecast_popularity(perturbed_facts).predictions)
    assert [
        row[4] for row in perturbed_predictions if row[0] <= cutoff
    ] == pytest.approx([row[4] for row in predictions if row[0] <= cutoff])


def test_genre_model_beats_most_frequent_baseline_without_label_leakage(tables):
    movies, genre_links, company_links, *_ = tables
    result = suggest_genres(movies, genre_links, company_links)
    links = set(rows(genre_links))
    hits = [
        pair in links
        for pair in rows(result.predictions.where("has_genre"), "movie_id", "genre_id")
    ]
    assert (
        result.model == pytest.approx(np.mean(hits))
        and result.model > result.baseline + 0.15
    )
    training_links = genre_links.join(
        movies.where("release_date < '2020-01-01'"), "movie_id", "left_semi"
    )
    masked_predictions = suggest_genres(
        movies, training_links, company_links
    ).predictions
    assert rows(masked_predictions, "movie_id", "genre_id") == rows(
        result.predictions, "movie_id", "genre_id"
    )


def test_predictions_require_at_least_one_training_row(spark, tables):
    _, genre_links, company_links, country_links, _ = tables
    holdout_movie = {
        "movie_id": 1,
        "title": "New",
        "release_date": date(2024, 1, 1),
        "budget_usd": 4000,
    }
    training_movie = {
        "movie_id": 2,
        "title": "Old",
        "release_date": date(2000, 1, 1),
        "budget_usd": 2000,
        "revenue_usd": 6000,
    }
    holdout_only = make_df(spark, schema.DIM_MOVIE, [holdout_movie])
    all_movies = make_df(spark, schema.DIM_MOVIE, [holdout_movie, training_movie])
    assert rows(
        suggest_genres(holdout_only, genre_links, company_links).predictions
    ) == [(1, False, None)]
    links = (genre_links, company_links, country_links)
    assert rows(predict_revenue(holdout_only, *links).predictions) == [(1, None, None)]
    assert rows(predict_revenue(all_movies, *links).predictions) == [
        (1, None, pytest.approx(12_000))
    ]


def test_segments_are_compact_and_distances_are_measured_from_centroids(tables):
    result = segment_movies(tables[-1])
    joined = result.movies.join(latest_facts(tables[-1]), ["movie_id", "snapshot_date"])
    actual = np.array(
        rows(joined, "segment", "distance", "popularity", "vote_average", "vote_count"),
        dtype=float,
    )
    points = np.column_stack(
        [np.log1p(actual[:, 2]), actual[:, 3], np.log1p(actual[:, 4])]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert list(result.segments) == list(range(6))
    for segment_id, segment in result.segments.items():
        in_segment = actual[:, 0] == segment_id
        assert (segment.size, segment.centre) == (
            in_segment.sum(),
            pytest.approx(points[in_segment].mean(axis=0)),
        )
        assert actual[in_segment, 1] == pytest.approx(
            np.linalg.norm(points[in_segment] - segment.centre, axis=1)
        )
    assert np.mean(actual[:, 1] ** 2) < 1.0


def test_identical_points_share_one_segment(spark):
    facts = make_df(
        spark,
        schema.FACT_MOVIE_DAILY,
        [(date(2025, 1, 1), movie_id, 0.1, 7, 3) for movie_id in range(9)],
    )
    assert set(rows(segment_movies(facts).movies, "segment", "distance")) == {(0, 0.0)}


def test_injected_anomalies_are_flagged_but_recoveries_are_not(spark):
    rng, start = Random(2), date(2025, 1, 1)
    facts = {
        (day, movie_id): [
            round(50 * rng.lognormvariate(0, 0.15), 3),
            7.0,
            1000 + 5 * day,
        ]
        for day in range(30)
        for movie_id in range(40)
    }
    # Synthetic anomalies: (day, movie_id) -> (measure index, corrupted value, expected reason).
    injected_anomalies = {
        (10, 1): (0, 900, "popularity_spike"),
        (29, 2): (0, 0.5, "popularity_collapse"),
        (12, 3): (1, 1.5, "rating_drop"),
        (15, 4): (2, 700, "votes_lost"),
        (20, 5): (2, 5000, "vote_surge"),
        (0, 6): (0, -3, "impossible_value"),
    }
    for key, (measure_index, value, _) in injected_anomalies.items():
        facts[key][measure_index] = value
    facts[9, 1] = [None, None, None]
    history = [
        (start + timedelta(day), movie_id, *measures)
        for (day, movie_id), measures in facts.items()
    ]
    movies = make_df(spark, schema.DIM_MOVIE, [(1, "Kites")])
    flagged = popularity_anomalies(
        make_df(spark, schema.FACT_MOVIE_DAILY, history), movies
    )
    assert {
        ((row.date_id - start).days, row.movie_id): row.reason
        for row in flagged.collect()
    } == {key: reason for key, (_, _, reason) in injected_anomalies.items()}


@pytest.mark.parametrize(("n_movies", "n_days"), [(3, 30), (1, 12)])
def test_spike_is_flagged_with_limited_history(spark, n_movies, n_days):
    rng, start = Random(3), date(2025, 1, 1)
    history = [
        (
            start + timedelta(day),
            movie_id,
            rng.randint(45, 55) * (1000 if (day, movie_id) == (8, 0) else 1),
            7,
            100,
        )
        for day in range(n_days)
        for movie_id in range(n_movies)
    ]
    flagged = popularity_anomalies(
        make_df(spark, schema.FACT_MOVIE_DAILY, history),
        make_df(spark, schema.DIM_MOVIE, []),
    )
    assert rows(flagged, "date_id", "movie_id", "reason") == [
        (start + timedelta(8), 0, "popularity_spike")
    ]


def test_anomaly_rate_is_low_on_typical_data(spark, generated_data, empty_data, tables):
    assert (
        0
        < queries.popularity_anomalies(spark, generated_data).count()
        < 0.02 * tables[-1].count()
    )
    assert queries.popularity_anomalies(spark, empty_data).isEmpty()
