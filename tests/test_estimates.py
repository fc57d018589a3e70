"""Tests for approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right
from math import ceil, floor

import pytest

from reelmart.reports import queries
from tests.compare import connect, rows

_FACT_GENRE_JOIN = "fact_movie_daily AS f JOIN (SELECT DISTINCT * FROM bridge_movie_genre) USING (movie_id)"


@pytest.fixture(params=["generated_data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_movies_is_within_five_percent(spark, folder):
    exact = connect(folder).execute(f"""
        SELECT d.date_id, genre_id, count(*), count(DISTINCT movie_id) FROM {_FACT_GENRE_JOIN}
        JOIN (SELECT DISTINCT date_id FROM fact_movie_daily) AS d ON f.date_id BETWEEN d.date_id - 27 AND d.date_id
        GROUP BY ALL ORDER BY ALL
    """)
    expected = [
        (*key, pytest.approx(n_movies, rel=0.05, abs=2))
        for *key, n_movies in exact.fetchall()
    ]
    assert rows(queries.approx_active_movies(spark, folder)) == expected


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = connect(folder).execute(f"""
        SELECT genre_id, CAST(date_trunc('month', date_id) AS DATE), list(popularity ORDER BY popularity)
        FROM {_FACT_GENRE_JOIN} WHERE popularity IS NOT NULL GROUP BY ALL ORDER BY ALL
    """)
    actual = rows(queries.approx_popularity_quantiles(spark, folder))
    for (*key, values), row in zip(exact.fetchall(), actual, strict=True):
        assert row[:3] == (*key, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert bisect_left(values, estimate) + 1 <= ceil(
                (quantile + 0.005) * len(values)
            )
            assert bisect_right(values, estimate) >= floor(
                (quantile - 0.005) * len(values)
            )
