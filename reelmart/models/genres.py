"""Suggest a genre from a movie's title words, companies and runtime.

The model is naive Bayes, stored as a table of weights per feature token and applied with a join. The vocabulary of
companies and words grows with the catalogue, so it would not fit in an in-memory model on every executor.
"""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import split_words
from reelmart.models.evaluation import EvaluationResult, evaluate_hits
from reelmart.operators.skew import plan_salting
from reelmart.runtime.scratch import materialise

CUTOFF = date(2020, 1, 1)
# Smoothing pseudo-count per token, distributed across genres according to the class priors.
_PRIOR_LINKS = 30
_RUNTIME_BAND_MINUTES = 10


def suggest_genres(
    movies: DataFrame,
    genre_links: DataFrame,
    company_links: DataFrame,
    cutoff: date = CUTOFF,
) -> EvaluationResult:
    """Train on the movies released before ``cutoff`` that have a genre, and predict a genre for every other movie.

    The score is the fraction of predictions among a movie's actual genres. The baseline predicts the most common genre.
    """
    genres = genre_links.groupBy("movie_id").agg(
        F.collect_set("genre_id").alias("genres")
    )
    companies = company_links.groupBy("movie_id").agg(
        F.expr("collect_set('company ' || company_id) AS companies")
    )
    examples = materialise(
        movies.join(genres, "movie_id", "left")
        .join(companies, "movie_id", "left")
        .withColumns(
            {"older": F.col("release_date") < cutoff, "clues": _feature_tokens()}
        )
        .selectExpr(
            "movie_id",
            "clues",
            "genres",
            "older IS TRUE AND genres IS NOT NULL AS trains",
        )
    )
    train_df = examples.where("trains")
    test_df = examples.where("NOT trains")
    priors = _class_priors(train_df)
    if priors:
        predictions = test_df.join(
            _predict_genres(test_df, _weights(train_df, priors), priors), "movie_id"
        )
    else:
        predictions = test_df.withColumn("genre_id", F.lit(None).cast("long"))

    result = evaluate_hits(
        predictions.select("movie_id", "genres", "genre_id"),
        model=F.array_contains("genres", F.col("genre_id")),
        baseline=F.array_contains(
            "genres", F.lit(next(iter(priors), None)).cast("long")
        ),
    )
    suggestions = result.predictions.selectExpr(
        "movie_id", "genres IS NOT NULL AS has_genre", "genre_id"
    )
    return replace(result, predictions=suggestions)


def _feature_tokens() -> Column:
    """Build tokens for title words, companies and runtime band, plus a constant token so that every movie is scored."""
    runtime = f"'runtime ' || coalesce(runtime_minutes DIV {_RUNTIME_BAND_MINUTES}, -1)"
    return F.array_union(
        split_words("title"),
        F.expr(f"coalesce(companies, array()) || array({runtime}, 'any movie')"),
    )


def _class_priors(train_df: DataFrame) -> dict[int, float]:
    """Return each genre's relative frequency among the training labels, most common first."""
    counts = dict(
        train_df.select(F.explode("genres").alias("genre_id"))
        .groupBy("genre_id")
        .count()
        .collect()
    )
    total = sum(counts.values())
    return {
        genre: counts[genre] / total
        for genre in sorted(counts, key=lambda genre: (-counts[genre], genre))
    }


def _weights(train_df: DataFrame, priors: dict[int, float]) -> DataFrame:
    """Compute each token's smoothed log weight per genre, in the order of ``priors``."""
    weights_sql = ", ".join(
        f"ln(1 + count_if(array_contains(genres, {genre}L)) / {_PRIOR_LINKS * prior!r}d)"
        for genre, prior in priors.items()
    )
    return (
        train_df.withColumn("clue", F.explode("clues"))
        .groupBy("clue")
        .agg(F.expr(f"array({weights_sql}) AS weights"))
    )


def _predict_genres(
    test_df: DataFrame, weights: DataFrame, priors: dict[int, float]
) -> DataFrame:
    """Return the top-scoring genre per movie. Scores are rounded so that summation order cannot affect ties."""
    scores_sql = ", ".join(
        f"struct(round({math.log(prior)!r}d + sum(weights[{i}]), 9) AS score, {genre}L AS genre_id)"
        for i, (genre, prior) in enumerate(priors.items())
    )
    tokens = test_df.selectExpr("movie_id", "explode(clues) AS clue")
    weighted_tokens = plan_salting(tokens, ["clue"]).join(tokens, weights)
    return weighted_tokens.groupBy("movie_id").agg(
        F.expr(f"array_max(array({scores_sql})).genre_id AS genre_id")
    )
