"""Run the models on a folder containing a warehouse written by the jobs, or plain ``<name>.parquet`` tables.

Each function returns the model's output rows. The models log their own metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import anomalies, forecast, genres, revenue, segments
from reelmart.schema import (
    BRIDGE_MOVIE_COMPANY,
    BRIDGE_MOVIE_COUNTRY,
    BRIDGE_MOVIE_GENRE,
    DIM_MOVIE,
    FACT_MOVIE_DAILY,
)
from reelmart.sources.store import read_tables


def predict_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Predict revenue for each movie with a budget released on or after the training cutoff."""
    tables = read_tables(
        spark,
        folder,
        DIM_MOVIE,
        BRIDGE_MOVIE_GENRE,
        BRIDGE_MOVIE_COMPANY,
        BRIDGE_MOVIE_COUNTRY,
    )
    return revenue.predict_revenue(*tables).predictions


def forecast_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast popularity for each snapshot in the last two weeks."""
    return forecast.forecast_popularity(
        *read_tables(spark, folder, FACT_MOVIE_DAILY)
    ).predictions


def suggest_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a genre for each movie that has none or was released on or after the training cutoff."""
    tables = read_tables(
        spark, folder, DIM_MOVIE, BRIDGE_MOVIE_GENRE, BRIDGE_MOVIE_COMPANY
    )
    return genres.suggest_genres(*tables).predictions


def segment_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each movie to an audience segment."""
    return segments.segment_movies(*read_tables(spark, folder, FACT_MOVIE_DAILY)).movies


def popularity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshots that suggest source errors or manipulation."""
    return anomalies.popularity_anomalies(
        *read_tables(spark, folder, FACT_MOVIE_DAILY, DIM_MOVIE)
    )
