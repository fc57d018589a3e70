"""Queries that replay a data folder's landed tables through the streaming jobs and return the final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.schema import (
    API_RESPONSES,
    BRIDGE_MOVIE_COUNTRY,
    DIM_COUNTRY,
    DISCOVERY_PAGES,
    MOVIE_DOCUMENTS,
)
from reelmart.sources.landed import read_landed
from reelmart.sources.store import read_tables
from reelmart.streaming import ingest, monitoring, popularity
from reelmart.streaming.arrivals import replay

# Document columns unused by the streaming jobs, dropped to avoid copying them during replay.
_DESCRIPTIVE_COLUMNS = (
    "original_title",
    "status",
    "original_language",
    "runtime",
    "budget",
    "revenue",
    "homepage",
    "imdb_id",
)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, MOVIE_DOCUMENTS).drop(*_DESCRIPTIVE_COLUMNS)


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return ingested response counts by run, endpoint and outcome."""
    return ingest.get_ingest_totals(
        replay(ingest.ingest_responses, read_landed(spark, folder, API_RESPONSES))
    )


def stream_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily snapshot facts derived from the documents."""
    return ingest.read_current_facts(
        replay(ingest.daily_facts, _read_documents(spark, folder))
    )


def stream_movie_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's latest state, fetch count and peak popularity."""
    return popularity.MOVIE_STATE.read(
        replay(popularity.movie_latest, _read_documents(spark, folder))
    )


def stream_continent_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the continent ranking based on each movie's latest document."""
    links, countries = read_tables(spark, folder, BRIDGE_MOVIE_COUNTRY, DIM_COUNTRY)
    job_factory = partial(
        popularity.continent_popularity, links=links, countries=countries
    )
    store = replay(job_factory, _read_documents(spark, folder))
    return store.read(popularity.CONTINENT_RANKING).select(
        "continent", "avg_popularity", "n_movies", "total_votes"
    )


def stream_popularity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movies and dates where peak popularity at least doubled day over day."""
    documents = read_landed(spark, folder, MOVIE_DOCUMENTS).select(
        "landed_at", "run_ts", "id", "popularity"
    )
    return replay(popularity.popularity_spikes, documents).read(popularity.SPIKE_ALERTS)


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return success, failure and late-arrival counts per ten-minute window and endpoint."""
    responses = read_landed(spark, folder, API_RESPONSES).drop("body")
    return monitoring.FETCH_HEALTH.read(replay(monitoring.fetch_health, responses))


def stream_listing_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each movie in a run was listed, fetched or both."""
    pages = read_landed(spark, folder, DISCOVERY_PAGES)
    documents = read_landed(spark, folder, MOVIE_DOCUMENTS).select(
        "landed_at", "run_ts", "fetch_id", "id"
    )
    return monitoring.LISTING_MATCHES.read(
        replay(monitoring.listing_match, pages, documents)
    )
