"""Queries over a data folder that expose each transformation step from landed input to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.dates import to_utc_date
from reelmart.functions.measures import MEASURE_COLUMNS
from reelmart.operators import listing, normalise, validation
from reelmart.runtime.frames import union_all
from reelmart.schema import API_RESPONSES, DISCOVERY_PAGES, FACETS, MOVIE_DOCUMENTS
from reelmart.sources.landed import (
    LISTING_ENDPOINT,
    LOOKUP_ENDPOINT,
    filter_ok_responses,
    parse_responses,
    read_landed,
    to_discovery_pages,
)


def scan_discovery_pages(
    spark: SparkSession, folder: str, max_pages: int | None = None
) -> DataFrame:
    """Return the movie ids and their positions from every usable listing response."""
    responses = listing.limit_pages(
        filter_ok_responses(read_landed(spark, folder, API_RESPONSES)), max_pages
    )
    pages = to_discovery_pages(
        parse_responses(responses, LISTING_ENDPOINT)
    ).dropDuplicates(["listing_id"])
    return listing.listed_ids(pages).selectExpr(
        "listing_id AS response_id", "pos", "run_ts", "page", "movie_id"
    )


def scan_movie_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``usable`` flag, main fields and array sizes of every HTTP 200 lookup response."""
    parsed_responses = parse_responses(
        filter_ok_responses(read_landed(spark, folder, API_RESPONSES)), LOOKUP_ENDPOINT
    )
    fields = [
        "id",
        "title",
        "name",
        "release_date",
        "runtime",
        "budget",
        "adult",
        *MEASURE_COLUMNS,
    ]
    array_sizes = [
        f"array_size({facet.list_field}) AS n_{facet.plural}" for facet in FACETS
    ]
    return parsed_responses.selectExpr(
        "response_id", "usable", *fields, *array_sizes
    ).distinct()


def resolve_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's listed movies with their first listing position and the document to load, if any."""
    pages = read_landed(spark, folder, DISCOVERY_PAGES).dropDuplicates(["listing_id"])
    documents = read_landed(spark, folder, MOVIE_DOCUMENTS).select(
        "run_ts", "id", "fetch_id", "title"
    )
    resolved = listing.resolve_listings(pages, documents)
    return resolved.select(
        "run_ts", "movie_id", "page", "pos", "times_listed", "fetch_id", "title"
    )


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return all validation rule violations in the landed documents."""
    return validation.violations(read_landed(spark, folder, MOVIE_DOCUMENTS))


def normalise_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return a normalised movie row for each valid document."""
    documents = validation.filter_valid_documents(
        read_landed(spark, folder, MOVIE_DOCUMENTS)
    )
    snapshot_date = to_utc_date("run_ts").cast("string").alias("snapshot_date")
    return normalise.movie_rows(documents, "fetch_id", snapshot_date).distinct()


def normalise_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first occurrence of each genre, company, country and language per run."""
    documents = validation.filter_valid_documents(
        read_landed(spark, folder, MOVIE_DOCUMENTS)
    )
    entries = union_all(
        normalise.with_item_key(
            normalise.first_entries_per_run(documents, facet), facet, "dimension"
        )
        for facet in FACETS
    )
    return entries.select("run_ts", "dimension", "item_key", "name", "origin_country")
