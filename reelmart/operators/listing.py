"""Resolve a run's listing pages to the documents to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.dedup import first_per_key

# Sort order of a run's listing. Null page numbers sort last.
LISTING_ORDER = ("unnumbered", "page", "listing_id", "pos")
_MOVIE_RUN_KEY = ["movie_id", "run_ts"]


def limit_pages(pages: DataFrame, max_pages: int | None) -> DataFrame:
    """Return pages 1 to ``max_pages``, or all pages if it is None."""
    return (
        pages if max_pages is None else pages.where(F.col("page").between(1, max_pages))
    )


def listed_ids(pages: DataFrame) -> DataFrame:
    """Return one row per entry with a non-null id, including duplicates. ``pos`` also counts entries without an id."""
    entries = pages.selectExpr(
        "run_ts", "page", "listing_id", "posexplode(results.id) AS (pos, movie_id)"
    )
    return entries.where("movie_id IS NOT NULL")


def first_listings(pages: DataFrame) -> DataFrame:
    """Return each movie's first listing entry per run, with its number of occurrences as ``times_listed``."""
    ids = listed_ids(pages).withColumn("unnumbered", F.isnull("page"))
    return first_per_key(ids, _MOVIE_RUN_KEY, LISTING_ORDER, times_listed=F.count("*"))


def resolve_listings(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Left join ``first_listings`` to each movie's first document of the run. ``fetch_id`` is null if unmatched."""
    with_id = documents.where("id IS NOT NULL").withColumn("movie_id", F.col("id"))
    return first_listings(pages).join(
        first_per_key(with_id, _MOVIE_RUN_KEY, ["fetch_id"]), _MOVIE_RUN_KEY, "left"
    )
