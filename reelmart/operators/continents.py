"""Map countries to continents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def countries_with_continent(countries: DataFrame) -> DataFrame:
    """Return the countries whose continent is neither null nor empty."""
    return countries.where("continent != ''")


def movie_continents(links: DataFrame, countries: DataFrame) -> DataFrame:
    """Return (movie_id, continent) for each movie country with a continent. Co-productions may yield duplicates."""
    return links.join(countries_with_continent(countries), "iso_3166_1").select(
        "movie_id", "continent"
    )


def set_continents(countries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Update each country's continent from its last valid lookup row, never adding rows or clearing values."""
    joined = countries.join(
        _aggregate_lookup_by_code(lookup).where("valid"), "iso_3166_1", "left"
    )
    return joined.withColumn(
        "continent", F.coalesce("new_continent", "continent")
    ).select(*countries.columns)


def preview_continent_updates(countries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return a one-row dry-run summary of ``set_continents``.

    Every lookup line, including duplicates, is counted as ``dropped`` (invalid), ``updated`` (its country exists) or
    ``skipped``. ``changed`` is the number of countries whose continent would change.
    """
    existing = countries.selectExpr("iso_3166_1", "continent", "true AS stored")
    return (
        _aggregate_lookup_by_code(lookup)
        .join(existing, "iso_3166_1", "left")
        .selectExpr(
            "coalesce(sum(n_lines) FILTER (WHERE NOT valid), 0) AS dropped",
            "coalesce(sum(n_lines) FILTER (WHERE valid AND stored), 0) AS updated",
            "coalesce(sum(n_lines) FILTER (WHERE valid AND stored IS NULL), 0) AS skipped",
            "count_if(valid AND stored AND continent IS DISTINCT FROM new_continent) AS changed",
        )
    )


def _aggregate_lookup_by_code(lookup: DataFrame) -> DataFrame:
    return lookup.groupBy("iso_3166_1", "valid").agg(
        F.count("*").alias("n_lines"),
        F.max_by("continent", "line_no").alias("new_continent"),
    )
