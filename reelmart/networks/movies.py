"""Duplicate detection and similarity search for movies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmart.operators.graph import connected_components, star_edges
from reelmart.operators.similarity import nearest_items
from reelmart.runtime.frames import union_all


def duplicate_groups(movies: DataFrame) -> DataFrame:
    """Group duplicate movies into connected components, matching on ``imdb_id`` or on title and release date."""
    match_keys = union_all(
        [
            movies.where("imdb_id != ''").select("movie_id", "imdb_id"),
            movies.where("title != '' AND release_date IS NOT NULL").select(
                "movie_id", "title", "release_date"
            ),
        ]
    ).selectExpr("movie_id", "struct(imdb_id, title, release_date) AS identity")
    edges = star_edges(match_keys, ["identity"], "movie_id")
    return connected_components(edges).toDF("movie_id", "group_id", "group_size")


def similar_movies(
    genre_links: DataFrame,
    company_links: DataFrame,
    country_links: DataFrame,
    top_k: int = 5,
) -> DataFrame:
    """Return each movie's ``top_k`` matches by genre, company and country overlap, among movies sharing a company."""

    def hash_features(links: DataFrame, key: str) -> DataFrame:
        return links.selectExpr(
            "movie_id AS item", f"xxhash64('{key}', {key}) AS feature"
        )

    scoring_features = hash_features(genre_links, "genre_id").union(
        hash_features(country_links, "iso_3166_1")
    )
    neighbours = nearest_items(
        hash_features(company_links, "company_id"), scoring_features, top_k
    )
    return neighbours.toDF("movie_id", "position", "similar_id", "similarity")
