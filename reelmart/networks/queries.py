"""Network analyses over a folder: either a warehouse written by the jobs or plain ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.networks import movies
from reelmart.networks.influence import influence
from reelmart.schema import (
    BRIDGE_MOVIE_COMPANY,
    CATALOGUE_FACETS,
    DIM_COMPANY,
    DIM_MOVIE,
    Table,
)
from reelmart.sources.store import TableStore


def _read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the tables as stored. Each analysis deduplicates bridge rows in one of its own shuffles."""
    return list(map(TableStore(spark, folder).read_verbatim, tables))


def company_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's partners and PageRank in the co-production network."""
    return influence(*_read_tables(spark, folder, BRIDGE_MOVIE_COMPANY, DIM_COMPANY))


def duplicate_movie_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the catalogue entries that refer to the same movie."""
    return movies.duplicate_groups(*_read_tables(spark, folder, DIM_MOVIE))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie, return the five most similar movies that share a company with it."""
    return movies.similar_movies(
        *_read_tables(spark, folder, *(facet.bridge for facet in CATALOGUE_FACETS))
    )
