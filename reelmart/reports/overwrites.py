"""Reports that preview how a load would change user-facing values.

A load overwrites unconditionally: a document's missing values erase stored ones, and a single mention sets a
dimension's name for all movies. These reports show the impact before the load runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import blank_to_null
from reelmart.operators.normalise import (
    RECENCY_ORDER,
    entry_precedence,
    entry_rows,
    latest_movies,
    with_item_key,
)
from reelmart.operators.validation import filter_valid_documents
from reelmart.runtime.frames import union_all
from reelmart.schema import DIM_MOVIE, FACETS, TEXT, Facet

DESCRIPTIVE_COLUMNS = [
    name
    for name in DIM_MOVIE.columns
    if name not in ("movie_id", "inserted_at", "updated_at")
]
_AMOUNT_COLUMNS = ("budget_usd", "revenue_usd")
_CHANGE_TYPES = ("kept", "filled", "changed", "erased")


def movie_overwrites(movies: DataFrame, documents: DataFrame) -> DataFrame:
    """Count, per column, the stored movies whose value their latest valid document would keep, fill, change or erase.

    Null, empty text and an amount of 0 all mean unknown, so a change from one to another counts as kept.
    """
    matched = movies.alias("old").join(
        latest_movies(filter_valid_documents(documents)).alias("new"), "movie_id"
    )
    return (
        matched.select(
            *(_classify_change(name).alias(name) for name in DESCRIPTIVE_COLUMNS)
        )
        .unpivot([], DESCRIPTIVE_COLUMNS, "column_name", "fate")
        .groupBy("column_name")
        .agg(
            *(
                F.count_if(F.col("fate") == change_type).alias(f"n_{change_type}")
                for change_type in _CHANGE_TYPES
            )
        )
    )


def _classify_change(name: str) -> Column:
    old = _unknown_to_null("old", name)
    new = _unknown_to_null("new", name)
    change_type = (
        F.when(old.isNull(), "filled").when(new.isNull(), "erased").otherwise("changed")
    )
    return F.when(old.eqNullSafe(new), "kept").otherwise(change_type)


def _unknown_to_null(table_alias: str, name: str) -> Column:
    value = F.col(f"{table_alias}.{name}")
    if name in _AMOUNT_COLUMNS:
        return F.nullifzero(value)
    return blank_to_null(value) if DIM_MOVIE.schema[name].dataType == TEXT else value


def name_conflicts(documents: DataFrame) -> DataFrame:
    """Find the genres, companies, countries and languages with conflicting names (including null) in valid documents.

    Each row has the name that the lenient load (``load-sound``) would store, and the name that most movies use,
    with ties broken by ascending name. The strict load takes only listed documents of committed runs, so it may store
    a different name. Counting distinct movies instead of mentions stops a frequently polled movie from dominating.
    """
    return union_all(
        with_item_key(
            _find_facet_conflicts(filter_valid_documents(documents), facet),
            facet,
            "dimension",
        )
        for facet in FACETS
    )


def _find_facet_conflicts(documents: DataFrame, facet: Facet) -> DataFrame:
    precedence = F.min(F.struct(*entry_precedence(["fetch_id"]))).alias("precedence")
    return (
        entry_rows(documents, facet, "id", *RECENCY_ORDER)
        .groupBy(facet.key, "name")
        .agg(F.count_distinct("id").alias("n_movies"), precedence)
        .groupBy(facet.key)
        .agg(
            F.count("*").alias("n_spellings"),
            F.min_by("name", "precedence").alias("lenient_load_name"),
            F.min_by("n_movies", "precedence").alias("lenient_load_name_movies"),
            F.min_by("name", F.struct(F.negative("n_movies"), "name")).alias(
                "usual_name"
            ),
            F.max("n_movies").alias("usual_name_movies"),
        )
        .where("n_spellings > 1")
    )
