"""Normalise nested movie documents into star schema rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_iso_date, to_utc_date
from reelmart.functions.measures import MEASURE_COLUMNS
from reelmart.functions.text import text_fallback
from reelmart.operators.dedup import Order, first_per_key, last_per_key
from reelmart.schema import DIM_MOVIE, FACETS, FACT_MOVIE_DAILY, LANGUAGE, Facet, Table

# Sorts a movie's documents from oldest to newest.
RECENCY_ORDER = ("run_ts", "fetch_id")
# Fact table key, in the column order that sorts fastest, since a batch has few days and many movies.
FACT_KEY = ("movie_id", "date_id")


def movie_rows(documents: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return one typed movie row per document, with the ``passthrough`` columns first.

    A null or empty title falls back to ``name``, null amounts default to 0 and a null ``adult`` defaults to false.
    Whitespace and case are preserved.
    """
    return documents.select(
        *passthrough,
        F.expr("id AS movie_id"),
        text_fallback("title", "name").alias("title"),
        "original_title",
        parse_iso_date("release_date").alias("release_date"),
        "status",
        "original_language",
        F.expr("runtime AS runtime_minutes"),
        F.expr("coalesce(budget, 0) AS budget_usd"),
        F.expr("coalesce(revenue, 0) AS revenue_usd"),
        F.expr("coalesce(adult, false) AS adult"),
        "homepage",
        "imdb_id",
    )


def fact_rows(documents: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return one snapshot row per document, dated by its run. Missing measures stay null."""
    return documents.select(
        *passthrough,
        to_utc_date("run_ts").alias("date_id"),
        F.expr("id AS movie_id"),
        *MEASURE_COLUMNS,
    )


def link_rows(documents: DataFrame, facet: Facet, *passthrough: str) -> DataFrame:
    """Explode the facet's array into one bridge row per entry."""
    return documents.selectExpr(
        *passthrough, "id AS movie_id", f"explode({facet.listed_keys}) AS {facet.key}"
    )


def entry_rows(documents: DataFrame, facet: Facet, *passthrough: str) -> DataFrame:
    """Explode the facet's array into one dimension row per entry, with its index as ``entry_pos``."""
    entries = documents.selectExpr(
        *passthrough, f"posexplode({facet.list_field}) AS (entry_pos, entry)"
    )
    attributes = [
        f"entry.{name}"
        for name in facet.dimension.columns
        if name in ("name", "origin_country")
    ]
    if facet is LANGUAGE:
        attributes = [text_fallback("entry.english_name", "entry.name").alias("name")]
    return entries.select(
        *passthrough,
        "entry_pos",
        F.col(f"entry.{facet.entry_key}").alias(facet.key),
        *attributes,
    )


def staged_rows(documents: DataFrame, table: Table, *passthrough: str) -> DataFrame:
    """Extract the staging rows for one of the ten loaded tables, including duplicates."""
    if table is DIM_MOVIE:
        return movie_rows(documents, *passthrough)
    if table is FACT_MOVIE_DAILY:
        return fact_rows(documents, *passthrough)
    for facet in FACETS:
        if table is facet.dimension:
            return entry_rows(documents, facet, *passthrough)
        if table is facet.bridge:
            return link_rows(documents, facet, *passthrough)
    raise ValueError(f"documents supply no rows to {table.name}")


def latest_movies(documents: DataFrame) -> DataFrame:
    """Return the latest row per movie, with audit timestamps from its first and last runs."""
    audit_columns = {"inserted_at": F.min("run_ts"), "updated_at": F.max("run_ts")}
    return last_per_key(
        movie_rows(documents, *RECENCY_ORDER),
        DIM_MOVIE.key,
        RECENCY_ORDER,
        **audit_columns,
    )


def latest_facts(documents: DataFrame) -> DataFrame:
    """Return the latest snapshot per movie and day, with ``inserted_at`` from the first run that supplied one."""
    return last_per_key(
        fact_rows(documents, *RECENCY_ORDER),
        FACT_KEY,
        RECENCY_ORDER,
        inserted_at=F.min("run_ts"),
    )


def first_entries_per_run(documents: DataFrame, facet: Facet) -> DataFrame:
    """Return the first entry per run and key, ordered by fetch and then by array index."""
    return first_per_key(
        entry_rows(documents, facet, *RECENCY_ORDER),
        [facet.key, "run_ts"],
        ["fetch_id", "entry_pos"],
    )


def entry_precedence(document_order: Sequence[str]) -> Order:
    """Return the sort order for deduplicating entries: latest run first, then first occurrence within the run."""
    return [F.negative(F.unix_micros("run_ts")), *document_order, "entry_pos"]


def latest_entries(
    documents: DataFrame, facet: Facet, document_order: Sequence[str]
) -> DataFrame:
    """Return the entry per key that would remain after loading the runs sequentially."""
    entries = entry_rows(documents, facet, "run_ts", *document_order)
    return first_per_key(entries, [facet.key], entry_precedence(document_order))


def with_item_key(rows: DataFrame, facet: Facet, facet_column: str) -> DataFrame:
    """Add the facet name as ``facet_column`` and replace its key with a string ``item_key``, to union across facets."""
    return rows.selectExpr(
        f"'{facet.name}' AS {facet_column}",
        f"string({facet.key}) AS item_key",
        f"* EXCEPT ({facet.key})",
    )
