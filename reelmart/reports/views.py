"""The four warehouse views, and SQL access to the views and tables."""

from __future__ import annotations

from collections.abc import Mapping
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import (
    MEASURE_COLUMNS,
    avg_popularity,
    chart_order,
    total_votes,
)
from reelmart.operators.continents import movie_continents
from reelmart.runtime.frames import union_all
from reelmart.schema import (
    BRIDGE_MOVIE_COUNTRY,
    BRIDGE_MOVIE_GENRE,
    DIM_COUNTRY,
    DIM_GENRE,
    DIM_MOVIE,
    FACT_DIGEST,
    FACT_MOVIE_DAILY,
    WAREHOUSE_TABLES,
)
from reelmart.sources.store import TableStore

CHART_SIZE = 200

# Temp views are shared by all threads of a session, so hold the lock from registration until the query is resolved.
_TEMP_VIEW_LOCK = RLock()


def latest_facts(facts: DataFrame, *period_columns: str) -> DataFrame:
    """Return the latest fact per movie and any ``period_columns``, regardless of age and preserving null measures.

    A movie has one fact per day, so each measure can be selected independently, which keeps this a hash aggregation.
    """
    latest_measures = [
        F.expr(f"max_by({name}, date_id) AS {name}") for name in MEASURE_COLUMNS
    ]
    return facts.groupBy("movie_id", *period_columns).agg(
        *latest_measures, F.max("date_id").alias("snapshot_date")
    )


def recent_facts(store: TableStore) -> DataFrame:
    """Return a superset of the latest facts: the digest plus partitions written since, or else the full history."""
    return (
        union_all(_read_digest_and_new_facts(store))
        if _has_digest(store)
        else store.read(FACT_MOVIE_DAILY)
    )


def _has_digest(store: TableStore) -> bool:
    """Check for a valid digest. Deleting facts clears ``digested_version``, as an older fact may become the latest."""
    return store.notes.get("digested_version") is not None and store.has(FACT_DIGEST)


def _read_digest_and_new_facts(store: TableStore) -> tuple[DataFrame, DataFrame]:
    changed_days = store.days_written_since(
        FACT_MOVIE_DAILY, store.notes["digested_version"]
    )
    return store.read(FACT_DIGEST).where(
        ~F.col("date_id").isin(changed_days)
    ), store.read(FACT_MOVIE_DAILY, changed_days)


def movie_latest(store: TableStore) -> DataFrame:
    """Return the latest snapshot of every movie that has one, with its title and release date."""
    movies = store.read(DIM_MOVIE).select("movie_id", "title", "release_date")
    if not _has_digest(store):
        return movies.join(latest_facts(store.read(FACT_MOVIE_DAILY)), "movie_id")

    # Join the two sources separately, because a union would lose the digest's bucketing.
    digest, new_facts = _read_digest_and_new_facts(store)
    digest_snapshots = digest.select(
        "movie_id",
        F.struct(F.expr("date_id AS snapshot_date"), *MEASURE_COLUMNS).alias("old"),
    )
    new_snapshots = latest_facts(new_facts).select(
        "movie_id", F.struct("snapshot_date", *MEASURE_COLUMNS).alias("new")
    )
    return (
        movies.join(digest_snapshots, "movie_id", "left")
        .join(new_snapshots, "movie_id", "left")
        .withColumn("latest", F.greatest("old", "new"))
        .where("latest IS NOT NULL")
        .select(
            *movies.columns,
            *(f"latest.{name}" for name in (*MEASURE_COLUMNS, "snapshot_date")),
        )
    )


def genre_popularity(store: TableStore, latest_snapshots: DataFrame) -> DataFrame:
    """Aggregate mean popularity, total votes and movie count by genre. A movie counts fully in each of its genres."""
    genre_metrics = (
        latest_snapshots.join(store.read(BRIDGE_MOVIE_GENRE), "movie_id")
        .groupBy("genre_id")
        .agg(avg_popularity(), total_votes(), F.count("*").alias("nb_movies"))
    )
    return store.read(DIM_GENRE).join(genre_metrics, "genre_id")


def top_movies(latest_snapshots: DataFrame) -> DataFrame:
    """Return the top ``CHART_SIZE`` latest snapshots in chart order."""
    return latest_snapshots.orderBy(*chart_order()).limit(CHART_SIZE)


def latest_by_continent(store: TableStore, latest_snapshots: DataFrame) -> DataFrame:
    """Join the latest snapshots to continents, giving one row per movie and country with a known continent."""
    return latest_snapshots.join(
        movie_continents(store.read(BRIDGE_MOVIE_COUNTRY), store.read(DIM_COUNTRY)),
        "movie_id",
    )


def continent_popularity(store: TableStore, latest_snapshots: DataFrame) -> DataFrame:
    """Aggregate mean popularity, movie count and total votes by continent.

    A movie with two countries on the same continent counts twice in the mean and the votes, but once in ``n_movies``.
    """
    return (
        latest_by_continent(store, latest_snapshots)
        .groupBy("continent")
        .agg(
            avg_popularity(),
            F.count_distinct("movie_id").alias("n_movies"),
            total_votes(),
        )
    )


def build_views(store: TableStore) -> dict[str, DataFrame]:
    """Build the four views, keyed by view name."""
    latest_snapshots = movie_latest(store)
    popularity_desc = F.desc_nulls_first("avg_popularity")
    return {
        "vw_movie_latest": latest_snapshots,
        "vw_genre_popularity": genre_popularity(store, latest_snapshots).orderBy(
            popularity_desc, "genre_id"
        ),
        "vw_top_movies": top_movies(latest_snapshots),
        "vw_continent_popularity": continent_popularity(
            store, latest_snapshots
        ).orderBy(popularity_desc, "continent"),
    }


def register_views(store: TableStore) -> dict[str, DataFrame]:
    """Register the store's current tables and views as temp views, and return the views. Missing tables are empty."""
    tables = {table.name: store.read(table) for table in WAREHOUSE_TABLES}
    views = build_views(store)
    with _TEMP_VIEW_LOCK:
        for name, df in (tables | views).items():
            df.createOrReplaceTempView(name)
    return views


def run_sql(
    store: TableStore, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL against the warehouse. Each ``:name`` parameter is bound as a value and never parsed as SQL."""
    with _TEMP_VIEW_LOCK:
        register_views(store)
        return store.spark.sql(statement, args=dict(parameters or {}))
